"""The export on a hand-checkable fixture: every varying column, files and windows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import T0, assignment_rows, hand_tracker, with_tables
from trackport.operators import chunking
from trackport.operators.hierarchy import FolderCycleError, folder_paths
from trackport.plans import export, files
from trackport.sources.tables import ARTICLE_SCHEMA, ASSIGNMENT_SCHEMA, FOLDER_SCHEMA

EXPECTED = {
    # id, description, assigned_to, created_date, calendar, path, successors, predecessors, associations
    ("task2", "T2", None, "01/04/2024 12:30:00", "5 Day", None, None, "task1,task4", None),
    ("task1", "kept", "Ann", "01/05/2024 03:04:05", "7 Day(Include weekends)", "Plan > Build",
     "task10,task2", None, "task10"),
    ("task10", "T10", None, "01/08/2024 12:00:00", "5 Day", "Plan", None, "task1", "task1"),
    ("task3", "T3", "Ann", None, "5 Day", "Leaf", None, None, "task3,task3"),
    ("task3", "T3", "Bo", None, "5 Day", "Leaf", None, None, "task3,task3"),
    ("task20", "solo", None, "01/09/2024 09:00:00", "7 Day(Include weekends)", "Solo", None, None, None),
}
VARYING = ["assignment_id", "description", "assigned_to", "created_date", "assignment_calendar",
           "folder_hierarchy", "assignment_successor", "assignment_predecessor",
           "assignment_associations"]


def test_export_rows_match_hand_answers(spark):
    rows = export.export_assignments(hand_tracker(spark)).select(*VARYING).collect()
    assert sorted(tuple(r) for r in rows) == sorted(EXPECTED, key=lambda r: tuple(str(v) for v in r)) \
        or set(tuple(r) for r in rows) == EXPECTED
    assert len(rows) == 6


def test_export_columns_and_types(spark):
    df = export.export_assignments(hand_tracker(spark))
    assert tuple(df.columns) == export.OUTPUT_COLUMNS
    types = dict(df.dtypes)
    assert types["priority"] == "int" and types["actual_hours"] == "int"
    assert types["start_date"] == "string" and types["created_date"] == "string"


def test_mission_stats_count_rows_without_creator(spark):
    stats = {r["mission_id"]: (r["n"], r["min_key"], r["max_key"])
             for r in chunking.mission_stats(hand_tracker(spark)).collect()}
    assert stats == {"m1": (5, 1, 10), "m2": (1, 20, 20)}


def test_manifest_windows_include_empty_ones(spark):
    t = hand_tracker(spark)
    manifest = chunking.export_manifest(export.export_rows(t), chunking.mission_stats(t), max_rows=2)
    got = {(r["file_name"], r["key_lo"], r["key_hi"], r["row_count"]) for r in manifest.collect()}
    assert got == {
        ("m1_assignmentExportPart1.csv", 1, 3, 4),
        ("m1_assignmentExportPart4.csv", 4, 6, 0),
        ("m1_assignmentExportPart7.csv", 7, 9, 0),
        ("m1_assignmentExportPart10.csv", 10, 12, 1),
        ("m2_assignmentExport.csv", None, None, 1),
    }


def test_csv_files_bytes_order_and_header_only_windows(spark, scratch):
    t = hand_tracker(spark)
    out = os.path.join(scratch, "files")
    files.export_csv_files(t, out, max_rows=2)
    names = sorted(n for n in os.listdir(out) if n.endswith(".csv") and not n.startswith("."))
    assert names == ["m1_assignmentExportPart1.csv", "m1_assignmentExportPart10.csv",
                     "m1_assignmentExportPart4.csv", "m1_assignmentExportPart7.csv",
                     "m2_assignmentExport.csv"]
    header = ",".join(export.EXPORT_LABELS)
    with open(os.path.join(out, "m1_assignmentExportPart4.csv"), newline="") as f:
        assert f.read() == header + "\n"
    with open(os.path.join(out, "m1_assignmentExportPart1.csv"), newline="") as f:
        lines = f.read().split("\n")
    assert lines[0] == header and lines[-1] == ""
    ids = [line.split(",")[0] for line in lines[1:-1]]
    assert ids[:2] == ["task2", "task1"] and sorted(ids[2:]) == ["task3", "task3"]
    assert lines[2].startswith("task1,1,T1,kept,Ann,Open,03/05/2024,,0,8,01/05/2024 03:04:05,Ann,p,a,i,4,")
    assert lines[2].endswith(',7 Day(Include weekends),Plan > Build,"task10,task2",,task10')


def test_csv_quoting_rules(spark, scratch):
    base = hand_tracker(spark)
    assignment = spark.createDataFrame(assignment_rows([
        ("task1", 'say "hi", then\r\nleave', "2024-01-05 15:04:05", True),
        ("task2", "\t", "2024-01-04 00:30:00", False),
    ]), ASSIGNMENT_SCHEMA).withColumn("planned", F.when(F.col("id") == "task2", F.lit("")).otherwise("p"))
    t = with_tables(base, assignment=assignment)
    out = os.path.join(scratch, "q")
    files.export_csv_files(t, out, max_rows=100)
    with open(os.path.join(out, "m1_assignmentExport.csv"), newline="") as f:
        text = f.read()
    assert '"say ""hi"", then\r\nleave"' in text
    assert "task2,1,T2,\t," in text
    assert ',"",' in text   # empty text is "", NULL is an empty field


def test_fixed_header_files_read_back(spark, scratch):
    t = hand_tracker(spark)
    out = os.path.join(scratch, "fixed")
    back = files.export_fixed_header_csv(t, out, max_rows=2)
    rows = back.collect()
    assert len(rows) == 6
    raw = open(os.path.join(out, "m1_assignmentExportPart4.csv"), "rb").read()
    assert raw == (",".join(files.FIXED_HEADER_LABELS) + "\r\n").encode()
    by_id = {(r["assignment_id"], r["assigned_to"]): r for r in rows}
    assert by_id[("task1", "Ann")]["percent_complete"] == "0"
    assert by_id[("task1", "Ann")]["assignment_successor"] == "task10,task2"
    assert by_id[("task2", None)]["end_date"] is None


def test_capped_files_never_exceed_max_rows(spark, scratch):
    t = hand_tracker(spark)
    out = os.path.join(scratch, "capped")
    manifest = {r["file_name"]: r["row_count"] for r in files.export_capped_files(t, out, 2).collect()}
    assert manifest == {"m1_assignmentExportPart1.csv": 2, "m1_assignmentExportPart2.csv": 2,
                        "m1_assignmentExportPart3.csv": 1, "m2_assignmentExportPart1.csv": 1}
    first = open(os.path.join(out, "m1_assignmentExportPart1.csv")).read().split("\n")
    assert [line.split(",")[0] for line in first[1:3]] == ["task2", "task1"]


def test_file_row_order_positions(spark):
    t = hand_tracker(spark)
    rows = files.file_row_order(t, max_rows=2).collect()
    part1 = sorted((r["position"], r["assignment_id"]) for r in rows
                   if r["file_name"] == "m1_assignmentExportPart1.csv")
    assert [p for p, _ in part1] == [1, 2, 3, 4]
    assert [i for _, i in part1][:2] == ["task2", "task1"]


def test_null_mission_rows_are_quarantined(spark, scratch):
    base = hand_tracker(spark)
    folder = base.folder.withColumn("mission_id", F.when(F.col("id") == "root2", None)
                                    .otherwise(F.col("mission_id")))
    t = with_tables(base, folder=folder)
    q = export.export_quarantine(t).collect()
    assert [r["assignment_id"] for r in q] == ["task20"]
    out = os.path.join(scratch, "nm")
    manifest = files.export_csv_files(t, out, max_rows=100, quarantine_dir=os.path.join(scratch, "qq"))
    assert all(r["mission_id"] is not None for r in manifest.collect())
    assert spark.read.parquet(os.path.join(scratch, "qq")).count() == 1


def test_bad_assignment_id_fails_the_statistics(spark):
    base = hand_tracker(spark)
    extra = spark.createDataFrame(assignment_rows([("taskX", "x", None, False)]), ASSIGNMENT_SCHEMA)
    header = spark.createDataFrame([("taskX", "TX", "assignmentgrp1", "u1", False, T0, T0)], ARTICLE_SCHEMA)
    t = with_tables(base, assignment=base.assignment.unionByName(extra),
                    article=base.article.unionByName(header))
    with pytest.raises(Exception, match="numeric key"):
        chunking.mission_stats(t).collect()


def test_exactly_max_rows_is_chunked(spark):
    t = hand_tracker(spark)
    manifest = chunking.export_manifest(export.export_rows(t), chunking.mission_stats(t), max_rows=5)
    assert {r["file_name"] for r in manifest.collect()} == {
        "m1_assignmentExportPart1.csv", "m1_assignmentExportPart7.csv", "m2_assignmentExport.csv"}


def test_folder_cycle_fails_paths_and_is_listed(spark):
    cyc = spark.createDataFrame([
        ("assignmentgrp1", "m", "assignmentgrp2", "A", False, T0),
        ("assignmentgrp2", "m", "assignmentgrp1", "B", False, T0),
        ("assignmentgrp3", "m", "assignmentgrp3", "C", False, T0),
        ("assignmentgrp4", "m", "assignmentgrp1", "D", False, T0),
        ("x", "m", None, "E", False, T0),
    ], FOLDER_SCHEMA)
    with pytest.raises(FolderCycleError):
        folder_paths(cyc).collect()
    from trackport.operators.hierarchy import folder_cycle_check
    got = {(r["folder_id"], r["cycle_length"]) for r in folder_cycle_check(cyc).collect()}
    assert got == {("assignmentgrp1", 2), ("assignmentgrp2", 2), ("assignmentgrp3", 1)}
