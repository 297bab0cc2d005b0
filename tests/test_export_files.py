"""Reading export files back: typed assignments and links, compared with the tables they came from."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixtures import hand_tracker, with_tables
from trackport.plans import export, files
from trackport.plans.refresh import distinct_rows, refresh_export_files
from trackport.plans.restore import restore_links
from trackport.sinks.csv_files import csv_line, write_named_files
from trackport.sinks.fs import FileStore
from trackport.sources.export_files import import_assignments, read_export_files
from trackport.sources.tables import load_tracker


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def exported(request, spark, tmp_path_factory):
    tracker = load_tracker(spark, data_dir(request.param))
    folder = str(tmp_path_factory.mktemp("export"))
    files.export_csv_files(tracker, folder, max_rows=200)
    return tracker, read_export_files(spark, folder).cache()


def test_rows_come_back_as_exported(exported):
    tracker, rows = exported
    expected = export.export_assignments(tracker).where("mission_id IS NOT NULL")
    columns = [F.col(c).cast("string") for c in export.EXPORT_COLUMNS]
    assert Counter(map(tuple, rows.select(*columns).collect())) == Counter(map(tuple, expected.select(*columns).collect()))


def test_assignments_are_typed(exported):
    tracker, rows = exported
    found = {r.assignment_id: r for r in import_assignments(rows).collect()}
    source = {r.id: r for r in tracker.assignment.collect()}
    names: dict = {}
    for row in export.export_assignments(tracker).where("mission_id IS NOT NULL").collect():
        names.setdefault(row.assignment_id, set()).add(row.assigned_to)
    assert set(found) == set(names)
    for key, row in found.items():
        was = source[key]
        assert row.assignees == sorted(names[key] - {None}, key=lambda name: name.encode())
        assert (row.priority, row.status, row.start_date, row.end_date, row.actual_hours, row.planned) == (
            was.priority, was.status, was.start_date, was.end_date, was.required_hours, was.planned)
        assert row.created_date == (was.estimation_start and was.estimation_start.date())
        assert row.include_weekends == bool(was.include_weekends)


def test_links_match_the_link_table(exported):
    tracker, rows = exported
    inside = {r[0] for r in rows.select("assignment_id").distinct().collect()}
    expected = Counter()
    for link in tracker.liaison.where("is_deleted = false").collect():
        ends = link.origin_id, link.target_id
        if link.liaison_type_name in ("assignmentDependency", "Generic") and inside & set(ends):
            if link.liaison_type_name == "Generic":
                ends = tuple(sorted(ends, key=lambda end: end.encode()))
            expected[link.liaison_type_name, *ends] += 1
    assert {tuple(r)[:3]: r.n_links for r in restore_links(rows).collect()} == dict(expected)


def test_repeated_entries_are_counted_without_a_shuffle_of_their_own(spark, capsys):
    rows = spark.createDataFrame(
        [("a", "b,c,b", None, "a,b,a")] * 2 + [("b", None, "a", "a"), ("c", None, "a,a,a", None), ("d", None, None, None)],
        "assignment_id string, assignment_successor string, assignment_predecessor string, assignment_associations string")
    links = restore_links(rows)
    links.explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput", capsys.readouterr().out)) == 1
    assert {tuple(r) for r in links.collect()} == {
        ("assignmentDependency", "a", "b", 2), ("assignmentDependency", "a", "c", 3),
        ("Generic", "a", "a", 1), ("Generic", "a", "b", 1)}


def test_many_small_files_are_read_by_few_tasks(spark, scratch):
    for i in range(400):
        with open(os.path.join(scratch, f"{i}.csv"), "w") as file:
            file.write(",".join(export.EXPORT_LABELS) + f"\ntask{i}{',' * 20}\n")
    rows = read_export_files(spark, scratch)
    assert rows.select("assignment_id").distinct().count() == 400
    assert rows.select(F.spark_partition_id()).distinct().count() <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_other_headers_are_refused(spark, scratch):
    files.export_csv_files(hand_tracker(spark), scratch)
    assert read_export_files(spark, scratch).count() == 6
    with open(os.path.join(scratch, "extra.csv"), "w") as file:
        file.write(",".join(reversed(export.EXPORT_LABELS)) + "\n")
    with pytest.raises(Exception, match="header"):
        read_export_files(spark, scratch).collect()


def test_no_mission_id_leads_out_of_the_folder(spark, scratch):
    odd = ["../esc", "_hidden", ".dot", "a b_é%", "a%2Fb", "a/b", "x:y", "[1]*", "plus+"]  # made up for the test
    tracker = hand_tracker(spark)
    home = tracker.folder.where("id = 'root2'")
    folders = tracker.folder.where("id != 'root2'")
    tasks, heads = tracker.assignment, tracker.article
    for i, mission in enumerate(odd):
        folders = folders.unionByName(home.withColumns({"id": F.lit(f"root{i + 50}"), "mission_id": F.lit(mission)}))
        tasks = tasks.unionByName(tracker.assignment.where("id = 'task20'").withColumn("id", F.lit(f"task{i + 50}")))
        heads = heads.unionByName(tracker.article.where("id = 'task20'").withColumns(
            {"id": F.lit(f"task{i + 50}"), "folder_id": F.lit(f"root{i + 50}")}))
    tracker = with_tables(tracker, assignment=tasks, article=heads, folder=folders)
    out = os.path.join(scratch, "out")
    names = {r.file_name for r in files.export_csv_files(tracker, out).collect()}
    assert len(names) == len(odd) + 1 and "a b_é%_assignmentExport.csv" in names
    assert {name for name in os.listdir(out) if name.endswith(".csv") and not name.startswith(".")} == names
    assert sorted(os.listdir(scratch)) == ["out", "out_quarantine"]
    assert {r.file_name for r in read_export_files(spark, out).collect()} == names
    fixed = files.export_fixed_header_csv(tracker, os.path.join(scratch, "fixed"))
    assert {r.file_name for r in fixed.collect()} == names


def test_long_texts_are_shuffled_once(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for prefix, prepared in (("", lambda t: t), ("mig_", distinct_rows)):
            export.export_rows(prepared(load_tracker(spark, data_dir("sf0.01"), prefix))).explain("formatted")
            shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
            assert sum("description#" in columns for columns in shuffles) == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_special_values_are_quoted(spark):
    plain = ["#a", " a ", "\t", "\\", "\\n", "'", "é", "\x0b"]
    special = ["a,b", "a\nb", "a\r\nb", "\r", '"', '"a"', 'a\\"b']
    rows = [(value, value, 7) for value in plain + special + ["", None]]
    values = spark.createDataFrame(rows, "first string, second string, third int")
    columns = [F.col(c) for c in values.columns]
    expected = plain + ['"' + value.replace('"', '""') + '"' for value in special]
    for empty_as_null, empty in ((False, '""'), (True, "")):
        lines = [r[0] for r in values.select(csv_line(columns, empty_as_null)).collect()]
        assert lines == [f"{value},{value},7" for value in expected + [empty, ""]]


def test_refresh_rewrites_only_changed_files(spark, scratch):
    before, after = (load_tracker(spark, data_dir("sf0.01"), prefix) for prefix in ("", "mig_"))
    folder, fresh = os.path.join(scratch, "kept"), os.path.join(scratch, "fresh")
    old = {r.file_name: r.row_count for r in files.export_csv_files(before, folder, max_rows=200).collect()}
    written = {name: os.stat(os.path.join(folder, name)).st_mtime_ns for name in old}
    new = {r.file_name: r.row_count for r in files.export_csv_files(distinct_rows(after), fresh, max_rows=200).collect()}

    done = {r.file_name: r for r in refresh_export_files(after, folder, max_rows=200).collect()}
    assert set(done) == set(old) | set(new)
    actions = Counter(row.action for row in done.values())
    assert actions["replaced"] and actions["kept"]
    for name, row in done.items():
        assert (row.pre_rows, row.post_rows) == (old.get(name), new.get(name))
        assert (row.action == "added") == (name not in old) and (row.action == "removed") == (name not in new)
    assert {name for name in os.listdir(folder) if name.endswith(".csv") and name[0] != "."} == set(new)
    for name in new:
        path = os.path.join(folder, name)
        if done[name].action == "kept":
            assert os.stat(path).st_mtime_ns == written[name]
        else:
            assert open(path, "rb").read() == open(os.path.join(fresh, name), "rb").read()

    # As if a run had stopped after one file, which a rerun makes up for.
    lost = next(name for name in sorted(new) if new[name])
    os.replace(os.path.join(folder, lost), os.path.join(scratch, lost))
    again = {r.file_name: r.action for r in refresh_export_files(after, folder, max_rows=200).collect()}
    assert {name for name, action in again.items() if action != "kept"} == {lost} and again[lost] == "added"


def _lines(spark, text):
    return spark.range(3000).select(F.concat("id", F.lit(text)).alias("line"), "id",
                                    F.concat(F.lit("part "), F.col("id") % 300, F.lit(".csv")).alias("file_name"))


def test_tasks_put_files_in_place_themselves(spark, scratch, monkeypatch):
    spark.range(1).selectExpr("'old'").coalesce(1).write.text(os.path.join(scratch, "old"))
    fs = FileStore(spark, scratch)
    old = next(path for path in fs.list(os.path.join(scratch, "old")) if "part-" in path)
    fs.replace(old, os.path.join(scratch, "part 7.csv"))
    assert os.path.exists(os.path.join(scratch, ".part 7.csv.crc"))

    moved = []
    monkeypatch.setattr(FileStore, "replace", lambda self, *paths: moved.append(paths))
    write_named_files(_lines(spark, " é"), scratch, [F.col("id")], "\r\n")
    assert not moved
    names = [name for name in os.listdir(scratch) if name.endswith(".csv")]
    assert len(names) == 300
    for name in names:
        first = int(name.split()[1].removesuffix(".csv"))
        with open(os.path.join(scratch, name), "rb") as file:
            assert file.read().decode() == "".join(f"{i} é\r\n" for i in range(first, 3000, 300))
    # The checksums that Hadoop kept of the old version are those of the new one.
    assert spark.read.text(os.path.join(scratch, "part 7.csv")).count() == 10


def test_other_file_systems_get_the_same_files(spark, scratch):
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.files.link./data", f"file://{scratch}")
    few = _lines(spark, "").where("id % 300 < 9")
    write_named_files(few, "viewfs://files/data/out", [F.col("id")])
    names = [name for name in os.listdir(os.path.join(scratch, "out")) if name.endswith(".csv")]
    assert len(names) == 9
    with open(os.path.join(scratch, "out", "part 7.csv")) as file:
        assert file.read() == "".join(f"{i}\n" for i in range(7, 3000, 300))
