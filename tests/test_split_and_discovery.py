"""Mission copies of the tracker, and references found from the data alone."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from trackport import jobs
from trackport.plans.discovery import discover_references
from trackport.plans.export import export_assignments, export_mission
from trackport.plans.split import load_mission_copy, split_by_mission
from trackport.sources.catalog import post_schema, pre_schema
from trackport.sources.tables import Tracker, load_tracker


def plain_references(schemas):
    """Compare every column with every key by sets of values."""
    found = []
    for side, tables in schemas.items():
        values, keys = {}, set()
        for name, df in tables.items():
            rows = [tuple(row) for row in df.collect()]
            for i, (column, kind) in enumerate(df.dtypes):
                if kind in ("string", "tinyint", "smallint", "int", "bigint"):
                    holders = defaultdict(set)
                    for row in rows:
                        holders[row[i]].add(row)
                    values[name, column] = kind, set(holders) - {None}
                    if None not in holders and all(len(of) == 1 for of in holders.values()):
                        keys.add((name, column))
        found += [(side, *column, *key, len(own), len(own & values[key][1]))
                  for column, (kind, own) in values.items() for key in keys
                  if key != column and values[key][0] == kind and own & values[key][1]]
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_references_match_a_comparison_of_all_columns(spark, folder):
    root = data_dir(folder)
    expected = plain_references({"pre": pre_schema(spark, root), "post": post_schema(spark, root)})
    assert ("pre", "article", "folder_id", "folder", "id") in {row[:5] for row in expected}
    assert_same_rows([tuple(row) for row in jobs.discover_references(spark, root).collect()], expected)


def test_references_in_odd_tables(spark):
    tables = {
        "copies": spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "k string, n int"),
        "swapped": spark.createDataFrame([("a", None, "z"), ("a", "z", None)], "k string, x string, y string"),
        "empty": spark.createDataFrame([], "k string, n int"),
        "other": spark.createDataFrame([(1,), (5,)], "n bigint"),
    }
    rows = [tuple(row) for row in discover_references({"one": tables}).collect()]
    assert rows == [("one", "swapped", "k", "copies", "k", 1, 1)]


def test_a_mission_copy_exports_like_the_whole_tracker(spark, scratch):
    t, out = load_tracker(spark, data_dir("sf0.001")), os.path.join(scratch, "split")
    split_by_mission(t, out)
    rows = export_mission(t).groupBy("mission_id").count().orderBy("count").collect()
    for mission in {rows[0].mission_id, rows[-1].mission_id}:
        own = export_assignments(load_mission_copy(spark, out, mission))
        whole = export_mission(t, [mission])
        assert Counter(map(str, own.collect())) == Counter(map(str, whole.collect())) != Counter()


def test_mission_ids_stay_inside_the_folder(spark, scratch):
    # Made-up ids that would lead elsewhere if used as paths, or be taken for no mission.
    missions = ["../up", "", "a/b=c", "07", "7", "remainder", "%2e", None]
    t, out = load_tracker(spark, data_dir("sf0.001")), os.path.join(scratch, "split")
    folder = spark.createDataFrame([(f"f{i}", name, None, None, False, None) for i, name in enumerate(missions)],
                                   t.folder.schema)
    none = {name: getattr(t, name).where("false") for name in ("assignment", "article", "user_info", "liaison")}
    counts = split_by_mission(Tracker(folder=folder, **none), out).where("table_name = 'folder'").collect()
    assert {(row.mission_id, row.row_count) for row in counts} == {(name, 1) for name in missions}
    assert os.listdir(scratch) == ["split"]
    for i, name in enumerate(missions):
        assert [row.id for row in load_mission_copy(spark, out, name).folder.collect()] == [f"f{i}"]
