"""Kept reconciliation stores, wide key ranges and sources that lack a column."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trackport import jobs
from trackport.operators.chunking import assign_files, file_plan
from trackport.plans.reconcile import NoOpenSnapshot, changed_key_ranges
from trackport.sources.tables import read_table


def test_post_report_needs_an_open_snapshot(spark, scratch):
    root = data_dir("sf0.001")
    with pytest.raises(NoOpenSnapshot):
        jobs.reconcile_post_report(spark, root, scratch)


def test_run_continues_an_open_snapshot(spark, scratch):
    root = data_dir("sf0.001")
    jobs.reconcile_pre_snapshot(spark, root, scratch)
    kept = jobs.reconcile_run(spark, root, scratch).collect()
    assert sorted(kept) == sorted(jobs.reconcile_run(spark, root).collect()) and kept


def test_missing_column_is_an_error(spark, scratch):
    article = read_table(spark, data_dir("sf0.001"), "article")
    article.withColumnRenamed("is_deleted", "deleted").write.parquet(f"{scratch}/article.parquet")
    with pytest.raises(ValueError, match="is_deleted"):
        read_table(spark, scratch, "article")


def test_windows_hold_their_keys_near_the_largest_one(spark):
    low, high = 9007199254740993, (1 << 63) - 1
    keys = [low, low + 10, low + 11, high - 12, high]
    rows = spark.createDataFrame([(f"task{k}", "m") for k in keys], "assignment_id string, mission_id string")
    stats = spark.createDataFrame([("m", 20, high - 99, high)], "mission_id string, n long, min_key long, max_key long")
    plan = {r.file_name: (r.key_lo, r.key_hi) for r in file_plan(stats, 10).collect()}
    placed = assign_files(rows.where(F.col("assignment_id") > f"task{high - 99}"), stats, 10).collect()
    assert len(placed) == 2
    for row in placed:
        lo, hi = plan[row.file_name]
        assert lo <= row.key <= hi


def test_changed_range_starts_at_a_multiple_of_the_width(spark):
    pre = spark.createDataFrame([("task9007199254799999999", "a")], "id string, v string")
    post = pre.withColumn("v", F.lit("b"))
    assert [r.range_lo for r in changed_key_ranges(pre, post).collect()] == [9007199254799900000]
