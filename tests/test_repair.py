"""Corrected copies of migrated tables need no second repair and leave no broken reference."""

from __future__ import annotations

from tests.conftest import data_dir
from trackport import jobs
from trackport.plans.references import broken_references
from trackport.plans.restore import repair_tables
from trackport.sources.catalog import pre_schema


def test_corrected_tables_are_complete(spark, scratch):
    root = data_dir("sf0.01")
    first = {r.table_name: r for r in jobs.repair_migrated_tables(spark, root, scratch).collect()}
    assert sum(r.restored for r in first.values()) > 0 and sum(r.copies_dropped for r in first.values()) > 0
    pre = pre_schema(spark, root)
    fixed = {name: spark.read.parquet(f"{scratch}/{name}.parquet") for name in first}
    assert broken_references(pre, fixed).count() == 0
    for row in repair_tables(pre, fixed, f"{scratch}/again").collect():
        assert (row.restored, row.copies_dropped, row.row_count) == (0, 0, first[row.table_name].row_count)
