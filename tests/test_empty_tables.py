"""Summaries have a row for every table, also for one without rows."""

from __future__ import annotations

from trackport import jobs
from trackport.plans import reconcile
from trackport.sources.tables import LIAISON_SCHEMA, USER_SCHEMA


def test_sampled_rate_of_few_ids(spark):
    users = spark.createDataFrame([("user1", "a", "A"), ("user2", "b", "B")], USER_SCHEMA)
    none = reconcile.sampled_row_diff_rate({"user_info": users}, {"user_info": users}, 1e-7).collect()
    assert [tuple(row) for row in none] == [("user_info", None, 0)]
    changed = users.replace("B", "C")
    assert [tuple(r) for r in reconcile.sampled_row_diff_rate({"user_info": users}, {"user_info": changed}, 1.0).collect()] == [
        ("user_info", 0.5, 2)]


def test_stream_of_an_empty_table(spark, scratch):
    links = spark.createDataFrame([("task1", "task2", "Generic", False, None)], LIAISON_SCHEMA)
    links.write.parquet(f"{scratch}/liaison.parquet")
    links.limit(0).write.parquet(f"{scratch}/mig_liaison.parquet")
    found = {row.table_name: row for row in jobs.fingerprint_stream(spark, scratch).collect()}
    assert found["liaison"].row_count == 1
    assert tuple(found["mig_liaison"])[1:] == (0, None)
