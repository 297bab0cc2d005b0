"""Streams restart from their checkpoint without counting a row twice."""

from __future__ import annotations

import os

from tests.conftest import data_dir
from trackport import jobs
from trackport.sources.tables import read_table


def test_link_counts_stream_resumes_after_a_stop(spark, scratch):
    links = read_table(spark, data_dir("sf0.01"), "liaison")
    src = os.path.join(scratch, "src")
    parts = links.randomSplit([1.0, 1.0, 1.0], seed=7)
    state = os.path.join(scratch, "state")
    # First load: two files arrive, the stream runs and stops.
    for i, part in enumerate(parts[:2]):
        part.write.parquet(os.path.join(src, "liaison.parquet", f"load={i}"))
    first = jobs.daily_link_counts_stream(spark, src, state_dir=state, max_files_per_trigger=1)
    assert sum(r["n_rows"] for r in first.collect()) == parts[0].count() + parts[1].count()
    # The last file arrives; a restart with the same state reads only it.
    parts[2].write.parquet(os.path.join(src, "liaison.parquet", "load=2"))
    final = jobs.daily_link_counts_stream(spark, src, state_dir=state, max_files_per_trigger=1)
    expected = {(r[0], r[1]): (r[2], r[3]) for r in links.selectExpr(
        "to_date(date_created) AS day", "liaison_type_name", "1 AS one",
        "CASE WHEN is_deleted = false THEN 1 ELSE 0 END AS live")
        .groupBy("day", "liaison_type_name").agg({"one": "sum", "live": "sum"})
        .select("day", "liaison_type_name", "sum(one)", "sum(live)").collect()}
    got = {(r["day"], r["liaison_type_name"]): (r["n_rows"], r["n_live"]) for r in final.collect()}
    assert got == expected


def test_fingerprint_stream_equals_batch_fingerprint(spark, scratch):
    root = data_dir("sf0.01")
    streamed = {r["table_name"]: (r["row_count"], r["checksum"])
                for r in jobs.fingerprint_stream(spark, root, state_dir=os.path.join(scratch, "f")).collect()}
    batch = {(r["side"], r["table_name"]): (r["row_count"], r["checksum"])
             for r in jobs.fingerprint_tables(spark, root).collect()}
    assert streamed["liaison"] == batch[("pre", "liaison")]
    assert streamed["mig_liaison"] == batch[("post", "liaison")]


def test_link_lists_stream_resumes_and_equals_batch_lists(spark, scratch):
    root = data_dir("odd")
    links = read_table(spark, root, "liaison")
    src = os.path.join(scratch, "src")
    parts = links.randomSplit([1.0, 1.0], seed=3)
    state = os.path.join(scratch, "state")
    parts[0].write.parquet(os.path.join(src, "liaison.parquet", "load=0"))
    jobs.link_lists_stream(spark, src, state_dir=state, max_files_per_trigger=1).count()
    parts[1].write.parquet(os.path.join(src, "liaison.parquet", "load=1"))
    got = {(r["id"], r["kind"]): r["list"] for r in
           jobs.link_lists_stream(spark, src, state_dir=state, max_files_per_trigger=1).collect()}
    expected = {}
    for kind, job in (("successors", jobs.successor_lists), ("predecessors", jobs.predecessor_lists),
                      ("associations", jobs.association_lists)):
        for r in job(spark, root).collect():
            expected[(r[0], kind)] = r[1]
    assert got == expected
