"""Row text, checksums and the reconciliation runs, on small tables built here."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from trackport.functions.digest import row_text
from trackport.plans import fingerprint, reconcile


def texts(spark, rows, ddl):
    df = spark.createDataFrame(rows, ddl)
    return [r[0] for r in df.select(row_text(df)).collect()]


def test_row_text_follows_composite_format(spark):
    assert texts(spark, [(1, "a", True)], "a int, b string, c boolean") == ["(1,a,t)"]
    assert texts(spark, [(1, None, "")], "a int, b string, c string") == ['(1,,"")']
    assert texts(spark, [("a b", "x,y")], "a string, b string") == ['("a b","x,y")']
    assert texts(spark, [('q"x', "b\\s")], "a string, b string") == ['("q""x","b\\\\s")']
    ts = dt.datetime(2024, 1, 5, 15, 4, 5)
    assert texts(spark, [(ts,)], "a timestamp_ntz") == ['("2024-01-05 15:04:05")']
    assert texts(spark, [(dt.datetime(2024, 1, 5, 15, 4, 5, 120000),)], "a timestamp_ntz") == \
        ['("2024-01-05 15:04:05.12")']


def fp(spark, df):
    return fingerprint.table_fingerprint("t", df).collect()[0]


def test_checksum_ignores_order_and_layout_but_not_content(spark):
    rows = [(i, f"v{i % 7}", None if i % 5 else "") for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b string, c string")
    base = fp(spark, df)
    assert fp(spark, df.repartition(7).orderBy(F.desc("a")))["checksum"] == base["checksum"]
    assert fp(spark, df.limit(199))["checksum"] != base["checksum"]
    doubled = df.unionByName(df.limit(1))
    assert fp(spark, doubled)["checksum"] != base["checksum"] and fp(spark, doubled)["row_count"] == 201
    nulls = df.withColumn("c", F.when(F.col("a") == 5, None).otherwise(F.col("c")))
    assert fp(spark, nulls)["checksum"] != base["checksum"]   # '' became NULL in one row
    swapped = spark.createDataFrame([(r[0], r[2], r[1]) for r in rows], "a int, b string, c string")
    assert fp(spark, swapped)["checksum"] != base["checksum"]
    empty = fp(spark, df.limit(0))
    assert empty["row_count"] == 0 and empty["checksum"] is None


def schema_pair(spark):
    pre = {
        "same": spark.createDataFrame([(1, "a"), (2, "b")], "id string, v string"),
        "moved": spark.createDataFrame([(1, "a"), (2, "b")], "id string, v string"),
        "edited": spark.createDataFrame([("1", "a"), ("2", "b")], "id string, v string"),
        "gone": spark.createDataFrame([("1", "a")], "id string, v string"),
        "empty_gone": spark.createDataFrame([], "id string, v string"),
    }
    post = {
        "same": pre["same"],
        "moved": spark.createDataFrame([(2, "b"), (1, "a")], "id string, v string"),
        "edited": spark.createDataFrame([("1", "a"), ("2", "B")], "id string, v string"),
        "new": spark.createDataFrame([("1", "a")], "id string, v string"),
        "empty_new": spark.createDataFrame([], "id string, v string"),
    }
    return pre, post


def test_report_and_status(spark):
    pre, post = schema_pair(spark)
    merged = reconcile.snapshot_upsert(fingerprint.fingerprint_schema(spark, pre),
                                       fingerprint.fingerprint_schema(spark, post))
    report = {r["tablename"] for r in reconcile.reconcile_report(merged).collect()}
    assert report == {"edited", "gone", "new"}
    status = {r["table_name"]: r["status"] for r in reconcile.table_change_status(merged).collect()}
    assert status == {"same": "unchanged", "moved": "unchanged", "edited": "changed", "gone": "dropped",
                      "empty_gone": "dropped", "new": "new", "empty_new": "new"}


def test_run_pre_then_post_and_survive_stops(spark, scratch):
    pre, post = schema_pair(spark)
    store = reconcile.SnapshotStore(spark, os.path.join(scratch, "store"))
    report_path = os.path.join(scratch, "report.csv")
    with pytest.raises(reconcile.NoOpenSnapshot):
        reconcile.post_report(spark, store, post, report_path)
    assert not os.path.exists(report_path)
    # A pre run that stops before its commit leaves nothing open.
    run_id = store.new_run()
    store.write(run_id, "pre", fingerprint.fingerprint_schema(spark, pre).selectExpr(
        "table_name", "row_count as premig_cnt", "checksum as pre_md5"))
    assert store.open_run() is None
    assert reconcile.reconcile_run(spark, store, pre, report_path).count() == 0
    assert store.open_run() is not None
    first = reconcile.reconcile_run(spark, store, post, report_path).collect()
    assert {r["tablename"] for r in first} == {"edited", "gone", "new"}
    lines = open(report_path).read().splitlines()
    assert lines[0] == ("tablename,premigrationcount,postmigrationcount,"
                        "premigrationtablemd5,postmigrationtablemd5")
    assert len(lines) == 4 and any(line.startswith("gone,1,,") for line in lines)
    # Closed now: the next run is a pre run again.
    assert store.open_run() is None


def test_post_run_stopped_before_close_can_repeat(spark, scratch):
    pre, post = schema_pair(spark)
    store = reconcile.SnapshotStore(spark, os.path.join(scratch, "store"))
    run_id, _ = reconcile.take_pre_snapshot(spark, store, pre)
    # Merge written, report not yet: the snapshot stays open.
    store.write(run_id, "merged", reconcile.snapshot_upsert(
        store.read(run_id, "pre").selectExpr("table_name", "premig_cnt as row_count", "pre_md5 as checksum"),
        fingerprint.fingerprint_schema(spark, post)))
    assert store.open_run() == run_id
    again = reconcile.post_report(spark, store, post, os.path.join(scratch, "r.csv")).collect()
    assert {r["tablename"] for r in again} == {"edited", "gone", "new"}


def test_row_diff_from_stored_digests_equals_row_diff(spark, scratch):
    pre = {"article": spark.createDataFrame([("a1", "x"), ("a2", "y"), ("a3", "z")], "id string, t string")}
    post = {"article": spark.createDataFrame([("a1", "x"), ("a2", "Y"), ("a2", "Y"), ("a4", "w")],
                                             "id string, t string")}
    direct = {(r["key"], r["change"], r["pre_md5"], r["post_md5"])
              for r in reconcile.row_diff(pre, post).collect()}
    assert {(k, c) for k, c, _, _ in direct} == {("a2", "changed"), ("a3", "removed"), ("a4", "added")}
    store = reconcile.SnapshotStore(spark, os.path.join(scratch, "s"))
    run_id, _ = reconcile.take_pre_snapshot(spark, store, pre, with_row_digests=True)
    stored = {(r["key"], r["change"], r["pre_md5"], r["post_md5"])
              for r in reconcile.row_diff_from_digests(spark, store, run_id, post).collect()}
    assert stored == direct
    assert store.has(run_id, "row_diff")


def test_changed_columns_and_unicode_only(spark):
    pre = {"user_info": spark.createDataFrame(
        [("u1", "José", "a"), ("u2", "b", ""), ("u3", "c", "c")], "id string, name string, x string")}
    post = {"user_info": spark.createDataFrame(
        [("u1", "José", "a"), ("u2", "b", None), ("u3", "c", "c"), ("u3", "c", "c")],
        "id string, name string, x string")}
    cols = {(r["key"], r["column_name"]) for r in reconcile.changed_columns(pre, post).collect()}
    assert cols == {("u1", "name"), ("u2", "x")}
    only = {r["key"] for r in reconcile.unicode_only_changes(pre, post).collect()}
    assert only == {"u1"}


def test_keyless_diff_counts_copies(spark):
    a = spark.createDataFrame([("o", "t", None), ("o", "t", None), ("p", "q", True)], "a string, b string, c boolean")
    b = spark.createDataFrame([("o", "t", None), ("p", "q", True), ("r", "s", False)], "a string, b string, c boolean")
    got = {tuple(r) for r in reconcile.keyless_row_diff(a, b).collect()}
    assert got == {("o", "t", None, 2, 1), ("r", "s", False, 0, 1)}


def test_ordered_digests_across_many_partitions(spark):
    import hashlib
    import random

    from trackport.plans.ordered_digest import ordered_digests
    rng = random.Random(7)
    rows = []
    # Made-up digests: one table spread over many partitions, small tables, a one-row table.
    for name, n in (("big", 3000), ("mid", 400), ("one", 1), ("small", 25)):
        for i in range(n):
            rows.append(("pre", name, f"{i:06d}", hashlib.md5(f"{name}{i}{rng.random()}".encode()).hexdigest()))
    rows.append(("post", "big", "000001", rows[1][3]))
    rng.shuffle(rows)
    digests = spark.createDataFrame(rows, "side string, table_name string, id string, row_md5 string")
    expected = {}
    for key in {(r[0], r[1]) for r in rows}:
        part = sorted(r[2:] for r in rows if (r[0], r[1]) == key)
        expected[key] = hashlib.md5("".join(m for _, m in part).encode("ascii")).hexdigest()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        got = ordered_digests(spark, digests, concurrency=4)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == expected
