"""Migration reconciliation: snapshots, merge, reports and row-level differences.

A pre-migration run fingerprints every table and stores the result durably as
the *open snapshot*; committing that snapshot (a marker written after the data)
is what marks the pre run as done, so a run stopped before the commit leaves
nothing open and the next run is a pre run again. A post-migration run
fingerprints the migrated schema, merges it into the open snapshot by table
name, writes the report and only then closes the snapshot; a post run that
stops leaves the snapshot open and can simply be repeated.

Row-level comparisons group rows by (table, key) and compare the multiset
checksums of both sides in one aggregate over the union of the two sides, so
each comparison is a single shuffle, combined partially on the map side (a key
loaded many times collapses before the shuffle).
"""

from __future__ import annotations

import time
import unicodedata
import uuid
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackport.functions.digest import (
    checksum_from_parts,
    conditional_checksum_parts,
    row_md5,
)
from trackport.functions.expressions import numeric_key
from trackport.plans.fingerprint import fingerprint_schema
from trackport.session import materialize
from trackport.sinks.csv_files import write_single_csv
from trackport.sinks.fs import FileStore
from trackport.sources.catalog import KEYED_TABLES

REPORT_COLUMNS = ("tablename", "premigrationcount", "postmigrationcount",
                  "premigrationtablemd5", "postmigrationtablemd5")
REPORT_DDL = ("tablename string, premigrationcount bigint, postmigrationcount bigint, "
              "premigrationtablemd5 string, postmigrationtablemd5 string")
MARKER_LOG_ID = "Datacomparator"


class NoOpenSnapshot(RuntimeError):
    """A post-migration step found no committed, open pre-migration snapshot."""


# ---------------------------------------------------------------- merge and report

def snapshot_upsert(pre_fp: DataFrame, post_fp: DataFrame) -> DataFrame:
    """(table_name, premig_cnt, pstmig_cnt, pre_md5, post_md5), one row per table on either side."""
    a = pre_fp.select("table_name", F.col("row_count").alias("premig_cnt"),
                      F.col("checksum").alias("pre_md5"))
    b = post_fp.select(F.col("table_name").alias("b_name"), F.col("row_count").alias("pstmig_cnt"),
                       F.col("checksum").alias("post_md5"))
    return (a.join(b, a.table_name == b.b_name, "full")
            .select(F.coalesce("table_name", "b_name").alias("table_name"),
                    "premig_cnt", "pstmig_cnt", "pre_md5", "post_md5"))


def reconcile_report(merged: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Tables whose counts differ (NULL read as 0) or whose two non-NULL checksums differ."""
    differs = ((F.coalesce("premig_cnt", F.lit(0)) != F.coalesce("pstmig_cnt", F.lit(0)))
               | F.coalesce(F.col("pre_md5") != F.col("post_md5"), F.lit(False)))
    kept = merged.filter(differs)
    if exclude:
        kept = kept.filter(~F.col("table_name").isin(list(exclude)))
    return kept.select(
        F.col("table_name").alias("tablename"),
        F.col("premig_cnt").cast("bigint").alias("premigrationcount"),
        F.col("pstmig_cnt").cast("bigint").alias("postmigrationcount"),
        F.col("pre_md5").alias("premigrationtablemd5"),
        F.col("post_md5").alias("postmigrationtablemd5"))


def change_status(merged: DataFrame) -> Column:
    return (F.when(F.col("premig_cnt").isNull(), F.lit("new"))
             .when(F.col("pstmig_cnt").isNull(), F.lit("dropped"))
             .when((F.col("premig_cnt") != F.col("pstmig_cnt"))
                   | ~F.col("pre_md5").eqNullSafe(F.col("post_md5")), F.lit("changed"))
             .otherwise(F.lit("unchanged")))


def table_change_status(merged: DataFrame) -> DataFrame:
    """(table_name, status): new, dropped, changed or unchanged; empty tables show too."""
    return merged.select("table_name", change_status(merged).alias("status"))


# ---------------------------------------------------------------- snapshot store

class SnapshotStore:
    """Durable reconciliation state in a shared folder.

    Layout: ``<root>/runs/<run_id>/`` holds ``pre`` (fingerprints), optionally
    ``row_digests``, then ``merged``, ``row_diff`` and the markers
    ``_COMMITTED`` and ``_CLOSED``. Run ids sort by creation time. The open
    snapshot is the newest committed run, unless it is closed. Nothing is ever
    deleted; a newer pre run supersedes an older open one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileStore(spark, self.root)

    def run_path(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def _committed_runs(self) -> list[str]:
        runs = []
        for path in self.fs.list(f"{self.root}/runs"):
            run_id = path.rstrip("/").rsplit("/", 1)[-1]
            if self.fs.exists(f"{path}/_COMMITTED"):
                runs.append(run_id)
        return sorted(runs)

    def open_run(self) -> str | None:
        runs = self._committed_runs()
        if not runs or self.fs.exists(f"{self.run_path(runs[-1])}/_CLOSED"):
            return None
        return runs[-1]

    def new_run(self) -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def commit(self, run_id: str) -> None:
        self.fs.write_text(f"{self.run_path(run_id)}/_COMMITTED", run_id)

    def close(self, run_id: str) -> None:
        self.fs.write_text(f"{self.run_path(run_id)}/_CLOSED", run_id)

    def read(self, run_id: str, part: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.run_path(run_id)}/{part}")

    def write(self, run_id: str, part: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self.run_path(run_id)}/{part}")
        return self.read(run_id, part)

    def has(self, run_id: str, part: str) -> bool:
        return self.fs.exists(f"{self.run_path(run_id)}/{part}")


# ---------------------------------------------------------------- row digests

def keyed_digests(name: str, df: DataFrame, key: str | None = "id") -> DataFrame:
    """(table_name, key, row_md5) for every row; key NULL for keyless tables."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(F.lit(name).alias("table_name"), k.alias("key"), row_md5(df).alias("row_md5"))


def schema_digests(schema: Mapping[str, DataFrame], keyed_tables: tuple[str, ...] = KEYED_TABLES
                   ) -> DataFrame:
    frames = [keyed_digests(n, df, "id" if n in keyed_tables else None)
              for n, df in sorted(schema.items())]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fingerprints_from_digests(spark: SparkSession, digests: DataFrame, names: list[str]) -> DataFrame:
    """(table_name, row_count, checksum) from stored row digests; tables with no rows kept."""
    parts = digests.groupBy("table_name").agg(*conditional_checksum_parts(
        F.col("row_md5"), F.lit(True), ""))
    listed = spark.createDataFrame([(n,) for n in names], "table_name string")
    return (listed.join(parts, "table_name", "left")
            .select("table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count"),
                    checksum_from_parts(F.col("n"), F.col("s1"), F.col("s2")).alias("checksum")))


def diff_digests(pre: DataFrame, post: DataFrame) -> DataFrame:
    """(table_name, key, pre_md5, post_md5, change) for keys whose row multisets differ."""
    u = (pre.select("table_name", "key", "row_md5", F.lit(True).alias("is_pre"))
         .unionByName(post.select("table_name", "key", "row_md5", F.lit(False).alias("is_pre"))))
    g = u.groupBy("table_name", "key").agg(
        *conditional_checksum_parts(F.col("row_md5"), F.col("is_pre"), "a_"),
        *conditional_checksum_parts(F.col("row_md5"), ~F.col("is_pre"), "b_"))
    a = checksum_from_parts(F.col("a_n"), F.col("a_s1"), F.col("a_s2"))
    b = checksum_from_parts(F.col("b_n"), F.col("b_s1"), F.col("b_s2"))
    out = g.select("table_name", "key", a.alias("pre_md5"), b.alias("post_md5"))
    change = (F.when(F.col("pre_md5").isNull(), F.lit("added"))
               .when(F.col("post_md5").isNull(), F.lit("removed"))
               .otherwise(F.lit("changed")))
    return out.filter(~F.col("pre_md5").eqNullSafe(F.col("post_md5"))).withColumn("change", change)


def keyed_pairs(pre: Mapping[str, DataFrame], post: Mapping[str, DataFrame]) -> list[str]:
    return [n for n in KEYED_TABLES if n in pre or n in post]


def row_diff(pre: Mapping[str, DataFrame], post: Mapping[str, DataFrame]) -> DataFrame:
    """Rows added, removed or changed per keyed table and id."""
    names = keyed_pairs(pre, post)
    a = schema_digests({n: pre[n] for n in names if n in pre})
    b = schema_digests({n: post[n] for n in names if n in post})
    return diff_digests(a, b)


# ---------------------------------------------------------------- runs

def take_pre_snapshot(spark: SparkSession, store: SnapshotStore, schema: Mapping[str, DataFrame],
                      with_row_digests: bool = False) -> tuple[str, DataFrame]:
    """Fingerprint the schema, store it and commit it as the open snapshot.

    With ``with_row_digests`` the row digests are stored first and the
    fingerprints derived from them, so both describe the same read.
    """
    run_id = store.new_run()
    if with_row_digests:
        digests = store.write(run_id, "row_digests", schema_digests(schema))
        fp = fingerprints_from_digests(spark, digests, sorted(schema))
    else:
        fp = fingerprint_schema(spark, schema)
    stored = store.write(run_id, "pre", fp.select(
        "table_name", F.col("row_count").alias("premig_cnt"), F.col("checksum").alias("pre_md5")))
    store.commit(run_id)
    return run_id, stored


def post_report(spark: SparkSession, store: SnapshotStore, schema: Mapping[str, DataFrame],
                report_path: str) -> DataFrame:
    """Merge post fingerprints into the open snapshot, write the report CSV, then close."""
    run_id = store.open_run()
    if run_id is None:
        raise NoOpenSnapshot("no open pre-migration snapshot; run the pre-migration step first")
    pre = store.read(run_id, "pre").select(
        "table_name", F.col("premig_cnt").alias("row_count"), F.col("pre_md5").alias("checksum"))
    merged = store.write(run_id, "merged", snapshot_upsert(pre, fingerprint_schema(spark, schema)))
    report = reconcile_report(merged)
    write_single_csv(report, report_path)
    store.close(run_id)
    return report


def reconcile_run(spark: SparkSession, store: SnapshotStore, schema: Mapping[str, DataFrame],
                  report_path: str) -> DataFrame:
    """Pre run when no snapshot is open (returns no rows), else post run (returns the report)."""
    if store.open_run() is None:
        take_pre_snapshot(spark, store, schema)
        return spark.createDataFrame([], REPORT_DDL)
    return post_report(spark, store, schema, report_path)


def row_diff_from_digests(spark: SparkSession, store: SnapshotStore, run_id: str,
                          post: Mapping[str, DataFrame]) -> DataFrame:
    """Compare the post tables with the row digests stored at pre-snapshot time."""
    stored = store.read(run_id, "row_digests").filter(F.col("table_name").isin(list(KEYED_TABLES)))
    names = [n for n in KEYED_TABLES if n in post]
    fresh = schema_digests({n: post[n] for n in names})
    return store.write(run_id, "row_diff", diff_digests(stored, fresh))


# ---------------------------------------------------------------- finer comparisons

def keyless_row_diff(pre: DataFrame, post: DataFrame) -> DataFrame:
    """Distinct rows (NULL equal to NULL) whose occurrence counts differ: + pre_count, post_count."""
    cols = [F.col(f"`{c}`") for c in pre.columns]
    u = (pre.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
         .unionByName(post.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    g = u.groupBy(*cols).agg(F.sum("_a").cast("bigint").alias("pre_count"),
                             F.sum("_b").cast("bigint").alias("post_count"))
    return g.filter(F.col("pre_count") != F.col("post_count"))


def changed_key_ranges(pre: DataFrame, post: DataFrame, width: int = 100_000) -> DataFrame:
    """(range_lo, pre_rows, post_rows) for key ranges whose row multisets differ."""
    def side(df: DataFrame, is_pre: bool) -> DataFrame:
        lo = numeric_key("id") - F.pmod(numeric_key("id"), F.lit(width))
        return df.select(lo.alias("range_lo"), row_md5(df).alias("row_md5"),
                         F.lit(is_pre).alias("is_pre"))
    u = side(pre, True).unionByName(side(post, False))
    g = u.groupBy("range_lo").agg(
        *conditional_checksum_parts(F.col("row_md5"), F.col("is_pre"), "a_"),
        *conditional_checksum_parts(F.col("row_md5"), ~F.col("is_pre"), "b_"))
    a = checksum_from_parts(F.col("a_n"), F.col("a_s1"), F.col("a_s2"))
    b = checksum_from_parts(F.col("b_n"), F.col("b_s1"), F.col("b_s2"))
    return (g.filter(~a.eqNullSafe(b))
            .select("range_lo", F.col("a_n").cast("bigint").alias("pre_rows"),
                    F.col("b_n").cast("bigint").alias("post_rows")))


def changed_columns(pre: Mapping[str, DataFrame], post: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, key, column_name) for ids with one row per side whose values differ."""
    frames = []
    for name in KEYED_TABLES:
        if name not in pre or name not in post:
            continue
        a, b = pre[name], post[name]
        columns = [c for c in a.columns if c in b.columns]
        only = [c for c in a.columns if c not in b.columns] + [c for c in b.columns if c not in a.columns]

        def single(df: DataFrame, tag: str) -> DataFrame:
            return (df.groupBy(F.col("id").alias(f"{tag}_id"))
                    .agg(F.count(F.lit(1)).alias(f"{tag}_n"),
                         F.first(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias(tag))
                    .filter(F.col(f"{tag}_n") == 1))
        j = single(a, "a").join(single(b, "b"), F.col("a_id") == F.col("b_id"), "inner")
        differing = [F.when(~F.col(f"a.`{c}`").eqNullSafe(F.col(f"b.`{c}`")), F.lit(c)) for c in columns]
        differing += [F.lit(c) for c in only]
        names = F.filter(F.array(*differing), lambda x: x.isNotNull())
        frames.append(j.select(F.lit(name).alias("table_name"), F.col("a_id").alias("key"),
                               F.explode(names).alias("column_name")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode normalisation form NFC, NULL kept."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def _normalised(df: DataFrame) -> DataFrame:
    return df.select(*[nfc(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def unicode_only_changes(pre: Mapping[str, DataFrame], post: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, key) for 'changed' ids whose rows match once all text is NFC-normalised.

    Only the rows of changed ids are normalised (Arrow-batched), after a
    semi-join on the row-level difference.
    """
    changed = materialize(
        row_diff(pre, post).filter(F.col("change") == "changed").select("table_name", "key"), "changed")
    names = keyed_pairs(pre, post)

    def side(schema: Mapping[str, DataFrame]) -> DataFrame:
        frames = []
        for n in names:
            if n not in schema:
                continue
            ids = changed.filter(F.col("table_name") == n).select(F.col("key").alias("id"))
            rows = schema[n].join(ids, "id", "left_semi")
            # The key is the id as stored: an id in decomposed form keeps its own key.
            normal = _normalised(rows.withColumn("_key", F.encode("id", "UTF-8")))
            frames.append(normal.select(F.lit(n).alias("table_name"), F.decode("_key", "UTF-8").alias("key"),
                                        row_md5(normal, rows.columns).alias("row_md5")))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    still = diff_digests(side(pre), side(post)).select("table_name", "key")
    return changed.join(still, ["table_name", "key"], "left_anti")


def empty_text_as_null(df: DataFrame) -> DataFrame:
    """Every empty text value becomes NULL; text of spaces stays."""
    return df.select(*[F.when(F.col(f"`{f.name}`") == F.lit(""), F.lit(None).cast("string"))
                       .otherwise(F.col(f"`{f.name}`")).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def reconcile_empty_as_null(spark: SparkSession, pre: Mapping[str, DataFrame],
                            post: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, status, changed_rows) after treating empty text as NULL on both sides."""
    a = {n: empty_text_as_null(df) for n, df in pre.items()}
    b = {n: empty_text_as_null(df) for n, df in post.items()}
    merged = snapshot_upsert(fingerprint_schema(spark, a), fingerprint_schema(spark, b))
    status = table_change_status(merged)
    counts = []
    for n in sorted(set(a) & set(b)):
        if n in KEYED_TABLES:
            diff = diff_digests(keyed_digests(n, a[n]), keyed_digests(n, b[n]))
        else:
            diff = keyless_row_diff(a[n], b[n])
        counts.append(diff.agg(F.count(F.lit(1)).cast("bigint").alias("changed_rows"))
                      .select(F.lit(n).alias("c_name"), "changed_rows"))
    if counts:
        changed = counts[0]
        for f in counts[1:]:
            changed = changed.unionByName(f)
        status = status.join(changed, status.table_name == changed.c_name, "left")
    else:
        status = status.withColumn("changed_rows", F.lit(None).cast("bigint"))
    return status.select("table_name", "status",
                         F.when(F.col("status").isin("new", "dropped"), F.lit(0).cast("bigint"))
                         .otherwise(F.coalesce("changed_rows", F.lit(0).cast("bigint")))
                         .alias("changed_rows"))


def sampled_row_diff_rate(pre: Mapping[str, DataFrame], post: Mapping[str, DataFrame],
                          rate: float = 0.1, seed: str = "trackport") -> DataFrame:
    """(table_name, approx_changed_share, sampled_ids) from a hash sample of ids; the share of none is NULL.

    An id is sampled when a hash of the id (and a seed) falls below ``rate``, so
    both sides keep the same ids and every row of a sampled id; the filter runs
    before the comparison's shuffle. The error shrinks with the sampled ids: a
    caller with small tables should pass a higher rate.
    """
    buckets = 1 << 24
    chosen = (F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(buckets))
              < F.lit(int(round(rate * buckets))))
    names = keyed_pairs(pre, post)
    a = _union_all([keyed_digests(n, pre[n].filter(chosen)) for n in names if n in pre])
    b = _union_all([keyed_digests(n, post[n].filter(chosen)) for n in names if n in post])
    changed = diff_digests(a, b).groupBy("table_name").agg(F.count(F.lit(1)).alias("changed"))
    ids = (a.select("table_name", "key").unionByName(b.select("table_name", "key")).distinct()
           .groupBy("table_name").agg(F.count(F.lit(1)).alias("sampled_ids")))
    listed = a.sparkSession.createDataFrame([(n,) for n in names], "table_name string")
    return (listed.join(ids, "table_name", "left").join(changed, "table_name", "left")
            .select("table_name",
                    (F.coalesce("changed", F.lit(0)) / F.col("sampled_ids")).cast("double")
                    .alias("approx_changed_share"),
                    F.coalesce("sampled_ids", F.lit(0)).cast("bigint").alias("sampled_ids")))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def migration_marker_state(migration_log: DataFrame, marker: str = MARKER_LOG_ID) -> DataFrame:
    """(n_markers, last_marked_at, phase): how a log-based tool would read the run phase."""
    marks = migration_log.filter(F.col("id") == F.lit(marker))
    return marks.agg(F.count(F.lit(1)).cast("bigint").alias("n_markers"),
                     F.max("logged_at").alias("last_marked_at")).select(
        "n_markers", "last_marked_at",
        F.when(F.col("n_markers") == 1, F.lit("post")).otherwise(F.lit("pre")).alias("phase"))
