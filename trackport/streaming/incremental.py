"""Incrementally maintained results over tables that arrive as streams.

Each job reads a table with Structured Streaming. Counts and checksums keep a
keyed aggregation in Spark's state store and emit the changed keys of every
micro-batch (update mode); link lists append their new entries (append mode). A ``foreachBatch`` sink writes each batch's rows to
``<store>/batch=<id>``, overwriting that folder if the batch is replayed, so a
restart from the checkpoint never counts a row twice. The current result is, per
key, the row of the latest batch that touched it; it is read back as an
ordinary DataFrame with ``current_result``.

No watermark is used: late rows are counted in their own day however late.
The state holds one small row per (day, type) for the daily counts and per
table for the checksums. Link lists keep no state: each batch appends its list
entries, and the lists are built when read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackport.functions.digest import checksum_from_parts, checksum_parts, row_md5
from trackport.functions.expressions import (
    ASSOCIATION_LINK,
    DEPENDENCY_LINK,
    is_false,
    is_true,
)
from trackport.sinks.fs import FileStore
from trackport.sources.tables import DECLARED_SCHEMAS, table_path


def stream_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream of its Parquet files, oldest first.

    A table stored as one file is picked out of ``root`` by name; a table stored
    as a folder of files streams that folder.
    """
    base = name[4:] if name.startswith("mig_") else name
    schema = schema or DECLARED_SCHEMAS[base]
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    fs = FileStore(spark, path)
    if fs.exists(path) and fs.is_dir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_to_store(updates: DataFrame, store_dir: str, checkpoint_location: str,
                 available_now: bool = True, output_mode: str = "update"):
    """Run a stream into ``store_dir``, one folder per micro-batch; returns the StreamingQuery.

    ``output_mode`` is ``update`` for a keyed aggregation (each batch holds the
    changed keys) or ``append`` for rows that are only ever added. With
    ``available_now`` the query processes what is there and stops (the call
    waits for it); otherwise it keeps running and the caller manages it.
    """
    def save(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{store_dir.rstrip('/')}/batch={batch_id}"))

    writer = (updates.writeStream.outputMode(output_mode).foreachBatch(save)
              .option("checkpointLocation", checkpoint_location))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_result(spark: SparkSession, store_dir: str, keys: Sequence[str],
                   values: Sequence[str], empty_ddl: str) -> DataFrame:
    """Per key, the values from the latest batch that emitted it (``empty_ddl`` before any batch)."""
    if not FileStore(spark, store_dir).list(store_dir):
        return spark.createDataFrame([], empty_ddl)
    rows = spark.read.option("basePath", store_dir).parquet(f"{store_dir.rstrip('/')}/batch=*")
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col("_batch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])


# ---------------------------------------------------------------- aggregations


def daily_link_counts(links: DataFrame) -> DataFrame:
    """(day, liaison_type_name, n_rows, n_live) as a streaming aggregation."""
    return links.groupBy(F.to_date("date_created").alias("day"), "liaison_type_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(is_false("is_deleted"), 1)).alias("n_live"))


def daily_article_changes(articles: DataFrame, folder: DataFrame) -> DataFrame:
    """(day, mission_id, n_changes, n_deleted): header changes joined to static folders."""
    folders = folder.select(F.col("id").alias("f_id"), "mission_id")
    joined = articles.join(folders, articles.folder_id == folders.f_id, "left")
    return joined.groupBy(F.to_date("date_last_modified").alias("day"), "mission_id").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count(F.when(is_true("is_deleted"), 1)).alias("n_deleted"))


def link_list_entries(links: DataFrame) -> DataFrame:
    """(id, kind, other) entries of successor, predecessor and association lists."""
    live = is_false("is_deleted")
    dep = (F.col("liaison_type_name") == F.lit(DEPENDENCY_LINK)) & live
    assoc = (F.col("liaison_type_name") == F.lit(ASSOCIATION_LINK)) & live

    def entry(cond: Column, id_col: str, kind: str, other: str) -> Column:
        return F.when(cond, F.struct(F.col(id_col).alias("id"), F.lit(kind).alias("kind"),
                                     F.col(other).alias("other")))
    entries = F.array(
        entry(dep, "origin_id", "successors", "target_id"),
        entry(dep, "target_id", "predecessors", "origin_id"),
        entry(assoc, "origin_id", "associations", "target_id"),
        entry(assoc, "target_id", "associations", "origin_id"))
    return (links.filter(dep | assoc).select(F.explode(entries).alias("e"))
            .filter(F.col("e").isNotNull()).select("e.id", "e.kind", "e.other"))




def running_fingerprints(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, n, s1, s2) per table: checksum parts of every row read so far."""
    digests = None
    for name, df in sorted(tables.items()):
        d = df.select(F.lit(name).alias("table_name"), row_md5(df).alias("d"))
        digests = d if digests is None else digests.unionByName(d)
    return digests.groupBy("table_name").agg(*checksum_parts(F.col("d")))


# ---------------------------------------------------------------- finished results


def daily_link_counts_result(spark: SparkSession, store_dir: str) -> DataFrame:
    return current_result(spark, store_dir, ["day", "liaison_type_name"], ["n_rows", "n_live"],
                          "day date, liaison_type_name string, n_rows bigint, n_live bigint")


def daily_article_changes_result(spark: SparkSession, store_dir: str) -> DataFrame:
    return current_result(spark, store_dir, ["day", "mission_id"], ["n_changes", "n_deleted"],
                          "day date, mission_id string, n_changes bigint, n_deleted bigint")


def link_lists_result(spark: SparkSession, store_dir: str) -> DataFrame:
    """(id, kind, list) from every list entry stored so far.

    Entries are stored append-only (no state), so a hub id that gains links in
    every batch costs each batch only its new entries; the lists are built on
    reading, combined map-side before the shuffle.
    """
    if not FileStore(spark, store_dir).list(store_dir):
        return spark.createDataFrame([], "id string, kind string, list string")
    entries = spark.read.option("basePath", store_dir).parquet(f"{store_dir.rstrip('/')}/batch=*")
    return (entries.groupBy("id", "kind")
            .agg(F.array_join(F.array_sort(F.collect_list("other")), ",").alias("list")))


def fingerprint_result(spark: SparkSession, store_dir: str, names: Sequence[str]) -> DataFrame:
    """(table_name, row_count, checksum) of each named table, one without rows so far included."""
    raw = current_result(spark, store_dir, ["table_name"], ["n", "s1", "s2"],
                         "table_name string, n bigint, s1 decimal(38,0), s2 decimal(38,0)")
    listed = spark.createDataFrame([(name,) for name in names], "table_name string")
    return listed.join(raw, "table_name", "left").select(
        "table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count"),
        checksum_from_parts(F.col("n"), F.col("s1"), F.col("s2")).alias("checksum"))
