"""Checking migrated tables row by row while they load, against the row digests stored before.

Each arriving row is looked up by table, id and digest, and a streaming
aggregation keeps how often it has come. A row that has come more often than it
was stored is unexpected, and stands as such in the folder of the batch that
brought it. What never came is missing; that is worked out when the result is
read. The state has one entry per distinct row that has arrived.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackport.plans.reconcile import schema_digests
from trackport.streaming.incremental import current_result

ROW = ["table_name", "key", "row_md5"]


def stored_counts(digests: DataFrame) -> DataFrame:
    """(table_name, key, row_md5, n_stored) from stored row digests."""
    return digests.groupBy(*ROW).agg(F.count(F.lit(1)).alias("n_stored"))


def settled_rows(tables: Mapping[str, DataFrame], stored: DataFrame) -> DataFrame:
    """(table_name, key, row_md5, n, n_unexpected) of every distinct row, as the tables stream in.

    n counts its copies so far and n_unexpected those beyond the stored ones.
    """
    arrived = schema_digests(tables)
    known = stored.select(*[F.col(c).alias(f"s_{c}") for c in ROW], "n_stored")
    match = [arrived[c].eqNullSafe(known[f"s_{c}"]) for c in ROW]
    counted = arrived.join(known, match, "left").groupBy(*ROW).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.coalesce("n_stored", F.lit(0))).alias("_stored"))
    return counted.select(*ROW, "n", F.greatest(F.col("n") - F.col("_stored"), F.lit(0)).alias("n_unexpected"))


def row_check_result(spark: SparkSession, store_dir: str, stored: DataFrame) -> DataFrame:
    """(table_name, key, n_unexpected, n_missing) of ids whose rows read so far differ from the stored ones."""
    arrived = current_result(spark, store_dir, ROW, ["n"], "table_name string, key string, row_md5 string, n bigint")
    rows = (arrived.withColumn("n_stored", F.lit(0).cast("bigint"))
            .unionByName(stored.withColumn("n", F.lit(0).cast("bigint")))
            .groupBy(*ROW).agg((F.sum("n") - F.sum("n_stored")).alias("more")))
    return (rows.where("more != 0").groupBy("table_name", "key").agg(
        F.sum(F.greatest(F.col("more"), F.lit(0))).alias("n_unexpected"),
        F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("n_missing")))
