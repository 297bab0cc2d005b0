"""Table fingerprints: exact row counts and order-free checksums for a whole schema.

Each table is read once. The row digests of all tables of a schema are
unioned and aggregated by table name (see ``functions.digest`` for the
checksum), combined partially on every scan task, so the whole schema costs
one scan per table and one tiny shuffle. Empty tables keep their row through a
join with the listed table names.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackport.functions.digest import checksum_from_parts, checksum_parts, row_md5

FINGERPRINT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("checksum", T.StringType()),
])


def table_fingerprint(name: str, df: DataFrame) -> DataFrame:
    """(table_name, row_count, checksum) of one table in a single pass."""
    parts = df.select(row_md5(df).alias("d")).agg(*checksum_parts(F.col("d")))
    return parts.select(
        F.lit(name).alias("table_name"),
        F.col("n").cast("bigint").alias("row_count"),
        checksum_from_parts(F.col("n"), F.col("s1"), F.col("s2")).alias("checksum"))


def _union(spark: SparkSession, frames: list[DataFrame], schema: T.StructType | str) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fingerprint_schema(spark: SparkSession, schema: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, checksum) for every table of a schema.

    All tables' row digests are unioned and aggregated by table name in one
    pass: each scan task combines its rows into one partial row per table, so
    the single shuffle carries a handful of rows whatever the table sizes. A
    join with the listed names keeps tables that have no rows.
    """
    return fingerprint_digests(spark, _digest_union(schema), sorted(schema))


def _digest_union(schema: Mapping[str, DataFrame]) -> DataFrame | None:
    frames = [df.select(F.lit(name).alias("table_name"), row_md5(df).alias("row_md5"))
              for name, df in sorted(schema.items())]
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fingerprint_digests(spark: SparkSession, digests: DataFrame | None, names: list[str]) -> DataFrame:
    """(table_name, row_count, checksum) from (table_name, row_md5) rows; listed tables kept."""
    listed = spark.createDataFrame([(n,) for n in names], "table_name string")
    if digests is None:
        return listed.select("table_name", F.lit(0).cast("bigint").alias("row_count"),
                             F.lit(None).cast("string").alias("checksum"))
    parts = digests.groupBy(F.col("table_name").alias("p_name")).agg(*checksum_parts(F.col("row_md5")))
    return (listed.join(parts, listed.table_name == parts.p_name, "left")
            .select("table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count"),
                    checksum_from_parts(F.col("n"), F.col("s1"), F.col("s2")).alias("checksum")))


def fingerprint_sides(spark: SparkSession, pre: Mapping[str, DataFrame],
                      post: Mapping[str, DataFrame]) -> DataFrame:
    """(side, table_name, row_count, checksum) for the pre and post schemas, in one pass."""
    both = {f"pre\t{n}": df for n, df in pre.items()}
    both.update({f"post\t{n}": df for n, df in post.items()})
    fp = fingerprint_schema(spark, both)
    side_name = F.split(F.col("table_name"), "\t")
    return fp.select(side_name[0].alias("side"), side_name[1].alias("table_name"), "row_count", "checksum")


def table_row_counts(spark: SparkSession, pre: Mapping[str, DataFrame],
                     post: Mapping[str, DataFrame]) -> DataFrame:
    """(side, table_name, row_count): the cheap first check, counting only (no column is read)."""
    frames, listed = [], []
    for side, schema in (("pre", pre), ("post", post)):
        for name, df in sorted(schema.items()):
            frames.append(df.select(F.lit(side).alias("side"), F.lit(name).alias("table_name")))
            listed.append((side, name))
    names = spark.createDataFrame(listed, "side string, table_name string")
    if not frames:
        return names.withColumn("row_count", F.lit(0).cast("bigint"))
    counts = _union(spark, frames, "side string, table_name string").groupBy(
        F.col("side").alias("c_side"), F.col("table_name").alias("c_name")).agg(
        F.count(F.lit(1)).alias("c"))
    return (names.join(counts, (names.side == counts.c_side) & (names.table_name == counts.c_name), "left")
            .select("side", "table_name", F.coalesce("c", F.lit(0)).cast("bigint").alias("row_count")))


def duplicate_row_counts(spark: SparkSession, pre: Mapping[str, DataFrame],
                         post: Mapping[str, DataFrame]) -> DataFrame:
    """(side, table_name, row_count, distinct_rows, repeated_rows) per table.

    Rows are compared through their row digest (the row text is unambiguous, so
    equal digests mean equal rows, NULL equal to NULL, up to MD5 collisions).
    All tables go through one pipeline: copies of a row collapse in the map-side
    partial count before the shuffle, however many copies there are.
    """
    frames, listed = [], []
    for side, schema in (("pre", pre), ("post", post)):
        for name, df in sorted(schema.items()):
            frames.append(df.select(F.lit(side).alias("side"), F.lit(name).alias("table_name"),
                                    row_md5(df).alias("row_md5")))
            listed.append((side, name))
    names = spark.createDataFrame(listed, "side string, table_name string")
    rows = _union(spark, frames, "side string, table_name string, row_md5 string")
    per_row = rows.groupBy("side", "table_name", "row_md5").agg(F.count(F.lit(1)).alias("c"))
    per_table = per_row.groupBy(F.col("side").alias("c_side"), F.col("table_name").alias("c_name")).agg(
        F.sum("c").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
    j = names.join(per_table, (names.side == per_table.c_side) & (names.table_name == per_table.c_name), "left")
    total = F.coalesce("row_count", F.lit(0)).cast("bigint")
    distinct = F.coalesce("distinct_rows", F.lit(0)).cast("bigint")
    return j.select("side", "table_name", total.alias("row_count"), distinct.alias("distinct_rows"),
                    (total - distinct).alias("repeated_rows"))


def schema_column_diff(spark: SparkSession, pre: Mapping[str, DataFrame],
                       post: Mapping[str, DataFrame]) -> DataFrame:
    """Columns missing on one side or typed differently: (table_name, column_name, pre_type, post_type).

    Reads only the tables' schemas (file footers), no rows.
    """
    rows = []
    for name in sorted(set(pre) | set(post)):
        a = {f.name: f.dataType.simpleString() for f in pre[name].schema.fields} if name in pre else {}
        b = {f.name: f.dataType.simpleString() for f in post[name].schema.fields} if name in post else {}
        for column in sorted(set(a) | set(b)):
            if a.get(column) != b.get(column):
                rows.append((name, column, a.get(column), b.get(column)))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, pre_type string, post_type string")
