"""Putting data back: links out of export files, and rows that a migration lost or loaded twice."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from trackport.functions.expressions import ASSOCIATION_LINK, DEPENDENCY_LINK
from trackport.sources.catalog import KEYED_TABLES


def restore_links(rows: DataFrame) -> DataFrame:
    """(liaison_type_name, origin_id, target_id, n_links) from the lists in export rows.

    A dependency stands in its origin's successors and its target's predecessors, an
    association in both ends' associations. One end may be missing from the files,
    so each end's entries are counted and the fuller end decides. An association has
    the smaller id as its origin; one of an assignment with itself is listed twice.

    Repeated entries are counted within their list, and of an assignment's several
    rows the highest count is taken. So rows need not be brought together by
    assignment first, and only the links themselves are shuffled.
    """
    lists = {"assignment_successor": (DEPENDENCY_LINK, True), "assignment_predecessor": (DEPENDENCY_LINK, False),
             "assignment_associations": (ASSOCIATION_LINK, None)}
    each = rows.select("assignment_id", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(first).cast("boolean").alias("first"), F.col(column).alias("text"))
        for column, (kind, first) in lists.items()])).alias("list")).where("list.text IS NOT NULL")
    ends = each.select("assignment_id", "list.kind", "list.first",
                       F.explode(_counted(F.split("list.text", ","))).alias("entry"))
    # Whether the list belongs to the link's origin.
    first = F.coalesce(F.col("first"), F.col("assignment_id") <= F.col("entry.other"))
    counted = ends.select(
        F.col("kind").alias("liaison_type_name"),
        F.when(first, F.col("assignment_id")).otherwise(F.col("entry.other")).alias("origin_id"),
        F.when(first, F.col("entry.other")).otherwise(F.col("assignment_id")).alias("target_id"), "entry.n")
    to_itself = (F.col("liaison_type_name") == ASSOCIATION_LINK) & (F.col("origin_id") == F.col("target_id"))
    return (counted.groupBy("liaison_type_name", "origin_id", "target_id").agg(F.max("n").alias("_n"))
            .select("liaison_type_name", "origin_id", "target_id",
                    F.when(to_itself, F.expr("_n div 2")).otherwise(F.col("_n")).cast("bigint").alias("n_links")))


def _counted(entries: Column) -> Column:
    """The different texts of an array, each as (other, n) with the number of times it is there."""
    def runs(values: Column) -> Column:
        # Sorted, equal texts stand side by side: each run lasts until the next one starts.
        starts = F.filter(F.sequence(F.lit(0), F.size(values) - 1),
                          lambda i: (i == 0) | (F.get(values, i) != F.get(values, i - 1)))
        return _with(starts, lambda at: F.transform(at, lambda i, k: F.struct(
            F.get(values, i).alias("other"), (F.coalesce(F.get(at, k + 1), F.size(values)) - i).alias("n"))))

    return _with(F.sort_array(entries), runs)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repair_tables(pre: Mapping[str, DataFrame], post: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write a corrected copy of each migrated table to ``<out_dir>/<name>.parquet``.

    In tables with an id, exact copies of a row are kept once and rows whose id is
    gone are put back. Links have no id: one is known by all its columns but
    is_deleted, and as many are put back as there are fewer than before. All other
    migrated rows stay as they are. Returns (table_name, restored, copies_dropped,
    row_count).
    """
    counts = []
    for name in sorted(set(pre) & set(post)):
        kept, lost = (_repaired_keyed if name in KEYED_TABLES else _repaired_links)(pre[name], post[name])
        found = Observation(f"repair_{name}")
        (kept.withColumn("_back", F.lit(0)).unionByName(lost.withColumns({"_copies": F.lit(1), "_back": F.lit(1)}))
         .observe(found, F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("_back"), F.lit(0)).alias("restored"),
                  F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("dropped"))
         .select(*post[name].columns).write.parquet(f"{out_dir.rstrip('/')}/{name}.parquet"))
        counts.append((name, found.get["restored"], found.get["dropped"], found.get["rows"]))
    spark = next(iter(post.values())).sparkSession
    return spark.createDataFrame(counts, "table_name string, restored bigint, copies_dropped bigint, row_count bigint")


def _repaired_keyed(pre: DataFrame, post: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct migrated rows with their number of copies, and the old rows whose id is gone."""
    kept = post.groupBy(*post.columns).agg(F.count(F.lit(1)).alias("_copies"))
    ids = post.select(F.col("id").alias("_id"))
    return kept, pre.join(ids, F.col("id").eqNullSafe(F.col("_id")), "left_anti").select(*post.columns)


def _repaired_links(pre: DataFrame, post: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All migrated links, and as many old rows of each link as are missing.

    Each side's rows of a link are counted by flag in one aggregation. Rows come back
    with the flags of which the migrated table has too few.
    """
    link = [c for c in post.columns if c != "is_deleted"]
    sides = pre.select(*post.columns, F.lit(1).alias("_sign")).unionByName(post.withColumn("_sign", F.lit(-1)))
    flags = {"yes": F.lit(True), "no": F.lit(False), "unknown": F.lit(None).cast("boolean")}
    lacking = sides.groupBy(*link).agg(F.sum("_sign").alias("_left"), *[
        F.coalesce(F.sum(F.when(F.col("is_deleted").eqNullSafe(flag), F.col("_sign"))), F.lit(0)).alias(name)
        for name, flag in flags.items()]).where("_left > 0")
    back = []
    for name, flag in flags.items():
        taken = F.least("_left", F.greatest(name, F.lit(0))).cast("int")
        lacking = lacking.withColumn(f"_{name}", taken).withColumn("_left", F.col("_left") - F.col(f"_{name}"))
        back.append(F.array_repeat(flag, F.col(f"_{name}")))
    return (post.withColumn("_copies", F.lit(1)),
            lacking.select(*link, F.explode(F.concat(*back)).alias("is_deleted")))
