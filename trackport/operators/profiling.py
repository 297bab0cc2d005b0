"""Data-quality and profiling operators over the tracker tables.

These find the rows that make the export drop, repeat or misname things
(unknown ids, deleted targets, repeated links, bad keys) and the hot keys that
skew list building and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackport.functions.expressions import (
    ASSOCIATION_LINK,
    DEPENDENCY_LINK,
    EXPORT_LINK_TYPES,
    is_false,
    is_true,
    key_problem,
)
from trackport.operators.chunking import DEFAULT_MAX_ROWS, export_manifest, mission_stats
from trackport.operators.hierarchy import subtree_totals
from trackport.operators.joins import broadcast_if_small
from trackport.plans.export import export_rows, live_headers
from trackport.sources.tables import Tracker

LIAISON_COLUMNS = ("origin_id", "target_id", "liaison_type_name", "is_deleted", "date_created")


def link_type_profile(liaison: DataFrame) -> DataFrame:
    """Per (type name, deletion flag): rows, distinct origins and targets, and export use."""
    return (liaison.groupBy("liaison_type_name", "is_deleted").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("origin_id").alias("n_origins"),
        F.count_distinct("target_id").alias("n_targets"))
        .withColumn("used_by_export", F.col("liaison_type_name").isin(list(EXPORT_LINK_TYPES))))


def duplicate_links(liaison: DataFrame) -> DataFrame:
    """Distinct link rows (NULL equal to NULL) stored two or more times, with their count."""
    return (liaison.groupBy(*LIAISON_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= 2))


def dangling_links(liaison: DataFrame, article: DataFrame, user_info: DataFrame) -> DataFrame:
    """Link rows whose origin or target names no article and no user."""
    known = (article.select(F.col("id").alias("k"))
             .unionByName(user_info.select(F.col("id").alias("k"))).distinct())
    o = known.select(F.col("k").alias("o_k"))
    t = known.select(F.col("k").alias("t_k"))
    j = (liaison.join(o, liaison.origin_id == o.o_k, "left")
         .join(t, liaison.target_id == t.t_k, "left"))
    missing = (F.when(F.col("o_k").isNull() & F.col("t_k").isNull(), F.lit("both"))
                .when(F.col("o_k").isNull(), F.lit("origin"))
                .when(F.col("t_k").isNull(), F.lit("target")))
    return (j.select(*LIAISON_COLUMNS, missing.alias("missing_end"))
            .filter(F.col("missing_end").isNotNull()))


def deleted_but_referenced(liaison: DataFrame, article: DataFrame) -> DataFrame:
    """Live dependency/association links with an end on a deleted article."""
    live = liaison.filter(F.col("liaison_type_name").isin(DEPENDENCY_LINK, ASSOCIATION_LINK)
                          & is_false("is_deleted"))
    deleted = article.filter(is_true("is_deleted")).select("id").distinct()
    o = deleted.select(F.col("id").alias("o_d"))
    t = deleted.select(F.col("id").alias("t_d"))
    j = live.join(o, live.origin_id == o.o_d, "left").join(t, live.target_id == t.t_d, "left")
    end = (F.when(F.col("o_d").isNotNull() & F.col("t_d").isNotNull(), F.lit("both"))
            .when(F.col("o_d").isNotNull(), F.lit("origin"))
            .when(F.col("t_d").isNotNull(), F.lit("target")))
    return (j.select("origin_id", "target_id", "liaison_type_name", end.alias("deleted_end"))
            .filter(F.col("deleted_end").isNotNull()))


def invalid_assignment_ids(assignment: DataFrame) -> DataFrame:
    """(id, reason) for ids whose suffix is not ASCII digits or does not fit 64 bits."""
    return (assignment.select("id", key_problem("id").alias("reason"))
            .filter(F.col("reason").isNotNull()))


def link_ends(liaison: DataFrame) -> DataFrame:
    """(id, is_origin) once per end of every live link (a self link counts twice)."""
    live = liaison.filter(is_false("is_deleted"))
    ends = F.explode(F.array(
        F.struct(F.col("origin_id").alias("id"), F.lit(True).alias("is_origin")),
        F.struct(F.col("target_id").alias("id"), F.lit(False).alias("is_origin"))))
    return live.select(ends.alias("e")).select("e.id", "e.is_origin")


def hub_assignments(liaison: DataFrame, k: int = 100) -> DataFrame:
    """Ids ranked by live link count, every id with rank <= k (ties at the boundary kept).

    The k-th largest count comes from a bounded top-k; only ids at or above it
    are kept, and ranks come from the distinct counts among them, so no global
    sort or single-partition window over all ids is needed.
    """
    counts = link_ends(liaison).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count(F.when(F.col("is_origin"), 1)).alias("n_as_origin"),
        F.count(F.when(~F.col("is_origin"), 1)).alias("n_as_target"))
    top = counts.select("n_links").orderBy(F.desc("n_links")).limit(k).collect()
    if not top:
        return counts.select("id", "n_links", F.lit(1).alias("rank"), "n_as_origin", "n_as_target")
    threshold = top[-1]["n_links"]
    kept = counts.filter(F.col("n_links") >= F.lit(threshold))
    levels = kept.groupBy("n_links").agg(F.count(F.lit(1)).alias("c"))
    # At most k distinct counts reach the threshold, so this window is tiny.
    higher = Window.orderBy(F.desc("n_links")).rowsBetween(Window.unboundedPreceding, -1)
    above = levels.select(F.col("n_links").alias("lvl"),
                          F.coalesce(F.sum("c").over(higher), F.lit(0)).alias("more"))
    return (kept.join(broadcast_if_small(above), kept.n_links == above.lvl)
            .select("id", "n_links", (F.col("more") + 1).cast("int").alias("rank"),
                    "n_as_origin", "n_as_target")
            .filter(F.col("rank") <= k))


def approx_distinct_targets(liaison: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per link type over live links: HyperLogLog++ estimate of distinct targets and the exact row count."""
    return (liaison.filter(is_false("is_deleted")).groupBy("liaison_type_name").agg(
        F.approx_count_distinct("target_id", rsd).cast("double").alias("approx_targets"),
        F.count(F.lit(1)).alias("n_rows")))


def frequent_link_origins(liaison: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Origins holding at least ``min_share`` of all link rows, with their share.

    Rows are counted per origin on each task before the shuffle, so a frequent
    origin sends one count per task.
    """
    total = liaison.count()
    counts = liaison.where("origin_id IS NOT NULL").groupBy("origin_id").agg(F.count(F.lit(1)).alias("c"))
    return (counts.where(F.col("c") >= F.lit(min_share * total))
            .select("origin_id", (F.col("c") / F.lit(float(max(total, 1)))).alias("approx_share")))


def mission_export_summary(t: Tracker, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Per mission: live count, export rows, distinct assignments, NULL paths, longest path, files."""
    stats = mission_stats(t)
    rows = export_rows(t)
    agg = rows.groupBy("mission_id").agg(
        F.count(F.lit(1)).alias("export_rows"),
        F.count_distinct("assignment_id").alias("distinct_assignments"),
        F.count(F.when(F.col("folder_hierarchy").isNull(), 1)).alias("null_paths"),
        F.max("path_depth").alias("max_path_levels"))
    files = (export_manifest(rows, stats, max_rows).groupBy("mission_id")
             .agg(F.count(F.lit(1)).alias("files")))
    s = stats.select("mission_id", F.col("n").alias("n_live"))
    a = agg.withColumnRenamed("mission_id", "a_mission")
    f = files.withColumnRenamed("mission_id", "f_mission")
    j = (s.join(a, s.mission_id.eqNullSafe(a.a_mission), "left")
         .join(f, s.mission_id.eqNullSafe(f.f_mission), "left"))
    zero = F.lit(0).cast("bigint")
    return j.select(
        "mission_id", F.col("n_live").cast("bigint"),
        F.coalesce(F.col("export_rows").cast("bigint"), zero).alias("export_rows"),
        F.coalesce(F.col("distinct_assignments").cast("bigint"), zero).alias("distinct_assignments"),
        F.coalesce(F.col("null_paths").cast("bigint"), zero).alias("null_paths"),
        F.coalesce(F.col("max_path_levels"), F.lit(0)).cast("int").alias("max_path_levels"),
        F.when(F.col("mission_id").isNull(), F.lit(None).cast("bigint"))
        .otherwise(F.coalesce(F.col("files").cast("bigint"), zero)).alias("files"))


def folder_subtree_counts(t: Tracker) -> DataFrame:
    """(folder_id, direct, total): live assignments in each folder and in its whole subtree."""
    direct = live_headers(t).groupBy("folder_id").agg(F.count(F.lit(1)).alias("n"))
    return subtree_totals(t.folder, direct)
