"""What a migration changes at the level users see: folder paths and export rows.

Both compare a result computed on the pre-migration tables with the same result
computed on the migrated copies, using the multiset checksums of
``plans.reconcile`` (one shuffle, map-side partial aggregation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackport.functions.digest import row_md5
from trackport.operators.hierarchy import folder_paths
from trackport.plans.export import OUTPUT_COLUMNS, export_assignments
from trackport.plans.reconcile import diff_digests
from trackport.sources.tables import Tracker


def folder_path_changes(pre_folder: DataFrame, post_folder: DataFrame) -> DataFrame:
    """(folder_id, pre_path, post_path, change) for folders whose display path differs.

    change is 'added' or 'removed' for folders on one side only, else 'changed'.
    """
    a = folder_paths(pre_folder).select("folder_id", F.col("path").alias("pre_path"))
    b = folder_paths(post_folder).select(F.col("folder_id").alias("b_id"), F.col("path").alias("post_path"))
    j = a.join(b, a.folder_id == b.b_id, "full")
    change = (F.when(F.col("folder_id").isNull(), F.lit("added"))
               .when(F.col("b_id").isNull(), F.lit("removed"))
               .otherwise(F.lit("changed")))
    return (j.filter(F.col("folder_id").isNull() | F.col("b_id").isNull()
                     | ~F.col("pre_path").eqNullSafe(F.col("post_path")))
            .select(F.coalesce("folder_id", "b_id").alias("folder_id"), "pre_path", "post_path",
                    change.alias("change")))


def _export_digests(t: Tracker) -> DataFrame:
    rows = export_assignments(t)
    return rows.select(F.lit("export").alias("table_name"), F.col("assignment_id").alias("key"),
                       row_md5(rows, list(OUTPUT_COLUMNS)).alias("row_md5"))


def export_diff(pre: Tracker, post: Tracker) -> DataFrame:
    """(assignment_id, pre_rows, post_rows, change): assignments whose export rows differ.

    The export is computed on both sides; an assignment is listed when the
    multisets of its export rows differ, with the number of rows on each side.
    """
    a, b = _export_digests(pre), _export_digests(post)
    diff = diff_digests(a, b).select("key", "change")
    counts = (a.select("key", F.lit(1).alias("p"), F.lit(0).alias("q"))
              .unionByName(b.select("key", F.lit(0).alias("p"), F.lit(1).alias("q")))
              .groupBy("key").agg(F.sum("p").cast("bigint").alias("pre_rows"),
                                  F.sum("q").cast("bigint").alias("post_rows")))
    return (diff.join(counts, "key")
            .select(F.col("key").alias("assignment_id"), "pre_rows", "post_rows", "change"))
