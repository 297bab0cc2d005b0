"""Keeping an export folder up to date: only files whose rows changed are written again.

The digests of a file's old rows are added up and those of its new rows taken off,
all in one aggregation. A file of which nothing is left over is not touched. Old files are never deleted: replaced ones and those that are no longer
produced move to a subfolder that readers skip.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackport.functions.digest import digest_half
from trackport.operators.chunking import DEFAULT_MAX_ROWS, assign_files, file_plan, mission_stats
from trackport.operators.joins import broadcast_if_small
from trackport.plans.export import EXPORT_COLUMNS, EXPORT_LABELS, OUTPUT_COLUMNS, export_rows
from trackport.plans.files import file_lines, file_order
from trackport.session import materialize
from trackport.sinks.csv_files import RENAME_THREADS, csv_line, write_named_files
from trackport.sinks.fs import FileStore
from trackport.sources.export_files import read_export_files
from trackport.sources.tables import Tracker


def distinct_rows(t: Tracker) -> Tracker:
    """The tables with exact copies of rows counted once, links aside: they may repeat.

    Copies share their id, so rows are brought together by id, as joins need them next.
    """
    once = [table.repartition("id").distinct() for table in (t.assignment, t.article)]
    return Tracker(*once, t.folder.distinct(), t.user_info.distinct(), t.liaison)


def compare_files(old: DataFrame, new: DataFrame, present: DataFrame, planned: DataFrame) -> DataFrame:
    """(file_name, pre_rows, post_rows, action) for every file there is or should be.

    ``old`` and ``new`` are text rows with their file_name, ``present`` and ``planned``
    the names of all files, those without rows included.
    """
    line = csv_line([F.col(c) for c in EXPORT_COLUMNS])
    digests = [rows.select("file_name", F.md5(line).alias("row_md5"), F.lit(sign).alias("sign"))
               for rows, sign in ((old, 1), (new, -1))]
    halves = {f"left_{i}": digest_half(F.col("row_md5"), start) for i, start in ((1, 1), (2, 17))}
    sums = digests[0].unionByName(digests[1]).groupBy("file_name").agg(
        F.count_if(F.col("sign") > 0).alias("a_n"), F.count_if(F.col("sign") < 0).alias("b_n"),
        *[F.sum(F.when(F.col("sign") > 0, half).otherwise(-half)).alias(name) for name, half in halves.items()])
    # Without rows on either side there are no sums.
    same = F.coalesce((F.col("a_n") == F.col("b_n")) & (F.col("left_1") == 0) & (F.col("left_2") == 0), F.lit(True))
    action = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(same, "kept").otherwise("replaced"))

    def rows_of(there: str, n: str):
        return F.when(F.col(there), F.coalesce(n, F.lit(0)).cast("bigint"))

    return (present.withColumn("_old", F.lit(True)).join(planned.withColumn("_new", F.lit(True)), "file_name", "full")
            .join(sums, "file_name", "left")
            .select("file_name", rows_of("_old", "a_n").alias("pre_rows"), rows_of("_new", "b_n").alias("post_rows"),
                    action.alias("action")))


def refresh_export_files(t: Tracker, folder: str, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Bring the folder that ``export_csv_files`` wrote in line with the tables; return what was done to each file.

    action is 'added', 'removed', 'kept' (the same rows in any order) or 'replaced'.
    Old versions go to ``<folder>/_previous-<run>``, rows without a mission to
    ``<folder>/_quarantine-<run>``. A run that stops half-way can be repeated: it
    finds the files already written unchanged and goes on with the others.
    """
    t = distinct_rows(t)
    spark, folder, run = t.assignment.sparkSession, folder.rstrip("/"), uuid.uuid4().hex
    fs = FileStore(spark, folder)
    rows, stats = materialize(export_rows(t), "export"), materialize(mission_stats(t), "stats")
    assigned = assign_files(rows, stats, max_rows)
    new = assigned.select("file_name", *[F.col(c).cast("string").alias(c) for c in EXPORT_COLUMNS])
    names = [(path.rsplit("/", 1)[-1],) for path in fs.list(folder) if path.endswith(".csv")]
    present = spark.createDataFrame([name for name in names if name[0][0] not in "._"], "file_name string")
    status = materialize(compare_files(read_export_files(spark, folder), new, present,
                                       file_plan(stats, max_rows).select("file_name")), "status")

    aside = f"{folder}/_previous-{run}"
    fs.mkdirs(aside)
    due = broadcast_if_small(status.where("action IN ('added', 'replaced')").select("file_name"))
    write_named_files(file_lines(assigned.join(due, "file_name", "left_semi"), due, EXPORT_LABELS), folder,
                      [F.col("_kind")] + file_order(), aside=aside)
    gone = [row.file_name for row in status.where("action = 'removed'").select("file_name").toLocalIterator()]
    with ThreadPoolExecutor(max_workers=RENAME_THREADS) as pool:
        list(pool.map(lambda name: fs.replace(f"{folder}/{name}", f"{aside}/{name}"), gone))
    rows.where("mission_id IS NULL").select(*OUTPUT_COLUMNS).write.parquet(f"{folder}/_quarantine-{run}")
    return status
