"""Export files: import-ready CSV per mission or key window, and two variant layouts.

* ``export_csv_files``: one file per manifest row, LF line ends, NULL as an
  empty field and empty text as ``""``, rows ordered by the raw creation time
  (NULLs last).
* ``export_fixed_header_csv``: the same files in the second dialect's layout:
  a supplied header bound to values by label, CRLF line ends, NULL and empty
  text both empty. The files are read back with Spark's CSV reader.
* ``export_capped_files``: files that never exceed ``max_rows`` data rows,
  cutting each mission's ordered rows into consecutive files. Positions are
  computed without a per-mission window (which would put the largest mission
  on one task): rows are range-partitioned in file order, each partition counts
  its rows per mission, and small per-partition offsets give every row its
  position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackport.operators.chunking import (
    DEFAULT_MAX_ROWS,
    assign_files,
    export_manifest,
    file_plan,
    mission_stats,
    part_file_name,
)
from trackport.operators.joins import broadcast_if_small
from trackport.plans.export import EXPORT_COLUMNS, EXPORT_LABELS, OUTPUT_COLUMNS, export_rows, label_column
from trackport.session import materialize, release, write_table
from trackport.sources.export_files import READ_BUFFER, in_fewer_tasks, literal_path, read_file_name
from trackport.sinks.csv_files import csv_line, header_line, write_named_files
from trackport.sources.tables import Tracker

# Second-dialect header: the creator's label comes before the created date.
FIXED_HEADER_LABELS = (
    "assignment Id", "Priority", "Title", "Description", "Assigned To", "Status", "Start Date",
    "End Date", "Percent Complete", "Estimated Hours", "assignment Created By", "Created Date",
    "Planned", "Accomplishments", "Issues", "Actual Hours", "assignment Calendar",
    "Folder Hierarchy", "assignment Successor", "assignment Predecessor",
    "assignment Associations",
)


def file_order() -> list:
    """Rows of a file: raw creation time ascending, NULLs last; id and assignee break ties."""
    return [F.asc_nulls_last("estimation_start"), F.asc_nulls_last("assignment_id"),
            F.asc_nulls_last("assigned_to")]


def file_lines(assigned: DataFrame, manifest: DataFrame, labels: Sequence[str],
               empty_as_null: bool = False) -> DataFrame:
    """Header and data lines of every file in ``manifest``, with the columns that order them."""
    columns = [label_column(label) for label in labels]
    unknown = [c for c in columns if c not in EXPORT_COLUMNS]
    if unknown:
        raise ValueError(f"labels name no export column: {unknown}")
    data = assigned.select(
        "file_name", F.lit(1).alias("_kind"), "estimation_start", "assignment_id", "assigned_to",
        csv_line([F.col(c) for c in columns], empty_as_null).alias("line"))
    headers = manifest.select(
        "file_name", F.lit(0).alias("_kind"), F.lit(None).cast("timestamp_ntz").alias("estimation_start"),
        F.lit(None).cast("string").alias("assignment_id"), F.lit(None).cast("string").alias("assigned_to"),
        F.lit(header_line(labels)).alias("line"))
    return headers.unionByName(data)


def _quarantine(rows: DataFrame, out_dir: str, quarantine_dir: str | None) -> None:
    """Store the rows that belong to no file, by default beside ``out_dir``."""
    (rows.filter(F.col("mission_id").isNull()).select(*OUTPUT_COLUMNS)
     .write.mode("overwrite").parquet(quarantine_dir or f"{out_dir.rstrip('/')}_quarantine"))


def _write(t: Tracker, out_dir: str, max_rows: int, labels: Sequence[str], empty_as_null: bool,
           line_sep: str, quarantine_dir: str | None) -> DataFrame:
    rows, _, stored = write_table(export_rows(t), "export")
    stats = materialize(mission_stats(t), "stats")
    manifest = materialize(export_manifest(rows, stats, max_rows))
    assigned = assign_files(rows, stats, max_rows)
    order = [F.col("_kind")] + file_order()
    write_named_files(file_lines(assigned, manifest, labels, empty_as_null), out_dir, order, line_sep)
    _quarantine(rows, out_dir, quarantine_dir)
    release(rows.sparkSession, stored)
    return manifest


def export_csv_files(t: Tracker, out_dir: str, max_rows: int = DEFAULT_MAX_ROWS,
                     quarantine_dir: str | None = None) -> DataFrame:
    """Write one CSV file per manifest row into ``out_dir``; return the manifest.

    Rows whose folder has no mission are never written to a file; they are
    stored as Parquet in ``quarantine_dir``, by default ``<out_dir>_quarantine``.
    """
    return _write(t, out_dir, max_rows, EXPORT_LABELS, False, "\n", quarantine_dir)


def export_fixed_header_csv(t: Tracker, out_dir: str, max_rows: int = DEFAULT_MAX_ROWS,
                            labels: Sequence[str] = FIXED_HEADER_LABELS) -> DataFrame:
    """Write the second-dialect files and return every data row read back as text."""
    manifest = _write(t, out_dir, max_rows, labels, True, "\r\n", None)
    spark = t.assignment.sparkSession
    columns = [label_column(label) for label in labels]
    schema = ", ".join(f"`{c}` string" for c in columns)
    back = (spark.read.schema(schema)
            .options(header=True, multiLine=True, escape='"', lineSep="\r\n", inputBufferSize=READ_BUFFER,
                     pathGlobFilter="*.csv")
            .csv(literal_path(out_dir)))
    # The folder may hold files of other names, which are not part of this export.
    return (in_fewer_tasks(back.select(read_file_name().alias("file_name"), *EXPORT_COLUMNS))
            .join(broadcast_if_small(manifest.select("file_name")), "file_name", "left_semi"))


def file_row_order(t: Tracker, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """(file_name, assignment_id, assigned_to, estimation_start, position) for every file row.

    A file holds at most ``max_rows + 1`` keys, so numbering within a file is
    a bounded window.
    """
    assigned = assign_files(export_rows(t), materialize(mission_stats(t), "stats"), max_rows)
    w = Window.partitionBy("file_name").orderBy(*file_order())
    return assigned.select("file_name", "assignment_id", "assigned_to", "estimation_start",
                           F.row_number().over(w).cast("bigint").alias("position"))


def export_capped_files(t: Tracker, out_dir: str, max_rows: int = DEFAULT_MAX_ROWS,
                        quarantine_dir: str | None = None) -> DataFrame:
    """Write each mission's rows, in file order, as consecutive files of at most ``max_rows`` rows.

    Rows without a mission are stored in ``quarantine_dir`` as ``export_csv_files`` does.
    """
    stats = materialize(mission_stats(t).filter(F.col("mission_id").isNotNull()), "stats")
    exported = materialize(export_rows(t), "export")
    _quarantine(exported, out_dir, quarantine_dir)
    rows = exported.filter(F.col("mission_id").isNotNull())
    order = [F.asc_nulls_last("mission_id")] + file_order()
    ranged = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = materialize(ranged)
    pid = F.shiftright("_mid", 33)
    idx = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    blocks = (ranged.groupBy("mission_id", pid.alias("_pid"))
              .agg(F.count(F.lit(1)).alias("_c"), F.min(idx).alias("_first")))
    w = Window.partitionBy("mission_id").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    offsets = broadcast_if_small(offsets.select(
        F.col("mission_id").alias("o_mission"), F.col("_pid").alias("o_pid"), "_offset", "_first"))
    placed = ranged.join(offsets, (ranged.mission_id == offsets.o_mission) & (pid == offsets.o_pid))
    position = F.col("_offset") + idx - F.col("_first") + 1
    file_index = F.floor((position - 1) / F.lit(max_rows)).cast("bigint") + 1
    named = placed.withColumn("file_name", part_file_name(F.col("mission_id"), file_index))
    data = named.select("file_name", "mission_id", F.lit(1).alias("_kind"), "estimation_start",
                        "assignment_id", "assigned_to",
                        csv_line([F.col(c) for c in EXPORT_COLUMNS]).alias("line"))
    data = materialize(data)
    counts = data.groupBy("file_name", "mission_id").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    empty = (stats.join(counts.select(F.col("mission_id").alias("c_mission")),
                        stats.mission_id == F.col("c_mission"), "left_anti")
             .select(part_file_name(F.col("mission_id"), F.lit(1)).alias("file_name"),
                     "mission_id", F.lit(0).cast("bigint").alias("row_count")))
    manifest = materialize(counts.unionByName(empty))
    headers = manifest.select(
        "file_name", "mission_id", F.lit(0).alias("_kind"),
        F.lit(None).cast("timestamp_ntz").alias("estimation_start"),
        F.lit(None).cast("string").alias("assignment_id"), F.lit(None).cast("string").alias("assigned_to"),
        F.lit(header_line(EXPORT_LABELS)).alias("line"))
    write_named_files(headers.unionByName(data), out_dir, [F.col("_kind")] + file_order())
    return manifest


__all__ = ["export_csv_files", "export_fixed_header_csv", "export_capped_files", "file_row_order",
           "file_plan", "FIXED_HEADER_LABELS"]
