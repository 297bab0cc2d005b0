"""Export file planning: mission statistics, key windows and file assignment.

A mission with fewer than ``max_rows`` live assignments gets one file. A larger
one is cut into key windows of ``max_rows + 1`` consecutive keys starting at
its lowest key (a window is inclusive at both ends), each its own file, empty
windows included.

Windows are generated as data, never in a driver loop: each chunked mission
first explodes into blocks of at most ``WINDOWS_PER_BLOCK`` windows, the blocks
are spread over the cluster, and each block explodes into its windows. Very
sparse keys (many empty windows) therefore never put one mission's windows on
a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackport.functions.expressions import numeric_key
from trackport.operators.joins import broadcast_if_small
from trackport.plans.export import live_headers
from trackport.sources.tables import Tracker

DEFAULT_MAX_ROWS = 4500
MAX_KEY = (1 << 63) - 1
WINDOWS_PER_BLOCK = 10_000


def distinct_missions(t: Tracker) -> DataFrame:
    """Missions holding at least one live assignment (creator not checked)."""
    return live_headers(t).select("mission_id").distinct()


def mission_stats(t: Tracker) -> DataFrame:
    """(mission_id, n, min_key, max_key) over live assignments; NULL mission is a group."""
    live = live_headers(t).select("mission_id", numeric_key("id").alias("key"))
    return live.groupBy("mission_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("key").alias("min_key"), F.max("key").alias("max_key"))


def file_stem(mission: Column) -> Column:
    """The mission id as the start of a file name that stays in its folder and that readers don't skip.

    Slashes and colons, and a dot or underscore in front, are written as ``%`` and
    their code; a ``%`` is itself written so where it would read as one of these.
    """
    name = F.regexp_replace(mission, "%(?=2F|3A|2E|5F|25)", "%25")
    name = F.replace(F.replace(name, F.lit("/"), F.lit("%2F")), F.lit(":"), F.lit("%3A"))
    return F.regexp_replace(F.regexp_replace(name, r"^\.", "%2E"), "^_", "%5F")


def single_file_name(mission: Column) -> Column:
    return F.concat(file_stem(mission), F.lit("_assignmentExport.csv"))


def part_file_name(mission: Column, key_lo: Column) -> Column:
    return F.concat(file_stem(mission), F.lit("_assignmentExportPart"), key_lo.cast("string"), F.lit(".csv"))


def file_plan(stats: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Every planned file: (file_name, mission_id, key_lo, key_hi); NULL mission excluded."""
    width = max_rows + 1
    named = stats.filter(F.col("mission_id").isNotNull())
    single = named.filter(F.col("n") < max_rows).select(
        single_file_name(F.col("mission_id")).alias("file_name"), "mission_id",
        F.lit(None).cast("bigint").alias("key_lo"), F.lit(None).cast("bigint").alias("key_hi"))
    n_windows = F.expr(f"(max_key - min_key) div {width}") + 1  # whole numbers: keys may pass 2^53
    chunked = (named.filter(F.col("n") >= max_rows)
               .select("mission_id", "min_key", n_windows.alias("windows"))
               .select("*", F.explode(F.sequence(
                   F.lit(0).cast("bigint"),
                   F.expr(f"(windows - 1) div {WINDOWS_PER_BLOCK}")))
                   .alias("block"))
               .repartition("mission_id", "block"))
    first = F.col("block") * F.lit(WINDOWS_PER_BLOCK)
    last = F.least(first + F.lit(WINDOWS_PER_BLOCK - 1), F.col("windows") - 1)
    windows = (chunked.select("mission_id", "min_key", F.explode(F.sequence(first, last)).alias("j"))
               .select("mission_id", (F.col("min_key") + F.col("j") * F.lit(width)).alias("key_lo")))
    windows = windows.select(part_file_name(F.col("mission_id"), F.col("key_lo")).alias("file_name"),
                             "mission_id", "key_lo", F.coalesce(
                                 F.try_add("key_lo", F.lit(max_rows)), F.lit(MAX_KEY)).alias("key_hi"))
    return single.unionByName(windows)


def assign_files(rows: DataFrame, stats: DataFrame, max_rows: int = DEFAULT_MAX_ROWS,
                 id_column: str = "assignment_id") -> DataFrame:
    """Add ``key`` and ``file_name`` to export rows with a mission (NULL-mission rows dropped).

    ``stats`` is one row per mission, small next to the rows, so it is
    broadcast behind a bounded count.
    """
    width = max_rows + 1
    s = broadcast_if_small(stats.filter(F.col("mission_id").isNotNull()).select(
        F.col("mission_id").alias("s_mission"), F.col("n").alias("s_n"),
        F.col("min_key").alias("s_min")))
    keyed = rows.filter(F.col("mission_id").isNotNull()).withColumn("key", numeric_key(id_column))
    j = keyed.join(s, keyed.mission_id == s.s_mission, "inner")
    lo = F.col("key") - F.pmod(F.col("key") - F.col("s_min"), F.lit(width))
    name = F.when(F.col("s_n") < max_rows, single_file_name(F.col("mission_id"))).otherwise(
        part_file_name(F.col("mission_id"), lo))
    return j.withColumn("file_name", name).drop("s_mission", "s_n", "s_min")


def export_manifest(rows: DataFrame, stats: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """(file_name, mission_id, key_lo, key_hi, row_count) for every planned file."""
    counts = (assign_files(rows.select("assignment_id", "mission_id"), stats, max_rows)
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count")))
    plan = file_plan(stats, max_rows)
    return (plan.join(counts, "file_name", "left")
            .select("file_name", "mission_id", "key_lo", "key_hi",
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def assignment_files(rows: DataFrame, stats: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """(assignment_id, mission_id, key, file_name) per distinct exported assignment with a mission."""
    return (assign_files(rows.select("assignment_id", "mission_id"), stats, max_rows)
            .select("assignment_id", "mission_id", "key", "file_name").distinct())
