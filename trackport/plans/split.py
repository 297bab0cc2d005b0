"""Cutting the tracker into one copy of its tables per mission, each complete for export.

Each table is written once, with a subfolder per copy. The rows of a copy follow
from those written before: its folders give its articles, these its links, and
both together its users.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackport.session import release, write_table
from trackport.sources.tables import DECLARED_SCHEMAS, Tracker, table_path

COPY = "copy_of"
MISSION = "mission-"
# Rows that no mission needs.
REMAINDER = "remainder"
SPLIT_TABLES = ("assignmentmgr_assignment", "article", "folder", "user_info", "liaison")


def _copy_name(mission: Column) -> Column:
    return F.concat(F.lit(MISSION), mission)


def read_split_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A split table with all its copies, told apart by column ``copy_of``."""
    schema = T.StructType([*DECLARED_SCHEMAS[name].fields, T.StructField(COPY, T.StringType())])
    return spark.read.schema(schema).parquet(table_path(out_dir, name))


def load_mission_copy(spark: SparkSession, out_dir: str, mission_id: str | None) -> Tracker:
    """The five tables of one mission's copy, or of the remainder for None. Only its files are read."""
    copy = REMAINDER if mission_id is None else f"{MISSION}{mission_id}"
    tables = {name: read_split_table(spark, out_dir, name).where(F.col(COPY) == copy).drop(COPY)
              for name in SPLIT_TABLES}
    return Tracker(tables["assignmentmgr_assignment"], tables["article"], tables["folder"],
                   tables["user_info"], tables["liaison"])


def _write(rows: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write the rows by copy and read them back.

    Rebalancing gathers the rows of a small mission in one file and spreads those of
    a large one over many. Spark escapes what a path may not hold.
    """
    columns = [*DECLARED_SCHEMAS[name].names, COPY]
    (rows.withColumn(COPY, F.coalesce(COPY, F.lit(REMAINDER))).select(*columns)
     .hint("rebalance", F.col(COPY)).write.partitionBy(COPY).parquet(table_path(out_dir, name)))
    return read_split_table(rows.sparkSession, out_dir, name)


def _give(rows: DataFrame, column: str, needs: DataFrame) -> DataFrame:
    """Each row once for every copy that needs the id in ``column``, or once without a copy."""
    needs = needs.select(F.col("id").alias("_needed"), COPY)
    return rows.join(needs, F.col(column) == F.col("_needed"), "left").drop("_needed")


def _with_parents(own: DataFrame, folder: DataFrame) -> tuple[DataFrame, list[str]]:
    """``own`` and all folders above them, and the tables that hold them.

    Most parents belong to the same mission and are known from the start, so each
    round climbs only from the folders that the last one has added.
    """
    parents = folder.select(F.col("id").alias("_child"), "parent_folder_id").where("parent_folder_id IS NOT NULL")
    known, _, path = write_table(own, "split")
    added, tables = known, [path]
    while True:
        above = (added.join(parents, F.col("id") == F.col("_child"))
                 .select(COPY, F.col("parent_folder_id").alias("id")).distinct()
                 .join(known, [COPY, "id"], "left_anti"))
        added, seen, path = write_table(above, "split", {"n": F.count(F.lit(1))})
        tables.append(path)
        if not seen["n"]:
            return known, tables
        known = known.unionByName(added)


def split_by_mission(t: Tracker, out_dir: str) -> DataFrame:
    """Write the tables of every mission and of the remainder; return (mission_id, table_name, row_count).

    A mission's copy holds its folders and all above them, the articles in its own
    folders, their assignments, every link with an end among these articles, and the
    users who created the articles or stand at an end of the links. Rows stay as they
    are, repeats included, and a row that several missions need is in each copy. Rows
    in no copy form the remainder, with NULL as mission_id. ``load_mission_copy`` reads
    a copy.
    """
    spark = t.folder.sparkSession
    own = t.folder.where("mission_id IS NOT NULL").select(_copy_name(F.col("mission_id")).alias(COPY), "id").distinct()
    folders, tables = _with_parents(own, t.folder)
    written = {"folder": _write(_give(t.folder, "id", folders), out_dir, "folder")}
    for path in tables:
        release(spark, path)

    written["article"] = _write(_give(t.article, "folder_id", own), out_dir, "article")
    articles = written["article"].where(F.col(COPY) != REMAINDER)
    homes, _, path = write_table(articles.select("id", COPY).distinct(), "split")
    written["assignmentmgr_assignment"] = _write(
        _give(t.assignment, "id", homes), out_dir, "assignmentmgr_assignment")

    at = homes.groupBy("id").agg(F.collect_set(COPY).alias("copies"))
    at, _, at_path = write_table(at, "split")
    links = t.liaison
    for end in ("origin", "target"):
        side = at.select(F.col("id").alias(f"_{end}"), F.col("copies").alias(f"_{end}_copies"))
        links = links.join(side, F.col(f"{end}_id") == F.col(f"_{end}"), "left")
    none = F.array().cast("array<string>")
    copies = F.array_union(F.coalesce("_origin_copies", none), F.coalesce("_target_copies", none))
    written["liaison"] = _write(links.withColumn(COPY, F.explode_outer(copies)), out_dir, "liaison")

    linked = written["liaison"].where(F.col(COPY) != REMAINDER)
    people = (articles.select(F.col("created_by_id").alias("id"), COPY)
              .unionByName(linked.select(F.explode(F.array("origin_id", "target_id")).alias("id"), COPY)).distinct())
    written["user_info"] = _write(_give(t.user_info, "id", people), out_dir, "user_info")
    for path in (path, at_path):
        release(spark, path)

    counts = reduce(DataFrame.unionByName, [
        rows.groupBy(COPY).agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(name))
        for name, rows in written.items()])
    missions = own.select(COPY).distinct().unionByName(spark.range(1).select(F.lit(REMAINDER).alias(COPY)))
    every = missions.withColumn("table_name", F.explode(F.array(*map(F.lit, SPLIT_TABLES))))
    mission = F.when(F.col(COPY) != REMAINDER, F.substring(COPY, F.lit(len(MISSION) + 1), F.length(COPY)))
    return every.join(counts, [COPY, "table_name"], "left").select(
        mission.alias("mission_id"), "table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count"))
