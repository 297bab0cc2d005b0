"""Reading export files back: the rows of a folder that ``export_csv_files`` wrote.

An unquoted empty field is NULL and ``""`` is empty text. Line breaks, quotes and
spaces inside values come back as they were exported. Each file is read by one
task, as a value may span lines; files hold a few thousand rows at most.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackport.functions.expressions import CALENDAR_WITH_WEEKENDS, CALENDAR_WORKDAYS
from trackport.plans.export import EXPORT_LABELS, label_column

# No field can be this text: it stands for NULL while a line is read.
_NULL = "\x00null\x00"

# Characters that the reader buffers. Export files are many and small, and its default takes 2 MB for each.
READ_BUFFER = 1 << 16


def literal_path(path: str) -> str:
    """A path for Spark's readers in which brackets, stars and the like are ordinary characters."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def read_file_name() -> Column:
    """The name of the file a row was read from, as it is on disk; Spark gives it percent-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def in_fewer_tasks(rows: DataFrame) -> DataFrame:
    """The rows of many small files, read by at most as many tasks as a shuffle has partitions.

    Spark counts every file as 4 MB or more. The number of tasks would grow with the
    files, and each task writes to all partitions of the next shuffle.
    """
    spark = rows.sparkSession
    return rows.coalesce(max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism))


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every data row of the folder's CSV files: file_name and the 21 export columns as text.

    Reading fails on a file whose header is not the 21 import labels in their order
    (letter case aside), and on a line with more or fewer fields.
    """
    schema = T.StructType([T.StructField(label, T.StringType()) for label in EXPORT_LABELS])
    rows = (spark.read.schema(schema)
            .options(header=True, enforceSchema=False, multiLine=True, escape='"', lineSep="\n", nullValue=_NULL,
                     emptyValue="", mode="FAILFAST", inputBufferSize=READ_BUFFER, pathGlobFilter="*.csv")
            .csv(literal_path(folder)))
    return in_fewer_tasks(rows.select(
        read_file_name().alias("file_name"), *[F.col(f"`{label}`").alias(label_column(label)) for label in EXPORT_LABELS]))


def _entries(column: str) -> Column:
    """A comma-separated list as an array; no list is an empty one."""
    return F.coalesce(F.split(column, ","), F.array().cast("array<string>"))


def import_assignments(rows: DataFrame) -> DataFrame:
    """One typed row per assignment from the text rows of ``read_export_files``.

    An assignment has a row per assignee; assignees holds their distinct names in
    code-point order. Dates and numbers that can't be read fail the job. The
    created date keeps its day only, as the files' clock does not tell morning from
    evening.
    """
    single = [c for c in rows.columns if c not in ("assignment_id", "assigned_to")]
    one = rows.groupBy("assignment_id").agg(F.first(F.struct(*single)).alias("row"),
                                            F.array_sort(F.collect_set("assigned_to")).alias("assignees"))
    one = one.select("assignment_id", "assignees", "row.*")
    label = F.col("assignment_calendar")
    weekends = (F.when(label == CALENDAR_WITH_WEEKENDS, True).when(label == CALENDAR_WORKDAYS, False)
                .when(label.isNotNull(), F.raise_error(F.concat(F.lit("unknown calendar: "), label)).cast("boolean")))

    def day(column: str) -> Column:
        return F.to_date(F.substring(column, 1, 10), "MM/dd/yyyy").alias(column)

    return one.select(
        "assignment_id", "file_name", F.col("priority").cast("int"), "title", "description", "assignees", "status",
        day("start_date"), day("end_date"), F.col("percent_complete").cast("int"),
        F.col("estimated_hours").cast("int"), day("created_date"),
        F.col("assignment_created_by").alias("created_by"), "planned", "accomplishments", "issues",
        F.col("actual_hours").cast("int"), weekends.alias("include_weekends"), "folder_hierarchy",
        _entries("assignment_successor").alias("successors"),
        _entries("assignment_predecessor").alias("predecessors"),
        _entries("assignment_associations").alias("associations"))
