"""Reading the tracker's tables straight from its relational database over JDBC.

Large tables are read in parallel, one task per range of days of a date column:
ids mix prefixes of several lengths, while dates compare alike in every database.
Each range becomes a ``WHERE`` predicate of Spark's partitioned JDBC read; the
ranges are contiguous and open at both ends, and rows without a date have a
predicate of their own, so together they cover every row exactly once. Flags stored as 't'/'f'/'n' or
1/0 are cast to booleans on load, so the DataFrames have the declared types
that the export expects.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackport.sources.tables import DECLARED_SCHEMAS, Tracker

# Text values that mean true / false in the flag columns of either database dialect.
TRUE_FLAGS = ("t", "true", "1", "y")
FALSE_FLAGS = ("f", "false", "0", "n")


def date_range_predicates(column: str, first: date, last: date, parts: int) -> list[str]:
    """WHERE predicates that split a table into about ``parts`` ranges of days, and rows without a date.

    The first range is open below and the last open above, so rows outside
    [first, last] (added after the bounds were read) are still read once.
    """
    if parts < 1:
        raise ValueError("parts must be at least 1")
    days = (last - first).days + 1
    cuts = sorted({first + timedelta(days * i // parts) for i in range(1, parts)} - {first})
    if not cuts:
        return [f"{column} IS NULL", f"{column} IS NOT NULL"]
    return [f"{column} IS NULL", f"{column} < DATE '{cuts[0]}'",
            *(f"{column} >= DATE '{a}' AND {column} < DATE '{b}'" for a, b in zip(cuts, cuts[1:])),
            f"{column} >= DATE '{cuts[-1]}'"]


def cast_flags(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast each column to its declared type; text or numeric flags become booleans."""
    out = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.BooleanType):
            text = F.lower(F.trim(c.cast("string")))
            c = (F.when(text.isin(*TRUE_FLAGS), F.lit(True))
                  .when(text.isin(*FALSE_FLAGS), F.lit(False)))
        elif isinstance(field.dataType, T.TimestampNTZType):
            c = c.cast("timestamp_ntz")
        else:
            c = c.cast(field.dataType)
        out.append(c.alias(field.name))
    return df.select(*out)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
                    predicates: list[str] | None = None) -> DataFrame:
    """Read one table, in parallel when ``predicates`` are given (one task each)."""
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=dict(properties))
    return spark.read.jdbc(url, table, properties=dict(properties))


def date_bounds(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
                column: str) -> tuple[date, date] | None:
    """First and last day in a column of ``table``, computed by the database; None without any."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    days = read_jdbc_table(spark, url, query, properties).select(
        F.col("lo").cast("date"), F.col("hi").cast("date")).first()
    return None if days is None or days[0] is None else (days[0], days[1])


def load_tracker_jdbc(spark: SparkSession, url: str, properties: Mapping[str, str],
                      parts: int = 64, prefix: str = "",
                      plan: Mapping[str, list[str]] | None = None) -> Tracker:
    """The export's five tables read from the database, the large ones split by date.

    Folders and users are read by one task each (folders are few next to
    assignments, users do not grow with the data). ``plan`` gives each table's
    conditions instead, as ``read_plan.planned_predicates`` lists them: ranges of
    nearly equal row counts, planned on an earlier copy of the tables.
    """
    def read(name: str, split_by: str | None = None) -> DataFrame:
        table = prefix + name
        if plan and name in plan:
            return cast_flags(read_jdbc_table(spark, url, table, properties, plan[name]), DECLARED_SCHEMAS[name])
        bounds = date_bounds(spark, url, table, properties, split_by) if split_by and parts > 1 else None
        predicates = date_range_predicates(split_by, *bounds, parts) if bounds else None
        return cast_flags(read_jdbc_table(spark, url, table, properties, predicates),
                          DECLARED_SCHEMAS[name])

    return Tracker(
        assignment=read("assignmentmgr_assignment", "start_date"),
        article=read("article", "date_created"),
        folder=read("folder"),
        user_info=read("user_info"),
        liaison=read("liaison", "date_created"),
    )


def schema_from_jdbc(spark: SparkSession, url: str, properties: Mapping[str, str],
                     schema: str = "public") -> dict[str, DataFrame]:
    """Every table and view of a database schema, listed now, each a lazy DataFrame."""
    listing = read_jdbc_table(
        spark, url,
        f"(SELECT table_name FROM information_schema.tables WHERE table_schema = '{schema}') t",
        properties)
    names = sorted(r[0] for r in listing.collect())
    return {n: read_jdbc_table(spark, url, f"{schema}.{n}", properties) for n in names}
