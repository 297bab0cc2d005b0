"""Conditions that cut a table into ranges of nearly equal row counts, for parallel reads from a database.

Cut points are quantiles of the split column's values, estimated from a sample
whose size depends on the number of ranges alone. The rows of each range are then
counted exactly, in one pass that reads a single column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A split column is never NULL. Ids are text, in which any bounds can be compared.
SPLIT_COLUMNS = {"assignmentmgr_assignment": "id", "article": "date_created", "folder": "date_created",
                 "user_info": "id", "liaison": "date_created"}
# With so many sampled rows a range, its share is off by about a twentieth.
SAMPLED_ROWS = 400


def cut_points(rows: DataFrame, column: str, parts: int) -> list[str]:
    """``parts`` - 1 ascending values, as text, that cut the rows into about equal ranges; they may repeat."""
    total, wanted = rows.count(), parts * SAMPLED_ROWS
    values = rows.select(F.col(column).cast("string")).dropna()
    if total > 2 * wanted:
        values = values.sample(wanted / total, seed=1)
    held = sorted((row[0] for row in values.collect()), key=lambda value: value.encode())
    return [held[len(held) * i // parts] for i in range(1, parts)] if held else [""] * (parts - 1)


def _literal(value: str, is_time: bool) -> str:
    return f"TIMESTAMP '{value}'" if is_time else "'" + value.replace("'", "''") + "'"


def range_predicate(column: str, cuts: list[str], number: int, is_time: bool) -> str:
    """The condition of range ``number``, from 1: the first whose upper cut is above the value.

    A database may order text by the rules of a language. Every lower cut is
    therefore named for text, so that each row meets exactly one condition whatever
    the order; for times, the last one is enough.
    """
    below = cuts[:number - 1]
    terms = [f"{column} >= {_literal(cut, is_time)}" for cut in (below[-1:] if is_time else dict.fromkeys(below))]
    terms += [f"{column} < {_literal(cut, is_time)}" for cut in cuts[number - 1:number]]
    return " AND ".join(terms) or f"{column} IS NOT NULL"


def read_plan(tables: Mapping[str, DataFrame], parts: int = 8,
              split_columns: Mapping[str, str] = SPLIT_COLUMNS) -> DataFrame:
    """(table_name, range_no, predicate, row_count): ``parts`` ranges of each table.

    Every row, also one added later, meets exactly one condition of its table.
    Values that many rows share can't be cut: their range may be larger and others
    empty. An empty table has empty ranges.
    """
    if parts < 1:
        raise ValueError("parts must be at least 1")
    plan = []
    for name in sorted(set(tables) & set(split_columns)):
        rows, column = tables[name], split_columns[name]
        kind = rows.schema[column].dataType
        is_time = not isinstance(kind, T.StringType)
        cuts = cut_points(rows, column, parts) if rows.take(1) else ["1970-01-01 00:00:00" if is_time else ""] * (parts - 1)
        value = F.col(column)

        def number(cut: str) -> Column:
            return (value >= F.lit(cut).cast(kind)).cast("int")

        which = F.lit(1)
        for cut in cuts:
            which = which + number(cut)
        counts = {row[0]: row[1] for row in rows.groupBy(which.alias("range_no")).count().collect()}
        plan += [(name, i, range_predicate(column, cuts, i, is_time), counts.get(i, 0)) for i in range(1, parts + 1)]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(plan, "table_name string, range_no int, predicate string, row_count bigint")


def planned_predicates(plan: DataFrame) -> dict[str, list[str]]:
    """The conditions of a plan by table, for ``jdbc.load_tracker_jdbc``."""
    result: dict[str, list[str]] = {}
    for row in plan.orderBy("table_name", "range_no").collect():
        result.setdefault(row.table_name, []).append(row.predicate)
    return result
