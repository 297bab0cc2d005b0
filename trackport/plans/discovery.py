"""Finding out which columns of an undocumented schema refer to which keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REFERENCE_TYPES = (T.StringType, T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _row_hash(df: DataFrame) -> Column:
    """A hash of the whole row; the flags tell apart rows whose NULLs stand in different columns."""
    cells = [F.col(f"`{c}`") for c in df.columns]
    return F.xxhash64(*cells, *[c.isNull() for c in cells])


def discover_references(schemas: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """(side, table_name, column_name, key_table, key_column, n_values, n_found) for columns that share values with a key.

    ``schemas`` gives the tables of each side by name. A key is a text or integer
    column without NULL in which no two different rows of its table share a value.
    Every other column of its type and side is compared with it by distinct values.

    No two columns are joined. All values of all tables become rows of one
    aggregation, which tells for each value the columns that hold it. Values held by
    the same columns are then counted together, and pairs of columns are formed only
    from these few sets.
    """
    columns, cells = [], []
    for side, tables in schemas.items():
        for table, df in tables.items():
            own = []
            for field in df.schema.fields:
                if isinstance(field.dataType, REFERENCE_TYPES):
                    value = F.col(f"`{field.name}`").cast("string")
                    own.append(F.struct(F.lit(f"{side} {field.dataType.simpleString()}").alias("domain"),
                                        F.lit(len(columns)).alias("at"), F.unhex(F.md5(value)).alias("value")))
                    columns.append((len(columns), side, table, field.name))
            if own:
                cells.append(df.select(_row_hash(df).alias("row"), F.explode(F.array(*own)).alias("cell"))
                             .select("row", "cell.*"))
    if not cells:
        raise ValueError("no table has a text or integer column")

    values = (reduce(DataFrame.unionByName, cells).groupBy("domain", "value", "at")
              .agg((F.min("row") == F.max("row")).alias("one_row")))
    column = F.struct("at", (F.col("one_row") & F.col("value").isNotNull()).alias("unique"))
    held = (values.groupBy("domain", "value").agg(F.array_sort(F.collect_list(column)).alias("columns"))
            .groupBy("columns").agg(F.count("value").alias("n")))

    each = held.select("n", F.explode("columns").alias("c"))
    facts = each.groupBy("c.at").agg(F.sum("n").alias("n_values"), F.bool_and("c.unique").alias("is_key"))
    pairs = (held.where("n > 0").select("n", "columns", F.explode("columns.at").alias("at"))
             .select("n", "at", F.explode("columns.at").alias("key_at")).where("at != key_at")
             .groupBy("at", "key_at").agg(F.sum("n").alias("n_found")))
    names = held.sparkSession.createDataFrame(columns, "at int, side string, table_name string, column_name string")
    facts = facts.join(names, "at")
    keys = facts.where("is_key").select(F.col("at").alias("key_at"), F.col("table_name").alias("key_table"),
                                        F.col("column_name").alias("key_column"))
    return pairs.join(keys, "key_at").join(facts, "at").select(
        "side", "table_name", "column_name", "key_table", "key_column", "n_values", "n_found")
