"""What kind of change the migration made to each value, so that harmless rewrites can be told from losses."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackport.plans.reconcile import nfc
from trackport.sources.catalog import KEYED_TABLES

BLANKS = " \t\r\n"


def _differing_values(name: str, pre: DataFrame, post: DataFrame) -> DataFrame:
    """One row per id and differing column: the two values as text, and whether they are text or times.

    Both sides are grouped by id at once. An id whose smallest and largest row are
    equal has one distinct row, so copies need no separate step.
    """
    columns = [c for c in pre.columns if c in post.columns]
    types = {field.name: field.dataType for field in pre.schema.fields}

    def side(rows: DataFrame, is_pre: bool) -> DataFrame:
        return rows.select("id", F.struct(*columns).alias("row"), F.lit(is_pre).alias("is_pre"))

    pre_row, post_row = F.when(F.col("is_pre"), F.col("row")), F.when(~F.col("is_pre"), F.col("row"))
    ids = side(pre, True).unionByName(side(post, False)).groupBy("id").agg(
        F.min(pre_row).alias("a"), F.max(pre_row).alias("a_last"), F.min(post_row).alias("b"),
        F.max(post_row).alias("b_last"))
    pairs = ids.where("a IS NOT NULL AND b IS NOT NULL AND a = a_last AND b = b_last AND NOT a <=> b")

    def changed(column: str) -> Column:
        a, b, kind = F.col(f"a.{column}"), F.col(f"b.{column}"), types[column]
        return F.when(~a.eqNullSafe(b), F.struct(
            F.lit(column).alias("column_name"), a.cast("string").alias("a"), b.cast("string").alias("b"),
            F.lit(isinstance(kind, T.StringType)).alias("is_text"),
            F.lit(isinstance(kind, (T.TimestampNTZType, T.TimestampType))).alias("is_time")))

    values = F.explode(F.array_compact(F.array(*map(changed, columns))))
    return pairs.select(F.lit(name).alias("table_name"), values.alias("value")).select("table_name", "value.*")


def explain_changes(pre: Mapping[str, DataFrame], post: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, kind, n_ids) over ids with one distinct row on each side.

    kind is the first that applies: 'emptied' (empty text became NULL), 'lost' (became
    NULL), 'filled' (was NULL), 'unicode' (the same text in another normalisation
    form), 'space' (the same but for blanks at the ends), 'case', 'precision' (times
    in the same second) or 'value'. Only texts that differ are normalised.
    """
    values = reduce(DataFrame.unionByName, [_differing_values(name, pre[name], post[name])
                                            for name in KEYED_TABLES if name in pre and name in post])
    a, b, text = F.col("a"), F.col("b"), F.col("is_text")
    both_text = text & a.isNotNull() & b.isNotNull()
    blanks = F.lit(BLANKS)
    kind = (F.when(text & (a == "") & b.isNull(), "emptied").when(b.isNull(), "lost").when(a.isNull(), "filled")
            .when(F.col("_a") == F.col("_b"), "unicode")
            .when(text & (F.btrim(a, blanks) == F.btrim(b, blanks)), "space")
            .when(text & (F.lower(a) == F.lower(b)), "case")
            .when(F.col("is_time") & (F.substring(a, 1, 19) == F.substring(b, 1, 19)), "precision")
            .otherwise("value"))
    normal = values.withColumns({"_a": nfc(F.when(both_text, a)), "_b": nfc(F.when(both_text, b))})
    return (normal.select("table_name", "column_name", kind.alias("kind"))
            .groupBy("table_name", "column_name", "kind").agg(F.count(F.lit(1)).alias("n_ids")))
