"""Ordered digests per key range: where two copies of a table differ, without one long digest chain.

A range holds the ids that are equal but for their last characters, so with three
of them it has about a thousand keys, however large the table is. All ranges are
hashed in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackport.functions.digest import row_md5


def ordered_range_md5(pre: Mapping[str, DataFrame], post: Mapping[str, DataFrame], k: int = 3) -> DataFrame:
    """(side, table_name, key_range, row_count, ordered_md5) for the keyed tables of both sides.

    key_range is the id without its last ``k`` characters. ordered_md5 is the MD5 of
    the range's row MD5s joined in id order, rows that share an id in the order of
    their MD5s.
    """
    key_range = F.substring(F.col("id"), F.lit(1), F.greatest(F.length("id") - k, F.lit(0)))
    frames = [df.select(F.lit(side).alias("side"), F.lit(name).alias("table_name"), key_range.alias("key_range"),
                        F.struct(F.col("id"), row_md5(df).alias("row_md5")).alias("row"))
              for side, schema in (("pre", pre), ("post", post)) for name, df in schema.items()]
    ordered = F.transform(F.array_sort(F.collect_list("row")), lambda row: row["row_md5"])
    return (reduce(DataFrame.unionByName, frames).groupBy("side", "table_name", "key_range")
            .agg(F.count(F.lit(1)).alias("row_count"), F.md5(F.array_join(ordered, "")).alias("ordered_md5")))
