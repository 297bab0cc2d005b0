"""Join helpers: broadcast only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A side is broadcast to every task only within both bounds.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    """An upper estimate of a row's size: text and binary by length, anything else 8 bytes or more."""
    sizes = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(c), F.lit(0)).cast("bigint") + F.lit(8))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            sizes.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)).cast("bigint") + F.lit(8))
        else:
            sizes.append(F.lit(16).cast("bigint"))
    return sum(sizes[1:], sizes[0]) if sizes else F.lit(0).cast("bigint")


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint ``df`` for broadcast if it provably holds at most ``max_rows`` rows and ``max_bytes`` bytes.

    The check is one bounded job: it reads at most ``max_rows + 1`` rows,
    counting them and adding up their sizes. A larger side is left to the
    planner, which shuffles it, or lets adaptive execution broadcast it when the
    measured size is below its own threshold.
    """
    sample = df.limit(max_rows + 1)
    n, size = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum(_row_bytes(sample)), F.lit(0))).first()
    return F.broadcast(df) if n <= max_rows and size <= max_bytes else df
