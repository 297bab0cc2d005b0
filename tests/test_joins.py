"""The broadcast check: a side is hinted only within both its row and byte bounds."""

from __future__ import annotations

from trackport.operators.joins import broadcast_if_small


def is_hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().logical().toString().lower()


def test_broadcast_only_within_row_and_byte_bounds(spark):
    df = spark.createDataFrame([("a", "x" * 100, [1, 2]), ("b", None, None), ("c", "", [])],
                               "id string, name string, xs array<int>")
    assert is_hinted(broadcast_if_small(df))
    assert not is_hinted(broadcast_if_small(df, max_bytes=100))
    assert not is_hinted(broadcast_if_small(df, max_rows=2))
    assert is_hinted(broadcast_if_small(df, max_rows=3))
    assert is_hinted(broadcast_if_small(spark.createDataFrame([], "id string")))
