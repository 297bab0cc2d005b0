"""JDBC reading helpers: date ranges select every row once; flags cast to booleans.

No database is reachable in the tests, so the reads themselves are not run.
"""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import data_dir
from trackport.sources.jdbc import cast_flags, date_range_predicates
from trackport.sources.tables import USER_SCHEMA, read_table


@pytest.mark.parametrize("name, column", [
    ("article", "date_created"), ("liaison", "date_created"), ("assignmentmgr_assignment", "start_date")])
def test_predicates_select_each_row_once(spark, name, column):
    rows = read_table(spark, data_dir("odd"), name)
    for first, last, parts in [(date(2019, 1, 1), date(2026, 6, 30), 7), (date(2022, 3, 1), date(2022, 3, 4), 9),
                               (date(2022, 3, 1), date(2022, 3, 1), 4)]:
        chosen = [F.expr(p) for p in date_range_predicates(column, first, last, parts)]
        assert len(chosen) <= parts + 1
        times = sum(F.coalesce(p, F.lit(False)).cast("int") for p in chosen)
        assert rows.where(times != 1).count() == 0
    assert rows.count() > 0


def test_flags_cast_from_either_dialect(spark):
    df = spark.createDataFrame([("u1", "a", "t"), ("u2", "b", "0"), ("u3", "c", "n"), ("u4", "d", None)],
                               "id string, username string, flag string")
    schema = T.StructType(USER_SCHEMA.fields[:2] + [T.StructField("flag", T.BooleanType())])
    out = cast_flags(df, schema).collect()
    assert [r["flag"] for r in out] == [True, False, False, None]
