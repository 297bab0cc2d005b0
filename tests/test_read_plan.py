"""Plans for parallel database reads, checked by running their conditions in a database engine in this process."""

from __future__ import annotations

import duckdb
import pytest

from tests.conftest import data_dir
from trackport import jobs
from trackport.sources.read_plan import SPLIT_COLUMNS, range_predicate, read_plan


@pytest.mark.parametrize("parts", [1, 8, 30])
def test_conditions_select_every_row_once(spark, parts):
    plan = jobs.database_read_plan(spark, data_dir("sf0.01"), parts).collect()
    for name, column in SPLIT_COLUMNS.items():
        ranges = [row for row in plan if row.table_name == name]
        table = f"read_parquet('{data_dir('sf0.01')}/{name}.parquet')"
        assert [row.range_no for row in ranges] == list(range(1, parts + 1))
        sums = ", ".join(f"count(*) FILTER ({row.predicate})" for row in ranges)
        assert duckdb.execute(f"SELECT {sums} FROM {table}").fetchone() == tuple(row.row_count for row in ranges)
        total, most = duckdb.execute(
            f"SELECT sum(n), max(n) FROM (SELECT count(*) AS n FROM {table} GROUP BY {column})").fetchone()
        assert sum(row.row_count for row in ranges) == total
        assert max(row.row_count for row in ranges) <= 2 * total / parts + most


def test_odd_ids(spark):
    ids = ["it's", "", "x", "task10", "task9", "é", "Z", "x", "x", "x"]  # made up for the test
    users = spark.createDataFrame([(i,) for i in ids], "id string")
    plan = read_plan({"user_info": users}, 4).collect()
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT unnest(?) AS id", [ids])
    for order in ("", " COLLATE NOCASE"):  # another order of text still gives each row one range
        met = [con.execute(f"SELECT count(*) FROM t WHERE {row.predicate.replace('id ', f'id{order} ')}").fetchone()[0] for row in plan]
        assert sum(met) == len(ids)
    assert sum(row.row_count for row in plan) == len(ids)
    assert [row.row_count for row in read_plan({"user_info": users.limit(0)}, 3).collect()] == [0, 0, 0]
    assert range_predicate("id", [], 1, False) == "id IS NOT NULL"
