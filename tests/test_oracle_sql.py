"""Every job with SQL stored beside its code returns exactly what DuckDB computes from it."""

from __future__ import annotations

import pytest

from trackport import jobs
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_rows, sql_files

CASES = sorted(sql_files())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, name, folder):
    root = data_dir(folder)
    job = getattr(jobs, name)
    df = job(spark, root)
    cols, expected = duckdb_rows(sql_files()[name].read_text(), root)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows([tuple(r) for r in df.collect()], expected, f"{name} on {folder}")
