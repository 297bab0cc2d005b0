"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from trackport.session import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "trackport-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trackport-tests-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="trackport-test-")


def rows_written(monkeypatch, module) -> list[tuple[str, int]]:
    """(kind, rows) of each table that ``module`` writes on its way from now on."""
    write, written = module.write_table, []

    def counted(df, kind="round", metrics=None):
        table, *others = write(df, kind, metrics)
        written.append((kind, table.count()))
        return table, *others

    monkeypatch.setattr(module, "write_table", counted)
    return written
