"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Settings every trackport job benefits from. Adaptive execution re-plans joins
# from runtime sizes (a shuffle join becomes a broadcast join only when the
# measured side is small) and splits skewed join partitions, which matters
# because one project or one placeholder user can own a large share of rows.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "trackport",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with trackport's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that reliable checkpoints and job state go to.

    It is read from the session (``spark.checkpoint.dir`` or a folder set on
    the SparkContext). Where none is set, a folder in the session's warehouse
    is used, which executors share as well.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder name under the checkpoint folder for one run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/trackport-{kind}-{uuid.uuid4().hex}"


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a query's shuffle files when it ends: its written result replaces them.

    Otherwise they stay on the executors until the driver happens to collect its
    garbage, and a job of many rounds holds the files of all of them.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def write_table(df: DataFrame, kind: str = "round",
                metrics: dict[str, Column] | None = None) -> tuple[DataFrame, dict, str]:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    This cuts lineage: iterative jobs write each round once, so a lost executor
    only repeats the last round and the plan does not grow with the rounds.
    ``metrics`` are aggregates observed while the table is written (no extra
    job), returned as a dict; the written path is returned for ``release``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, kind)
    observed: dict = {}
    if metrics:
        observation = Observation(f"trackport_{kind}")
        df = df.observe(observation, *[c.alias(name) for name, c in metrics.items()])
    with _shuffles_dropped(spark):
        df.write.parquet(path)
    if metrics:
        observed = observation.get
    return spark.read.parquet(path), observed, path


def release(spark: SparkSession, path: str | None) -> None:
    """Delete a table that ``write_table`` wrote earlier in the same job run."""
    if path:
        from trackport.sinks.fs import FileStore
        FileStore(spark, path).remove_own_folder(path)


def materialize(df: DataFrame, kind: str = "table") -> DataFrame:
    """Write ``df`` under the checkpoint folder and return the table read back."""
    return write_table(df, kind)[0]
