"""Schemas as sets of named tables, found when a job starts.

A *schema* is a ``dict`` from table name to a lazy DataFrame. Reconciliation
fingerprints every table of one, so the listing happens at job start and each
table is scanned by name. Three sources are supported: a folder of Parquet
tables (optionally selected by a name prefix that is then dropped), a Spark
catalog database, and a relational database reached over JDBC.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from trackport.sinks.fs import FileStore
from trackport.sources.tables import read_table

# The tracker's own tables before a migration.
PRE_TABLES = ("assignmentmgr_assignment", "article", "folder", "user_info", "liaison",
              "migration_log")
# Post-migration copies carry this prefix in the shared folder.
POST_PREFIX = "mig_"
# Tables keyed by a unique ``id`` column, compared row by row.
KEYED_TABLES = ("assignmentmgr_assignment", "article", "folder", "user_info")

Schema = dict[str, DataFrame]


def list_folder_tables(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Names of the Parquet tables (``<name>.parquet``) under ``root`` starting with ``prefix``."""
    names = []
    for entry in FileStore(spark, root).list(root):
        name = entry.rsplit("/", 1)[-1]
        if name.endswith(".parquet") and name.startswith(prefix):
            names.append(name[: -len(".parquet")])
    return sorted(names)


def schema_from_folder(spark: SparkSession, root: str, names: Iterable[str] | None = None,
                       prefix: str = "", declared: bool = False) -> Schema:
    """Tables of one schema stored as Parquet under ``root``.

    With ``names`` those tables are read; otherwise every table whose name
    starts with ``prefix`` is listed now. The prefix is dropped from the
    returned names, so ``mig_article`` becomes ``article``.
    """
    chosen = list(names) if names is not None else list_folder_tables(spark, root, prefix)
    schema = {}
    for name in chosen:
        full = name if name.startswith(prefix) else prefix + name
        schema[full[len(prefix):]] = read_table(spark, root, full, declared=declared)
    return schema


def pre_schema(spark: SparkSession, root: str) -> Schema:
    """The tracker schema before the migration."""
    return schema_from_folder(spark, root, names=PRE_TABLES)


def post_schema(spark: SparkSession, root: str) -> Schema:
    """The migrated schema: every ``mig_`` table, named without the prefix."""
    return schema_from_folder(spark, root, prefix=POST_PREFIX)


def schema_from_catalog(spark: SparkSession, database: str) -> Schema:
    """Every table and view of a Spark catalog database."""
    return {t.name: spark.table(f"`{database}`.`{t.name}`")
            for t in spark.catalog.listTables(database)}


def keyed(schema: Schema) -> Schema:
    """The id-keyed tables of a schema."""
    return {name: df for name, df in schema.items() if name in KEYED_TABLES}
