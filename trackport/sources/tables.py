"""Readers for the tracker tables with declared column types.

The export reads its five tables with the types below, so a source whose
columns drifted fails at read time instead of producing wrong files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, B = T.StringType(), T.IntegerType(), T.BooleanType()
D, TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ASSIGNMENT_SCHEMA = _schema(
    ("id", S), ("priority", I), ("description", S), ("status", S),
    ("start_date", D), ("end_date", D), ("percent_complete", I), ("estimated_hours", I),
    ("estimation_start", TS), ("planned", S), ("accomplishments", S), ("issues", S),
    ("required_hours", I), ("include_weekends", B))

ARTICLE_SCHEMA = _schema(
    ("id", S), ("title", S), ("folder_id", S), ("created_by_id", S), ("is_deleted", B),
    ("date_created", TS), ("date_last_modified", TS))

FOLDER_SCHEMA = _schema(
    ("id", S), ("mission_id", S), ("parent_folder_id", S), ("title", S), ("is_deleted", B),
    ("date_created", TS))

USER_SCHEMA = _schema(("id", S), ("username", S), ("full_name", S))

LIAISON_SCHEMA = _schema(
    ("origin_id", S), ("target_id", S), ("liaison_type_name", S), ("is_deleted", B),
    ("date_created", TS))

MIGRATION_LOG_SCHEMA = _schema(
    ("id", S), ("logged_at", TS), ("phase_from", S), ("phase_to", S), ("tool", S), ("note", S))

LIAISON_TYPE_SCHEMA = _schema(("type_name", S), ("description", S), ("directed", B))

DECLARED_SCHEMAS: dict[str, T.StructType] = {
    "assignmentmgr_assignment": ASSIGNMENT_SCHEMA,
    "article": ARTICLE_SCHEMA,
    "folder": FOLDER_SCHEMA,
    "user_info": USER_SCHEMA,
    "liaison": LIAISON_SCHEMA,
    "migration_log": MIGRATION_LOG_SCHEMA,
    "liaison_type": LIAISON_TYPE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``.

    With ``declared`` the table's declared schema (looked up without a
    ``mig_`` prefix) is enforced; otherwise the file's own schema is used,
    which is what schema-agnostic jobs such as fingerprinting want.
    """
    reader = spark.read
    base = name[4:] if name.startswith("mig_") else name
    if declared and base in DECLARED_SCHEMAS:
        schema = DECLARED_SCHEMAS[base]
        stored = {c.lower() for c in reader.parquet(table_path(root, name)).columns}
        if missing := [c for c in schema.names if c.lower() not in stored]:
            raise ValueError(f"table {name} has no column {', '.join(missing)}")
        reader = spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


@dataclass(frozen=True)
class Tracker:
    """The five tables the export reads."""

    assignment: DataFrame
    article: DataFrame
    folder: DataFrame
    user_info: DataFrame
    liaison: DataFrame


def load_tracker(spark: SparkSession, root: str, prefix: str = "") -> Tracker:
    """Load the export's five tables (optionally a prefixed copy such as ``mig_``)."""
    def read(name: str) -> DataFrame:
        return read_table(spark, root, prefix + name)

    return Tracker(
        assignment=read("assignmentmgr_assignment"),
        article=read("article"),
        folder=read("folder"),
        user_info=read("user_info"),
        liaison=read("liaison"),
    )
