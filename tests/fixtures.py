"""Small tracker tables built in the tests, with answers worked out by hand.

All names, titles and ids are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from trackport.sources.tables import (
    ARTICLE_SCHEMA,
    ASSIGNMENT_SCHEMA,
    FOLDER_SCHEMA,
    LIAISON_SCHEMA,
    USER_SCHEMA,
    Tracker,
)

T0 = dt.datetime(2020, 1, 1)


def assignment_rows(rows):
    """(id, description, estimation_start text or None, include_weekends) -> full assignment rows."""
    out = []
    for rid, desc, created, weekends in rows:
        ts = dt.datetime.fromisoformat(created) if created else None
        out.append((rid, 1, desc, "Open", dt.date(2024, 3, 5), None, 0, 8, ts, "p", "a", "i", 4, weekends))
    return out


def hand_tracker(spark: SparkSession) -> Tracker:
    assignment = spark.createDataFrame(assignment_rows([
        ("task1", "kept", "2024-01-05 15:04:05", True),
        ("task2", "   ", "2024-01-04 00:30:00", False),
        ("task3", None, None, None),
        ("task4", "x", "2024-01-06 09:00:00", False),
        ("task5", "x", "2024-01-07 09:00:00", False),
        ("task10", "", "2024-01-08 12:00:00", False),
        ("task20", "solo", "2024-01-09 09:00:00", True),
    ]), ASSIGNMENT_SCHEMA)
    article = spark.createDataFrame([
        ("task1", "T1", "assignmentgrp2", "u1", False, T0, T0),
        ("task2", "T2", "assignmentgrp3", "u1", False, T0, T0),
        ("task3", "T3", "assignmentgrp4", "u2", False, T0, T0),
        ("task4", "T4", "assignmentgrp1", "u1", True, T0, T0),
        ("task5", "T5", "assignmentgrp1", "ghost", False, T0, T0),
        ("task10", "T10", "assignmentgrp1", "u1", False, T0, T0),
        ("task20", "T20", "root2", "u1", False, T0, T0),
    ], ARTICLE_SCHEMA)
    folder = spark.createDataFrame([
        ("root1", "m1", None, "Root", False, T0),
        ("assignmentgrp1", "m1", "root1", "Plan", False, T0),
        ("assignmentgrp2", "m1", "assignmentgrp1", "Build", False, T0),
        ("assignmentgrp3", "m1", "assignmentgrp2", "Old", True, T0),
        ("assignmentgrp4", "m1", "assignmentgrp3", "Leaf", False, T0),
        ("root2", "m2", None, "Solo", False, T0),
    ], FOLDER_SCHEMA)
    users = spark.createDataFrame([("u0", "u0", "nobody"), ("u1", "u1", "Ann"), ("u2", "u2", "Bo")],
                                  USER_SCHEMA)
    liaison = spark.createDataFrame([
        ("task1", "task2", "assignmentDependency", False, T0),
        ("task1", "task10", "assignmentDependency", False, T0),
        ("task1", "task3", "assignmentDependency", True, T0),
        ("task4", "task2", "assignmentDependency", False, T0),
        ("task10", "task1", "Generic", False, T0),
        ("task3", "task3", "Generic", False, T0),
        ("u1", "task1", "assignmentAssignment", False, T0),
        ("u0", "task2", "assignmentAssignment", False, T0),
        ("u1", "task3", "assignmentAssignment", False, T0),
        ("u2", "task3", "assignmentAssignment", False, T0),
    ], LIAISON_SCHEMA)
    return Tracker(assignment, article, folder, users, liaison)


def with_tables(t: Tracker, **changes) -> Tracker:
    fields = dict(assignment=t.assignment, article=t.article, folder=t.folder,
                  user_info=t.user_info, liaison=t.liaison)
    fields.update(changes)
    return Tracker(**fields)
