"""Column expressions of the export: flags, fallbacks, labels, formats and keys.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Link type names the export reads, compared exactly (case-sensitive).
ASSIGNEE_LINK = "assignmentAssignment"
DEPENDENCY_LINK = "assignmentDependency"
ASSOCIATION_LINK = "Generic"
EXPORT_LINK_TYPES = (ASSIGNEE_LINK, DEPENDENCY_LINK, ASSOCIATION_LINK)

# The placeholder user whose name the export blanks.
PLACEHOLDER_USER = "nobody"

# Calendar labels written for include_weekends true / otherwise.
CALENDAR_WITH_WEEKENDS = "7 Day(Include weekends)"
CALENDAR_WORKDAYS = "5 Day"

# Only folders whose id starts with this prefix can be climbed as ancestors.
CLIMBABLE_PREFIX = "assignmentgrp"

# Assignment ids are a four-character prefix and a number.
KEY_PREFIX_LENGTH = 4
# One or more ASCII digits and nothing else (\z: no trailing line break either).
DIGITS_ONLY = r"^[0-9]+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_false(flag: str | Column) -> Column:
    """True only for a false flag; NULL counts as not false (a NULL ``is_deleted`` is deleted).

    A null-safe equality is never NULL, so it can be negated safely, and Spark
    pushes it to the Parquet scan as a row-group filter.
    """
    return col(flag).eqNullSafe(F.lit(False))


def is_true(flag: str | Column) -> Column:
    return col(flag).eqNullSafe(F.lit(True))


def blank_fallback(description: str | Column, title: str | Column) -> Column:
    """The description, untrimmed, if it holds any character other than a space; else the title."""
    d = col(description)
    return F.when(d.rlike("[^ ]"), d).otherwise(col(title))


def sentinel_null(name: str | Column, sentinel: str = PLACEHOLDER_USER) -> Column:
    """NULL when the name is exactly the sentinel (case and spaces matter)."""
    n = col(name)
    return F.when(n == F.lit(sentinel), F.lit(None).cast("string")).otherwise(n)


def calendar_label(flag: str | Column) -> Column:
    return F.when(is_true(flag), F.lit(CALENDAR_WITH_WEEKENDS)).otherwise(F.lit(CALENDAR_WORKDAYS))


def _pad(c: Column, width: int) -> Column:
    return F.lpad(c.cast("string"), width, "0")


def format_date(c: str | Column) -> Column:
    """MM/dd/yyyy."""
    d = col(c)
    return F.when(d.isNotNull(), F.concat(
        _pad(F.month(d), 2), F.lit("/"), _pad(F.dayofmonth(d), 2), F.lit("/"), _pad(F.year(d), 4)))


def format_timestamp_12h(c: str | Column) -> Column:
    """MM/dd/yyyy hh:mm:ss on a 12-hour clock, without AM/PM or fraction (00:30 is 12:30:00).

    Built from the timestamp's fields, so a time-zone-free timestamp prints as
    stored whatever the session time zone (no daylight-saving shifts).
    """
    t = col(c)
    hour12 = ((F.hour(t) + F.lit(11)) % F.lit(12)) + F.lit(1)
    return F.when(t.isNotNull(), F.concat(
        format_date(t), F.lit(" "), _pad(hour12, 2), F.lit(":"), _pad(F.minute(t), 2),
        F.lit(":"), _pad(F.second(t), 2)))


def key_suffix(id_col: str | Column, prefix_length: int = KEY_PREFIX_LENGTH) -> Column:
    i = col(id_col)
    return i.substr(F.lit(prefix_length + 1), F.greatest(F.length(i), F.lit(1)))


def key_problem(id_col: str | Column, prefix_length: int = KEY_PREFIX_LENGTH) -> Column:
    """Why an id has no 64-bit numeric key: 'not_numeric', 'too_large', or NULL when it has one."""
    suffix = key_suffix(id_col, prefix_length)
    digits = F.coalesce(suffix.rlike(DIGITS_ONLY), F.lit(False))
    return (F.when(~digits, F.lit("not_numeric"))
             .when(suffix.try_cast("bigint").isNull(), F.lit("too_large")))


def numeric_key(id_col: str | Column, prefix_length: int = KEY_PREFIX_LENGTH) -> Column:
    """The id after its prefix as a 64-bit integer; the query fails on any other id.

    Only ASCII digits are accepted (no sign, no spaces), so an id that a lenient
    cast would trim into a number still fails.
    """
    i = col(id_col)
    suffix = key_suffix(i, prefix_length)
    value = suffix.try_cast("bigint")
    ok = F.coalesce(suffix.rlike(DIGITS_ONLY), F.lit(False)) & value.isNotNull()
    return F.when(ok, value).otherwise(F.raise_error(F.concat(
        F.lit("assignment id has no 64-bit numeric key: "), F.coalesce(i, F.lit("NULL")))))
