"""Link-table operators: live links by type, sorted link lists and assignee names.

A list is one text value per id: its entries sorted ascending by code point
(``task10`` before ``task2``) and joined by ``,``, repeats kept. ``collect_list``
combines partially on the map side, so a hub id that owns many links ships one
partial buffer per map task rather than one row per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackport.functions.expressions import (
    ASSIGNEE_LINK,
    ASSOCIATION_LINK,
    DEPENDENCY_LINK,
    is_false,
    sentinel_null,
)


def live_links(liaison: DataFrame, type_name: str) -> DataFrame:
    """Links of exactly ``type_name`` whose ``is_deleted`` is false (NULL excluded)."""
    return liaison.filter((F.col("liaison_type_name") == F.lit(type_name))
                          & is_false("is_deleted"))


def sorted_list(edges: DataFrame, key: str, value: str, alias: str, sep: str = ",") -> DataFrame:
    """One row per ``key``: its ``value`` entries sorted by code point and joined by ``sep``."""
    return (edges.groupBy(F.col(key).alias("id"))
            .agg(F.array_join(F.array_sort(F.collect_list(value)), sep).alias(alias)))


def dependency_edges(liaison: DataFrame) -> DataFrame:
    return live_links(liaison, DEPENDENCY_LINK).select("origin_id", "target_id")


def association_edges(liaison: DataFrame) -> DataFrame:
    """Live associations in both directions (a self link appears twice), as (id, other)."""
    links = live_links(liaison, ASSOCIATION_LINK)
    both = F.explode(F.array(
        F.struct(F.col("origin_id").alias("id"), F.col("target_id").alias("other")),
        F.struct(F.col("target_id").alias("id"), F.col("origin_id").alias("other"))))
    return links.select(both.alias("e")).select("e.id", "e.other")


def successor_lists(liaison: DataFrame) -> DataFrame:
    """(id, successors): targets of each origin's live dependency links."""
    return sorted_list(dependency_edges(liaison), "origin_id", "target_id", "successors")


def predecessor_lists(liaison: DataFrame) -> DataFrame:
    """(id, predecessors): origins of each target's live dependency links."""
    return sorted_list(dependency_edges(liaison), "target_id", "origin_id", "predecessors")


def association_lists(liaison: DataFrame) -> DataFrame:
    """(id, associations): the other end of every live association touching the id."""
    return sorted_list(association_edges(liaison), "id", "other", "associations")


def link_lists(liaison: DataFrame) -> DataFrame:
    """(id, successors, predecessors, associations): the three lists from one scan and one shuffle.

    Each live dependency link gives a successor entry to its origin and a
    predecessor entry to its target, each live association an entry to both
    ends; one aggregation per id builds the three lists (NULL where an id has
    none). The link table is read once instead of once per list, and the
    caller joins once.
    """
    live = is_false("is_deleted")
    dep = (F.col("liaison_type_name") == F.lit(DEPENDENCY_LINK)) & live
    assoc = (F.col("liaison_type_name") == F.lit(ASSOCIATION_LINK)) & live

    def entry(cond, id_col: str, kind: int, other: str):
        return F.when(cond, F.struct(F.col(id_col).alias("id"), F.lit(kind).alias("kind"),
                                     F.col(other).alias("other")))
    entries = F.array(entry(dep, "origin_id", 0, "target_id"), entry(dep, "target_id", 1, "origin_id"),
                      entry(assoc, "origin_id", 2, "target_id"), entry(assoc, "target_id", 2, "origin_id"))
    e = (liaison.filter(F.col("liaison_type_name").isin(DEPENDENCY_LINK, ASSOCIATION_LINK) & live)
         .select(F.explode(entries).alias("e")).filter(F.col("e").isNotNull())
         .select("e.id", "e.kind", "e.other"))

    def joined(kind: int, alias: str):
        values = F.collect_list(F.when(F.col("kind") == F.lit(kind), F.col("other")))
        return values.alias(alias)

    def text(c: str):
        return F.when(F.size(c) > 0, F.array_join(F.array_sort(c), ",")).alias(c)
    lists = e.groupBy("id").agg(joined(0, "successors"), joined(1, "predecessors"),
                                joined(2, "associations"))
    return lists.select("id", text("successors"), text("predecessors"), text("associations"))


def assignee_names(liaison: DataFrame, user_info: DataFrame) -> DataFrame:
    """(assignment_id, assignee) per live assignee link from a known user.

    The placeholder user's name becomes NULL; repeated links give repeated rows.
    ``user_info`` may carry a broadcast hint from the caller.
    """
    users = user_info.select(F.col("id").alias("user_id"), "full_name")
    links = live_links(liaison, ASSIGNEE_LINK).select("origin_id", "target_id")
    return (links.join(users, links.origin_id == users.user_id, "inner")
            .select(F.col("target_id").alias("assignment_id"),
                    sentinel_null("full_name").alias("assignee")))
