"""The assignment export: one flat row per live assignment and assignee.

Plan shape (one plan for all projects, no per-project queries):

* the successor, predecessor and association lists come from one scan of the
  link table and one aggregation (one row per id, three lists), and assignee
  names are resolved before joining, so joining them cannot multiply rows
  except for real multi-assignee tasks;
* the id-keyed joins (assignment, header, link lists, assignees) run back to
  back on the same key, so the planner reuses one hash partitioning instead of
  reshuffling between them;
* folder paths are resolved once per folder (pointer jumping, see
  ``operators.hierarchy``) and joined to the short headers by folder id, so the
  assignments with their long texts are shuffled only once;
* the user table, which does not grow with the data, is broadcast behind a
  checked bound on rows and bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackport.functions.expressions import (
    blank_fallback,
    calendar_label,
    format_date,
    format_timestamp_12h,
    is_false,
    is_true,
)
from trackport.operators.hierarchy import folder_chains, paths_from_chains
from trackport.operators.joins import broadcast_if_small
from trackport.operators.links import assignee_names, link_lists, successor_lists
from trackport.sources.tables import Tracker

# The 21 import labels, in file order.
EXPORT_LABELS = (
    "assignment Id", "Priority", "Title", "Description", "Assigned To", "Status", "Start Date",
    "End Date", "Percent Complete", "Estimated Hours", "Created Date", "assignment Created By",
    "Planned", "Accomplishments", "Issues", "Actual Hours", "assignment Calendar",
    "Folder Hierarchy", "assignment Successor", "assignment Predecessor",
    "assignment Associations",
)


def label_column(label: str) -> str:
    """Column name of an import label: lower case, spaces as underscores."""
    return label.lower().replace(" ", "_")


EXPORT_COLUMNS = tuple(label_column(label) for label in EXPORT_LABELS)
OUTPUT_COLUMNS = EXPORT_COLUMNS + ("mission_id",)


def folder_info(folder: DataFrame) -> DataFrame:
    """(folder_id, mission_id, path, depth) for every folder."""
    paths = paths_from_chains(folder_chains(folder))
    missions = folder.select(F.col("id").alias("folder_id"), "mission_id")
    return missions.join(paths, "folder_id", "inner")


def live_headers(t: Tracker) -> DataFrame:
    """Assignments whose header is live and whose folder exists: (id, title, folder_id, created_by_id, mission_id)."""
    art = t.article.filter(is_false("is_deleted")).select(
        F.col("id").alias("h_id"), "title", "folder_id", "created_by_id")
    folders = t.folder.select(F.col("id").alias("f_id"), "mission_id")
    a = t.assignment.select("id")
    return (a.join(art, a.id == art.h_id, "inner")
            .join(folders, art.folder_id == folders.f_id, "inner")
            .select("id", "title", "folder_id", "created_by_id", "mission_id"))


def export_rows(t: Tracker, users: DataFrame | None = None, info: DataFrame | None = None) -> DataFrame:
    """The export's 22 columns plus ``estimation_start`` (raw) and ``path_depth``."""
    users = users if users is not None else broadcast_if_small(t.user_info.select("id", "full_name"))
    info = info if info is not None else folder_info(t.folder)
    a = t.assignment
    art = t.article.filter(is_false("is_deleted")).select(
        F.col("id").alias("h_id"), "title", "folder_id", "created_by_id")
    lists = link_lists(t.liaison).withColumnRenamed("id", "l_id")
    names = assignee_names(t.liaison, users)
    creators = users.select(F.col("id").alias("u_id"), F.col("full_name").alias("creator"))
    info = info.withColumnRenamed("folder_id", "fi_id")

    heads = (art.join(info, art.folder_id == info.fi_id, "inner")
             .join(creators, art.created_by_id == creators.u_id, "inner")
             .select("h_id", "title", "creator", "path", "depth", "mission_id"))
    rows = (a.join(heads, a.id == heads.h_id, "inner")
            .join(lists, a.id == lists.l_id, "left")
            .join(names, a.id == names.assignment_id, "left"))
    return rows.select(
        a.id.alias("assignment_id"),
        "priority",
        "title",
        blank_fallback("description", "title").alias("description"),
        F.col("assignee").alias("assigned_to"),
        "status",
        format_date("start_date").alias("start_date"),
        format_date("end_date").alias("end_date"),
        "percent_complete",
        "estimated_hours",
        format_timestamp_12h("estimation_start").alias("created_date"),
        F.col("creator").alias("assignment_created_by"),
        "planned",
        "accomplishments",
        "issues",
        F.col("required_hours").alias("actual_hours"),
        calendar_label("include_weekends").alias("assignment_calendar"),
        F.col("path").alias("folder_hierarchy"),
        F.col("successors").alias("assignment_successor"),
        F.col("predecessors").alias("assignment_predecessor"),
        F.col("associations").alias("assignment_associations"),
        "mission_id",
        "estimation_start",
        F.col("depth").alias("path_depth"),
    )


def export_keys(t: Tracker) -> DataFrame:
    """(assignment_id, mission_id) of every export row, for counting: no lists or folder paths are built."""
    users = broadcast_if_small(t.user_info.select("id", "full_name"))
    heads = live_headers(t)
    creators = users.select(F.col("id").alias("u_id"))
    names = assignee_names(t.liaison, users).select(F.col("assignment_id").alias("n_id"))
    return (heads.join(names, heads.id == names.n_id, "left")
            .join(creators, heads.created_by_id == creators.u_id, "inner")
            .select(F.col("id").alias("assignment_id"), "mission_id"))


def export_assignments(t: Tracker) -> DataFrame:
    """One row per live assignment and assignee, in the 21 import columns plus mission_id."""
    return export_rows(t).select(*OUTPUT_COLUMNS)


def export_mission(t: Tracker, missions: list[str] | DataFrame | None = None) -> DataFrame:
    """The export rows of the given missions (exact match; NULL never matches).

    ``missions`` is a short list of ids typed by an operator, a DataFrame with a
    ``mission_id`` column (matched by a semi-join, so a long list never passes
    through the Spark driver), or None for every mission: each export row is a
    live assignment, so every mission it names holds one.
    """
    rows = export_assignments(t)
    if missions is None:
        return rows.filter(F.col("mission_id").isNotNull())
    if isinstance(missions, DataFrame):
        wanted = missions.select("mission_id").filter(F.col("mission_id").isNotNull())
        return rows.join(wanted.distinct(), "mission_id", "left_semi")
    return rows.filter(F.col("mission_id").isin(list(missions)))


def export_quarantine(t: Tracker) -> DataFrame:
    """Export rows whose folder has no mission: no file may hold them."""
    return export_assignments(t).filter(F.col("mission_id").isNull())


def live_assignment_successors(t: Tracker) -> DataFrame:
    """(id, title, description, created_date, successors) per exportable assignment."""
    users = broadcast_if_small(t.user_info.select(F.col("id").alias("u_id")))
    heads = live_headers(t)
    a = t.assignment.select(F.col("id").alias("a_id"), "description", "estimation_start")
    succ = successor_lists(t.liaison).withColumnRenamed("id", "s_id")
    rows = (heads.join(a, heads.id == a.a_id, "inner")
            .join(succ, heads.id == succ.s_id, "left")
            .join(users, heads.created_by_id == users.u_id, "inner"))
    return rows.select(
        "id", "title", blank_fallback("description", "title").alias("description"),
        format_timestamp_12h("estimation_start").alias("created_date"), "successors")


def unexported_assignments(t: Tracker) -> DataFrame:
    """(assignment_id, mission_id, reason) for each assignment the export leaves out."""
    art = t.article.select(F.col("id").alias("h_id"), "is_deleted", "folder_id", "created_by_id")
    folders = t.folder.select(F.col("id").alias("f_id"), "mission_id")
    users = broadcast_if_small(t.user_info.select(F.col("id").alias("u_id")))
    rows = (t.assignment.select("id")
            .join(art, F.col("id") == art.h_id, "left")
            .join(folders, art.folder_id == folders.f_id, "left")
            .join(users, art.created_by_id == users.u_id, "left"))
    reason = (F.when(F.col("h_id").isNull(), F.lit("no_header"))
               .when(is_true("is_deleted"), F.lit("deleted"))
               .when(F.col("is_deleted").isNull(), F.lit("deleted_unknown"))
               .when(F.col("f_id").isNull(), F.lit("no_folder"))
               .when(F.col("u_id").isNull(), F.lit("no_creator")))
    return (rows.select(F.col("id").alias("assignment_id"), "mission_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def multi_assignee_assignments(t: Tracker) -> DataFrame:
    """Assignments with several export rows: row count and their distinct assignees."""
    return (export_assignments(t).groupBy("assignment_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("assigned_to")).alias("assignees"))
        .filter(F.col("n_rows") >= 2))


def unknown_creators(t: Tracker) -> DataFrame:
    """Headers whose creator is no known user, flagged when they belong to an assignment."""
    users = broadcast_if_small(t.user_info.select(F.col("id").alias("u_id")))
    tasks = t.assignment.select(F.col("id").alias("t_id")).distinct()
    unknown = t.article.join(users, t.article.created_by_id == users.u_id, "left_anti")
    return (unknown.join(tasks, unknown.id == tasks.t_id, "left")
            .select("id", "created_by_id", "is_deleted",
                    F.col("t_id").isNotNull().alias("is_assignment")))
