"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Every job reads the tracker tables under ``root`` (``<name>.parquet``; the
post-migration copies are the ``mig_`` tables) and returns a DataFrame. Jobs
that write files or keep reconciliation state do so in a fresh folder under
the session's checkpoint folder (``spark.checkpoint.dir``); library callers who
want their own folders use the functions in ``trackport.plans`` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackport.operators import chunking, graph, hierarchy, profiling
from trackport.plans import discovery, explain, export, files, fingerprint, range_digests, reconcile, references
from trackport.plans import restore, split
from trackport.session import scratch_path
from trackport.streaming import incremental, row_check
from trackport.sources.catalog import KEYED_TABLES, keyed, post_schema, pre_schema
from trackport.sources.read_plan import SPLIT_COLUMNS, read_plan
from trackport.sources.tables import load_tracker, read_table

TRACKER_TABLES = {"assignmentmgr_assignment", "article", "folder", "user_info", "liaison"}

# ------------------------------------------------------------------ export


def export_assignments(spark: SparkSession, root: str) -> DataFrame:
    return export.export_assignments(load_tracker(spark, root))


def live_assignment_successors(spark: SparkSession, root: str) -> DataFrame:
    return export.live_assignment_successors(load_tracker(spark, root))


def export_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return export.export_quarantine(load_tracker(spark, root))


def export_mission(spark: SparkSession, root: str,
                   missions: list[str] | DataFrame | None = None) -> DataFrame:
    """Re-export given missions; by default every mission that has live assignments."""
    return export.export_mission(load_tracker(spark, root), missions)


def unexported_assignments(spark: SparkSession, root: str) -> DataFrame:
    return export.unexported_assignments(load_tracker(spark, root))


def multi_assignee_assignments(spark: SparkSession, root: str) -> DataFrame:
    return export.multi_assignee_assignments(load_tracker(spark, root))


def unknown_creators(spark: SparkSession, root: str) -> DataFrame:
    return export.unknown_creators(load_tracker(spark, root))


def distinct_missions(spark: SparkSession, root: str) -> DataFrame:
    return chunking.distinct_missions(load_tracker(spark, root))


def mission_stats(spark: SparkSession, root: str) -> DataFrame:
    return chunking.mission_stats(load_tracker(spark, root))


def export_manifest(spark: SparkSession, root: str, max_rows: int = chunking.DEFAULT_MAX_ROWS) -> DataFrame:
    t = load_tracker(spark, root)
    return chunking.export_manifest(export.export_keys(t), chunking.mission_stats(t), max_rows)


def assignment_files(spark: SparkSession, root: str, max_rows: int = chunking.DEFAULT_MAX_ROWS) -> DataFrame:
    t = load_tracker(spark, root)
    return chunking.assignment_files(export.export_keys(t), chunking.mission_stats(t), max_rows)


def mission_export_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiling.mission_export_summary(load_tracker(spark, root))


def export_csv_files(spark: SparkSession, root: str, out_dir: str | None = None,
                     max_rows: int = chunking.DEFAULT_MAX_ROWS) -> DataFrame:
    out = out_dir or scratch_path(spark, "export")
    return files.export_csv_files(load_tracker(spark, root), out, max_rows,
                                  quarantine_dir=f"{out}/_quarantine")


def export_fixed_header_csv(spark: SparkSession, root: str, out_dir: str | None = None,
                            max_rows: int = chunking.DEFAULT_MAX_ROWS) -> DataFrame:
    out = out_dir or scratch_path(spark, "export-fixed")
    return files.export_fixed_header_csv(load_tracker(spark, root), out, max_rows)


def export_capped_files(spark: SparkSession, root: str, out_dir: str | None = None,
                        max_rows: int = chunking.DEFAULT_MAX_ROWS) -> DataFrame:
    out = out_dir or scratch_path(spark, "export-capped")
    return files.export_capped_files(load_tracker(spark, root), out, max_rows)


def file_row_order(spark: SparkSession, root: str, max_rows: int = chunking.DEFAULT_MAX_ROWS) -> DataFrame:
    return files.file_row_order(load_tracker(spark, root), max_rows)


def split_by_mission(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write one copy of the tracker's tables per mission, each complete for export, and count their rows."""
    return split.split_by_mission(load_tracker(spark, root), out_dir or scratch_path(spark, "split"))


# ------------------------------------------------------------------ links and folders


def successor_lists(spark: SparkSession, root: str) -> DataFrame:
    from trackport.operators.links import successor_lists as build
    return build(read_table(spark, root, "liaison"))


def predecessor_lists(spark: SparkSession, root: str) -> DataFrame:
    from trackport.operators.links import predecessor_lists as build
    return build(read_table(spark, root, "liaison"))


def association_lists(spark: SparkSession, root: str) -> DataFrame:
    from trackport.operators.links import association_lists as build
    return build(read_table(spark, root, "liaison"))


def assignee_names(spark: SparkSession, root: str) -> DataFrame:
    from trackport.operators.joins import broadcast_if_small
    from trackport.operators.links import assignee_names as build
    users = broadcast_if_small(read_table(spark, root, "user_info"))
    return build(read_table(spark, root, "liaison"), users)


def folder_paths(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.folder_paths(read_table(spark, root, "folder"))


def folder_ancestors(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.folder_ancestors(read_table(spark, root, "folder"))


def folder_chain_breaks(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.folder_chain_breaks(read_table(spark, root, "folder"))


def folder_cycle_check(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.folder_cycle_check(read_table(spark, root, "folder"))


def mission_folder_stats(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.mission_folder_stats(read_table(spark, root, "folder"))


def folder_subtree_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.folder_subtree_counts(load_tracker(spark, root))


# ------------------------------------------------------------------ link profiling and graphs


def link_type_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.link_type_profile(read_table(spark, root, "liaison"))


def duplicate_links(spark: SparkSession, root: str) -> DataFrame:
    return profiling.duplicate_links(read_table(spark, root, "liaison"))


def dangling_links(spark: SparkSession, root: str) -> DataFrame:
    t = load_tracker(spark, root)
    return profiling.dangling_links(t.liaison, t.article, t.user_info)


def deleted_but_referenced(spark: SparkSession, root: str) -> DataFrame:
    t = load_tracker(spark, root)
    return profiling.deleted_but_referenced(t.liaison, t.article)


def invalid_assignment_ids(spark: SparkSession, root: str) -> DataFrame:
    return profiling.invalid_assignment_ids(read_table(spark, root, "assignmentmgr_assignment"))


def hub_assignments(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return profiling.hub_assignments(read_table(spark, root, "liaison"), k)


def approx_distinct_targets(spark: SparkSession, root: str) -> DataFrame:
    return profiling.approx_distinct_targets(read_table(spark, root, "liaison"))


def frequent_link_origins(spark: SparkSession, root: str) -> DataFrame:
    return profiling.frequent_link_origins(read_table(spark, root, "liaison"))


def dependency_closure(spark: SparkSession, root: str) -> DataFrame:
    return graph.dependency_closure(read_table(spark, root, "liaison"))


def dependency_cycles(spark: SparkSession, root: str) -> DataFrame:
    return graph.dependency_cycles(read_table(spark, root, "liaison"))


def association_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.association_components(read_table(spark, root, "liaison"))


def critical_path_hours(spark: SparkSession, root: str) -> DataFrame:
    t = load_tracker(spark, root)
    return graph.critical_path_hours(t.liaison, t.assignment)


# ------------------------------------------------------------------ reconciliation


def fingerprint_tables(spark: SparkSession, root: str) -> DataFrame:
    return fingerprint.fingerprint_sides(spark, pre_schema(spark, root), post_schema(spark, root))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return fingerprint.table_row_counts(spark, pre_schema(spark, root), post_schema(spark, root))


def duplicate_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return fingerprint.duplicate_row_counts(spark, pre_schema(spark, root), post_schema(spark, root))


def schema_column_diff(spark: SparkSession, root: str) -> DataFrame:
    return fingerprint.schema_column_diff(spark, pre_schema(spark, root), post_schema(spark, root))


def _merged(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.snapshot_upsert(fingerprint.fingerprint_schema(spark, pre_schema(spark, root)),
                                     fingerprint.fingerprint_schema(spark, post_schema(spark, root)))


def snapshot_upsert(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Merged pre/post fingerprints, kept as the stored snapshot of a fresh store."""
    store = reconcile.SnapshotStore(spark, store_dir or scratch_path(spark, "reconcile"))
    run_id, _ = reconcile.take_pre_snapshot(spark, store, pre_schema(spark, root))
    pre = store.read(run_id, "pre").selectExpr(
        "table_name", "premig_cnt as row_count", "pre_md5 as checksum")
    post = fingerprint.fingerprint_schema(spark, post_schema(spark, root))
    return store.write(run_id, "merged", reconcile.snapshot_upsert(pre, post))


def reconcile_report(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    from trackport.sinks.csv_files import write_single_csv
    report = reconcile.reconcile_report(_merged(spark, root))
    path = report_path or scratch_path(spark, "report") + ".csv"
    write_single_csv(report, path)
    return spark.read.schema(reconcile.REPORT_DDL).option("header", True).csv(path)


def table_change_status(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.table_change_status(_merged(spark, root))


def reconcile_pre_snapshot(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    store = reconcile.SnapshotStore(spark, store_dir or scratch_path(spark, "reconcile"))
    _, stored = reconcile.take_pre_snapshot(spark, store, pre_schema(spark, root))
    return stored


def reconcile_post_report(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """The post run over the migrated schema, against the open snapshot of ``store_dir``.

    Without a kept store, a fresh one gets its pre snapshot first.
    """
    store_root = store_dir or scratch_path(spark, "reconcile")
    store = reconcile.SnapshotStore(spark, store_root)
    if store_dir is None:
        reconcile.take_pre_snapshot(spark, store, pre_schema(spark, root))
    return reconcile.post_report(spark, store, post_schema(spark, root), f"{store_root}/report.csv")


def reconcile_run(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Run the single entry point on the pre schema, unless a snapshot is open, then on the migrated one."""
    store_root = store_dir or scratch_path(spark, "reconcile")
    store = reconcile.SnapshotStore(spark, store_root)
    report = f"{store_root}/report.csv"
    if store.open_run() is None:
        reconcile.reconcile_run(spark, store, pre_schema(spark, root), report)
    return reconcile.reconcile_run(spark, store, post_schema(spark, root), report)


def row_diff(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.row_diff(keyed(pre_schema(spark, root)), keyed(post_schema(spark, root)))


def row_digest_snapshot(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    store = reconcile.SnapshotStore(spark, store_dir or scratch_path(spark, "reconcile"))
    run_id, _ = reconcile.take_pre_snapshot(spark, store, pre_schema(spark, root), with_row_digests=True)
    return store.read(run_id, "row_digests")


def row_diff_from_digests(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Compare the migrated tables with the row digests of the open snapshot.

    The pre tables are read only if the store has no open snapshot with digests.
    """
    store = reconcile.SnapshotStore(spark, store_dir or scratch_path(spark, "reconcile"))
    run_id = store.open_run()
    if run_id is None or not store.has(run_id, "row_digests"):
        run_id, _ = reconcile.take_pre_snapshot(spark, store, pre_schema(spark, root), with_row_digests=True)
    return reconcile.row_diff_from_digests(spark, store, run_id, keyed(post_schema(spark, root)))


def changed_key_ranges(spark: SparkSession, root: str, width: int = 100_000) -> DataFrame:
    return reconcile.changed_key_ranges(read_table(spark, root, "assignmentmgr_assignment", False),
                                        read_table(spark, root, "mig_assignmentmgr_assignment", False),
                                        width)


def changed_columns(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.changed_columns(keyed(pre_schema(spark, root)), keyed(post_schema(spark, root)))


def unicode_only_changes(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.unicode_only_changes(keyed(pre_schema(spark, root)), keyed(post_schema(spark, root)))


def reconcile_empty_as_null(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.reconcile_empty_as_null(spark, pre_schema(spark, root), post_schema(spark, root))


def keyless_row_diff(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.keyless_row_diff(read_table(spark, root, "liaison", False),
                                      read_table(spark, root, "mig_liaison", False))


def sampled_row_diff_rate(spark: SparkSession, root: str, rate: float = 0.1) -> DataFrame:
    return reconcile.sampled_row_diff_rate(keyed(pre_schema(spark, root)),
                                           keyed(post_schema(spark, root)), rate)


def repair_migrated_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write corrected copies of the migrated tables: lost rows put back, rows loaded twice kept once."""
    pre, post = pre_schema(spark, root), post_schema(spark, root)
    names = TRACKER_TABLES & set(pre) & set(post)
    return restore.repair_tables({n: pre[n] for n in names}, {n: post[n] for n in names},
                                 out_dir or scratch_path(spark, "repaired"))


def discover_references(spark: SparkSession, root: str) -> DataFrame:
    """Which columns name rows of which tables, found from the data on both sides of the migration."""
    return discovery.discover_references({"pre": pre_schema(spark, root), "post": post_schema(spark, root)})


def broken_references(spark: SparkSession, root: str) -> DataFrame:
    return references.broken_references(pre_schema(spark, root), post_schema(spark, root))


def explain_changes(spark: SparkSession, root: str) -> DataFrame:
    return explain.explain_changes(keyed(pre_schema(spark, root)), keyed(post_schema(spark, root)))


def database_read_plan(spark: SparkSession, root: str, parts: int = 8) -> DataFrame:
    """Conditions for reading the export's tables from a database in ``parts`` ranges each."""
    return read_plan({name: read_table(spark, root, name) for name in SPLIT_COLUMNS}, parts)


def migration_marker_state(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.migration_marker_state(read_table(spark, root, "migration_log"))


def ordered_table_md5(spark: SparkSession, root: str) -> DataFrame:
    from trackport.plans.ordered_digest import ordered_table_md5 as build
    return build(spark, keyed(pre_schema(spark, root)), keyed(post_schema(spark, root)))


def ordered_range_md5(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return range_digests.ordered_range_md5(keyed(pre_schema(spark, root)), keyed(post_schema(spark, root)), k)


# ------------------------------------------------------------------ streams


def _stream_dirs(spark: SparkSession, state_dir: str | None) -> tuple[str, str]:
    base = (state_dir or scratch_path(spark, "stream")).rstrip("/")
    return f"{base}/store", f"{base}/checkpoint"


def daily_link_counts_stream(spark: SparkSession, root: str, state_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """New links per day and exact type, maintained as the link table streams in."""
    store, ckpt = _stream_dirs(spark, state_dir)
    links = incremental.stream_table(spark, root, "liaison", max_files_per_trigger=max_files_per_trigger)
    incremental.run_to_store(incremental.daily_link_counts(links), store, ckpt)
    return incremental.daily_link_counts_result(spark, store)


def daily_article_changes_stream(spark: SparkSession, root: str, state_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Header changes per day and mission, the header table streaming in, folders static."""
    store, ckpt = _stream_dirs(spark, state_dir)
    articles = incremental.stream_table(spark, root, "article", max_files_per_trigger=max_files_per_trigger)
    folder = read_table(spark, root, "folder")
    incremental.run_to_store(incremental.daily_article_changes(articles, folder), store, ckpt)
    return incremental.daily_article_changes_result(spark, store)


def link_lists_stream(spark: SparkSession, root: str, state_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Successor, predecessor and association lists kept current as links stream in."""
    store, ckpt = _stream_dirs(spark, state_dir)
    links = incremental.stream_table(spark, root, "liaison", max_files_per_trigger=max_files_per_trigger)
    incremental.run_to_store(incremental.link_list_entries(links), store, ckpt, output_mode="append")
    return incremental.link_lists_result(spark, store)


def fingerprint_stream(spark: SparkSession, root: str, state_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running row count and checksum of the link table and its migrated copy as they load."""
    store, ckpt = _stream_dirs(spark, state_dir)
    tables = {name: incremental.stream_table(spark, root, name, max_files_per_trigger=max_files_per_trigger)
              for name in ("liaison", "mig_liaison")}
    incremental.run_to_store(incremental.running_fingerprints(tables), store, ckpt)
    return incremental.fingerprint_result(spark, store, list(tables))


def row_diff_stream(spark: SparkSession, root: str, store_dir: str | None = None, state_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Check the id-keyed migrated tables against the open snapshot's row digests as they load.

    As in ``row_diff_from_digests``, a store without an open snapshot gets one first.
    """
    snapshots = reconcile.SnapshotStore(spark, store_dir or scratch_path(spark, "reconcile"))
    run_id = snapshots.open_run()
    if run_id is None or not snapshots.has(run_id, "row_digests"):
        run_id, _ = reconcile.take_pre_snapshot(spark, snapshots, pre_schema(spark, root), with_row_digests=True)
    stored = row_check.stored_counts(snapshots.read(run_id, "row_digests").where(F.col("table_name").isin(*KEYED_TABLES)))
    tables = {name: incremental.stream_table(spark, root, f"mig_{name}", max_files_per_trigger=max_files_per_trigger)
              for name in KEYED_TABLES}
    store, ckpt = _stream_dirs(spark, state_dir)
    incremental.run_to_store(row_check.settled_rows(tables, stored), store, ckpt)
    return row_check.row_check_result(spark, store, stored)


# ------------------------------------------------------------------ migration, as users see it


def folder_path_changes(spark: SparkSession, root: str) -> DataFrame:
    """Folders whose display path differs between the pre and migrated folder tables."""
    from trackport.plans.export_changes import folder_path_changes as build
    return build(read_table(spark, root, "folder"), read_table(spark, root, "mig_folder"))


def export_diff(spark: SparkSession, root: str) -> DataFrame:
    """Assignments whose export rows differ when exported from the pre and migrated tables."""
    from trackport.plans.export_changes import export_diff as build
    return build(load_tracker(spark, root), load_tracker(spark, root, prefix="mig_"))
