"""Folder-tree operators: parent chains by pointer jumping, paths, ancestors and checks.

Every folder points to at most one next folder (its parent, or the parent the
path climb may take). The chain of a folder is found by *pointer jumping*:
after round k each folder holds the first 2^k folders of its chain and a
pointer 2^k steps ahead, and one self-join doubles both. A tree of depth D is
resolved in about log2(D) + 1 joins instead of D. Each round is one job that
writes its table to the checkpoint folder (lineage stays short, a lost executor
only repeats one round) and observes the loop's stop condition while writing.

A chain that would visit a folder twice is a cycle; it is detected exactly (a
repeated id in the held prefix) and such chains stop growing, so the loop
always ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackport.functions.expressions import CLIMBABLE_PREFIX, is_false, is_true
from trackport.session import release, write_table


class FolderCycleError(RuntimeError):
    """A folder chain returns to a folder it already reached."""


def walk_chains(nodes: DataFrame, payload: tuple[str, ...] = (), max_rounds: int = 64
                ) -> tuple[DataFrame, bool]:
    """Resolve the chain of every node.

    ``nodes`` has one row per node with columns ``node``, ``nxt`` (NULL ends the
    chain) and the ``payload`` columns. Returns ``(chains, has_cycle)`` where
    ``chains`` has ``node``, ``seg`` (array of structs ``id`` + payload: the node
    itself first, then each next node in order) and ``cyclic``. For an acyclic
    chain ``seg`` is the whole chain; for a cyclic one it is a prefix long
    enough to contain a repeated id.
    """
    entry = F.struct(F.col("node").alias("id"), *[F.col(p) for p in payload])
    state = nodes.select("node", F.col("nxt").alias("jump"), F.array(entry).alias("seg"),
                         F.lit(False).alias("cyclic"))
    previous = None
    for _ in range(max_rounds):
        growing = state.filter(F.col("jump").isNotNull() & ~F.col("cyclic"))
        settled = state.filter(F.col("jump").isNull() | F.col("cyclic"))
        right = state.select(F.col("node").alias("r_node"), F.col("jump").alias("r_jump"),
                             F.col("seg").alias("r_seg"))
        joined = growing.join(right, growing.jump == right.r_node, "left")
        seg = F.when(F.col("r_node").isNull(), F.col("seg")).otherwise(
            F.concat(F.col("seg"), F.col("r_seg")))
        grown = joined.select("node", F.col("r_jump").alias("jump"), seg.alias("seg"))
        ids = F.transform(F.col("seg"), lambda x: x["id"])
        grown = grown.withColumn("cyclic", F.size(F.array_distinct(ids)) < F.size(ids))
        state, stats, path = write_table(settled.unionByName(grown), "chains", {
            "open": F.sum(F.when(F.col("jump").isNotNull() & ~F.col("cyclic"), 1).otherwise(0)),
            "cyc": F.max(F.col("cyclic").cast("int"))})
        release(state.sparkSession, previous)
        previous = path
        if not stats.get("open"):
            return state, bool(stats.get("cyc") or 0)
    raise RuntimeError(f"folder chains did not resolve within {max_rounds} rounds")


def _with_parent(folder: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    parents = folder.select(F.col("id").alias("p_id"), F.col("is_deleted").alias("p_deleted"))
    child = folder.select(*columns)
    return child.join(parents, child.parent_folder_id == parents.p_id, "left")


def climb_nodes(folder: DataFrame, prefix: str = CLIMBABLE_PREFIX) -> DataFrame:
    """Each folder and the parent a path climb may take from it (exists, live, prefixed)."""
    j = _with_parent(folder, ("id", "parent_folder_id", "title", "is_deleted"))
    climbable = F.col("p_id").isNotNull() & is_false("p_deleted") & F.col("p_id").startswith(prefix)
    return j.select(F.col("id").alias("node"), F.when(climbable, F.col("p_id")).alias("nxt"),
                    "title", "is_deleted")


def parent_nodes(folder: DataFrame) -> DataFrame:
    """Each folder and its parent when that parent exists, ignoring deletion and prefix."""
    j = _with_parent(folder, ("id", "parent_folder_id", "mission_id", "is_deleted"))
    return j.select(F.col("id").alias("node"), F.col("p_id").alias("nxt"),
                    "parent_folder_id", "mission_id", "is_deleted")


def folder_chains(folder: DataFrame, prefix: str = CLIMBABLE_PREFIX) -> DataFrame:
    """(folder_id, chain): the folders a path climb reaches from each folder, level 0 first.

    A deleted start reaches nothing (empty chain). Fails on a climb cycle.
    """
    nodes = climb_nodes(folder, prefix)
    chains, has_cycle = walk_chains(nodes.select("node", "nxt", "title"), payload=("title",))
    if has_cycle:
        bad = chains.filter("cyclic").select("node").limit(5).collect()
        raise FolderCycleError("folder path climb returns to a folder already reached, from "
                               + ", ".join(r["node"] for r in bad))
    starts = nodes.select(F.col("node").alias("folder_id"), "is_deleted")
    empty = F.array().cast("array<struct<id:string,title:string>>")
    return (starts.join(chains, starts.folder_id == chains.node, "inner")
            .select("folder_id", F.when(is_false("is_deleted"), F.col("seg"))
                    .otherwise(empty).alias("chain")))


def paths_from_chains(chains: DataFrame) -> DataFrame:
    """(folder_id, path, depth) from ``folder_chains`` output."""
    titles = F.filter(F.reverse(F.transform("chain", lambda x: x["title"])), lambda t: t.isNotNull())
    return chains.select(
        "folder_id",
        F.when(F.size(titles) > 0, F.array_join(titles, " > ")).alias("path"),
        F.size("chain").cast("int").alias("depth"))


def folder_paths(folder: DataFrame, prefix: str = CLIMBABLE_PREFIX) -> DataFrame:
    """(folder_id, path, depth): titles of the reached folders, highest first, joined by ' > '."""
    return paths_from_chains(folder_chains(folder, prefix))


def folder_ancestors(folder: DataFrame, prefix: str = CLIMBABLE_PREFIX) -> DataFrame:
    """(start_id, level, ancestor_id, title) for every folder a climb reaches."""
    return (folder_chains(folder, prefix)
            .select(F.col("folder_id").alias("start_id"), F.posexplode("chain").alias("level", "a"))
            .select("start_id", F.col("level").cast("int"), F.col("a.id").alias("ancestor_id"),
                    F.col("a.title").alias("title")))


def folder_chain_breaks(folder: DataFrame, prefix: str = CLIMBABLE_PREFIX) -> DataFrame:
    """(folder_id, parent_folder_id, reason) where a climb will not take the named parent."""
    j = _with_parent(folder, ("id", "parent_folder_id"))
    reason = (F.when(F.col("p_id").isNull(), F.lit("parent_missing"))
               .when(~is_false("p_deleted"), F.lit("parent_deleted"))
               .when(~F.col("p_id").startswith(prefix), F.lit("parent_not_assignmentgrp")))
    return (j.filter(F.col("parent_folder_id").isNotNull())
            .select(F.col("id").alias("folder_id"), "parent_folder_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def parent_chains(folder: DataFrame, fail_on_cycle: bool = True) -> DataFrame:
    """(node, seg, cyclic, parent_folder_id, mission_id, is_deleted) along plain parent links."""
    nodes = parent_nodes(folder)
    chains, has_cycle = walk_chains(nodes.select("node", "nxt"))
    if has_cycle and fail_on_cycle:
        raise FolderCycleError("folder parent links form a cycle")
    return chains.join(nodes.drop("nxt"), "node")


def folder_cycle_check(folder: DataFrame) -> DataFrame:
    """(folder_id, cycle_length) for every folder lying on a parent-link loop."""
    chains = parent_chains(folder, fail_on_cycle=False).filter("cyclic")
    ids = F.transform("seg", lambda x: x["id"])
    again = F.array_position(F.slice(ids, 2, F.greatest(F.size(ids) - 1, F.lit(1))), F.col("node"))
    return (chains.select(F.col("node").alias("folder_id"), again.cast("int").alias("cycle_length"))
            .filter(F.col("cycle_length") > 0))


def mission_folder_stats(folder: DataFrame) -> DataFrame:
    """Per mission: folders, deleted, roots, broken parents and the deepest parent chain."""
    chains = parent_chains(folder)
    broken = F.col("parent_folder_id").isNotNull() & (F.size("seg") == 1)
    return (chains.groupBy("mission_id").agg(
        F.count(F.lit(1)).alias("folders"),
        F.count(F.when(is_true("is_deleted"), 1)).alias("deleted"),
        F.count(F.when(F.col("parent_folder_id").isNull(), 1)).alias("roots"),
        F.count(F.when(broken, 1)).alias("broken"),
        F.max(F.size("seg") - 1).cast("int").alias("max_depth")))


def subtree_totals(folder: DataFrame, direct: DataFrame) -> DataFrame:
    """(folder_id, direct, total) given ``direct`` = (folder_id, n) counts per folder."""
    chains = parent_chains(folder)
    counted = chains.join(direct, chains.node == direct.folder_id, "inner")
    totals = (counted.select(F.explode(F.transform("seg", lambda x: x["id"])).alias("folder_id"),
                             F.col("n"))
              .groupBy("folder_id").agg(F.sum("n").alias("total")))
    folders = chains.select(F.col("node").alias("folder_id"))
    return (folders.join(direct, "folder_id", "left").join(totals, "folder_id", "left")
            .select("folder_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("direct"),
                    F.coalesce("total", F.lit(0)).cast("bigint").alias("total")))
