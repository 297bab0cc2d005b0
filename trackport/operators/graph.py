"""Graph jobs over the link table: dependency closure, cycles, clusters, critical paths.

All are iterative DataFrame joins; each round is one job that writes its table
to the checkpoint folder (lineage stays short and a lost executor repeats one
round) and observes the loop's stop condition while writing. Repeated links count once.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackport.operators.links import association_edges, dependency_edges
from trackport.session import materialize, release, write_table

# Iterative jobs fold the per-round tables of finished rows every this many rounds.
COMPACT_EVERY = 32


def _edges(liaison: DataFrame) -> DataFrame:
    return (dependency_edges(liaison)
            .select(F.col("origin_id").alias("src"), F.col("target_id").alias("dst")).distinct())


def dependency_closure(liaison: DataFrame) -> DataFrame:
    """(ancestor, descendant, hops): every pair joined by a dependency path, with the fewest hops.

    Breadth-first and semi-naive: each round extends only the pairs found in the
    previous round by one edge and keeps the pairs not seen before, so a pair is
    first found at its smallest hop count and every round does new work only.
    """
    edges = materialize(_edges(liaison), "edges")
    frontier = edges.select(F.col("src").alias("ancestor"), F.col("dst").alias("descendant"),
                            F.lit(1).alias("hops"))
    levels = [frontier]
    while True:
        reach = _union(levels)
        step = (frontier.join(edges, frontier.descendant == edges.src)
                .select("ancestor", F.col("dst").alias("descendant"), (F.col("hops") + 1).alias("hops"))
                .dropDuplicates(["ancestor", "descendant"]))
        new, stats, _ = write_table(step.join(reach, ["ancestor", "descendant"], "left_anti"),
                                    "closure", {"n": F.count(F.lit(1))})
        if not stats.get("n"):
            return reach.select("ancestor", "descendant", F.col("hops").cast("int"))
        levels = _folded(levels + [new], "closure")
        frontier = new


def _folded(frames: list[DataFrame], kind: str) -> list[DataFrame]:
    """``frames``, written as one table once there are ``COMPACT_EVERY`` of them, so plans stay small."""
    return [materialize(_union(frames), kind)] if len(frames) >= COMPACT_EVERY else frames


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def peel(nodes: DataFrame, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node): the nodes left after repeatedly removing every node with no edge from a kept node.

    Edges run ``src`` to ``dst``; swap the two to peel from the other end. Each
    round removes the current sources and lowers their successors' count of
    incoming edges, so each edge is followed once. What remains is on a cycle or
    behind one.
    """
    indegree = edges.groupBy(F.col(dst).alias("i_node")).agg(F.count(F.lit(1)).alias("waiting"))
    # Removed nodes are dropped at once, so each round reads only the nodes left.
    left = (nodes.join(indegree, nodes.node == indegree.i_node, "left")
            .select("node", F.coalesce("waiting", F.lit(0)).alias("waiting")))
    ready = F.col("waiting") == F.lit(0)
    previous = None
    spark = nodes.sparkSession
    while True:
        removed = left.filter(ready).select(F.col("node").alias("p"))
        lowered = (edges.join(removed, edges[src] == removed.p)
                   .groupBy(F.col(dst).alias("o_node")).agg(F.count(F.lit(1)).alias("k")))
        kept = left.filter(~ready)
        updated = (kept.join(lowered, kept.node == lowered.o_node, "left")
                   .select("node", (F.col("waiting") - F.coalesce("k", F.lit(0))).alias("waiting")))
        left, stats, path = write_table(updated, "peel", {"ready": F.sum(ready.cast("int"))})
        release(spark, previous)
        previous = path
        if not stats.get("ready"):
            return left.select("node")


def _within(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    keep = nodes.select(F.col("node").alias("k"))
    return edges.join(keep, edges.src == keep.k, "left_semi").join(keep, edges.dst == keep.k, "left_semi")


def _smallest_ancestor(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): the smallest id that reaches each node (itself included).

    Labels flow along edges, then each node also takes its label's label: the
    label reaches the label's node, which reaches the node, so the jump is
    sound and shortens long chains.
    """
    labels = nodes.select("node", F.col("node").alias("label"))
    previous = None
    spark = nodes.sparkSession
    while True:
        via = edges.join(labels, edges.src == labels.node).select(F.col("dst").alias("node"), "label")
        stepped = labels.unionByName(via).groupBy("node").agg(F.min("label").alias("label"))
        hop = stepped.select(F.col("node").alias("h_id"), F.col("label").alias("h_label"))
        jumped = (stepped.join(hop, stepped.label == hop.h_id, "left")
                  .select("node", F.least("label", F.coalesce("h_label", "label")).alias("label")))
        old = labels.select(F.col("node").alias("o_id"), F.col("label").alias("old"))
        compared = jumped.join(old, jumped.node == old.o_id, "left").select(
            "node", "label", F.coalesce(F.col("label") != F.col("old"), F.lit(True)).alias("moved"))
        written, stats, path = write_table(compared, "labels", {"moved": F.sum(F.col("moved").cast("int"))})
        release(spark, previous)
        previous = path
        labels = written.select("node", "label")
        if not stats.get("moved"):
            return labels


def _reaching_root(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): nodes that reach the root of their label, the root's strong component.

    The root of label c is node c itself. Marks spread backwards from the roots
    along edges whose two ends share a label, one round per step.
    """
    s = labels.select(F.col("node").alias("s_node"), F.col("label").alias("s_label"))
    d = labels.select(F.col("node").alias("d_node"), F.col("label").alias("d_label"))
    same = (edges.join(s, edges.src == s.s_node).join(d, edges.dst == d.d_node)
            .filter(F.col("s_label") == F.col("d_label")).select("src", "dst"))
    same = materialize(same, "same")
    marked = [materialize(labels.filter(F.col("node") == F.col("label"))
                          .select("node", F.col("label").alias("component")), "marked")]
    frontier = marked[0]
    while True:
        seen = _union(marked)
        reached = (same.join(frontier, same.dst == frontier.node)
                   .select(F.col("src").alias("node"), "component").distinct())
        new, stats, _ = write_table(reached.join(seen, "node", "left_anti"), "marked",
                                    {"n": F.count(F.lit(1))})
        if not stats.get("n"):
            return seen
        marked = _folded(marked + [new], "marked")
        frontier = new


def dependency_cycles(liaison: DataFrame) -> DataFrame:
    """(id, component, cycle_size): ids on a directed dependency cycle (a self link included).

    ``component`` is the smallest id of the strong component (the loop) the id
    belongs to. No transitive closure is built: peeling from both ends keeps
    only the ids on or between cycles; there, each id is labelled with the
    smallest id that reaches it, and the ids that reach their label's root are
    that root's strong component. Components found are removed and the rest is
    labelled again until no id is left.
    """
    edges = materialize(_edges(liaison), "edges")
    ends = (edges.select(F.col("src").alias("node"))
            .unionByName(edges.select(F.col("dst").alias("node"))).distinct())
    core, core_edges, found = ends, edges, []
    while True:
        # Ids between two loops become ends once a loop is removed, so both ends are peeled again.
        behind = peel(core, core_edges)
        core = peel(behind, _within(core_edges, behind), "dst", "src")
        core_edges = materialize(_within(core_edges, core), "core_edges")
        labels = _smallest_ancestor(core, core_edges)
        components, stats, _ = write_table(_reaching_root(labels, core_edges),
                                           "components", {"n": F.count(F.lit(1))})
        found.append(components)
        core, left, _ = write_table(core.join(components, "node", "left_anti"), "core",
                                    {"n": F.count(F.lit(1))})
        if not left.get("n"):
            break
        core_edges = _within(core_edges, core)
    members = _union(found)
    sizes = members.groupBy(F.col("component").alias("c")).agg(F.count(F.lit(1)).alias("cycle_size"))
    loops = edges.filter(F.col("src") == F.col("dst")).select(F.col("src").alias("l"))
    sized = members.join(sizes, members.component == sizes.c)
    return (sized.join(loops, sized.node == loops.l, "left")
            .filter((F.col("cycle_size") > 1) | F.col("l").isNotNull())
            .select(F.col("node").alias("id"), "component", F.col("cycle_size").cast("bigint")))


def connected_components(pairs: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each id of the undirected pairs (src, dst) is joined to.

    Each round merges every id into the neighbour, itself included, that comes first
    in a random order, and then into that one's choice. Pairs whose two ends merged
    are dropped, equal ones kept once, so the rounds shrink quickly and the first
    few do nearly all the work. Going back through the merges gives every id its
    last one. That one stays connected: the pair that joined it to the merged id
    still joins it to its own choice.
    """
    spark = pairs.sparkSession

    def once(rows: DataFrame) -> DataFrame:
        return rows.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()

    def ranked(column: str) -> Column:
        return F.struct(F.xxhash64(column).alias("rank"), F.col(column).alias("id"))

    edges, _, path = write_table(once(pairs), "edges")
    merges, tables = [], []
    while True:
        ends = edges.select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("other")),
                                              F.struct(F.col("dst").alias("id"), F.col("src").alias("other"))))
                            .alias("end")).select("end.*")
        first = (ends.groupBy("id").agg(F.min(ranked("other")).alias("near"))
                 .select("id", F.least("near", ranked("id"))["id"].alias("into")))
        after = first.select(F.col("id").alias("_via"), F.col("into").alias("_then"))
        merged, _, merged_path = write_table(first.join(after, F.col("into") == F.col("_via"))
                                             .select("id", F.col("_then").alias("into")), "merged")
        merges.append(merged)
        tables.append(merged_path)
        for end in ("src", "dst"):
            edges = (edges.join(merged.toDF("_id", "_into"), F.col(end) == F.col("_id"))
                     .withColumn(end, F.col("_into")).drop("_id", "_into"))
        edges, left, after_path = write_table(once(edges.where("src != dst")), "edges", {"n": F.count(F.lit(1))})
        release(spark, path)
        path = after_path
        if not left.get("n"):
            break
    last = merges.pop()
    for merged in reversed(merges):
        last = (merged.join(last.toDF("_id", "_last"), F.col("into") == F.col("_id"), "left")
                .select("id", F.coalesce("_last", "into").alias("into")))
    last, _, last_path = write_table(last, "merged")
    names = last.groupBy(F.col("into").alias("_into")).agg(F.min("id").alias("component"))
    result = materialize(last.join(names, F.col("into") == F.col("_into")).select("id", "component"), "clusters")
    for table in (path, last_path, *tables):
        release(spark, table)
    return result


def association_components(liaison: DataFrame) -> DataFrame:
    """(id, component, size): clusters of ids joined by live associations; component is the smallest id."""
    members = connected_components(association_edges(liaison).select(
        F.col("id").alias("src"), F.col("other").alias("dst")))
    sizes = members.groupBy(F.col("component").alias("label")).agg(F.count(F.lit(1)).alias("size"))
    return (members.join(sizes, members.component == sizes.label)
            .select("id", "component", F.col("size").cast("bigint")))


def critical_path_hours(liaison: DataFrame, assignment: DataFrame) -> DataFrame:
    """Per assignment: the longest chain of estimated hours along dependency links ending at it.

    Columns: assignment_id, chain_hours (its own hours plus the heaviest chain of
    predecessors; NULL hours count as 0), chain_length (assignments on that
    chain; the longer one among equally heavy chains) and blocked_by_cycle (true
    when a dependency cycle precedes or contains it; its chain is then
    unbounded and the two numbers are NULL). Only live links between existing
    assignments are followed; a repeated link counts once.

    Topological peeling: each round settles every assignment whose
    predecessors are all settled, offers its chain to its successors (the best
    offer per successor is aggregated map-side) and lowers their count of
    unsettled predecessors. Each link is followed once, the rounds number the
    longest chain's length, and no transitive closure is built. A round reads
    only the assignments still waiting, so the long tail of rounds behind a few
    long chains costs little. Assignments still unsettled when a round settles
    nothing are exactly those on or behind a cycle.
    """
    tasks = assignment.select(F.col("id").alias("node"),
                              F.coalesce("estimated_hours", F.lit(0)).cast("bigint").alias("hours"))
    ids = tasks.select(F.col("node").alias("k"))
    raw = _edges(liaison)
    dag = materialize(raw.join(ids, raw.src == ids.k, "left_semi")
                      .join(ids, raw.dst == ids.k, "left_semi"), "dag")
    indegree = dag.groupBy(F.col("dst").alias("i_node")).agg(F.count(F.lit(1)).alias("waiting"))
    # Only unsettled assignments are carried from round to round; a settled
    # row is final and stays in the table of the round that settled it.
    active = (tasks.join(indegree, tasks.node == indegree.i_node, "left")
              .select("node", "hours", F.col("hours").alias("chain_hours"),
                      F.lit(1).alias("chain_length"), F.coalesce("waiting", F.lit(0)).alias("waiting")))
    ready = F.col("waiting") == F.lit(0)
    settled_parts: list[DataFrame] = []
    round_paths: list[str] = []
    spark = liaison.sparkSession
    for i in count():
        sources = active.filter(ready).select(F.col("node").alias("p"), F.col("chain_hours").alias("p_hours"),
                                              F.col("chain_length").alias("p_len"))
        offers = (dag.join(sources, dag.src == sources.p)
                  .groupBy(F.col("dst").alias("o_node"))
                  .agg(F.max(F.struct("p_hours", "p_len")).alias("o"), F.count(F.lit(1)).alias("k")))
        nxt = active.join(offers, active.node == offers.o_node, "left")
        better = F.col("o").isNotNull() & (
            (F.col("hours") + F.col("o.p_hours") > F.col("chain_hours"))
            | ((F.col("hours") + F.col("o.p_hours") == F.col("chain_hours"))
               & (F.col("o.p_len") + 1 > F.col("chain_length"))))
        updated = nxt.select(
            "node", "hours",
            F.when(better, F.col("hours") + F.col("o.p_hours")).otherwise(F.col("chain_hours")).alias("chain_hours"),
            F.when(better, F.col("o.p_len") + 1).otherwise(F.col("chain_length")).alias("chain_length"),
            (F.col("waiting") - F.coalesce("k", F.lit(0))).alias("waiting"),
            ready.alias("settled"))
        # Observed while writing: how many assignments the next round would settle.
        written, stats, path = write_table(updated, "paths", {
            "ready": F.sum((~F.col("settled") & (F.col("waiting") == F.lit(0))).cast("int"))})
        settled_parts.append(written.filter(F.col("settled")).drop("settled"))
        round_paths.append(path)
        active = written.filter(~F.col("settled")).drop("settled")
        if not stats.get("ready"):
            break
        if (i + 1) % COMPACT_EVERY == 0:
            # Fold the settled rows of earlier rounds into one table so the
            # result's plan stays small; the last round's table feeds the next.
            folded, _, folded_path = write_table(_union(settled_parts), "settled")
            for old in round_paths[:-1]:
                release(spark, old)
            settled_parts, round_paths = [folded], [folded_path, round_paths[-1]]
    done = _union(settled_parts).select(
        F.col("node").alias("assignment_id"), "chain_hours",
        F.col("chain_length").cast("int").alias("chain_length"), F.lit(False).alias("blocked_by_cycle"))
    blocked = active.select(
        F.col("node").alias("assignment_id"), F.lit(None).cast("bigint").alias("chain_hours"),
        F.lit(None).cast("int").alias("chain_length"), F.lit(True).alias("blocked_by_cycle"))
    return done.unionByName(blocked)
