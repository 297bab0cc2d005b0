"""Graph jobs against plain-Python walks; estimates against exact answers."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from tests.conftest import data_dir, rows_written
from trackport.operators import graph, profiling
from trackport.plans import reconcile
from trackport.sources.catalog import keyed, post_schema, pre_schema
from trackport.sources.tables import read_table


def live_edges(liaison, type_name):
    rows = liaison.filter((liaison.liaison_type_name == type_name) & (liaison.is_deleted == False)) \
        .select("origin_id", "target_id").collect()
    return {(r[0], r[1]) for r in rows}


def bfs_closure(edges):
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    result = {}
    for start in list(out):
        seen = {}
        queue = deque((n, 1) for n in out[start])
        while queue:
            node, hops = queue.popleft()
            if node in seen:
                continue
            seen[node] = hops
            queue.extend((n, hops + 1) for n in out.get(node, ()))
        for node, hops in seen.items():
            result[(start, node)] = hops
    return result


@pytest.fixture(scope="module")
def liaison(spark):
    return read_table(spark, data_dir("sf0.01"), "liaison")


def test_dependency_closure_matches_bfs(spark, liaison):
    expected = bfs_closure(live_edges(liaison, "assignmentDependency"))
    got = {(r[0], r[1]): r[2] for r in graph.dependency_closure(liaison).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dependency_cycles_match_strong_components(spark, folder):
    liaison = read_table(spark, data_dir(folder), "liaison")
    closure = bfs_closure(live_edges(liaison, "assignmentDependency"))
    on_cycle = {a for (a, b) in closure if a == b}
    expected = {}
    for x in on_cycle:
        members = {y for y in on_cycle if (x, y) in closure and (y, x) in closure} | {x}
        expected[x] = min(members)
    sizes = defaultdict(int)
    for c in expected.values():
        sizes[c] += 1
    got = {r["id"]: (r["component"], r["cycle_size"]) for r in graph.dependency_cycles(liaison).collect()}
    assert got == {x: (c, sizes[c]) for x, c in expected.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_dependency_cycles_on_random_graphs(spark, seed):
    import datetime as dt
    import random
    rng = random.Random(seed)
    # Made-up links: random edges over 30 ids, a few self links and repeats.
    edges = [(f"t{rng.randrange(30)}", f"t{rng.randrange(30)}") for _ in range(45)]
    edges += edges[:5]
    rows = [(a, b, "assignmentDependency", False, dt.datetime(2020, 1, 1)) for a, b in edges]
    rows.append(("t1", "t2", "assignmentDependency", None, dt.datetime(2020, 1, 1)))
    links = spark.createDataFrame(rows, "origin_id string, target_id string, liaison_type_name string, "
                                        "is_deleted boolean, date_created timestamp_ntz")
    closure = bfs_closure(set(edges))
    on_cycle = {a for (a, b) in closure if a == b}
    expected = {x: min({y for y in on_cycle if (x, y) in closure and (y, x) in closure} | {x})
                for x in on_cycle}
    got = {r["id"]: r["component"] for r in graph.dependency_cycles(links).collect()}
    assert got == expected


def test_association_components_match_union_find(spark, liaison):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in live_edges(liaison, "Generic"):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    expected = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r["id"]: (r["component"], r["size"]) for r in graph.association_components(liaison).collect()}
    assert got == expected


def test_critical_path_on_small_graph(spark):
    import datetime as dt
    t0 = dt.datetime(2020, 1, 1)
    links = spark.createDataFrame([
        ("task1", "task2", "assignmentDependency", False, t0),
        ("task2", "task3", "assignmentDependency", False, t0),
        ("task1", "task3", "assignmentDependency", False, t0),
        ("task4", "task5", "assignmentDependency", False, t0),
        ("task5", "task4", "assignmentDependency", False, t0),
        ("task5", "task6", "assignmentDependency", False, t0),
    ], "origin_id string, target_id string, liaison_type_name string, is_deleted boolean, date_created timestamp_ntz")
    tasks = spark.createDataFrame([(f"task{i}", h) for i, h in
                                   [(1, 5), (2, None), (3, 7), (4, 1), (5, 1), (6, 2), (7, 3)]],
                                  "id string, estimated_hours int")
    got = {r[0]: tuple(r[1:]) for r in graph.critical_path_hours(links, tasks).collect()}
    assert got["task1"] == (5, 1, False)
    assert got["task2"] == (5, 2, False)
    assert got["task3"] == (12, 3, False)
    assert got["task7"] == (3, 1, False)
    assert got["task4"] == (None, None, True) and got["task6"] == (None, None, True)


def longest_chains(edges, hours):
    """Plain-Python critical paths: closure for cycle blocking, memoised recursion for chains."""
    edges = {(a, b) for a, b in edges if a in hours and b in hours}
    closure = bfs_closure(edges)
    on_cycle = {a for (a, b) in closure if a == b}
    blocked = on_cycle | {b for (a, b) in closure if a in on_cycle}
    preds = defaultdict(set)
    for a, b in edges:
        preds[b].add(a)
    memo = {}

    def chain(n):
        if n not in memo:
            best = (0, 0)
            for p in preds[n]:
                best = max(best, chain(p))
            memo[n] = (hours[n] + best[0], best[1] + 1)
        return memo[n]
    return {n: (None, None, True) if n in blocked else (*chain(n), False) for n in hours}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_critical_path_matches_recursion(spark, folder):
    import sys
    sys.setrecursionlimit(100_000)
    links = read_table(spark, data_dir(folder), "liaison")
    tasks = read_table(spark, data_dir(folder), "assignmentmgr_assignment")
    hours = {r[0]: r[1] or 0 for r in tasks.select("id", "estimated_hours").collect()}
    expected = longest_chains(live_edges(links, "assignmentDependency"), hours)
    got = {r[0]: tuple(r[1:]) for r in graph.critical_path_hours(links, tasks).collect()}
    assert got == expected


def test_peel_keeps_what_lies_on_or_behind_a_cycle(spark):
    # Made-up graph: a -> b -> (c <-> d) -> e -> f, a self link on g, g -> h, and a lone edge i -> j.
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d"), ("d", "c"), ("d", "e"), ("e", "f"),
                                   ("g", "g"), ("g", "h"), ("i", "j")], "src string, dst string")
    nodes = edges.selectExpr("src AS node").union(edges.selectExpr("dst AS node")).distinct()
    behind = {r[0] for r in graph.peel(nodes, edges).collect()}
    assert behind == {"c", "d", "e", "f", "g", "h"}
    ahead = {r[0] for r in graph.peel(nodes, edges, "dst", "src").collect()}
    assert ahead == {"a", "b", "c", "d", "g"}


def test_closure_and_cycles_fold_round_tables(spark, monkeypatch):
    import datetime as dt
    monkeypatch.setattr(graph, "COMPACT_EVERY", 2)
    # Made-up links: a chain of 10 closed into one loop, with a tail leaving it.
    edges = [(f"n{i}", f"n{i + 1}") for i in range(9)] + [("n9", "n0"), ("n4", "t0"), ("t0", "t1")]
    links = spark.createDataFrame([(a, b, "assignmentDependency", False, dt.datetime(2020, 1, 1)) for a, b in edges],
                                  "origin_id string, target_id string, liaison_type_name string, "
                                  "is_deleted boolean, date_created timestamp_ntz")
    closure = {(r[0], r[1]): r[2] for r in graph.dependency_closure(links).collect()}
    assert closure == bfs_closure(set(edges))
    cycles = {r["id"]: (r["component"], r["cycle_size"]) for r in graph.dependency_cycles(links).collect()}
    assert cycles == {f"n{i}": ("n0", 10) for i in range(10)}


def test_critical_path_folds_round_tables(spark, monkeypatch):
    import datetime as dt
    monkeypatch.setattr(graph, "COMPACT_EVERY", 3)
    # Made-up tasks: a chain of 12, a branch into it, and a loop feeding its tail.
    edges = [(f"c{i}", f"c{i + 1}") for i in range(11)] + [("b0", "c5"), ("x0", "x1"), ("x1", "x0"), ("x1", "c11")]
    hours = {f"c{i}": i % 4 for i in range(12)} | {"b0": 40, "x0": 1, "x1": None, "lone": 2}
    links = spark.createDataFrame([(a, b, "assignmentDependency", False, dt.datetime(2020, 1, 1)) for a, b in edges],
                                  "origin_id string, target_id string, liaison_type_name string, "
                                  "is_deleted boolean, date_created timestamp_ntz")
    tasks = spark.createDataFrame(list(hours.items()), "id string, estimated_hours int")
    expected = longest_chains(edges, {k: v or 0 for k, v in hours.items()})
    got = {r[0]: tuple(r[1:]) for r in graph.critical_path_hours(links, tasks).collect()}
    assert got == expected


def test_approx_distinct_targets_within_five_percent(spark, liaison):
    rows = liaison.filter("is_deleted = false").selectExpr("liaison_type_name", "target_id").collect()
    distinct, counts = defaultdict(set), defaultdict(int)
    for r in rows:
        distinct[r[0]].add(r[1])
        counts[r[0]] += 1
    for r in profiling.approx_distinct_targets(liaison).collect():
        true = len(distinct[r["liaison_type_name"]])
        assert abs(r["approx_targets"] - true) <= 0.05 * true
        assert r["n_rows"] == counts[r["liaison_type_name"]]


def test_frequent_link_origins_bounds(spark, liaison):
    rows = [r[0] for r in liaison.select("origin_id").collect()]
    total = len(rows)
    counts = defaultdict(int)
    for o in rows:
        counts[o] += 1
    got = {r["origin_id"]: r["approx_share"] for r in
           profiling.frequent_link_origins(liaison.repartition(5)).collect()}
    for origin, c in counts.items():
        share = c / total
        if share >= 0.01:
            assert origin in got and abs(got[origin] - share) <= 0.001
        if share < 0.009:
            assert origin not in got


def test_hub_ranks_keep_ties(spark, liaison):
    rows = liaison.filter("is_deleted = false").select("origin_id", "target_id").collect()
    counts = defaultdict(int)
    for o, t in rows:
        counts[o] += 1
        counts[t] += 1
    ordered = sorted(counts.values(), reverse=True)
    got = {r["id"]: (r["n_links"], r["rank"]) for r in profiling.hub_assignments(liaison, 10).collect()}
    for i, (n, rank) in got.items():
        assert counts[i] == n and rank == 1 + sum(1 for v in counts.values() if v > n) and rank <= 10
    assert len(got) == sum(1 for v in counts.values() if 1 + sum(1 for w in ordered if w > v) <= 10)


def test_sampled_row_diff_rate_close_to_exact(spark):
    root = data_dir("sf0.1")
    pre, post = keyed(pre_schema(spark, root)), keyed(post_schema(spark, root))
    diff = reconcile.row_diff(pre, post).groupBy("table_name").count().collect()
    changed = {r[0]: r[1] for r in diff}
    ids = {}
    for name in pre:
        ids[name] = pre[name].select("id").unionByName(post[name].select("id")).distinct().count()
    for r in reconcile.sampled_row_diff_rate(pre, post, 0.1).collect():
        f = changed.get(r["table_name"], 0) / ids[r["table_name"]]
        if f * ids[r["table_name"]] >= 2000:
            assert abs(r["approx_changed_share"] - f) <= 0.2 * f
        else:  # four standard errors of a sample of this size
            assert abs(r["approx_changed_share"] - f) <= max(0.02, 4 * (f * (1 - f) / r["sampled_ids"]) ** 0.5)
        assert abs(r["sampled_ids"] - 0.1 * ids[r["table_name"]]) <= 4 * (0.09 * ids[r["table_name"]]) ** 0.5


def test_components_of_long_chains_shrink_from_round_to_round(spark, monkeypatch):
    n = 2_000
    pairs = spark.range(n).where("id % 1000 > 0").selectExpr("id AS src", "id - 1 AS dst")
    written = rows_written(monkeypatch, graph)
    found = {tuple(row) for row in graph.connected_components(pairs).collect()}
    assert found == {(i, i // 1000 * 1000) for i in range(n)}
    assert sum(rows for _, rows in written) <= 8 * n
