"""Items under new ids and rows checked while they load, against plain-Python results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from tests.conftest import data_dir, rows_written
from trackport import jobs
from trackport.operators import rekey
from trackport.operators.rekey import match_rekeyed
from trackport.sources.tables import read_table


def plain_match(pre, pre_links, post, post_links):
    """Pairs found round by round, with every candidate listed."""
    looks = [{i: look for i, *look in map(tuple, side)} for side in (pre, post)]
    alike = [defaultdict(list), defaultdict(list)]
    for side in (0, 1):
        for i, look in looks[side].items():
            alike[side][tuple(look)].append(i)
    pairs = {(ids[0], alike[1][look][0]): 0 for look, ids in alike[0].items() if len(ids) == len(alike[1][look]) == 1}
    links = [defaultdict(set), defaultdict(set)]
    for side, rows in ((0, pre_links), (1, post_links)):
        for a, b, kind in rows:
            links[side][a].add((kind, True, b))
            links[side][b].add((kind, False, a))
    for number in range(1, 100):
        to_post = dict(pairs)
        known = {a: b for a, b in to_post}
        candidates = [defaultdict(set), defaultdict(set)]
        for a, look in looks[0].items():
            anchors = {(kind, out, known[b]) for kind, out, b in links[0][a] if b in known}
            for b in alike[1][tuple(look)]:
                if a not in known and b not in known.values() and anchors & links[1][b]:
                    candidates[0][a].add(b)
                    candidates[1][b].add(a)
        new = {(a, min(bs)): number for a, bs in candidates[0].items() if len(bs) == 1 and len(candidates[1][min(bs)]) == 1}
        if not new:
            return {(a, b, n) for (a, b), n in pairs.items()}
        pairs |= new


def test_matches_plain_search(spark):
    draw = random.Random(4)
    items = [(f"i{n}", draw.choice(["A", "B", None, "", f"only{n}"]), draw.choice(["u1", "u2"])) for n in range(60)]
    links = [(f"i{draw.randrange(62)}", f"i{draw.randrange(62)}", draw.choice(["Generic", "generic"])) for _ in range(110)]
    post = [(f"new{i}", title, user) for i, title, user in items if i != "i7"] + [("newi3", *items[3][1:])]
    post_links = [(f"new{a}", f"new{b}", kind) for a, b, kind in links[3:]]
    draw.shuffle(post)
    tables = [spark.createDataFrame(rows, ddl) for rows, ddl in (
        (items, "id string, title string, created_by_id string"), (links, "origin_id string, target_id string, liaison_type_name string"),
        (post, "id string, title string, created_by_id string"), (post_links, "origin_id string, target_id string, liaison_type_name string"))]
    found = {tuple(row) for row in match_rekeyed(*tables).collect()}
    assert found == plain_match(items, links, post, post_links)
    assert max(row[2] for row in found) >= 1


def test_links_of_items_found_at_once_are_not_carried_on(spark, monkeypatch):
    items = [(f"i{n}", f"only{n}", "u") for n in range(100)] + [("a", "same", "u"), ("b", "same", "u")]
    links = [(f"i{n}", f"i{n + 1}", "Generic") for n in range(99)] + [("a", "i1", "Generic"), ("b", "i2", "Generic")]
    tables = [spark.createDataFrame(rows, ddl) for prefix in ("", "new") for rows, ddl in (
        ([(prefix + i, title, user) for i, title, user in items], "id string, title string, created_by_id string"),
        ([(prefix + a, prefix + b, kind) for a, b, kind in links],
         "origin_id string, target_id string, liaison_type_name string"))]
    written = rows_written(monkeypatch, rekey)
    found = {tuple(row) for row in match_rekeyed(*tables).collect()}
    assert found == {(f"i{n}", f"newi{n}", 0) for n in range(100)} | {("a", "newa", 1), ("b", "newb", 1)}
    assert 0 < sum(n for kind, n in written if kind == "links") <= 4


def test_stream_agrees_with_row_diff_at_any_split(spark, scratch):
    root, split = data_dir("odd"), f"{scratch}/tables"
    names = ("assignmentmgr_assignment", "article", "folder", "user_info")
    for name in (*names, "liaison", "migration_log"):
        read_table(spark, root, name).write.parquet(f"{split}/{name}.parquet")
    for name in names:
        read_table(spark, root, f"mig_{name}").repartition(3).write.parquet(f"{split}/mig_{name}.parquet")
    dirs = dict(store_dir=f"{scratch}/store", state_dir=f"{scratch}/state")
    result = jobs.row_diff_stream(spark, split, max_files_per_trigger=1, **dirs).collect()
    pre, post = ({(name, row.id): Counter() for name in names for row in read_table(spark, root, prefix + name).collect()}
                 for prefix in ("", "mig_"))
    for counts, prefix in ((pre, ""), (post, "mig_")):
        for name in names:
            for row in read_table(spark, root, prefix + name).collect():
                counts[name, row.id][tuple(row)] += 1
    expected = {}
    for key in {*pre, *post}:
        a, b = pre.get(key, Counter()), post.get(key, Counter())
        if a != b:
            expected[key] = (sum((b - a).values()), sum((a - b).values()))
    assert {(r.table_name, r.key): (r.n_unexpected, r.n_missing) for r in result} == expected
    assert {(r.table_name, r.key) for r in jobs.row_diff(spark, root).collect()} == set(expected)
    batches = spark.read.option("basePath", f"{scratch}/state/store").parquet(f"{scratch}/state/store/batch=*")
    assert batches.select("_batch").distinct().count() > 1 and batches.where("n_unexpected > 0").count() > 0
    # Another run over the same files finds nothing new and counts nothing twice.
    assert Counter(jobs.row_diff_stream(spark, split, **dirs).collect()) == Counter(result)
