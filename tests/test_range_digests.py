"""Ordered range digests, recomputed in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from trackport import jobs
from trackport.plans.range_digests import ordered_range_md5
from tests.conftest import data_dir


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@pytest.mark.parametrize("k", [0, 3, 4, 40])
def test_ranges_match_plain_python(spark, k):
    rows = [(f"task{n}", f"v{n % 7}") for n in (1, 2, 10, 9_999, 10_000, 10_001, 19_999, 20_000, 2_147_400_000)]
    rows += [("task2", "again"), ("task2", "again"), ("doc5", "v"), ("plain", "v"), ("ab", "v")]
    ranges = defaultdict(list)
    for key, value in rows:
        ranges[key[:max(0, len(key) - k)]].append((key, md5(f"({key},{value})")))
    expected = {(name, len(held), md5("".join(digest for _, digest in sorted(held))))
                for name, held in ranges.items()}
    df = spark.createDataFrame(rows, "id string, value string")
    found = ordered_range_md5({"items": df}, {"items": df.repartition(5)}, k).collect()
    for side in ("pre", "post"):
        assert {tuple(row)[2:] for row in found if row.side == side} == expected


def test_every_keyed_row_is_in_a_range(spark):
    found = jobs.ordered_range_md5(spark, data_dir("odd")).where("side = 'pre' AND table_name = 'article'")
    rows = spark.read.parquet(data_dir("odd") + "/article.parquet").count()
    assert found.groupBy().sum("row_count").first()[0] == rows


def test_one_range_has_the_digest_of_the_whole_table(spark):
    whole = {tuple(r) for r in jobs.ordered_table_md5(spark, data_dir("odd")).collect()}
    ranges = jobs.ordered_range_md5(spark, data_dir("odd"), k=1000).collect()
    assert {(r.side, r.table_name, r.ordered_md5) for r in ranges} <= {(r[0], r[1], r[-1]) for r in whole}
