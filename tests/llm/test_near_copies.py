"""The near-duplicate join against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, sentences, table
from trackport.llm.ngram_join import drop_near_copies, near_components, parity_bits


def brute_force(texts: dict[int, str | None], width: int, percent: int) -> dict[int, tuple[int, int]]:
    """(set size, smallest linked id) of every document."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in texts}
    for i, mine in sets.items():
        for j, other in sets.items():
            if i < j and mine and other and 100 * len(mine & other) >= percent * len(mine | other):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def edited(text: str, edits: int, draw: random.Random) -> str:
    """The text with some words replaced, left out or put in."""
    words = text.split()
    for _ in range(edits):
        at = draw.randrange(len(words))
        words[at:at + draw.randrange(2)] = [f"new{draw.randrange(99)}"] * draw.randrange(2)
    return " ".join(words)


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_components_equal_those_of_all_pairs(spark, width, percent):
    draw = random.Random(width)
    texts = list(ODD_TEXTS) * 2
    for seed in range(12):
        base = sentences(seed, draw.choice([4, 12, 40, 150, 600]))
        chain = base
        for _ in range(12):  # copies of one text, and a chain whose ends differ more than its links
            texts.append(edited(base, draw.randrange(len(base.split()) // 20 + 2), draw))
            chain = edited(chain, max(1, len(base.split()) // 60), draw)
            texts.append(chain)
    docs = table(spark, texts)
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_components(docs, width, percent).collect()}
    expected = brute_force(dict(enumerate(texts)), width, percent)
    assert found == expected
    assert len({g for _, g in expected.values()}) < len(texts) - 50
    kept = {row.doc_id for row in drop_near_copies(docs, width, percent).collect()}
    assert kept == {group for _, group in expected.values()}


def test_null_ids_clashing_columns_and_empty_tables(spark):
    docs = table(spark, ["a b c d e f"] * 3, "n_shingles id keys hub component")
    nameless = docs.selectExpr("CAST(NULL AS BIGINT) AS doc_id", *docs.columns[1:])
    kept = drop_near_copies(docs.unionByName(nameless))
    assert kept.columns == docs.columns
    assert sorted(row.doc_id is None for row in kept.collect()) == [False, True, True, True]
    assert near_components(docs.where("false")).count() == 0


def test_parity_bits_bound_the_difference():
    draw = np.random.default_rng(3)
    for n in (0, 1, 31, 33, 200, 700):
        shared = draw.integers(0, 2**63, n, np.uint64)
        a = np.unique(np.r_[shared, draw.integers(0, 2**63, n // 8, np.uint64)])
        b = np.unique(np.r_[shared, draw.integers(0, 2**63, n // 5, np.uint64)])
        bits = sorted((parity_bits(a).view(np.uint64), parity_bits(b).view(np.uint64)), key=len)
        folded = np.bitwise_xor.reduce(bits[1].reshape(-1, len(bits[0])))
        assert np.bitwise_count(folded ^ bits[0]).sum() <= len(np.setxor1d(a, b))
        assert len(bits[1]) * 64 >= 2 * max(len(a), len(b))
