"""Periodic runs: stretches of a text that repeat a passage over and over, found as maximal pairs of words.

A run with period q is a passage that equals itself q words further on. Where it
starts, the words before the two copies differ, and where it ends, the words
after them do, so a run is a maximal pair: two equal stretches that neither side
extends. All maximal pairs come out of one bottom-up walk over the LCP-interval
tree of the text's suffixes. Each node keeps its suffixes in lists by the word on
their left, and joining two children pairs suffixes from lists of different
words. Only pairs close enough to each other to be a run count.

Most texts repeat no five words at all. They are told apart by window hashes
first, and only suffixes with a near copy enter the tree.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackport.llm.texts import byte_slices, plain

RUN_BYTES = 1 << 20
# A word number that no word has; further ones below it end each text.
_END = -1

Run = tuple[int, int, int]
ClassLists = dict[int, list[int]]


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array and ranks of a sequence of numbers, by prefix doubling."""
    n = len(words)
    _, rank = np.unique(words, return_inverse=True)
    rank, width = rank.astype(np.int64) + 1, 1
    while True:
        following = np.zeros(n, np.int64)
        following[:n - width] = rank[width:]
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.r_[1, 1 + np.cumsum(np.diff(key[order]) != 0)]
        rank, width = new, width * 2
        if rank[order[-1]] == n or width >= n:
            return order, rank - 1


def common_prefixes(words: np.ndarray, order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """How many words each suffix shares with the one before it in suffix order."""
    n = len(words)
    result = np.zeros(n, np.int64)
    word, before, out = memoryview(words), memoryview(order), memoryview(result)
    length = 0
    for i, r in enumerate(memoryview(rank)):
        if r == 0:
            length = 0
            continue
        j = before[r - 1]
        while i + length < n and j + length < n and word[i + length] == word[j + length]:
            length += 1
        out[r] = length
        length = max(0, length - 1)
    return result


def _join(length: int, near: int, a: ClassLists, b: ClassLists, pairs: list[Run]) -> ClassLists:
    """Join the lists of two children of a node of ``length`` words, adding their near maximal pairs.

    In one list only the closest suffix on either side can be a period away: what
    lies beyond it is a multiple of the period.
    """
    if sum(map(len, a.values())) > sum(map(len, b.values())):
        a, b = b, a
    for left, starts in a.items():
        for other, theirs in b.items():
            if other != left:
                for start in starts:
                    at = bisect_left(theirs, start)
                    for found in theirs[max(0, at - 1):at + 1]:
                        if abs(found - start) <= near:
                            pairs.append((min(found, start), length, abs(found - start)))
    for left, starts in a.items():
        if left in b:
            for start in starts:
                insort(b[left], start)
        else:
            b[left] = starts
    return b


def maximal_pairs(starts: np.ndarray, common: np.ndarray, left: np.ndarray, least: int,
                  copies: int) -> list[Run]:
    """(start, common words, distance) of maximal pairs no further apart than 1 / ``copies`` of their words.

    ``starts`` are suffixes in suffix order, ``common`` the words each shares with
    the one before it and ``left`` the word before each. Intervals of under
    ``least`` words hold no run and end the walk.
    """
    pairs: list[Run] = []
    open_nodes: list[tuple[int, ClassLists]] = []
    node: ClassLists = {}
    for start, shared, word in zip(starts.tolist(), common.tolist(), left.tolist()):
        while open_nodes and (open_nodes[-1][0] >= shared or shared < least):
            length, lists = open_nodes.pop()
            node = _join(length, length // copies, node, lists, pairs)
        if shared >= least:
            open_nodes.append((shared, node))
        node = {word: [start]}
    while open_nodes:
        length, lists = open_nodes.pop()
        node = _join(length, length // copies, node, lists, pairs)
    return pairs


def periodic_runs(words: np.ndarray, min_length: int, min_exponent: int) -> list[Run]:
    """(start, length, smallest period) of all runs in a sequence of numbers, in order of start, then period."""
    copies = min_exponent - 1
    # The common part of a run's two copies is the run without its first period.
    least = min(max(min_length - q, copies * q) for q in range(1, min_length + 1))
    order, rank = suffix_order(words)
    common = common_prefixes(words, order, rank)
    # A suffix belongs to a run only if its first words recur near enough.
    group = np.cumsum(common < least)
    by_place = np.lexsort((order, group))
    place, same = order[by_place], np.diff(group[by_place]) == 0
    gap = np.where(same, np.diff(place), len(words))
    longest = np.maximum(common, np.r_[common[1:], 0])
    nearest = np.empty(len(words), np.int64)
    nearest[by_place] = np.minimum(np.r_[len(words), gap], np.r_[gap, len(words)])
    kept = np.flatnonzero(nearest * copies <= longest)
    if not len(kept):
        return []
    # Between suffixes that stay, what they share is the least shared on the way.
    shared = np.minimum.reduceat(common[:kept[-1] + 1], np.r_[0, kept[:-1] + 1])
    shared[0] = 0
    starts = order[kept]
    left = np.where(starts > 0, words[starts - 1], _END)
    smallest: dict[tuple[int, int], int] = {}
    for start, length, period in maximal_pairs(starts, shared, left, least, copies):
        length += period
        if length >= min_length:
            known = smallest.get((start, length), period)
            smallest[start, length] = min(known, period)
    return sorted(((start, length, period) for (start, length), period in smallest.items()),
                  key=lambda run: (run[0], run[2]))


def _repeats(words: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """The texts (by number in ``owner``) in which some ``width`` words occur twice; a hash may add one."""
    windows = len(words) - width + 1
    if windows < 2:
        return np.zeros(0, np.int64)
    mixed = owner[:windows].astype(np.uint64)
    for i in range(width):
        mixed = (mixed ^ words[i:i + windows].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    inside = owner[:windows] == owner[width - 1:]
    order = np.argsort(mixed[inside])
    mixed, owner = mixed[inside][order], owner[:windows][inside][order]
    return np.unique(owner[1:][mixed[1:] == mixed[:-1]])


def find_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4, text: str = "text") -> DataFrame:
    """Add n_words, runs (start, length, period) and collapsed_text to every row.

    Words are split at ASCII white space and numbered from 0. A run is a stretch
    of at least ``min_length`` words and ``min_exponent`` times its smallest period
    that no neighbouring word continues; runs are in order of start, then period.
    collapsed_text is the text's words, joined by single spaces, without those that
    a run contains after its first period. A null or empty text has no words, no
    runs and an empty collapsed text. Repeated rows are treated each for itself;
    columns with the names of results are replaced.
    """
    if min_exponent < 2 or min_length < 1:
        raise ValueError("a run needs at least one word and two periods")

    @F.arrow_udf("struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed_text:string>")
    def collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        least = min(max(min_length - q, (min_exponent - 1) * q) for q in range(1, min_length + 1))
        for batch in batches:
            rows = []
            for _, texts in byte_slices(batch, RUN_BYTES):
                split = [value.encode().split() for value in texts]  # bytes: only ASCII white space counts
                numbers: dict[bytes, int] = {}
                sizes = np.array([len(words) for words in split])
                ids = np.fromiter((numbers.setdefault(word, len(numbers)) for words in split for word in words),
                                  np.int64, int(sizes.sum()))
                first = np.r_[0, np.cumsum(sizes)]
                repeating = set(_repeats(ids, np.repeat(np.arange(len(split)), sizes), least).tolist())
                for i, words in enumerate(split):
                    runs = periodic_runs(ids[first[i]:first[i + 1]], min_length, min_exponent) if i in repeating else []
                    if runs:
                        kept = np.ones(len(words), bool)
                        for start, length, period in runs:
                            kept[start + period:start + length] = False
                        words = [words[k] for k in np.flatnonzero(kept)]
                    rows.append((int(sizes[i]), runs, b" ".join(words).decode()))
            yield _as_arrow(rows)

    result = F.col("_runs")
    return (docs.drop("n_words", "runs", "collapsed_text").withColumn("_runs", collapse(plain(text)))
            .select("*", result["n_words"].alias("n_words"), result["runs"].alias("runs"),
                    result["collapsed_text"].alias("collapsed_text")).drop("_runs"))


def _as_arrow(rows: list[tuple[int, list[Run], str]]) -> pa.Array:
    flat = np.array([run for _, runs, _ in rows for run in runs], np.int64).reshape(-1, 3)
    ends = np.cumsum([0, *(len(runs) for _, runs, _ in rows)]).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.array([n for n, _, _ in rows], pa.int64()), pa.ListArray.from_arrays(pa.array(ends), runs),
         pa.array([text for _, _, text in rows], pa.string())], ["n_words", "runs", "collapsed_text"])


def summarise_runs(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The longest run of each text, and digests of all its runs and of the collapsed text.

    Takes the result of ``find_runs`` and returns doc_id, n_runs, the longest run's
    start, length, period and exponent_milli (1000 * length / period, whole), all
    null without a run, runs_sha256 (of a line ``start,length,period`` per run) and
    collapsed_sha256. Of equally long runs the first counts.
    """
    longest = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"]).alias("rank"), run["start"].alias("start"), run["period"].alias("period"),
        run["length"].alias("length"))))
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return docs.withColumn("_longest", longest).select(
        F.col(doc_id).alias("doc_id"), F.size("runs").cast("bigint").alias("n_runs"),
        F.col("_longest.start").alias("start"), F.col("_longest.length").alias("length"),
        F.col("_longest.period").alias("period"),
        F.expr("1000 * _longest.length div _longest.period").cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
