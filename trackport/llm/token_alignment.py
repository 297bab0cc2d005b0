"""Alignment of two tokenizers over a corpus: which tokens of one stand for which tokens of the other.

Both tokenizers cut the same bytes. Wherever a token of each ends at the same
byte, a group of tokens closes; tokens of one group are linked. The two lists of
end positions mostly run alike, a constant shift of the index apart: the aligner
compares them in stretches that double in length and jumps over every stretch of
one-to-one tokens. Only where they differ does it go token by token to the next
common end, which also gives the new shift.

How often two token ids are linked is counted over all documents. The counts are
written as a table of one row per id pair and joined back to each document's
pairs: broadcast if the table is small, shuffled otherwise.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackport.llm.encoders import ByteLevelEncoder
from trackport.llm.texts import byte_slices, plain
from trackport.operators.joins import broadcast_if_small
from trackport.session import materialize

RUN_BYTES = 1 << 18
# Groups with more links than this count equal pairs together at once.
LARGE_GROUP = 1 << 12
_PAIR = 1 << 32

ROW = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
       "pairs array<bigint>, times array<bigint>")


class PieceEncoder:
    """Encodes texts with a ``sentencepiece`` model file."""

    def __init__(self, path: str) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = self._model.vocab_size()
        self.token_bytes = {i: bytes([int(piece[3:5], 16)]) if self._model.is_byte(i)
                            else piece.replace("▁", " ").encode()
                            for i in range(self.size) for piece in [self._model.id_to_piece(i)]}

    def __call__(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text, num_threads=1), np.uint32)


def align_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For two ascending lists of end positions, how many of each lie in every group.

    A group closes at each position that is in both lists; both must end at the same one.
    """
    open_a, open_b = [], []  # tokens that end inside a group
    i, j, width, n = 0, 0, 1, len(a)
    while i < n:
        if a[i:i + width] == b[j:j + width]:
            i, j, width = i + width, j + width, 2 * width
        elif width > 1:
            width //= 2
        elif a[i] < b[j]:
            open_a.append(i)
            i += 1
        else:
            open_b.append(j)
            j += 1
    return (np.diff(np.delete(np.arange(len(a)), open_a), prepend=-1),
            np.diff(np.delete(np.arange(len(b)), open_b), prepend=-1))


def linked_pairs(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct id pairs linked in a document, as a * 2^32 + b, and how many links each has."""
    links = of_a * of_b
    first_a, first_b = np.cumsum(of_a) - of_a, np.cumsum(of_b) - of_b
    usual = np.flatnonzero(links <= LARGE_GROUP)
    group = np.repeat(usual, links[usual])
    within = np.arange(len(group)) - np.repeat(np.cumsum(links[usual]) - links[usual], links[usual])
    in_a, in_b = np.divmod(within, of_b[group])
    every, times = np.unique(a[first_a[group] + in_a].astype(np.int64) * _PAIR + b[first_b[group] + in_b],
                             return_counts=True)
    if len(usual) == len(links):
        return every, times
    pairs, times = [every], [times]
    for g in np.flatnonzero(links > LARGE_GROUP):
        ids_a, n_a = np.unique(a[first_a[g]:first_a[g] + of_a[g]], return_counts=True)
        ids_b, n_b = np.unique(b[first_b[g]:first_b[g] + of_b[g]], return_counts=True)
        pairs.append((ids_a[:, None].astype(np.int64) * _PAIR + ids_b).ravel())
        times.append((n_a[:, None] * n_b).ravel())
    every, at = np.unique(np.concatenate(pairs), return_inverse=True)
    return every, np.bincount(at, np.concatenate(times), len(every)).astype(np.int64)


def groups_text(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray, parts: np.ndarray) -> str:
    """The groups as ``a1,a2|b1;a3|b2,b3``; ``parts`` holds each id with a comma, a bar and a semicolon."""
    ids = np.empty(len(a) + len(b), np.int64)
    ends_a, ends_b = np.cumsum(of_a), np.cumsum(of_b)
    ids[np.arange(len(a)) + np.repeat(ends_b - of_b, of_a)] = 3 * a.astype(np.int64)
    ids[np.arange(len(b)) + np.repeat(ends_a, of_b)] = 3 * b.astype(np.int64)
    ids[ends_a + ends_b - of_b - 1] += 1
    ids[ends_a + ends_b - 1] += 2
    return "".join(parts[ids].tolist())[:-1]


class Aligner:
    """Aligns the tokens of both tokenizers in one text at a time."""

    def __init__(self, a: Any, b: Any) -> None:
        self.encoders = a, b
        self.bytes = [np.array([each.token_bytes.get(i, b"") for i in range(each.size)], object) for each in (a, b)]
        self.lengths = [np.array([len(token) for token in tokens]) for tokens in self.bytes]
        self.parts = np.array([f"{i}{end}" for i in range(max(a.size, b.size)) for end in ",|;"], object)

    def __call__(self, text: str) -> tuple:
        """n_a, n_b, n_groups, n_links, groups_sha256, pairs and times; zeros where the bytes don't match."""
        a, b = self.encoders[0](" " + text), self.encoders[1](text)
        whole = b" " + text.encode()
        if not text or any(b"".join(tokens[ids].tolist()) != whole for tokens, ids in zip(self.bytes, (a, b))):
            return 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        of_a, of_b = align_ends(*(np.cumsum(length[ids]).tolist() for length, ids in zip(self.lengths, (a, b))))
        pairs, times = linked_pairs(a, b, of_a, of_b)
        digest = hashlib.sha256(groups_text(a, b, of_a, of_b, self.parts).encode()).hexdigest()
        return len(a), len(b), len(of_a), int(times.sum()), digest, pairs, times


def align_documents(docs: DataFrame, bytes_file: str, pieces_file: str, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times) of every row.

    A is the byte-level tokenizer of ``bytes_file`` (``tokenizers`` JSON) and reads
    the text behind a space; B is the ``sentencepiece`` model ``pieces_file``, which
    adds that space itself. Special strings inside texts are plain text. pairs holds
    the distinct linked id pairs as a * 2^32 + b, times their links. A text that is
    null, empty or not given back in full by both tokenizers has no tokens. Repeated
    rows are aligned each for itself; other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = Aligner(ByteLevelEncoder(bytes_file, special=False), PieceEncoder(pieces_file))
        for batch in batches:
            for first, texts in byte_slices(batch.column(1), RUN_BYTES):
                *columns, pairs, times = zip(*map(align, texts))
                ends = pa.array(np.cumsum([0, *map(len, pairs)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), *(pa.array(column) for column in columns),
                     *(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(each))) for each in (pairs, times))],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    return docs.select(F.col(doc_id).cast("bigint"), plain(text)).mapInArrow(run, ROW)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n_docs, best): documents that link each id pair, and whether no other pair of its A id has more."""
    counts = materialize(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair")
                         .agg(F.count(F.lit(1)).alias("n_docs")), "counts")
    highest = counts.groupBy(F.shiftright("pair", 32).alias("_a")).agg(F.max("n_docs").alias("_most"))
    return (counts.join(highest, F.shiftright("pair", 32) == F.col("_a"))
            .select("pair", "n_docs", (F.col("n_docs") == F.col("_most")).alias("best")))


def score_alignment(docs: DataFrame, bytes_file: str, pieces_file: str, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """How well each row's links agree with those of the whole corpus.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links that no other pair of
    the same A id beats in documents, ties included), count_sum (documents of the
    linked pair, summed over links) and groups_sha256. See ``align_documents`` for
    texts without tokens; their row has zeros and an empty digest.
    """
    aligned = materialize(align_documents(docs, bytes_file, pieces_file, text, doc_id)
                          .withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = broadcast_if_small(materialize(pair_counts(aligned), "counts"))
    kept = ["_row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    links = aligned.select(*kept, F.explode_outer(F.arrays_zip("pairs", "times")).alias("_link"))
    links = links.select(*kept, F.col("_link.pairs").alias("_pair"), F.col("_link.times").alias("_times"))
    scored = links.join(counts, F.col("_pair") == F.col("pair"), "left").groupBy(*kept).agg(
        F.coalesce(F.sum(F.when(F.col("best"), F.col("_times"))), F.lit(0)).alias("n_best"),
        F.coalesce(F.sum(F.col("_times") * F.col("n_docs")), F.lit(0)).alias("count_sum"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
