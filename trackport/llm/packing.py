"""Training sequences by power-of-two decomposition: no sequence crosses documents, none is padded.

A document's token ids are cut into pieces whose lengths are powers of two, as
many of the longest as fit and then the binary digits of the rest. Each piece
is a sequence of its own, and pieces of one length make a bucket from which
batches are drawn. The cut needs nothing but the document's own length, so the
work is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackport.llm.encoders import ByteLevelEncoder
from trackport.llm.texts import byte_slices, plain
from trackport.llm.token_counts import RUN_BYTES, safe_parts

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


def binary_pieces(n: int, longest: int) -> list[int]:
    """Lengths of the pieces of ``n`` tokens, longest first; ``longest`` is a power of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 2048,
                   text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Cut every document into unpadded training sequences.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` JSON file that every
    executor can read. Returns one row per sequence: doc_id, start (the document's
    ids before it), length, doc_tokens (all ids of the document), ids (little-endian
    unsigned 32-bit), sequence_id and offset (the place in the sequence, always 0).
    A document is its text's token ids and then ``end_id``, so an empty or null text
    is one sequence of length 1. Repeated rows are packed each for itself;
    columns of ``docs`` other than its id and text are left out.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ByteLevelEncoder(tokenizer, special=True)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            for first, texts in byte_slices(batch.column(1), RUN_BYTES):
                rows = []
                for key, value in zip(batch.column(0).slice(first, len(texts)).to_pylist(), texts):
                    ids = np.concatenate([*map(encode, safe_parts(value, RUN_BYTES)), end]).astype("<u4")
                    start = 0
                    for length in binary_pieces(len(ids), longest):
                        rows.append((key, start, length, len(ids), ids[start:start + length].tobytes()))
                        start += length
                columns = zip(*rows)
                types = [batch.column(0).type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(columns, types)],
                    ["doc_id", "start", "length", "doc_tokens", "ids"])

    pieces = docs.select(F.col(doc_id).cast("bigint"), plain(text)).mapInArrow(cut, PIECES)
    return (pieces.withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("bigint")))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """The bucketing step: write sequences to one folder per length, from which a trainer draws equal batches."""
    sequences.write.partitionBy("length").parquet(path)
