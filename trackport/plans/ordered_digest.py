"""The whole-table digest in its ordered form: MD5 over the row MD5s in key order.

Such a digest is one MD5 stream over the concatenated row digests, so it can
only be computed in order. Row digests are computed in parallel and sorted
with a range-partitioned global sort; the MD5 stream then passes from
partition to partition: one small job per partition continues the MD5 state
left by the previous partition. Streams of different tables are independent,
so runs of partitions that share no table are hashed concurrently. Only the
92-byte MD5 state and each partition's first and last table name cross the
Spark driver; each partition's rows are read on an executor, and no task ever
holds more than one partition.

The MD5 state is carried with OpenSSL's resumable MD5 functions through
``ctypes``; Python's ``hashlib`` cannot export its state.
"""

from __future__ import annotations

import ctypes
import ctypes.util
import sys
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackport.functions.digest import row_md5
from trackport.session import checkpoint_dir

_CTX_BYTES = 128  # larger than OpenSSL's MD5_CTX (92 bytes)

# Independent chains of partitions hashed at the same time.
CONCURRENT_CHAINS = 16

# The per-partition step runs in executors' Python workers. Shipping this
# module's code with the task means executors need no installed copy of the
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _crypto():
    lib = ctypes.CDLL(ctypes.util.find_library("crypto"))
    lib.MD5_Init.argtypes = [ctypes.c_void_p]
    lib.MD5_Update.argtypes = [ctypes.c_void_p, ctypes.c_char_p, ctypes.c_size_t]
    lib.MD5_Final.argtypes = [ctypes.c_void_p, ctypes.c_void_p]
    return lib


class ResumableMD5:
    """An MD5 stream whose state can be saved as bytes and resumed elsewhere."""

    def __init__(self, state: bytes | None = None):
        self._lib = _crypto()
        self._ctx = ctypes.create_string_buffer(_CTX_BYTES)
        if state is None:
            self._lib.MD5_Init(self._ctx)
        else:
            ctypes.memmove(self._ctx, state, _CTX_BYTES)

    def update(self, data: bytes) -> None:
        self._lib.MD5_Update(self._ctx, data, len(data))

    def state(self) -> bytes:
        return self._ctx.raw

    def hexdigest(self) -> str:
        out = ctypes.create_string_buffer(16)
        self._lib.MD5_Final(out, self._ctx)
        return out.raw.hex()


def _continue(carry: tuple[tuple[str, str], bytes] | None):
    """Per-partition step: feed the partition's digests, return each group's MD5 state."""
    def step(rows: Iterator) -> list[tuple[tuple[str, str], bytes]]:
        states: list[tuple[tuple[str, str], bytes]] = []
        group, stream, chunk = None, None, []
        for row in rows:
            g = (row[0], row[1])
            if g != group:
                if stream is not None:
                    stream.update("".join(chunk).encode("ascii"))
                    states.append((group, stream.state()))
                resume = carry[1] if carry is not None and carry[0] == g else None
                group, stream, chunk = g, ResumableMD5(resume), []
            chunk.append(row[2])
            if len(chunk) >= 65536:
                stream.update("".join(chunk).encode("ascii"))
                chunk = []
        if stream is not None:
            stream.update("".join(chunk).encode("ascii"))
            states.append((group, stream.state()))
        return states
    return step


def _bounds(rows: Iterator) -> list[tuple[tuple[str, str], tuple[str, str]]]:
    """Per-partition step: the partition's first and last group (nothing when it is empty)."""
    first = last = None
    for row in rows:
        g = (row[0], row[1])
        if first is None:
            first = g
        last = g
    return [] if first is None else [(first, last)]


def _chains(bounds: list[tuple[int, tuple, tuple]]) -> list[list[int]]:
    """Split the non-empty partitions, in order, where no group runs across the boundary."""
    chains: list[list[int]] = []
    last_group = None
    for p, first, last in bounds:
        if chains and first == last_group:
            chains[-1].append(p)
        else:
            chains.append([p])
        last_group = last
    return chains


def ordered_digests(spark: SparkSession, digests: DataFrame,
                    concurrency: int = CONCURRENT_CHAINS) -> dict[tuple[str, str], str]:
    """Ordered MD5 per (side, table_name) of ``digests`` (side, table_name, id, row_md5).

    Only partitions that share a group must be hashed one after another. One
    parallel pass finds each partition's first and last group; the partitions
    then split into independent chains (one or more tables each) that run as
    concurrent jobs, each chain passing its MD5 state from partition to
    partition.
    """
    # A reliable checkpoint keeps the sorted partitions in order (a table read
    # back from files may pack its files in another order).
    checkpoint_dir(spark)
    ordered = (digests.orderBy("side", "table_name", "id", "row_md5")
               .select("side", "table_name", "row_md5").checkpoint(eager=True))
    rdd = ordered.rdd
    sc = spark.sparkContext
    edges = rdd.mapPartitionsWithIndex(lambda p, rows: [(p, *b) for b in _bounds(rows)]).collect()

    def run(chain: list[int]) -> dict[tuple[str, str], bytes]:
        finished: dict[tuple[str, str], bytes] = {}
        carry = None
        for p in chain:
            for group, state in sc.runJob(rdd, _continue(carry), [p]):
                finished[group] = state
                carry = (group, state)
        return finished

    finished: dict[tuple[str, str], bytes] = {}
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        for part in pool.map(run, _chains(sorted(edges))):
            finished.update(part)
    return {group: ResumableMD5(state).hexdigest() for group, state in finished.items()}


def ordered_table_md5(spark: SparkSession, pre: Mapping[str, DataFrame],
                      post: Mapping[str, DataFrame]) -> DataFrame:
    """(side, table_name, ordered_md5) for the keyed tables of both sides; NULL when empty."""
    frames = []
    for side, schema in (("pre", pre), ("post", post)):
        for name, df in sorted(schema.items()):
            frames.append(df.select(F.lit(side).alias("side"), F.lit(name).alias("table_name"),
                                    F.col("id").cast("string").alias("id"), row_md5(df).alias("row_md5")))
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    result = ordered_digests(spark, union)
    rows = [(side, name, result.get((side, name)))
            for side, schema in (("pre", pre), ("post", post)) for name in sorted(schema)]
    return spark.createDataFrame(rows, "side string, table_name string, ordered_md5 string")
