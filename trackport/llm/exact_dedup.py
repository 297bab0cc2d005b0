"""Exact duplicates: a Bloom filter picks the rows that may have a copy, and only those shuffle.

Pass one reads nothing but 64-bit text hashes. Hashes met more than once are
set in a blocked Bloom filter, whose size follows their number. Pass two tests each row against
the broadcast filter: most rows have no copy and pass straight through; the
rest are grouped by the SHA-256 of their text, so a false positive costs a
shuffled row and never a wrong answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackport.llm.texts import ascii_lower, plain
from trackport.session import write_table

# A block is one 4 KB bitmap, the size that Spark's bitmap aggregates build.
BLOCK_BITS = 32_768
# With this many bits for each repeated value, about one in 200 others passes as repeated.
BITS_PER_VALUE = 16
# 16,384 blocks are 64 MB, enough for 33 million repeated values. The filter is broadcast, so
# it stops growing there: with more values more rows shuffle, and results stay the same.
MOST_BLOCKS = 16_384
PROBES = 3

RESULTS = ("text_sha256", "keep_id", "group_size", "kept")


def _probes(text_hash: Column) -> list[Column]:
    """The bits that a hash sets within its block."""
    return [F.pmod(F.xxhash64(text_hash, F.lit(i)), F.lit(BLOCK_BITS)) for i in range(PROBES)]


def _block(text_hash: Column, blocks: int) -> Column:
    return F.pmod(text_hash, F.lit(blocks))


def repeated_filter(hashes: DataFrame) -> tuple[DataFrame, int]:
    """The Bloom filter of values that column ``_hash`` holds twice or more: (_block, _bits), and its size in blocks.

    Counts combine before the shuffle, so a text with millions of copies sends
    one row per task.
    """
    repeated, seen, _ = write_table(hashes.groupBy("_hash").count().where("count > 1").select("_hash"),
                                    "repeated", {"n": F.count(F.lit(1))})
    blocks = min(MOST_BLOCKS, seen["n"] * BITS_PER_VALUE // BLOCK_BITS + 1)
    bits = repeated.select(_block(F.col("_hash"), blocks).alias("_block"),
                           F.explode(F.array(*_probes(F.col("_hash")))).alias("_bit"))
    return bits.groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_bits")), blocks


def _is_set(bits: Column, bit: Column) -> Column:
    """Whether a bit is set in a bitmap; a missing bitmap has none."""
    byte = F.conv(F.hex(F.substring(bits, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.coalesce(F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1, F.lit(False))


def mark_repeated(rows: DataFrame) -> DataFrame:
    """Add ``_again``: false only where no other row has the same value in column ``_hash``."""
    bitmaps, blocks = repeated_filter(rows.select("_hash"))
    rows = rows.withColumn("_block", _block(F.col("_hash"), blocks)).join(F.broadcast(bitmaps), "_block", "left")
    again = F.lit(True)
    for bit in _probes(F.col("_hash")):
        again = again & _is_set(F.col("_bits"), bit)
    return rows.withColumn("_again", again).drop("_block", "_bits")


def _grouped(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """``docs`` with the results of ``mark_copies`` in working columns."""
    lowered = ascii_lower(plain(text))
    rows = mark_repeated(docs.withColumn("_hash", F.xxhash64(lowered))).drop("_hash")
    rows = rows.withColumn("_text_sha256", F.sha2(lowered, 256))

    single = rows.where(~F.col("_again")).withColumns({
        "_keep_id": F.col(doc_id), "_group_size": F.lit(1).cast("bigint"), "_kept": F.lit(True)})
    again = rows.where("_again")
    groups = again.groupBy("_text_sha256").agg(
        F.max(doc_id).alias("_keep_id"), F.count(F.lit(1)).alias("_group_size"))
    same_id = Window.partitionBy("_text_sha256", doc_id).orderBy(F.lit(1))
    copies = (again.withColumn("_turn", F.row_number().over(same_id))
              .join(groups, "_text_sha256")
              .withColumn("_kept", F.col(doc_id).eqNullSafe(F.col("_keep_id")) & (F.col("_turn") == 1)))
    return single.unionByName(copies.drop("_turn")).drop("_again")


def mark_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add text_sha256, keep_id, group_size and kept to every row of ``docs``.

    Texts are equal when they match after lower-casing A-Z; a null text equals
    an empty one. Of equal texts the row with the largest id is kept, and a null
    id ranks below all others. Of rows that share both text and id one is kept,
    whichever it is. An empty table gives an empty result.
    """
    marked = _grouped(docs.drop(*RESULTS), text, doc_id)
    return marked.withColumnsRenamed({f"_{name}": name for name in RESULTS})


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of equal texts; its columns stay as they are."""
    return _grouped(docs, text, doc_id).where("_kept").select(*docs.columns)
