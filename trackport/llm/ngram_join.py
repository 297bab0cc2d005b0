"""Near duplicates by word-shingle Jaccard similarity: an exact join on parity sketches.

Every shingle is XORed into one segment of its document's sketch, so two sketches
differ in no more segments than their sets differ in shingles. Similar sets
differ in at most d shingles: with d + 1 segments or more one is equal, and
documents that share a segment are candidates. No link is missed. d grows with
the size of the sets, so sets are compared in size bands with a segment count
each. Few segments are shared at all; a Bloom filter keeps the others from being
shuffled.

Texts that are all copies of one another would make every pair of them a
candidate. So equal sets are first reduced to one, and the members of a segment
are compared with a single one of them, the hub, chosen because most others
share its segments. Members linked to the hub are connected. Only the rest is
compared with all members of the hub's groups, in blocks of bounded size that
return a spanning tree of their links and never the pairs.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackport.llm.exact_dedup import mark_repeated
from trackport.llm.texts import byte_slices, plain
from trackport.operators.graph import connected_components
from trackport.operators.joins import broadcast_if_small
from trackport.session import materialize, release, write_table

RUN_BYTES = 1 << 20
# Documents are compared in blocks of about this many shingles, 4 MB.
BLOCK_SHINGLES = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can be used."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, each computed once; start a new one when it gets large."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; a shorter text is one shingle, an empty one has none."""
    words = text.encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    windows = max(1, len(words) - width + 1)
    joined = np.zeros(windows, np.uint64)
    for i in range(min(width, len(words))):
        joined = _mix((joined + each[i:i + windows]) * _ODD + np.uint64(i + 1))
    return np.unique(joined)


class SizeBands:
    """Bands of set sizes, and how many sketch segments each needs for links of ``percent`` or more."""

    def __init__(self, percent: int):
        self.percent = percent
        self.starts = [1]
        while self.starts[-1] < 1 << 40:
            self.starts.append(self.starts[-1] * 5 // 4 + 1)

    def most_apart(self, size: int) -> int:
        """The largest symmetric difference of a set of this size and a linked one that is no smaller."""
        return (100 - self.percent) * (size + size * 100 // self.percent) // (100 + self.percent)

    def segments(self, band: int) -> tuple[int, int]:
        """Segments of a band's sketches, and how many of them are equal at least in linked ones.

        Empty segments are equal by chance, so there are about as many more than
        needed as a set of the band leaves empty.
        """
        needed = self.most_apart(self.starts[band + 1] - 1) + 1
        empty = needed * math.exp(-self.starts[band] / needed)
        spare = math.ceil(empty + 2 * math.sqrt(empty))
        return needed + spare, spare + 1

    def of(self, size: int) -> range:
        """The bands that the smaller set of a linked pair can lie in."""
        smallest = -(-size * self.percent // 100)
        return range(bisect_right(self.starts, smallest) - 1, bisect_right(self.starts, size))


def segment_keys(sets: np.ndarray, bands: SizeBands) -> np.ndarray:
    """Hashes of the sketch segments of one document: two linked documents share at least one.

    Empty segments count only for a document that has so many of them that all
    equal segments of a linked pair may be empty.
    """
    keys = [np.zeros(0, np.uint64)]
    for band in bands.of(len(sets)) if len(sets) else []:
        segments, equal = bands.segments(band)
        # Sorted hashes fall into the segments in order.
        segment = ((sets >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
        parity = np.zeros(segments, np.uint64)
        parity[segment[starts].astype(np.int64)] = np.bitwise_xor.reduceat(sets, starts)
        named = _mix(parity * _ODD + np.arange(segments, dtype=np.uint64) + np.uint64(band << 40))
        keys.append(named if (parity == 0).sum() >= equal else named[parity != 0])
    return np.concatenate(keys)


def parity_bits(sets: np.ndarray) -> np.ndarray:
    """All shingles XORed into two bits or more for each, in 64-bit words; a power of two of them.

    Two sets' bits differ in no more places than the sets do in shingles. The higher
    half can be XORed into the lower one to compare with a set of half as many bits.
    """
    words = max(1, 1 << max(0, 2 * len(sets) - 1).bit_length() >> 6)
    count = np.bincount((_mix(sets) & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words)
    return np.packbits((count & 1).astype(bool), bitorder="little").view(np.int64)


def _per_text(docs: DataFrame, text: str, doc_id: str, width: int, percent: int, sketch: bool) -> DataFrame:
    """(id, n_shingles, set_hash, keys, bits) of every document.

    keys are its sketch segments, or all shingles along with their parity bits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, hashes = SizeBands(percent), WordHashes()
        for batch in batches:
            for first, texts in byte_slices(batch.column(1), RUN_BYTES):
                sets = [shingles(value, width, hashes) for value in texts]
                keys = [segment_keys(each, bands) for each in sets] if sketch else sets
                if len(hashes) > 200_000:
                    hashes = WordHashes()
                bits = [np.zeros(0, np.int64) if sketch else parity_bits(each) for each in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(map(len, sets), pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(each) for each in sets], pa.binary()),
                     *(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, each)]).astype(np.int32)),
                                                pa.array(np.concatenate(each).view(np.int64))) for each in (keys, bits))],
                    ["id", "n_shingles", "set_hash", "keys", "bits"])

    return docs.select(F.col(doc_id).cast("bigint"), plain(text)).mapInArrow(
        run, "id bigint, n_shingles bigint, set_hash binary, keys array<bigint>, bits array<bigint>")


def _hub_pairs(segments: DataFrame) -> tuple[DataFrame, str]:
    """(hub, id): the documents that share a segment (id, key), each with the hub of the segment; and its path."""
    again = mark_repeated(segments.withColumnRenamed("key", "_hash")).where("_again")
    again, _, path = write_table(again.select("id", F.col("_hash").alias("key")), "shared")
    repeated = again.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    shared = again.join(repeated, "key")
    ranked = shared.join(shared.groupBy("id").agg(F.count(F.lit(1)).alias("score")), "id")
    hubs = ranked.groupBy("key").agg(F.max(F.struct("score", "id"))["id"].alias("hub"))
    pairs = write_table(shared.join(hubs, "key").where("id != hub").select("hub", "id").distinct(), "pairs")
    release(segments.sparkSession, path)
    return pairs[0], pairs[2]


def _linked(both: Column, sizes: Column, percent: int) -> Column:
    """Whether sets with ``both`` common shingles and ``sizes`` in sum are similar enough."""
    return 100 * both >= percent * (sizes - both)


def _bits_near(percent: int) -> Column:
    """Whether the bits of two sets (bits, hub_bits) differ in few enough places for a link."""
    def folded(bits: str, other: str) -> Column:
        half = F.size(other)
        return F.when(F.size(bits) > half, F.zip_with(F.slice(bits, F.lit(1), half), F.slice(bits, half + 1, half),
                                                      lambda a, b: a.bitwiseXOR(b))).otherwise(F.col(bits))

    small, large = F.least("n_shingles", "hub_size"), F.greatest("n_shingles", "hub_size")
    apart = F.aggregate(F.zip_with(folded("bits", "hub_bits"), folded("hub_bits", "bits"),
                                   lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, n: total + n)
    return F.when(100 * small >= percent * large, (100 + percent) * apart <= (100 - percent) * (small + large)).otherwise(False)


def _blocks(compared: DataFrame) -> DataFrame:
    """(hub, left, right, asks, asked, id): members not linked to their hub against all members, in blocks.

    Each block of the unlinked (asks) meets each block of all members (asked) once.
    In a group of one block, as most are, a member takes both parts in one row.
    """
    size = F.greatest(F.lit(1), F.lit(BLOCK_SHINGLES) / F.greatest(F.col("hub_size"), F.lit(1)))
    groups = (compared.groupBy("hub", "hub_size")
              .agg(F.count(F.lit(1)).alias("m"), F.count_if(~F.col("linked")).alias("u"))
              .where("m > 1 AND u > 0")
              .select(F.col("hub"), F.ceil(F.col("u") / size).cast("int").alias("lefts"),
                      F.ceil(F.col("m") / size).cast("int").alias("rights")))
    members = compared.select("hub", "id", "linked").join(groups, "hub")

    def dealt(blocks: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    def part(rows: DataFrame, left: Column, right: Column, asks: Column, asked: bool) -> DataFrame:
        return rows.select("hub", left.alias("left"), right.alias("right"), asks.alias("asks"),
                           F.lit(asked).alias("asked"), "id")

    small = members.where("lefts = 1 AND rights = 1")
    large = members.where("lefts > 1 OR rights > 1")
    return (part(small, F.lit(0), F.lit(0), ~F.col("linked"), True)
            .unionByName(part(large.where("NOT linked"), dealt("lefts"), every("rights"), F.lit(True), False))
            .unionByName(part(large, every("lefts"), dealt("rights"), F.lit(False), True)))


def _near_bits(a: np.ndarray, b: np.ndarray, size_a: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which rows of ``b`` can belong to sets linked with the set of bits ``a``: few enough bits differ."""
    fits = 100 * np.minimum(sizes, size_a) >= percent * np.maximum(sizes, size_a)
    near = np.zeros(len(b), bool)
    apart = np.bitwise_count(b[fits] ^ a).sum(axis=1, dtype=np.int64)
    near[fits] = (100 + percent) * apart <= (100 - percent) * (sizes[fits] + size_a)
    return near


def _can_link(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(hub, id): the members for which the bits of some pair in a block leave a link possible."""
    def run(block: pa.Table) -> pa.Table:
        asks, asked, ids, sizes = (block.column(c).to_numpy() for c in ("asks", "asked", "id", "n_shingles"))
        bits = block.column("bits").combine_chunks()
        starts, words = bits.offsets.to_numpy() - bits.offsets[0].as_py(), bits.flatten().to_numpy().view(np.uint64)
        lengths = np.diff(starts)
        found = np.zeros(len(ids), bool)
        for length in np.unique(lengths):
            # No linked set is more than twice as large as the other, so one folding of its bits is enough.
            pool = np.flatnonzero((lengths == length) | (lengths == 2 * length))
            folded = np.array([np.bitwise_xor.reduce(words[starts[i]:starts[i + 1]].reshape(-1, length)) for i in pool])
            here, open_ = lengths[pool] == length, asked[pool]
            for k in np.flatnonzero(asks[pool]):
                other = open_ & (ids[pool] != ids[pool[k]]) & (here | here[k])
                near = np.flatnonzero(other)[_near_bits(folded[k], folded[other], sizes[pool[k]], sizes[pool][other], percent)]
                found[pool[near]] = True
                found[pool[k]] |= len(near) > 0
        return pa.table({"hub": block.column("hub").filter(pa.array(found)), "id": pa.array(ids[found])})

    return (blocks.join(sets.select("id", "n_shingles", "bits"), "id")
            .groupBy("hub", "left", "right").applyInArrow(run, "hub bigint, id bigint").distinct())


def _links_within(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(src, dst): links that connect what is linked within each block."""
    def run(block: pa.Table) -> pa.Table:
        asks = block.column("asks").to_numpy()
        ids = block.column("id").to_numpy()
        keys = block.column("keys").combine_chunks()
        sizes = np.diff(keys.offsets.to_numpy())
        _, word = np.unique(keys.flatten().to_numpy(), return_inverse=True)
        owner = np.repeat(np.arange(len(ids)), sizes)
        # Who holds a shingle, among those asked.
        held = np.flatnonzero(block.column("asked").to_numpy()[owner])
        held = held[np.argsort(word[held], kind="stable")]
        holders, at = owner[held], np.searchsorted(word[held], np.arange(word.max(initial=-1) + 2))
        starts = np.r_[0, np.cumsum(sizes)]
        group, edges = np.arange(len(ids)), []
        for i in np.flatnonzero(asks):
            mine = word[starts[i]:starts[i + 1]]
            both = np.bincount(np.concatenate([holders[at[w]:at[w + 1]] for w in mine]), minlength=len(ids))
            near = np.flatnonzero(_linked(both, sizes + sizes[i], percent) & (both > 0) & (group != group[i]))
            for other in near:
                if group[other] != group[i]:
                    edges.append((int(ids[i]), int(ids[other])))
                    group[group == group[other]] = group[i]
        return pa.table({"src": pa.array([e[0] for e in edges], pa.int64()),
                         "dst": pa.array([e[1] for e in edges], pa.int64())})

    return (blocks.join(sets.select("id", "keys"), "id")
            .groupBy("hub", "left", "right").applyInArrow(run, "src bigint, dst bigint"))


def near_components(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` or more; component_id is the smallest id
    reachable by links, the document's own included. Words are split at ASCII
    white space, with A-Z lower-cased. A shorter text is one shingle; an empty or
    null text has none and is linked with nothing. Rows that share an id are
    versions of one document. A null id keeps a null component. ``percent`` is 50 or
    more, so that no linked set is over twice as large as the other.
    """
    if not 50 <= percent <= 100:
        raise ValueError(f"the similarity must be from 50 to 100 percent, not {percent}")
    spark = docs.sparkSession
    sketches, _, sketches_path = write_table(_per_text(docs, text, doc_id, width, percent, sketch=True), "sketches")
    known = sketches.where("id IS NOT NULL AND n_shingles > 0")
    first = known.groupBy("set_hash").agg(F.min("id").alias("src"), F.max("id").alias("last")).where("src < last")
    copies = materialize(known.select("set_hash", F.col("id").alias("dst")).join(first, "set_hash")
                         .where("src != dst").select("src", "dst"), "copies")
    distinct = known.join(copies, known.id == copies.dst, "left_anti")
    pairs, pairs_path = _hub_pairs(distinct.select("id", F.explode("keys").alias("key")))
    sizes = materialize(sketches.select("id", "n_shingles"), "sizes")
    release(spark, sketches_path)

    compared_ids = broadcast_if_small(materialize(
        pairs.select(F.col("id").alias("_id")).union(pairs.select("hub")).distinct(), "ids"))
    sets, _, sets_path = write_table(_per_text(docs.join(compared_ids, F.col(doc_id) == F.col("_id"), "left_semi"),
                                               text, doc_id, width, percent, sketch=False), "shingles")
    of_hub = sets.select(F.col("id").alias("hub"), F.col("keys").alias("hub_keys"), F.col("n_shingles").alias("hub_size"))
    # Bits tell most pairs apart before any shingles are fetched.
    bits = sets.select("id", "n_shingles", "bits")
    of_hubs = bits.toDF("hub", "hub_size", "hub_bits")
    sized = materialize(pairs.join(bits, "id").join(of_hubs, "hub").select(
        "hub", "id", "hub_size", _bits_near(percent).alias("near")), "sized")
    both = F.size(F.array_intersect("keys", "hub_keys"))
    near = sized.where("near").select("hub", "id").join(sets, "id").join(of_hub, "hub").select(
        "hub", "id", "hub_size", _linked(both, F.col("n_shingles") + F.col("hub_size"), percent).alias("linked"))
    compared = materialize(near.unionByName(sized.where("NOT near").select(
        "hub", "id", "hub_size", F.lit(False).alias("linked"))), "compared")
    release(spark, pairs_path)
    open_ = materialize(compared.join(_can_link(_blocks(compared), sets, percent), ["hub", "id"]), "open")
    links = (compared.where("linked").select(F.col("hub").alias("src"), F.col("id").alias("dst"))
             .unionByName(_links_within(_blocks(open_), sets, percent)).unionByName(copies))
    components = connected_components(links)
    release(spark, sets_path)
    return (sizes.join(components, "id", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id")))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text",
                     doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id.

    Rows without an id stay, as nothing links them.
    """
    others = (near_components(docs, width, percent, text, doc_id)
              .where("doc_id > component_id").select(F.col("doc_id").alias("_other")).distinct())
    return docs.join(others, F.col(doc_id) == F.col("_other"), "left_anti")
