"""A toxicity classifier: hashed word embeddings, convolutions of several widths and max pooling.

The network learns from every labelled document and then scores every whole
text. In each pass over the labelled texts, each task trains a copy of the
network on its share, and the copies are averaged; only weights and counts of a
fixed size reach the Spark driver. A word's vector is the sum of two hashed
embeddings, one of the word and one of its first letters, so inflected and new
forms of a word stay close to it. Thresholds differ between languages; the
language is guessed from the text's own function words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import deepcopy
from dataclasses import dataclass, field
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackport.llm.quality_rules import COMMON_WORDS
from trackport.llm.texts import byte_slices, plain
from trackport.operators.joins import broadcast_if_small
from trackport.session import release, write_table

RUN_BYTES = 2 << 20
BUCKETS = 1 << 15
STEM_BYTES = 6
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 12
# Clean texts are many times as common as toxic ones, so a share of them called
# toxic weighs as much as this many times that share of toxic texts missed.
FALSE_ALARM = 5
LANGUAGES = tuple(COMMON_WORDS)
# About as many texts go to each copy of the network, as long as there are enough cores.
TEXTS_PER_COPY = 4096
# Labels up to this number are sent to the documents; more are joined by a shuffle.
BROADCAST_LABELS = 4_000_000

_MARKS = b".,;:!?'\"()-"


class WordCodes(dict):
    """Each word's two buckets and language marks in one integer, computed once."""

    def __init__(self) -> None:
        super().__init__()
        self.marks: dict[bytes, int] = {}
        for i, lang in enumerate(LANGUAGES):
            for word in COMMON_WORDS[lang].split():
                self.marks[word.encode()] = self.marks.get(word.encode(), 0) | 1 << i

    def __missing__(self, word: bytes) -> int:
        bare = word.strip(_MARKS)
        whole = xxhash.xxh3_64_intdigest(bare) % BUCKETS
        stem = xxhash.xxh3_64_intdigest(bare[:STEM_BYTES], 1) % BUCKETS
        value = self[word] = whole | stem << 20 | self.marks.get(bare, 0) << 40
        return value


def encode(text: str, codes: WordCodes) -> tuple[np.ndarray, int]:
    """A text as one row of two buckets per word, and its language (the last number for none)."""
    words = text.encode().lower().split()
    packed = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    found = [int((packed >> 40 + i & 1).sum()) for i in range(len(LANGUAGES))]
    lang = int(np.argmax(found)) if any(found) else len(LANGUAGES)
    return np.stack([packed & BUCKETS - 1, packed >> 20 & BUCKETS - 1], 1).astype(np.int32), lang


@dataclass
class Network:
    """Embeddings, one filter bank per width, output weights and a threshold per language."""

    embedding: np.ndarray
    banks: list[np.ndarray]
    output: np.ndarray
    bias: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES) + 1))

    def pooled(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest response of each filter anywhere in a text, and where it is."""
        vectors = self.embedding[words].sum(1)
        best, at = np.zeros((len(WIDTHS), FILTERS)), np.zeros((len(WIDTHS), FILTERS), int)
        for w, (width, bank) in enumerate(zip(WIDTHS, self.banks)):
            n = len(words) - width + 1
            if n > 0:
                response = sum(vectors[k:k + n] @ bank[k] for k in range(width))
                at[w] = response.argmax(0)
                best[w] = response[at[w], np.arange(FILTERS)]
        return best, at

    def logit(self, words: np.ndarray) -> float:
        return float((np.maximum(self.pooled(words)[0], 0) * self.output).sum() + self.bias)

    def learn(self, words: np.ndarray, label: int, step: float) -> None:
        """One step of gradient descent on one text."""
        best, at = self.pooled(words)
        active = np.maximum(best, 0)
        logit = np.clip((active * self.output).sum() + self.bias, -30, 30)
        error = step * (1 / (1 + np.exp(-logit)) - label)
        back = error * self.output * (best > 0)
        self.output -= error * active
        self.bias -= error
        for w, (width, bank) in enumerate(zip(WIDTHS, self.banks)):
            if len(words) < width:
                continue
            for k in range(width):  # only the words of the highest response learn
                rows = words[at[w] + k]
                vectors = self.embedding[rows].sum(1)
                change = bank[k] * back[w]
                bank[k] -= vectors.T * back[w]
                for side in range(rows.shape[1]):
                    np.subtract.at(self.embedding, rows[:, side], change.T)

    def weights(self) -> np.ndarray:
        """All weights in one row, the embeddings first."""
        return np.concatenate([self.embedding.ravel(), *[bank.ravel() for bank in self.banks],
                               self.output.ravel(), [self.bias]]).astype(np.float64)

    @classmethod
    def of(cls, weights: np.ndarray) -> Network:
        sizes = [BUCKETS * DIMENSIONS, *[width * DIMENSIONS * FILTERS for width in WIDTHS], len(WIDTHS) * FILTERS]
        embedding, *banks, output, bias = np.split(weights, np.cumsum(sizes))
        return cls(embedding.reshape(BUCKETS, DIMENSIONS).astype(np.float32),
                   [bank.reshape(width, DIMENSIONS, FILTERS).astype(np.float32) for width, bank in zip(WIDTHS, banks)],
                   output.reshape(len(WIDTHS), FILTERS).copy(), float(bias[0]))


def _untrained() -> Network:
    """A network that calls nothing toxic."""
    return Network(np.zeros((BUCKETS, DIMENSIONS), np.float32),
                   [np.zeros((width, DIMENSIONS, FILTERS), np.float32) for width in WIDTHS],
                   np.zeros((len(WIDTHS), FILTERS)), -5.0)


def _start(found: np.ndarray, totals: np.ndarray, random: np.random.Generator) -> Network:
    """Random weights, but for one dimension: how much likelier a bucket is in a toxic text.

    ``found`` counts the texts of each class that hold a bucket, ``totals`` those of each class.
    """
    found = found + 1
    odds = np.log(found[1] / (1 + totals[1])) - np.log(found[0] / (1 + totals[0]))
    embedding = random.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    embedding[:, 0] = np.where(found.sum(0) > 4, odds, 0) / 2
    banks = [random.normal(0, 0.1, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
    for bank in banks:
        bank[:, 0] = np.abs(bank[:, 0]) + 1 / len(bank)
    return Network(embedding, banks, np.full((len(WIDTHS), FILTERS), 1 / (FILTERS * len(WIDTHS))), -2.0)


def _words(coded: bytes) -> np.ndarray:
    return np.frombuffer(coded, np.int16).reshape(-1, 2)


def _parts(texts: DataFrame, part: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> DataFrame:
    """The row of numbers that ``part`` makes of each partition's texts.

    A core takes several partitions in turn, so what it adds up before it sends
    anything grows with the texts, and what it sends does not.
    """
    def one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([part(batches).astype(np.float64).tobytes()], pa.binary())], ["part"])

    return (texts.select("label", "words").mapInArrow(one, "part binary")
            .coalesce(texts.sparkSession.sparkContext.defaultParallelism))


def _summed(texts: DataFrame, part: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum of the rows of ``size`` numbers that ``part`` makes of each partition's texts, added up in a tree."""
    return _parts(texts, part).rdd.map(lambda row: np.frombuffer(row.part)).treeAggregate(np.zeros(size), add, add)


def _count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """How many texts of each class hold each bucket, then how many there are of each class."""
    found, totals = np.zeros((2, BUCKETS)), np.zeros(2)
    for batch in batches:
        for label, words in zip(batch["label"].to_pylist(), batch["words"]):
            found[label, np.unique(_words(words.as_buffer()))] += 1
            totals[label] += 1
    return np.concatenate([found.ravel(), totals])


def train(texts: DataFrame, epochs: int = 6, rate: float = 0.05, seed: int = 7) -> Network:
    """Fit to all ``texts`` (label, words) by gradient descent, a copy of the network for each task.

    After each pass the copies are averaged by their numbers of texts. A bucket's
    embedding is averaged over the copies that met it, so rare words learn as fast as
    common ones. Classes count alike, however rare one is. Without texts of both
    classes the network calls nothing toxic.
    """
    counts = _summed(texts, _count, 2 * BUCKETS + 2)
    found, totals = counts[:-2].reshape(2, BUCKETS), counts[-2:]
    if not totals.all():
        return _untrained()
    random = np.random.default_rng(seed)
    net = _start(found, totals, random)
    balance = np.minimum(totals.sum() / 2 / totals, 5)
    for epoch in range(epochs):
        before = net.weights()
        shared = texts.sparkSession.sparkContext.broadcast((before, random))

        def learned(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            start, order = deepcopy(shared.value)
            copy, n = Network.of(start), 0
            for batch in batches:
                labels, words = batch["label"].to_pylist(), batch["words"]
                for i in order.permutation(len(labels)):
                    copy.learn(_words(words[i].as_buffer()), labels[i], rate / (1 + epoch) * balance[labels[i]])
                n += len(labels)
            change = copy.weights() - start
            met = change[:BUCKETS * DIMENSIONS].reshape(BUCKETS, DIMENSIONS).any(1)
            return n * np.concatenate([change, met, [1]])

        total = _summed(texts, learned, len(before) + BUCKETS + 1)
        change, met, n = total[:len(before)], total[len(before):-1], total[-1]
        shares = np.full(len(before), n)
        shares[:BUCKETS * DIMENSIONS] = np.repeat(np.maximum(met, 1), DIMENSIONS)
        net = Network.of(before + change / shares)
        random.permutation(int(n))  # draws on, so that the next pass takes the texts in another order
        shared.destroy()
    return net


def _thresholds(logits: np.ndarray, labels: np.ndarray, langs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The logit per language that best parts the classes; the overall one where either class is rare.

    Each entry stands for ``counts`` texts of the same logit, label and language.
    """
    def best(chosen: np.ndarray, otherwise: float) -> float:
        values, at = np.unique(logits[chosen], return_inverse=True)
        clean, toxic = (np.bincount(at, counts[chosen] * (labels[chosen] == kind), len(values)) for kind in (0, 1))
        if min(clean.sum(), toxic.sum()) < 10 or len(values) < 2:
            return otherwise
        # What stands at or above each cut, from the highest value down.
        right = (toxic[::-1].cumsum() / toxic.sum() - FALSE_ALARM * clean[::-1].cumsum() / clean.sum())[::-1][1:]
        return float(np.mean(((values[1:] + values[:-1]) / 2)[right >= right.max() - 1e-9]))

    overall = best(np.full(len(logits), True), 0.0)
    return np.array([best(langs == lang, overall) for lang in range(len(LANGUAGES) + 1)])


def fit_classifier(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                   label: str = "toxic") -> Network:
    """Train on every labelled document: four fifths fit the weights, the others set the thresholds.

    The others are every fifth text in the order of a hash of the ids. Rows without an id or a label of 0 or 1 are left out.
    """
    @F.arrow_udf("binary")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes = WordCodes()
        for batch in batches:
            rows = []
            for _, texts in byte_slices(batch, RUN_BYTES):
                rows += [np.int16(lang).tobytes() + words.astype(np.int16).tobytes()
                         for words, lang in (encode(value, codes) for value in texts)]
                if len(codes) > 300_000:
                    codes = WordCodes()
            yield pa.array(rows, pa.binary())

    known = (labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("label"))
             .dropDuplicates(["_id"]).where("label IN (0, 1)"))
    copies = known.count() // TEXTS_PER_COPY + 1
    # Dealt by a hash, so that each share holds texts of all kinds, in an order that reruns repeat.
    mixed = F.xxhash64("_id")
    rows = (docs.join(broadcast_if_small(known, BROADCAST_LABELS), F.col(doc_id) == F.col("_id"))
            .select("_id", "label", coded(plain(text)).alias("_coded")).repartition(copies, mixed)
            .sortWithinPartitions(mixed, "_coded"))
    table, _, path = write_table(rows.select(
        "label", (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) % 5 == 4).alias("held"),
        F.substring("_coded", 1, 2).alias("lang"), F.expr("substring(_coded, 3)").alias("words")), "texts")
    net = train(table.where("NOT held"))

    @F.arrow_udf("double")
    def logit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([net.logit(_words(words.as_buffer())) for words in batch], pa.float64())

    # Hundredths are fine enough for a threshold and bound what reaches the driver.
    held = (table.where("held").select("label", "lang", logit("words").alias("logit"))
            .groupBy("label", "lang", F.round(F.greatest(F.least("logit", F.lit(30.0)), F.lit(-30.0)), 2).alias("logit"))
            .count().collect())
    net.thresholds = _thresholds(np.array([row.logit for row in held]), np.array([row.label for row in held]),
                                 np.array([int(np.frombuffer(row.lang, np.int16)[0]) for row in held]),
                                 np.array([row["count"] for row in held]))
    release(docs.sparkSession, path)
    return net


def score_toxicity(docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """Add score (0 to 1, 0.5 at the threshold of the text's language) and predicted to every row.

    Nothing but the text is looked at. A null text scores as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        net, codes = shared.value, WordCodes()
        for batch in batches:
            logits = []
            for _, texts in byte_slices(batch, RUN_BYTES):
                for words, lang in (encode(value, codes) for value in texts):
                    logits.append(net.logit(words) - net.thresholds[lang])
                if len(codes) > 300_000:
                    codes = WordCodes()
            yield pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))), pa.float64())

    return (docs.drop("score", "predicted").withColumn("score", score(plain(text)))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
