"""Quality rules: repetition counts, and how far a text's make-up lies from that of its language.

A document is described by two histograms, one over character classes and one
over its language's most common words. Each is compared with a reference for
the language by Jensen-Shannon distance. The references are summed over all
documents, so they follow the corpus; only these few hundred numbers reach the
driver.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackport.llm.texts import byte_slices, plain

RUN_BYTES = 4 << 20

# Function words that make up a good part of ordinary prose in each language.
COMMON_WORDS = {
    "en": "the of and to a in is that for it as was with be by on not he this are or his from at which but have an had they you were their one all we can her has there been if more when will would who so no",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie einem über einen so zum war haben nur oder aber vor zur bis mehr durch man sein",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec ou son cette mais comme on tout nous sa être aux ses ont elle si leur même deux fait été dont vous",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si sin sobre este ya entre cuando todo esta ser son dos también fue había era muy años hasta desde",
}

# Character classes of UTF-8 bytes. Continuation bytes belong to the character before them.
SPACE, LOWER, UPPER, DIGIT, STOP, SYMBOL, OTHER_MARK, CONTROL, BEYOND_ASCII, CONTINUATION = range(10)
CLASSES = 10


def _class_table() -> np.ndarray:
    table = np.full(256, CONTROL, np.uint8)
    table[0x21:0x7F] = OTHER_MARK
    for members, kind in ((b" \t\n\x0b\x0c\r", SPACE), (b".,;:'\"!?()-", STOP), (b"#*$%&|<>", SYMBOL)):
        table[list(members)] = kind
    table[ord("a"):ord("z") + 1] = LOWER
    table[ord("A"):ord("Z") + 1] = UPPER
    table[ord("0"):ord("9") + 1] = DIGIT
    table[0x80:0xC0] = CONTINUATION
    table[0xC0:] = BEYOND_ASCII
    return table


def _histograms(text: bytes, words: list[bytes], common: dict[bytes, int],
                table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts by character class, and by common word with all other words last."""
    classes = np.bincount(table[np.frombuffer(text, np.uint8)], minlength=CLASSES)
    found = np.zeros(len(common) + 1, np.int64)
    for word, n in Counter(words).items():
        found[common.get(word.strip(b".,;:'\"!?()-").lower(), -1)] += n
    return classes, found


def _common(lang: str) -> dict[bytes, int]:
    return {word.encode(): i for i, word in enumerate(COMMON_WORDS.get(lang, "").split())}


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, tuple]:
    """Character-class and common-word counts of each language in COMMON_WORDS over all its documents."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, totals = _class_table(), defaultdict(int)
        common = {name: _common(name) for name in COMMON_WORDS}
        for batch in batches:
            for first, texts in byte_slices(batch.column(0), RUN_BYTES):
                for value, name in zip(texts, batch.column(1).slice(first, len(texts)).to_pylist()):
                    raw = value.encode()
                    for kind, counts in zip("cw", _histograms(raw, raw.split(), common[name], table)):
                        totals[name, kind] = totals[name, kind] + counts
        rows = [(name, kind, i, int(n)) for (name, kind), counts in totals.items() for i, n in enumerate(counts)]
        names = ["lang", "kind", "place", "n"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], pa.schema(
            [("lang", pa.string()), ("kind", pa.string()), ("place", pa.int64()), ("n", pa.int64())]))

    known = docs.where(F.col(lang).isin(*COMMON_WORDS)).select(plain(text), F.col(lang))
    sums = (known.mapInArrow(summed, "lang string, kind string, place bigint, n bigint")
            .groupBy("lang", "kind", "place").agg(F.sum("n").alias("n")).orderBy("lang", "kind", "place"))
    found: dict[str, dict[str, list[int]]] = defaultdict(lambda: defaultdict(list))
    for row in sums.collect():
        found[row.lang][row.kind].append(row.n)
    return {name: (np.array(counts["c"]), np.array(counts["w"])) for name, counts in found.items()}


def js_distance(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, from 0 (alike) to 1 (disjoint)."""
    if not counts.sum() or not reference.sum():
        return 0.0
    p, q = counts / counts.sum(), reference / reference.sum()
    middle = (p + q) / 2
    parts = [np.sum(x[x > 0] * np.log2(x[x > 0] / middle[x > 0])) for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(parts) / 2)))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more, the first find included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found, inside = Counter(windows), bytearray(len(words))
    for i, window in enumerate(windows):
        if found[window] > 1:
            inside[i:i + 3] = b"\1\1\1"
    return sum(inside)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "class_distance", "word_distance")


def score_quality(docs: DataFrame, max_class_distance: float = 0.25, max_word_distance: float = 0.22,
                  min_words: int = 50, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add the measures, base_failed and kept to every row of ``docs``.

    * n_words, word_chars (code points in words), n_symbols (``#*$%&|<>``),
      n_dup_lines (lines with a word that equal an earlier one), n_repeat_words;
    * class_distance and word_distance: distance to the reference of the
      document's language, or to the nearest one if its language has none;
      there word_distance is null, as no word list fits;
    * base_failed: fewer than ``min_words`` words, or more than half of them repeated;
    * kept: not base_failed and neither distance above its limit. The word counts
      of a short text stray further from its language by chance, so the limit of
      word_distance is ``max_word_distance`` plus 1 / sqrt(n_words): 0.36 at 50
      words, 0.25 at 1,000. Distances count from ``min_words`` words on.

    A null text counts as empty and is not kept. Repeated rows are judged alike.
    """
    references = language_references(docs, text, lang)
    kinds = {name: pa.float64() if name.endswith("distance") else pa.int64() for name in MEASURES}

    @F.arrow_udf(", ".join(f"{name} {'double' if kind == pa.float64() else 'bigint'}"
                           for name, kind in kinds.items()))
    def measure(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        table = _class_table()
        common = {name: _common(name) for name in references}
        for values, langs in batches:
            rows = []
            for first, texts in byte_slices(values, RUN_BYTES):
                for value, name in zip(texts, langs.slice(first, len(texts)).to_pylist()):
                    raw = value.encode()
                    words = raw.split()
                    classes, found = _histograms(raw, words, common.get(name, {}), table)
                    lines = [line for line in raw.split(b"\n") if line.strip()]
                    if name in references:
                        distances = [js_distance(x, y) for x, y in zip((classes, found), references[name])]
                    else:
                        distances = [min((js_distance(classes, x) for x, _ in references.values()), default=0.0), None]
                    rows.append((len(words), len(value) - int(classes[SPACE]), int(classes[SYMBOL]),
                                 len(lines) - len(set(lines)), repeated_words(words), *distances))
            yield pa.StructArray.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * len(kinds), kinds.values())],
                list(kinds))

    rows = docs.withColumn("_measures", measure(plain(text), F.col(lang)))
    rows = rows.select(*(c for c in docs.columns if c.lower() not in (*MEASURES, "base_failed", "kept")),
                       "_measures.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    odd = (F.col("class_distance") > max_class_distance) | (
        F.coalesce(F.col("word_distance"), F.lit(0.0)) > max_word_distance + 1 / F.sqrt(F.greatest("n_words", F.lit(1))))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~(failed | odd))


def drop_poor(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` without the rows that fail the quality rules; its columns stay as they are."""
    # Numbered names keep columns apart from the measures of the same name.
    own = {name: f"_in{i}" for i, name in enumerate(docs.columns)}
    scored = score_quality(docs.toDF(*own.values()), text=own[text], lang=own[lang])
    return scored.where("kept").select(*(F.col(c).alias(name) for name, c in own.items()))
