"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

The patterns find e-mail and IP addresses, payment card and phone numbers, and
drop a match that fails its check. So two card numbers in a row, read as one long
number, are lost. The random field scores whole candidate spans instead, by how
many digits they have, whether the check digit is right or what stands on either
side, and dynamic programming picks the boundaries and kinds that fit best
together. Spans are bounded in length, so the work grows with the text alone.

It learns from the corpus: stretches of text with the spans that the patterns find
in them, and copies with their ends cut off, which mostly hold none. Some stretches
are put side by side, as the patterns can't show how neighbours are told apart.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackport.llm.texts import byte_slices, plain

KINDS = ("email", "ip", "card", "phone")
RUN_BYTES = 1 << 20
# Stretches of text that the random field learns from, at most.
TRAINING_STRETCHES = 400
# The longest candidate, in tokens.
LONGEST_SPAN = 24

Span = tuple[int, int, int]  # kind, start, end

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which keeps long runs from being read again and again.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
# Neighbouring words that hold a digit or an at sign.
_STRETCH = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+")
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|.", re.DOTALL)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def is_ip(match: str) -> bool:
    return all(map(_small, match.split(".")))


def is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    return 16 <= len(digits) <= 19 and luhn(digits)


def is_phone(match: str) -> bool:
    return 8 <= sum(map(len, _DIGITS.findall(match))) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses, found from their at signs."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Spans that the patterns find, by kind and start, and matches with too many digits, which may hold several."""
    if not re.search("[0-9@]", text):
        return [], []
    found: list[Span] = [(0, start, end) for start, end in emails(text)]
    crowded = []
    checks: list[tuple[int, re.Pattern, Callable[[str], bool], float]] = [
        (1, _IP, is_ip, math.inf), (2, _CARD, is_card, 19), (3, _PHONE, is_phone, 15)]
    for kind, pattern, passes, most in checks:
        for match in pattern.finditer(text):
            if passes(match[0]):
                found.append((kind, *match.span()))
            elif sum(map(len, _DIGITS.findall(match[0]))) > most:
                crowded.append(match.span())
    return found, crowded


# ---------------------------------------------------------------- candidate spans


def _bucket(name: str, value: int, most: int) -> str:
    return f"{name}{min(value, most)}"


def span_features(text: str, start: int, end: int) -> list[str]:
    """What a whole candidate span looks like, inside and at its edges."""
    span = text[start:end]
    numbers = _DIGITS.findall(span)
    digits = "".join(numbers)
    before, after = text[start - 1:start], text[end:end + 1]
    shape = re.sub("[0-9]+", "0", re.sub("[A-Za-z]+", "a", span))
    result = [
        _bucket("digits", len(digits), 20), _bucket("numbers", len(numbers), 6),
        _bucket("dots", span.count("."), 4), _bucket("at", span.count("@"), 2),
        _bucket("spaces", span.count(" "), 4),
        "starts+" if span[0] == "+" else "starts" + shape[0],
        "ends" + shape[-1] if shape[-1] in "0a" else "ends.",
        "balanced" if span.count("(") == span.count(")") else "unbalanced",
        "before-" if before in ("", " ") else "before" + ("w" if before.isalnum() else "+" if before in "+@.-_%" else "."),
        "after-" if after in ("", " ") else "after" + ("w" if after.isalnum() else "@" if after in "@-_%" else "."),
    ]
    if "@" in span:
        name, _, domain = span.partition("@")
        result += ["address" if name and not name.rstrip(_LOCAL) and _DOMAIN.fullmatch(domain) else "noaddress"]
    elif "a" in shape:
        result.append("letters")
    elif shape == "0.0.0.0":
        result.append("fourparts" if is_ip(span) else "largeparts")
    if len(digits) >= 12 and "@" not in span:
        result.append("check" if luhn(digits) else "nocheck")
    return result


@dataclass
class Stretch:
    """One stretch of text with its candidate spans: token numbers and features of each."""

    text: str
    edges: list[int]                          # character offsets of token starts, and the end
    spans: list[tuple[int, int, list[str]]]   # first token, token behind the last, features


def candidates(text: str) -> Stretch:
    """All spans of up to LONGEST_SPAN tokens that could be an address or a number of six digits or more."""
    edges = [match.start() for match in _TOKEN.finditer(text)] + [len(text)]
    digits = np.cumsum([0, *(edges[i + 1] - a if text[a] in "0123456789" else 0 for i, a in enumerate(edges[:-1]))]).tolist()
    ats = np.cumsum([0, *(text[a] == "@" for a in edges[:-1])]).tolist()
    spans = []
    for i, a in enumerate(edges[:-1]):
        if not (text[a].isascii() and text[a].isalnum() or text[a] in "+("):
            continue
        for j in range(i + 1, min(len(edges), i + 1 + LONGEST_SPAN)):
            last = text[edges[j] - 1]
            if not (last.isascii() and last.isalnum()):
                continue
            addressed = ats[j] - ats[i]
            if addressed == 1 and " " not in text[a:edges[j]] or not addressed and 6 <= digits[j] - digits[i] <= 24:
                spans.append((i, j, span_features(text, a, edges[j])))
    return Stretch(text, edges, spans)


class SpanField:
    """A semi-Markov conditional random field over candidate spans.

    A labelling cuts a stretch into spans of a kind and single tokens outside. Its
    score is the sum of its spans' scores; outside tokens score nothing.
    """

    def __init__(self) -> None:
        self.columns: dict[str, int] = {}
        self.weights = np.zeros((0, len(KINDS)))

    def _scores(self, stretch: Stretch) -> np.ndarray:
        """One row per candidate span and one column per kind."""
        rows = [[self.columns[f] for f in features if f in self.columns] for _, _, features in stretch.spans]
        # A feature never seen in training speaks against a span of any kind.
        unseen = np.array([len(features) - len(row) for row, (_, _, features) in zip(rows, stretch.spans)])
        return np.array([self.weights[row].sum(0) for row in rows]).reshape(-1, len(KINDS)) - 5.0 * unseen[:, None]

    def fit(self, examples: list[tuple[Stretch, set[tuple[int, int, int]]]], steps: int = 60, decay: float = 1e-3) -> None:
        """Maximise the likelihood of the labelled spans (first token, end token, kind) by gradient steps."""
        names = sorted({f for stretch, _ in examples for _, _, features in stretch.spans for f in features})
        self.columns = {name: i for i, name in enumerate(names)}
        self.weights = np.zeros((len(names), len(KINDS)))
        spans = [features for stretch, _ in examples for _, _, features in stretch.spans]
        if not spans:
            return
        column = np.array([self.columns[f] for features in spans for f in features])
        sizes = np.array([len(features) for features in spans])
        truth = np.array([[(i, j, kind) in labels for kind in range(len(KINDS))]
                          for stretch, labels in examples for i, j, _ in stretch.spans], float)
        first = np.cumsum([0, *(len(stretch.spans) for stretch, _ in examples)])
        squares = np.full_like(self.weights, 1e-8)
        for _ in range(steps):
            scores = np.add.reduceat(self.weights[column], np.cumsum(sizes) - sizes)
            expected = np.concatenate([self._marginals(stretch, scores[at:at + len(stretch.spans)])
                                       for at, (stretch, _) in zip(first, examples)])
            error = np.repeat(truth - expected, sizes, axis=0)
            gradient = np.stack([np.bincount(column, each, len(names)) for each in error.T], axis=1)
            gradient -= decay * len(examples) * self.weights
            squares += gradient ** 2
            self.weights += gradient / np.sqrt(squares)

    @staticmethod
    def _marginals(stretch: Stretch, scores: np.ndarray) -> np.ndarray:
        """The probability of each span and kind, from sums over all labellings before and behind it."""
        n = len(stretch.edges) - 1
        total = np.logaddexp.reduce(scores, axis=1).tolist() if len(scores) else []
        ahead, behind = [0.0] + [-np.inf] * n, [-np.inf] * n + [0.0]
        ending: dict[int, list[int]] = {}
        starting: dict[int, list[int]] = {}
        for k, (i, j, _) in enumerate(stretch.spans):
            ending.setdefault(j, []).append(k)
            starting.setdefault(i, []).append(k)
        for j in range(1, n + 1):
            ahead[j] = _log_sum([ahead[j - 1], *(ahead[stretch.spans[k][0]] + total[k] for k in ending.get(j, ()))])
        for i in range(n - 1, -1, -1):
            behind[i] = _log_sum([behind[i + 1], *(behind[stretch.spans[k][1]] + total[k] for k in starting.get(i, ()))])
        around = np.array([ahead[i] + behind[j] - ahead[n] for i, j, _ in stretch.spans])
        return np.exp(scores + around[:, None]) if len(scores) else scores

    def spans(self, text: str) -> Iterator[Span]:
        """The best labelling's spans in one stretch."""
        stretch = candidates(text)
        if not stretch.spans or not len(self.weights):
            return
        scores = self._scores(stretch)
        kinds, best = scores.argmax(1).tolist(), scores.max(1).tolist()
        ending: dict[int, list[int]] = {}
        for k, (_, j, _) in enumerate(stretch.spans):
            ending.setdefault(j, []).append(k)
        reached, chosen = [0.0], [-1]
        for j in range(1, len(stretch.edges)):
            score, k = max([(reached[j - 1], -1), *((reached[stretch.spans[k][0]] + best[k], k) for k in ending.get(j, ()))])
            reached.append(score)
            chosen.append(k)
        j = len(chosen) - 1
        while j > 0:
            if chosen[j] < 0:
                j -= 1
            else:
                i, end, _ = stretch.spans[chosen[j]]
                yield kinds[chosen[j]], stretch.edges[i], stretch.edges[end]
                j = i


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values)) if len(values) > 1 else top


# ---------------------------------------------------------------- learning and finding


def _examples(stretches: list[str]) -> list[tuple[Stretch, set[tuple[int, int, int]]]]:
    """Stretches labelled by the patterns, as they are, cut short and side by side; crowded ones are left out."""
    cut = [text[:-1 - i % 9] for i, text in enumerate(stretches) if len(text) > 9]
    clear = [(text, found) for text in stretches + cut for found, crowded in [pattern_spans(text)] if not crowded]
    for (text, found), (after, more) in list(zip(clear[::2], clear[1::2])):
        shift = len(text) + 1
        clear.append((f"{text} {after}", found + [(kind, a + shift, b + shift) for kind, a, b in more]))
    result = []
    for text, found in clear:
        stretch = candidates(text)
        token = {edge: i for i, edge in enumerate(stretch.edges)}
        result.append((stretch, {(token[a], token[b], kind) for kind, a, b in found if a in token and b in token}))
    return result


def fit_field(docs: DataFrame, text: str = "text", most: int = TRAINING_STRETCHES) -> SpanField:
    """Train the random field on up to ``most`` short stretches with digits or at signs.

    The stretches are drawn by their hash from the whole corpus, so the choice is
    the same however the table is split. With none, the field finds nothing.
    """
    stretch = r"(?<![^\s])[^\s0-9@]{0,40}[0-9@][^\s]{0,60}(?: [^\s0-9@]{0,40}[0-9@][^\s]{0,60}){0,5}(?![^\s])"
    drawn = (docs.select(F.explode(F.regexp_extract_all(plain(text), F.lit(stretch), F.lit(0))).alias("stretch"))
             .distinct().orderBy(F.xxhash64("stretch"), "stretch").limit(most))
    field = SpanField()
    field.fit(_examples([row.stretch for row in drawn.collect()]))
    return field


def find_personal_data(docs: DataFrame, field: SpanField, text: str = "text") -> DataFrame:
    """Add pattern_spans and all_spans, arrays of (kind, start, end), to every row.

    Kinds are those of KINDS; offsets count code points, the end exclusive. Both
    arrays are in order of kind, then start. all_spans adds the random field's spans
    that overlap no pattern's. A null or empty text has none. Repeated rows are
    searched each for itself; columns with the names of results are replaced.
    """
    span = "array<struct<kind:string,start:bigint,end:bigint>>"

    @F.arrow_udf(f"struct<pattern_spans:{span},all_spans:{span}>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for _, texts in byte_slices(batch, RUN_BYTES):
                for value in texts:
                    found, _ = pattern_spans(value)
                    rows.append((found, sorted(found + list(_added(value, found, field)))))
            yield pa.StructArray.from_arrays([_as_arrow(column) for column in zip(*rows)] if rows else
                                             [_as_arrow(()), _as_arrow(())], ["pattern_spans", "all_spans"])

    result = F.col("_spans")
    return (docs.drop("pattern_spans", "all_spans").withColumn("_spans", find(plain(text)))
            .select("*", result["pattern_spans"].alias("pattern_spans"), result["all_spans"].alias("all_spans"))
            .drop("_spans"))


def summarise_spans(found: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Counts and places of the spans that ``find_personal_data`` has added.

    Returns doc_id, the number of the patterns' spans of each kind (n_email, n_ip,
    n_card, n_phone), base_sha256 of their list and spans, the list of all spans,
    each ``kind:start:end``.
    """
    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(F.col(doc_id).alias("doc_id"), *map(count, KINDS),
                        F.sha2(listed("pattern_spans"), 256).alias("base_sha256"), listed("all_spans").alias("spans"))


def _added(text: str, found: list[Span], field: SpanField) -> Iterator[Span]:
    """The random field's spans that overlap none of ``found``."""
    taken = sorted((start, end) for _, start, end in found)
    starts = np.array([start for start, _ in taken])
    reach = np.maximum.accumulate([end for _, end in taken]) if taken else starts
    for match in _STRETCH.finditer(text):
        if not re.search("@|[0-9][^A-Za-z]{4,}[0-9]", match[0]):
            continue
        for kind, start, end in field.spans(match[0]):
            start, end = start + match.start(), end + match.start()
            before = int(np.searchsorted(starts, end))
            if not before or reach[before - 1] <= start:
                yield kind, start, end


def _as_arrow(rows: tuple[list[Span], ...]) -> pa.Array:
    flat = [span for spans in rows for span in spans]
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
        [pa.array([KINDS[kind] for kind, _, _ in flat], pa.string()), pa.array([a for _, a, _ in flat], pa.int64()),
         pa.array([b for _, _, b in flat], pa.int64())], ["kind", "start", "end"]))
