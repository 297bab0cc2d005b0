"""Licence detection with ordered signature rules, in DataFrame functions only.

A text becomes lower-case words joined by single spaces. A few anchors sort out
texts that no rule can match; in the rest only the rules whose own keyword occurs
are run. Matches become word intervals. One that lies within another of the same
or a higher priority is suppressed, so "GNU General Public License version 3"
is not reported a second time as a plain mention.
"""

from __future__ import annotations

import json
import re
from importlib import resources

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackport.llm.texts import ascii_lower, plain

# Phrases that are counted wherever they stand, whatever the rules make of the place.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Every rule's fixed text holds one of these.
ANCHORS = ("licen", "lizenz", "copyright", "public domain", "public license", "under", "permi",
           "cc by", "same", "0bsd", "unencumbered")

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_COMMON = {"license", "licence", "licensed", "identifier", "version", "public", "under", "the", "software"}
_CONFIDENCE = {1: 0.5, 2: 0.8, 3: 0.95}
_RULE = "struct<label:string,priority:int,keyword:string,pattern:string,base:boolean>"


def _fixed_text(pattern: str) -> str:
    """What every match of a pattern holds, with ``*`` for groups, classes and repeats."""
    def star(group: re.Match) -> str:
        choices = group[1].split("|")
        return (" " * all(c[:1] == " " for c in choices) + "*" + " " * all(c[-1:] == " " for c in choices))

    pattern = re.sub(r"\[[^]]*\]\??|\.\{[^}]*\}| \?", "*", pattern)
    while (shorter := re.sub(r"\(([^()]*)\)\??", star, pattern)) != pattern:
        pattern = shorter
    return pattern


def _keyword(pattern: str) -> str:
    """The longest whole word that every match holds, a telling one if there is any."""
    words = re.findall(r"(?:(?<=\s)|^)[a-z0-9]+(?=\s|$)", _fixed_text(pattern))
    return max(words, key=lambda word: (word not in _COMMON, len(word)))


def signature_rules() -> list[dict]:
    """All rules in order: the base phrases, then those of license_rules.txt."""
    rules = [{"label": label, "priority": 2, "pattern": phrase, "base": True}
             for phrase, label in BASE_PHRASES.items()]
    for line in resources.files(__package__).joinpath("license_rules.txt").read_text().splitlines():
        if line and not line.startswith("#"):
            label, priority, pattern = line.split(" ", 2)
            rules.append({"label": label, "priority": int(priority), "pattern": pattern, "base": False})
    for rule in rules:
        rule["keyword"] = f" {_keyword(rule['pattern'])} "
        rule["pattern"] = f"(?<= )(?:{rule['pattern']})(?= )"
    return rules


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def find_licenses(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per detection: doc_id, n_words, label, priority, base, first_word, length, suppressed.

    first_word counts words from 0. A document without detections has one row
    with nulls. ``_row`` tells documents with equal ids apart. A null text has no
    words. Overlapping places are all reported; ``suppressed`` marks those within
    another one.
    """
    rules = signature_rules()
    trimmed = F.btrim(F.regexp_replace(ascii_lower(plain(text)), _SEPARATORS, " "))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("_row"),
                       F.concat(F.lit(" "), trimmed, F.lit(" ")).alias("_words"))
    rows = rows.withColumn("n_words", F.when(F.col("_words") == "  ", 0).otherwise(_spaces(F.col("_words")) - 1)
                           .cast("bigint"))
    words = F.col("_words")
    anchored = F.lit(False)
    for anchor in ANCHORS:
        anchored = anchored | words.contains(anchor)
    table = F.from_json(F.lit(json.dumps(rules)), f"array<{_RULE}>")
    rows = rows.withColumn("_rule", F.explode_outer(
        F.when(anchored, F.filter(table, lambda rule: words.contains(rule["keyword"])))))

    # Between two matches stand a space, whole words and a space.
    gaps = F.transform(F.split(words, F.col("_rule.pattern"), -1), lambda gap: _spaces(gap) - 1)
    lengths = F.transform(F.regexp_extract_all(words, F.col("_rule.pattern"), F.lit(0)),
                          lambda match: _spaces(match) + 1)
    places = F.filter(F.arrays_zip(gaps.alias("gap"), lengths.alias("length")),
                      lambda place: place["length"].isNotNull())
    rows = rows.select("doc_id", "_row", "n_words", F.col("_rule.label").alias("label"),
                       F.col("_rule.priority").alias("priority"), F.col("_rule.base").alias("base"),
                       F.col("_rule.pattern").alias("_pattern"), F.posexplode_outer(places).alias("_at", "_place"))

    # All windows and the caller's grouping share one shuffle by document.
    so_far = Window.partitionBy("_row", "_pattern").orderBy("_at")
    passed = F.sum(F.col("_place.gap") + F.col("_place.length")).over(so_far)
    rows = rows.repartition("_row").withColumns({
        "length": F.col("_place.length"), "first_word": passed - F.col("_place.length")})
    end = F.col("first_word") + F.col("length")
    before = (Window.partitionBy("_row")
              .orderBy(F.col("first_word"), F.col("length").desc(), F.col("priority").desc(), "_pattern")
              .rowsBetween(Window.unboundedPreceding, -1))
    covered = F.lit(False)
    for level in _CONFIDENCE:
        reach = F.max(F.when(F.col("priority") >= level, end)).over(before)
        covered = covered | ((F.col("priority") == level) & F.coalesce(reach >= end, F.lit(False)))
    return rows.withColumn("suppressed", covered).select(
        "_row", "doc_id", "n_words", "priority", "base", "first_word", "length", "suppressed",
        F.when(F.col("length").isNotNull(), F.col("label")).alias("label"))


def scan_licenses(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: its licences and where the base phrases stand.

    doc_id, n_words; n_base, first_word, last_word and base_labels of the
    phrases in BASE_PHRASES (places null if there is none); labels, those and the
    labels of all detections that are not suppressed, comma-joined; score, the
    confidence of the best detection, 0 without any.
    """
    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(of, F.col("label")))), ",")

    base = F.col("base") & F.col("label").isNotNull()
    confidence = F.when(F.col("label").isNotNull(), F.get(F.array(
        F.lit(0.0), *map(F.lit, _CONFIDENCE.values())), F.col("priority")))
    return find_licenses(docs, text, doc_id).groupBy("_row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).cast("bigint").alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).cast("bigint").alias("last_word"),
        labels(base).alias("base_labels"), labels(base | ~F.col("suppressed")).alias("labels"),
        F.coalesce(F.max(confidence), F.lit(0.0)).alias("score")).drop("_row")
