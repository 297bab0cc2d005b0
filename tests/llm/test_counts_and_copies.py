"""Licence scan, quality measures, copies, shared lines and token counts against plain Python."""

from __future__ import annotations

import hashlib
import time
import os
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, sentences, table
from trackport.llm.exact_dedup import drop_copies, mark_copies
from trackport.llm.license_scan import BASE_PHRASES, find_licenses, scan_licenses
from trackport.llm.line_dedup import drop_shared_lines
from trackport.llm.quality_rules import drop_poor, score_quality
from trackport.llm.texts import documents
from trackport.llm.token_counts import count_tokens, safe_parts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["odd rows", "sample"])
def docs(request, spark):
    if request.param == "sample":
        return documents(spark, data_dir("sf0.001")).cache()
    texts = ODD_TEXTS * 2 + [sentences(i % 3, 80) for i in range(12)] + ["menu\n" + sentences(i, 5) for i in range(9)]
    return table(spark, texts + ["Menu \nlast"]).cache()


def test_base_phrases_are_found_at_every_place(docs):
    found = {row.doc_id: row for row in scan_licenses(docs).collect()}
    assert len(found) == docs.count()
    for doc in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (doc.text or "").translate(UPPER))
        places = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        row, starts = found[doc.doc_id], [i for i, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        labels = row.labels.split(",") if row.labels else []
        assert labels == sorted(set(labels)) and {label for _, label in places} <= set(labels)
        assert 0 <= row.score <= 1


def test_a_mention_inside_a_longer_detection_is_suppressed(spark):
    docs = table(spark, ["under the GNU General Public License version 3 or later"])
    rows = find_licenses(docs).where("label IS NOT NULL").collect()
    assert {row.label for row in rows if not row.suppressed} == {"gpl-3.0"}
    assert "gpl" in {row.label for row in rows if row.suppressed}
    assert scan_licenses(docs).first().labels == "gpl,gpl-3.0"


def test_quality_measures(docs):
    found = {row.doc_id: row for row in score_quality(docs).collect()}
    for doc in docs.collect():
        text = doc.text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, window in enumerate(zip(words, words[1:], words[2:])) if windows[window] > 1
                    for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = found[doc.doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_of_equal_texts_the_largest_id_stays(docs):
    groups = defaultdict(list)
    for doc in docs.collect():
        groups[(doc.text or "").translate(UPPER)].append(doc.doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    marked = mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert set(map(tuple, marked)) == expected and len(marked) == len(expected)
    assert {row.doc_id for row in drop_copies(docs).collect()} == {max(ids) for ids in groups.values()}


def test_rows_that_share_text_and_id_leave_one(spark):
    docs = table(spark, ["twice", "once"])
    assert drop_copies(docs.unionByName(docs)).count() == 2


def test_lines_found_in_ten_documents_go(docs):
    rows, key = docs.collect(), lambda line: line.translate(UPPER).strip(" \t\n\x0b\x0c\r")
    found = Counter(line for doc in rows for line in {key(x) for x in (doc.text or "").split("\n")})
    results = {row.doc_id: row for row in drop_shared_lines(docs).collect()}
    for doc in rows:
        lines = (doc.text or "").split("\n")
        kept = [line for line in lines if not key(line) or found[key(line)] < 10]
        row = results[doc.doc_id]
        assert (row.n_lines, row.n_dropped, row.kept_text) == (len(lines), len(lines) - len(kept), "\n".join(kept))


@pytest.mark.parametrize("run_bytes", [50, 1 << 20])
def test_token_counts_equal_those_of_the_whole_text(docs, run_bytes):
    path = tokenizer_file("word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    model.no_truncation()
    counted = {row.doc_id: row for row in count_tokens(docs, path, run_bytes=run_bytes).collect()}
    for doc in docs.collect():
        text = doc.text or ""
        n = len(model.encode(text, add_special_tokens=False))
        row = counted[doc.doc_id]
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 2048)


def test_parts_join_to_the_text():
    text = sentences(1, 500) + "\n\n  " + "unbroken" * 50
    parts = list(safe_parts(text, 100))
    assert "".join(parts) == text and len(parts) > 10


# Made-up prose that the quality rules keep.
PROSE = """The old bridge over the river was closed for most of the winter, and the people who had used it every day
found other ways to get to the market. Some of them walked along the northern bank, where the road is narrow but
dry. When the bridge was opened again in the spring, not all of them came back, for they had grown fond of the
longer way and of the quiet that was to be found there."""

CLASHING = "n_words kept kept_text score size copies count text_sha256 n_tokens label n_lines"


@pytest.mark.parametrize("operator", [
    scan_licenses, score_quality, drop_poor, mark_copies, drop_copies, drop_shared_lines,
    lambda docs: count_tokens(docs, tokenizer_file("word_bpe_49k.json"))])
def test_clashing_columns_null_ids_and_empty_tables(spark, operator):
    docs = table(spark, [*ODD_TEXTS, *[PROSE] * 10], CLASHING)
    nameless = docs.selectExpr("CAST(NULL AS BIGINT) AS doc_id", *docs.columns[1:])
    assert operator(docs.unionByName(nameless)).count() > 0
    assert operator(docs.where("false")).count() == 0


def test_a_text_of_many_lines_is_cut_in_one_pass(spark):
    long = "\n".join("shared line" if i % 3 == 0 else f"line {i}" for i in range(200_000))
    docs = table(spark, [long, *["shared line"] * 9])
    start = time.monotonic()
    found = {row.doc_id: row for row in drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", "kept_text").collect()}
    assert (found[0].n_lines, found[0].n_dropped) == (200_000, 66_667)
    assert found[0].kept_text == "\n".join(line for line in long.split("\n") if line != "shared line")
    assert time.monotonic() - start < 60
