"""Packing, source mix, toxicity, page text and the pipeline that joins the document operators."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, sentences, table
from trackport.llm import html_text
from trackport.llm.html_text import covered, extract_text, run_pages
from trackport.llm.packing import binary_pieces, pack_documents, write_buckets
from trackport.llm.quality_rules import score_quality
from trackport.llm.source_mix import mix_sources, take_mix
from trackport.llm.texts import documents
from trackport.llm.toxicity import _parts, _summed, fit_classifier, score_toxicity
from trackport.sources.tables import read_table


def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_join_to_the_tokens_of_each_document(spark):
    texts = [*ODD_TEXTS, sentences(3, 3000)]
    model, pieces = Tokenizer.from_file(byte_tokenizer()), defaultdict(list)
    rows = pack_documents(table(spark, texts, "ids length start"), byte_tokenizer(), end_id=1).collect()
    for row in sorted(rows, key=lambda row: row.start):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.length == len(ids) <= 2048 and row.length & (row.length - 1) == 0
        assert row.start == len(pieces[row.doc_id]) and row.offset == 0
        pieces[row.doc_id] += ids
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert pieces == {i: [*model.encode(text or "", add_special_tokens=False).ids, 1] for i, text in enumerate(texts)}


def test_buckets_hold_every_sequence_under_its_length(spark, scratch):
    sequences = pack_documents(table(spark, [*ODD_TEXTS, sentences(3, 3000)]), byte_tokenizer(), end_id=1)
    path = os.path.join(scratch, "buckets")
    write_buckets(sequences, path)
    found = []
    for folder in (name for name in os.listdir(path) if name.startswith("length=")):
        rows = spark.read.parquet(os.path.join(path, folder)).collect()
        assert {len(row.ids) // 4 for row in rows} == {int(folder.removeprefix("length="))}
        found += [(row.doc_id, row.start, bytes(row.ids)) for row in rows]
    assert sorted(found) == sorted((row.doc_id, row.start, bytes(row.ids)) for row in sequences.collect())


def test_binary_pieces():
    assert binary_pieces(4096 + 11, 2048) == [2048, 2048, 8, 2, 1]
    assert binary_pieces(1, 2048) == [1]


def test_sources_come_near_their_targets(spark):
    docs = table(spark, [*ODD_TEXTS, *(sentences(i, 20 + i % 90) for i in range(700))], "size copies rate target")
    rows = mix_sources(docs).collect()
    taken, size, target = defaultdict(int), defaultdict(int), {}
    for row in rows:
        assert row["size"] * row.copies == row.taken <= 2 * row["size"]
        taken[row.source] += row.taken
        size[row.source] += row["size"]
        target[row.source] = row.target
    total, names = sum(size.values()), sorted(size, key=lambda name: (name is None, name or ""))
    weights = dict(zip(names, [3, 1, 2] * 9))
    full: set = set()
    while True:  # share out, hold sources at twice their size, share the rest again
        left = 1.5 * total - sum(2 * size[name] for name in full)
        share = {name: 2 * size[name] if name in full else
                 left * weights[name] / sum(weights[n] for n in names if n not in full) for name in names}
        over = {name for name in names if share[name] > 2 * size[name]}
        if not over:
            break
        full |= over
    for name in names:
        assert target[name] == pytest.approx(share[name])
        assert abs(taken[name] - target[name]) <= 0.01 * target[name] + 20
        # Before rounding the rates meet the target, and their log-odds grow evenly with the length.
        own = [row for row in rows if row.source == name and row["size"]]
        assert sum(row.rate * row["size"] for row in own) == pytest.approx(target[name], rel=1e-6)
        if target[name] < 2 * size[name]:
            tilts = [np.log(row.rate / (2 - row.rate)) / row["size"] for row in own]
            assert tilts == pytest.approx([np.mean(tilts)] * len(own), rel=0.1, abs=1e-9)
    assert {(r.doc_id, r.copies) for r in rows} == {(r.doc_id, r.copies) for r in mix_sources(docs).collect()}
    assert take_mix(docs).count() == sum(row.copies for row in rows)
    assert take_mix(docs).columns == docs.columns
    assert mix_sources(docs.where("false")).count() == 0


def test_toxicity_of_documents_never_trained_on(spark):
    docs, labels = documents(spark, data_dir("sf0.01")), read_table(spark, data_dir("sf0.01"), "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = fit_classifier(docs, labels.where(~held_out))
    rows = (score_toxicity(docs, network).join(labels.where(held_out).where("toxic IS NOT NULL"), "doc_id")
            .select("toxic", "score").collect())
    toxic, clean = ([row.score for row in rows if row.toxic == kind] for kind in (1, 0))
    better = np.mean([(a > b) + (a == b) / 2 for a in toxic for b in clean])
    assert better >= 0.9
    odd = score_toxicity(table(spark, ODD_TEXTS, "score predicted"), network).collect()
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in odd)
    untrained = fit_classifier(docs, labels.where("false"))
    assert score_toxicity(table(spark, ODD_TEXTS), untrained).where("predicted = 1").count() == 0


def test_what_tasks_send_does_not_grow_with_the_texts(spark):
    texts = spark.range(0, 500, 1, 50).selectExpr("0 AS label", "X'' AS words")

    def count(batches):
        return np.array([1, sum(batch.num_rows for batch in batches)])

    assert _parts(texts, count).rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert _summed(texts, count, 2).tolist() == [50, 500]


def test_toxicity_learns_from_every_labelled_document(spark):
    # Made-up texts of one word each; each word stands in four texts, all of one class.
    rows = spark.range(32_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"),
                                      F.md5((F.col("id") % 8_000).cast("string")).alias("text")).cache()
    scored = score_toxicity(rows, fit_classifier(rows.select("doc_id", "text"), rows.select("doc_id", "toxic")))
    assert scored.where("predicted = toxic").count() >= 0.95 * 32_000
    rows.unpersist()


def test_quality_rules_part_good_from_poor_documents(spark):
    docs, labels = documents(spark, data_dir("sf0.1")), read_table(spark, data_dir("sf0.1"), "labels")
    # The default limits also follow from the other four fifths of the ids alone.
    held_out = labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0).where("quality IS NOT NULL")
    rows = score_quality(docs).where("NOT base_failed").join(held_out, "doc_id").select("quality", "kept").collect()
    good, poor = ([row.kept for row in rows if row.quality == kind] for kind in (1, 0))
    assert np.mean(good) >= 0.99
    assert np.mean(poor) <= 0.1


def test_repeated_runs_match_a_search_of_all_runs():
    draw = np.random.default_rng(5)
    for run in (1, 2, 3, 5):
        tokens, page = draw.integers(0, 4, 90), np.repeat(np.arange(6), 15)
        where = defaultdict(set)
        starts = [i for i in range(len(tokens) - run + 1) if page[i] == page[i + run - 1]]
        for i in starts:
            where[tuple(tokens[i:i + run])].add(page[i])
        expected = np.zeros(len(tokens), bool)
        for i in starts:
            if len(where[tuple(tokens[i:i + run])]) > 1:
                expected[i:i + run] = True
        first, pages = run_pages(tokens, page, run)
        assert {tuple(tokens[i:i + run]): n for i, n in zip(first, pages)} == {key: len(on) for key, on in where.items()}
        repeated = {tuple(tokens[i:i + run]) for i in first[pages > 1]}
        found = np.array([i for i in starts if tuple(tokens[i:i + run]) in repeated], int)
        assert (covered(found, run, len(tokens)) == expected).all()


def test_page_text_keeps_the_article_alone(spark):
    # Made-up pages.
    notice = "all rights reserved by the owners of this small invented site"
    pages = [
        (1, "http://a.example/1", "<html><head><title>T</title></head><body><nav>Home</nav><article><h1>Big &amp; small</h1>"
                                  "<p>One\n two</p><script>x()</script></article><footer>End</footer></body></html>"),
        (2, "http://b.example/1", f"<p>first page has its own words</p><p>{notice}</p>"),
        (3, "http://b.example/2", f"<p>second page tells something else</p><p>{notice}</p>"),
        (4, None, None), (5, "not a url", ""), (6, "http://a.example/2", "<div class='comments'>nice</div>"),
    ]
    table_ = spark.createDataFrame(pages, "page_id bigint, url string, html string").selectExpr("*", "'own' AS text")
    assert {row.page_id: row.text for row in extract_text(table_).collect()} == {
        1: "Big & small\nOne two", 2: "first page has its own words", 3: "second page tells something else",
        4: "", 5: "", 6: ""}
    assert extract_text(table_.where("false")).count() == 0


def page_texts(spark, pages: list[tuple[str, str]]) -> list[str]:
    rows = [(i, url, html) for i, (url, html) in enumerate(pages)]
    found = extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    return [row.text for row in sorted(found, key=lambda row: row.page_id)]


@pytest.mark.parametrize("page", [
    "<form action='/'><div>{article}</div><input name='state'></form>",
    "<div class='content-sidebar-wrap'>{article}<div class='sidebar'>Elsewhere</div></div>",
    "<div class='nav'><ul><li class='share'>Share<li>More</ul></div>{article}",
    "<div><li class='ad'>Buy</div>{article}",
    "{article}<article><h3><a href='/2'>Another story</a></h3><p>What it is about.</p></article>",
    "<header><h1>Name of the site</h1></header>{article}<footer>Imprint</footer>",
    "{article}<section class='comments'><article class='comment'><p>A reader's view of it</p></article></section>",
])
def test_article_is_found_in_common_page_layouts(page):
    # Made-up pages.
    for start in ("<article>", "<article class='post comments-open'>"):
        article = start + "<h1>Title</h1><p>The story<span class='share'>Share</span><p>goes on</article>"
        assert html_text.page_blocks(page.replace("{article}", article)) == (["Title", "The story", "goes on"], True)


def test_page_without_article_keeps_what_its_heading_stands_in():
    # Made-up pages.
    assert html_text.page_blocks("<form><h1>Title</h1><p>Story</p></form>")[0] == ["Title", "Story"]
    assert html_text.page_blocks("<div class='comments'>nice</div>")[0] == []
    assert html_text.page_blocks("<p>a<ul><li>b<ul><li>c</ul><li>d</ul>e")[0] == list("abcde")


def test_repeated_passages_leave_articles_too(spark):
    # Made-up pages.
    notice = "read more of our invented stories in the app today"
    own = [sentences(i, 30) for i in range(5)]
    pages = [(f"http://a.example/{i}", f"<article><p>{text}</p><p>{notice}</p></article>") for i, text in enumerate(own)]
    assert page_texts(spark, pages) == own


def test_copied_pages_and_quotes_keep_their_text(spark):
    # Made-up pages: each once more under another url, and a passage that two of them share.
    quote = "this passage of ten words stands on two pages only"
    own = [f"{sentences(i, 30)} {quote}" if i < 2 else sentences(i, 30) for i in range(5)]
    pages = [(f"http://a.example/{i}{end}", f"<p>{text}</p>") for end in ("", "?utm_source=feed")
             for i, text in enumerate(own)]
    assert page_texts(spark, pages) == own * 2
    assert page_texts(spark, [pages[0], pages[5]]) == [own[0]] * 2


def test_large_hosts_are_searched_as_a_whole(spark, monkeypatch):
    # Made-up pages: one passage on 60 % of them, one on 40 %, which some streams hold more often.
    monkeypatch.setattr(html_text, "STREAM_BYTES", 1000)
    monkeypatch.setattr(html_text, "STREAM_PAGES", 4)
    often, seldom = "six of ten pages carry this line of invented text", "four of ten pages carry that line of invented words"
    own = [sentences(i, 30) for i in range(100)]
    pages = [(f"http://a.example/{i}", f"<p>{text}</p><p>{often if i % 10 < 6 else seldom}</p>") for i, text in enumerate(own)]
    assert page_texts(spark, pages) == [text if i % 10 < 6 else f"{text}\n{seldom}" for i, text in enumerate(own)]


def test_every_stage_of_the_pipeline(spark):
    docs = documents(spark, data_dir("sf0.001"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(spark, docs, data_dir("sf0.001")).cache()
        assert docs.count() > 0, name
    assert docs.agg(F.max("length")).first()[0] <= 2048
