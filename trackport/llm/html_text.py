"""Main text of web pages: what markup leaves, without the passages that a host repeats.

Markup says plainly what menus, adverts or scripts are, and an ``article`` or
``main`` element says what the page is about. Boilerplate that no markup names
shows by repeating: a suffix array over the token streams of a host's pages
finds the runs that stand on a good share of them, inside articles too. A copied
page counts once, and what a few pages quote from each other stays.

Large hosts are searched in several streams. A run on a given share of all pages
has that share in at least one stream, so the streams name the candidates, and
one count of these over all pages of the host decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackport.llm.texts import byte_slices, plain
from trackport.operators.joins import broadcast_if_small
from trackport.session import materialize

RUN_BYTES = 4 << 20
# A host is searched in streams of about this much html, but of no fewer pages than this on average.
STREAM_BYTES = 1 << 20
STREAM_PAGES = 16

# Elements without any main text, those that may still be wrapped around it, and those that end a block of text.
OTHER_ELEMENTS = frozenset(
    "head title script style noscript template button select textarea label svg math canvas object iframe audio "
    "video".split())
WRAPPERS = frozenset("nav footer aside form fieldset dialog menu".split())
BLOCK_ELEMENTS = frozenset(
    "address article blockquote body caption center dd details div dl dt figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hgroup hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split())
# Elements that end where one of their kind begins, unless a list or table of its own lies between.
ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "tr": ("tr", "td", "th"),
         "td": ("td", "th"), "th": ("td", "th")}
LISTS = frozenset("ul ol menu dl table select".split())
VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in a class, id or role that name something other than main text.
OTHER_NAMES = frozenset(
    "ad ads adv advert adverts advertisement banner sponsor sponsored promo promotion nav navigation navbar menu "
    "breadcrumb breadcrumbs sidebar complementary contentinfo footer cookie cookies consent notice notices popup "
    "modal newsletter subscribe signup share sharing social related recommended comment comments respond disqus "
    "pagination pager toolbar search login".split())


class Element:
    """An open element: what its text counts as, and where its blocks begin."""

    __slots__ = ("tag", "fate", "first", "article", "main", "holds")

    def __init__(self, tag: str, fate: str, first: int, article: int, main: bool) -> None:
        self.tag, self.fate, self.first, self.article, self.main = tag, fate, first, article, main
        self.holds = False


class PageText(HTMLParser):
    """Collects a page's blocks of text: (number of the article or 0, whether in a main element, text).

    Elements are kept open on a stack, and the end of one ends all that it holds. A
    wrapper that is named as something other than main text is judged at its end:
    if it holds an article or the page's heading, its text stays.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, bool, str]] = []
        self.open = [Element("", "", 0, 0, False)]
        self.articles, self.headed = 0, set()
        self.words: list[str] = []
        self.hidden = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def end_block(self) -> None:
        if not self.words:
            return
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            self.blocks.append((self.open[-1].article, self.open[-1].main, text))

    def _end(self, depth: int) -> None:
        """End the open elements from ``depth`` on, the innermost first."""
        while len(self.open) > depth:
            element, parent = self.open[-1], self.open[-2]
            if element.tag in BLOCK_ELEMENTS or element.fate == "judged":
                self.end_block()
            self.open.pop()
            if element.fate == "never":
                self.hidden -= 1
            elif element.fate == "judged" and not element.holds:
                del self.blocks[element.first:]
            elif element.tag in ("article", "main") and len(self.blocks) > element.first:
                parent.holds = True
            elif element.tag == "h1" and len(self.blocks) > element.first:
                self.headed.add(element.article)
                # Sites put their own name in the heading of a header.
                if not any(each.tag in WRAPPERS - {"form"} or each.tag == "header" for each in self.open):
                    parent.holds = True
            parent.holds |= element.holds

    def _end_before(self, tag: str) -> None:
        """End a paragraph before a new block, and an item before the next one."""
        if tag in ITEMS:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in LISTS:
                    break
                if self.open[depth].tag in ITEMS[tag]:
                    self._end(depth)
        elif tag in BLOCK_ELEMENTS:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in BLOCK_ELEMENTS:
                    if self.open[depth].tag == "p":
                        self._end(depth)
                    break

    def _fate(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        """'never' for no main text, 'judged' for a wrapper to be judged at its end, '' for text."""
        inside = self.open[-1].article or self.open[-1].main
        if tag in OTHER_ELEMENTS or attrs and any(name == "hidden" for name, _ in attrs):
            return "never"
        if tag in WRAPPERS or tag == "header" and not inside:
            return "judged"
        if not attrs:
            return ""
        values = [value.lower() for name, value in attrs if name in ("class", "id", "role") and value]
        if not values or tag in ("html", "body", "main"):
            return ""
        if tag != "article":  # an article's class may say what else the page has, as in comments-open
            values = [value.replace("-", " ").replace("_", " ") for value in values]
        if OTHER_NAMES.isdisjoint(" ".join(values).split()):
            return ""
        return "judged" if tag in BLOCK_ELEMENTS and tag != "article" else "never"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_before(tag)
        if tag in VOID_ELEMENTS:
            if tag == "br":
                self.words.append(" ")
            elif tag in BLOCK_ELEMENTS:
                self.end_block()
            return
        fate = self._fate(tag, attrs)
        if tag in BLOCK_ELEMENTS or fate == "judged":
            self.end_block()
        around = self.open[-1]
        article = around.article
        if tag == "article" and not article and not fate and not self.hidden:
            self.articles += 1
            article = self.articles
        self.open.append(Element(tag, fate, len(self.blocks), article, around.main or tag == "main"))
        self.hidden += fate == "never"

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self._end(depth)
                return
            if tag not in BLOCK_ELEMENTS and tag not in WRAPPERS and self.open[depth].tag in BLOCK_ELEMENTS:
                return  # a stray end tag within a block

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.words.append(data)

    def close(self) -> None:
        super().close()
        self._end(1)
        self.end_block()


def page_blocks(html: str) -> tuple[list[str], bool]:
    """The blocks that can be main text, and whether the page marks them as such.

    Of several articles, those with a top heading are the page's own and the others
    teasers. Without such a heading, articles of less than half the longest one's
    length are teasers.
    """
    page = PageText()
    page.feed(html)
    page.close()
    sizes: dict[int, int] = {}
    for article, _, text in page.blocks:
        if article:
            sizes[article] = sizes.get(article, 0) + len(text)
    own = sizes.keys() & page.headed or {article for article, size in sizes.items() if 2 * size >= max(sizes.values())}
    marked = [text for article, _, text in page.blocks if article in own] or [text for _, main, text in page.blocks if main]
    return marked or [text for _, _, text in page.blocks], bool(marked)


@lru_cache(1 << 17)
def word_hash(word: str) -> int:
    """A 64-bit hash that is the same in every process."""
    return int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little")


def token_stream(text: str) -> np.ndarray:
    """The hashes of a text's words."""
    words = text.split()
    return np.fromiter(map(word_hash, words), np.uint64, len(words))


def run_hashes(tokens: np.ndarray, run: int) -> np.ndarray:
    """A hash of the ``run`` tokens that begin at each place, as far as there are so many."""
    hashes = np.zeros(max(0, len(tokens) - run + 1), np.uint64)
    for i in range(run):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + tokens[i:i + len(hashes)]
    return hashes.view(np.int64)


def run_pages(tokens: np.ndarray, page: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each different run of ``run`` tokens first starts in joined page streams, and on how many pages it stands.

    Suffixes are sorted by prefix doubling, as far as ``run`` tokens: suffixes of
    one rank then begin with the same run. Runs do not cross pages.
    """
    _, rank = np.unique(tokens, return_inverse=True)
    rank, length, n = rank.astype(np.int64) + 1, 1, len(tokens)
    while length < run:
        step = min(length, run - length)
        later = np.r_[rank[step:], np.zeros(min(step, n), np.int64)][:n]
        _, rank = np.unique(rank * (n + 2) + later, return_inverse=True)
        rank, length = rank.astype(np.int64) + 1, length + step
    within = np.r_[page[run - 1:], np.full(min(run - 1, n), -1)][:n] == page
    order = np.flatnonzero(within)[np.lexsort((page[within], rank[within]))]
    if not len(order):
        return order, order
    first = np.r_[True, rank[order][1:] != rank[order][:-1]]
    new_page = first | np.r_[True, page[order][1:] != page[order][:-1]]
    return order[first], np.add.reduceat(new_page.astype(np.int64), np.flatnonzero(first))


def covered(starts: np.ndarray, run: int, n: int) -> np.ndarray:
    """Which of ``n`` tokens lie in a run that begins at one of ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + run, n), -1)
    return np.cumsum(change)[:n] > 0


def without_runs(blocks: list[str], runs: np.ndarray, run: int) -> list[str]:
    """The blocks of a page without the tokens of the given runs."""
    tokens = token_stream("\n".join(blocks))
    drop = iter(covered(np.flatnonzero(np.isin(run_hashes(tokens, run), runs)), run, len(tokens)))
    kept = [" ".join(word for word in block.split() if not next(drop)) for block in blocks]
    return [block for block in kept if block]


def host_boilerplate(pages: DataFrame, run: int, percent: int) -> DataFrame:
    """The runs that each host repeats: _host, _pages (its different pages) and _runs (hashes).

    ``pages`` has _host and _html. A run counts if it stands on ``percent`` of the
    host's different pages and on three at least, or on both of two.
    """
    @F.arrow_udf("string")
    def page_string(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(["\n".join(page_blocks(value)[0]) for _, texts in byte_slices(batch, RUN_BYTES)
                            for value in texts], pa.string())

    @F.arrow_udf("array<struct<run bigint, n bigint>>")
    def frequent(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for texts in batch:
                streams = [token_stream(text.as_py()) for text in texts.values]
                tokens = np.concatenate(streams)
                starts, n = run_pages(tokens, np.repeat(np.arange(len(streams)), [len(x) for x in streams]), run)
                often = 100 * n >= percent * len(streams)
                hashes = run_hashes(tokens, run)[starts[often]] if len(starts) else starts
                found.append([{"run": r, "n": k} for r, k in zip(hashes.tolist(), n[often].tolist())])
            yield pa.array(found, pa.list_(pa.struct([("run", pa.int64()), ("n", pa.int64())])))

    @F.arrow_udf("array<bigint>")
    def present(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs in batches:
            yield pa.array([np.intersect1d(run_hashes(token_stream(text.as_py()), run), wanted.values.to_numpy())
                            for text, wanted in zip(texts, runs)], pa.list_(pa.int64()))

    # A host with one page repeats nothing.
    sizes = materialize(pages.where("_host != ''").groupBy("_host").agg(
        F.count("*").alias("_n"), F.sum(F.octet_length("_html")).alias("_bytes")).where("_n > 1").select(
        "_host", F.greatest(F.lit(1), F.least(F.ceil(F.col("_bytes") / STREAM_BYTES),
                                              F.ceil(F.col("_n") / STREAM_PAGES))).alias("_streams")), "hosts")
    texts = pages.join(broadcast_if_small(sizes), "_host").select("_host", "_streams", page_string("_html").alias("_text"))
    # Equal pages meet in one stream, where the set keeps one of them.
    streams = (texts.where("_text != ''")
               .groupBy("_host", "_streams", F.pmod(F.xxhash64("_text"), "_streams").alias("_stream"))
               .agg(F.collect_set("_text").alias("_texts")))
    found = materialize(streams.select("_host", "_streams", F.size("_texts").alias("_pages"),
                                       frequent("_texts").alias("_found")), "runs")
    totals = found.groupBy("_host").agg(F.sum("_pages").alias("_pages"))
    whole = found.where("_streams = 1").select("_host", F.inline("_found"))
    wanted = materialize(found.where("_streams > 1").select("_host", F.explode("_found.run").alias("_run"))
                         .groupBy("_host").agg(F.collect_set("_run").alias("_wanted")), "runs")
    split = (pages.join(broadcast_if_small(wanted), "_host")
             .select("_host", "_wanted", page_string("_html").alias("_text"))
             .select("_host", F.xxhash64("_text").alias("_page"), F.explode(present("_text", "_wanted")).alias("run"))
             .groupBy("_host", "run").agg(F.count_distinct("_page").alias("n")))
    return (whole.unionByName(split).join(totals, "_host")
            .where((100 * F.col("n") >= percent * F.col("_pages")) & (F.col("n") >= F.least("_pages", F.lit(3)))
                   & (F.col("n") > 1))
            .groupBy("_host", "_pages").agg(F.collect_set("run").alias("_runs")))


def extract_text(pages: DataFrame, run: int = 8, percent: int = 50, html: str = "html", url: str = "url") -> DataFrame:
    """Add ``text`` to every row of ``pages``; other columns stay.

    White space within a block becomes one space and blocks are joined by line
    feeds in page order. Null or empty html gives an empty text. Passages of
    ``run`` tokens or more that stand on ``percent`` of a host's different pages
    are left out; where a host has only two, what a page marks as its article
    stays whole. Pages whose url names no host share nothing.
    """
    @F.arrow_udf("string")
    def main_text(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for values, runs, n_pages in batches:
            texts = []
            for first, part in byte_slices(values, RUN_BYTES):
                for i, value in enumerate(part, first):
                    blocks, marked = page_blocks(value)
                    if runs[i].is_valid and not (marked and n_pages[i].as_py() < 3):
                        blocks = without_runs(blocks, runs[i].values.to_numpy(), run)
                    texts.append("\n".join(blocks))
            yield pa.array(texts, pa.string())

    host = F.lower(F.coalesce(F.try_parse_url(F.col(url), F.lit("HOST")), F.lit("")))
    rows = pages.drop("text").withColumn("_host", host)
    repeated = materialize(host_boilerplate(rows.select("_host", plain(html).alias("_html")), run, percent), "runs")
    return (rows.join(broadcast_if_small(repeated), "_host", "left")
            .withColumn("text", main_text(plain(html), F.col("_runs"), F.col("_pages")))
            .drop("_host", "_runs", "_pages"))
