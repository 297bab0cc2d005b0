"""Periodic runs, token alignment and personal data against plain-Python results on small texts."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, sentences, table
from trackport.llm.encoders import ByteLevelEncoder
from trackport.llm.periodic_runs import find_runs, periodic_runs, summarise_runs
from trackport.llm.personal_data import KINDS, find_personal_data, fit_field, pattern_spans, summarise_spans
from trackport.llm.token_alignment import PieceEncoder, align_documents, score_alignment


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# ---------------------------------------------------------------- periodic runs


def plain_runs(words, min_length, min_exponent):
    """Every stretch with a period, extended as far as it goes, shortest periods only."""
    found = {}
    for period in range(1, len(words)):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(min_length, min_exponent * period):
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted(((i, n, q) for (i, n), q in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (7, 3)])
def test_runs_match_plain_search(limits):
    draw = random.Random(7)
    for _ in range(1500):
        words = [draw.randrange(draw.choice([1, 2, 3, 6])) for _ in range(draw.randrange(1, 50))]
        period, start = draw.randrange(1, 6), draw.randrange(len(words))
        for i in range(start + period, len(words) - draw.randrange(5)):
            words[i] = words[i - period]
        assert periodic_runs(np.array(words), *limits) == plain_runs(words, *limits)


def test_collapsed_texts(spark):
    texts = [*ODD_TEXTS, "x " + "a b c " * 5 + "a y", "go " * 9, "a b a b a b", sentences(1, 300)]
    docs = table(spark, texts, "runs collapsed_text")
    found = find_runs(docs)
    rows = {r.doc_id: r for r in found.collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 6, 4)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(run) for run in rows[i].runs] == runs and rows[i].n_words == len(words)
        assert rows[i].collapsed_text == " ".join(w for k, w in enumerate(words) if k not in dropped)
    digests = {r.doc_id: r for r in summarise_runs(found).collect()}
    repeated = digests[len(ODD_TEXTS)]
    assert tuple(repeated)[1:6] == (1, 1, 16, 3, 5333)
    assert repeated.runs_sha256 == hashlib.sha256(b"1,16,3\n").hexdigest()
    assert digests[0].start is None and digests[0].n_runs == 0
    assert find_runs(docs.limit(0)).count() == 0


# ---------------------------------------------------------------- token alignment

# Made up for the tests: white space, separators and special strings that tokenizers treat in their own way.
HARD_TEXTS = ["a▁b", " x", "x ", "=" * 3001 + "x", "a\x00b", " " * 1500 + "x", "\n" * 1200, "ﷺ½ ½", "<s> </s> <unk> <0x41>"]


@pytest.mark.parametrize("special", [True, False])
def test_fast_encoder_gives_the_library_ids(special):
    path = tokenizer("byte_bpe_50k.json")
    whole, fast = Tokenizer.from_file(path), ByteLevelEncoder(path, special)
    whole.encode_special_tokens = not special
    for text in [*ODD_TEXTS, *HARD_TEXTS, sentences(2, 500)]:
        assert fast(text or "").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def plain_alignment(text, bytes_encoder, pieces):
    a, b = bytes_encoder(" " + text).tolist(), pieces(text).tolist()
    bytes_a, bytes_b = [bytes_encoder.token_bytes[i] for i in a], [pieces.token_bytes[i] for i in b]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return None
    groups, held, ends = [], ([], []), [0, 0]
    queues = [list(zip(a, bytes_a)), list(zip(b, bytes_b))]
    while any(queues):
        side = 0 if ends[0] <= ends[1] and queues[0] else 1
        token, covered = queues[side].pop(0)
        held[side].append(token)
        ends[side] += len(covered)
        if ends[0] == ends[1]:
            groups.append(held)
            held = ([], [])
    return groups


def test_alignment_matches_plain_python(spark):
    texts = [*ODD_TEXTS, *HARD_TEXTS, *(sentences(i, 40, 30) for i in range(6))]
    docs = table(spark, texts, "pairs n_a")
    paths = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    encoders = ByteLevelEncoder(paths[0], special=False), PieceEncoder(paths[1])
    groups = [plain_alignment(text or "", *encoders) or [] for text in texts]
    links = [[(x, y) for a, b in each for x in a for y in b] for each in groups]
    counts = {}
    for pair in (pair for each in links for pair in set(each)):
        counts[pair] = counts.get(pair, 0) + 1
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    rows = {r.doc_id: r for r in score_alignment(docs, *paths).collect()}
    assert len(rows) == len(texts)
    for i, (each, pairs) in enumerate(zip(groups, links)):
        joined = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in each)
        assert tuple(rows[i])[1:] == (
            sum(len(a) for a, _ in each), sum(len(b) for _, b in each), len(each), len(pairs),
            sum(counts[pair] == most[pair[0]] for pair in pairs), sum(counts[pair] for pair in pairs),
            hashlib.sha256(joined.encode()).hexdigest() if each else "")
    assert align_documents(docs.limit(0), *paths).count() == 0


# ---------------------------------------------------------------- personal data

# Numbers and addresses below are made up for the tests.
CARD, OTHER_CARD = "4465758382889437", "4087441028983991"


def card(first):
    """A card number that begins with these digits and ends with the right check digit."""
    body = str(first).ljust(15, "3")
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(body))]
    return body + str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def numbered_texts(n):
    draw = random.Random(5)
    for i in range(n):
        parts = [f"user.{i}@mail{i % 9}.example.com", f"{draw.randrange(256)}.{i % 256}.7.{draw.randrange(256)}",
                 card(draw.randrange(10**13, 10**15)), f"+1 ({draw.randrange(200, 999)}) 555-{draw.randrange(10**4):04}"]
        yield f"{sentences(i, 9).replace('w', 'word')} or {parts[i % 4]} and so on"


def kinds(spans, text):
    return [(span.kind, text[span.start:span.end]) for span in spans]


def test_field_finds_what_patterns_lose(spark):
    neighbours = f"pay {CARD} {OTHER_CARD} or +1 (743) 555-3824 227.5.221.1 now"
    harmless = "Order 4465758382889438 of 2021-01-02, 12345678 pieces at 3.50 each, call 112"
    texts = [*numbered_texts(200), neighbours, harmless, *ODD_TEXTS]
    docs = table(spark, texts, "all_spans")
    spans = find_personal_data(docs, fit_field(docs))
    rows = {r.doc_id: r for r in spans.collect()}
    assert len(rows) == len(texts)
    found = rows[200]
    assert kinds(found.pattern_spans, neighbours) == [("ip", "227.5.221.1")]
    assert kinds(found.all_spans, neighbours) == [
        ("ip", "227.5.221.1"), ("card", CARD), ("card", OTHER_CARD), ("phone", "+1 (743) 555-3824")]
    assert rows[201].all_spans == []
    summary = {r.doc_id: r for r in summarise_spans(spans).collect()}
    start = neighbours.index("227")
    assert tuple(summary[200])[1:5] == (0, 1, 0, 0)
    assert summary[200].base_sha256 == hashlib.sha256(f"ip:{start}:{start + 11}".encode()).hexdigest()
    assert summary[200].spans.startswith(f"ip:{start}:{start + 11},card:4:20,card:21:37,phone:")
    assert tuple(summary[201])[1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert all(rows[i].pattern_spans and rows[i].all_spans == rows[i].pattern_spans for i in range(200))


def test_patterns_match_their_definition():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    draw = random.Random(11)
    pieces = ["a", "b.c", "@", ".", "-", " ", "+", "1", "23", CARD, "(", ")", "255", "256", "%", "é", "\n", "x@y.z", "+1 23456789"]
    for _ in range(4000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randrange(1, 25)))
        found = {(kind, start, end) for kind, start, end in pattern_spans(text)[0]}
        for kind, pattern in enumerate(patterns):
            for match in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", match[0])
                double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
                passes = [True, all(int(part) <= 255 for part in match[0].split(".") if kind == 1),
                          16 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in double) % 10 == 0,
                          8 <= len(digits) <= 15][kind]
                assert ((kind, *match.span()) in found) == passes, (KINDS[kind], text)
                found.discard((kind, *match.span()))
        assert not found


@pytest.mark.parametrize("text", ["a" * 300_000, "1" * 300_000, "1 " * 150_000, "a@" * 150_000, "+1" * 150_000, "1." * 150_000])
def test_long_monotone_texts_are_searched_in_one_pass(text):
    assert len(pattern_spans(text)[0]) <= len(text)
