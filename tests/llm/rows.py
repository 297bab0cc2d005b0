"""Small document tables that the tests build, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"

# Made up for the tests: nulls, blanks, repeated rows, odd white space, other scripts, licence names.
ODD_TEXTS = [
    None, "", " ", "\n\n", "word", "Two words", "two WORDS", "same line\nsame line\nSame line \n\tsame line",
    "a b c a b c a b c", "x\x0by\x0cz\r\nend", "ÄÖÜ äöü ÀÉ naïve café", "日本語 テキスト　全角", "no break",
    "GNU General Public License, version 3. MIT-License; cc-by 4.0", "mit license mit license apache license",
    "limit license smit licenses", "<|endoftext|> inside <|startoftext|>", "# * $ % & | < > ###", "é \U0001F600 end",
    "  two  spaces\n\n line\t tab \xa0 wide\x1c  É \u0301x ½ cup don't 's  ",
]


def table(spark: SparkSession, texts: list[str | None], extra: str = "") -> DataFrame:
    """Documents with these texts; every seventh has no source, every fifth no language."""
    rows = [(i, text, [None, "en", "de", "fr", "xx"][i % 5], [None, "web", "books", "news", "hot", "hot", "hot"][i % 7],
             None) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in extra.split():
        docs = docs.selectExpr("*", f"'own' AS {name}")
    return docs


def sentences(seed: int, n: int, vocabulary: int = 400) -> str:
    """Invented words in random order."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))
