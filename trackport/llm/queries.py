"""Each document operator applied to its whole table with production settings.

Every function takes (spark, root), reads ``<root>/<table>.parquet`` and returns
one row per document, page or training sequence. Tokenizer files are looked up
in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackport.llm.exact_dedup import mark_copies
from trackport.llm.line_dedup import drop_shared_lines
from trackport.llm.html_text import extract_text
from trackport.llm.license_scan import scan_licenses
from trackport.llm.ngram_join import near_components
from trackport.llm.packing import pack_documents
from trackport.llm.personal_data import find_personal_data, fit_field, summarise_spans
from trackport.llm.quality_rules import MEASURES, score_quality
from trackport.llm.source_mix import mix_sources
from trackport.llm.texts import documents
from trackport.llm.token_alignment import score_alignment
from trackport.llm.token_counts import count_tokens
from trackport.llm.toxicity import fit_classifier, score_toxicity
from trackport.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of up to 2,048 byte-level tokens, each from one document."""
    pieces = pack_documents(documents(spark, root), _tokenizer("byte_bpe_50k.json"), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses to lines found in ten documents or more."""
    return drop_shared_lines(documents(spark, root)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the copy that stays of its group of equal texts."""
    return mark_copies(documents(spark, root)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and word-level tokens of each document, and whether it passes 2,048 tokens."""
    return count_tokens(documents(spark, root), _tokenizer("word_bpe_49k.json")).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of each document and whether it is kept for training."""
    return score_quality(documents(spark, root)).select("doc_id", *MEASURES, "base_failed", "kept")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document, against the target of its source."""
    return mix_sources(documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "rate")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names and where."""
    return scan_licenses(documents(spark, root))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document with its group of near copies: three-word shingles, similarity 0.9 or more."""
    return near_components(documents(spark, root), width=3, percent=90)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document; a fifth of all ids is never trained on."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = fit_classifier(docs, read_table(spark, root, "labels").where(~held_out))
    return score_toxicity(docs, network).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return extract_text(read_table(spark, root, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece tokenizer line up in each document."""
    return score_alignment(documents(spark, root), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each document: counts, and where all of them stand."""
    docs = documents(spark, root)
    return summarise_spans(find_personal_data(docs, fit_field(docs)))
