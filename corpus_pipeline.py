"""From raw documents to training sequences, in five stages.

Each stage takes all documents that the one before has kept. Its result is
written as Parquet and read again, so a lost executor costs work of the running
stage alone. Each run starts with the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trackport.llm.exact_dedup import drop_copies
from trackport.llm.ngram_join import drop_near_copies
from trackport.llm.packing import pack_documents
from trackport.llm.quality_rules import drop_poor
from trackport.llm.source_mix import take_mix
from trackport.llm.texts import documents
from trackport.session import materialize


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are too short, repeat themselves or do not read like their language."""
    return drop_poor(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that share most of their five-word shingles."""
    return drop_near_copies(docs, width=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    return take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences for training."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer, end_id=1)


STAGES = [
    ("quality", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents stored under ``sf_dir`` and return the training sequences."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
