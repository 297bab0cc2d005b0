"""Token counts of whole documents: texts are encoded in Arrow batches and only lengths return.

A batch is cut into runs of equal bytes, so one run of long documents costs a
worker no more memory than one of short ones. Texts are cut where no token can
cross, and a part met before is not encoded again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from trackport.llm.texts import byte_slices, plain

RUN_BYTES = 1 << 20

# Before the last space in front of a letter word-level pre-tokenizers always begin
# a new word, so the parts encode as the whole does.
_BOUNDARY = re.compile(r"(?= [^\W\d_])")
# Encoded parts are remembered up to this many characters in all.
KNOWN_CHARACTERS = 2 << 20


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a ``tokenizers`` JSON file, which keeps to one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def safe_parts(text: str, size: int) -> Iterator[str]:
    """Cut a text at safe boundaries into parts of ``size`` characters or a little more."""
    start = 0
    while len(text) - start > size and (cut := _BOUNDARY.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class PartEncoder:
    """Encodes texts part by part and remembers the ``result`` of each part's encoding."""

    def __init__(self, tokenizer: str, result: Callable[[Encoding], Any]) -> None:
        self.model = load_tokenizer(tokenizer)
        self.result = result
        self.known: dict[str, Any] = {}
        self.held = 0

    def __call__(self, text: str, size: int) -> Iterator[Any]:
        """The results of a text's parts in order; about ``size`` characters are cut at a time."""
        for stretch in safe_parts(text, size):
            if self.held > KNOWN_CHARACTERS:
                self.known, self.held = {}, 0
            parts = _BOUNDARY.split(stretch)
            new = [part for part in set(parts) if part not in self.known]
            self.known.update(zip(new, map(self.result, self.model.encode_batch_fast(new, add_special_tokens=False))))
            self.held += sum(map(len, new))
            yield from map(self.known.__getitem__, parts)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, text: str = "text",
                 run_bytes: int = RUN_BYTES) -> DataFrame:
    """Add n_bytes, n_tokens and over_limit (more than ``limit`` tokens) to every row.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that every executor
    can read. No begin or end token is added; special strings inside a text
    count as the library's default has it. A null text counts as empty.
    """
    @F.arrow_udf("bigint")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PartEncoder(tokenizer, len)
        for batch in batches:
            counts = [sum(encoder(value, run_bytes)) for _, texts in byte_slices(batch, run_bytes) for value in texts]
            yield pa.array(counts, pa.int64())

    rows = docs.drop("n_bytes", "n_tokens", "over_limit")
    return (rows.withColumn("n_bytes", F.octet_length(plain(text)).cast("bigint"))
            .withColumn("n_tokens", lengths(plain(text)))
            .withColumn("over_limit", F.col("n_tokens") > limit))
