"""What the document operators share: reading tables, plain text rules and byte-bounded batches.

Every operator takes a DataFrame of documents, keeps the columns it does not
compute and replaces a column that has the name of one of its results. Working
columns start with ``_``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackport.sources.tables import read_table

# Words are runs of anything but these ASCII white-space characters.
SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
WORD = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents stored under ``root``: doc_id, text, lang, source, n_chars."""
    return read_table(spark, root, "documents")


def plain(text: str | Column) -> Column:
    """The text, with a null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone, unlike ``lower``."""
    return F.translate(text, _UPPER, _UPPER.lower())


def byte_slices(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, list[str]]]:
    """Cut an Arrow column into runs of about ``max_bytes`` of text: (first row, texts).

    A batch of equal row counts may hold anything from kilobytes to gigabytes;
    runs of equal bytes bound what a Python worker holds at once. A single
    longer text makes a run of its own. Nulls come out as empty texts.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    start = held = 0
    for i, size in enumerate([*sizes, max_bytes + 1]):
        if i > start and held + size > max_bytes:
            yield start, [text or "" for text in texts.slice(start, i - start).to_pylist()]
            start, held = i, 0
        held += size
