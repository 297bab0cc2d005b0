"""Lines that many documents share (menus, notices, licence headers) are dropped everywhere.

Lines are normalised and hashed; a hash found in enough documents loses all of
its lines. Only hashes and positions are exploded and shuffled for the count;
each text moves once, to meet the positions that it loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackport.llm.texts import SPACES, ascii_lower, plain
from trackport.operators.joins import broadcast_if_small
from trackport.session import materialize

RESULTS = ("n_lines", "n_dropped", "kept_text")


def _line_hashes(text: Column) -> Column:
    """A 64-bit hash of each normalised line by position, null for a blank line."""
    def hashed(line: Column) -> Column:
        key = F.btrim(line, F.lit(SPACES))
        return F.when(key != "", F.xxhash64(key))

    return F.transform(F.split(ascii_lower(text), "\n", -1), hashed)


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, text: str = "text",
                      doc_id: str = "doc_id") -> DataFrame:
    """Add n_lines, n_dropped and kept_text to every row of ``docs``.

    A line's key is the line stripped of ASCII white space, with A-Z
    lower-cased. Non-blank keys found in ``min_documents`` rows or more lose all
    their lines in every document, repeats within a document counting once. The
    other lines stay as they were, joined by line feeds. A null or empty text is
    one empty line and is kept as an empty text. Repeated rows count as
    documents of their own. An empty table gives an empty result.
    """
    rows = docs.drop(*RESULTS).withColumn("_text", plain(text))
    hashes = _line_hashes(F.col("_text"))
    shared = (rows.select(F.explode(F.array_distinct(hashes)).alias("_line"))
              .where("_line IS NOT NULL")
              .groupBy("_line").count().where(F.col("count") >= min_documents).select("_line"))
    # Read back from a table, so that a line found all over the corpus is broadcast or its rows are split.
    shared = broadcast_if_small(materialize(shared, "lines"))

    # A row is known by its id and text; repeated rows lose the same lines.
    rows = rows.withColumn("_text_hash", F.xxhash64("_text"))
    lost = (rows.select(F.col(doc_id).alias("_id"), F.col("_text_hash").alias("_of"),
                        F.posexplode(hashes).alias("_at", "_line"))
            .where("_line IS NOT NULL")
            .join(shared, "_line", "left_semi")
            .groupBy("_id", "_of").agg(F.collect_set("_at").alias("_lost")))
    joined = rows.join(lost, F.col(doc_id).eqNullSafe(F.col("_id"))
                       & (F.col("_text_hash") == F.col("_of")), "left")
    joined = joined.withColumn("_lines", F.split("_text", "\n", -1))
    lines = F.col("_lines")  # a column of its own is split once, not for each line
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_lost"))
    kept = F.when(F.col("_lost").isNull(), F.col("_text")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n"))
    return joined.withColumns({
        "n_lines": F.size(lines).cast("bigint"),
        "n_dropped": F.coalesce(F.size("_lost"), F.lit(0)).cast("bigint"),
        "kept_text": kept,
    }).drop("_id", "_of", "_lost", "_lines", "_text", "_text_hash")
