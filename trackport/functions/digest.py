"""Row text, row digests and order-free multiset checksums.

Row text follows the relational composite-value text form: ``(f1,f2,...)``,
NULL as nothing, booleans ``t``/``f``, numbers in decimal, dates
``yyyy-MM-dd``, timestamps ``yyyy-MM-dd HH:mm:ss`` plus the fraction without
trailing zeros, and a field that is empty or holds a comma, parenthesis,
double quote, backslash or whitespace wrapped in double quotes with inner
quotes and backslashes doubled. The row digest is the lowercase hex MD5 of that
text's UTF-8 bytes.

A table (or key group) checksum treats its rows as a multiset: each row
digest is split into two unsigned 64-bit halves and the halves are summed
exactly as decimals, together with the row count. Sums are order-free and
combine partially on every map task, so a checksum is one distributed
aggregate, with no sort and nothing gathered on a single task; unlike XOR,
duplicate rows do not cancel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that force a field of the row text into double quotes.
NEEDS_QUOTES = r'[,()"\\ \t\n\x0B\f\r]'
SUM_TYPE = "decimal(38,0)"


def field_text(c: Column, dtype: T.DataType) -> Column:
    """The unquoted text of one value; NULL stays NULL."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("t")).when(~c, F.lit("f"))
    if isinstance(dtype, (T.DateType, T.TimestampNTZType, T.TimestampType)):
        # Casting prints yyyy-MM-dd[ HH:mm:ss[.fraction without trailing zeros]].
        return c.cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.lower(F.hex(c))
    if isinstance(dtype, T.MapType):
        c = F.map_from_entries(F.array_sort(F.map_entries(c)))  # equal maps may list entries in another order
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c, {"ignoreNullFields": "false"})
    return c.cast("string")


def quote_field(text: Column) -> Column:
    """Quote a field text per the composite-value rules; NULL becomes the empty field."""
    doubled = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('""'))
    return (F.when(text.isNull(), F.lit(""))
             .when((text == F.lit("")) | text.rlike(NEEDS_QUOTES),
                   F.concat(F.lit('"'), doubled, F.lit('"')))
             .otherwise(text))


def row_text(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The text of each row of ``df``, columns in table order."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = columns if columns is not None else list(fields)
    parts = [quote_field(field_text(F.col(f"`{n}`"), fields[n])) for n in names]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def row_md5(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Lowercase hex MD5 of the row text."""
    return F.md5(row_text(df, columns))


def digest_half(digest: Column, start: int) -> Column:
    """The 16 hex digits from ``start`` as a number, for exact sums."""
    return F.conv(F.substring(digest, start, 16), 16, 10).cast(SUM_TYPE)


def checksum_parts(digest: Column, prefix: str = "") -> list[Column]:
    """Aggregates that, together, form the multiset checksum of the digests in a group."""
    return [
        F.count(digest).alias(f"{prefix}n"),
        F.sum(digest_half(digest, 1)).alias(f"{prefix}s1"),
        F.sum(digest_half(digest, 17)).alias(f"{prefix}s2"),
    ]


def checksum_from_parts(n: Column, s1: Column, s2: Column) -> Column:
    """Finish a checksum: NULL for no rows, else MD5 of 'count:sum1:sum2'."""
    return F.when(F.coalesce(n, F.lit(0)) > 0,
                  F.md5(F.concat_ws(":", n.cast("string"), s1.cast("string"), s2.cast("string"))))


def conditional_checksum_parts(digest: Column, condition: Column, prefix: str) -> list[Column]:
    """Checksum parts over only the rows meeting ``condition`` (one pass, several sides)."""
    kept = F.when(condition, digest)
    return checksum_parts(kept, prefix)
