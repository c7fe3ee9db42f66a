"""Exact duplicates: two passes of a fixed-size Bloom filter decide which rows have to shuffle.

The first pass reads the text hashes and notes which filter positions were
set more than once. In the second pass only rows whose hash hits such
positions can have a twin; they are grouped by hash. All other rows are unique
and pass straight through.

Two texts are equal when they are identical after every run of white space
(space, tab, line feed, vertical tab, form feed, carriage return) has become one
space. A null text counts as empty. Of equal texts the row with the smallest id
stays; a null id counts as larger than any other, and of rows that share the
text and the id one stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurespark.llm import bit_filter
from procurespark.llm.frames import free_name, stored

# The same question in SQL, for tables whose ids are unique.
EXACT_DUPLICATES_SQL = r"""
WITH t AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256)
"""


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text with white space made uniform."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256)


def _judge(df: DataFrame, id_col: str, digest: str, keep_id: str, group_size: str, kept: str, bits: int) -> DataFrame:
    """Add keep_id, group_size and kept to rows that carry the digest of their text."""
    key = F.xxhash64(F.col(digest))
    words = bit_filter.repeated_filter_of(df.select(key.alias("h")), "h", bits)
    flag, nth, joined = (free_name(df, n) for n in ("possible", "nth", "joined"))
    marked = bit_filter.with_possible(df, key, words, flag, bits)

    unique = marked.where(~F.col(flag)).drop(flag).withColumns({
        keep_id: F.col(id_col), group_size: F.lit(1).cast("long"), kept: F.lit(True)})

    candidates = marked.where(F.col(flag)).drop(flag)
    groups = candidates.groupBy(F.col(digest).alias(joined)).agg(
        F.min(id_col).alias(keep_id), F.count(F.lit(1)).alias(group_size))
    # Rows with equal text and id are told apart by their order only.
    rank = F.row_number().over(Window.partitionBy(digest, id_col).orderBy(F.lit(0)))
    repeated = candidates.withColumn(nth, rank).join(groups, F.col(digest) == F.col(joined)).drop(joined)
    repeated = repeated.withColumn(kept, F.col(id_col).eqNullSafe(F.col(keep_id)) & (F.col(nth) == 1)).drop(nth)
    return unique.unionByName(repeated)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bits: int = bit_filter.DEFAULT_BITS) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and text_sha256.

    ``bits`` is the size of the filter, a power of two. Texts never shuffle,
    only digests of possibly repeated ones do.
    """
    slim = stored(docs.select(F.col(id_col), text_digest(F.col(text_col)).alias("text_sha256")), "text-digests")
    return _judge(slim, id_col, "text_sha256", "keep_id", "group_size", "kept", bits).select(
        id_col, "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          bits: int = bit_filter.DEFAULT_BITS) -> DataFrame:
    """The rows that stay, with all their columns; rows that are certainly unique do not shuffle."""
    digest, keep_id, size, kept = (free_name(docs, n) for n in ("digest", "keep_id", "group_size", "kept"))
    judged = _judge(docs.withColumn(digest, text_digest(F.col(text_col))), id_col, digest, keep_id, size, kept, bits)
    return judged.where(F.col(kept)).select(*docs.columns)
