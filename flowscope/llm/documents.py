"""Shared helpers for document DataFrames, which have at least ``doc_id`` and ``text`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, struct, xxhash64

# Words are delimited by ASCII whitespace, consistent with bytes.split().
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Build a non-null join key ``doc`` that distinguishes texts with duplicate or null ids."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias("doc")


def join_decisions(
    docs: DataFrame, decisions: DataFrame, join_key: Column | None = None
) -> DataFrame:
    """Left-join documents to ``decisions``, which must have at most one row per ``doc`` key.

    The original columns are nested in the ``row`` struct to avoid column name collisions.
    """
    # Match the key types exactly so that later operations on ``doc`` reuse the join's partitioning.
    join_key = (document_key() if join_key is None else join_key).cast(
        decisions.schema["doc"].dataType
    )
    return docs.select(join_key.alias("doc"), struct("*").alias("row")).join(
        decisions, "doc", "left"
    )
