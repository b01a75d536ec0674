"""Column expressions shared by the document operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text() -> Column:
    """Return ``text`` as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def extract_lowercase_words(pattern: str) -> Column:
    """Lowercase the ASCII letters in ``text`` and extract all matches of ``pattern``."""
    lowercase_text = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercase_text, F.lit(pattern), 0)


def document_key() -> Column:
    """Build a non-null key that identifies a document and sorts by ``doc_id``, nulls last.

    Rows share a key only if they have the same id and text.
    """
    return F.struct(
        F.isnull("doc_id").alias("anonymous"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold (one of ``num_folds``). False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
