"""Column expressions for chapter document keys and topic labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, left, length, lit, substring_index, when

# Any number with up to this many digits fits in a 64-bit integer.
CHAPTER_DIGITS = 18


def document_key(title: Column | str, chapter: Column | str) -> Column:
    """Build a ``<title>_<chapter>`` document key, or null if either part is null."""
    return concat(title, lit("_"), chapter)


def split_document_key(
    key_col: str, max_digits: int = CHAPTER_DIGITS
) -> dict[str, Column]:
    """Parse a document key into ``title`` and ``chapter`` columns for ``DataFrame.withColumns``.

    Splits on the last underscore, since titles can also contain underscores. Both columns are
    null if the key doesn't end in a chapter number of at most ``max_digits`` digits.
    """
    suffix = substring_index(key_col, "_", -1)
    is_number = suffix.rlike(rf"\A[1-9][0-9]{{0,{max_digits - 1}}}\z")
    is_valid = col(key_col).contains("_") & is_number
    return {
        "title": when(is_valid, left(key_col, length(key_col) - length(suffix) - 1)),
        "chapter": when(is_valid, suffix.try_cast("bigint")),
    }


def topic_label(topic: Column | str) -> Column:
    """Format a topic number as a label usable as a column name, such as ``topic1``."""
    return concat(lit("topic"), topic)
