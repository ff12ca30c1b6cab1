"""Exact deduplication behind a two-pass Bloom filter, in built-in functions only.

The first pass adds every text's hash to a counting Bloom filter and keeps the counters that reached
two, as bits. The second pass probes those bits. A row that misses one has no copy and passes
straight through; only the others are shuffled and compared by their SHA-256.

Texts are equal if they are identical without their ASCII white space, and null counts as empty. Of
equal texts the longest stays, then the one with the smallest id, a null id last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    conv,
    explode,
    length,
    lit,
    min_by,
    replace,
    sha2,
    shiftright,
    struct,
    substring,
    zeroifnull,
)

from inkmill.llm.words import WHITE_SPACE
from inkmill.llm.workspace import keep
from inkmill.operators.joins import null_safe_join

# The broadcast filter has at most this many 64-bit words. It stays selective up to a few hundred
# million rows. Beyond that more rows are compared, which changes no result.
FILTER_WORDS = 1 << 22

_COUNTERS_PER_ROW = 32
_NUM_HASHES = 3

EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS length,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY length DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = keep_id AS kept,
       text_sha256
FROM hashed
"""


class DuplicateBloomFilter:
    """A blocked Bloom filter of the hashes that may occur more than once. It misses none."""

    def __init__(self, hashed: DataFrame, max_words: int = FILTER_WORDS):
        """The first pass, over a table with the column ``text_sha256``."""
        counter_words = 1 << (hashed.count() * _COUNTERS_PER_ROW // 64).bit_length()
        self._words = min(counter_words, 1 << (max_words.bit_length() - 1))
        counters = array(*(_word(counter_words) * 64 + bit for bit in _bits()))
        counter = col("counter")
        self._table = keep(
            hashed.select(explode(array_distinct(counters)).alias("counter"))
            .groupBy("counter")
            .count()
            .filter(col("count") > 1)
            .groupBy((shiftright(counter, 6) % self._words).alias("word"))
            .agg(bit_or(_mask(counter % 64)).alias("bits"))
        )

    def split(self, hashed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The second pass: the rows that surely have no copy, and those that may have one."""
        probed = hashed.join(
            broadcast(self._table), _word(self._words) == col("word"), "left"
        )
        wanted = reduce(Column.bitwiseOR, map(_mask, _bits()))
        suspect = zeroifnull("bits").bitwiseAND(wanted) == wanted
        single, repeated = (
            probed.filter(test).drop("word", "bits") for test in (~suspect, suspect)
        )
        return single, repeated


def find_exact_duplicates(
    docs: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Per row of ``doc_id, text``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Repeated rows each count and each get a row; ``kept`` holds for all that have the winning id and
    length. Other columns are ignored, and an empty table gives no rows. The text is read once.
    """
    hashed = keep(
        docs.select(
            "doc_id", _rank().alias("rank"), _text_digest().alias("text_sha256")
        )
    )
    single, suspects = DuplicateBloomFilter(hashed, filter_words).split(hashed)
    groups = suspects.groupBy("text_sha256").agg(
        F.min("rank").alias("best"), F.count("*").alias("group_size")
    )
    alone = single.withColumns(
        {"best": col("rank"), "group_size": lit(1).cast("bigint")}
    )
    return alone.unionByName(null_safe_join(suspects, groups, ["text_sha256"])).select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("rank") == col("best")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Exactly one row of each group of equal texts, with all its columns, whatever their names.

    Of rows that tie in length and id, any one stays. Each task sends one row per group at most,
    so the size of a group doesn't matter.
    """
    hashed = docs.select(
        struct("*").alias("row"),
        _rank().alias("rank"),
        # Behind a generator the digest is computed once, and not again for each use of it.
        explode(array(_text_digest())).alias("text_sha256"),
    )
    repeats = DuplicateBloomFilter(
        docs.select(_text_digest().alias("text_sha256")), filter_words
    )
    single, suspects = repeats.split(hashed)
    winners = suspects.groupBy("text_sha256").agg(min_by("row", "rank").alias("row"))
    return single.select("row.*").union(winners.select("row.*"))


def _text_digest() -> Column:
    text = coalesce("text", lit(""))
    return sha2(
        reduce(lambda rest, space: replace(rest, lit(space)), WHITE_SPACE, text), 256
    )


def _rank() -> Column:
    return struct(
        (-zeroifnull(length("text"))).alias("shortness"),
        col("doc_id").isNull().alias("nameless"),
        "doc_id",
    )


def _digest_slice_to_long(start: int, count: int) -> Column:
    return conv(substring("text_sha256", start, count), 16, 10).cast("bigint")


def _word(words: int) -> Column:
    return _digest_slice_to_long(1, 14) % words


def _bits() -> list[Column]:
    return [
        _digest_slice_to_long(15 + 2 * probe, 2) % 64 for probe in range(_NUM_HASHES)
    ]


def _mask(bit: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), bit.cast("int"))
