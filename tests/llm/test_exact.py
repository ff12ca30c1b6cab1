"""Tests for exact deduplication and its Bloom prefilter."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit, sha2, when

from inkmill.llm import queries
from inkmill.llm.exact import (
    EXACT_DUPLICATES_SQL,
    FILTER_WORDS,
    DuplicateBloomFilter,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.helpers import assert_matches_sql, rows, sample_library_path
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    get_executed_plan,
    split_on_whitespace,
    write_tables,
)

ROWS = [
    (1, "ab"),
    (2, "a\tb"),
    (3, "a\x0bb"),
    (None, "a b"),
    (4, "a\u00a0b"),
    (5, None),
    (6, ""),
    (7, "\r\n"),
    (8, "twice"),
    (8, "twice"),
    (9, "AB"),
]


@pytest.mark.parametrize("filter_words", [FILTER_WORDS, 1])
def test_keeps_longest_text_then_lowest_id_for_any_filter_size(spark, filter_words):
    result_df = find_exact_duplicates(
        spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA), filter_words
    )
    assert rows(result_df.drop("text_sha256")) == [
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 7, 3, False),
        (6, 7, 3, False),
        (7, 7, 3, True),
        (8, 8, 2, True),
        (8, 8, 2, True),
        (9, 9, 1, True),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_docs = [(10, "x " * 10**6), (11, "x" * 10**6)]
    docs_df = spark.createDataFrame(ROWS + long_docs, DOCUMENTS_SCHEMA)
    docs_df = docs_df.withColumns(
        dict.fromkeys(["row", "rank", "word", "text_sha256"], lit(0))
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id") == [(2,), (4,), (7,), (8,), (9,), (10,)]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(deduplicated_df))
    assert get_executed_plan(deduplicated_df).count("Exchange hashpartitioning") == 1


def test_bloom_filter_avoids_shuffling_most_unique_rows(spark):
    value = when(col("id") < 1000, col("id") % 100).otherwise(col("id"))
    hashed_df = spark.range(20_000).withColumn(
        "text_sha256", sha2(value.cast("string"), 256)
    )
    unique_df, candidates_df = DuplicateBloomFilter(hashed_df).split(hashed_df)
    assert "Exchange hashpartitioning" not in get_executed_plan(unique_df)
    assert unique_df.where("id < 1000").count() == 0
    assert 1000 <= candidates_df.count() == 20_000 - unique_df.count() < 1200


@pytest.mark.parametrize("scale", ["sf0.01", None])
def test_query_matches_reference_sql(spark, odd_folder, scale):
    data_dir = sample_library_path(scale) if scale else odd_folder
    assert assert_matches_sql(
        queries.exact_copies(spark, data_dir), data_dir, EXACT_DUPLICATES_SQL
    )


def test_query_matches_pairwise_comparison(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("abé \n\x0b\xa0", k=rng.randrange(9))) for _ in range(600)
    ]
    docs = list(enumerate(texts + EDGE_CASE_TEXTS * 2))
    expected = []
    normalized = ["".join(split_on_whitespace(text)) for _, text in docs]
    for doc_id, _ in docs:
        matches = [
            (-len(text or ""), other_id)
            for other_id, text in docs
            if normalized[other_id] == normalized[doc_id]
        ]
        canonical_id = min(matches)[1]
        digest = sha256(normalized[doc_id].encode()).hexdigest()
        expected.append(
            (doc_id, canonical_id, len(matches), canonical_id == doc_id, digest)
        )
    data_dir = write_tables(spark, tmp_path, documents=(docs, DOCUMENTS_SCHEMA))
    assert rows(queries.exact_copies(spark, data_dir)) == expected
