"""Tests for recompression anchors, and for substring deduplication against a brute-force reference."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from inkmill.llm import queries
from inkmill.llm.arrays import mix64
from inkmill.llm.recompression import select_anchors
from inkmill.llm.substrings import remove_duplicate_substrings
from inkmill.llm.words import Words
from tests.helpers import rows, sample_library_path, session_settings
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    HASH_COLLISION_TEXTS,
    apply_random_edits,
    random_text,
    sample_rows,
    split_on_whitespace,
    reference_remove_repeats,
    write_tables,
)


def test_word_hashes_match_only_for_identical_bytes():
    words = [
        a * n + b + a * m
        for a in "a\0"
        for b in "bé"
        for n in range(20)
        for m in range(20)
    ]
    hashes = (
        Words(pa.array([" ".join(words), None, "\n".join(words)])).hashes(7).tolist()
    )
    assert hashes[: len(words)] == hashes[len(words) :]
    assert len(set(hashes)) == len(set(words))


@pytest.mark.parametrize("window", [1, 2, 7, 20, 35])
def test_equal_windows_get_equal_anchors_regardless_of_context(window):
    rng = random.Random(window)
    passages = [rng.choices(range(1, size), k=60) for size in (2, 3, 4, 50, 50)]
    words = [
        word for _ in range(300) for word in rng.choice(passages)[rng.randrange(25) :]
    ]
    symbols, anchor_indices = select_anchors(mix64(np.array(words, np.uint64)), window)
    anchor_by_window = {}
    for start, index in enumerate(anchor_indices[: len(words) - window + 1]):
        anchor = (
            symbols.names[index],
            symbols.low[index] - start,
            symbols.high[index] - start,
        )
        assert 0 <= anchor[1] < anchor[2] <= window
        assert (
            anchor_by_window.setdefault(tuple(words[start : start + window]), anchor)
            == anchor
        )


def test_selects_far_fewer_anchors_than_windows():
    _, anchor_indices = select_anchors(mix64(np.arange(1, 50_000, dtype=np.uint64)), 35)
    assert len(set(anchor_indices)) < len(anchor_indices) / 8


@pytest.mark.parametrize("window, rows_per_batch", [(35, 1), (35, 10_000), (6, 7)])
def test_deduplication_matches_brute_force_reference(
    spark, nothing_is_small, window, rows_per_batch
):
    passage = random_text(0, 120).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(n, n)} {' '.join(passage[n : 2 * n + 20])} {random_text(-n - 99, 9)}"
            for n in range(40)
        ),
        *(apply_random_edits(random_text(50, 300), seed, 4) for seed in range(12)),
        *(random_text(seed, 400, vocabulary=2) for seed in range(60, 64)),
        *(f"{word} " * length for word, length in zip("pqr", (34, 35, 36))),
        "s t u " * 40,
        f"{random_text(70, 35)} between {random_text(70, 35)}",
        f"{random_text(71, 34)} between {random_text(71, 34)}",
        f"{random_text(72, 60_000)} {random_text(50, 50)}",
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        actual = sorted(remove_duplicate_substrings(docs_df, window).collect())
    for row, text, expected_words in zip(
        actual, texts, reference_remove_repeats(texts, window), strict=True
    ):
        words = split_on_whitespace(text)
        assert (split_on_whitespace(row.text), row.n_words) == (
            expected_words,
            len(words),
        )
        assert row.n_removed == len(words) - len(expected_words)
        assert row.n_removed or row.text == text
        for start, length in reversed(row.removed):
            del words[start : start + length]
        assert words == expected_words


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark):
    docs = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "d e f"),
        (None, "x\n\na b\tc  y\n"),
        (None, "g h i"),
    ]
    docs_df = spark.createDataFrame(docs, DOCUMENTS_SCHEMA)
    docs_df = docs_df.withColumns(
        dict.fromkeys(["row", "starts", "cut", "n_words"], lit(-1))
    )
    assert rows(
        remove_duplicate_substrings(docs_df, 3), "doc_id", "text", "n_words", "starts"
    ) == [
        (None, "g h i", 3, -1),
        (None, "x\n\ny\n", 5, -1),
        (1, "", 3, -1),
        (1, "", 3, -1),
        (1, "d e f", 3, -1),
    ]


def expected_digests(docs: list[tuple]) -> list[tuple]:
    expected = []
    for (doc_id, text), remaining_words in zip(
        docs, reference_remove_repeats([text for _, text in docs], 35)
    ):
        n_words = len(split_on_whitespace(text))
        digest = sha256(" ".join(remaining_words).encode()).hexdigest()
        expected.append((doc_id, n_words, n_words - len(remaining_words), digest))
    return sorted(expected)


def test_query_returns_digests_of_deduplicated_text(spark):
    expected = expected_digests(sample_rows("sf0.01", "documents", "doc_id", "text"))
    assert (
        rows(queries.repeated_passages(spark, sample_library_path("sf0.01")))
        == expected
    )


def test_query_handles_edge_case_rows(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        random_text(1, 50),
        f"\tx\n{random_text(1, 40)} \r\ny ",
    ]
    docs = list(
        enumerate(
            [*texts, *(f"{random_text(2, 34)} {word}" for word in HASH_COLLISION_TEXTS)]
        )
    )
    folder = write_tables(spark, tmp_path, documents=(docs, DOCUMENTS_SCHEMA))
    assert rows(queries.repeated_passages(spark, folder)) == expected_digests(docs)
