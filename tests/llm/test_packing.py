"""Test multiway differencing and verify that sequence packing never drops or duplicates tokens."""

import random
import zlib
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from inkmill.llm import queries
from inkmill.llm.packing import (
    assemble_sequences,
    partition_by_differencing,
    fit_windows,
    pack_documents,
)
from inkmill.llm.tokens import BYTE_BPE, get_tokenizer_path
from tests.helpers import rows, sample_library_path
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    get_executed_plan,
    random_text,
    sample_rows,
)


def assert_complete_packing(chunks, docs, capacity):
    """Validate chunks against their documents and sequences, and return the padding ratio."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))
    ids = {
        doc_id: np.array(tokenizer.encode(text or "").ids + [1], "<u4")
        for doc_id, text in docs
    }
    packed_counts = dict.fromkeys(ids, 0)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(ids[chunk.doc_id]),
        )
        packed_counts[chunk.doc_id] += chunk.length
        checksum = zlib.crc32(chunk.ids) if "ids" in chunk else chunk.ids_crc32
        assert checksum == zlib.crc32(
            ids[chunk.doc_id][chunk.start : packed_counts[chunk.doc_id]]
        )
    assert packed_counts == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    spans = sorted((c.sequence_id, c.offset, c.length) for c in chunks)
    n_sequences = 0
    for _, sequence in groupby(spans, lambda span: span[0]):
        sequence_length, n_sequences = 0, n_sequences + 1
        for _, offset, length in sequence:
            assert offset == sequence_length and length > 0
            sequence_length += length
        assert sequence_length <= capacity
    return 1 - sum(packed_counts.values()) / (n_sequences * capacity)


def test_differencing_matches_known_partitions():
    assert sorted(
        load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)
    ) == [14, 16]
    assert sorted(
        load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 3)
    ) == [8, 11, 11]


def test_differencing_matches_naive_tuple_merging():
    rng = random.Random(0)
    for n_windows in range(1, 12):
        sizes = [rng.randrange(10**9) for _ in range(30)]
        tuples = [[0] * (n_windows - 1) + [size] for size in sizes]
        while len(tuples) > 1:
            tuples.sort(key=lambda loads: loads[-1] - loads[0])
            tuples.append(sorted(map(sum, zip(tuples.pop(), reversed(tuples.pop())))))
        windows = partition_by_differencing(sizes, n_windows)
        assert (
            sorted(sum(sizes[item] for item in items) for _, items in windows)
            == tuples[0]
        )


def test_window_count_increases_until_all_items_fit():
    assert len(fit_windows([6, 6, 6], 10, most=9)) == 3
    assert fit_windows([6, 6, 6], 10, most=2) is None


@pytest.mark.parametrize("capacity", [1, 16, 2048])
def test_edge_case_and_equal_length_texts_are_fully_packed(spark, capacity):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 9000),
        *["ten equal tokens in a row for every one"] * 900,
    ]
    docs = list(enumerate(texts))
    docs_df = spark.createDataFrame(docs, DOCUMENTS_SCHEMA).selectExpr(
        "*", "0 AS start", "0 AS ids"
    )
    chunks_df = pack_documents(docs_df, get_tokenizer_path(BYTE_BPE), 1, capacity)
    assert "Exchange" not in get_executed_plan(chunks_df)
    assert assert_complete_packing(chunks_df.collect(), docs, capacity) < 0.1


def test_duplicate_rows_with_null_ids_are_packed_and_padded(spark):
    docs_df = spark.createDataFrame(
        [(None, "a b"), (None, "a b")], DOCUMENTS_SCHEMA
    ).coalesce(1)
    chunks_df = pack_documents(docs_df, get_tokenizer_path(BYTE_BPE), 1, capacity=8)
    ((ids, length, offsets),) = rows(
        assemble_sequences(chunks_df, 9, 8), "ids", "length", "offsets"
    )
    assert np.frombuffer(ids, "<i4").tolist() == [64, 275, 1, 64, 275, 1, 9, 9]
    assert (length, offsets) == (6, [0, 3])


def test_power_of_two_length_sequence_is_not_padded(spark):
    docs_df = spark.createDataFrame([(1, "a b b")], DOCUMENTS_SCHEMA)
    chunks_df = pack_documents(docs_df, get_tokenizer_path(BYTE_BPE), 1)
    ((ids,),) = rows(assemble_sequences(chunks_df, 9), "ids")
    assert np.frombuffer(ids, "<i4").tolist() == [64, 275, 275, 1]


def test_query_has_low_padding_and_rarely_splits_short_documents(spark):
    chunks = queries.packed_sequences(spark, sample_library_path("sf0.01")).collect()
    docs = sample_rows("sf0.01", "documents", "doc_id", "text")
    assert assert_complete_packing(chunks, docs, 2048) < 0.015
    short_doc_chunks = [
        chunk for chunk in chunks if chunk.start == 0 and chunk.doc_tokens <= 2048
    ]
    assert sum(
        chunk.length < chunk.doc_tokens for chunk in short_doc_chunks
    ) < 0.05 * len(short_doc_chunks)
