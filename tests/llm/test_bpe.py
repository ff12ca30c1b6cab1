"""Compare the streaming BPE encoder and decoder with the tokenizers library."""

import random
from functools import cache
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from inkmill.llm import bpe, queries
from inkmill.llm.tokens import (
    BYTE_BPE,
    WORD_BPE,
    ChunkedEncoder,
    get_equivalent_ranks,
    build_library_encoder,
    read_tokenizer,
    get_tokenizer_path,
)
from inkmill.llm.transducer import Decoder, Encoder, MergeList, MergeTransducer
from tests.helpers import rows, sample_library_path
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    get_executed_plan,
    sample_rows,
)

parametrize_tokenizers = pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
text_fragments = st.sampled_from(
    [*"  \n\n\t'''srelltaé.,!12\u0301\u00a0\u2003Σ", "the", "<|endoftext|>"]
)
texts = st.lists(text_fragments | st.characters(codec="utf-8"), max_size=40).map(
    "".join
)


@cache
def machines(name):
    definition = read_tokenizer(get_tokenizer_path(name))
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    ranks = get_equivalent_ranks(definition)
    assert bool(ranks) == (name == BYTE_BPE)
    chunked_encoder = build_library_encoder(definition, ranks=ranks)
    return (
        reference_tokenizer,
        Encoder(definition),
        Decoder(definition),
        chunked_encoder,
    )


def reference_token_ids(name, text):
    return machines(name)[0].encode(text or "", add_special_tokens=False).ids


@parametrize_tokenizers
@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    text=texts | st.lists(text_fragments, max_size=40).map("".join),
    block=st.integers(1, 9),
)
def test_token_ids_are_independent_of_chunking(name, text, block):
    _, encoder, _, chunked_encoder = machines(name)
    expected = reference_token_ids(name, text)
    assert list(encoder.encode(text, block)) == expected
    assert (
        ChunkedEncoder(encoder.encode)(pa.array([text, text])).to_pylist()
        == [expected] * 2
    )
    assert chunked_encoder(pa.array([text, None])).to_pylist() == [expected, []]


@parametrize_tokenizers
def test_decode_handles_characters_split_across_blocks(name):
    reference_tokenizer, _, decoder, _ = machines(name)
    rng = random.Random(0)
    for _ in range(500):
        ids = [rng.randrange(rng.choice([256, 256, 51000])) for _ in range(12)]
        expected = reference_tokenizer.decode(ids, skip_special_tokens=False)
        assert decoder.decode(np.array(ids), rng.randint(1, 4)) == expected


@parametrize_tokenizers
def test_long_word_streams_with_bounded_buffer(name):
    transducer = machines(name)[1].transducer
    rng = random.Random(0)
    parts = [rng.choice(["the", "re", "a", "aaaa", "tion", "ing"]) for _ in range(5000)]
    emitted = []
    for part in parts:
        emitted += transducer.feed(part, ends_word=False)
        assert len(transducer.pending) <= 2 * transducer.merges.lookahead
    assert emitted + transducer.feed("", ends_word=True) == reference_token_ids(
        name, "".join(parts)
    )


def build_merge_list(alphabet, merges):
    tokens = [*alphabet, *("".join(pair) for pair in merges)]
    return MergeList(
        {"vocab": {token: i for i, token in enumerate(tokens)}, "merges": merges}
    )


def test_lookahead_follows_merge_chains_of_increasing_rank():
    pairs = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")]
    assert build_merge_list("abcde", pairs).lookahead == 2
    assert build_merge_list("abcde", pairs[::-1]).lookahead == 5


def test_lookahead_suffices_for_random_merge_lists():
    rng = random.Random(0)
    for _ in range(200):
        tokens, merges = ["a", "b", "c"], []
        while len(merges) < 8:
            pair = rng.choice(
                [p for p in product(tokens, tokens) if "".join(p) not in tokens]
            )
            merges.append(pair)
            tokens.append("".join(pair))
        rules, word = build_merge_list("abc", merges), "".join(
            rng.choices(tokens, k=100)
        )
        expected = rules.apply([rules.symbols[letter] for letter in word])
        assert MergeTransducer(rules).feed(word, ends_word=True) == expected


def test_rejects_merge_rule_ranked_before_its_inputs():
    with pytest.raises(ValueError, match="before any rule"):
        build_merge_list("ab", [("ab", "a"), ("a", "b")])


@parametrize_tokenizers
def test_edge_case_rows_match_reference_tokenizer(spark, name):
    input_rows = [
        (i % 7 or None, text, "taken") for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    docs_df = spark.createDataFrame(input_rows, f"{DOCUMENTS_SCHEMA}, ids string")
    result_df = bpe.decode(
        bpe.encode(docs_df, get_tokenizer_path(name)),
        get_tokenizer_path(name),
        output="back",
    )
    assert "Exchange" not in get_executed_plan(result_df)
    actual = result_df.collect()
    assert len(actual) == len(input_rows)
    for row in actual:
        assert row.ids == reference_token_ids(name, row.text)
        assert row.back == machines(name)[0].decode(row.ids, skip_special_tokens=False)
        assert name == WORD_BPE or row.back == (row.text or "")


def test_null_and_unknown_ids_are_skipped(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([64, None, -5, 10**6, 65],)], "ids array<int>"
    )
    assert rows(bpe.decode(ids_df, get_tokenizer_path(BYTE_BPE)), "text") == [
        ("",),
        ("ab",),
    ]


def test_round_trip_query_hashes_every_document(spark):
    expected = []
    for doc_id, text in sample_rows("sf0.001", "documents", "doc_id", "text"):
        ids = reference_token_ids(WORD_BPE, text)
        hash_inputs = " ".join(map(str, ids)), machines(WORD_BPE)[0].decode(ids, False)
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(part.encode()).hexdigest() for part in hash_inputs),
            )
        )
    assert rows(
        queries.token_round_trip(spark, sample_library_path("sf0.001"))
    ) == sorted(expected)
