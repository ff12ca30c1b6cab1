"""Tests for preference pair prompts, completions and loss masks. All chat turns are synthetic."""

import random
from itertools import takewhile

import pytest
from tokenizers import Tokenizer

from inkmill.llm.preferences import (
    SECTIONS,
    format_preferences,
    split_preferences,
    union_sides,
)
from inkmill.llm.tokens import BYTE_BPE, get_tokenizer_path
from tests.llm.helpers import get_executed_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def create_turns_df(spark, conversations):
    turns = [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for conv_id, conversation in enumerate(conversations)
        for turn, text in enumerate(conversation)
    ]
    return spark.createDataFrame(turns[::-1] + turns[:3], TURNS_SCHEMA)


@pytest.mark.parametrize("turns_per_row", [1024, 2])
def test_prompt_is_longest_common_prefix(spark, turns_per_row):
    expected = [
        ["abc", "d", "x"],
        ["a", "bcdef", "xcdef"],
        ["", "abcd", "xbcd"],
        ["abcde", "", ""],
        ["ab", "cde", ""],
        ["abcd", "", "e"],
        ["", "abc", ""],
    ]
    chosen_df, rejected_df = (
        create_turns_df(spark, [p[0] + p[side] for p in expected]) for side in (1, 2)
    )
    actual = [["", "", ""] for _ in expected]
    for row in sorted(
        split_preferences(union_sides(chosen_df, rejected_df), turns_per_row).collect()
    ):
        for i, section in enumerate(SECTIONS):
            assert len(row[section]) <= turns_per_row
            actual[row.conv_id][i] += "".join(turn.text for turn in row[section])
    assert actual == expected


def test_formatting_is_independent_of_turn_numbering(spark, at_both_sizes):
    rng = random.Random(0)

    def generate_turns(length: int) -> list[tuple]:
        return [
            (rng.choice(["user", "assistant"]), rng.choice("ab")) for _ in range(length)
        ]

    prefixes = map(generate_turns, [1, 3] * 20)
    pairs = [
        [prefix + generate_turns(rng.randrange(4)) for _ in range(2)]
        for prefix in prefixes
    ]
    pairs += [
        [prefix + generate_turns(n) for n in (700, 2)]
        for prefix in map(generate_turns, [1023, 1024, 1400])
    ]
    sides = [
        [
            (n, start + step * i, *turn)
            for n, conversation in enumerate(side)
            for i, turn in enumerate(conversation)
        ]
        for side, (start, step) in zip(zip(*pairs), [(1, 1), (-5000, 2000)])
    ]
    turns_df = union_sides(
        *(spark.createDataFrame(side, TURNS_SCHEMA) for side in sides)
    )
    actual = sorted(
        format_preferences(turns_df, get_tokenizer_path(BYTE_BPE)).collect()
    )
    for conv_id, (chosen, rejected) in enumerate(pairs):
        parts = [row for row in actual if row.conv_id == conv_id]
        assert len(parts) == -(-max(len(chosen), len(rejected)) // 1024)
        prefix_len = len(
            list(takewhile(lambda pair: pair[0] == pair[1], zip(chosen, rejected)))
        )
        for name, turns in zip(
            SECTIONS, (chosen[:prefix_len], chosen[prefix_len:], rejected[prefix_len:])
        ):
            expected = "".join(
                f"<|{role}|>\n{text}<|endoftext|>" for role, text in turns
            )
            assert "".join(row[name] for row in parts) == expected


def test_loss_mask_includes_only_assistant_turns_in_completions(spark):
    prompt_turns = [
        (1, None, None, None),
        (1, 0, "user", "Hi <|endoftext|>"),
        (None, 0, "user", "lost"),
    ]
    chosen_turns = [
        (1, 1, "assistant", "Hello!"),
        (1, 2, "user", "Bye"),
        (1, 3, "assistant", "Adieu"),
    ]
    rejected_turns = [(1, 1, "assistant", "No"), (1, 1, "assistant", "Go " * 50_000)][
        ::-1
    ]
    chosen_df, rejected_df = (
        spark.createDataFrame(prompt_turns + turns, TURNS_SCHEMA).selectExpr(
            "*", "0 AS chosen", "9 AS part"
        )
        for turns in (chosen_turns, rejected_turns)
    )
    (row,) = format_preferences(
        union_sides(chosen_df, rejected_df), get_tokenizer_path(BYTE_BPE)
    ).collect()
    assert (
        row.prompt
        == "<|unknown|>\n<|endoftext|><|user|>\nHi <|endoftext|><|endoftext|>"
    )
    assert row.rejected == "<|assistant|>\nNo<|endoftext|>"
    assert (row.prompt_turns, row.chosen_turns, row.rejected_turns) == (2, 3, 1)

    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))
    assert all(
        tokenizer.decode(row[f"{name}_ids"], False) == row[name] for name in SECTIONS
    )
    assert row.prompt_ids.count(tokenizer.token_to_id("<|endoftext|>")) == 2
    target_ids = [
        [
            token
            for token, is_target in zip(
                row[f"{side}_ids"], row[f"{side}_mask"], strict=True
            )
            if is_target
        ]
        for side in ("chosen", "rejected")
    ]
    assert tokenizer.decode_batch(target_ids, False) == [
        "Hello!<|endoftext|>Adieu<|endoftext|>",
        "No<|endoftext|>",
    ]


def test_empty_input_returns_no_pairs(spark):
    empty_df = spark.createDataFrame([], TURNS_SCHEMA)
    assert (
        format_preferences(
            union_sides(empty_df, empty_df), get_tokenizer_path(BYTE_BPE)
        ).collect()
        == []
    )


def test_deduplicates_skewed_turns_with_single_shuffle(spark):
    duplicate_turns = [(1, "chosen", 0, "user", f"{n:04d}") for n in range(5000)]
    unique_turns = [(1, "rejected", 0, "user", "4999"), (2, "chosen", 0, "user", "a")]
    invalid_side_turns = [(2, None, 1, "user", "b"), (3, "tied", 0, "user", "c")]
    schema = "conv_id bigint, side string, turn int, role string, text string"
    pairs_df = split_preferences(
        spark.createDataFrame(
            duplicate_turns + unique_turns + invalid_side_turns, schema
        )
    )
    assert get_executed_plan(pairs_df).count("Exchange hashpartitioning") == 1
    texts = [
        [[turn.text for turn in row[name]] for name in SECTIONS]
        for row in sorted(pairs_df.collect())
    ]
    assert texts == [[["4999"], [], []], [[], ["a"], []]]
