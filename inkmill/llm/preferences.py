"""Preference pairs: a shared prompt, rendered once, and two completions with loss masks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    format_string,
    get,
    greatest,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from inkmill.llm.arrays import slice_by_size, list_lengths, lists, lengths_to_offsets
from inkmill.llm.tokens import (
    ChunkedEncoder,
    get_equivalent_ranks,
    build_library_encoder,
    broadcast_tokenizer,
)
from inkmill.llm.workspace import keep
from inkmill.operators.ordering import number_rows
from inkmill.operators.sizing import broadcast_if_small

SIDES = ("chosen", "rejected")
SECTIONS = ("prompt", *SIDES)

TURNS_PER_ROW = 1024

# Approximate text size of each batch of pairs to tokenize.
_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``header`` (``%s`` is the role), text and ``footer``."""

    header: str = "<|%s|>\n"
    footer: str = "<|endoftext|>"
    learned_role: str = "assistant"
    unknown_role: str = "unknown"


def union_sides(chosen_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Union two ``conv_id, turn, role, text`` tables, tagging each row with its ``side``."""
    tagged_chosen_df, tagged_rejected_df = (
        df.select("conv_id", lit(side).alias("side"), "turn", "role", "text")
        for side, df in zip(SIDES, (chosen_df, rejected_df))
    )
    return tagged_chosen_df.union(tagged_rejected_df)


def split_preferences(
    turns_df: DataFrame, turns_per_row: int = TURNS_PER_ROW
) -> DataFrame:
    """Return the ``prompt``, ``chosen`` and ``rejected`` turn arrays per ``conv_id`` and ``part``.

    The input is ``conv_id, side, turn, role, text``, where the side is ``chosen`` or ``rejected``.
    ``turn`` is only a sort key within a side, so the two sides may be numbered differently and have
    gaps. The prompt is their longest common prefix, comparing turns by role and text. A pair
    normally yields one row (part 0), and its text is shuffled once. If a side has more than
    ``turns_per_row`` turns, the arrays continue in subsequent parts, so that no task has to hold a
    whole conversation.

    Identical conversations have empty completions, and a missing side is treated as an empty
    conversation. Null text is treated as empty, null turn numbers sort first, and rows with a null
    id or an unknown side are dropped. Rows with the same turn number are deduplicated by keeping
    the greatest (role, text). Other columns are ignored, and empty input yields no rows.
    """
    text = make_valid_utf8(coalesce("text", lit(""))).alias("text")
    turns_df = turns_df.filter(
        col("conv_id").isNotNull() & col("side").isin(*SIDES)
    ).select(
        "conv_id",
        lit(0).cast("bigint").alias("part"),
        "side",
        col("turn").cast("bigint"),
        struct(make_valid_utf8("role").alias("role"), text).alias("said"),
    )
    is_long = (
        greatest(*(count_if(col("side") == side) for side in SIDES)) > turns_per_row
    )
    long_pairs_df = (
        turns_df.groupBy("conv_id").agg(is_long.alias("is_long")).filter("is_long")
    )
    long_pairs_df = broadcast_if_small(keep(long_pairs_df.select("conv_id")))
    long_turns_df = (
        turns_df.join(long_pairs_df, "conv_id", "left_semi")
        .groupBy("conv_id", "side", "turn")
        .agg(F.max("said").alias("said"))
    )
    long_turns_df = keep(
        number_rows(long_turns_df, ["turn"], "rank", ["conv_id", "side"])
        .withColumn("part", expr(f"(rank - 1) div {turns_per_row:d}"))
        .drop("rank")
    )
    first_mismatch_df = keep(
        _parts(long_turns_df)
        .filter("chosen != rejected")
        .groupBy("conv_id")
        .agg(F.min("part").alias("fork"))
    )
    turn_matches = zip_with(*SIDES, lambda left, right: left.eqNullSafe(right))
    common_prefix_length = (
        array_position(array_append(turn_matches, False), False).cast("int") - 1
    )
    prompt_length = col("shared")
    return (
        _parts(
            turns_df.join(long_pairs_df, "conv_id", "left_anti").unionByName(
                long_turns_df
            )
        )
        .join(broadcast_if_small(first_mismatch_df), "conv_id", "left")
        .withColumn(
            "shared", when(col("part") > col("fork"), 0).otherwise(common_prefix_length)
        )
        .select(
            "conv_id",
            "part",
            F.slice("chosen", 1, prompt_length).alias("prompt"),
            *(
                F.slice(side, prompt_length + 1, size(side)).alias(side)
                for side in SIDES
            ),
        )
    )


def format_preferences(
    turns_df: DataFrame,
    tokenizer: str,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Render and tokenize the output of ``split_preferences``, which documents the edge cases.

    Each section yields its rendered text, turn count and token ids, e.g. ``prompt``,
    ``prompt_turns`` and ``prompt_ids``. The completions also get the loss masks ``chosen_mask`` and
    ``rejected_mask``, which are true for the text and footer tokens of ``template.learned_role``.
    Special tokens in a turn's text or role are encoded as plain text, so that a turn cannot inject
    its own end-of-turn token.
    """
    tokenizer_bc = broadcast_tokenizer(turns_df.sparkSession, tokenizer)
    ranks_bc = turns_df.sparkSession.sparkContext.broadcast(
        get_equivalent_ranks(tokenizer_bc.value)
    )
    footer_ids = build_library_encoder(tokenizer_bc.value)(pa.array([template.footer]))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = build_library_encoder(
            tokenizer_bc.value, special_tokens=False, ranks=ranks_bc.value
        )
        for input_batch in batches:
            row_sizes = sum(_text_bytes(input_batch[section]) for section in SECTIONS)
            for row_slice in slice_by_size(row_sizes, _SLICE_BYTES):
                batch = input_batch[row_slice]
                for section in SECTIONS:
                    ids, mask = _tokenize_with_mask(batch[section], encoder, footer_ids)
                    batch = batch.append_column(f"{section}_ids", ids)
                    batch = batch.append_column(f"{section}_mask", mask)
                yield batch

    def apply_template(turn: Column) -> Column:
        role = coalesce(turn.role, lit(template.unknown_role))
        return struct(
            format_string(template.header, role).alias("header"),
            turn.text.alias("text"),
            (role == template.learned_role).alias("learned"),
        )

    def render_turn(turn: Column) -> Column:
        return concat(turn.header, turn.text, lit(template.footer))

    pairs_df = split_preferences(turns_df, turns_per_row)
    pairs_df = pairs_df.withColumns(
        {section: transform(section, apply_template) for section in SECTIONS}
    )
    token_fields = (
        f"{section}_ids array<int>, {section}_mask array<boolean>"
        for section in SECTIONS
    )
    return (
        pairs_df.mapInArrow(
            tokenize, ", ".join([pairs_df.schema.toDDL(), *token_fields])
        )
        .withColumns({f"{section}_turns": size(section) for section in SECTIONS})
        .withColumns(
            {name: array_join(transform(name, render_turn), "") for name in SECTIONS}
        )
        .drop("prompt_mask")
    )


def _parts(turns_df: DataFrame) -> DataFrame:
    """Collect each side's sorted turns per ``conv_id`` and ``part``, deduplicated by ``turn``."""

    def get_side_turns(side: str) -> Column:
        def should_keep(row: Column, index: Column) -> Column:
            next_row = get("rows", index + 1)
            is_superseded = next_row.side.eqNullSafe(side) & next_row.turn.eqNullSafe(
                row.turn
            )
            return (row.side == side) & ~is_superseded

        return F.filter("rows", should_keep).said.alias(side)

    return (
        turns_df.groupBy("conv_id", "part")
        .agg(sort_array(collect_list(struct("side", "turn", "said"))).alias("rows"))
        .select("conv_id", "part", *map(get_side_turns, SIDES))
    )


def _text_bytes(section: pa.ListArray) -> np.ndarray:
    """Return the total text size in bytes of each list of turns."""
    byte_offsets = lengths_to_offsets(
        pc.binary_length(section.flatten().field("text")).to_numpy()
    )
    return np.diff(byte_offsets[lengths_to_offsets(list_lengths(section))])


def _tokenize_with_mask(
    section: pa.ListArray, encoder: ChunkedEncoder, footer_ids: pa.ListArray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return the token ids and loss mask for each list of turns.

    Header, text and footer are tokenized separately, so that no token spans a mask boundary.
    """
    headers, texts, is_target = section.flatten().flatten()
    turn_indices = np.arange(len(texts))
    is_target = is_target.to_numpy(zero_copy_only=False)
    order = np.stack(
        [
            1 + turn_indices,
            1 + len(turn_indices) + turn_indices,
            np.zeros_like(turn_indices),
        ],
        axis=1,
    ).ravel()
    segments = pa.concat_arrays([footer_ids, encoder(headers), encoder(texts)]).take(
        order
    )
    lengths = list_lengths(segments)
    mask = np.repeat(
        np.stack([np.zeros_like(is_target), is_target, is_target], axis=1).ravel(),
        lengths,
    )
    offsets = lengths_to_offsets(lengths)[3 * lengths_to_offsets(list_lengths(section))]
    return lists(offsets, segments.flatten()), lists(offsets, mask)
