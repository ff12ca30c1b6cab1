"""Process a work's tokens as one sequence across line boundaries, in rows of bounded size.

Tokens stay in the blocks that their lines were packed into. Context from neighbouring blocks, such
as a few tokens or a count, is propagated through one summary row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from inkmill.functions.text import WORD, words
from inkmill.operators.lines import (
    BLOCK_KEY,
    block_order_spans,
    pack_lines,
    drop_metadata,
)
from inkmill.operators.ordering import exclusive_prefix_scan, exclusive_prefix_sums
from inkmill.operators.skew import broadcast_or_salted_join

CHUNK_TOKENS = 256
CHUNK_KEY = [*BLOCK_KEY, "stretch"]


def chunk_tokens(
    lines: DataFrame,
    before: int,
    after: int,
    pattern: str = WORD,
    size: int = CHUNK_TOKENS,
) -> DataFrame:
    """Split each work into chunks of at most ``size`` tokens, in ``block, stretch`` order.

    A chunk's own tokens are the ``length`` elements of ``tokens`` starting at index ``lead``, and
    ``origins`` holds their ``ord, pos``. They are surrounded by up to ``before`` preceding and
    ``after`` following context tokens from the same work.
    """
    lines = drop_metadata(lines)
    blocks = pack_lines(lines.filter(col("text").rlike(pattern)))
    blocks = blocks.withColumn("lines", sort_array("lines"))
    context = _block_context_tokens(lines, blocks, before, after, pattern)

    def tokenize_line(line: Column) -> Column:
        return struct(line.ord.alias("ord"), words(line.text, pattern).alias("tokens"))

    def get_token_positions(line: Column) -> Column:
        return transform(
            line.tokens,
            lambda _, index: struct(line.ord.alias("ord"), (index + 1).alias("pos")),
        )

    last_chunk_index = ((F.size("own") - 1) / size).cast("int")
    chunk_offset = col("stretch") * size
    left_context_size = least(chunk_offset + F.size("before"), lit(before))
    slice_start = chunk_offset + F.size("before") - left_context_size + 1
    return (
        blocks.join(context.hint("shuffle_hash"), BLOCK_KEY)
        .withColumn("lines", transform("lines", tokenize_line))
        .withColumn("origins", flatten(transform("lines", get_token_positions)))
        .withColumn("own", flatten(transform("lines", lambda line: line.tokens)))
        .withColumn("tokens", concat("before", "own", "after"))
        .withColumn("stretch", explode(sequence(lit(0), last_chunk_index)))
        .select(
            *CHUNK_KEY,
            least(F.size("own") - chunk_offset, lit(size)).alias("length"),
            F.slice("origins", chunk_offset + 1, size).alias("origins"),
            F.slice("tokens", slice_start, left_context_size + size + after).alias(
                "tokens"
            ),
            left_context_size.alias("lead"),
        )
    )


def word_sections(lines: DataFrame, size: int) -> DataFrame:
    """Split each work into ``work_id, section, text`` rows of ``size`` space-separated words."""
    blocks = pack_lines(drop_metadata(lines).filter(col("text").rlike(WORD)))
    text = array_join(sort_array("lines")["text"], " ")
    blocks = blocks.select(*BLOCK_KEY, words(text).alias("words"))
    counts = blocks.select(*BLOCK_KEY, F.size("words").alias("n"))
    offsets = exclusive_prefix_sums(
        counts, ["work_id"], block_order_spans(lines), ["n"]
    )
    block_offset = col("n_before")
    section = col("section")
    section_range = sequence(
        floor(block_offset / size), floor((block_offset + col("n") - 1) / size)
    )
    slice_offset = greatest(section * size - block_offset, lit(0))
    piece = F.slice(
        "words", slice_offset + 1, (section + 1) * size - block_offset - slice_offset
    )
    sorted_pieces = sort_array(collect_list(struct("block", "piece")))["piece"]
    return (
        blocks.join(offsets.hint("shuffle_hash"), BLOCK_KEY)
        .withColumn("section", explode(section_range))
        .select(*BLOCK_KEY, "section", array_join(piece, " ").alias("piece"))
        .repartition("work_id", "section")
        .groupBy("work_id", "section")
        .agg(array_join(sorted_pieces, " ").alias("text"))
    )


def concordance(lines: DataFrame, keywords: DataFrame, width: int = 5) -> DataFrame:
    """Find each occurrence of a ``word`` in ``keywords``, with ``width`` context words per side.

    Returns ``work_id, ord, pos, word, words_before, words_after``. Context spans lines and is
    truncated, or empty, at the start and end of a work.
    """
    token_index = col("lead") + col("place")
    left_context_size = least(token_index, lit(width))
    own_tokens = F.slice("tokens", col("lead") + 1, col("length"))
    chunks = chunk_tokens(lines, width, width)
    occurrences = chunks.select(
        "*", posexplode(own_tokens).alias("place", "word")
    ).select(
        "work_id",
        *(col("origins")[col("place")][name].alias(name) for name in ("ord", "pos")),
        "word",
        array_join(
            F.slice("tokens", token_index - left_context_size + 1, left_context_size),
            " ",
        ).alias("words_before"),
        array_join(F.slice("tokens", token_index + 2, width), " ").alias("words_after"),
    )
    return broadcast_or_salted_join(
        occurrences, keywords.select("word"), ["word"], "left_semi"
    )


def _block_context_tokens(
    lines: DataFrame, blocks: DataFrame, before: int, after: int, pattern: str
) -> DataFrame:
    """Return the tokens ``before`` and ``after`` each block, which may span many short blocks."""
    span_expr = zeroifnull(F.max("block") - F.min("block"))
    span, line_count = lines.agg(span_expr, F.count("*")).first()
    max_blocks = min(span + 1, line_count)

    def tokenize_lines(line_array: Column) -> Column:
        return words(array_join(line_array["text"], " "), pattern)

    def merge_heads(farther: Column, nearer: Column) -> Column:
        return F.slice(concat(nearer, farther), 1, after)

    def merge_tails(farther: Column, nearer: Column) -> Column:
        return _last(concat(farther, nearer), before)

    # Every line has at least one token, so N lines are enough to supply N tokens.
    boundaries = blocks.select(
        *BLOCK_KEY,
        (-col("block")).alias("backwards"),
        F.slice(tokenize_lines(F.slice("lines", 1, after)), 1, after).alias("head"),
        _last(tokenize_lines(_last(col("lines"), before)), before).alias("tail"),
    )
    context_columns = dict.fromkeys(["before", "after"], array().cast("array<string>"))
    if before:
        boundaries = exclusive_prefix_scan(
            boundaries, ["work_id"], {"block": span}, "tail", merge_tails, max_blocks
        )
        context_columns["before"] = coalesce("tail_before", context_columns["before"])
    if after:
        boundaries = exclusive_prefix_scan(
            boundaries,
            ["work_id"],
            {"backwards": span},
            "head",
            merge_heads,
            max_blocks,
        )
        context_columns["after"] = coalesce("head_before", context_columns["after"])
    return boundaries.withColumns(context_columns).select(*BLOCK_KEY, *context_columns)


def _last(items: Column, count: int) -> Column:
    return F.slice(items, greatest(F.size(items) - count, lit(0)) + 1, count)
