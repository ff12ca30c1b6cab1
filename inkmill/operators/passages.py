"""Split works into sentences and chapter segments that can span multiple lines.

A work is never concatenated into a single string. Each block of lines is split independently.
Every piece after a block's first starts a new passage; whether the first does depends on how the
preceding text ended. Only the first and last pieces of each block need to be merged across blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    lit,
    lower,
    posexplode,
    regexp_extract,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from inkmill.functions.text import (
    CHAPTER_DELIMITER,
    SENTENCE_CLOSERS,
    SENTENCE_START,
    extract_last_word,
    sentence_pieces,
)
from inkmill.operators.lines import (
    BLOCK_KEY,
    block_order_spans,
    pack_lines,
    drop_metadata,
)
from inkmill.operators.ordering import last_before, exclusive_prefix_sums
from inkmill.operators.skew import broadcast_or_salted_join

# End state of a block's last passage: incomplete, complete if a capital follows, or complete.
_OPEN, _FULL_STOP, _CLOSED = 0, 1, 2


@dataclass(frozen=True)
class _SplitRule:
    """A text splitting rule. Its expressions reference a block's ``head`` and ``tail`` pieces."""

    line_separator: str
    cut: Callable[[Column], Column]
    # Whether the head starts a passage when no text precedes it.
    head_opens_work: Column
    # Minimum preceding end state for the head to start a passage; null if it never does.
    head_needs: Column
    # The block's end state; null carries the previous state forward.
    ending: Column
    # Adds the columns required by the expressions above to the packed blocks.
    prepare: Callable[[DataFrame], DataFrame] | None = None


def work_sentences(
    lines: DataFrame,
    between: tuple[int, int] | None = None,
    abbreviations: DataFrame | None = None,
) -> DataFrame:
    """Split each work into lowercase ``pos, sentence`` rows, preserving punctuation.

    ``between`` is an inclusive range of positions; only blocks that overlap it are exploded.
    An ``abbreviation`` listed in ``abbreviations``, such as ``mr.``, does not end a sentence
    unless it is followed by a closing quote or bracket.
    """
    has_text = trim("head") != ""
    starts_with_capital = col("head").rlike(rf"\A *+{SENTENCE_START}")
    terminator = regexp_extract("tail", rf"([.!?]){SENTENCE_CLOSERS} *+\z", 1)
    end_state = (
        when(terminator == "", _OPEN)
        .when(terminator == ".", _FULL_STOP)
        .otherwise(_CLOSED)
    )
    rule = _SplitRule(
        line_separator=" ",
        cut=sentence_pieces,
        head_opens_work=has_text,
        head_needs=when(starts_with_capital, _FULL_STOP).when(has_text, _CLOSED),
        ending=when(has_text, end_state),
    )
    if abbreviations is not None:
        rule = _with_abbreviation_exceptions(rule, abbreviations)
    sentence = lower(trim("passage")).alias("sentence")
    return _split_into_passages(lines, rule, between).select("work_id", "pos", sentence)


def split_into_segments(
    lines: DataFrame, delimiter: str = CHAPTER_DELIMITER
) -> DataFrame:
    """Split each work into ``pos, segment`` rows on a regex that matches within a single line.

    Delimiters and empty segments are dropped. Front matter is treated as a regular segment.
    """
    segments = _split_into_passages(lines, _delimiter_rule(delimiter)).filter(
        col("passage") != ""
    )
    return segments.select("work_id", "pos", lower("passage").alias("segment"))


def count_segments(lines: DataFrame, delimiter: str = CHAPTER_DELIMITER) -> DataFrame:
    """Count each work's segments as ``chapters``, without assembling their text."""
    rule = _delimiter_rule(delimiter)
    start_counts = _count_passage_starts(
        _split_blocks(lines, rule), rule, block_order_spans(lines)
    )
    has_text = F.max(~col("empty") | col("follows_text"))
    totals = start_counts.groupBy("work_id").agg(
        when(has_text, F.sum("opened")).alias("chapters")
    )
    return totals.filter(col("chapters") > 0)


def _with_abbreviation_exceptions(
    rule: _SplitRule, abbreviations: DataFrame
) -> _SplitRule:
    """Extend a sentence rule so that it does not split after abbreviations.

    Each block is joined with only the abbreviations it uses.
    """

    def attach_abbreviations(blocks: DataFrame) -> DataFrame:
        pieces = blocks.select(
            *BLOCK_KEY, explode(_split_block_text(rule)).alias("piece")
        )
        last_words = pieces.select(
            *BLOCK_KEY, extract_last_word(col("piece")).alias("abbreviation")
        )
        lookup = abbreviations.select("abbreviation")
        matched = broadcast_or_salted_join(
            last_words.distinct(), lookup, ["abbreviation"], "left_semi"
        )
        matched = matched.groupBy(*BLOCK_KEY).agg(
            collect_list("abbreviation").alias("spared")
        )
        return blocks.join(matched.hint("shuffle_hash"), BLOCK_KEY, "left")

    def ends_with_abbreviation(piece: Column) -> Column:
        return array_contains("spared", extract_last_word(piece))

    def split_sentences(text: Column) -> Column:
        # The pieces no longer contain newlines, so a newline can mark each remaining boundary.
        def mark_boundary(piece: Column) -> Column:
            return when(ends_with_abbreviation(piece), piece).otherwise(
                concat(piece, lit("\n"))
            )

        joined = array_join(transform(rule.cut(text), mark_boundary), "")
        return split(rtrim(joined, lit("\n")), "\n")

    end_state = when(ends_with_abbreviation(col("tail")), _OPEN).otherwise(rule.ending)
    return replace(
        rule, cut=split_sentences, ending=end_state, prepare=attach_abbreviations
    )


def _delimiter_rule(delimiter: str) -> _SplitRule:
    return _SplitRule(
        line_separator="\n",
        cut=lambda text: split(text, delimiter),
        # A single empty line also starts a segment, because the newline after it belongs to it.
        head_opens_work=(col("head") != "") | ~col("delimited"),
        head_needs=lit(_CLOSED),
        ending=when(col("delimited") & (col("tail") == ""), _CLOSED).otherwise(_OPEN),
    )


def _prepare_blocks(lines: DataFrame, rule: _SplitRule) -> DataFrame:
    blocks = pack_lines(drop_metadata(lines).filter(col("text").isNotNull()))
    return rule.prepare(blocks) if rule.prepare else blocks


def _split_block_text(rule: _SplitRule) -> Column:
    return rule.cut(array_join(sort_array("lines")["text"], rule.line_separator))


def _split_blocks(lines: DataFrame, rule: _SplitRule) -> DataFrame:
    return (
        _prepare_blocks(lines, rule)
        .withColumn("pieces", _split_block_text(rule))
        .drop("lines")
    )


def _pieces_after_head() -> Column:
    return array_remove(F.slice("pieces", 2, size("pieces")), "")


def _count_passage_starts(
    blocks: DataFrame, rule: _SplitRule, order_spans: Mapping[str, int]
) -> DataFrame:
    """Count the passages that start in each block as ``opened``, including any at its head."""
    boundary_columns = {
        "head": element_at("pieces", 1),
        "tail": element_at("pieces", -1),
        "delimited": size("pieces") > 1,
    }
    summary = blocks.withColumns(boundary_columns).select(
        *BLOCK_KEY,
        size(_pieces_after_head()).alias("later"),
        (col("pieces") == lit([""])).alias("empty"),
        rule.head_opens_work.alias("head_opens_work"),
        rule.head_needs.alias("head_needs"),
        rule.ending.alias("ending"),
    )
    previous_state = col("ending_before")
    head_starts_passage = when(
        previous_state.isNull(), col("head_opens_work")
    ).otherwise(coalesce(previous_state >= col("head_needs"), lit(False)))
    return last_before(summary, ["work_id"], order_spans, "ending").select(
        *BLOCK_KEY,
        "later",
        "empty",
        previous_state.isNotNull().alias("follows_text"),
        (col("later") + head_starts_passage.cast("int")).alias("opened"),
    )


def _split_into_passages(
    lines: DataFrame, rule: _SplitRule, between: tuple[int, int] | None = None
) -> DataFrame:
    order_spans = block_order_spans(lines)
    blocks = _split_blocks(lines, rule)
    if not between:
        # Shuffle after splitting so downstream branches reuse the exchange and the regex runs once.
        blocks = blocks.repartition("block", "work_id")
    offsets = exclusive_prefix_sums(
        _count_passage_starts(blocks, rule, order_spans),
        ["work_id"],
        order_spans,
        ["opened"],
    )
    head_prefix = when(col("follows_text"), rule.line_separator).otherwise("")
    head = concat(head_prefix, element_at("pieces", 1))
    tail_pos = col("opened_before") + col("opened")
    head_pos = tail_pos - col("later")
    if between:
        offsets_in_range = offsets.filter(
            (tail_pos >= between[0]) & (head_pos <= between[1])
        )
        with_offsets = _prepare_blocks(lines, rule).join(
            offsets_in_range.hint("shuffle_hash"), BLOCK_KEY
        )
        with_offsets = with_offsets.withColumn("pieces", _split_block_text(rule))
    else:
        with_offsets = blocks.join(offsets.hint("shuffle_hash"), ["block", "work_id"])
    pieces = (
        with_offsets.select(
            *BLOCK_KEY,
            "later",
            head_pos.alias("head_pos"),
            posexplode(concat(array(head), _pieces_after_head())).alias(
                "place", "passage"
            ),
        )
        .withColumn("pos", col("head_pos") + col("place"))
        .filter(col("pos") > 0)
    )
    sorted_pieces = sort_array(collect_list(struct("block", "passage")))["passage"]
    passage = array_join(sorted_pieces, "").alias("passage")
    if between:
        return (
            pieces.filter(col("pos").between(*between))
            .groupBy("work_id", "pos")
            .agg(passage)
        )
    is_boundary = (col("place") == 0) | (col("place") == col("later"))
    merged = pieces.filter(is_boundary).groupBy("work_id", "pos").agg(passage)
    return pieces.filter(~is_boundary).select(*merged.columns).unionByName(merged)
