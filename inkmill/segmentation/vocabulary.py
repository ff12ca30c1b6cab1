"""Unsupervised vocabulary learning and word segmentation for text written without spaces.

The objective is minimum description length: the cost of encoding the vocabulary plus the cost of
encoding the texts with it (de Marcken 1996). Training starts from single characters. In each
iteration, tasks compute the minimum-cost segmentation of every text, and Spark counts the pieces
and adjacent pairs. A pair is merged into a word if the gain exceeds the word's cost, and a word is
pruned if its parts would do as well. Pieces are counted by ID, and only distinct IDs are decoded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat,
    desc,
    explode,
    greatest,
    length,
    lit,
    ln,
    make_valid_utf8,
    shiftright,
    when,
    zeroifnull,
)

from inkmill.operators.reshape import stack
from inkmill.segmentation import lattice
from inkmill.sources.scratch import materialize

cloudpickle.register_pickle_by_value(lattice)

# Costs are integers in thousandths of a nat, so that tied segmentations compare exactly equal.
_COST_UNIT = 1000

# A pair is packed into one integer, with the second piece's ID in this many low bits.
_PIECE_BITS = 32

# Sentinel ID for the second piece. It marks the row that holds the first piece's total count.
_ANY = (1 << _PIECE_BITS) - 1

# A task buffers about this many pairs before it emits their partial counts to Spark.
_TALLY_PAIRS = 1 << 22


@dataclass(frozen=True)
class VocabularySettings:
    """Word cost, size limits and stopping criteria for vocabulary learning.

    A word costs ``character_cost`` nats per character, plus the same for its terminator.
    ``max_words`` and ``max_length`` keep the vocabulary small enough to broadcast; rarer or longer
    words are split into several pieces. Training stops when the relative reduction in description
    length falls below ``tolerance``, or after ``max_rounds`` iterations.
    """

    character_cost: float = 1.0
    max_words: int = 500_000
    max_length: int = 20
    tolerance: float = 0.003
    max_rounds: int = 20

    def __post_init__(self) -> None:
        if (
            min(self.max_words, self.max_length, self.max_rounds) < 1
            or self.character_cost <= 0
        ):
            raise ValueError("the limits and the cost of a character must be positive")


def learn_vocabulary(
    texts: DataFrame,
    column: str = "text",
    settings: VocabularySettings = VocabularySettings(),
) -> DataFrame:
    """Learn a vocabulary from the texts and return its word counts as ``word, n``.

    Each iteration scans every distinct text. Texts are deduplicated first, so that a repeated line
    such as a refrain isn't learned as a word.
    """
    corpus = texts.select(make_valid_utf8(column).alias("text")).filter(
        col("text") != ""
    )
    # A batch takes as many steps as its longest text, so sort to batch texts of similar length.
    corpus = materialize(corpus.distinct().sortWithinPartitions(length("text")))
    candidates = texts.sparkSession.createDataFrame([], "word string, n bigint").limit(
        0
    )
    best_cost, n = math.inf, col("n")
    for _ in range(settings.max_rounds):
        trie = _broadcast_trie(candidates, settings)
        pairs = materialize(_count_adjacent_pairs(corpus, trie))
        unigrams = materialize(
            _decode_pieces(pairs.filter(col("next_piece") == _ANY), trie)
        )
        trie.unpersist()
        description_length = _x_log_x(F.sum(n)) + F.sum(
            _word_cost("word", settings) - _x_log_x(n)
        )
        total, cost = unigrams.agg(F.sum(n), description_length).first()
        if not total or cost >= best_cost * (1 - settings.tolerance):
            break
        best_cost = cost
        updates = [
            _prune_vocabulary(unigrams, total, settings),
            _select_merges(pairs, unigrams, total, settings),
        ]
        candidates = stack(updates).groupBy("word").agg(F.sum(n).alias("n"))
    return unigrams.select("word", "n")


def split_words(
    texts: DataFrame,
    vocabulary: DataFrame,
    column: str = "text",
    settings: VocabularySettings = VocabularySettings(),
    in_parts: bool = False,
) -> DataFrame:
    """Add a ``pieces`` column with the most likely segmentation of each text.

    ``vocabulary`` has one ``word, n`` row per word. The pieces concatenate to the text, and
    identical texts get identical pieces. A character not covered by any word becomes its own piece.
    Null text gives null, and empty text gives an empty array. With ``in_parts``, a text that is
    itself a vocabulary word is split into other words.
    """
    trie = _broadcast_trie(vocabulary, settings)

    @arrow_udf("array<string>")
    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield trie.value.pieces(
                batch.fill_null("").to_numpy(zero_copy_only=False), in_parts
            )

    # Mark the UDF nondeterministic so that it runs once, however often its result is referenced.
    pieces = split.asNondeterministic()(make_valid_utf8(column))
    return texts.withColumn("pieces", when(col(column).isNotNull(), pieces))


def _broadcast_trie(vocabulary: DataFrame, settings: VocabularySettings) -> Broadcast:
    """Build a trie from the vocabulary and broadcast it to the executors."""
    eligible = vocabulary.filter(
        length("word").between(1, settings.max_length) & (col("n") > 0)
    )
    ranked = eligible.select("word", "n").orderBy(desc("n"), "word")
    top_words = ranked.limit(settings.max_words).toArrow()
    counts = top_words["n"].to_numpy().astype(np.float64)
    costs = np.rint(_COST_UNIT * np.log(counts.sum() / counts)).astype(np.int64)
    unknown_cost = round(_COST_UNIT * math.log(2 * counts.sum() + 2))
    trie = lattice.Trie(top_words["word"].to_pylist(), costs, unknown_cost)
    return vocabulary.sparkSession.sparkContext.broadcast(trie)


def _count_adjacent_pairs(texts: DataFrame, trie: Broadcast) -> DataFrame:
    """Return ``piece, next_piece, n`` for repeated pairs, plus each piece's total as ``_ANY``."""

    def aggregate_pairs(buffer: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(buffer), return_counts=True)
        group_starts = np.flatnonzero(np.diff(pairs >> _PIECE_BITS, prepend=-1))
        has_next = pairs & _ANY != _ANY
        totals = np.add.reduceat(n, group_starts)
        columns = (
            np.r_[pairs[has_next], pairs[group_starts] | _ANY],
            np.r_[n[has_next], totals],
        )
        return pa.record_batch(list(columns), ["pair", "n"])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            batch_texts = batch["text"].to_numpy(zero_copy_only=False)
            for _, piece_ids, pieces_per_text in trie.value.numbered(batch_texts):
                next_ids = np.roll(piece_ids, -1)
                next_ids[np.cumsum(pieces_per_text) - 1] = _ANY
                buffer.append(piece_ids << _PIECE_BITS | next_ids)
                if sum(map(len, buffer)) >= _TALLY_PAIRS:
                    yield aggregate_pairs(buffer)
                    buffer = []
        if buffer:
            yield aggregate_pairs(buffer)

    partial_counts = texts.mapInArrow(count_pairs, "pair bigint, n bigint")
    pairs = partial_counts.groupBy("pair").agg(F.sum("n").alias("n"))
    return pairs.select(
        shiftright("pair", _PIECE_BITS).alias("piece"),
        col("pair").bitwiseAND(_ANY).alias("next_piece"),
        "n",
    ).filter((col("n") > 1) | (col("next_piece") == _ANY))


def _decode_pieces(pieces: DataFrame, trie: Broadcast) -> DataFrame:
    """Decode piece IDs and return ``piece, word, n``.

    The pieces are only the trie's words and single characters, so they fit in a single task.
    """

    @arrow_udf("string")
    def decode(piece_ids: pa.Array) -> pa.Array:
        return trie.value.spell(piece_ids.to_numpy())

    return pieces.select("piece", decode("piece").alias("word"), "n")


def _select_merges(
    pairs: DataFrame, unigrams: DataFrame, total: int, settings: VocabularySettings
) -> DataFrame:
    """Select pairs that occur more often than chance and whose merge gain exceeds the word cost."""
    n = col("n")
    left_n = col("first")
    right_n = col("second")
    merged = concat("word", "next")
    pairs = pairs.join(broadcast(unigrams.toDF("piece", "word", "first")), "piece")
    pairs = pairs.join(
        broadcast(unigrams.toDF("next_piece", "next", "second")), "next_piece"
    )
    pairs = pairs.filter(length(merged) <= settings.max_length)
    gain = (
        _x_log_x(n)
        + _x_log_x_delta(total - n, n)
        - _x_log_x_delta(left_n - n, n)
        - _x_log_x_delta(right_n - n, n)
    )
    above_chance = n / left_n > right_n / total
    return pairs.filter(above_chance & (gain > _word_cost(merged, settings))).select(
        merged.alias("word"), "n"
    )


def _prune_vocabulary(
    unigrams: DataFrame, total: int, settings: VocabularySettings
) -> DataFrame:
    """Keep single characters, and words whose gain over their best split exceeds their cost."""
    n = col("n")
    unigrams = unigrams.select("word", "n")
    parts = split_words(unigrams, unigrams, "word", settings, in_parts=True)
    parts = parts.select("word", "n", explode("pieces").alias("part"))
    extra_pieces = n * (F.count("*") - 1)
    gain = _x_log_x(n) + _x_log_x_delta(lit(total), extra_pieces)
    gain -= F.sum(_x_log_x_delta(zeroifnull("part_n"), n))
    return (
        parts.join(broadcast(unigrams.toDF("part", "part_n")), "part", "left")
        .groupBy("word", "n")
        .agg(gain.alias("saving"))
        .filter((length("word") == 1) | (col("saving") > _word_cost("word", settings)))
        .drop("saving")
    )


def _word_cost(word: Column | str, settings: VocabularySettings) -> Column:
    return settings.character_cost * (length(word) + 1)


def _x_log_x(count: Column) -> Column:
    """Return ``f(count) = count * ln(count)``, with ``f(0) = 0``.

    Encoding a sequence takes ``f(total) - sum(f(n))`` nats, where ``n`` is each piece's count.
    """
    return count * ln(greatest(count, lit(1)))


def _x_log_x_delta(count: Column, increment: Column) -> Column:
    return _x_log_x(count + increment) - _x_log_x(count)
