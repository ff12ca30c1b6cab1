"""Word associations: bigrams, collocations and term co-occurrence in documents."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    log,
    log2,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from inkmill.functions.numeric import flush_to_zero
from inkmill.functions.text import WORD, words
from inkmill.operators.blocks import Block, leading, overlaps
from inkmill.operators.dictionaries import score_weights
from inkmill.operators.joins import null_safe_join
from inkmill.operators.lines import (
    BLOCK_KEY,
    block_order_spans,
    pack_lines,
    drop_metadata,
)
from inkmill.operators.ordering import last_before
from inkmill.operators.products import deal_blocks, pair_blocks
from inkmill.operators.ranking import top_n
from inkmill.operators.sentiment import look_up
from inkmill.operators.sizing import broadcast_if_small
from inkmill.operators.topic_tables import top_terms
from inkmill.sources.scratch import materialize

NEGATORS = ("not", "no", "never", "without")

# Term pairs within a document are generated in square tiles of about this many terms per side.
TERMS_PER_TILE = 1000

_EPSILON = 1e-12

# Correlations that differ by more than this cannot tie after rounding.
_TIE_TOLERANCE = 1e-8


def word_pairs(lines: DataFrame) -> DataFrame:
    """Return ``work_id, word1, word2`` bigrams, with a null ``word1`` for a work's first word.

    Bigrams span line breaks. They are built within blocks, and only each block's last word is
    carried over to the next, so a work of any length is distributed across the cluster.
    """
    blocks = pack_lines(drop_metadata(lines).filter(col("text").rlike(WORD)))
    text = array_join(sort_array("lines")["text"], " ")
    pairs = arrays_zip(
        *(F.slice("words", start, size("words") - 1) for start in (1, 2))
    )
    within_block = blocks.select("work_id", words(text).alias("words"))
    within_block = within_block.select("work_id", inline(pairs).alias("word1", "word2"))
    boundary_words = blocks.select(
        *BLOCK_KEY,
        try_element_at(words(array_min("lines")["text"]), lit(1)).alias("first"),
        try_element_at(words(array_max("lines")["text"]), lit(-1)).alias("last"),
    )
    cross_block = last_before(
        boundary_words, ["work_id"], block_order_spans(lines), "last"
    )
    return within_block.union(cross_block.select("work_id", "last_before", "first"))


def score_collocations(pairs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute ``n``, ``works`` and PMI for the ``word_pairs`` that contain no stop word."""
    stop_list = broadcast_if_small(stop_words.select("word"))
    for word_col in ("word1", "word2"):
        pairs = pairs.join(stop_list.toDF(word_col), word_col, "left_anti")
    counts = pairs.filter(col("word1").isNotNull()).groupBy("word1", "word2")
    counts = materialize(
        counts.agg(_count_as("n"), count_distinct("work_id").alias("works"))
    )
    bigrams = counts
    ratio = col("n").cast("double") * counts.agg(F.sum("n")).scalar()
    for word_col in ("word1", "word2"):
        totals = counts.groupBy(word_col).agg(F.sum("n").alias(f"{word_col}_n"))
        bigrams = null_safe_join(bigrams, broadcast_if_small(totals), [word_col])
        ratio = ratio / col(f"{word_col}_n")
    return bigrams.select(
        *counts.columns, flush_to_zero(log2(ratio), _EPSILON).alias("pmi")
    )


def summarize_negated_words(
    pairs: DataFrame, scores: DataFrame, negators: Sequence[str] = NEGATORS
) -> DataFrame:
    """Count the scored words that follow each negator.

    ``share`` is the fraction of the word's occurrences that follow that negator, and
    ``contribution`` is the score misattributed to them when negation is ignored.
    """
    negator = when(col("word1").isin(*negators), col("word1")).alias("negator")
    scored = look_up(
        pairs.select(negator, col("word2").alias("word")), score_weights(scores)
    )
    return (
        scored.groupBy("negator", "word")
        .agg(_count_as("n"), F.sum("score").alias("contribution"))
        .withColumn("share", col("n") / F.sum("n").over(Window.partitionBy("word")))
        .filter(col("negator").isNotNull())
        .select("negator", "word", "n", "share", "contribution")
    )


def top_term_correlations(
    doc_terms: DataFrame, partners: int = 10, min_documents: int = 5
) -> DataFrame:
    """Return each term's top ``partner`` terms by the phi coefficient ``r`` of document presence.

    Terms that occur in fewer than ``min_documents`` or in all documents are excluded, and ties are
    kept. The cost scales with the number of co-occurring pairs. Each pair of term blocks is
    processed in one task, which emits only each term's local top pairs.
    """
    doc_terms = materialize(doc_terms.select("document", "term"))
    num_docs = doc_terms.agg(count_distinct("document")).first()[0]
    doc_freqs = doc_terms.groupBy("term").agg(count("*").cast("double").alias("spread"))
    doc_freqs = doc_freqs.filter(col("spread").between(min_documents, num_docs - 1))
    max_doc_terms = (
        doc_terms.groupBy("document").count().agg(F.max("count")).first()[0] or 0
    )
    postings = doc_terms.join(broadcast_if_small(materialize(doc_freqs)), "term")
    postings = postings.select("term", "document", lit(1), "spread")
    term_blocks = materialize(
        deal_blocks(postings, math.ceil(max_doc_terms / TERMS_PER_TILE))
    )

    def find_top_pairs(left: Block, right: Block) -> Iterator[tuple[np.ndarray, ...]]:
        for rows, columns, co_counts in overlaps(left, right):
            a, b = left.values[rows], right.values[columns]
            r = (num_docs * co_counts - a * b) / np.sqrt(
                a * (num_docs - a) * b * (num_docs - b)
            )
            selected = np.flatnonzero(r > 0)
            # Keep one extra, since a term's top matches may include the term itself.
            selected = selected[
                leading(rows[selected], r[selected], partners + 1, _TIE_TOLERANCE)
            ]
            yield rows[selected], columns[selected], co_counts[selected].astype(
                np.float64
            ), r[selected]

    pairs = pair_blocks(
        term_blocks, term_blocks, find_top_pairs, ["term", "partner", "together", "r"]
    )
    pairs = pairs.filter("term != partner").withColumn(
        "together", pairs.together.cast("bigint")
    )
    return top_n(pairs, partners, F.round("r", 9), ["term"], "rank")


def topic_coherence(
    beta: DataFrame, tokens: DataFrame, by: Sequence[str], n: int = 10
) -> DataFrame:
    """Compute each topic's UMass coherence over its top ``n`` terms (Mimno et al. 2011).

    The ``by`` columns identify the document of each ``word`` in ``tokens``.
    """
    item = struct((-col("beta")).alias("order"), "term").alias("item")
    top_words = top_terms(beta.filter(col("beta") > 0), n)
    top_words = materialize(top_words.select("topic", col("term").alias("word"), item))
    occurrences = materialize(
        look_up(tokens, top_words).select(*by, "topic", "item").distinct()
    )
    doc_freqs = occurrences.groupBy("topic", col("item").alias("one")).agg(
        _count_as("documents")
    )
    score = avg(log((zeroifnull("together") + 1) / col("documents")))
    scores = (
        doc_freqs.join(top_words.select("topic", col("item").alias("other")), "topic")
        .filter(col("one") < col("other"))
        .join(
            _count_cooccurrences(occurrences, by, ["topic"]),
            ["topic", "one", "other"],
            "left",
        )
        .groupBy("topic")
        .agg(_count_as("pairs"), flush_to_zero(score, _EPSILON).alias("coherence"))
    )
    term_counts = top_words.groupBy("topic").agg(_count_as("terms"))
    topics = beta.select("topic").distinct().join(term_counts, "topic", "left")
    return topics.join(scores, "topic", "left").fillna(0, ["terms", "pairs"])


def _count_cooccurrences(
    items: DataFrame, document_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the documents that contain each item pair ``one < other``, as ``together``."""
    keys = [*document_cols, *group_cols]
    items = materialize(items)
    block_counts = items.groupBy(*keys).agg(
        ceil(count("*") / TERMS_PER_TILE).alias("blocks")
    )
    joined = null_safe_join(
        items, broadcast_if_small(block_counts.filter(col("blocks") > 1)), keys, "left"
    )
    num_blocks = coalesce("blocks", lit(1))
    block_id = pmod(xxhash64("item"), num_blocks)
    all_block_ids = explode(sequence(lit(0), num_blocks - 1))
    tiled = joined.select(*keys, "item", block_id.alias("own"), all_block_ids)
    # The join multiplies rows, so AQE must not coalesce its partitions based on input size.
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [*keys, "row", "column"]
    left = tiled.toDF(*keys, "one", "row", "column").repartition(
        num_partitions, *join_keys
    )
    right = tiled.toDF(*keys, "other", "column", "row").repartition(
        num_partitions, *join_keys
    )
    pairs = left.join(right, join_keys).filter(col("one") < col("other"))
    return pairs.groupBy(*group_cols, "one", "other").agg(_count_as("together"))


def _count_as(name: str) -> Column:
    return count("*").alias(name)
