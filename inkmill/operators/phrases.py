"""Greedy longest-match lookup of a lexicon of words, phrases and emoticons across whole works.

The lexicon is stored as a token trie with one row per node, so it can be of any size. For each
token, a series of joins finds the deepest matching node by binary search on depth. This works
because a path is in the trie only if all its prefixes are (Waldvogel et al. 1997).

Which matches are *selected* depends on all preceding text, since each suppresses those it overlaps.
However, the only state a chunk needs is how many of its tokens an earlier match covers. Each chunk
therefore computes a small transition table from incoming to outgoing overlap, and a prefix scan
composes these tables. The result equals a sequential scan, but no task processes a whole work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from inkmill.functions.text import TOKEN, section_index, words
from inkmill.operators.lines import number_lines, drop_metadata
from inkmill.operators.ordering import exclusive_prefix_scan, spans
from inkmill.operators.sentiment import SECTION_LINES
from inkmill.operators.sequences import CHUNK_KEY, CHUNK_TOKENS, chunk_tokens
from inkmill.operators.sizing import broadcast_if_small
from inkmill.operators.skew import broadcast_or_salted_join
from inkmill.sources.scratch import materialize


def normalize_phrase_entries(scores: DataFrame) -> DataFrame:
    """Normalize ``word, score`` rows to ``entry, score``, with tokens joined by single spaces.

    For example, ``:-)`` becomes ``: - )``. Scores of duplicate entries are summed, and rows with
    no tokens are dropped.
    """
    entries = scores.groupBy(array_join(words("word", TOKEN), " ").alias("entry"))
    return entries.agg(F.sum("score").alias("score")).filter(col("entry") != "")


def build_token_trie(entries: DataFrame) -> DataFrame:
    """Build a trie with one row per ``entry`` prefix, giving its ``path`` and ``depth``.

    ``reach`` is the maximum depth in the node's subtree. ``longest`` is the length of the longest
    entry that is a prefix of the path, or null if there is none.
    """
    nodes = (
        entries.select("entry", split("entry", " ").alias("tokens"))
        .withColumn("depth", explode(sequence(lit(1), F.size("tokens"))))
        .select(
            "entry",
            _prefix_path("tokens", col("depth")).alias("path"),
            "depth",
            F.size("tokens").alias("reach"),
        )
    )
    terminal_nodes = entries.select(
        col("entry").alias("path"), lit(True).alias("complete")
    )
    prefix_window = Window.partitionBy("entry").orderBy("depth")
    return (
        broadcast_or_salted_join(nodes, terminal_nodes, ["path"], "left")
        .withColumn(
            "longest", F.max(when(col("complete"), col("depth"))).over(prefix_window)
        )
        .groupBy("path", "depth", "longest")
        .agg(F.max("reach").alias("reach"))
    )


def match_phrases(
    lines: DataFrame, entries: DataFrame, size: int = CHUNK_TOKENS
) -> DataFrame:
    """Return one ``work_id, entry`` row per selected match of the distinct ``entries``.

    Matching runs left to right: it selects the longest entry starting at the current token and
    resumes after it. Tokens that start no entry are skipped. Matches can span lines.
    """
    return _matches(lines, entries, size, origin=[])


def locate_phrases(
    lines: DataFrame, entries: DataFrame, size: int = CHUNK_TOKENS
) -> DataFrame:
    """Like ``match_phrases``, but include each match's start position: ``work_id, ord, pos, entry``.

    ``pos`` is the 1-based token position within the line, counting punctuation marks.
    """
    return _matches(lines, entries, size, origin=["ord", "pos"])


def phrase_sentiment(lines: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute the count and ``contribution`` of each scored lexicon ``entry`` per work."""
    entries = materialize(normalize_phrase_entries(scores))
    return contributions(match_phrases(lines, entries), entries)


def contributions(matches: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute ``phrase_sentiment`` from precomputed matches."""
    counts = matches.groupBy("work_id", "entry").agg(count("*").alias("n"))
    contribution = (col("n") * col("score")).alias("contribution")
    return broadcast_or_salted_join(counts, entries, ["entry"]).select(
        "work_id", "entry", "n", contribution
    )


def phrase_sentiment_by_section(
    located_matches: DataFrame,
    entries: DataFrame,
    lines: DataFrame,
    size: int = SECTION_LINES,
) -> DataFrame:
    """Aggregate ``locate_phrases`` output into ``sentiment`` per section of ``size`` lines.

    A match belongs to the section where it starts, and sections with no matches are omitted.
    ``phrases`` counts the multi-token matches, and ``phrase_sentiment`` is their subtotal. Only
    the position columns of ``lines`` are read.
    """
    line_numbers = number_lines(drop_metadata(lines).drop("text"))
    is_phrase = col("entry").contains(" ")
    return (
        broadcast_or_salted_join(located_matches, entries, ["entry"])
        .join(line_numbers, ["work_id", "ord"])
        .groupBy("work_id", section_index("linenumber", size).alias("index"))
        .agg(
            F.sum("score").alias("sentiment"),
            count_if(is_phrase).alias("phrases"),
            zeroifnull(F.sum(when(is_phrase, col("score")))).alias("phrase_sentiment"),
        )
    )


def _matches(
    lines: DataFrame, entries: DataFrame, size: int, origin: Sequence[str]
) -> DataFrame:
    """Return the selected matches, with the requested ``origin`` fields of their first token."""
    trie = materialize(build_token_trie(entries))
    max_depth = trie.agg(F.max("depth")).first()[0] or 1
    chunks = chunk_tokens(lines, 0, max_depth - 1, TOKEN, size)
    entry = _prefix_path("ahead", col("longest")).alias("entry")
    match = struct(
        "place", "longest", *(col("origin")[name].alias(name) for name in origin), entry
    )
    matches = sort_array(collect_list(when(col("longest").isNotNull(), match)))
    chunk_matches = _longest_matches(chunks, trie, max_depth).groupBy(
        *CHUNK_KEY, "length"
    )
    chunk_matches = materialize(chunk_matches.agg(matches.alias("matches")))
    with_overlaps = chunk_matches.join(
        broadcast_if_small(materialize(_find_boundary_overlaps(chunk_matches))),
        CHUNK_KEY,
        "left",
    )
    selected = with_overlaps.select(
        "work_id", inline(_select_non_overlapping_matches(zeroifnull("covered")))
    )
    return selected.drop("place", "longest")


def _longest_matches(chunks: DataFrame, trie: DataFrame, max_depth: int) -> DataFrame:
    """Find the ``longest`` entry at each candidate ``place``, always keeping a chunk's first."""
    start_positions = chunks.select(
        "*", posexplode(F.slice("tokens", 1, col("length"))).alias("place", "path")
    ).select(
        *CHUNK_KEY,
        "length",
        "place",
        "path",
        col("origins")[col("place")].alias("origin"),
        F.slice("tokens", col("place") + 1, max_depth).alias("ahead"),
    )
    candidates = broadcast_or_salted_join(
        start_positions, trie.filter(col("depth") == 1), ["path"], "left"
    )
    candidates = candidates.filter(col("depth").isNotNull() | (col("place") == 0))
    deeper_nodes = trie.filter(col("depth") > 1)
    deeper_nodes = deeper_nodes.select(
        "path", struct("depth", "reach", "longest").alias("node")
    )
    for bit in reversed(range((max_depth - 1).bit_length())):
        probe_depth = col("depth") + (1 << bit)
        in_bounds = probe_depth <= least("reach", F.size("ahead"))
        candidates = candidates.withColumn(
            "path", when(in_bounds, _prefix_path("ahead", probe_depth))
        )
        updates = {
            name: coalesce(f"node.{name}", name)
            for name in ("depth", "reach", "longest")
        }
        candidates = (
            broadcast_or_salted_join(candidates, deeper_nodes, ["path"], "left")
            .withColumns(updates)
            .drop("node")
        )
    return candidates


def _find_boundary_overlaps(chunk_matches: DataFrame) -> DataFrame:
    """Find chunks that start inside a selected match, with the number of tokens ``covered``."""
    chunk_max_length = array_max(col("matches")["longest"])
    work_stats = chunk_matches.groupBy("work_id").agg(
        count("*").alias("rows"), F.max(chunk_max_length).alias("tokens")
    )
    max_rows, max_length = work_stats.agg(F.max("rows"), F.max("tokens")).first()

    def compute_outgoing_overlap(overlap: Column) -> Column:
        next_free = aggregate("matches", overlap, _next_free_position)
        return greatest(next_free - col("length"), lit(0))

    def compose_transitions(earlier: Column, later: Column) -> Column:
        return transform(earlier, lambda overlap: later[overlap])

    transition_table = transform(
        sequence(lit(0), lit((max_length or 1) - 1)), compute_outgoing_overlap
    )
    transitions = chunk_matches.select(*CHUNK_KEY, transition_table.alias("outcomes"))
    order_spans = spans(chunk_matches, ["block", "stretch"])
    transitions = exclusive_prefix_scan(
        transitions,
        ["work_id"],
        order_spans,
        "outcomes",
        compose_transitions,
        max_rows or 0,
    )
    overlaps = transitions.select(
        *CHUNK_KEY, col("outcomes_before")[0].alias("covered")
    )
    return overlaps.filter(col("covered") > 0)


def _next_free_position(free: Column, match: Column) -> Column:
    """Return the first uncovered position after selecting or skipping a match."""
    return when(match.place >= free, match.place + match.longest).otherwise(free)


def _select_non_overlapping_matches(overlap: Column) -> Column:
    def accumulate(acc: Column, match: Column) -> Column:
        next_free = _next_free_position(acc.free, match)
        updated = struct(
            next_free.alias("free"), array_append(acc.taken, match).alias("taken")
        )
        return when(next_free > acc.free, updated).otherwise(acc)

    initial = struct(overlap.alias("free"), F.slice("matches", 1, 0).alias("taken"))
    return aggregate("matches", initial, accumulate, lambda acc: acc.taken)


def _prefix_path(tokens_col: str, depth: Column) -> Column:
    return array_join(F.slice(tokens_col, 1, depth), " ")
