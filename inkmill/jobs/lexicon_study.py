"""Evaluate every uploaded lexicon against the corpus."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from inkmill.operators.dictionaries import parse_lexicon_files
from inkmill.operators.joins import null_safe_join
from inkmill.operators.lines import join_catalog
from inkmill.operators.sizing import broadcast_if_small
from inkmill.operators.tokens import sum_partial_counts, partial_word_counts
from inkmill.sources.folders import read_lexicon_folder
from inkmill.sources.library import Library
from inkmill.sources.outputs import Release, new_release
from inkmill.sources.scratch import materialize


def study_uploaded_lexicons(
    library: Library, output: str, files_folder: str | None = None
) -> Release:
    """Write coverage and total sentiment per uploaded lexicon and shelf to ``shelves``.

    Lexicons are read from ``files_folder`` if given, otherwise from the library. They are joined
    to aggregated word counts, so the corpus is scanned once regardless of the number of lexicons.
    """
    if files_folder:
        lexicon_files = read_lexicon_folder(library.spark, files_folder)
    else:
        lexicon_files = library.table("lexicon_files")
    label = col("sentiment")
    score = coalesce(
        "score", (label == "positive").cast("int") - (label == "negative").cast("int")
    )
    entries = (
        parse_lexicon_files(lexicon_files)
        .dropna(subset="word")
        .groupBy("upload_id", "word")
    )
    entries = entries.agg(F.sum(score).alias("value"))

    shelf_lines = join_catalog(library.lines(), library.catalog("shelf"), "left")
    counts = materialize(
        sum_partial_counts(partial_word_counts(shelf_lines, ["shelf"]), ["shelf"])
    )
    totals = broadcast_if_small(counts.groupBy("shelf").agg(F.sum("n").alias("total")))
    match_stats = (
        null_safe_join(entries, broadcast_if_small(counts), ["word"])
        .groupBy("upload_id", "shelf")
        .agg(
            F.sum("n").alias("matched"),
            F.sum(col("n") * col("value")).alias("sentiment"),
        )
    )
    coverage = (col("matched") / col("total")).alias("coverage")
    shelf_stats = null_safe_join(match_stats, totals, ["shelf"])
    shelf_stats = shelf_stats.select(
        "upload_id", "shelf", "matched", coverage, "sentiment"
    )
    with new_release(library.spark, output) as release:
        release.write("shelves", shelf_stats)
    return release
