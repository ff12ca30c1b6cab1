"""Operators for unordered line tables: ``work_id, ord, text`` plus any metadata columns.

``ord`` is an integer that orders a work's lines. Rows with the same ``work_id`` and ``ord`` are
duplicates. Operators first pack lines into *blocks* of adjacent ``ord`` values. This single
shuffle deduplicates the lines, restores reading order and distributes even the longest work across
the cluster. Any other data is joined onto the blocks, so the text is not shuffled again.

A table bucketed by block already has a ``block`` column and is packed without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from inkmill.functions.text import (
    CHAPTER_DELIMITER,
    NUMBERED_HEADING,
    PREFIXED_HEADING,
    is_heading,
)
from inkmill.operators.joins import null_safe_join, build_pushdown_filter
from inkmill.operators.ordering import spans, exclusive_prefix_sums
from inkmill.operators.reshape import stack
from inkmill.operators.sizing import fits_broadcast, fits_one_task

# A block spans 2**12 values of ``ord``, so it holds at most 4,096 lines.
BLOCK_BITS = 12
BLOCK_KEY = ["work_id", "block"]


def with_blocks(lines: DataFrame) -> DataFrame:
    """Add the ``block`` column if it is not already present."""
    block = coalesce(shiftright("ord", BLOCK_BITS), lit(0))
    return lines if "block" in lines.columns else lines.withColumn("block", block)


def drop_metadata(lines: DataFrame) -> DataFrame:
    """Select only the block key, ``ord`` and ``text`` columns."""
    return with_blocks(lines).select(*BLOCK_KEY, "ord", "text")


def pack_lines(lines: DataFrame) -> DataFrame:
    """Return one row per ``work_id, block`` with its distinct ``lines`` in an unsorted array.

    Duplicates are removed both before and after the shuffle, however many there are.
    """
    payload_cols = [
        column for column in lines.columns if column not in (*BLOCK_KEY, "ord")
    ]
    return (
        with_blocks(lines.filter(col("work_id").isNotNull()))
        .groupBy(*BLOCK_KEY)
        .agg(collect_set(struct("ord", *payload_cols)).alias("lines"))
    )


def block_order_spans(
    lines: DataFrame, columns: Sequence[str] = ("block",)
) -> dict[str, int]:
    """Return the spans of the block ordering columns, for ``exclusive_prefix_sums``.

    Large tables require a scan of their keys. Small tables need no tiers, so their spans are 0.
    """
    if fits_one_task(lines):
        return dict.fromkeys(columns, 0)
    return spans(with_blocks(lines), columns)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Remove duplicate lines."""
    return pack_lines(lines).select("work_id", inline("lines"))


def join_catalog(lines: DataFrame, catalog: DataFrame, how: str = "inner") -> DataFrame:
    """Deduplicate lines and join them to ``catalog``, which must have one row per work.

    Unmatched lines are dropped, or kept with null catalog columns if ``how`` is ``"left"``.
    """
    return _join_catalog_blocks(lines, catalog, how).select(
        *catalog.columns, inline("lines")
    )


def select_works(
    lines: DataFrame, selected_works: DataFrame, attach: Sequence[str] = ()
) -> DataFrame:
    """Return the deduplicated lines whose ``work_id`` is in ``selected_works``.

    ``attach`` lists columns to add from ``selected_works``. Each must have one value per work.
    """
    works = selected_works.select("work_id", *attach).distinct()
    return join_catalog(
        lines.filter(build_pushdown_filter(selected_works, "work_id")), works
    )


def merge_lines(
    existing: DataFrame,
    num_buckets: int,
    incoming: DataFrame,
    replaced_works: DataFrame | None = None,
) -> DataFrame:
    """Merge ``incoming`` lines into ``existing``, a table bucketed by block into ``num_buckets``.

    Existing lines whose ``work_id`` is in ``replaced_works`` are dropped first. Only incoming lines
    are shuffled, so the result can still be packed without a shuffle. It may contain duplicates.
    """
    old_blocks, new_blocks = (
        pack_lines(drop_metadata(lines)) for lines in (existing, incoming)
    )
    retained_keys = old_blocks.select(*BLOCK_KEY, lit(True).alias("kept"))
    if replaced_works is not None:
        retained_keys = null_safe_join(
            retained_keys, replaced_works, ["work_id"], "left_anti"
        )
    # A union or full outer join would lose the bucketing, so left join from the set of all block keys.
    all_keys = stack([retained_keys, new_blocks.select(*BLOCK_KEY)]).repartition(
        num_buckets, *BLOCK_KEY
    )
    line_arrays = array(when(col("kept"), col("old")), col("new"))
    return (
        all_keys.groupBy(*BLOCK_KEY)
        .agg(F.max("kept").alias("kept"))
        .join(old_blocks.withColumnRenamed("lines", "old"), BLOCK_KEY, "left")
        .join(new_blocks.withColumnRenamed("lines", "new"), BLOCK_KEY, "left")
        .select(*BLOCK_KEY, inline(flatten(array_compact(line_arrays))))
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and add a per-work ``linenumber``. Blank and null lines are numbered too."""
    return _unpack_and_number_lines(
        pack_lines(lines), ["work_id"], block_order_spans(lines), heading=None
    )


def annotate_lines(lines: DataFrame, heading: str = NUMBERED_HEADING) -> DataFrame:
    """Deduplicate lines and add a per-work ``linenumber`` and ``chapter``.

    A heading belongs to the chapter it starts, and front matter is chapter 0.
    """
    return _unpack_and_number_lines(
        pack_lines(lines), ["work_id"], block_order_spans(lines), heading
    )


def assign_title_chapters(
    lines: DataFrame, titles: DataFrame, heading: str = PREFIXED_HEADING
) -> DataFrame:
    """Add each line's ``title`` and its ``chapter`` within that title, dropping front matter.

    ``titles`` has ``work_id, title``. Works with the same title are treated as consecutive volumes
    of one book, ordered by their integer ids.
    """
    blocks = _join_catalog_blocks(
        lines, titles.filter(col("title").isNotNull()), "inner"
    )
    numbered = _unpack_and_number_lines(
        blocks, ["title"], block_order_spans(lines, BLOCK_KEY), heading
    )
    return numbered.filter(col("chapter") > 0).drop("linenumber")


def audit_corpus(lines: DataFrame, works: DataFrame) -> DataFrame:
    """Reconcile the corpus with the catalog, counting lines, duplicates, nulls and blanks per work."""
    line_flags = lines.select(
        "work_id",
        "ord",
        col("text").isNull().alias("unreadable"),
        col("text").rlike(r"\A[ \t]*+\z").alias("blank"),
    )
    occurrence_counts = line_flags.groupBy(*line_flags.columns).agg(
        count("*").alias("copies")
    )
    catalog_rows = works.select("work_id", "title", lit(True).alias("listed"))
    return (
        occurrence_counts.unionByName(catalog_rows, allowMissingColumns=True)
        .groupBy("work_id")
        .agg(
            F.max("title").alias("title"),
            (count("listed") > 0).alias("listed"),
            count("copies").alias("lines"),
            zeroifnull(F.sum(col("copies") - 1)).alias("repeats"),
            count_if("unreadable").alias("null_lines"),
            count_if("blank").alias("blank_lines"),
        )
    )


def compare_chapter_rules(lines: DataFrame) -> DataFrame:
    """Count each work's chapters under the three rules, and flag whether the counts ``agree``."""
    matches = lines.select(
        "work_id",
        "ord",
        is_heading("text", NUMBERED_HEADING).cast("int").alias("numbered"),
        is_heading("text", PREFIXED_HEADING).cast("int").alias("prefixed"),
        zeroifnull(regexp_count("text", lit(CHAPTER_DELIMITER))).alias("anywhere"),
    )
    rules = ["numbered", "prefixed", "anywhere"]
    # Null out ``ord`` on unmatched lines so they collapse to one row per work and task before the shuffle.
    deduplicated = matches.withColumn(
        "ord", when(greatest(*rules) > 0, col("ord"))
    ).distinct()
    totals = deduplicated.groupBy("work_id").agg(
        *(F.sum(rule).alias(rule) for rule in rules)
    )
    return totals.withColumn("agree", least(*rules) == greatest(*rules))


def _join_catalog_blocks(lines: DataFrame, catalog: DataFrame, how: str) -> DataFrame:
    if fits_broadcast(catalog):
        if how == "inner":
            lines = lines.join(broadcast(catalog), "work_id", "left_semi")
        return pack_lines(lines).join(broadcast(catalog), "work_id", how)
    # Replicate each catalog row per block to avoid shuffling all of a work's text to one task.
    blocks = pack_lines(lines)
    catalog_by_block = null_safe_join(blocks.select(*BLOCK_KEY), catalog, ["work_id"])
    return blocks.join(catalog_by_block.hint("shuffle_hash"), BLOCK_KEY, how)


def _unpack_and_number_lines(
    blocks: DataFrame,
    by: Sequence[str],
    order_spans: Mapping[str, int],
    heading: str | None,
) -> DataFrame:
    """Explode blocks and number each group's lines, and its chapters if ``heading`` is given."""
    count_exprs = {"_lines": size("lines")}
    if heading:
        count_exprs["_headings"] = size(
            F.filter("lines", lambda line: is_heading(line.text, heading))
        )
    block_counts = blocks.withColumns(count_exprs).select(
        *by, *order_spans, *count_exprs
    )
    offset_cols = [f"{name}_before" for name in count_exprs]
    offsets = exclusive_prefix_sums(
        block_counts, by, order_spans, list(count_exprs)
    ).select(*BLOCK_KEY, *offset_cols)
    numbered = (
        blocks.join(offsets.hint("shuffle_hash"), BLOCK_KEY)
        .select("*", posexplode(sort_array("lines")).alias("_place", "_line"))
        .drop("lines")
        .select("*", "_line.*")
        .withColumn("linenumber", col("_lines_before") + col("_place") + 1)
    )
    if heading:
        running_window = Window.partitionBy(*BLOCK_KEY).orderBy("_place")
        running_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        heading_count = count_if(is_heading("text", heading)).over(running_window)
        numbered = numbered.withColumn(
            "chapter", col("_headings_before") + heading_count
        )
    return numbered.drop("block", "_place", "_line", *offset_cols)
