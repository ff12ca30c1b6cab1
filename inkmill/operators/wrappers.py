"""Detect boilerplate headers and footers (wrappers) in delivered books from recurring lines.

Lines are compared by *template*: the text with numbers masked and the value of a field such as
``Title: ...`` removed. Scanning inward from either edge of a file, the first line that recurs across
works is the *opener*. A wrapper's *fixed lines* appear near that edge in nearly all files with the
same opener, and almost nowhere else. The wrapper extends to the innermost fixed line and includes
all lines in between. A heading therefore stays in the body however many books share it, as long as
some wrapped books lack it or some unwrapped ones have it.

Detection shuffles only hashes and the few recurring lines. The detected wrappers are then joined
to the files, including new deliveries, without shuffling book text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    create_map,
    element_at,
    explode,
    first,
    get,
    lag,
    lit,
    posexplode,
    regexp_replace,
    reverse,
    row_number,
    size,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from inkmill.functions.text import split_lines, strip_byte_order_mark
from inkmill.operators.joins import null_safe_join
from inkmill.operators.skew import broadcast_or_salted_join
from inkmill.sources.scratch import materialize

SIDES = ("header", "footer")

_WRAPPER_KEY = ["side", "opener"]

# Matches a field: a label of up to three words and a colon (captured), followed by its value.
_FIELD_VALUE_PATTERN = r"(?s)\A(\p{L}++(?: \p{L}++){0,2}+:) .*+"


@dataclass(frozen=True)
class WrapperSettings:
    """Thresholds for wrapper detection.

    A line is recurring if it appears in at least ``min_works`` distinct works. ``agreement`` is the
    minimum fraction that counts as nearly all. A wrapper needs at least ``min_lines`` fixed lines,
    which rules out a lone ``THE END``, and may contain up to ``gap`` consecutive non-recurring
    lines, such as an unlabeled book title.
    """

    min_works: int = 5
    agreement: float = 0.95
    min_lines: int = 2
    gap: int = 0

    def __post_init__(self) -> None:
        if self.min_works < 2 or self.gap < 0 or not 0.5 < self.agreement <= 1:
            raise ValueError(
                "need two works or more, an agreement above half, and a gap from 0"
            )


def line_template(text: Column) -> Column:
    """Normalize a line by dropping field values and masking numbers, which vary by delivery."""
    return regexp_replace(
        regexp_replace(trim(text), _FIELD_VALUE_PATTERN, "$1"), "-?[0-9]++", "#"
    )


def detect_wrappers(
    files: DataFrame, settings: WrapperSettings = WrapperSettings()
) -> DataFrame:
    """Return the fixed lines of all wrappers detected in ``file_id, work_id, content`` rows.

    Each output row has the wrapper's ``side`` and ``opener``, the ``nth`` occurrence of a
    ``template`` from that side, its maximum ``depth`` in non-blank lines, and the number of
    ``works`` containing it. Files in which every line recurs, such as heavily duplicated books, are
    excluded because they give no evidence of where the body begins.
    """
    recurring = materialize(_recurring_lines(files, settings.min_works))
    support = materialize(
        _edge_lines(recurring, settings.gap)
        .groupBy(*_WRAPPER_KEY, "template", "nth")
        .agg(
            F.max("depth").alias("depth"),
            count_distinct("work_id").alias("works"),
            count("*").alias("uses"),
        )
    )
    openers = support.filter("template = opener AND nth = 1").select(
        *_WRAPPER_KEY, col("works").alias("family")
    )
    candidates = null_safe_join(
        support, openers.filter(col("family") >= settings.min_works), _WRAPPER_KEY
    )
    candidates = candidates.filter(col("works") >= settings.agreement * col("family"))

    def filter_by_min_lines(lines: DataFrame) -> DataFrame:
        with_counts = lines.withColumn(
            "lines", count("*").over(Window.partitionBy(*_WRAPPER_KEY))
        )
        return with_counts.filter(col("lines") >= settings.min_lines)

    candidates = filter_by_min_lines(candidates)
    candidate_counts = candidates.groupBy("template").agg(
        F.sum("uses").alias("explained")
    )
    exclusive_templates = candidate_counts.join(
        recurring.groupBy("template").count(), "template"
    ).filter(col("explained") >= settings.agreement * col("count"))
    wrappers = filter_by_min_lines(
        null_safe_join(candidates, exclusive_templates, ["template"], "left_semi")
    )
    return wrappers.select(*_WRAPPER_KEY, "template", "nth", "depth", "works")


def label_parts(
    files: DataFrame, wrappers: DataFrame, settings: WrapperSettings = WrapperSettings()
) -> DataFrame:
    """Label every line as ``header``, ``body`` or ``footer``.

    Returns ``file_id, work_id, ord, text, part`` rows. A file without a known opener is labeled
    entirely as body, and a null or empty file produces no rows.
    """
    files = _with_lines(files)
    for side, scan_order in zip(SIDES, (col("filled"), reverse("filled"))):
        fixed_lines = collect_list(struct("template", "nth")).alias("fixed")
        wrapper = struct(fixed_lines, F.max("depth").alias("depth")).alias("known")
        wrapper_lookup = materialize(
            wrappers.filter(col("side") == side).groupBy("opener").agg(wrapper)
        )
        files = files.withColumns({"inward": scan_order, "wrapper": lit(None)})
        for depth in range(settings.gap + 1):
            files = files.withColumn("opener", _template_at(get("inward", depth)))
            files = broadcast_or_salted_join(files, wrapper_lookup, ["opener"], "left")
            files = files.withColumn("wrapper", coalesce("wrapper", "known")).drop(
                "known"
            )
        # Scan twice the known depth: a new delivery may have more optional lines than any seen so far.
        line_numbers = F.slice("inward", 1, 2 * col("wrapper.depth"))
        edge = transform(
            line_numbers, lambda n: struct(n.alias("ord"), _template_at(n).alias("t"))
        )
        positions = transform("wrapper.fixed", _fixed_line_position)
        boundary = array_max(positions) if side == "header" else array_min(positions)
        files = files.withColumn("edge", edge).withColumn(side, boundary)
    lines = files.select(
        "file_id", "work_id", *SIDES, posexplode("lines").alias("at", "text")
    )
    line_number = col("at").cast("bigint") + 1
    part = when(line_number <= col("header"), "header").when(
        line_number >= col("footer"), "footer"
    )
    return lines.select(
        "file_id",
        "work_id",
        line_number.alias("ord"),
        "text",
        part.otherwise("body").alias("part"),
    )


def _with_lines(files: DataFrame) -> DataFrame:
    """Split each file into ``lines``, with the 1-based numbers of non-blank lines in ``filled``."""
    lines = split_lines(strip_byte_order_mark(col("content"))).alias("lines")
    line_numbers = transform(
        "lines", lambda text, index: when(text.rlike(r"\S"), index + 1)
    )
    return files.select("file_id", "work_id", lines).withColumn(
        "filled", array_compact(line_numbers)
    )


def _template_at(line_number: Column) -> Column:
    return line_template(element_at("lines", line_number))


def _fixed_line_position(fixed: Column) -> Column:
    occurrences = F.filter("edge", lambda line: line.t == fixed.template)
    return get(occurrences, fixed.nth - 1).ord


def _recurring_lines(files: DataFrame, min_works: int) -> DataFrame:
    """Return recurring lines and their positions (``at``), skipping files where every line recurs."""
    exploded = posexplode(
        transform("filled", lambda line_number: element_at("lines", line_number))
    )
    lines = _with_lines(files).select(
        "file_id", "work_id", size("filled").alias("size"), exploded.alias("at", "text")
    )
    lines = lines.withColumn("template", line_template(col("text"))).drop("text")
    lines = lines.withColumn("hash", xxhash64("template"))
    work_counts = lines.groupBy("hash").agg(count_distinct("work_id").alias("works"))
    recurring_hashes = materialize(
        work_counts.filter(col("works") >= min_works).select("hash")
    )
    return (
        broadcast_or_salted_join(lines, recurring_hashes, ["hash"], "left_semi")
        .withColumn("recurring", count("*").over(Window.partitionBy("file_id")))
        .filter(col("recurring") < col("size"))
        .drop("hash", "recurring")
    )


def _edge_lines(recurring: DataFrame, max_gap: int) -> DataFrame:
    """Return the recurring lines from each ``side`` up to the first gap wider than ``max_gap``."""
    header, footer = map(lit, SIDES)
    depth_by_side = create_map(header, col("at") + 1, footer, col("size") - col("at"))
    side_window = Window.partitionBy("file_id", "side").orderBy("depth")
    template_window = Window.partitionBy("file_id", "side", "template").orderBy("depth")
    return (
        recurring.select("*", explode(depth_by_side).alias("side", "depth"))
        .withColumn("skipped", col("depth") - lag("depth", 1, 0).over(side_window) - 1)
        .withColumn("widest", F.max("skipped").over(side_window))
        .withColumn("opener", first("template").over(side_window))
        .filter(col("widest") <= max_gap)
        .withColumn("nth", row_number().over(template_window))
    )
