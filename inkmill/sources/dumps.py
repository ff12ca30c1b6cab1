"""Reader for a corpus dump: one text file of any size, in which a marker line starts each work.

Tasks read the file in splits. The first pass aggregates each split into one row, and prefix sums
over those rows give each split's starting byte offset, work and line number. The second pass
numbers the lines from those offsets, so they never need to be sorted or grouped by work.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    left,
    length,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    struct,
    when,
    zeroifnull,
)

from inkmill.operators.ordering import last_before, exclusive_prefix_sums
from inkmill.operators.sizing import broadcast_if_small
from inkmill.session import with_settings
from inkmill.sources.scratch import materialize

DEFAULT_WORK_MARKER = "*** WORK {work_id}"

_BYTE_ORDER_MARK_SIZE = 3


def read_dump(
    spark: SparkSession,
    path: str,
    marker: str = DEFAULT_WORK_MARKER,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read each non-marker line of a UTF-8 file as ``byte_offset, work_id, linenumber, text``.

    A marker is a whole line that matches ``marker``, with a 64-bit integer for ``{work_id}``. Line
    numbers restart at 1 after each marker, and lines before the first have a null ``work_id``.
    Lines end in LF or CRLF; a lone CR is treated as text. A leading byte order mark is skipped and
    invalid UTF-8 becomes U+FFFD, but offsets refer to the raw bytes. The file must be uncompressed.

    ``split_bytes`` limits the bytes read per task and defaults to the session's file split limit.
    """
    raw = _with_fixed_splits(spark, split_bytes).read.text(path, lineSep="\n")
    row_id, work_id = col("place"), col("work_id")
    split_stats = materialize(
        _parse_lines(raw, marker)
        .groupBy("split")
        .agg(
            F.max("file_size").alias("file_size"),
            F.sum("bytes").alias("bytes"),
            count("*").alias("lines"),
            F.max(row_id).alias("last_place"),
            max_by(work_id, when(work_id.isNotNull(), row_id)).alias("work_id"),
            (F.max(row_id) - F.max(when(work_id.isNotNull(), row_id))).alias(
                "lines_of_work"
            ),
        )
    )
    file_size, counted_bytes, last_row_id = split_stats.agg(
        zeroifnull(F.max("file_size")),
        zeroifnull(F.sum("bytes")),
        max_by("last_place", "split"),
    ).first()
    # The reader strips the BOM, and the count includes an LF even for an unterminated last line.
    bom_size = _BYTE_ORDER_MARK_SIZE if file_size > counted_bytes else 0
    if bom_size + counted_bytes - file_size not in (0, 1):
        raise ValueError(f"{path} is not a single, uncompressed text file")
    unterminated_id = last_row_id if bom_size + counted_bytes > file_size else None

    def number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split = None
        for batch in batches:
            split = batch["split"].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(split)) + 1, len(batch)]
            ):
                if split[start] != current_split:
                    current_split = split[start]
                    bytes_read = 0
                    last_line = 0
                    last_work = pa.scalar(None, pa.int64())
                rows = batch[start:end]
                positions = np.arange(1, end - start + 1)
                sizes = rows["bytes"].to_numpy()
                markers = rows["work_id"]
                work_starts = np.where(markers.is_valid(), positions, -last_line)
                line_numbers = positions - np.maximum.accumulate(work_starts)
                work_ids = pc.coalesce(pc.fill_null_forward(markers), last_work)
                offsets = bytes_read + np.cumsum(sizes) - sizes
                yield pa.record_batch(
                    [rows["split"], offsets, work_ids, line_numbers, rows["text"]],
                    ["split", "offset", "work_id", "number", "text"],
                )
                bytes_read = bytes_read + sizes.sum()
                last_line = line_numbers[-1]
                last_work = work_ids[-1]

    lines = _parse_lines(raw, marker, unterminated_id).select(
        "split", "bytes", "work_id", "text"
    )
    schema = "split bigint, offset bigint, work_id bigint, number bigint, text string"
    line_offset = when(col("work_id").isNull(), col("open_lines")).otherwise(0)
    return (
        lines.mapInArrow(number_lines, schema)
        .filter(col("number") > 0)
        .join(
            broadcast_if_small(
                materialize(_compute_split_offsets(split_stats, file_size))
            ),
            "split",
        )
        .select(
            (bom_size + col("bytes_before") + col("offset")).alias("byte_offset"),
            coalesce("work_id", "open_work").alias("work_id"),
            (line_offset + col("number")).alias("linenumber"),
            "text",
        )
    )


def _with_fixed_splits(spark: SparkSession, split_bytes: int | None) -> SparkSession:
    """Return a copy of the session with stable file splits, even if the executor count changes."""
    overrides = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism
    }
    if split_bytes is not None:
        overrides["spark.sql.files.maxPartitionBytes"] = split_bytes
    return with_settings(spark, overrides)


def _parse_lines(
    raw: DataFrame, marker: str, unterminated_id: int | None = None
) -> DataFrame:
    """Parse each line's ``text`` and ``bytes``, and each marker's ``work_id``, in file order."""
    if marker.count("{work_id}") != 1:
        raise ValueError(f"a marker must hold {{work_id}} once: {marker!r}")
    prefix, suffix = marker.split("{work_id}")
    pattern = rf"\A{re.escape(prefix)}(-?[0-9]{{1,19}}){re.escape(suffix)}\z"
    line = make_valid_utf8("value")
    text = col("text")
    has_crlf = line.endswith("\r") & ~col("place").eqNullSafe(lit(unterminated_id))
    work_id = when(text.startswith(prefix), regexp_extract(text, pattern, 1))
    return (
        raw.select(
            col("_metadata.file_block_start").alias("split"),
            "_metadata.file_size",
            monotonically_increasing_id().alias("place"),
            (octet_length("value").cast("bigint") + 1).alias("bytes"),
            "value",
        )
        .withColumn(
            "text", when(has_crlf, left(line, length(line) - 1)).otherwise(line)
        )
        .withColumn("work_id", nullif(work_id, lit("")).try_cast("bigint"))
    )


def _compute_split_offsets(split_stats: DataFrame, file_size: int) -> DataFrame:
    """Return each split's byte offset, the work it starts in and that work's prior line count."""
    order = {"split": file_size}
    group_cols = ["file_size"]
    totals = exclusive_prefix_sums(split_stats, group_cols, order, ["bytes", "lines"])
    marker_line = col("lines_before") + col("lines") - col("lines_of_work")
    marker = when(
        col("work_id").isNotNull(), struct("work_id", marker_line.alias("line"))
    )
    return last_before(
        totals.withColumn("marker", marker), group_cols, order, "marker"
    ).select(
        "split",
        "bytes_before",
        col("marker_before.work_id").alias("open_work"),
        (col("lines_before") - zeroifnull("marker_before.line")).alias("open_lines"),
    )
