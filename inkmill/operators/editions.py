"""Ingested book files (``file_id, work_id, fetched_at, content``), each one edition of a work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from inkmill.functions.text import split_lines, strip_byte_order_mark
from inkmill.operators.tokens import explode_with_position


def failed_files(files: DataFrame) -> DataFrame:
    """Return the files with null or empty content, with a failure ``reason``."""
    reason = when(col("content").isNull(), "no content").when(
        col("content") == "", "empty"
    )
    failed = files.filter(col("content").isNull() | (col("content") == ""))
    return failed.withColumn("reason", reason).drop("content")


def split_files_into_lines(files: DataFrame) -> DataFrame:
    """Explode ``content`` into one ``ord, text`` row per line."""
    lines = split_lines(strip_byte_order_mark(col("content")))
    exploded = explode_with_position(files, "content", lines, "text", "ord")
    return exploded.withColumn("ord", col("ord").cast("bigint"))


def select_latest_editions(files: DataFrame, current_editions: DataFrame) -> DataFrame:
    """Return each work's latest non-empty file, if it is newer than the current edition.

    The result and ``current_editions`` both have ``work_id, fetched_at, file_id``. Timestamp ties
    go to the greater ``file_id``, and any file supersedes an edition with the same timestamp and a
    null ``file_id``. File contents are not shuffled.
    """
    edition = struct("fetched_at", "file_id")
    latest = (
        files.filter(col("content") != "")
        .groupBy("work_id")
        .agg(F.max(edition).alias("new"))
    )
    return (
        latest.join(
            current_editions.select("work_id", edition.alias("old")), "work_id", "left"
        )
        .filter(col("old").isNull() | (col("new") > col("old")))
        .select("work_id", "new.*")
    )
