"""Incremental updates to the bucketed corpus for late-arriving lines and new editions.

Only new rows are shuffled, to the buckets of their blocks. They are merged with the existing lines,
which are renumbered and written without a shuffle. Each update writes a complete new release, so
readers always see a single edition of a work and an interrupted job can safely be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmill.jobs.ingest import bucket_lines
from inkmill.operators.editions import split_files_into_lines, select_latest_editions
from inkmill.operators.lines import BLOCK_KEY, annotate_lines, merge_lines, with_blocks
from inkmill.operators.reshape import stack
from inkmill.operators.sizing import broadcast_if_small
from inkmill.operators.skew import broadcast_or_salted_join
from inkmill.sources.bucketed import bucket_count, read_bucketed, write_bucketed
from inkmill.sources.library import Library
from inkmill.sources.outputs import Release, new_release, list_releases
from inkmill.sources.scratch import materialize

EDITIONS_SCHEMA = "work_id bigint, fetched_at timestamp_ntz, file_id bigint"


def add_lines(lines: DataFrame, output: str, buckets: int | None = None) -> Release:
    """Merge ``work_id, ord, text`` rows into the bucketed corpus in ``output``, or create it.

    A line can be inserted anywhere in its work; subsequent line numbers and chapters are updated.
    Lines that are already stored, or whose work has been replaced by an edition, are ignored.
    ``buckets`` applies only when the corpus is created.
    """
    releases = list_releases(lines.sparkSession, output)
    lines = lines.select("work_id", "ord", "text")
    if not releases:
        return bucket_lines(lines, output, buckets)
    editions = _read_editions(releases[-1])
    new_lines = materialize(
        broadcast_or_salted_join(
            lines, editions.select("work_id"), ["work_id"], "left_anti"
        )
    )
    if new_lines.isEmpty():
        return releases[-1]
    return _rewrite_buckets(releases[-1], output, new_lines, editions)


def update_buckets(
    library: Library, output: str, buckets: int | None = None
) -> Release:
    """Update the bucketed corpus in ``output`` to the latest edition of each work.

    The first run initializes it from the library's ``book_lines``. Files are selected as in
    ``update_corpus``, and ``editions`` lists those in use. Nothing is written if no file is newer.
    """
    releases = list_releases(library.spark, output)
    last_release = (
        releases[-1] if releases else bucket_lines(library.lines(), output, buckets)
    )
    editions = _read_editions(last_release)
    files = library.table("book_files")
    fetch_times = library.table("book_lines").groupBy("work_id")
    fetch_times = fetch_times.agg(F.max("fetched_at").alias("fetched_at"))
    new_editions = materialize(
        select_latest_editions(files, _upsert_by_work_id(fetch_times, editions))
    )
    if new_editions.isEmpty():
        return last_release
    new_files = files.join(
        broadcast_if_small(new_editions.select("file_id")), "file_id", "left_semi"
    )
    new_lines = split_files_into_lines(new_files.select("work_id", "content"))
    return _rewrite_buckets(
        last_release,
        output,
        new_lines,
        _upsert_by_work_id(editions, new_editions),
        replaced=new_editions,
    )


def _read_editions(release: Release) -> DataFrame:
    if release.has("editions"):
        return release.read("editions")
    return release.spark.createDataFrame([], EDITIONS_SCHEMA)


def _upsert_by_work_id(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return stack([updates, existing.join(updates, "work_id", "left_anti")])


def _rewrite_buckets(
    last_release: Release,
    output: str,
    new_lines: DataFrame,
    editions: DataFrame,
    replaced: DataFrame | None = None,
) -> Release:
    buckets = bucket_count(last_release, "lines")
    merged = merge_lines(
        read_bucketed(last_release, "lines"), buckets, new_lines, replaced
    )
    lines = with_blocks(annotate_lines(merged))
    with new_release(last_release.spark, output) as release:
        write_bucketed(
            release, "lines", lines, BLOCK_KEY, ["ord"], buckets, in_place=True
        )
        release.write("editions", editions)
    return release
