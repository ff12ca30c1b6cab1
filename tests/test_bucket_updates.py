"""Late-arriving lines and new editions merge into the bucketed corpus without shuffling stored text."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from inkmill import views
from inkmill.jobs.buckets import add_lines, update_buckets
from inkmill.operators.lines import annotate_lines, merge_lines
from inkmill.plans.corpus import ANNOTATE_LINES_SQL
from inkmill.sources.bucketed import read_bucketed
from inkmill.sources.library import SCHEMAS, Library
from inkmill.streaming.watchers import watch_buckets
from tests import odd_library
from tests.helpers import LINES_SCHEMA, assert_matches_sql, rows, shuffled_bytes


def append_rows(library: Library, table_name: str, new_rows: list[tuple]) -> None:
    df = library.spark.createDataFrame(new_rows, SCHEMAS[table_name]).coalesce(1)
    df.write.parquet(f"{library.folder}/{table_name}.parquet", mode="append")


def january_date(day: int) -> datetime:
    return datetime(2024, 1, day)


def test_new_editions_replace_works_and_late_lines_renumber_other_works(
    spark, tmp_path
):
    library = Library(spark, str(tmp_path))
    output_path = f"{tmp_path}/corpus"
    bucketed_library = replace(library, corpus=output_path)
    append_rows(
        library,
        "book_lines",
        [(work_id, n, "old", january_date(5)) for work_id in (1, 2) for n in (7, 9000)],
    )
    files = [
        (1, 1, january_date(6), "Title\nChapter 1\n"),
        (2, 2, january_date(4), "stale"),
        (3, 3, january_date(1), "new"),
    ]
    append_rows(
        library,
        "book_files",
        [*files, (4, 2, january_date(9), ""), (5, 2, january_date(9), None)],
    )
    first_release = update_buckets(library, output_path, buckets=3)
    assert update_buckets(library, output_path) == first_release
    assert (
        add_lines(
            spark.createDataFrame([(1, 8, "of the old edition")], LINES_SCHEMA),
            output_path,
        )
        == first_release
    )

    late_lines = [
        (2, -5000, "CHAPTER I"),
        (2, 8, None),
        (2, 7, "old"),
        (1, 3, "of the old edition"),
    ]
    add_lines(spark.createDataFrame(late_lines * 2, LINES_SCHEMA), output_path)
    append_rows(
        library,
        "book_files",
        [(6, 3, january_date(2), "newer"), (7, 1, january_date(5), "older")],
    )
    last_release = update_buckets(library, output_path)
    assert rows(last_release.read("editions"), "work_id", "file_id") == [(1, 1), (3, 6)]
    assert rows(views.annotated_lines(bucketed_library)) == [
        (1, 1, "Title", 1, 0),
        (1, 2, "Chapter 1", 2, 1),
        (2, -5000, "CHAPTER I", 1, 1),
        (2, 7, "old", 2, 1),
        (2, 8, None, 3, 1),
        (2, 9000, "old", 4, 1),
        (3, 1, "newer", 1, 0),
    ]


def test_merge_avoids_shuffling_stored_text_and_writes_one_file_per_bucket(
    spark, tmp_path, at_both_sizes
):
    text_expr = "repeat(md5(string(id)), 4) AS text"
    lines_df = spark.range(100_000).selectExpr(
        "id % 3 AS work_id", "id AS ord", text_expr
    )
    stored_df = read_bucketed(add_lines(lines_df, str(tmp_path), buckets=5), "lines")
    incoming_df = spark.createDataFrame(
        [(n % 4, -5000 * n - 1, "late") for n in range(40)], LINES_SCHEMA
    )
    merged_df = annotate_lines(
        merge_lines(stored_df, 5, incoming_df, incoming_df.filter("work_id = 2"))
    )
    assert shuffled_bytes(merged_df) < 0.01 * shuffled_bytes(annotate_lines(lines_df))
    assert merged_df.count() == 66_667 + 40
    assert (
        len(
            list(
                Path(add_lines(incoming_df, str(tmp_path)).folder).glob(
                    "lines/*.parquet"
                )
            )
        )
        == 5
    )


def test_stream_matches_batch_result_after_micro_batch_replay(spark, tmp_path):
    library = Library(spark, str(tmp_path))
    lines = odd_library.generate_tables()["book_lines"]
    random.Random(0).shuffle(lines)
    for part in range(3):
        append_rows(library, "book_lines", lines[part::3])
    job = watch_buckets(library, f"{tmp_path}/corpus", buckets=4, files_per_batch=1)

    def fail_after_second_batch(batch_df, batch_id: int) -> None:
        job.apply(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped by the test")

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        replace(job, apply=fail_after_second_batch).catch_up()
    assert assert_matches_sql(job.catch_up(), library.folder, ANNOTATE_LINES_SQL) > 0
