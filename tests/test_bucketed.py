"""The bucketed corpus gives the same results as the unbucketed one without shuffling text."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from inkmill import cli, views
from inkmill.functions.text import PREFIXED_HEADING
from inkmill.jobs.ingest import bucket_corpus
from inkmill.operators import lines, passages, sentiment
from inkmill.sources.library import Library
from inkmill.sources.outputs import latest_release
from tests import odd_library
from tests.helpers import assert_same_rows, final_plan, rows, shuffled_types

ANALYSES = {
    "annotated lines": views.annotated_lines,
    "other chapters": lambda library: lines.annotate_lines(
        library.lines(), PREFIXED_HEADING
    ),
    "segment counts": lambda library: passages.count_segments(library.lines()),
    "trajectory": lambda library: sentiment.sentiment_trajectory(
        *_tokens_and_lexicon(library)
    ),
    "darkest": lambda library: sentiment.most_negative_chapters(
        *_tokens_and_lexicon(library)
    ),
}


def _tokens_and_lexicon(library: Library) -> tuple:
    return views.annotated_tokens(library), views.polarity(library)


@pytest.fixture(scope="module")
def bucketed(spark, odd_folder, tmp_path_factory):
    """Write a bucketed corpus to a path with special characters and open it in a new session."""
    output_path = str(tmp_path_factory.mktemp("bucketed") / "reader's copy")
    bucket_corpus(Library(spark, odd_folder), output_path, buckets=5)
    return Library(spark.newSession(), odd_folder, output_path)


@pytest.mark.parametrize("name", ANALYSES)
def test_results_match_unbucketed_corpus_without_shuffling_text(bucketed, name):
    bucketed_df, unbucketed_df = map(
        ANALYSES[name], (bucketed, replace(bucketed, corpus=None))
    )
    assert_same_rows(rows(bucketed_df), rows(unbucketed_df))
    assert "binary" in shuffled_types(unbucketed_df)
    # The only shuffled strings are the lexicon's words, which are aggregated before the broadcast.
    lexicon_types = {"string"} if name in ("trajectory", "darkest") else set()
    assert shuffled_types(bucketed_df) <= {
        "int",
        "bigint",
        "double",
        "boolean",
        *lexicon_types,
    }
    assert final_plan(bucketed_df).count("Exchange hashpartitioning(word") == len(
        lexicon_types
    )


def test_large_work_spans_all_buckets_with_one_sorted_file_each(spark, tmp_path):
    lines_df = spark.range(400_000).selectExpr(
        "7L AS work_id", "-id AS ord", "'x' AS text"
    )
    lines_df.write.parquet(f"{tmp_path}/book_lines.parquet")
    release = bucket_corpus(Library(spark, str(tmp_path)), f"{tmp_path}/output")
    files = Path(release.folder, "lines").glob("*.parquet")
    buckets = [pq.read_table(file)["linenumber"].to_pylist() for file in files]
    assert len(buckets) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert all(
        line_numbers == sorted(line_numbers) and len(line_numbers) < 100_000
        for line_numbers in buckets
    )
    assert sorted(sum(buckets, [])) == list(range(1, 400_001))
    assert [
        table for table in spark.catalog.listTables() if not table.isTemporary
    ] == []


def test_empty_corpus_can_be_written_and_read(spark, tmp_path):
    library = Library(spark, odd_library.write(tmp_path, {}))
    bucket_corpus(library, f"{tmp_path}/output")
    assert (
        rows(views.annotated_tokens(replace(library, corpus=f"{tmp_path}/output")))
        == []
    )


@pytest.mark.parametrize(
    "job, table",
    [("build-token-table", "tokens"), ("study-uploaded-lexicons", "shelves")],
)
def test_jobs_accept_bucketed_corpus(
    spark, bucketed, tmp_path, monkeypatch, job, table
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    outputs = []
    for options in ([], ["--corpus", bucketed.corpus]):
        cli.main([job, bucketed.folder, str(tmp_path), *options])
        outputs.append(rows(latest_release(spark, str(tmp_path)).read(table)))
    assert_same_rows(*outputs)
