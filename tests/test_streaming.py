"""Check that streams match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import random
from contextlib import contextmanager
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from inkmill.jobs.ingest import book_tables
from inkmill.plans import streams
from inkmill.sources import outputs
from inkmill.sources.library import Library
from inkmill.streaming import learning, watchers
from inkmill.streaming.lines import chapter_index, daily_sentiment
from inkmill.topics.corpus import Corpus
from inkmill.topics.evaluation import fit_report
from tests import odd_library
from tests.helpers import (
    assert_matches_sql,
    rows,
    run_sql,
    sample_library_path,
    table_rows,
)
from tests.odd_library import START_TIME

WATCHERS = [
    (watchers.watch_word_counts, "book_lines", streams.STREAM_WORD_FREQUENCIES_SQL),
    (watchers.watch_daily_sentiment, "book_lines", streams.STREAM_DAILY_SENTIMENT_SQL),
    (
        watchers.watch_sentiment_sections,
        "book_lines",
        streams.STREAM_SENTIMENT_TRAJECTORY_SQL,
    ),
    (watchers.watch_chapters, "book_lines", streams.STREAM_CHAPTER_INDEX_SQL),
    (watchers.watch_editions, "book_files", streams.STREAM_LATEST_EDITIONS_SQL),
    (watchers.watch_file_topics, "book_files", streams.STREAM_TOPIC_SCORING_SQL),
]


@contextmanager
def stopped_after_next_write():
    """Inject a failure into the running stream right after its next write completes."""
    original_new_release = outputs.new_release

    @contextmanager
    def fail_after_write(*args, **kwargs):
        with original_new_release(*args, **kwargs) as release:
            yield release
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(outputs, "new_release", fail_after_write)
        patch.setattr(learning, "new_release", fail_after_write)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            yield


@pytest.mark.parametrize(
    "watch, table, statement", WATCHERS, ids=[w[0].__name__ for w in WATCHERS]
)
def test_out_of_order_batches_match_sql_after_restart(
    spark, tmp_path, watch, table, statement
):
    tables = odd_library.generate_tables()
    input_rows = tables.pop(table)
    random.Random(1).shuffle(input_rows)
    folder = odd_library.write(tmp_path / "in", tables)
    output = str(tmp_path / "out")
    library = Library(spark, folder)
    first_end = len(input_rows) // 2
    second_end = len(input_rows) - 12

    odd_library.write_table_file(folder, table, input_rows[:first_end])
    assert assert_matches_sql(watch(library, output).catch_up(), folder, statement) > 0
    odd_library.write_table_file(folder, table, input_rows[first_end:second_end])
    with stopped_after_next_write():
        watch(library, output).catch_up()
    odd_library.write_table_file(folder, table, input_rows[second_end:])
    assert_matches_sql(watch(library, output).catch_up(), folder, statement)


@pytest.mark.parametrize(
    "section_lines", [None, 1, 2], ids=["chapters", "ones", "pairs"]
)
def test_all_arrival_orders_of_four_lines_match_sql(spark, tmp_path, section_lines):
    lexicon = [("bad", "negative", "polarity"), ("chapter", "positive", "polarity")]
    folder = odd_library.write(tmp_path / "in", {"sentiment_words": lexicon})
    library = Library(spark, folder)
    output = str(tmp_path / "out")
    if section_lines:
        job = watchers.watch_sentiment_sections(library, output, section_lines)
        statement = streams.STREAM_SENTIMENT_TRAJECTORY_SQL.replace(
            "// 80", f"// {section_lines}"
        )
    else:
        job = watchers.watch_chapters(library, output)
        statement = streams.STREAM_CHAPTER_INDEX_SQL
    texts = product(["Chapter 1", "bad", None], repeat=4)
    arrivals = product(range(3), repeat=4)
    lines = [
        (batch, (work_id, 2048 * i, text, START_TIME))
        for work_id, work in enumerate(product(texts, arrivals))
        for i, (text, batch) in enumerate(zip(*work))
    ]
    for current_batch in range(3):
        new_lines = [line for batch, line in lines if batch == current_batch]
        duplicates = [line for batch, line in lines[::7] if batch < current_batch]
        odd_library.write_table_file(folder, "book_lines", new_lines + duplicates)
        assert_matches_sql(job.catch_up(), folder, statement)


@pytest.mark.parametrize("result", ["chapters", "days"])
def test_long_backlog_triggers_release_compaction(spark, tmp_path, monkeypatch, result):
    monkeypatch.setattr(outputs, "MAX_RELEASES", 2)
    tables = odd_library.generate_tables(seed=3)
    backlog = tables.pop("book_lines")
    folder = odd_library.write(tmp_path / "in", tables)
    output = str(tmp_path / "out")
    for part in range(4):
        odd_library.write_table_file(folder, "book_lines", backlog[part::4])
    library = Library(spark, folder)
    stream_df = library.stream("book_lines", files_per_batch=1)
    if result == "chapters":
        job = chapter_index(stream_df, output)
        statement = streams.STREAM_CHAPTER_INDEX_SQL
    else:
        job = daily_sentiment(stream_df, library.lexicon("polarity"), output)
        statement = streams.STREAM_DAILY_SENTIMENT_SQL
    assert_matches_sql(job.catch_up(), folder, statement)
    releases = outputs.list_releases(spark, f"{output}/{result}")
    assert len(releases) <= 2 and releases[-1].number == 4


def test_late_heading_renumbers_only_subsequent_chapters(spark, tmp_path):
    first = {
        1: "Title",
        10: "Chapter 1",
        20: "Chapter 2",
        21: "a",
        29: None,
        30: "Chapter 3",
    }
    late = {25: "Chapter 2b", 21: "a"}
    for batch in (first, late):
        odd_library.write_table_file(
            tmp_path, "book_lines", [(1, *line, START_TIME) for line in batch.items()]
        )
        stream_df = Library(spark, str(tmp_path)).stream("book_lines")
        chapters = chapter_index(stream_df, str(tmp_path / "out")).catch_up()
    assert rows(chapters.drop("work_id")) == [
        (0, None, 1, 1, 1),
        (1, "Chapter 1", 10, 10, 1),
        (2, "Chapter 2", 20, 21, 2),
        (3, "Chapter 2b", 25, 29, 2),
        (4, "Chapter 3", 30, 30, 1),
    ]
    rewritten = outputs.latest_release(spark, str(tmp_path / "out" / "chapters")).read(
        "rows"
    )
    assert rows(rewritten, "chapter") == [(2,), (3,), (4,)]


def test_section_is_deleted_when_no_sentiment_words_remain(spark, tmp_path):
    lines = [
        (1, 10, "calm", START_TIME),
        (1, 20, "calm", START_TIME),
        (1, 30, "bad", START_TIME),
    ]
    tables = {"book_lines": lines, "sentiment_words": [("bad", "negative", "polarity")]}
    library = Library(spark, odd_library.write(tmp_path / "in", tables))
    job = watchers.watch_sentiment_sections(
        library, str(tmp_path / "out"), section_lines=2
    )
    assert rows(job.catch_up()) == [(1, 1, 20, 1, 0, -1)]
    odd_library.write_table_file(
        library.folder, "book_lines", [(1, 25, None, START_TIME)]
    )
    assert rows(job.catch_up()) == [(1, 2, 30, 1, 0, -1)]


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    tables = {"book_lines": [(1, 1, "", START_TIME)]}
    library = Library(spark, odd_library.write(tmp_path / "in", tables))
    job = watchers.watch_daily_sentiment(library, str(tmp_path / "out"))
    job.catch_up()
    os.utime(
        odd_library.write_table_file(
            library.folder, "book_lines", [(1, 2, "", START_TIME)]
        ),
        (1, 1),
    )
    assert rows(job.catch_up(), "fetch_day", "lines") == [(START_TIME.date(), 2)]


def test_invalid_and_stale_files_do_not_overwrite_latest_edition(spark, tmp_path):
    later = START_TIME.replace(year=2025)
    tables = {"book_files": [(1, 7, later, "new")]}
    library = Library(spark, odd_library.write(tmp_path / "in", tables))
    job = watchers.watch_editions(library, str(tmp_path / "out"))
    job.catch_up()
    odd_library.write_table_file(
        library.folder, "book_files", [(2, 7, START_TIME, "old"), (3, 7, later, "")]
    )
    assert rows(job.catch_up()) == [(7, "new", 1, 1)]
    quarantine = book_tables(spark, job.output)["quarantine"].read()
    assert rows(quarantine, "file_id", "reason") == [(3, "empty")]


def test_model_trains_on_out_of_order_rows_across_restart(spark, tmp_path):
    samples = sample_library_path("sf0.01")
    news = table_rows(run_sql(samples, "FROM news_terms"))
    random.Random(0).shuffle(news)
    library = Library(spark, str(tmp_path))
    output = str(tmp_path / "out")
    first_end, second_end, third_end = (
        len(news) * percent // 100 for percent in (2, 60, 70)
    )

    odd_library.write_table_file(tmp_path, "news_terms", news[:first_end])
    initial_vocab_size = (
        watchers.watch_news_topics(library, output).catch_up().count() // 2
    )
    odd_library.write_table_file(tmp_path, "news_terms", news[first_end:second_end])
    watchers.watch_news_topics(library, output).catch_up()
    early_model = learning.load_current_model(spark, output)
    odd_library.write_table_file(tmp_path, "news_terms", news[second_end:third_end])
    with stopped_after_next_write():
        watchers.watch_news_topics(library, output).catch_up()
    odd_library.write_table_file(tmp_path, "news_terms", news[third_end:])
    watchers.watch_news_topics(library, output).catch_up()
    final_model = learning.load_current_model(spark, output)

    cells = run_sql(samples, f"WITH {streams.sql.CELLS} FROM cells")
    term_totals = {
        term: sum(counts) for term, counts in rows(final_model.counts, "term", "counts")
    }
    assert term_totals == pytest.approx(
        dict(cells.to_pandas().groupby("term").n.sum()), rel=1e-5
    )
    assert len(term_totals) > initial_vocab_size
    corpus = Corpus.from_cells(spark.createDataFrame(cells))
    report = fit_report(final_model, corpus).first()
    assert report.perplexity < 0.72 * report.base_perplexity
    gammas = (
        dict(rows(m.gamma(corpus).where("topic = 1").drop("topic")))
        for m in (early_model, final_model)
    )
    early, final = gammas
    assert sum((early[d] > 0.5) == (final[d] > 0.5) for d in final) > 0.9 * len(final)


@pytest.mark.parametrize(
    "growth, expected",
    [
        (1, list(range(1, 31))),
        (2, [1, 2, 4, 8, 16]),
        (5, [1, 5, 25]),
        (float("inf"), [1]),
    ],
)
def test_growth_factor_controls_refit_schedule(growth, expected):
    assert [
        n for n in range(1, 31) if learning.is_refit_due(n - 1, n, growth)
    ] == expected
