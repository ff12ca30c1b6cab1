"""Tests for batch job outputs, idempotency and recovery from interruption."""

from __future__ import annotations

import os
from datetime import UTC

import pytest

from inkmill import cli
from inkmill.jobs import editions, ingest
from inkmill.jobs.sentiment_study import study_sentiment
from inkmill.jobs.vocabulary_study import study_vocabularies
from inkmill.plans import frequency, sentiment, upkeep
from inkmill.sources.folders import read_book_folder
from inkmill.sources.library import Library
from inkmill.sources.outputs import Release, latest_release, list_releases
from tests import odd_library
from tests.helpers import assert_matches_sql, rows, sample_library_path
from tests.odd_library import START_TIME

LATER_TIME = START_TIME.replace(year=2025)


def inject_failure_before_commit(patch, table_name: str) -> None:
    """Interrupt a job after it writes the given table's files but before it commits."""
    original_write = Release.write

    def failing_write(release, name, df):
        result = original_write(release, name, df)
        if name == table_name:
            raise KeyboardInterrupt
        return result

    patch.setattr(Release, "write", failing_write)


def test_vocabulary_study_recovers_after_interruption(spark, tmp_path):
    library = Library(spark, sample_library_path("sf0.01"))
    output_dir = str(tmp_path)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_failure_before_commit(patch, "word_counts")
        study_vocabularies(library, output_dir, frequency.BASELINE_AUTHOR)
    assert not list_releases(spark, output_dir)
    study_vocabularies(library, output_dir, frequency.BASELINE_AUTHOR)
    counts_sql = f"SELECT author, word, n FROM ({frequency.AUTHOR_WORD_SHARES_SQL})"
    expected_sql = {
        "word_counts": counts_sql,
        "frequent_words": f"""
            SELECT word, n, row_number() OVER (ORDER BY n, word) AS level FROM ({counts_sql})
            WHERE author = '{frequency.BASELINE_AUTHOR}' AND n > 600""",
        "frequency_gaps": frequency.FREQUENCY_GAPS_SQL,
        "correlations": frequency.AUTHOR_CORRELATION_SQL,
    }
    release = latest_release(spark, output_dir)
    for name, query in expected_sql.items():
        assert assert_matches_sql(release.read(name), library.folder, query) > 0


def test_unknown_baseline_author_has_no_shared_words(spark, odd_folder, tmp_path):
    release = study_vocabularies(Library(spark, odd_folder), str(tmp_path), "Nobody")
    assert release.read("frequency_gaps").isEmpty()
    assert set(rows(release.read("correlations"), "n", "r")) == {(0, None)}


def test_sentiment_study_writes_all_tables(spark, odd_folder, tmp_path):
    release = study_sentiment(
        Library(spark, odd_folder), str(tmp_path), section_lines=7
    )
    expected_sql = {
        "sections": sentiment.COMPARE_LEXICONS_SQL.replace("// 80", "// 7"),
        "joy_words": sentiment.EMOTION_WORDS_SQL,
        "top_words": sentiment.TOP_SENTIMENT_WORDS_SQL,
        "word_cloud": frequency.CLOUD_WEIGHTS_SQL,
        "comparison_cloud": sentiment.COMPARISON_WEIGHTS_SQL,
        "most_negative_chapters": sentiment.MOST_NEGATIVE_CHAPTER_SQL,
    }
    for name, query in expected_sql.items():
        assert assert_matches_sql(release.read(name), odd_folder, query) > 0


def test_load_books_is_idempotent(spark, odd_folder, tmp_path):
    for _ in range(2):
        lines_df = ingest.load_books(Library(spark, odd_folder), str(tmp_path))
    assert_matches_sql(lines_df, odd_folder, upkeep.CORPUS_INGEST_SQL)
    quarantine_df = ingest.book_tables(spark, str(tmp_path))["quarantine"].read()
    assert rows(quarantine_df, "file_id", "reason") == [
        (0, "no content"),
        (1, "empty"),
        (91, "empty"),
    ]


def test_loads_books_from_folder(spark, tmp_path):
    input_dir = tmp_path / "new books"
    input_dir.mkdir()
    # The invalid UTF-8 byte in the last file is synthetic test data.
    files = {
        "7-1.txt": b"\xef\xbb\xbfOne\r\n\r\nTwo\r\n",
        "7-2.txt": b"",
        "8-3.txt": b"a\xffb",
    }
    for name, content in {**files, "notes.md": b"ignored"}.items():
        (input_dir / name).write_bytes(content)
    os.utime(input_dir / "7-1.txt", (0, START_TIME.replace(tzinfo=UTC).timestamp()))
    assert rows(read_book_folder(spark, str(input_dir)), "file_id", "fetched_at")[
        0
    ] == (1, START_TIME)
    output_dir = str(tmp_path / "out")
    assert rows(
        ingest.load_books(Library(spark, "unused"), output_dir, str(input_dir))
    ) == [
        (1, 7, 1, "One"),
        (1, 7, 2, ""),
        (1, 7, 3, "Two"),
        (3, 8, 1, "a\N{REPLACEMENT CHARACTER}b"),
    ]
    quarantine_df = ingest.book_tables(spark, output_dir)["quarantine"].read()
    assert rows(quarantine_df, "file_id", "reason") == [(2, "empty")]


def test_invalid_book_filename_raises(spark, tmp_path):
    (tmp_path / "novel.txt").write_text("text")
    with pytest.raises(Exception, match="novel.txt"):
        read_book_folder(spark, str(tmp_path)).collect()


def test_reloading_lexicon_upload_replaces_its_rows(spark, tmp_path):
    def ingest_files(dir_name, files):
        input_dir = tmp_path / dir_name
        input_dir.mkdir()
        for file_name, content in files.items():
            (input_dir / file_name).write_text(content)
        ingest.load_lexicons(
            Library(spark, "unused"), str(tmp_path / "out"), str(input_dir)
        )
        tables = ingest.dictionary_tables(spark, str(tmp_path / "out"))
        return {kind: rows(table.read()) for kind, table in tables.items()}

    initial_files = {
        "1-stop.tsv": "# mine\nThe",
        "2-scored.tsv": "good\t9\nbad\t-2",
        "3-labelled.tsv": "a\tJoy",
    }
    assert ingest_files("first", initial_files) == {
        "stop": [(1, 2, "the")],
        "labelled": [(3, 1, "a", "joy")],
        "scored": [(2, 2, "bad", -2)],
        "quarantine": [(2, 1, "good\t9", "score")],
    }
    assert ingest_files("second", {"1-stop.tsv": "", "2-scored.tsv": "good\t+3"}) == {
        "stop": [],
        "labelled": [(3, 1, "a", "joy")],
        "scored": [(2, 1, "good", 3)],
        "quarantine": [],
    }


def test_load_matrix_quarantines_invalid_rows(spark, odd_folder, tmp_path):
    release = ingest.load_matrix(Library(spark, odd_folder), str(tmp_path))
    quarantine_df = release.read("quarantine")
    invalid_rows_sql = "FROM news_terms WHERE term IS NULL OR n IS NULL OR n < 1"
    assert_matches_sql(quarantine_df.drop("reason"), odd_folder, invalid_rows_sql)
    assert set(rows(quarantine_df, "reason")) == {
        ("no term",),
        ("no count",),
        ("count below 1",),
    }


@pytest.fixture
def two_works(spark, tmp_path):
    """A library with a newer incoming edition for work 1 and a stale one for work 2."""
    tables = {
        "book_lines": [
            (1, 5, "old words", START_TIME),
            (1, 6, "old", START_TIME),
            (2, 1, "kept", LATER_TIME),
        ],
        "book_files": [(10, 1, START_TIME, "new words"), (11, 2, START_TIME, "stale")],
    }
    return Library(spark, odd_library.write(tmp_path / "in", tables))


def test_edition_merge_is_atomic_and_idempotent(spark, two_works, tmp_path):
    output_dir = str(tmp_path / "out")
    corpus = editions.corpus_table(spark, output_dir)
    corpus.start(two_works.table("book_lines"))
    original_rows = rows(corpus.read())
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_failure_before_commit(patch, "rows")
        editions.update_corpus(two_works, output_dir)
    assert rows(corpus.read()) == original_rows
    for _ in range(2):
        merged_df = editions.update_corpus(two_works, output_dir)
        assert rows(merged_df) == [(1, 1, "new words", 10), (2, 1, "kept", None)]
    assert len(list_releases(spark, output_dir)) == 2


def test_only_changed_works_are_recounted(spark, two_works, tmp_path):
    output_dir = str(tmp_path / "out")
    changes_df = editions.update_word_counts(two_works, output_dir)
    assert rows(changes_df) == [
        ("kept", 1, 1),
        ("new", 0, 1),
        ("old", 2, 0),
        ("words", 1, 1),
    ]
    assert set(rows(latest_release(spark, output_dir).read("rows"), "work_id")) == {
        (1,)
    }
    rerun_df = editions.update_word_counts(two_works, output_dir)
    assert rows(rerun_df) == [("kept", 1, 1), ("new", 1, 1), ("words", 1, 1)]


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Return a function that runs the CLI in the shared Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_cli_lists_runs_and_saves_queries(spark, command, two_works, tmp_path):
    assert "word_frequencies" in command("list")
    assert "kept" in command("query", "word_frequencies", two_works.folder)
    save_args = (
        "query",
        "word_frequencies",
        two_works.folder,
        "--output",
        tmp_path / "words",
    )
    command(*save_args, "--format", "csv")
    assert spark.read.csv(str(tmp_path / "words"), header=True).first() == ("old", "2")
    with pytest.raises(Exception, match="already exists"):
        command(*save_args)


def test_cli_runs_batch_and_streaming_jobs(spark, command, two_works, tmp_path):
    release_dir = command(
        "build-token-table", two_works.folder, tmp_path / "tokens"
    ).strip()
    assert spark.read.parquet(f"{release_dir}/tokens").count() == 4
    command(
        "watch-sentiment-sections",
        two_works.folder,
        tmp_path / "live",
        "--section-lines",
        1,
    )
    assert latest_release(spark, f"{tmp_path}/live/sections").read("rows").count() == 3
