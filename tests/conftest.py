"""Shared pytest fixtures: a Spark session and small synthetic tables."""

from __future__ import annotations

import pytest

from inkmill import build_session
from tests import odd_library
from tests.helpers import FORCE_DISTRIBUTED_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Tests run thousands of tiny tasks, so favour startup time over peak throughput.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.buffer.pageSize": "2m",
            "spark.default.parallelism": "2",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def nothing_is_small(spark):
    """Disable small-table optimizations to exercise the distributed code paths."""
    with session_settings(spark, FORCE_DISTRIBUTED_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def at_both_sizes(request, spark):
    """Run a test with and without small-table optimizations."""
    with session_settings(
        spark, FORCE_DISTRIBUTED_SETTINGS if request.param == "large" else {}
    ):
        yield


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    """Write a small library containing nulls, duplicates, ties and edge-case text."""
    return odd_library.write(
        tmp_path_factory.mktemp("odd"), odd_library.generate_tables()
    )


@pytest.fixture(scope="session")
def two_books(spark):
    """Two books: A's last line is a false-positive heading, and B's third a false negative."""
    books = {
        "A": [
            "A Sad Tale, 1811",
            "",
            "CHAPTER I",
            "Miss Grey was happy, happy and good.",
            "The storm was _very_ bad.",
            "Chapter 2",
            "Don't fear the well-known storm.",
            "chapter closed in fear",
        ],
        "B": [
            "Chapter 1",
            "Good friends love the sea.",
            "Chapter One",
            "CHAPTER II",
            "Bad sea.",
            "CHAPTER III",
            "Sad sea.",
        ],
    }
    lines = [
        (book, pos, text)
        for book in books
        for pos, text in enumerate(books[book], start=1)
    ]
    return spark.createDataFrame(lines[::-1], "work_id string, ord bigint, text string")


@pytest.fixture(scope="session")
def stop_words(spark):
    entries = [
        (word, "tiny") for word in ("a", "and", "the", "was", "in", "very", "the", None)
    ]
    return spark.createDataFrame(entries, "word string, lexicon string")
