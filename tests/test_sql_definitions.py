"""Check that each query with a SQL definition returns the same columns and rows as that SQL."""

from __future__ import annotations

import pytest

from inkmill.plans.catalog import all_queries, get_sql_definition
from inkmill.session import run_concurrently
from tests import odd_library
from tests.helpers import (
    FORCE_DISTRIBUTED_SETTINGS,
    assert_matches_sql,
    run_sql,
    sample_library_path,
    session_settings,
    table_rows,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]


def compare_all(request, spark, folder: str) -> dict[str, int | Exception]:
    """Compare each selected query with its SQL and return its row count or exception.

    The comparisons run concurrently because each spends most of its time waiting.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def compare(name: str) -> int | Exception:
        query = QUERIES[name]
        try:
            return assert_matches_sql(
                query(spark, folder), folder, get_sql_definition(query)
            )
        except Exception as exc:
            return exc

    return dict(zip(names, run_concurrently(spark, compare, names)))


def unwrap_row_count(result: int | Exception) -> int:
    if isinstance(result, Exception):
        raise result
    return result


@pytest.fixture(scope="module")
def on_samples(request, spark):
    return compare_all(request, spark, sample_library_path("sf0.01"))


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_folder):
    with session_settings(spark, FORCE_DISTRIBUTED_SETTINGS):
        return compare_all(request, spark, odd_folder)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    return compare_all(
        request, spark, odd_library.write(tmp_path_factory.mktemp("empty"), {})
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_library(name, on_samples):
    assert unwrap_row_count(on_samples[name]) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_distributed_execution(name, on_odd_rows):
    assert unwrap_row_count(on_odd_rows[name]) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(name, on_empty_tables):
    assert unwrap_row_count(on_empty_tables[name]) <= 1


@pytest.mark.parametrize(
    "name",
    [
        "word_frequencies",
        "sentiment_word_counts",
        "top_topic_terms",
        "sort_rows",
        "inspect_document",
    ],
)
def test_sorted_results_match_sql_row_order(name, spark, odd_folder):
    query = QUERIES[name]
    expected = table_rows(run_sql(odd_folder, get_sql_definition(query)))
    assert [tuple(row) for row in query(spark, odd_folder).collect()] == expected
