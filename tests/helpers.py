"""Helpers for comparing Spark results with plain Python values and DuckDB results."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from inkmill.operators import sizing

LINES_SCHEMA = "work_id bigint, ord bigint, text string"

WORD_PATTERN = r"[\p{L}\p{M}\p{N}_]+(?:['’][\p{L}\p{M}\p{N}_]+)*"

# Disable small-table optimizations so that tests exercise the distributed code paths.
FORCE_DISTRIBUTED_SETTINGS = {
    sizing.BROADCAST_SETTING: "-1",
    sizing.SINGLE_TASK_SETTING: "-1",
    sizing.MODEL_BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def sample_library_path(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing floats last since they may differ slightly."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0,) if v is None else (1,) if isinstance(v, float) else (2, v) for v in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(tuples, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    _assert_same_lists(sort_rows(actual), sort_rows(expected))


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against a library's tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def table_rows(table: pa.Table) -> list[tuple]:
    """Return an Arrow table's rows as tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> int:
    """Assert that ``df`` matches a DuckDB query's schema and rows, and return the row count."""
    actual, expected = df.toArrow(), run_sql(data_dir, query)
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    actual, expected = _sort_table(actual), _sort_table(expected)
    if not all(
        got.equals(wanted) for got, wanted in zip(actual.columns, expected.columns)
    ):
        _assert_same_lists(table_rows(actual), table_rows(expected))
    return len(actual)


def final_plan(df: DataFrame) -> str:
    """Run a query and describe its executed plan. Reused exchanges are listed once."""
    descriptions = []
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        for node_type, node in _iter_plan_operators(df):
            descriptions.append(node.simpleString(100))
            if "Aggregate" in node_type:
                descriptions.append(node.resultExpressions().mkString(", "))
    return "\n".join(descriptions)


def shuffled_types(df: DataFrame) -> set[str]:
    """Run a query and return the data types of all shuffled columns."""
    shuffles = (
        node
        for node_type, node in _iter_plan_operators(df)
        if node_type == "ShuffleExchangeExec"
    )
    return {
        f.dataType().catalogString()
        for node in shuffles
        for f in node.schema().fields()
    }


def shuffled_bytes(df: DataFrame) -> int:
    """Run a query and return the total size of the shuffled data in bytes."""
    shuffles = (
        node
        for node_type, node in _iter_plan_operators(df)
        if node_type == "ShuffleExchangeExec"
    )
    return sum(node.metrics().apply("dataSize").value() for node in shuffles)


def partition_row_counts(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [n for _, n in df.groupBy(spark_partition_id()).count().collect()]


def group_lines_by_work(
    lines: Iterable[tuple],
) -> dict[int, list[tuple[int, str | None]]]:
    """Group rows starting with ``work_id, ord, text`` into sorted, distinct lines per work."""
    works = defaultdict(list)
    for work_id, position, text in sorted({line[:3] for line in lines}):
        works[work_id].append((position, text))
    return works


def sample_lines(scale: str) -> list[tuple]:
    """Return the ``work_id, ord, text`` rows of the sample corpus."""
    return table_rows(
        run_sql(sample_library_path(scale), "SELECT work_id, ord, text FROM book_lines")
    )


def reference_tokenize(text: str | None, pattern: str = WORD_PATTERN) -> list[str]:
    """Tokenize text into lowercase words."""
    return regex.findall(pattern, (text or "").lower())


def _iter_plan_operators(df: DataFrame) -> Iterator[tuple[str, object]]:
    df.toArrow()
    stack = [df._jdf.queryExecution().executedPlan()]
    seen_exchanges = set()
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif "QueryStage" in node_type:
            stack.append(node.plan())
        elif node_type.startswith("Reused"):
            stack.append(node.child())
        elif node.id() not in seen_exchanges:
            if "Exchange" in node_type:
                seen_exchanges.add(node.id())
            yield node_type, node
            for subplans in (node.children(), node.subqueries()):
                stack += [subplans.apply(index) for index in range(subplans.size())]


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_lists(actual: list[tuple], expected: list[tuple]) -> None:
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            got,
            wanted,
        )
    assert len(actual) == len(expected), (len(actual), len(expected))


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-12)
    return got == wanted
