"""Tests for atomic output commits and incremental writes to stored tables."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from inkmill.operators import joins
from inkmill.sources import outputs, scratch
from inkmill.sources.outputs import (
    StoredTable,
    latest_release,
    new_release,
    list_releases,
)
from tests.helpers import sort_rows, rows

SCHEMA = "key bigint, value bigint"


def create_key_value_df(spark, pairs):
    keys, values = ([pair[index] for pair in pairs] for index in (0, 1))
    columns = {"key": pa.array(keys, pa.int64()), "value": pa.array(values, pa.int64())}
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def test_uncommitted_release_is_not_visible(spark, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        latest_release(spark, output_dir)
    with new_release(spark, output_dir) as release:
        release.write("numbers", spark.range(1))
    with pytest.raises(KeyboardInterrupt), new_release(spark, output_dir) as release:
        release.write("numbers", spark.range(2))
        raise KeyboardInterrupt
    assert latest_release(spark, output_dir).read("numbers").count() == 1
    with new_release(spark, output_dir) as release:
        release.write("numbers", spark.range(3))
    assert latest_release(spark, output_dir).read("numbers").count() == 3


def test_write_preserves_unrelated_files_in_output_dir(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("mine")
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"])
    for value in (1, 2):
        table.write(create_key_value_df(spark, [(1, value)]))
    assert rows(table.read()) == [(1, 2)] and notes_path.read_text() == "mine"


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.write(create_key_value_df(spark, [(1, 1)]))
    failing_df = spark.range(4, numPartitions=4).select(
        col("id").alias("key"), (6 / (col("id") - 3)).alias("value")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.write(failing_df)
    assert rows(table.read()) == [(1, 1)]


def test_replayed_write_is_skipped(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    applied = [
        table.write(create_key_value_df(spark, [(1, number)]), number=number)
        for number in (0, 0, 4, 4, 3)
    ]
    assert applied == [True, False, True, False, False]
    assert rows(table.read()) == [(1, 0), (1, 4)]


@pytest.mark.parametrize("key", [["key"], []], ids=["replacing", "appending"])
def test_incremental_writes_match_in_memory_reference(
    spark, tmp_path, monkeypatch, key
):
    monkeypatch.setattr(outputs, "MAX_RELEASES", 3)
    rng = random.Random(5)
    key_values = [None, 1, 2, 3, 4]
    table = StoredTable(spark, str(tmp_path), SCHEMA, key)
    snapshots = [
        [(rng.choice([*key_values, 9]), rng.getrandbits(60)) for _ in range(3000)]
    ]
    table.write(create_key_value_df(spark, snapshots[0]))
    for step in range(9):
        new_rows = [(rng.choice(key_values), step) for _ in range(rng.randint(0, 3))]
        deletes = [(rng.choice(key_values), 0)] if key else []
        table.write(
            create_key_value_df(spark, new_rows),
            create_key_value_df(spark, deletes) if key else None,
        )
        replaced_keys = {k for k, _ in new_rows + deletes} if key else set()
        snapshots.append(
            [row for row in snapshots[-1] if row[0] not in replaced_keys] + new_rows
        )
        assert rows(table.read()) == sort_rows(snapshots[-1])
    assert rows(table.read(as_of=4)) == sort_rows(snapshots[4])
    active_releases = list_releases(spark, str(tmp_path))
    assert len(active_releases) <= 3
    assert (
        active_releases[0].number == 0
    ), "the large first write should not have been rewritten"


def test_read_matching_pushes_down_key_filters(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.write(
        create_key_value_df(spark, [(1, -5), (1, 1), (2, 2), (3, 3), (3, 9), (4, 4)])
    )
    keys_df = create_key_value_df(
        spark, [(1, -1), (3, 12), (3, 9), (4, None), (None, 0)]
    )
    assert rows(table.read_matching(keys_df, "key")) == [
        (1, -5),
        (1, 1),
        (3, 3),
        (3, 9),
        (4, 4),
    ]
    assert rows(table.read_matching(keys_df, "key", since="value")) == [
        (1, 1),
        (3, 9),
        (4, 4),
    ]
    assert table.read_matching(keys_df.limit(0), "key").isEmpty()
    monkeypatch.setattr(joins, "MAX_FILTER_RANGES", 1)
    assert rows(table.read_matching(keys_df, "key", "value")) == [
        (1, -5),
        (1, 1),
        (3, 9),
        (4, 4),
    ]
    monkeypatch.setattr(joins, "MAX_FILTER_VALUES", 1)
    assert table.read_matching(keys_df, "key").count() == 6


def fake_cluster_session(configured_dir):
    """Return a stub cluster session whose SparkContext has no checkpoint directory set yet."""
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=spark_context, conf={scratch.CHECKPOINT_SETTING: configured_dir}
    )


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        scratch.get_checkpoint_dir(fake_cluster_session("hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(fake_cluster_session(None))
