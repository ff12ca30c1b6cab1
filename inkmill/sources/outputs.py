"""Versioned Parquet outputs with atomic commits.

Each write goes to a new numbered directory and is committed by creating a marker file in it. An
interrupted job therefore exposes no partial output, even on an object store, where directory
renames aren't atomic. Nothing is overwritten or deleted. Each output supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from inkmill.operators.joins import null_safe_join, build_pushdown_filter
from inkmill.operators.sizing import broadcast_if_small
from inkmill.session import run_concurrently

MARKER = "_COMMITTED"
_RELEASE_NAME = re.compile(r"(?P<number>\d{10})-from-(?P<first>\d+)-[0-9a-f]{32}")

# Once a table has this many releases, the recent ones are compacted into its next write.
MAX_RELEASES = 16


@dataclass(frozen=True)
class Release:
    """One versioned directory of an output, covering writes ``first`` through ``number``."""

    spark: SparkSession
    folder: str
    number: int
    first: int

    def read(self, name: str) -> DataFrame:
        """Read a table from this release."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def has(self, name: str) -> bool:
        """Return whether this release contains the table."""
        filesystem, path = hadoop_path(self.spark, f"{self.folder}/{name}")
        return filesystem.exists(path)

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Write a table and read it back, so that downstream steps don't recompute it."""
        table.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(table.schema).parquet(f"{self.folder}/{name}")

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write independent tables concurrently."""
        return run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )


def list_releases(
    spark: SparkSession, output: str, as_of: int | None = None
) -> list[Release]:
    """List an output's committed releases, oldest first, excluding superseded ones."""
    filesystem, root = hadoop_path(spark, output)
    if not filesystem.exists(root):
        return []
    names = [status.getPath().getName() for status in filesystem.listStatus(root)]
    releases = []
    for match in filter(
        None, map(_RELEASE_NAME.fullmatch, sorted(names, reverse=True))
    ):
        number = int(match["number"])
        first = int(match["first"])
        in_range = as_of is None or number <= as_of
        if in_range and filesystem.exists(root.suffix(f"/{match.string}/{MARKER}")):
            releases.append(Release(spark, f"{output}/{match.string}", number, first))
            as_of = first - 1
    return releases[::-1]


def latest_release(spark: SparkSession, output: str) -> Release:
    """Return the latest committed release of an output."""
    releases = list_releases(spark, output)
    if not releases:
        raise FileNotFoundError(f"no job has finished writing to {output}")
    return releases[-1]


@contextmanager
def new_release(
    spark: SparkSession, output: str, number: int | None = None, first: int = 0
) -> Iterator[Release]:
    """Open the next release of an output and commit it if the ``with`` block succeeds."""
    if number is None:
        number = _next_release_number(list_releases(spark, output))
    release_dir = f"{output}/{number:010d}-from-{first}-{uuid.uuid4().hex}"
    release = Release(spark, release_dir, number, first)
    yield release
    filesystem, marker = hadoop_path(spark, f"{release.folder}/{MARKER}")
    filesystem.create(marker, False).close()


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table whose write cost is proportional to the size of each change.

    A write is an upsert that replaces all rows of each ``key`` in it. Without a key, writes append.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str] = ()

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot after write number ``as_of``."""
        return self._visible(list_releases(self.spark, self.folder, as_of), "true")

    def read_matching(
        self, keys: DataFrame, column: str, since: str | None = None
    ) -> DataFrame:
        """Read a superset of the rows that match ``keys`` on a key ``column``.

        See ``build_pushdown_filter``.
        """
        releases = list_releases(self.spark, self.folder)
        return self._visible(
            releases, build_pushdown_filter(keys, column, since) if releases else "true"
        )

    def write(
        self, rows: DataFrame, clear: DataFrame | None = None, number: int | None = None
    ) -> bool:
        """Apply one change atomically and return whether it was applied.

        Existing rows for the keys in ``clear`` are deleted even if no new rows replace them. A
        write whose ``number`` the table has already reached is skipped, so replays are idempotent.
        """
        releases = list_releases(self.spark, self.folder)
        if number is None:
            number = _next_release_number(releases)
        elif number < _next_release_number(releases):
            return False
        fields = StructType.fromDDL(self.schema)
        rows = rows.select(*(col(field.name).cast(field.dataType) for field in fields))
        delta = rows.withColumn("_cleared", lit(False))
        if clear is not None and releases:
            tombstones = clear.select(*self.key, lit(True).alias("_cleared"))
            delta = delta.unionByName(tombstones, allowMissingColumns=True)
        delta = delta.withColumn("_write", lit(number).cast("bigint"))
        first = number
        if len(releases) >= MAX_RELEASES:
            to_compact = _select_releases_to_compact(releases)
            existing = self._latest(to_compact)
            if self.key:
                existing = null_safe_join(
                    existing, delta.select(*self.key).distinct(), self.key, "left_anti"
                )
            delta = existing.unionByName(delta)
            first = to_compact[0].first
        with new_release(self.spark, self.folder, number, first) as release:
            release.write("rows", delta)
        return True

    def _visible(self, releases: Sequence[Release], condition: str) -> DataFrame:
        if not releases:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return (
            self._latest(releases, condition)
            .filter(~col("_cleared"))
            .drop("_write", "_cleared")
        )

    def _latest(
        self, releases: Sequence[Release], condition: str = "true"
    ) -> DataFrame:
        """Return each key's latest rows, scanning the oldest (often largest) release only once."""
        rows = self._scan(releases).filter(condition)
        if not self.key or len(releases) == 1:
            return rows
        deltas = self._scan(releases[1:]).filter(condition)
        latest_writes = deltas.groupBy(*self.key).agg(F.max("_write").alias("_last"))
        rows = null_safe_join(rows, broadcast_if_small(latest_writes), self.key, "left")
        return rows.filter(coalesce("_last", "_write") == col("_write")).drop("_last")

    def _scan(self, releases: Sequence[Release]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _cleared boolean, _write bigint"
        )
        return reader.parquet(*(f"{release.folder}/rows" for release in releases))


def _next_release_number(releases: Sequence[Release]) -> int:
    return releases[-1].number + 1 if releases else 0


def _select_releases_to_compact(releases: Sequence[Release]) -> Sequence[Release]:
    """Select releases starting at the oldest one that is no larger than all later ones combined.

    At least the last two are always selected. This limits write amplification: a large release is
    rewritten only when that would double its size, not on every compaction.
    """
    paths = (hadoop_path(release.spark, release.folder) for release in releases)
    sizes = [
        filesystem.getContentSummary(path).getLength() for filesystem, path in paths
    ]
    candidates = (
        index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
    )
    return releases[next(candidates, -2) :]


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
