"""Bucketed, sorted tables that can be grouped and joined without a shuffle.

Spark stores a table's bucket spec in the catalog, not in its files. This module writes the spec
alongside the data instead, and registers a catalog entry only while writing or opening the table.
Any session can therefore read the table from its path alone, without a metastore.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from inkmill.sources.outputs import Release, hadoop_path


def write_bucketed(
    release: Release,
    name: str,
    df: DataFrame,
    bucket_cols: Sequence[str],
    sort_cols: Sequence[str],
    num_buckets: int | None = None,
    in_place: bool = False,
) -> None:
    """Write a DataFrame that was last shuffled by ``bucket_cols`` as one sorted file per bucket.

    The default is one bucket per shuffle partition, which needs no repartition. ``in_place`` also
    skips the repartition, for input that was read from the same number of buckets.
    """
    conf = release.spark.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    if num_buckets is None:
        num_buckets = min(
            num_partitions, int(conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
    if num_buckets != num_partitions and not in_place:
        df = df.repartition(num_buckets, *bucket_cols)
    writer = df.write.bucketBy(num_buckets, *bucket_cols).sortBy(
        *bucket_cols, *sort_cols
    )
    with _temporary_table_name(release.spark) as temp_table:
        writer.saveAsTable(temp_table, "parquet", path=_qualified_path(release, name))
    layout = {
        "buckets": num_buckets,
        "key": [*bucket_cols],
        "order": [*bucket_cols, *sort_cols],
    }
    layout = {**layout, "columns": df.schema.toNullable().toDDL()}
    values = (lit(value).alias(field) for field, value in layout.items())
    release.write(
        f"{name}_layout", release.spark.range(1, numPartitions=1).select(*values)
    )


def read_bucketed(release: Release, name: str) -> DataFrame:
    """Read a table written by ``write_bucketed``, exposing its bucket spec to the planner."""
    layout = release.read(f"{name}_layout").first()
    bucket_cols, sort_cols = (
        ", ".join(f"`{column}`" for column in layout[field])
        for field in ("key", "order")
    )
    location = _qualified_path(release, name).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(release.spark) as temp_table:
        release.spark.sql(f"""CREATE TABLE {temp_table} ({layout.columns}) USING parquet
            CLUSTERED BY ({bucket_cols}) SORTED BY ({sort_cols}) INTO {layout.buckets:d} BUCKETS
            LOCATION '{location}'""")
        return release.spark.table(temp_table)


def bucket_count(release: Release, name: str) -> int:
    """Return the number of buckets in a table written by ``write_bucketed``."""
    return release.read(f"{name}_layout").first().buckets


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop it on exit, leaving its files intact."""
    table_name = f"inkmill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _qualified_path(release: Release, name: str) -> str:
    """Return a table's qualified path; the catalog resolves relative paths under its warehouse."""
    filesystem, path = hadoop_path(release.spark, f"{release.folder}/{name}")
    return filesystem.makeQualified(path).toString()
