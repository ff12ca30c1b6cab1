"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            sc.setCheckpointDir(configured_dir or _create_local_temp_dir(sc.master))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_small(df: DataFrame) -> DataFrame:
    """Materialize a small DataFrame as Parquet, so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate, and a join multiplies those of its inputs. If a
    loop joins a table to its own aggregates, the estimate would square each time and overflow.
    """
    path = new_scratch_dir(df.sparkSession, "sums")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _create_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="inkmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
