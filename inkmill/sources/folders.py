"""Read directories of plain-text files into the ``book_files`` or ``lexicon_files`` schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_extract,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
)


def read_book_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read UTF-8 files named ``<work_id>-<file_id>.txt``; ``fetched_at`` is their mtime in UTC."""
    pattern = r"/([0-9]+)-([0-9]+)\.txt\z"
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    modified_at = timestamp_add("MICROSECOND", unix_micros("modificationTime"), epoch)
    return _read_files(spark, input_dir, "*.txt").select(
        _extract_filename_part(pattern, 2).cast("bigint").alias("file_id"),
        _extract_filename_part(pattern, 1).cast("bigint").alias("work_id"),
        modified_at.alias("fetched_at"),
        "content",
    )


def read_lexicon_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read UTF-8 files named ``<upload_id>-<kind>.tsv``."""
    pattern = r"/([0-9]+)-(stop|labelled|scored)\.tsv\z"
    return _read_files(spark, input_dir, "*.tsv").select(
        _extract_filename_part(pattern, 1).cast("bigint").alias("upload_id"),
        _extract_filename_part(pattern, 2).alias("kind"),
        "content",
    )


def _read_files(spark: SparkSession, input_dir: str, glob: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).load(input_dir)
    )
    name = concat(lit("/"), substring_index("path", "/", -1)).alias("name")
    content = make_valid_utf8(col("content").cast("string")).alias("content")
    non_empty = files.select(name, "modificationTime", content)
    # Spark lists empty files but returns no rows for them. Add them back as failed deliveries.
    # The listing stays in the JVM, where the scan holds it anyway, and the join reads no content.
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    listing = DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    )
    names = listing.toDF("path").select(name)
    empty = names.join(non_empty, "name", "left_anti").withColumn("content", lit(""))
    return non_empty.unionByName(empty, allowMissingColumns=True)


def _extract_filename_part(pattern: str, group: int) -> Column:
    error_message = concat(lit(f"file name doesn't match {pattern}: "), "name")
    part = when(col("name").rlike(pattern), regexp_extract("name", pattern, group))
    return part.otherwise(raise_error(error_message))
