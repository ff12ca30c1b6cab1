"""Ingestion jobs for files that need extra parsing: books with boilerplate, and corpus dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from inkmill.operators.editions import failed_files
from inkmill.operators.wrappers import WrapperSettings, label_parts, detect_wrappers
from inkmill.sources.dumps import DEFAULT_WORK_MARKER, read_dump
from inkmill.sources.folders import read_book_folder
from inkmill.sources.library import Library
from inkmill.sources.outputs import Release, new_release


def store_bodies(
    files: DataFrame, output: str, settings: WrapperSettings = WrapperSettings()
) -> Release:
    """Strip boilerplate headers and footers from book files and write the remaining ``lines``.

    Stripped lines go to ``removed`` with their ``part``; ``ord`` numbers a file's lines across both
    tables. ``wrappers`` holds the detected boilerplate, and ``quarantine`` the files with no text.
    """
    with new_release(files.sparkSession, output) as release:
        wrappers = release.write("wrappers", detect_wrappers(files, settings))
        lines = label_parts(files, wrappers, settings)
        is_body = col("part") == "body"
        release.write_all(
            {
                "lines": lines.filter(is_body).drop("part"),
                "removed": lines.filter(~is_body),
                "quarantine": failed_files(files),
            }
        )
    return release


def load_book_bodies(
    library: Library, output: str, files_folder: str | None = None, gap: int = 0
) -> Release:
    """Load books without their headers and footers, which are detected from recurring lines.

    Reads the library's ``book_files``, or the text files in ``files_folder``. ``gap`` is the
    maximum number of consecutive header or footer lines that may differ between books.
    """
    spark = library.spark
    files = (
        read_book_folder(spark, files_folder)
        if files_folder
        else library.table("book_files")
    )
    return store_bodies(files, output, WrapperSettings(gap=gap))


def store_dump(
    spark: SparkSession,
    file: str,
    output: str,
    marker: str = DEFAULT_WORK_MARKER,
    split_bytes: int | None = None,
) -> Release:
    """Write the ``lines`` of a single-file corpus dump; see ``read_dump``."""
    with new_release(spark, output) as release:
        release.write("lines", read_dump(spark, file, marker, split_bytes))
    return release


def load_dump(
    library: Library, output: str, file: str, marker: str = DEFAULT_WORK_MARKER
) -> Release:
    """Load a single-file corpus dump of any size, where each work starts with a ``marker`` line."""
    return store_dump(library.spark, file, output, marker)
