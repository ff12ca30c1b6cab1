"""Ingestion jobs that load book files, uploaded dictionaries and raw matrices into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from inkmill import views
from inkmill.operators import matrix
from inkmill.operators.dictionaries import parse_lexicon_files
from inkmill.operators.editions import failed_files, split_files_into_lines
from inkmill.operators.lines import BLOCK_KEY, annotate_lines, with_blocks
from inkmill.operators.tokens import tokenize_content_words
from inkmill.session import run_concurrently
from inkmill.sources.bucketed import write_bucketed
from inkmill.sources.folders import read_book_folder, read_lexicon_folder
from inkmill.sources.library import Library
from inkmill.sources.outputs import Release, StoredTable, new_release
from inkmill.sources.scratch import materialize

FILE_LINES_SCHEMA = "file_id bigint, work_id bigint, ord bigint, text string"
FAILED_FILES_SCHEMA = (
    "file_id bigint, work_id bigint, fetched_at timestamp_ntz, reason string"
)

DICTIONARY_SCHEMAS = {
    "stop": "upload_id bigint, line_no bigint, word string",
    "labelled": "upload_id bigint, line_no bigint, word string, sentiment string",
    "scored": "upload_id bigint, line_no bigint, word string, score int",
}
BAD_LINES_SCHEMA = "upload_id bigint, line_no bigint, text string, problem string"


def book_tables(spark: SparkSession, output: str) -> dict[str, StoredTable]:
    """Return the ``lines`` and ``quarantine`` tables that ``load_books`` writes to ``output``."""
    schemas = {"lines": FILE_LINES_SCHEMA, "quarantine": FAILED_FILES_SCHEMA}
    return {
        name: StoredTable(spark, f"{output}/{name}", schema, ["file_id"])
        for name, schema in schemas.items()
    }


def dictionary_tables(spark: SparkSession, output: str) -> dict[str, StoredTable]:
    """Return the per-kind and ``quarantine`` tables that ``load_lexicons`` writes to ``output``."""
    schemas = {**DICTIONARY_SCHEMAS, "quarantine": BAD_LINES_SCHEMA}
    return {
        name: StoredTable(spark, f"{output}/{name}", schema, ["upload_id"])
        for name, schema in schemas.items()
    }


def load_books(
    library: Library, output: str, files_folder: str | None = None
) -> DataFrame:
    """Load book files as lines, quarantine failed files, and return the ``lines`` table.

    Reads the library's ``book_files``, or the text files in ``files_folder``. Reloading a file
    replaces its existing rows in both tables.
    """
    spark = library.spark
    files = (
        read_book_folder(spark, files_folder)
        if files_folder
        else library.table("book_files")
    )
    tables = book_tables(spark, output)
    _replace(
        tables,
        {"lines": split_files_into_lines(files), "quarantine": failed_files(files)},
        files,
    )
    return tables["lines"].read()


def load_lexicons(
    library: Library, output: str, files_folder: str | None = None
) -> DataFrame:
    """Load uploaded dictionaries by kind, quarantine invalid lines, and return a per-line report.

    Reads the library's ``lexicon_files``, or the files in ``files_folder``. Reloading an upload
    replaces its existing rows in all tables.
    """
    if files_folder:
        files = read_lexicon_folder(library.spark, files_folder)
    else:
        files = library.table("lexicon_files")
    lines = materialize(parse_lexicon_files(files))
    valid_lines = lines.filter(col("problem").isNull())
    rows_by_table = {
        kind: valid_lines.filter(col("kind") == kind) for kind in DICTIONARY_SCHEMAS
    }
    # Valid lines of an unknown kind have no target table, so they are quarantined too.
    unknown_kind_error = when(~col("kind").isin(*DICTIONARY_SCHEMAS), "kind")
    flagged_lines = lines.withColumn("problem", coalesce("problem", unknown_kind_error))
    rows_by_table["quarantine"] = flagged_lines.filter(col("problem").isNotNull())
    _replace(dictionary_tables(files.sparkSession, output), rows_by_table, files)
    return lines.select("upload_id", "line_no", "word", "sentiment", "score", "problem")


def load_matrix(library: Library, output: str) -> Release:
    """Write news terms as a sparse ``matrix`` and ``vocabulary``, and quarantine invalid rows."""
    triplets = library.table("news_terms")
    flagged_triplets = triplets.withColumn("reason", matrix.triplet_rejection_reason())
    with new_release(library.spark, output) as release:
        _, vocabulary = release.write_all(
            {
                "quarantine": flagged_triplets.filter(col("reason").isNotNull()),
                "vocabulary": matrix.vocabulary(matrix.filter_valid_triplets(triplets)),
            }
        )
        release.write(
            "matrix",
            matrix.to_sparse_rows(matrix.aggregate_triplets(triplets), vocabulary),
        )
    return release


def bucket_corpus(library: Library, output: str, buckets: int | None = None) -> Release:
    """Write deduplicated, numbered lines to sorted buckets so analyses can avoid shuffling text.

    Bucketing by block rather than by work prevents skew from long works. To use the result, pass
    ``output`` as a library's ``corpus``. Defaults to one bucket per shuffle partition.
    """
    return bucket_lines(library.lines(), output, buckets)


def bucket_lines(lines: DataFrame, output: str, buckets: int | None = None) -> Release:
    """Write any ``work_id, ord, text`` DataFrame as a bucketed corpus; see ``bucket_corpus``."""
    lines = with_blocks(annotate_lines(lines))
    with new_release(lines.sparkSession, output) as release:
        write_bucketed(release, "lines", lines, BLOCK_KEY, ["ord"], buckets)
    return release


def build_token_table(library: Library, output: str) -> Release:
    """Write ``tokens``: each word with its line, chapter and position, excluding stop words."""
    tokens = tokenize_content_words(
        views.annotated_lines(library), library.table("stop_words")
    )
    with new_release(library.spark, output) as release:
        release.write(
            "tokens", tokens.select("work_id", "linenumber", "chapter", "pos", "word")
        )
    return release


def _replace(
    tables: dict[str, StoredTable],
    rows_by_table: dict[str, DataFrame],
    files: DataFrame,
) -> None:
    run_concurrently(
        files.sparkSession,
        lambda name: tables[name].write(rows_by_table[name], files),
        tables,
    )
