"""Document-term matrices.

The long format, ``cells``, has one ``document, term, n`` row per non-zero entry. The sparse format
has one ``document, term_ids, counts`` row per document, plus a vocabulary mapping ids to terms.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    desc,
    from_json,
    inline,
    length,
    lit,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import StructField, StructType

from inkmill.functions.keys import document_key
from inkmill.operators.ordering import number_rows
from inkmill.operators.reshape import collect_sorted_arrays
from inkmill.operators.sizing import broadcast_if_small
from inkmill.operators.skew import broadcast_or_salted_join
from inkmill.sources.scratch import materialize


def triplet_rejection_reason() -> Column:
    """Return the reason a raw ``document, term, n`` row is invalid, or null if it is valid."""
    return (
        when(col("term").isNull(), "no term")
        .when(col("n").isNull(), "no count")
        .when(col("n") < 1, "count below 1")
    )


def filter_valid_triplets(triplets: DataFrame) -> DataFrame:
    """Keep rows with no ``triplet_rejection_reason``, using a filter that can be pushed down."""
    return triplets.filter(col("term").isNotNull() & (col("n") >= 1))


def aggregate_triplets(triplets: DataFrame) -> DataFrame:
    """Build cells from raw triplets, dropping invalid rows and summing duplicate pairs."""
    return (
        filter_valid_triplets(triplets)
        .groupBy("document", "term")
        .agg(F.sum("n").alias("n"))
    )


def chapter_cells(tokens: DataFrame) -> DataFrame:
    """Build cells from ``title, chapter, word`` tokens, treating each chapter as a document."""
    counts = tokens.groupBy("title", "chapter", "word").agg(count("*").alias("n"))
    document = document_key("title", "chapter").alias("document")
    return counts.select(document, col("word").alias("term"), "n")


def term_usage(cells: DataFrame) -> DataFrame:
    """Return each term's document frequency (``documents``) and total count (``n``)."""
    return cells.groupBy("term").agg(
        count("*").alias("documents"), F.sum("n").alias("n")
    )


def assign_term_ids(terms: DataFrame) -> DataFrame:
    """Assign a 1-based ``term_id`` in code point order. Terms must be unique."""
    return number_rows(terms, ["term"], "term_id").select("term_id", *terms.columns)


def vocabulary(cells: DataFrame) -> DataFrame:
    """Return ``term_id, term`` for every term in a matrix."""
    return assign_term_ids(cells.select("term").distinct())


def pruned_vocabulary(
    cells: DataFrame, min_documents: int = 5, max_terms: int = 5000
) -> DataFrame:
    """Build a vocabulary of the most frequent terms found in at least ``min_documents`` documents."""
    eligible_terms = term_usage(cells).filter(col("documents") >= min_documents)
    return assign_term_ids(
        eligible_terms.orderBy(desc("n"), "term").limit(max_terms).select("term")
    )


def index_cells(cells: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add ``term_id`` to each cell, dropping out-of-vocabulary terms."""
    indexed = broadcast_or_salted_join(cells, vocab.select("term", "term_id"), ["term"])
    return indexed.select("document", "term_id", "term", "n")


def to_sparse_rows(cells: DataFrame, vocab: DataFrame) -> DataFrame:
    """Convert a matrix to sparse format, with ``vocabulary_size`` on every row."""
    array_cols = {"term_ids": "term_id", "counts": "n"}
    sparse_rows = collect_sorted_arrays(
        index_cells(cells, vocab), ["document"], array_cols
    )
    return sparse_rows.withColumn("vocabulary_size", vocab.agg(count("*")).scalar())


def sparse_rows_to_cells(sparse_rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """Convert a sparse matrix to long format."""
    entries = sparse_rows.select("document", inline(arrays_zip("term_ids", "counts")))
    entries = entries.toDF("document", "term_id", "n")
    with_terms = broadcast_or_salted_join(
        entries, vocab.select("term_id", "term"), ["term_id"]
    )
    return with_terms.select("document", "term", "n")


def to_feature_vectors(sparse_rows: DataFrame) -> DataFrame:
    """Convert sparse rows to ``document, features`` for MLlib, mapping term id 1 to index 0."""
    vector = struct(
        lit(0).alias("type"),
        col("vocabulary_size").cast("int").alias("size"),
        transform("term_ids", lambda term_id: term_id - 1).alias("indices"),
        col("counts").alias("values"),
    )
    # A JSON round trip is the only built-in way to create a sparse vector without a Python UDF.
    schema = StructType([StructField("features", VectorUDT())])
    parsed = from_json(to_json(struct(vector.alias("features"))), schema)
    return sparse_rows.select("document", parsed["features"].alias("features"))


def summarize_matrix(cells: DataFrame) -> DataFrame:
    """Return a single row with the matrix's shape, sparsity and maximum term length."""
    stats = cells.agg(
        count_distinct("document").alias("documents"),
        count_distinct("term").alias("terms"),
        count("*").alias("cells"),
        F.max(length("term")).alias("longest_term"),
    )
    # Use decimals so that sparsity is still reported when documents * terms overflows 64 bits.
    total_cells = col("documents").cast("decimal(19)") * col("terms").cast(
        "decimal(18)"
    )
    empty_cells = total_cells - col("cells")
    return stats.select(
        "documents",
        "terms",
        "cells",
        empty_cells.try_cast("bigint").alias("empty_cells"),
        try_divide(empty_cells.cast("double"), total_cells.cast("double")).alias(
            "sparsity"
        ),
        "longest_term",
    )


def inspect_document(triplets: DataFrame, document: int | str) -> DataFrame:
    """Return one document's terms by descending count, with statistics from the full raw matrix.

    The document filter is pushed down to the scan, and only rows for its terms are shuffled.
    """
    valid_triplets = filter_valid_triplets(triplets)
    doc_counts = materialize(
        aggregate_triplets(valid_triplets.filter(col("document") == document)).drop(
            "document"
        )
    )
    matching_triplets = valid_triplets.join(
        broadcast_if_small(doc_counts.select("term")), "term", "left_semi"
    )
    term_stats = term_usage(aggregate_triplets(matching_triplets)).withColumnRenamed(
        "n", "overall"
    )
    share = (col("n") / doc_counts.agg(F.sum("n")).scalar()).alias("share")
    overall_share = (col("overall") / valid_triplets.agg(F.sum("n")).scalar()).alias(
        "overall_share"
    )
    comparison = doc_counts.join(term_stats, "term").select(
        "term", "n", share, "documents", overall_share
    )
    return comparison.orderBy(desc("n"), "term")
