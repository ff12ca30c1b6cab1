"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the input schema. See each operator for how it handles null, empty
and duplicate rows. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, when

from inkmill.llm.exact import drop_exact_duplicates
from inkmill.llm.jaccard import drop_near_duplicates
from inkmill.llm.packing import pack_documents
from inkmill.llm.queries import END_OF_DOCUMENT, read_table, train_toxicity_model
from inkmill.llm.substrings import remove_duplicate_substrings
from inkmill.llm.tokens import BYTE_BPE, get_tokenizer_path
from inkmill.llm.workspace import keep


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir``. Texts with no words are kept."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences. All blank texts count as duplicates."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.75, 5-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 35-word spans, and drop documents whose words are all removed.

    ``n_chars`` is recomputed for modified texts.
    """
    cleaned = remove_duplicate_substrings(
        docs.select("doc_id", "text", struct("*").alias("given"))
    )
    row = col("given").withField("text", col("text"))
    is_unchanged = col("n_removed") == 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("given.n_chars")).otherwise(length)
        )
    filtered = cleaned.filter(is_unchanged | (col("n_removed") < col("n_words")))
    return filtered.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning chunks with their token ids and sequence positions."""
    chunks = pack_documents(docs, get_tokenizer_path(BYTE_BPE), END_OF_DOCUMENT)
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("jaccard_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, persisting each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs
