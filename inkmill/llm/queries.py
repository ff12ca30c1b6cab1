"""Predefined queries that each apply one operator to a full table in a data folder.

Texts and ids are reduced to digests, so that results are small and can be compared between runs.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    translate,
    trim,
    when,
)

from inkmill.llm import (
    archives,
    bpe,
    embeddings,
    exact,
    jaccard,
    lexical,
    manifest,
    neighbours,
    packing,
    substrings,
    urls,
)
from inkmill.llm.tokens import BYTE_BPE, WORD_BPE, get_tokenizer_path
from inkmill.llm.toxicity import ToxicityModel, fit_toxicity
from inkmill.operators.sizing import repartition_if_few_splits
from inkmill.sources.scratch import new_scratch_dir

# Token id appended to every packed document.
END_OF_DOCUMENT = 1

URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for testing."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on ``documents`` and ``labels``, excluding the held-out labels."""
    train_labels_df = read_table(spark, folder, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, folder, "documents"), train_labels_df)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    docs_df = read_table(spark, folder, "documents")
    chunks_df = packing.pack_documents(
        docs_df, get_tokenizer_path(BYTE_BPE), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored_df = train_toxicity_model(spark, folder).score(_read_texts(spark, folder))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    decoded_df = bpe.round_trip(
        _read_texts(spark, folder), get_tokenizer_path(WORD_BPE)
    )
    return decoded_df.select("doc_id", "round_trip.*").select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in duplicate 35-word spans and hash the remaining text."""
    docs_df = read_table(spark, folder, "documents").select("doc_id", "text")
    deduped_df = substrings.remove_duplicate_substrings(docs_df)
    text = coalesce("text", lit(""))
    normalized_text = trim(regexp_replace(text, r"[\x09-\x0D]\s*| \s+", " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that differ at most in whitespace and pick one to keep per group."""
    return exact.find_exact_duplicates(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to its path template.

    A page inherits the labels of the document whose id is the last number in its URL before the
    query string. It is labelled ``bad`` if that document is toxic or low quality.
    """
    pages_df = read_table(spark, folder, "pages").select("page_id", "url")
    url_doc_id = regexp_extract("url", r"^[^?#]*/(\d+)", 1).try_cast("bigint")
    is_bad = ((col("quality") == 0) | (col("toxic") == 1)).alias("bad")
    labelled_df = pages_df.withColumn("doc_id", url_doc_id).join(
        read_table(spark, folder, "labels").select("doc_id", is_bad), "doc_id", "left"
    )
    return urls.classify_urls(
        pages_df, urls.learn_templates(labelled_df), URL_RULES
    ).drop("url")


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to web archives, with duplicate payloads as revisit records, and read them back.

    ``error`` is null unless a record was corrupted during the round trip.
    """
    pages_df = read_table(spark, folder, "pages")
    packages = archives.write_packages(pages_df, new_scratch_dir(spark, "archives"))
    records_df = archives.resolve_revisits(
        archives.read_records(archives.locate_records(packages))
    )
    return records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of near-duplicates (75% Jaccard similarity on 5-word shingles)."""
    return jaccard.jaccard_components(read_table(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's match count at cosine similarity 0.95, its group and the one to keep."""
    return embeddings.find_embedding_duplicates(read_table(spark, folder, "embeddings"))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's Merkle manifest entry and whether its inclusion proof verifies.

    To demonstrate tamper detection, 20% of the documents are lowercased before verification.
    """
    lowercase_text = translate("text", ascii_uppercase, ascii_lowercase)
    text_to_verify = when(is_held_out(), lowercase_text).otherwise(col("text"))
    docs_df = read_table(spark, folder, "documents").select(
        *manifest.FIELDS, text_to_verify.alias("shown")
    )
    fields = ["shown" if name == "text" else name for name in manifest.FIELDS]
    tampered_leaf = when(col("shown") != col("text"), manifest.leaf_digest(fields))
    entries_df = manifest.build_manifest(docs_df, carry=tampered_leaf).entries
    return entries_df.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.proof_digest().alias("proof_sha256"),
        manifest.folded_root(coalesce("carried", "leaf")).alias("folded_root"),
    ).withColumn("verified", col("folded_root") == col("root"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for every 50th vector."""
    vectors_df = read_table(spark, folder, "embeddings")
    return neighbours.top_inner_products(
        vectors_df.filter(col("vec_id") % 50 == 0), vectors_df
    )


NEAREST_VECTORS_SQL = """
    WITH whole AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
        FROM whole q JOIN whole c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 5"""


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    index = lexical.build_index(_read_texts(spark, folder))
    return lexical.search_index(index, read_table(spark, folder, "benchmark"))


BEST_DOCUMENTS_SQL = rf"""
    WITH texts AS (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL SELECT NULL, item_id, max(text) FROM benchmark GROUP BY item_id),
    counts AS (
        SELECT doc_id, item_id, term, count(*) AS tf FROM (
            SELECT doc_id, item_id, unnest(regexp_extract_all(
                translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),
                '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
            FROM texts)
        GROUP BY ALL),
    postings AS (
        SELECT doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df,
            sum(tf) OVER (PARTITION BY doc_id) AS n, sum(tf) OVER () AS occurrences,
            (SELECT count(DISTINCT doc_id) FROM counts) AS docs
        FROM counts WHERE doc_id IS NOT NULL),
    scores AS (
        SELECT item_id, doc_id, sum(
            floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * docs // occurrences)))
        )::BIGINT AS score
        FROM postings JOIN (SELECT item_id, term FROM counts WHERE doc_id IS NULL) USING (term)
        GROUP BY ALL HAVING score > 0)
    SELECT item_id,
        (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
        doc_id, score
    FROM scores QUALIFY rank <= 10"""


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_few_splits(
        read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id"
    )
