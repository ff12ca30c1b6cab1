"""Small test corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import duckdb
import pyarrow.parquet as pq

from tests.helpers import sort_rows, rows, sample_library_path, table_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Synthetic tokenizer edge cases: whitespace, Unicode scripts and special sequences.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Don't  shout,\n\nthey'RE here... it's 3.14 o'clock\n'tis\n1\n!",
    "no\u00a0break \u00a0 \u2003 thin\u0085 next\x1cfield \x00 nul\u3000\n",
    "cafe\u0301 café İstanbul ΟΔΟΣ ǅ ﬁ \u1100\u1161\u11a8 a \u0301b ªµº",
    "漢字かな交じり文 🙂🙂 👩\u200d👧 \U0010ffff",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext \n<|endoftext|>",
    "a" * 5000 + " " * 5000 + "'" * 5000 + "s",
]

# Two words crafted to collide under a hash function that simply sums their halves.
HASH_COLLISION_TEXTS = ["axaaiaazckyaupds", "zaigaajauetwzgmm"]


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a string of random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace, drop or duplicate words in the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"x{rng.randrange(50)}"], [], [words[pos]] * 2]
        )
    return " ".join(words)


def sample_rows(scale: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    data = pq.read_table(f"{sample_library_path(scale)}/{table}.parquet")
    return list(zip(*(data[column].to_pylist() for column in columns)))


def write_tables(spark, data_dir, **tables: tuple[list[tuple], str]) -> str:
    """Write each ``(rows, schema)`` as Parquet for the built-in queries; return the directory."""
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def assert_equals_sql(df, data_dir: str, query: str, *tables: str) -> None:
    """Assert that ``df`` matches the schema and rows of a DuckDB query over the given tables."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        expected = connection.sql(query).to_arrow_table()
    assert df.columns == expected.column_names
    assert df.limit(0).toArrow().schema.types == expected.schema.types
    assert rows(df) == sort_rows(table_rows(expected)) != []


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def reference_connected_components(nodes, edges) -> dict:
    """Compute connected components by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels


def reference_remove_repeats(texts: list[str | None], window: int) -> list[list[str]]:
    documents = [tuple(split_on_whitespace(text)) for text in texts]
    doc_starts = [range(len(words) - window + 1) for words in documents]
    ngram_counts = Counter(
        words[pos : pos + window]
        for words, starts in zip(documents, doc_starts)
        for pos in starts
    )
    filtered_docs = []
    for words, starts in zip(documents, doc_starts):
        repeated_positions = {
            pos + i
            for pos in starts
            if ngram_counts[words[pos : pos + window]] > 1
            for i in range(window)
        }
        filtered_docs.append(
            [word for pos, word in enumerate(words) if pos not in repeated_positions]
        )
    return filtered_docs


def brute_force_components(
    docs: list[tuple], shingle_size: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    """Return ``doc_id, n_shingles, component_id`` using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in docs:
        words = tuple(word.encode().lower() for word in split_on_whitespace(text))
        starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
        shingles[doc_id] = {hash(words[pos : pos + shingle_size]) for pos in starts}
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(shingles.items(), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    component_ids = reference_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
