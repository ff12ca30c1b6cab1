"""Compare the tiled Jaccard similarity join with a brute-force reference."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from inkmill.llm import queries
from inkmill.llm.jaccard import BLOCK_SHINGLES, drop_near_duplicates, jaccard_components
from inkmill.llm.tiles import SimilaritySettings, intersection_size, compute_signatures
from tests.helpers import rows, sample_library_path
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    HASH_COLLISION_TEXTS,
    brute_force_components,
    apply_random_edits,
    random_text,
    sample_rows,
    write_tables,
)


def test_bitmap_signatures_give_upper_bound_on_intersection_size():
    rng = np.random.default_rng(0)
    universe = np.unique(rng.integers(1 << 63, size=200).astype(np.uint64))
    sets = [
        universe[rng.random(len(universe)) < fraction]
        for fraction in np.linspace(0.1, 1, 30)
    ]
    for (a, bits_a), (b, bits_b) in combinations(
        zip(sets, compute_signatures(sets)), 2
    ):
        bound = (len(a) + len(b) - int(np.bitwise_count(bits_a ^ bits_b).sum())) // 2
        assert (
            intersection_size(a, b)
            == len(set(a) & set(b))
            <= bound
            < intersection_size(a, b) + 30
        )


@pytest.mark.parametrize(
    "similarity, block_shingles",
    [
        (SimilaritySettings(), BLOCK_SHINGLES),
        (SimilaritySettings(), 1500),
        (SimilaritySettings(2, 88), 4000),
    ],
)
def test_components_match_brute_force(spark, similarity, block_shingles):
    chain_words = random_text(1, 400).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("One two", "one\tTWO", "one two three", "É a", "é a"),
        # Pairs with Jaccard similarity exactly at and just below 75%.
        *(
            random_text(2, 34),
            random_text(2, 44),
            random_text(3, 33),
            random_text(3, 44),
            random_text(4, 7),
            random_text(4, 8),
        ),
        *(
            apply_random_edits(random_text(5, 100), seed, 1 + seed % 4)
            for seed in range(70)
        ),
        *(" ".join(chain_words[start : start + 80]) for start in range(0, 300, 10)),
        *(f"{random_text(6, 60)} {random_text(100 + n, n)}" for n in range(5, 40)),
        *(random_text(seed, 30, vocabulary=2) for seed in range(200, 220)),
        *(apply_random_edits(random_text(7, 30_000), seed, 200) for seed in range(2)),
    ]
    docs = list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    result_df = jaccard_components(
        spark.createDataFrame(docs, DOCUMENTS_SCHEMA), similarity, block_shingles
    )
    assert rows(result_df) == brute_force_components(
        docs, similarity.words, similarity.percent
    )


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(
    spark, nothing_is_small
):
    text_a = random_text(1, 50)
    text_b = random_text(2, 50)
    input_rows = [
        (1, text_a),
        (1, text_a),
        (2, f"{text_a} x"),
        (2, text_b),
        (3, f"{text_b} y"),
        (None, text_a),
        (4, None),
    ]
    docs_df = spark.createDataFrame(input_rows, DOCUMENTS_SCHEMA).withColumn(
        "component_id", lit("mine")
    )
    deduplicated_df = drop_near_duplicates(
        docs_df.select("component_id", "text", "doc_id")
    )
    assert rows(deduplicated_df) == [
        ("mine", None, 4),
        ("mine", text_a, None),
        *[("mine", text_a, 1)] * 2,
    ]


def test_query_finds_near_duplicates_in_sample_data(spark):
    expected = brute_force_components(
        sample_rows("sf0.001", "documents", "doc_id", "text")
    )
    assert any(doc_id != component for doc_id, _, component in expected)
    assert rows(queries.near_copies(spark, sample_library_path("sf0.001"))) == expected


def test_query_handles_edge_case_rows(spark, tmp_path):
    docs = list(enumerate([*EDGE_CASE_TEXTS * 2, *HASH_COLLISION_TEXTS]))
    data_dir = write_tables(spark, tmp_path, documents=(docs, DOCUMENTS_SCHEMA))
    assert rows(queries.near_copies(spark, data_dir)) == brute_force_components(docs)
