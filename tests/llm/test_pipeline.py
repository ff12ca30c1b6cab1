"""End-to-end pipeline tests on synthetic cases and empty tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from inkmill.llm import queries
from inkmill.llm.workspace import keep
from tests.helpers import sample_library_path
from tests.llm.helpers import apply_random_edits, sample_rows


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages", "embeddings"):
        table = pq.read_table(f"{sample_library_path('sf0.001')}/{name}.parquet")
        pq.write_table(table.slice(0, 0), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_its_target_documents(spark):
    labels = dict(sample_rows("sf0.1", "labels", "doc_id", "toxic"))
    samples = sample_rows("sf0.1", "documents", "doc_id", "text", "lang")
    clean_texts = [
        text
        for doc_id, text, lang in samples
        if labels.get(doc_id) == 0 and lang == "en"
    ]
    words = list(dict.fromkeys(" ".join(clean_texts[:50]).split()))
    a, b, c, d, e, passage = (
        " ".join(words[start : start + 200]) for start in range(0, 1200, 200)
    )
    # The insults are synthetic test data.
    texts = [
        a,
        f"{b} stupid idiot loser",
        f"{a} ",
        c,
        apply_random_edits(c, 1, 1),
        f"{d} {passage}",
    ]
    texts += [f"{passage} {e}", passage, None]
    long_text = (" \n" * 4000).join(words[1200:1300])
    input_rows = [*enumerate(texts), (3, c), (None, long_text)]
    docs_df = spark.createDataFrame(
        [
            (doc_id, text, None, "planted", len(text or ""))
            for doc_id, text in input_rows
        ],
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    ).withColumns(
        dict.fromkeys(["score", "given", "n_words", "row", "label"], lit("mine"))
    )
    input_dtypes, remaining_ids = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        if name == "packing":
            retained_rows = {
                (row.text, row.n_chars, row.n_words) for row in docs_df.collect()
            }
            assert retained_rows == {
                (t, len(t or ""), "mine")
                for t in (f"{a} ", c, f"{d} ", e, None, long_text)
            }
            assert docs_df.count() == len(retained_rows)
        docs_df = keep(stage(spark, docs_df, sample_library_path("sf0.1")))
        remaining_ids.append({row.doc_id for row in docs_df.collect()})
    dropped_ids = [
        before - after
        for before, after in zip(
            [set(range(len(texts))), *remaining_ids], remaining_ids
        )
    ]
    assert dropped_ids == [{1}, {0}, {4}, {7}, set()]


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.toxicity_scores,
        queries.token_round_trip,
        queries.exact_copies,
        queries.url_verdicts,
        queries.archive_round_trip,
        queries.similar_embeddings,
        queries.repeated_passages,
        queries.manifest_proofs,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
