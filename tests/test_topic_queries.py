"""Test deterministic topic queries against reference implementations and fitted models by fit quality."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from inkmill.jobs import topic_studies
from inkmill.plans import sql_parts as sql
from inkmill.plans import topic_models
from inkmill.sources.library import Library
from tests.helpers import assert_same_rows, rows, run_sql, sample_library_path

ALL_CHAPTER_WORDS_SQL = f"""
    WITH {sql.CHAPTER_LINES}
    SELECT title, chapter::BIGINT AS chapter, term, count(*) AS n
    FROM (SELECT title, chapter, unnest({sql.split_words("text")}) AS term FROM chapter_lines)
    GROUP BY ALL"""
CHAPTER_CELLS_SQL = (
    f"WITH {sql.CHAPTER_COUNTS} SELECT document, word AS term, n FROM chapter_counts"
)
NEWS_CELLS_SQL = f"WITH {sql.CELLS} SELECT * FROM cells"


def query_to_pandas(folder: str, statement: str) -> pd.DataFrame:
    return run_sql(folder, statement).to_pandas()


def pivot_to_dense(
    long_df: pd.DataFrame, index, columns: str, values: str
) -> pd.DataFrame:
    return long_df.pivot(index=index, columns=columns, values=values).fillna(0)


def em_step(counts: pd.DataFrame, gamma: pd.DataFrame, beta: pd.DataFrame):
    """Run one EM iteration on dense matrices and return the updated gamma and beta."""
    ratio = counts / (gamma @ beta).where(counts > 0, 1)
    topic_term_counts = beta * (gamma.T @ ratio)
    new_gamma = (gamma * (ratio @ beta.T)).div(counts.sum(axis=1), axis=0)
    return new_gamma, topic_term_counts.div(
        topic_term_counts.sum(axis=1), axis=0
    ).fillna(0)


def imported_model_inputs(folder: str):
    beta = pivot_to_dense(
        query_to_pandas(folder, "FROM model_terms"), "topic", "term", "beta"
    )
    cells = query_to_pandas(folder, ALL_CHAPTER_WORDS_SQL)
    in_vocab_cells = cells[cells.term.isin(beta.columns[beta.sum() > 0])]
    counts = pivot_to_dense(in_vocab_cells, ["title", "chapter"], "term", "n")
    return (
        counts,
        pd.DataFrame(1 / len(beta), counts.index, beta.index),
        beta[counts.columns],
    )


def assert_same_probabilities(actual_df, expected_matrix: pd.DataFrame) -> None:
    """Compare probabilities by relative tolerance only, expecting 0 for values below 1e-100."""
    expected = expected_matrix.where(expected_matrix >= 1e-100, 0.0).stack().to_dict()
    assert {row[:-1]: row[-1] for row in rows(actual_df)} == pytest.approx(
        expected, rel=1e-9, abs=0
    )


def perplexity_ratio(cells: pd.DataFrame, beta: pd.DataFrame) -> float:
    """Fit gamma with beta held fixed and return perplexity relative to a single-topic baseline."""
    weights = pivot_to_dense(beta, "term", "topic", "beta").loc[cells.term].to_numpy()
    doc_index = pd.factorize(cells.document)[0]
    n = cells.n.to_numpy()
    gamma = np.ones((doc_index.max() + 1, weights.shape[1]))
    for _ in range(50):
        topic_counts = gamma[doc_index] * weights
        topic_counts *= (n / topic_counts.sum(axis=1))[:, None]
        gamma = np.stack(
            [np.bincount(doc_index, column) for column in topic_counts.T], axis=1
        )
        gamma /= gamma.sum(axis=1, keepdims=True)
    unigram_probs = cells.groupby("term").n.transform("sum") / n.sum()
    return np.exp(
        np.average(
            np.log(unigram_probs / (gamma[doc_index] * weights).sum(axis=1)), weights=n
        )
    )


def test_inferred_gamma_matches_brute_force(spark, odd_folder, at_both_sizes):
    counts, gamma, beta = imported_model_inputs(odd_folder)
    for _ in range(20):
        gamma, _ = em_step(counts, gamma, beta)
    assert_same_probabilities(
        topic_models.infer_chapter_topics(spark, odd_folder), gamma
    )


def test_word_topic_assignments_match_brute_force(spark, odd_folder):
    counts, gamma, beta = imported_model_inputs(odd_folder)
    for _ in range(20):
        gamma, _ = em_step(counts, gamma, beta)
    expected = []
    for (*chapter_key, word), n in counts.stack().loc[lambda cells: cells > 0].items():
        posterior = gamma.loc[tuple(chapter_key)] * beta[word]
        posterior /= posterior.sum()
        expected.append(
            (
                *chapter_key,
                word,
                int(n),
                (posterior >= posterior.max() - 1e-9).idxmax(),
                posterior.max(),
            )
        )
    assert_same_rows(
        rows(topic_models.word_topic_assignments(spark, odd_folder)), expected
    )


def test_refined_betas_match_brute_force(spark, odd_folder, at_both_sizes):
    counts, gamma, beta = imported_model_inputs(odd_folder)
    for _ in range(10):
        gamma, beta = em_step(counts, gamma, beta)
    assert_same_probabilities(topic_models.refine_topic_model(spark, odd_folder), beta)


def test_two_topic_news_model_beats_baseline_perplexity(spark):
    folder = sample_library_path("sf0.1")
    cells = query_to_pandas(folder, NEWS_CELLS_SQL)
    report = topic_models.lda_fit(spark, folder).first()
    assert report[:4] == (
        2,
        cells.document.nunique(),
        cells.term.nunique(),
        cells.n.sum(),
    )
    assert 0.5 < report.perplexity / report.base_perplexity < 0.72
    assert (
        perplexity_ratio(cells, topic_models.lda_beta(spark, folder).toPandas()) < 0.72
    )


def test_beta_derived_from_news_gamma_beats_baseline_perplexity(spark):
    folder = sample_library_path("sf0.01")
    cells = query_to_pandas(folder, NEWS_CELLS_SQL)
    weighted_counts = cells.merge(
        topic_models.lda_gamma(spark, folder).toPandas()
    ).eval("beta = gamma * n")
    beta = weighted_counts.groupby(["topic", "term"], as_index=False).beta.sum()
    beta["beta"] /= beta.groupby("topic").beta.transform("sum")
    assert perplexity_ratio(cells, beta) < 0.72


def test_news_topics_are_stable_across_seeds(spark):
    topics = topic_models.topic_seed_stability(
        spark, sample_library_path("sf0.1")
    ).toPandas()
    assert (topics.topic == topics.topic_again).all()
    assert (topics.topic == topics.topic_other).mean() > 0.95
    assert 0.25 < (topics.topic == 1).mean() < 0.75


def test_recommends_two_topics_for_news(spark):
    scores = topic_models.choose_topic_count(
        spark, sample_library_path("sf0.01")
    ).toPandas()
    assert list(scores[scores.recommended].topics) == [2]
    assert scores.scored_words.nunique() == 1


def test_four_topic_chapter_model_beats_baseline_perplexity(spark):
    folder = sample_library_path("sf0.01")
    beta = topic_models.chapter_topic_terms(spark, folder).toPandas()
    assert (
        beta["rank"] == beta.groupby("topic").beta.rank(method="min", ascending=False)
    ).all()
    assert perplexity_ratio(query_to_pandas(folder, CHAPTER_CELLS_SQL), beta) < 0.6


def test_chapter_topics_agree_with_book_consensus(spark, tmp_path):
    folder = sample_library_path("sf0.1")
    release = topic_studies.study_chapter_topics(Library(spark, folder), str(tmp_path))
    cells = query_to_pandas(folder, CHAPTER_CELLS_SQL)
    chapters = release.read("chapters").toPandas()
    document_keys = chapters.title + "_" + chapters.chapter.astype(str)
    assert dict(zip(document_keys, chapters.words)) == dict(
        cells.groupby("document").n.sum()
    )
    chapter_counts = chapters.groupby(["title", "topic"]).chapter.transform("size")
    assert (
        chapters.agrees
        == (chapter_counts == chapter_counts.groupby(chapters.title).transform("max"))
    ).all()
    assert chapters.agrees.mean() > 0.85
    assert chapters.topic.value_counts(normalize=True).max() < 0.5
    assert chapters.gamma.between(0.25, 1).all()
    assert perplexity_ratio(cells, release.read("beta").toPandas()) < 0.6
    assert rows(release.read("model_convergence"), "converged") == [(True,)]
    consensus_chapters = chapters[chapters.agrees]
    other_title_counts = (
        chapters.topic.map(consensus_chapters.groupby("topic").title.nunique())
        - chapters.agrees
    )
    assert (chapters.other_titles == other_title_counts).all() and (
        chapters.misclassified == other_title_counts.gt(0)
    ).all()
    for _, topic_chapters in chapters.groupby("topic"):
        term_counts = (
            cells[cells.document.isin(document_keys[topic_chapters.index])]
            .groupby("term")
            .n.sum()
        )
        terms = topic_chapters.terms.iloc[0]
        betas = list(topic_chapters.betas.iloc[0])
        assert set(terms) <= set(term_counts.nlargest(20).index) and betas == sorted(
            betas
        )
    consensus = rows(release.read("consensus"), "consensus", "topic")
    assert set(consensus) == set(
        zip(consensus_chapters.title, consensus_chapters.topic)
    )
    row_counts = [
        release.read(name).count()
        for name in ("matrix", "gamma", "spread", "top_terms")
    ]
    assert row_counts == [
        len(cells),
        4 * len(document_keys),
        4 * chapters.title.nunique(),
        20,
    ]


def check_reading_lists(spark, folder: str, output_path: str) -> pd.DataFrame:
    """Run the reading list study, verify its deterministic properties and return the chapters table."""
    release = topic_studies.study_reading_lists(Library(spark, folder), output_path)
    chapters = release.read("chapters").toPandas()
    expected_sql = f"""
        SELECT list_id, title, chapter, sum(n)::BIGINT
        FROM ({ALL_CHAPTER_WORDS_SQL})
        JOIN (SELECT DISTINCT list_id, title FROM reading_lists) USING (title)
        ANTI JOIN stop_words ON word = term GROUP BY ALL"""
    assert_same_rows(
        chapters[["list_id", "title", "chapter", "words"]].itertuples(index=False),
        query_to_pandas(folder, expected_sql).itertuples(index=False),
    )
    chapter_counts = chapters.groupby(["list_id", "title", "topic"]).size()
    consensus_topics = chapter_counts[
        chapter_counts == chapter_counts.groupby(["list_id", "title"]).transform("max")
    ].index
    for row in chapters.itertuples():
        other_book_topics = {
            topic
            for list_id, title, topic in consensus_topics
            if list_id == row.list_id and title != row.title
        }
        assert row.misclassified == (row.topic in other_book_topics)
    assert release.read("gamma").count() == 4 * len(chapters)
    list_topics_df = release.read("top_terms").select("list_id", "topic").distinct()
    assert list_topics_df.count() == 4 * chapters.list_id.nunique()
    return chapters


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_reading_list_chapters_cluster_by_book(spark, tmp_path, scale):
    chapters = check_reading_lists(spark, sample_library_path(scale), str(tmp_path))
    pairs = chapters.merge(chapters, on="list_id")
    pairs = pairs.query("title_x != title_y or chapter_x != chapter_y")
    same_topic_rate = (
        (pairs.topic_x == pairs.topic_y).groupby(pairs.title_x == pairs.title_y).mean()
    )
    assert same_topic_rate[True] > 3 * same_topic_rate[False]


def test_reading_list_study_handles_edge_cases(spark, odd_folder, tmp_path):
    assert set(check_reading_lists(spark, odd_folder, str(tmp_path)).list_id) == {
        1,
        4,
        5,
    }
