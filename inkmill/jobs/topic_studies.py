"""Jobs that fit topic models. All tables in a release are derived from a single fit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from inkmill import views
from inkmill.functions.keys import split_document_key
from inkmill.operators import matrix, topic_tables
from inkmill.operators.joins import null_safe_join
from inkmill.operators.sizing import broadcast_if_small
from inkmill.sources.library import Library
from inkmill.sources.outputs import Release, new_release
from inkmill.sources.scratch import materialize
from inkmill.topics.corpus import Corpus
from inkmill.topics.evaluation import fit_report
from inkmill.topics.lda import LdaSettings, fit_topics, strongest_topics
from inkmill.topics.prior import fit_with_prior, topic_prevalence

NEWS_TOPICS = 2
CHAPTER_TOPICS = 4
SEED = 1234


def build_chapter_matrix(library: Library, output: str) -> Release:
    """Write chapter term counts as ``cells`` and as a sparse ``matrix`` with its ``vocabulary``."""
    with new_release(library.spark, output) as release:
        cells = release.write("cells", views.chapter_cells(library))
        vocabulary = release.write("vocabulary", matrix.vocabulary(cells))
        release.write("matrix", matrix.to_sparse_rows(cells, vocabulary))
    return release


def fit_news_model(
    library: Library, output: str, topics: int = NEWS_TOPICS, seed: int = SEED
) -> Release:
    """Fit a news topic model, save it for ``TopicModel.load``, and write a fit ``report``."""
    corpus = Corpus.from_cells(views.news_cells(library))
    model = fit_topics(corpus, LdaSettings(topics, seed))
    with new_release(library.spark, output) as release:
        model.save(release)
        release.write("report", fit_report(model, corpus))
    return release


def estimate_news_prior(
    library: Library, output: str, topics: int = NEWS_TOPICS, seed: int = SEED
) -> Release:
    """Fit a model as in ``fit_news_model``, and also estimate the document-topic prior.

    The prior is saved in the model's settings, and ``prior_steps`` records the estimation steps.
    """
    corpus = Corpus.from_cells(views.news_cells(library))
    model, prior_steps = fit_with_prior(corpus, LdaSettings(topics, seed))
    with new_release(library.spark, output) as release:
        model.save(release)
        release.write_all(
            {"report": fit_report(model, corpus), "prior_steps": prior_steps}
        )
    return release


def study_topic_prevalence(
    library: Library, output: str, topics: int = CHAPTER_TOPICS, seed: int = SEED
) -> Release:
    """Fit a chapter topic model with per-topic priors to distinguish common from rare topics.

    The priors are saved with the model, and ``prevalence`` compares them with the topic
    proportions in the chapters.
    """
    corpus = Corpus.from_cells(views.chapter_cells(library))
    model, prior_steps = fit_with_prior(
        corpus, LdaSettings(topics, seed), per_topic=True
    )
    with new_release(library.spark, output) as release:
        model.save(release)
        release.write_all(
            {"prevalence": topic_prevalence(model, corpus), "prior_steps": prior_steps}
        )
    return release


def study_news_topics(
    library: Library, output: str, topics: int = NEWS_TOPICS, seed: int = SEED
) -> Release:
    """Fit and save a news topic model with its ``beta``, ``gamma`` and ten ``top_terms`` per topic.

    ``log_ratios`` shows which common terms distinguish the second topic from the first.
    """
    corpus = Corpus.from_cells(views.news_cells(library))
    model = fit_topics(corpus, LdaSettings(topics, seed))
    with new_release(library.spark, output) as release:
        model.save(release)
        beta, _ = release.write_all(
            {"beta": model.beta(), "gamma": model.gamma(corpus)}
        )
        release.write_all(
            {
                "top_terms": topic_tables.top_terms_with_levels(beta),
                "log_ratios": topic_tables.topic_log_ratio(beta),
            }
        )
    return release


def study_chapter_topics(
    library: Library, output: str, topics: int = CHAPTER_TOPICS, seed: int = SEED
) -> Release:
    """Fit a topic model to all chapters, ignoring titles, and check whether they cluster by book.

    Writes the chapter ``matrix``, the model, ``beta``, ``gamma``, five ``top_terms`` per topic,
    the ``spread`` of gamma per title, each title's ``consensus`` topic and the classified
    ``chapters``, each with its topic's top terms and a ``misclassified`` flag.
    """
    corpus = Corpus.from_cells(views.chapter_cells(library))
    model = fit_topics(corpus, LdaSettings(topics, seed))
    mixtures = materialize(model.mixtures(corpus))
    classified = _classify_chapters(mixtures)
    with new_release(library.spark, output) as release:
        model.save(release)
        beta, gamma, _ = release.write_all(
            {
                "beta": model.beta(),
                "gamma": model.gamma_table(mixtures),
                "matrix": corpus.cells().select("document", "term", "n"),
            }
        )
        top_terms = release.write(
            "top_terms", topic_tables.top_terms_with_levels(beta, 5)
        )
        labels = broadcast_if_small(topic_tables.topic_labels(top_terms))
        release.write_all(
            {
                "spread": topic_tables.topic_box_statistics(
                    topic_tables.chapter_gamma(gamma)
                ),
                "consensus": topic_tables.consensus_topics(classified),
                "chapters": null_safe_join(
                    topic_tables.flag_consensus_agreement(classified), labels, ["topic"]
                ),
            }
        )
    return release


def study_reading_lists(
    library: Library, output: str, topics: int = CHAPTER_TOPICS, seed: int = SEED
) -> Release:
    """Fit a separate topic model per reading list and classify the chapters of its titles.

    Writes ``gamma``, five ``top_terms`` per list and topic, and the classified ``chapters``. Term
    counts are computed once per title, even if it is on several lists, and all models are fitted
    in the same job.
    """
    chapter_corpus = Corpus.from_cells(
        views.chapter_cells(library, views.listed_titles(library))
    )
    docs_with_titles = chapter_corpus.documents.drop("model").withColumns(
        split_document_key("document")
    )
    list_entries = library.table("reading_lists").select(
        col("list_id").alias("model"), "title"
    )
    list_docs = null_safe_join(
        docs_with_titles, list_entries.dropna().distinct(), ["title"]
    )
    documents = materialize(list_docs.select(*chapter_corpus.documents.columns))
    corpus = Corpus(documents, "list_id", chapter_corpus.has_parts)
    model = fit_topics(corpus, LdaSettings(topics, seed, starts=2))
    mixtures = materialize(model.mixtures(corpus))
    classified = _classify_chapters(
        mixtures.withColumnRenamed("model", "list_id"), ["list_id"]
    )
    with new_release(library.spark, output) as release:
        release.write_all(
            {
                "gamma": model.gamma_table(mixtures),
                "top_terms": topic_tables.top_terms_with_levels(
                    model.beta(), 5, ["list_id"]
                ),
                "chapters": topic_tables.flag_consensus_agreement(
                    classified, ["list_id"]
                ).drop("agrees"),
            }
        )
    return release


def _classify_chapters(
    mixtures: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    chapters = strongest_topics(mixtures).withColumns(split_document_key("document"))
    return chapters.select(*group_cols, "title", "chapter", "words", "topic", "gamma")
