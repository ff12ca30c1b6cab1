"""Queries that fit topic models to news and book chapters, or apply an imported model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from inkmill import views
from inkmill.functions.keys import split_document_key
from inkmill.jobs import topic_studies
from inkmill.jobs.topic_studies import CHAPTER_TOPICS, NEWS_TOPICS
from inkmill.operators.matrix import chapter_cells
from inkmill.operators.ranking import rank_values
from inkmill.operators.topic_tables import chapter_gamma
from inkmill.sources.library import Library
from inkmill.sources.scratch import new_scratch_dir
from inkmill.topics import evaluation
from inkmill.topics.corpus import Corpus
from inkmill.topics.imported import ImportedModel
from inkmill.topics.lda import LdaSettings, TopicModel, fit_topics


def lda_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a two-topic news model and return its goodness-of-fit report."""
    output_dir = new_scratch_dir(spark, "news-model")
    return topic_studies.fit_news_model(Library(spark, folder), output_dir).read(
        "report"
    )


def lda_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a two-topic news model and return its per-topic term probabilities (beta)."""
    return fit_topics(_load_news_corpus(spark, folder), LdaSettings(NEWS_TOPICS)).beta()


def lda_gamma(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a two-topic news model and return its per-document topic proportions (gamma)."""
    corpus = _load_news_corpus(spark, folder)
    return fit_topics(corpus, LdaSettings(NEWS_TOPICS)).gamma(corpus)


def estimate_topic_prior(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a two-topic news model; return beta and the estimated document-topic prior."""
    output_dir = new_scratch_dir(spark, "news-prior")
    model = TopicModel.load(
        topic_studies.estimate_news_prior(Library(spark, folder), output_dir)
    )
    return model.beta().withColumn("alpha", lit(model.settings.alpha))


def topic_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the prevalence of four chapter topics by fitting an asymmetric prior."""
    output_dir = new_scratch_dir(spark, "topic-prevalence")
    return topic_studies.study_topic_prevalence(
        Library(spark, folder), output_dir
    ).read("prevalence")


def compare_topic_priors(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the estimated and fixed priors on held-out news documents."""
    return evaluation.compare_priors(
        _load_news_corpus(spark, folder), LdaSettings(NEWS_TOPICS)
    )


def choose_topic_count(spark: SparkSession, folder: str) -> DataFrame:
    """Score candidate topic counts on held-out news documents and recommend one."""
    return evaluation.compare_topic_counts(_load_news_corpus(spark, folder))


def topic_seed_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Compare news topic assignments across two fits with the same seed and one with another."""
    return evaluation.seed_stability(
        _load_news_corpus(spark, folder), LdaSettings(NEWS_TOPICS), other_seed=1
    )


def news_topic_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full news study and return the top ten terms per topic."""
    output_dir = new_scratch_dir(spark, "news-study")
    release = topic_studies.study_news_topics(Library(spark, folder), output_dir)
    return release.read("top_terms").drop("level")


def chapter_topic_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a four-topic chapter model and rank all terms by beta within each topic."""
    corpus = Corpus.from_cells(views.chapter_cells(Library(spark, folder)))
    return rank_values(
        fit_topics(corpus, LdaSettings(CHAPTER_TOPICS)).beta(), "beta", ["topic"]
    )


def chapter_topic_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full chapter study; return each chapter's topic and whether it matches its book's."""
    return _run_chapter_study(spark, folder).select(
        "title", "chapter", "words", "topic", "gamma", "agrees"
    )


def misclassified_chapter_study(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chapter's topic, its top terms and whether it is another book's consensus topic."""
    columns = [
        "title",
        "chapter",
        "topic",
        "terms",
        "betas",
        "other_titles",
        "misclassified",
    ]
    return _run_chapter_study(spark, folder).select(
        *columns, (~col("agrees")).alias("stray")
    )


def reading_list_topic_study(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model per reading list and flag chapters assigned to another book on the list."""
    output_dir = new_scratch_dir(spark, "reading-list-study")
    release = topic_studies.study_reading_lists(Library(spark, folder), output_dir)
    return release.read("chapters").drop("other_titles")


def infer_chapter_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each chapter's topic proportions using the imported model, without updating it."""
    library = Library(spark, folder)
    model = ImportedModel(library.table("model_terms"))
    return chapter_gamma(model.infer(chapter_cells(views.chapter_tokens(library))))


def word_topic_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each word in each chapter to its most probable topic under the imported model."""
    library = Library(spark, folder)
    model = ImportedModel(library.table("model_terms"))
    assignments = model.assign_words(chapter_cells(views.chapter_tokens(library)))
    return assignments.withColumns(split_document_key("document")).select(
        "title", "chapter", col("term").alias("word"), "n", "topic", "probability"
    )


def refine_topic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fine-tune the imported model on this corpus's chapters, preserving its topic IDs."""
    library = Library(spark, folder)
    model = ImportedModel(library.table("model_terms"))
    return model.refine(chapter_cells(views.chapter_tokens(library)))


def _load_news_corpus(spark: SparkSession, folder: str) -> Corpus:
    return Corpus.from_cells(views.news_cells(Library(spark, folder)))


def _run_chapter_study(spark: SparkSession, folder: str) -> DataFrame:
    output_dir = new_scratch_dir(spark, "chapter-study")
    return topic_studies.study_chapter_topics(Library(spark, folder), output_dir).read(
        "chapters"
    )
