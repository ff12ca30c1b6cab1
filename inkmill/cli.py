"""Command-line interface for running predefined queries, batch jobs and streaming jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from inkmill.jobs import deliveries, editions, ingest, learning, topic_studies
from inkmill.jobs.buckets import update_buckets
from inkmill.jobs.chosen_books import study_chosen_books
from inkmill.jobs.lexicon_study import study_uploaded_lexicons
from inkmill.jobs.phrase_study import study_phrases
from inkmill.jobs.sentiment_study import study_sentiment
from inkmill.jobs.vocabulary_study import study_vocabularies
from inkmill.operators.matrix import inspect_document
from inkmill.plans.catalog import all_queries
from inkmill.session import build_session
from inkmill.sources.library import Library
from inkmill.sources.outputs import Release
from inkmill.streaming import watchers
from inkmill.streaming.runner import StreamJob

# Each job takes a library and an output directory. Any other parameters become CLI options.
JOBS = (
    study_vocabularies,
    study_sentiment,
    study_phrases,
    study_chosen_books,
    study_uploaded_lexicons,
    learning.study_lexicon_expansion,
    learning.segment_books,
    learning.split_sentences,
    topic_studies.study_news_topics,
    topic_studies.study_chapter_topics,
    topic_studies.study_reading_lists,
    topic_studies.fit_news_model,
    topic_studies.estimate_news_prior,
    topic_studies.study_topic_prevalence,
    topic_studies.build_chapter_matrix,
    ingest.bucket_corpus,
    update_buckets,
    ingest.build_token_table,
    ingest.load_books,
    deliveries.load_book_bodies,
    deliveries.load_dump,
    ingest.load_lexicons,
    ingest.load_matrix,
    editions.update_corpus,
    editions.update_word_counts,
)
STREAMS = (
    watchers.watch_word_counts,
    watchers.watch_daily_sentiment,
    watchers.watch_sentiment_sections,
    watchers.watch_chapters,
    watchers.watch_buckets,
    watchers.watch_editions,
    watchers.watch_file_topics,
    watchers.watch_news_topics,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if "library" not in options:
        command()
        return
    library = Library(
        build_session(), options.pop("library"), options.pop("corpus", None)
    )
    trigger_interval = options.pop("every", None)
    result = command(library, **options)
    if isinstance(result, Release):
        print(result.folder)
    elif isinstance(result, StreamJob):
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        result.start(**trigger).awaitTermination()


def _list_queries() -> None:
    for name, query in all_queries().items():
        print(f"{name:28} {_get_docstring_summary(query)}")


def _run_query(
    library: Library, name: str, output: str | None, format: str, rows: int
) -> None:
    result = all_queries()[name](library.spark, library.folder)
    if output:
        result.write.format(format).option("header", True).save(output)
    else:
        result.show(rows, truncate=60)


def _inspect(library: Library, document: int, rows: int) -> None:
    inspect_document(library.table("news_terms"), document).show(rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="inkmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    list_parser = subparsers.add_parser("list", help="List the ready-made queries.")
    list_parser.set_defaults(command=_list_queries)
    query_parser = subparsers.add_parser(
        "query", help="Show or save the result of a ready-made query."
    )
    query_parser.set_defaults(command=_run_query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("library", help="the folder of the input tables")
    query_parser.add_argument("--output", help="a new folder to save the result in")
    query_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    inspect_parser = subparsers.add_parser(
        "inspect", help="Show the terms of one news document."
    )
    inspect_parser.set_defaults(command=_inspect)
    inspect_parser.add_argument("library", help="the folder of the input tables")
    inspect_parser.add_argument("document", type=int, help="the document's id")
    inspect_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    for job in (*JOBS, *STREAMS):
        name = job.__name__.replace("_", "-")
        _add_job_arguments(
            subparsers.add_parser(
                name, help=_get_docstring_summary(job), description=job.__doc__
            ),
            job,
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(command=job)
    parser.add_argument("library", help="the folder of the input tables")
    parser.add_argument(
        "output", help="the job's folder; use the same one for every run"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type={"int": int, "float": float}.get(parameter.annotation.split()[0], str),
            nargs="+" if "Sequence" in parameter.annotation else None,
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
        )
    if job in STREAMS:
        parser.add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )
    else:
        parser.add_argument(
            "--corpus", help="read the lines from this output of bucket-corpus"
        )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
