"""Tests for URL rules and learned path templates."""

import math
import random
import re

from inkmill.llm import queries
from inkmill.llm.urls import Rule, classify_urls, learn_templates
from tests.helpers import assert_same_rows, rows, sample_library_path
from tests.llm.helpers import write_tables

PAGES_SCHEMA = "url string, bad boolean"


def reference_tree(pages: list[tuple], start_depth: int = 0) -> list[tuple]:
    """Build a node's ``(depth, segment, subtree)`` branches from its ``(segments, bad)`` pages."""
    for depth in range(
        start_depth, max((len(segments) for segments, _ in pages), default=0)
    ):
        samples = [
            (segments[depth], bad) for segments, bad in pages if depth < len(segments)
        ]
        bad_rate, branches = sum(bad for _, bad in samples) / len(samples), []
        for candidate in {segment for segment, _ in samples}:
            group, rest = (
                [bad for s, bad in samples if (s == candidate) == is_match]
                for is_match in (True, False)
            )
            if len(group) >= 10 and rest and 0 < bad_rate < 1:
                std_error = math.sqrt(
                    bad_rate * (1 - bad_rate) * (1 / len(group) + 1 / len(rest))
                )
                if (
                    abs(sum(group) / len(group) - sum(rest) / len(rest))
                    >= 4 * std_error
                ):
                    child_pages = [
                        page
                        for page in pages
                        if page[0][depth : depth + 1] == [candidate]
                    ]
                    branches.append(
                        (depth, candidate, reference_tree(child_pages, depth + 1))
                    )
        if branches:
            unmatched_pages = [
                page for page in pages if not reference_tree_walk(branches, page[0])
            ]
            return branches + reference_tree(unmatched_pages, start_depth)
    return []


def reference_tree_walk(branches: list[tuple], segments: list[str]) -> list[int]:
    for depth, segment, subtree in branches:
        if segments[depth : depth + 1] == [segment]:
            return [depth, *reference_tree_walk(subtree, segments)]
    return []


def reference_predictions(pages: list[tuple]) -> list[tuple]:
    """Return the expected query output for ``(page_id, url, bad)`` rows."""
    parsed = []
    for page_id, url, bad in pages:
        address = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, path = (raw_host := address.partition("/")[0]).lower(), address[
            len(raw_host) :
        ]
        parsed.append(
            (page_id, host, path, re.sub("[0-9]+", "{n}", path).split("/")[1:], bad)
        )
    labelled_by_host = {row[1]: [] for row in parsed}
    for _, host, _, segments, bad in parsed:
        labelled_by_host[host] += [] if bad is None else [(segments, bad)]
    trees = {
        host: reference_tree(samples) for host, samples in labelled_by_host.items()
    }
    predictions = []
    all_labels = [bad for samples in labelled_by_host.values() for _, bad in samples]

    def build_template(host: str, segments: list[str]) -> str:
        literal_depths = reference_tree_walk(trees[host], segments)
        return "".join(
            f"/{segment if depth in literal_depths else '*'}"
            for depth, segment in enumerate(segments)
        )

    for page_id, host, path, segments, _ in parsed:
        template, bad_rate = build_template(host, segments), sum(all_labels) / len(
            all_labels
        )
        for samples in (
            labelled_by_host[host],
            [
                p
                for p in labelled_by_host[host]
                if build_template(host, p[0]) == template
            ],
        ):
            bad_rate = (sum(bad for _, bad in samples) + 10 * bad_rate) / (
                len(samples) + 10
            )
        matching_rules = [
            (len(rule.host + rule.path), rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        _, rule, verdict = max(
            matching_rules, default=(0, None, "block" if bad_rate >= 0.7 else "allow")
        )
        predictions.append((page_id, host, path, rule, verdict, template, bad_rate))
    return predictions


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://A.Example.NET/en/X?q=/de/": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "://net/#a://org/fr/": ("net", "/", "net/", "block"),
        "x://example.com/de/a\nb": (
            "example.com",
            "/de/a\nb",
            "example.com/de/",
            "block",
        ),
        "x://example.com/de": ("example.com", "/de", None, "allow"),
        "x://É.example.org/fr/": ("É.example.org", "/fr/", "org/fr/", "allow"),
        "x://deep.example"
        + "/a" * 20_000: ("deep.example", "/a" * 20_000, None, "allow"),
    }
    pages_df = spark.createDataFrame(
        [(url, None) for url in expected] * 2, PAGES_SCHEMA
    )
    pages_df = pages_df.selectExpr("*", "1 AS host", "2 AS shape", "3 AS row")
    actual = classify_urls(
        pages_df, learn_templates(pages_df), queries.URL_RULES
    ).collect()
    assert len(actual) == 2 * len(expected)
    for row in actual:
        assert (row.host, row.path, row.rule, row.verdict, row.shape) == (
            *expected[row.url],
            2,
        )


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [Rule("block", "b", "/xy"), Rule("allow", "a.b", "/")]
    rules += [Rule("block", "c", "/"), Rule("allow", "c", "/")]
    pages_df = spark.createDataFrame(
        [("x://a.b/xy", None), ("x://c/", None)], PAGES_SCHEMA
    )
    classified_df = classify_urls(pages_df, learn_templates(pages_df.limit(0)), rules)
    assert rows(classified_df, "rule", "verdict") == [
        ("a.b/", "allow"),
        ("c/", "block"),
    ]


def test_query_blocks_known_bad_template_and_matches_reference_tree(spark, tmp_path):
    # Synthetic data: all ad pages are bad, as is one language except for its help section.
    rng = random.Random(0)
    pages = [(-1, None, None), (-2, "no scheme", None)]
    choices = [
        ["Example.com", "a.example.net"],
        ["en", "de", "fr", "xx"],
        ["ads", "help", *"abc"],
    ]
    for page_id in range(1200):
        host, language, section = map(rng.choice, choices)
        bad = (
            section == "ads"
            or (language == "xx" and section != "help")
            or rng.random() < 0.03
        )
        url = f"https://{host}/{language}/{section}/{page_id}?page=2"
        pages.append((page_id, url, bad if page_id % 4 else None))
    labels = [(page_id, 1, int(bad)) for page_id, _, bad in pages if bad is not None]
    folder = write_tables(
        spark,
        tmp_path,
        pages=([page[:2] for page in pages], "page_id bigint, url string"),
        labels=(labels, "doc_id bigint, quality int, toxic int"),
    )
    classified_df = queries.url_verdicts(spark, folder)
    assert_same_rows(rows(classified_df), reference_predictions(pages))
    unmatched_df = classified_df.filter("rule IS NULL AND path LIKE '/en/%'")
    assert set(rows(unmatched_df.selectExpr("path LIKE '%/ads/%'", "verdict"))) == {
        (True, "block"),
        (False, "allow"),
    }


def test_keeps_distinct_branches_and_merges_similar_ones(spark, at_both_sizes):
    # Synthetic data: no single language has enough ad pages to be significant on its own.
    labelled = [
        *(
            (f"x://a.example/{lang}/ads/{n}", True)
            for lang in "pqrstu"
            for n in range(6)
        ),
        *(
            (f"x://a.example/{lang}/news/{n}", n == 0)
            for lang in "pqrstu"
            for n in range(20)
        ),
        *((f"x://b.example/tag/t{chr(97 + n % 26)}", True) for n in range(60)),
        *(("x://b.example/tag/help", False) for _ in range(20)),
        *((f"x://b.example/{chr(97 + n % 26)}/help", False) for n in range(100)),
        *((f"x://spam.example/{n:032x}", True) for n in range(2**100, 2**100 + 40)),
        ("x://tiny.example/ads/1", True),
    ]
    expected = {
        "x://a.example/new/ads/777": ("/*/ads/*", "block"),
        "x://a.example/p/ads/pardoned": ("/*/ads/*", "allow"),
        "x://a.example/p/news/777": ("/*/news/*", "allow"),
        "x://b.example/tag/unseen": ("/tag/*", "block"),
        "x://b.example/tag/help#top": ("/tag/help", "allow"),
        "x://b.example/other/help": ("/*/*", "allow"),
        "x://spam.example/" + "f" * 32: ("/*", "block"),
        "x://tiny.example/ads/2": ("/*/*", "allow"),
        "x://b.example/tag/of/another/length": (None, "allow"),
        "x://unknown.example/tag/ta": (None, "allow"),
    }
    pages_df = spark.createDataFrame([(url, None) for url in expected], PAGES_SCHEMA)
    templates = learn_templates(spark.createDataFrame(labelled, PAGES_SCHEMA))
    classified_df = classify_urls(
        pages_df, templates, [Rule("allow", "a.example", "/p/ads/pardon")]
    )
    assert {
        row.url: (row.template, row.verdict) for row in classified_df.collect()
    } == expected


def test_query_classifies_every_page(spark):
    actual = rows(
        queries.url_verdicts(spark, sample_library_path("sf0.01")),
        "page_id",
        "rule",
        "verdict",
    )
    assert [page_id for page_id, _, _ in actual] == list(range(250))
    assert {(rule, verdict) for _, rule, verdict in actual if rule} == {
        (rule.host + rule.path, rule.verdict) for rule in queries.URL_RULES
    }
