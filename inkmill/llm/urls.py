"""URL filtering by a tree of path templates per host, in built-in functions only.

Numbers and hexadecimal ids in a path become wildcards first. Then the tree is grown from the root:
a branch keeps its name only if its share of bad pages differs significantly from its siblings', and
all others merge into ``*``, together with everything below them. A template is rejected if its
share of bad pages, smoothed towards its host's and the corpus's, is too high.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    forall,
    get,
    lit,
    map_from_entries,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from inkmill.llm.workspace import Store, keep, workspace
from inkmill.operators.joins import null_safe_join
from inkmill.operators.reshape import stack
from inkmill.operators.sizing import broadcast_if_small

_URL = r"(?s)://([^/?#]*)([^?#]*)"
_HEX_ID = r"(?i)\b[0-9a-f]{8}(?:-?[0-9a-f]{4}){2,14}\b"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A node of the tree is a depth and the named segments above it; the others are wildcards.
_NAMED_SEGMENTS_SCHEMA = "array<struct<depth: int, segment: string>>"
_NODE_KEYS = ["host", "above", "depth"]
_LEAF_KEYS = ["host", "named", "length"]


class Rule(NamedTuple):
    """A hand-written verdict on a host and its subdomains, for paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TemplateSettings:
    """When branches stay apart, and when a template is rejected.

    A branch keeps its name with ``min_labels`` labelled pages and a z-score of ``significance``.
    Smoothing adds ``prior_weight`` pages, and the share ``reject_from`` of bad ones blocks.
    """

    min_labels: int = 10
    significance: float = 4.0
    prior_weight: float = 10.0
    reject_from: float = 0.7


class TemplateTree(NamedTuple):
    """A learned tree as two tables, which can be stored and applied to any later crawl.

    ``branches`` has the ``step`` at which a ``segment`` at some ``depth`` was set apart below the
    named segments ``above`` it on a ``host``. ``templates`` has the leaves: for the ``named``
    segments of paths of one ``length``, their ``template, bad_share, rejected``.
    """

    branches: DataFrame
    templates: DataFrame


def classify_urls(
    pages: DataFrame, tree: TemplateTree, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add ``host, path, rule, verdict, template, bad_share`` for each ``url``.

    The longest of the ``rules`` that fits decides; on a tie the one with the longer host, then a
    block. Otherwise the path walks down the tree, where a segment without a branch of its own is a
    wildcard, and its template decides. Where the tree knows no such host or no template of that
    length, the URL is allowed. A URL that is null or lacks ``://`` has an empty host and path.
    Every row is returned, repeated ones too, so an empty table gives none. Columns with the added
    names are replaced.
    """
    parsed = pages.select(struct("*").alias("row"), *_parts())
    with workspace(pages.sparkSession) as store:
        walked = _traverse_tree(
            parsed.select("host", "shape").distinct(), tree.branches, store
        )
        reached = keep(
            null_safe_join(walked, tree.templates, _LEAF_KEYS).drop("named", "length")
        )
    judged = parsed.join(broadcast_if_small(reached), ["host", "shape"], "left")
    host, path = col("host"), col("path")
    fitting = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)
        )
    ]
    best = coalesce(*reversed(fitting), lit(None).cast("array<string>"))
    learned = when(col("rejected"), "block").otherwise("allow")
    added = {
        "host": host,
        "path": path,
        "rule": best[0],
        "verdict": coalesce(best[1], learned),
        "template": col("template"),
        "bad_share": col("bad_share"),
    }
    row = col("row")
    for name, value in added.items():
        row = row.withField(name, value)
    return judged.select(row.alias("row")).select("row.*")


def learn_templates(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> TemplateTree:
    """Grow the tree of ``url, bad`` rows, and judge its templates.

    ``bad`` is null for a page without a label, and repeated rows each count. Without any labels
    nothing is rejected, and an empty table gives an empty tree. Only counts are shuffled, so a host
    may have any number of pages.
    """
    with workspace(pages.sparkSession) as store:
        shapes = store(
            pages.select(col("bad").cast("boolean"), *_parts())
            .groupBy("host", "shape")
            .agg(count("bad").alias("labelled"), count_if("bad").alias("bad"))
        )
        labelled, bad = shapes.agg(*_sums()).first()
        branches = keep(_grow_tree(shapes.filter("labelled > 0"), settings, store))

        def smoothed(prior: Column) -> Column:
            weight = settings.prior_weight
            return try_divide(col("bad") + weight * prior, col("labelled") + weight)

        hosts = shapes.groupBy("host").agg(*_sums())
        overall = lit(bad / labelled if labelled else 0.0)
        hosts = hosts.select("host", smoothed(overall).alias("prior"))
        leaves = (
            _traverse_tree(shapes, branches, store).groupBy(*_LEAF_KEYS).agg(*_sums())
        )
        names = map_from_entries("named")
        wildcards = array_repeat(lit("*"), "length")
        steps = transform(wildcards, lambda wildcard, at: coalesce(names[at], wildcard))
        share = smoothed(col("prior"))
        templates = null_safe_join(leaves, hosts, ["host"]).select(
            *_LEAF_KEYS,
            array_join(array_prepend(steps, ""), "/").alias("template"),
            share.alias("bad_share"),
            (share >= settings.reject_from).alias("rejected"),
        )
        return TemplateTree(branches, keep(templates))


def _grow_tree(
    shapes: DataFrame, settings: TemplateSettings, store: Store
) -> DataFrame:
    """The branches. Each step names the topmost distinct ones below every node that has any."""
    growing = shapes.withColumn("above", array().cast(_NAMED_SEGMENTS_SCHEMA))
    found = []
    while True:
        steps = growing.select(
            "*", posexplode(_path_segments()).alias("depth", "segment")
        )
        steps = steps.filter(forall("above", lambda name: name.depth < col("depth")))
        distinct = store(
            _find_significant_branches(steps, settings).withColumn(
                "step", lit(len(found))
            )
        )
        # Deeper branches wait until the shapes that leave higher up no longer count among them.
        topmost = distinct.groupBy("host", "above").agg(F.min("depth").alias("depth"))
        found.append(distinct.join(topmost, _NODE_KEYS))
        if distinct.isEmpty():
            return stack(found)
        growing = null_safe_join(growing, topmost, ["host", "above"], "left_semi")
        growing = store(_follow_branches(growing, found[-1]))


def _traverse_tree(shapes: DataFrame, branches: DataFrame, store: Store) -> DataFrame:
    """Add each shape's ``length`` and ``named`` segments, taking branches as they were grown."""
    shapes = shapes.withColumn("above", array().cast(_NAMED_SEGMENTS_SCHEMA))
    for step in range(branches.agg(F.max("step") + 1).first()[0] or 0):
        shapes = store(_follow_branches(shapes, branches.filter(col("step") == step)))
    return shapes.withColumnRenamed("above", "named").withColumn(
        "length", size(_path_segments())
    )


def _follow_branches(shapes: DataFrame, branches: DataFrame) -> DataFrame:
    """Move each shape down one step's branch for its segment, if there is one."""
    name = struct("depth", "segment").alias("name")
    forked = null_safe_join(
        shapes, branches.select(*_NODE_KEYS).distinct(), ["host", "above"], "left"
    )
    forked = forked.withColumn("segment", get(_path_segments(), col("depth")))
    return (
        null_safe_join(
            forked,
            branches.select(*_NODE_KEYS, "segment", name),
            [*_NODE_KEYS, "segment"],
            "left",
        )
        .withColumn("above", array_compact(array_append("above", col("name"))))
        .select(*shapes.columns)
    )


def _find_significant_branches(
    steps: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """The branches that a two-proportion z-test sets apart from the rest of their siblings."""
    labelled = steps.filter("labelled > 0")
    branches = labelled.groupBy(*_NODE_KEYS, "segment").agg(*_sums())
    nodes = labelled.groupBy(*_NODE_KEYS).agg(*_sums("all_"))
    n, bad, all_n, all_bad = (
        col(name).cast("double")
        for name in ("labelled", "bad", "all_labelled", "all_bad")
    )
    variance = n * (all_n - n) * all_bad * (all_n - all_bad) / all_n
    z_score = try_divide(F.abs(bad * all_n - all_bad * n), sqrt(variance))
    return (
        null_safe_join(branches.filter(n >= settings.min_labels), nodes, _NODE_KEYS)
        .filter(z_score >= settings.significance)
        .select(*_NODE_KEYS, "segment")
    )


def _parts() -> list[Column]:
    url = coalesce("url", lit(""))
    host = translate(regexp_extract(url, _URL, 1), _UPPER_CASE, _UPPER_CASE.lower())
    path = regexp_extract(url, _URL, 2)
    shape = regexp_replace(regexp_replace(path, _HEX_ID, "{id}"), "[0-9]+", "{n}")
    return [host.alias("host"), path.alias("path"), shape.alias("shape")]


def _path_segments() -> Column:
    return regexp_extract_all("shape", lit("/([^/]*)"))


def _sums(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in ("labelled", "bad")]
