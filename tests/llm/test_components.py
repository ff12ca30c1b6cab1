"""Tests for local and distributed connected components."""

import random

import numpy as np

from inkmill.llm.arrays import union_components
from inkmill.llm.components import connected_components
from inkmill.llm.workspace import workspace
from tests.helpers import rows
from tests.llm.helpers import reference_connected_components


def build_test_edges():
    rng = random.Random(1)
    shuffled = rng.sample(range(100, 160), 60)
    return [
        *((node, node + 1) for node in range(63)),
        *zip(shuffled, shuffled[1:]),
        *((299, leaf) for leaf in range(200, 290)),
        *((rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)),
    ]


def test_components_are_labeled_with_minimum_node_id(spark):
    edges = build_test_edges()
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], (7, None), (555, 555)], "a long, b long"
    )
    expected = [
        pair
        for pair in reference_connected_components(range(500), edges).items()
        if pair[0] != pair[1]
    ]
    with workspace(spark) as store:
        assert rows(connected_components(edges_df, store)) == expected


def test_local_union_find_matches_reference():
    edges = build_test_edges()
    roots = union_components(
        union_components(np.arange(500), *np.array(edges[::2]).T),
        *np.array(edges[1::2]).T
    )
    assert dict(enumerate(roots)) == reference_connected_components(range(500), edges)
