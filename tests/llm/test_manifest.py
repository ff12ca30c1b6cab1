"""Compare the Merkle manifest with reference trees built level by level in Python."""

import re
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql.functions import lit

from inkmill.llm import queries
from inkmill.llm.manifest import (
    Frontier,
    TreeShape,
    append_rows,
    build_manifest,
    folded_root,
    verify_rows,
)
from inkmill.llm.workspace import keep
from tests.helpers import sort_rows, rows, sample_library_path
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    sample_rows,
    write_tables,
)

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"

# The last two values sort in the opposite order in UTF-16.
SOURCES = [None, "", "web", "Web", "é", "\uffee", "\U00010000"]


def digest(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(row: tuple) -> str:
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def reference_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's witness (left and right siblings at every level)."""
    witnesses, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for witness, pos in zip(witnesses, positions):
            start = pos - pos % arity
            witness.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + arity]))
            )
        nodes = [digest(nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
        positions = [pos // arity for pos in positions]
    return nodes[0], witnesses


def reference_manifest(docs: list[tuple], arity: int = 16) -> list[tuple]:
    """Return a (row, subroot, root, witness) tuple for each document."""
    sources = sorted(
        {row[1] for row in docs}, key=lambda s: (s is not None, (s or "").encode())
    )
    source_groups = [
        sorted(
            (row for row in docs if row[1] == source),
            key=lambda row: (row[0] is not None, row[0] or 0, leaf_hash(row)),
        )
        for source in sources
    ]
    trees = [
        reference_merkle_tree([leaf_hash(row) for row in group], arity)
        for group in source_groups
    ]
    root, subroot_witnesses = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (row, subroot, root, witness + subroot_witness)
        for group, (subroot, witnesses), subroot_witness in zip(
            source_groups, trees, subroot_witnesses
        )
        for row, witness in zip(group, witnesses)
    ]


def reference_proofs(docs: list[tuple]) -> list[tuple]:
    proofs = []
    for row, subroot, root, witness in reference_manifest(docs):
        doc_id, text = row[0], row[-1]
        if text and crc32(str(doc_id).encode()) % 5 == 0:
            text = text.encode().lower().decode()
        node = leaf_hash((*row[:-1], text))
        for left, right in witness:
            node = digest([left, node, right])
        proof = digest(left + right for left, right in witness)
        proofs.append(
            (doc_id, leaf_hash(row), subroot, root, proof, node, node == root)
        )
    return sort_rows(proofs)


def assert_manifest_matches(manifest, docs: list[tuple], arity: int) -> None:
    expected = reference_manifest(docs, arity)
    assert rows(
        manifest.entries, "doc_id", "source", "leaf", "subroot", "root", "witness"
    ) == (sort_rows((*row[:2], leaf_hash(row), *rest) for row, *rest in expected))
    assert set(rows(manifest.subroots)) == {
        (row[1], subroot) for row, subroot, _, _ in expected
    }
    assert manifest.root == expected[0][2]


def edge_case_documents() -> list[tuple]:
    sizes = dict(zip(SOURCES, [17, 1, 257, 16, 2, 9, 10]))
    doc_sources = [source for source, size in sizes.items() for _ in range(size)]
    texts = [*EDGE_CASE_TEXTS, "Long " * 200_000]
    return [
        (7919 * i % 1000 - 500, source, [None, "en"][i % 2], [None, -1, i][i % 3], text)
        for i, source in enumerate(doc_sources)
        for text in [texts[i] if i < len(texts) else texts[i % 9]]
    ]


@pytest.mark.parametrize("arity", [2, 3, 16])
def test_incremental_witnesses_match_reference_tree(arity):
    for size in [*range(1, 30), arity**2, arity**2 + 1, arity**3 - 1]:
        leaves = [digest(str(i)) for i in range(size)]
        frontier = Frontier(arity, TreeShape(arity, 9).height(size))
        witnesses = [frontier.append(leaf) for leaf in leaves]
        root = frontier.close()
        steps = [
            [(step["left"], step["right"]) for step in witness] for witness in witnesses
        ]
        assert (root, steps) == reference_merkle_tree(leaves, arity)


def test_witness_is_updated_when_sibling_subtree_completes():
    frontier = Frontier(arity=2, height=2)
    first_witness = frontier.append("a")
    assert first_witness == [{"left": "", "right": ""}]
    frontier.append("b")
    frontier.append("c")
    assert first_witness == [{"left": "", "right": "b"}, {"left": "", "right": ""}]
    frontier.append("d")
    assert first_witness[1] == {"left": "", "right": digest("cd")}
    with pytest.raises(ValueError):
        frontier.append("e")


@pytest.mark.parametrize("shape", [TreeShape(3, 1), TreeShape(2, 2)])
def test_multi_tier_build_matches_reference(spark, shape, nothing_is_small):
    docs = edge_case_documents()[12:60] + edge_case_documents()[-40:]
    docs += [
        docs[0],
        docs[0],
        (None, "web", None, None, None),
        (docs[9][0], "web", "", 0, "Other"),
    ]
    conflicting_columns = dict.fromkeys(
        ["tree", "place", "digest", "leaf", "root", "block"], lit(1)
    )
    docs_df = spark.createDataFrame(docs, SCHEMA).withColumns(conflicting_columns)
    assert_manifest_matches(build_manifest(docs_df, shape=shape), docs, shape.arity)


def test_incremental_appends_match_full_rebuild(spark, at_both_sizes):
    # Covers full trees with and without new rows, single-leaf trees, and late-arriving sources.
    batch_sizes = [
        [16, 16, 1, 23, 0, 3, 0],
        [0, 1, 20, 42, 5, 1, 0],
        [3, 0, 0, 0, 0, 0, 1],
    ]
    shape, docs, manifest = TreeShape(2, 2), [], None
    for sizes in batch_sizes:
        doc_sources = [
            source for source, size in zip(SOURCES, sizes) for _ in range(size)
        ]
        batch = [
            (n, s, None, n, EDGE_CASE_TEXTS[n % 5])
            for n, s in enumerate(doc_sources, len(docs))
        ]
        batch_df, docs = (
            spark.createDataFrame(batch, SCHEMA).withColumn("before", lit(1)),
            docs + batch,
        )
        if manifest:
            manifest = append_rows(keep(manifest.entries), batch_df, shape=shape)
            assert_manifest_matches(manifest, docs, shape.arity)
        else:
            manifest = build_manifest(batch_df, shape=shape)


def test_append_handles_empty_manifest_and_empty_batch(spark):
    docs = edge_case_documents() + [(None,) * 5] * 2
    empty_df = spark.createDataFrame([], SCHEMA)
    manifest = append_rows(
        build_manifest(empty_df).entries, spark.createDataFrame(docs, SCHEMA)
    )
    assert_manifest_matches(
        append_rows(keep(manifest.entries), empty_df), docs, arity=16
    )


def test_query_handles_edge_case_rows(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, documents=(edge_case_documents(), SCHEMA))
    assert rows(queries.manifest_proofs(spark, data_dir)) == reference_proofs(
        edge_case_documents()
    )


def test_query_flags_exactly_the_modified_sample_rows(spark):
    docs = sample_rows(
        "sf0.01", "documents", "doc_id", "source", "lang", "n_chars", "text"
    )
    proofs_df = queries.manifest_proofs(spark, sample_library_path("sf0.01"))
    assert rows(proofs_df) == reference_proofs(docs)
    assert 0.1 < proofs_df.filter("NOT verified").count() / len(docs) < 0.3
    assert not re.search("text#|Window", get_executed_plan(proofs_df))


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    row = (1, None, None, None, None)
    manifest = build_manifest(spark.createDataFrame([row], SCHEMA))
    assert manifest.root == digest(["1:1", "----"])
    recomputed_df = manifest.entries.select("subroot", "witness", folded_root("leaf"))
    assert rows(recomputed_df) == [(manifest.root, [], manifest.root)]
    empty = build_manifest(spark.createDataFrame([], SCHEMA))
    assert (empty.root, empty.subroots.count(), empty.entries.count()) == (None, 0, 0)


def test_modified_rows_and_forged_entries_fail_verification(spark):
    docs = [(doc_id, "web", "en", 4, "Text") for doc_id in range(20)]
    forged_docs = [
        (3, "web", "en", 4, "text"),
        (4, "web", None, 4, "Text"),
        (99, "web", "en", 4, ""),
    ]
    manifest, forged_manifest = (
        build_manifest(spark.createDataFrame(d, SCHEMA)) for d in (docs, forged_docs)
    )
    entries_df = manifest.entries.union(
        forged_manifest.entries.withColumn("root", lit(manifest.root))
    )
    input_df = spark.createDataFrame(docs[:3] + docs[:1] + forged_docs, SCHEMA)
    assert rows(verify_rows(input_df, entries_df, manifest.root)) == [
        *[(0, True), (0, True), (1, True), (2, True)],
        *[(3, False), (4, False), (99, False)],
    ]
