"""Merkle manifest of a dataset, with an inclusion proof (the ``witness`` column) for every row.

Each source's rows are the leaves of one tree, and the roots of those trees (*subroots*) are the
leaves of a top-level tree. Digests are lowercase hexadecimal SHA-256, and a parent's digest is the
hash of its children's concatenated hex digests.

Proofs are built incrementally. A ``Frontier`` accepts nodes one at a time and holds only the open
subtrees, each with the partial proofs of its descendants, which it extends whenever a sibling is
completed. On a cluster, each task appends one aligned block of nodes. The block roots are appended
in turn at the next tier, and a root's proof in that tier completes the proofs within its block.

Texts are read once, and neither they nor the row proofs are shuffled. No task holds more than one
block, so arbitrary skew across sources is safe.

Incremental batches are appended the same way. Full blocks are immutable, so the largest ones
(*peaks*) represent their rows, whose stored proofs are then extended with the peak's new proof.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
)

from inkmill.llm.workspace import keep, workspace
from inkmill.operators.joins import null_safe_join
from inkmill.operators.ordering import number_rows
from inkmill.operators.reshape import stack
from inkmill.operators.skew import broadcast_or_salted_join

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# One step per level, from the leaf up, holding the concatenated left and right sibling digests.
MerkleProof = list[dict[str, str]]
_PROOF_DDL = "array<struct<left: string, right: string>>"
_PROOF_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))

# A node's tree, its position within its tier, that tier's node count, and its digest.
_NODE_COLUMNS = ["tree", "place", "nodes", "digest"]
_BLOCK_KEYS = ["tree", "block"]


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: up to ``arity`` children per parent, and ``block_levels`` levels per task."""

    arity: int = 16
    block_levels: int = 2

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "a tree needs an arity of 2 or more, and a block at least one level"
            )

    @property
    def block_nodes(self) -> int:
        """Number of nodes in a full block."""
        return self.arity**self.block_levels

    def height(self, num_nodes: int) -> int:
        """Return the number of levels per block for a tier where the tree has ``num_nodes``."""
        return sum(self.arity**level < num_nodes for level in range(self.block_levels))

    def spans(self, num_leaves: int) -> list[int]:
        """Return the leaf count of a full node in each tier where ``num_leaves`` can fill one."""
        spans = [1]
        while spans[-1] * self.block_nodes <= num_leaves:
            spans.append(spans[-1] * self.block_nodes)
        return spans


class Manifest(NamedTuple):
    """The Merkle ``root`` (None if empty), ``source, subroot`` rows and per-row ``entries``."""

    root: str | None
    subroots: DataFrame
    entries: DataFrame


class _Subtree(NamedTuple):
    digest: str
    witnesses: list[MerkleProof]
    # The last step of every proof in this subtree. It is shared, so one update applies to them all.
    step: dict[str, str]


class Frontier:
    """Tracks the open subtrees of a Merkle tree of fixed ``height`` that is built left to right."""

    def __init__(self, arity: int, height: int):
        self._arity = arity
        self._runs: list[list[_Subtree]] = [[] for _ in range(height)]
        self._root: str | None = None

    def append(self, digest: str) -> MerkleProof:
        """Add a leaf and return its proof, which is extended in place until the tree is closed."""
        if self._root is not None:
            raise ValueError("the tree is full")
        proof: MerkleProof = []
        self._complete(0, digest, [proof])
        return proof

    def close(self) -> str | None:
        """Hash each incomplete sibling group, even a single node, into a parent; return the root."""
        for level, siblings in enumerate(self._runs):
            if siblings:
                self._lift(level)
        return self._root

    def _complete(self, level: int, digest: str, proofs: list[MerkleProof]) -> None:
        if level == len(self._runs):
            self._root = digest
            return
        siblings = self._runs[level]
        for sibling in siblings:
            sibling.step["right"] += digest
        step = {"left": "".join(sibling.digest for sibling in siblings), "right": ""}
        for proof in proofs:
            proof.append(step)
        siblings.append(_Subtree(digest, proofs, step))
        if len(siblings) == self._arity:
            self._lift(level)

    def _lift(self, level: int) -> None:
        children = self._runs[level]
        parent_digest = sha256(
            "".join(child.digest for child in children).encode()
        ).hexdigest()
        proofs = [proof for child in children for proof in child.witnesses]
        children.clear()
        self._complete(level + 1, parent_digest, proofs)


def leaf_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte count>:<text>``, or as ``-`` if it is null."""
    values = [(col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def folded_root(leaf: Column | str, proof: Column | str = "witness") -> Column:
    """Recompute the Merkle root from a leaf digest and its proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def proof_digest(proof: Column | str = "witness") -> Column:
    """Hash all sibling digests in a proof, from the leaf up and from left to right."""
    siblings = transform(proof, lambda step: concat(step["left"], step["right"]))
    return sha2(array_join(siblings, ""), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    carry: Column | None = None,
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Build a manifest over ``fields``, with one tree per ``source`` in ascending ``doc_id`` order.

    Entries have the columns ``doc_id, source, place, leaf, subroot, root, witness``, where ``place``
    is the zero-based leaf index within the source. ``carry``, if given, is passed through as
    ``carried``.

    A single node is its own root. A null source gets its own tree, and null sources and ids sort
    first. Every row becomes a leaf, including duplicates, and rows with equal ids are ordered by
    digest. Other columns are ignored. Empty input gives no root and no entries.
    """
    metadata_cols = ["doc_id"] if carry is None else ["doc_id", carry.alias("carried")]
    *lower_tiers, subroots = _build_tiers(
        _build_leaves(docs, fields, metadata_cols), shape
    )
    root, subroot_proofs = _build_top_tree(subroots, shape)
    return _assemble_manifest(
        root, subroots, _propagate_proofs(lower_tiers, subroot_proofs, shape)[0]
    )


def append_rows(
    entries: DataFrame,
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Append ``docs`` to a manifest, given all its existing ``entries`` but not their texts.

    New rows are placed after their source's existing rows, so if their ids are greater, the result
    matches ``build_manifest`` on all rows. The arity must not change. Nulls and duplicates are
    handled as in ``build_manifest``, either input may be empty, and ``carried`` is dropped.
    """
    existing_leaves = entries.select(
        col("source").alias("tree"),
        col("leaf").alias("digest"),
        struct("doc_id").alias("about"),
        "place",
        "witness",
    )
    new_leaves = _build_leaves(docs, fields, ["doc_id"]).drop("nodes")
    tree_sizes = stack(
        [existing_leaves.select("tree", "place"), new_leaves.select("tree")]
    ).groupBy("tree")
    tree_sizes = keep(
        tree_sizes.agg(count("place").alias("before"), count("*").alias("nodes"))
    )
    spans = shape.spans(tree_sizes.agg(F.max("before")).first()[0] or 0)
    existing_leaves = _assign_peaks(
        broadcast_or_salted_join(existing_leaves, tree_sizes, ["tree"]), spans, shape
    )
    new_leaves = broadcast_or_salted_join(new_leaves, tree_sizes, ["tree"]).withColumn(
        "place", expr("before + place")
    )

    open_leaves = keep(
        stack([new_leaves, existing_leaves.filter("tier = 0")]).select(
            *_NODE_COLUMNS, "about"
        )
    )
    closed_leaves = existing_leaves.filter("tier > 0")
    *lower_tiers, subroots = _build_tiers(
        open_leaves, shape, _compute_peaks(closed_leaves, len(spans))
    )
    root, subroot_proofs = _build_top_tree(subroots, shape)
    leaf_proofs, *upper_tiers = _propagate_proofs(lower_tiers, subroot_proofs, shape)
    return _assemble_manifest(
        root,
        subroots,
        (
            stack([leaf_proofs, _extend_proofs(closed_leaves, upper_tiers)])
            if upper_tiers
            else leaf_proofs
        ),
    )


def verify_rows(
    docs: DataFrame, entries: DataFrame, root: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return ``doc_id, verified`` per row: whether an entry proves it against a trusted ``root``.

    The entries may be untrusted. Proofs are checked without a shuffle, and only digests are joined.
    """
    verified_leaves = entries.filter(folded_root("leaf") == root).select(
        "leaf", lit(True).alias("proven")
    )
    doc_digests = docs.select("doc_id", leaf_digest(fields).alias("leaf"))
    joined = null_safe_join(doc_digests, verified_leaves.distinct(), ["leaf"], "left")
    return joined.select("doc_id", col("proven").isNotNull().alias("verified"))


def _build_leaves(
    docs: DataFrame, fields: Sequence[str], metadata_cols: Sequence[Column | str]
) -> DataFrame:
    """Return one leaf node per row, with ``metadata_cols`` packed into the ``about`` struct."""
    with workspace(docs.sparkSession) as materialize:
        # Materialize first: the sort samples its input, which would hash every text twice.
        leaves = materialize(
            docs.select(
                col("source").alias("tree"),
                leaf_digest(fields).alias("digest"),
                struct(*metadata_cols).alias("about"),
            )
        )
        leaves = number_rows(
            leaves, ["about.doc_id", "digest"], "place", ["tree"], "nodes"
        )
    return leaves.withColumn("place", col("place") - 1)


def _build_top_tree(
    subroots: DataFrame, shape: TreeShape
) -> tuple[str | None, DataFrame]:
    """Return the root over all sources, and each ``subroot`` with its proof in the top-level tree."""
    subroots = subroots.select(col("tree").alias("source"), "digest")
    top_leaves = number_rows(subroots, ["source"], "place", size="nodes")
    *tiers, root_tier = _build_tiers(
        top_leaves.withColumns({"tree": lit(0), "place": col("place") - 1}), shape
    )
    empty_proof = array().cast(_PROOF_DDL)
    subroot_proofs = _propagate_proofs(
        tiers, root_tier.select("tree", "place", empty_proof.alias("witness")), shape
    )[0]
    return root_tier.agg(F.max("digest")).first()[0], subroot_proofs.select(
        col("source").alias("tree"),
        lit(0).cast("bigint").alias("place"),
        "witness",
        col("digest").alias("subroot"),
    )


def _assemble_manifest(
    root: str | None, subroots: DataFrame, leaves: DataFrame
) -> Manifest:
    source = col("tree").alias("source")
    entries = leaves.select(
        "about.*",
        source,
        "place",
        col("digest").alias("leaf"),
        "subroot",
        lit(root).cast("string").alias("root"),
        "witness",
    )
    return Manifest(
        root, subroots.select(source, col("digest").alias("subroot")), entries
    )


def _assign_peaks(
    leaves: DataFrame, spans: Sequence[int], shape: TreeShape
) -> DataFrame:
    """Add each leaf's ``peak`` position, ``tier`` and ``span``, and truncate its proof at the peak."""
    is_full = (
        expr(f"int(place div {span:d} < before div {span:d})") for span in spans[1:]
    )
    return (
        leaves.withColumn("tier", sum(is_full, lit(0)))
        .withColumn("span", lit(list(spans))[col("tier")])
        .withColumn("peak", expr("place div span"))
        .withColumn("witness", F.slice("witness", 1, col("tier") * shape.block_levels))
    )


def _compute_peaks(closed_leaves: DataFrame, num_tiers: int) -> list[DataFrame]:
    """Return the peak nodes of each non-leaf tier, deriving each digest from the peak's first leaf."""
    peaks = closed_leaves.filter("place % span = 0").select(
        "tier",
        "tree",
        col("peak").alias("place"),
        expr("(nodes + span - 1) div span").alias("nodes"),
        folded_root("digest").alias("digest"),
    )
    peaks = keep(peaks)
    return [
        peaks.filter(col("tier") == tier).select(*_NODE_COLUMNS)
        for tier in range(1, num_tiers)
    ]


def _extend_proofs(
    closed_leaves: DataFrame, upper_tiers: Sequence[DataFrame]
) -> DataFrame:
    """Extend each leaf's proof with the proof of its peak, looked up in ``upper_tiers``."""
    peak_proofs = stack(
        nodes.select(lit(tier), "tree", "place", "witness", "subroot").toDF(
            "tier", "tree", "peak", "onward", "subroot"
        )
        for tier, nodes in enumerate(upper_tiers, start=1)
    )
    leaves = broadcast_or_salted_join(
        closed_leaves, keep(peak_proofs), ["tier", "tree", "peak"]
    )
    return leaves.withColumn("witness", concat("witness", "onward"))


def _build_tiers(
    nodes: DataFrame, shape: TreeShape, peaks: Sequence[DataFrame] = ()
) -> list[DataFrame]:
    """Return ``nodes`` and successive tiers of block roots, ending with one root per tree.

    Each DataFrame in ``peaks`` holds the roots of previously completed blocks and is unioned into
    the corresponding tier.
    """

    def compute_block_root(block: pa.Table) -> pa.Table:
        _, _, root = _build_block_tree(block, shape)
        first_row = block.slice(0, 1)
        num_blocks = -(-first_row["nodes"][0].as_py() // shape.block_nodes)
        return pa.table(
            {
                "tree": first_row["tree"],
                "place": first_row["block"],
                "nodes": [num_blocks],
                "digest": [root],
            }
        )

    def build_parent_tier(tier: DataFrame) -> DataFrame:
        blocks = _assign_blocks(tier.select(*_NODE_COLUMNS), shape).groupBy(
            *_BLOCK_KEYS
        )
        return blocks.applyInArrow(
            compute_block_root, nodes.select(*_NODE_COLUMNS).schema.toNullable()
        )

    tiers = [nodes]
    for tier_peaks in peaks:
        tiers.append(keep(build_parent_tier(tiers[-1]).union(tier_peaks)))
    while (
        len(tiers) == len(peaks) + 1 or not tiers[-1].filter(col("nodes") > 1).isEmpty()
    ):
        tiers.append(keep(build_parent_tier(tiers[-1])))
    return tiers


def _propagate_proofs(
    tiers: Sequence[DataFrame], parent_proofs: DataFrame, shape: TreeShape
) -> list[DataFrame]:
    """Return the tiers with complete proofs, given the proofs of the last tier's block roots.

    Each node also inherits the extra columns of its block root.
    """
    inherited_cols = [
        name
        for name in parent_proofs.columns
        if name not in ("tree", "place", "witness")
    ]
    added_cols = ["witness", *inherited_cols]
    completed_tiers = []

    def attach_proofs(block: pa.Table, root: pa.Table) -> pa.Table:
        block, proofs, _ = _build_block_tree(block, shape)
        root_proof = root["witness"][0].as_py()
        columns = {
            name: pa.repeat(root[name][0], len(block)) for name in inherited_cols
        }
        columns["witness"] = pa.array(
            [proof + root_proof for proof in proofs], _PROOF_TYPE
        )
        return pa.table({**dict(zip(block.column_names, block.columns)), **columns})

    for nodes in reversed(tiers):
        roots = parent_proofs.select("tree", "place", *added_cols).toDF(
            *_BLOCK_KEYS, *added_cols
        )
        blocks = _assign_blocks(nodes, shape)
        schema = blocks.schema.toNullable()
        for name in added_cols:
            schema.add(name, roots.schema[name].dataType)
        cogrouped = blocks.groupBy(*_BLOCK_KEYS).cogroup(roots.groupBy(*_BLOCK_KEYS))
        parent_proofs = cogrouped.applyInArrow(attach_proofs, schema)
        completed_tiers.append(parent_proofs)
    return completed_tiers[::-1]


def _assign_blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    return nodes.withColumn("block", expr(f"place div {shape.block_nodes:d}"))


def _build_block_tree(
    block: pa.Table, shape: TreeShape
) -> tuple[pa.Table, list[MerkleProof], str | None]:
    """Return a block's sorted nodes, their in-block proofs and its root. A peak's block is empty."""
    block = block.sort_by("place")
    frontier = Frontier(
        shape.arity, shape.height(block["nodes"][0].as_py() if len(block) else 0)
    )
    proofs = [frontier.append(digest) for digest in block["digest"].to_pylist()]
    return block, proofs, frontier.close()
