"""An exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

Tiling the whole corpus would take quadratic time, so three filters run first. None of them
introduces false negatives:

1. Documents with identical shingle sets are collapsed to a single representative.
2. Matching sets must share several of their smallest hashes, so sets that don't are pruned.
   Shingles are materialized only for the remaining *candidates*.
3. Matching sets must share one of their rarest shingles (prefix filtering). The first document
   with such a shingle is its *pivot*, and sets with the same pivot and size band form a *pool*.

Pools are split into blocks of bounded size. The first pass compares each set within one block. The
remaining tiles are processed only for pools that are not yet connected, so a cluster of near
duplicates takes linear work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    struct,
    when,
    xxhash64,
)

from inkmill.llm.arrays import (
    to_binary_array,
    lists,
    lengths_to_offsets,
    concat_ranges,
    get_offsets_and_bytes,
    slice_text_batches,
)
from inkmill.llm.components import connected_components
from inkmill.llm.key_filter import broadcast_or_bloom_join
from inkmill.llm.tiles import SimilaritySettings, link_tile
from inkmill.llm.workspace import Store, keep, workspace
from inkmill.operators.joins import null_safe_join
from inkmill.operators.sizing import (
    broadcast_if_small,
    estimated_bytes,
    repartition_if_few_splits,
)

# Target number of shingles per block. Each set is also charged a fixed overhead, which bounds the
# number of pairs in a tile of small sets.
BLOCK_SHINGLES = 1 << 19
_SET_OVERHEAD = 2048

# In a large pool, one in this many sets is replicated to more than one initial tile.
_CROSS_BLOCK_SAMPLING = 8

# The frequency sketch has 1 to 2,048 slices of 4,096 counters, so its broadcast is at most 32 MB.
_SKETCH_SLICE = 1 << 12
_MAX_SKETCH_SLICES = 1 << 11
_BYTES_PER_COUNTER = 128

_POOL_KEYS = ["pivot", "band"]


def jaccard_components(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster a DataFrame of ``doc_id, text`` by Jaccard similarity.

    Returns ``doc_id, n_shingles, component_id`` for each input row.

    ``component_id`` is the smallest id in the connected component. Text is tokenized on ASCII
    whitespace, with A-Z lowercased. A text with fewer words than the shingle size forms a single
    shingle, and a text that is null or has no words matches nothing. The threshold is inclusive.

    Rows with the same id, including repeated rows, are treated as one document with the matches of
    all their texts. A row with a null id matches nothing and has a null component. Other columns
    are ignored, and empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    with workspace(docs.sparkSession) as store:
        profiles = store(
            _build_set_profiles(repartition_if_few_splits(texts, "doc_id"), similarity)
        )
        valid_profiles = profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        duplicates = store(_link_identical_sets(valid_profiles))
        candidates = broadcast_or_bloom_join(
            texts,
            store(_find_candidate_ids(valid_profiles, duplicates)),
            ["doc_id"],
            "left_semi",
        )
        shingle_sets = store(_build_shingle_sets(candidates.distinct(), similarity))
        members = store(_assign_pools(shingle_sets, similarity, block_shingles, store))
        edges = _link_tiles(
            store(_build_initial_tiles(members)), shingle_sets, similarity
        )
        components = connected_components(edges.union(duplicates.drop("digest")), store)
        remaining_tiles = store(
            _build_remaining_tiles(members, components, block_shingles)
        )
        if remaining_tiles.count():
            edges = _link_tiles(remaining_tiles, shingle_sets, similarity)
            components = connected_components(edges.union(components), store)
        labelled = _add_component_labels(
            profiles.select("doc_id", "n_shingles"), components
        )
        return keep(labelled.withColumnRenamed("label", "component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the lowest-id document in each ``jaccard_components`` cluster, preserving all columns.

    Rows with the same id are kept or dropped together. Rows with a null id are always kept.
    """
    duplicate_ids = (
        jaccard_components(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def _build_set_profiles(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute each shingle set's size, digest and smallest hashes (``probes``).

    A matching pair shares at least ``needed`` of those hashes.
    """

    def probe_margin(sizes: np.ndarray) -> np.ndarray:
        return 4 + sizes // 20

    def compute_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            offsets, shingles = similarity.shingle_sets(batch["text"])
            sizes = np.diff(offsets)
            # A match leaves at most size - min_overlap shingles unshared, so the first
            # ``probe_margin`` shared shingles appear in the probes of both sets.
            min_overlap = similarity.least_overlap(sizes)
            probe_counts = np.minimum(sizes, sizes - min_overlap + probe_margin(sizes))
            probe_hashes = shingles[concat_ranges(offsets[:-1], probe_counts)].view(
                np.int64
            )
            digests = [
                blake2b(shingles[start:end], digest_size=16).digest()
                for start, end in pairwise(offsets)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "probes": lists(lengths_to_offsets(probe_counts), probe_hashes),
                    "needed": np.minimum(min_overlap, probe_margin(min_overlap)),
                }
            )

    schema = "doc_id bigint, n_shingles bigint, digest binary, probes array<bigint>, needed bigint"
    return texts.mapInArrow(compute_profiles, schema)


def _link_identical_sets(profiles: DataFrame) -> DataFrame:
    """Return ``digest, doc_id, first_id`` for documents with the same set as a lower-id one."""
    groups = profiles.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n")
    )
    duplicates = null_safe_join(
        profiles.select("digest", "doc_id"), groups.filter("n > 1"), ["digest"]
    )
    return duplicates.drop("n").filter("doc_id != first_id")


def _find_candidate_ids(profiles: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the ids of representatives that share enough probes with other documents."""
    unshared_probes = (
        profiles.select("doc_id", explode("probes").alias("probe"))
        .groupBy("probe")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n"))
        .filter("n = 1")
        .select("doc_id", lit(-1).alias("shared"))
    )
    representatives = profiles.join(duplicates, ["digest", "doc_id"], "left_anti")
    return (
        profiles.select("doc_id", size("probes").alias("shared"))
        .union(unshared_probes)
        .unionByName(
            representatives.select("doc_id", "needed"), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg((F.sum("shared") >= F.min("needed")).alias("suspect"))
        .filter("suspect")
    )


def _build_shingle_sets(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles = to_binary_array(*similarity.shingle_sets(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    return texts.mapInArrow(compute_shingles, "doc_id bigint, shingles binary")


def _build_frequency_sketch(shingle_sets: DataFrame) -> np.ndarray:
    """Count shingles per hash bucket across all sets. Accuracy only affects performance."""
    target_slices = estimated_bytes(shingle_sets) // (
        _BYTES_PER_COUNTER * _SKETCH_SLICE
    )
    num_slices = min(target_slices + 1, _MAX_SKETCH_SLICES)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_slices * _SKETCH_SLICE, np.float32)
        for batch in batches:
            shingles = get_offsets_and_bytes(batch["shingles"])[1].view(np.uint64)
            np.add.at(
                counts,
                (shingles % np.uint64(len(counts))).view(np.int64),
                np.float32(1),
            )
        packed_counts = to_binary_array(
            np.arange(num_slices + 1) * _SKETCH_SLICE, counts
        )
        yield pa.record_batch({"slice": np.arange(num_slices), "counts": packed_counts})

    def merge_counts(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            get_offsets_and_bytes(batch["counts"])[1].view(np.float32)
            for batch in batches
        )
        total = sum(
            counts.reshape(-1, _SKETCH_SLICE).sum(axis=0) for counts in partial_counts
        )
        yield pa.record_batch({"slice": [key[0].as_py()], "counts": [total.tobytes()]})

    schema = "slice bigint, counts binary"
    sketch = np.zeros((num_slices, _SKETCH_SLICE), np.float32)
    for row in (
        shingle_sets.mapInArrow(count_shingles, schema)
        .groupBy("slice")
        .applyInArrow(merge_counts, schema)
        .collect()
    ):
        sketch[row.slice] = np.frombuffer(row.counts, np.float32)
    return sketch.ravel()


def _explode_prefixes(
    shingle_sets: DataFrame, similarity: SimilaritySettings, store: Store
) -> DataFrame:
    """Return one row per shingle in each set's prefix (its rarest shingles).

    A matching pair shares a shingle from the smaller set's indexing prefix, flagged by ``leads``.
    """
    broadcast_sketch = shingle_sets.sparkSession.sparkContext.broadcast(
        _build_frequency_sketch(shingle_sets)
    )

    def compute_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = broadcast_sketch.value
        for batch in batches:
            offsets, data = get_offsets_and_bytes(batch["shingles"])
            sizes = np.diff(offsets) // 8
            prefix_lengths = sizes - similarity.least_overlap(sizes) + 1
            prefixes = []
            for (start, end), length in zip(pairwise(offsets), prefix_lengths):
                shingles = data[start:end].view(np.uint64)
                order = np.argsort(
                    counts[shingles % np.uint64(len(counts))], kind="stable"
                )
                prefixes.append(shingles[order[:length]].view(np.int64))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "lead": sizes - similarity.least_overlap_with_larger(sizes) + 1,
                    "prefix": lists(
                        lengths_to_offsets(prefix_lengths), np.concatenate(prefixes)
                    ),
                }
            )

    schema = "doc_id bigint, size bigint, lead bigint, prefix array<bigint>"
    return (
        store(shingle_sets.mapInArrow(compute_prefixes, schema))
        .select(
            "doc_id", "size", "lead", posexplode("prefix").alias("place", "shingle")
        )
        .select(
            "doc_id", "size", "shingle", (col("place") < col("lead")).alias("leads")
        )
    )


def _assign_pools(
    shingle_sets: DataFrame,
    similarity: SimilaritySettings,
    block_shingles: int,
    store: Store,
) -> DataFrame:
    """Return ``pivot, band, doc_id, weight`` per pool member, plus the pool's ``blocks`` count."""
    prefixes = _explode_prefixes(shingle_sets, similarity, store)
    pivots = (
        prefixes.groupBy("shingle")
        .agg(
            F.min(when(col("leads"), col("doc_id"))).alias("pivot"),
            count("*").alias("n"),
        )
        .filter("n > 1 AND pivot IS NOT NULL")
    )
    neighbours = store(
        null_safe_join(prefixes, pivots, ["shingle"])
        .groupBy("pivot", "doc_id", "size")
        .agg(F.max("leads").alias("leads"))
    )
    # A set's larger matches are in its own band or the next, so also add each set to the band below.
    band_width = math.log(100 / similarity.percent) + 1e-9
    own_band = floor(log("size") / band_width)
    members = neighbours.withColumn(
        "band", explode(array(own_band, own_band - 1))
    ).withColumns(
        {
            "weight": col("size") + _SET_OVERHEAD,
            "leads": col("leads") & (col("band") == own_band),
        }
    )
    pools = members.groupBy(*_POOL_KEYS).agg(
        _num_blocks(F.sum("weight"), count("*"), block_shingles).alias("blocks"),
        (F.max("leads") & (count("*") > 1)).alias("has_pairs"),
    )
    pools = pools.filter("has_pairs").drop("has_pairs")
    return null_safe_join(
        members.select(*_POOL_KEYS, "doc_id", "weight"), pools, _POOL_KEYS
    )


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Build the first-pass tiles by assigning each set to one block of its first pivot.

    These connect most of each cluster. A sample of sets is also replicated to an earlier block and
    to their other large pools, which connects those blocks and pools to each other.
    """
    is_first_pivot = col("pivot") == F.min("pivot").over(Window.partitionBy("doc_id"))
    is_replicated = (col("blocks") > 1) & (
        pmod(F.hash("doc_id", *_POOL_KEYS), lit(_CROSS_BLOCK_SAMPLING)) == 0
    )
    block = pmod(xxhash64("doc_id", *_POOL_KEYS), col("blocks"))
    tile_ids = array_compact(
        array(
            block,
            when(is_replicated & (block > 0), floor(block / _CROSS_BLOCK_SAMPLING)),
        )
    )
    return (
        members.withColumn("first", is_first_pivot)
        .filter(col("first") | is_replicated)
        .select(*_POOL_KEYS, "doc_id", explode(tile_ids).alias("tile"))
        .withColumns({"label": col("doc_id"), "side": lit(0)})
    )


def _build_remaining_tiles(
    members: DataFrame, components: DataFrame, block_shingles: int
) -> DataFrame:
    """Build tiles comparing sets outside a pool's largest component against the whole pool."""
    members = _add_component_labels(members, components)
    component_sizes = members.groupBy(*_POOL_KEYS, "label").agg(
        F.sum("weight").alias("w"), count("*").alias("n")
    )
    pools = component_sizes.groupBy(*_POOL_KEYS).agg(
        F.max(struct("w", "n", "label")).alias("main"),
        *(F.sum(c).alias(c) for c in ("w", "n")),
    )
    main_weight = col("main.w")
    main_count = col("main.n")
    pools = pools.filter(col("n") > main_count).select(
        *_POOL_KEYS,
        col("main.label").alias("main"),
        _num_blocks(
            col("w") - main_weight, col("n") - main_count, block_shingles
        ).alias("strays"),
        _num_blocks(main_weight, main_count, block_shingles).alias("mains"),
    )
    doc_hash = xxhash64("doc_id")
    num_outside_blocks = col("strays")
    num_main_blocks = col("mains")
    is_outside_main = col("label") != col("main")
    single_block_case = when(col("blocks") == 1, 0)
    own_block = single_block_case.when(
        is_outside_main, pmod(doc_hash, num_outside_blocks)
    ).otherwise(num_outside_blocks + pmod(doc_hash, num_main_blocks))
    last_block = single_block_case.when(
        is_outside_main, num_outside_blocks + num_main_blocks - 1
    ).otherwise(num_outside_blocks - 1)
    other_block = col("other")
    tile_id = greatest(own_block, other_block) * num_outside_blocks + least(
        own_block, other_block
    )
    return (
        null_safe_join(members, pools, _POOL_KEYS)
        .withColumn("other", explode(sequence(lit(0), last_block)))
        .withColumns(
            {"tile": tile_id, "side": signum(own_block - other_block).cast("int")}
        )
        .select(*_POOL_KEYS, "doc_id", "tile", "label", "side")
    )


def _link_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        return link_tile(tile, similarity)

    return (
        shingle_sets.join(broadcast_if_small(tiles), "doc_id")
        .select(*_POOL_KEYS, "tile", "side", "label", "shingles")
        .groupBy(*_POOL_KEYS, "tile")
        .applyInArrow(find_edges, "node bigint, component bigint")
    )


def _add_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    labels = broadcast_if_small(components).toDF("doc_id", "label")
    return df.join(labels, "doc_id", "left").withColumn(
        "label", coalesce("label", "doc_id")
    )


def _num_blocks(weight: Column, num_sets: Column, block_shingles: int) -> Column:
    return least(ceil(weight / block_shingles), num_sets)
