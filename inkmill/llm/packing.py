"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

Full windows are split off the start of long documents, and each document's remainder becomes a
bin-packing item. Each task tokenizes its own documents and packs them in size-bounded pools, so
neither text nor token ids are shuffled, and no large source or duplicate group can overload a task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from inkmill.llm.arrays import (
    to_binary_array,
    slice_by_size,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from inkmill.llm.tokens import (
    TOKEN_ID_DTYPE,
    get_equivalent_ranks,
    build_library_encoder,
    broadcast_tokenizer,
)
from inkmill.operators.sizing import repartition_if_few_splits

# Approximate size of a document pool, in windows.
POOL_WINDOWS = 256

# Minimum filler length in tokens, relaxed only if the windows cannot be filled otherwise.
_MIN_FILLER_LENGTH = 16

# Bytes of text per slice. Each distinct word is tokenized once per slice.
_SLICE_BYTES = 8 << 20

# A sequence id is the partition id followed by this many bits for the index within the partition.
_SEQUENCE_BITS = 33


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    eos_id: int,
    capacity: int = 2048,
    max_padding: float = 0.01,
) -> DataFrame:
    """Split ``doc_id, text`` into pieces and pack them into sequences of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, the token ``ids`` as little-endian 32-bit integers, its ``sequence_id``
    and its ``offset`` in that sequence. ``eos_id`` is appended to every document. Items stay intact
    if that leaves at most the fraction ``max_padding`` of a pool's window capacity unused. Otherwise
    some are split into filler: first the remainders of documents that already exceeded a window,
    then the longest of the other items.

    A null or empty text yields only ``eos_id``. Every row is packed, including duplicates and rows
    with a null id, and other columns are ignored. Ties are broken by id and text, so task retries
    produce the same sequences. A sequence only contains documents from one partition. Empty input
    gives no pieces.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "the capacity must be positive, and max_padding a share below 1"
        )
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)
    ranks_bc = docs.sparkSession.sparkContext.broadcast(
        get_equivalent_ranks(tokenizer_bc.value)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = build_library_encoder(tokenizer_bc.value, ranks=ranks_bc.value)
        next_sequence_id = 0
        tokenized = (
            pa.record_batch({"doc_id": batch["doc_id"], "ids": encoder(batch["text"])})
            for batch in slice_text_batches(batches, _SLICE_BYTES)
        )
        for pool in _batch_into_pools(tokenized, POOL_WINDOWS * capacity):
            pieces = _pack_pool(pool, eos_id, capacity, max_padding, next_sequence_id)
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    schema = (
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint,"
        " sequence_id bigint, offset bigint"
    )
    partition_offset = shiftleft(spark_partition_id().cast("bigint"), _SEQUENCE_BITS)
    return (
        repartition_if_few_splits(texts, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, schema)
        .withColumn("sequence_id", partition_offset + col("sequence_id"))
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence, with padded ``ids`` and its pieces' ``offsets`` and ``doc_ids``.

    ``length`` is the token count before padding. A sequence whose length is a power of two can be
    batched as is, so it is not padded.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            when(bit_count("length") == 1, concatenated_ids)
            .otherwise(padded_ids)
            .alias("ids"),
            "length",
            col("pieces.offset").alias("offsets"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )


def partition_by_differencing(
    sizes: Sequence[int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Balance items across ``num_windows`` windows and return each window's load and item indices.

    Each item starts in its own partition. The two partitions with the largest spread between their
    maximum and minimum window load are merged, pairing the fullest windows of one with the emptiest
    of the other, until one remains. A partition is stored as a heap of its non-empty windows.
    """
    partitions = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, max_load, windows = heapq.heappop(partitions)
        _, _, other_max_load, other_windows = partitions[0]
        max_load = max(max_load, other_max_load)
        if len(other_windows) > len(windows):
            windows, other_windows = other_windows, windows
        other_windows.sort(reverse=True)
        for i in range(num_windows - len(windows), len(other_windows)):
            (load, items), (other_load, other_items) = (
                heapq.heappop(windows),
                other_windows[i],
            )
            items += other_items
            other_windows[i] = (load + other_load, items)
            max_load = max(max_load, load + other_load)
        for window in other_windows:
            heapq.heappush(windows, window)
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heapq.heapreplace(
            partitions, (min_load - max_load, tiebreaker, max_load, windows)
        )
    return partitions[0][3] if partitions else []


def fit_windows(
    sizes: Sequence[int], capacity: int, most: int
) -> list[list[int]] | None:
    """Add windows from the lower bound until none overflows; return None if ``most`` is exceeded."""
    num_windows = -(-sum(sizes) // capacity)
    while num_windows <= most:
        windows = partition_by_differencing(sizes, num_windows)
        overflow = sum(load - capacity for load, _ in windows if load > capacity)
        if not overflow:
            return [items for _, items in windows]
        num_windows += -(-overflow // capacity)
    return None


def _place(
    starts: np.ndarray, sizes: np.ndarray, capacity: int, most: int
) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
    """Pack items into up to ``most`` windows, splitting more of the leading items until they fit."""
    items, num_to_split = list(zip(sizes.tolist(), starts.tolist())), max(1, most // 16)
    filler, min_length = [], _MIN_FILLER_LENGTH
    while (
        windows := fit_windows([size for size, _ in items + filler], capacity, most)
    ) is None:
        if not items:
            items, filler, min_length = (
                sorted(filler, reverse=True),
                [],
                max(1, min_length // 2),
            )
        for size, start in items[:num_to_split]:
            # Split into a half, a quarter and so on: differencing needs small items of many sizes.
            shifts = range((size // min_length).bit_length())
            split_points = sorted({0, size, *(size >> shift for shift in shifts)})
            filler += [
                (end - begin, start + begin) for begin, end in pairwise(split_points)
            ]
        items, num_to_split = items[num_to_split:], num_to_split + num_to_split // 2 + 1
    sizes, starts = np.array(items + filler, np.int64).reshape(-1, 2).T
    return starts, sizes, windows


def _pack_pool(
    pool: pa.RecordBatch,
    eos_id: int,
    capacity: int,
    max_padding: float,
    first_sequence_id: int,
) -> pa.RecordBatch:
    """Pack a pool of documents and return the pieces, ordered by sequence and offset."""
    lengths = list_lengths(pool["ids"])
    token_ids = np.insert(pool["ids"].flatten().to_numpy(), np.cumsum(lengths), eos_id)
    lengths += 1
    doc_offsets = lengths_to_offsets(lengths)
    full_window_counts, remainders = np.divmod(lengths, capacity)
    full_window_starts = np.repeat(
        doc_offsets[:-1], full_window_counts
    ) + capacity * concat_ranges(np.zeros_like(full_window_counts), full_window_counts)
    max_windows = int(np.ceil(len(token_ids) / capacity / (1 - max_padding))) - len(
        full_window_starts
    )
    items = np.lexsort((-remainders, full_window_counts == 0))
    items = items[remainders[items] > 0]
    starts, sizes, windows = _place(
        (doc_offsets[1:] - remainders)[items], remainders[items], capacity, max_windows
    )

    order = np.fromiter(chain.from_iterable(windows), np.int64)
    starts = np.concatenate([full_window_starts, starts[order]])
    sizes = np.concatenate([np.full(len(full_window_starts), capacity), sizes[order]])
    pieces_per_sequence = np.array(
        [1] * len(full_window_starts) + [len(window) for window in windows]
    )
    sequence_idx = np.repeat(np.arange(len(pieces_per_sequence)), pieces_per_sequence)
    doc_idx = np.searchsorted(doc_offsets, starts, side="right") - 1
    piece_offsets = lengths_to_offsets(sizes)
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(doc_idx),
            "start": starts - doc_offsets[doc_idx],
            "length": sizes,
            "ids": to_binary_array(
                piece_offsets,
                np.concatenate(
                    [
                        token_ids[start : start + size]
                        for start, size in zip(starts, sizes)
                    ]
                ),
            ),
            "doc_tokens": lengths[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": piece_offsets[:-1]
            - piece_offsets[lengths_to_offsets(pieces_per_sequence)[sequence_idx]],
        }
    )


def _batch_into_pools(
    batches: Iterable[pa.RecordBatch], pool_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch documents into pools of about ``pool_tokens`` tokens; the last absorbs the remainder."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        pools = [
            batch[rows]
            for rows in slice_by_size(list_lengths(batch["ids"]) + 1, pool_tokens)
        ]
        yield from pools[:-2]
        pending = pools[-2:]
    if pending:
        yield pa.concat_batches(pending)
