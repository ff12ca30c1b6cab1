"""Substring deduplication: remove passages that occur more than once in a corpus.

1. Recompression assigns every window an anchor symbol. The windows around one anchor form a
   *segment*, and only one row per segment is shuffled, keyed by its anchor.
2. If an anchor occurs once, its windows are unique. Segments with the same words are duplicates.
3. Where different segments share an anchor, such as at the ends of a duplicate passage, their
   windows are compared individually.

Text is shuffled only for documents with a duplicate or an ambiguous segment. A task emits at most
one row per anchor per text slice. Above a terabyte, those rows are pre-aggregated within groups of
tasks and one per group is forwarded, so even a passage in every document creates no hot key.

Words are compared by 64-bit hashes with a new secret key on every run, so different windows collide
with a probability of only about one in 2**64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    lag,
    lead,
    spark_partition_id,
    struct,
    zeroifnull,
)

from inkmill.llm.arrays import (
    to_binary_array,
    run_start_mask,
    covered,
    list_lengths,
    lists,
    mix64,
    slice_text_batches,
)
from inkmill.llm.key_filter import bloom_filter_join
from inkmill.llm.recompression import select_anchors
from inkmill.llm.words import SpanHasher, Words, new_secret
from inkmill.llm.workspace import Store, keep, workspace
from inkmill.operators.sizing import estimated_bytes, repartition_if_few_splits

# Rows with equal id and text have the same duplicate spans, so null and non-unique ids are safe.
_ROW_KEY = ["row_id", "text_hash"]

# Bytes of stored text per pre-aggregation group: roughly a million candidates for a hot anchor.
GROUP_BYTES = 1 << 40
_MAX_GROUPS = 1 << 12

_CANDIDATE_SCHEMA = (
    "row_id bigint, text_hash int, first int, windows int, key bigint, content bigint,"
    " repeated boolean, contested boolean"
)
_RESULT_SCHEMA = (
    "struct<text: string, n_words: bigint, n_removed: bigint,"
    " removed: array<struct<start: bigint, length: bigint>>>"
)


def remove_duplicate_substrings(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs at another position.

    All occurrences are removed, including those within one document. Words are delimited by ASCII
    whitespace and removed with their trailing whitespace; the rest of the text is unchanged. Adds
    ``n_words``, ``n_removed`` and the ``removed`` spans, whose ``start`` is a 0-based word index.

    Every row is returned. A null text stays null and has no words. Identical rows are duplicates of
    each other, ``doc_id`` may be null or non-unique, and existing columns with the added names are
    replaced. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    keyed = docs.select(
        zeroifnull(col("doc_id").cast("bigint")).alias("row_id"),
        F.hash("text").alias("text_hash"),
        struct("*").alias("row"),
    )
    texts = keyed.select(*_ROW_KEY, col("row.text").alias("text"))
    with workspace(docs.sparkSession) as store:
        num_groups = min(estimated_bytes(docs) // GROUP_BYTES + 1, _MAX_GROUPS)
        secret = new_secret()

        def find_matches(
            df: DataFrame, build_fn: Callable[..., pa.RecordBatch]
        ) -> DataFrame:
            candidates = _generate_candidates(
                df, partial(build_fn, window=window, secret=secret)
            )
            return _compare_candidates(candidates, num_groups, store)

        segments = store(
            find_matches(
                repartition_if_few_splits(texts, "row_id"), _build_anchor_candidates
            )
        )
        ambiguous = store(_collect_starts_by_row(segments.filter("contested")))
        windows = find_matches(
            bloom_filter_join(texts, ambiguous, _ROW_KEY), _build_window_candidates
        )
        duplicates = keep(
            _collect_starts_by_row(segments.unionByName(windows).filter("repeated"))
        )

    @arrow_udf(_RESULT_SCHEMA)
    def remove_spans_udf(
        columns: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        batches = (pa.record_batch(list(pair), ["text", "starts"]) for pair in columns)
        return (_remove_spans(batch, window) for batch in slice_text_batches(batches))

    deduplicated = bloom_filter_join(keyed, duplicates, _ROW_KEY, "left").select(
        "row", remove_spans_udf.asNondeterministic()("row.text", "starts").alias("cut")
    )
    row = col("row")
    for name in ("text", "n_words", "n_removed", "removed"):
        row = row.withField(name, col("cut")[name])
    return deduplicated.select(row.alias("row")).select("row.*")


def _generate_candidates(
    texts: DataFrame, build_fn: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    # Sort so that a retried task produces the same slices and therefore emits the same rows.
    return texts.sortWithinPartitions(*_ROW_KEY).mapInArrow(
        lambda batches: map(build_fn, slice_text_batches(batches)), _CANDIDATE_SCHEMA
    )


def _compare_candidates(
    candidates: DataFrame, num_groups: int, store: Store
) -> DataFrame:
    """Return the ``repeated`` candidates, plus one per distinct content of a ``contested`` key."""
    if num_groups > 1:
        grouped = candidates.withColumn("group", spark_partition_id() % num_groups)
        candidates = store(_flag_duplicates(grouped, "group", "key"))
        flagged = _flag_duplicates(candidates.filter("leads"), "key").union(
            candidates.filter("NOT leads")
        )
    else:
        flagged = _flag_duplicates(candidates, "key")
    matches = flagged.filter("repeated OR contested")
    return matches.select(*_ROW_KEY, "first", "windows", "repeated", "contested")


def _flag_duplicates(candidates: DataFrame, *key_cols: str) -> DataFrame:
    """Flag duplicates per key. The row marked ``leads`` can represent its key in later stages."""
    by_key = Window.partitionBy(*key_cols).orderBy("content")
    full_frame = by_key.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    content = col("content")
    previous = lag("content").over(by_key)
    equals_previous = previous.eqNullSafe(content)
    has_duplicate = equals_previous | lead(content).over(by_key).eqNullSafe(content)
    has_conflict = F.min(content).over(full_frame) != F.max(content).over(full_frame)
    return candidates.withColumns(
        {
            "repeated": col("repeated") | has_duplicate,
            "contested": (has_conflict | F.max("contested").over(full_frame))
            & ~equals_previous,
            "leads": previous.isNull(),
        }
    )


def _collect_starts_by_row(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy(*_ROW_KEY).agg(
        collect_set(struct("first", "windows")).alias("starts")
    )


def _build_anchor_candidates(
    batch: pa.RecordBatch, window: int, secret: int
) -> pa.RecordBatch:
    """Build one candidate per anchor in the batch, from its first to its last assigned window."""
    words = Words(batch["text"])
    hashes = words.hashes(secret)
    starts = words.window_starts(window)
    symbols, anchors = select_anchors(hashes, window)
    anchors = anchors[starts]
    first = np.full(len(symbols.names), len(words))
    last = np.full(len(symbols.names), -1)
    np.minimum.at(first, anchors, starts)
    np.maximum.at(last, anchors, starts)
    used = np.flatnonzero(last >= 0)
    symbols = symbols.take(used)
    first = first[used]
    last = last[used]
    hash_span = SpanHasher(hashes)
    # Include the context so that even short symbols of common words rarely share a key by chance.
    key = symbols.names ^ hash_span(symbols.low, symbols.high)
    return _claims(
        batch, words, first, last - first + 1, key, hash_span(first, last + window)
    )


def _build_window_candidates(
    batch: pa.RecordBatch, window: int, secret: int
) -> pa.RecordBatch:
    """Build one candidate for each window in the rows' ``starts``."""
    words = Words(batch["text"])
    hashes = words.hashes(secret)
    first = np.flatnonzero(_build_word_mask(words, batch["starts"], 1))
    key, content = (SpanHasher(hashes, seed)(first, first + window) for seed in (0, 1))
    return _claims(batch, words, first, np.ones_like(first), key, content)


def _claims(
    batch: pa.RecordBatch,
    words: Words,
    first: np.ndarray,
    window_counts: np.ndarray,
    key: np.ndarray,
    content: np.ndarray,
) -> pa.RecordBatch:
    """Compare candidates within the batch. One represents each key; the rest get salted keys."""
    order = np.argsort(key)
    is_new_key = run_start_mask(key[order])
    shared = np.flatnonzero(~(is_new_key & np.roll(is_new_key, -1)))
    order[shared] = order[shared][
        np.lexsort((content[order[shared]], key[order[shared]]))
    ]
    first = first[order]
    window_counts = window_counts[order]
    key = key[order]
    content = content[order]
    is_new_content = is_new_key | run_start_mask(content)
    group = np.cumsum(is_new_key) - 1
    row = words.text_of(first)
    salt = mix64(batch["row_id"].to_numpy().view(np.uint64))[row] + first.view(
        np.uint64
    )
    return pa.record_batch(
        {
            **{name: batch[name].take(row) for name in _ROW_KEY},
            "first": (first - words.offsets[row]).astype(np.int32),
            "windows": window_counts.astype(np.int32),
            "key": np.where(is_new_key, key, mix64(key + salt)).view(np.int64),
            "content": content.view(np.int64),
            "repeated": ~(is_new_content & np.roll(is_new_content, -1)),
            "contested": is_new_content
            & (np.bincount(group, is_new_content)[group] > 1),
        }
    )


def _build_word_mask(words: Words, starts: pa.ListArray, length: int) -> np.ndarray:
    """Return a mask covering ``length`` words from each window start in the rows' ``starts``."""
    first, window_counts = (field.to_numpy() for field in starts.flatten().flatten())
    first = first + np.repeat(words.offsets[:-1], list_lengths(starts))
    return covered(len(words), first, first + window_counts + length - 1)


def _remove_spans(batch: pa.RecordBatch, window: int) -> pa.StructArray:
    words = Words(batch["text"])
    is_removed = _build_word_mask(words, batch["starts"], window)
    is_boundary = np.append(run_start_mask(is_removed), True)
    is_boundary[words.offsets] = True
    first = np.flatnonzero(is_removed & is_boundary[:-1])
    last = np.flatnonzero(is_removed & is_boundary[1:])
    row = words.text_of(first)

    # Remove bytes up to the next word, but never the space that ``Words`` appends to each text.
    next_starts = np.append(words.starts, len(words.data))[last + 1]
    ends = np.minimum(next_starts, words.text_starts[row + 1] - 1)
    kept_bounds = np.concatenate(
        [[0], np.stack([words.starts[first], ends], 1).ravel(), [len(words.data)]]
    )
    kept_data = np.concatenate(
        [words.data[start:end] for start, end in kept_bounds.reshape(-1, 2)]
    )
    removed_bytes = np.bincount(
        row + 1, ends - words.starts[first], len(batch) + 1
    ).astype(np.int64)
    texts = pc.binary_slice(
        to_binary_array(words.text_starts - np.cumsum(removed_bytes), kept_data), 0, -1
    )

    spans = [first - words.offsets[row], last - first + 1]
    fields = {
        "text": pc.if_else(batch["text"].is_valid(), texts, None).view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.bincount(row, spans[1], len(batch)).astype(np.int64),
        "removed": lists(
            np.searchsorted(first, words.offsets),
            pa.StructArray.from_arrays(spans, ["start", "length"]),
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
