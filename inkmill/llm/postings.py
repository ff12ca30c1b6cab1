"""Compressed posting lists for one index segment: a bounded range of documents, numbered from 0.

Each list is split into blocks. A block's ``data`` holds varint-encoded document id gaps and term
frequencies. Its uncompressed header (``HEADER_DTYPE``) lets a search locate the block and compute
an upper bound on its scores. Neither depends on corpus-wide statistics.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from inkmill.llm.arrays import (
    to_binary_array,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    get_offsets_and_bytes,
)

# A term is a run of ASCII alphanumeric or non-ASCII characters.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Per-block metadata: last document id, end byte offset, maximum term frequency, and minimum ratio
# of document length to term frequency (rounded down).
HEADER_DTYPE = np.dtype(
    [("last", "<i4"), ("end", "<i4"), ("frequency", "<i4"), ("dilution", "<i4")]
)

# Translation table that lowercases A-Z, maps delimiters to 0, and leaves other bytes unchanged.
_TERM_BYTE_TABLE = bytes(
    b if b > 0x7F or bytes([b]).isalnum() else 0 for b in range(256)
).lower()


class TermCounts(NamedTuple):
    """Document ``lengths`` in terms, and the ``frequency`` of each ``term`` per ``document``."""

    lengths: np.ndarray
    term: pa.DictionaryArray
    document: np.ndarray
    frequency: np.ndarray


def count_terms(texts: pa.Array) -> TermCounts:
    """Count the ``TERM`` matches in each text. Each term's documents are in ascending order."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    text_offsets, data = get_offsets_and_bytes(
        pc.binary_join_element_wise(texts, b"", b" ")
    )
    data = np.frombuffer(data.tobytes().translate(_TERM_BYTE_TABLE), np.uint8)
    is_term_byte = data != 0
    boundaries = np.flatnonzero(np.diff(is_term_byte, prepend=False))
    doc_lengths = np.diff(np.searchsorted(boundaries[::2], text_offsets))
    terms = to_binary_array(
        lengths_to_offsets(boundaries[1::2] - boundaries[::2]),
        data[is_term_byte],
        pa.string(),
    )
    terms = terms.dictionary_encode()
    term_doc_keys = terms.indices.to_numpy().astype(np.int64) << 32
    term_doc_keys |= np.repeat(np.arange(len(texts)), doc_lengths)
    term_doc_keys, freqs = np.unique(term_doc_keys, return_counts=True)
    posting_terms = pa.DictionaryArray.from_arrays(
        (term_doc_keys >> 32).astype(np.int32), terms.dictionary
    )
    return TermCounts(
        doc_lengths,
        posting_terms,
        term_doc_keys.astype(np.int32),
        freqs.astype(np.int32),
    )


def build_posting_lists(
    batches: Iterable[TermCounts], block_size: int
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Build posting lists from the term counts of consecutive batches of documents.

    Returns the document lengths and one ``term, documents, headers, data`` row per term.
    """
    doc_lengths, terms, batch_doc_ids, batch_freqs = zip(*batches)
    batch_offsets = lengths_to_offsets(
        [len(lengths) for lengths in doc_lengths]
    ).astype(np.int32)
    terms = pa.chunked_array(terms).combine_chunks()
    order = np.argsort(terms.indices.to_numpy(), kind="stable")
    doc_ids = np.concatenate(
        [ids + offset for ids, offset in zip(batch_doc_ids, batch_offsets)]
    )[order]
    freqs, doc_lengths = np.concatenate(batch_freqs)[order], np.concatenate(doc_lengths)
    doc_freqs = np.bincount(terms.indices.to_numpy(), minlength=len(terms.dictionary))
    list_offsets = lengths_to_offsets(doc_freqs)
    block_counts = -(-doc_freqs // block_size)

    gaps = np.diff(doc_ids, prepend=np.int32(0))
    gaps[list_offsets[:-1]] = doc_ids[list_offsets[:-1]]
    data, widths = _encode_varints(np.stack([gaps, freqs], axis=1).ravel())
    byte_offsets = lengths_to_offsets(widths[::2] + widths[1::2])

    block_list_offsets = np.repeat(list_offsets[:-1], block_counts)
    block_starts = block_list_offsets + block_size * concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    block_ends = np.append(block_starts, len(doc_ids))[1:]
    headers = np.empty(len(block_starts), HEADER_DTYPE)
    headers["last"] = doc_ids[block_ends - 1]
    headers["end"] = byte_offsets[block_ends] - byte_offsets[block_list_offsets]
    headers["frequency"] = np.maximum.reduceat(freqs, block_starts)
    headers["dilution"] = np.minimum.reduceat(
        doc_lengths[doc_ids] // freqs, block_starts
    )
    return doc_lengths, pa.record_batch(
        {
            "term": terms.dictionary,
            "documents": doc_freqs,
            "headers": to_binary_array(
                lengths_to_offsets(block_counts) * HEADER_DTYPE.itemsize,
                headers.view(np.uint8),
            ),
            "data": to_binary_array(byte_offsets[list_offsets], data),
        }
    )


class PostingList:
    """A stored posting list with uncompressed ``headers`` and blocks decompressed on demand."""

    def __init__(self, headers: bytes, data: bytes):
        self.headers = np.frombuffer(headers, HEADER_DTYPE)
        self._data = np.frombuffer(data, np.uint8)
        self._byte_starts = np.append(0, self.headers["end"])
        self._documents_before = np.append(0, self.headers["last"])

    def blocks_of(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return the only block that can contain each document, or the block count if none can."""
        return np.searchsorted(self._documents_before[1:], doc_ids)

    def decompress(self, block_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode the document ids and term frequencies of blocks given in ascending order."""
        starts = self._byte_starts[block_ids]
        sizes = self._byte_starts[block_ids + 1] - starts
        data = self._data[concat_ranges(starts, sizes)].astype(np.int64)
        widths = np.diff(np.flatnonzero(data < 0x80), prepend=-1)
        varint_starts = lengths_to_offsets(widths)[:-1]
        values = np.add.reduceat(
            (data & 0x7F) << 7 * concat_ranges(0 * widths, widths), varint_starts
        )
        gaps = values[::2]
        posting_blocks = np.repeat(block_ids, sizes)[varint_starts[::2]]
        cumulative_gaps = np.cumsum(gaps)
        is_block_start = run_start_mask(posting_blocks)
        corrections = (
            self._documents_before[block_ids] - (cumulative_gaps - gaps)[is_block_start]
        )
        return (
            cumulative_gaps + corrections[np.cumsum(is_block_start) - 1],
            values[1::2],
        )


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as unsigned LEB128 varints. Return the bytes and each value's byte width."""
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, 32, 7):
        widths += values >= 1 << bits
    offsets = lengths_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    offsets = offsets[:-1]
    while len(values):
        has_more = values >= 0x80
        data[offsets] = (values & 0x7F).astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        offsets = offsets[has_more] + 1
    return data, widths
