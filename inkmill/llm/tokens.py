"""Tokenizer loading, and cached tokenization that encodes each distinct word once."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tiktoken import Encoding
from tokenizers import Tokenizer

from inkmill.llm.arrays import (
    to_binary_array,
    lists,
    lengths_to_offsets,
    get_offsets_and_bytes,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

# Token ids are packed as little-endian 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<i4")

_CACHE_BYTES = 96 << 20
_BYTES_PER_ENTRY = 130
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]{{1,64}}")

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` env variable."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def read_tokenizer(path: str) -> str:
    """Return the JSON of a byte-level BPE tokenizer, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_json = tokenizer.to_str()
    model = json.loads(tokenizer_json)["model"]
    if model["type"] != "BPE" or model["dropout"] or not _supports_chunking(tokenizer):
        raise ValueError(
            f"{path} is no byte-level BPE that splits at spaces and punctuation"
        )
    return tokenizer_json


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file, so that executors don't need access to its path."""
    return spark.sparkContext.broadcast(read_tokenizer(path))


class ChunkedEncoder:
    """Encodes texts chunk by chunk, with a bounded cache of each chunk's token ids.

    A chunk is roughly a word with its leading whitespace. No token spans two chunks, so the ids
    match those from encoding the whole text. ``encode`` returns the ids of one chunk. If given,
    ``encode_plain`` returns the packed ids for a batch of plain words.
    """

    def __init__(
        self,
        encode: Callable[[str], Iterable[int]],
        encode_plain: Callable[[pa.Array], pa.Array] | None = None,
    ):
        self._encode = encode
        self._encode_plain = encode_plain
        self._known: dict[str, bytes] = {}
        self._bytes = 0

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        chunk_offsets, chunks = _split_chunks(texts)
        chunks = pc.dictionary_encode(chunks)
        unique_chunks = chunks.dictionary
        if self._encode_plain:
            is_plain = pc.match_substring_regex(
                unique_chunks, f"^{_PLAIN_WORD.pattern}$"
            )
            non_plain_ids = self._remembered(unique_chunks.filter(pc.invert(is_plain)))
            packed = pa.concat_arrays(
                [non_plain_ids, self._encode_plain(unique_chunks.filter(is_plain))]
            )
            packed = packed.take(np.argsort(pc.sort_indices(is_plain), kind="stable"))
        else:
            packed = self._remembered(unique_chunks)
        offsets, data = get_offsets_and_bytes(packed.take(chunks.indices))
        return lists(
            offsets[chunk_offsets] // TOKEN_ID_DTYPE.itemsize, data.view(TOKEN_ID_DTYPE)
        )

    def _remembered(self, chunks: pa.Array) -> pa.Array:
        if self._bytes > _CACHE_BYTES:
            self._known, self._bytes = {}, 0
        unique_chunks = chunks.to_numpy(zero_copy_only=False)
        packed = np.array(list(map(self._known.get, unique_chunks)), object)
        is_cache_miss = np.equal(packed, None)
        uncached = unique_chunks[is_cache_miss].tolist()
        encoded = [array("i", ids).tobytes() for ids in map(self._encode, uncached)]
        packed[is_cache_miss] = np.array(encoded, object)
        self._known.update(zip(uncached, encoded))
        self._bytes += (
            _BYTES_PER_ENTRY * len(uncached)
            + sum(map(len, uncached))
            + sum(map(len, encoded))
        )
        return pa.array(packed, pa.binary())


def build_library_encoder(
    tokenizer_json: str,
    special_tokens: bool = True,
    ranks: dict[bytes, int] | None = None,
) -> ChunkedEncoder:
    """Build an encoder backed by the ``tokenizers`` library.

    Special tokens in a text are recognized only if ``special_tokens`` is set. Given ``ranks`` from
    ``get_equivalent_ranks``, plain words are encoded with tiktoken, which is much faster.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = not special_tokens
    return ChunkedEncoder(
        lambda chunk: tokenizer.encode(chunk, add_special_tokens=False).ids,
        _build_bulk_encoder(ranks) if ranks else None,
    )


def get_equivalent_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None if rank-based merging may differ from the BPE rules.

    The two agree on plain words if ids increase in merge order and every token's bytes encode to
    that token, because then a token can only be formed from the pair in its own merge rule.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = json.loads(tokenizer_json)["model"]
    vocabulary = model["vocab"]
    char_to_byte = get_char_to_byte_map()
    merged_tokens = [left + right for left, right in model["merges"]]
    if (
        tokenizer.normalizer
        or build_fast_pretokenizer(tokenizer)(" é") != "ĠÃ©"
        or model["end_of_word_suffix"]
        or model["continuing_subword_prefix"]
        or merged_tokens != sorted(set(merged_tokens), key=vocabulary.get)
        or any(len(tokenizer.model.tokenize(token)) > 1 for token in merged_tokens)
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocabulary[token]
        for token in [*char_to_byte, *merged_tokens]
    }


def get_char_to_byte_map() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents."""
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    shifted = {chr(0x100 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | shifted


def build_fast_pretokenizer(tokenizer: Tokenizer) -> Callable[[str], str | None]:
    """Build a fast path for normalizing and pre-tokenizing a chunk that is a single Latin word.

    The function maps the word to its vocabulary form with a per-character translation table. It
    returns None for any other chunk, or if the tokenizer doesn't map characters independently.
    """
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str

    def pre_tokenize(text: str) -> list[str]:
        return [
            piece
            for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalize(text))
        ]

    table = ["".join(pre_tokenize(chr(code))) for code in range(256)]
    probe = " " + _LETTERS + _LETTERS[::-1]
    table_matches = pre_tokenize(probe) == [probe.translate(table)]
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not table_matches or any(token.strip().isalpha() for token in added_tokens):
        return lambda chunk: None
    return lambda chunk: (
        chunk.translate(table) if _PLAIN_WORD.fullmatch(chunk) else None
    )


def _build_bulk_encoder(ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    """Build an encoder that joins words with newlines and splits the ids by token byte length."""
    line_encoding = Encoding(
        "lines", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    token_lengths = np.zeros(max(ranks.values()) + 1, np.int32)
    token_lengths[list(ranks.values())] = list(map(len, ranks))

    def encode(words: pa.Array) -> pa.Array:
        lines = pc.binary_join(lists([0, len(words)], words), "\n")[0].as_py()
        ids = line_encoding.encode_to_numpy(lines)
        return to_binary_array(
            np.searchsorted(
                lengths_to_offsets(token_lengths[ids]), get_offsets_and_bytes(words)[0]
            ),
            ids,
        )

    return encode


def _split_chunks(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split before whitespace, after a single newline, and between a word and punctuation."""
    offsets, data = get_offsets_and_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    # Non-ASCII whitespace characters all have a UTF-8 lead byte of C2, E1, E2 or E3.
    may_end_space = is_space.copy()
    may_end_space[1:] |= data[:-1] == 0xC2
    may_end_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punctuation = (data >= ord("!")) & (data <= ord("/")) & (data != ord("'"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~may_end_space[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    is_boundary[2:-1] |= (
        is_boundary[1:-2] & (data[1:-1] == 0x0A) & (data[2:] > 0x20) & (data[2:] < 0x7F)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return np.searchsorted(boundaries, offsets), to_binary_array(
        boundaries, data, pa.string()
    )


def _supports_chunking(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is byte-level and respects the ``_split_chunks`` boundaries."""
    if tokenizer.pre_tokenizer is None:
        return False

    def pre_tokenize(text: str) -> list[str]:
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def split_text(text: str) -> list[str]:
        return _split_chunks(pa.array([text]))[1].to_pylist()

    probe = "a b.\nc,d!\n\n e\t1 2 f-g/h#i"
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        pre_tokenize("é") == ["Ã©"]
        and pre_tokenize(probe)
        == [piece for chunk in split_text(probe) for piece in pre_tokenize(chunk)]
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(len(split_text(token.content)) == 1 for token in added_tokens)
    )
