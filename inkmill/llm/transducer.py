"""Streaming BPE: finite-state encoding and decoding between text and ids with bounded buffers."""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer

from inkmill.llm.tokens import get_char_to_byte_map, build_fast_pretokenizer

# Texts and id lists are encoded and decoded in blocks of this length.
BLOCK_SIZE = 4096

# Later input can change how this many trailing characters are split into words.
_LOOKAHEAD_CHARACTERS = 4

_NO_RULE = 1 << 29


class MergeList:
    """The merge rules of a byte-level BPE model and the lookahead they require."""

    def __init__(self, model: dict):
        if model.get("ignore_merges") or model.get("continuing_subword_prefix"):
            raise ValueError(
                "only merge lists that apply alike to every word can be streamed"
            )
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.symbols = {
            text: token for text, token in vocabulary.items() if len(text) == 1
        }
        self.closing = {
            token: vocabulary[text + suffix] for text, token in self.symbols.items()
        }
        self.widths = dict.fromkeys([*self.closing, *self.closing.values()], 1)
        rules = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b])
            for a, b in model["merges"]
        ]
        for left, right, merged in rules:
            if (
                left not in self.widths
                or right not in self.widths
                or merged in self.widths
            ):
                raise ValueError(
                    "every token must be made by one rule, before any rule uses it"
                )
            self.widths[merged] = self.widths[left] + self.widths[right]
        self._ranks: list[dict[int, int]] = [{} for _ in range(max(self.widths) + 1)]
        for rank, (left, right, _) in enumerate(rules):
            self._ranks[left][right] = rank
        self._results = [merged for _, _, merged in rules]
        self.lookahead = self._sufficient_lookahead(rules)

    def apply(self, tokens: list[int]) -> list[int]:
        """Merge tokens in place, always applying the lowest-ranked rule at its leftmost match."""
        pair_ranks = self._ranks
        merged_ids = self._results
        ranks = [
            pair_ranks[left].get(right, _NO_RULE) for left, right in pairwise(tokens)
        ]
        while ranks and (min_rank := min(ranks)) != _NO_RULE:
            pos = ranks.index(min_rank)
            tokens[pos] = merged = merged_ids[min_rank]
            del tokens[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = pair_ranks[tokens[pos - 1]].get(merged, _NO_RULE)
            if pos < len(ranks):
                ranks[pos] = pair_ranks[merged].get(tokens[pos + 1], _NO_RULE)
        return tokens

    def _sufficient_lookahead(self, rules: Sequence[tuple[int, int, int]]) -> int:
        """Return how many bytes must follow a token before further input can no longer change it.

        The effect of unread input propagates left by one token per rule, and only along rules of
        increasing rank (Berglund and van der Merwe 2023). ``max_distance`` is how far from the end
        an unstable token can start. The last byte is always unstable, since it may end the word.
        """
        max_distance = dict.fromkeys(self.widths, 1)
        for left, right, merged in rules:
            max_distance[left] = max_distance[merged] = max(
                max_distance[left], self.widths[left] + max_distance[right]
            )
        return max(max_distance.values())


class MergeTransducer:
    """Converts the bytes of words into tokens, buffering at most twice the lookahead."""

    def __init__(self, merges: MergeList):
        self.merges = merges
        self.pending: list[int] = []

    def feed(self, symbols: str, ends_word: bool) -> list[int]:
        """Consume bytes, given as byte-level vocabulary symbols, and return newly stable tokens."""
        merges, stable_tokens, pos = self.merges, [], 0
        while len(symbols) - pos > (
            capacity := 2 * merges.lookahead - len(self.pending)
        ):
            self.pending += map(merges.symbols.get, symbols[pos : pos + capacity])
            pos += capacity
            stable_tokens += self._release()
        self.pending += map(merges.symbols.get, symbols[pos:])
        if ends_word and self.pending:
            self.pending[-1] = merges.closing[self.pending[-1]]
            stable_tokens += merges.apply(self.pending)
            self.pending = []
        return stable_tokens

    def _release(self) -> Iterator[int]:
        """Emit tokens outside the lookahead window. The remaining bytes merge independently."""
        for token in self.merges.apply(self.pending.copy()):
            width = self.merges.widths[token]
            if len(self.pending) - width < self.merges.lookahead:
                return
            del self.pending[:width]
            yield token


class Encoder:
    """Encodes text to ids, running the tokenizer's normalizer and pre-tokenizer block by block."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.transducer = MergeTransducer(MergeList(config["model"]))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spell = build_fast_pretokenizer(tokenizer)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._find_added = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        ).search

    def encode(self, text: str, block_size: int = BLOCK_SIZE) -> Iterable[int]:
        """Encode a text, producing each token id as soon as it is stable."""
        symbols = self._spell(text)
        return (
            self.transducer.feed(symbols, True)
            if symbols
            else self._stream(text, block_size)
        )

    def _stream(self, text: str, block_size: int) -> Iterator[int]:
        start = 0
        while match := self._find_added(text, start):
            yield from self._ordinary(text, start, match.start(), block_size)
            yield self._added[match[0]]
            start = match.end()
        yield from self._ordinary(text, start, len(text), block_size)

    def _ordinary(
        self, text: str, start: int, end: int, block_size: int
    ) -> Iterator[int]:
        feed, buffer = self.transducer.feed, ""
        while (block_end := start + block_size) < end:
            while block_end < end and _combines_with_previous(text[block_end]):
                block_end += 1
            buffer += self._normalize(text[start:block_end])
            start = block_end
            stable_end = max(0, len(buffer) - _LOOKAHEAD_CHARACTERS)
            for symbols, (word_start, word_end) in self._split(buffer):
                if word_end <= stable_end:
                    yield from feed(symbols, True)
                    continue
                # A long word is a run of one character class, so dropping its prefix does not
                # change how the rest is split.
                stable_end = max(word_start, word_end - _LOOKAHEAD_CHARACTERS)
                yield from feed(
                    symbols[: len(buffer[word_start:stable_end].encode())], False
                )
                break
            buffer = buffer[stable_end:]
        for symbols, _ in self._split(buffer + self._normalize(text[start:end])):
            yield from feed(symbols, True)


class Decoder:
    """Incrementally decodes ids to text.

    The only state is whether a token has been seen and the bytes of an incomplete character.
    With a byte-level decoder, the original text is restored, with U+FFFD for invalid sequences.
    Without a decoder, the raw token strings are joined with spaces. Unknown ids are skipped.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
            raise ValueError("the tokenizer must have a byte-level decoder or none")
        self._separator = b"" if config["decoder"] else b" "
        char_to_byte = get_char_to_byte_map()
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocabulary = config["model"]["vocab"] | added_tokens
        self._bytes = np.full(max(vocabulary.values()) + 1, b"", object)
        for text, token in vocabulary.items():
            if config["decoder"] and all(
                character in char_to_byte for character in text
            ):
                self._bytes[token] = bytes(map(char_to_byte.get, text))
            else:
                self._bytes[token] = self._separator + text.encode()
        self.started, self.pending = False, b""

    def feed(self, ids: np.ndarray) -> str:
        """Consume more ids and return the characters that they complete."""
        data = b"".join(
            self._bytes[ids[(ids >= 0) & (ids < len(self._bytes))]].tolist()
        )
        if data and not self.started:
            self.started, data = True, data.removeprefix(self._separator)
        data = self.pending + data
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self.pending = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush any buffered bytes and reset the state for the next text."""
        remainder = self.pending.decode(errors="replace")
        self.started, self.pending = False, b""
        return remainder

    def decode(self, ids: np.ndarray, block_size: int = BLOCK_SIZE) -> str:
        """Decode a complete sequence of ids."""
        parts = [
            self.feed(ids[start : start + block_size])
            for start in range(0, len(ids), block_size)
        ]
        return "".join(parts) + self.finish()


def _combines_with_previous(character: str) -> bool:
    """Check for a mark or Hangul jamo, which normalization may combine with the previous one."""
    return (
        unicodedata.category(character).startswith("M")
        or 0x1160 <= ord(character) <= 0x11FF
    )
