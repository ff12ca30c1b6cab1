"""A recurrent text classifier: word and character embeddings, sliding windows and training."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from inkmill.llm import recurrent
from inkmill.llm.arrays import (
    to_binary_array,
    slice_by_size,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    get_offsets_and_bytes,
)
from inkmill.llm.words import SpanHasher, Words

WINDOW = 32
STRIDE = 24

_WORD_FEATURES = 4
_CHARACTER_FEATURES = 4
_HIDDEN = 8
_GRAM_BYTES = (4, 5, 6, 8)
_GRAM_BITS = 20

_WINDOWS_PER_PASS = 512
_GRAMS_PER_PASS = 1 << 18
_WINDOWS_PER_STEP = 64
_LEARNING_RATES = (0.02, 0.01, 0.005)
_EMBEDDING_RATE = 1.0

# Minimum document frequency in the training set for a word to get its own embedding.
_MIN_TEXTS_PER_WORD = 3

# Minimum log-likelihood ratio for a feature's association with a class to count as significant.
_SIGNIFICANT = 12.0

# Lookup table that maps non-alphanumeric ASCII bytes to a space and all other bytes to themselves.
_WORD_BYTES = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)


class WindowedTexts:
    """A batch of texts split into overlapping windows of lowercase words, covering every word."""

    def __init__(self, texts: pa.Array):
        offsets, data = get_offsets_and_bytes(pc.utf8_lower(texts))
        words = Words(to_binary_array(offsets, _WORD_BYTES[data]))
        # Keep each word's trailing space as an end-of-word marker for the n-grams.
        token_mask = words.data != 32
        token_mask[words.ends] = True
        tokens = to_binary_array(
            lengths_to_offsets(words.ends - words.starts + 1), words.data[token_mask]
        )
        encoded = pc.dictionary_encode(tokens)
        self.vocabulary = encoded.dictionary
        self.tokens = encoded.indices.to_numpy()
        self.offsets = words.offsets
        counts = np.where(
            words.counts, -(-(words.counts - WINDOW).clip(min=0) // STRIDE) + 1, 0
        )
        self.first_windows = lengths_to_offsets(counts)
        self._ends = np.repeat(words.offsets[1:], counts)
        self._starts = np.repeat(words.offsets[:-1], counts)
        self._starts += STRIDE * concat_ranges(np.zeros_like(counts), counts)
        self.first_grams, self.grams = _hash_char_ngrams(self.vocabulary)

    def windows(self, window_ids: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' word ids, shaped (step, window), and a mask of non-padding steps."""
        positions = self._starts[window_ids] + np.arange(WINDOW)[:, None]
        return (
            self.tokens.take(positions, mode="clip"),
            positions < self._ends[window_ids],
        )

    def grams_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the character n-grams of the given word ids, and the n-gram count per word."""
        counts = self.first_grams[words + 1] - self.first_grams[words]
        return self.grams[concat_ranges(self.first_grams[words], counts)], counts

    def strongest(self, values: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Return the index of the highest-valued window in each text. The texts must have words."""
        spans = zip(self.first_windows[text_ids], self.first_windows[text_ids + 1])
        return np.array([start + values[start:end].argmax() for start, end in spans])


@dataclass
class TextNetwork:
    """Embeddings and recurrent weights. The last row of ``word_vectors`` is for unknown words."""

    vocabulary: pa.Array
    word_vectors: np.ndarray
    gram_vectors: np.ndarray
    weights: recurrent.Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window probability, or 0 for a text without words."""
        windowed = WindowedTexts(texts)
        scores = np.zeros(len(texts))
        has_words = np.diff(windowed.first_windows) > 0
        logits = np.maximum.reduceat(
            self.logits(windowed), windowed.first_windows[:-1][has_words]
        )
        scores[has_words] = recurrent.sigmoid(logits.astype(np.float64))
        return scores

    def logits(self, reading: WindowedTexts) -> np.ndarray:
        """Return the logit of every window."""
        vectors = self.all_vectors(reading)
        logits = np.empty(reading.first_windows[-1], np.float32)
        for start in range(0, len(logits), _WINDOWS_PER_PASS):
            batch_slice = slice(start, start + _WINDOWS_PER_PASS)
            words, mask = reading.windows(batch_slice)
            inputs = vectors.take(np.where(mask, words, -1), axis=0)
            logits[batch_slice] = recurrent.forward(self.weights, inputs, mask)[0]
        return logits

    def all_vectors(self, reading: WindowedTexts) -> np.ndarray:
        """Return the embedding of each distinct word in a batch, plus a final zero padding row."""
        rows = self.rows_of(reading)
        words = np.arange(len(reading.vocabulary))
        vectors = np.zeros(
            (len(words) + 1, _WORD_FEATURES + _CHARACTER_FEATURES), np.float32
        )
        for batch_slice in slice_by_size(np.diff(reading.first_grams), _GRAMS_PER_PASS):
            vectors[batch_slice] = self._vectors(
                rows[batch_slice], *reading.grams_of(words[batch_slice])
            )
        return vectors

    def rows_of(self, reading: WindowedTexts) -> np.ndarray:
        """Return each distinct word's row index in ``word_vectors``."""
        return pc.index_in(reading.vocabulary, self.vocabulary).fill_null(-1).to_numpy()

    def learn(
        self,
        reading: WindowedTexts,
        rows: np.ndarray,
        window_ids: np.ndarray,
        labels: np.ndarray,
    ) -> recurrent.Weights:
        """Update the embeddings from labelled windows and return the other weights' gradients."""
        words, mask = reading.windows(window_ids)
        unique_words, inverse = np.unique(words, return_inverse=True)
        ngrams, counts = reading.grams_of(unique_words)
        inputs = (
            self._vectors(rows[unique_words], ngrams, counts)[inverse] * mask[..., None]
        )
        logits, trace = recurrent.forward(self.weights, inputs, mask, training=True)
        d_logits = (recurrent.sigmoid(logits) - labels.astype(np.float32)) / len(labels)
        gradients, d_inputs = recurrent.backward(self.weights, trace, d_logits)
        d_features = d_inputs[mask].T
        updates = [
            -_EMBEDDING_RATE * np.bincount(inverse[mask], d, len(unique_words))
            for d in d_features
        ]
        for column, update in zip(self.word_vectors.T, updates[:_WORD_FEATURES]):
            np.add.at(column, rows[unique_words], update.astype(np.float32))
        for column, update in zip(self.gram_vectors.T, updates[_WORD_FEATURES:]):
            np.add.at(
                column,
                ngrams,
                np.repeat((update / np.sqrt(counts)).astype(np.float32), counts),
            )
        return gradients

    def _vectors(
        self, rows: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        pooled = np.add.reduceat(
            self.gram_vectors.take(ngrams, axis=0), lengths_to_offsets(counts)[:-1]
        )
        pooled /= np.sqrt(counts, dtype=np.float32)[:, None]
        return np.concatenate([self.word_vectors[rows], pooled], axis=1)


def train(
    texts: pa.Array,
    labels: np.ndarray,
    class_sizes: Mapping[bool, int],
    steps: int,
    seed: int,
    max_overlap: float | None,
) -> TextNetwork | None:
    """Fit a network to texts with boolean labels, or return None if a class has no examples.

    This is multiple-instance learning: a label only says that some window of a text is positive.
    Each phase selects every text's highest-scoring window under the current model, and trains on
    those and on random negative windows. The prior comes from the source table's ``class_sizes``.
    """
    windowed = WindowedTexts(texts)
    rng = np.random.default_rng(seed)
    novel_ids = _find_novel_texts(windowed, max_overlap)
    positive = novel_ids[labels[novel_ids]]
    negative = novel_ids[~labels[novel_ids]]
    if not len(positive) or not len(negative):
        return None
    network = _initial_network(windowed, positive, negative, rng)
    rows = network.rows_of(windowed)
    optimizer = recurrent.Adam(network.weights)
    all_negatives = concat_ranges(
        windowed.first_windows[negative], np.diff(windowed.first_windows)[negative]
    )
    samples_per_pool = _WINDOWS_PER_STEP // 4
    targets = np.arange(_WINDOWS_PER_STEP) < 2 * samples_per_pool
    words, mask = windowed.windows(slice(None))
    word_scores = network.all_vectors(windowed)[:, [0, _WORD_FEATURES]].sum(axis=1)
    window_scores = np.where(mask, word_scores[words], -np.inf).max(axis=0)
    for phase, learning_rate in enumerate(_LEARNING_RATES):
        window_scores = network.logits(windowed) if phase else window_scores
        top_positives, hard_negatives = (
            windowed.strongest(window_scores, ids) for ids in (positive, negative)
        )
        for _ in range(steps // len(_LEARNING_RATES)):
            pools = (top_positives, top_positives, hard_negatives, all_negatives)
            window_ids = np.concatenate(
                [rng.choice(pool, samples_per_pool) for pool in pools]
            )
            # Word dropout trains the network to recognize unseen words by their character n-grams.
            input_rows = rows if rng.random() < 0.5 else np.full_like(rows, -1)
            optimizer.step(
                network.learn(windowed, input_rows, window_ids, targets), learning_rate
            )
    # Training batches are class-balanced, so correct the bias for the source table's class prior.
    network.weights["bias"] += np.float32(
        np.log(class_sizes[True] / class_sizes[False])
    )
    return network


def _hash_char_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and the hashed byte n-grams of each word, including its surrounding spaces."""
    offsets, data = get_offsets_and_bytes(vocabulary)
    padded = np.concatenate([np.uint8([32]), data, np.zeros(8, np.uint8)])
    byte_windows = np.ndarray(len(data), "<u8", padded, strides=1).copy()
    remaining_bytes = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)) + 1
    )
    ngrams = np.empty((len(data), len(_GRAM_BYTES)), np.int32)
    for column, size in enumerate(_GRAM_BYTES):
        excess_bits = (64 - 8 * remaining_bytes.clip(max=size)).view(np.uint64)
        ngrams[:, column] = mix64(byte_windows << excess_bits) >> np.uint64(
            64 - _GRAM_BITS
        )
    return offsets * len(_GRAM_BYTES), ngrams.ravel()


def _find_novel_texts(reading: WindowedTexts, max_overlap: float | None) -> np.ndarray:
    """Return the indices of texts that aren't near-duplicates of earlier ones.

    Near-duplicates would make their incidental words look predictive of a class.
    """
    hash_span = SpanHasher(mix64(reading.tokens.astype(np.uint64) + np.uint64(1)))
    seen = np.zeros(16 * len(reading.tokens) + 1, bool)
    novel_ids = []
    for text_id, (start, end) in enumerate(pairwise(reading.offsets)):
        if start < end:
            shingle_starts = np.arange(start, max(start + 1, end - 4))
            shingles = hash_span(
                shingle_starts, (shingle_starts + 5).clip(max=end)
            ) % np.uint64(len(seen))
            if max_overlap is None or seen[shingles].mean() < max_overlap:
                novel_ids.append(text_id)
            seen[shingles] = True
    return np.array(novel_ids, np.int64)


def _initial_network(
    reading: WindowedTexts,
    positive: np.ndarray,
    negative: np.ndarray,
    random: np.random.Generator,
) -> TextNetwork:
    """Initialize weights randomly, with class association as each embedding's first feature."""
    word_counts = np.zeros((2, len(reading.vocabulary)), np.int32)
    ngram_counts = np.zeros((2, 1 << _GRAM_BITS), np.int32)
    for class_index, text_ids in enumerate((positive, negative)):
        for text_id in text_ids:
            words = reading.tokens[
                reading.offsets[text_id] : reading.offsets[text_id + 1]
            ]
            word_counts[class_index][words] += 1
            ngram_counts[class_index][reading.grams_of(words)[0]] += 1
    frequent_words = np.flatnonzero(word_counts.sum(axis=0) >= _MIN_TEXTS_PER_WORD)
    class_totals = np.array([[len(positive)], [len(negative)]])
    word_vectors = 0.01 * random.standard_normal(
        (len(frequent_words) + 1, _WORD_FEATURES), np.float32
    )
    gram_vectors = 0.01 * random.standard_normal(
        (1 << _GRAM_BITS, _CHARACTER_FEATURES), np.float32
    )
    word_vectors[:-1, 0] = _positive_association(
        word_counts[:, frequent_words], class_totals
    )
    gram_vectors[:, 0] = _positive_association(ngram_counts, class_totals)
    weights = recurrent.init_weights(
        _WORD_FEATURES + _CHARACTER_FEATURES, _HIDDEN, random
    )
    return TextNetwork(
        reading.vocabulary.take(frequent_words), word_vectors, gram_vectors, weights
    )


def _positive_association(counts: np.ndarray, class_totals: np.ndarray) -> np.ndarray:
    """Score each feature's association with the positive class from 0 to 1; 0 if insignificant."""
    expected = counts.sum(axis=0) * class_totals / class_totals.sum()
    log_likelihood_ratio = (
        counts * np.log(counts.clip(min=1) / expected.clip(min=1e-9))
    ).sum(axis=0)
    positive_rate, negative_rate = counts / class_totals
    purity = (
        (positive_rate - negative_rate) / (positive_rate + negative_rate).clip(min=1e-9)
    ).clip(min=0)
    return np.where(log_likelihood_ratio >= _SIGNIFICANT, purity**4, 0)
