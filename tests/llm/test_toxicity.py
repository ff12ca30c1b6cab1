"""Tests for the recurrent toxicity classifier, including its gradients and held-out accuracy."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from inkmill.llm import queries, recurrent, text_network
from inkmill.llm.arrays import mix64
from inkmill.llm.text_network import WindowedTexts
from inkmill.llm.toxicity import TrainingSettings, fit_toxicity
from tests.helpers import rows, sample_library_path
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    get_executed_plan,
    random_text,
    sample_rows,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic insults that share only a stem, so the model has to learn the stem.
INSULTS = [
    f"grumble{a}{b}{c}"
    for a in "bfklmpst"
    for b in "eiu"
    for c in ("", "n", "ck", "sh")
]


@pytest.fixture(scope="module")
def model(spark):
    rng, docs = random.Random(0), []
    for doc_id in range(400):
        words = random_text(doc_id, 90, vocabulary=500).split()
        if doc_id % 4 == 0:
            words.insert(rng.randrange(90), rng.choice(INSULTS))
        docs.append((doc_id, " ".join(words)))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(410)] + [
        (1, None),
        (None, 1),
        (0, 1),
    ]
    docs_df = spark.createDataFrame(
        [*docs, docs[0], (400, None), (404, ""), (None, "x")], DOCUMENTS_SCHEMA
    )
    return fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))


def reference_embedding(network, word: str) -> np.ndarray:
    """Concatenate the word embedding with the scaled sum of its byte n-gram embeddings."""
    encoded = f" {word} ".encode()
    ngrams = [
        encoded[offset : offset + size]
        for offset in range(len(encoded) - 1)
        for size in (4, 5, 6, 8)
    ]
    packed_ngrams = np.frombuffer(
        b"".join(ngram.rjust(8, b"\0") for ngram in ngrams), "<u8"
    )
    pooled = (
        network.gram_vectors[mix64(packed_ngrams) >> np.uint64(44)].sum(axis=0)
        / len(ngrams) ** 0.5
    )
    word_vector = network.word_vectors[network.vocabulary.index(encoded[1:]).as_py()]
    return np.concatenate([word_vector, pooled])


def reference_hidden_states(
    weights, direction: int, inputs: list[np.ndarray]
) -> list[np.ndarray]:
    states = [np.zeros(weights["state"].shape[-1])]
    for features in inputs:
        input_proj = np.split(weights["input"][direction] @ np.append(features, 1), 3)
        hidden_proj = np.split(weights["state"][direction] @ states[-1], 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        states.append(
            (1 - update) * states[-1]
            + update * np.tanh(input_proj[2] + reset * hidden_proj[2])
        )
    return states[1:]


def reference_score(network, text: str | None) -> float:
    """Score a text one window and word at a time, with attention over the concatenated states."""
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    inputs = [reference_embedding(network, word) for word in words]
    weights = network.weights
    scores = [0]
    for start in range(0, max(1, len(words) - 8), 24) if words else ():
        window = inputs[start : start + 32]
        padded = window + [0 * window[0]] * (32 - len(window))
        forward = reference_hidden_states(weights, 0, padded)
        backward = reference_hidden_states(weights, 1, padded[::-1])
        states = np.hstack([forward, backward[::-1]])[: len(window)]
        attention = np.exp(states @ weights["query"].ravel())
        logit = attention @ states / attention.sum() @ weights["output"].ravel()
        scores.append(1 / (1 + np.exp(-logit - weights["bias"][0])))
    return max(scores)


def test_scores_match_reference_forward_pass(spark, model):
    texts = [
        *EDGE_CASE_TEXTS[:6],
        *(random_text(n, n, vocabulary=600) for n in (31, 32, 33, 56, 57, 200)),
    ]
    texts += [f"{random_text(1, 40, vocabulary=500)} Grumblewort, é🙂", "grumblebe"]
    scored = rows(
        model.score(spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA))
    )
    expected = [reference_score(model.network, text) for text in texts]
    assert [score for _, _, score in scored] == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize("copied_share, expected", [(0.5, [1, 50]), (None, [51, 100])])
def test_near_duplicates_are_skipped_only_when_configured(
    monkeypatch, copied_share, expected
):
    label_by_suffix = {"": False, " too": False, " grumblebe": True}
    class_counts = []
    original_init = text_network._initial_network

    def spy_init(windowed_texts, positive, negative, rng):
        class_counts.extend([len(positive), len(negative)])
        return original_init(windowed_texts, positive, negative, rng)

    monkeypatch.setattr(text_network, "_initial_network", spy_init)
    texts = [
        random_text(seed, 60) + suffix
        for suffix in label_by_suffix
        for seed in range(50)
    ] + ["grumblebe"]
    labels = np.append(np.repeat(list(label_by_suffix.values()), 50), True)
    text_network.train(pa.array(texts), labels, {True: 1, False: 1}, 0, 0, copied_share)
    assert class_counts == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: w.astype(float) for name, w in recurrent.init_weights(3, 2, rng).items()
    }
    windows = rng.standard_normal((5, 4, 3))
    d_logits = rng.standard_normal(4)
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    cache = recurrent.forward(weights, windows, mask, training=True)[1]
    gradients, d_windows = recurrent.backward(weights, cache, d_logits)
    for values, gradient in [
        (windows, d_windows),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(recurrent.forward(weights, windows, mask)[0] @ d_logits)
            assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
                gradient[index], abs=1e-6
            )


def test_windows_overlap_and_cover_every_word():
    for length in (1, 31, 32, 33, 56, 57, 500):
        word_ids, mask = WindowedTexts(
            pa.array([" ".join(map(str, range(length)))])
        ).windows(slice(None))
        assert set(word_ids[mask]) == set(range(length))
        assert length <= 32 or mask.sum() > length


def test_detects_single_unseen_insult_anywhere_in_long_text(spark, model):
    long_text = random_text(999, 50_000, vocabulary=500)
    texts = [
        long_text,
        f"{long_text} GRUMBLEWORT!",
        f"grumblebag {long_text}",
        f"{long_text} grumblehead {long_text}",
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
    assert rows(model.drop_toxic(docs_df), "doc_id") == [(0,)]
    assert "Exchange" not in get_executed_plan(model.drop_toxic(docs_df))


def test_scores_edge_case_rows(spark, model):
    docs_df = spark.createDataFrame(
        [(None, text, "x") for text in EDGE_CASE_TEXTS * 2],
        f"{DOCUMENTS_SCHEMA}, score string",
    )
    scores = [row.score for row in model.score(docs_df).collect()]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :], abs=1e-5
    )


def test_scores_are_zero_when_training_sample_lacks_a_class(spark):
    docs_df = spark.createDataFrame(
        [(1, "short"), (2, "too long for the sample")], DOCUMENTS_SCHEMA
    )
    labels_df = spark.createDataFrame([(1, 1), (2, 0)], LABELS_SCHEMA)
    fitted_model = fit_toxicity(
        docs_df, labels_df, TrainingSettings(bytes_per_class=10)
    )
    assert rows(fitted_model.score(docs_df), "score") == [(0.0,), (0.0,)]


@pytest.mark.parametrize(
    "bound", [{}, {"documents_per_class": 3}, {"bytes_per_class": 400}]
)
def test_class_prior_uses_all_labelled_texts_regardless_of_sample_limits(spark, bound):
    # 10 of the 100 distinct texts are toxic. Duplicates and labels without a text are not counted.
    docs = [
        (doc_id, random_text(doc_id if doc_id < 100 else 0, 20))
        for doc_id in range(110)
    ]
    labels = [(doc_id, int(doc_id % 10 == 0 or doc_id >= 100)) for doc_id in range(120)]
    input_dfs = spark.createDataFrame(docs, DOCUMENTS_SCHEMA), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )
    untrained = fit_toxicity(*input_dfs, TrainingSettings(steps=0, **bound)).network
    assert recurrent.sigmoid(untrained.weights["bias"]) == pytest.approx(0.1, abs=1e-6)


def test_query_is_accurate_on_held_out_documents(spark):
    labels = dict(sample_rows("sf0.1", "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, sample_library_path("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    held_out_pairs = [
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    toxic, predicted = np.array(held_out_pairs, bool).T
    assert predicted[toxic].mean() > 0.9 and predicted[~toxic].mean() < 0.01
