"""Numerical routines that each task runs on an Arrow batch of documents.

Arrays have a row per topic and a column per document, term or cell (a non-zero document-term
entry). Per-cell arrays are allocated one chunk at a time. The module is pickled by value for the
executors, so it must depend only on NumPy and Arrow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from copy import copy
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TERM_KEY = ["model", "term"]

# A term-to-index table and a matrix with one column per index.
TermTable = tuple[pa.Table, np.ndarray]

# Multiples of this sum without rounding error, so a fit doesn't depend on partitioning.
COUNT_UNIT = 2.0**-20

# Minimum divisor to avoid 0 / 0; large enough that dividing a count by it can't overflow.
_ALMOST_ZERO = 1e-280

# Iterating on this many cells at a time keeps the arrays in the CPU cache.
CELLS_PER_CHUNK = 8192

# Approximate maximum number of entries in a topics-by-cells array, used to size batches.
ARRAY_ENTRIES = 1 << 23

# Encoding a batch's terms needs about this many per-cell arrays, regardless of the topic count.
_FEWEST_ARRAYS = 16


class DocumentCounts:
    """Flattened cell counts ``n`` for consecutive documents with ``lengths`` cells each."""

    def __init__(self, lengths: np.ndarray, n: np.ndarray):
        self.lengths = lengths
        self.starts = np.cumsum(lengths) - lengths
        self.n = n

    def spread(self, per_document: np.ndarray) -> np.ndarray:
        """Repeat each document's values for its cells."""
        return np.repeat(per_document, self.lengths, axis=-1)

    def by_document(self, per_cell: np.ndarray) -> np.ndarray:
        """Sum the cells of each document."""
        return np.add.reduceat(per_cell, self.starts, axis=-1)

    def chunks(self) -> Iterator[tuple[DocumentCounts, slice, slice]]:
        """Yield chunks of whole rows with their row and cell slices."""
        for rows in _runs(self.lengths, CELLS_PER_CHUNK):
            start = self.starts[rows.start]
            cell_slice = slice(start, start + self.lengths[rows].sum())
            yield DocumentCounts(
                self.lengths[rows], self.n[cell_slice]
            ), rows, cell_slice

    def odd_places(self) -> np.ndarray:
        """Return a mask of the odd-indexed cells within each document."""
        return (np.arange(len(self.n)) - self.spread(self.starts)) % 2 == 1


# A function of a chunk, its per-cell betas and its document-topic counts.
Measure = Callable[[DocumentCounts, np.ndarray, np.ndarray], np.ndarray]


class CellBatch(DocumentCounts):
    """The non-zero cells of a batch of ``model, document, terms, counts`` rows, as flat arrays."""

    def __init__(self, batch: pa.RecordBatch):
        n = pc.list_flatten(batch["counts"]).to_numpy().astype(np.float64)
        super().__init__(pc.list_value_length(batch["counts"]).to_numpy(), n)
        self.keys = {"model": batch["model"], "document": batch["document"]}
        models = pc.dictionary_encode(batch["model"])
        terms = pc.dictionary_encode(pc.list_flatten(batch["terms"]))
        num_terms = len(terms.dictionary)
        model_of_cell = self.spread(models.indices.to_numpy().astype(np.int64))
        pairs = pc.dictionary_encode(
            pa.array(model_of_cell * num_terms + terms.indices.to_numpy())
        )
        model_indices, term_indices = np.divmod(pairs.dictionary.to_numpy(), num_terms)
        self.term_of_cell = pairs.indices.to_numpy().astype(np.intp)
        self.vocabulary = {
            "model": models.dictionary.take(model_indices),
            "term": terms.dictionary.take(term_indices),
        }

    def only(self, rows: np.ndarray) -> CellBatch:
        """Return a copy filtered by the ``rows`` mask, with the same vocabulary."""
        filtered = copy(self)
        cell_mask = self.spread(rows)
        DocumentCounts.__init__(filtered, self.lengths[rows], self.n[cell_mask])
        filtered.keys = {
            name: column.filter(rows) for name, column in self.keys.items()
        }
        filtered.term_of_cell = self.term_of_cell[cell_mask]
        return filtered

    def in_chunks(
        self, chunk_fn: Measure, beta: np.ndarray, uses: np.ndarray
    ) -> np.ndarray:
        """Apply ``chunk_fn`` to each chunk and concatenate the results."""
        return np.concatenate(
            [result for _, result in self._measured(chunk_fn, beta, uses)], axis=-1
        )

    def by_term(
        self, chunk_fn: Measure, beta: np.ndarray, uses: np.ndarray
    ) -> np.ndarray:
        """Sum the per-cell results of ``chunk_fn`` for each term in the batch's vocabulary."""
        sums = None
        for term_indices, values in self._measured(chunk_fn, beta, uses):
            sums = np.zeros((len(values), beta.shape[1])) if sums is None else sums
            for total, row in zip(sums, values):
                np.add.at(total, term_indices, row)
        return sums

    def look_up(self, terms: pa.Table, beta: np.ndarray) -> np.ndarray:
        """Look up each batch term's ``beta`` column via ``terms``; unknown terms get zeros."""
        batch_terms = pa.table(
            {**self.vocabulary, "slot": np.arange(len(self.vocabulary["term"]))}
        )
        matched = terms.join(
            batch_terms, TERM_KEY, join_type="inner", use_threads=False
        )
        batch_beta = np.zeros((len(beta), len(batch_terms)))
        batch_beta[:, matched["slot"].to_numpy()] = beta[
            :, matched["column"].to_numpy()
        ]
        return batch_beta

    def _measured(
        self, chunk_fn: Measure, beta: np.ndarray, uses: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk, rows, cell_slice in self.chunks():
            term_indices = self.term_of_cell[cell_slice]
            yield term_indices, chunk_fn(
                chunk, beta.take(term_indices, axis=1), uses[:, rows]
            )


class Inference(NamedTuple):
    """Infers document-topic counts (``uses``): each document's expected word count per topic.

    ``alpha`` is the Dirichlet prior for variational inference (Blei, Ng and Jordan 2003, section
    5.2): a scalar, one value per topic, or 0 for plain EM. The number of ``steps`` is fixed so
    that a document's result doesn't depend on its batch. If ``blind``, every other term is held
    out from inference, and only held-out terms are scored. The topic axis may concatenate several
    independent initializations (``starts``), each of which models all words on its own.
    """

    alpha: float | tuple[float, ...]
    steps: int
    blind: bool = False
    starts: int = 1

    def settle(
        self, cells: CellBatch, beta: np.ndarray, uses: np.ndarray
    ) -> np.ndarray:
        """Run all iterations from the initial ``uses``, given the betas of the batch's terms."""

        def infer_chunk(
            chunk: DocumentCounts, beta: np.ndarray, uses: np.ndarray
        ) -> np.ndarray:
            beta = beta * ~chunk.odd_places() if self.blind else beta
            for _ in range(self.steps):
                uses = self.step(chunk, beta, uses)
            return uses

        return cells.in_chunks(infer_chunk, beta, uses)

    def step(
        self, cells: DocumentCounts, beta: np.ndarray, uses: np.ndarray
    ) -> np.ndarray:
        """Run one iteration and return the updated document-topic counts."""
        return cells.by_document(self.parts(cells, beta, uses))

    def parts(
        self, cells: DocumentCounts, beta: np.ndarray, uses: np.ndarray
    ) -> np.ndarray:
        """Allocate each cell's count across topics in proportion to topic weight times beta."""
        weights = (
            np.exp(digamma(self._with_prior(uses))) if self.alpha else self.gamma(uses)
        )
        allocations = cells.spread(weights)
        allocations *= beta
        allocations = self._by_start(allocations)
        allocations *= cells.n / np.maximum(
            allocations.sum(axis=1, keepdims=True), _ALMOST_ZERO
        )
        return allocations.reshape(beta.shape)

    def gamma(self, uses: np.ndarray) -> np.ndarray:
        """Return each document's topic proportions."""
        weights = self._by_start(self._with_prior(uses))
        totals = np.maximum(weights.sum(axis=1, keepdims=True), _ALMOST_ZERO)
        return (weights / totals).reshape(uses.shape)

    def log_likelihood(
        self, cells: DocumentCounts, beta: np.ndarray, uses: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood per initialization and cell; 0 for out-of-vocabulary terms."""
        probability = self._by_start(cells.spread(self.gamma(uses)) * beta).sum(axis=1)
        return cells.n * np.log(np.where(probability > 0, probability, 1.0))

    def summable(self, counts: np.ndarray) -> np.ndarray:
        """Round to multiples of ``COUNT_UNIT``, except with no prior, where tiny counts matter."""
        return np.rint(counts / COUNT_UNIT) * COUNT_UNIT if self.alpha else counts

    def expected_counts(
        self, cells: DocumentCounts, beta: np.ndarray, uses: np.ndarray
    ) -> np.ndarray:
        """Return ``parts`` rounded by ``summable``; unseen terms use their document's mixture."""
        return self.summable(
            self.parts(cells, np.where(beta.any(axis=0), beta, 1.0), uses)
        )

    def _with_prior(self, uses: np.ndarray) -> np.ndarray:
        return uses + np.reshape(self.alpha, (-1, 1))

    def _by_start(self, values: np.ndarray) -> np.ndarray:
        return values.reshape(self.starts, -1, values.shape[-1])


# Builds output columns from a batch, its term betas and its inferred document-topic counts.
ReportFn = Callable[[Inference, CellBatch, np.ndarray, np.ndarray], dict]


def term_counts(
    inference: Inference, cells: CellBatch, beta: np.ndarray, uses: np.ndarray
) -> dict:
    """Return each term's expected count per topic and log-likelihood per initialization."""
    return build_term_rows(cells, *compute_term_sums(inference, cells, beta, uses))


def compute_term_sums(
    inference: Inference, cells: CellBatch, beta: np.ndarray, uses: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return arrays of expected counts and log-likelihoods, summed by term."""

    def score_chunk(
        chunk: DocumentCounts, beta: np.ndarray, uses: np.ndarray
    ) -> np.ndarray:
        return inference.summable(inference.log_likelihood(chunk, beta, uses))

    return cells.by_term(inference.expected_counts, beta, uses), cells.by_term(
        score_chunk, beta, uses
    )


def build_term_rows(
    cells: CellBatch, counts: np.ndarray, log_likelihoods: np.ndarray
) -> dict:
    """Build output columns from the vocabulary and the ``compute_term_sums`` arrays."""
    return {
        **cells.vocabulary,
        "counts": _rows(counts),
        "log_likelihood": _rows(log_likelihoods),
    }


def counts_and_slopes(
    inference: Inference, cells: CellBatch, beta: np.ndarray, uses: np.ndarray
) -> dict:
    """Return ``term_counts`` plus each document's prior derivatives in rows with a null term."""
    terms = pa.table(term_counts(inference, cells, beta, uses))
    derivative_fn = topic_prior_slopes if np.ndim(inference.alpha) else prior_slopes
    derivatives = _rows(inference.summable(derivative_fn(uses, inference.alpha)))
    combined = pa.concat_tables(
        [terms, pa.table({**cells.keys, "slopes": derivatives})],
        promote_options="default",
    )
    return {name: combined[name].combine_chunks() for name in combined.column_names}


def prior_slopes(uses: np.ndarray, alpha: float) -> np.ndarray:
    """Return each document's first and second log-likelihood derivatives w.r.t. ``ln(alpha)``.

    With proportions integrated out, ``uses`` is Dirichlet-multinomial (Minka 2000, section 3).
    """
    num_topics = len(uses)
    word_counts = uses.sum(axis=0)

    def derivative(
        polygamma: Callable[[np.ndarray], np.ndarray], order: int
    ) -> np.ndarray:
        per_topic = (polygamma(uses + alpha) - polygamma(alpha)).sum(axis=0)
        normalizer = polygamma(word_counts + num_topics * alpha) - polygamma(
            num_topics * alpha
        )
        return alpha**order * (per_topic - num_topics**order * normalizer)

    grad = derivative(digamma, 1)
    return np.stack([grad, grad + derivative(trigamma, 2)])


def topic_prior_slopes(uses: np.ndarray, alphas: tuple[float, ...]) -> np.ndarray:
    """Like ``prior_slopes``, but with respect to the log of each topic's prior.

    The Hessian is a diagonal matrix plus a multiple of the outer product of the normalized prior.
    The returned rows are the gradient, that diagonal, and finally the outer product's coefficient.
    """
    prior = np.reshape(alphas, (-1, 1))
    total = sum(alphas)
    word_counts = uses.sum(axis=0)
    grad = prior * (
        digamma(uses + prior)
        - digamma(prior)
        - (digamma(word_counts + total) - digamma(total))
    )
    diagonal = grad + prior**2 * (trigamma(uses + prior) - trigamma(prior))
    return np.vstack(
        [grad, diagonal, total**2 * (trigamma(total) - trigamma(word_counts + total))]
    )


def cell_counts(
    inference: Inference, cells: CellBatch, beta: np.ndarray, uses: np.ndarray
) -> dict:
    """Return each cell's count ``n`` and its expected count per topic."""
    row_indices = cells.spread(np.arange(len(cells.lengths)))
    return {
        **{name: column.take(row_indices) for name, column in cells.keys.items()},
        "term": cells.vocabulary["term"].take(cells.term_of_cell),
        "n": cells.n.astype(np.int64),
        "counts": _rows(cells.in_chunks(inference.expected_counts, beta, uses)),
    }


def both_margins(
    inference: Inference, cells: CellBatch, beta: np.ndarray, uses: np.ndarray
) -> dict:
    """Sum one iteration's topic counts by term and by document; document rows have a null term."""
    by_term = cells.by_term(inference.parts, beta, uses)
    by_document = cells.in_chunks(inference.step, beta, uses)
    terms = pa.table({**cells.vocabulary, "counts": _rows(by_term)})
    documents = pa.table({**cells.keys, "counts": _rows(by_document)})
    combined = pa.concat_tables([terms, documents], promote_options="default")
    return {
        name: combined[name].combine_chunks()
        for name in ("model", "document", "term", "counts")
    }


def mixtures(
    inference: Inference, cells: CellBatch, beta: np.ndarray, uses: np.ndarray
) -> dict:
    """Return each row's topic proportions and the log-likelihood of its in-vocabulary ``words``."""
    is_scored = cells.odd_places() if inference.blind else True
    is_known = beta.any(axis=0)[cells.term_of_cell]

    def score_chunk(
        chunk: DocumentCounts, beta: np.ndarray, uses: np.ndarray
    ) -> np.ndarray:
        beta = beta * chunk.odd_places() if inference.blind else beta
        return chunk.by_document(inference.log_likelihood(chunk, beta, uses)[0])

    return {
        **cells.keys,
        "gamma": _rows(inference.gamma(uses)),
        "words": cells.by_document(cells.n * (is_scored & is_known)).astype(np.int64),
        "unknown_words": cells.by_document(cells.n * (is_scored & ~is_known)).astype(
            np.int64
        ),
        "log_likelihood": cells.in_chunks(score_chunk, beta, uses),
    }


def row_uses(
    inference: Inference, cells: CellBatch, beta: np.ndarray, uses: np.ndarray
) -> dict:
    """Return each row's topic counts, to be summed across the rows of a split document."""
    return {**cells.keys, "counts": _rows(inference.summable(uses))}


def run(
    inference: Inference,
    report: ReportFn,
    table: TermTable,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run inference and ``report`` per batch, starting from its ``uses`` or uniform counts."""
    num_topics = len(table[1])
    for batch in _slice_batches(
        batches, ARRAY_ENTRIES // max(_FEWEST_ARRAYS, num_topics)
    ):
        cells = CellBatch(batch)
        beta = cells.look_up(*table)
        if "uses" in batch.schema.names:
            initial = _lists_to_matrix(batch["uses"], num_topics)
        else:
            initial = np.ones((num_topics, len(batch)))
        yield pa.record_batch(
            report(inference, cells, beta, inference.settle(cells, beta, initial))
        )


def build_term_table(rows: pa.Table, column: str, num_topics: int) -> TermTable:
    """Build a lookup table from ``model, term`` rows with a per-topic array in ``column``."""
    terms = rows.select(TERM_KEY).append_column(
        "column", pa.array(np.arange(len(rows)))
    )
    return terms.combine_chunks(), _lists_to_matrix(rows[column], num_topics)


def digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma for positive ``x`` with six recurrence steps and an asymptotic series."""
    y = x + 6
    series = (
        np.log(y) - 1 / (2 * y) - (1 / 12 - (1 / 120 - 1 / (252 * y**2)) / y**2) / y**2
    )
    return series - sum(1 / (x + step) for step in range(6))


def trigamma(x: np.ndarray) -> np.ndarray:
    """Approximate the derivative of ``digamma`` using the same method."""
    y = x + 6
    series = (1 + (1 / 2 + (1 / 6 - (1 / 30 - 1 / (42 * y**2)) / y**2) / y) / y) / y
    return series + sum(1 / (x + step) ** 2 for step in range(6))


def _runs(lengths: np.ndarray, cells: int) -> Iterator[slice]:
    """Split rows of the given lengths into contiguous slices of about ``cells`` cells each."""
    starts = np.unique((np.cumsum(lengths) - lengths) // cells, return_index=True)[1]
    return map(slice, starts, [*starts[1:], len(lengths)])


def _slice_batches(
    batches: Iterable[pa.RecordBatch], cells: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in _runs(pc.list_value_length(batch["counts"]).to_numpy(), cells):
            yield batch[rows]


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray, num_topics: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one column per list."""
    return np.ascontiguousarray(
        pc.list_flatten(lists).to_numpy().reshape(len(lists), num_topics).T
    )


def _rows(values: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per column."""
    return pa.ListArray.from_arrays(
        np.arange(0, values.size + 1, len(values)), values.T.ravel()
    )
