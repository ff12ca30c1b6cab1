"""Tests for per-task peak memory during an inference pass over the documents."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from inkmill.topics import batches


@pytest.mark.parametrize(
    "report", [batches.term_counts, batches.mixtures, batches.both_margins]
)
def test_inference_does_not_allocate_full_topic_by_cell_array(report):
    num_docs, num_terms, num_topics = 4000, 100, 16
    offsets = np.arange(num_docs + 1) * num_terms
    terms = pa.array(map(str, range(num_terms)))
    batch = pa.record_batch(
        {
            "model": np.zeros(num_docs, np.int64),
            "document": np.arange(num_docs),
            "terms": pa.ListArray.from_arrays(
                offsets, pa.concat_arrays([terms] * num_docs)
            ),
            "counts": pa.ListArray.from_arrays(offsets, np.ones(offsets[-1], np.int64)),
        }
    )
    model = pa.table(
        {
            "model": [0] * num_terms,
            "term": terms,
            "beta": [[0.01] * num_topics] * num_terms,
        }
    )
    term_table = batches.build_term_table(model, "beta", num_topics)
    tracemalloc.start()
    try:
        list(batches.run(batches.Inference(0.3, steps=1), report, term_table, [batch]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * num_topics * num_docs * num_terms
