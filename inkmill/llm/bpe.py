"""BPE encoding and decoding of a corpus with the streaming transducers.

These are row-wise transformations that need no shuffle. Duplicate rows get identical results,
empty input gives empty output, and an existing column named by ``output`` is overwritten.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from inkmill.llm.arrays import (
    SLICE_BYTES,
    slice_by_size,
    list_lengths,
    lengths_to_offsets,
    slice_text_batches,
)
from inkmill.llm.tokens import ChunkedEncoder, broadcast_tokenizer
from inkmill.llm.transducer import Decoder, Encoder


def encode(
    docs: DataFrame, tokenizer: str, text_col: str = "text", output: str = "ids"
) -> DataFrame:
    """Add a column with each full text's token ids, using a ``tokenizers`` JSON file.

    The ids match that library's output. No special tokens are added, but those that appear in the
    text are encoded to their ids. A null text yields no ids, and invalid UTF-8 bytes are treated
    as U+FFFD. Words of any length are streamed.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            ChunkedEncoder(Encoder(tokenizer_bc.value).encode),
            slice_text_batches(batches),
        )

    return docs.withColumn(
        output, encode_udf.asNondeterministic()(make_valid_utf8(text_col))
    )


def decode(
    docs: DataFrame, tokenizer: str, ids_col: str = "ids", output: str = "text"
) -> DataFrame:
    """Add a column with the decoded text of each list of token ids, including special tokens.

    A null list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(tokenizer_bc.value)
        for batch in batches:
            for row_slice in slice_by_size(list_lengths(batch), SLICE_BYTES // 4):
                yield _decode_ids(decoder, batch[row_slice])

    return docs.withColumn(output, decode_udf(ids_col))


def round_trip(
    docs: DataFrame, tokenizer: str, text_col: str = "text", output: str = "round_trip"
) -> DataFrame:
    """Add a struct of each text's token ``ids`` and their decoded ``text``, to inspect model input.

    Equivalent to ``encode`` followed by ``decode``, but uses one Python worker per task, not two.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)

    @arrow_udf("struct<ids: array<int>, text: string>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(tokenizer_bc.value)
        for ids in map(
            ChunkedEncoder(Encoder(tokenizer_bc.value).encode),
            slice_text_batches(batches),
        ):
            yield pa.StructArray.from_arrays(
                [ids, _decode_ids(decoder, ids)], ["ids", "text"]
            )

    return docs.withColumn(
        output, round_trip_udf.asNondeterministic()(make_valid_utf8(text_col))
    )


def _decode_ids(decoder: Decoder, ids: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    spans = pairwise(lengths_to_offsets(list_lengths(ids)))
    return pa.array(
        [decoder.decode(flat_ids[start:end]) for start, end in spans], pa.string()
    )
