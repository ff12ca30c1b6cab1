"""A corpus packed for repeated passes, with broadcast and sharded execution of a topic model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    explode,
    first,
    inline,
    lit,
    pmod,
    size,
    xxhash64,
)

from inkmill.functions.numeric import deterministic_random
from inkmill.operators.joins import null_safe_join
from inkmill.operators.reshape import collect_sorted_arrays, stack
from inkmill.operators.sizing import broadcast_if_small
from inkmill.session import with_settings
from inkmill.sources.scratch import materialize, materialize_small
from inkmill.topics import batches
from inkmill.topics.batches import TERM_KEY, Inference, ReportFn
from inkmill.topics.betas import Betas, sum_by_topic

cloudpickle.register_pickle_by_value(batches)

DOCUMENT_KEY = ["model", "document"]
_ROW_KEY = [*DOCUMENT_KEY, "part"]

TERMS_PER_ROW = 1_000_000
_SAMPLES_PER_ROW = 1000

CELLS_PER_SHARD = 2_000_000


@dataclass(frozen=True)
class Corpus:
    """Documents stored as rows of ``model, document, part, terms, counts``.

    Most documents fit in one row with a null ``part``, so a single task infers their topic mixture.
    A document with too many distinct terms is split into numbered parts. The parts share one
    mixture, which is aggregated after every step, so splitting does not change the result.

    A corpus can hold multiple independent collections, each fitted with its own model. ``by`` is
    the caller's name for the non-null column that identifies the collection.
    """

    documents: DataFrame
    by: str | None = None
    has_parts: bool = False

    @classmethod
    def from_cells(
        cls, cells: DataFrame, by: str | None = None, terms_per_row: int = TERMS_PER_ROW
    ) -> Corpus:
        """Pack and materialize ``document, term, n`` cells, which must be unique and positive."""
        model = (col(by) if by else lit(0)).alias("model")
        cells = materialize(cells.select(model, "document", "term", "n"))
        oversized = _find_oversized_documents(cells, terms_per_row)
        has_parts = oversized.count() > 0
        if has_parts:
            cells = null_safe_join(
                cells, broadcast_if_small(materialize(oversized)), DOCUMENT_KEY, "left"
            )
        part = (
            pmod(xxhash64("term"), "parts") if has_parts else lit(None).cast("bigint")
        )
        return cls(
            materialize(_pack_cells(cells.withColumn("part", part))), by, has_parts
        )

    def cells(self) -> DataFrame:
        """Explode the corpus into ``model, document, part, term, n`` rows."""
        entries = inline(arrays_zip("terms", "counts")).alias("term", "n")
        return self.documents.select(*_ROW_KEY, entries)

    def term_counts(self, inference: Inference, betas: Betas) -> DataFrame:
        """Run one pass and return partial sums as ``model, term, counts, log_likelihood`` rows."""
        columns = "term string, counts array<double>, log_likelihood array<double>"
        return stack(self._pass(inference, betas, batches.term_counts, columns))

    def counts_and_slopes(self, inference: Inference, betas: Betas) -> DataFrame:
        """Like ``term_counts``, plus one row per document with its ``slopes`` and a null term."""
        sum_fields = "counts array<double>, log_likelihood array<double>"
        columns = (
            f"term string, {sum_fields}, {self.field('document')}, slopes array<double>"
        )
        unsplit_df, *split_dfs = self._pass(
            inference, betas, batches.counts_and_slopes, columns
        )
        term_dfs = (df.filter("term IS NOT NULL") for df in split_dfs)
        # Every part of a split document emits the whole document's slopes, so deduplicate them.
        return stack(
            [
                unsplit_df,
                *term_dfs,
                *(df.filter("term IS NULL").distinct() for df in split_dfs),
            ]
        )

    def cell_counts(self, inference: Inference, betas: Betas) -> DataFrame:
        """Run one pass and return each ``model, document, term, n`` with per-topic ``counts``."""
        columns = (
            f"{self.field('document')}, term string, n bigint, counts array<double>"
        )
        return stack(self._pass(inference, betas, batches.cell_counts, columns))

    def em_step(
        self, betas: Betas, uses: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Run one EM step and materialize per-term ``counts`` and per-document ``uses``."""
        key_fields = ", ".join(map(self.field, DOCUMENT_KEY))
        schema = f"{key_fields}, term string, counts array<double>"
        partials = self._all.run(
            Inference(0, steps=0), betas, batches.both_margins, schema, uses
        )
        total = sum_by_topic(betas.topics).alias("counts")
        sums = materialize(partials.groupBy(*DOCUMENT_KEY, "term").agg(total))
        uses = sums.filter("term IS NULL").select(
            *DOCUMENT_KEY, col("counts").alias("uses")
        )
        return sums.filter("term IS NOT NULL").drop("document"), uses

    def mixtures(self, inference: Inference, betas: Betas) -> DataFrame:
        """Run one pass and return each ``model, document`` with its ``gamma`` and fit metrics."""
        score_fields = "gamma array<double>, words bigint, unknown_words bigint, log_likelihood double"
        columns = f"{self.field('document')}, {score_fields}"
        unsplit_df, *split_dfs = self._pass(inference, betas, batches.mixtures, columns)
        sums = [
            F.sum(name).alias(name)
            for name in ("words", "unknown_words", "log_likelihood")
        ]
        gamma = first("gamma").alias("gamma")
        return stack(
            [
                unsplit_df,
                *(df.groupBy(*DOCUMENT_KEY).agg(gamma, *sums) for df in split_dfs),
            ]
        )

    def field(self, name: str) -> str:
        """Return the DDL definition of a key column, preserving its input type."""
        return f"{name} {self.documents.schema[name].dataType.simpleString()}"

    def _pass(
        self, inference: Inference, betas: Betas, report_fn: ReportFn, columns: str
    ) -> list[DataFrame]:
        """Return one report for the unsplit documents and another for the split ones, if any."""
        model_field = self.field("model")
        unsplit_df = self._whole.run(
            inference, betas, report_fn, f"{model_field}, {columns}"
        )
        if not self.has_parts:
            return [unsplit_df]
        uses = None
        uses_schema = f"{model_field}, {self.field('document')}, counts array<double>"
        one_step = inference._replace(steps=1)
        for _ in range(inference.steps):
            partials = self._split.run(
                one_step, betas, batches.row_uses, uses_schema, uses
            )
            total_uses = sum_by_topic(betas.topics).alias("uses")
            uses = materialize_small(partials.groupBy(*DOCUMENT_KEY).agg(total_uses))
        report_only = inference._replace(steps=0)
        return [
            unsplit_df,
            self._split.run(
                report_only, betas, report_fn, f"{model_field}, {columns}", uses
            ),
        ]

    @cached_property
    def _all(self) -> _CorpusRows:
        return _CorpusRows(self.documents)

    @cached_property
    def _whole(self) -> _CorpusRows:
        return _CorpusRows(self.documents.filter(col("part").isNull()))

    @cached_property
    def _split(self) -> _CorpusRows:
        return _CorpusRows(materialize(self.documents.filter(col("part").isNotNull())))


@dataclass(frozen=True)
class _CorpusRows:
    """Corpus rows prepared for distributed inference.

    If the model is too large to broadcast, the rows are materialized in shards of bounded size that
    are not shuffled again. Each shard receives one copy of the betas for the terms it contains.
    """

    rows: DataFrame

    def run(
        self,
        inference: Inference,
        betas: Betas,
        report_fn: ReportFn,
        schema: str,
        uses: DataFrame | None = None,
    ) -> DataFrame:
        """Run inference on the rows, starting from ``uses`` if given, and apply ``report_fn``."""
        num_topics = betas.topics
        broadcast = betas.broadcast
        rows = self.rows if broadcast else self._shards
        if uses is not None:
            rows = null_safe_join(rows, broadcast_if_small(uses), DOCUMENT_KEY)

        def infer_partition(
            documents: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return batches.run(inference, report_fn, broadcast.value, documents)

        def infer_shard(shard_betas: pa.Table, documents: pa.Table) -> pa.Table:
            term_table = batches.build_term_table(shard_betas, "beta", num_topics)
            reports = batches.run(
                inference, report_fn, term_table, documents.to_batches()
            )
            return pa.Table.from_batches(reports)

        if broadcast:
            return rows.mapInArrow(infer_partition, schema)
        # Force a sort-merge join, or Spark would collect and broadcast one side on every pass.
        shard_betas = null_safe_join(
            betas.table.hint("merge"), self._shard_terms, TERM_KEY
        )
        # The betas may derive from these rows, and the cogroup inputs must not share column IDs.
        shard_betas = shard_betas.toDF(*shard_betas.columns).repartitionById(
            self._shard_count, "shard"
        )
        cogrouped = shard_betas.groupBy("shard").cogroup(rows.groupBy("shard"))
        return cogrouped.applyInArrow(infer_shard, schema)

    @cached_property
    def _shard_count(self) -> int:
        num_cells = self.rows.agg(F.sum(size("counts"))).first()[0] or 0
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        return parallelism * (num_cells // (parallelism * CELLS_PER_SHARD) + 1)

    @cached_property
    def _shards(self) -> DataFrame:
        # A checkpoint preserves its partitioning only if it was planned with AQE disabled.
        no_aqe_session = with_settings(
            self.rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}
        )
        rows = (
            no_aqe_session.createDataFrame([], self.rows.schema)
            .limit(0)
            .union(self.rows)
        )
        shard = pmod(xxhash64(*_ROW_KEY), lit(self._shard_count)).cast("int")
        shards = rows.withColumn("shard", shard).repartitionById(
            self._shard_count, "shard"
        )
        return materialize(shards.sortWithinPartitions("shard"))

    @cached_property
    def _shard_terms(self) -> DataFrame:
        terms = self._shards.select(
            "shard", "model", explode("terms").alias("term")
        ).distinct()
        return materialize(terms.toDF(*terms.columns))


def _find_oversized_documents(cells: DataFrame, terms_per_row: int) -> DataFrame:
    """Find documents that need multiple ``parts``, estimating sizes to avoid a full shuffle."""
    sample_rate = min(1.0, _SAMPLES_PER_ROW / terms_per_row)
    samples = cells.filter(deterministic_random("term") <= sample_rate).groupBy(
        *DOCUMENT_KEY
    )
    sizes = samples.agg(ceil(count("*") / sample_rate / terms_per_row).alias("parts"))
    return sizes.filter(col("parts") > 1)


def _pack_cells(cells: DataFrame) -> DataFrame:
    return collect_sorted_arrays(cells, _ROW_KEY, {"terms": "term", "counts": "n"})
