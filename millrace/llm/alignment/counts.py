"""Document frequencies of linked token id pairs, and per-document scores based on them.

Texts are aligned once, and only their distinct pairs are materialized. Counts for a bounded number
of the most frequent pairs are broadcast. The rest are looked up with a join, which therefore has no
skewed keys.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.alignment.groups import AlignedBatch, Alignment
from millrace.llm.arrow import ddl_to_arrow_schema
from millrace.llm.survivors import materialise_with_row_no
from millrace.llm.words import from_bytes, lengths_to_offsets, slice_by_bytes, to_bytes
from millrace.sources.workspace import materialize

# Maximum number of pairs to broadcast, at 17 bytes each.
MAX_BROADCAST_PAIRS = 2_000_000

_SLICE_BYTES = 8 * 2**20
_PAIR_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 * 2**20)}

_SIZES_SCHEMA = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
_SCORES_SCHEMA = (
    "n_best bigint, count_sum bigint, rare array<struct<pair bigint, links bigint>>"
)


def _pack_distinct_pairs(
    aligned: AlignedBatch, width: int, n_pairs: int
) -> list[pa.Array]:
    """Pack each text's distinct pairs (``a_id * width + b_id``) and their link counts as binary."""
    lengths = aligned.links.value_lengths().to_numpy()
    a_ids, b_ids = (
        ids.values.to_numpy().take(
            np.repeat(ids.offsets.to_numpy()[:-1], lengths) + positions
        )
        for ids, positions in zip(aligned[:2], aligned.links.values.flatten())
    )
    base_keys = np.arange(len(lengths) + 1) * n_pairs
    keys = np.repeat(base_keys[:-1], lengths) + a_ids * np.int64(width) + b_ids
    keys, link_counts = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(keys, base_keys)
    pairs = (keys - np.repeat(base_keys[:-1], np.diff(offsets))).astype(
        np.min_scalar_type(n_pairs)
    )
    return [
        from_bytes(pairs, offsets),
        from_bytes(link_counts.astype(np.uint32), offsets),
    ]


def _map_pairs(
    linked_df: DataFrame,
    func: Callable[..., Sequence],
    output_ddl: str,
    pair_type: np.dtype,
) -> DataFrame:
    """Apply `func` to each slice of rows, passing it the rows, unpacked pairs and row offsets."""
    schema = ddl_to_arrow_schema(output_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[row_slice]
                for row_slice in slice_by_bytes(batch["pairs"], _SLICE_BYTES)
            ):
                data, offsets = to_bytes(rows["pairs"])
                results = func(
                    rows, data.view(pair_type), offsets // pair_type.itemsize
                )
                yield pa.record_batch(list(results), schema=schema)

    return linked_df.mapInArrow(process_batches, output_ddl)


def _broadcast_count_threshold(counts_df: DataFrame, pair_budget: int) -> int:
    """Return the smallest power-of-two count that at most `pair_budget` pairs meet or exceed."""
    histogram = counts_df.groupBy(F.length(F.bin("documents"))).count().collect()
    for bit_length, n_pairs in sorted(histogram, reverse=True):
        pair_budget -= n_pairs
        if pair_budget < 0:
            return 2**bit_length
    return 1


@dataclass(frozen=True)
class LinkCounts:
    """The materialized pairs of each document, and each pair's frequency (``documents``)."""

    linked: DataFrame
    counts: DataFrame
    width: int
    pair_type: np.dtype

    def pairs(self) -> DataFrame:
        """Return each linked ``a_id`` and ``b_id`` with its ``documents`` count and ``is_best``.

        ``is_best`` flags the most frequent pairs for each ``a_id``. These map one vocabulary onto
        the other.
        """
        id_exprs = f"int(pair DIV {self.width}) a_id", f"int(pair % {self.width}) b_id"
        return self.counts.selectExpr(*id_exprs, "documents", "is_best")

    def documents(self, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Return ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and two scores per row.

        ``n_best`` is the number of links that belong to a best pair, and ``count_sum`` is the sum
        of document frequencies over all links. Any extra columns from `count_links` come last.
        """
        is_frequent = F.col("documents") >= _broadcast_count_threshold(
            self.counts, max_broadcast_pairs
        )
        frequent_pairs = self.counts.filter(is_frequent).toArrow()
        lookup_bc = self.counts.sparkSession.sparkContext.broadcast(frequent_pairs)

        def score_batch(
            rows: pa.RecordBatch, pairs: np.ndarray, offsets: np.ndarray
        ) -> list:
            lookup = lookup_bc.value
            link_counts = to_bytes(rows["links"])[0].view(np.uint32)
            indices = pc.index_in(pa.array(pairs, pa.int64()), lookup["pair"])
            weights = [
                lookup[name].cast(pa.int64()).take(indices)
                for name in ("is_best", "documents")
            ]
            sums = [
                np.diff(
                    lengths_to_offsets(link_counts * w.fill_null(0).to_numpy())[offsets]
                )
                for w in weights
            ]
            unmatched = np.flatnonzero(indices.is_null())
            rare_pairs = pa.StructArray.from_arrays(
                [pairs[unmatched], link_counts[unmatched]], ["pair", "links"]
            )
            rare_lists = pa.ListArray.from_arrays(
                np.searchsorted(unmatched, offsets), rare_pairs
            )
            return [*rows.drop_columns(["pairs", "links"]).columns, *sums, rare_lists]

        passthrough_df = self.linked.drop("pairs", "links")
        output_ddl = f"{passthrough_df.schema.toDDL()}, {_SCORES_SCHEMA}"
        scored_df = materialise_with_row_no(
            _map_pairs(self.linked, score_batch, output_ddl, self.pair_type)
        )
        rare_scores_df = (
            scored_df.select("row_no", F.inline("rare"))
            .join(self.counts.filter(~is_frequent).hint("merge"), "pair")
            .groupBy("row_no")
            .agg(
                F.expr(
                    "array(sum(links * int(is_best)), sum(links * documents)) AS rest"
                )
            )
        )
        size_cols = ddl_to_arrow_schema(_SIZES_SCHEMA).names
        return scored_df.join(rare_scores_df.hint("merge"), "row_no", "left").select(
            *size_cols,
            F.expr("n_best + coalesce(rest[0], 0) AS n_best"),
            F.expr("count_sum + coalesce(rest[1], 0) AS count_sum"),
            *passthrough_df.columns[len(size_cols) :],
        )


def count_links(
    alignment: Alignment,
    extra_columns: Mapping[str, Callable[[AlignedBatch], Sequence]] | None = None,
) -> LinkCounts:
    """Count, for each token id pair, the rows in which it is linked at least once.

    All pairs tied for the highest count of their ``a_id`` are flagged as best. Duplicate rows are
    counted separately, rows without tokens score 0, and empty input yields no pairs.
    `extra_columns` maps DDL column definitions to functions that derive those columns from the
    alignments in the same pass.
    """
    extra_columns, width = dict(extra_columns or {}), len(alignment.aligner.b.spellings)
    n_pairs = len(alignment.aligner.a.spellings) * width
    pair_type = np.min_scalar_type(n_pairs)

    def summarize_batch(doc_ids: pa.Array, aligned: AlignedBatch) -> list:
        sizes = [list_array.value_lengths() for list_array in aligned]
        extra_values = [derive(aligned) for derive in extra_columns.values()]
        return [
            doc_ids,
            *sizes,
            *extra_values,
            *_pack_distinct_pairs(aligned, width, n_pairs),
        ]

    def count_pairs(
        rows: pa.RecordBatch, pairs: np.ndarray, offsets: np.ndarray
    ) -> Sequence:
        return np.unique(pairs, return_counts=True)

    output_ddl = ", ".join(
        [_SIZES_SCHEMA, *extra_columns, "pairs binary, links binary"]
    )
    linked_df = materialize(
        alignment.map(summarize_batch, output_ddl), _PAIR_WRITE_OPTIONS
    )
    partial_counts_df = _map_pairs(
        linked_df.select("pairs"),
        count_pairs,
        "pair bigint, documents bigint",
        pair_type,
    )
    totals_df = partial_counts_df.groupBy("pair").agg(
        F.sum("documents").alias("documents")
    )
    # Each window partition is bounded by the size of the other vocabulary.
    max_count = F.max("documents").over(Window.partitionBy(F.expr(f"pair DIV {width}")))
    counts_df = materialize(
        totals_df.withColumn("is_best", F.col("documents") == max_count)
    )
    return LinkCounts(linked_df, counts_df, width, pair_type)
