"""Corpus-wide statistics for every word position, without one Spark row per position.

Counting n-grams and joining the counts back to their positions would shuffle about ten times the
size of the text. Instead, documents are stored in blocks. Each block pre-aggregates its keys, so a
hot key costs one entry per block, and sends a request with one packed array per key range. Spark
groups the requests by range. Responses hold the corpus-wide values in request order, without keys.

A block sends to at most `FAN_OUT` ranges, and a group receives from at most that many senders.
Larger corpora use additional levels: an intermediate node merges several blocks' requests for one
coarse range and forwards the result to finer ranges as if it were a block. Responses follow the
same path back. The number of shuffled rows therefore grows linearly with the corpus, and a key
present in every block is merged by tree aggregation.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from millrace.llm.arrow import ddl_to_arrow_schema
from millrace.llm.words import Words, from_bytes, slice_by_bytes, to_bytes
from millrace.operators.sizing import get_shuffle_partitions
from millrace.sources.workspace import materialize, release

# These bound task memory: bytes of text per block, and words per key range.
BLOCK_BYTES = 4 * 2**20
RANGE_WORDS = 1_000_000

# One level handles about 2 GB of text, two levels 1 TB and three levels 500 TB.
FAN_OUT = 512

_BLOCK_SCHEMA = (
    "task int, block int, part int, n_docs bigint, n_words bigint, docs binary"
)
_REQUEST_SCHEMA = "block int, part int, range int, keys binary, values binary"
_RESPONSE_SCHEMA = "block int, part int, range int, values binary, nonzero_keys bigint"

# Blocks are already compressed, and so large that the writer must check its buffer after every row.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size": str(2 * BLOCK_BYTES),
}
_RESPONSE_WRITE_OPTIONS = _BLOCK_WRITE_OPTIONS | {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "3",
}

CombineFn = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


class Block(NamedTuple):
    """A batch of documents from one corpus split, with the responses to its aggregation requests."""

    number: int
    part: int
    doc_ids: pa.Array
    texts: pa.Array
    answers: pa.Table | None


class SplitSize(NamedTuple):
    docs: int = 0
    words: int = 0


def _pack_blocks(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    block_ids = itertools.count()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 7), use_threads=False)
    for batch in batches:
        for split in batch["part"].unique():
            split_docs = batch.filter(pc.equal(batch["part"], split)).drop_columns(
                "part"
            )
            for docs in (
                split_docs[row_slice]
                for row_slice in slice_by_bytes(split_docs["text"], BLOCK_BYTES)
            ):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, docs.schema, options=options) as writer:
                    writer.write_batch(docs)
                n_words = Words.of(docs["text"]).bounds[-1]
                row = (
                    partition_id,
                    next(block_ids),
                    split,
                    len(docs),
                    n_words,
                    sink.getvalue().to_pybytes(),
                )
                yield pa.record_batch([[value] for value in row], schema=schema)


def _unpack_block(
    row: pa.Table | pa.RecordBatch, responses: pa.Table | None = None
) -> Block:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    docs = pa.ipc.open_stream(row["docs"][0].as_py(), options=options).read_next_batch()
    return Block(
        row["block"][0].as_py(), row["part"][0].as_py(), *docs.columns, responses
    )


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the index of each input key among them.

    NumPy sorts integers several times faster than it argsorts them, so the low bits of each hash
    are replaced with its position before sorting. The few keys left out of order are fixed up after.
    """
    if keys.dtype != np.uint64 or not len(keys):
        return np.unique(keys, return_inverse=True)
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys.take(order)
    is_first = np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_keys[is_first], inverse


@dataclass(frozen=True)
class KeyedAggregation:
    """A corpus-wide aggregation of values by key. Keys must be uniformly distributed hashes.

    `combine` takes the values, their group indices and the number of groups, and returns one value
    per group. It merges values across blocks, and also pre-aggregates within each block unless
    `summarise` is given for that step.
    """

    name: str
    key_type: np.dtype
    value_type: np.dtype
    combine: CombineFn
    summarise: CombineFn | None = None

    def _values(self, packed_values: pa.ChunkedArray) -> np.ndarray:
        return np.frombuffer(
            to_bytes(packed_values.combine_chunks())[0], self.value_type
        )

    def _combined(
        self, combine: CombineFn, keys: np.ndarray, values: np.ndarray
    ) -> tuple:
        keys, group_ids = _unique_with_inverse(keys)
        combined = combine(values, group_ids, len(keys))
        return keys, combined.astype(self.value_type.base, copy=False), group_ids

    def _requests(
        self,
        sender_id: int,
        split: int,
        keys: np.ndarray,
        values: np.ndarray,
        n_ranges: int,
    ) -> list:
        big_endian_keys = keys.astype(keys.dtype.newbyteorder(">"))
        range_ids = (
            big_endian_keys.view(">u4")[:: keys.itemsize // 4].astype(np.int64)
            * n_ranges
            >> 32
        )
        starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
        offsets = np.append(starts, len(keys))
        sender_columns = [np.full(len(starts), value) for value in (sender_id, split)]
        return [
            *sender_columns,
            range_ids[starts],
            from_bytes(keys, offsets),
            from_bytes(values, offsets),
        ]

    def _merged(self, requests: pa.Table) -> tuple:
        """Merge requests into unique keys, combined values, inverse indices and request offsets."""
        data, offsets = to_bytes(requests["keys"].combine_chunks())
        entries = data.view(self.key_type), self._values(requests["values"])
        return (
            *self._combined(self.combine, *entries),
            offsets // self.key_type.itemsize,
        )

    def request(
        self, block: Block, keys: np.ndarray, values: np.ndarray, n_ranges: int
    ) -> list:
        """Build a block's request columns, with one row per non-empty key range."""
        keys, values, _ = self._combined(self.summarise or self.combine, keys, values)
        return self._requests(block.number, block.part, keys, values, n_ranges)

    def relay(self, requests: pa.Table, n_ranges: int) -> list:
        """Merge a node's requests and build the request columns that forward them to finer ranges."""
        keys, values, _, _ = self._merged(requests)
        return self._requests(requests["node"][0].as_py(), 0, keys, values, n_ranges)

    def answer(
        self, requests: pa.Table, upstream_responses: pa.Table | None = None
    ) -> pa.Table:
        """Build one node's responses, replacing each sender's values with the corpus-wide ones.

        The values come from `upstream_responses` if the node forwarded its requests, and from its
        own merge otherwise. Only the first response carries the count of keys with a non-zero
        value, so the counts can be summed.
        """
        keys, totals, group_ids, offsets = self._merged(requests)
        nonzero_counts = np.zeros(len(requests), np.int64)
        if upstream_responses is None:
            nonzero_counts[0] = totals.reshape(len(keys), -1).any(axis=1).sum()
        else:
            totals = self._values(upstream_responses.sort_by("range")["values"])
            nonzero_counts[0] = pc.sum(upstream_responses["nonzero_keys"]).as_py()
        values = from_bytes(totals.take(group_ids, axis=0), offsets)
        responses = requests.select(["block", "part", "range"]).append_column(
            "values", values
        )
        return responses.append_column("nonzero_keys", pa.array(nonzero_counts))

    def look_up(self, block: Block, keys: np.ndarray) -> np.ndarray:
        """Return the corpus-wide value for each of `keys`, which must be the keys the block sent."""
        responses = block.answers.filter(
            pc.equal(block.answers["tally"], self.name)
        ).sort_by("range")
        return self._values(responses["values"]).take(
            _unique_with_inverse(keys)[1], axis=0
        )


def nonzero_keys(responses: DataFrame) -> int:
    """Count the distinct keys of an aggregation that have a non-zero value."""
    return responses.agg(F.sum("nonzero_keys")).first()[0] or 0


def _grouped(df: DataFrame, number: str) -> GroupedData:
    """Group by an integer column, partitioning groups round-robin for less skew than hashing."""
    return df.repartitionById(get_shuffle_partitions(df), number).groupBy(number)


def _range_counts_by_level(n_senders: int, n_ranges: int) -> list[int]:
    """Return the number of key ranges at each level, using as few levels as `FAN_OUT` allows."""
    width = max(n_senders, n_ranges)
    n_levels = next(depth for depth in itertools.count(1) if FAN_OUT**depth >= width)
    if n_levels == 1:
        return [n_ranges]
    fan_out = next(factor for factor in itertools.count(2) if factor**n_levels >= width)
    return [fan_out**level for level in range(1, n_levels + 1)]


def _compute_responses(
    aggregation: KeyedAggregation,
    requests: DataFrame,
    n_ranges: int,
    *finer_levels: int,
) -> DataFrame:
    """Compute and materialize the responses to requests partitioned into `n_ranges` key ranges.

    `finer_levels` holds the range counts of the remaining levels. Each run of `n_ranges`
    consecutive sender ids shares `n_ranges` nodes, one per range.
    """
    schema = ddl_to_arrow_schema(_REQUEST_SCHEMA)

    def respond_directly(node_requests: pa.Table) -> pa.Table:
        return aggregation.answer(node_requests)

    def forward_requests(node_requests: pa.Table) -> pa.Table:
        return pa.table(
            aggregation.relay(node_requests, finer_levels[0]), schema=schema
        )

    def respond_from_upstream(
        node_requests: pa.Table, node_responses: pa.Table
    ) -> pa.Table:
        return aggregation.answer(node_requests, node_responses)

    if not finer_levels:
        responses = _grouped(requests, "range").applyInArrow(
            respond_directly, _RESPONSE_SCHEMA
        )
        return materialize(responses, _RESPONSE_WRITE_OPTIONS)
    node_id = F.expr(f"block - block % {n_ranges} + range")
    pending = materialize(requests.withColumn("node", node_id), _RESPONSE_WRITE_OPTIONS)
    upstream_responses = _compute_responses(
        aggregation,
        _grouped(pending, "node").applyInArrow(forward_requests, _REQUEST_SCHEMA),
        *finer_levels,
    )
    cogrouped = _grouped(pending, "node").cogroup(_grouped(upstream_responses, "block"))
    responses = materialize(
        cogrouped.applyInArrow(respond_from_upstream, _RESPONSE_SCHEMA),
        _RESPONSE_WRITE_OPTIONS,
    )
    release(pending, upstream_responses)
    return responses


@dataclass(frozen=True)
class Corpus:
    """Documents packed into blocks, materialized so that a retried task sees the same blocks.

    `span` is an exclusive upper bound on the block numbers.
    """

    blocks: DataFrame
    sizes: dict[int, SplitSize]
    span: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Pack ``doc_id``, ``text`` and ``part`` (a small split id) into single-split blocks."""
        typed_docs = docs.selectExpr(
            "bigint(doc_id) doc_id", "string(text) text", "int(part) part"
        )
        packed = typed_docs.mapInArrow(
            partial(_pack_blocks, ddl_to_arrow_schema(_BLOCK_SCHEMA)), _BLOCK_SCHEMA
        )
        blocks = materialize(packed, _BLOCK_WRITE_OPTIONS)
        agg_exprs = F.sum("n_docs"), F.sum("n_words"), F.max("task"), F.max("block")
        split_stats = blocks.groupBy("part").agg(*agg_exprs).collect()
        n_tasks, blocks_per_task = (
            max((row[i] + 1 for row in split_stats), default=0) for i in (-2, -1)
        )
        numbered = blocks.withColumn("block", F.col("block") * n_tasks + F.col("task"))
        return cls(
            numbered,
            {split: SplitSize(*size) for split, *size, _, _ in split_stats},
            n_tasks * blocks_per_task,
        )

    def only(self, split: int) -> "Corpus":
        """Return the corpus filtered to one split."""
        split_blocks = self.blocks.filter(F.col("part") == split)
        return Corpus(
            split_blocks, {split: self.sizes.get(split, SplitSize())}, self.span
        )

    def map(
        self,
        func: Callable[[Block], Sequence],
        columns: str,
        responses: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Apply `func` to each block. It must return one array per column in the `columns` DDL.

        Blocks are shuffled only when cogrouped with the `responses` of earlier aggregations.
        """
        schema = ddl_to_arrow_schema(columns)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield pa.record_batch(
                        list(func(_unpack_block(batch[i : i + 1]))), schema=schema
                    )

        def map_cogroup(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            return pa.table(
                list(func(_unpack_block(block, block_responses))), schema=schema
            )

        if not responses:
            return self.blocks.mapInArrow(map_partition, columns)
        split_responses = reduce(DataFrame.union, responses).filter(
            F.col("part").isin(list(self.sizes))
        )
        cogrouped = _grouped(self.blocks, "block").cogroup(
            _grouped(split_responses, "block")
        )
        return cogrouped.applyInArrow(map_cogroup, columns)

    def tally(
        self,
        aggregation: KeyedAggregation,
        extract_entries: Callable[[Block], tuple],
        responses: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Aggregate each block's keys and values from `extract_entries`; materialize the responses."""
        n_words = sum(size.words for size in self.sizes.values())
        n_ranges = max(
            min(get_shuffle_partitions(self.blocks), FAN_OUT),
            math.ceil(n_words / RANGE_WORDS),
        )
        range_counts = _range_counts_by_level(self.span, n_ranges)

        def build_request(block: Block) -> list:
            return aggregation.request(block, *extract_entries(block), range_counts[0])

        result = _compute_responses(
            aggregation,
            self.map(build_request, _REQUEST_SCHEMA, responses),
            *range_counts,
        )
        return result.withColumn("tally", F.lit(aggregation.name))
