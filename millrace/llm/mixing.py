"""Weighted mixing of data sources, in blocks with a fixed word count.

Each source's documents are concatenated and split into blocks. Every output shard samples how many
of its slots each source fills, and a pseudorandom permutation maps a source's slots to block
indices. Slots are then joined to blocks. These steps use only sizes and indices; text is shuffled
only when requested. The result is independent of input partitioning.

Sources can have high cardinality (e.g. web domains), so they stay in a DataFrame. They are sampled
in groups of bounded size ("families"), which are interleaved by applying the same sampling
recursively with each family treated as a source.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow import ddl_to_arrow_schema
from millrace.llm.prefix_sums import add_prefix_sums
from millrace.llm.words import WHITESPACE_CHAR, WORD_CHAR, segment_positions, mix64
from millrace.operators.joins import HotKeys, with_join_hint
from millrace.operators.ranking import NumberedRows, add_row_numbers
from millrace.operators.sizing import (
    BROADCAST_ROWS,
    get_max_tasks,
    get_shuffle_partitions,
)
from millrace.sources.workspace import create_local_df, materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Maximum sources per sampling group. Two levels cover a million sources, and three a billion.
FAMILY_SIZE = 1_024

# Null-safe join key for sources, which also sorts the null source last.
_SOURCE_KEY = ["unnamed", "name"]

_SLOT_SCHEMA = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, filled bigint"


def _weighted_sources(named: DataFrame, weights: Weights) -> NumberedRows:
    """Return each source's ``source_size``, ``weight`` and ``source_no``, numbered by name."""
    totals = named.groupBy(_SOURCE_KEY).agg(F.sum("size").alias("source_size"))
    sources, n_sources = add_row_numbers(totals, _SOURCE_KEY, "source_no")
    if not isinstance(weights, Mapping):
        weight_index = (F.col("source_no") % len(weights)).cast("int")
        weight_col = F.get(F.lit(list(map(float, weights))), weight_index)
        return NumberedRows(sources.withColumn("weight", weight_col), n_sources)
    records = [
        {"unnamed": name is None, "name": name or "", "weight": float(weight)}
        for name, weight in weights.items()
    ]
    weights_df = with_join_hint(
        create_local_df(named.sparkSession, records), len(records)
    )
    return NumberedRows(
        sources.join(weights_df, _SOURCE_KEY, "left").fillna(0.0, "weight"), n_sources
    )


def _target_word_count(sources: DataFrame, scale: float, max_epochs: int) -> Column:
    """Return each source's weighted share of the words, redistributing any excess over its cap.

    Each iteration splits the remaining budget among uncapped sources, which may cap more of them.
    Only integer sums per distinct weight are collected, so summation order cannot alter the result.
    """
    cap = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        share = F.col("weight") * words_per_weight
        sums = sources.groupBy("weight").agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(cap <= share, cap).otherwise(0)).alias("given"),
            F.count_if(cap > share).alias("unfilled"),
        )
        weight_stats = sums.collect()
        remaining = sum(Fraction(scale) * row.words - row.given for row in weight_stats)
        uncapped_weight = sum(
            Fraction(row.weight) * row.unfilled for row in weight_stats
        )
        if (
            not uncapped_weight
            or float(remaining / uncapped_weight) <= words_per_weight
        ):
            return F.least(cap.cast("double"), share)
        words_per_weight = float(remaining / uncapped_weight)


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` given by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range,
    so the permutation is never materialised.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_widths = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        half_width = half_widths[pending]
        key = keys[pending]
        mask = (1 << half_width) - 1
        left = values[pending] >> half_width
        right = values[pending] & mask
        for _ in range(4):
            key = mix64(key + 1)
            left, right = right, left ^ mix64(right ^ key) & mask
        values[pending] = left << half_width | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _sample_slot_sources(
    rng: np.random.Generator, n_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample slot counts per source in proportion to remaining quota, resampling any excess."""
    counts = np.zeros_like(quotas)
    while n_unassigned := n_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(n_unassigned, remaining / remaining.sum()), remaining
        )
    return counts


@dataclass(frozen=True)
class _BlockSchedule:
    """Assigns blocks to slots, given each source's word count (`sizes`) and target (`wanted`)."""

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def blocks(self) -> np.ndarray:
        return -(-self.sizes // self.block_words)

    @property
    def due(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self.blocks - (-remainder // self.block_words)

    @property
    def shards(self) -> int:
        return math.ceil(self.due.sum() / self.shard_blocks)

    def _counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's slot count in all preceding shards, and in this shard.

        Repeatedly bisects the shard range, drawing a seeded sample for the lower half. Any task can
        therefore reproduce its shard's counts with only a few samples.
        """
        low = 0
        high = self.shards
        prior_counts = np.zeros_like(self.sizes)
        counts = self.due
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            lower_counts = _sample_slot_sources(
                rng, (middle - low) * self.shard_blocks, counts
            )
            if shard < middle:
                high, counts = middle, lower_counts
            else:
                low = middle
                prior_counts = prior_counts + lower_counts
                counts = counts - lower_counts
        return prior_counts, counts

    def slots(self, shard: int) -> list[np.ndarray]:
        """Return the slot assignments for a shard.

        A source's partial block comes last in each epoch. Its final slot is truncated at the target.
        """
        prior_counts, counts = self._counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        size = self.sizes[source]
        block_size = self.block_words
        epoch, position = np.divmod(
            prior_counts[source] + segment_positions(counts), self.blocks[source]
        )
        keys = mix64((source << 32 | epoch).astype(np.uint64)) + np.uint64(self.seed)
        block = position.copy()
        is_full = position < size // block_size
        block[is_full] = permute_indices(
            position[is_full], size[is_full] // block_size, keys[is_full]
        )
        remaining = (
            np.minimum(size, self.wanted[source] - epoch * size) - position * block_size
        )
        slot = np.random.default_rng([self.seed, shard]).permutation(len(source))
        return [
            np.full(len(slot), shard),
            slot,
            source,
            epoch,
            block,
            np.minimum(remaining, block_size),
        ]


def _assign_family_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign shards and slots separately per source family, spreading large ones across tasks."""
    schema = ddl_to_arrow_schema(_SLOT_SCHEMA)
    max_tasks = get_max_tasks(sources)

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for family, members, n_splits, split_index in rows:
            source_ids, sizes, targets = (
                column.to_numpy() for column in members.values.flatten()
            )
            family_seed = seed + (family.as_py() << 32)
            schedule = _BlockSchedule(
                sizes, targets, block_words, shard_blocks, family_seed
            )
            for shard_id in range(
                split_index.as_py(), schedule.shards, n_splits.as_py()
            ):
                shard, slot, source_index, *rest = schedule.slots(shard_id)
                yield pa.record_batch(
                    [shard, slot, source_ids[source_index], *rest], schema=schema
                )

    active_sources = sources.filter("wanted > 0").selectExpr(
        "*", f"source_no DIV {FAMILY_SIZE} AS family"
    )
    n_shards = F.ceil(F.sum("wanted") / (block_words * shard_blocks))
    families = active_sources.groupBy("family").agg(
        F.expr(
            "sort_array(collect_list(struct(source_no, source_size, wanted))) AS members"
        ),
        F.least(n_shards, F.lit(max_tasks)).alias("lanes"),
    )
    splits = families.selectExpr("*", "explode(sequence(0, lanes - 1)) AS lane")
    return splits.repartitionById(max_tasks, F.expr("int(family + lane)")).mapInArrow(
        generate_slots, _SLOT_SCHEMA
    )


def _assign_slots(
    sources: NumberedRows, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign blocks to the slots of all shards, meeting each source's ``wanted`` word count."""
    family_slots = _assign_family_slots(sources.rows, block_words, shard_blocks, seed)
    if sources.count <= FAMILY_SIZE:
        return family_slots
    key_exprs = (
        f"source_no DIV {FAMILY_SIZE} AS family",
        f"shard * {shard_blocks} + slot AS turn",
    )
    keyed_slots = materialize(
        family_slots.selectExpr("* EXCEPT (shard, slot)", *key_exprs)
    )
    # Treat each family as a one-word source, so its epoch is the slot index within the family.
    slot_counts = keyed_slots.groupBy("family").count()
    families = slot_counts.selectExpr(
        "family AS source_no", "1L AS source_size", "count AS wanted"
    )
    parent_slots = _assign_slots(
        NumberedRows(families, -(-sources.count // FAMILY_SIZE)),
        1,
        shard_blocks,
        seed + 1,
    )
    positions = parent_slots.selectExpr(
        "shard", "slot", "source_no AS family", "epoch AS turn"
    )
    return positions.join(keyed_slots.hint("merge"), ["family", "turn"]).drop(
        "family", "turn"
    )


def _key(seed: int) -> Column:
    """Build a document key that also defines a pseudorandom sort order.

    The type matches the materialised key exactly, or joins would add a cast and an extra shuffle.
    """
    key_struct = F.struct(F.xxhash64(F.lit(seed), "doc_id", "text"), "doc_id", "source")
    return key_struct.cast("struct<rank bigint, doc_id bigint, source string>").alias(
        "key"
    )


@dataclass(frozen=True)
class SourceMix:
    """A sampled mix. `pieces` maps word ranges of documents to their slot and offset."""

    docs: DataFrame
    placed: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.

        There is one row per input row. ``taken`` counts the document's words in the mix, including
        repeats. ``target`` is the target word count of its source.
        """
        sampled_words = self.pieces.groupBy("row_no").agg(
            F.sum("length").alias("taken")
        )
        return self.placed.join(
            sampled_words.hint("merge"), "row_no", "left"
        ).selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) taken",
            "key.source",
        )

    def _passages(self) -> DataFrame:
        """Return the input ``row`` and its ``passages`` in text order, per document and epoch."""
        spans = F.sort_array(
            F.collect_list(F.struct("start", "length", "shard", "slot", "offset"))
        )
        doc_spans = self.pieces.groupBy("key", "row_no", "epoch").agg(
            spans.alias("spans")
        )
        word_pattern = F.lit(f"{WHITESPACE_CHAR}*{WORD_CHAR}+{WHITESPACE_CHAR}*")
        joined = self.docs.dropDuplicates(["key"]).join(doc_spans.hint("merge"), "key")
        # Wrap the words in a single-element array so the regex runs once per row, not per span.
        passages = F.transform(
            F.array(F.regexp_extract_all("row.text", word_pattern, 0)),
            lambda words: F.transform(
                "spans",
                lambda span: span.withField(
                    "text",
                    F.array_join(F.slice(words, span["start"] + 1, span["length"]), ""),
                ),
            ),
        )
        return joined.select("key", "row", passages[0].alias("passages"))

    def documents(self) -> DataFrame:
        """Return one row per sampled document and epoch, with ``text`` cut to the sampled words.

        Rows have the input schema. Fully sampled documents are unchanged, and repeats keep their id.
        """
        row = F.col("row").withField("text", F.array_join("passages.text", ""))
        return self._passages().select(F.inline(F.array(row)))

    def blocks(self) -> DataFrame:
        """Return ``shard``, ``slot``, ``source``, ``doc_ids`` and ``texts`` for each block."""
        passages = self._passages().select(
            "key.doc_id", "key.source", F.inline("passages")
        )
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "text"))
        )
        blocks = passages.groupBy("shard", "slot", "source").agg(
            sorted_parts.alias("parts")
        )
        return blocks.selectExpr(
            "* EXCEPT (parts)", "parts.doc_id doc_ids", "parts.text texts"
        )


def _join_sources(named: DataFrame, sources: NumberedRows) -> DataFrame:
    """Join ``source_no``, ``source_size`` and ``target`` to each document and drop the join key."""
    lookup = sources.rows.select(*_SOURCE_KEY, "source_no", "source_size", "target")
    if sources.count <= BROADCAST_ROWS:
        return named.join(F.broadcast(lookup), _SOURCE_KEY).drop(*_SOURCE_KEY)
    return (
        HotKeys.of(named, *_SOURCE_KEY, salt_by="key")
        .join(named, lookup, _SOURCE_KEY)
        .drop(*_SOURCE_KEY)
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1_024,
    shard_blocks: int = 1_024,
    seed: int = 42,
) -> SourceMix:
    """Sample a mix of `scale` times the total words in ``text``, weighted by ``source``.

    `weights` is either a mapping of the sources to use, or a sequence assigned round-robin to all
    sources in code-point order with null last. Each source is capped at `max_epochs` times its
    size, and any shortfall is redistributed to the others. Each source then contributes exactly its
    target, rounded to a whole word, and uses every block once before repeating any.

    A null source is treated as a distinct source. Texts that are null or have no words have size 0
    and are never sampled. Duplicate rows count as separate documents, and ids may be null. Other
    columns, whatever their names, are only passed through to `SourceMix.documents`. Documents are
    ordered by a seeded hash, so equal sizes or ids do not cause ties, and very long documents span
    multiple blocks. The number of sources is unbounded. Empty input gives an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        min(weight_values, default=-1) < 0
        or scale < 0
        or min(max_epochs, block_words, shard_blocks) < 1
    ):
        raise ValueError(
            "weights and scale must be given and not negative, and sizes at least 1"
        )
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(f"{WORD_CHAR}+")), F.lit(0)
    ).cast("bigint")
    doc_sizes = materialize(docs.select(_key(seed), word_count.alias("size")))

    named = doc_sizes.selectExpr(
        "*", "key.source IS NULL unnamed", "coalesce(key.source, '') name"
    )
    weighted, n_sources = _weighted_sources(named, weights)
    targets = weighted.withColumn(
        "target", _target_word_count(weighted, scale, max_epochs)
    )
    sources = NumberedRows(
        targets.withColumn("wanted", F.rint("target").cast("bigint")), n_sources
    )

    bucket = F.shiftright("key.rank", 62 - get_shuffle_partitions(docs).bit_length())
    bucketed = _join_sources(named, sources).withColumn("stretch", bucket)
    with_offsets = add_prefix_sums(
        bucketed, "source_no", "stretch", ["key"], {"first": F.col("size")}
    )
    doc_offsets = materialize(
        with_offsets.withColumn("row_no", F.monotonically_increasing_id())
    )

    slots = _assign_slots(sources, block_words, shard_blocks, seed)
    block_range = F.expr(
        f"sequence(first DIV {block_words}, (first + size - 1) DIV {block_words})"
    )
    blocks = doc_offsets.filter("size > 0").withColumn("block", F.explode(block_range))
    pieces = blocks.join(slots.hint("merge"), ["source_no", "block"]).selectExpr(
        *("key", "row_no", "epoch", "shard", "slot"),
        f"int(greatest(first - block * {block_words}, 0)) AS offset",
        f"int(greatest(block * {block_words} - first, 0)) AS start",
        "int(least(size - start, filled - offset)) AS length",
    )
    keyed_docs = docs.select(_key(seed), F.struct("*").alias("row"))
    return SourceMix(keyed_docs, doc_offsets, pieces.filter("length > 0"))
