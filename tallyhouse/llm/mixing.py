"""Mix corpus sources according to target weights, producing shards of fixed-length word blocks.

1. Concatenate each source's documents in pseudorandom order and split them into blocks of ``block_words`` words.
2. For each output shard, sample the number of slots per source from a multinomial distribution.
3. Map each source's n-th slot to a block through a pseudorandom permutation, using a new permutation for each epoch.
   No block is repeated until all of the source's blocks have been used.
4. Join slots to blocks by index. Only metadata is shuffled up to this point; the text is joined last.

Every step depends only on the seed and the input rows, so results are reproducible regardless of partitioning. Each
source contributes its target word count, rounded down. A block may therefore be partial if it is the last one in its
source or in the source's quota.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import expand_ranges, mix64
from tallyhouse.llm.corpus import (
    DOC_KEY,
    WHITESPACE,
    WORD_PATTERN,
    select_with_doc_key,
    join_doc_texts,
)
from tallyhouse.operators.joins import get_target_split_count
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.scratch import materialize

BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096
# Source sizes and targets are held on the driver, so inputs with more sources than this are rejected.
MAX_SOURCES = 100_000

_FEISTEL_ROUNDS = 4

Weights = Mapping[str | None, float] | Sequence[float]


class MixPlan(NamedTuple):
    """The assignment of document spans to output shards and slots.

    ``documents`` has one row per input row: ``doc_id``, ``source``, its ``size`` in words, the ``source_size``, the
    source's ``target``, and the number of words ``taken`` from the document, including repeats. ``spans`` has one row
    per document span in a slot: ``shard``, ``slot``, ``source``, the ``epoch`` (pass over the source), the ``offset``
    within the block, the document key, ``first_word`` and ``n_words``.
    """

    documents: DataFrame
    spans: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the corpus word count, sampling each word at most ``max_epochs`` times.

    ``weights`` maps each ``source`` to its weight; omitted sources get 0. A sequence of weights is assigned cyclically
    to the sources in code point order. Null is treated as a regular source and sorts last.
    All rows are included, even duplicates and rows with a null id. A null text counts as zero words.
    """
    if total_share < 0 or seed < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "total_share and seed can't be negative; max_epochs and the block counts must be at least 1"
        )
    spark = docs.sparkSession
    doc_offsets = _assign_word_offsets(docs, seed)
    names, sizes = _collect_source_sizes(doc_offsets)
    source_weights = (
        weights if isinstance(weights, Mapping) else dict(zip(names, cycle(weights)))
    )
    caps = [max_epochs * size for size in sizes]
    targets = allocate_with_caps(
        Fraction(total_share) * sum(sizes),
        [source_weights.get(name, 0) for name in names],
        caps,
    )
    sources = create_dataframe(
        spark,
        zip(names, range(len(names)), sizes, map(float, targets)),
        "name string, source_number bigint, source_size bigint, target double",
    )
    doc_offsets = doc_offsets.join(
        broadcast(sources), col("source").eqNullSafe(col("name"))
    )

    quotas = np.array([math.floor(target) for target in targets], np.int64)
    recipe = _MixSpec(
        np.array(sizes, np.int64), quotas, block_words, shard_blocks, seed
    )
    n_shards = math.ceil(recipe.slots_per_source().sum() / shard_blocks)
    slots = spark.range(
        n_shards, numPartitions=max(min(n_shards, shuffle_partitions(spark)), 1)
    ).mapInArrow(
        partial(_assign_slots, recipe=recipe),
        "shard bigint, slot bigint, source_number bigint, epoch bigint, block bigint, length bigint",
    )
    # Force a sort-merge join: Spark estimates the slot count from the shard count and would broadcast the slots.
    spans = materialize(
        _compute_block_spans(doc_offsets, slots.hint("merge"), block_words)
    )

    sampled_counts = spans.groupBy("row").agg(F.sum("n_words").alias("taken"))
    documents = doc_offsets.join(sampled_counts, "row", "left").fillna({"taken": 0})
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target", "taken"),
        spans.drop("row"),
    )


def build_mix_blocks(plan: MixPlan, docs: DataFrame) -> DataFrame:
    """Build one block per ``shard`` and ``slot``, with ``source``, ``epoch``, ``n_words``, ``doc_ids`` and ``texts``.

    ``texts`` has one element per entry in ``doc_ids`` and preserves the whitespace after each word.
    """
    spans_by_doc = plan.spans.groupBy(*DOC_KEY).agg(
        collect_list(struct(*plan.spans.drop(*DOC_KEY).columns)).alias("spans")
    )
    words = regexp_extract_all("text", lit(f"{WORD_PATTERN}[{WHITESPACE}]*"), 0)
    span_texts = (
        join_doc_texts(spans_by_doc, docs, one_row_each=True)
        .select("doc_id", "spans", words.alias("words"))
        .select("doc_id", "words", inline("spans"))
        .withColumn(
            "text",
            array_join(F.slice("words", col("first_word") + 1, col("n_words")), ""),
        )
    )
    blocks = span_texts.groupBy("shard", "slot", "source", "epoch").agg(
        F.sum("n_words").alias("n_words"),
        sort_array(collect_list(struct("offset", "doc_id", "text"))).alias("pieces"),
    )
    return blocks.withColumns(
        {"doc_ids": col("pieces.doc_id"), "texts": col("pieces.text")}
    ).drop("pieces")


def allocate_with_caps(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap. If all caps are hit, the rest is unallocated."""
    if len(weights) != len(caps) or any(weight < 0 for weight in weights):
        raise ValueError("every source needs a weight that is not negative")
    weights, allocations = list(map(Fraction, weights)), [Fraction(0)] * len(caps)
    remaining_weight = sum(weights)
    for source in sorted(
        np.flatnonzero(weights), key=lambda source: caps[source] / weights[source]
    ):
        allocations[source] = min(
            total * weights[source] / remaining_weight, Fraction(caps[source])
        )
        total = total - allocations[source]
        remaining_weight = remaining_weight - weights[source]
    return allocations


def permute(indices: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(count)``.

    Uses a Feistel network over a power-of-two domain, with cycle walking until the result is in range.
    """
    half_bits = ((np.frexp(counts)[1] + 1) // 2).astype(np.uint64)
    results = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = results[pending] >> bits
        right = results[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(right * _FEISTEL_ROUNDS + round_idx + keys[pending]) & mask
            )
        results[pending] = left << bits | right
        pending = pending[results[pending] >= counts[pending]]
    return results.astype(np.int64)


class _MixSpec(NamedTuple):
    """Per-source word counts and quotas, plus the output block size, shard size and random seed."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def blocks_for(self, n_words: np.ndarray) -> np.ndarray:
        return -(-n_words // self.block_words)

    def slots_per_source(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self.blocks_for(self.sizes) + self.blocks_for(remainder)


def _assign_word_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Assign each document a ``row`` id, a word count (``size``) and a word offset within its source (``start``).

    Rows are ordered by a hash whose leading bits split each source into evenly sized strata, so a source's cumulative
    sum isn't computed in a single task.
    """
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast(
        "bigint"
    )
    # The row id only breaks ties between identical rows, so its nondeterminism doesn't affect the result.
    sort_keys = {
        "lot": xxhash64(lit(seed), *DOC_KEY),
        "row": monotonically_increasing_id(),
    }
    doc_sizes = materialize(
        select_with_doc_key(
            docs, col("source").cast("string"), word_count.alias("size")
        ).withColumns(sort_keys)
    )
    leading_bits = shiftright(
        "lot", 64 - get_target_split_count(doc_sizes).bit_length()
    )
    doc_sizes = doc_sizes.withColumn(
        "stratum", struct("source", leading_bits.alias("number"))
    )

    def count_preceding_words(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    strata = doc_sizes.groupBy("stratum").agg(F.sum("size").alias("size"))
    stratum_offset = count_preceding_words(
        Window.partitionBy("stratum.source").orderBy("stratum.number")
    )
    joined = doc_sizes.join(
        strata.select("stratum", stratum_offset.alias("origin")), "stratum"
    )
    start = col("origin") + count_preceding_words(
        Window.partitionBy("stratum").orderBy(*sort_keys)
    )
    return materialize(
        joined.select(*DOC_KEY, "source", "size", "row", start.alias("start"))
    )


def _collect_source_sizes(doc_offsets: DataFrame) -> tuple[list[str | None], list[int]]:
    totals = (
        doc_offsets.groupBy("source")
        .agg(F.sum("size"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; merge them into fewer before mixing."
        )
    totals.sort(key=lambda row: (row[0] is None, row[0]))
    return [name for name, _ in totals], [size for _, size in totals]


def _draw_counts(shard: int, recipe: _MixSpec) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source slot counts for all preceding shards combined, and for this shard.

    The shard range is bisected repeatedly. The first half samples its counts in proportion to the range's totals,
    resampling any excess over a source's available slots; the second half gets the remainder. Each shard replays only
    the draws on its own bisection path, so shards are computed independently and the counts still add up exactly.
    """
    counts = recipe.slots_per_source()
    offsets = np.zeros_like(counts)
    low = 0
    high = math.ceil(counts.sum() / recipe.shard_blocks)
    while high - low > 1:
        middle = (low + high) // 2
        sampled = np.zeros_like(counts)
        rng = np.random.default_rng([recipe.seed, low, high])
        while n_unfilled := (middle - low) * recipe.shard_blocks - sampled.sum():
            remaining = counts - sampled
            sampled += np.minimum(
                rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
            )
        if shard < middle:
            counts, high = sampled, middle
        else:
            offsets = offsets + sampled
            counts = counts - sampled
            low = middle
    return offsets, counts


def _assign_slots(
    batches: Iterable[pa.RecordBatch], recipe: _MixSpec
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        sources, sample_indices = expand_ranges(*_draw_counts(shard, recipe))
        sizes = recipe.sizes[sources]
        epochs, blocks = np.divmod(sample_indices, recipe.blocks_for(sizes))
        remaining_quotas = (
            recipe.quotas[sources] - epochs * sizes - blocks * recipe.block_words
        )
        # Permute only full blocks; a source's trailing partial block stays last in each epoch.
        n_full_blocks = sizes // recipe.block_words
        is_full = blocks < n_full_blocks
        keys = mix64(mix64((sources << 32 | epochs).astype(np.uint64)) + recipe.seed)
        blocks[is_full] = permute(
            blocks[is_full], n_full_blocks[is_full], keys[is_full]
        )
        yield pa.record_batch(
            {
                "shard": np.full(len(sources), shard),
                "slot": np.random.default_rng([recipe.seed, shard]).permutation(
                    len(sources)
                ),
                "source_number": sources,
                "epoch": epochs,
                "block": blocks,
                "length": np.minimum(remaining_quotas, recipe.block_words),
            }
        )


def _compute_block_spans(
    doc_offsets: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    doc_start = col("start")
    doc_end = col("start") + col("size")
    first_block, last_block = (
        call_function("div", offset, lit(block_words))
        for offset in (doc_start, doc_end - 1)
    )
    doc_blocks = doc_offsets.filter(col("size") > 0).withColumn(
        "block", explode(sequence(first_block, last_block))
    )
    block_start = col("block") * block_words
    span_start = greatest(doc_start, block_start)
    span_end = least(doc_end, block_start + col("length"))
    return (
        doc_blocks.join(slots, ["source_number", "block"])
        .filter(span_end > span_start)
        .withColumns(
            {
                "offset": span_start - block_start,
                "first_word": span_start - doc_start,
                "n_words": span_end - span_start,
            }
        )
        .select(
            "shard",
            "slot",
            "source",
            "epoch",
            "offset",
            *DOC_KEY,
            "first_word",
            "n_words",
            "row",
        )
    )
