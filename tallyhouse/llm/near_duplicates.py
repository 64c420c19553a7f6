"""Group near-duplicate documents using an inverted-index join on their MinHash signatures.

Each document is represented as a set of word shingles, with ASCII letters lowercased. A document shorter than one
shingle uses its whole word sequence as its only shingle; a document with no words has an empty set and matches
nothing. Two documents are linked if their Jaccard similarity meets the threshold, and each connected component is a
duplicate group.

1. Deduplicate identical shingle sets first, so exact duplicates add no further cost.
2. Index each set under every (coordinate, value) pair of its signature. Two sets collide on a coordinate with
   probability equal to their similarity, so a similar pair almost certainly shares a minimum number of posting lists.
3. Apply prefix filtering: such a pair must share a list in the *prefix* (the shortest posting lists) of both sets.
   Only these lists generate candidates; the longer ones are checked just to complete each candidate's collision count.
4. Verify pairs with enough collisions against their full shingle sets, unless they are already connected.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    struct,
    when,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    annotate_docs,
    select_with_doc_key,
    join_doc_texts,
    without,
)
from tallyhouse.llm.neighbourhoods import find_matches
from tallyhouse.llm.shards import ShardEntries, AggregationSpec, aggregate_across_shards
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize, written_result

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
NUM_PERMUTATIONS = 128
# Maximum probability that a pair exactly at the threshold has too few collisions. Drops sharply for more similar pairs.
MAX_FALSE_NEGATIVE_RATE = 1e-6

_POSTING_COUNT_AGG = AggregationSpec(np.uint32, [(np.uint32, np.add)])
_SHINGLES_PER_BATCH = 512


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    coordinates: int = NUM_PERMUTATIONS,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept`` (whether the document has that id).

    A document with no words forms its own group. So does a row with a null id, which has a null component id and
    is kept.
    """

    def build_columns(group: Column) -> dict[str, Column]:
        canonical_id = group["first"]["doc_id"]
        is_canonical = canonical_id.eqNullSafe(col("doc_id"))
        return {
            "n_shingles": group["n_shingles"],
            "component_id": canonical_id,
            "kept": is_canonical,
        }

    return annotate_docs(
        docs,
        _find_duplicate_groups(docs, shingle_words, similarity, coordinates),
        build_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    coordinates: int = NUM_PERMUTATIONS,
) -> DataFrame:
    """Keep exactly one row per duplicate group: the one with the lowest id, breaking ties by lowest text hash."""
    duplicates = _find_duplicate_groups(
        docs, shingle_words, similarity, coordinates
    ).filter(col("first") != struct(*DOC_KEY))
    return without(docs, duplicates, one_row_each=True)


def required_collisions(similarity: float, coordinates: int) -> int:
    """Return the highest collision threshold that stays within ``MAX_FALSE_NEGATIVE_RATE`` at this similarity."""
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    binomial_pmf = (
        math.comb(coordinates, k)
        * similarity**k
        * (1 - similarity) ** (coordinates - k)
        for k in range(coordinates)
    )
    required = sum(
        cumulative_prob <= MAX_FALSE_NEGATIVE_RATE
        for cumulative_prob in accumulate(binomial_pmf)
    )
    if not required:
        raise ValueError(
            f"{coordinates} coordinates are too few to find pairs with a similarity of {similarity}"
        )
    return required


@written_result
def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, similarity: float, coordinates: int
) -> DataFrame:
    """Return each document's key, its ``n_shingles``, and the key of its group's canonical document as ``first``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    collisions = required_collisions(similarity, coordinates)
    doc_key = struct(*DOC_KEY)
    sketches = materialize(
        select_with_doc_key(docs, "text").mapInArrow(
            partial(
                _compute_signatures,
                shingle_words=shingle_words,
                coordinates=coordinates,
            ),
            f"{DOC_KEY_SCHEMA}, n_shingles bigint, digest binary, signature binary",
        )
    )
    distinct_sets = materialize(
        sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        .groupBy("digest", "n_shingles")
        .agg(F.min(doc_key).alias("item"), any_value("signature").alias("signature"))
    )
    members, prefixes = _build_candidate_groups(
        distinct_sets, coordinates, coordinates - collisions + 1
    )
    candidates = _with_shingles(
        prefixes.join(members, "item", "left_semi"), docs, shingle_words
    )
    threshold = Fraction(similarity).limit_denominator(10**6)
    edges = find_matches(
        members,
        candidates,
        partial(_cluster_similar_sets, collisions=collisions, threshold=threshold),
        settles=col("partner") == col("neighbourhood"),
        viable=partial(
            _prune_unmatchable_members, candidates=candidates, threshold=threshold
        ),
    )

    components = connected_components(edges, "item", "partner").withColumnRenamed(
        "node", "item"
    )
    canonical_by_digest = distinct_sets.join(components, "item", "left").select(
        "digest", coalesce("component", "item").alias("first")
    )
    documents = lookup_join(
        sketches.drop("signature"), canonical_by_digest, "digest", "left"
    )
    canonical_key = coalesce(when(col("doc_id").isNotNull(), col("first")), doc_key)
    return documents.select(
        *DOC_KEY, "n_shingles", canonical_key.alias("first")
    ).distinct()


def _build_candidate_groups(
    sets: DataFrame, coordinates: int, prefix_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate group memberships and the prefixes.

    The sets on each prefix posting list join the group of that list's leader, the set with the lowest ``oddness``.
    """
    prefixes = materialize(
        aggregate_across_shards(
            sets.select("item.*", "n_shingles", "signature"),
            DOC_KEY,
            sets.count() * coordinates * 8,
            _POSTING_COUNT_AGG,
            _build_posting_entries,
            partial(_select_prefixes, prefix_length=prefix_length),
            f"{DOC_KEY_SCHEMA}, n_shingles bigint, signature binary, oddness double, prefix array<bigint>",
        ).select(
            struct(*DOC_KEY).alias("item"),
            "n_shingles",
            "signature",
            "oddness",
            "prefix",
        )
    )
    size_bytes = (col("n_shingles") + coordinates) * 8
    postings = prefixes.select(
        "item", "oddness", size_bytes.alias("size"), explode("prefix").alias("list")
    )
    posting_lists = postings.groupBy("list").agg(
        F.min(struct("oddness", "item")).alias("leader"), count("*").alias("sets")
    )
    leaders = materialize(
        posting_lists.filter(col("sets") > 1).select(
            "list", col("leader.item").alias("neighbourhood")
        )
    )
    members = (
        lookup_join(postings, leaders, "list")
        .select("neighbourhood", "item", "size")
        .distinct()
    )
    return (
        materialize(members.withColumn("leads", col("item") == col("neighbourhood"))),
        prefixes,
    )


def _with_shingles(
    candidates: DataFrame, docs: DataFrame, shingle_words: int
) -> DataFrame:
    """Add the full shingle sets. Recomputing them for the few candidates is cheaper than storing them all."""

    @arrow_udf("binary")
    def compute_shingles(batch: pa.Array) -> pa.Array:
        sets = (
            shingles
            for row_slice in arrays.slice_by_bytes(batch)
            for shingles in _shingle_sets(batch[row_slice], shingle_words)
        )
        return pa.array([shingles.tobytes() for shingles in sets], pa.binary())

    with_text = join_doc_texts(
        candidates.select("*", "item.*"), docs, one_row_each=True
    )
    return materialize(
        with_text.select(
            "item",
            "oddness",
            "signature",
            "prefix",
            compute_shingles("text").alias("shingles"),
        )
    )


def _prune_unmatchable_members(
    members: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop members with too many unshared shingles to match any other member of their candidate group.

    This avoids an all-pairs comparison when many pages are generated from the same template.
    """

    def build_shingle_entries(shard: pa.Table) -> ShardEntries:
        shingles = arrays.unpack(shard["shingles"], np.uint64)
        return ShardEntries(
            shingles, shingles, [np.ones(len(shingles), np.uint32)], shard
        )

    def count_unshared_shingles(shard: pa.Table, totals: list[np.ndarray]) -> pa.Table:
        sizes = pc.binary_length(shard["shingles"]).to_numpy() // 8
        unshared_counts = _count_per_set(totals[0] == 1, sizes)
        return pa.table(
            {
                "item": shard["item"],
                "own": unshared_counts,
                "shared": sizes - unshared_counts,
            }
        )

    sets = candidates.select("item", "shingles").join(members, "item", "left_semi")
    total_bytes = members.agg(F.sum("size")).first()[0] or 0
    schema = (
        f"item {sets.schema['item'].dataType.simpleString()}, own bigint, shared bigint"
    )
    shingle_counts = materialize(
        members.join(
            aggregate_across_shards(
                sets,
                ["item"],
                total_bytes,
                _POSTING_COUNT_AGG,
                build_shingle_entries,
                count_unshared_shingles,
                schema,
            ),
            "item",
        )
    )
    min_unshared = materialize(
        shingle_counts.groupBy("neighbourhood").agg(F.min("own").alias("least_own"))
    )
    min_union_size = col("shared") + col("own") + col("least_own")
    matchable = lookup_join(shingle_counts, min_unshared, "neighbourhood").filter(
        _meets_jaccard_threshold(col("shared"), min_union_size, threshold)
    )
    return matchable.select(*members.columns)


def _meets_jaccard_threshold(
    intersection: Column | np.ndarray, union: Column | np.ndarray, threshold: Fraction
) -> Column | np.ndarray:
    return intersection * threshold.denominator >= union * threshold.numerator


def _count_per_set(mask: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(mask, arrays.offsets(sizes)[:-1], dtype=np.int64)


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    words = arrays.split_words(texts, lower=True)
    word_hashes = words.hashes()
    shingles = arrays.rolling_hashes(word_hashes, width)
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if end - start >= width:
            yield arrays.sorted_unique(shingles[start : end - width + 1])
        else:
            yield arrays.rolling_hashes(word_hashes[start:end], max(end - start, 1))


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], shingle_words: int, coordinates: int
) -> Iterator[pa.RecordBatch]:
    multipliers = arrays.odd_multipliers(coordinates)[:, None]

    def compute_minhash(shingles: np.ndarray) -> bytes | None:
        parts = (
            shingles[start : start + _SHINGLES_PER_BATCH]
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH)
        )
        minima = [(multipliers * part).min(axis=1) for part in parts]
        return np.minimum.reduce(minima).tobytes() if minima else None

    for chunk in arrays.chunk_text_batches(batches):
        sets = list(_shingle_sets(chunk["text"], shingle_words))
        yield (
            chunk.select(DOC_KEY)
            .append_column("n_shingles", pa.array(map(len, sets), pa.int64()))
            .append_column(
                "digest", pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            )
            .append_column(
                "signature", pa.array(map(compute_minhash, sets), pa.binary())
            )
        )


def _posting_list_keys(sets: pa.Table) -> np.ndarray:
    """Return the posting list key for each set and coordinate, a hash of the coordinate and its value."""
    signatures = arrays.unpack(sets["signature"], np.uint64).reshape(len(sets), -1)
    return arrays.mix64(signatures + arrays.odd_multipliers(signatures.shape[1]))


def _build_posting_entries(sets: pa.Table) -> ShardEntries:
    list_keys = _posting_list_keys(sets)
    return ShardEntries(
        list_keys.ravel(),
        list_keys.ravel(),
        [np.ones(list_keys.size, np.uint32)],
        (sets, list_keys),
    )


def _select_prefixes(
    context: tuple, totals: list[np.ndarray], prefix_length: int
) -> pa.Table:
    """Select each set's shortest posting lists as its prefix, then drop the singleton lists.

    ``oddness`` is a rarity score: the shorter a set's posting lists, the higher its score.
    """
    sets, list_keys = context
    list_lengths = totals[0].reshape(list_keys.shape)
    prefix_indices = np.argsort(list_lengths, axis=1, kind="stable")[:, :prefix_length]
    is_shared = np.take_along_axis(list_lengths, prefix_indices, axis=1) > 1
    shared_keys = np.take_along_axis(list_keys, prefix_indices, axis=1)[is_shared].view(
        np.int64
    )
    return (
        sets.select([*DOC_KEY, "n_shingles", "signature"])
        .append_column("oddness", pa.array(-np.log(list_lengths).sum(axis=1)))
        .append_column(
            "prefix",
            pa.ListArray.from_arrays(
                arrays.offsets(is_shared.sum(axis=1)), shared_keys
            ),
        )
        .filter(is_shared.any(axis=1))
    )


def _cluster_similar_sets(
    rows: pa.Table, collisions: int, threshold: Fraction
) -> np.ndarray:
    """Cluster the sets of one bin into connected components.

    Return the row index of each set's root (the first set processed in its component), or -1 for a root itself.
    """
    sort_keys = [
        (name, "ascending")
        for name in ("seeks", "oddness", "item.doc_id", "item.text_hash")
    ]
    order = pc.sort_indices(rows.flatten(), sort_keys).to_numpy().astype(np.int64)
    rows = rows.take(order)
    list_keys = _posting_list_keys(rows)
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in rows["shingles"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    shared_counts = _count_per_set(doc_freqs[shingle_ids] > 1, sizes)

    # Invert the prefixes: the sets that precede posting i on its list are ``postings[list_starts[i]:positions[i]]``.
    prefixes = rows["prefix"].combine_chunks()
    prefix_keys = prefixes.flatten().to_numpy()
    bounds = arrays.offsets(prefixes.value_lengths().to_numpy())
    key_order = np.argsort(prefix_keys, kind="stable")
    postings = np.repeat(np.arange(len(rows)), np.diff(bounds))[key_order]
    list_starts = np.searchsorted(prefix_keys[key_order], prefix_keys).tolist()
    positions = np.argsort(key_order).tolist()

    roots = np.arange(len(rows))
    for row in np.flatnonzero(rows["seeks"].to_numpy()):
        is_candidate = np.zeros(row, bool)
        is_candidate[
            np.concatenate(
                [
                    postings[list_starts[i] : positions[i]]
                    for i in range(bounds[row], bounds[row + 1])
                ]
            )
        ] = True
        candidates = np.flatnonzero(is_candidate)
        max_overlap = np.minimum(shared_counts[candidates], shared_counts[row])
        candidates = candidates[
            _meets_jaccard_threshold(
                max_overlap, sizes[candidates] + sizes[row] - max_overlap, threshold
            )
        ]
        collision_counts = np.count_nonzero(
            list_keys[candidates] == list_keys[row], axis=1
        )
        pending = candidates[
            np.argsort(-collision_counts, kind="stable")[
                : np.count_nonzero(collision_counts >= collisions)
            ]
        ]
        # Verify the likeliest candidates first, in small batches, since one match skips the rest of that component.
        batch_size = 1
        while len(pending):
            batch, pending = pending[:batch_size], pending[batch_size:]
            matches = batch[
                _are_similar(sets[row], [sets[other] for other in batch], threshold)
            ]
            for other in matches:
                min_root, max_root = sorted((roots[row], roots[other]))
                roots[roots == max_root] = min_root
            pending = pending[roots[pending] != roots[row]]
            batch_size = batch_size * 4

    match_indices = np.empty_like(order)
    match_indices[order] = np.where(roots == np.arange(len(rows)), -1, order[roots])
    return match_indices


def _are_similar(
    query_set: np.ndarray, candidate_sets: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    sizes = np.array([len(candidate) for candidate in candidate_sets])
    elements = np.concatenate(candidate_sets)
    intersection = _count_per_set(
        query_set.take(np.searchsorted(query_set, elements), mode="clip") == elements,
        sizes,
    )
    return _meets_jaccard_threshold(
        intersection, len(query_set) + sizes - intersection, threshold
    )
