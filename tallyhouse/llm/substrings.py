"""Exact substring deduplication: use fixed-block anchors to remove passages that occur in an earlier document.

Text is split into words on ASCII whitespace, and words are compared without normalization. A *window* is
``min_words`` consecutive words of one document. A word is a duplicate if any window covering it also occurs in a
document with a smaller id. Windows are matched against the original input, and repeats within a document are ignored.

1. Split every document into non-overlapping blocks of half a window, so that each window contains a whole block.
   These anchor blocks form the index.
2. Probe the index with every block-length n-gram, and keep only the text around the hits.
3. Expand each hit to all windows that contain it, and find the earliest document for each window. Merge consecutive
   windows into maximal duplicate spans. Hits are never joined pairwise, so a passage shared by a third of the corpus
   costs no more per copy than a rare one. Windows are identified by two independent 64-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    length,
    octet_length,
)

from tallyhouse.llm.arrays import (
    TokenizedTexts,
    find_consecutive_runs,
    expand_ranges,
    rolling_hashes,
    split_words,
    slice_by_bytes,
)
from tallyhouse.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_doc_results,
    select_with_doc_key,
    expand_struct,
)
from tallyhouse.llm.shards import (
    SHARD_BYTES,
    ShardEntries,
    AggregationSpec,
    aggregate_across_shards,
)
from tallyhouse.sources.scratch import materialize, written_result

MIN_WORDS = 13

# Per block-length n-gram: its occurrence count, and whether it is an anchor block in any document.
_ANCHOR_AGG = AggregationSpec(np.uint32, [(np.uint8, np.add), (np.uint8, np.maximum)])
# Per window: the minimum id of the documents that contain it.
_MIN_DOC_ID_AGG = AggregationSpec(np.uint64, [(np.int64, np.minimum)])


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove duplicate spans from ``text``, and add the word counts ``n_words`` (before removal) and ``n_removed``.

    Whitespace between adjacent retained words is preserved. A removed span is replaced by the whitespace from
    whichever side has more line breaks. Null text stays null and has no words; rows with a null id are unchanged.
    """
    spans = collect_list(array("first_word", "n_words")).alias("cuts")
    spans_by_doc = find_repeats(docs, min_words).groupBy(*DOC_KEY).agg(spans)
    remove_spans_udf = arrow_udf(
        _remove_spans, "text string, n_words bigint, n_removed bigint"
    )

    def apply_removals(joined: DataFrame, doc_result: Column) -> DataFrame:
        return expand_struct(joined, remove_spans_udf("text", doc_result["cuts"]))

    return join_doc_results(docs, materialize(spans_by_doc), apply_removals)


@written_result
def find_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return one row per duplicate span: the document key, ``first_word`` (0-based), ``n_words`` and ``source_id``.

    A span is a maximal run of windows that all first occur in the same earlier document, its source. Spans from
    different sources may overlap at their ends.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    block_size = (min_words + 1) // 2
    texts, text_bytes = _texts_to_search(docs)
    passages = materialize(
        aggregate_across_shards(
            texts,
            DOC_KEY,
            text_bytes,
            _ANCHOR_AGG,
            partial(_build_anchor_entries, block=block_size),
            partial(_extract_candidate_passages, block=block_size, width=min_words),
            f"{DOC_KEY_SCHEMA}, first_word bigint, text binary",
        )
    )
    return aggregate_across_shards(
        passages,
        DOC_KEY,
        passages.agg(F.sum(length("text"))).first()[0] or 0,
        _MIN_DOC_ID_AGG,
        partial(_build_window_entries, width=min_words),
        partial(_merge_duplicate_windows, width=min_words),
        f"{DOC_KEY_SCHEMA}, first_word bigint, n_words bigint, source_id bigint",
    )


def _texts_to_search(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the non-null texts that have an id, and their total size in bytes.

    Duplicate rows don't affect the result, so they are dropped only if they would skew a shard.
    """
    texts = select_with_doc_key(docs, "text").dropna()
    doc_counts = texts.groupBy(*DOC_KEY, octet_length("text").alias("size")).count()
    total_bytes, max_duplicate_bytes = doc_counts.agg(
        F.sum("size"), F.max((col("count") - 1) * col("size"))
    ).first()
    return (
        texts.distinct() if (max_duplicate_bytes or 0) > SHARD_BYTES else texts
    ), total_bytes or 0


def _build_anchor_entries(shard: pa.Table, block: int) -> ShardEntries:
    words = split_words(shard["text"])
    row_indices, probes = words.windows(block)
    hashes = rolling_hashes(words.hashes(), block)[probes]
    is_anchor = (probes - words.bounds[row_indices]) % block == 0
    return ShardEntries(
        hashes,
        hashes,
        [np.ones(len(probes), np.uint8), is_anchor],
        (shard, words, probes),
    )


def _extract_candidate_passages(
    context: tuple, totals: list[np.ndarray], block: int, width: int
) -> pa.Table:
    """Extract the passages in which every window contains a hit: a repeated n-gram that is an anchor somewhere."""
    (shard, words, probes), (occurrences, is_indexed) = context, totals
    cumulative_hits = np.zeros(len(words.starts) + 1, np.int32)
    cumulative_hits[probes[(occurrences > 1) & (is_indexed > 0)] + 1] = 1
    np.cumsum(cumulative_hits, out=cumulative_hits)

    row_indices, windows = words.windows(width)
    has_hit = cumulative_hits[windows + (width - block + 1)] > cumulative_hits[windows]
    row_indices = row_indices[has_hit]
    windows = windows[has_hit]
    run_starts, run_ends = find_consecutive_runs(windows, row_indices)
    spans = zip(
        words.starts[windows[run_starts]].tolist(),
        words.ends[windows[run_ends] + width - 1].tolist(),
    )
    return (
        shard.select(DOC_KEY)
        .take(row_indices[run_starts])
        .append_column(
            "first_word",
            pa.array(windows[run_starts] - words.bounds[row_indices[run_starts]]),
        )
        .append_column(
            "text",
            pa.array([words.data[start:end] for start, end in spans], pa.binary()),
        )
    )


def _build_window_entries(passages: pa.Table, width: int) -> ShardEntries:
    words = split_words(passages["text"])
    row_indices, windows = words.windows(width)
    word_hashes = words.hashes()
    routing_hashes, key_hashes = (
        rolling_hashes(word_hashes, width, variant)[windows] for variant in (0, 1)
    )
    word_offsets = (
        passages["first_word"].to_numpy()[row_indices]
        + windows
        - words.bounds[row_indices]
    )
    return ShardEntries(
        routing_hashes,
        key_hashes,
        [passages["doc_id"].to_numpy()[row_indices]],
        (passages, row_indices, word_offsets),
    )


def _merge_duplicate_windows(
    context: tuple, totals: list[np.ndarray], width: int
) -> pa.Table:
    (passages, row_indices, word_offsets), (min_doc_ids,) = context, totals
    is_duplicate = min_doc_ids < passages["doc_id"].to_numpy()[row_indices]
    row_indices = row_indices[is_duplicate]
    word_offsets = word_offsets[is_duplicate]
    source_ids = min_doc_ids[is_duplicate]
    run_starts, run_ends = find_consecutive_runs(word_offsets, row_indices, source_ids)
    return (
        passages.select(DOC_KEY)
        .take(row_indices[run_starts])
        .append_column("first_word", pa.array(word_offsets[run_starts]))
        .append_column("n_words", pa.array(run_ends - run_starts + width))
        .append_column("source_id", pa.array(source_ids[run_starts]))
    )


def _remove_spans(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_in_slice(texts[row_slice], cuts[row_slice])
            for row_slice in slice_by_bytes(texts)
        ]
    )


def _remove_spans_in_slice(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    words = split_words(texts)
    span_starts, span_lengths = cuts.flatten().flatten().to_numpy().reshape(-1, 2).T
    span_rows = np.repeat(
        np.arange(len(texts)), cuts.value_lengths().fill_null(0).to_numpy()
    )
    is_removed = np.zeros(len(words.starts), bool)
    is_removed[
        expand_ranges(words.bounds[span_rows] + span_starts, span_lengths)[1]
    ] = True
    removed_indices = np.flatnonzero(is_removed)
    n_removed = np.diff(np.searchsorted(removed_indices, words.bounds))

    results = texts.cast(pa.binary()).to_pylist()
    for row in np.flatnonzero(n_removed):
        start, end = words.bounds[row : row + 2]
        results[row] = _join_retained_words(
            words, start + np.flatnonzero(~is_removed[start:end])
        )
    columns = [
        pa.array(results, pa.binary()).view(pa.string()),
        np.diff(words.bounds),
        n_removed,
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def _join_retained_words(words: TokenizedTexts, kept: np.ndarray) -> bytes:
    def get_whitespace_after(word_index: int) -> bytes:
        return words.data[words.ends[word_index] : words.starts[word_index + 1]]

    run_starts, run_ends = (
        kept[indices].tolist() for indices in find_consecutive_runs(kept)
    )
    parts = []
    for i, (first, last) in enumerate(zip(run_starts, run_ends)):
        if i:
            parts.append(
                max(
                    get_whitespace_after(run_ends[i - 1]),
                    get_whitespace_after(first - 1),
                    key=lambda sep: sep.count(b"\n"),
                )
            )
        parts.append(words.data[words.starts[first] : words.ends[last]])
    return b"".join(parts)
