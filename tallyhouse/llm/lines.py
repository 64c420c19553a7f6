"""Remove exact and near-duplicate lines using a partition-based edit distance join.

Text is split on line feeds, and lines are compared after trimming ASCII whitespace. A line is removed if it is within
``max_edits`` code point insertions, deletions or substitutions of an earlier line, either in the same document or in
one with a smaller id. Comparisons use the original input, so the earlier line may itself be removed. Lines shorter
than ``min_chars`` only match exact duplicates, since any two short lines are just a few edits apart. Blank lines are
always kept.

The join uses Pass-Join (Li, Deng, Wang and Feng, 2011). Exact duplicates are merged first. Each distinct line is split
into ``max_edits + 1`` segments, so any near duplicate must contain at least one of them unchanged. Lines are indexed by
segment and length, and each line probes the indexes for similar lengths with the few substrings that could match a
segment. Candidate pairs are verified with a banded bit-parallel edit distance.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    octet_length,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.functions.columns import unique_column_name
from tallyhouse.llm import arrays
from tallyhouse.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    WHITESPACE,
    join_doc_results,
    select_with_doc_key,
    text_or_empty,
)
from tallyhouse.llm.edit_distance import (
    MAX_EDITS,
    Strings,
    decode_code_points,
    within_edit_distance,
)
from tallyhouse.llm.neighbourhoods import find_matches
from tallyhouse.llm.shards import (
    SHARD_BYTES,
    ShardEntries,
    AggregationSpec,
    aggregate_across_shards,
)
from tallyhouse.operators.conversion import with_pushdown_barrier
from tallyhouse.sources.scratch import materialize, written_result

DEFAULT_MAX_EDITS = 3
MIN_CHARS = 32

_LINE_KEY = [*DOC_KEY, "line_number"]
_LINE_KEY_SCHEMA = f"{DOC_KEY_SCHEMA}, line_number int"

# Per segment key: the number of lines that index or probe it, and the minimum label among the indexed lines.
_SEGMENT_AGG = AggregationSpec(np.uint32, [(np.uint8, np.add), (np.int64, np.minimum)])
_NO_LABEL = np.iinfo(np.int64).max
# Count the occurrences of each q-gram of this many code points.
_QGRAM_CHARS = 12
_QGRAM_COUNT_AGG = AggregationSpec(np.uint32, [(np.uint8, np.add)])

_HASH_BASE = 0xD6E8FEB86659FD93
_MERGE_BUFFER_BYTES = 1 << 18
_CODE_POINTS_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 18


class _MatchParams(NamedTuple):
    max_edits: int
    min_chars: int


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = DEFAULT_MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` (the original non-blank line count) and ``n_removed``.

    A null text stays null and counts as zero lines. Rows with a null id keep their text unchanged. If different texts
    share an id, the one with the smaller hash is treated as earlier.
    """

    def add_line_stats(
        rows: DataFrame, text: Column, n_lines: Column, n_removed: Column
    ) -> DataFrame:
        return rows.withColumns(
            {"text": text, "n_lines": n_lines, "n_removed": n_removed}
        )

    return _rebuild_texts(docs, first_lines(docs, max_edits, min_chars), add_line_stats)


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = DEFAULT_MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Deduplicate like ``remove_repeated_lines``, but add no columns and drop documents that lose all non-blank lines.

    If an ``n_chars`` column exists, it is recomputed for each text that changed.
    """

    def filter_and_update_docs(
        rows: DataFrame, text: Column, n_lines: Column, n_removed: Column
    ) -> DataFrame:
        updates = {"text": text}
        if "n_chars" in rows.columns:
            length = F.length(text).cast(rows.schema["n_chars"].dataType)
            updates["n_chars"] = when(n_removed > 0, length).otherwise(col("n_chars"))
        return rows.filter((n_removed == 0) | (n_removed < n_lines)).withColumns(
            updates
        )

    return _rebuild_texts(
        docs, first_lines(docs, max_edits, min_chars), filter_and_update_docs
    )


@written_result
def first_lines(
    docs: DataFrame, max_edits: int = DEFAULT_MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return, per document key, the zero-based ``numbers`` of non-blank lines that don't duplicate an earlier line.

    Documents with no such lines are omitted.
    """
    if not 0 <= max_edits <= MAX_EDITS or min_chars <= max_edits:
        raise ValueError(
            f"max_edits must be from 0 to {MAX_EDITS}, and min_chars above it"
        )
    rule = _MatchParams(max_edits, min_chars)
    texts = select_with_doc_key(
        docs.filter(col("doc_id").isNotNull()), text_or_empty().alias("text")
    )
    distinct_lines = materialize(
        aggregate_across_shards(
            texts.mapInArrow(
                _split_lines, f"{_LINE_KEY_SCHEMA}, line string, copies bigint"
            ),
            ["line"],
            docs.agg(F.sum(octet_length("text"))).first()[0] or 0,
            _SEGMENT_AGG,
            partial(_build_segment_entries, rule=rule),
            _assign_candidate_groups,
            f"{_LINE_KEY_SCHEMA}, line string, label bigint, neighbourhoods array<bigint>",
        )
    )

    candidates = distinct_lines.filter(col("line").isNotNull()).withColumn(
        "item", struct(*_LINE_KEY)
    )
    members = candidates.withColumn(
        "neighbourhood", explode(array_distinct("neighbourhoods"))
    ).select(
        "neighbourhood",
        "item",
        octet_length("line").alias("size"),
        (col("neighbourhood") == col("label")).alias("leads"),
    )
    lines = candidates.select("item", "line")
    duplicates = find_matches(
        materialize(members),
        lines,
        partial(_match_earlier_lines, rule=rule),
        settles=lit(True),
        viable=partial(
            _prune_unmatchable_members, candidates=lines, max_edits=max_edits
        ),
    )
    first_occurrences = distinct_lines.select(*_LINE_KEY).join(
        duplicates.select("item.*"), _LINE_KEY, "left_anti"
    )
    return first_occurrences.groupBy(*DOC_KEY).agg(
        collect_list("line_number").alias("numbers")
    )


def _prune_unmatchable_members(
    members: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Drop members with more than ``max_edits`` non-overlapping q-grams that occur nowhere else, as each needs an edit.

    This avoids all-pairs comparisons in large groups of lines that only share a prefix or suffix.
    """

    def build_qgram_entries(shard: pa.Table) -> ShardEntries:
        strings = decode_code_points(shard["line"])
        _, starts = arrays.expand_ranges(
            strings.starts, np.maximum(strings.lengths - _QGRAM_CHARS + 1, 0)
        )
        qgrams = arrays.rolling_hashes(strings.points.astype(np.uint64), _QGRAM_CHARS)[
            starts
        ]
        return ShardEntries(
            qgrams, qgrams, [np.ones(len(qgrams), np.uint8)], (shard, strings, starts)
        )

    def filter_by_unique_qgrams(context: tuple, totals: list[np.ndarray]) -> pa.Table:
        shard, strings, starts = context
        unique_starts = np.append(starts[totals[0] == 1], len(strings.points))
        cursors = strings.starts
        for _ in range(max_edits + 1):
            cursors = (
                unique_starts.take(np.searchsorted(unique_starts, cursors), mode="clip")
                + _QGRAM_CHARS
            )
        return shard.select(["item"]).filter(cursors > strings.starts + strings.lengths)

    lines = candidates.join(members, "item", "left_semi")
    hash_bytes = 8 * (members.agg(F.sum("size")).first()[0] or 0)
    schema = f"item {lines.schema['item'].dataType.simpleString()}"
    matchable = aggregate_across_shards(
        lines,
        ["item"],
        hash_bytes,
        _QGRAM_COUNT_AGG,
        build_qgram_entries,
        filter_by_unique_qgrams,
        schema,
    )
    return materialize(members.join(matchable, "item"))


def _rebuild_texts(
    docs: DataFrame, first_occurrences: DataFrame, finalize: Callable[..., DataFrame]
) -> DataFrame:
    """Rebuild texts from first-occurrence and blank lines, then call ``finalize(rows, text, n_lines, n_removed)``."""
    temp_columns = [
        unique_column_name(docs, base_name)
        for base_name in ("_lines", "_blanks", "_text")
    ]
    lines, blanks, text = map(col, temp_columns)

    def rebuild(rows: DataFrame, doc_result: Column) -> DataFrame:
        blank_indices = transform(
            lines, lambda line, i: when(~line.rlike(f"[^{WHITESPACE}]"), i)
        )
        retained_indices = concat(coalesce(doc_result["numbers"], array()), blanks)
        n_removed = (
            when(col("doc_id").isNull(), 0)
            .otherwise(size(lines) - size(retained_indices))
            .cast("bigint")
        )
        deduplicated_text = array_join(
            transform(sort_array(retained_indices), lambda i: lines[i]), "\n"
        )
        expressions = [
            split(coalesce("text", lit("")), "\n"),
            array_compact(blank_indices),
            when(n_removed > 0, deduplicated_text).otherwise(col("text")),
        ]
        for name, expression in zip(temp_columns, expressions):
            rows = rows.withColumn(name, expression)
        n_lines = (size(lines) - size(blanks)).cast("bigint")
        return finalize(
            with_pushdown_barrier(rows, *temp_columns), text, n_lines, n_removed
        ).drop(*temp_columns)

    return join_doc_results(docs, first_occurrences, rebuild)


def _split_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield non-blank lines, buffering and pre-aggregating the most frequent so each is emitted about once per task."""
    buffered = []
    for chunk in arrays.chunk_text_batches(batches, SHARD_BYTES):
        doc_lines = pc.split_pattern(chunk["text"], "\n")
        row_indices, line_numbers = arrays.expand_ranges(
            np.zeros(len(chunk), np.int64), doc_lines.value_lengths().to_numpy()
        )
        lines = (
            pa.table(chunk.select(DOC_KEY).take(row_indices))
            .append_column("line_number", pa.array(line_numbers, pa.int32()))
            .append_column("line", pc.ascii_trim_whitespace(doc_lines.flatten()))
            .append_column("copies", pa.array(np.ones(len(row_indices), np.int64)))
        )
        merged = _merge_duplicate_lines(pa.concat_tables([*buffered, lines]))
        by_frequency = np.argsort(-merged["copies"].to_numpy(), kind="stable")
        fits_buffer = (
            np.cumsum(pc.binary_length(merged["line"]).to_numpy()[by_frequency])
            <= _MERGE_BUFFER_BYTES
        )
        buffered = [merged.take(by_frequency[fits_buffer])]
        yield from merged.take(by_frequency[~fits_buffer]).to_batches()
    yield from (batch for lines in buffered for batch in lines.to_batches())


def _merge_duplicate_lines(lines: pa.Table) -> pa.Table:
    """Return the first occurrence of each distinct non-empty line, with ``copies`` summed over its duplicates."""
    texts = lines["line"].combine_chunks()
    codes = pc.dictionary_encode(texts).indices.to_numpy()
    order = pc.sort_indices(
        lines, [(name, "ascending") for name in _LINE_KEY]
    ).to_numpy()
    first_indices = order[np.unique(codes[order], return_index=True)[1]]
    first_indices = first_indices[pc.binary_length(texts).to_numpy()[first_indices] > 0]
    copies = np.bincount(codes, lines["copies"].to_numpy())[
        codes[first_indices]
    ].astype(np.int64)
    return (
        lines.select([*_LINE_KEY, "line"])
        .take(first_indices)
        .append_column("copies", pa.array(copies))
    )


def _substring_keys(
    strings: Strings, rule: _MatchParams, both_ways: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's segment keys followed by its probe keys, along with a mask of the valid keys.

    A key hashes a substring, a segment number and the length of the indexed lines. Probing the indexes for equal and
    shorter lengths finds every pair once; ``both_ways`` also probes longer lengths.
    """
    max_edits = rule.max_edits
    n_segments = rule.max_edits + 1
    # At least one segment is unchanged and has no more edits on either side than there are segments on that side.
    probes = [
        (length_diff, segment, shift)
        for length_diff in range(-max_edits if both_ways else 0, max_edits + 1)
        for segment in range(n_segments)
        for shift in range(
            max(-segment, length_diff - max_edits + segment),
            min(segment, length_diff + max_edits - segment) + 1,
        )
        if length_diff or shift
    ]
    length_diff, segment, shift = np.array(
        [(0, segment, 0) for segment in range(n_segments)] + probes
    ).T

    buffer_size = _CODE_POINTS_PER_BATCH + strings.lengths.max()
    bases = (
        np.full(buffer_size, base, np.uint64)
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    powers, inverse_powers = map(np.cumprod, bases)
    keys = np.empty((len(strings.starts), len(shift)), np.uint64)
    prefix_sums = np.zeros(buffer_size + 1, np.uint64)
    for batch in arrays.slice_by_weight(strings.lengths, _CODE_POINTS_PER_BATCH):
        batch_start = strings.starts[batch.start]
        n_points = strings.lengths[batch].sum()
        np.cumsum(
            strings.points[batch_start : batch_start + n_points] * powers[:n_points],
            out=prefix_sums[1 : n_points + 1],
        )
        lengths = strings.lengths[batch, None] - length_diff
        offsets = strings.starts[batch, None] - batch_start + shift
        starts = offsets + segment * lengths // n_segments
        ends = offsets + (segment + 1) * lengths // n_segments
        hashes = prefix_sums.take(ends, mode="clip") - prefix_sums.take(
            starts, mode="clip"
        )
        hashes *= inverse_powers.take(starts, mode="clip")
        keys[batch] = arrays.mix64(
            arrays.mix64(hashes) + (lengths * n_segments + segment).astype(np.uint64)
        )
    return keys, strings.lengths[:, None] - np.maximum(length_diff, 0) >= rule.min_chars


def _build_segment_entries(shard: pa.Table, rule: _MatchParams) -> ShardEntries:
    lines = _merge_duplicate_lines(shard)
    keys, is_valid = _substring_keys(
        decode_code_points(lines["line"]), rule, both_ways=False
    )
    # The smallest label marks the group leader. Prefer the most frequent line, as the others are likely variants of it.
    rarity = 127 - np.minimum(lines["copies"].to_numpy(), 127)
    labels = rarity << 56 | (
        np.bitwise_xor.reduce(keys[:, : rule.max_edits + 1], axis=1) >> 8
    ).astype(np.int64)
    row_indices, column_indices = np.nonzero(is_valid)
    keys = keys[is_valid]
    entry_labels = np.where(
        column_indices <= rule.max_edits, labels[row_indices], _NO_LABEL
    )
    return ShardEntries(
        keys,
        keys,
        [np.ones(len(keys), np.uint8), entry_labels],
        (lines, labels, row_indices),
    )


def _assign_candidate_groups(context: tuple, totals: list[np.ndarray]) -> pa.Table:
    """Return each distinct line's key, plus its text, label and group leaders if it has a segment key collision."""
    (lines, labels, row_indices), (key_counts, leaders) = context, totals
    has_collision = (key_counts > 1) & (leaders != _NO_LABEL)
    collision_counts = np.bincount(row_indices[has_collision], minlength=len(lines))
    is_singleton = collision_counts == 0
    return (
        lines.select(_LINE_KEY)
        .append_column(
            "line",
            lines["line"].take(pa.array(np.arange(len(lines)), mask=is_singleton)),
        )
        .append_column("label", pa.array(labels, mask=is_singleton))
        .append_column(
            "neighbourhoods",
            pa.ListArray.from_arrays(
                arrays.offsets(collision_counts), leaders[has_collision]
            ),
        )
    )


def _match_earlier_lines(rows: pa.Table, rule: _MatchParams) -> np.ndarray:
    """Self-join one bin, returning for each line the index of an earlier line within ``max_edits``, or -1."""
    order = pc.sort_indices(
        rows.flatten(), [(f"item.{name}", "ascending") for name in _LINE_KEY]
    ).to_numpy()
    n_segments = rule.max_edits + 1
    n_lines = len(rows)
    strings = decode_code_points(
        pa.chunked_array(
            [_strip_common_affixes(rows["line"].take(order).to_pylist(), n_segments)]
        )
    )
    keys, is_valid = _substring_keys(
        strings, rule._replace(min_chars=n_segments), both_ways=True
    )
    parities = _bigram_parities(strings)

    # Pack each line's position into the low bits of its keys, so earlier lines with a key form a contiguous index range.
    position_mask = (1 << n_lines.bit_length()) - 1
    keys &= ~np.uint64(position_mask)
    packed_keys = keys | np.arange(n_lines, dtype=np.uint64)[:, None]
    index = np.sort(packed_keys[:, :n_segments], axis=None)
    indexed_lines = (index & position_mask).astype(np.int64)
    is_valid &= rows["seeks"].to_numpy()[order, None]
    probe_lines, starts, ends = np.nonzero(is_valid)[0], *(
        np.searchsorted(index, bound[is_valid]) for bound in (keys, packed_keys)
    )

    # Each line needs only one match, so scan its posting lists in growing chunks and stop early.
    matches, chunk_size = np.full(n_lines, -1), 1
    while (is_pending := (starts < ends) & (matches[probe_lines] < 0)).any():
        probe_lines = probe_lines[is_pending]
        starts = starts[is_pending]
        ends = ends[is_pending]
        scan_counts = np.minimum(ends - starts, chunk_size)
        for batch in arrays.slice_by_weight(scan_counts, _PAIRS_PER_BATCH):
            probe_indices, positions = arrays.expand_ranges(
                starts[batch], scan_counts[batch]
            )
            left = probe_lines[batch][probe_indices]
            right = indexed_lines[positions]
            may_match = (
                np.bitwise_count(parities[left] ^ parities[right]) <= 4 * rule.max_edits
            )
            left, right = np.divmod(
                arrays.sorted_unique(left[may_match] * n_lines + right[may_match]),
                n_lines,
            )
            is_match = within_edit_distance(strings, left, right, rule.max_edits)
            matches[left[is_match]] = order[right[is_match]]
        starts = starts + scan_counts
        chunk_size = chunk_size * 16
    return matches[np.argsort(order)]


def _strip_common_affixes(lines: list[str], min_chars: int) -> list[str]:
    """Strip the common prefix and suffix. This preserves edit distances and focuses segments on where lines differ."""
    max_strip = min(map(len, lines)) - min_chars
    prefix_len = min(len(commonprefix(lines)), max_strip)
    suffix_len = min(
        len(commonprefix([line[::-1] for line in lines])), max_strip - prefix_len
    )
    return [line[prefix_len : len(line) - suffix_len] for line in lines]


def _bigram_parities(strings: Strings) -> np.ndarray:
    """Compute a 64-bit signature per line, where each bigram toggles one bit. An edit changes at most four bits."""
    code_points = strings.points
    bigram_bits = np.uint64(1) << (
        (code_points[:-1] * 0x01000193 + code_points[1:]) * 0x9E3779B1 >> 26
    ).astype(np.uint8)
    last_positions = strings.starts + strings.lengths - 1
    bigram_bits[last_positions] = 0
    return np.bitwise_xor.reduceat(
        bigram_bits[: last_positions[-1] + 1], strings.starts
    )
