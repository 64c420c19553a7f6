"""Exact nearest-name lookup by edit distance that avoids comparing all pairs of names sharing a common word.

If a span of a reference name with at most k edits is split into k + 1 segments, any match contains one segment
unchanged, with no more edits on either side than there are segments on that side (Li et al., "Pass-Join", 2011).
Reference names are therefore blocked by length and segment, and oversized blocks are split on further segments until
all are small. Each query name probes the blocks for its own segments and is compared only with the small ones.

A block's ``key`` is a hash of the segments its names share. ``spans`` holds the range in which each edit can still
occur, and ``blanks`` holds the masked positions, which are assumed to be edited. Positions are 1-based code points.

Initial segments use the same ``width`` for several name lengths and sit at fixed offsets from the nearer end of the
name. Blocks for those lengths therefore share their keys, and a single probe covers them all.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_max,
    array_position,
    array_repeat,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    explode_outer,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    octet_length,
    overlay,
    pmod,
    sequence,
    shiftleft,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import IterationState, materialize, written_result

# These constants affect performance only, never results. Blocks above this size are split. A split shuffles
# several rows for each name that probes the block, which costs as much as a few hundred comparisons.
_SMALL_GROUP = 256
# Approximate number of names sampled from an oversized block to choose its split points.
_SAMPLE_SIZE = 64
# Segments this wide distinguish most names. Wider initial segments use multiples of it, so more lengths share them.
_WIDTH_STEP = 4
# Larger reference tables are first searched with max_edits - 1, which is much cheaper and resolves more as they grow.
_SHORT_LIST = 20_000

_BLOCK_KEYS = ["key", "length"]


def find_nearest_names(
    names: DataFrame, listed: DataFrame, max_edits: int
) -> DataFrame:
    """Return each ``name`` within ``max_edits`` of a reference name, with its best match's ``distance`` and ``id``.

    ``name`` must be unique in both inputs, and the reference table ``listed`` also needs an ``id``. Ties go to the
    smallest id. ``listed`` is read twice, so pass a materialized table, such as one from ``materialize``.
    """
    # Use numeric surrogate keys in id order, because taking the minimum of a string makes Spark sort all matches.
    indexed = materialize(
        listed.orderBy("id", "name").withColumn("number", monotonically_increasing_id())
    )
    nearest = _search_by_increasing_distance(
        names, indexed.select("name", "number"), max_edits
    )
    return lookup_join(nearest, indexed.select("number", "id"), "number").select(
        "name", "distance", "id"
    )


def _search_by_increasing_distance(
    names: DataFrame, listed: DataFrame, max_edits: int
) -> DataFrame:
    if max_edits <= 1 or listed.count() <= _SHORT_LIST:
        return _search(names, listed, max_edits)
    names = materialize(names)
    closer_matches = _search(names, listed, max_edits - 1)
    return closer_matches.union(
        _search(names.join(closer_matches, "name", "left_anti"), listed, max_edits)
    )


@written_result
def _search(names: DataFrame, listed: DataFrame, max_edits: int) -> DataFrame:
    members = _build_initial_blocks(
        listed.withColumn("tally", _letter_count_mask()), max_edits
    )
    # Repartition explicitly: names are small but expensive to process, so Spark would create too few tasks.
    repartitioned = names.repartition(shuffle_partitions(names.sparkSession), "name")
    probes = _build_initial_probes(
        materialize(repartitioned.withColumn("tally", _letter_count_mask())), max_edits
    )

    match_dfs = []
    block_state = IterationState()
    member_state = IterationState()
    while True:
        members = member_state.advance(members)
        oversized_blocks = block_state.advance(
            _find_oversized_blocks(members, max_edits)
        )
        probe_results = materialize(
            _visit(probes, _build_block_index(members, oversized_blocks), max_edits)
        )
        match_dfs.append(probe_results.filter(isnotnull("distance")))
        pending_probes = probe_results.filter(isnull("distance"))
        if pending_probes.isEmpty():
            break
        probes = _build_sub_block_probes(pending_probes, max_edits)
        members = _deduplicate_masked_names(
            _split_oversized_blocks(members, oversized_blocks)
        )

    min_numbers = (
        F.min(when(col("distance") == edits, col("number")))
        for edits in range(max_edits + 1)
    )
    matches = reduce(DataFrame.union, match_dfs).groupBy("name")
    return matches.agg(
        F.min("distance").alias("distance"), coalesce(*min_numbers).alias("number")
    )


def _letter_count_mask() -> Column:
    """Build a bitmask of which of 32 character buckets occur at least once and twice. An edit moves at most one bit."""

    def add_char(mask: Column, char: Column) -> Column:
        bit = call_function("shiftleft", lit(1).cast("bigint"), F.ascii(char) % 32)
        return mask.bitwiseOR(bit).bitwiseOR(shiftleft(mask.bitwiseAND(bit), 32))

    return aggregate(split("name", ""), lit(0).cast("bigint"), add_char)


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _segment(start: Column, end: Column, before: Column, after: Column) -> Column:
    return struct(
        start.alias("start"),
        end.alias("end"),
        before.alias("before"),
        after.alias("after"),
    )


def _initial_segment_width(length: Column, max_edits: int) -> Column:
    max_width = (length / (max_edits + 1)).cast("int")
    return when(max_width > _WIDTH_STEP, max_width - max_width % _WIDTH_STEP).otherwise(
        max_width
    )


def _initial_segment(before: int, max_edits: int) -> Column:
    """Return the initial segment at index ``before``. Leftover characters fall in the middle of the name."""
    width, after = col("width"), max_edits - before
    start = 1 + (
        before * width if before <= after else F.length("name") - (after + 1) * width
    )
    return _segment(start, start + width, lit(before), lit(after))


def _initial_block_key(segment: Column, shift: int = 0) -> Column:
    return xxhash64(
        "width",
        segment["before"],
        substring("name", segment["start"] + shift, col("width")),
    )


def _build_initial_blocks(listed: DataFrame, max_edits: int) -> DataFrame:
    """Assign each reference name to one block per initial segment. Names too short to split get one empty segment."""
    length = F.length("name")
    segments = array(
        *(_initial_segment(before, max_edits) for before in range(max_edits + 1))
    )
    exploded = listed.withColumn(
        "width", _initial_segment_width(length, max_edits)
    ).withColumn("cut", explode(segments))
    exploded = exploded.select("*", "cut.*").filter(
        (col("width") > 0) | (col("before") == 0)
    )
    block_columns = {
        "key": _initial_block_key(col("cut")),
        "length": length,
        "spans": _spans_after_split(array_repeat(_span(lit(1), length + 1), max_edits)),
        "blanks": array().cast("array<int>"),
    }
    return exploded.withColumns(block_columns).select(
        "name", "tally", "number", *block_columns
    )


def _build_initial_probes(names: DataFrame, max_edits: int) -> DataFrame:
    """Generate the initial block keys to probe for each name. Only edits towards the nearer end shift a segment."""
    keys = []
    for before in range(max_edits + 1):
        segment, max_shift = _initial_segment(before, max_edits), min(
            before, max_edits - before
        )
        keys += [
            _initial_block_key(segment, shift)
            for shift in range(-max_shift, max_shift + 1)
        ]
    widths = (
        _initial_segment_width(F.length("name") + delta, max_edits)
        for delta in range(-max_edits, max_edits + 1)
    )
    per_width = names.withColumn("width", explode(array_distinct(array(*widths))))
    return per_width.select(
        "name", "tally", explode(array_distinct(array(*keys))).alias("key")
    )


def _build_block_index(members: DataFrame, oversized_blocks: DataFrame) -> DataFrame:
    """Return one row per ``member`` of a small block and one row per oversized block with its ``cuts``."""
    small_block_members = lookup_join(
        members, oversized_blocks, _BLOCK_KEYS, "left_anti"
    )
    member = struct("name", "tally", "number").alias("member")
    return small_block_members.select("key", member).unionByName(
        oversized_blocks, allowMissingColumns=True
    )


def _find_oversized_blocks(members: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per oversized block, with the segments to split it on in ``cuts``.

    Split points are chosen from a sample of its names. Splitting elsewhere, or not at all, gives the same matches.
    """
    sizes = materialize(
        members.groupBy(*_BLOCK_KEYS).count().filter(col("count") > _SMALL_GROUP)
    )
    sampled = lookup_join(members, sizes, _BLOCK_KEYS).filter(
        pmod(xxhash64("key", "name"), "count") < _SAMPLE_SIZE
    )
    blocks = sampled.groupBy(*_BLOCK_KEYS, "spans", "blanks").agg(
        collect_list("name").alias("examples")
    )

    def varies_at(position: Column) -> Column:
        return exists(
            "letters",
            lambda letters: letters[position - 1] != col("letters")[0][position - 1],
        )

    return (
        blocks.filter(size("examples") > 1)
        .withColumn("letters", transform("examples", lambda name: split(name, "")))
        .withColumn(
            "varying",
            F.filter(array_except(sequence(lit(1), "length"), "blanks"), varies_at),
        )
        .withColumn("stretch", array_max(transform("spans", _span_stats)))
        .select(*_BLOCK_KEYS, _choose_segments(max_edits).alias("cuts"))
    )


def _span_stats(span: Column) -> Column:
    """Return the edit counts within and before a span, its varying positions, and their count per segment."""
    varying = F.filter(
        "varying",
        lambda position: (position >= span["start"]) & (position < span["end"]),
    )
    edits = size(F.filter("spans", lambda other: other == span))
    return struct(
        (size(varying) / (edits + 1)).alias("per_piece"),
        (array_position("spans", span) - 1).cast("int").alias("before"),
        edits.alias("edits"),
        varying.alias("varying"),
        span.alias("span"),
    )


def _choose_segments(max_edits: int) -> Column:
    """Split a block's most varied span into segments, each with the maximum edits ``before`` and ``after`` it.

    If there are fewer varying positions than segments, branch on a single varying position instead. It is either
    unchanged (a one-character segment) or edited (a masked position, represented by a zero-width segment).
    """
    best_span = col("stretch")
    position = col("varying")[0]
    edit_limit = lit(max_edits)

    def get_boundary(index: Column) -> Column:
        inner = best_span["varying"][(index * best_span["per_piece"]).cast("int")]
        first = when(index == 0, best_span["span"]["start"])
        return first.when(
            index > best_span["edits"], best_span["span"]["end"]
        ).otherwise(inner)

    def build_segment(index: Column) -> Column:
        before = best_span["before"] + index
        return _segment(
            get_boundary(index), get_boundary(index + 1), before, max_edits - before
        )

    segments = transform(sequence(lit(0), best_span["edits"]), build_segment)
    fallback_segments = array(
        *(
            _segment(position, position + width, edit_limit, edit_limit)
            for width in (1, 0)
        )
    )
    return when(best_span["per_piece"] >= 1, segments).otherwise(fallback_segments)


def _sub_block_key(shift: int = 0) -> Column:
    segment_text = substring("name", col("start") + shift, col("end") - col("start"))
    return xxhash64(*_BLOCK_KEYS, "start", "end", segment_text)


def _spans_after_split(spans: Column) -> Column:
    def narrow_span(span: Column, edit_index: Column) -> Column:
        may_precede = edit_index < col("before")
        may_follow = edit_index >= size(spans) - col("after")
        return _span(
            when(may_precede, span["start"]).otherwise(greatest(span["start"], "end")),
            when(may_follow, span["end"]).otherwise(least(span["end"], "start")),
        )

    return transform(spans, narrow_span)


def _split_oversized_blocks(
    members: DataFrame, oversized_blocks: DataFrame
) -> DataFrame:
    """Assign each member of an oversized block to one sub-block per segment."""
    masked = when(
        col("start") == col("end"), array_append("blanks", col("start"))
    ).otherwise(col("blanks"))
    block_columns = {
        "key": _sub_block_key(),
        "spans": _spans_after_split(col("spans")),
        "blanks": masked,
    }
    exploded = lookup_join(members, oversized_blocks, _BLOCK_KEYS).select(
        "*", inline("cuts")
    )
    return exploded.withColumns(block_columns).select(
        "name", "tally", "number", "length", *block_columns
    )


def _deduplicate_masked_names(members: DataFrame) -> DataFrame:
    """Deduplicate names in a block that differ only at masked positions, keeping the smallest ``number``.

    This is safe because the same edits match all of them.
    """
    is_masked = size("blanks") > 0
    masked_name = aggregate(
        "blanks", col("name"), lambda name, position: overlay(name, lit(" "), position)
    )
    grouped = members.filter(is_masked).groupBy(
        *_BLOCK_KEYS, "spans", "blanks", masked_name.alias("rest")
    )
    deduplicated = grouped.agg(F.min(struct("number", "name", "tally")).alias("least"))
    return members.filter(~is_masked).unionByName(
        deduplicated.select(*_BLOCK_KEYS, "spans", "blanks", "least.*")
    )


def _visit(visitors: DataFrame, groups: DataFrame, max_edits: int) -> DataFrame:
    """Join the probes (``visitors``) to the block index (``groups``).

    Return the ``number`` and ``distance`` of each match in a small block, and the ``cuts`` of each oversized block.
    """
    candidates = lookup_join(visitors, groups, "key")
    probe_mask = col("tally")
    member_mask = col("member.tally")
    lower_bound = greatest(bit_count(probe_mask), bit_count(member_mask)) - bit_count(
        probe_mask.bitwiseAND(member_mask)
    )
    distance = when(
        lower_bound <= max_edits,
        _bounded_edit_distance(col("name"), col("member.name"), max_edits),
    )
    candidates = candidates.filter(
        isnotnull("cuts") | distance.isin(*range(max_edits + 1))
    )
    return candidates.select(
        "name",
        "tally",
        "member.number",
        distance.alias("distance"),
        "key",
        "length",
        "cuts",
    )


def _build_sub_block_probes(probes: DataFrame, max_edits: int) -> DataFrame:
    """Generate sub-block keys for each name, shifting each segment as far as the edits on both sides allow."""
    length_diff = F.length("name") - col("length")

    def build_key(shift: int) -> Column:
        is_valid_shift = (abs(shift) <= col("before")) & (
            F.abs(col("surplus") - shift) <= col("after")
        )
        return when(is_valid_shift, _sub_block_key(shift))

    keys = array_distinct(array(*map(build_key, range(-max_edits, max_edits + 1))))
    exploded = probes.withColumn("surplus", length_diff).select(
        "name", "tally", *_BLOCK_KEYS, "surplus", inline("cuts")
    )
    return exploded.select("name", "tally", explode_outer(keys).alias("key")).filter(
        isnotnull("key")
    )


def _bounded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the edit distance if it is at most ``max_edits``; otherwise a larger value, -1 or null."""
    width = (F.length(right) / (max_edits + 1)).cast("int")
    segment_matches = (
        left.contains(substring(right, index * width + 1, width))
        for index in range(max_edits + 1)
    )
    # Spark's levenshtein is faster with a threshold, but then returns incorrect results for non-ASCII strings.
    is_ascii = (F.length(left) == octet_length(left)) & (
        F.length(right) == octet_length(right)
    )
    distance = when(is_ascii, levenshtein(left, right, max_edits))
    return distance.when(reduce(or_, segment_matches), levenshtein(left, right))
