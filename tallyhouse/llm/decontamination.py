"""Detect benchmark contamination in training documents by winnowing, using only built-in Spark functions.

Text is tokenized into words: runs of digits, letters and non-ASCII characters, with A-Z lowercased. A *window* is
``window_words`` consecutive words of a benchmark item; a shorter item forms a single window, unless it has no words.
A document word counts as a *hit* if it falls within any occurrence of a window.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes all k-grams and selects the minimum hash of each sliding span
as a fingerprint. The selection depends only on the words in the span, so a document and an item that share a span
also share its fingerprint, even though fewer than a third of the hashes are kept. Each fingerprint match is expanded
to the candidate windows that could have selected it, which are then verified by exact comparison.

Many items may share a window (e.g. a common instruction prefix), and many documents may contain it. To avoid a join
explosion, documents are never joined directly to items: ids are aggregated once per distinct combination of matches.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    DOC_KEY,
    annotate_docs,
    select_with_doc_key,
    join_doc_texts,
    without,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import fits_broadcast
from tallyhouse.sources.scratch import materialize, written_result

WINDOW_WORDS = 10

# Java regex matches single characters with a lookup table but tests ranges sequentially, which is several times slower.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Maps a sorted array of item ids to output columns, keyed by column name.
ItemColumnsFn = Callable[[Column], Mapping[str, Column]]


class _WinnowingParams(NamedTuple):
    """Winnowing parameters that guarantee a matching fingerprint for any shared sequence of ``span`` words."""

    span: int

    @property
    def gram_words(self) -> int:
        return max(self.span // 2, min(self.span, 3))

    @property
    def grams_per_span(self) -> int:
        return self.span - self.gram_words + 1

    def gram_hash(self, words: Column, start: Column | int) -> Column:
        return xxhash64(*(words[start + offset] for offset in range(self.gram_words)))


def _default_item_columns(item_ids: Column) -> dict[str, Column]:
    return {"item_ids": item_ids}


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    describe_items: ItemColumnsFn = _default_item_columns,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the sorted matching ``item_ids`` and a ``contaminated`` flag to each document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Null text counts as zero words. Items with a null id
    still produce hits but are omitted from ``item_ids``; repeated ids are deduplicated. Documents do not need an id.

    ``describe_items`` can replace ``item_ids`` with derived columns, such as a count. It is applied before the id
    lists are joined to the documents, so a large list shared by many documents is never copied.
    """
    item_defaults = describe_items(
        array().cast(f"array<{benchmark.schema['item_id'].dataType.simpleString()}>")
    )

    def build_contamination_columns(leak: Column) -> dict[str, Column]:
        return {
            "n_hit": coalesce(array_size(leak["hit_words"]), lit(0)).cast("bigint"),
            **{
                name: when(leak.isNull(), default).otherwise(leak[name])
                for name, default in item_defaults.items()
            },
            "contaminated": leak.isNotNull(),
        }

    # Count words before the join so the text column can be pruned if the caller selects only the counts.
    docs_with_counts = docs.withColumn(
        "n_words",
        regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN)).cast("bigint"),
    )
    return annotate_docs(
        docs_with_counts,
        find_leaks(docs, benchmark, window_words, describe_items),
        build_contamination_columns,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Filter out documents that contain any benchmark window."""
    return without(
        docs,
        find_leaks(docs, benchmark, window_words, describe_items=lambda item_ids: {}),
    )


@written_result
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    describe_items: ItemColumnsFn = _default_item_columns,
) -> DataFrame:
    """Return the key, ``hit_words`` (zero-based word positions) and ``item_ids`` of each contaminated document."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    item_windows = materialize(_build_benchmark_windows(benchmark, window_words))
    # Items that share a window get one group key, so each occurrence is a single row regardless of the item count.
    group_key = concat_ws(":", F.min("item_id"), bit_xor(xxhash64("item_id"))).alias(
        "group"
    )
    windows = materialize(
        item_windows.groupBy("passage", "length", "span").agg(group_key)
    )
    # Full-length windows share one span size; shorter windows round down to a power of two.
    spans = [span for (span,) in windows.select("span").distinct().collect()] or [
        window_words
    ]
    candidates = materialize(
        reduce(
            DataFrame.union,
            (
                _find_candidate_passages(docs, windows, _WinnowingParams(span))
                for span in spans
            ),
        )
    )

    passage_groups = windows.select("passage", "group")
    hit_ranges = transform(
        collect_set("place"),
        lambda hit: sequence(hit["start"], hit["start"] + hit["length"] - 1),
    )
    hit_words = sort_array(array_distinct(flatten(hit_ranges))).alias("hit_words")
    matches_by_doc = lookup_join(candidates, passage_groups, "passage").groupBy(
        *DOC_KEY
    )
    if not (item_columns := describe_items(col("item_ids"))):
        return matches_by_doc.agg(hit_words)
    leaks = materialize(
        matches_by_doc.agg(hit_words, sort_array(collect_set("group")).alias("groups"))
    )
    group_items = (
        lookup_join(item_windows, passage_groups, "passage")
        .select("group", "item_id")
        .distinct()
    )
    return _resolve_item_groups(leaks, materialize(group_items), item_columns)


def _resolve_item_groups(
    leaks: DataFrame, group_items: DataFrame, item_columns: Mapping[str, Column]
) -> DataFrame:
    """Replace ``groups`` with columns derived from their ``item_ids``, computed once per distinct combination."""
    leaks = leaks.withColumn("combination", sha2(to_json("groups"), 256))
    combinations = leaks.select(
        "combination", explode("groups").alias("group")
    ).distinct()
    items_by_combination = lookup_join(
        combinations, group_items, "group", many_to_many=True
    ).groupBy("combination")
    item_id_lists = items_by_combination.agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    item_summaries = item_id_lists.select(
        "combination", *(column.alias(name) for name, column in item_columns.items())
    )
    return lookup_join(
        leaks.drop("groups"), materialize(item_summaries), "combination"
    ).drop("combination")


def _tokenize() -> Column:
    return regexp_extract_all(
        translate("text", ascii_uppercase, ascii_lowercase), lit(_WORD_PATTERN), 0
    )


def _extract_passage(start: Column, length: Column) -> Column:
    return array_join(F.slice("words", start + 1, length), " ").alias("passage")


def _window_starts(array_col: str, length: Column | int) -> Column:
    """Return the start offsets of all sliding windows of ``length`` elements, or null if there are none."""
    last_start = array_size(array_col) - length
    return when(last_start >= 0, sequence(lit(0), last_start))


def _min_hash(hashes: list[Column]) -> Column:
    return least(*hashes) if len(hashes) > 1 else hashes[0]


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows as ``passage``, ``length`` and ``span`` (number of words to fingerprint)."""
    length = col("length")
    powers_of_two = (
        when(length >= 2**power, 2**power) for power in range(window_words.bit_length())
    )
    return (
        benchmark.select("item_id", _tokenize().alias("words"))
        .withColumn(
            "length", greatest(least(array_size("words"), lit(window_words)), lit(1))
        )
        .withColumn("start", explode(_window_starts("words", length)))
        .select("item_id", "length", _extract_passage(col("start"), length))
        .distinct()
        .withColumn(
            "span", greatest(when(length == window_words, length), *powers_of_two)
        )
    )


def _find_candidate_passages(
    docs: DataFrame, windows: DataFrame, params: _WinnowingParams
) -> DataFrame:
    """Return each document ``passage`` that matches a window's fingerprint and length, with its position (``place``)."""
    start = col("start")
    length = col("length")
    grams_per_span = params.grams_per_span
    fingerprint = _min_hash(
        [params.gram_hash(col("words"), offset) for offset in range(grams_per_span)]
    )
    span_windows = windows.filter(col("span") == params.span).withColumn(
        "words", split("passage", " ")
    )
    fingerprint_index = materialize(
        span_windows.select(fingerprint.alias("fingerprint"), "length").distinct()
    )

    doc_fingerprints = _winnow(
        select_with_doc_key(docs, _tokenize().alias("words")), params
    )
    if fits_broadcast(fingerprint_index):
        hits = doc_fingerprints.join(broadcast(fingerprint_index), "fingerprint")
    else:
        # Drop the words before the shuffle, then re-read and tokenize only the matching documents.
        matches_by_doc = lookup_join(
            doc_fingerprints.drop("words"), fingerprint_index, "fingerprint"
        ).groupBy(*DOC_KEY)
        doc_hits = materialize(
            matches_by_doc.agg(collect_set(struct(start, length)).alias("hits"))
        )
        hits = (
            join_doc_texts(doc_hits, docs)
            .withColumn("words", _tokenize())
            .select(*DOC_KEY, "words", inline("hits"))
        )
    candidates = hits.withColumn(
        "start", explode(sequence(start, start + (grams_per_span - 1)))
    )
    return candidates.select(
        *DOC_KEY, struct(start, length).alias("place"), _extract_passage(start, length)
    )


def _winnow(texts: DataFrame, params: _WinnowingParams) -> DataFrame:
    """Return one row per ``fingerprint`` of a text's ``words``, with the ``start`` of the first span that selected it.

    Each span selects its rightmost minimum hash. The selection is new if that hash has just entered the span or a
    smaller one has just left it. A hash stays selected for at most ``grams_per_span`` consecutive spans.
    """
    words = col("words")
    grams = col("grams")
    start = col("start")
    grams_per_span = params.grams_per_span
    span_min = _min_hash([grams[start + offset] for offset in range(grams_per_span)])
    is_new_fingerprint = (
        (start == 0)
        | (grams[start + (grams_per_span - 1)] == span_min)
        | (get(grams, start - 1) < span_min)
    )
    gram_hashes = transform(
        _window_starts("words", params.gram_words),
        lambda offset: params.gram_hash(words, offset),
    )
    return (
        texts.withColumn("grams", gram_hashes)
        .withColumn("start", explode(_window_starts("grams", grams_per_span)))
        .filter(is_new_fingerprint)
        .select(*texts.columns, "start", span_min.alias("fingerprint"))
    )
