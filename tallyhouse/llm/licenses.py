"""Detect license notices in documents using MinHash LSH over overlapping text windows.

Documents and templates are tokenized into three-word shingles, ignoring case and ASCII punctuation. A template
*matches* a span of text that is at most 25% longer than the template and contains at least a ``containment`` fraction
of its shingles. This tolerates notices that are rewrapped, commented out or slightly reworded. When matches overlap,
only the best-scoring one is reported.

Templates of similar length share a window size, and windows overlap enough that every matching span fits entirely in
one window. This gives a lower bound on the Jaccard similarity between a template and a matching window. The band count
is chosen so that the false negative rate at that bound is at most ``MAX_FALSE_NEGATIVE_RATE``. Templates that share a
band hash with a window become candidates and are verified by exact containment. Windows with too few template shingles
are skipped before hashing. The scan is a single pass with no shuffle; the templates are serialized in the UDF closure.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, arrow_udf, sort_array
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm import arrays
from tallyhouse.llm.license_templates import LicenseTemplate, standard_templates

CONTAINMENT_THRESHOLD = 0.8
MAX_FALSE_NEGATIVE_RATE = 1e-6

_SHINGLE_WORDS = 3
_ROWS_PER_BAND = 2
_STRIDES_PER_WINDOW = 3
_MAX_SPAN_RATIO = 1.25
_FILTER_BITS = 18
_PRODUCTS_PER_BATCH = 1 << 21

_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "containment": pa.float64(),
            "first_word": pa.int64(),
            "wording": pa.string(),
        }
    )
)


class _CompiledTemplate(NamedTuple):
    """A template's distinct shingles. A match requires ``needed`` of them within ``reach`` consecutive positions."""

    license: str
    shingles: frozenset[int]
    needed: int
    reach: int


class _BandIndex(NamedTuple):
    """LSH index for one window size. ``bands`` holds sorted band hashes; ``owners`` maps each to its template index."""

    stride: int
    patterns: list[_CompiledTemplate]
    vocabulary: np.ndarray
    band_count: int
    bands: np.ndarray
    owners: np.ndarray


class _Match(NamedTuple):
    """A template match that sorts best first. ``misfit`` is twice the missing shingle count minus the matched count."""

    misfit: int
    first: int
    last: int
    license: str
    containment: float


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    containment: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Add the ``notices`` found in each ``text``, ordered by position, and their sorted distinct ``licenses``.

    Each notice has the ``license``, the template's ``containment`` score, the zero-based ``first_word`` and the matched
    ``wording``. Both arrays are empty if the text is null or has no notices. ``templates`` defaults to the standard
    templates.
    """
    if not 0.5 <= containment <= 1:
        raise ValueError("containment must be from 0.5 to 1")
    indexes = _build_indexes(
        standard_templates() if templates is None else templates, containment
    )

    @arrow_udf(from_arrow_type(_NOTICES_TYPE))
    def detect_notices_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _detect_notices(texts[batch], indexes)
                for batch in arrays.slice_by_bytes(texts)
            ]
        )

    scanned = docs.withColumn("notices", detect_notices_udf("text"))
    return scanned.withColumn("licenses", sort_array(array_distinct("notices.license")))


def required_band_count(similarity: float) -> int:
    """Return the number of LSH bands needed to meet ``MAX_FALSE_NEGATIVE_RATE`` at the given Jaccard similarity."""
    return math.ceil(
        math.log(MAX_FALSE_NEGATIVE_RATE) / math.log1p(-(similarity**_ROWS_PER_BAND))
    )


def _shingle(texts: pa.Array) -> tuple[arrays.TokenizedTexts, np.ndarray]:
    words = arrays.split_words(
        texts, lower=True, separators=arrays.NON_ALPHANUMERIC_BYTES
    )
    return words, arrays.rolling_hashes(words.hashes(), _SHINGLE_WORDS)


def _band_hashes(shingle_sets: np.ndarray, band_count: int) -> np.ndarray:
    """Compute the MinHash signature of each row of shingles and return one hash per band."""
    signatures = (
        shingle_sets[:, :, None] * arrays.odd_multipliers(band_count * _ROWS_PER_BAND)
    ).min(axis=1)
    return (
        arrays.mix64(signatures)
        .reshape(len(shingle_sets), _ROWS_PER_BAND, band_count)
        .sum(axis=1)
    )


def _build_indexes(
    templates: Sequence[LicenseTemplate], containment: float
) -> list[_BandIndex]:
    by_stride = defaultdict(list)
    for template in templates:
        shingles = _shingle(pa.array([template.text], pa.string()))[1].tolist()
        if not shingles:
            raise ValueError(
                f"The template {template.text!r} has fewer than {_SHINGLE_WORDS} words."
            )
        distinct = frozenset(shingles)
        max_span = math.ceil(len(shingles) * _MAX_SPAN_RATIO)
        stride = (
            1
            << (math.ceil((max_span - 1) / (_STRIDES_PER_WINDOW - 1)) - 1).bit_length()
        )
        by_stride[stride].append(
            _CompiledTemplate(
                template.license,
                distinct,
                math.ceil(len(distinct) * containment),
                max_span,
            )
        )
    return [
        _build_index(stride, compiled_templates)
        for stride, compiled_templates in by_stride.items()
    ]


def _build_index(stride: int, templates: list[_CompiledTemplate]) -> _BandIndex:
    window_size = stride * _STRIDES_PER_WINDOW
    band_count = required_band_count(
        min(t.needed / (window_size + len(t.shingles) - t.needed) for t in templates)
    )
    shingle_sets = [np.fromiter(t.shingles, np.uint64) for t in templates]
    bands = np.concatenate(
        [_band_hashes(shingles[None], band_count)[0] for shingles in shingle_sets]
    )
    order = np.argsort(bands)
    vocabulary = arrays.sorted_unique(np.concatenate(shingle_sets))
    return _BandIndex(
        stride, templates, vocabulary, band_count, bands[order], order // band_count
    )


def _detect_notices(texts: pa.Array, indexes: list[_BandIndex]) -> pa.Array:
    words, shingles = _shingle(texts)
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    for index in indexes:
        prefilter[index.vocabulary >> (64 - _FILTER_BITS)] = True
    candidate_positions = np.flatnonzero(prefilter[shingles >> (64 - _FILTER_BITS)])

    matches = defaultdict(set)
    for index in indexes:
        hit_positions = candidate_positions[
            np.isin(shingles[candidate_positions], index.vocabulary)
        ]
        for text_idx, start, end, templates in _query_band_index(
            index, shingles, _find_candidate_windows(index, words, hit_positions)
        ):
            window = shingles[start:end].tolist()
            matches[text_idx].update(
                match
                for template in templates
                for match in _verify_candidate(template, window, start)
            )
    return pa.array(
        [
            _select_best_notices(matches.get(i, ()), words, texts, i)
            for i in range(len(texts))
        ],
        _NOTICES_TYPE,
    )


def _find_candidate_windows(
    index: _BandIndex, words: arrays.TokenizedTexts, hit_positions: np.ndarray
) -> np.ndarray:
    """Return (text index, start shingle, end shingle) for each window with enough vocabulary hits to match a template."""
    text_indices = np.searchsorted(words.bounds, hit_positions, side="right") - 1
    offsets = words.bounds[text_indices, None]
    starts = (
        offsets
        + (
            (hit_positions[:, None] - offsets) // index.stride
            - np.arange(_STRIDES_PER_WINDOW)
        )
        * index.stride
    )
    starts, hit_counts = np.unique(starts[starts >= offsets], return_counts=True)
    starts = starts[hit_counts >= min(template.needed for template in index.patterns)]
    text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    ends = np.minimum(
        starts + index.stride * _STRIDES_PER_WINDOW,
        words.bounds[text_indices + 1] - _SHINGLE_WORDS + 1,
    )
    return np.column_stack([text_indices, starts, ends])[starts < ends]


def _query_band_index(
    index: _BandIndex, shingles: np.ndarray, windows: np.ndarray
) -> Iterator[tuple]:
    """Yield each window with the candidate templates that share at least one band hash with it."""
    window_size = index.stride * _STRIDES_PER_WINDOW
    for batch in arrays.slice_by_weight(
        np.full(len(windows), window_size * index.band_count), _PRODUCTS_PER_BATCH
    ):
        _, starts, ends = windows[batch].T
        shingle_sets = shingles[
            np.minimum(starts[:, None] + np.arange(window_size), ends[:, None] - 1)
        ]
        bands = _band_hashes(shingle_sets, index.band_count).ravel()
        bucket_starts = np.searchsorted(index.bands, bands)
        query_indices, hit_indices = arrays.expand_ranges(
            bucket_starts,
            np.searchsorted(index.bands, bands, side="right") - bucket_starts,
        )
        is_candidate = np.zeros((len(shingle_sets), len(index.patterns)), bool)
        is_candidate[query_indices // index.band_count, index.owners[hit_indices]] = (
            True
        )
        for window, mask in zip(windows[batch].tolist(), is_candidate):
            yield *window, [
                index.patterns[template_idx] for template_idx in np.flatnonzero(mask)
            ]


def _verify_candidate(
    template: _CompiledTemplate, window: list[int], offset: int
) -> Iterator[_Match]:
    """Yield the window's spans that meet the containment threshold, each extended as far as ``template.reach`` allows."""
    positions = [
        position
        for position, shingle in enumerate(window)
        if shingle in template.shingles
    ]
    shingle_counts, cursor = Counter(), 0
    for start in positions[: max(len(positions) - template.needed + 1, 0)]:
        while cursor < len(positions) and positions[cursor] < start + template.reach:
            shingle_counts[window[positions[cursor]]] += 1
            cursor += 1
        if len(shingle_counts) >= template.needed:
            penalty = 2 * (len(template.shingles) - len(shingle_counts)) - len(
                shingle_counts
            )
            containment = len(shingle_counts) / len(template.shingles)
            yield _Match(
                penalty,
                offset + start,
                offset + positions[cursor - 1],
                template.license,
                containment,
            )
        shingle_counts[window[start]] -= 1
        if not shingle_counts[window[start]]:
            del shingle_counts[window[start]]


def _select_best_notices(
    matches: Sequence[_Match],
    words: arrays.TokenizedTexts,
    texts: pa.Array,
    text_idx: int,
) -> list[tuple]:
    """Return a text's notices ordered by position, keeping the best-scoring match wherever matches overlap."""
    if not matches:
        return []
    (text_bytes,), offset = (
        arrays.as_bytes(texts[text_idx : text_idx + 1]),
        words.text_starts[text_idx],
    )
    notices, covered = [], set()
    for match in sorted(matches):
        if covered.isdisjoint(positions := range(match.first, match.last + 1)):
            covered.update(positions)
            wording = text_bytes[
                words.starts[match.first]
                - offset : words.ends[match.last + _SHINGLE_WORDS - 1]
                - offset
            ]
            notices.append(
                (
                    match.license,
                    match.containment,
                    match.first - words.bounds[text_idx],
                    wording.decode(errors="replace"),
                )
            )
    return sorted(notices, key=lambda notice: notice[2])
