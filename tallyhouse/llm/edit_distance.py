"""Vectorized check of whether pairs of strings are within a small edit distance.

Implements the bit-vector algorithm of Myers (1999) with the diagonal band of Hyyrö (2003). In each column of the
distance matrix, the cells within the threshold of the main diagonal are encoded as bit vectors of the positive and
negative deltas between adjacent cells. Each pair is one element of a numpy array.
"""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import Texts, offsets, unpack

# The band and its carry must fit into 32 bits.
MAX_EDITS = 15

_STRIDE = 32
_PADDING = 2 * MAX_EDITS + _STRIDE


class Strings(NamedTuple):
    """Strings concatenated into one array of code points, padded at both ends."""

    points: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def decode_code_points(texts: Texts) -> Strings:
    """Decode strings into code points. The input must not contain nulls."""
    padding = "\0" * _PADDING
    joined = "".join([padding, str(unpack(texts, np.uint8), "utf-8"), padding])
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    return Strings(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        offsets(lengths)[:-1] + _PADDING,
        lengths,
    )


def within_edit_distance(
    strings: Strings, left_idx: np.ndarray, right_idx: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return a mask of the string pairs whose Levenshtein distance is at most ``max_edits``.

    The band may extend past either end of the left string. Values read there cannot shorten any path to the last
    cell, so no bounds checks are needed. The bit vectors use the standard notation: ``vp``/``vn`` and ``hp``/``hn``
    are the positive/negative vertical and horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    bit_values = 1 << np.arange(width, dtype=np.uint32)
    band_windows = sliding_window_view(strings.points, width)
    is_match = np.zeros(len(left_idx), bool)

    length_diff = strings.lengths[left_idx] - strings.lengths[right_idx]
    pairs = np.flatnonzero(np.abs(length_diff) <= max_edits)
    # Track the distance along the diagonal that ends in the last cell. It never decreases along a diagonal.
    target_bit, distance = (length_diff[pairs] + max_edits).astype(np.uint32), np.abs(
        length_diff[pairs]
    )
    band_start, column = (
        strings.starts[left_idx[pairs]] - max_edits,
        strings.starts[right_idx[pairs]],
    )
    end = column + strings.lengths[right_idx[pairs]]
    vn = np.full(len(pairs), (1 << max_edits) - 1, np.uint32)
    vp = vn ^ band_mask

    while len(pairs):
        # Skip ahead: a column that only decreases and then only increases is unchanged for as long as the characters
        # on its minimum-distance diagonal match.
        stable = np.flatnonzero((vn & (vn + 1) == 0) & (vp | vn == band_mask))
        min_positions = band_start[stable] + np.bitwise_count(vn[stable])
        skipped = _common_prefix_length(
            strings.points, min_positions, column[stable], end[stable] - column[stable]
        )
        band_start[stable] += skipped
        column[stable] += skipped

        has_remaining = column < end
        eq = (band_windows[band_start] == strings.points[column, None]) @ bit_values
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vn = (d0 >> 1) & hp & (band_mask >> 1)
        vp = (hn | ~((d0 >> 1) | hp) | (1 << (width - 1))) & band_mask
        distance += has_remaining & ((d0 >> target_bit) & 1 == 0)
        band_start, column = band_start + 1, column + 1

        is_active = distance <= max_edits
        is_match[pairs[is_active & (column >= end)]] = True
        is_active &= column < end
        pairs, target_bit, distance, band_start, column, end, vn, vp = (
            values[is_active]
            for values in (pairs, target_bit, distance, band_start, column, end, vn, vp)
        )
    return is_match


def _common_prefix_length(
    points: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the common prefix length, in code points, at each pair of offsets, capped at ``limit``."""
    windows = sliding_window_view(points, _STRIDE)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    while len(active):
        mismatches = (
            windows[left[active] + lengths[active]]
            != windows[right[active] + lengths[active]]
        )
        is_equal = ~mismatches.any(axis=1)
        lengths[active] += np.where(is_equal, _STRIDE, mismatches.argmax(axis=1))
        active = active[is_equal & (lengths[active] < limit[active])]
    return np.minimum(lengths, limit)
