"""Vectorized tokenization and hashing of text batches using flat NumPy arrays. These helpers run on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Texts = pa.Array | pa.ChunkedArray

WHITESPACE_BYTES = b" \t\n\v\f\r"
NON_ALPHANUMERIC_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Processing text in chunks of about this size bounds task memory and keeps the arrays in the CPU cache.
_CHUNK_BYTES = 1 << 20
# Spans up to this length use vectorized hashing, eight bytes at a time. The few longer ones are hashed individually.
_SHORT_SPAN_BYTES = 32
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class TokenizedTexts(NamedTuple):
    """Tokenized batch: word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has words ``bounds[t]:bounds[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of ``width`` words within a text."""
        return expand_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - width + 1, 0)
        )


def as_bytes(texts: Texts) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_words(
    texts: Texts, lower: bool = False, separators: bytes = WHITESPACE_BYTES
) -> TokenizedTexts:
    """Tokenize texts on ASCII separators, which must include the space. ``lower`` lowercases ASCII letters only."""
    encoded = as_bytes(texts)
    data = b" ".join([b"", *encoded, b""])
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    text_starts = offsets([len(text) + 1 for text in encoded]) + 1
    return TokenizedTexts(
        data.lower() if lower else data,
        starts,
        ends,
        np.searchsorted(starts, text_starts),
        text_starts,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def odd_multipliers(count: int) -> np.ndarray:
    """Generate deterministic odd multipliers, each defining a different permutation of the 64-bit hashes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _HASH_MULTIPLIERS[0]) | 1


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    masks = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
    lengths = ends - starts
    hashes = mix64(
        (lengths.astype(np.uint64) * _HASH_MULTIPLIERS[0])
        ^ (uint64_view[starts] & masks[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        block = (
            uint64_view[starts[pending] + offset]
            & masks[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[lengths[pending] > offset + 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts[pending], ends[pending])
    ]
    return hashes


def rolling_hashes(word_hashes: np.ndarray, width: int, variant: int = 0) -> np.ndarray:
    """Hash each sliding window of ``width`` words. Variants 0 and 1 have independent collisions."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_windows].copy()
    for offset in range(1, width):
        hashes *= _HASH_MULTIPLIERS[variant]
        hashes += word_hashes[offset : offset + num_windows]
    return mix64(hashes)


def offsets(counts: Iterable[int]) -> np.ndarray:
    """Return prefix sums of the counts: the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``(start, count)`` ranges into flat arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        starts - offsets(counts)[:-1], counts
    )


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous row in any column."""
    is_group_start = np.zeros(len(columns[0]), bool)
    is_group_start[:1] = True
    for values in columns:
        is_group_start[1:] |= values[1:] != values[:-1]
    return is_group_start


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[group_start_mask(values)]


def find_consecutive_runs(
    values: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive integers with the same group keys."""
    is_run_start = group_start_mask(values - np.arange(len(values)), *group_keys)
    return np.flatnonzero(is_run_start), np.flatnonzero(np.roll(is_run_start, -1))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total weight exceeds ``limit`` by at most one row's weight."""
    starts = np.flatnonzero(group_start_mask(offsets(weights)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def slice_by_bytes(texts: Texts, limit: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch of texts into slices of about ``limit`` bytes."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``limit`` bytes in the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], limit)
    )


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the values between adjacent bounds into one binary value, which Spark transfers much faster than rows."""
    buffers = [
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decode a column of packed binary values into one flat array."""
    column = column.cast(pa.large_binary()).combine_chunks()
    _, bounds, data = column.buffers()
    start, end = np.frombuffer(bounds, np.int64)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data[start:end], dtype)
