"""Lempel-Ziv fingerprints, which measure text similarity by the overlap of compression dictionaries.

A text's UTF-8 bytes are parsed as in LZ78: each phrase is the shortest sequence not yet in the dictionary. The
fingerprint is a bottom-k sketch of the phrase hashes, used to estimate the Jaccard similarity of two dictionaries
(Raff and Nicholas, "An Alternative to NCD for Large Sequences, Lempel-Ziv Jaccard Distance", 2017). It needs no
tokenization, so it works for source code and any writing system. Unrelated texts in the same language share short
phrases and score about 0.2 to 0.3.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.llm.arrays import (
    as_bytes,
    offsets,
    sorted_unique,
    hash_spans,
    slice_by_bytes,
)
from tallyhouse.llm.corpus import expand_struct

# The standard error of a similarity estimate is at most 1 / (2 * sqrt(NUM_HASHES)).
NUM_HASHES = 256


def add_fingerprints(
    frame: DataFrame, columns: Mapping[str, str] | None = None, hashes: int = NUM_HASHES
) -> DataFrame:
    """Add fingerprint columns. ``columns`` maps output to input names and defaults to ``{"fingerprint": "text"}``.

    A fingerprint is an ascending array of at most ``hashes`` integers, and is empty for null or empty text. Identical
    texts have identical fingerprints and are parsed only once per Arrow batch.
    """
    columns = dict(columns or {"fingerprint": "text"})
    if hashes < 1:
        raise ValueError("hashes must be at least 1")

    @arrow_udf(
        StructType([StructField(name, ArrayType(IntegerType())) for name in columns])
    )
    def fingerprint_udf(*batches: pa.Array) -> pa.Array:
        cache: dict[bytes, np.ndarray] = {}
        return pa.StructArray.from_arrays(
            [_compute_fingerprints(texts, hashes, cache) for texts in batches],
            list(columns),
        )

    return expand_struct(frame, fingerprint_udf(*map(as_column, columns.values())))


def estimate_similarity(
    left: ColumnOrName, right: ColumnOrName, hashes: int = NUM_HASHES
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints. Two empty texts score 1.

    The smallest hashes in the union of the fingerprints are a random sample of the phrases in either text.
    """
    left, right = as_column(left), as_column(right)
    sample = F.slice(sort_array(array_union(left, right)), 1, hashes)
    intersection = array_intersect(sample, array_intersect(left, right))
    sample_size = when(size(left) >= hashes, hashes).otherwise(size(sample))
    return when(left == right, 1.0).otherwise(size(intersection) / sample_size)


def find_phrase_ends(data: bytes) -> list[int]:
    """Return the end offset of each LZ78 phrase. Any trailing bytes match a phrase already in the dictionary."""
    ends = []
    node = trie = {}
    for end, byte in enumerate(data, 1):
        if byte in node:
            node = node[byte]
        else:
            node[byte] = {}
            node = trie
            ends.append(end)
    return ends


def _compute_fingerprints(
    texts: pa.Array, hashes: int, cache: dict[bytes, np.ndarray]
) -> pa.Array:
    fingerprints = []
    for row_slice in slice_by_bytes(texts):
        encoded = as_bytes(texts[row_slice])
        digests = list(map(xxhash.xxh3_128_digest, encoded))
        uncached = {
            digest: text
            for digest, text in zip(digests, encoded)
            if digest not in cache
        }
        if uncached:
            cache.update(
                zip(uncached, _bottom_k_phrase_hashes(list(uncached.values()), hashes))
            )
        fingerprints += map(cache.get, digests)
    return pa.ListArray.from_arrays(
        offsets(list(map(len, fingerprints))), np.concatenate(fingerprints)
    )


def _bottom_k_phrase_hashes(texts: list[bytes], hashes: int) -> list[np.ndarray]:
    text_offsets = offsets(list(map(len, texts)))
    bounds = [
        np.array([0, *find_phrase_ends(text)], np.int64) + offset
        for text, offset in zip(texts, text_offsets)
    ]
    starts = np.concatenate([b[:-1] for b in bounds])
    ends = np.concatenate([b[1:] for b in bounds])
    hashed = (hash_spans(b"".join(texts), starts, ends) >> 33).astype(np.int32)
    return [
        sorted_unique(row)[:hashes].copy()
        for row in np.split(hashed, np.searchsorted(starts, text_offsets[1:-1]))
    ]
