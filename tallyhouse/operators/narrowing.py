"""Prefilter a large table to the keys in a small incremental batch, without shuffling the table.

The new keys are added to a Bloom filter whose size is capped regardless of key count, so it is safe to broadcast.
False positives are possible but false negatives are not, and rows with the same key always pass or fail together.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.session import estimated_bytes

# Prefiltering costs extra passes over the new keys, so it only pays off when the table is this many times larger.
_PREFILTER_MIN_SIZE_RATIO = 4

# The filter has at most 2^20 64-bit words. With ten million keys, the false positive rate is about 5%.
_WORD_INDEX_BITS = 20
_BITS_PER_KEY = 4


def should_prefilter(history: DataFrame, news: DataFrame) -> bool:
    """Return whether ``history`` is large enough, relative to the new rows, to prefilter before shuffling."""
    return estimated_bytes(history) > _PREFILTER_MIN_SIZE_RATIO * estimated_bytes(news)


def possible_matches(history: DataFrame, news: DataFrame, key: str) -> DataFrame:
    """Return the rows that may match a new non-null key. If keys increase over time, the scan skips old rows."""
    # Collect the bounds to the driver, because subqueries wouldn't be pushed down to the scan.
    min_key, max_key = news.agg(F.min(key), F.max(key)).first()
    return _apply_bloom_filter(
        history.filter(col(key).between(min_key, max_key)), news, key, "left_semi"
    )


def split_by_candidate_keys(
    history: DataFrame, news: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``history`` into the rows that may match a new key (including null) and the remaining rows."""
    return _apply_bloom_filter(history, news, key, "left_semi"), _apply_bloom_filter(
        history, news, key, "left_anti"
    )


def _apply_bloom_filter(
    history: DataFrame, news: DataFrame, key: str, how: str
) -> DataFrame:
    key_hash, mask = xxhash64(key), lit(0)
    for i in range(_BITS_PER_KEY):
        bit_index = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    word_index = shiftrightunsigned(key_hash, 64 - _WORD_INDEX_BITS)

    bloom_filter = news.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return history.join(broadcast(bloom_filter), might_contain, how)
