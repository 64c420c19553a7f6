"""Min/max key indexes for data skipping over range-partitioned Parquet files."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, get, lit

from tallyhouse.operators.search import count_smaller
from tallyhouse.sources.files import exists
from tallyhouse.sources.literal import create_dataframe

ROWS_PER_RANGE = 250_000
# Bounds the size of a folder's index. Past this limit, each range holds more rows instead.
MAX_RANGES = 100_000

# Spark's readers skip names that begin with an underscore.
_INDEX_PATH = "_ranges/index"


def range_count(row_count: int) -> int:
    """Return the number of range partitions to use for a row count."""
    return min(math.ceil(row_count / ROWS_PER_RANGE), MAX_RANGES)


def write_index(spark: SparkSession, root: str, folder: str, key: str) -> None:
    """Write an index of the minimum and maximum key of each file in ``root/folder``."""
    file_path = concat(lit(f"{folder}/"), "_metadata.file_name").alias("file")
    df = spark.read.parquet(f"{root}/{folder}")
    ranges = df.groupBy(file_path).agg(
        F.min(key).alias("least"), F.max(key).alias("most")
    )
    writer = ranges.dropna().write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(f"{root}/{folder}/{_INDEX_PATH}")


def find_paths_for_keys(
    keys: DataFrame, root: str, folders: Sequence[str]
) -> list[str]:
    """Return the files whose key range contains any of the non-null keys, plus all unindexed folders.

    Keys are bucketed by the range boundaries, and only the distinct bucket IDs are collected. The amount of data
    sent to the driver therefore scales with the number of files rather than the number of keys.
    """
    spark, (key,) = keys.sparkSession, keys.schema
    indexed_folders = [
        folder
        for folder in folders
        if exists(spark, f"{root}/{folder}/{_INDEX_PATH}/_SUCCESS")
    ]
    unindexed_folders = [folder for folder in folders if folder not in indexed_folders]
    if not indexed_folders:
        return unindexed_folders
    ranges = spark.read.parquet(
        *(f"{root}/{folder}/{_INDEX_PATH}" for folder in indexed_folders)
    ).collect()
    bounds = sorted(
        {bound for _, min_key, max_key in ranges for bound in (min_key, max_key)}
    )

    bounds_subquery = create_dataframe(
        spark, [(bounds,)], f"ends array<{key.dataType.simpleString()}>"
    ).scalar()
    ranked_keys = count_smaller(
        keys.toDF("key").withColumn("ends", bounds_subquery),
        "ends",
        "key",
        "below",
        len(bounds),
    )
    bucket = 2 * col("below") + (get("ends", "below") == col("key")).cast("int")
    occupied_buckets = sorted(
        bucket_id
        for (bucket_id,) in ranked_keys.select(bucket).distinct().collect()
        if bucket_id is not None
    )

    def has_key_in_range(min_key: object, max_key: object) -> bool:
        first_bucket, last_bucket = (
            2 * bisect_left(bounds, bound) + 1 for bound in (min_key, max_key)
        )
        return bisect_left(occupied_buckets, first_bucket) < bisect_right(
            occupied_buckets, last_bucket
        )

    return unindexed_folders + [
        file_path
        for file_path, min_key, max_key in ranges
        if has_key_in_range(min_key, max_key)
    ]
