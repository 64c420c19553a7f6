from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.llm.arrays import mix64
from tallyhouse.llm.shards import (
    SHARD_BYTES,
    ShardEntries,
    AggregationSpec,
    aggregate_across_shards,
)
from tests.support import assert_same_rows, get_final_plan, collect_rows


@pytest.mark.parametrize(
    ("name_type", "fan_out"), [(np.uint32, 4096), (np.uint32, 3), (np.uint64, 5)]
)
def test_aggregates_match_window_aggregation_for_any_fan_out(spark, name_type, fan_out):
    df = spark.range(3000).withColumn(
        "key", when(col("id") % 3 == 1, 0).otherwise(col("id") * 7 % 1100)
    )

    def build_entries(shard):
        hashes = mix64(shard["key"].to_numpy().astype(np.uint64) + 1)
        return ShardEntries(
            hashes, hashes, [np.ones(len(shard)), shard["id"].to_numpy()], shard["id"]
        )

    def finalize(ids, aggregates):
        return pa.table(
            {"id": ids, "count": aggregates[0].astype(np.int64), "least": aggregates[1]}
        )

    spec = AggregationSpec(name_type, [(np.uint8, np.add), (np.int64, np.minimum)])
    schema = "id bigint, count bigint, least bigint"
    result = aggregate_across_shards(
        df, ["id"], 20 * SHARD_BYTES, spec, build_entries, finalize, schema, fan_out
    )

    key_by_id = dict(collect_rows(df))
    counts = Counter(key_by_id.values())
    min_ids = {key: row_id for row_id, key in sorted(key_by_id.items(), reverse=True)}
    assert counts[0] > 255
    assert_same_rows(
        result,
        [
            (row_id, min(counts[key], 255), min_ids[key])
            for row_id, key in key_by_id.items()
        ],
    )
    plan = get_final_plan(result).partition("Initial Plan")[0]
    assert "ReusedExchange" in plan and "hashpartitioning" not in plan
