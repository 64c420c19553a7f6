from pyspark.sql.functions import format_string

from tallyhouse.operators.narrowing import possible_matches
from tallyhouse.session import changed_settings
from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.scratch import materialize
from tests.support import collect_values


def test_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, at_scale
):
    history = spark.range(300_000, numPartitions=5).select(
        format_string("S%06d", "id").alias("key")
    )
    new_keys = history.filter("key LIKE '%7'").union(
        create_dataframe(spark, [(None,), ("unknown",)], "key string")
    )
    candidates = possible_matches(history, new_keys, "key")
    candidate_keys = collect_values(candidates, "key")
    assert sum(key.endswith("7") for key in candidate_keys) == 30_000
    assert len(candidate_keys) < 30_100
    assert candidates.rdd.getNumPartitions() == 5
    assert possible_matches(history, new_keys.limit(0), "key").isEmpty()


def test_scan_skips_rows_below_min_new_key(spark):
    history = materialize(
        spark.range(400_000, numPartitions=8).select(
            format_string("S%06d", "id").alias("key")
        )
    )
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        candidates = possible_matches(
            history,
            create_dataframe(spark, [("S399990",), ("S400001",)], "key string"),
            "key",
        )
        assert candidates.collect() == [("S399990",)]
    scan = candidates._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 50_000
