from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.operators.learning import HOLDOUT_START, is_on_or_after
from tallyhouse.plans.trips import durations, job, queries, tariffs
from tallyhouse.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    raw_table,
    collect_rows,
    fetch_sql_rows,
    collect_values,
    write_csv,
)


def test_job_end_to_end(spark, tmp_path):
    dispatch_ts = "2025-01-01 08:00:00"
    promised_ts = "2025-01-01T09:00:00"
    rows = [
        (
            "T1",
            "Fast",
            dispatch_ts,
            promised_ts,
            "2025-01-01 10:00:00.9",
            5,
            10,
            "Completed",
            "Rain",
        ),
        (
            "T2",
            "Fast",
            dispatch_ts,
            promised_ts,
            "2025-01-01 09:30:00",
            30,
            "",
            "Completed",
            "Jam",
        ),
        (
            "",
            "Fast",
            dispatch_ts,
            promised_ts,
            "2025-01-01 08:30:00",
            "",
            20,
            "Completed",
            "Rain",
        ),
        ("T4", "", dispatch_ts, promised_ts, "", "", "", "Completed", ""),
        (
            "T5",
            "Slow",
            dispatch_ts,
            promised_ts,
            "2025-01-01 12:00:00",
            4,
            1,
            "Returned",
            "",
        ),
    ]
    header = "trip_id partner dispatch_ts promised_ts actual_ts distance_km fare_amount status delay_reason"
    outputs = job.run(
        spark,
        write_csv(tmp_path / "trips.csv", header, rows),
        delay_threshold=0.5,
        min_distance=5,
    )
    metrics = collect_rows(outputs.trips, "delay_hours", "trip_hours", "avg_speed_kmph")
    assert metrics == [
        (1, 2, 2.5),
        (0.5, 1.5, 20),
        (0, 0.5, None),
        (0, 0, 0),
        (3, 4, 1),
    ]
    assert collect_values(outputs.significant_delays, "trip_id") == ["T1"]
    assert_same_rows(
        outputs.partner_summary, [("Fast", 1.5, 15.0, 2), (None, 0.0, None, 1)]
    )
    assert collect_rows(outputs.worst_reason) == [("Jam", 0.5)]


def test_approx_delay_percentiles_are_within_rank_error_bound(spark, rough_dir):
    delays_sql = """
        SELECT partner, list(hours ORDER BY hours)
        FROM (SELECT *, (floor(epoch(actual_ts)) - floor(epoch(promised_ts))) / 3600 AS hours FROM delivery_trips)
        WHERE status = 'Completed' AND hours > 0 GROUP BY partner
    """
    delays = dict(fetch_sql_rows(rough_dir, delays_sql))
    actual = collect_rows(queries.approx_trip_delay_percentiles(spark, rough_dir))
    assert {row[0]: row[1] for row in actual} == {
        partner: len(hours) for partner, hours in delays.items()
    }
    for partner, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, hours in enumerate(delays[partner], 1)
                if hours == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def test_fit_tariffs_requires_two_distinct_distances(spark):
    rows = [("exact", km, 250.1 + 13.7 * km) for km in (1.1, 20.3, 170.9)]
    rows += [
        ("noisy", km, fare)
        for km, fare in ((1.0, 2.0), (1.0, 4.0), (2.0, 4.0), (2.0, 6.0), (0.0, 9.0))
    ]
    rows += [("flat", 0.1, fare) for fare in (1.0, 2.0, 3.0)]
    trips = raw_table(
        spark,
        "delivery_trips",
        "partner distance_km fare_amount",
        rows,
        status="Completed",
    )
    expected = [
        ("exact", 3, 250.1, 13.7, 0.0),
        ("noisy", 4, 1.0, 2.0, 1.0),
        ("flat", 3, None, None, None),
    ]
    assert_same_rows(tariffs.fit_tariffs(trips), expected)


def test_duration_model_beats_mean_baseline_on_holdout(spark, small_dir):
    outputs = durations.predict_durations(
        job.compute_trip_metrics(read_table(spark, small_dir, "delivery_trips"))
    )
    rows = collect_rows(outputs.scores, "is_holdout", "trip_hours", "predicted_hours")
    train_hours = [hours for is_holdout, hours, _ in rows if not is_holdout]
    holdout = [row[1:] for row in rows if row[0]]
    model_mae = sum(abs(hours - predicted) for hours, predicted in holdout) / len(
        holdout
    )
    baseline_mae = sum(
        abs(hours - sum(train_hours) / len(train_hours)) for hours, _ in holdout
    ) / len(holdout)
    assert model_mae <= 0.6 * baseline_mae
    assert collect_rows(outputs.quality) == [
        pytest.approx((len(holdout), model_mae, baseline_mae))
    ]


def test_duration_model_does_not_leak_holdout_labels(spark, rough_dir, at_scale):
    trips = job.compute_trip_metrics(read_table(spark, rough_dir, "delivery_trips"))
    perturbed_hours = col("trip_hours") * when(
        is_on_or_after("dispatch_ts", HOLDOUT_START), 10
    ).otherwise(1)
    before, after = (
        collect_rows(
            durations.predict_durations(df).scores, "trip_id", "predicted_hours"
        )
        for df in (trips, trips.withColumn("trip_hours", perturbed_hours))
    )
    assert all(predicted > 0 for _, predicted in before)
    assert_same_rows(after, before)


def test_duration_model_predicts_without_training_rows(spark):
    dispatch_ts = datetime(2025, 12, 1)
    constants = {
        "status": "Completed",
        "dispatch_ts": dispatch_ts,
        "actual_ts": dispatch_ts + timedelta(hours=2),
    }
    trips = raw_table(
        spark, "delivery_trips", "distance_km", [(3.0,), (float("inf"),)], **constants
    )
    assert collect_values(
        durations.predict_durations(job.compute_trip_metrics(trips)).scores,
        "predicted_hours",
    ) == [1, 1]


def test_open_trip_forecast_uses_partner_speed(spark):
    start = datetime(2025, 3, 1)
    speeds = {"Fast": 40, "Middling": 20, "Slow": 10}
    completed = [
        (partner, float(km), "Completed", start + timedelta(hours=km / speed), None)
        for partner, speed in speeds.items()
        for km in list(range(10, 50)) * 5
    ]
    promised_ts = start + timedelta(hours=1.5)
    in_transit = [
        (partner, 20.0, "In Transit", None, promised_ts)
        for partner in ("Fast", "Slow", "New")
    ]
    in_transit += [
        (None, 20.0, "In Transit", None, None),
        ("Fast", None, "In Transit", None, promised_ts),
    ]
    columns = "partner distance_km status actual_ts promised_ts"
    trips = job.compute_trip_metrics(
        raw_table(
            spark, "delivery_trips", columns, completed + in_transit, dispatch_ts=start
        )
    )
    forecast = collect_rows(
        durations.forecast_open_trips(trips), "partner", "predicted_hours", "is_at_risk"
    )
    expected = [
        ("Fast", 0.5, False),
        ("Slow", 2.0, True),
        ("New", 1.0, False),
        (None, 1.0, None),
    ]
    assert forecast == [
        (partner, pytest.approx(hours, rel=0.05), at_risk)
        for partner, hours, at_risk in expected
    ]
