"""Test that streaming results match a batch job over the same input after stops, failures and restarts."""

import math
import shutil
from collections.abc import Callable
from datetime import datetime
from pathlib import Path
from types import ModuleType
from typing import NamedTuple
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count, date_trunc, expr

from tallyhouse.operators.conversion import convert_columns
from tallyhouse.plans.ads import job as ads
from tallyhouse.plans.settlements.job import SETTLEMENT_TYPES
from tallyhouse.plans.settlements.ledger import current_states
from tallyhouse.plans.trips import job as trips
from tallyhouse.plans.vitals import job as vitals
from tallyhouse.sources.tables import read_table, stream_table
from tallyhouse.streaming import (
    campaign_totals,
    delay_alerts,
    merchant_balances,
    team_alerts,
    vitals_board,
)
from tests.support import assert_same_rows, failing_write, raw_table


def newest_readings(readings):
    latest = vitals.latest_reading_per_patient(
        vitals.classify_raw_readings(readings)
    ).filter("patient_id IS NOT NULL")
    return latest.select("patient_id", *latest.drop("patient_id").columns)


def paired_alerts(readings, patients):
    joined = vitals.classify_raw_readings(readings).join(patients, "patient_id")
    return (
        joined.filter("alert_level != 'Normal' AND reading_ts IS NOT NULL")
        .groupBy("care_team", date_trunc("hour", "reading_ts"))
        .agg(
            expr("count_if(alert_level = 'Critical')"),
            expr("count_if(alert_level = 'Warning')"),
        )
    )


def balances(settlements):
    def sum_net_amount(status):
        return expr(
            f"round(nvl(sum(gross_amount - fee_amount) FILTER (WHERE settlement_status = '{status}'), 0), 2)"
        )

    current = current_states(convert_columns(settlements, SETTLEMENT_TYPES)).filter(
        "merchant_id IS NOT NULL"
    )
    return current.groupBy("merchant_id").agg(
        count("*"), sum_net_amount("SUCCESS"), sum_net_amount("PENDING")
    )


def totals_without_copies(impressions, campaigns):
    return ads.campaign_performance_summary(
        impressions.distinct().join(campaigns, "campaign_id")
    )


def late_trips(all_trips):
    delayed = trips.compute_trip_metrics(all_trips).filter(
        "delay_hours > 0.5 AND distance_km >= 5"
    )
    return delayed.select(
        "trip_id", "partner", "actual_ts", "delay_reason", "distance_km", "delay_hours"
    )


class StreamCase(NamedTuple):
    stream: ModuleType
    tables: list[str]
    in_batch: Callable


CASES = {
    "vitals_board": StreamCase(vitals_board, ["vital_observations"], newest_readings),
    "team_alerts": StreamCase(
        team_alerts, ["vital_observations", "patients"], paired_alerts
    ),
    "merchant_balances": StreamCase(merchant_balances, ["settlements"], balances),
    "campaign_totals": StreamCase(
        campaign_totals, ["ad_impressions", "ad_campaigns"], totals_without_copies
    ),
    "delay_alerts": StreamCase(delay_alerts, ["delivery_trips"], late_trips),
}


@pytest.mark.parametrize("case", CASES.values(), ids=CASES)
def test_output_is_exactly_once_after_restart_and_replay(
    spark, rough_dir, tmp_path, case
):
    source_df, *static_dfs = tables = [
        read_table(spark, rough_dir, name) for name in case.tables
    ]
    part_files = sorted(Path(rough_dir, f"{case.tables[0]}.parquet").iterdir())
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "stream"
    input_dir.mkdir()

    def ingest_files(files):
        for file in files:
            (input_dir / file.name).write_bytes(file.read_bytes())
        stream_df = stream_table(
            spark, str(input_dir), case.tables[0], files_per_batch=2
        )
        case.stream.start(stream_df, *static_dfs, str(output_dir)).awaitTermination()

    ingest_files(part_files[:3])
    initial_df = spark.read.schema(source_df.schema).parquet(str(input_dir))
    assert_same_rows(
        case.stream.read(spark, str(output_dir)), case.in_batch(initial_df, *static_dfs)
    )

    # Simulate a crash after the second micro-batch is written but before it is committed to the checkpoint.
    for commit_file in ("1", ".1.crc"):
        (output_dir / "checkpoint" / "commits" / commit_file).unlink()
    ingest_files(part_files[3:])
    assert_same_rows(case.stream.read(spark, str(output_dir)), case.in_batch(*tables))


def test_balances_reflect_status_changes_after_failure_between_writes(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "stream")
    input_dir.mkdir()

    def write_input_file(name, rows):
        columns = (
            "settlement_id merchant_id settlement_ts gross_amount settlement_status"
        )
        pq.write_table(
            raw_table(spark, "settlements", columns, rows, fee_amount=0.1).toArrow(),
            input_dir / name,
        )

    def run_stream():
        merchant_balances.start(
            stream_table(spark, str(input_dir), "settlements"), output_dir
        ).awaitTermination()
        return merchant_balances.read(spark, output_dir)

    day1 = "2025-01-01"
    day2 = "2025-01-02"
    day3 = "2025-01-03"
    write_input_file(
        "1",
        [
            ("1", "a", day2, 1e9, "SUCCESS"),
            ("2", "a", day2, 2.1, "PENDING"),
            ("3", "b", day2, 3.1, "SUCCESS"),
        ],
    )
    assert_same_rows(run_stream(), [("a", 2, 999_999_999.9, 2.0), ("b", 1, 3.0, 0.0)])

    write_input_file(
        "2",
        [
            ("1", "a", day3, 1e9, "REVERSED"),
            ("2", "a", day1, 9.0, "FAILED"),
            ("3", "c", day3, 3.1, "SUCCESS"),
        ],
    )
    with failing_write(after=1), pytest.raises(StreamingQueryException):
        run_stream()
    assert_same_rows(run_stream(), [("a", 2, 0.0, 2.0), ("c", 1, 3.0, 0.0)])


def test_running_stream_uses_rocksdb_state_store_without_changing_session_config(
    spark, rough_dir, tmp_path
):
    impressions = stream_table(
        spark, f"{rough_dir}/ad_impressions.parquet", "ad_impressions"
    )
    campaigns = read_table(spark, rough_dir, "ad_campaigns")
    query = campaign_totals.start(
        impressions, campaigns, str(tmp_path), interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert (
            "rocksdbSstFileSize"
            in query.recentProgress[0].stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_impressions_are_deduplicated_before_shuffle_and_billed_once(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "stream")
    billable_fields = {
        "campaign_id": 1,
        "spend_amount": 0.5,
        "clicked": "Y",
        "delivery_status": "DELIVERED",
    }
    for name, ids in (("Spring", [1] * 2_000 + [2]), ("Renamed", [1] * 2_000 + [3])):
        impressions = raw_table(
            spark, "ad_impressions", "impression_id", zip(ids), **billable_fields
        )
        impressions.write.parquet(input_dir, mode="append")
        campaigns = raw_table(
            spark, "ad_campaigns", "campaign_id campaign_name", [(1, name)]
        )
        query = campaign_totals.start(
            stream_table(spark, input_dir, "ad_impressions"), campaigns, output_dir
        )
        query.awaitTermination()
        assert (
            query.lastProgress.stateOperators[0].customMetrics["rocksdbGetCount"] < 100
        )
    assert_same_rows(
        campaign_totals.read(spark, output_dir), [(1, "Renamed", 3, 1.5, 3)]
    )


def run_stream_on_batches(spark, stream, table, columns, batches, folder, *static_dfs):
    """Write one file per batch to ``folder/inbox``, process each as a micro-batch, and return the stream's output."""
    input_dir = folder / "inbox"
    input_dir.mkdir(parents=True, exist_ok=True)
    for rows in batches:
        pq.write_table(
            raw_table(spark, table, columns, rows).toArrow(),
            input_dir / f"{len(list(input_dir.iterdir()))}",
        )
    stream.start(
        stream_table(spark, str(input_dir), table, files_per_batch=1),
        *static_dfs,
        f"{folder}/out",
    ).awaitTermination()
    return stream.read(spark, f"{folder}/out")


@pytest.mark.parametrize(
    ("stream", "table"),
    [(vitals_board, "vital_observations"), (delay_alerts, "delivery_trips")],
)
def test_restart_rejects_missing_or_mismatched_checkpoint(
    spark, tmp_path, stream, table
):
    run_stream_on_batches(spark, stream, table, "", [[()]] * 2, tmp_path / "other")
    run_stream_on_batches(spark, stream, table, "", [[()]], tmp_path / "own")
    shutil.copytree(tmp_path / "own", tmp_path / "backup")
    run_stream_on_batches(spark, stream, table, "", [[()]], tmp_path / "own")
    (tmp_path / "empty/out/checkpoint").mkdir(parents=True)

    expected_errors = {
        ("own", "empty"): "has no checkpoint",
        ("own", "other"): "another checkpoint",
        ("own", "backup"): "checkpoint only batch 0",
        ("backup", "own"): "checkpoint already batch 1",
        ("empty", "own"): "checkpoint already batch 1",
    }
    for (output, checkpoint), message in expected_errors.items():
        mismatched_dir = tmp_path / f"{output}-{checkpoint}"
        shutil.copytree(
            tmp_path / output / "out",
            mismatched_dir,
            ignore=shutil.ignore_patterns("checkpoint"),
        )
        shutil.copytree(
            tmp_path / checkpoint / "out/checkpoint", mismatched_dir / "checkpoint"
        )
        with pytest.raises(RuntimeError, match=message):
            stream.start(
                stream_table(spark, f"{tmp_path}/own/inbox", table), str(mismatched_dir)
            )


def test_decimal_overflow_and_non_finite_amounts_are_posted_and_reversed_exactly(
    spark, tmp_path
):
    def post_settlements(day, status, amounts):
        rows = [
            (key, key[0], day, amount, 0.0, status) for key, amount in amounts.items()
        ]
        columns = "settlement_id merchant_id settlement_ts gross_amount fee_amount settlement_status"
        return run_stream_on_batches(
            spark, merchant_balances, "settlements", columns, [rows], tmp_path
        )

    out_of_range = {"a1": 1e20, "a2": 1e20, "b1": math.inf, "c1": math.nan}
    posted_balances = post_settlements(
        "2025-01-01", "SUCCESS", out_of_range | {"a3": 0.25, "c2": 2.5}
    )
    assert_same_rows(
        posted_balances,
        [("a", 3, 2e20, 0.0), ("b", 1, math.inf, 0.0), ("c", 2, math.nan, 0.0)],
    )
    assert_same_rows(
        post_settlements("2025-01-02", "REVERSED", out_of_range),
        [("a", 3, 0.25, 0.0), ("b", 1, 0.0, 0.0), ("c", 2, 2.5, 0.0)],
    )


READINGS = [
    [
        ("P", "2025-01-01 10:30:00", "185"),
        ("Q", "2025-01-01 10:59:59", "150"),
        (None, "2025-01-01 10:00:00", "190"),
    ],
    [
        ("P", "2025-01-01 09:00:00", "140"),
        ("Q", "2025-01-01 11:00:00", "120"),
        ("R", "n/a", "200"),
    ],
]


def test_late_arriving_reading_does_not_overwrite_newer_reading(spark, tmp_path):
    board = run_stream_on_batches(
        spark,
        vitals_board,
        "vital_observations",
        "patient_id reading_ts systolic",
        READINGS,
        tmp_path,
    )
    expected = [("P", 185, "Critical"), ("Q", 120, "Normal"), ("R", 200, "Critical")]
    assert_same_rows(board.select("patient_id", "systolic", "alert_level"), expected)


def test_late_alerts_count_in_event_time_hour_and_patients_are_grouped_once(
    spark, at_scale, tmp_path
):
    patients = raw_table(
        spark,
        "patients",
        "patient_id care_team",
        [("P", "Red"), ("Q", "Red"), ("Q", "Red"), ("R", "Red")],
    )
    with mock.patch.object(
        vitals, "team_members", wraps=vitals.team_members
    ) as team_members_spy:
        alerts = run_stream_on_batches(
            spark,
            team_alerts,
            "vital_observations",
            "patient_id reading_ts systolic",
            READINGS,
            tmp_path,
            patients,
        )
    assert_same_rows(
        alerts,
        [
            ("Red", datetime(2025, 1, 1, 9), 0, 1),
            ("Red", datetime(2025, 1, 1, 10), 1, 2),
        ],
    )
    assert team_members_spy.call_count == 1


def test_delay_alerts_apply_distance_and_delay_thresholds(spark, tmp_path):
    noon, half_past_noon, one_pm = (
        datetime(2025, 1, 1, *time) for time in ((12, 0), (12, 30), (13, 0))
    )
    batches = [
        [(1, noon, one_pm, 5.0), (2, noon, one_pm, 4.9)],
        [(3, noon, half_past_noon, 9.0), (4, noon, None, 9.0), (1, noon, one_pm, 5.0)],
    ]
    alerts = run_stream_on_batches(
        spark,
        delay_alerts,
        "delivery_trips",
        "trip_id promised_ts actual_ts distance_km",
        batches,
        tmp_path,
    )
    assert_same_rows(alerts.select("trip_id", "delay_hours"), [(1, 1.0), (1, 1.0)])
