import pytest

from tallyhouse.plans.triage import job, reports
from tallyhouse.plans.vitals.job import classify_raw_readings
from tests.support import (
    assert_same_rows,
    raw_table,
    collect_rows,
    collect_values,
    write_csv,
)

# All cases and readings in this file are synthetic test data.
CASES = [
    ("T1", "Burns", "2025-04-01 06:00:00", "2025-04-01 06:20:30", "High", "ACTIVE"),
    ("T2", "Burns", "2025-04-01 06:10:00", "2025-04-01 06:02:00", "Critical", "LEFT"),
    ("T3", "Burns", "2025-04-01T06:10:00", "2025-04-01 07:00:00", "High", "ACTIVE"),
    ("T4", None, "2025-04-01 07:00:00", "2025-04-01 07:10:00", "Critical", "ACTIVE"),
    ("T5", "Eye", "2025-04-01 07:00:00", "2025-04-01 09:00:00", "HIGH", "active"),
    ("T6", "Acute", "2025-04-01 07:00:00", None, "Low", "ACTIVE"),
]


@pytest.fixture
def cases(spark):
    return job.load_inline_triage_data(spark, CASES)


def test_wait_minutes_clamps_negatives_and_is_null_for_invalid_timestamps(cases):
    assert collect_values(job.compute_wait_minutes(cases), "wait_minutes") == [
        20.5,
        0,
        None,
        10,
        120,
        None,
    ]


def test_job_end_to_end(spark, tmp_path):
    outputs = job.run(
        spark, write_csv(tmp_path / "cases.csv", " ".join(job.CASE_COLUMNS), CASES)
    )
    assert collect_values(outputs.urgent_cases, "case_id") == ["T1", "T2", "T4"]
    assert_same_rows(outputs.average_waits, [("Burns", 10.25), (None, 10.0)])
    assert collect_rows(outputs.active_departments) == [(None,), ("Acute",), ("Burns",)]


def test_wait_equal_to_target_is_not_a_breach(cases):
    breaches = reports.count_target_breaches(cases, [("Critical", 10), ("High", 20)])
    expected = [
        ("Burns", "High", 20, 1, 1),
        ("Burns", "Critical", 10, 1, 0),
        (None, "Critical", 10, 1, 0),
    ]
    assert_same_rows(breaches, expected)


def test_patients_stay_queued_across_days_until_doctor_start_time(spark):
    rows = [
        ("2025-04-01 23:00:00", "2025-04-03 08:00:00"),
        ("2025-04-01 23:30:00", "2025-04-02 01:00:00"),
        ("2025-04-03 07:00:00", "2025-04-03 06:00:00"),
        ("2025-04-03 08:00:00", "2025-04-03 09:00:00"),
        ("2025-04-04 08:00:00", "2025-04-04 08:00:00"),
        ("2025-04-05 08:00:00", None),
    ]
    peaks = reports.compute_peak_queue_lengths(
        raw_table(spark, "patients", "arrival_time doctor_start_time", rows)
    )
    assert sorted(
        (day.day, count, peak) for _, day, count, peak in collect_rows(peaks)
    ) == [(1, 2, 2), (3, 2, 1), (4, 1, 0)]


def test_vitals_window_includes_arrival_and_excludes_six_hour_boundary(spark):
    arrivals = [
        ("a", "at arrival"),
        ("a", "at arrival"),
        ("b", "at the end"),
        ("c", "too early"),
        (None, "no id"),
    ]
    cases = raw_table(
        spark,
        "patients",
        "patient_id priority",
        arrivals,
        arrival_time="2025-04-01 10:00:00",
    )
    rows = [
        ("a", "2025-04-01 10:00:00", "190"),
        ("b", "2025-04-01 15:59:59.999", "150"),
        ("b", "2025-04-01 16:00:00", "190"),
        ("c", "2025-04-01 09:59:59", "190"),
        (None, "2025-04-01 11:00:00", "190"),
    ]
    readings = classify_raw_readings(
        raw_table(spark, "vital_observations", "patient_id reading_ts systolic", rows)
    )
    assert_same_rows(
        reports.compare_priorities_with_vitals(cases, readings),
        [
            ("at arrival", "Critical", 2),
            ("at the end", "Warning", 1),
            ("too early", "Unmonitored", 1),
            ("no id", "Unmonitored", 1),
        ],
    )
