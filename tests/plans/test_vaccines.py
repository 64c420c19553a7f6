from datetime import UTC, date, datetime

from tallyhouse.operators.results import first_or_default
from tallyhouse.plans.vaccines import job, reports
from tallyhouse.sources.literal import create_dataframe
from tests.support import (
    assert_same_rows,
    raw_table,
    collect_rows,
    collect_values,
    write_csv,
)

COLUMNS = (
    "batch_id product_name manufacture_date expiry_date potency_pct release_status"
)
BATCHES = [
    ("B1", " ", "2025-01-31", " 2025-03-01 ", 95.0, "RELEASED"),
    ("B2", "Flu", "2025-06-10", "2025-06-01", 105.0, None),
    ("B3", "Flu", "2025-01-01", "2026-01-01", 105.1, "Released"),
    (None, "Flu", "2025-02-30", "2026-01-01", 100.0, "RELEASED"),
    ("B5", "Flu", "2025-01-01", None, None, "RELEASED"),
    ("B6", "Flu", "2025-01-01", "2026-01-01", float("nan"), "TESTING"),
]


def test_job_end_to_end(spark, tmp_path):
    outputs = job.run(
        spark,
        write_csv(tmp_path / "batches.csv", COLUMNS, BATCHES),
        95,
        105,
        as_of=date(2025, 6, 1),
    )
    actual = collect_rows(
        outputs.stable_batches,
        "batch_id",
        "shelf_life_days",
        "review_date",
        "days_since_manufacture",
    )
    assert actual == [
        ("B1", 29, date(2025, 3, 2), 121),
        ("B2", -9, date(2025, 7, 10), -9),
    ]
    assert first_or_default(outputs.release_ready) == 2


def test_batch_age_uses_current_date_by_default(spark):
    manufacture_date = datetime.now(UTC).date()
    batches = create_dataframe(
        spark,
        [(manufacture_date, manufacture_date)],
        "manufacture_date date, expiry_date date",
    )
    [age] = collect_values(job.add_stability_dates(batches), "days_since_manufacture")
    assert 0 <= age <= (datetime.now(UTC).date() - manufacture_date).days


def test_incomplete_batches_preserve_raw_values_and_list_missing_columns(spark):
    incomplete = reports.find_incomplete_batches(
        raw_table(spark, "vaccine_batches", COLUMNS, BATCHES)
    )
    assert collect_rows(incomplete, "manufacture_date", "missing_columns") == [
        ("2025-02-30", "batch_id,manufacture_date"),
        ("2025-01-01", "expiry_date,potency_pct"),
        ("2025-01-01", "potency_pct"),
    ]


def test_expiry_band_boundaries(spark):
    expiries = [
        ("a", "2025-12-31"),
        ("b", "2026-01-01"),
        ("b", "2026-01-01"),
        ("c", "2026-04-01"),
        ("d", "2026-04-02"),
    ]
    rows = [
        (batch_id, "Flu", "2025-01-01", expiry, 99.0, "RELEASED")
        for batch_id, expiry in expiries
    ]
    summary = reports.summarize_batch_expiry(
        raw_table(spark, "vaccine_batches", COLUMNS, rows), date(2026, 1, 1)
    )
    assert_same_rows(
        summary.select("expiry_band", "batch_count"),
        [("Expired", 1), ("Soon", 2), ("Later", 1)],
    )
