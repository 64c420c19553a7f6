from datetime import datetime

from tallyhouse.operators.results import first_or_default
from tallyhouse.plans.swaps import job
from tests.support import assert_same_rows, write_csv

HEADER = "battery_type swap_date energy_kwh"


def test_job(spark, tmp_path):
    rows = [
        ("NMC", "2025-01-31", 4),
        ("NMC", "2025-01-01", 0),
        ("LFP", "2025-02-01", 1.5),
        ("LFP", "someday", 2.5),
        ("LFP", "2025-02-02", -1),
        ("", "2025-02-02", 99),
    ]
    outputs = job.run(spark, write_csv(tmp_path / "swaps.csv", HEADER, rows))
    expected_monthly = [
        ("NMC", datetime(2025, 1, 1), 4.0),
        ("LFP", datetime(2025, 2, 1), 1.5),
        ("LFP", None, 2.5),
    ]
    assert_same_rows(outputs.monthly_energy, expected_monthly)
    assert first_or_default(outputs.top_battery) == ("LFP", 4.0)


def test_top_battery_type_is_empty_without_valid_swaps(spark, tmp_path):
    outputs = job.run(
        spark, write_csv(tmp_path / "swaps.csv", HEADER, [("LFP", "2025-01-01", "")])
    )
    assert first_or_default(outputs.top_battery) == ("", 0.0)


def test_swap_date_accepts_timestamps(spark, tmp_path):
    outputs = job.run(
        spark,
        write_csv(tmp_path / "a.csv", HEADER, [("A", "2025-01-31 23:59:59", 2.0)]),
    )
    assert_same_rows(outputs.monthly_energy, [("A", datetime(2025, 1, 1), 2.0)])
