from datetime import date

from tallyhouse.plans.irrigation import job
from tests.support import assert_same_rows, collect_rows, write_csv

HEADER = "crop_type irrigation_date liters_used"
MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


def test_job(spark, tmp_path):
    rows = [
        ("Rice", "2025-05-31", 10),
        ("Rice", "2025-05-01", 20),
        ("", "2025-05-02", 30),
        ("Rice", "", 5),
        ("Corn", "2025-06-01", 0),
        ("Corn", "2025-06-01", -9),
    ]
    outputs = job.run(spark, write_csv(tmp_path / "waterings.csv", HEADER, rows))
    expected_monthly = [
        ("Rice", MAY, 30.0),
        (None, MAY, 30.0),
        ("Rice", None, 5.0),
        ("Corn", JUNE, 0.0),
    ]
    assert_same_rows(outputs.monthly_water, expected_monthly)
    assert_same_rows(
        outputs.monthly_top_crops, [(MAY, None, 30.0, 50.0), (JUNE, "Corn", 0.0, 0.0)]
    )
    assert collect_rows(outputs.top_crop) == [("Rice", 35.0)]


def test_empty_input_returns_no_top_crop(spark, tmp_path):
    assert (
        collect_rows(
            job.run(spark, write_csv(tmp_path / "waterings.csv", HEADER, [])).top_crop
        )
        == []
    )


def test_irrigation_date_accepts_timestamps(spark, tmp_path):
    outputs = job.run(
        spark,
        write_csv(tmp_path / "a.csv", HEADER, [("Rice", "2025-02-01T06:00", 5.0)]),
    )
    assert_same_rows(outputs.monthly_water, [("Rice", date(2025, 2, 1), 5.0)])
