from datetime import date
from pathlib import Path

import pytest

from tallyhouse.plans.loans import job, reports
from tallyhouse.sources.csv import CsvFiles
from tests.support import assert_same_rows, collect_rows, collect_values, write_csv

HEADER = "branch category book_id member_id borrow_date return_date"
# Synthetic data: loans with irregular or missing IDs, missing categories, and unparseable or missing dates.
EDGE_CASE_LOANS = [
    ("North", "Art", "007", 1, "2025-01-01 10:00:00", "2025-01-03"),
    ("North", "", "B-1", 2, "2025-01-01", "2025-01-01T09:15"),
    ("North", "", "", "", "2025-01-01", "soon"),
    ("North", "Art", 4, 3, "", "2025-01-03"),
    ("", "", "", "", "", ""),
]
COPIES = 10_000


def bytes_read(spark):
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def test_job(spark, tmp_path):
    rows = [
        ("North", "Poetry", "B1", "M1", "2024-02-28", "2024-03-01"),
        ("North", "Crime", "", "", "2024-02-28", "2024-02-28"),
        ("North", "Poetry", "B3", "M1", "2024-02-28", "2024-02-27"),
        ("North", "Poetry", "B4", "M1", "2024-02-28", ""),
    ]
    outputs = job.run(spark, write_csv(tmp_path / "loans.csv", HEADER, rows))
    assert outputs.valid_loans.columns == [*job.LOAN_COLUMNS, "days"]
    assert collect_values(outputs.valid_loans, "days") == [2, 0]
    assert_same_rows(outputs.popularity, [("Poetry", 1), ("Crime", 1)])
    assert collect_rows(outputs.top_category) == [("Crime", 1)]


def test_empty_input_returns_no_top_category(spark, tmp_path):
    assert (
        collect_rows(
            job.run(spark, write_csv(tmp_path / "loans.csv", HEADER, [])).top_category
        )
        == []
    )


def test_date_columns_accept_timestamps_and_open_loans_are_counted_daily(
    spark, tmp_path
):
    dates = [
        ("2025-01-01 10:00:00", "2025-01-03T09:15"),
        ("2025-01-01T23:30:00-05:00", ""),
        ("2025-01-03", "2025-01-02"),
    ]
    loans = job.load_circulation_data(
        spark,
        write_csv(
            tmp_path / "a.csv", HEADER, [("x", "Art", 1, 2, *pair) for pair in dates]
        ),
    )
    assert collect_values(job.analyse(loans).valid_loans, "days") == [2]
    assert_same_rows(
        reports.compute_daily_circulation(loans),
        [("Art", date(2025, 1, 1), 2, 0, 2), ("Art", date(2025, 1, 3), 0, 1, 1)],
    )


def test_daily_circulation_with_string_ids_scans_input_once(spark, tmp_path):
    path = write_csv(tmp_path / "loans.csv", HEADER, EDGE_CASE_LOANS * COPIES)
    bytes_before = bytes_read(spark)
    loans = job.load_circulation_data(spark, path, id_type="string")
    daily_counts = collect_rows(reports.compute_daily_circulation(loans))
    assert round((bytes_read(spark) - bytes_before) / Path(path).stat().st_size) == 1

    assert loans.columns == list(job.LOAN_COLUMNS)
    jan_1, jan_3 = date(2025, 1, 1), date(2025, 1, 3)
    expected = [
        ("Art", jan_1, COPIES, 0, COPIES),
        ("Art", jan_3, 0, COPIES, 0),
        (None, jan_1, 2 * COPIES, COPIES, COPIES),
    ]
    assert_same_rows(daily_counts, expected)
    assert_same_rows(
        reports.compute_daily_circulation(job.load_circulation_data(spark, path)),
        expected,
    )


def test_daily_circulation_with_string_ids_raises_on_malformed_record(spark, tmp_path):
    path = write_csv(
        tmp_path / "loans.csv", HEADER, [*EDGE_CASE_LOANS, ("North", "Art")]
    )
    with pytest.raises(Exception, match="Damaged CSV record"):
        reports.compute_daily_circulation(
            job.load_circulation_data(spark, path, id_type="string")
        ).collect()


def test_top_category_scans_input_once(spark, tmp_path):
    path = write_csv(tmp_path / "loans.csv", HEADER, EDGE_CASE_LOANS * COPIES)
    bytes_before = bytes_read(spark)
    assert collect_rows(job.run(spark, path).top_category) == [(None, COPIES)]
    assert round((bytes_read(spark) - bytes_before) / Path(path).stat().st_size) == 1


@pytest.mark.parametrize(
    ("known", "id_types"),
    [
        ({}, ["string", "bigint"]),
        ({"parse_once": True}, ["string", "bigint"]),
        ({"types": {"book_id": "int", "MEMBER_ID": "string"}}, ["int", "string"]),
    ],
)
def test_valid_loan_id_types_are_declared_or_inferred_from_all_loans(
    spark, tmp_path, known, id_types
):
    # Synthetic data: the only non-numeric ID belongs to an open loan.
    returned_loans = [
        ("North", "Art", *ids, "2025-01-01", "2025-01-03")
        for ids in [(1, 2), (1, 2), ("", "")]
    ]
    rows = [*returned_loans, ("North", "Art", "B-1", 3, "2025-01-01", "")]
    source = CsvFiles(write_csv(tmp_path / "loans.csv", HEADER, rows), **known)
    outputs = job.run(spark, source)
    assert list(outputs._asdict()) == ["valid_loans", "popularity", "top_category"]
    assert [dtype for _, dtype in outputs.valid_loans.dtypes[:2]] == id_types
    assert_same_rows(
        outputs.valid_loans,
        job.analyse(job.load_circulation_data(spark, source)).valid_loans,
    )
    assert_same_rows(outputs.popularity, [("Art", 3)])


def test_top_category_raises_on_malformed_record(spark, tmp_path):
    path = write_csv(
        tmp_path / "loans.csv", HEADER, [*EDGE_CASE_LOANS, ("North", "Art")]
    )
    with pytest.raises(Exception, match="Damaged CSV record"):
        job.run(spark, path).top_category.collect()
