from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tallyhouse import catalog, cli
from tallyhouse.sources.tables import TABLES
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows, write_csv


@pytest.fixture
def run(spark):
    return lambda *args: cli.execute(
        spark, cli.build_parser().parse_args(map(str, args))
    )


def test_catalog_has_a_job_for_every_domain():
    assert len(catalog.jobs()) == 15


def test_job_writes_all_outputs_and_fails_if_they_exist(spark, run, tmp_path):
    header = (
        "batch_id product_name manufacture_date expiry_date potency_pct release_status"
    )
    batches_path = write_csv(
        tmp_path / "batches.csv",
        header,
        [("7", "Flu", "2025-01-01", "2026-01-01", 80, "RELEASED")],
    )
    options = ["--batches", batches_path, "--low", 50, "--as-of", "2025-01-11"]
    command = ["job", "vaccines", *options, "--output", tmp_path / "out"]
    run(*command, "--column-type", "batch_id=int")
    stable_df = spark.read.parquet(f"{tmp_path}/out/stable_batches")
    assert collect_rows(
        stable_df, "batch_id", "review_date", "days_since_manufacture"
    ) == [(7, date(2025, 1, 31), 10)]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/release_ready")) == [(1,)]
    with pytest.raises(AnalysisException, match="already exists"):
        run(*command)


def test_report_prints_preview_without_output_dir(run, tiny_dir, capsys):
    run("report", "ride_loyal_customers", "--data-dir", tiny_dir, "--loyal-from", 10)
    assert "number_rides" in capsys.readouterr().out


def test_daily_report_updates_and_reads_selected_days(spark, run, tiny_dir, tmp_path):
    run(
        "update",
        "daily_report",
        "--data-dir",
        tiny_dir,
        "--folder",
        tmp_path,
        "--days",
        "2025-06-01",
        "2025-06-02",
    )
    run("read", "daily_report", "--folder", tmp_path, "--output", tmp_path / "out")
    report_dates_df = (
        spark.read.parquet(f"{tmp_path}/out").select("report_date").distinct()
    )
    assert_same_rows(report_dates_df, [(date(2025, 6, 1),), (date(2025, 6, 2),)])


def test_stream_processes_all_available_files(spark, run, rough_dir, tmp_path):
    impressions_path = f"{rough_dir}/ad_impressions.parquet"
    campaigns_path = f"{rough_dir}/ad_campaigns.parquet"
    run(
        "stream",
        "campaign_totals",
        "--impressions",
        impressions_path,
        "--campaigns",
        campaigns_path,
        "--folder",
        tmp_path,
    )
    run("read", "campaign_totals", "--folder", tmp_path, "--output", tmp_path / "out")
    billable_sql = "ad_impressions JOIN ad_campaigns USING (campaign_id) WHERE delivery_status = 'DELIVERED'"
    total_df = spark.read.parquet(f"{tmp_path}/out").selectExpr("sum(impression_count)")
    assert collect_rows(total_df) == fetch_sql_rows(
        rough_dir, f"SELECT count(DISTINCT impression_id) FROM {billable_sql}"
    )


def test_report_applies_custom_targets_to_ingested_csv(spark, run, tmp_path):
    # Synthetic patient record.
    patient_row = (
        "P1",
        "Red",
        "C1",
        "Emergency",
        "2025-01-01 08:00:00",
        "2025-01-01 08:20:00",
        "High",
        "ACTIVE",
    )
    export_path = write_csv(
        tmp_path / "cases.csv", " ".join(TABLES["patients"]), [patient_row]
    )
    command = [
        "update",
        "raw_table",
        "--export",
        export_path,
        "--data-dir",
        tmp_path,
        "--table",
        "patients",
    ]
    run(*command)
    with pytest.raises(AnalysisException, match="already exists"):
        run(*command)
    run(*command, "--append")
    options = [
        "--data-dir",
        tmp_path,
        "--targets",
        "High=15",
        "Low=90",
        "--output",
        tmp_path / "out",
    ]
    run("report", "triage_target_breaches", *options)
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        ("Emergency", "High", 15, 2, 2)
    ]


def test_stream_reads_csv_exports(spark, run, tmp_path):
    for day, status in enumerate(["PENDING", "SUCCESS"], 1):
        rows = [("S1", 'Inn, "Old"', f"2025-01-0{day}", 5.5, 0.5, status)]
        write_csv(
            tmp_path / "inbox" / f"{day}.csv", " ".join(TABLES["settlements"]), rows
        )
    options = ["--settlements", tmp_path / "inbox", "--csv", "--files-per-batch", 1]
    run("stream", "merchant_balances", *options, "--folder", tmp_path)
    run("read", "merchant_balances", "--folder", tmp_path, "--output", tmp_path / "out")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        ('Inn, "Old"', 1, 5.0, 0.0)
    ]


def test_missing_input_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["job", "settlements", "--settlements", "somewhere"])
    assert "--merchants" in capsys.readouterr().err
