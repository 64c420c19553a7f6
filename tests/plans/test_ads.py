from datetime import date, datetime

import pytest
from pyspark.sql.functions import coalesce, col, translate, when

from tallyhouse.operators.learning import HOLDOUT_START, is_on_or_after
from tallyhouse.plans.ads import daily_report, job, queries
from tallyhouse.plans.ads.click_model import predict_clicks
from tallyhouse.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    exact_auc,
    failing_write,
    raw_table,
    collect_rows,
    fetch_sql_rows,
    collect_values,
    write_csv,
)


def test_job(spark, tmp_path):
    rows = [
        ("I1", "C2", 8, 10, 0.1, "Y", "DELIVERED"),
        ("I2", "C2", 4, 10, 0.2, "y", "DELIVERED"),
        ("I3", "C1", 5, 0, 0.3, "", "DELIVERED"),
        ("I4", "C3", "", 10, "", "N", "DELIVERED"),
        ("I5", "C3", 30, 10, 9, "Y", "FAILED"),
        ("I6", "C9", 1, 10, 9, "Y", "DELIVERED"),
    ]
    header = "impression_id campaign_id watched_seconds ad_length_seconds spend_amount clicked delivery_status"
    campaigns = [("C1", "Fall"), ("C2", "Fall"), ("C3", "")]
    outputs = job.run(
        spark,
        write_csv(tmp_path / "impressions.csv", header, rows),
        write_csv(tmp_path / "campaigns.csv", "campaign_id campaign_name", campaigns),
        campaign_count=2,
    )
    expected_bands = [
        (80, "High"),
        (40, "Medium"),
        (0, "Low"),
        (None, "Low"),
        (300, "High"),
    ]
    assert (
        collect_rows(outputs.engagement, "watch_pct", "engagement_band")
        == expected_bands
    )
    expected_summary = [
        ("C1", "Fall", 1, 0.3, 0),
        ("C2", "Fall", 2, 0.3, 1),
        ("C3", None, 1, None, 0),
    ]
    assert_same_rows(outputs.campaign_summary, expected_summary)
    assert_same_rows(
        job.campaign_performance_summary(outputs.engagement), expected_summary
    )
    assert collect_values(outputs.top_campaigns, "campaign_id") == ["C1", "C2"]


def test_malformed_numeric_campaign_id_does_not_fail_job(spark, tmp_path):
    header = "impression_id campaign_id watched_seconds ad_length_seconds spend_amount clicked delivery_status"
    rows = [
        (i, campaign_id, 1, 2, 0.5, "N", "DELIVERED")
        for i, campaign_id in enumerate([7, "n/a", 2**40])
    ]
    campaigns_path = write_csv(
        tmp_path / "campaigns.csv", "campaign_id campaign_name", [(7, "Fall")]
    )
    outputs = job.run(
        spark, write_csv(tmp_path / "impressions.csv", header, rows), campaigns_path
    )
    assert collect_rows(outputs.campaign_summary) == [(7, "Fall", 1, 0.5, 0)]


def make_impressions(spark, *days):
    rows = [
        (i, day and datetime(2025, 1, day, 23, 59, 59)) for i, day in enumerate(days)
    ]
    return raw_table(
        spark,
        "ad_impressions",
        "impression_id impression_ts",
        rows * 2,
        delivery_status="DELIVERED",
    )


def read_stored_counts(spark, folder):
    rows = collect_rows(
        daily_report.read_report(spark, str(folder)), "report_date", "impression_count"
    )
    return sorted(
        (report_date.day if report_date else 0, count) for report_date, count in rows
    )


def test_refresh_replaces_only_requested_date_partitions(spark, tmp_path, at_scale):
    daily_report.write_report(make_impressions(spark, None, 1, 2, 3), str(tmp_path))
    untouched_files = sorted(tmp_path.glob("days/*/report_date=2025-01-02/*"))
    assert daily_report.get_latest_report_date(spark, str(tmp_path)) == date(2025, 1, 3)

    corrected_df = make_impressions(spark, None, None, 1, 1, 2, 2, 4)
    for _ in range(2):
        daily_report.refresh_days(
            corrected_df,
            str(tmp_path),
            [None, *(date(2025, 1, day) for day in (1, 3, 4))],
        )
        assert read_stored_counts(spark, tmp_path) == [(0, 2), (1, 2), (2, 1), (4, 1)]
    assert untouched_files and untouched_files == sorted(
        tmp_path.glob("days/*/report_date=2025-01-02/*")
    )
    [superseded_revision] = daily_report.list_superseded_revisions(spark, str(tmp_path))
    assert not any(
        superseded_revision in file
        for file in daily_report.read_report(spark, str(tmp_path)).inputFiles()
    )


def test_failed_refresh_leaves_report_unchanged(spark, tmp_path):
    daily_report.write_report(make_impressions(spark, 1), str(tmp_path))
    with failing_write(after=0), pytest.raises(OSError):
        daily_report.refresh_days(
            make_impressions(spark, 1, 1), str(tmp_path), [date(2025, 1, 1)]
        )
    assert read_stored_counts(spark, tmp_path) == [(1, 1)]


def test_heavy_hitter_campaigns_match_exact_counts_within_tolerance(spark, rough_dir):
    exact_counts = dict(
        fetch_sql_rows(
            rough_dir,
            "SELECT campaign_id, count(campaign_id) FROM ad_impressions GROUP BY 1",
        )
    )
    total = sum(exact_counts.values())
    actual = collect_rows(queries.approx_heavy_campaigns(spark, rough_dir))
    assert {
        campaign_id
        for campaign_id, count in exact_counts.items()
        if count >= 0.005 * total
    } <= {row[0] for row in actual}
    for campaign_id, estimate, reported_total in actual:
        assert exact_counts[campaign_id] >= 0.004 * total
        assert abs(estimate - exact_counts[campaign_id]) <= 0.001 * total
        assert reported_total == total


def test_click_model_meets_auc_and_calibration_targets_on_holdout(spark, small_dir):
    outputs = predict_clicks(read_table(spark, small_dir, "ad_impressions"))
    holdout = collect_rows(
        outputs.scores.filter("is_holdout").select(
            col("clicked") == "Y", "click_probability"
        )
    )
    assert exact_auc(holdout) >= 0.72
    assert sum(score for _, score in holdout) == pytest.approx(
        sum(label for label, _ in holdout), rel=0.2
    )
    assert collect_values(outputs.quality, "roc_auc") == [
        pytest.approx(exact_auc(holdout), abs=0.001)
    ]


def test_click_model_scores_all_eligible_impressions_without_holdout_leakage(
    spark, rough_dir, at_scale
):
    impressions = read_table(spark, rough_dir, "ad_impressions")
    flipped_label = when(
        is_on_or_after("impression_ts", HOLDOUT_START), translate("clicked", "YN", "NY")
    )
    scores, scores_after_flip = (
        dict(
            collect_rows(
                predict_clicks(df).scores, "impression_id", "click_probability"
            )
        )
        for df in (
            impressions,
            impressions.withColumn("clicked", coalesce(flipped_label, "clicked")),
        )
    )
    eligible_ids_sql = "SELECT impression_id FROM ad_impressions WHERE delivery_status = 'DELIVERED' AND clicked IN ('Y', 'N')"
    assert set(scores) == {
        impression_id
        for (impression_id,) in fetch_sql_rows(rough_dir, eligible_ids_sql)
    }
    assert all(0 < score < 1 for score in scores.values())
    assert scores_after_flip == scores
