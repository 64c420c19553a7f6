"""Campaign reports over the raw ``ad_impressions`` and ``ad_campaigns`` tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.learning import HOLDOUT_START
from tallyhouse.plans.ads import daily_report, job, reports
from tallyhouse.plans.ads.click_model import predict_clicks
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import read_table


def _read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_impressions")


def _read_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_campaigns")


def ad_engagement_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watch percentage and engagement band of each impression with a known campaign."""
    enriched = job.join_campaign_metadata(
        _read_impressions(spark, data_dir), _read_campaigns(spark, data_dir)
    )
    engagement = job.add_engagement_metrics(enriched)
    return engagement.select(
        "impression_id", "campaign_id", "campaign_name", "watch_pct", "engagement_band"
    )


def ad_campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered impression, spend and click totals per campaign."""
    return job.summarise_campaigns(
        _read_impressions(spark, data_dir), _read_campaigns(spark, data_dir)
    )


def ad_band_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click-through rate and cost per click by campaign and engagement band."""
    return reports.compute_band_click_rates(
        _read_impressions(spark, data_dir), _read_campaigns(spark, data_dir)
    )


def ad_resent_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impressions, spend and clicks that duplicate rows add to each campaign's summary."""
    return reports.compute_duplicate_billing(
        _read_impressions(spark, data_dir), _read_campaigns(spark, data_dir)
    )


def approx_heavy_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated counts for campaigns with at least 0.5% of all ad traffic."""
    return reports.find_high_traffic_campaigns(_read_impressions(spark, data_dir))


def ad_daily_report_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the full daily campaign report, refresh its latest day, and return the stored result.

    Without a ``folder``, the report goes to scratch storage that lasts until the application exits.
    """
    folder = folder or new_scratch_path(spark, "daily-report")
    impressions = _read_impressions(spark, data_dir)
    daily_report.write_report(impressions, folder)
    daily_report.refresh_days(
        impressions, folder, [daily_report.get_latest_report_date(spark, folder)]
    )
    return daily_report.read_report(spark, folder)


def ad_click_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict click probabilities for delivered impressions, training on those before the holdout."""
    return predict_clicks(_read_impressions(spark, data_dir), holdout_start).scores


def ad_click_model_quality(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Evaluate the click model on the holdout set."""
    return predict_clicks(_read_impressions(spark, data_dir), holdout_start).quality
