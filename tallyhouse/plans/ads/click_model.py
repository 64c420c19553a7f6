"""Train a click probability model for delivered ad impressions."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tallyhouse.functions.measures import zero_if_null
from tallyhouse.functions.times import hour_of_day
from tallyhouse.operators.evaluation import compute_classification_metrics
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.learning import (
    HOLDOUT_START,
    ModelOutputs,
    fit_logistic_regression,
    is_on_or_after,
    one_hot,
    sigmoid,
)
from tallyhouse.plans.ads.job import CLICKED, NOT_CLICKED, deduplicate_delivered
from tallyhouse.sources.scratch import materialize

# Bucket the watch ratio into tenths, plus one bucket for complete views, and the hour into dayparts.
_WATCH_STEPS = 10
_HOURS_PER_DAY_PART = 3
# Prior variance of the per-campaign log-odds offsets.
_CAMPAIGN_VARIANCE = 0.2

_CONTEXT_FEATURES = ("watch_step", "day_part")


class ClickModel(NamedTuple):
    """Click log odds by watch ratio and time of day, with a per-campaign offset (``shift``)."""

    log_odds: Column
    shifts: DataFrame

    def predict(self, impressions: DataFrame) -> DataFrame:
        """Add ``click_probability`` to impressions prepared by ``add_context_features``."""
        with_offsets = lookup_join(impressions, self.shifts, "campaign_id", "left")
        probability = sigmoid(self.log_odds + zero_if_null("shift"))
        return with_offsets.select(
            *impressions.columns, probability.alias("click_probability")
        )


def add_context_features(impressions: DataFrame) -> DataFrame:
    """Add the model's non-campaign features, ``watch_step`` and ``day_part``."""
    day_part = (hour_of_day("impression_ts") / _HOURS_PER_DAY_PART).cast("int")
    return impressions.withColumns({"watch_step": _watch_step(), "day_part": day_part})


def fit_click_model(train_df: DataFrame) -> ClickModel:
    """Fit the model on labelled impressions with context features. Only counts are used, so the input is read once.

    A logistic regression is fitted on watch ratio and time of day. Each campaign then gets a log-odds offset
    based on its residual clicks. Offsets shrink towards zero for campaigns with few impressions, and are zero
    for unseen campaigns.
    """
    aggregates = count("*").alias("shown"), count_if(col("clicked") == CLICKED).alias(
        "clicks"
    )
    counts = materialize(
        train_df.groupBy("campaign_id", *_CONTEXT_FEATURES).agg(*aggregates)
    )
    per_context = counts.groupBy(*_CONTEXT_FEATURES).agg(
        F.sum("shown").alias("shown"), F.sum("clicks").alias("clicks")
    )
    features = one_hot("watch_step", range(_WATCH_STEPS + 1)) + one_hot(
        "day_part", range(24 // _HOURS_PER_DAY_PART)
    )
    log_odds = fit_logistic_regression(
        per_context, features, col("clicks") / col("shown"), weight=col("shown")
    )
    return ClickModel(
        log_odds, materialize(_estimate_campaign_offsets(counts, sigmoid(log_odds)))
    )


def predict_clicks(
    impressions: DataFrame, holdout_start: date = HOLDOUT_START
) -> ModelOutputs:
    """Score all labelled, delivered impressions with a model trained only on those before the holdout."""
    labelled = impressions.filter(col("clicked").isin(CLICKED, NOT_CLICKED))
    with_features = add_context_features(labelled).withColumn(
        "is_holdout", is_on_or_after("impression_ts", holdout_start)
    )
    examples = materialize(
        deduplicate_delivered(
            with_features, "clicked", "is_holdout", "campaign_id", *_CONTEXT_FEATURES
        )
    )
    scores = (
        fit_click_model(examples.filter(~col("is_holdout")))
        .predict(examples)
        .drop("campaign_id", *_CONTEXT_FEATURES)
    )
    metrics = compute_classification_metrics(
        scores.filter("is_holdout"), col("clicked") == CLICKED, "click_probability"
    )
    return ModelOutputs(scores, metrics)


def _watch_step() -> Column:
    """Return the watch ratio bucket, or null if the durations are missing or invalid."""
    watched_seconds = col("watched_seconds")
    ad_length = col("ad_length_seconds")
    watch_ratio = when(ad_length > 0, watched_seconds / ad_length)
    return when(watch_ratio.between(0, 1), (watch_ratio * _WATCH_STEPS).cast("int"))


def _estimate_campaign_offsets(counts: DataFrame, expected_rate: Column) -> DataFrame:
    """Approximate the MAP estimate of each campaign's offset (``shift``) with one Newton step from 0."""
    impression_count = col("shown")
    rate = col("rate")
    residual = F.sum(col("clicks") - impression_count * rate)
    precision = F.sum(impression_count * rate * (1 - rate)) + 1 / _CAMPAIGN_VARIANCE
    per_campaign = counts.withColumn("rate", expected_rate).groupBy("campaign_id")
    return per_campaign.agg(F.round(residual / precision, 6).alias("shift"))
