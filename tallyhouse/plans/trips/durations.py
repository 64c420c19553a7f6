"""Predict delivery durations from features available at dispatch."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    percentile_approx,
)

from tallyhouse.functions.measures import finite_or_null, zero_if_null
from tallyhouse.functions.times import HOUR, elapsed, hour_of_day
from tallyhouse.operators.conversion import with_pushdown_barrier
from tallyhouse.operators.evaluation import compute_regression_metrics
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.learning import (
    HOLDOUT_START,
    ModelOutputs,
    fit_linear_regression,
    is_on_or_after,
    one_hot,
    aggregate_into_bins,
)
from tallyhouse.plans.trips.job import IN_TRANSIT, filter_completed
from tallyhouse.sources.scratch import materialize

# Linear spline knots, in km: the distances at which the regression slope can change.
_DISTANCE_KNOTS = (2, 5, 12, 30)
# Training trips are binned together if they share a dispatch hour and their distances are within about 2%.
_BIN_WIDTHS = {"log_km": 0.02, "hour": 1}
# Shrinkage prior: a partner with this many trips has its observed offset shrunk by half.
_PARTNER_PRIOR_TRIPS = 5


class DurationModel(NamedTuple):
    """Regression of log duration on distance and dispatch hour, with a per-partner offset (``shift``)."""

    log_hours: Column
    shifts: DataFrame

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_hours`` from distance, partner and dispatch time. Unseen partners get a zero offset."""
        joined = lookup_join(_add_features(trips), self.shifts, "partner", "left")
        return joined.select(
            *trips.columns,
            exp(self.log_hours + zero_if_null("shift")).alias("predicted_hours")
        )


def fit_duration_model(trips: DataFrame) -> DurationModel:
    """Fit the duration model on completed trips. The input must include the trip metric columns.

    Log duration is regressed on distance and dispatch hour, and each partner's offset is its median residual,
    shrunk towards zero. The log transform and median keep outliers, such as rare breakdowns, from inflating every
    prediction.
    """
    training = _add_features(_filter_trainable_trips(trips))
    label = log("trip_hours")
    hinge_features = [
        greatest(col("log_km") - log1p(lit(km)), lit(0.0)) for km in _DISTANCE_KNOTS
    ]
    features = [col("log_km"), *hinge_features, *one_hot("hour", range(24))]
    log_hours = fit_linear_regression(
        aggregate_into_bins(training, _BIN_WIDTHS, label),
        features,
        col("label"),
        col("weight"),
    )

    shrinkage_factor = count("*") / (count("*") + _PARTNER_PRIOR_TRIPS)
    residuals = with_pushdown_barrier(
        training.withColumn("error", label - log_hours), "error"
    )
    shifts = residuals.groupBy("partner").agg(
        (percentile_approx("error", 0.5) * shrinkage_factor).alias("shift")
    )
    return DurationModel(log_hours, materialize(shifts))


def predict_durations(
    trips: DataFrame, holdout_start: date = HOLDOUT_START
) -> ModelOutputs:
    """Score completed trips with ``predicted_hours``, training only on those dispatched before ``holdout_start``.

    The input must include the trip metric columns.
    """
    dataset = _filter_trainable_trips(trips).withColumn(
        "is_holdout", is_on_or_after("dispatch_ts", holdout_start)
    )
    training = dataset.filter(~col("is_holdout"))
    predictions = fit_duration_model(training).predict(dataset)
    scores = predictions.select(
        "trip_id", "trip_hours", "is_holdout", "predicted_hours"
    )
    mean_duration = training.agg(avg("trip_hours")).scalar()
    metrics = compute_regression_metrics(
        scores.filter("is_holdout"),
        "trip_hours",
        "predicted_hours",
        baseline=mean_duration,
    )
    return ModelOutputs(scores, metrics)


def forecast_open_trips(trips: DataFrame) -> DataFrame:
    """Compare ``predicted_hours`` with ``promised_hours`` for in-transit trips.

    ``is_at_risk`` is true if the predicted duration exceeds the promised duration, and null if there is no promised
    time. Trips without a dispatch time or a positive distance can't be forecast and are excluded.
    """
    in_transit = trips.filter(
        (col("status") == IN_TRANSIT)
        & (col("distance_km") > 0)
        & isnotnull("dispatch_ts")
    )
    promised_hours = elapsed("dispatch_ts", "promised_ts", HOUR)
    forecast = fit_duration_model(trips).predict(in_transit)
    return forecast.select(
        "trip_id",
        "partner",
        "dispatch_ts",
        promised_hours.alias("promised_hours"),
        "predicted_hours",
        (col("predicted_hours") > promised_hours).alias("is_at_risk"),
    )


def _filter_trainable_trips(trips: DataFrame) -> DataFrame:
    return filter_completed(trips).filter(
        (col("distance_km") > 0) & (col("trip_hours") > 0)
    )


def _add_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "log_km": zero_if_null(finite_or_null(log1p("distance_km"))),
            "hour": hour_of_day("dispatch_ts"),
        }
    )
