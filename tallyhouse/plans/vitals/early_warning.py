"""Predict the short-term risk of a non-Critical patient becoming Critical."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)

from tallyhouse.functions.measures import zero_if_null
from tallyhouse.functions.times import HOUR, elapsed
from tallyhouse.operators.evaluation import compute_classification_metrics
from tallyhouse.operators.learning import (
    HOLDOUT_START,
    ModelOutputs,
    fit_logistic_regression,
    is_on_or_after,
    sigmoid,
    aggregate_into_bins,
)
from tallyhouse.operators.sequences import (
    add_running_aggregates,
    max_before,
    min_after,
    sum_before,
)
from tallyhouse.plans.vitals.job import CRITICAL, filter_timeline_readings
from tallyhouse.sources.scratch import materialize


class _MeasurementSpec(NamedTuple):
    """A measurement's valid range and healthy reference value. Out-of-range values are device faults."""

    least: int
    greatest: int
    healthy: int


_MEASUREMENT_SPECS = {
    "systolic": _MeasurementSpec(40, 300, 120),
    "heart_rate": _MeasurementSpec(20, 300, 75),
}
# A timestamp and a valid value are packed into one integer, with the value in the last three digits.
_VALUE_RANGE = 1_000
# Each patient's baseline is smoothed with a prior of this many healthy readings.
_PRIOR_READINGS = 2
# Bin widths for training: ratios are rounded to the nearest 0.25, pressures and heart rates to the nearest 10.
_SHARE_STEP, _MEASUREMENT_STEP = 0.25, 10


def predict_deterioration(
    classified_readings: DataFrame,
    holdout_start: date = HOLDOUT_START,
    horizon: timedelta = timedelta(hours=2),
) -> ModelOutputs:
    """Score the ``risk`` of becoming Critical within the horizon at each of a patient's non-Critical timestamps.

    Fits a logistic regression on the current measurements, their change from the previous values, the patient's
    baseline, and earlier Critical readings. Training uses only examples whose horizon ends before the
    holdout period, since later labels would leak holdout data.
    """
    horizon_end = timestamp_micros(
        unix_micros("reading_ts") + horizon // timedelta(microseconds=1)
    )
    label_and_split = {
        "turned_critical": coalesce(col("next_critical_ts") <= horizon_end, lit(False)),
        "is_holdout": is_on_or_after("reading_ts", holdout_start),
    }
    history_features = _critical_history_features()
    measurement_features = _measurement_features()
    bin_widths = dict.fromkeys(history_features, _SHARE_STEP) | dict.fromkeys(
        measurement_features, _MEASUREMENT_STEP
    )
    examples = materialize(
        _with_history(_aggregate_by_timestamp(classified_readings))
        .filter(~col("is_critical"))
        .withColumns(
            label_and_split
            | {
                name: feature.cast("float")
                for name, feature in (history_features | measurement_features).items()
            }
        )
        .select("patient_id", "reading_ts", *label_and_split, *bin_widths)
    )

    training_bins = aggregate_into_bins(
        examples.filter(~is_on_or_after(horizon_end, holdout_start)),
        bin_widths,
        col("turned_critical"),
    )
    log_odds = fit_logistic_regression(
        training_bins, [col(name) for name in bin_widths], col("label"), col("weight")
    )
    scores = examples.withColumn("risk", sigmoid(log_odds)).drop(*bin_widths)
    return ModelOutputs(
        scores,
        compute_classification_metrics(
            scores.filter("is_holdout"), col("turned_critical"), "risk"
        ),
    )


def _aggregate_by_timestamp(classified_readings: DataFrame) -> DataFrame:
    """Aggregate to one row per patient and timestamp, taking the maximum valid value of each measurement."""
    max_exprs = (
        F.max(when(col(name).between(spec.least, spec.greatest), col(name))).alias(name)
        for name, spec in _MEASUREMENT_SPECS.items()
    )
    return (
        filter_timeline_readings(classified_readings)
        .groupBy("patient_id", "reading_ts")
        .agg(bool_or(col("alert_level") == CRITICAL).alias("is_critical"), *max_exprs)
    )


def _with_history(per_timestamp: DataFrame) -> DataFrame:
    """Add running aggregates over each patient's preceding rows, and the next Critical timestamp."""
    critical_ts = when(col("is_critical"), col("reading_ts"))
    history_aggs = {
        "moments_before": sum_before(lit(1)),
        "critical_before": sum_before(col("is_critical").cast("int")),
        "last_critical_ts": max_before(critical_ts),
    }
    for name in _MEASUREMENT_SPECS:
        history_aggs[f"{name}_sum"] = sum_before(name)
        history_aggs[f"{name}_count"] = sum_before(isnotnull(name).cast("int"))
        history_aggs[f"{name}_latest"] = max_before(
            unix_millis("reading_ts") * _VALUE_RANGE + col(name)
        )
    return add_running_aggregates(
        per_timestamp,
        ["patient_id"],
        "reading_ts",
        {"next_critical_ts": min_after(critical_ts)} | history_aggs,
    )


def _critical_history_features() -> dict[str, Column]:
    return {
        "critical_share": col("critical_before")
        / (col("moments_before") + _PRIOR_READINGS),
        "critical_recency": zero_if_null(
            1 / (1 + elapsed("last_critical_ts", "reading_ts", HOUR))
        ),
    }


def _measurement_features() -> dict[str, Column]:
    features = {}
    for name, spec in _MEASUREMENT_SPECS.items():
        prior_sum = _PRIOR_READINGS * spec.healthy
        baseline = (col(f"{name}_sum") + prior_sum) / (
            col(f"{name}_count") + _PRIOR_READINGS
        )
        previous_value = pmod(f"{name}_latest", lit(_VALUE_RANGE))
        features[f"{name}_excess"] = (
            coalesce(name, previous_value, baseline) - spec.healthy
        )
        features[f"{name}_change"] = zero_if_null(col(name) - previous_value)
        features[f"{name}_baseline_excess"] = baseline - spec.healthy
    return features
