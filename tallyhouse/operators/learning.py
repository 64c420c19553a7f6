"""Fit Spark MLlib models and return them as column expressions.

Large tables are first aggregated into weighted bins so that training iterations don't scan every row. The
resulting expressions score rows inside generated code and work on both batch and streaming DataFrames.
"""

import logging
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    exp,
    lit,
    rint,
    struct,
)

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.times import midnight
from tallyhouse.sources.scratch import cached

_log = logging.getLogger(__name__)

# Default train/holdout split: models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = date(2025, 11, 1)

# A small ridge penalty keeps the fit well-defined when features are constant or collinear.
_L2_REG_PARAM = 1e-5
# Round coefficients so that scores don't depend on task completion order.
_DECIMALS = 6
_SEED = 1
# Training usually converges within tens of iterations. Reaching this limit logs a warning.
MAX_ITERATIONS = 200
# Below this many examples per task, task startup overhead exceeds the compute time per iteration.
_EXAMPLES_PER_TASK = 20_000


class ModelOutputs(NamedTuple):
    """Scored rows and a single row of holdout evaluation metrics."""

    scores: DataFrame
    quality: DataFrame


def is_on_or_after(time: ColumnOrName, day: date) -> Column:
    """Return whether a timestamp falls on or after ``day``, or false if it is null."""
    return coalesce(as_column(time) >= midnight(lit(day)), lit(False))


def one_hot(column: str, categories: Iterable) -> list[Column]:
    """One-hot encode a column, returning one 0/1 feature per category."""
    return [col(column).eqNullSafe(category).cast("double") for category in categories]


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def aggregate_into_bins(
    rows: DataFrame, bin_widths: Mapping[str, float], label: Column | None = None
) -> DataFrame:
    """Group rows into bins by rounding each given column to the nearest multiple of its bin width.

    Returns the rounded columns, the row count as ``weight``, and the mean ``label`` if one is given. The
    number of bins depends on the range of the columns, not on the row count.
    """
    bins = rows.groupBy(
        *(
            (rint(col(name) / width) * width).alias(name)
            for name, width in bin_widths.items()
        )
    )
    label_aggs = [] if label is None else [avg(label.cast("double")).alias("label")]
    return bins.agg(F.count("*").alias("weight"), *label_aggs)


def fit_linear_regression(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None = None,
) -> Column:
    """Fit weighted least squares on non-null features and return the prediction, or 0 for empty input."""
    return _fit_glm(train_df, features, label, weight, "gaussian")


def fit_logistic_regression(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None = None,
) -> Column:
    """Fit a logistic regression on non-null features and return the predicted log odds, or 0 for empty input.

    The label is either a boolean or the positive rate among the ``weight`` observations that a row represents.
    """
    return _fit_glm(train_df, features, label, weight, "binomial")


def fit_kmeans(
    df: DataFrame,
    features: Sequence[Column],
    num_clusters: int,
    weight: Column | None = None,
) -> Column:
    """Fit weighted k-means and return the index of each row's nearest centroid.

    Centroids are indexed from 0 in coordinate order. Too few distinct points yield fewer clusters than requested.
    """
    with _cached_training_data(df, features, weight) as examples:
        if examples is None:
            return lit(0)
        model = KMeans(
            k=num_clusters,
            weightCol="weight",
            seed=_SEED,
            tol=1e-2,
            maxIter=MAX_ITERATIONS,
        ).fit(examples)
        _warn_if_not_converged("k-means", model.summary.numIter)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = [
        sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
        for centroid in centroids
    ]
    candidates = (
        struct(distance.alias("distance"), lit(i).alias("number"))
        for i, distance in enumerate(distances)
    )
    return array_min(array(*candidates))["number"]


def _fit_glm(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None,
    family: str,
) -> Column:
    with _cached_training_data(
        train_df, features, weight, label.cast("double").alias("label")
    ) as examples:
        if examples is None:
            return lit(0.0)
        regression = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=_L2_REG_PARAM, tol=1e-3
        )
        model = regression.setMaxIter(MAX_ITERATIONS).fit(examples)
        _warn_if_not_converged(f"{family} regression", model.summary.numIterations)
    terms = (
        feature * round(float(coef), _DECIMALS)
        for feature, coef in zip(features, model.coefficients)
    )
    return sum(terms, lit(round(model.intercept, _DECIMALS)))


def _warn_if_not_converged(algorithm: str, iterations: int) -> None:
    if iterations >= MAX_ITERATIONS:
        _log.warning(
            "The %s has not converged after %d iterations; its last state is used.",
            algorithm,
            iterations,
        )


@contextmanager
def _cached_training_data(
    rows: DataFrame, features: Sequence[Column], weight: Column | None, *others: Column
) -> Iterator[DataFrame | None]:
    """Yield cached training data in MLlib format, coalesced to suit its row count, or ``None`` if it is empty."""
    vector = array_to_vector(array(*features).cast("array<double>")).alias("features")
    weight = (lit(1) if weight is None else weight).cast("double").alias("weight")
    with cached(rows.select(vector, weight, *others)) as examples:
        count = examples.count()
        yield (
            examples.coalesce(math.ceil(count / _EXAMPLES_PER_TASK)) if count else None
        )
