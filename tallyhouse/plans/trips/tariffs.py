"""Estimate each partner's tariff by regressing trip fare on distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    sqrt,
    when,
)

from tallyhouse.plans.trips.job import filter_completed

# Below this fraction of unexplained fare variance, residuals are rounding error and the fit is treated as exact.
_EXACT_FIT_TOLERANCE = 1e-14


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit each partner's ``base_fare`` and ``fare_per_km`` by least squares in a single aggregation.

    ``fare_rmse`` is the RMSE of the fit. All three are null for a partner with only one distinct distance.
    """
    fare = col("fare_amount")
    km = col("distance_km")
    ss_total = regr_syy(fare, km)
    ss_residual = ss_total - regr_slope(fare, km) * regr_sxy(fare, km)
    fit_exprs = {
        "base_fare": regr_intercept(fare, km),
        "fare_per_km": regr_slope(fare, km),
        "fare_rmse": when(
            ss_residual > ss_total * _EXACT_FIT_TOLERANCE,
            sqrt(ss_residual / count("*")),
        ).otherwise(0.0),
    }
    can_fit = F.min(km) < F.max(km)
    return (
        filter_completed(trips)
        .filter(isnotnull("partner") & (km > 0) & (fare > 0))
        .groupBy("partner")
        .agg(
            count("*").alias("trip_count"),
            *(when(can_fit, expr).alias(name) for name, expr in fit_exprs.items())
        )
    )
