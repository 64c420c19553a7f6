"""Model evaluation metrics, returned as single-row DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    count_if,
    floor,
    lit,
    sort_array,
    struct,
    try_divide,
)

from tallyhouse.functions.measures import zero_if_null

# Number of probability bins, which bounds the size of the histogram used to compute ROC AUC.
_SCORE_BINS = 10_000


def compute_classification_metrics(
    predictions: DataFrame, is_positive: Column, score_col: str
) -> DataFrame:
    """Compute ``row_count``, ``positive_count``, ``mean_score``, ``brier_score`` and ``roc_auc`` from probabilities.

    ROC AUC is the probability that a positive row scores higher than a negative one, with ties counted as
    0.5. It is null unless both classes are present.
    """
    histogram = predictions.groupBy(
        floor(col(score_col) * _SCORE_BINS).alias("step")
    ).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
        F.sum(score_col).alias("score_sum"),
        F.sum((col(score_col) - is_positive.cast("double")) ** 2).alias(
            "squared_error"
        ),
    )

    def make_accumulator(negatives_below: Column, u_statistic: Column) -> Column:
        return struct(
            negatives_below.alias("negatives_below"), u_statistic.alias("wins")
        )

    def merge_bin(acc: Column, score_bin: Column) -> Column:
        u_increment = score_bin["positives"] * (
            acc["negatives_below"] + score_bin["negatives"] / 2
        )
        return make_accumulator(
            acc["negatives_below"] + score_bin["negatives"], acc["wins"] + u_increment
        )

    sorted_bins = sort_array(collect_list(struct("step", "positives", "negatives")))
    u_statistic = aggregate(
        sorted_bins, make_accumulator(lit(0.0), lit(0.0)), merge_bin
    )["wins"]
    positives = zero_if_null(F.sum("positives"))
    negatives = zero_if_null(F.sum("negatives"))
    return histogram.agg(
        (positives + negatives).alias("row_count"),
        positives.alias("positive_count"),
        try_divide(F.sum("score_sum"), positives + negatives).alias("mean_score"),
        try_divide(F.sum("squared_error"), positives + negatives).alias("brier_score"),
        try_divide(u_statistic, positives.cast("double") * negatives).alias("roc_auc"),
    )


def compute_regression_metrics(
    predictions: DataFrame, label_col: str, prediction_col: str, baseline: Column
) -> DataFrame:
    """Compute ``row_count``, ``mean_absolute_error`` and the mean absolute error of the baseline prediction."""
    errors = predictions.select(
        F.abs(col(label_col) - col(prediction_col)).alias("error"),
        F.abs(col(label_col) - baseline).alias("baseline_error"),
    )
    return errors.agg(
        count("*").alias("row_count"),
        avg("error").alias("mean_absolute_error"),
        avg("baseline_error").alias("baseline_absolute_error"),
    )
