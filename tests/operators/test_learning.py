import random

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.operators import learning
from tallyhouse.operators.evaluation import (
    compute_classification_metrics,
    compute_regression_metrics,
)
from tallyhouse.operators.learning import (
    fit_kmeans,
    fit_linear_regression,
    fit_logistic_regression,
    one_hot,
    sigmoid,
)
from tallyhouse.sources.literal import create_dataframe
from tests.support import exact_auc, collect_rows, collect_values


def collect_predictions(df, model):
    return collect_values(df.select(model.alias("prediction")), "prediction")


def test_linear_regression_handles_constant_and_duplicate_features(spark):
    df = spark.range(20)
    x = col("id")
    model = fit_linear_regression(df, [x, x, lit(0)], 3 + 2 * x)
    assert collect_predictions(df, model) == pytest.approx(
        [3 + 2 * i for i in range(20)], abs=1e-3
    )


def test_linear_regression_fits_single_row(spark):
    assert collect_predictions(
        spark.range(2), fit_linear_regression(spark.range(1), [col("id")], lit(4))
    ) == [4, 4]


def test_logistic_regression_recovers_rates_from_weighted_proportions(spark):
    df = create_dataframe(
        spark,
        [(0, 0.1, 900), (1, 0.5, 50), (None, 0.8, 300)],
        "kind int, rate double, cases int",
    )
    model = fit_logistic_regression(
        df, one_hot("kind", range(4)), col("rate"), weight=col("cases")
    )
    assert collect_predictions(df, sigmoid(model)) == pytest.approx(
        [0.1, 0.5, 0.8], abs=0.01
    )


@pytest.mark.parametrize(
    "positive_from", [0, 5, 10], ids=["all_positive", "separable", "all_negative"]
)
def test_single_class_or_separable_labels_produce_valid_probabilities(
    spark, positive_from
):
    df = spark.range(10)
    model = fit_logistic_regression(df, [col("id")], col("id") >= positive_from)
    labels = [float(i >= positive_from) for i in range(10)]
    assert collect_predictions(df, sigmoid(model)) == pytest.approx(labels, abs=0.1)


def test_kmeans_finds_clusters_and_orders_ids_by_centroid(spark):
    points = [
        (x + jitter, 1.0) for x in (50.0, 0.0, 20.0) for jitter in (0.0, 0.5, 1.0)
    ]
    df = create_dataframe(spark, points, "x double, y double")
    assert collect_predictions(df, fit_kmeans(df, [col("x"), col("y")], 3)) == [
        2,
        2,
        2,
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    assert collect_predictions(df, fit_kmeans(df, [col("y")], 3)) == [0] * 9


def test_classification_metrics_match_brute_force(spark):
    rng = random.Random(6)
    scores = [rng.randrange(17) / 16 for _ in range(300)]
    rows = [(rng.random() < score, score) for score in scores]
    metrics = compute_classification_metrics(
        create_dataframe(spark, rows, "hit boolean, score double"), col("hit"), "score"
    )
    brier = sum((score - label) ** 2 for label, score in rows) / 300
    expected = (
        300,
        sum(label for label, _ in rows),
        sum(scores) / 300,
        brier,
        exact_auc(rows),
    )
    assert collect_rows(metrics) == [pytest.approx(expected)]


def test_regression_metrics(spark):
    df = create_dataframe(
        spark, [(1.0, 2.0), (5.0, 5.0)], "actual double, predicted double"
    )
    assert collect_rows(
        compute_regression_metrics(df, "actual", "predicted", baseline=lit(3))
    ) == [(2, 0.5, 2.0)]


def test_logs_non_convergence_at_iteration_limit(spark, monkeypatch, caplog):
    df = spark.range(100).select(col("id").cast("double").alias("x"))
    fit_logistic_regression(df, [col("x")], col("x") % 7 < col("x") / 15)
    assert not caplog.text
    monkeypatch.setattr(learning, "MAX_ITERATIONS", 2)
    fit_logistic_regression(df, [col("x")], col("x") > 50)
    assert "has not converged after 2 iterations" in caplog.text
