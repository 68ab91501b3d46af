"""Test ridge regression with DataFrame-backed coefficients against Spark ML's LinearRegression."""

import pytest
from pyspark.ml.regression import LinearRegression

from jobmart.learning import ridge
from jobmart.learning.features import with_hashed_features, with_feature_indices
from jobmart.learning.ridge import BlockPartitioner, fit_ridge
from tests.support import collect_tuples

ROWS, TRAIN = 600, "id < 500"


@pytest.fixture
def examples(spark, monkeypatch):
    """Return rows spanning several blocks, with common, rare and unseen features. A few rows have no features."""
    monkeypatch.setattr(ridge, "BLOCK_ROWS", 250)
    features_expr = "array('any', 'a' || id % 3, 'b' || id % 7, 'c' || id DIV 4)"
    label_expr = "5 + id % 3 - id % 7 / 2 + sin(id) AS label"
    df = spark.range(ROWS).selectExpr(
        "id", f"if(id % 97 = 0, array(), {features_expr}) AS traits", label_expr
    )
    return with_hashed_features(df, "traits")


def collect_predictions(model, df):
    return [
        prediction
        for _, prediction in collect_tuples(model.transform(df), "id", "prediction")
    ]


def test_ridge_predictions_match_spark_ml(examples):
    dense_estimator = LinearRegression(
        regParam=0.05, solver="l-bfgs", standardization=False, maxIter=200, tol=1e-14
    )
    model = fit_ridge(
        with_feature_indices(examples).where(TRAIN),
        0.05,
        30,
        BlockPartitioner("id", ROWS),
    )
    expected = collect_predictions(dense_estimator.fit(examples.where(TRAIN)), examples)
    assert collect_predictions(model, with_feature_indices(examples)) == pytest.approx(
        expected, abs=1e-4
    )


@pytest.mark.parametrize(("train", "mean"), [("id = 1", 1), ("id IN (0, 97)", 48.5)])
def test_predicts_label_mean_when_features_are_uninformative(examples, train, mean):
    df = with_feature_indices(examples).selectExpr("id", "slots", "double(id) AS label")
    model = fit_ridge(df.where(train), 0.05, 30, BlockPartitioner("id", ROWS))
    assert collect_predictions(model, df) == pytest.approx([mean] * ROWS)
