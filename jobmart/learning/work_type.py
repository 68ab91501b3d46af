"""Classify job postings as Remote, Hybrid or Onsite from their text."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    avg,
    col,
    concat_ws,
    count_if,
    lit,
    when,
)

from jobmart.functions.text import technical_tokens
from jobmart.learning.evaluation import (
    TEST_START_DATE,
    EvaluationResult,
    data_split,
    in_split,
)
from jobmart.learning.features import with_hashed_features
from jobmart.rules import DEFAULT_RULES, QualityRules
from jobmart.workspace import materialize, materialize_and_measure

# The lasso penalty is L1_PENALTY / sqrt(number of training jobs). This keeps a token's coefficients
# at zero unless its effect exceeds roughly three standard errors.
L1_PENALTY = 1.5
FIT_PARAMS = {"maxIter": 15, "tol": 1e-3, "elasticNetParam": 1.0}

# Most distinct tokens are one-off codes, so their hash collisions are harmless.
WORD_HASH_BITS = 16


def predict_work_types(
    jobs: DataFrame,
    test_from: date = TEST_START_DATE,
    rules: QualityRules = DEFAULT_RULES,
) -> EvaluationResult:
    """Predict each staged job's work type using logistic regression on its title, employer and description.

    The metric is accuracy. The baseline always predicts the majority class of the training set.
    """
    actual = when(col("work_type").isin(*rules.work_types), col("work_type"))
    tokens = array_distinct(
        technical_tokens(concat_ws(" ", "title", "company_name", "job_description"))
    )
    examples, class_counts = materialize_and_measure(
        jobs.select(
            "job_id",
            data_split(actual, test_from).alias("data_split"),
            actual.alias("actual_work_type"),
            tokens.alias("words"),
        ),
        **{
            work_type: count_if(
                in_split("train") & (col("actual_work_type") == work_type)
            )
            for work_type in rules.work_types
        },
    )
    majority_class = max(rules.work_types, key=class_counts.get)
    classified = _classify(
        examples,
        {work_type: count for work_type, count in class_counts.items() if count},
        majority_class,
    )

    def accuracy(prediction: Column | str) -> Column:
        return avg(
            when(
                in_split("test"), (col("actual_work_type") == prediction).cast("double")
            )
        )

    predictions, metrics = materialize_and_measure(
        classified.select(
            "job_id", "data_split", "actual_work_type", "predicted_work_type"
        ),
        test_jobs=count_if(in_split("test")),
        model=accuracy(col("predicted_work_type")),
        baseline=accuracy(majority_class),
    )
    return EvaluationResult(predictions, "accuracy", **metrics)


def _classify(
    examples: DataFrame, class_counts: dict[str, int], fallback: str
) -> DataFrame:
    """Add `predicted_work_type`, using `fallback` if the training set has fewer than two classes."""
    if len(class_counts) < 2:
        return examples.withColumn("predicted_work_type", lit(fallback))
    classes = lit(list(class_counts))
    # Declare at least three classes: Spark's binary model references the session and cannot be serialized to tasks.
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(3, len(class_counts))}
    }
    label = array_position(classes, col("actual_work_type")) - 1
    encoded = materialize(
        with_hashed_features(examples, "words", WORD_HASH_BITS)
        .drop("words")
        .withColumn("label", label)
    )
    classifier = LogisticRegression(
        regParam=L1_PENALTY / math.sqrt(sum(class_counts.values())), **FIT_PARAMS
    )
    scored = classifier.fit(
        encoded.where(in_split("train")).withMetadata("label", label_metadata)
    ).transform(encoded)
    return scored.withColumn(
        "predicted_work_type", classes[col("prediction").cast("int")]
    )
