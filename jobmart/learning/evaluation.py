"""Time-based train/test splitting and model evaluation on the most recent postings."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

# Default train/test cutoff. Jobs posted on or after this date are excluded from training.
TEST_START_DATE = date(2026, 4, 1)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions, with test set scores for the model and a simple baseline."""

    predictions: DataFrame
    metric: str
    test_jobs: int
    model: float | None
    baseline: float | None

    def scores(self) -> DataFrame:
        """Return the scores as a single-row DataFrame."""
        return self.predictions.sparkSession.range(1, numPartitions=1).select(
            lit(self.metric).alias("metric"),
            lit(self.test_jobs).cast("bigint").alias("test_jobs"),
            lit(self.model).cast("double").alias("model"),
            lit(self.baseline).cast("double").alias("baseline"),
        )


def data_split(label: Column, test_start: date) -> Column:
    """Assign a split: 'unlabelled' if the label is null, 'test' if posted on or after `test_start`, else 'train'."""
    return (
        when(label.isNull(), "unlabelled")
        .when(col("posted_date") >= test_start, "test")
        .otherwise("train")
    )


def in_split(split_name: str) -> Column:
    """Check whether the row's `data_split` equals `split_name`."""
    return col("data_split") == split_name
