"""Feature hashing for string arrays. No vocabulary is needed, so no values are dropped."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, explode, unwrap_udt

SLOTS_PER_VALUE = 4
MIN_BITS = 10

# Cap the dimension, since every task holds the model as dense vectors. Past the cap, hash collisions increase.
MAX_BITS = 22


def with_hashed_features(
    df: DataFrame, column: str, max_bits: int = MAX_BITS
) -> DataFrame:
    """Add a binary `features` vector with a 1 at the hashed index of each value in the array `column`."""
    (cardinality,) = (
        df.select(explode(column).alias("value"))
        .agg(approx_count_distinct("value"))
        .first()
    )
    num_bits = min(
        max((SLOTS_PER_VALUE * cardinality).bit_length(), MIN_BITS), max_bits
    )
    return HashingTF(
        inputCol=column, outputCol="features", numFeatures=2**num_bits, binary=True
    ).transform(df)


def get_num_features(df: DataFrame) -> int:
    """Return the feature dimension chosen by `with_hashed_features`."""
    return df.schema["features"].metadata["ml_attr"]["num_attrs"]


def with_feature_indices(df: DataFrame) -> DataFrame:
    """Replace the hashed `features` vector with `slots`, an array of its nonzero indices."""
    return df.withColumn(
        "slots", unwrap_udt("features")["indices"].cast("array<int>")
    ).drop("features")
