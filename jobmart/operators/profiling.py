"""Data quality profiling for incoming postings before they are loaded.

A delivery is a batch or a file, identified by the `key` column. All deliveries are profiled
together on their raw values: nothing is trimmed and comparisons are case-sensitive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    trim,
    try_divide,
    when,
)

from jobmart.functions.cleaning import (
    parse_date_sql,
    is_unaccepted,
    null_if_missing_sql,
)
from jobmart.functions.keys import fingerprint
from jobmart.functions.labels import explode_structs, build_struct, format_utc_midnight
from jobmart.functions.numbers import rounded_ratio
from jobmart.operators.skew import lookup_join
from jobmart.rules import DEFAULT_RULES, QualityRules
from jobmart.schemas import POSTING_FIELDS
from jobmart.workspace import materialize

DRIFT_FIELDS = ("work_type", "currency", "country")


def with_posted_day(postings: DataFrame) -> DataFrame:
    """Add `posted_day`: the parsed `posted_date`, or null if it is invalid."""
    return postings.withColumn("posted_day", expr(parse_date_sql("posted_date")))


def date_quality(rules: QualityRules = DEFAULT_RULES) -> Column:
    """Aggregate `posted_day` into a struct of invalid, future and stale counts and the date range."""
    posted_day = col("posted_day")
    return build_struct(
        invalid_count=count_if(posted_day.isNull()),
        future_count=count_if(posted_day > rules.as_of),
        stale_count=count_if(posted_day < rules.stale_before),
        oldest_posted_date=format_utc_midnight(F.min(posted_day)),
        newest_posted_date=format_utc_midnight(F.max(posted_day)),
    )


def missing_counts(columns: Sequence[str]) -> Column:
    """Aggregate missing values into an array of (column_name, null_count), in the order of `columns`."""
    count_exprs = (
        f"struct('{name}' AS column_name, count_if({null_if_missing_sql(name)} IS NULL) AS null_count)"
        for name in columns
    )
    return array(*map(expr, count_exprs))


def null_rates(
    postings: DataFrame,
    key: str,
    columns: Sequence[str] = POSTING_FIELDS,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the null count and rate per delivery and column, flagging rates that reach the warning threshold."""
    counts = postings.groupBy(key).agg(
        count("*").alias("rows"), missing_counts(columns).alias("counts")
    )
    rate = rounded_ratio(col("null_count"), col("rows")).cast("double")
    return counts.select(key, "rows", inline("counts")).select(
        key,
        "column_name",
        "null_count",
        rate.alias("null_rate"),
        (rate >= rules.null_rate_warning).alias("warned"),
    )


def profile_columns(postings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows, nulls, empty strings, distinct values and characters per group and posting field.

    Comparing these metrics between two copies of a delivery checks for data loss. Descriptions are
    compared by fingerprint to avoid shuffling their full text.
    """

    def to_column_struct(name: str) -> Column:
        value = (
            fingerprint(col(name))
            if name == "job_description"
            else col(name).cast("binary")
        )
        return build_struct(column_name=name, value=value, length=length(name))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    unpivoted = postings.select(
        *keys, explode_structs(map(to_column_struct, POSTING_FIELDS))
    )
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy(*keys, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(col("value").isNull()).alias("null_count"),
            count_rows_where(col("length") == 0).alias("empty_count"),
            count("value").alias("distinct_count"),
            coalesce(F.sum(col("length") * col("count")), lit(0)).alias("total_chars"),
        )
    )


def count_duplicate_ids(
    postings: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Count duplicate non-null job_ids per group into `output_col`, excluding each first occurrence."""
    duplicate_count = when(col("job_id").isNull(), 0).otherwise(col("count") - 1)
    return (
        postings.groupBy(*keys, "job_id")
        .count()
        .groupBy(*keys)
        .agg(F.sum(duplicate_count).alias(output_col))
    )


def find_invalid_values(
    feed: DataFrame, rules: QualityRules = DEFAULT_RULES, *extra_aggs: Column
) -> DataFrame:
    """Return one row per duplicate job_id, unaccepted work type or unaccepted currency in each batch.

    Unlike the lists in a quality report, this scales to millions of invalid values.
    `extra_aggs` are additional aggregates over the rows that contain each value.
    """
    candidate_values = {"job_id": expr(null_if_missing_sql("job_id"))}
    for name, accepted in rules.accepted_values.items():
        candidate_values[name] = when(is_unaccepted(name, accepted), col(name))
    structs = (
        build_struct(column_name=name, bad_value=value)
        for name, value in candidate_values.items()
    )
    return (
        feed.select("*", explode_structs(structs))
        .where(col("bad_value").isNotNull())
        .groupBy("batch_id", "column_name", "bad_value")
        .agg(count("*").alias("row_count"), *extra_aggs)
        .where((col("column_name") != "job_id") | (col("row_count") > 1))
    )


def source_freshness(
    feed: DataFrame,
    sources: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    max_days_since_fetch: int = 7,
    max_stale_ratio: float = 0.25,
) -> DataFrame:
    """Return volume, recency and staleness metrics for each observed or expected source.

    A source is fresh if it delivered within `max_days_since_fetch` and its ratio of stale to valid
    dates is below `max_stale_ratio`. `source_coverage` is the fraction of expected sources that delivered.
    """
    posted_day = col("posted_day")
    feed_stats = (
        with_posted_day(feed)
        .groupBy("source_name")
        .agg(
            count("*").alias("row_count"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max(when(posted_day <= rules.as_of, posted_day)).alias(
                "latest_posted_date"
            ),
            try_divide(
                count_if(posted_day < rules.stale_before), count(posted_day)
            ).alias("stale_ratio"),
        )
    )
    duplicate_counts = (
        count_duplicate_ids(feed, ["source_name", "batch_id"], "repeats")
        .groupBy("source_name")
        .agg(F.sum("repeats").alias("duplicate_job_ids"))
    )
    expected_sources = sources.where("is_expected").select("source_name", "is_expected")
    source_stats = materialize(
        expected_sources.join(
            feed_stats.join(duplicate_counts, "source_name"), "source_name", "full"
        ).fillna({"is_expected": False, "row_count": 0, "duplicate_job_ids": 0})
    )
    is_recent = (
        datediff(lit(rules.as_of), col("last_fetched_at").cast("date"))
        <= max_days_since_fetch
    )
    coverage = source_stats.where("is_expected").agg(
        avg((col("row_count") > 0).cast("double"))
    )
    return source_stats.withColumns(
        {
            "is_fresh": coalesce(
                is_recent & (col("stale_ratio") < max_stale_ratio), lit(False)
            ),
            "source_coverage": coverage.scalar(),
        }
    )


def compute_drift(feed: DataFrame, columns: Sequence[str] = DRIFT_FIELDS) -> DataFrame:
    """Measure each batch's distribution drift against a baseline of all earlier batches.

    `distance` is the total variation distance. It equals the sum of the increases in relative
    frequency, so only values present in the batch need comparing. In both windows, a partition
    holds only one row per batch.
    """
    structs = (
        build_struct(column_name=name, value=coalesce(trim(name), lit("")))
        for name in columns
    )
    value_counts = materialize(
        feed.select("batch_id", explode_structs(structs))
        .groupBy("column_name", "value", "batch_id")
        .count()
    )

    def sum_prior_batches(count_col: str, *partition_keys: str) -> Column:
        return F.sum(count_col).over(
            Window.partitionBy(*partition_keys).orderBy("batch_id")
        ) - col(count_col)

    batch_sizes = (
        value_counts.groupBy("batch_id", "column_name")
        .agg(F.sum("count").alias("row_count"))
        .withColumn("baseline_rows", sum_prior_batches("row_count", "column_name"))
        .where(col("baseline_rows") > 0)
    )
    with_baseline = value_counts.withColumn(
        "baseline_count", sum_prior_batches("count", "column_name", "value")
    )
    frequency_delta = col("count") / col("row_count") - col("baseline_count") / col(
        "baseline_rows"
    )
    return (
        lookup_join(with_baseline, batch_sizes, ["batch_id", "column_name"], "inner")
        .groupBy("batch_id", "column_name", "row_count", "baseline_rows")
        .agg(
            least(F.sum(greatest(frequency_delta, lit(0.0))), lit(1.0)).alias(
                "distance"
            ),
            count_if(col("baseline_count") == 0).alias("new_values"),
        )
    )
