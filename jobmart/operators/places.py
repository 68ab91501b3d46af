"""Location normalization: canonicalize spelling variants and infer missing states and countries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from jobmart.functions.labels import build_struct
from jobmart.rules import NULL_PLACEHOLDERS, UNKNOWN_LABELS
from jobmart.schemas import LOCATION_FIELDS
from jobmart.workspace import materialize

# 'NA' is a valid state and country code, so it is not treated as a null placeholder here.
_LOCATION_PLACEHOLDERS = tuple(text for text in NULL_PLACEHOLDERS if text != "NA")


def normalize_locations(jobs: DataFrame) -> DataFrame:
    """Return each staged (city, state, country) with its job_count, canonical form and that form's place_jobs total.

    Variants that differ only in case or null placeholders are treated as one location, with the most
    frequent variant as its canonical form. A city with a missing state or country is mapped to the
    most complete matching location, unless the match is ambiguous.
    """
    cleaned_cols = {
        name: when(
            ~col(name).isin(UNKNOWN_LABELS[name], *_LOCATION_PLACEHOLDERS), col(name)
        )
        for name in LOCATION_FIELDS
    }
    display_form = build_struct(
        **{
            f"standard_{name}": coalesce(cleaned_cols[name], lit(UNKNOWN_LABELS[name]))
            for name in cleaned_cols
        }
    )
    job_counts = jobs.groupBy(*LOCATION_FIELDS).agg(count("*").alias("job_count"))
    variants = materialize(
        job_counts.withColumn("place", array(*map(lower, cleaned_cols.values())))
    )
    most_frequent_form = min_by(
        display_form, struct(-col("job_count"), *LOCATION_FIELDS)
    )
    locations = variants.groupBy("place").agg(
        most_frequent_form.alias("own"), F.sum("job_count").alias("jobs")
    )

    cities = locations.where(col("place")[0].isNotNull())
    most_complete = cities.join(
        cities.select(_explode_partial_locations()).distinct(), "place", "left_anti"
    )
    candidates = most_complete.select(_explode_partial_locations(), "own").groupBy(
        "place"
    )
    inferred = candidates.agg(when(count("*") == 1, F.min("own")).alias("completed"))
    resolved = locations.join(inferred, "place", "left").withColumn(
        "standard", coalesce("completed", "own")
    )
    totals = resolved.groupBy("standard").agg(F.sum("jobs").alias("place_jobs"))
    normalized = variants.join(resolved.join(totals, "standard"), "place")
    return normalized.select(*LOCATION_FIELDS, "job_count", "standard.*", "place_jobs")


def _explode_partial_locations() -> Column:
    """Return a generator column that emits `place` with its state, country or both nulled, excluding the original."""
    partials_sql = "array(array(place[0], place[1], NULL), array(place[0], NULL, place[2]), array(place[0], NULL, NULL))"
    return expr(f"explode(array_except({partials_sql}, array(place))) AS place")
