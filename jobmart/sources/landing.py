"""The landing zone: one timestamped partition per fetched batch, stored as CSV, Parquet or JSON Lines.

    <zone>/landing=<id>/batch_id=<id>/batch_name=<name>/
    <zone>/manifests/

Each landing writes to new directories, then publishes a manifest that maps each batch to its
landing. Nothing is renamed or overwritten, so readers always see either the old or the new copy of a batch.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit, regexp_replace, translate

from jobmart.operators.skew import USAGE_COUNT, SizedTable, lookup_join
from jobmart.schemas import POSTING_FIELDS, POSTING_SCHEMA
from jobmart.sources.files import Folder
from jobmart.sources.store import open_store

# Multiline CSV is not splittable, so large batches are written as multiple files.
RECORDS_PER_FILE = 250_000

_CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}

_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
    "parquet": {},
}
_READ_OPTIONS = {
    # By default a quoted empty field is read as null. Setting nullValue to a unique sentinel
    # ensures that only unquoted empty fields become null.
    "csv": {
        **_CSV_DIALECT,
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}


def batch_names(feed: DataFrame) -> DataFrame:
    """Return each batch's batch_id, batch_name (raw_jobs_yyyyMMdd_HHmmss of its first fetch) and row count (`USAGE_COUNT`)."""
    compact_timestamp = regexp_replace(
        F.min("fetched_at").cast("string"), r"[-:]|\.\d+", ""
    )
    batch_name = concat(lit("raw_jobs_"), translate(compact_timestamp, " ", "_"))
    return feed.groupBy("batch_id").agg(
        batch_name.alias("batch_name"), count("*").alias(USAGE_COUNT)
    )


def land_batches(
    feed: DataFrame,
    folder: str,
    file_format: str = "csv",
    names: SizedTable | None = None,
    codec: str | None = None,
) -> str:
    """Write each batch's posting fields to the landing zone at `folder` and return the path of this landing.

    Landing a batch again replaces only that batch. Pass a subset of the feed's `batch_names` as
    `names` to land only those batches. `codec` is an optional compression codec, such as 'gzip'.
    """
    zone = open_store(feed.sparkSession, folder)
    landing_dir = f"landing={uuid.uuid4().hex[:12]}"
    postings = lookup_join(
        feed.select("batch_id", *POSTING_FIELDS),
        names or batch_names(feed),
        ["batch_id"],
        "inner",
    )
    writer = postings.write.options(
        maxRecordsPerFile=RECORDS_PER_FILE, **_WRITE_OPTIONS[file_format]
    )
    if codec:
        writer = writer.option("compression", codec)
    writer.partitionBy("batch_id", "batch_name").save(
        f"{zone.root}/{landing_dir}", file_format
    )
    partitions = Folder(feed.sparkSession, f"{zone.root}/{landing_dir}").names()
    zone.publish(**dict.fromkeys(partitions, landing_dir))
    return f"{zone.root}/{landing_dir}"


def read_batches(
    spark: SparkSession,
    folder: str,
    file_format: str = "csv",
    batch_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Read all landed batches, or only `batch_ids`, as batch_id, batch_name and the twelve string fields."""
    zone = open_store(spark, folder)
    partitions = (
        zone.notes
        if batch_ids is None
        else (f"batch_id={batch_id}" for batch_id in batch_ids)
    )
    paths = [
        f"{zone.root}/{zone.notes[partition]}/{partition}" for partition in partitions
    ]
    schema = f"{POSTING_SCHEMA}, landing string, batch_id bigint, batch_name string"
    postings = spark.read.load(
        paths, file_format, schema, basePath=zone.root, **_READ_OPTIONS[file_format]
    )
    return postings.select("batch_id", "batch_name", *POSTING_FIELDS)
