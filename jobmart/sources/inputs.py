"""Batch and streaming readers for the input tables, using their declared schemas."""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jobmart.schemas import TABLE_SCHEMAS
from jobmart.sources.files import Folder

# Process backlogs in 64 GiB micro-batches, and never skip a file because of its age.
_MAX_BYTES_PER_TRIGGER = 64 * 2**30
_MAX_FILE_AGE = "36500d"
_FILE_STREAM_OPTIONS = {
    "recursiveFileLookup": "true",
    "maxBytesPerTrigger": _MAX_BYTES_PER_TRIGGER,
    "maxFileAge": _MAX_FILE_AGE,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet table at `path`, including files added later, with the declared schema of an input table."""
    rate_limit = (
        {"maxFilesPerTrigger": max_files_per_trigger}
        if max_files_per_trigger
        else {"maxBytesPerTrigger": _MAX_BYTES_PER_TRIGGER}
    )
    return spark.readStream.load(
        path, "parquet", TABLE_SCHEMAS[name], maxFileAge=_MAX_FILE_AGE, **rate_limit
    )


def table_sql(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a query that reads an input table, suitable for a view definition."""
    return f"SELECT * FROM parquet.`{Folder(spark, data_dir).path}/{name}.parquet`"


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with an input table's schema, for a first run with no stored data."""
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{TABLE_SCHEMAS[name]}>").alias("row"))
        .select("row.*")
    )


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 files at or under `path` as a `landing_files` table with an extra `path` column.

    `file_id` is a hash of the file's path, and `landed_at` is its modification time.
    """
    files = spark.read.load(path, "binaryFile", recursiveFileLookup="true")
    # Spark skips zero-byte files, so add them back to ensure they are still validated.
    listed_paths = pa.array(
        (unquote(uri).replace(":///", ":/", 1) for uri in files.inputFiles()),
        pa.string(),
    )
    empty_files = spark.createDataFrame(pa.table({"path": listed_paths})).join(
        files, "path", "left_anti"
    )
    return _as_landing_files(
        files.unionByName(
            empty_files.withColumn("content", lit(b"")), allowMissingColumns=True
        )
    )


def watch_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream the CSV files that arrive under `path`, with the same schema as `read_landed_files`."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return _as_landing_files(
        spark.readStream.load(
            path, "binaryFile", schema, pathGlobFilter="*.csv", **_FILE_STREAM_OPTIONS
        )
    )


def watch_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream the Parquet files that arrive under `path`, with the declared schema of an input table."""
    return spark.readStream.load(
        path, "parquet", TABLE_SCHEMAS[name], **_FILE_STREAM_OPTIONS
    )


def _as_landing_files(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "xxhash64(path) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01') AS landed_at",
        "string(content) AS file_text",
        "path",
    )
