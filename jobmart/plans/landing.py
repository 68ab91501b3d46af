"""Jobs that write fetched batches to the landing zone and read landing files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jobmart.operators.gate import detect_header_drift
from jobmart.operators.profiling import profile_columns
from jobmart.operators.skew import SizedTable
from jobmart.plans.inputs import posting_feed, read_split_files
from jobmart.sources import csv_files
from jobmart.sources.inputs import read_table
from jobmart.sources.json_files import parse_json_lines
from jobmart.sources.landing import batch_names, land_batches, read_batches
from jobmart.sources.store import open_store
from jobmart.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    spread,
)


def land_csv_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each feed batch to a timestamped CSV folder and return the rows read back."""
    folder = resolve_output_folder(spark, output_dir, "landing")
    land_batches(posting_feed(spark, data_dir), folder)
    return read_batches(spark, folder)


def land_parquet_json_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each feed batch as Parquet and JSON Lines, then read both back and profile their columns."""
    feed = posting_feed(spark, data_dir)
    root = resolve_output_folder(spark, output_dir, "landing")
    names = SizedTable.of(batch_names(feed))

    def round_trip(file_format: str) -> DataFrame:
        folder = f"{root}/{file_format}"
        land_batches(feed, folder, file_format, names)
        return read_batches(spark, folder, file_format).withColumn(
            "file_format", lit(file_format)
        )

    parquet_df, json_df = run_concurrently(
        spark, [partial(round_trip, "parquet"), partial(round_trip, "json")]
    )
    return profile_columns(parquet_df.union(json_df), ["file_format", "batch_id"])


def read_landing_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read landing CSV files by column position, recording parse failures in `unreadable_files`."""
    split_files = materialize(read_split_files(spark, data_dir).drop("file_text"))
    parse_errors = split_files.select(
        "file_id", "file_name", csv_files.parse_error_by_position().alias("reason")
    )
    open_store(spark, resolve_output_folder(spark, output_dir, "csv")).commit(
        {"unreadable_files": parse_errors.dropna()}
    )
    return csv_files.records_by_position(split_files)


def read_landing_csv_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landing CSV files as validation does: by header name, with placeholders converted to null."""
    return csv_files.records_by_name(read_split_files(spark, data_dir))


def read_landing_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read landing JSON Lines files, saving the raw text of corrupt lines to `corrupt_lines`."""
    lines = materialize(
        parse_json_lines(spread(read_table(spark, data_dir, "landing_files")))
    )
    corrupt_lines = lines.where("is_corrupt").select(
        "file_id", "line_no", "corrupt_text"
    )
    open_store(spark, resolve_output_folder(spark, output_dir, "json")).commit(
        {"corrupt_lines": corrupt_lines}
    )
    return lines.drop("corrupt_text")


def landing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each landing CSV file's header with the expected columns and their order."""
    return detect_header_drift(read_split_files(spark, data_dir))
