"""Backfill a stream's output tables from an existing input table."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobmart.sources.inputs import read_table, stream_table
from jobmart.sources.store import Snapshot
from jobmart.streaming.runner import TableStream

StreamDefinition = Callable[[DataFrame], TableStream]

# A backfill commits at least this many micro-batches, each capped at a few files per core, to
# limit the work lost if it is interrupted.
MIN_MICRO_BATCHES = 3
FILES_PER_CORE = 16


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    build_stream: StreamDefinition,
    root: str,
) -> Snapshot:
    """Replay an input table through a stream in micro-batches. Rerun to resume or to ingest new files.

    Spark never splits a file across micro-batches, so a staging stream first rewrites unprocessed files
    as smaller ones in `<root>/queue`, and the main stream reads from that directory. Both streams are
    checkpointed, so every row is processed exactly once regardless of the table's file count.
    """
    source_df = read_table(spark, data_dir, table)
    staging_dir = f"{root}/queue"
    max_records_per_file = math.ceil(source_df.count() / MIN_MICRO_BATCHES)
    # A glob pattern lets the path match either a single file or a directory.
    source_stream = stream_table(spark, f"{data_dir}/{{{table}.parquet}}", table)
    staging_writer = source_stream.writeStream.options(
        checkpointLocation=f"{root}/queue_checkpoint",
        maxRecordsPerFile=max_records_per_file,
    )
    staging_writer.trigger(availableNow=True).start(
        staging_dir, "parquet"
    ).awaitTermination()

    num_staged_files = len(
        spark.read.schema(source_df.schema).parquet(staging_dir).inputFiles()
    )
    if not num_staged_files:
        raise FileNotFoundError(f"The table {table} in {data_dir} has no file yet.")
    max_files_per_trigger = min(
        max(1, num_staged_files // MIN_MICRO_BATCHES),
        FILES_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return build_stream(
        stream_table(spark, staging_dir, table, max_files_per_trigger)
    ).catch_up(root)
