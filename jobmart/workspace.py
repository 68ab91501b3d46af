"""Persist intermediate results in the cluster's shared folder so that they survive executor loss."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from jobmart.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

T = TypeVar("T")

_ship_lock = threading.Lock()
_shipped_to: set[str] = set()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (`spark.checkpoint.dir`), which is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="jobmart-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return `output_dir` if given, otherwise a unique path inside the shared folder."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_shared_folder(spark)}/jobmart/{prefix}-{uuid.uuid4().hex[:12]}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so Python tasks can import it, regardless of the launch directory.

    A package loaded from an archive is skipped, as it was already distributed through `--py-files`.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, resolve_output_folder(spark, None, "code"))
        archive_name = f"jobmart-{uuid.uuid4().hex[:12]}.zip"
        folder.create_file(archive_name, buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{archive_name}")
        _shipped_to.add(sc.applicationId)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and evaluate the aggregates in `metrics` during the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def materialize_as_table(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `rows` as a Parquet table, which supports column pruning.

    This also gives Spark accurate size statistics. A checkpoint keeps its plan's size estimate, which iterative
    self-joins raise to a power on every iteration, until computing the estimate takes longer than the query.
    """
    folder = resolve_output_folder(rows.sparkSession, path, "table")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder inside the shared folder, for tables that are not read after the block exits."""
    with Folder(spark, f"{get_shared_folder(spark)}/jobmart").scratch() as path:
        yield path


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition `rows` across all cores if the scan has too few partitions for text-heavy processing.

    A large table already has more partitions than the cluster has cores and is returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() * 2 <= parallelism
        else rows
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
