"""Writer for data quality reports, with one JSON file per report."""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, to_json

from jobmart.sources.files import Folder
from jobmart.workspace import ship_library


def save_reports(reports: DataFrame, output_dir: str, stem: Column) -> None:
    """Write each row, including null fields, to `<output_dir>/<stem>_quality.json`, overwriting any existing report.

    Tasks write the files directly because Spark's writer does not support custom file names.
    Each write is atomic and idempotent, so task retries are safe.
    """
    ship_library(reports.sparkSession)
    target = Folder(reports.sparkSession, output_dir).create().for_tasks()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for report in batch.to_pylist():
                # The stem comes from the data, so URL-encode it to prevent path traversal.
                with target.write(
                    f"{quote(report['stem'], safe='')}_quality.json"
                ) as file:
                    file.write(f"{report['json']}\n".encode())
            yield batch.select(["stem"])

    report_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    documents = reports.select(stem.alias("stem"), report_json.alias("json"))
    documents.mapInArrow(write_partition, "stem string").write.format("noop").mode(
        "append"
    ).save()
