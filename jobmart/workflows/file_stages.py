"""Validate, load and enrich files in three stages, each with its own audit record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index, when, zeroifnull

from jobmart.operators.skew import SizedTable
from jobmart.rules import DEFAULT_RULES, QualityRules
from jobmart.sources.csv_files import parse_csv_files
from jobmart.sources.store import Snapshot
from jobmart.workflows.enrichment import enrich_pending
from jobmart.workflows.loading import load_files
from jobmart.workflows.validation import validate_files

_COUNT_COLUMNS = ("descriptions_processed", "pairs_extracted")


def run_stages(
    files: DataFrame,
    tables: Snapshot,
    report_dir: str,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Validate the CSV `files`, load those that pass into `tables`, and enrich all pending jobs once.

    Returns one summary row per file: the validation result, the report's file name and timestamp, the
    loaded row count, and enrichment counts for the jobs last loaded from that file. An extra row with a
    null `file_id` holds the enrichment counts for all other pending jobs.
    """
    reports = validate_files(parse_csv_files(files), report_dir, rules)
    valid_file_ids = SizedTable.of(
        reports.where("passed").select("file_id")
    ).broadcast_if_small()
    loaded = load_files(
        tables, parse_csv_files(files.join(valid_file_ids, "file_id", "left_semi"))
    )
    enriched = enrich_pending(loaded, log_by="file_id")

    enrichment_counts = tables.spark.sql(
        f"SELECT bigint(NULL) AS file_id, 0L AS {_COUNT_COLUMNS[0]}, 0L AS {_COUNT_COLUMNS[1]}"
    )
    if enriched is not loaded:
        run_log = enriched["enrichment_log"].where(col("version") == enriched.version)
        log_with_delivery = run_log.join(
            valid_file_ids.withColumn("delivery", col("file_id")), "file_id", "left"
        )
        enrichment_counts = enrichment_counts.union(
            log_with_delivery.select(
                "delivery", "descriptions_processed", "pairs_found"
            )
        )
    enrichment_counts = enrichment_counts.groupBy("file_id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )

    load_counts = (
        loaded["file_log"]
        .where("accepted")
        .selectExpr("file_id", "row_count rows_loaded")
        .join(valid_file_ids, "file_id")
    )
    is_readable = col("problem").isNull()
    file_summary = (
        reports.join(load_counts, "file_id", "left")
        .join(enrichment_counts, "file_id", "left")
        .select(
            "file_id",
            "passed",
            when(is_readable, substring_index("path", "/", -1)).alias("report_file"),
            when(is_readable, col("generated_at")).alias("generated_at"),
            col("rows_loaded").isNotNull().alias("loaded"),
            *(
                zeroifnull(name).alias(name)
                for name in ("rows_loaded", *_COUNT_COLUMNS)
            ),
        )
    )
    return file_summary.unionByName(
        enrichment_counts.where(col("file_id").isNull()), allowMissingColumns=True
    )
