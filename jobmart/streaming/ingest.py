"""Validate, merge and enrich posting files as they land."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from jobmart.operators import merging
from jobmart.operators.gate import with_file_report
from jobmart.operators.matching import PAIR_KEY, Matcher, match_keywords
from jobmart.operators.skew import SizedTable
from jobmart.rules import DEFAULT_RULES, QualityRules
from jobmart.sources.csv_files import parse_csv_files
from jobmart.sources.store import Append, Change, Snapshot
from jobmart.streaming.runner import TableStream
from jobmart.workflows.enrichment import append_new_job_skills
from jobmart.workflows.loading import build_file_rows_upsert
from jobmart.workflows.validation import save_file_reports
from jobmart.workspace import materialize


def gated_ingest(
    files: DataFrame,
    raw_jobs: DataFrame,
    job_skills: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    matcher: Matcher = match_keywords,
    report_dir: str | None = None,
) -> TableStream:
    """Maintain `raw_jobs` and `job_skills` from a stream of landed files.

    Every CSV file gets a report in `report_dir` (by default `<root>/quality`) and a row in
    `file_log`. A file that fails the quality gate or load rules is quarantined in `rejected_files` with
    its failure reasons and changes nothing else. A file that arrives after a newer one still adds its
    skills, but does not overwrite newer postings.
    """

    def build_changes(batch: DataFrame, tables: Snapshot) -> dict[str, Change]:
        is_rejected = ~col("accepted")
        evaluated_files = merging.evaluate_files(
            with_file_report(parse_csv_files(batch), rules), gated=True
        )
        evaluated_files = materialize(
            evaluated_files.withColumn("file_text", when(is_rejected, col("file_text")))
        )
        save_file_reports(evaluated_files, report_dir or f"{tables.root}/quality")
        accepted_rows = merging.accepted_file_rows(evaluated_files).withColumn(
            "is_parsed", lit(True)
        )
        skill_matches = SizedTable.of(
            matcher(accepted_rows).select(*PAIR_KEY).distinct()
        )
        return {
            "raw_jobs": build_file_rows_upsert(tables, accepted_rows),
            "job_skills": append_new_job_skills(tables, skill_matches),
            "file_log": Append(evaluated_files.select(*merging.FILE_LOG_COLUMNS)),
            "rejected_files": Append(
                evaluated_files.where(is_rejected).select(*batch.columns, "reasons")
            ),
        }

    initial_tables = {
        "raw_jobs": merging.with_null_delivery_key(raw_jobs, "file_id"),
        "job_skills": job_skills,
    }
    return TableStream(files, build_changes, initial_tables)
