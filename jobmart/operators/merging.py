"""Validation and upsert logic for loading deliveries (batches or files) into the raw table.

Each delivery is applied atomically, and the latest accepted version of a job is retained. Any number of
deliveries can therefore be merged in one pass, with the same result as applying them sequentially.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_union,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    lit,
    map_from_arrays,
    size,
    to_json,
    when,
)

from jobmart.functions.keys import fingerprint
from jobmart.functions.labels import matching_labels, string_array
from jobmart.functions.text import find_keywords
from jobmart.operators.gate import batch_failures, batch_reports
from jobmart.operators.profiling import count_duplicate_ids
from jobmart.operators.skew import USAGE_COUNT, SizedTable, latest_per_key, lookup_join
from jobmart.rules import DEFAULT_RULES, DEFAULT_SKILLS, FIELD_LIMITS, QualityRules
from jobmart.schemas import CONTENT_FIELDS, POSTING_FIELDS
from jobmart.sources.csv_files import parse_error_by_position, records_by_position

# Columns of the audit logs that record each delivery's load decision.
BATCH_LOG_COLUMNS = ("batch_id", "row_count", "accepted", "reasons")
FILE_LOG_COLUMNS = ("file_id", "file_name", "row_count", "accepted", "reasons")


def count_constraint_violations(postings: DataFrame, key: str) -> DataFrame:
    """Return one row per delivery with its count of `violations` per raw-table constraint and a `loadable` flag."""
    row_rules = _null_rules() | _length_rules()
    counts = postings.groupBy(key).agg(
        *(
            expr(f"count_if({predicate}) AS {rule}")
            for rule, predicate in row_rules.items()
        )
    )
    rule_names = [*row_rules, "repeated_job_id"]
    violations = map_from_arrays(string_array(rule_names), array(*rule_names)).alias(
        "violations"
    )
    is_loadable = (greatest(*rule_names) == 0).alias("loadable")
    return counts.join(
        count_duplicate_ids(postings, [key], "repeated_job_id"), key
    ).select(key, violations, is_loadable)


def evaluate_batches(feed: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return each batch's quality report with an `accepted` flag and any rejection `reasons`.

    A batch must pass the quality gate, which validates the table's key, and satisfy the field length limits.
    """
    return _apply_batch_gate(batch_reports, feed, rules)


def get_batch_decisions(
    feed: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> SizedTable:
    """Compute the `BATCH_LOG_COLUMNS` of `evaluate_batches` without reading descriptions or collecting value lists."""
    return SizedTable.of(
        _apply_batch_gate(batch_failures, feed, rules).select(*BATCH_LOG_COLUMNS)
    )


def evaluate_files(parsed_files: DataFrame, gated: bool = False) -> DataFrame:
    """Add the `FILE_LOG_COLUMNS` to CSV files already split into records. Requires no shuffle.

    A file must be parseable by column position and satisfy the raw table's constraints. If `gated`, the
    files come from `with_file_report` and must also have passed the quality gate.
    """

    def field_sql(name: str) -> str:
        return f"get(fields, {POSTING_FIELDS.index(name)})"

    def flag_violations(rules: dict[str, str]) -> dict[str, Column]:
        return {
            rule: expr(f"exists(records, fields -> {predicate})")
            for rule, predicate in rules.items()
        }

    job_ids = expr(
        f"array_compact(transform(records, fields -> {field_sql('job_id')}))"
    )
    duplicate_check = {"repeated_job_id": size(array_distinct(job_ids)) < size(job_ids)}
    violations = matching_labels(
        flag_violations(_null_rules(field_sql))
        | duplicate_check
        | flag_violations(_length_rules(field_sql))
    )
    parse_error = parse_error_by_position()
    reasons = when(parse_error.isNull(), violations).otherwise(array(parse_error))
    if gated:
        gate_failures = when(col("problem").isNull(), col("failures")).otherwise(
            array("problem")
        )
        reasons = array_union(gate_failures, reasons)
    return _with_load_decision(
        parsed_files.withColumn("row_count", size("records").cast("bigint")), reasons
    )


def accepted_feed_rows(feed: DataFrame, decisions: SizedTable) -> DataFrame:
    """Return the rows of accepted batches in the raw-table schema plus batch_id, pending enrichment."""
    accepted_batches = decisions.where("accepted").select(
        "batch_id", f"row_count AS {USAGE_COUNT}"
    )
    return lookup_join(
        _as_raw_rows(feed, "batch_id", "fetched_at"),
        accepted_batches,
        ["batch_id"],
        "left_semi",
    )


def accepted_file_rows(evaluated_files: DataFrame) -> DataFrame:
    """Return the records of accepted files in the raw-table schema plus file_id, pending enrichment."""
    return _as_raw_rows(
        records_by_position(evaluated_files.where("accepted"), "landed_at"),
        "file_id",
        "landed_at",
    )


def filter_loadable_lines(lines: DataFrame, violation_counts: SizedTable) -> DataFrame:
    """Filter `parse_json_lines` output to the files that `count_constraint_violations` marks as loadable.

    The result has the same schema as `accepted_file_rows`.
    """
    loadable_files = violation_counts.where("loadable").select("file_id")
    return lookup_join(
        _as_raw_rows(lines, "file_id", "landed_at"),
        loadable_files,
        ["file_id"],
        "left_semi",
    )


def deduplicate_by_latest_batch(df: DataFrame) -> DataFrame:
    """Keep each job's row with the highest batch_id, even if that batch was fetched earlier."""
    return latest_per_key(df, ["job_id"], ["batch_id"])


def deduplicate_by_latest_file(df: DataFrame) -> DataFrame:
    """Keep each job's row from the most recently landed file, breaking ties by highest file_id."""
    return latest_per_key(df, ["job_id"], ["ingested_at", "file_id"])


def with_null_delivery_key(raw_jobs: DataFrame, key: str) -> DataFrame:
    """Add a null delivery column `key` so that stored postings match the schema of merged ones."""
    return raw_jobs.withColumn(key, lit(None).cast("bigint"))


def compute_load_counts(
    raw_jobs: DataFrame,
    accepted_rows: DataFrame,
    decisions: DataFrame,
    skills: Sequence[str] = DEFAULT_SKILLS,
) -> DataFrame:
    """Count each batch's inserted, changed and unchanged rows, and the resulting enrichment workload.

    `accepted_rows` is the output of `accepted_feed_rows`. Job ids are unique within an accepted batch, so each
    window partition has at most one row per batch. Rows carry a fingerprint instead of the full text.
    """
    first_batch = decisions.where("accepted").agg(F.min("batch_id")).scalar()
    is_pending = ~col("is_parsed")
    versions = accepted_rows.unionByName(
        with_null_delivery_key(raw_jobs, "batch_id")
    ).select(
        "job_id",
        "batch_id",
        fingerprint(to_json(array(*CONTENT_FIELDS))).alias("content"),
        when(is_pending, size(find_keywords(col("job_description"), skills))).alias(
            "pairs"
        ),
    )
    job_window = Window.partitionBy("job_id").orderBy(asc_nulls_first("batch_id"))
    is_incoming = col("batch_id").isNotNull()
    # A stored pending job is parsed after the first accepted batch, unless that batch replaces it.
    is_backlog = col("pairs").isNotNull() & ~col("replaced_in").eqNullSafe(
        col("first_batch")
    )
    counts = (
        versions.withColumns(
            {
                "old_content": lag("content").over(job_window),
                "replaced_in": lead("batch_id").over(job_window),
                "first_batch": first_batch,
            }
        )
        .where(is_incoming | is_backlog)
        .groupBy(coalesce("batch_id", "first_batch").alias("batch_id"))
        .agg(
            count_if(is_incoming).alias("rows_loaded"),
            count_if(is_incoming & col("old_content").isNull()).alias("inserted"),
            count_if(col("content") != col("old_content")).alias("changed"),
            count_if(col("content") == col("old_content")).alias("unchanged"),
            count("*").alias("descriptions_processed"),
            F.sum("pairs").alias("pairs_extracted"),
        )
    )
    return (
        decisions.select("batch_id", "accepted")
        .join(counts, "batch_id", "left")
        .fillna(0)
    )


def _null_rules(field_sql: Callable[[str], str] = str) -> dict[str, str]:
    """Return a SQL violation predicate for each not-null rule. `field_sql` maps a field name to its SQL expression."""
    return {
        f"null_{name}": f"{field_sql(name)} IS NULL" for name in ("job_id", "title")
    }


def _length_rules(field_sql: Callable[[str], str] = str) -> dict[str, str]:
    """Return a SQL violation predicate for each field length limit. See `_null_rules` for `field_sql`."""
    return {
        f"too_long_{name}": f"length({field_sql(name)}) > {limit}"
        for name, limit in FIELD_LIMITS.items()
    }


def _apply_batch_gate(
    gate_fn: Callable[..., DataFrame], feed: DataFrame, rules: QualityRules
) -> DataFrame:
    length_violations = matching_labels(
        {rule: expr(f"any({predicate})") for rule, predicate in _length_rules().items()}
    )
    return _with_load_decision(
        gate_fn(feed, rules, over_long=length_violations),
        concat("failures", "over_long"),
    ).drop("over_long")


def _with_load_decision(deliveries: DataFrame, reasons: Column) -> DataFrame:
    decision_cols = {
        "accepted": size("reasons") == 0,
        "reasons": array_join("reasons", "; "),
    }
    return deliveries.withColumn("reasons", reasons).withColumns(decision_cols)


def _as_raw_rows(postings: DataFrame, key: str, timestamp_col: str) -> DataFrame:
    return postings.selectExpr(
        *POSTING_FIELDS, "false AS is_parsed", f"{timestamp_col} AS ingested_at", key
    )
