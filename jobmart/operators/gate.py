"""Data quality gate: validates each batch or file and reports the failures that block its load.

A failure rejects the whole batch or file; a warning never does. Checks on columns that are absent
from the input are skipped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    bool_or,
    bround,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    expr,
    format_string,
    greatest,
    inline,
    isnull,
    lit,
    map_from_entries,
    posexplode_outer,
    size,
    sort_array,
    transform,
    transform_values,
    when,
    zeroifnull,
    zip_with,
)

from jobmart.functions.cleaning import (
    parse_date_sql,
    is_missing,
    is_unaccepted,
    null_if_missing_sql,
)
from jobmart.functions.labels import (
    matching_labels,
    explode_structs,
    build_struct,
    string_array,
    format_utc_midnight,
)
from jobmart.functions.numbers import rounded_ratio
from jobmart.operators.profiling import (
    date_quality,
    missing_counts,
    find_invalid_values,
    with_posted_day,
)
from jobmart.operators.skew import lookup_join
from jobmart.rules import DEFAULT_RULES, QualityRules
from jobmart.schemas import POSTING_FIELDS
from jobmart.sources.csv_files import columns_by_name, parse_error_by_name

REPORT_FIELDS = (
    "generated_at",
    "row_count",
    "column_count",
    "required_columns",
    "missing_columns",
    "duplicate_job_ids",
    "null_counts",
    "null_rates",
    "invalid_work_types",
    "invalid_currencies",
    "posted_date_quality",
    "warnings",
    "failures",
    "passed",
)


def batch_reports(
    feed: DataFrame, rules: QualityRules = DEFAULT_RULES, **more: Column
) -> DataFrame:
    """Return a quality report for each batch_id, covering the posting fields present in the feed.

    `more` holds additional named aggregates to compute in the same scan.
    """

    def collect_invalid_values(name: str) -> Column:
        return sort_array(
            collect_list(when(col("column_name") == name, col("bad_value")))
        )

    header, postings = _add_missing_fields(feed)
    counts = (
        with_posted_day(postings)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("row_count"),
            missing_counts(header).alias("columns"),
            _critical_columns_with_nulls(header, rules),
            count_if(is_missing("job_id") & ("job_id" in header)).alias("missing_ids"),
            date_quality(rules).alias("dates"),
            *(agg_expr.alias(name) for name, agg_expr in more.items()),
        )
    )
    violations = (
        find_invalid_values(postings, rules)
        .groupBy("batch_id")
        .agg(
            F.sum(when(col("column_name") == "job_id", col("row_count") - 1)).alias(
                "repeats"
            ),
            collect_invalid_values("work_type").alias("work_types"),
            collect_invalid_values("currency").alias("currencies"),
        )
    )
    metric_columns = {
        "header": string_array(header),
        # Missing ids are treated as one value, so all but the first count as duplicates.
        "duplicate_job_ids": zeroifnull("repeats")
        + greatest(col("missing_ids") - 1, lit(0)),
        "invalid_work_types": coalesce("work_types", array()),
        "invalid_currencies": coalesce("currencies", array()),
    }
    metrics = counts.join(violations, "batch_id", "left").withColumns(metric_columns)
    return _complete_report(metrics, rules).select("batch_id", *REPORT_FIELDS, *more)


def batch_failures(
    feed: DataFrame, rules: QualityRules = DEFAULT_RULES, **more: Column
) -> DataFrame:
    """Return (batch_id, row_count, failures) and `more`, rejecting the same batches as `batch_reports` from counts.

    Invalid work types are counted rather than collected, so each batch's row stays small however many there are.
    """
    header, postings = _add_missing_fields(feed)
    counts = postings.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        _critical_columns_with_nulls(header, rules),
        count_if(is_unaccepted("work_type", rules.work_types)).alias("invalid_rows"),
        *(agg_expr.alias(name) for name, agg_expr in more.items()),
    )
    id_counts = postings.groupBy(
        "batch_id", expr(null_if_missing_sql("job_id"))
    ).count()
    duplicate_count = F.sum(col("count") - 1) * int("job_id" in header)
    metrics = counts.join(
        id_counts.groupBy("batch_id").agg(duplicate_count.alias("duplicate_job_ids")),
        "batch_id",
    )
    metrics = metrics.withColumn(
        "missing_columns",
        _missing_columns(rules.required_columns, string_array(header)),
    )
    failures = _failure_messages(
        rules, _message_if_positive("work_type is invalid in %d row(s)", "invalid_rows")
    )
    return metrics.select("batch_id", "row_count", failures.alias("failures"), *more)


def with_file_report(
    parsed_files: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Add the `REPORT_FIELDS` to each parsed CSV file, resolving columns by header name. Requires no shuffle.

    `problem` holds the parse error of an unreadable file. Such a file fails the gate, and its other
    report fields should be ignored. If the input has no `path` column, it defaults to the file name.
    """
    parsed_files = (
        parsed_files
        if "path" in parsed_files.columns
        else parsed_files.withColumn("path", col("file_name"))
    )

    def distinct_invalid_values(name: str) -> Column:
        return sort_array(array_distinct(_unaccepted_cells(name, rules)))

    def count_dates(predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter("days", predicate))

    def count_nulls(name: Column, values: Column) -> Column:
        return build_struct(column_name=name, null_count=size(F.filter(values, isnull)))

    metric_columns = {
        "problem": parse_error_by_name(),
        "row_count": size("records").cast("bigint"),
        "columns": zip_with("header", "values", count_nulls),
        "null_critical": matching_labels(
            {name: exists(name, isnull) for name in rules.critical_columns}
        ),
        "duplicate_job_ids": size("job_id") - size(array_distinct("job_id")),
        "invalid_work_types": distinct_invalid_values("work_type"),
        "invalid_currencies": distinct_invalid_values("currency"),
        "dates": build_struct(
            invalid_count=count_dates(isnull),
            future_count=count_dates(lambda day: day > rules.as_of),
            stale_count=count_dates(lambda day: day < rules.stale_before),
            oldest_posted_date=format_utc_midnight(array_min("days")),
            newest_posted_date=format_utc_midnight(array_max("days")),
        ),
    }
    files_with_dates = columns_by_name(parsed_files).withColumn(
        "days", expr(f"transform(posted_date, text -> {parse_date_sql('text')})")
    )
    reports = _complete_report(
        files_with_dates.withColumns(metric_columns), rules
    ).select(*parsed_files.columns, "problem", *REPORT_FIELDS)
    return reports.withColumn("passed", col("passed") & col("problem").isNull())


def explode_report_messages(reports: DataFrame, key: str) -> DataFrame:
    """Explode each report's failures and warnings into rows, numbered from 1 within each severity."""
    severity_structs = (
        build_struct(severity=severity, messages=col(f"{severity}s"))
        for severity in ("failure", "warning")
    )
    return (
        reports.select(key, explode_structs(severity_structs))
        .select(key, "severity", posexplode_outer("messages").alias("index", "message"))
        .where(col("message").isNotNull())
        .select(key, "severity", (col("index") + 1).alias("message_no"), "message")
    )


def row_failure_reasons(
    rules: QualityRules = DEFAULT_RULES, is_duplicate: Column | None = None
) -> Column:
    """Return an array of the reasons a row would cause its batch or file to be rejected."""
    failure_conditions = {
        f"missing_{name}": is_missing(name) for name in rules.critical_columns
    }
    if is_duplicate is not None:
        failure_conditions["duplicate_job_id"] = is_duplicate
    failure_conditions["invalid_work_type"] = is_unaccepted(
        "work_type", rules.work_types
    )
    return matching_labels(failure_conditions)


def with_quarantine_reasons(
    feed: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Add `reasons`: the row's comma-separated failure reasons, empty if the row passes the gate."""
    posting_keys = ["batch_id", "job_id"]
    duplicate_ids = (
        feed.where(~is_missing("job_id"))
        .groupBy(*posting_keys)
        .agg((F.count("*") > 1).alias("_repeated"))
        .where("_repeated")
    )
    reasons = array_join(row_failure_reasons(rules, col("_repeated")), ",")
    return lookup_join(feed, duplicate_ids, posting_keys).select(
        *feed.columns, reasons.alias("reasons")
    )


def detect_header_drift(
    parsed_files: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each parsed file's header with the twelve expected posting fields.

    A 'reordered' layout is the risky case: it passes validation by column name but is loaded by position.
    """
    header = col("header")
    expected = string_array(POSTING_FIELDS)
    optional_columns = [
        name for name in POSTING_FIELDS if name not in rules.required_columns
    ]
    layout = (
        when(header == expected, "expected")
        .when(sort_array(header) == sort_array(expected), "reordered")
        .otherwise("different")
    )
    return parsed_files.select(
        "file_id",
        size(header).cast("bigint").alias("column_count"),
        array_join(_missing_columns(rules.required_columns, header), ", ").alias(
            "missing_required"
        ),
        array_join(_missing_columns(optional_columns, header), ", ").alias(
            "missing_optional"
        ),
        array_join(
            F.filter(header, lambda name: ~name.isin(*POSTING_FIELDS)), ", "
        ).alias("extra_columns"),
        layout.alias("layout"),
    )


def evaluate_expectations(
    parsed_files: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate each column expectation on each readable file. A failed expectation does not reject the file."""

    def build_result(
        expectation: str, name: str, unexpected_values: Column | None = None
    ) -> Column:
        unexpected_count = (
            None
            if unexpected_values is None
            else size(unexpected_values).cast("bigint")
        )
        return build_struct(
            expectation=expectation, column_name=name, unexpected_count=unexpected_count
        )

    results = array(
        *(build_result("column_exists", name) for name in rules.required_columns),
        *(
            build_result("not_null", name, F.filter(name, isnull))
            for name in rules.critical_columns
        ),
        *(
            build_result("in_set", name, _unaccepted_cells(name, rules))
            for name in rules.accepted_values
        ),
    )
    column_exists = array_contains("header", col("column_name"))
    unexpected_count = col("unexpected_count")
    return (
        columns_by_name(parsed_files)
        .select(
            "file_id", "header", inline(when(parse_error_by_name().isNull(), results))
        )
        .where(column_exists | unexpected_count.isNull())
        .withColumn("success", coalesce(unexpected_count == 0, column_exists))
        .drop("header")
    )


def _add_missing_fields(feed: DataFrame) -> tuple[list[str], DataFrame]:
    """Return the posting fields present in the feed, and the feed with the others added as null columns."""
    header = [name for name in POSTING_FIELDS if name in feed.columns]
    return header, feed.withColumns(
        {
            name: lit(None).cast("string")
            for name in POSTING_FIELDS
            if name not in header
        }
    )


def _critical_columns_with_nulls(header: Sequence[str], rules: QualityRules) -> Column:
    """Return an aggregate expression listing the critical columns in `header` that have missing values."""
    has_nulls = {
        name: bool_or(is_missing(name))
        for name in rules.critical_columns
        if name in header
    }
    return matching_labels(has_nulls).alias("null_critical")


def _unaccepted_cells(name: str, rules: QualityRules) -> Column:
    """Filter an array column from `columns_by_name` to the non-null values outside the accepted set."""
    return F.filter(name, lambda value: ~value.isin(*rules.accepted_values[name]))


def _complete_report(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the remaining `REPORT_FIELDS` to batch or file metrics.

    `columns` holds the null count for each name in `header`, and `null_critical` lists the critical
    columns that have missing values.
    """
    header = col("header")
    has_dates = array_contains(header, "posted_date")
    empty_date_stats = build_struct(
        invalid_count=0,
        future_count=0,
        stale_count=0,
        oldest_posted_date=None,
        newest_posted_date=None,
    )
    deduplicated_columns = F.filter(
        "columns",
        lambda entry, index: array_position(header, entry.column_name) == index + 1,
    )
    base_fields = {
        "generated_at": lit(rules.report_time()),
        "column_count": size(header).cast("bigint"),
        "required_columns": string_array(rules.required_columns),
        "missing_columns": _missing_columns(rules.required_columns, header),
        "null_counts": map_from_entries(deduplicated_columns),
        "dates": when(has_dates, col("dates")).otherwise(empty_date_stats),
    }
    derived_fields = {
        "null_rates": transform_values(
            "null_counts", lambda _, count: _null_rate(count).cast("double")
        ),
        "posted_date_quality": col("dates").withField("checked", has_dates),
        "warnings": _warning_messages(rules),
        "failures": _failure_messages(
            rules,
            _message_if_nonempty(
                "work_type has invalid value(s): %s", "invalid_work_types"
            ),
        ),
    }
    return (
        metrics.withColumns(base_fields)
        .withColumns(derived_fields)
        .withColumn("passed", size("failures") == 0)
    )


def _failure_messages(rules: QualityRules, work_type_message: Column) -> Column:
    def null_message(name: str) -> Column:
        return when(
            array_contains("null_critical", name), f"'{name}' contains null values"
        )

    return array_compact(
        array(
            _message_if_nonempty("missing required columns: %s", "missing_columns"),
            *map(null_message, rules.critical_columns),
            _message_if_positive(
                "job_id contains %d duplicate value(s)", "duplicate_job_ids"
            ),
            work_type_message,
        )
    )


def _warning_messages(rules: QualityRules) -> Column:
    def null_rate_message(entry: Column) -> Column:
        rate = _null_rate(entry.null_count)
        message = format_string(
            "'%s' is %d%% null", entry.column_name, bround(rate * 100).cast("int")
        )
        return when(rate >= rules.null_rate_warning, message)

    value_warnings = array(
        _message_if_nonempty(
            "currency has non-standard value(s): %s", "invalid_currencies"
        ),
        _message_if_positive(
            "posted_date has %d invalid value(s)", "dates.invalid_count"
        ),
        _message_if_positive(
            "posted_date has %d future-dated record(s)", "dates.future_count"
        ),
        _message_if_positive(
            f"posted_date has %d record(s) older than {rules.stale_days} days",
            "dates.stale_count",
        ),
    )
    return array_compact(
        concat(transform("columns", null_rate_message), value_warnings)
    )


def _message_if_nonempty(template: str, array_column: str) -> Column:
    return when(
        size(array_column) > 0, format_string(template, array_join(array_column, ", "))
    )


def _message_if_positive(template: str, count_column: str) -> Column:
    return when(col(count_column) > 0, format_string(template, count_column))


def _null_rate(null_count: Column) -> Column:
    return rounded_ratio(null_count, col("row_count"))


def _missing_columns(names: Sequence[str], header: Column) -> Column:
    return array_except(string_array(names), header)
