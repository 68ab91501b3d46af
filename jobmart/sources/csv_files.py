"""Parse landed CSV files from their full contents in `file_text`, reporting parse errors per file.

Spark's CSV reader silently repairs malformed quoting and cannot reject individual files, which
an all-or-nothing load requires. Records and fields are instead parsed with regular expressions that
follow RFC 4180. Each file is processed within its own row, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    get,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    substr,
    transform,
    when,
)

from jobmart.functions.cleaning import null_if_missing_sql
from jobmart.schemas import POSTING_FIELDS

# A record ends at the next unquoted LF or CRLF. Empty lines do not match, so they are skipped.
_RECORD_PATTERN = r'(?:[^"\r\n]++|\r(?!\n)|"[^"]*+"?)++'
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_BYTE_ORDER_MARK = "\ufeff"


def parse_csv_files(files_df: DataFrame) -> DataFrame:
    """Filter to '.csv' files and parse their contents into fields.

    Adds `header` (column names; empty if missing or badly quoted), `records` (the fields of each
    data record) and `is_badly_quoted`. An empty field is null if unquoted and an empty string if quoted.
    """
    text = col("file_text")
    text_without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    first_line = get("_lines", 0)
    header_names = transform(
        _parse_fields(first_line), lambda name: coalesce(name, lit(""))
    )
    has_bad_header = first_line.isNotNull() & (size("header") == 0)
    return (
        files_df.where(col("file_name").endswith(".csv"))
        .withColumn(
            "_lines", regexp_extract_all(text_without_bom, lit(_RECORD_PATTERN), 0)
        )
        .withColumn("header", coalesce(header_names, array()))
        .withColumn(
            "records", transform(F.slice("_lines", 2, size("_lines")), _parse_fields)
        )
        .withColumn("is_badly_quoted", has_bad_header | exists("records", isnull))
        .drop("_lines")
    )


def parse_error_by_position() -> Column:
    """Return the error that prevents mapping a parsed file to the posting fields by position, or null."""
    field_count = len(POSTING_FIELDS)
    return when(col("is_badly_quoted"), "broken quoting").when(
        exists("records", lambda fields: size(fields) != field_count),
        f"a record does not have {field_count} fields",
    )


def parse_error_by_name() -> Column:
    """Return the error that prevents reading a parsed file by header name, or null."""
    has_extra_fields = exists("records", lambda fields: size(fields) > size("header"))
    return (
        when(col("is_badly_quoted"), "broken quoting")
        .when(size("header") == 0, "no header")
        .when(has_extra_fields, "a record is longer than the header")
    )


def records_by_position(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode well-formed files into records for loading, mapping fields by position and ignoring the header.

    Null placeholders remain strings. `passthrough_cols` are file-level columns to copy to each record.
    """
    field_exprs = (
        f"fields[{index}] AS {name}" for index, name in enumerate(POSTING_FIELDS)
    )
    records_df = _explode_records(
        parsed_df, col("records"), parse_error_by_position(), *passthrough_cols
    )
    return records_df.selectExpr(
        "file_id", "record_no", *field_exprs, *passthrough_cols
    )


def columns_by_name(parsed_df: DataFrame) -> DataFrame:
    """Add per-column value arrays for validation, mapped by header name with missing values set to null.

    `values` holds one array per header column, with short records padded with nulls. Each posting
    field also gets its own array column, which is empty if the field is not in the header.
    """
    cell_expr = null_if_missing_sql("get(fields, position)")
    values_expr = f"transform(header, (name, position) -> transform(records, fields -> {cell_expr})) AS values"
    field_exprs = (
        f"coalesce(get(values, int(array_position(header, '{name}')) - 1), array()) AS {name}"
        for name in POSTING_FIELDS
    )
    return parsed_df.selectExpr("*", values_expr).selectExpr("*", *field_exprs)


def records_by_name(parsed_df: DataFrame) -> DataFrame:
    """Explode well-formed files into records using `columns_by_name`. Fields not in the header are null."""
    # Include `records` in the zip to get one row per record even if the header has no posting fields.
    zipped = arrays_zip("records", *POSTING_FIELDS)
    records_df = _explode_records(
        columns_by_name(parsed_df), zipped, parse_error_by_name()
    )
    return records_df.select(
        "file_id", "record_no", *(f"fields.{name}" for name in POSTING_FIELDS)
    )


def _explode_records(
    parsed_df: DataFrame, records: Column, parse_error: Column, *passthrough_cols: str
) -> DataFrame:
    # Drop malformed files by exploding null. A filter on `parse_error` would be pushed down and repeat the parsing.
    exploded_records = posexplode(when(parse_error.isNull(), records)).alias(
        "index", "fields"
    )
    return parsed_df.select("file_id", *passthrough_cols, exploded_records).withColumn(
        "record_no", col("index").cast("bigint") + 1
    )


def _parse_fields(line: Column) -> Column:
    """Parse a record into an array of fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(line.rlike(_VALID_RECORD_PATTERN), transform(raw_fields, _unquote))


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)
