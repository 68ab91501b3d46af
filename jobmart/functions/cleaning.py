"""Parsing and cleaning for the string fields of a posting.

The type conversions are SQL fragments, so the staging views in the catalog and the DataFrame
operators share one definition.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from jobmart.rules import NULL_PLACEHOLDERS

# Spark's built-in casts are too lenient for ingestion: they accept non-ASCII digits in a number,
# and '2026' or '2026-03-04 tbc' as a date. These patterns validate values before casting.
_MANTISSA_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = rf"{_MANTISSA_PATTERN}\s*\z"
_SCIENTIFIC_NUMBER_PATTERN = rf"{_MANTISSA_PATTERN}[eE][+-]?\d++\s*\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def parse_salary_sql(column: str) -> str:
    """Return SQL that parses the column as decimal(12,2), or yields null if it is invalid or out of range.

    A tiny value such as 1e-999999999 is treated as zero to avoid expanding its digits.
    """
    as_decimal = f"try_cast({column} AS DECIMAL(12, 2))"
    return (
        f"CASE WHEN {column} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN {as_decimal} "
        f"WHEN {column} RLIKE r'{_SCIENTIFIC_NUMBER_PATTERN}' "
        f"THEN if(abs(try_cast({column} AS DOUBLE)) < 0.001, 0, {as_decimal}) END"
    )


def parse_date_sql(column: str) -> str:
    """Return SQL that parses the column as a strict yyyy-MM-dd date, or yields null if it is invalid."""
    return f"CASE WHEN {column} RLIKE r'{_ISO_DATE_PATTERN}' THEN try_cast({column} AS DATE) END"


def clean_label_sql(column: str, default: str) -> str:
    """Return SQL that trims the column and replaces null or blank values with `default`."""
    return f"coalesce(nullif(trim({column}), ''), {string_literals_sql(default)})"


def string_literals_sql(*values: str) -> str:
    """Format one or more values as escaped, comma-separated SQL string literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )


def null_if_missing_sql(column: str) -> str:
    """Return SQL that replaces empty strings and placeholders such as 'N/A' with null."""
    return f"if({column} IN ({string_literals_sql('', *NULL_PLACEHOLDERS)}), NULL, {column})"


def is_missing(column: str) -> Column:
    """Check whether a raw value is null, empty or a placeholder. The result is never null."""
    return expr(f"{null_if_missing_sql(column)} IS NULL")


def is_unaccepted(column: str, accepted_values: Sequence[str]) -> Column:
    """Check whether a value is present but not in `accepted_values`. The result is never null."""
    return expr(
        f"coalesce({column}, '') NOT IN ({string_literals_sql('', *NULL_PLACEHOLDERS, *accepted_values)})"
    )
