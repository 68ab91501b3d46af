"""Labels for reports: lists of reasons, filter choices and calendar periods."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    date_format,
    explode,
    expr,
    inline,
    lit,
    struct,
    trunc,
    when,
)

from jobmart.functions.cleaning import string_literals_sql
from jobmart.rules import ALL, UNKNOWN


def build_struct(**fields: Column | str | int | bool | None) -> Column:
    """A struct with the given field names. Plain Python values become literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def string_array(values: Iterable[str]) -> Column:
    """A literal array of strings."""
    return expr(f"CAST(array({string_literals_sql(*values)}) AS ARRAY<STRING>)")


def explode_structs(records: Iterable[Column]) -> Column:
    """Generator: turn structs of one shape into rows, with a column for each field."""
    return inline(array(*records))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """The array of the labels whose condition holds, in the mapping's order."""
    labels = array(*(when(holds, label) for label, holds in conditions.items()))
    return array_compact(labels.cast("array<string>"))


def explode_filter_values(value: Column) -> Column:
    """Generator: the filter choices that select a row, namely 'All' and its own non-null value."""
    return explode(
        when(value != ALL, array(lit(ALL), value)).otherwise(array(lit(ALL)))
    )


def week_start(moment: Column) -> Column:
    """The Monday on or before a date or timestamp."""
    return trunc(moment.cast("date"), "week")


def month_label(moment: Column) -> Column:
    """A date or timestamp written yyyy-MM, or 'Unknown' for null."""
    return coalesce(date_format(moment.cast("date"), "yyyy-MM"), lit(UNKNOWN))


def format_utc_midnight(day: Column) -> Column:
    """The start of a day as ISO 8601 text, like '2026-06-01T00:00:00+00:00'."""
    return concat(day.cast("string"), lit("T00:00:00+00:00"))
