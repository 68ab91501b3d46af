"""Line-by-line parsing of landed JSON Lines files whose full content is in `file_text`."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    json_array_length,
    lit,
    posexplode,
    regexp_replace,
    split,
    when,
)

from jobmart.schemas import POSTING_FIELDS, POSTING_SCHEMA

# Spark's JSON functions accept single quotes, unescaped control characters and some invalid escapes.
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_OBJECT_WITH_VALID_STRINGS_PATTERN = rf"""\A\s*+\{{(?:[^"']++|{_STRING_PATTERN})*+\z"""

# They also round-trip numbers through a double. To preserve the original text, each numeric literal is
# wrapped in unique markers and quoted before parsing. The markers and quotes are stripped afterwards.
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)(-?\d[\d.eE+-]*+)'
_NUMBER_MARKER = f"n{uuid.uuid4().hex}"
_MARKED_NUMBER_PATTERN = rf'"?{_NUMBER_MARKER}([\d.eE+-]++){_NUMBER_MARKER}"?'


def parse_json_lines(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse the '.jsonl' files into one row per non-blank line.

    Returns file_id, line_no, is_corrupt, the twelve posting fields, and `corrupt_text`, which holds
    the raw line if it is not exactly one JSON object. Numbers keep their original text.
    `passthrough_cols` lists file-level columns to copy to each row.
    """
    line = col("line")
    is_corrupt = col("is_corrupt")
    marked_line = regexp_replace(
        when(~is_corrupt, line),
        _NEXT_NUMBER_PATTERN,
        f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"',
    )
    return (
        files.where(col("file_name").endswith(".jsonl"))
        .select(
            "file_id",
            *passthrough_cols,
            posexplode(split("file_text", "\n")).alias("index", "line"),
        )
        .where(line.rlike(r"\S"))
        .withColumn("is_corrupt", ~_is_single_json_object(line))
        .withColumn("posting", from_json(marked_line, POSTING_SCHEMA))
        .select(
            "file_id",
            (col("index") + 1).cast("bigint").alias("line_no"),
            "is_corrupt",
            *(
                _strip_number_markers(col("posting")[name]).alias(name)
                for name in POSTING_FIELDS
            ),
            when(is_corrupt, line).alias("corrupt_text"),
            *passthrough_cols,
        )
    )


def _strip_number_markers(value: Column) -> Column:
    return when(
        value.contains(_NUMBER_MARKER),
        regexp_replace(value, _MARKED_NUMBER_PATTERN, "$1"),
    ).otherwise(value)


def _is_single_json_object(line: Column) -> Column:
    """Check whether the line is exactly one JSON object. The result is never null.

    Spark stops parsing after the first value and would accept '{...} junk'. To detect trailing content, wrap
    the line in an array and check that its length is one, and two after appending another element.
    """

    def array_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), line, lit(suffix)))

    is_single_value = array_length("]").eqNullSafe(1) & array_length(",0]").eqNullSafe(
        2
    )
    return line.rlike(_OBJECT_WITH_VALID_STRINGS_PATTERN) & is_single_value
