"""Test helpers for building input data and comparing results."""

import math
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from jobmart.operators.skew import BROADCAST_SETTING
from jobmart.schemas import POSTING_FIELDS, TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2026, 6, 1)

# Disable broadcasts so that every join and quantile uses its large-table code path.
NO_BROADCAST_SETTINGS = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(18,8)": pa.decimal128(18, 8),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_posting(job_id, **fields):
    """Build a valid posting, with `fields` overriding or extending the defaults."""
    return {
        "job_id": job_id,
        "title": "Engineer",
        "company_name": "Acme",
        "city": "Austin",
        "state": "TX",
        "country": "USA",
        "posted_date": "2026-06-01",
        "salary_min": "100",
        "salary_max": "200",
        "currency": "USD",
        "work_type": "Remote",
        "job_description": "Nothing special.",
        **fields,
    }


def stored(job_id, **fields):
    """Build a `raw_jobs` row."""
    return make_posting(
        job_id, **{"is_parsed": True, "ingested_at": datetime(2026, 5, 1), **fields}
    )


def feed(*batches):
    """Build `posting_feed` rows from batches of postings. In batch n, `fetched_at` defaults to `BASE_TIMESTAMP` + n days."""
    rows = [
        {
            "batch_id": batch_id,
            "source_name": "board",
            "fetched_at": BASE_TIMESTAMP + timedelta(days=batch_id),
            **row,
        }
        for batch_id, batch in enumerate(batches, start=1)
        for row in batch
    ]
    return [{"row_id": row_id, **row} for row_id, row in enumerate(rows, start=1)]


def pairs(**skills_by_job):
    """Build `job_skills` rows, one per job-skill pair."""
    return [
        {"job_id": job_id, "skill_name": name}
        for job_id, names in skills_by_job.items()
        for name in names
    ]


def make_csv_text(postings, header=POSTING_FIELDS, line_end="\n"):
    """Serialize postings to CSV, writing nulls as empty fields and quoting all other values."""

    def format_field(value):
        return "" if value is None else '"' + value.replace('"', '""') + '"'

    lines = [
        ",".join(header),
        *(",".join(format_field(row.get(name)) for name in header) for row in postings),
    ]
    return line_end.join(lines) + line_end


def make_landing_files(*texts, suffix=".csv"):
    """Build `landing_files` rows with `landed_at` timestamps one hour apart."""
    return [
        {
            "file_id": n,
            "file_name": f"jobs_{n}{suffix}",
            "landed_at": BASE_TIMESTAMP + timedelta(hours=n),
            "file_text": text,
        }
        for n, text in enumerate(texts, start=1)
    ]


def make_arrow_table(table_name, rows):
    """Build an Arrow table from `rows` using the declared schema of `table_name`."""
    fields = (column.split(" ") for column in TABLE_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def make_df(spark, table_name, rows):
    """Build a DataFrame from `rows` using the declared schema of `table_name`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir, **rows):
    """Write every input table to `data_dir` as Parquet and return the directory path."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.pop(name, [])), data_dir / f"{name}.parquet"
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(data_dir)


def read_rows(data_dir, table_name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, selecting only `columns` if given."""
    return _sort_rows(
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    )


def physical_plan(df):
    """Return the formatted physical plan. `explain` only prints it, and capturing stdout is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_sql(sql, data_dir):
    """Run a DuckDB query over the input tables and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match within float tolerance, ignoring row order. Return the row count."""
    assert len(actual) == len(expected)
    assert all(
        list(left) == list(right) for left, right in zip(actual[:1], expected[:1])
    )
    sorted_results = [
        _sort_rows(tuple(row.values()) for row in rows) for rows in (actual, expected)
    ]
    for left, right in zip(*sorted_results):
        assert all(map(_same_value, left, right)), f"{left} != {right}"
    return len(actual)


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame's columns, types and rows match a DuckDB query result. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    return assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _sort_rows(rows):
    def sort_key(row):
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (type(value).__name__, 0 if value is None else value)
            for value in floats_last
        ]

    return sorted(rows, key=sort_key)


def _same_value(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
