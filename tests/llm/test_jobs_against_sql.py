"""Compare corpus jobs that have a SQL equivalent against DuckDB."""

import duckdb
import pytest

from jobmart.llm import jobs, jobs_sql
from jobmart.llm.tables import CORPUS_SCHEMAS
from tests.support import assert_same_rows

SQL_BY_JOB = {
    jobs.find_contamination: jobs_sql.CONTAMINATION_SQL,
    jobs.remove_repeated_passages: jobs_sql.WORDS_AFTER_DEDUP_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as conn:
        for table_name in CORPUS_SCHEMAS:
            conn.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(SQL_BY_JOB[job]).to_arrow_table()
    actual = job(spark, sample_dir).toArrow()
    assert actual.schema.types == expected.schema.types
    assert assert_same_rows(actual.to_pylist(), expected.to_pylist()) > 0
