"""DuckDB reference queries for the jobs that build, test and update the marts."""

from jobmart.operators.assertions import MODEL_ASSERTIONS, NOT_NULL, UNIQUE, Assertion
from jobmart.plans.common_sql import MERGED, MODEL_CTES, fact_cte, staging_cte

_LEAD_COLUMNS = {
    "stg_jobs": ("view", "job_id"),
    "stg_skills": ("view", "job_id"),
    "dim_companies": ("table", "company_key"),
    "dim_locations": ("table", "location_key"),
    "dim_skills": ("table", "skill_key"),
    "fct_jobs": ("table", "job_key"),
    "bridge_job_skills": ("table", "job_key"),
}

MODEL_SUMMARY = f"WITH {MODEL_CTES} " + " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{materialization}' AS kind, count(*) AS row_count, count(DISTINCT {key}) AS key_count,
        min({key}) AS min_key, max({key}) AS max_key FROM {model}"""
    for model, (materialization, key) in _LEAD_COLUMNS.items()
)


def _violations_query(assertion: Assertion) -> str:
    """Build a query for the values that violate an assertion, with their row counts."""
    model, column = assertion.model, assertion.column
    if assertion.check == NOT_NULL:
        violation_condition = f"{column} IS NULL"
    elif assertion.check == UNIQUE:
        violation_condition = f"count({column}) > 1"
    else:
        violation_condition = (
            f"{column} NOT IN (SELECT {column} FROM {assertion.parent})"
        )
    return f"SELECT {column} AS key_value, count(*) AS row_count FROM {model} GROUP BY {column} HAVING {violation_condition}"


def _assertion_labels(assertion: Assertion) -> str:
    return f"'{assertion.model}' AS model, '{assertion.column}' AS column_name, '{assertion.check}' AS check_name"


ASSERTION_FAILURES = " UNION ALL ".join(
    f"""SELECT {_assertion_labels(assertion)}, coalesce(sum({"1" if assertion.check == UNIQUE else "row_count"}), 0)::BIGINT AS failures
    FROM ({_violations_query(assertion)})"""
    for assertion in MODEL_ASSERTIONS
)

ASSERTION_RESULTS = (
    f"WITH {MODEL_CTES} SELECT *, failures = 0 AS passed FROM ({ASSERTION_FAILURES})"
)

VIOLATING_KEYS = f"WITH {MODEL_CTES} " + " UNION ALL ".join(
    f"SELECT {_assertion_labels(assertion)}, * FROM ({_violations_query(assertion)})"
    for assertion in MODEL_ASSERTIONS
    if assertion.column.endswith("_key") and assertion.check != NOT_NULL
)

UNACCEPTED_WORK_TYPES = f"""
WITH {MODEL_CTES}
SELECT work_type, count(*) AS job_count, min(job_id) AS first_job_id
FROM fct_jobs WHERE work_type NOT IN ('Remote', 'Hybrid', 'Onsite') GROUP BY work_type
"""

SALARY_RANGE_VIOLATIONS = f"""
WITH {MODEL_CTES}
SELECT job_id, job_title, f.salary_min, f.salary_max, f.salary_min - f.salary_max > 0.001 AS is_inverted,
    f.salary_min <= 0 OR f.salary_max <= 0 AS is_not_positive,
    s.salary_min IS NULL OR s.salary_max IS NULL AS is_imputed
FROM fct_jobs f JOIN stg_jobs s USING (job_id) WHERE is_inverted OR is_not_positive
"""

BRIDGE_DENSITY = """
SELECT load_month, count(*) AS job_count, sum(pairs)::BIGINT AS bridge_rows, avg(pairs) AS mean_skills_per_job,
    avg((pairs = 0)::INT) AS share_without_skills, max(pairs) AS max_skills
FROM (
    SELECT unnest(['All', coalesce(strftime(ingested_at, '%Y-%m'), 'Unknown')]) AS load_month,
        (SELECT count(*) FROM job_skills WHERE job_skills.job_id = raw_jobs.job_id) AS pairs
    FROM raw_jobs)
GROUP BY load_month
"""

INCREMENTAL_FACT = f"""
WITH {MODEL_CTES}, {MERGED}, {staging_cte("loaded", "merged")},
newer AS (
    SELECT * FROM loaded WHERE posted_date > (SELECT max(posted_date) FROM fct_jobs) OR NOT EXISTS (FROM fct_jobs)),
{fact_cte("fresh", "newer")}
SELECT *, if(job_key IN (SELECT job_key FROM fct_jobs), 'updated', 'inserted') AS merge_action FROM fresh
UNION ALL SELECT *, 'kept' FROM fct_jobs ANTI JOIN fresh USING (job_key)
"""

FACT_CHANGES = f"""
WITH {MODEL_CTES}, {MERGED}, {staging_cte("loaded", "merged")}, {fact_cte("rebuilt", "loaded")}
SELECT job_id,
    CASE WHEN o.job_key IS NULL THEN 'inserted' WHEN job_id IN (SELECT job_id FROM accepted) THEN 'updated'
        ELSE 'reimputed' END AS change_type,
    o.salary_midpoint AS old_midpoint, n.salary_midpoint AS new_midpoint
FROM rebuilt n LEFT JOIN fct_jobs o USING (job_id)
WHERE (n.job_title, n.company_key, n.location_key, n.posted_date, n.currency, n.work_type)
        IS DISTINCT FROM (o.job_title, o.company_key, o.location_key, o.posted_date, o.currency, o.work_type)
    OR abs(n.salary_min - o.salary_min) > 0.001 OR abs(n.salary_max - o.salary_max) > 0.001
"""

JOBS_FROM_DATABASE = f"""
WITH {MODEL_CTES}
SELECT job_id, job_title, company_name, posted_date, salary_midpoint, currency, work_type,
    (SELECT count(*) FROM dim_locations l WHERE l.location_key = f.location_key) AS location_rows,
    (SELECT count(*) FROM bridge_job_skills b JOIN dim_skills USING (skill_key) WHERE b.job_key = f.job_key)
        AS skill_rows
FROM fct_jobs f JOIN dim_companies USING (company_key)
"""
