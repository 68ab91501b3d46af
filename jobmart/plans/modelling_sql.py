"""DuckDB reference queries for the models and the exact salary imputation strategies."""

from jobmart.plans.common_sql import (
    USD_CONVERSION_CTE,
    MODEL_CTES,
    imputed_bound,
    group_median,
    string_literals,
)
from jobmart.rules import NULL_PLACEHOLDERS, UNKNOWN_LABELS
from jobmart.schemas import LOCATION_FIELDS

STAGED_JOBS = f"WITH {MODEL_CTES} SELECT * FROM stg_jobs"
STAGED_SKILLS = f"WITH {MODEL_CTES} SELECT * FROM stg_skills"
COMPANY_DIMENSION = f"WITH {MODEL_CTES} SELECT * FROM dim_companies"
LOCATION_DIMENSION = f"WITH {MODEL_CTES} SELECT * FROM dim_locations"
SKILL_DIMENSION = f"WITH {MODEL_CTES} SELECT * FROM dim_skills"
JOB_SKILL_BRIDGE = f"WITH {MODEL_CTES} SELECT * FROM bridge_job_skills"
JOB_FACT = f"WITH {MODEL_CTES} SELECT * FROM fct_jobs"

CAST_FAILURES = f"""
WITH {MODEL_CTES}
SELECT job_id, column_name, raw_value
FROM (
    SELECT job_id, unnest(['salary_min', 'salary_max', 'posted_date']) AS column_name,
        unnest([r.salary_min, r.salary_max, r.posted_date]) AS raw_value,
        unnest([s.salary_min IS NULL, s.salary_max IS NULL, s.posted_date IS NULL]) AS is_lost
    FROM raw_jobs r JOIN stg_jobs s USING (job_id))
WHERE is_lost AND raw_value <> ''
"""

_MEDIANS = """count(*) AS job_count, count(salary_min) AS min_count, count(salary_max) AS max_count,
    median(salary_min::DOUBLE) AS median_min, median(salary_max::DOUBLE) AS median_max"""

SALARY_MEDIANS = f"""
WITH {MODEL_CTES}
SELECT 'title' AS scope, title, {_MEDIANS} FROM stg_jobs GROUP BY title
UNION ALL SELECT 'overall', 'All', {_MEDIANS} FROM stg_jobs
"""

IMPUTED_BY_TITLE = f"""
WITH {MODEL_CTES}
SELECT *, (salary_min + salary_max) / 2 AS salary_midpoint
FROM (
    SELECT job_id, title AS job_title,
        coalesce(salary_min::DOUBLE, {group_median("salary_min", "title")}) AS salary_min,
        coalesce(salary_max::DOUBLE, {group_median("salary_max", "title")}) AS salary_max
    FROM stg_jobs)
"""


def _coalesce_with_source(bound: str) -> str:
    """Return SQL for a struct of the first non-null candidate for a salary bound and its source."""
    candidates = {
        "own": f"{bound}::DOUBLE",
        "title_location": group_median(bound, "title, city, state, country"),
        "title": group_median(bound, "title"),
        "overall": group_median(bound),
        "zero": "0",
    }
    structs_sql = ", ".join(
        f"{{'source': '{source}', 'amount': {amount}}}"
        for source, amount in candidates.items()
    )
    return f"list_filter([{structs_sql}], lambda offer: offer.amount IS NOT NULL)[1]"


IMPUTED_BY_TITLE_AND_LOCATION = f"""
WITH {MODEL_CTES}
SELECT job_id, low.amount AS salary_min, high.amount AS salary_max, (low.amount + high.amount) / 2 AS salary_midpoint,
    low.source AS min_source, high.source AS max_source
FROM (SELECT job_id, {_coalesce_with_source("salary_min")} AS low, {_coalesce_with_source("salary_max")} AS high FROM stg_jobs)
"""

SALARIES_IN_USD = f"""
WITH {MODEL_CTES}, {USD_CONVERSION_CTE}
SELECT job_id, currency, usd_rate::DOUBLE AS usd_rate, {imputed_bound("low")} AS salary_min_usd,
    {imputed_bound("high")} AS salary_max_usd, (salary_min_usd + salary_max_usd) / 2 AS salary_midpoint_usd,
    low IS NULL OR high IS NULL AS is_imputed
FROM converted
"""


def _null_if_unknown(column: str) -> str:
    placeholders = string_literals(
        [UNKNOWN_LABELS[column], *(text for text in NULL_PLACEHOLDERS if text != "NA")]
    )
    return f"CASE WHEN {column} NOT IN ({placeholders}) THEN {column} END"


NORMALIZED_LOCATIONS = f"""
WITH {MODEL_CTES},
spellings AS (
    SELECT city, state, country, count(*) AS job_count,
        lower({_null_if_unknown("city")}) AS c, lower({_null_if_unknown("state")}) AS s, lower({_null_if_unknown("country")}) AS k
    FROM stg_jobs GROUP BY city, state, country),
places AS (
    SELECT c, s, k, dense_rank() OVER (ORDER BY c, s, k) AS id,
        {", ".join(f"coalesce({_null_if_unknown(column)}, '{UNKNOWN_LABELS[column]}') AS {column}" for column in LOCATION_FIELDS)}
    FROM spellings
    QUALIFY row_number() OVER (
        PARTITION BY c, s, k ORDER BY job_count DESC, spellings.city, spellings.state, spellings.country) = 1),
completing AS (
    SELECT part.id, whole.id AS whole FROM places part JOIN places whole ON part.c = whole.c AND part.id <> whole.id
        AND (part.s IS NULL OR part.s = whole.s) AND (part.k IS NULL OR part.k = whole.k)),
joining AS (
    SELECT id, min(whole) AS whole FROM completing WHERE whole NOT IN (SELECT id FROM completing)
    GROUP BY id HAVING count(*) = 1)
SELECT spellings.city, spellings.state, spellings.country, job_count,
    result.city AS standard_city, result.state AS standard_state, result.country AS standard_country,
    (sum(job_count) OVER (PARTITION BY result.city, result.state, result.country))::BIGINT AS place_jobs
FROM spellings
JOIN places own ON [own.c, own.s, own.k] IS NOT DISTINCT FROM [spellings.c, spellings.s, spellings.k]
LEFT JOIN joining ON joining.id = own.id
JOIN places result ON result.id = coalesce(whole, own.id)
"""
