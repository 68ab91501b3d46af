"""DuckDB reference queries for the final state of the posting feed's streaming jobs."""

from jobmart.plans.common_sql import (
    FIELDS,
    default_skills,
    trim_or_default,
    is_missing,
    parse_salary,
    unaccepted,
)

LATEST_POSTINGS = f"""
SELECT {FIELDS}, row_id, min(fetched_at) OVER job AS first_seen, max(fetched_at) OVER job AS last_seen,
    count(*) OVER job AS sightings
FROM posting_feed WHERE job_id IS NOT NULL WINDOW job AS (PARTITION BY job_id)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC, row_id DESC) = 1
"""

LIVE_OPENINGS = f"""
WITH latest AS ({LATEST_POSTINGS})
SELECT {trim_or_default("country", "Unknown Country")} AS country, {trim_or_default("work_type", "Unknown")} AS work_type,
    count(*) AS job_count, count(row_id) AS feed_jobs
FROM (
    SELECT country, work_type, row_id FROM latest
    UNION ALL SELECT country, work_type, NULL FROM raw_jobs ANTI JOIN latest USING (job_id))
GROUP BY 1, 2
"""

WEEKLY_SKILL_DEMAND = f"""
SELECT date_trunc('week', fetched_at)::DATE AS week_start, skill_name, count(*) AS sightings,
    count(DISTINCT job_id) AS job_count
FROM ({default_skills("posting_feed", "job_id, fetched_at")}) WHERE job_id IS NOT NULL GROUP BY ALL
"""

SOURCE_QUALITY = f"""
SELECT source_name, window_start, coalesce(is_expected, false) AS is_expected, count(*) AS row_count,
    count(*) FILTER ({is_missing("job_id")} OR {is_missing("title")} OR {unaccepted("work_type")}) AS bad_rows,
    bad_rows / row_count AS bad_share,
    count(*) FILTER ({is_missing("salary_min")} AND {is_missing("salary_max")}) AS no_salary_rows
FROM (SELECT *, fetched_at::DATE - unnest(range(7))::INT AS window_start FROM posting_feed)
LEFT JOIN feed_sources USING (source_name) GROUP BY 1, 2, 3
"""

SALARY_CHANGES = f"""
WITH priced AS (
    SELECT row_id, job_id, fetched_at, trim(currency, ' ') AS currency,
        ({parse_salary("salary_min")} + {parse_salary("salary_max")})::DOUBLE / 2 AS midpoint
    FROM posting_feed)
SELECT row_id, job_id, fetched_at AS changed_at, currency, lag(midpoint) OVER job AS old_midpoint,
    midpoint AS new_midpoint
FROM priced WHERE job_id IS NOT NULL AND midpoint IS NOT NULL
WINDOW job AS (PARTITION BY job_id ORDER BY fetched_at, row_id)
QUALIFY old_midpoint <> new_midpoint AND currency IS NOT DISTINCT FROM lag(currency) OVER job
"""

LISTING_SPELLS = """
WITH gaps AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY job_id ORDER BY fetched_at) + INTERVAL 168 HOUR AS opens
    FROM posting_feed WHERE job_id IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY job_id ORDER BY fetched_at) AS spell FROM gaps)
SELECT job_id, min(fetched_at) AS spell_start, max(fetched_at) AS spell_end, count(*) AS sightings,
    count(DISTINCT source_name) AS source_count
FROM numbered GROUP BY job_id, spell
"""
