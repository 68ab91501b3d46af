"""DuckDB reference queries for the loading jobs."""

from jobmart.plans.common_sql import (
    CONTENT,
    MERGED,
    day,
    default_skills,
    models,
    string_literals,
)
from jobmart.plans.quality_sql import QUARANTINED_ROWS
from jobmart.rules import FIELD_LIMITS
from jobmart.schemas import CONTENT_FIELDS

# Every description the run parses, tagged with the batch that triggers parsing, and the final job-skill pairs.
_ENRICHED_CTES = f"""{MERGED},
parsed AS (
    SELECT batch_id, job_id, job_description FROM accepted
    UNION ALL
    SELECT (SELECT min(batch_id) FROM accepted), job_id, job_description FROM raw_jobs
    WHERE NOT is_parsed AND EXISTS (FROM accepted)
        AND job_id NOT IN (SELECT job_id FROM accepted WHERE batch_id = (SELECT min(batch_id) FROM accepted))),
found AS ({default_skills("parsed", "batch_id, job_id")}),
pairs AS (SELECT job_id, skill_name FROM job_skills UNION SELECT job_id, skill_name FROM found)"""

FACT_AFTER_RUN = f"""
WITH {_ENRICHED_CTES}, {models("merged", "pairs")}
SELECT fct_jobs.*, coalesce(skills, '') AS skills
FROM fct_jobs LEFT JOIN (
    SELECT job_id, string_agg(DISTINCT skill_name, '|' ORDER BY skill_name) AS skills
    FROM stg_skills WHERE skill_name <> '' GROUP BY job_id) USING (job_id)
"""

JOB_STATE_AFTER_RUN = f"""
WITH {_ENRICHED_CTES}
SELECT job_id, CASE WHEN NOT is_parsed THEN EXISTS (FROM accepted) ELSE is_parsed END AS is_parsed, ingested_at,
    (SELECT count(*) FROM accepted WHERE accepted.job_id = merged.job_id) AS times_loaded,
    (SELECT count(*) FROM pairs WHERE pairs.job_id = merged.job_id) AS skill_pairs
FROM merged
"""

MERGED_POSTINGS = f"WITH {MERGED} SELECT * FROM merged"

MERGED_VALID_POSTINGS = f"""
WITH valid_rows AS (SELECT * FROM posting_feed ANTI JOIN ({QUARANTINED_ROWS}) USING (row_id))
SELECT * FROM (WITH posting_feed AS (SELECT * FROM valid_rows), {MERGED} SELECT * FROM merged)
"""

_VIOLATIONS = {
    "null_job_id": "count(*) - count(job_id)",
    "null_title": "count(*) - count(title)",
    "repeated_job_id": "count(job_id) - count(DISTINCT job_id)",
    **{
        f"too_long_{name}": f"count(*) FILTER (length({name}) > {limit})"
        for name, limit in FIELD_LIMITS.items()
    },
}

CONSTRAINT_VIOLATIONS = f"""
SELECT batch_id, unnest([{string_literals(_VIOLATIONS)}]) AS rule_name, unnest(counts) AS violations,
    list_max(counts) = 0 AS batch_loadable
FROM (SELECT batch_id, [{", ".join(_VIOLATIONS.values())}] AS counts FROM posting_feed GROUP BY batch_id)
"""

LOAD_COUNTS = f"""
WITH {_ENRICHED_CTES},
loads AS (
    SELECT batch_id, [{CONTENT}] AS new,
        lag([{CONTENT}]) OVER (PARTITION BY job_id ORDER BY batch_id NULLS FIRST) AS old
    FROM versions)
SELECT batch_id, count(new) > 0 AS accepted, count(new) AS rows_loaded, count(new) - count(old) AS inserted,
    count(old) FILTER (old IS DISTINCT FROM new) AS changed,
    count(old) FILTER (old IS NOT DISTINCT FROM new) AS unchanged,
    (SELECT count(*) FROM parsed WHERE parsed.batch_id = gate.batch_id) AS descriptions_processed,
    (SELECT count(*) FROM found WHERE found.batch_id = gate.batch_id) AS pairs_extracted
FROM gate LEFT JOIN loads USING (batch_id) GROUP BY gate.batch_id
"""

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}, 1, {name}) OVER sighted THEN '{name}' END"
    for name in CONTENT_FIELDS
)

POSTING_VERSIONS = f"""
WITH compared AS (
    SELECT job_id, row_id, fetched_at, concat_ws(',', {_CHANGED_FIELDS}) AS changed_fields
    FROM posting_feed WHERE job_id IS NOT NULL WINDOW sighted AS (PARTITION BY job_id ORDER BY fetched_at, row_id)),
numbered AS (
    SELECT *, 1 + count(nullif(changed_fields, '')) OVER (PARTITION BY job_id ORDER BY fetched_at, row_id) AS version_no
    FROM compared)
SELECT job_id, version_no, first(row_id ORDER BY fetched_at, row_id) AS first_row_id, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY job_id ORDER BY version_no) AS valid_to,
    count(*) AS sightings, max(changed_fields) AS changed_fields
FROM numbered GROUP BY job_id, version_no
"""

LIVE_AND_ARCHIVED_JOBS = f"""
SELECT *,
    CASE WHEN {day("posted_date")} < DATE '2026-02-01' THEN DATE '2026-06-01'
        WHEN {day("posted_date")} < DATE '2026-03-03' THEN DATE '2026-07-01' END AS archived_on,
    (SELECT count(*) FROM job_skills WHERE job_skills.job_id = raw_jobs.job_id) AS skill_rows
FROM raw_jobs
"""
