"""DuckDB reference queries for the exact (non-approximate) market reports."""

from jobmart.plans.common_sql import AS_OF, USD_CONVERSION_CTE, MODEL_CTES

HIRING_PROFILES = f"""
WITH {MODEL_CTES}
SELECT company_name, count(*) AS job_count, count(DISTINCT title) AS title_count,
    count(DISTINCT (city, state, country)) AS location_count,
    count(*) FILTER (work_type = 'Remote') / count(*) AS remote_share,
    count(salary_min + salary_max) / count(*) AS disclosed_share,
    min(posted_date) AS first_posted, max(posted_date) AS last_posted, any_value(top_skill) AS top_skill
FROM stg_jobs LEFT JOIN (
    SELECT company_name, skill_name AS top_skill FROM demand GROUP BY company_name, skill_name
    QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY count(*) DESC, skill_name) = 1) USING (company_name)
GROUP BY company_name
"""

INDUSTRY_DEMAND = f"""
WITH {MODEL_CTES}, {USD_CONVERSION_CTE},
placed AS (
    SELECT company_name, coalesce(industry, 'Unknown') AS trade, coalesce(size_range, 'Unknown') AS staff,
        (low + high) / 2 AS pay
    FROM converted LEFT JOIN company_profiles USING (company_name))
SELECT CASE grouping(trade, staff) WHEN 0 THEN 'size' WHEN 1 THEN 'industry' ELSE 'total' END AS grain,
    coalesce(trade, 'All') AS industry, coalesce(staff, 'All') AS size_range, count(*) AS job_count,
    count(DISTINCT company_name) AS company_count, median(pay) AS median_usd
FROM placed GROUP BY ROLLUP (trade, staff) HAVING count(*) > 0
"""

OPEN_POSTINGS = f"""
WITH {MODEL_CTES}, days AS (SELECT country, posted_date, unnest(range(121))::INT AS age FROM stg_jobs)
SELECT country, posted_date + age AS calendar_day, count(*) AS open_jobs, count(*) FILTER (age = 0) AS new_jobs,
    count(*) FILTER (age = 120) AS expiring_jobs
FROM days WHERE posted_date + age <= {AS_OF} GROUP BY ALL
"""

REPOST_GROUPS = f"""
WITH RECURSIVE {MODEL_CTES},
known AS (SELECT * FROM stg_jobs WHERE company_name <> 'Unknown Company'),
links AS MATERIALIZED (
    SELECT a.job_id AS a, b.job_id AS b FROM known a JOIN known b USING (company_name, title, city, state, country)
    WHERE abs(a.posted_date - b.posted_date) <= 30
    UNION ALL
    SELECT a.job_id, b.job_id FROM known a JOIN known b USING (company_name, job_description)
    WHERE length(job_description) >= 100),
reached(job_id, other) AS (
    SELECT job_id, job_id FROM raw_jobs UNION SELECT job_id, b FROM reached JOIN links ON a = other)
SELECT job_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY job_id
"""

DEMAND_BY_VACANCY = f"""
SELECT skill_name, count(*) AS job_count, count(DISTINCT group_id) AS vacancy_count,
    1 - vacancy_count / job_count AS repost_share
FROM (WITH {MODEL_CTES} SELECT job_id, skill_name FROM demand) JOIN ({REPOST_GROUPS}) USING (job_id) GROUP BY skill_name
"""

COMPANY_NAME_GROUPS = r"""
WITH RECURSIVE
worded AS (
    SELECT trim(company_name, ' ') AS name, count(*) AS job_count,
        regexp_extract_all(lower(name), '[\p{L}\p{N}]+') AS words
    FROM raw_jobs WHERE name <> '' GROUP BY name),
names AS MATERIALIZED (
    SELECT name, job_count,
        array_to_string(if(words[-1] IN ('ltd', 'inc', 'llc', 'gmbh', 'co'), words[:len(words) - 1], words), '')
            AS core,
        string_split(core, '') AS letters
    FROM worded),
variants AS MATERIALIZED (
    SELECT name, place, array_to_string(letters[:place - 1] || letters[place + 1:], '') AS rest
    FROM (SELECT *, generate_subscripts(letters, 1) AS place FROM names WHERE length(core) >= 10)),
one_way AS (
    SELECT a.name AS a, b.name AS b FROM names a JOIN names b USING (core) WHERE core <> ''
    UNION ALL SELECT a.name, b.name FROM variants a JOIN variants b USING (place, rest)
    UNION ALL SELECT a.name, b.name FROM variants a JOIN names b ON rest = core AND length(core) >= 10),
links AS MATERIALIZED (SELECT DISTINCT unnest([a, b]) AS a, unnest([b, a]) AS b FROM one_way),
reached(name, other) AS (SELECT name, name FROM names UNION SELECT name, b FROM reached JOIN links ON a = other)
SELECT own.name AS company_name, own.job_count, first(other ORDER BY peer.job_count DESC, other) AS standard_name,
    sum(peer.job_count)::BIGINT AS group_jobs
FROM reached JOIN names own USING (name) JOIN names peer ON peer.name = other GROUP BY ALL
"""
