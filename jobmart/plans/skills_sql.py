"""DuckDB reference queries for the skill reports."""

from jobmart.plans.common_sql import MODEL_CTES, string_literals
from jobmart.rules import DEFAULT_SKILLS

_SKILL_SET_CTES = f"""{MODEL_CTES},
sets AS (
    SELECT job_id, coalesce(list(skill_name ORDER BY skill_name) FILTER (skill_name IS NOT NULL), []) AS skills
    FROM raw_jobs LEFT JOIN demand USING (job_id) GROUP BY job_id)"""

SKILLS_AS_JSON = f"""
WITH {_SKILL_SET_CTES} SELECT job_id, len(skills) AS skill_count, to_json(skills)::VARCHAR AS skills_json FROM sets
"""

_SKILL_FLAGS = ", ".join(
    f"list_contains(skills, '{skill}') AS has_{skill.lower()}"
    for skill in DEFAULT_SKILLS
)

PRESENCE_MATRIX = f"""
WITH {_SKILL_SET_CTES}
SELECT job_id, {_SKILL_FLAGS}, len(list_filter(skills, lambda s: s NOT IN ({string_literals(DEFAULT_SKILLS)}))) AS other_skills
FROM sets
"""

TOP_SKILLS_BY_COUNTRY = f"""
WITH {MODEL_CTES}
SELECT country, row_number() OVER (PARTITION BY country ORDER BY job_count DESC, skill_name)::INT AS skill_rank,
    skill_name, job_count, job_count / country_jobs AS job_share,
    job_share / (sum(job_count) OVER (PARTITION BY skill_name) / (SELECT count(*) FROM raw_jobs)) AS concentration
FROM (SELECT country, skill_name, count(*) AS job_count FROM demand GROUP BY ALL)
JOIN (SELECT country, count(*) AS country_jobs FROM stg_jobs GROUP BY ALL) USING (country)
QUALIFY skill_rank <= 10
"""

MONTHLY_DEMAND = f"""
WITH {MODEL_CTES},
counts AS (
    SELECT skill_name, date_trunc('month', posted_date)::DATE AS month_start, count(*) AS job_count
    FROM demand GROUP BY ALL),
months AS (SELECT date_trunc('month', posted_date)::DATE AS month_start, count(*) AS jobs FROM stg_jobs GROUP BY ALL)
SELECT c.*, c.job_count / jobs AS job_share, coalesce(p.job_count, 0) AS previous_count,
    c.job_count / p.job_count - 1 AS growth
FROM counts c JOIN months USING (month_start)
LEFT JOIN counts p ON p.skill_name = c.skill_name AND p.month_start + INTERVAL 1 MONTH = c.month_start
"""

SALARY_PREMIUM = f"""
WITH {MODEL_CTES},
ratios AS (
    SELECT job_id, (salary_min + salary_max)::DOUBLE / median((salary_min + salary_max)::DOUBLE) OVER peers AS ratio
    FROM stg_jobs WHERE salary_min > 0 AND salary_max > 0
    WINDOW peers AS (PARTITION BY title, country, currency) QUALIFY count(*) OVER peers > 1)
SELECT skill_name, count(*) AS job_count, median(ratio) AS median_pay_ratio
FROM demand JOIN ratios USING (job_id) GROUP BY skill_name
"""

TAXONOMY_ROLLUP = f"""
WITH RECURSIVE {MODEL_CTES},
walks(skill_name, node_name, path) AS (
    SELECT DISTINCT skill_name, skill_name, [skill_name] FROM demand
    UNION
    SELECT skill_name, parent_name, list_append(path, parent_name)
    FROM walks JOIN skill_taxonomy USING (node_name) WHERE NOT list_contains(path, parent_name))
SELECT node_name, count(DISTINCT job_id) AS job_count, count(DISTINCT skill_name) AS skill_count,
    min(len(path) - 1)::INT AS min_steps
FROM walks JOIN demand USING (skill_name) GROUP BY node_name
"""

SKILL_PAIRS = f"""
WITH {MODEL_CTES}, counted AS (SELECT job_id, skill_name, count(*) OVER (PARTITION BY skill_name) AS jobs FROM demand)
SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS jobs_both, a.jobs AS jobs_a, b.jobs AS jobs_b,
    count(*) * (SELECT count(*) FROM raw_jobs) / (a.jobs * b.jobs) AS lift
FROM counted a JOIN counted b ON a.job_id = b.job_id AND a.skill_name < b.skill_name
GROUP BY skill_a, skill_b, jobs_a, jobs_b
"""

FREQUENT_SETS = f"""
WITH RECURSIVE {MODEL_CTES},
total AS (SELECT count(DISTINCT job_id) AS n FROM demand),
grown(job_id, skills, job_count) AS (
    SELECT job_id, [skill_name], 0::BIGINT FROM demand
    UNION ALL
    SELECT job_id, list_append(skills, skill_name), count(*) OVER (PARTITION BY skills, skill_name) AS jobs
    FROM grown JOIN demand USING (job_id) WHERE skill_name > skills[-1]
    QUALIFY jobs >= 10 AND jobs * 500 >= (SELECT n FROM total))
SELECT DISTINCT array_to_string(skills, '|') AS skill_set, len(skills)::INT AS set_size, job_count,
    job_count / (SELECT n FROM total) AS support
FROM grown WHERE len(skills) > 1
"""

SIMILAR_TITLES = f"""
WITH {MODEL_CTES},
profiles AS (
    SELECT title, skill_name, count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY title)) AS weight FROM demand
    WHERE title IN (SELECT title FROM stg_jobs GROUP BY title HAVING count(*) >= 5) GROUP BY title, skill_name),
cosines AS (
    SELECT a.title AS job_title, b.title AS similar_title, sum(a.weight * b.weight) AS similarity
    FROM profiles a JOIN profiles b ON a.skill_name = b.skill_name AND a.title <> b.title GROUP BY ALL)
SELECT job_title,
    row_number() OVER (PARTITION BY job_title ORDER BY round(similarity, 9) DESC, similar_title)::INT
        AS similarity_rank,
    similar_title, similarity
FROM cosines QUALIFY similarity_rank <= 5
"""
