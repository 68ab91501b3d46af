"""DuckDB reference queries for the dashboard and workbook jobs."""

from jobmart.plans.common_sql import DETAIL_COLUMNS, MODEL_CTES, round_to_cents

_REPORT_CTES = f"""{MODEL_CTES},
kpis AS (
    SELECT count(*) AS total_jobs, (SELECT count(*) FROM dim_companies) AS total_companies,
        (SELECT count(*) FROM dim_skills) AS total_skills,
        {round_to_cents("favg(salary_midpoint) FILTER (salary_midpoint > 0)")} AS avg_salary
    FROM fct_jobs),
skills AS (
    SELECT skill_name, skill_category, count(*) AS job_count, {round_to_cents("favg(salary_midpoint)")} AS avg_salary
    FROM fct_jobs JOIN stg_skills USING (job_id) JOIN dim_skills USING (skill_name) GROUP BY ALL),
by_country AS (SELECT *, unnest(list_distinct(['All', country])) AS country_filter FROM details),
by_selection AS (SELECT *, unnest(list_distinct(['All', work_type])) AS work_type_filter FROM by_country),
workbook AS (
    SELECT {DETAIL_COLUMNS}, dim_skills.skill_name, skill_category
    FROM details LEFT JOIN stg_skills USING (job_id) LEFT JOIN dim_skills USING (skill_name))"""

_FIVE_NUMBER_SUMMARY = """count(*) AS job_count, min(salary_midpoint) AS min_salary,
    quantile_cont(salary_midpoint, 0.25) AS q1,
    median(salary_midpoint) AS median_salary, quantile_cont(salary_midpoint, 0.75) AS q3,
    max(salary_midpoint) AS max_salary"""

DASHBOARD_KPIS = f"WITH {_REPORT_CTES} SELECT * FROM kpis"
JOB_DETAILS = f"WITH {_REPORT_CTES} SELECT * FROM details"
WORKBOOK_EXTRACT = f"WITH {_REPORT_CTES} SELECT * FROM workbook"

SELECTED_JOBS = f"""
{JOB_DETAILS} WHERE country = 'Norvessia' AND work_type = 'Remote' AND job_title = 'Lakehouse Engineer'
"""

SKILL_DEMAND = f"""
WITH {_REPORT_CTES} SELECT *, row_number() OVER (ORDER BY job_count DESC, skill_name) AS demand_rank FROM skills
"""

PAGE_PANELS = f"""
WITH {_REPORT_CTES}, selected AS (SELECT * FROM details WHERE country = 'Norvessia')
SELECT 'skill' AS panel, skill_name AS label, skill_category AS sub_label, job_count, avg_salary AS amount FROM skills
UNION ALL
SELECT 'kpi', unnest(['total_jobs', 'total_companies', 'total_skills', 'avg_salary']), NULL, NULL,
    unnest([total_jobs, total_companies, total_skills, avg_salary])
FROM kpis
UNION ALL
SELECT 'salary', job_title, work_type, count(*), median(salary_midpoint) FROM selected GROUP BY job_title, work_type
UNION ALL
SELECT 'work_type', work_type, NULL, count(*), count(*) / sum(count(*)) OVER ()
FROM selected WHERE work_type IS NOT NULL GROUP BY work_type
UNION ALL
(SELECT 'location', city, country, count(*), NULL FROM selected GROUP BY city, country ORDER BY 4 DESC, city LIMIT 15)
"""

FILTER_OPTIONS = f"""
WITH {_REPORT_CTES}
SELECT 'title' AS facet, country_filter, work_type_filter, job_title AS option_value FROM by_selection
UNION SELECT 'country', 'All', 'All', country FROM details
UNION SELECT 'work_type', 'All', 'All', work_type FROM details WHERE work_type IS NOT NULL
"""

SALARY_BOXES = f"""
WITH {_REPORT_CTES},
boxes AS (
    SELECT country_filter, job_title, work_type, {_FIVE_NUMBER_SUMMARY}, list(salary_midpoint) AS pay
    FROM by_country GROUP BY country_filter, job_title, work_type),
fenced AS (
    SELECT *, list_filter(pay, lambda x: greatest(q1 - x, x - q3) <= 1.5 * (q3 - q1) + 0.00001) AS inside FROM boxes)
SELECT * EXCLUDE (pay, inside), list_min(inside) AS lower_whisker, list_max(inside) AS upper_whisker,
    job_count - len(inside) AS outlier_count
FROM fenced
"""

WORK_TYPE_SHARES = f"""
WITH {_REPORT_CTES}
SELECT country_filter, work_type, count(*) AS job_count,
    count(*) / sum(count(*)) OVER (PARTITION BY country_filter) AS job_share
FROM by_country WHERE work_type IS NOT NULL GROUP BY country_filter, work_type
"""

TOP_LOCATIONS = f"""
WITH {_REPORT_CTES}
SELECT country_filter, work_type_filter,
    row_number() OVER (PARTITION BY country_filter, work_type_filter ORDER BY count(*) DESC, city, country)::INT
        AS location_rank,
    city, country, count(*) AS job_count
FROM by_selection GROUP BY country_filter, work_type_filter, city, country QUALIFY location_rank <= 15
"""

CITY_SALARIES = f"""
WITH {_REPORT_CTES}
SELECT city, state, count(*) AS job_count, median(salary_midpoint) AS median_salary FROM details GROUP BY ALL
"""

SALARY_DISTRIBUTION = f"""
WITH {_REPORT_CTES}
SELECT job_title, currency, {_FIVE_NUMBER_SUMMARY}, favg(salary_midpoint) AS mean_salary FROM fct_jobs GROUP BY ALL
"""

WORKBOOK_JOB_IDS = f"SELECT DISTINCT job_id FROM ({WORKBOOK_EXTRACT})"

SALARY_TOTALS_BY_TITLE = f"""
WITH {_REPORT_CTES}
SELECT *
FROM (SELECT job_title, count(*) AS extract_rows, fsum(salary_midpoint) AS salary_sum FROM workbook GROUP BY ALL)
JOIN (SELECT job_title, count(*) AS job_count, fsum(salary_midpoint) AS salary_sum_per_job FROM fct_jobs GROUP BY ALL)
USING (job_title)
"""
