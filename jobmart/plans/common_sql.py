"""Expressions and common table expressions that the jobs' DuckDB statements share.

The statements favour the most direct reading over speed, so that they check the jobs independently.
"""

from collections.abc import Iterable

from jobmart.rules import (
    DEFAULT_RULES,
    DEFAULT_SKILLS,
    FIELD_LIMITS,
    OTHER_SKILL_CATEGORY,
    NULL_PLACEHOLDERS,
    SKILL_CATEGORIES,
)
from jobmart.schemas import CONTENT_FIELDS, POSTING_FIELDS


def string_literals(values: Iterable[str]) -> str:
    """The values as a list of SQL string literals."""
    return ", ".join(f"'{value}'" for value in values)


def is_missing(column: str) -> str:
    """Whether the value is null, empty or a placeholder."""
    return f"(coalesce({column}, '') IN ('', {string_literals(NULL_PLACEHOLDERS)}))"


def unaccepted(column: str) -> str:
    """Whether the value is present but outside the column's accepted set."""
    return f"(NOT {is_missing(column)} AND {column} NOT IN ({string_literals(DEFAULT_RULES.accepted_values[column])}))"


def parse_salary(column: str) -> str:
    """The text as a decimal salary, or null."""
    number = r"\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*"
    return f"try_cast(regexp_extract({column}, '^{number}$', 1) AS DECIMAL(12, 2))"


def day(column: str) -> str:
    """The text as a date, or null."""
    is_iso = rf"regexp_full_match({column}, '\d{{4}}-\d\d-\d\d') AND {column} >= '0001'"
    return f"(CASE WHEN {is_iso} THEN try_cast({column} AS DATE) END)"


def trim_or_default(column: str, default: str) -> str:
    """The trimmed text, or `default` where it is null or blank."""
    return f"coalesce(nullif(trim({column}, ' '), ''), '{default}')"


def round_to_cents(mean: str) -> str:
    """A mean rounded half away from zero to two places."""
    return f"round(({mean})::DECIMAL(28, 8), 2)::DOUBLE"


def default_skills(rows: str, columns: str) -> str:
    """A query for `columns` of `rows` with each default skill that their description names."""
    edge = r"[^\p{L}\p{N}_]"
    tests = ", ".join(
        f"CASE WHEN regexp_matches(lower(job_description), '(^|{edge}){skill.lower()}($|{edge})') THEN '{skill}' END"
        for skill in DEFAULT_SKILLS
    )
    return f"SELECT * FROM (SELECT {columns}, unnest([{tests}]) AS skill_name FROM {rows}) WHERE skill_name IS NOT NULL"


def staging_cte(name: str, raw: str) -> str:
    """The table expression `name`: the postings of `raw`, cleaned and typed."""
    return f"""{name} AS (
    SELECT job_id, trim(title, ' ') AS title, {trim_or_default("company_name", "Unknown Company")} AS company_name,
        {trim_or_default("city", "Unknown City")} AS city, {trim_or_default("state", "Unknown State")} AS state,
        {trim_or_default("country", "Unknown Country")} AS country,
        trim(work_type, ' ') AS work_type, trim(currency, ' ') AS currency, job_description,
        {parse_salary("salary_min")} AS salary_min, {parse_salary("salary_max")} AS salary_max,
        {day("posted_date")} AS posted_date, ingested_at
    FROM {raw})"""


def group_median(bound: str, group: str = "") -> str:
    """The median of a bound among the rows alike in `group`, or among all rows."""
    return f"median({bound}::DOUBLE) OVER ({f'PARTITION BY {group}' if group else ''})"


def imputed_bound(bound: str) -> str:
    """A bound's own value, else its title's median, else the overall median, else 0."""
    return f"coalesce({bound}::DOUBLE, {group_median(bound, 'title')}, {group_median(bound)}, 0)"


def fact_cte(name: str, jobs: str) -> str:
    """The table expression `name`: the fact rows of the staged `jobs`."""
    return f"""{name} AS (
    SELECT md5(job_id) AS job_key, job_id, title AS job_title, md5(company_name) AS company_key,
        md5(concat_ws('-', city, state, country)) AS location_key, posted_date,
        low AS salary_min, high AS salary_max, (low + high) / 2 AS salary_midpoint, currency, work_type
    FROM (SELECT *, {imputed_bound("salary_min")} AS low, {imputed_bound("salary_max")} AS high FROM {jobs}))"""


def models(raw_jobs: str = "raw_jobs", job_skills: str = "job_skills") -> str:
    """Table expressions for the two staging models and the five marts."""
    categories = " ".join(
        f"WHEN skill_name IN ({string_literals(skills)}) THEN '{name}'"
        for name, skills in SKILL_CATEGORIES.items()
    )
    return f"""{staging_cte("stg_jobs", raw_jobs)},
stg_skills AS (SELECT job_id, trim(skill_name, ' ') AS skill_name FROM {job_skills}),
dim_companies AS (SELECT DISTINCT md5(company_name) AS company_key, company_name FROM stg_jobs),
dim_locations AS (
    SELECT DISTINCT md5(concat_ws('-', city, state, country)) AS location_key, city, state, country FROM stg_jobs),
dim_skills AS (
    SELECT DISTINCT md5(skill_name) AS skill_key, skill_name,
        CASE {categories} ELSE '{OTHER_SKILL_CATEGORY}' END AS skill_category
    FROM stg_skills WHERE skill_name <> ''),
bridge_job_skills AS (SELECT md5(job_id) AS job_key, md5(skill_name) AS skill_key FROM stg_skills),
{fact_cte("fct_jobs", "stg_jobs")}"""


FIELDS = ", ".join(POSTING_FIELDS)
CONTENT = ", ".join(CONTENT_FIELDS)
AS_OF = f"DATE '{DEFAULT_RULES.as_of}'"
STALE_BEFORE = f"DATE '{DEFAULT_RULES.stale_before}'"

DETAIL_COLUMNS = """job_id, job_title, company_name, city, state, country, posted_date,
    salary_min, salary_max, salary_midpoint, currency, work_type"""

# The models, each fact row with its names, and each job with each of its distinct skills.
MODEL_CTES = f"""{models()},
details AS (
    SELECT {DETAIL_COLUMNS}
    FROM fct_jobs JOIN dim_companies USING (company_key) JOIN dim_locations USING (location_key)),
demand AS (SELECT * FROM stg_jobs JOIN (SELECT DISTINCT * FROM stg_skills WHERE skill_name <> '') USING (job_id))"""

# Each staged job with the dollar rate of its posting day and its converted bounds.
USD_CONVERSION_CTE = """converted AS (
    SELECT *, (salary_min::DECIMAL(20, 2) * usd_rate)::DOUBLE AS low,
        (salary_max::DECIMAL(20, 2) * usd_rate)::DOUBLE AS high
    FROM (
        SELECT j.*, CASE WHEN j.currency = 'USD' THEN 1 WHEN j.posted_date IS NOT NULL THEN r.usd_rate END AS usd_rate
        FROM stg_jobs j ASOF LEFT JOIN (
            SELECT currency, rate_date, max(usd_rate) AS usd_rate FROM fx_rates WHERE usd_rate > 0 GROUP BY ALL
        ) r ON j.currency = r.currency AND j.posted_date >= r.rate_date))"""

# Every posting field of every feed row as (batch_id, column_name, value).
FEED_CELLS_CTE = f"""cells AS (
    SELECT batch_id, unnest([{string_literals(POSTING_FIELDS)}]) AS column_name, unnest([{FIELDS}]) AS value FROM posting_feed)"""

QUALITY_GATE_CTE = f"""gate AS (
    SELECT *, missing_job_ids + missing_titles + duplicate_job_ids = 0 AND invalid_work_types = '' AS passed
    FROM (
        SELECT batch_id, count(*) AS row_count,
            count(*) FILTER ({is_missing("job_id")}) AS missing_job_ids,
            count(*) FILTER ({is_missing("title")}) AS missing_titles,
            count(*) - count(DISTINCT CASE WHEN {is_missing("job_id")} THEN '' ELSE job_id END) AS duplicate_job_ids,
            coalesce(string_agg(DISTINCT work_type, ', ' ORDER BY work_type) FILTER ({unaccepted("work_type")}), '')
                AS invalid_work_types,
            coalesce(string_agg(DISTINCT currency, ', ' ORDER BY currency) FILTER ({unaccepted("currency")}), '')
                AS invalid_currencies
        FROM posting_feed GROUP BY batch_id))"""

_EXCEEDS_LENGTH_LIMIT = " OR ".join(
    f"length({name}) > {limit}" for name, limit in FIELD_LIMITS.items()
)

# The rows of the accepted batches, and the raw table after merging them.
MERGED = f"""{QUALITY_GATE_CTE},
accepted AS (
    SELECT * FROM posting_feed
    WHERE batch_id IN (
        SELECT batch_id FROM gate WHERE passed EXCEPT SELECT batch_id FROM posting_feed WHERE {_EXCEEDS_LENGTH_LIMIT})),
versions AS (
    SELECT {FIELDS}, false AS is_parsed, fetched_at AS ingested_at, batch_id FROM accepted
    UNION ALL SELECT {FIELDS}, is_parsed, ingested_at, NULL FROM raw_jobs),
merged AS (
    SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY batch_id DESC NULLS LAST) = 1)"""
