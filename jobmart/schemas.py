"""The twelve posting fields and the declared schemas of the input tables."""

# Posting fields in source file column order. All arrive as strings.
POSTING_FIELDS = (
    "job_id",
    "title",
    "company_name",
    "city",
    "state",
    "country",
    "posted_date",
    "salary_min",
    "salary_max",
    "currency",
    "work_type",
    "job_description",
)
CONTENT_FIELDS = POSTING_FIELDS[1:]
LOCATION_FIELDS = ("city", "state", "country")
SALARY_BOUNDS = ("salary_min", "salary_max")

# Persisted tables that are updated by loads and used to build the marts.
RAW_TABLES = ("raw_jobs", "job_skills")

POSTING_SCHEMA = ", ".join(f"{name} string" for name in POSTING_FIELDS)

TABLE_SCHEMAS = {
    "posting_feed": (
        f"row_id bigint, batch_id bigint, source_name string, fetched_at timestamp_ntz, {POSTING_SCHEMA}"
    ),
    "landing_files": "file_id bigint, file_name string, landed_at timestamp_ntz, file_text string",
    "raw_jobs": f"{POSTING_SCHEMA}, is_parsed boolean, ingested_at timestamp_ntz",
    "job_skills": "job_id string, skill_name string",
    "job_adverts": "advert_id bigint, job_id string, title string, job_description string",
    "company_profiles": "company_name string, industry string, size_range string",
    "skill_terms": "term string, skill_name string",
    "skill_taxonomy": "node_name string, parent_name string",
    "fx_rates": "currency string, rate_date date, usd_rate decimal(18,8)",
    "feed_sources": "source_name string, is_expected boolean",
}
