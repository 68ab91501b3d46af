"""Staging models that trim and cast raw postings and job-skill pairs without dropping rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, format_string, raise_error, when

from jobmart.functions.cleaning import parse_date_sql, clean_label_sql, parse_salary_sql
from jobmart.functions.labels import explode_structs, build_struct
from jobmart.rules import UNKNOWN_LABELS

TYPED_FIELDS = {
    "salary_min": parse_salary_sql("salary_min"),
    "salary_max": parse_salary_sql("salary_max"),
    "posted_date": parse_date_sql("posted_date"),
}

# Map each staging column to the SQL expression that derives it from the raw table.
STG_JOBS = {
    "job_id": "job_id",
    "title": "trim(title)",
    **{
        name: clean_label_sql(name, default) for name, default in UNKNOWN_LABELS.items()
    },
    "work_type": "trim(work_type)",
    "currency": "trim(currency)",
    "job_description": "job_description",
    **TYPED_FIELDS,
    "ingested_at": "ingested_at",
}
STG_SKILLS = {"job_id": "job_id", "skill_name": "trim(skill_name)"}


def clean_postings(postings: DataFrame, strict: bool = False) -> DataFrame:
    """Trim and cast the posting fields present in the DataFrame, leaving other columns unchanged.

    Unparseable salaries and dates become null. With `strict`, they fail the query instead,
    unless the value is an empty string.
    """
    column_exprs = {
        name: expr(sql) for name, sql in STG_JOBS.items() if name in postings.columns
    }
    if strict:
        for name in column_exprs.keys() & TYPED_FIELDS.keys():
            error = raise_error(
                format_string(f"Job %s has an unreadable {name}: '%s'", "job_id", name)
            )
            column_exprs[name] = when(_is_cast_failure(name), error).otherwise(
                column_exprs[name]
            )
    return postings.withColumns(column_exprs)


def stage_jobs(raw_jobs: DataFrame, strict: bool = False) -> DataFrame:
    """Build the `stg_jobs` model. See `clean_postings` for `strict`."""
    return clean_postings(raw_jobs, strict).select(*STG_JOBS)


def stage_skills(job_skills: DataFrame) -> DataFrame:
    """Build the `stg_skills` model: every stored job-skill pair, with the skill name trimmed."""
    return job_skills.select(
        *(expr(sql).alias(name) for name, sql in STG_SKILLS.items())
    )


def find_cast_failures(raw_jobs: DataFrame) -> DataFrame:
    """Return (job_id, column_name, raw_value) for each value that would fail a strict build."""
    cast_checks = (
        build_struct(
            column_name=name, raw_value=col(name), unreadable=_is_cast_failure(name)
        )
        for name in TYPED_FIELDS
    )
    return (
        raw_jobs.select("job_id", explode_structs(cast_checks))
        .where("unreadable")
        .drop("unreadable")
    )


def _is_cast_failure(name: str) -> Column:
    return (col(name) != "") & expr(TYPED_FIELDS[name]).isNull()
