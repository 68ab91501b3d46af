"""Business constants: rules for valid, missing and stale data, and the default skills."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

# Default as-of date for detecting future-dated and stale records.
REPORTING_DATE = date(2026, 7, 1)

# Label that represents all values in a filter or subtotal row.
ALL = "All"
UNKNOWN = "Unknown"

# Defaults that the staging model uses for blank company and location fields.
UNKNOWN_LABELS = {
    "company_name": "Unknown Company",
    "city": "Unknown City",
    "state": "Unknown State",
    "country": "Unknown Country",
}

# Strings that spreadsheets and export tools write in place of a missing value.
NULL_PLACEHOLDERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Maximum length of each raw table field, in code points. Descriptions have no limit.
FIELD_LIMITS = {
    "job_id": 100,
    "title": 255,
    "company_name": 255,
    "city": 100,
    "state": 100,
    "country": 100,
    "posted_date": 50,
    "salary_min": 50,
    "salary_max": 50,
    "currency": 10,
    "work_type": 50,
}

# Skills to extract during enrichment when no dictionary is provided.
DEFAULT_SKILLS = (
    "Python",
    "SQL",
    "Docker",
    "Tableau",
    "AWS",
    "Spark",
    "Scala",
    "Kubernetes",
    "dbt",
    "Airflow",
    "Excel",
    "Pandas",
    "PySpark",
    "React",
    "Git",
    "BigQuery",
    "PostgreSQL",
    "Snowflake",
)

# Skill dimension categories, and the fallback category for unlisted skills.
SKILL_CATEGORIES = {
    "Programming Language": ("Python", "Scala", "SQL"),
    "DevOps / Containers": ("Docker", "Kubernetes"),
    "Data Engineering": ("dbt", "Airflow", "Spark", "PySpark"),
    "Analytics / BI": ("Tableau", "Excel"),
    "Cloud & Database": ("AWS", "BigQuery", "Snowflake", "PostgreSQL"),
}
OTHER_SKILL_CATEGORY = "Other Technical Skill"


@dataclass(frozen=True)
class QualityRules:
    """Data quality rules that either block a batch from loading or produce a warning.

    Dates are validated against `as_of`. `clock` sets the report timestamp and defaults to the current time.
    """

    as_of: date = REPORTING_DATE
    required_columns: tuple[str, ...] = (
        "job_id",
        "title",
        "company_name",
        "city",
        "country",
        "job_description",
        "work_type",
    )
    critical_columns: tuple[str, ...] = ("job_id", "title")
    work_types: tuple[str, ...] = ("Remote", "Hybrid", "Onsite")
    currencies: tuple[str, ...] = ("USD", "GBP", "EUR", "INR", "CAD")
    null_rate_warning: float = 0.25
    stale_days: int = 120
    clock: datetime | None = None

    def report_time(self) -> str:
        """Return the report timestamp as an ISO 8601 string in UTC."""
        return (
            (self.clock or datetime.now(UTC))
            .astimezone(UTC)
            .isoformat(timespec="seconds")
        )

    @property
    def stale_before(self) -> date:
        """Cutoff date before which postings are stale."""
        return self.as_of - timedelta(days=self.stale_days)

    @property
    def accepted_values(self) -> dict[str, tuple[str, ...]]:
        """Mapping of each enumerated field to its accepted values."""
        return {"work_type": self.work_types, "currency": self.currencies}


DEFAULT_RULES = QualityRules()
