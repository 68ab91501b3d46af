"""DuckDB reference queries for the posting feed's data quality jobs."""

from jobmart.plans.common_sql import (
    AS_OF,
    FEED_CELLS_CTE,
    QUALITY_GATE_CTE,
    STALE_BEFORE,
    day,
    is_missing,
    string_literals,
    unaccepted,
)
from jobmart.schemas import POSTING_FIELDS


def _divide_half_even(numerator: str, denominator: str) -> str:
    """Return SQL that divides two integers and rounds half to even, using only integer arithmetic."""
    quotient = f"(({numerator}) // {denominator})"
    return f"({quotient} + (2 * (({numerator}) % {denominator}) + {quotient} % 2 > {denominator})::INT)"


_NULL_RATE_CTES = f"""{FEED_CELLS_CTE},
rates AS (
    SELECT batch_id, column_name, null_count, {_divide_half_even("null_count * 10000", "row_count")} AS basis_points
    FROM (
        SELECT batch_id, column_name, count(*) FILTER ({is_missing("value")}) AS null_count, count(*) AS row_count
        FROM cells GROUP BY ALL))"""

_POSTED_DATE_CTE = (
    f"dated AS (SELECT *, {day('posted_date')} AS posted FROM posting_feed)"
)

_DATE_QUALITY_CTES = f"""{_POSTED_DATE_CTE},
dates AS (
    SELECT batch_id, count(*) - count(posted) AS invalid_count, count(*) FILTER (posted > {AS_OF}) AS future_count,
        count(*) FILTER (posted < {STALE_BEFORE}) AS stale_count,
        min(posted) || 'T00:00:00+00:00' AS oldest_posted_date, max(posted) || 'T00:00:00+00:00' AS newest_posted_date
    FROM dated GROUP BY batch_id)"""

BATCH_VALIDATION_RESULTS = f"WITH {QUALITY_GATE_CTE} SELECT * FROM gate"

NULL_RATES = f"""
WITH {_NULL_RATE_CTES}
SELECT batch_id, column_name, null_count, basis_points / 10000 AS null_rate, basis_points >= 2500 AS warned FROM rates
"""

DATE_QUALITY = f"WITH {_DATE_QUALITY_CTES} SELECT * FROM dates"

QUALITY_MESSAGES = f"""
WITH {QUALITY_GATE_CTE}, {_NULL_RATE_CTES}, {_DATE_QUALITY_CTES},
messages(batch_id, severity, place, message) AS (
    SELECT batch_id, 'failure', 1, '''job_id'' contains null values' FROM gate WHERE missing_job_ids > 0
    UNION ALL SELECT batch_id, 'failure', 2, '''title'' contains null values' FROM gate WHERE missing_titles > 0
    UNION ALL SELECT batch_id, 'failure', 3, 'job_id contains ' || duplicate_job_ids || ' duplicate value(s)'
        FROM gate WHERE duplicate_job_ids > 0
    UNION ALL SELECT batch_id, 'failure', 4, 'work_type has invalid value(s): ' || invalid_work_types
        FROM gate WHERE invalid_work_types <> ''
    UNION ALL SELECT batch_id, 'warning', list_position([{string_literals(POSTING_FIELDS)}], column_name),
            '''' || column_name || ''' is ' || {_divide_half_even("basis_points", "100")} || '% null'
        FROM rates WHERE basis_points >= 2500
    UNION ALL SELECT batch_id, 'warning', 20, 'currency has non-standard value(s): ' || invalid_currencies
        FROM gate WHERE invalid_currencies <> ''
    UNION ALL SELECT batch_id, 'warning', 21, 'posted_date has ' || invalid_count || ' invalid value(s)'
        FROM dates WHERE invalid_count > 0
    UNION ALL SELECT batch_id, 'warning', 22, 'posted_date has ' || future_count || ' future-dated record(s)'
        FROM dates WHERE future_count > 0
    UNION ALL SELECT batch_id, 'warning', 23, 'posted_date has ' || stale_count || ' record(s) older than 120 days'
        FROM dates WHERE stale_count > 0)
SELECT batch_id, severity, row_number() OVER (PARTITION BY batch_id, severity ORDER BY place)::INT AS message_no,
    message
FROM messages
"""

INVALID_VALUES = f"""
SELECT batch_id, 'job_id' AS column_name, job_id AS bad_value, count(*) AS row_count, min(row_id) AS first_row_id
FROM posting_feed WHERE NOT {is_missing("job_id")} GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT batch_id, 'work_type', work_type, count(*), min(row_id)
FROM posting_feed WHERE {unaccepted("work_type")} GROUP BY ALL
UNION ALL
SELECT batch_id, 'currency', currency, count(*), min(row_id)
FROM posting_feed WHERE {unaccepted("currency")} GROUP BY ALL
"""

SOURCE_FRESHNESS = f"""
WITH {_POSTED_DATE_CTE},
expected AS (SELECT * FROM feed_sources WHERE is_expected),
delivered AS (
    SELECT source_name, count(*) AS row_count, max(fetched_at) AS last_fetched_at,
        max(posted) FILTER (posted <= {AS_OF}) AS latest_posted_date,
        avg((posted < {STALE_BEFORE})::INT) AS stale_ratio,
        count(job_id) - count(DISTINCT (batch_id, job_id)) FILTER (job_id IS NOT NULL) AS duplicates
    FROM dated GROUP BY source_name)
SELECT source_name, coalesce(is_expected, false) AS is_expected, coalesce(row_count, 0) AS row_count,
    last_fetched_at, latest_posted_date, stale_ratio, coalesce(duplicates, 0) AS duplicate_job_ids,
    coalesce(last_fetched_at >= {AS_OF} - 7 AND stale_ratio < 0.25, false) AS is_fresh,
    (SELECT avg((source_name IN (SELECT source_name FROM delivered))::INT) FROM expected) AS source_coverage
FROM expected FULL JOIN delivered USING (source_name)
"""

DRIFT = """
WITH counts AS (
    SELECT batch_id, column_name, coalesce(trim(value, ' '), '') AS value, count(*) AS n
    FROM (
        SELECT batch_id, unnest(['work_type', 'currency', 'country']) AS column_name,
            unnest([work_type, currency, country]) AS value
        FROM posting_feed)
    GROUP BY ALL),
sides AS (
    SELECT b.batch_id, column_name, value, sum(if(c.batch_id = b.batch_id, n, 0)) AS own,
        sum(if(c.batch_id < b.batch_id, n, 0)) AS earlier
    FROM (SELECT DISTINCT batch_id FROM counts) b JOIN counts c ON c.batch_id <= b.batch_id GROUP BY ALL),
totals AS (
    SELECT *, (sum(own) OVER batch)::BIGINT AS row_count, (sum(earlier) OVER batch)::BIGINT AS baseline_rows
    FROM sides WINDOW batch AS (PARTITION BY batch_id, column_name))
SELECT batch_id, column_name, row_count, baseline_rows,
    sum(abs(own / row_count - earlier / baseline_rows)) / 2 AS distance, count(*) FILTER (earlier = 0) AS new_values
FROM totals WHERE baseline_rows > 0 GROUP BY ALL
"""

QUARANTINED_ROWS = f"""
SELECT row_id, batch_id, job_id, title, work_type,
    concat_ws(',',
        CASE WHEN {is_missing("job_id")} THEN 'missing_job_id' END,
        CASE WHEN {is_missing("title")} THEN 'missing_title' END,
        CASE WHEN NOT {is_missing("job_id")} AND count(*) OVER (PARTITION BY batch_id, job_id) > 1
            THEN 'duplicate_job_id' END,
        CASE WHEN {unaccepted("work_type")} THEN 'invalid_work_type' END) AS reasons
FROM posting_feed QUALIFY reasons <> ''
"""
