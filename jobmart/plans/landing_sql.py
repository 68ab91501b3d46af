"""DuckDB reference queries for the landing jobs. The data read back must match the feed exactly."""

from jobmart.plans.common_sql import FEED_CELLS_CTE, FIELDS

LANDED_ROWS = f"""
SELECT batch_id, strftime(min(fetched_at) OVER (PARTITION BY batch_id), 'raw_jobs_%Y%m%d_%H%M%S') AS batch_name,
    {FIELDS}
FROM posting_feed
"""

LANDED_COLUMN_COUNTS = f"""
WITH {FEED_CELLS_CTE}
SELECT unnest(['parquet', 'json']) AS file_format, batch_id, column_name, count(*) AS row_count,
    count(*) - count(value) AS null_count, count(*) FILTER (value = '') AS empty_count,
    count(DISTINCT value) AS distinct_count, coalesce(sum(length(value)), 0)::BIGINT AS total_chars
FROM cells GROUP BY batch_id, column_name
"""
