"""The rules of the final results of the streaming jobs.

A stream that has consumed the whole landed table must end where the batch
computation over that table ends.
"""

from panelspark.plans.cleaning_sql import CLEAN_CASES_SQL, LOCATIONS_CTE, day_sql, nonneg_sql, with_ctes
from panelspark.plans.reports_sql import KPI_TOTALS_SQL

STREAM_CASE_INGEST_SQL = CLEAN_CASES_SQL
STREAM_KPI_TOTALS_SQL = KPI_TOTALS_SQL

_VALID = f"""
valid AS (
  SELECT src_seq, fetched_at, {day_sql('submission_date')} AS report_date, state AS state_code,
         {nonneg_sql('tot_cases')} AS total_cases, {nonneg_sql('new_case')} AS new_cases,
         {nonneg_sql('tot_death')} AS total_deaths, {nonneg_sql('new_death')} AS new_deaths
  FROM case_reports
  WHERE {day_sql('submission_date')} IS NOT NULL AND state IN (SELECT state_code FROM locations)
)"""

STREAM_LATEST_BY_LOCATION_SQL = with_ctes(LOCATIONS_CTE, _VALID, select="""
SELECT DISTINCT v.state_code, v.src_seq, v.report_date, v.total_cases, v.new_cases, v.total_deaths, v.new_deaths
FROM valid v JOIN (SELECT state_code, max(src_seq) AS m FROM valid GROUP BY state_code) l
  ON v.state_code = l.state_code AND v.src_seq = l.m""")

STREAM_LATE_ROWS_SQL = with_ctes(LOCATIONS_CTE, _VALID, select="""
SELECT DISTINCT src_seq, state_code, report_date, fetched_at,
       CAST(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) - report_date AS INTEGER) AS lag_days
FROM valid
WHERE CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) - report_date > 7""")


def _arrivals(table: str, day_col: str) -> str:
    return f"""
SELECT '{table}' AS feed, time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start, count(*) AS rows,
       count_if(coalesce({day_sql(day_col)} < CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) - INTERVAL 7 DAY, false)) AS late_rows
FROM {table} GROUP BY ALL"""


STREAM_ARRIVALS_PER_HOUR_SQL = " UNION ALL ".join(
    _arrivals(t, d)
    for t, d in (
        ("case_reports", "submission_date"),
        ("vax_state_reports", "date"),
        ("vax_national_reports", "date"),
    )
)
