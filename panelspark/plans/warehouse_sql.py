"""The rules of the warehouse and incremental jobs."""

from panelspark.plans.steps_sql import row_audit_over
from panelspark.sources.api_pages_sql import EXTRACT_FEEDS_SQL
from panelspark.plans.cleaning_sql import (
    CLEAN_CASES_CTE,
    CLEAN_CASES_SQL,
    CLEAN_VAX_NATIONAL_CTE,
    CLEAN_VAX_STATE_CTE,
    LOCATIONS_CTE,
    day_sql,
    with_ctes,
)

CLUSTERED_WRITE_SQL = with_ctes(LOCATIONS_CTE, CLEAN_CASES_CTE, select="""
SELECT *, strftime(report_date, '%Y-%m') AS report_month FROM clean_cases""")

LOAD_STAR_SCHEMA_SQL = with_ctes(
    LOCATIONS_CTE, CLEAN_CASES_CTE, CLEAN_VAX_STATE_CTE, CLEAN_VAX_NATIONAL_CTE, select="""
SELECT 'dim_state' AS table_name, count(DISTINCT state_code) AS rows_written FROM clean_cases
UNION ALL SELECT 'fact_cases', count(*) FROM clean_cases
UNION ALL SELECT 'fact_vax_state', count(*) FROM clean_vax_state
UNION ALL SELECT 'fact_vax_national', count(*) FROM clean_vax_national""")

# Applying every landing run in order ends in the cleaned cases of the whole table.
INCREMENTAL_FETCH_UPSERT_SQL = CLEAN_CASES_SQL

# The end-to-end run reports the row accounting of cleaning the extracted feeds. It loads them if
# every vaccination code is also among the codes of the cases.
_BUNDLE = f"""
bundle AS ({EXTRACT_FEEDS_SQL}),
case_codes AS (
  SELECT DISTINCT state AS code FROM bundle WHERE feed = 'cases' AND {day_sql('submission_date')} IS NOT NULL
),
unmatched AS (
  SELECT DISTINCT location FROM bundle
  WHERE feed = 'vax_state' AND {day_sql('date')} IS NOT NULL AND location IN (SELECT state_code FROM locations)
    AND location NOT IN (SELECT code FROM case_codes WHERE code IS NOT NULL)
)"""
_AUDIT = row_audit_over(
    *[f"(SELECT * FROM bundle b WHERE feed = '{feed}')" for feed in ("cases", "vax_state", "vax_national")]
)
RUN_ETL_SQL = with_ctes(LOCATIONS_CTE, _BUNDLE, select=f"""
SELECT a.*, (SELECT count(*) = 0 FROM unmatched) AS loaded FROM ({_AUDIT}) a""")
