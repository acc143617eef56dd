"""The values that change when landing runs are taken back: both tables cleaned in full and compared."""

from panelspark.plans.cleaning_sql import CLEAN_CASES_CTE, LOCATIONS_CTE, with_ctes

_MEASURES = (
    "total_cases", "new_cases", "total_deaths", "new_deaths", "new_cases_7d_avg", "new_deaths_7d_avg",
    "total_cases_per_100k", "total_deaths_per_100k",
)
_KEPT = "kept_reports AS (SELECT * FROM case_reports WHERE load_run NOT BETWEEN 600 AND 606)"
_BEFORE = with_ctes(LOCATIONS_CTE, CLEAN_CASES_CTE, select="SELECT * FROM clean_cases")
_AFTER = with_ctes(
    _KEPT, LOCATIONS_CTE, CLEAN_CASES_CTE.replace("FROM case_reports", "FROM kept_reports"), select="SELECT * FROM clean_cases"
)
_VALUES = "\nUNION ALL\n".join(
    f"SELECT b.report_date, b.state_code, '{m}' AS measure, b.{m} AS before_value, a.{m} AS after_value,"
    " a.state_code IS NULL AS removed FROM before b LEFT JOIN after a USING (report_date, state_code)"
    for m in _MEASURES
)

WITHDRAW_LANDING_RUNS_SQL = with_ctes(f"before AS ({_BEFORE})", f"after AS ({_AFTER})", select=f"""
SELECT * FROM ({_VALUES}) v WHERE removed OR before_value IS DISTINCT FROM after_value""")
