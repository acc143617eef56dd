"""The rules of the checks, profiles and monitoring queries."""

from panelspark.plans.cleaning_sql import (
    CLEAN_CASES_CTE,
    CLEAN_VAX_STATE_CTE,
    LOCATIONS_CTE,
    day_sql,
    num_sql,
    with_ctes,
)

_CASE_MEASURES = [
    ("tot_cases", "total_cases"),
    ("new_case", "new_cases"),
    ("tot_death", "total_deaths"),
    ("new_death", "new_deaths"),
]

# Parsed case rows with a day, a code and a known code; negatives kept.
_VALID_CASES = f"""
valid_cases AS (
  SELECT src_seq, fetched_at, {day_sql('submission_date')} AS report_date, state AS state_code,
         {', '.join(f"{num_sql(r)} AS {c}" for r, c in _CASE_MEASURES)}
  FROM case_reports
  WHERE {day_sql('submission_date')} IS NOT NULL AND state IN (SELECT state_code FROM locations)
)"""

CHECK_NOT_NULL_SQL = f"""
SELECT src_seq, submission_date, state,
       CASE WHEN d IS NULL AND state IS NULL THEN 'both'
            WHEN d IS NULL THEN 'report_date' ELSE 'state_code' END AS which_key
FROM (SELECT *, {day_sql('submission_date')} AS d FROM case_reports) t
WHERE d IS NULL OR state IS NULL"""

CHECK_UNIQUE_SQL = with_ctes(LOCATIONS_CTE, _VALID_CASES, select="""
SELECT report_date, state_code, count(*) AS n_rows, count(DISTINCT src_seq) AS n_deliveries
FROM valid_cases GROUP BY report_date, state_code HAVING count(*) > 1""")

CHECK_FOREIGN_KEY_SQL = with_ctes(LOCATIONS_CTE, CLEAN_CASES_CTE, CLEAN_VAX_STATE_CTE, select="""
SELECT state_code, count(*) AS n_rows FROM clean_vax_state
WHERE state_code NOT IN (SELECT DISTINCT state_code FROM clean_cases)
GROUP BY state_code""")

_CLEAN_CASES_COLUMNS = [
    "report_date", "state_code", "total_cases", "new_cases", "total_deaths", "new_deaths",
    "new_cases_7d_avg", "new_deaths_7d_avg", "population", "total_cases_per_100k",
    "total_deaths_per_100k",
]

NULL_PROFILE_SQL = with_ctes(LOCATIONS_CTE, CLEAN_CASES_CTE, select="SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, round_even(count_if({c} IS NULL) / count(*) * 100, 1) AS null_pct "
    f"FROM clean_cases" for c in _CLEAN_CASES_COLUMNS
) + ") t WHERE null_pct > 0")

NEGATIVE_COUNTS_SQL = with_ctes(LOCATIONS_CTE, _VALID_CASES, select=" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} < 0) AS negatives FROM valid_cases"
    for _, c in _CASE_MEASURES
))

_FEED_MEASURES = {
    "case_reports": [r for r, _ in _CASE_MEASURES],
    "vax_state_reports": [
        "administered_cum", "series_complete_cum", "booster_cum",
        "administered_janssen", "administered_moderna", "administered_pfizer",
    ],
    "vax_national_reports": ["administered_cum", "series_complete_cum", "booster_cum"],
}

FEED_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS feed, '{c}' AS column_name, count(*) AS rows, count_if({c} IS NULL) AS nulls, "
    f"count_if({c} IS NOT NULL AND {num_sql(c)} IS NULL) AS unparsable, "
    f"count_if({num_sql(c)} < 0) AS negatives FROM {t}"
    for t, cols in _FEED_MEASURES.items()
    for c in cols
)

QUARANTINE_BAD_ROWS_SQL = with_ctes(LOCATIONS_CTE, f"""
tagged AS (
  SELECT *, {day_sql('submission_date')} AS d, state IN (SELECT state_code FROM locations) AS known
  FROM case_reports
),
latest AS (
  SELECT d, state, max(src_seq) AS latest FROM tagged
  WHERE d IS NOT NULL AND state IS NOT NULL AND known GROUP BY d, state
),
flags AS (
  SELECT t.*, l.latest,
    {' OR '.join(f"({r} IS NOT NULL AND {num_sql(r)} IS NULL)" for r, _ in _CASE_MEASURES)} AS bad_number,
    {' OR '.join(f"coalesce({num_sql(r)} < 0, false)" for r, _ in _CASE_MEASURES)} AS negative
  FROM tagged t LEFT JOIN latest l ON t.d = l.d AND t.state = l.state
)""", select="""
SELECT DISTINCT src_seq, reason, submission_date, state, tot_cases, new_case, tot_death, new_death
FROM (
  SELECT *, 'null_date' AS reason FROM flags WHERE submission_date IS NULL
  UNION ALL SELECT *, 'bad_date' FROM flags WHERE submission_date IS NOT NULL AND d IS NULL
  UNION ALL SELECT *, 'null_code' FROM flags WHERE state IS NULL
  UNION ALL SELECT *, 'unknown_code' FROM flags WHERE state IS NOT NULL AND NOT known
  UNION ALL SELECT *, 'bad_number' FROM flags WHERE bad_number
  UNION ALL SELECT *, 'negative' FROM flags WHERE negative
  UNION ALL SELECT *, 'superseded' FROM flags
    WHERE d IS NOT NULL AND state IS NOT NULL AND known AND src_seq < latest
) r""")

_DELIVERIES = """
deliveries AS (
  SELECT DISTINCT src_seq, report_date, state_code, total_cases, new_cases, total_deaths, new_deaths
  FROM valid_cases
)"""

DUPLICATE_DELIVERIES_SQL = with_ctes(LOCATIONS_CTE, _VALID_CASES, _DELIVERIES, select="""
SELECT d.report_date, d.state_code, d.deliveries, v.versions, d.first_src_seq, d.last_src_seq
FROM (SELECT report_date, state_code, count(*) AS deliveries, min(src_seq) AS first_src_seq,
             max(src_seq) AS last_src_seq
      FROM deliveries GROUP BY ALL HAVING count(*) >= 2) d
JOIN (SELECT report_date, state_code, count(*) AS versions
      FROM (SELECT DISTINCT report_date, state_code, total_cases, new_cases, total_deaths, new_deaths
            FROM deliveries) x GROUP BY ALL) v
USING (report_date, state_code)""")

REPORT_REVISIONS_SQL = with_ctes(LOCATIONS_CTE, _VALID_CASES, _DELIVERIES, select="""
SELECT report_date, state_code, first_total_cases, last_total_cases,
       last_total_cases - first_total_cases AS revision
FROM (SELECT report_date, state_code, count(*) AS n,
             arg_min_null(total_cases, src_seq) AS first_total_cases,
             arg_max_null(total_cases, src_seq) AS last_total_cases
      FROM deliveries GROUP BY ALL) t
WHERE n >= 2""")

LATE_REPORT_LAG_SQL = with_ctes(LOCATIONS_CTE, _VALID_CASES, select="""
SELECT state_code, count(*) AS deliveries, max(lag_days) AS max_lag_days,
       count_if(lag_days > 7) AS late_deliveries,
       quantile_disc(lag_days, 0.5) AS median_lag_days
FROM (SELECT DISTINCT src_seq, state_code,
             CAST(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) - report_date AS INTEGER) AS lag_days
      FROM valid_cases) t
GROUP BY state_code""")

APPROX_HEAVY_REPORTERS_SQL = """
SELECT state, count(*) AS rows_estimate FROM case_reports GROUP BY state
HAVING count(*) >= 0.01 * (SELECT count(*) FROM case_reports)"""
