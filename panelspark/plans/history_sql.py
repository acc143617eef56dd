"""The rules of the history jobs, stated directly over every delivery."""

from panelspark.plans.cleaning_sql import LOCATIONS_CTE, day_sql, nonneg_sql, with_ctes

_DELIVERIES = f"""
deliveries AS (
  SELECT DISTINCT * FROM (
    SELECT src_seq, fetched_at, {day_sql('submission_date')} AS report_date, state AS state_code,
           {nonneg_sql('tot_cases')} AS total_cases, {nonneg_sql('new_case')} AS new_cases,
           {nonneg_sql('tot_death')} AS total_deaths, {nonneg_sql('new_death')} AS new_deaths
    FROM case_reports) d
  WHERE report_date IS NOT NULL AND state_code IN (SELECT state_code FROM locations)
)"""

_KNOWN = """
landed AS (
  SELECT *, CAST(CAST(fetched_at AS DATE) - report_date AS INT) AS lag_days FROM deliveries WHERE state_code <> 'US'
),
latest AS (
  SELECT l.report_date, l.lag_days, d.state_code, max({'seq': d.src_seq, 'n': d.new_cases}).n AS new_cases
  FROM (SELECT DISTINCT report_date, lag_days FROM landed) l
  JOIN landed d ON d.report_date = l.report_date AND d.lag_days <= l.lag_days
  GROUP BY ALL
),
known AS (
  SELECT report_date, lag_days, sum(new_cases) AS known_cases, count(*) AS codes_known FROM latest GROUP BY ALL
),
final AS (
  SELECT *, last_value(known_cases) OVER (PARTITION BY report_date ORDER BY lag_days
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final_cases FROM known
)"""

REPORTING_TRIANGLE_SQL = with_ctes(LOCATIONS_CTE, _DELIVERIES, _KNOWN, select="""
SELECT *, CASE WHEN final_cases <> 0 THEN known_cases / final_cases END AS known_share FROM final""")

_VERSIONS = """
marked AS (
  SELECT *, row_number() OVER w = 1
            OR total_cases IS DISTINCT FROM lag(total_cases) OVER w OR new_cases IS DISTINCT FROM lag(new_cases) OVER w
            OR total_deaths IS DISTINCT FROM lag(total_deaths) OVER w OR new_deaths IS DISTINCT FROM lag(new_deaths) OVER w
         AS changed
  FROM deliveries WINDOW w AS (PARTITION BY report_date, state_code ORDER BY src_seq)
),
numbered AS (
  SELECT *, CAST(sum(CAST(changed AS INT)) OVER (PARTITION BY report_date, state_code ORDER BY src_seq) AS INT) AS version
  FROM marked
),
versions AS (
  SELECT report_date, state_code, version, max(total_cases) AS total_cases, max(new_cases) AS new_cases,
         max(total_deaths) AS total_deaths, max(new_deaths) AS new_deaths, count(*) AS deliveries,
         min(src_seq) AS first_src_seq, arg_min(fetched_at, src_seq) AS valid_from
  FROM numbered GROUP BY ALL
)"""

CASE_REPORT_VERSIONS_SQL = with_ctes(LOCATIONS_CTE, _DELIVERIES, _VERSIONS, select="""
SELECT *, lead(valid_from) OVER (PARTITION BY report_date, state_code ORDER BY version) AS valid_to FROM versions""")
