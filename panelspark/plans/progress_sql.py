"""The rules of the reports that follow locations through time."""

from panelspark.plans.cleaning_sql import CLEAN_CASES_CTE, CLEAN_VAX_STATE_CTE, LOCATIONS_CTE, with_ctes

_SURGES = """
marked AS (
  SELECT *, coalesce(new_cases_7d_avg * 7 * 100000 >= 100 * population, false) AS high,
         max(report_date) OVER (PARTITION BY state_code) AS last_date,
         row_number() OVER (PARTITION BY state_code ORDER BY report_date) AS pos
  FROM clean_cases WHERE population > 0
),
runs AS (
  SELECT *, pos - row_number() OVER (PARTITION BY state_code ORDER BY report_date) AS run FROM marked WHERE high
)"""

SURGE_PERIODS_SQL = with_ctes(LOCATIONS_CTE, CLEAN_CASES_CTE, _SURGES, select="""
SELECT state_code, min(report_date) AS start_date, max(report_date) AS end_date, count(*) AS days_reported,
       sum(new_cases) AS new_cases, max(new_cases_7d_avg) AS peak_7d_avg,
       (SELECT min(p.report_date) FROM runs p WHERE p.state_code = r.state_code AND p.run = r.run
          AND p.new_cases_7d_avg = max(r.new_cases_7d_avg)) AS peak_date,
       max(report_date) = max(last_date) AS ongoing
FROM runs r GROUP BY state_code, run""")

_LEVELS = """
progress AS (SELECT * FROM clean_vax_state WHERE pct_fully_vaccinated IS NOT NULL),
levels AS (
  SELECT c.*, v.pct_fully_vaccinated AS pct
  FROM (SELECT * FROM clean_cases WHERE state_code <> 'US' AND population > 0
          AND new_cases IS NOT NULL AND new_deaths IS NOT NULL) c
  ASOF LEFT JOIN progress v ON c.state_code = v.state_code AND c.report_date >= v.report_date
)"""

CASE_RATE_BY_VAX_LEVEL_SQL = with_ctes(LOCATIONS_CTE, CLEAN_CASES_CTE, CLEAN_VAX_STATE_CTE, _LEVELS, select="""
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month,
       CASE WHEN pct IS NULL THEN 'unknown'
            ELSE CAST(CAST(least(floor(pct / 10) * 10, 90) AS INT) AS VARCHAR) END AS vax_level,
       count(*) AS code_days, CAST(sum(population) AS BIGINT) AS person_days,
       sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths,
       sum(new_cases) / sum(population) * 100000 AS cases_per_100k,
       sum(new_deaths) / sum(population) * 100000 AS deaths_per_100k
FROM levels GROUP BY 1, 2""")

_WEEKS = """
weeks AS (
  SELECT state_code, CAST(date_trunc('week', report_date) AS DATE) AS week_start, count(*) AS days_reported,
         arg_max(doses_administered, report_date) FILTER (WHERE doses_administered IS NOT NULL) AS total_doses
  FROM clean_vax_state GROUP BY 1, 2
),
known AS (SELECT * FROM weeks WHERE total_doses IS NOT NULL),
steps AS (
  SELECT *, lag(total_doses) OVER w AS before, lag(week_start) OVER w AS before_week
  FROM known WINDOW w AS (PARTITION BY state_code ORDER BY week_start)
)"""

WEEKLY_DOSES_SQL = with_ctes(LOCATIONS_CTE, CLEAN_VAX_STATE_CTE, _WEEKS, select="""
SELECT w.state_code, w.week_start, w.total_doses,
       CASE WHEN s.before IS NOT NULL THEN greatest(s.total_doses - s.before, 0) END AS new_doses,
       CAST((w.week_start - s.before_week) / 7 AS INT) AS weeks_covered, w.days_reported
FROM weeks w LEFT JOIN steps s USING (state_code, week_start)""")
