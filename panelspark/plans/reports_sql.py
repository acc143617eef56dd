"""The rules of the report queries.

Each constant is a complete query over the landed tables; the cleaned
tables come from the cleaning rules written as CTEs.
"""

from panelspark.plans.cleaning_sql import (
    CLEAN_CASES_CTE,
    CLEAN_VAX_NATIONAL_CTE,
    CLEAN_VAX_STATE_CTE,
    LOCATIONS_CTE,
    with_ctes,
)

_CASES = (LOCATIONS_CTE, CLEAN_CASES_CTE)
_CASES_VAX = (LOCATIONS_CTE, CLEAN_CASES_CTE, CLEAN_VAX_STATE_CTE)

NATIONAL_CASES_TREND_SQL = with_ctes(*_CASES, select="""
SELECT report_date, sum(new_cases) AS new_cases, avg(new_cases_7d_avg) AS new_cases_7d_avg
FROM clean_cases GROUP BY report_date ORDER BY report_date""")

TOP_STATES_CASES_SQL = with_ctes(*_CASES, select="""
SELECT state_code, max(total_cases) AS total_cases, max(total_deaths) AS total_deaths
FROM clean_cases GROUP BY state_code
ORDER BY total_cases DESC NULLS LAST, state_code LIMIT 15""")

NATIONAL_VAX_TREND_SQL = with_ctes(CLEAN_VAX_NATIONAL_CTE, select="""
SELECT report_date, doses_administered, fully_vaccinated, boosters, daily_doses_7d_avg, daily_doses
FROM clean_vax_national ORDER BY report_date""")

_LATEST_VAX = """
dimension AS (SELECT state_code, max(population) AS population FROM clean_cases GROUP BY state_code),
latest_vax AS (
  SELECT v.state_code, v.pct_fully_vaccinated, v.fully_vaccinated, d.population
  FROM clean_vax_state v JOIN dimension d USING (state_code)
  WHERE v.report_date = (SELECT max(report_date) FROM clean_vax_state)
)"""

LATEST_VAX_BY_STATE_SQL = with_ctes(*_CASES_VAX, _LATEST_VAX, select="""
SELECT * FROM latest_vax ORDER BY pct_fully_vaccinated DESC NULLS LAST, state_code""")

TOP_VAX_STATES_SQL = with_ctes(*_CASES_VAX, _LATEST_VAX, select="""
SELECT * FROM latest_vax ORDER BY pct_fully_vaccinated DESC NULLS LAST, state_code LIMIT 30""")

_COMPARISON = """
comparison AS (
  SELECT r.state_code, r.total_cases_per_100k, r.total_deaths_per_100k, v.pct_fully_vaccinated
  FROM (SELECT state_code, max(total_cases_per_100k) AS total_cases_per_100k,
               max(total_deaths_per_100k) AS total_deaths_per_100k
        FROM clean_cases WHERE state_code <> 'US' GROUP BY state_code) r
  LEFT JOIN (SELECT state_code, pct_fully_vaccinated FROM clean_vax_state
             WHERE report_date = (SELECT max(report_date) FROM clean_vax_state)) v
  USING (state_code)
)"""

STATE_CASES_VS_VAX_SQL = with_ctes(*_CASES_VAX, _COMPARISON, select="""
SELECT * FROM comparison ORDER BY total_cases_per_100k DESC NULLS LAST, state_code""")

CASES_VS_VAX_COMPLETE_SQL = with_ctes(*_CASES_VAX, _COMPARISON, select="""
SELECT * FROM comparison
WHERE total_cases_per_100k IS NOT NULL AND total_deaths_per_100k IS NOT NULL
  AND pct_fully_vaccinated IS NOT NULL""")

STATE_SERIES_SQL = with_ctes(*_CASES, select="""
SELECT report_date, new_cases, new_cases_7d_avg, new_deaths, new_deaths_7d_avg
FROM clean_cases WHERE state_code = 'CA' ORDER BY report_date""")

_KPI = """
kpi AS (
  SELECT (SELECT sum(new_cases) FROM clean_cases WHERE state_code <> 'US') AS total_new_cases,
         (SELECT sum(new_deaths) FROM clean_cases WHERE state_code <> 'US') AS total_new_deaths,
         (SELECT max(doses_administered) FROM clean_vax_national) AS total_doses,
         (SELECT max(fully_vaccinated) FROM clean_vax_national) AS total_fully_vax
)"""

KPI_TOTALS_SQL = with_ctes(*_CASES, CLEAN_VAX_NATIONAL_CTE, _KPI, select="SELECT * FROM kpi")


def _display(c: str) -> str:
    return (
        f"CASE WHEN round_even({c}, 0) IS NULL OR round_even({c}, 0) = 0 THEN 'N/A' "
        f"ELSE format('{{:,}}', CAST(round_even({c}, 0) AS HUGEINT)) END"
    )


KPI_DISPLAY_SQL = with_ctes(*_CASES, CLEAN_VAX_NATIONAL_CTE, _KPI, select=f"""
SELECT {_display('total_new_cases')} AS cases, {_display('total_new_deaths')} AS deaths,
       {_display('total_doses')} AS doses, {_display('total_fully_vax')} AS fully_vaccinated
FROM kpi""")


def _describe(col: str) -> str:
    return f"""
  SELECT 'count' AS statistic, 1 AS i, CAST(count({col}) AS DOUBLE) AS {col} FROM series
  UNION ALL SELECT 'mean', 2, round_even(avg({col}), 1) FROM series
  UNION ALL SELECT 'std', 3, round_even(stddev_samp({col}), 1) FROM series
  UNION ALL SELECT 'min', 4, round_even(min({col}), 1) FROM series
  UNION ALL SELECT '25%', 5, round_even(quantile_cont({col}, 0.25), 1) FROM series
  UNION ALL SELECT '50%', 6, round_even(quantile_cont({col}, 0.5), 1) FROM series
  UNION ALL SELECT '75%', 7, round_even(quantile_cont({col}, 0.75), 1) FROM series
  UNION ALL SELECT 'max', 8, round_even(max({col}), 1) FROM series"""


STATE_SUMMARY_SQL = with_ctes(*_CASES, f"""
series AS (SELECT new_cases, new_deaths FROM clean_cases WHERE state_code = 'CA'),
a AS ({_describe('new_cases')}),
b AS ({_describe('new_deaths')})""", select="""
SELECT a.statistic, a.new_cases, b.new_deaths FROM a JOIN b USING (statistic) ORDER BY a.i""")

DATE_BOUNDS_SQL = with_ctes(*_CASES, select="""
SELECT min(report_date) AS min_date, max(report_date) AS max_date FROM clean_cases""")

REPORTING_LOCATIONS_SQL = with_ctes(*_CASES, select="""
SELECT DISTINCT state_code FROM clean_cases ORDER BY state_code""")

_PARTS = """
parts AS (SELECT DISTINCT jurisdiction_code AS state_code FROM jurisdictions
          WHERE kind IN ('state', 'district', 'territory'))"""

ROLLUP_RECONCILIATION_SQL = with_ctes(*_CASES, _PARTS, select="""
SELECT u.report_date, u.new_cases AS us_new_cases, p.parts_new_cases,
       coalesce(p.parts_reporting, 0) AS parts_reporting,
       u.new_cases - p.parts_new_cases AS difference
FROM (SELECT report_date, new_cases FROM clean_cases WHERE state_code = 'US') u
LEFT JOIN (SELECT report_date, sum(new_cases) AS parts_new_cases, count(*) AS parts_reporting
           FROM clean_cases JOIN parts USING (state_code) GROUP BY report_date) p
USING (report_date)""")

PARENT_ROLLUP_SQL = with_ctes(*_CASES, select="""
SELECT u.parent_code, c.report_date, sum(c.new_cases) AS new_cases, sum(c.new_deaths) AS new_deaths,
       count(*) AS units_reporting, sum(c.population) AS population
FROM clean_cases c
JOIN (SELECT unit_code, max(parent_code) AS parent_code FROM reporting_units GROUP BY unit_code) u
  ON c.state_code = u.unit_code
GROUP BY u.parent_code, c.report_date""")

WEEKLY_TOTALS_SQL = with_ctes(*_CASES, select="""
SELECT state_code, CAST(date_trunc('week', report_date) AS DATE) AS week_start,
       sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths, count(*) AS days_reported
FROM clean_cases GROUP BY ALL""")

WEEK_OVER_WEEK_CHANGE_SQL = with_ctes(*_CASES, select="""
SELECT l.state_code, l.latest_date, cur.new_cases_7d_avg AS current, prev.new_cases_7d_avg AS previous,
       CASE WHEN prev.new_cases_7d_avg <> 0 THEN
            round_even((cur.new_cases_7d_avg - prev.new_cases_7d_avg) / prev.new_cases_7d_avg * 100, 1) END
         AS pct_change
FROM (SELECT state_code, max(report_date) AS latest_date FROM clean_cases GROUP BY state_code) l
JOIN clean_cases cur ON cur.state_code = l.state_code AND cur.report_date = l.latest_date
LEFT JOIN clean_cases prev ON prev.state_code = l.state_code
                          AND prev.report_date = l.latest_date - INTERVAL 7 DAY""")

RATE_RANKING_SQL = with_ctes(*_CASES_VAX, _COMPARISON, select="""
SELECT state_code, total_cases_per_100k,
       CAST(rank() OVER (ORDER BY total_cases_per_100k DESC) AS INTEGER) AS rank
FROM comparison WHERE total_cases_per_100k IS NOT NULL""")

VAX_MILESTONE_DATES_SQL = with_ctes(*_CASES_VAX, select="""
SELECT state_code,
       min(CASE WHEN pct_fully_vaccinated >= 50 THEN report_date END) AS reached_50,
       min(CASE WHEN pct_fully_vaccinated >= 70 THEN report_date END) AS reached_70,
       max(pct_fully_vaccinated) AS max_pct
FROM clean_vax_state GROUP BY state_code""")

DOSE_MIX_SHARE_SQL = with_ctes(*_CASES_VAX, select="""
SELECT state_code, maker_total,
       CASE WHEN maker_total <> 0 THEN round_even(doses_janssen / maker_total * 100, 2) END AS janssen_pct,
       CASE WHEN maker_total <> 0 THEN round_even(doses_moderna / maker_total * 100, 2) END AS moderna_pct,
       CASE WHEN maker_total <> 0 THEN round_even(doses_pfizer / maker_total * 100, 2) END AS pfizer_pct
FROM (SELECT *, doses_janssen + doses_moderna + doses_pfizer AS maker_total FROM clean_vax_state
      WHERE report_date = (SELECT max(report_date) FROM clean_vax_state)) t""")

PEAK_CASE_DAYS_SQL = with_ctes(*_CASES, select="""
SELECT state_code, min(report_date) FILTER (WHERE new_cases_7d_avg = peak) AS peak_date, max(peak) AS peak_value
FROM (SELECT *, max(new_cases_7d_avg) OVER (PARTITION BY state_code) AS peak FROM clean_cases
      WHERE new_cases_7d_avg IS NOT NULL) t
GROUP BY state_code""")

CASE_FATALITY_RATIO_SQL = with_ctes(*_CASES, select="""
SELECT state_code, max_cases, max_deaths,
       CASE WHEN max_cases <> 0 THEN round_even(max_deaths / max_cases * 100, 2) END AS cfr_pct
FROM (SELECT state_code, max(total_cases) AS max_cases, max(total_deaths) AS max_deaths
      FROM clean_cases GROUP BY state_code) t""")

STATE_NATIONAL_DOSE_GAP_SQL = with_ctes(*_CASES_VAX, CLEAN_VAX_NATIONAL_CTE, _PARTS, select="""
SELECT n.report_date, n.doses_administered AS national_doses, p.parts_doses,
       coalesce(p.parts_reporting, 0) AS parts_reporting,
       n.doses_administered - p.parts_doses AS gap
FROM clean_vax_national n
LEFT JOIN (SELECT report_date, sum(doses_administered) AS parts_doses, count(*) AS parts_reporting
           FROM clean_vax_state JOIN parts USING (state_code) GROUP BY report_date) p
USING (report_date)""")

DAILY_ANOMALY_FLAGS_SQL = with_ctes(*_CASES, select="""
SELECT state_code, report_date, new_cases, baseline,
       CASE WHEN baseline <> 0 THEN new_cases / baseline END AS ratio
FROM (SELECT *, avg(new_cases) OVER (PARTITION BY state_code ORDER BY report_date
                                     ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
      FROM clean_cases) t
WHERE new_cases IS NOT NULL AND baseline IS NOT NULL AND new_cases >= 50 AND new_cases > 3 * baseline""")

CUMULATIVE_DECREASES_SQL = with_ctes(*_CASES, select="""
SELECT state_code, report_date, total_cases, previous_total, previous_total - total_cases AS decrease
FROM (SELECT *, lag(total_cases) OVER (PARTITION BY state_code ORDER BY report_date) AS previous_total
      FROM clean_cases) t
WHERE total_cases < previous_total""")

MISSING_REPORT_DAYS_SQL = with_ctes(*_CASES, select="""
SELECT s.state_code, CAST(g.d AS DATE) AS report_date
FROM (SELECT state_code, min(report_date) AS f, max(report_date) AS l FROM clean_cases GROUP BY state_code) s,
     LATERAL (SELECT unnest(generate_series(s.f, s.l, INTERVAL 1 DAY)) AS d) g
WHERE CAST(g.d AS DATE) > s.f AND CAST(g.d AS DATE) < s.l
  AND NOT EXISTS (SELECT 1 FROM clean_cases c WHERE c.state_code = s.state_code
                  AND c.report_date = CAST(g.d AS DATE))""")

STALE_REPORTERS_SQL = with_ctes(*_CASES, select="""
SELECT state_code, last_report_date, CAST(DATE '2023-06-30' - last_report_date AS INTEGER) AS days_silent
FROM (SELECT state_code, max(report_date) AS last_report_date FROM clean_cases
      WHERE report_date <= DATE '2023-06-30' GROUP BY state_code) t
WHERE last_report_date < DATE '2023-06-30' - INTERVAL 14 DAY""")

POPULATION_GAPS_SQL = with_ctes(*_CASES_VAX, select="""
SELECT state_code, coalesce(c.n, 0) AS case_rows, coalesce(v.n, 0) AS vax_rows
FROM (SELECT state_code, count(*) AS n, bool_or(population IS NULL) AS miss FROM clean_cases GROUP BY 1) c
FULL JOIN (SELECT state_code, count(*) AS n, bool_or(population IS NULL) AS miss FROM clean_vax_state GROUP BY 1) v
USING (state_code)
WHERE coalesce(c.miss, false) OR coalesce(v.miss, false)""")

REPORTING_COVERAGE_SQL = with_ctes(*_CASES, select="""
SELECT state_code, first_date, last_date, days_reported, span_days,
       round_even(days_reported / span_days * 100, 1) AS coverage_pct
FROM (SELECT state_code, min(report_date) AS first_date, max(report_date) AS last_date,
             count(*) AS days_reported, CAST(max(report_date) - min(report_date) + 1 AS INTEGER) AS span_days
      FROM clean_cases GROUP BY state_code) t""")

RUNNING_TOTAL_SQL = with_ctes(*_CASES, select="""
SELECT state_code, report_date, new_cases, total_cases,
       sum(new_cases) OVER (PARTITION BY state_code ORDER BY report_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_new_cases
FROM clean_cases""")

CUMULATIVE_CONSISTENCY_SQL = with_ctes(*_CASES, select="""
SELECT s.state_code, f.total_cases AS first_total, l.total_cases AS last_total,
       d.daily_sum, d.daily_sum - (l.total_cases - f.total_cases) AS gap
FROM (SELECT state_code, min(report_date) FILTER (WHERE total_cases IS NOT NULL) AS fd,
             max(report_date) FILTER (WHERE total_cases IS NOT NULL) AS ld
      FROM clean_cases GROUP BY state_code) s
LEFT JOIN clean_cases f ON f.state_code = s.state_code AND f.report_date = s.fd
LEFT JOIN clean_cases l ON l.state_code = s.state_code AND l.report_date = s.ld
LEFT JOIN (SELECT c.state_code, sum(c.new_cases) AS daily_sum FROM clean_cases c
           JOIN (SELECT state_code, min(report_date) FILTER (WHERE total_cases IS NOT NULL) AS fd,
                        max(report_date) FILTER (WHERE total_cases IS NOT NULL) AS ld
                 FROM clean_cases GROUP BY state_code) b
             ON b.state_code = c.state_code AND c.report_date > b.fd AND c.report_date <= b.ld
           GROUP BY c.state_code) d ON d.state_code = s.state_code""")

CASES_VS_VAX_REGRESSION_SQL = with_ctes(*_CASES_VAX, _COMPARISON, select="""
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM (SELECT pct_fully_vaccinated AS x, total_cases_per_100k AS y FROM comparison
      WHERE total_cases_per_100k IS NOT NULL AND total_deaths_per_100k IS NOT NULL
        AND pct_fully_vaccinated IS NOT NULL) p""")
