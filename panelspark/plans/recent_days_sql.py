"""The rules of estimates and training rows, stated directly: every reference day looks at all deliveries."""

from panelspark.plans.cleaning_sql import LOCATIONS_CTE, day_sql, nonneg_sql, with_ctes

_LANDED = f"""
landed AS (
  SELECT DISTINCT src_seq, CAST(fetched_at AS DATE) AS landed_on, {day_sql('submission_date')} AS report_date,
         state AS state_code, {nonneg_sql('new_case')} AS new_cases
  FROM case_reports WHERE state <> 'US' AND state IN (SELECT state_code FROM locations)
)"""

_NOWCAST = """
as_of AS (
  SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS as_of
  FROM generate_series(TIMESTAMP '2021-06-01', TIMESTAMP '2023-06-01', INTERVAL 1 MONTH) t(m)
),
ages AS (SELECT CAST(a AS INT) AS age FROM generate_series(1, 28) t(a)),
latest AS (
  SELECT report_date, age, state_code, max({'seq': src_seq, 'n': new_cases}).n AS n
  FROM landed JOIN ages ON landed_on - report_date <= age GROUP BY ALL
),
known AS (SELECT report_date, age, coalesce(sum(n), 0) AS k FROM latest GROUP BY ALL),
final AS (
  SELECT report_date, coalesce(sum(n), 0) AS k
  FROM (SELECT report_date, state_code, max({'seq': src_seq, 'n': new_cases}).n AS n FROM landed GROUP BY ALL) x
  GROUP BY ALL
),
shares AS (
  SELECT a.as_of, g.age, sum(k.k) AS part, (
      SELECT sum(w.k) FROM known w WHERE w.age = 28 AND w.report_date BETWEEN a.as_of - 83 AND a.as_of - 28) AS whole
  FROM as_of a CROSS JOIN ages g
  LEFT JOIN known k ON k.age = g.age AND k.report_date BETWEEN a.as_of - 83 AND a.as_of - 28
  GROUP BY ALL
),
recent AS (
  SELECT s.as_of, s.as_of - s.age AS report_date, coalesce(k.k, 0.0) AS known_cases,
         CASE WHEN whole <> 0 THEN coalesce(part, 0) / whole END AS known_share, coalesce(f.k, 0.0) AS final_cases
  FROM shares s
  LEFT JOIN known k ON k.report_date = s.as_of - s.age AND k.age = s.age
  LEFT JOIN final f ON f.report_date = s.as_of - s.age
  WHERE s.age < 28
)"""

NOWCAST_SQL = with_ctes(LOCATIONS_CTE, _LANDED, _NOWCAST, select="""
SELECT as_of, report_date, known_cases, known_share,
       CASE WHEN known_share <> 0 THEN known_cases / known_share END AS estimated_cases, final_cases FROM recent""")

_FEATURES = f"""
mondays AS (
  SELECT CAST(m AS DATE) AS as_of FROM generate_series(TIMESTAMP '2021-02-01', TIMESTAMP '2023-06-19', INTERVAL 7 DAY) t(m)
),
before AS (
  SELECT as_of, state_code, report_date, max({{'seq': src_seq, 'n': new_cases}}).n AS n
  FROM mondays JOIN landed ON landed_on < as_of AND report_date BETWEEN as_of - 14 AND as_of - 1 GROUP BY ALL
),
after AS (
  SELECT as_of, state_code, report_date, max({{'seq': src_seq, 'n': new_cases}}).n AS n
  FROM mondays JOIN landed ON report_date BETWEEN as_of AND as_of + 6 GROUP BY ALL
),
features AS (
  SELECT as_of, state_code, sum(n) FILTER (report_date >= as_of - 7) AS cases_week1,
         sum(n) FILTER (report_date < as_of - 7) AS cases_week2, CAST(count(n) AS INT) AS days_known
  FROM before GROUP BY ALL HAVING count(n) > 0
),
targets AS (
  SELECT as_of, state_code, sum(n) AS target_cases, CAST(count(n) AS INT) AS target_days FROM after GROUP BY ALL
),
doses AS (
  SELECT src_seq, CAST(fetched_at AS DATE) AS landed_on, {day_sql('date')} AS report_date, location AS state_code,
         {nonneg_sql('series_complete_cum')} AS v
  FROM vax_state_reports
),
vaccinated AS (
  SELECT as_of, state_code, max({{'day': report_date, 'seq': src_seq, 'v': v}}).v AS fully_vaccinated
  FROM mondays JOIN doses ON landed_on < as_of AND report_date < as_of WHERE v IS NOT NULL GROUP BY ALL
)"""

FORECAST_FEATURES_SQL = with_ctes(LOCATIONS_CTE, _LANDED, _FEATURES, select="""
SELECT as_of, state_code, cases_week1, cases_week2, days_known, fully_vaccinated, population, target_cases,
       coalesce(target_days, 0) AS target_days
FROM features JOIN locations USING (state_code) LEFT JOIN targets USING (as_of, state_code)
LEFT JOIN vaccinated USING (as_of, state_code)""")
