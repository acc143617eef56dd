"""The rules of the single-step jobs."""

from panelspark.plans.cleaning_sql import (
    CLEAN_CASES_CTE,
    CLEAN_VAX_STATE_CTE,
    LOCATIONS_CTE,
    day_sql,
    nonneg_sql,
    num_sql,
    with_ctes,
)
from panelspark.plans.reports_sql import STATE_SUMMARY_SQL
from panelspark.sources.api_pages_sql import PAGES_CTE

_M = [("tot_cases", "total_cases"), ("new_case", "new_cases"), ("tot_death", "total_deaths"), ("new_death", "new_deaths")]
_CASES = (LOCATIONS_CTE, CLEAN_CASES_CTE)
_CASES_VAX = (LOCATIONS_CTE, CLEAN_CASES_CTE, CLEAN_VAX_STATE_CTE)


def _parsed(value_sql) -> str:
    return ", ".join(f"{value_sql(r)} AS {c}" for r, c in _M)


RENAME_COLUMNS_SQL = """
SELECT src_seq, load_run, fetched_at, submission_date AS report_date, state AS state_code,
       tot_cases AS total_cases, new_case AS new_cases, tot_death AS total_deaths, new_death AS new_deaths
FROM case_reports"""

SAFE_DATE_SQL = f"SELECT src_seq, submission_date, {day_sql('submission_date')} AS report_date FROM case_reports"

SAFE_NUMERIC_SQL = f"SELECT src_seq, {_parsed(num_sql)} FROM case_reports"

_KEYED = f"""
keyed AS (
  SELECT src_seq, {day_sql('submission_date')} AS report_date, state AS state_code, {_parsed(num_sql)}
  FROM case_reports WHERE {day_sql('submission_date')} IS NOT NULL AND state IS NOT NULL
)"""

DROP_NULL_KEYS_SQL = with_ctes(_KEYED, select="SELECT * FROM keyed")
DOMAIN_FILTER_SQL = with_ctes(LOCATIONS_CTE, _KEYED, select="""
SELECT * FROM keyed WHERE state_code IN (SELECT state_code FROM locations)""")
NULL_NEGATIVES_SQL = with_ctes(LOCATIONS_CTE, _KEYED, select="SELECT src_seq, report_date, state_code, " + ", ".join(
    f"CASE WHEN {c} >= 0 THEN {c} END AS {c}" for _, c in _M
) + " FROM keyed WHERE state_code IN (SELECT state_code FROM locations)")

DATE_RANGE_FILTER_SQL = with_ctes(*_CASES, select="""
SELECT * FROM clean_cases WHERE report_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'""")
KEY_FILTER_SQL = with_ctes(*_CASES, select="""
SELECT report_date, total_cases, new_cases, total_deaths, new_deaths FROM clean_cases WHERE state_code = 'CA'""")
EXCLUDE_ROLLUP_SQL = with_ctes(*_CASES, select="SELECT * FROM clean_cases WHERE state_code <> 'US'")
COMPLETE_ROWS_SQL = with_ctes(*_CASES, select="SELECT * FROM clean_cases WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in (
        "report_date", "state_code", "total_cases", "new_cases", "total_deaths", "new_deaths",
        "new_cases_7d_avg", "new_deaths_7d_avg", "population", "total_cases_per_100k", "total_deaths_per_100k",
    )
))

# Valid rows in arrival order with their position, the delivery before, and
# the last position of their day.
_ORDERED = f"""
valid AS (
  SELECT src_seq, {day_sql('submission_date')} AS report_date, state AS state_code, {_parsed(nonneg_sql)}
  FROM case_reports
  WHERE {day_sql('submission_date')} IS NOT NULL AND state IN (SELECT state_code FROM locations)
),
ordered AS (
  SELECT *, row_number() OVER w AS pos,
         lag(total_cases) OVER w AS prev_tc, lag(total_deaths) OVER w AS prev_td,
         last_value(total_cases IGNORE NULLS) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS carry_tc,
         last_value(total_deaths IGNORE NULLS) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS carry_td
  FROM valid WINDOW w AS (PARTITION BY state_code ORDER BY report_date, src_seq)
),
last_rows AS (
  SELECT * FROM (SELECT *, max(pos) OVER (PARTITION BY state_code, report_date) AS last_pos FROM ordered) o
  WHERE pos = last_pos
)"""

DEDUP_KEEP_LAST_SQL = with_ctes(LOCATIONS_CTE, _ORDERED, select="""
SELECT report_date, state_code, total_cases, new_cases, total_deaths, new_deaths FROM last_rows""")

IMPUTE_DELTA_SQL = with_ctes(LOCATIONS_CTE, _ORDERED, select="""
SELECT report_date, state_code, total_cases,
       coalesce(new_cases, CASE WHEN total_cases - prev_tc < 0 THEN 0.0 ELSE total_cases - prev_tc END) AS new_cases,
       total_deaths,
       coalesce(new_deaths, CASE WHEN total_deaths - prev_td < 0 THEN 0.0 ELSE total_deaths - prev_td END) AS new_deaths
FROM last_rows""")

FORWARD_FILL_SQL = with_ctes(LOCATIONS_CTE, _ORDERED, select="""
SELECT report_date, state_code, coalesce(total_cases, carry_tc) AS total_cases, new_cases,
       coalesce(total_deaths, carry_td) AS total_deaths, new_deaths
FROM last_rows""")

ROLLING_MEAN_SQL = with_ctes(LOCATIONS_CTE, _ORDERED, select="""
SELECT report_date, state_code,
       round_even(avg(new_cases) OVER k, 1) AS new_cases_7d_avg,
       round_even(avg(new_deaths) OVER k, 1) AS new_deaths_7d_avg
FROM last_rows
WINDOW k AS (PARTITION BY state_code ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)""")

LOOKUP_ENRICH_SQL = with_ctes(LOCATIONS_CTE, _ORDERED, select="""
SELECT r.report_date, r.state_code, r.total_cases, r.new_cases, r.total_deaths, r.new_deaths, l.population
FROM last_rows r LEFT JOIN locations l USING (state_code)""")

CUMULATIVE_TO_DELTA_SQL = with_ctes(*_CASES_VAX, select="""
SELECT report_date, state_code, doses_administered,
       CASE WHEN d < 0 THEN 0.0 ELSE d END AS daily_doses
FROM (SELECT *, doses_administered - lag(doses_administered) OVER (PARTITION BY state_code ORDER BY report_date) AS d
      FROM clean_vax_state) t""")

FACT_DIM_JOIN_SQL = with_ctes(*_CASES_VAX, select="""
SELECT v.state_code, v.report_date, v.doses_administered, v.fully_vaccinated, v.boosters, v.doses_janssen,
       v.doses_moderna, v.doses_pfizer, v.pct_fully_vaccinated, d.population
FROM clean_vax_state v
JOIN (SELECT state_code, max(population) AS population FROM clean_cases GROUP BY state_code) d USING (state_code)""")

LATEST_SNAPSHOT_SQL = with_ctes(*_CASES_VAX, select="""
SELECT * FROM clean_vax_state WHERE report_date = (SELECT max(report_date) FROM clean_vax_state)""")

ENTITY_DATE_GRID_SQL = with_ctes(*_CASES, select="""
SELECT s.state_code, CAST(g.d AS DATE) AS report_date,
       EXISTS (SELECT 1 FROM clean_cases c WHERE c.state_code = s.state_code AND c.report_date = CAST(g.d AS DATE))
         AS reported
FROM (SELECT state_code, min(report_date) AS f, max(report_date) AS l FROM clean_cases GROUP BY state_code) s,
     LATERAL (SELECT unnest(generate_series(s.f, s.l, INTERVAL 1 DAY)) AS d) g""")

GROUP_MAX_SQL = with_ctes(*_CASES, select="""
SELECT state_code, max(total_cases) AS total_cases, max(total_deaths) AS total_deaths
FROM clean_cases GROUP BY state_code""")

GLOBAL_AGGREGATES_SQL = with_ctes(*_CASES, select="""
SELECT sum(new_cases) AS sum_new_cases, sum(new_deaths) AS sum_new_deaths,
       max(total_cases) AS max_total_cases, max(total_deaths) AS max_total_deaths
FROM clean_cases WHERE state_code <> 'US'""")

DESCRIBE_SQL = STATE_SUMMARY_SQL.replace("FROM clean_cases WHERE state_code = 'CA'", "FROM clean_cases")


def _audit(feed: str, table: str, date_col: str, code_col: str | None) -> str:
    day = day_sql(date_col)
    if code_col is None:
        return f"""
SELECT '{feed}' AS feed, count(*) AS rows_read, count_if({day} IS NULL) AS null_keys, 0 AS unknown_codes,
       count_if({day} IS NOT NULL) - count(DISTINCT {day}) AS duplicates_removed,
       count(DISTINCT {day}) AS rows_out
FROM {table}"""
    known = f"{code_col} IN (SELECT state_code FROM locations)"
    return f"""
SELECT '{feed}' AS feed, count(*) AS rows_read,
       count_if({day} IS NULL OR {code_col} IS NULL) AS null_keys,
       count_if({day} IS NOT NULL AND {code_col} IS NOT NULL AND NOT coalesce({known}, false)) AS unknown_codes,
       count_if({day} IS NOT NULL AND coalesce({known}, false))
         - count(DISTINCT CASE WHEN {day} IS NOT NULL AND coalesce({known}, false) THEN ({day}, {code_col}) END)
         AS duplicates_removed,
       count(DISTINCT CASE WHEN {day} IS NOT NULL AND coalesce({known}, false) THEN ({day}, {code_col}) END) AS rows_out
FROM {table}"""


def row_audit_over(cases: str, vax_state: str, vax_national: str) -> str:
    """Row accounting of cleaning three feed relations (table names or subqueries)."""
    return " UNION ALL ".join([
        _audit("cases", cases, "submission_date", "state"),
        _audit("vax_state", vax_state, "date", "location"),
        _audit("vax_national", vax_national, "date", None),
    ])


ROW_AUDIT_SQL = with_ctes(LOCATIONS_CTE, select=" UNION ALL ".join([
    _audit("cases", "case_reports", "submission_date", "state"),
    _audit("vax_state", "vax_state_reports", "date", "location"),
    _audit("vax_national", "vax_national_reports", "date", None),
]))

SORT_ROWS_SQL = with_ctes(*_CASES, select="SELECT * FROM clean_cases ORDER BY state_code, report_date")

TOP_K_SQL = with_ctes(*_CASES, select="""
SELECT state_code, report_date, new_cases FROM clean_cases
ORDER BY new_cases DESC NULLS LAST, state_code, report_date LIMIT 30""")

UNION_BATCHES_SQL = "WITH" + PAGES_CTE + """
SELECT attempt_id, src_seq, json_extract_string(elem, '$.submission_date') AS submission_date,
       json_extract_string(elem, '$.state') AS state, json_extract_string(elem, '$.tot_cases') AS tot_cases,
       json_extract_string(elem, '$.new_case') AS new_case, json_extract_string(elem, '$.tot_death') AS tot_death,
       json_extract_string(elem, '$.new_death') AS new_death, CAST(NULL AS BIGINT) AS load_run
FROM records WHERE endpoint = 'cases'
UNION ALL
SELECT CAST(NULL AS BIGINT), src_seq, submission_date, state, tot_cases, new_case, tot_death, new_death, load_run
FROM case_reports"""

FORMAT_DATE_SQL = with_ctes(*_CASES, select="""
SELECT state_code, report_date, strftime(report_date, '%Y-%m-%d') AS day_text,
       strftime(report_date, '%Y-%m-%d') || 'T00:00:00.000' AS feed_day_text
FROM clean_cases""")

ROUND_HALF_EVEN_SQL = with_ctes(*_CASES, select="""
SELECT state_code, mean, round_even(mean, 0) AS dp0, round_even(mean, 1) AS dp1, round_even(mean, 2) AS dp2
FROM (SELECT state_code, avg(new_cases) AS mean FROM clean_cases GROUP BY state_code) t""")

CLIP_SQL = with_ctes(*_CASES_VAX, select="""
SELECT report_date, state_code, pct, CASE WHEN pct > 100 THEN 100.0 ELSE pct END AS pct_capped
FROM (SELECT report_date, state_code, round_even(fully_vaccinated / population * 100, 2) AS pct
      FROM clean_vax_state) t""")

RATE_PER_100K_SQL = with_ctes(*_CASES_VAX, select="""
SELECT report_date, state_code, round_even(doses_administered / population * 100000, 2) AS doses_per_100k
FROM clean_vax_state""")

CAPPED_PERCENT_SQL = with_ctes(*_CASES_VAX, select="""
SELECT report_date, state_code,
       CASE WHEN round_even(boosters / population * 100, 2) > 100 THEN 100.0
            ELSE round_even(boosters / population * 100, 2) END AS pct_boosted
FROM clean_vax_state""")

FORMAT_COUNT_SQL = with_ctes(*_CASES, select="""
SELECT state_code,
       CASE WHEN round_even(m, 0) IS NULL OR round_even(m, 0) = 0 THEN 'N/A'
            ELSE format('{:,}', CAST(round_even(m, 0) AS HUGEINT)) END AS total_cases_text
FROM (SELECT state_code, max(total_cases) AS m FROM clean_cases GROUP BY state_code) t""")
