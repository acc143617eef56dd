"""The rules of the cleaning plans.

Each constant is a complete query over the landed tables, registered as
views under their own names. The SQL states the rules in the most direct
form: plain windows over every delivered row, with no reduction step, so
that comparing it with the Spark plans checks the reduction as well.
The ``*_CTE`` constants are reused by the report queries.
"""

# Text → DATE by the ISO-day rule, and text → DOUBLE by the decimal rule.
_DAY = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
    "(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\\.[0-9]+)?)?)?') "
    "THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END"
)
_NUM = (
    "CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
    "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)


def day_sql(column: str) -> str:
    """SQL expression parsing ``column`` as an ISO day."""
    return _DAY.format(c=column)


def num_sql(column: str) -> str:
    """SQL expression parsing ``column`` as a decimal number."""
    return _NUM.format(c=column)


def nonneg_sql(column: str) -> str:
    """SQL expression parsing ``column`` and turning negatives into NULL."""
    v = num_sql(column)
    return f"CASE WHEN {v} >= 0 THEN {v} END"


LOCATIONS_CTE = """
locations AS (
  SELECT state_code, max(population) AS population, max(kind) AS kind,
         max(parent_code) AS parent_code, min(level) AS level
  FROM (
    SELECT jurisdiction_code AS state_code, CAST(population AS BIGINT) AS population,
           kind, parent_code, 'jurisdiction' AS level FROM jurisdictions
    UNION ALL
    SELECT unit_code, CAST(population AS BIGINT), unit_kind, parent_code, 'unit'
    FROM reporting_units
  ) d WHERE state_code IS NOT NULL GROUP BY state_code
)"""

CLEAN_CASES_CTE = f"""
cases_parsed AS (
  SELECT src_seq, {day_sql('submission_date')} AS report_date, state AS state_code,
         {nonneg_sql('tot_cases')} AS total_cases, {nonneg_sql('new_case')} AS new_cases,
         {nonneg_sql('tot_death')} AS total_deaths, {nonneg_sql('new_death')} AS new_deaths
  FROM case_reports
),
cases_ordered AS (
  SELECT report_date, state_code, total_cases, total_deaths, new_cases, new_deaths,
         row_number() OVER w AS pos,
         lag(total_cases) OVER w AS prev_tc, lag(total_deaths) OVER w AS prev_td,
         last_value(total_cases IGNORE NULLS) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS carry_tc,
         last_value(total_deaths IGNORE NULLS) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS carry_td
  FROM cases_parsed
  WHERE report_date IS NOT NULL AND state_code IS NOT NULL
  WINDOW w AS (PARTITION BY state_code ORDER BY report_date, src_seq)
),
cases_repaired AS (
  SELECT report_date, state_code, pos,
         coalesce(total_cases, carry_tc) AS total_cases,
         coalesce(new_cases, CASE WHEN total_cases - prev_tc < 0 THEN 0.0 ELSE total_cases - prev_tc END) AS new_cases,
         coalesce(total_deaths, carry_td) AS total_deaths,
         coalesce(new_deaths, CASE WHEN total_deaths - prev_td < 0 THEN 0.0 ELSE total_deaths - prev_td END) AS new_deaths,
         max(pos) OVER (PARTITION BY state_code, report_date) AS last_pos
  FROM cases_ordered
),
cases_kept AS (
  SELECT report_date, state_code, total_cases, new_cases, total_deaths, new_deaths,
         round_even(avg(new_cases) OVER k, 1) AS new_cases_7d_avg,
         round_even(avg(new_deaths) OVER k, 1) AS new_deaths_7d_avg
  FROM cases_repaired WHERE pos = last_pos
  WINDOW k AS (PARTITION BY state_code ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
clean_cases AS (
  SELECT c.report_date, c.state_code, c.total_cases, c.new_cases, c.total_deaths, c.new_deaths,
         c.new_cases_7d_avg, c.new_deaths_7d_avg, l.population,
         round_even(c.total_cases / l.population * 100000, 2) AS total_cases_per_100k,
         round_even(c.total_deaths / l.population * 100000, 2) AS total_deaths_per_100k
  FROM cases_kept c JOIN locations l USING (state_code)
)"""

_VAX_STATE_MEASURES = [
    ("administered_cum", "doses_administered"),
    ("series_complete_cum", "fully_vaccinated"),
    ("booster_cum", "boosters"),
    ("administered_janssen", "doses_janssen"),
    ("administered_moderna", "doses_moderna"),
    ("administered_pfizer", "doses_pfizer"),
]
_VAX_NATIONAL_MEASURES = _VAX_STATE_MEASURES[:3]


def _carry(cols: list[tuple[str, str]], limit: int) -> str:
    return ",\n         ".join(
        f"coalesce({c}, last_value({c} IGNORE NULLS) OVER "
        f"(w ROWS BETWEEN {limit} PRECEDING AND 1 PRECEDING)) AS {c}"
        for _, c in cols
    )


CLEAN_VAX_STATE_CTE = f"""
vax_state_parsed AS (
  SELECT src_seq, {day_sql('date')} AS report_date, location AS state_code,
         {', '.join(f"{nonneg_sql(r)} AS {c}" for r, c in _VAX_STATE_MEASURES)}
  FROM vax_state_reports
),
vax_state_repaired AS (
  SELECT report_date, state_code, row_number() OVER w AS pos,
         {_carry(_VAX_STATE_MEASURES, 7)}
  FROM vax_state_parsed
  WHERE report_date IS NOT NULL AND state_code IS NOT NULL
  WINDOW w AS (PARTITION BY state_code ORDER BY report_date, src_seq)
),
clean_vax_state AS (
  SELECT v.report_date, v.state_code, {', '.join(f"v.{c}" for _, c in _VAX_STATE_MEASURES)},
         l.population,
         CASE WHEN round_even(v.fully_vaccinated / l.population * 100, 2) > 100 THEN 100.0
              ELSE round_even(v.fully_vaccinated / l.population * 100, 2) END AS pct_fully_vaccinated
  FROM (SELECT *, max(pos) OVER (PARTITION BY state_code, report_date) AS last_pos
        FROM vax_state_repaired) v
  JOIN locations l USING (state_code)
  WHERE v.pos = v.last_pos
)"""

CLEAN_VAX_NATIONAL_CTE = f"""
vax_national_parsed AS (
  SELECT src_seq, {day_sql('date')} AS report_date,
         {', '.join(f"{nonneg_sql(r)} AS {c}" for r, c in _VAX_NATIONAL_MEASURES)}
  FROM vax_national_reports
),
vax_national_repaired AS (
  SELECT report_date, row_number() OVER w AS pos,
         {_carry(_VAX_NATIONAL_MEASURES, 7)}
  FROM vax_national_parsed WHERE report_date IS NOT NULL
  WINDOW w AS (ORDER BY report_date, src_seq)
),
vax_national_kept AS (
  SELECT report_date, doses_administered, fully_vaccinated, boosters,
         doses_administered - lag(doses_administered) OVER (ORDER BY report_date) AS raw_delta
  FROM (SELECT *, max(pos) OVER (PARTITION BY report_date) AS last_pos FROM vax_national_repaired) r
  WHERE pos = last_pos
),
clean_vax_national AS (
  SELECT report_date, doses_administered, fully_vaccinated, boosters,
         CASE WHEN raw_delta < 0 THEN 0.0 ELSE raw_delta END AS daily_doses,
         round_even(avg(CASE WHEN raw_delta < 0 THEN 0.0 ELSE raw_delta END)
                    OVER (ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 0) AS daily_doses_7d_avg
  FROM vax_national_kept
)"""


def with_ctes(*ctes: str, select: str) -> str:
    """``WITH`` the given CTEs, then ``select``."""
    return "WITH " + ",".join(ctes) + "\n" + select


CLEAN_CASES_SQL = with_ctes(LOCATIONS_CTE, CLEAN_CASES_CTE, select="SELECT * FROM clean_cases")
CLEAN_VAX_STATE_SQL = with_ctes(
    LOCATIONS_CTE, CLEAN_VAX_STATE_CTE, select="SELECT * FROM clean_vax_state"
)
CLEAN_VAX_NATIONAL_SQL = with_ctes(CLEAN_VAX_NATIONAL_CTE, select="SELECT * FROM clean_vax_national")
BUILD_DIMENSION_SQL = with_ctes(
    LOCATIONS_CTE,
    CLEAN_CASES_CTE,
    select="SELECT state_code, max(population) AS population FROM clean_cases GROUP BY state_code",
)
