"""The rules of the paged API source queries."""

_RAW = [
    "submission_date", "state", "tot_cases", "new_case", "tot_death", "new_death",
    "date", "location", "administered_cum", "series_complete_cum", "booster_cum",
    "administered_janssen", "administered_moderna", "administered_pfizer",
]
_OWNERS = {
    "cases": _RAW[:6],
    "vax_state": _RAW[6:],
    "vax_national": ["date", "administered_cum", "series_complete_cum", "booster_cum"],
}

PAGES_CTE = """
pg AS (SELECT DISTINCT ON (attempt_id, page_offset) * FROM api_pages),
pj AS (SELECT *, try_cast(body AS JSON[]) AS elems FROM pg),
pv AS (
  SELECT *, elems IS NOT NULL AS is_array,
         coalesce(list_bool_and(list_transform(elems, lambda e: json_type(e) = 'OBJECT')), true)
           AND elems IS NOT NULL AS all_objects,
         coalesce(len(list_filter(elems, lambda e: json_type(e) = 'OBJECT')), 0) AS n_objects
  FROM pj
),
pages AS (
  SELECT *, http_status = 200 AND is_array AND all_objects AS valid,
         http_status = 200 AND is_array AND all_objects AND len(elems) < page_limit AS short
  FROM pv
),
attempts AS (
  SELECT attempt_id, max(endpoint) AS endpoint, count(*) AS pages,
         min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
         sum(CASE WHEN http_status = 200 AND is_array THEN n_objects ELSE 0 END) AS records,
         min(page_offset) FILTER (WHERE NOT valid OR short) AS stop_offset,
         min(page_offset) FILTER (WHERE NOT valid) AS first_bad_offset,
         bool_or(http_status <> 200) AS http_error
  FROM pages GROUP BY attempt_id
),
outcomes AS (
  SELECT *, stop_offset IS NOT NULL AND (first_bad_offset IS NULL OR first_bad_offset > stop_offset)
            AS succeeded
  FROM attempts
),
records AS (
  SELECT p.attempt_id, p.endpoint, p.page_offset + u.pos - 1 AS src_seq, u.e AS elem
  FROM pages p JOIN outcomes o USING (attempt_id),
       LATERAL (SELECT unnest(p.elems) AS e, generate_subscripts(p.elems, 1) AS pos) u
  WHERE o.succeeded AND p.page_offset <= o.stop_offset
)"""


def _field(c: str) -> str:
    owners = ", ".join(f"'{e}'" for e, cols in _OWNERS.items() if c in cols)
    return f"CASE WHEN endpoint IN ({owners}) THEN json_extract_string(elem, '$.\"{c}\"') END AS {c}"


PAGED_JSON_SOURCE_SQL = (
    "WITH" + PAGES_CTE + "\nSELECT attempt_id, endpoint, src_seq, "
    + ", ".join(_field(c) for c in _RAW) + " FROM records"
)

FETCH_ATTEMPT_SUMMARY_SQL = "WITH" + PAGES_CTE + """
SELECT attempt_id, endpoint, pages, started_at, ended_at, records,
       CASE WHEN succeeded THEN 'ok' WHEN http_error THEN 'http_error' ELSE 'bad_body' END AS status
FROM outcomes"""

BAD_PAGES_SQL = "WITH" + PAGES_CTE + """
SELECT attempt_id, page_offset, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error' ELSE 'bad_body' END AS reason, body
FROM pages WHERE NOT valid"""

_DECLARED = " UNION ALL ".join(
    f"SELECT '{e}' AS endpoint, '{c}' AS field" for e, cols in _OWNERS.items() for c in cols
)

PAGE_SCHEMA_DRIFT_SQL = "WITH" + PAGES_CTE + f""",
objs AS (
  SELECT endpoint, list_distinct(json_keys(e)) AS keys
  FROM (SELECT endpoint, unnest(elems) AS e FROM pages WHERE http_status = 200 AND is_array) t
  WHERE json_type(e) = 'OBJECT'
),
recs AS (SELECT endpoint, count(*) AS records FROM objs GROUP BY endpoint),
seen AS (SELECT endpoint, k AS field, count(*) AS records_with_field
         FROM (SELECT endpoint, unnest(keys) AS k FROM objs) t GROUP BY ALL),
declared AS ({_DECLARED})
SELECT endpoint, field, coalesce(s.records_with_field, 0) AS records_with_field,
       coalesce(r.records, 0) AS records, d.field IS NOT NULL AS declared
FROM seen s FULL JOIN declared d USING (endpoint, field)
LEFT JOIN recs r USING (endpoint)"""

_FALLBACK_TABLES = {
    "cases": "case_reports",
    "vax_state": "vax_state_reports",
    "vax_national": "vax_national_reports",
}


def _fallback_select(feed: str) -> str:
    cols = ", ".join(c if c in _OWNERS[feed] else f"CAST(NULL AS VARCHAR) AS {c}" for c in _RAW)
    return (
        f"SELECT '{feed}' AS feed, 'fallback' AS source, src_seq, {cols} FROM {_FALLBACK_TABLES[feed]} "
        f"WHERE '{feed}' NOT IN (SELECT endpoint FROM api_ok)"
    )


EXTRACT_FEEDS_SQL = "WITH" + PAGES_CTE + """,
newest AS (
  SELECT endpoint, arg_max(attempt_id, (fetched_at, attempt_id)) AS attempt_id
  FROM pg WHERE page_offset = 0 GROUP BY endpoint
),
api_ok AS (SELECT n.endpoint, n.attempt_id FROM newest n JOIN outcomes o USING (attempt_id) WHERE o.succeeded)
SELECT endpoint AS feed, 'api' AS source, src_seq, """ + ", ".join(_field(c) for c in _RAW) + """
FROM records WHERE attempt_id IN (SELECT attempt_id FROM api_ok)
UNION ALL """ + " UNION ALL ".join(_fallback_select(f) for f in _OWNERS)
