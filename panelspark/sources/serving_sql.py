"""The rules of serving and exporting the cases feed."""

SOURCE_SELECT_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY submission_date DESC NULLS LAST, state ASC NULLS LAST, src_seq) - 1
         AS position,
       submission_date, state, tot_cases, new_case, tot_death, new_death
FROM case_reports"""

CSV_SINK_SQL = """
SELECT CAST(src_seq AS VARCHAR) AS src_seq, submission_date, state, tot_cases, new_case, tot_death, new_death
FROM case_reports"""
