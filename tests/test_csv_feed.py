"""CSV export and import round-trip every value; columns bind by header name.

The rows below are made up for the tests.
"""

from __future__ import annotations

from panelspark.session import new_work_dir
from panelspark.sources.csv_feed import current_csv_path, read_csv_feed, read_csv_feed_folder, write_csv_feed

COLUMNS = ["src_seq", "submission_date", "state", "tot_cases", "new_case", "tot_death", "new_death"]


def test_round_trip_keeps_every_value(spark):
    rows = [
        ("1", "2021-01-01T00:00:00.000", " CA", "1,234", 'say "hi"', "tab\there", "line\nbreak"),
        ("2", "", None, "", None, "back\\slash", "  padded  "),
        ("2", "", None, "", None, "back\\slash", "  padded  "),  # an exact repeat stays repeated
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))
    folder = new_work_dir(spark, "test_csv")
    write_csv_feed(spark, df, folder)
    back = read_csv_feed_folder(spark, folder, COLUMNS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_reads_by_header_name_and_replaces_by_new_version(spark):
    shuffled = spark.createDataFrame(
        [("9", "x", "AA", "2021-01-02T00:00:00.000")], "new_death string, extra string, state string, submission_date string"
    )
    folder = new_work_dir(spark, "test_csv_header")
    first = write_csv_feed(spark, shuffled, folder)
    got = read_csv_feed(spark, first, COLUMNS).collect()[0].asDict()
    assert got == {
        "src_seq": None, "submission_date": "2021-01-02T00:00:00.000", "state": "AA",
        "tot_cases": None, "new_case": None, "tot_death": None, "new_death": "9",
    }
    second = write_csv_feed(spark, shuffled.withColumn("state", shuffled.state.substr(1, 1)), folder)
    assert current_csv_path(spark, folder) == second != first
    assert read_csv_feed_folder(spark, folder, ["state"]).collect()[0].state == "A"
