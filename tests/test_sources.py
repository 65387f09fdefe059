"""Source writers and readers on small built inputs."""

import datetime as dt
import glob
import os


def test_resume_point_edge_cases(spark):
    import datetime as dt

    from platewise.sources import listing

    schema = "path string, size_bytes long, modified_at timestamp"
    now = dt.datetime(2024, 1, 1)
    listed = spark.createDataFrame([
        ("raw_data_ingestion/2024/12/2024_12_user_1.csv", 10, now),
        ("raw_data_ingestion/2024/13/2024_13_user_1.csv", 10, now),      # month 13 is not a month
        ("raw_data_ingestion/2025/01/2025_01_user_1 (1).csv", 10, now),  # a copy, not a landed file
        ("models/2025_02_user_1.csv", 10, now),                          # outside the landing prefix
    ], schema)
    row = listing.resume_point(listed, "2025-06-15").first()
    assert (row.latest_month, row.resume_date) == ("2024_12", dt.date(2025, 1, 1))
    nothing = spark.createDataFrame([("notes.txt", 1, now)], schema)
    row = listing.resume_point(nothing, "2025-06-15").first()
    assert (row.latest_month, row.resume_date) == (None, dt.date(2024, 6, 15))


def test_extraction_plan_skips_loaded_days(spark):
    import datetime as dt

    from platewise.sources import listing

    users = spark.createDataFrame([(1,), (2,), (2,)], "user_id long")
    lines = spark.createDataFrame([(1, "2024-11-01"), (1, "2024-11-01"), (2, "2024-11-02"), (2, "02/11/2024")], "user_id long, date string")
    got = sorted((r.user_id, r.date, r.month) for r in listing.extraction_plan(users, lines, "2024-10-31", "2024-11-02").collect())
    assert got == [
        (1, dt.date(2024, 10, 31), "2024_10"), (1, dt.date(2024, 11, 2), "2024_11"),
        (2, dt.date(2024, 10, 31), "2024_10"), (2, dt.date(2024, 11, 1), "2024_11"),
    ]
