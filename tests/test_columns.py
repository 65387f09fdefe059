"""Column parsers and rule codes on small hand-made rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from platewise.functions import columns as C
from platewise.operators import anomaly


def _one(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_strict_date(spark):
    got = _one(spark, ["2024-01-05", "2024-02-30", "31/12/2023", "N/A", "", None, "2024-1-05", "2023-13-01"], C.strict_date("x"))
    assert got == [dt.date(2024, 1, 5), None, None, None, None, None, None, None]


def test_strict_time(spark):
    got = _one(spark, ["07:02:00", "25:00:00", "7h30", "12:61:00", "", None, "23:59:59", "00:00:00"], C.strict_time("x"))
    assert got == ["07:02:00", None, None, None, None, None, "23:59:59", "00:00:00"]


def test_catalog_number(spark):
    values = ["12,5", "12.5", " 108,1 ", "< 0,1", "N/A", None, "", "7.57.57.5", "-12,5", "-1", "7.002,5", "abc", "1.5d", "5400,5"]
    got = _one(spark, values, C.catalog_number("x"))
    assert got == [12.5, 12.5, 108.1, 0.0, None, None, None, 7.5, -12.5, -1.0, 7.0025, None, None, 5400.5]


def test_feature_number(spark):
    values = ["12,5", "7.57.57.5", "-1", "< 0,1", "N/A", None, "", "1,5", "7.002,5"]
    got = _one(spark, values, C.feature_number("x"))
    assert got == [12.5, 7.57575, -1.0, 0.0, 0.0, 0.0, 0.0, 1.5, 7.0025]


def test_european_number(spark):
    got = _one(spark, ["2.880,4", "6,9", "< 0,1", "&lt; 0,1", "1.483,9", "2", None], C.european_number("x"))
    assert got == [2880.4, 6.9, 0.0, 0.0, 1483.9, 2.0, None]


def test_repeated_decimal(spark):
    got = _one(spark, ["7.57.57.5", "0.10.1", "12.5", "7.57.5x", "12,512,5"], F.struct(C.repeated_decimal_unit("x"), C.repeated_decimal_copies("x")))
    assert [tuple(r) for r in got] == [("7.5", 3), ("0.1", 2), (None, None), (None, None), (None, None)]


def test_unusual_hours(spark):
    rows = [(i, f"{h:02d}:30:00", 500.0, 10.0, 60.0, 10.0) for i, h in enumerate([4, 5, 14, 15, 17, 18, 21, 22])]
    df = spark.createDataFrame(rows, "meal_record_id long, time string, total_calories double, total_lipids double, total_carbs double, total_protein double")
    got = {r[0]: r[1] for r in anomaly.anomaly_reasons(df).collect()}
    unusual = [i for i, reasons in got.items() if "unusual_hour" in reasons]
    assert unusual == [0, 3, 4, 7]


def test_reason_order_and_zero_energy(spark):
    rows = [(1, "12:00:00", 3500.0, 200.0, 10.0, 10.0), (2, "12:00:00", 0.0, 1.0, 1.0, 1.0), (3, None, 50.0, 0.0, 20.0, 0.0)]
    df = spark.createDataFrame(rows, "meal_record_id long, time string, total_calories double, total_lipids double, total_carbs double, total_protein double")
    got = {r[0]: list(r[1]) for r in anomaly.anomaly_reasons(df).collect()}
    assert got[1] == ["high_calories", "high_lipids_share"]
    assert got[2] == ["low_calories"]
    assert got[3] == ["low_calories", "high_carbs_share"]
