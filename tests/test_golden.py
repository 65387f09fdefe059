"""Golden values of the meal pipeline, from small literal tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from platewise.operators import aggregates as agg
from platewise.operators import meals

D = dt.date


def _kept(spark, rows):
    schema = ("user_id long, date date, food_name string, total_calories double, total_lipids double, "
              "total_carbs double, total_protein double, quantity double, food_id long")
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def twelve_lines(spark):
    foods = {1: ("peanuts", 828.0, 71.9, 23.5, 37.7), 2: ("almonds", 600.0, 50.5, 20.0, 25.0),
             3: ("cucumber", 20.0, 0.1, 4.0, 0.6), 4: ("steak", 250.0, 15.0, 0.0, 22.0)}
    days = {1: [1, 1, 2], 2: [1, 1, 2], 3: [2, 2, 3], 4: [2, 2, 3]}
    rows = []
    for u, ds in days.items():
        name, c, l, g, p = foods[u]
        for d in ds:
            rows.append((u, D(2024, 4, d), name, c, l, g, p, 1.0, u))
    return _kept(spark, rows)


def test_daily_per_user_mean(twelve_lines):
    got = agg.daily_per_user_mean(twelve_lines).orderBy("date").collect()
    assert [r.total_calories for r in got] == pytest.approx([1428, 492, 135])
    assert [r.distinct_user_count for r in got] == [2, 4, 2]


def test_user_daily_totals(twelve_lines):
    got = agg.user_daily_totals(twelve_lines).orderBy("date", "user_id").collect()
    assert [r.total_calories for r in got] == pytest.approx([1656, 1200, 828, 600, 40, 500, 20, 250])


def test_daily_food_mean(twelve_lines):
    got = agg.daily_food_mean(twelve_lines).orderBy("date", "food_name").collect()
    assert [r.total_calories for r in got] == pytest.approx([600, 828, 600, 20, 828, 250, 20, 250])


def test_user_type_totals_by_name(spark, twelve_lines):
    types = spark.createDataFrame(
        [("peanuts", "nut"), ("almonds", "nut"), ("cucumber", "vegetable"), ("steak", "meat"), ("steak", None), ("almonds", "zz")],
        "food_name string, food_type string",
    )
    got = agg.user_type_totals(agg.attach_type_by_name(twelve_lines, types)).orderBy("user_id").collect()
    assert [r.total_calories for r in got] == pytest.approx([2484, 1800, 60, 750])
    assert [r.food_type for r in got] == ["nut", "nut", "vegetable", "meat"]
    assert all(r.food_count == 3 for r in got)
    assert [r.avg_calories_per_type for r in got] == pytest.approx([828, 600, 20, 250])


def test_cleaning_rules_and_reject_log(spark):
    rows = [
        (1, None, 93.0, 6.4, 0.7, 7.5, 1.0), (2, 328, 93.0, 6.4, 0.7, 7.5, 1.0), (3, 330, 55.0, 4.5, 0.6, 2.7, 1.0),
        (4, None, None, None, None, None, 1.0), (5, 1, -1.0, 1.0, 1.0, 1.0, 1.0), (6, 1, 0.0, 1.0, 1.0, 1.0, 1.0),
        (7, 1, 5000.0, 1.0, 1.0, 1.0, 1.0), (8, 1, 5001.0, 1.0, 1.0, 1.0, 1.0), (9, 1, 10.0, 1.0, 1.0, 1.0, 100.0),
        (10, 1, 10.0, 1.0, 1.0, 1.0, 101.0), (11, 1, 10.0, 1.0, 1.0, 1.0, -2.0), (12, None, 6000.0, 1.0, 1.0, 1.0, 500.0),
    ]
    df = spark.createDataFrame(rows, "meal_record_id long, food_id long, calories double, lipids double, carbs double, protein double, quantity double")
    kept, rejected = meals.clean_meals(df)
    assert sorted(r.meal_record_id for r in kept.collect()) == [2, 3, 6, 7, 9, 11]
    reasons = {r.meal_record_id: r.reject_reason for r in rejected.collect()}
    assert reasons == {1: "incomplete", 4: "incomplete", 5: "negative", 8: "high", 10: "high", 12: "incomplete"}
    assert kept.count() + rejected.count() == df.count()


def test_record_ids_repeatable_across_partitionings(spark):
    rows = [(u, m, d, t, f, q, "s", None) for u, m, d, t, f, q in [
        (2, 1, D(2024, 1, 2), "08:00:00", 5, 1.0), (1, 1, D(2024, 1, 2), "08:00:00", 5, 1.0), (1, 1, D(2024, 1, 2), "08:00:00", 5, 1.0),
        (1, 2, None, "12:00:00", 7, 2.0), (3, 1, D(2024, 1, 1), None, None, None), (1, 1, D(2024, 1, 1), "07:00:00", 4, 1.0)]]
    schema = "user_id long, meal_id long, date date, time string, food_id long, quantity double, source_file string, landed_at timestamp"
    df = spark.createDataFrame(rows, schema)
    a = meals.number_lines(df).orderBy("meal_record_id").collect()
    b = meals.number_lines(df.repartition(5)).orderBy("meal_record_id").collect()
    assert [r.meal_record_id for r in a] == [1, 2, 3, 4, 5, 6]
    assert [(r.user_id, r.date, r.time) for r in a] == [(r.user_id, r.date, r.time) for r in b]
    assert [(r.user_id, r.date, r.time) for r in a][:2] == [(1, D(2024, 1, 1), "07:00:00"), (3, D(2024, 1, 1), None)]
    assert a[-1].date is None


def test_union_and_deduplicate(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "user_id long, food_name string")
    b = spark.createDataFrame([(2, 5.0)], "user_id long, quantity double")
    both = meals.union_batches([a, b])
    assert both.columns == ["user_id", "food_name", "quantity"]
    assert both.count() == 3
    assert meals.deduplicate(both).count() == 2
    assert meals.deduplicate(both, ["user_id"]).count() == 2


def test_normalize_for_compare(spark):
    from platewise.plans.source_jobs import normalize_for_compare

    df = spark.createDataFrame([("Monday", True), ("Sunday", False)], "weekday string, is_anomaly boolean")
    assert [tuple(r) for r in normalize_for_compare(df).collect()] == [(1, 1), (7, 0)]


def test_lines_are_numbered_without_their_catalog_columns(spark, monkeypatch):
    numbered, number = [], meals.number_lines

    def seen(lines, *args, **kwargs):
        numbered.append(lines.columns)
        return number(lines, *args, **kwargs)

    monkeypatch.setattr(meals, "number_lines", seen)
    raw = spark.createDataFrame([(1, 0, "2024-05-02", "08:00:00", 7, 2.0), (1, 0, "2024-05-01", "08:00:00", 8, 1.0)],
                                "user_id long, meal_id long, date string, time string, food_id long, quantity double")
    catalog = spark.createDataFrame([(7, "Soup", "30", "1", "2", "3")], "food_id long, food_name string, calories string, lipids string, carbs string, protein string")
    found = meals.combine_meals(raw, catalog).orderBy("meal_record_id").collect()
    assert [(r["meal_record_id"], r["food_id"], r["food_name"], r["total_calories"]) for r in found] == [(1, 8, None, None), (2, 7, "Soup", 60.0)]
    assert not {"food_name", "calories", "total_calories"} & set(numbered[0])
