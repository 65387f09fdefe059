"""Grouped totals over clean meal lines.

All are partial + final hash aggregates: each task pre-aggregates its lines
before the shuffle, so a hot diner or day costs one row per task, not one per
line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.columns import NUTRIENTS, TOTALS, safe_ratio


def user_daily_totals(kept: DataFrame) -> DataFrame:
    """Per (date, user_id): sums of the four line totals."""
    return kept.groupBy("date", "user_id").agg(*[F.sum(t).alias(t) for t in TOTALS])


def daily_per_user_mean(kept: DataFrame) -> DataFrame:
    """Per date: summed totals divided by the day's distinct diners, and that count.

    Computed from the per-(date, user) sums, so the distinct count needs no
    separate pass over the lines.
    """
    per_user = user_daily_totals(kept)
    agg = per_user.groupBy("date").agg(
        *[F.sum(t).alias(t) for t in TOTALS], F.count("user_id").alias("distinct_user_count")
    )
    return agg.select(
        "date",
        *[safe_ratio(t, "distinct_user_count").alias(t) for t in TOTALS],
        "distinct_user_count",
    )


def daily_food_mean(kept: DataFrame) -> DataFrame:
    """Per (date, food_name): mean line totals; names compared exactly as stored."""
    return kept.groupBy("date", "food_name").agg(*[F.avg(t).alias(t) for t in TOTALS])


def type_lookup(food_types: DataFrame) -> DataFrame:
    """One row per listed name: the smallest non-NULL type text, or NULL."""
    return food_types.groupBy("food_name").agg(F.min("food_type").alias("food_type"))


def attach_type_by_name(lines: DataFrame, food_types: DataFrame) -> DataFrame:
    """Adds ``food_type`` by exact name match; never adds lines."""
    lookup = type_lookup(food_types)
    return lines.join(lookup, "food_name", "left")


def attach_type_by_id(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Adds the catalog's ``food_type`` by food id; never adds lines."""
    lookup = catalog.select(F.col("food_id").cast("bigint").alias("food_id"), "food_type")
    return lines.join(lookup, "food_id", "left")


def user_type_totals(typed: DataFrame) -> DataFrame:
    """Per (user_id, food_type): sums, lines with a name, and per-line means."""
    agg = typed.groupBy("user_id", "food_type").agg(
        *[F.sum(t).alias(t) for t in TOTALS], F.count("food_name").alias("food_count")
    )
    return agg.select(
        "user_id", "food_type", *TOTALS, "food_count",
        *[safe_ratio(f"total_{n}", "food_count").alias(f"avg_{n}_per_type") for n in NUTRIENTS],
    )


def user_food_totals(kept: DataFrame) -> DataFrame:
    """Per (user_id, food_name): line count and summed totals."""
    return kept.groupBy("user_id", "food_name").agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(t).alias(t) for t in TOTALS]
    )


def meal_slot_features(kept: DataFrame) -> DataFrame:
    """Per meal slot: mean totals and its distinct foods, sorted and comma-joined.

    The distinct names per slot are bounded by the catalog, so the set stays small.
    """
    return kept.groupBy("meal_id").agg(
        F.avg("total_calories").alias("total_calories"),
        F.avg("total_protein").alias("total_protein"),
        F.avg("total_lipids").alias("total_lipids"),
        F.avg("total_carbs").alias("total_carbs"),
        F.array_join(F.array_sort(F.collect_set("food_name")), ", ").alias("foods"),
    )


def bucket_features(kept: DataFrame, minutes: int = 5) -> DataFrame:
    """Per five-minute interval of meal moments: lines, diners, foods and calories."""
    moment = F.to_timestamp_ntz(F.concat_ws(" ", F.col("date").cast("string"), F.col("time")))
    bucket = F.window(moment, f"{minutes} minutes").start
    agg = (
        kept.where(F.col("date").isNotNull() & F.col("time").isNotNull())
        .groupBy(bucket.alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("user_id").alias("distinct_users"),
            F.count_distinct("food_id").alias("distinct_foods"),
            F.sum("total_calories").alias("total_calories"),
        )
    )
    return agg.withColumn("calories_per_user", safe_ratio("total_calories", "distinct_users"))


def user_habits(kept: DataFrame) -> DataFrame:
    """Per diner: active days, lines, lines per day, weekend share, calorie variation, weekend ratio.

    Lines are first reduced to one row per diner-day, so the per-diner
    aggregate sees at most one row per calendar day.
    """
    dated = kept.where(F.col("date").isNotNull())
    weekend = F.weekday("date") >= 5
    days = dated.groupBy("user_id", "date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_calories").alias("calories")
    ).withColumn("weekend", weekend)
    per_user = days.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("lines").alias("lines"),
        F.sum(F.when(F.col("weekend"), F.col("lines")).otherwise(0)).alias("weekend_lines"),
        F.stddev_samp("calories").alias("sd"),
        F.avg("calories").alias("mean"),
        F.avg(F.when(F.col("weekend"), F.col("calories"))).alias("weekend_mean"),
        F.avg(F.when(~F.col("weekend"), F.col("calories"))).alias("weekday_mean"),
    )
    return per_user.select(
        "user_id", "active_days", "lines",
        (F.col("lines") / F.col("active_days")).alias("lines_per_active_day"),
        (F.col("weekend_lines") / F.col("lines")).alias("weekend_share"),
        safe_ratio("sd", "mean").alias("calorie_cv"),
        safe_ratio("weekend_mean", "weekday_mean").alias("weekend_ratio"),
    )


def food_pairs(meals: DataFrame, meal_count: int) -> DataFrame:
    """Foods eaten together, from one row per meal with its distinct ``foods`` in ascending order.

    A meal holds each food once, so its pairs are bounded by the catalog
    however many lines a shared account logs; pairs are counted where they
    are made and only the counts are shuffled.
    """
    firsts = meals.select("foods", F.posexplode("foods").alias("i", "food_a"))
    pairs = firsts.select("food_a", F.explode(F.slice("foods", F.col("i") + 2, F.size("foods"))).alias("food_b"))
    together = pairs.groupBy("food_a", "food_b").agg(F.count(F.lit(1)).alias("meals"))
    single = meals.select(F.explode("foods").alias("food")).groupBy("food").agg(F.count(F.lit(1)).alias("n"))
    joined = together.join(single.select(F.col("food").alias("food_a"), F.col("n").alias("n_a")), "food_a").join(
        single.select(F.col("food").alias("food_b"), F.col("n").alias("n_b")), "food_b"
    )
    count = F.lit(float(meal_count))
    return joined.select(
        "food_a", "food_b", "meals", (F.col("meals") / count).alias("support"),
        (F.col("meals") * count / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def restated_days(kept: DataFrame, refresh: str, last_day: str) -> DataFrame:
    """Diner-days up to ``last_day`` with lines that landed at or after ``refresh``: totals before and after them."""
    late = F.col("landed_at") >= F.lit(refresh).cast("timestamp")
    days = kept.where(F.col("date") <= F.lit(last_day).cast("date")).groupBy("date", "user_id").agg(
        F.count_if(late).alias("late_lines"),
        *[F.sum(F.when(~late, F.col(t))).alias(f"published_{t}") for t in TOTALS],
        *[F.sum(t).alias(t) for t in TOTALS],
    )
    return days.where(F.col("late_lines") > 0)
