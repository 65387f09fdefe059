"""What diners eat compared with their own past, with others like them, and by level of detail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.columns import NUTRIENTS, TOTALS, safe_ratio
from platewise.functions.ordering import range_parts, running_totals
from platewise.functions.stats import exact_quantiles
from platewise.session import materialize

#: Rows of a diner's history that the rolling quartiles and the strength look back on.
WINDOWS = [5, 10, 20, 50]
#: Smaller changes and means count as 0.
TINY = 0.001
QUARTILES = [0.25, 0.5, 0.75]


def intake_strength(user_daily: DataFrame, windows: list[int] = WINDOWS) -> DataFrame:
    """Rolling quartiles of daily calories and a relative strength index, per diner, day and window length.

    The index is 100 when intake only rose in the window, 0 when it only fell.
    A diner's first day counts as no change; windows longer than the history so far give no row.
    """
    history = Window.partitionBy("user_id").orderBy("date")
    change = F.col("total_calories") - F.lag("total_calories").over(history)
    rows = user_daily.where(F.col("date").isNotNull()).select("date", "user_id", "total_calories").withColumns({
        "change": F.when(F.abs(change) > TINY, change).otherwise(0.0), "days": F.row_number().over(history),
    })
    found = []
    for w in windows:
        frame = history.rowsBetween(1 - w, 0)
        found.append(F.struct(
            F.lit(w).alias("window"), F.percentile("total_calories", F.array(*map(F.lit, QUARTILES))).over(frame).alias("q"),
            (F.sum(F.greatest("change", F.lit(0.0))).over(frame) / w).alias("gain"),
            (F.sum(F.greatest(-F.col("change"), F.lit(0.0))).over(frame) / w).alias("loss"),
        ))
    each = rows.select("date", "user_id", "days", F.array(*found).alias("found")).select("date", "user_id", "days", F.explode("found").alias("f"))
    return each.where(F.col("days") >= F.col("f.window")).select(
        "date", "user_id", "f.window", *[F.col("f.q")[i].alias(n) for i, n in enumerate(["q1", "median", "q3"])], "f.gain", "f.loss",
        safe_ratio(100.0 * F.col("f.gain"), F.col("f.gain") + F.col("f.loss")).alias("strength"),
    )


def _quarter(days: Column, bounds: list[float | None]) -> Column:
    quarter = F.lit(4)
    for number, bound in reversed(list(enumerate(bounds, 1))):
        quarter = F.when(days <= F.lit(bound), number).otherwise(quarter)
    return quarter


def peer_comparison(dated: DataFrame, diners: DataFrame) -> DataFrame:
    """Each diner's daily intake beside the mean of the other diners of the same sex and the same quarter by logged days.

    A missing sex is a group of its own. ``dated`` holds kept lines with a date; diners without any give no row.
    """
    sex = diners.select("user_id", F.upper(F.trim("sex")).alias("sex"))
    each = dated.groupBy("user_id").agg(F.count_distinct("date").alias("active_days"), *[F.sum(t).alias(t) for t in TOTALS]).join(sex, "user_id")
    each = materialize(each, "diner-intake")
    found = exact_quantiles(each, ["active_days"], QUARTILES)
    quarter = _quarter(F.col("active_days"), [found["active_days", p] for p in QUARTILES])
    daily = F.array(*[F.struct(F.lit(n).alias("nutrient"), (F.col(t) / F.col("active_days")).alias("daily")) for n, t in zip(NUTRIENTS, TOTALS)])
    long = each.select("user_id", "sex", quarter.alias("quarter"), F.explode(daily).alias("d")).select("user_id", "sex", "quarter", "d.*")
    groups = long.groupBy("sex", "quarter", "nutrient").agg(F.count(F.lit(1)).alias("n"), F.sum("daily").alias("total"))
    groups = groups.select(F.col("sex").alias("_sex"), F.col("quarter").alias("_quarter"), F.col("nutrient").alias("_nutrient"), "n", "total")
    joined = long.join(groups, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("sex", "quarter", "nutrient")])
    peers = F.col("n") - 1
    peer_daily = safe_ratio(F.col("total") - F.col("daily"), peers)
    return joined.select("user_id", "nutrient", "sex", "quarter", peers.alias("peers"), "daily", peer_daily.alias("peer_daily")).withColumn(
        "ratio", F.when(F.abs("peer_daily") > TINY, F.col("daily") / F.col("peer_daily"))
    )


#: Levels of detail, by the columns that Spark's grouping id marks as spanned.
LEVELS = {0: "type_month", 1: "type", 2: "month", 3: "all"}


def _level() -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair]), F.grouping_id().cast("int"))


def intake_levels(typed: DataFrame) -> DataFrame:
    """Lines, diners, totals and exact calorie quartiles by food type, month, both and overall.

    ``typed`` holds kept lines with food_type and month; missing ones are groups of their own.
    Quartiles come from the counts of distinct values, ranked over range partitions.
    """
    lines = materialize(typed.select("food_type", "month", "user_id", *TOTALS), "typed-lines")
    summed = lines.cube("food_type", "month").agg(
        _level().alias("level"), F.count(F.lit(1)).alias("lines"), F.count_distinct("user_id").alias("diners"), *[F.sum(t).alias(t) for t in TOTALS]
    )
    values = lines.groupBy("food_type", "month", F.col("total_calories").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    keys = ["level", "food_type", "month"]
    counts = values.withColumn("level", F.explode(F.array(*[F.lit(v) for v in LEVELS.values()]))).groupBy(
        "level", F.when(F.col("level").startswith("type"), F.col("food_type")).alias("food_type"),
        F.when(F.col("level").endswith("month"), F.col("month")).alias("month"), "value",
    ).agg(F.sum("n").alias("n"))
    ranked = running_totals(range_parts(counts, [*keys, "value"], "calorie-counts"), ["value"], {"upto": "n"}, keys)
    sizes = summed.select(*[F.col(k).alias(f"s_{k}") for k in keys], "lines")
    placed = ranked.join(sizes, [F.col(k).eqNullSafe(F.col(f"s_{k}")) for k in keys])

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("upto") > rank, F.col("value")))

    quartiles = []
    for p, name in zip(QUARTILES, ["q1", "median", "q3"]):
        at = p * (F.col("lines") - 1)
        low, high = value_at(F.floor(at)), value_at(F.ceil(at))
        quartiles.append((low + (high - low) * F.max(at - F.floor(at))).alias(f"calories_{name}"))
    found = placed.groupBy(*keys).agg(*quartiles).select(*[F.col(k).alias(f"q_{k}") for k in keys], "calories_q1", "calories_median", "calories_q3")
    joined = summed.join(found, [F.col(k).eqNullSafe(F.col(f"q_{k}")) for k in keys])
    return joined.select(*keys, "lines", "diners", *TOTALS, "calories_q1", "calories_median", "calories_q3")
