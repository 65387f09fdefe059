"""Implicit ratings from clean meal lines, and reproducible train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.columns import safe_ratio

# Ideal shares of energy for the balance rating: protein, lipids, carbohydrates.
IDEAL_SHARES = {"protein": 0.25, "lipids": 0.30, "carbs": 0.45}
HASH_BUCKETS = 1_000_000


def _bounds(df: DataFrame, col: str) -> tuple:
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]


def quantity_ratings(typed_lines: DataFrame) -> DataFrame:
    """Per diner and food type (``item``): summed quantity scaled to 1..5 over all pairs."""
    sums = (
        typed_lines.where(F.col("food_type").isNotNull())
        .groupBy("user_id", F.col("food_type").alias("item"))
        .agg(F.sum("quantity").alias("quantity_sum"))
    )
    lo, hi = _bounds(sums, "quantity_sum")
    if lo is None or hi == lo:
        rating = F.lit(1.0)
    else:
        rating = F.lit(1.0) + F.lit(4.0) * (F.col("quantity_sum") - F.lit(lo)) / F.lit(hi - lo)
    return sums.withColumn("rating", rating)


def frequency_ratings(kept: DataFrame) -> DataFrame:
    """Per diner and food: line count, rated 5 * lines / the largest count over all pairs."""
    counts = kept.groupBy("user_id", "food_id").agg(F.count(F.lit(1)).alias("lines"))
    _, top = _bounds(counts, "lines")
    return counts.withColumn("rating", F.lit(5.0) * F.col("lines") / F.lit(top or 1))


def balance_ratings(kept: DataFrame) -> DataFrame:
    """Per diner and meal slot: macro balance and frequency blended into a 1..5 rating."""
    slots = kept.groupBy("user_id", "meal_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("total_calories").alias("c"), F.avg("total_protein").alias("p"),
        F.avg("total_lipids").alias("l"), F.avg("total_carbs").alias("g"),
    )
    positive = F.col("c") > 0
    shares = {
        "protein": F.when(positive, 4 * F.col("p") / F.col("c")).otherwise(0.0),
        "lipids": F.when(positive, 9 * F.col("l") / F.col("c")).otherwise(0.0),
        "carbs": F.when(positive, 4 * F.col("g") / F.col("c")).otherwise(0.0),
    }
    balance = sum(F.lit(5.0) - 10 * F.abs(shares[k] - IDEAL_SHARES[k]) for k in ("protein", "lipids", "carbs")) / 3.0
    _, top = _bounds(slots, "n")
    frequency = F.lit(1.0) + F.lit(4.0) * F.col("n") / F.lit(top or 1)
    out = slots.select("user_id", "meal_id", balance.alias("balance"), frequency.alias("frequency"))
    blend = F.lit(0.7) * F.col("balance") + F.lit(0.3) * F.col("frequency")
    clipped = F.when(blend.isNotNull(), F.least(F.lit(5.0), F.greatest(F.lit(1.0), blend)))
    return out.withColumn("rating", clipped)


def hash_fraction(seed: int, *cols: str) -> F.Column:
    """A uniform value in [0, 1) from a seeded hash of the key columns (not of the rating)."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(HASH_BUCKETS)) / F.lit(float(HASH_BUCKETS))


def split_global(ratings: DataFrame, keys: list[str], test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``part``: 'test' for about ``test_fraction`` of rows, chosen by a seeded key hash."""
    return ratings.withColumn(
        "part", F.when(hash_fraction(seed, *keys) < test_fraction, "test").otherwise("train")
    )


def split_per_user(ratings: DataFrame, item: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Each diner with n rows gives exactly max(1, floor(fraction * n)) rows to 'test'.

    Rows are ordered by a seeded hash within the diner; a diner has at most one
    row per catalog food, so the window partition stays small.
    """
    per_user = Window.partitionBy("user_id")
    ordered = per_user.orderBy(F.xxhash64(F.lit(seed), "user_id", item), item)
    n = F.count(F.lit(1)).over(per_user)
    quota = F.greatest(F.lit(1), F.floor(F.lit(test_fraction) * n))
    return ratings.withColumn("part", F.when(F.row_number().over(ordered) <= quota, "test").otherwise("train"))


def holdout_complement(all_rows: DataFrame, train: DataFrame) -> DataFrame:
    """All rows minus training rows, as multisets."""
    return all_rows.exceptAll(train.select(*all_rows.columns))


def rating_matrix(ratings: DataFrame, items: list[str]) -> DataFrame:
    """Diner x item wide table, unrated cells 0; ``items`` fixes the column set."""
    return ratings.groupBy("user_id").pivot("item", items).agg(F.first("rating")).fillna(0.0)


def top_k(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per group by ``order``, with their 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def safe_share(num: str, den: str) -> F.Column:
    return safe_ratio(num, den)
