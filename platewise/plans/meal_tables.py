"""Jobs of the monthly meal pipeline: combine, validate, clean, aggregate, roll.

Each public function takes a session and the folder holding the service's
tables and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.columns import NUTRIENTS, TOTALS
from platewise.functions.stats import describe, exact_quantiles_long, median_fill, pearson_matrix, approx_quantiles_long
from platewise.operators import aggregates as agg
from platewise.operators import meals
from platewise.operators import trends
from platewise.sources import tables
from platewise.session import fresh_path, materialize, prepare

REQUIRED_COLUMNS = ["user_id", "meal_id", "date", "time", "food_id", "quantity", "calories"]


# ---------------------------------------------------------------- inputs

def combined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, enriched lines with totals, without record ids (cheaper for aggregates)."""
    prepare(spark)
    return meals.combined_lines(tables.meal_lines(spark, data_dir), tables.food_catalog(spark, data_dir))


def combined_numbered(spark: SparkSession, data_dir: str, keep_source: bool = False) -> DataFrame:
    prepare(spark)
    return meals.combine_meals(
        tables.meal_lines(spark, data_dir), tables.food_catalog(spark, data_dir), keep_source=keep_source
    )


def kept_lines(spark: SparkSession, data_dir: str, numbered: bool = True) -> DataFrame:
    """The kept lines of the cleaning rules; with record ids unless ``numbered`` is False."""
    combined = combined_numbered(spark, data_dir) if numbered else combined_lines(spark, data_dir)
    return meals.kept_lines(meals.apply_cleaning_rules(combined))


# ---------------------------------------------------------------- stage tables

def combine_meals(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed raw lines, numbered 1..N, enriched from the catalog, with line totals; written as a table.

    ``out_path`` is a folder to create, by default a new one below the shared folder.
    """
    return materialize(combined_numbered(spark, data_dir), "combined-meals", out_path)


def clean_meals(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Kept lines of the cleaning rules, marked Normal.

    Writes them as ``clean_meals`` and every other line, with its reason, as
    ``reject_log`` below ``out_root`` (by default a new shared folder).
    """
    root = out_root or fresh_path(spark, "clean-meals")
    judged = meals.apply_cleaning_rules(materialize(combined_numbered(spark, data_dir), "combined-meals"))
    materialize(meals.rejected_lines(judged), path=f"{root}/reject_log")
    return materialize(meals.kept_lines(judged), path=f"{root}/clean_meals")


def reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected line with the first rule it fails."""
    return meals.rejected_lines(meals.apply_cleaning_rules(combined_numbered(spark, data_dir)))


def require_columns(present: list[str], names: list[str]) -> None:
    """Fails, naming every missing column, before any job runs."""
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def meal_overview(combined: DataFrame) -> DataFrame:
    """One row: counts, date range, distinct diners and slots, and NULL presence."""
    require_columns(combined.columns, REQUIRED_COLUMNS)
    return combined.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("meal_id").alias("distinct_meal_ids"),
        F.bool_or(F.col("calories").isNull()).alias("calories_has_null"),
        F.bool_or(F.col("quantity").isNull()).alias("quantity_has_null"),
    )


def validate_meals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks the stored tables for the required columns and reports an overview of the combined meals."""
    stored = [tables.read_table(spark, data_dir, t).columns for t in (tables.MEAL_LINES, tables.FOOD_CATALOG)]
    require_columns([*stored[0], *({"calories"} & set(stored[1]))], REQUIRED_COLUMNS)
    return meal_overview(combined_lines(spark, data_dir))


def daily_per_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.daily_per_user_mean(kept_lines(spark, data_dir, numbered=False))


def user_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.user_daily_totals(kept_lines(spark, data_dir, numbered=False))


def daily_food_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.daily_food_mean(kept_lines(spark, data_dir, numbered=False))


def typed_kept(spark: SparkSession, data_dir: str, numbered: bool = False) -> DataFrame:
    return agg.attach_type_by_name(kept_lines(spark, data_dir, numbered=numbered), tables.food_types(spark, data_dir))


def user_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.user_type_totals(typed_kept(spark, data_dir))


def user_food_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.user_food_totals(kept_lines(spark, data_dir, numbered=False))


def meal_slot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.meal_slot_features(kept_lines(spark, data_dir, numbered=False))


def bucket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.bucket_features(kept_lines(spark, data_dir, numbered=False))


def weekday_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.weekday_rolling(daily_per_user_mean(spark, data_dir))


def user_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.user_rolling(user_daily_totals(spark, data_dir))


def type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.type_share(user_type_totals(spark, data_dir).drop("food_count", *[f"avg_{n}_per_type" for n in NUTRIENTS]))


def daily_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.with_pct_change(weekday_rolling(spark, data_dir))


def user_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.with_pct_change(user_rolling(spark, data_dir))


def user_weekday_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.user_weekday_rolling(user_daily_totals(spark, data_dir))


def deviation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.deviation_alerts(user_pct_change(spark, data_dir))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rolling_features(user_daily_totals(spark, data_dir))


def baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = kept_lines(spark, data_dir)
    base = trends.weekday_rolling(agg.daily_per_user_mean(kept_lines(spark, data_dir, numbered=False)))
    return trends.baseline_deviation(kept, base)


# ---------------------------------------------------------------- quality reports

def nulls_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per diner: how many combined lines miss each key column, before cleaning."""
    cols = ["date", "time", "food_id", "quantity", *NUTRIENTS]
    return combined_lines(spark, data_dir).groupBy("user_id").agg(
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols]
    )


def outliers_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per diner: lines passing the completeness and energy rules, and how many are extreme."""
    judged = meals.apply_cleaning_rules(combined_lines(spark, data_dir))
    passing = judged.where(F.col("reject_reason").isNull() | (F.col("reject_reason") == meals.REJECT_HIGH))
    return passing.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reject_reason") == meals.REJECT_HIGH).alias("high_count"),
    )


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per cleaning outcome plus the total: always five rows."""
    judged = meals.apply_cleaning_rules(combined_lines(spark, data_dir))
    outcome = F.coalesce(F.col("reject_reason"), F.lit("kept"))
    counts = judged.agg(
        *[F.count_if(outcome == o).alias(o) for o in (meals.REJECT_INCOMPLETE, meals.REJECT_NEGATIVE, meals.REJECT_HIGH, "kept")],
        F.count(F.lit(1)).alias("total"),
    )
    names = [meals.REJECT_INCOMPLETE, meals.REJECT_NEGATIVE, meals.REJECT_HIGH, "kept", "total"]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {stack}) as (outcome, rows)")


def preview_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n smallest diner ids among kept lines, with their line counts."""
    counts = kept_lines(spark, data_dir, numbered=False).groupBy("user_id").agg(F.count(F.lit(1)).alias("lines"))
    return counts.orderBy("user_id").limit(n)


def users_without_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The diner table without the true diet profile."""
    return tables.diners(spark, data_dir).select("user_id", "name", "sex")


# ---------------------------------------------------------------- distributions

MEASURES = ["quantity", *TOTALS]


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of the measures."""
    return describe(materialize(kept_lines(spark, data_dir, numbered=False).select(*MEASURES), "measures"), MEASURES)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles within 1% rank error, from one bounded-memory sketch per measure."""
    return approx_quantiles_long(kept_lines(spark, data_dir, numbered=False), MEASURES, [0.01, 0.25, 0.5, 0.75, 0.99])


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined lines with NULL totals replaced by each column's exact median."""
    combined = materialize(combined_numbered(spark, data_dir).select("meal_record_id", *TOTALS), "line-totals")
    return median_fill(combined, TOTALS)


def nutrient_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the four line totals."""
    return pearson_matrix(kept_lines(spark, data_dir, numbered=False), TOTALS)


# ---------------------------------------------------------------- line features

def macro_energy_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    from platewise.operators.anomaly import macro_shares
    return macro_shares(kept_lines(spark, data_dir))


def meal_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    from platewise.functions.columns import hour_of, weekday_index, weekday_name
    return kept_lines(spark, data_dir).select(
        "meal_record_id",
        weekday_name("date").alias("weekday"),
        weekday_index("date").alias("weekday_index"),
        hour_of("time").alias("hour"),
    )


def attach_type_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_kept(spark, data_dir, numbered=True).select("meal_record_id", "food_name", "food_type")


def attach_type_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = kept_lines(spark, data_dir).select("meal_record_id", "food_id")
    return agg.attach_type_by_id(kept, tables.food_catalog(spark, data_dir)).select("meal_record_id", "food_id", "food_type")


# The monthly run whose published diner-days are checked, and the last day it covered.
REFRESHED_AT = "2024-07-05 00:00:00+00:00"
REFRESHED_TO = "2024-06-30"


def restated_days(spark: SparkSession, data_dir: str, refresh: str = REFRESHED_AT, last_day: str = REFRESHED_TO) -> DataFrame:
    """Published diner-days that lines arriving after a monthly run have changed, with old and new totals."""
    return agg.restated_days(kept_lines(spark, data_dir, numbered=False), refresh, last_day)


def food_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foods eaten in the same meal: how often, and how much more often than by chance."""
    dated = kept_lines(spark, data_dir, numbered=False).where(F.col("date").isNotNull())
    foods = dated.groupBy("user_id", "date", "meal_id").agg(F.sort_array(F.collect_set("food_id")).alias("foods"))
    meal_foods = materialize(foods.select("foods"), "meal-foods")
    return agg.food_pairs(meal_foods, meal_foods.count())
