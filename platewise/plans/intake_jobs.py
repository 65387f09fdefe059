"""Jobs on intake over time, between diners and by level of detail, and the diary export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.ordering import numbered
from platewise.operators import aggregates, intake
from platewise.plans.meal_tables import combined_numbered, kept_lines, user_daily_totals
from platewise.session import fresh_path
from platewise.sources import tables


def intake_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per diner and day: rolling quartiles of daily calories and whether intake keeps rising or falling."""
    return intake.intake_strength(user_daily_totals(spark, data_dir))


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diner's daily intake against similar diners: same sex, similarly active in logging."""
    dated = kept_lines(spark, data_dir, numbered=False).where(F.col("date").isNotNull())
    return intake.peer_comparison(dated, tables.diners(spark, data_dir))


def intake_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of intake by food type, by month, by both and overall."""
    typed = aggregates.attach_type_by_id(kept_lines(spark, data_dir, numbered=False), tables.food_catalog(spark, data_dir))
    return intake.intake_levels(typed.withColumn("month", F.date_format("date", "yyyy-MM")))


def sorted_diaries(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """All combined lines sorted by diner, date and time, missing values last, written so that file names keep the order.

    ``out_path`` is a folder to create, by default a new one below the shared folder.
    """
    lines = combined_numbered(spark, data_dir).select("user_id", "date", "time", "meal_record_id", "food_name", "quantity")
    order = [F.asc_nulls_last(c) for c in ("user_id", "date", "time", "meal_record_id")]
    diaries = numbered(lines, order, "position", "diary-lines").select("position", "user_id", "date", "time", "food_name", "quantity")
    path = out_path or fresh_path(spark, "diaries")
    diaries.repartitionByRange("position").sortWithinPartitions("position").write.parquet(path)
    return spark.read.parquet(path)
