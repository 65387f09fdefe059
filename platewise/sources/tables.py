"""Readers of the service's Parquet tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reads select
only the columns a job needs so that the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MEAL_LINES = "meal_lines"
FOOD_CATALOG = "food_catalog"
FOOD_TYPES = "food_types"
DINERS = "diners"
MEAL_PAYLOADS = "meal_payloads"
FOOD_PAGES = "food_pages"
LANDING_FILES = "landing_files"

RAW_LINE_COLUMNS = ["user_id", "meal_id", "date", "time", "food_id", "quantity", "source_file", "landed_at"]
CATALOG_NUTRIENT_COLUMNS = [
    "calories", "lipids", "saturated_fat", "carbs", "sugar", "fiber", "protein", "sodium", "water",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def meal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MEAL_LINES, RAW_LINE_COLUMNS)


def food_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FOOD_CATALOG)


def food_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FOOD_TYPES, ["food_name", "food_type"])


def diners(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DINERS)


def meal_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MEAL_PAYLOADS)


def food_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FOOD_PAGES)


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_FILES)
