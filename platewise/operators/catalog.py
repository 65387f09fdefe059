"""Food catalog features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.columns import feature_number, repeated_decimal_copies, repeated_decimal_unit
from platewise.sources.tables import CATALOG_NUTRIENT_COLUMNS

# Nutrients of the content model, in vector order.
FEATURE_NUTRIENTS = ["calories", "lipids", "carbs", "protein", "fiber", "sugar", "sodium"]


def food_features(catalog: DataFrame) -> DataFrame:
    """One numeric nutrient row per food; unreadable or missing values are 0."""
    return catalog.select(
        F.col("food_id").cast("bigint").alias("food_id"), "food_type", "food_name",
        *[feature_number(n).alias(n) for n in FEATURE_NUTRIENTS],
    )


def repeated_decimals(catalog: DataFrame) -> DataFrame:
    """Catalog texts damaged into repeated copies of one number, with the repaired value."""
    parts = ", ".join(f"'{c}', `{c}`" for c in CATALOG_NUTRIENT_COLUMNS)
    long = catalog.selectExpr(
        "CAST(food_id AS BIGINT) AS food_id", f"stack({len(CATALOG_NUTRIENT_COLUMNS)}, {parts}) AS (nutrient, raw_text)"
    )
    unit = repeated_decimal_unit("raw_text")
    return long.where(unit.isNotNull()).select(
        "food_id", "nutrient", "raw_text",
        repeated_decimal_copies("raw_text").alias("copies"),
        unit.cast("double").alias("value"),
    )
