"""Jobs that publish tables: the monthly refresh and the Parquet publishers.

Published tables go below an output root; by default a folder of the session's
shared checkpoint area, so on a cluster they land on the shared filesystem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.columns import NUTRIENTS, TOTALS
from platewise.operators import aggregates as agg
from platewise.operators import meals
from platewise.operators import trends
from platewise.session import prepare, shared_path
from platewise.sources import tables

# Columns coerced to numbers when stage tables are published.
NUMERIC_STAGE_COLUMNS = [*NUTRIENTS, *TOTALS]
# Publication order of the monthly refresh.
REFRESH_TABLES = [
    "combine_meals", "clean_meals", "reject_log", "daily_per_user_mean", "user_daily_totals", "daily_food_mean",
    "user_type_totals", "weekday_rolling", "user_rolling", "type_share", "daily_pct_change", "user_pct_change",
]
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def _write_level(tables_by_path: dict[str, DataFrame]) -> None:
    """Writes independent tables concurrently; Spark overlaps their jobs."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(tables_by_path))) as pool:
        for f in [pool.submit(_write, df, path) for path, df in tables_by_path.items()]:
            f.result()


def refresh_tables(spark: SparkSession, raw: DataFrame, catalog: DataFrame, food_types: DataFrame, out_root: str) -> DataFrame:
    """Rebuilds and publishes every derived meal table; returns (table_name, row_count).

    The combined table is written first and read back, so record ids are
    computed once; the clean table is then written and read back, and every
    later table is computed from that one copy. Tables of the same dependency
    level are written concurrently. Each table replaces its previous version.
    """
    prepare(spark)
    root = out_root.rstrip("/")

    def path(name: str) -> str:
        return f"{root}/{name}"

    _write(meals.combine_meals(raw, catalog), path("combine_meals"))
    combined = spark.read.parquet(path("combine_meals"))
    judged = meals.apply_cleaning_rules(combined)
    _write_level({path("clean_meals"): meals.kept_lines(judged), path("reject_log"): meals.rejected_lines(judged)})
    clean = spark.read.parquet(path("clean_meals"))

    typed = agg.attach_type_by_name(clean, food_types)
    _write_level({
        path("daily_per_user_mean"): agg.daily_per_user_mean(clean),
        path("user_daily_totals"): agg.user_daily_totals(clean),
        path("daily_food_mean"): agg.daily_food_mean(clean),
        path("user_type_totals"): agg.user_type_totals(typed),
    })
    user_type = spark.read.parquet(path("user_type_totals")).drop("food_count", *[f"avg_{n}_per_type" for n in NUTRIENTS])
    _write_level({
        path("weekday_rolling"): trends.weekday_rolling(spark.read.parquet(path("daily_per_user_mean"))),
        path("user_rolling"): trends.user_rolling(spark.read.parquet(path("user_daily_totals"))),
        path("type_share"): trends.type_share(user_type),
    })
    _write_level({
        path("daily_pct_change"): trends.with_pct_change(spark.read.parquet(path("weekday_rolling"))),
        path("user_pct_change"): trends.with_pct_change(spark.read.parquet(path("user_rolling"))),
    })
    counts = [(name, spark.read.parquet(path(name)).count()) for name in REFRESH_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def monthly_refresh(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The monthly batch over all landed lines, publishing to ``out_root``."""
    out_root = out_root or shared_path(spark, "published", "meals")
    return refresh_tables(
        spark, tables.meal_lines(spark, data_dir), tables.food_catalog(spark, data_dir),
        tables.food_types(spark, data_dir), out_root,
    )


def coerce_number(c: str) -> F.Column:
    """Text to double; anything that is not a plain decimal number is NULL."""
    t = F.col(c).cast("string")
    return F.when(t.rlike(NUMBER_TEXT), F.trim(t).try_cast("double"))


def publish_stage_tables(stage_tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Writes each stage table as Parquet named after it, nutrient columns coerced to numbers.

    Returns (table_name, row_count, coerced_columns) per table.
    """
    spark = next(iter(stage_tables.values())).sparkSession
    rows = []
    for name, df in stage_tables.items():
        coerced = sorted(c for c in df.columns if c in NUMERIC_STAGE_COLUMNS)
        out = df.withColumns({c: coerce_number(c) for c in coerced})
        target = f"{out_root.rstrip('/')}/{name}"
        _write(out, target)
        rows.append((name, spark.read.parquet(target).count(), coerced))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, coerced_columns array<string>")


def nutrient_long(kept: DataFrame) -> DataFrame:
    """One row per kept line and measure: (meal_record_id, user_id, date, nutrient, value)."""
    parts = ", ".join(f"'{n}', `total_{n}`" for n in NUTRIENTS)
    return kept.selectExpr("meal_record_id", "user_id", "date", f"stack({len(NUTRIENTS)}, {parts}) AS (nutrient, value)")


def publish_by_nutrient(kept: DataFrame, out_path: str) -> DataFrame:
    """Writes the long table compressed, one folder per nutrient, and reads it back.

    Tasks write their own share of every nutrient folder (no shuffle to a
    single writer per nutrient); ``maxRecordsPerFile`` bounds file sizes.
    """
    long = nutrient_long(kept)
    (
        long.write.mode("overwrite").option("compression", "zstd").option("maxRecordsPerFile", 5_000_000)
        .partitionBy("nutrient").parquet(out_path)
    )
    back = kept.sparkSession.read.parquet(out_path)
    return back.select("meal_record_id", "user_id", "date", "nutrient", "value")


def partitioned_publish(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    from platewise.plans.meal_tables import kept_lines

    out_path = out_path or shared_path(spark, "published", "meal_nutrients")
    return publish_by_nutrient(kept_lines(spark, data_dir), out_path)
