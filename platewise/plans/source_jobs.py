"""Jobs over the service's sources: API replies, storage listings, site pages, catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.columns import TOTALS
from platewise.operators import aggregates as agg
from platewise.operators import catalog as cat
from platewise.operators import forecast as fc
from platewise.operators import meals
from platewise.plans.meal_tables import daily_per_user_mean, kept_lines
from platewise.session import materialize, prepare, shared_path
from platewise.sources import landed_csv, listing, pages, payloads, tables

# Parameters of the collection window and of the resume rule.
PLAN_START = "2024-11-01"
PLAN_END = "2025-01-31"
RESUME_TODAY = "2025-06-15"


def payload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return payloads.flatten_payloads(tables.meal_payloads(spark, data_dir))


def payload_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened reply lines; also lands them as monthly CSV files in the shared folder."""
    lines = payload_lines(spark, data_dir)
    requests = tables.meal_payloads(spark, data_dir).select("payload_id", F.to_date("request_date").alias("request_day"))
    payloads.land_lines(lines.join(requests, "payload_id"), shared_path(spark, "landing", "raw_data_ingestion"), "request_day")
    return lines


def payload_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """API replies per parse status: bad_json, missing_key, unequal_arrays or ok."""
    return payloads.skipped_payloads(tables.meal_payloads(spark, data_dir))


def engine_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-diner daily totals from landed lines against those from API replies."""
    left = agg.user_daily_totals(kept_lines(spark, data_dir, numbered=False))
    right_lines = meals.combined_lines(payload_lines(spark, data_dir), tables.food_catalog(spark, data_dir))
    right = agg.user_daily_totals(meals.kept_lines(meals.apply_cleaning_rules(right_lines)))
    return reconcile(left, right, ["date", "user_id"], TOTALS)


def reconcile(left: DataFrame, right: DataFrame, keys: list[str], measures: list[str], rel: float = 1e-9) -> DataFrame:
    """Full outer join on ``keys`` (NULL equal to NULL) with a side and an equality flag per measure."""
    lt = left.select(*keys, *[F.col(m).alias(f"left_{m}") for m in measures], F.lit(True).alias("_l"))
    rt = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[F.col(m).alias(f"right_{m}") for m in measures],
                      F.lit(True).alias("_r"))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    joined = lt.join(rt, cond, "full")
    side = F.when(F.col("_l") & F.col("_r"), "both").when(F.col("_l"), "left_only").otherwise("right_only")
    out = joined.select(
        *[F.when(F.col("_l").isNotNull(), F.col(k)).otherwise(F.col(f"_r_{k}")).alias(k) for k in keys],
        side.alias("side"),
        *[c for m in measures for c in (F.col(f"left_{m}"), F.col(f"right_{m}"))],
    )
    flags = {}
    for m in measures:
        short = m.removeprefix("total_")
        a, b = F.col(f"left_{m}"), F.col(f"right_{m}")
        close = (a.isNull() & b.isNull()) | (F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b)))
        flags[f"equal_{short}"] = F.when(F.col("side") == "both", F.coalesce(close, F.lit(False)))
    return out.withColumns(flags)


def extraction_plan(spark: SparkSession, data_dir: str, start: str = PLAN_START, end: str = PLAN_END) -> DataFrame:
    prepare(spark)
    return listing.extraction_plan(
        tables.diners(spark, data_dir), tables.read_table(spark, data_dir, tables.MEAL_LINES, ["user_id", "date"]), start, end
    )


def resume_point(spark: SparkSession, data_dir: str, today: str = RESUME_TODAY) -> DataFrame:
    return listing.resume_point(tables.landing_files(spark, data_dir), today)


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.file_inventory(tables.landing_files(spark, data_dir))


def latest_artifact(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.latest_artifact(tables.landing_files(spark, data_dir))


def html_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.html_links(tables.food_pages(spark, data_dir))


def html_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.html_nutrition(tables.food_pages(spark, data_dir))


def food_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.food_features(tables.food_catalog(spark, data_dir))


def repair_repeated_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.repeated_decimals(tables.food_catalog(spark, data_dir))


def user_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.user_habits(kept_lines(spark, data_dir, numbered=False))


def calorie_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily per-diner calorie series, one row per day, written once for the fitting passes."""
    daily = daily_per_user_mean(spark, data_dir)
    return materialize(daily.where(F.col("date").isNotNull()).select("date", F.col("total_calories").alias("y")), "calorie-series")


def forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast(calorie_series(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_metrics(calorie_series(spark, data_dir))


def table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the dimension tables (required) and derived tables (optional) by file extension."""
    from platewise.sources.files import load_named_tables

    required = {"diners": "diners.parquet", "food_catalog": "food_catalog.parquet"}
    optional = {"food_types": "food_types.parquet", "clean_meals": "clean_meals.parquet", "daily_per_user_mean": "daily_per_user_mean.csv"}
    loaded = load_named_tables(spark, data_dir, required, optional)
    rows = []
    for name, rel in {**required, **optional}.items():
        df = loaded.get(name)
        rows.append((name, rel.rsplit(".", 1)[-1], name in required, df is not None, df.count() if df is not None else None))
    return spark.createDataFrame(rows, "table_name string, format string, required boolean, loaded boolean, rows bigint")


def result_sink(spark: SparkSession, data_dir: str, stamp: str = "20250615_000000", root: str | None = None) -> DataFrame:
    """Writes per-diner daily totals as CSV and the flagged-line report as nested JSON, fixed and time-stamped."""
    from platewise.plans import anomaly_jobs
    from platewise.plans.meal_tables import user_daily_totals
    from platewise.sources.results import save_results

    root = root or shared_path(spark, "results")
    flat = {"user_daily_totals": user_daily_totals(spark, data_dir)}
    nested = {"anomaly_report": anomaly_jobs.anomaly_report(spark, data_dir)}
    fixed = save_results(spark, root, flat, nested)
    stamped = save_results(spark, root, flat, nested, stamp)
    return fixed.unionByName(stamped)


# Day names compare as 1 (Monday) .. 7 (Sunday) when two engines' tables are reconciled.
DAY_NUMBERS = {"Monday": 1, "Tuesday": 2, "Wednesday": 3, "Thursday": 4, "Friday": 5, "Saturday": 6, "Sunday": 7}


def normalize_for_compare(df: DataFrame, day_columns: tuple[str, ...] = ("weekday", "day_of_week")) -> DataFrame:
    """Day names become 1-7 from Monday and booleans become 0/1, so tables compare by value."""
    days = F.create_map(*[x for k, v in DAY_NUMBERS.items() for x in (F.lit(k), F.lit(v))])
    cols = []
    for field in df.schema.fields:
        kind = field.dataType.simpleString()
        if field.name in day_columns and kind == "string":
            cols.append(F.try_element_at(days, F.col(field.name)).alias(field.name))
        elif kind == "boolean":
            cols.append(F.col(field.name).cast("int").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def compare_versions(left: DataFrame, right: DataFrame, keys: list[str], tolerance: float = 0.001) -> DataFrame:
    """For each key of two versions of a table, whether each column means the same in both.

    Keys are unique and not NULL. Doubles may differ by less than ``tolerance``.
    A key that only one version has differs in every column.
    """
    measures = [c for c in left.columns if c not in keys]
    sides = [normalize_for_compare(df).select(*keys, F.struct(*measures).alias(side)) for df, side in ((left, "l"), (right, "r"))]
    in_both = F.col("l").isNotNull() & F.col("r").isNotNull()

    def same(c: str) -> F.Column:
        a, b = F.col(f"l.{c}"), F.col(f"r.{c}")
        equal = a.eqNullSafe(b)
        if dict(left.dtypes)[c] == "double":
            equal = equal | F.coalesce(F.abs(a - b) < tolerance, F.lit(False))
        return (in_both & equal).alias(f"{c}_comparison")

    return sides[0].join(sides[1], keys, "full").select(*keys, *[same(c) for c in measures])


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed monthly files against the lines they brought: loaded, no_lines or not_listed."""
    listed = tables.landing_files(spark, data_dir).where(F.col("path").startswith("raw_data_ingestion/") & F.col("path").endswith(".csv"))
    brought = tables.meal_lines(spark, data_dir).groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("n"))
    status = F.when(F.col("n").isNull(), "no_lines").when(F.col("listed"), "loaded").otherwise("not_listed")
    return listed.select("path", "size_bytes", F.lit(True).alias("listed")).join(brought, "path", "full").select(
        "path", "size_bytes", F.coalesce("n", F.lit(0)).alias("lines"), status.alias("status")
    )


def site_catalog(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The site's foods with category, subcategory and nutrients; written as a table to ``out_path``, by default a new shared folder."""
    facts = html_nutrition(spark, data_dir).drop("food_name").withColumnRenamed("url", "food_url")
    columns = ["category", "category_url", "subcategory", "subcategory_url", "food_url", "food_name"]
    foods = html_links(spark, data_dir).join(facts, "food_url").select(*columns, *[c for c in facts.columns if c != "food_url"])
    return materialize(foods, "site-catalog", out_path)


def merge_inbox(spark: SparkSession, data_dir: str, inbox_root: str, out_path: str | None = None) -> DataFrame:
    """Landed lines and those of the monthly files below ``inbox_root`` in one written table that holds each line once."""
    inbox, _ = landed_csv.ingest(spark, inbox_root)
    landed = meals.type_raw_lines(tables.meal_lines(spark, data_dir))
    return materialize(meals.merge_copies(landed, inbox), "merged-lines", out_path)
