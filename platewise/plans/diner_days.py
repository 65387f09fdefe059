"""The diner-day table kept current by monthly batches, every earlier version staying readable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.columns import TOTALS
from platewise.operators import meals
from platewise.plans.meal_tables import combined_lines
from platewise.session import fresh_path, materialize
from platewise.sources.versioned import VersionedTable


def add_days(table: VersionedTable, label: str, days: DataFrame) -> int:
    """Adds a batch's diner-day totals to the table; writes only the batch's diners, and only its days if the table is kept by diner and day.

    ``arrived`` marks the days that the batch brought, ``known`` those that were there before.
    """
    def merge(before: DataFrame | None) -> DataFrame:
        rows = days.select("date", "user_id", *TOTALS, F.lit(True).alias("arrived"), F.lit(False).alias("known"))
        if before is not None:
            rows = rows.unionByName(before.withColumns({"arrived": F.lit(False), "known": F.lit(True)}))
        return rows.groupBy("date", "user_id").agg(*[F.sum(t).alias(t) for t in TOTALS], F.bool_or("arrived").alias("arrived"), F.bool_or("known").alias("known"))

    return table.update(label, days, merge)


def diner_day_versions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One row for each monthly batch: what it changed, and the version it made, read back after the last batch.

    Lines arrive by the calendar month of ``landed_at``. ``root`` is the table's folder, by default a new shared one.
    """
    kept = meals.kept_lines(meals.apply_cleaning_rules(combined_lines(spark, data_dir))).where(F.col("date").isNotNull())
    month = F.date_format("landed_at", "yyyy-MM").alias("month")
    days = kept.groupBy(month, "date", "user_id").agg(*[F.sum(t).alias(t) for t in TOTALS])
    arrivals = materialize(days.sortWithinPartitions("month", "date"), "monthly-arrivals")  # a month's rows lie together in each file
    table = VersionedTable(spark, root or fresh_path(spark, "diner-days"), "user_id", "date", near="date")
    months = [r["month"] for r in arrivals.select("month").distinct().orderBy("month").collect()]
    versions = [(add_days(table, m, arrivals.where(F.col("month") == m)), m) for m in months]
    if not versions:
        return spark.createDataFrame([], "month string, diners_written bigint, days_added bigint, days_changed bigint, days bigint, total_calories double")
    report = version_report(table, versions)
    table.compact()
    return report


def version_report(table: VersionedTable, versions: list[tuple[int, str]]) -> DataFrame:
    """What each version of a diner-day table changed and holds. Rows are summed by how long they counted, then by version."""
    arrived, known, history = F.col("arrived"), F.col("known"), table.history()
    spans = history.groupBy("written", F.coalesce("replaced", F.lit(versions[-1][0] + 1)).alias("replaced")).agg(
        F.count_if(arrived & ~known).alias("added"), F.count_if(arrived & known).alias("changed"), F.count(F.lit(1)).alias("rows"), F.sum("total_calories").alias("total"),
    )
    diners = history.groupBy(F.col("written").alias("version")).agg(F.count_distinct("user_id").alias("diners_written"))
    held = spans.withColumn("version", F.explode(F.sequence("written", F.col("replaced") - 1)))
    new = F.col("written") == F.col("version")
    sums = held.groupBy("version").agg(
        *[F.coalesce(F.sum(F.when(new, F.col(c))), F.lit(0)).alias(name) for c, name in (("added", "days_added"), ("changed", "days_changed"))],
        F.sum("rows").alias("days"), F.sum("total").alias("total_calories"),
    )
    named = table.spark.createDataFrame(versions, "version int, month string")
    return materialize(sums.join(diners, "version").join(named, "version").select("month", "diners_written", "days_added", "days_changed", "days", "total_calories"), "version-report")
