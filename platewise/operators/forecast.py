"""Trend-and-weekday forecast of a daily series.

The series has one row per day, so it is small whatever the line volume; the
fit is still expressed as Spark aggregates so it runs next to the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.columns import weekday_name


def _with_t(series: DataFrame, origin) -> DataFrame:
    return series.withColumn("t", F.datediff("date", F.lit(origin)).cast("double"))


def fit_trend(points: DataFrame) -> DataFrame:
    """One row (a, b) of the least-squares line y = a + b t; b = 0 for a single point."""
    b = F.coalesce(F.try_divide(F.covar_pop("t", "y"), F.nullif(F.var_pop("t"), F.lit(0.0))), F.lit(0.0))
    return points.agg(F.avg("t").alias("mt"), F.avg("y").alias("my"), b.alias("b")).select(
        (F.col("my") - F.col("b") * F.col("mt")).alias("a"), "b"
    )


def weekday_effects(points: DataFrame, trend: DataFrame) -> DataFrame:
    """Mean residual per weekday name over the points."""
    row = trend.first()
    resid = F.col("y") - (F.lit(row["a"]) + F.lit(row["b"]) * F.col("t"))
    return points.groupBy(weekday_name("date").alias("weekday")).agg(F.avg(resid).alias("weekday_effect"))


def forecast(series: DataFrame, horizon: int = 30) -> DataFrame:
    """(date, trend, weekday_effect, forecast) for the ``horizon`` days after the last date."""
    bounds = series.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    if bounds["first"] is None:
        return series.sparkSession.createDataFrame([], "date date, trend double, weekday_effect double, forecast double")
    points = _with_t(series, bounds["first"])
    trend = fit_trend(points)
    effects = weekday_effects(points, trend)
    row = trend.first()
    days = series.sparkSession.range(1, horizon + 1).select(F.date_add(F.lit(bounds["last"]), F.col("id").cast("int")).alias("date"))
    future = _with_t(days, bounds["first"]).withColumn("weekday", weekday_name("date"))
    out = future.join(F.broadcast(effects), "weekday", "left").select(
        "date",
        (F.lit(row["a"]) + F.lit(row["b"]) * F.col("t")).alias("trend"),
        F.coalesce("weekday_effect", F.lit(0.0)).alias("weekday_effect"),
    )
    return out.withColumn("forecast", F.col("trend") + F.col("weekday_effect"))


def forecast_metrics(series: DataFrame, holdout: int = 28) -> DataFrame:
    """Errors of the forecast fitted before the last ``holdout`` points, overall and per weekday."""
    schema = "group string, n bigint, mae double, rmse double, mape double"
    bounds = series.agg(F.min("date").alias("first"), F.count(F.lit(1)).alias("n")).first()
    if bounds["n"] < holdout + 1:
        return series.sparkSession.createDataFrame([], schema)
    points = _with_t(series, bounds["first"]).withColumn(
        "back", F.row_number().over(Window.orderBy(F.col("date").desc()))
    )
    train = points.where(F.col("back") > holdout)
    test = points.where(F.col("back") <= holdout)
    trend = fit_trend(train)
    row = trend.first()
    effects = weekday_effects(train, trend)
    scored = test.withColumn("weekday", weekday_name("date")).join(F.broadcast(effects), "weekday", "left")
    pred = F.lit(row["a"]) + F.lit(row["b"]) * F.col("t") + F.coalesce("weekday_effect", F.lit(0.0))
    err = scored.withColumn("e", F.col("y") - pred)

    def metrics(group: F.Column) -> DataFrame:
        return err.groupBy(group.alias("group")).agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.abs("e")).alias("mae"),
            F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
            F.avg(F.when(F.col("y") != 0, F.abs("e") / F.abs("y") * 100.0)).alias("mape"),
        )

    return metrics(F.lit("all")).unionByName(metrics(F.col("weekday")))
