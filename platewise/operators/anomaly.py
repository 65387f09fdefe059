"""Rule-based meal anomaly signals and summaries of scored lines.

A *scored* table has one row per line with ``anomaly_score`` (lower is
stranger) and ``is_anomaly``. The summaries accept any scored table: the
isolation forest's, or the simple z-score detector defined here, whose
scores plain SQL can reproduce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.columns import TOTALS, hour_of, safe_ratio, weekday_index

# Energy per gram of lipids, carbohydrates and protein (kcal).
KCAL_PER_GRAM = {"lipids": 9.0, "carbs": 4.0, "protein": 4.0}
# Energy of a line outside [LOW_CALORIES, HIGH_CALORIES] is unusual.
HIGH_LINE_CALORIES = 3000.0
LOW_LINE_CALORIES = 100.0
# Share limits: lipids 0.35, carbohydrates 0.65, protein 0.35.
SHARE_LIMITS = {"lipids": 0.35, "carbs": 0.65, "protein": 0.35}
# Usual meal hours, ends included: breakfast 5-10, lunch 11-14, dinner 18-21.
MEAL_HOURS = [(5, 10), (11, 14), (18, 21)]
# Hours before EARLY_HOUR or after LATE_HOUR are odd for a flagged line.
EARLY_HOUR = 6
LATE_HOUR = 22

FEATURES = ["total_calories", "total_lipids", "total_carbs", "total_protein", "hour", "weekday_index"]
Z_NAMES = ["z_calories", "z_lipids", "z_carbs", "z_protein", "z_hour", "z_weekday"]


def energy_share(n: str) -> F.Column:
    return safe_ratio(F.lit(KCAL_PER_GRAM[n]) * F.col(f"total_{n}"), "total_calories")


def mass_share(n: str) -> F.Column:
    mass = F.col("total_lipids") + F.col("total_carbs") + F.col("total_protein")
    return safe_ratio(F.col(f"total_{n}"), mass)


def macro_shares(kept: DataFrame) -> DataFrame:
    """Per line: energy shares (9/4/4 kcal per gram) and mass shares of the three macros."""
    return kept.select(
        "meal_record_id",
        *[energy_share(n).alias(f"energy_share_{n}") for n in ("lipids", "carbs", "protein")],
        *[mass_share(n).alias(f"mass_share_{n}") for n in ("lipids", "carbs", "protein")],
    )


def reasons_column() -> F.Column:
    """Array of rule codes, in a fixed order; empty when no rule holds."""
    cal = F.col("total_calories")
    hour = hour_of("time")
    usual = F.lit(False)
    for lo, hi in MEAL_HOURS:
        usual = usual | hour.between(lo, hi)
    codes = [
        F.when(cal > HIGH_LINE_CALORIES, F.lit("high_calories")).when(cal < LOW_LINE_CALORIES, F.lit("low_calories")),
        *[F.when(energy_share(n) > SHARE_LIMITS[n], F.lit(f"high_{n}_share")) for n in ("lipids", "carbs", "protein")],
        F.when(hour.isNotNull() & ~usual, F.lit("unusual_hour")),
    ]
    return F.array_compact(F.array(*codes))


def anomaly_reasons(kept: DataFrame) -> DataFrame:
    return kept.select("meal_record_id", reasons_column().alias("reasons"))


def explanation_column() -> F.Column:
    """For flagged lines: mass-share and hour codes joined by ' | ', else a fallback code."""
    hour = hour_of("time")
    codes = F.array_compact(
        F.array(
            *[F.when(mass_share(n) > SHARE_LIMITS[n], F.lit(f"high_{n}_share")) for n in ("lipids", "carbs", "protein")],
            F.when((hour < EARLY_HOUR) | (hour > LATE_HOUR), F.lit("unusual_hour")),
        )
    )
    text = F.when(F.size(codes) > 0, F.array_join(codes, " | ")).otherwise(F.lit("unusual_combination"))
    return F.when(F.col("is_anomaly"), text).otherwise(F.lit(""))


def scorable_lines(kept: DataFrame) -> DataFrame:
    """Kept lines with a date and a time, with the six detector features."""
    return kept.where(F.col("date").isNotNull() & F.col("time").isNotNull()).withColumns(
        {"hour": hour_of("time"), "weekday_index": weekday_index("date")}
    )


def fit_scaler(df: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Per feature (mean, population deviation) over all rows: a handful of scalars."""
    row = df.agg(
        *[F.avg(f).alias(f"m_{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(f).alias(f"s_{i}") for i, f in enumerate(features)],
    ).first()
    return {f: (row[f"m_{i}"], row[f"s_{i}"]) for i, f in enumerate(features)}


def scale_column(f: str, mean: float | None, std: float | None) -> F.Column:
    """(x - mean) / std, 0 when the deviation is 0 or undefined."""
    if mean is None or std is None or std == 0:
        return F.lit(0.0)
    return (F.col(f) - F.lit(mean)) / F.lit(std)


def standardize(df: DataFrame, scaler: dict[str, tuple[float, float]], names: list[str] | None = None) -> DataFrame:
    names = names or [f"z_{f}" for f in scaler]
    return df.withColumns({n: scale_column(f, *scaler[f]) for n, f in zip(names, scaler)})


def zscore_scores(scorable: DataFrame, contamination: float = 0.1) -> DataFrame:
    """The simple detector: score = minus the largest |z| of the six features.

    Lines strictly below the exact ``contamination`` quantile of all scores are flagged.
    """
    from platewise.functions.stats import exact_quantiles
    from platewise.session import materialize

    scorable = materialize(scorable, "scorable-lines")
    scaler = fit_scaler(scorable, FEATURES)
    z = standardize(scorable, scaler, Z_NAMES)
    scored = z.withColumn("anomaly_score", -F.greatest(*[F.abs(F.col(n)) for n in Z_NAMES]))
    threshold = exact_quantiles(scored, ["anomaly_score"], [contamination])[("anomaly_score", contamination)]
    return scored.withColumn("is_anomaly", F.col("anomaly_score") < F.lit(threshold))


def anomaly_summary(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if("is_anomaly").alias("flagged"),
        F.count_if(~F.col("is_anomaly")).alias("normal"),
        (F.lit(100.0) * F.count_if("is_anomaly") / F.count(F.lit(1))).alias("flag_rate_pct"),
        F.avg("anomaly_score").alias("mean_score"),
        F.min("anomaly_score").alias("min_score"),
        F.max("anomaly_score").alias("max_score"),
    )


def anomaly_explanation(scored: DataFrame) -> DataFrame:
    return scored.select("meal_record_id", "is_anomaly", "anomaly_score", explanation_column().alias("explanation"))


def anomaly_class_stats(scored: DataFrame) -> DataFrame:
    parts = ", ".join(f"'{t}', `{t}`" for t in TOTALS)
    long = scored.selectExpr("is_anomaly", f"stack({len(TOTALS)}, {parts}) as (nutrient, value)")
    return long.groupBy("is_anomaly", "nutrient").agg(
        F.count(F.lit(1)).alias("lines"),
        F.round(F.avg("value"), 2).alias("mean"),
        F.round(F.stddev_samp("value"), 2).alias("std"),
        F.round(F.min("value"), 2).alias("min"),
        F.round(F.max("value"), 2).alias("max"),
    )


def anomaly_by_hour(scored: DataFrame) -> DataFrame:
    agg = scored.groupBy(F.col("hour").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("is_anomaly").alias("flagged")
    )
    return agg.withColumn("flag_rate_pct", F.lit(100.0) * F.col("flagged") / F.col("lines"))


def reason_frequency(scored_with_reasons: DataFrame) -> DataFrame:
    flagged = scored_with_reasons.where("is_anomaly")
    flagged_lines = flagged.count()
    counts = flagged.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("pct", F.lit(100.0) * F.col("count") / F.lit(max(flagged_lines, 1)))


def score_histogram(scored: DataFrame, bins: int = 50) -> DataFrame:
    bounds = scored.agg(F.min("anomaly_score").alias("lo"), F.max("anomaly_score").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return scored.sparkSession.createDataFrame(
            [], "bin int, is_anomaly boolean, count bigint, bin_start double, bin_end double"
        )
    width = (hi - lo) / bins
    if width == 0:
        b = F.lit(1)
    else:
        b = F.least(F.lit(bins), F.lit(1) + F.floor((F.col("anomaly_score") - F.lit(lo)) / F.lit(width)).cast("int"))
    agg = scored.groupBy(b.cast("int").alias("bin"), "is_anomaly").agg(F.count(F.lit(1)).alias("count"))
    start = F.lit(lo) + (F.col("bin") - 1) * F.lit(width)
    return agg.withColumns({"bin_start": start, "bin_end": start + F.lit(width)})


def anomaly_report(scored_with_reasons: DataFrame) -> DataFrame:
    return scored_with_reasons.where("is_anomaly").select(
        "meal_record_id", "date", "time", "user_id", *TOTALS, "anomaly_score", "reasons"
    )


def score_diagnostics(scored: DataFrame) -> DataFrame:
    def stats(period: F.Column):
        return scored.groupBy(period.alias("period")).agg(
            F.count(F.lit(1)).alias("lines"),
            (F.count_if("is_anomaly") / F.count(F.lit(1))).alias("flag_rate"),
            F.avg("anomaly_score").alias("mean_score"),
            F.stddev_samp("anomaly_score").alias("std_score"),
            (F.avg(F.when(~F.col("is_anomaly"), F.col("anomaly_score")))
             - F.avg(F.when(F.col("is_anomaly"), F.col("anomaly_score")))).alias("separation"),
        )
    return stats(F.date_format("date", "yyyy-MM")).unionByName(stats(F.lit("all")))


def temporal_stability(scored: DataFrame) -> DataFrame:
    """Month over month Jaccard overlap of the diners with a flagged line."""
    month = F.trunc("date", "month")
    months = scored.select(month.alias("m")).distinct()
    flagged = scored.where("is_anomaly").select(month.alias("m"), "user_id").distinct()
    prev = flagged.select(F.add_months("m", 1).alias("m"), F.col("user_id"), F.lit(True).alias("in_prev"))
    cur = flagged.withColumn("in_cur", F.lit(True))
    both = cur.join(prev, ["m", "user_id"], "full")
    per_month = both.groupBy("m").agg(
        F.count_if(F.col("in_cur")).alias("flagged_users"),
        F.count_if(F.col("in_cur") & F.col("in_prev")).alias("inter"),
        F.count(F.lit(1)).alias("union"),
    )
    has_prev = months.join(months.select(F.add_months("m", 1).alias("m")), "m", "left_semi")
    out = has_prev.join(per_month, "m", "left")
    return out.select(
        F.date_format("m", "yyyy-MM").alias("month"),
        F.coalesce("flagged_users", F.lit(0)).cast("bigint").alias("flagged_users"),
        safe_ratio(F.col("inter"), F.col("union")).alias("jaccard"),
    )
