"""Jobs that judge the detectors of unusual meals against a dietitian's verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.stats import exact_quantiles
from platewise.operators import anomaly, detection, meals
from platewise.plans import model_store
from platewise.plans.model_jobs import apply_detector, detector_inputs, fit_detector
from platewise.session import fresh_path, materialize, prepare
from platewise.sources import tables

CONTAMINATION = 0.1


def scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed lines with a verdict that pass the cleaning rules, with the plain z-score and the verdict in lower case."""
    prepare(spark)
    raw = tables.read_table(spark, data_dir, "reviewed_lines")
    kept = meals.kept_lines(meals.apply_cleaning_rules(meals.combined_lines(raw, tables.food_catalog(spark, data_dir))))
    verdict = F.lower(F.trim("verdict"))
    lines = anomaly.scorable_lines(kept.withColumn("verdict", verdict).where(F.col("verdict") != ""))
    lines = materialize(lines.select("date", "time", "user_id", *anomaly.FEATURES, "verdict"), "reviewed-lines")
    z = anomaly.standardize(lines, anomaly.fit_scaler(lines, anomaly.FEATURES), anomaly.Z_NAMES)
    return z.withColumn("score", F.round(-F.greatest(*[F.abs(F.col(n)) for n in anomaly.Z_NAMES]), 6)).drop(*anomaly.Z_NAMES)


def detection_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and area under the curve at every threshold of the plain z-score."""
    return detection.detection_curve(scored_reviews(spark, data_dir).select("score", (F.col("verdict") != "normal").alias("unusual")))


def detector_comparison(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """The trained forest, the reason rules and the plain z-score against the verdicts, overall and per kind.

    The forest is fitted on all clean lines, which carry no verdicts, and saved with its threshold
    in ``model_root``, by default a new shared folder.
    """
    root = model_root or fresh_path(spark, "reviewed-detector")
    model_store.save_detector(fit_detector(detector_inputs(spark, data_dir)), root)
    reviews = materialize(scored_reviews(spark, data_dir), "scored-reviews")
    limit = exact_quantiles(reviews, ["score"], [CONTAMINATION])["score", CONTAMINATION]
    judged = apply_detector(reviews, model_store.load_detector(spark, root)).withColumns({
        "forest": F.col("is_anomaly"), "z_score": F.col("score") < F.lit(limit), "rules": F.size(anomaly.reasons_column()) > 0,
    })
    return detection.compare_detectors(judged, ["forest", "z_score", "rules"])
