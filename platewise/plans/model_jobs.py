"""Model jobs: the isolation-forest detector and the diner clustering.

Fitted models are a few small tables (nodes, scaler, centroids, parameters)
saved as Parquet by :mod:`platewise.plans.model_store`; scoring and
assignment run over the whole line or diner table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.functions.stats import exact_quantiles
from platewise.operators import anomaly
from platewise.operators import clustering as cl
from platewise.operators import iforest
from platewise.operators.ratings import split_global
from platewise.plans import model_store
from platewise.plans.meal_tables import kept_lines
from platewise.session import fresh_path, materialize, shared_path
from platewise.sources import tables

SEED = 42
TEST_FRACTION = 0.2


# ---------------------------------------------------------------- isolation forest

def detector_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorable clean lines with their six features, written once for the fitting passes."""
    lines = anomaly.scorable_lines(kept_lines(spark, data_dir))
    cols = ["meal_record_id", "date", "time", "user_id", *anomaly.FEATURES]
    return materialize(lines.select(*cols), "detector-inputs")


def fit_and_score(lines: DataFrame, keep: list[str] | None = None, train: Column | None = None,
                  contamination: float = iforest.CONTAMINATION) -> tuple[dict, DataFrame]:
    """Scaler, forest and threshold fitted on the lines where ``train`` holds (by default all), and every line judged by them.

    Lines are scored once, as the threshold is a quantile of the same scores. The judged lines have the
    columns ``keep`` (by default all), anomaly_score (lower is stranger) and is_anomaly.
    """
    own = lines if train is None else lines.where(train)
    scaler = anomaly.fit_scaler(own, anomaly.FEATURES)
    nodes = materialize(iforest.fit_forest(anomaly.standardize(own, scaler, anomaly.Z_NAMES), anomaly.Z_NAMES, "meal_record_id", seed=SEED), "forest")
    psi = min(iforest.SAMPLE_SIZE, own.count())
    z = anomaly.standardize(lines, scaler, anomaly.Z_NAMES)
    scored = materialize(iforest.score_lines(z, nodes, anomaly.Z_NAMES, keep or lines.columns, psi), "scores")
    own_scores = scored if train is None else scored.where(train)
    threshold = exact_quantiles(own_scores, ["anomaly_score"], [contamination])["anomaly_score", contamination]
    model = {"scaler": scaler, "nodes": nodes, "threshold": threshold, "sample_size": psi, "contamination": contamination}
    return model, _flagged(scored, model)


def fit_detector(train: DataFrame, contamination: float = iforest.CONTAMINATION) -> dict:
    """Scaler, forest and threshold fitted on ``train`` (a table of the six features)."""
    return fit_and_score(train, ["meal_record_id"], contamination=contamination)[0]


def _flagged(scored: DataFrame, model: dict) -> DataFrame:
    threshold = model["threshold"]
    return scored.withColumn("is_anomaly", F.col("anomaly_score") < F.lit(threshold) if threshold is not None else F.lit(False))


def apply_detector(lines: DataFrame, model: dict) -> DataFrame:
    """Scores lines with a fitted detector: anomaly_score (lower is stranger) and is_anomaly."""
    z = anomaly.standardize(lines, model["scaler"], anomaly.Z_NAMES)
    keep = [c for c in lines.columns if c not in anomaly.Z_NAMES]
    return _flagged(iforest.score_lines(z, model["nodes"], anomaly.Z_NAMES, keep, model["sample_size"]), model)


def iforest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node table of a 100-tree forest fitted on all scorable lines."""
    return fit_detector(detector_inputs(spark, data_dir))["nodes"]


def iforest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_score(detector_inputs(spark, data_dir), ["meal_record_id"])[1]


def anomaly_training(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Fits on a seeded 80% of lines, scores all, explains, summarizes and saves model and results."""
    out_root = out_root or shared_path(spark, "models", "anomaly_detection")
    lines = split_global(detector_inputs(spark, data_dir), ["meal_record_id"], TEST_FRACTION, SEED)
    model, judged = fit_and_score(lines, train=F.col("part") == "train")
    scored = materialize(judged.withColumn("explanation", anomaly.explanation_column()), "scored-lines")
    model_store.save_detector(model, f"{out_root}/model")
    anomaly.anomaly_report(scored.withColumn("reasons", anomaly.reasons_column())).write.mode("overwrite").json(f"{out_root}/flagged")
    summary = anomaly.anomaly_summary(scored)
    parts = scored.agg(F.count_if(F.col("part") == "train").alias("train_lines"), F.count_if(F.col("part") == "test").alias("test_lines"))
    return summary.join(parts).withColumn("threshold", F.lit(model["threshold"]))


def anomaly_full_scoring(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Fits on every clean line, scores them all and writes flagged lines with reasons as JSON."""
    out_path = out_path or shared_path(spark, "results", "anomaly_full_scoring")
    _, judged = fit_and_score(detector_inputs(spark, data_dir))
    report = materialize(anomaly.anomaly_report(judged.withColumn("reasons", anomaly.reasons_column())), "flagged-lines")
    report.write.mode("overwrite").json(out_path)
    return report


def permutation_importance(spark: SparkSession, data_dir: str, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Per feature: mean score shift when that feature's values are shuffled across lines.

    Values are permuted inside hash buckets of about ``rows_per_bucket`` lines
    by pairing two seeded orders, so no task ever holds the whole column.
    """
    from pyspark.sql import Window

    import math

    lines = detector_inputs(spark, data_dir)
    model = fit_detector(lines)
    buckets = max(1, math.ceil(lines.count() / rows_per_bucket))
    bucket = F.pmod(F.xxhash64(F.lit(SEED + 7), "meal_record_id"), F.lit(buckets))
    base = apply_detector(lines.select("meal_record_id", *anomaly.FEATURES), model).withColumnRenamed("anomaly_score", "base").withColumn("_bucket", bucket)
    by_id = F.row_number().over(Window.partitionBy("_bucket").orderBy("meal_record_id"))
    ranked = materialize(base.drop("is_anomaly").withColumn("_rn", by_id), "ranked-lines")
    rows = []
    for f in anomaly.FEATURES:
        shuffled = ranked.select(
            "_bucket", F.col(f).alias("_v"),
            F.row_number().over(Window.partitionBy("_bucket").orderBy(F.xxhash64(F.lit(SEED), F.lit(f), "meal_record_id"), "meal_record_id")).alias("_rn"),
        )
        permuted = ranked.drop(f).join(shuffled, ["_bucket", "_rn"]).withColumnRenamed("_v", f).drop("_bucket", "_rn")
        shift = apply_detector(permuted, model).agg(
            F.avg(F.col("anomaly_score") - F.col("base")).alias("mean_shift"),
            F.avg(F.abs(F.col("anomaly_score") - F.col("base"))).alias("mean_abs_shift"),
        ).first()
        rows.append((f, shift["mean_shift"], shift["mean_abs_shift"]))
    return spark.createDataFrame(rows, "feature string, mean_shift double, mean_abs_shift double")


def detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of forest flags against rule-based anomalies, overall and per rule.

    The tables carry no anomaly labels, so a line counts as truly unusual when
    at least one rule-based reason holds; each reason code is also a type.
    """
    _, judged = fit_and_score(detector_inputs(spark, data_dir))
    scored = judged.withColumn("reasons", anomaly.reasons_column())
    scored = materialize(scored.select("meal_record_id", "is_anomaly", "reasons"), "detection")
    overall = scored.select(F.lit("any").alias("anomaly_type"), (F.size("reasons") > 0).alias("truth"), "is_anomaly")
    per_type = scored.select(F.explode("reasons").alias("anomaly_type"), "meal_record_id", "is_anomaly").select(
        "anomaly_type", F.lit(True).alias("truth"), "is_anomaly"
    )
    flagged_total = scored.where("is_anomaly").count()

    def metrics(df: DataFrame, flagged: F.Column) -> DataFrame:
        agg = df.groupBy("anomaly_type").agg(
            F.count_if("truth").alias("true_lines"),
            F.count_if(F.col("truth") & F.col("is_anomaly")).alias("true_positives"),
        ).withColumn("flagged", flagged)
        precision = F.try_divide(F.col("true_positives").cast("double"), F.nullif("flagged", F.lit(0)))
        recall = F.try_divide(F.col("true_positives").cast("double"), F.nullif("true_lines", F.lit(0)))
        return agg.withColumns({"precision": precision, "recall": recall}).withColumn(
            "f1", F.try_divide(2 * F.col("precision") * F.col("recall"), F.nullif(F.col("precision") + F.col("recall"), F.lit(0.0)))
        )

    return metrics(overall, F.lit(flagged_total)).unionByName(metrics(per_type, F.lit(flagged_total)))


# ---------------------------------------------------------------- clustering

def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.user_features(kept_lines(spark, data_dir, numbered=False))


def fitted_clusters(spark: SparkSession, data_dir: str):
    features = materialize(user_features(spark, data_dir), "user-features")
    scaler = cl.fit_feature_scaler(features)
    vectors = cl.standardized_vectors(features, scaler).stored("user-vectors")
    labels, centroids = cl.fit_kmeans(vectors)
    return features, scaler, vectors, materialize(labels, "cluster-labels"), centroids


def kmeans_fit(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Six-cluster labels of every diner with a kept line; saves scaler, feature order and centroids."""
    out_root = out_root or shared_path(spark, "models", "clustering")
    _, scaler, _, labels, centroids = fitted_clusters(spark, data_dir)
    model_store.save_clusters(spark, scaler, centroids, out_root)
    return labels.select("user_id", "cluster")


def kmeans_assign(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Assigns diners to the nearest centroid of a saved model (fitted first when none is given)."""
    if model_root is None:
        model_root = shared_path(spark, "models", "clustering-assign")
        _, scaler, _, _, centroids = fitted_clusters(spark, data_dir)
        model_store.save_clusters(spark, scaler, centroids, model_root)
    scaler, centroids = model_store.load_clusters(spark, model_root)
    vectors = cl.standardized_vectors(user_features(spark, data_dir), scaler)
    return cl.assign(vectors, centroids).select("user_id", "cluster", "distance")


def cluster_training(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Fits, profiles and saves the clustering; returns the assignments."""
    out_root = out_root or shared_path(spark, "models", "clustering-training")
    _, scaler, _, labels, centroids = fitted_clusters(spark, data_dir)
    model_store.save_clusters(spark, scaler, centroids, out_root)
    profile = cl.cluster_profile(kept_lines(spark, data_dir, numbered=False), labels)
    profile.write.mode("overwrite").json(f"{out_root}/profile")
    labels.select("user_id", "cluster").write.mode("overwrite").parquet(f"{out_root}/assignments")
    return labels.select("user_id", "cluster")


def monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clustering features of each diner in each calendar month (``period``, as YYYY-MM) with dated lines."""
    dated = kept_lines(spark, data_dir, numbered=False).where(F.col("date").isNotNull())
    return materialize(cl.user_features(dated.withColumn("period", F.date_format("date", "yyyy-MM")), ["period"]), "monthly-features")


def cluster_history(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Each diner's cluster month by month under one saved clustering (trained first when none is given)."""
    if model_root is None:
        model_root = fresh_path(spark, "clustering")
        cluster_training(spark, data_dir, model_root)
    scaler, centroids = model_store.load_clusters(spark, model_root)
    found = cl.assign(cl.standardized_vectors(monthly_features(spark, data_dir), scaler), centroids)
    earlier = F.lag("cluster").over(Window.partitionBy("user_id").orderBy("month"))
    return found.select("user_id", F.col("period").alias("month"), "cluster").withColumn("previous_cluster", earlier).withColumn(
        "changed", F.col("cluster") != F.col("previous_cluster")
    )


def monthly_clusters(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Diners clustered anew each month, numbered to follow the month before, with the stability of each cluster.

    Saves every month's scaler and centroids under the matched numbers in ``out_root``, by default a new shared folder.
    """
    root = out_root or fresh_path(spark, "monthly-clusters")
    features = monthly_features(spark, data_dir)
    scaler = cl.fit_feature_scaler(features, ["period"])
    model_store.save_table(spark.createDataFrame(scaler, "period string, feature string, mean double, std double"), f"{root}/scaler")
    vectors = cl.standardized_vectors(features, scaler).stored("monthly-vectors")
    centroids = cl.fit_periods(vectors)
    labels = materialize(cl.assign(vectors, centroids).select("period", "user_id", "cluster"), "monthly-labels")
    numbers = cl.match_periods(labels)
    number = {(p, c): n for p, c, n in numbers.itertuples(index=False)}
    rows = [(p, number[p, i], v.tolist()) for p, c in centroids.items() for i, v in enumerate(c)]
    model_store.save_table(spark.createDataFrame(rows, "period string, cluster int, centroid array<double>"), f"{root}/centroids")
    matched = labels.join(F.broadcast(spark.createDataFrame(numbers, "period string, cluster int, number int")), ["period", "cluster"])
    matched = materialize(matched.select("period", "user_id", F.col("number").alias("cluster")), "matched-labels")
    return cl.period_stability(matched).select("user_id", F.col("period").alias("month"), "cluster", "stability")


def cluster_profile(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """What marks each cluster; also written as JSON to ``out_path``, by default a new shared folder."""
    _, _, _, labels, _ = fitted_clusters(spark, data_dir)
    profile = materialize(cl.cluster_profile(kept_lines(spark, data_dir, numbered=False), labels), "cluster-profile")
    profile.write.json(out_path or fresh_path(spark, "cluster-profile-json"))
    return profile


def cluster_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, vectors, labels, _ = fitted_clusters(spark, data_dir)
    return cl.cluster_quality(vectors.dense(), labels, tables.diners(spark, data_dir).select("user_id", "profile"))


def label_meals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept line with its diner's cluster (NULL when the diner has none)."""
    _, _, _, labels, _ = fitted_clusters(spark, data_dir)
    kept = kept_lines(spark, data_dir).select("meal_record_id", "user_id")
    return kept.join(labels.select("user_id", "cluster"), "user_id", "left").select(
        "meal_record_id", "user_id", "cluster"
    )


def model_store_round_trip(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Saves the detector, the clustering, ratings and similarities, restores them and compares."""
    from platewise.operators import recommend as rec
    from platewise.plans.recommend_jobs import quantity_ratings

    out_root = out_root or shared_path(spark, "models", "store")
    detector = fit_detector(detector_inputs(spark, data_dir))
    model_store.save_detector(detector, f"{out_root}/anomaly_detection")
    back = model_store.load_detector(spark, f"{out_root}/anomaly_detection")
    _, scaler, _, _, centroids = fitted_clusters(spark, data_dir)
    model_store.save_clusters(spark, scaler, centroids, f"{out_root}/clustering")
    scaler_back, centroids_back = model_store.load_clusters(spark, f"{out_root}/clustering")
    ratings = quantity_ratings(spark, data_dir)
    similarity = rec.user_similarity(ratings)
    model_store.save_table(ratings, f"{out_root}/ratings", {"scale": [1, 5]})
    model_store.save_table(similarity, f"{out_root}/user_similarity", {"measure": "cosine"})

    def frame(rows, schema):
        return spark.createDataFrame(rows, schema)

    saved = {
        "forest_nodes": detector["nodes"],
        "detector_scaler": frame([(f, m, s) for f, (m, s) in detector["scaler"].items()], "feature string, mean double, std double"),
        "cluster_scaler": spark.createDataFrame(scaler),
        "centroids": frame([(i, c) for i, c in enumerate(centroids)], "cluster int, centroid array<double>"),
        "ratings": ratings,
        "user_similarity": similarity,
    }
    restored = {
        "forest_nodes": back["nodes"],
        "detector_scaler": frame([(f, m, s) for f, (m, s) in back["scaler"].items()], "feature string, mean double, std double"),
        "cluster_scaler": spark.createDataFrame(scaler_back),
        "centroids": frame([(i, c) for i, c in enumerate(centroids_back)], "cluster int, centroid array<double>"),
        "ratings": model_store.load_table(spark, f"{out_root}/ratings")[0],
        "user_similarity": model_store.load_table(spark, f"{out_root}/user_similarity")[0],
    }
    return model_store.round_trip_report(spark, saved, restored)
