"""Recommendation jobs: ratings, splits, collaborative filters and the content model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import aggregates as agg
from platewise.operators import catalog as cat
from platewise.operators import ratings as rt
from platewise.operators import recommend as rec
from platewise.plans import model_store
from platewise.plans.meal_tables import kept_lines
from platewise.session import fresh_path, materialize
from platewise.sources import tables

SEED = 42
TEST_FRACTION = 0.2


def quantity_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = kept_lines(spark, data_dir, numbered=False)
    typed = agg.attach_type_by_id(kept.select("user_id", "food_id", "quantity"), tables.food_catalog(spark, data_dir))
    return rt.quantity_ratings(typed)


def stored_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quantity ratings, computed once for jobs that read them several times."""
    return materialize(quantity_ratings(spark, data_dir), "ratings")


def frequency_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.frequency_ratings(kept_lines(spark, data_dir, numbered=False))


def balance_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.balance_ratings(kept_lines(spark, data_dir, numbered=False))


def split_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.split_global(quantity_ratings(spark, data_dir), ["user_id", "item"], TEST_FRACTION, SEED)


def split_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.split_per_user(frequency_ratings(spark, data_dir), "food_id", TEST_FRACTION, SEED)


def holdout_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    all_rows = stored_ratings(spark, data_dir)
    train = rt.split_global(all_rows, ["user_id", "item"], TEST_FRACTION, SEED).where("part = 'train'").drop("part")
    return rt.holdout_complement(all_rows, train)


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = stored_ratings(spark, data_dir)
    return rt.rating_matrix(ratings, rec.item_list(ratings))


def catalog_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog_ids = tables.food_catalog(spark, data_dir).select("food_id").distinct()
    rated = frequency_ratings(spark, data_dir).select("food_id").distinct()
    both = catalog_ids.intersect(rated)
    counts = [d.agg(F.count(F.lit(1)).alias(n)) for d, n in ((catalog_ids, "catalog_foods"), (rated, "rated_foods"), (both, "both"))]
    c, r, b = (x.first()[0] for x in counts)
    return spark.createDataFrame([(c, r, b)], "catalog_foods bigint, rated_foods bigint, both bigint")


def _saved_similarity(similarity: DataFrame, path: str) -> DataFrame:
    model_store.save_table(similarity, path, {"measure": "cosine"})
    return model_store.load_table(similarity.sparkSession, path)[0]


def user_similarity(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Cosine of each pair of diners, saved as a model table in ``model_path`` (by default a new shared folder)."""
    return _saved_similarity(rec.user_similarity(stored_ratings(spark, data_dir)), model_path or fresh_path(spark, "user-similarity"))


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.item_similarity(stored_ratings(spark, data_dir))


def user_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.user_cf(stored_ratings(spark, data_dir))


def item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = stored_ratings(spark, data_dir)
    return rec.item_cf(ratings, rec.item_similarity(ratings))


def hybrid_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = stored_ratings(spark, data_dir)
    return rec.hybrid_cf(rec.user_cf(ratings), rec.item_cf(ratings, rec.item_similarity(ratings)))


def centered_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.centered_cf(stored_ratings(spark, data_dir))


def food_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.food_vectors(cat.food_features(tables.food_catalog(spark, data_dir)), cat.FEATURE_NUTRIENTS)


def food_similarity(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Cosine of each pair of foods, saved as a model table in ``model_path`` (by default a new shared folder)."""
    return _saved_similarity(rec.food_similarity(food_vectors(spark, data_dir)), model_path or fresh_path(spark, "food-similarity"))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.user_profiles(frequency_ratings(spark, data_dir), food_vectors(spark, data_dir))


def content_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = frequency_ratings(spark, data_dir)
    vectors = food_vectors(spark, data_dir)
    profiles = rec.user_profiles(ratings, vectors)
    recs = rec.content_recommendations(profiles, vectors, ratings.select("user_id", "food_id"))
    names = tables.food_catalog(spark, data_dir).select(F.col("food_id").cast("bigint").alias("food_id"), "food_name", "food_type")
    return recs.join(names, "food_id", "left").select("user_id", "rank", "food_id", "similarity", "food_name", "food_type")
