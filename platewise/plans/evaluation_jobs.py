"""Evaluation of the recommenders: held-out errors, ranking quality, reports and grid search."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.operators import ratings as rt
from platewise.operators import recommend as rec
from platewise.operators import similarity as sim
from platewise.operators.nearest import nearest_by_cosine
from platewise.plans import recommend_jobs as rj
from platewise.session import materialize, shared_path
from platewise.sources import tables

SEED = 42
TOP_K = 5
# Grid of the collaborative filters: neighbour counts, blend weights, similarity floors.
GRID_K = [3, 5, 10]
GRID_ALPHA = [0.3, 0.5, 0.7]
GRID_FLOOR = [0.0, 0.1]
FOLDS = 5


def approx_user_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = rj.quantity_ratings(spark, data_dir)
    vectors = materialize(rec.user_vectors(ratings, rec.item_list(ratings)), "user-vectors")
    out = sim.approx_neighbours(vectors, "user_id", TOP_K)
    return out.select("user_id", "neighbour", "similarity", F.col("rank").cast("int"))


def _split_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(rt.split_global(rj.quantity_ratings(spark, data_dir), ["user_id", "item"], 0.2, SEED), "cf-split")


def _list_errors(name: str, lists: DataFrame, test: DataFrame, n_items: int) -> DataFrame:
    matched = lists.join(test.select("user_id", "item", "rating"), ["user_id", "item"])
    errors = matched.agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(F.abs(F.col("score") - F.col("rating"))).alias("mae"),
        F.sqrt(F.avg((F.col("score") - F.col("rating")) ** 2)).alias("rmse"),
    )
    coverage = lists.agg((F.lit(100.0) * F.count_distinct("item") / F.lit(max(n_items, 1))).alias("coverage_pct"),
                         F.count_distinct("user_id").alias("users_with_lists"))
    return errors.join(coverage).select(F.lit(name).alias("model"), "matches", "mae", "rmse", "coverage_pct", "users_with_lists")


def cf_lists(train: DataFrame) -> dict[str, DataFrame]:
    user = materialize(rec.user_cf(train), "user-cf")
    item = materialize(rec.item_cf(train, rec.item_similarity(train)), "item-cf")
    return {"user_cf": user, "item_cf": item, "hybrid_cf": rec.hybrid_cf(user, item)}


def cf_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and match count over held-out pairs found in each diner's top five, and coverage."""
    split = _split_quantity(spark, data_dir)
    train = split.where("part = 'train'").drop("part")
    test = split.where("part = 'test'")
    n_items = split.select("item").distinct().count()
    out = None
    for name, lists in cf_lists(train).items():
        part = _list_errors(name, lists, test, n_items)
        out = part if out is None else out.unionByName(part)
    return out


def _content_split(spark: SparkSession, data_dir: str):
    split = materialize(rt.split_per_user(rj.frequency_ratings(spark, data_dir), "food_id", 0.2, SEED), "content-split")
    vectors = materialize(rj.food_vectors(spark, data_dir), "food-vectors")
    train = split.where("part = 'train'")
    profiles = materialize(rec.user_profiles(train, vectors), "profiles")
    return split, vectors, train, profiles


def content_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicting 5 x cosine(profile, food) on the per-diner holdout: MAE, RMSE and coverage."""
    split, vectors, train, profiles = _content_split(spark, data_dir)
    test = split.where("part = 'test'")
    scored = test.join(profiles, "user_id").join(vectors, "food_id").withColumn(
        "pred", F.lit(5.0) * rec.cosine_column("profile", "vector")
    ).where(F.col("pred").isNotNull())
    errors = scored.agg(
        F.count(F.lit(1)).alias("scored_pairs"),
        F.avg(F.abs(F.col("pred") - F.col("rating"))).alias("mae"),
        F.sqrt(F.avg((F.col("pred") - F.col("rating")) ** 2)).alias("rmse"),
    )
    n_test = test.count()
    lists = rec.content_recommendations(profiles, vectors, train.select("user_id", "food_id"))
    n_foods = vectors.count()
    top_cov = lists.agg((F.lit(100.0) * F.count_distinct("food_id") / F.lit(max(n_foods, 1))).alias("top_n_coverage_pct"))
    return errors.join(top_cov).select(
        "scored_pairs", F.lit(n_test).cast("bigint").alias("test_pairs"), "mae", "rmse",
        (F.lit(100.0) * F.col("scored_pairs") / F.lit(max(n_test, 1))).alias("coverage_pct"), "top_n_coverage_pct",
    )


def _ranking(name: str, lists: DataFrame, truth: DataFrame, item: str, types: DataFrame | None, popular: DataFrame, k: int) -> DataFrame:
    """Per-diner precision, recall, NDCG and average precision at k, averaged, plus diversity and tail share."""
    hits = lists.join(truth.select("user_id", item).withColumn("hit", F.lit(1)), ["user_id", item], "left").fillna(0, ["hit"])
    w = Window.partitionBy("user_id").orderBy("rank")
    hits = hits.withColumn("cum_hits", F.sum("hit").over(w))
    n_true = truth.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_true"))
    per_user = hits.groupBy("user_id").agg(
        F.sum("hit").alias("h"),
        F.sum(F.when(F.col("hit") == 1, 1.0 / F.log2(F.col("rank") + 1.0)).otherwise(0.0)).alias("dcg"),
        F.sum(F.when(F.col("hit") == 1, F.col("cum_hits") / F.col("rank")).otherwise(0.0)).alias("ap_sum"),
        F.count(F.lit(1)).alias("listed"),
    ).join(n_true, "user_id")
    idcg = F.aggregate(F.sequence(F.lit(1), F.least(F.lit(k), F.col("n_true"))), F.lit(0.0), lambda acc, r: acc + 1.0 / F.log2(r + 1.0))
    per_user = per_user.select(
        "user_id", (F.col("h") / F.lit(float(k))).alias("precision"), (F.col("h") / F.col("n_true")).alias("recall"),
        (F.col("dcg") / idcg).alias("ndcg"), (F.col("ap_sum") / F.least(F.lit(k), F.col("n_true"))).alias("ap"),
    )
    quality = per_user.agg(
        F.count(F.lit(1)).alias("users"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("ndcg").alias("ndcg"), F.avg("ap").alias("map"),
    )
    if types is not None:
        typed = lists.join(types, item, "left")
        diversity = typed.groupBy("user_id").agg((F.count_distinct("food_type") / F.count(F.lit(1))).alias("d")).agg(F.avg("d").alias("type_diversity"))
    else:
        diversity = lists.sparkSession.range(1).select(F.lit(None).cast("double").alias("type_diversity"))
    tail = lists.join(popular.withColumn("popular", F.lit(1)), item, "left").agg(
        (F.count_if(F.col("popular").isNull()) / F.count(F.lit(1))).alias("tail_coverage")
    )
    return quality.join(diversity).join(tail).select(F.lit(name).alias("model"), "*")


def _popular_head(counts: DataFrame, item: str, share: float = 0.2) -> DataFrame:
    """Items in the most popular ``share`` of the item list by line count."""
    n = counts.count()
    head = max(1, math.ceil(n * share))
    return counts.orderBy(F.col("lines").desc(), F.col(item).asc()).limit(head).select(item)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, NDCG, MAP, type diversity and tail coverage of top-5 lists on held-out consumption."""
    split, vectors, train, profiles = _content_split(spark, data_dir)
    test = split.where("part = 'test'")
    lists = rec.content_recommendations(profiles, vectors, train.select("user_id", "food_id"))
    catalog = tables.food_catalog(spark, data_dir).select(F.col("food_id").cast("bigint").alias("food_id"), "food_type")
    popular = _popular_head(split.groupBy("food_id").agg(F.sum("lines").alias("lines")), "food_id")
    content = _ranking("content", lists, test, "food_id", catalog, popular, TOP_K)
    cf_split = _split_quantity(spark, data_dir)
    cf_train = cf_split.where("part = 'train'").drop("part")
    hybrid = cf_lists(cf_train)["hybrid_cf"]
    cf_popular = _popular_head(cf_split.groupBy("item").agg(F.count(F.lit(1)).alias("lines")), "item")
    cf = _ranking("hybrid_cf", hybrid, cf_split.where("part = 'test'"), "item", None, cf_popular, TOP_K)
    return content.unionByName(cf)


def recommendation_report(spark: SparkSession, data_dir: str, stamp: str = "20250615_000000",
                          out_root: str | None = None) -> DataFrame:
    """(section, name, value) rows: data counts and per-model metrics; lists written as time-stamped JSON."""
    out_root = out_root or shared_path(spark, "results", "recommendations")
    q = rj.quantity_ratings(spark, data_dir)
    f = rj.frequency_ratings(spark, data_dir)
    counts = [
        ("counts", "cf_users", q.select("user_id").distinct().count()),
        ("counts", "cf_items", q.select("item").distinct().count()),
        ("counts", "cf_interactions", q.count()),
        ("counts", "content_users", f.select("user_id").distinct().count()),
        ("counts", "content_items", f.select("food_id").distinct().count()),
        ("counts", "content_interactions", f.count()),
    ]
    rows = [(s, n, float(v)) for s, n, v in counts]
    for r in cf_metrics(spark, data_dir).collect():
        rows += [(r["model"], m, None if r[m] is None else float(r[m])) for m in ("matches", "mae", "rmse", "coverage_pct")]
    for r in content_metrics(spark, data_dir).collect():
        rows += [("content", m, None if r[m] is None else float(r[m])) for m in ("scored_pairs", "mae", "rmse", "coverage_pct", "top_n_coverage_pct")]
    lists = rec.hybrid_cf(rec.user_cf(q, k=10), rec.item_cf(q, rec.item_similarity(q), k=10), k=10)
    nested = lists.groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "item", "score"))),
                    lambda e: F.struct(e["item"].alias("item"), e["score"].alias("score"))).alias("recommendations")
    )
    nested.write.mode("overwrite").json(f"{out_root}/cf_recommendations_{stamp}")
    return spark.createDataFrame(rows, "section string, name string, value double")


def cf_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold RMSE of user, item and blended predictions over neighbour counts, blends and floors."""
    ratings = materialize(
        rj.quantity_ratings(spark, data_dir).withColumn("fold", F.pmod(F.xxhash64(F.lit(SEED), "user_id", "item"), F.lit(FOLDS)).cast("int")),
        "cf-folds",
    )
    items = rec.item_list(ratings)
    grid = [(k, floor) for k in GRID_K for floor in GRID_FLOOR]
    floors = F.explode(F.array(*[F.lit(fl) for fl in GRID_FLOOR]))
    alphas = F.explode(F.array(*[F.lit(a) for a in GRID_ALPHA]))
    results = None
    for fold in range(FOLDS):
        train = ratings.where(F.col("fold") != fold).drop("fold")
        held = ratings.where(F.col("fold") == fold).select("user_id", "item", F.col("rating").alias("truth"))
        neigh = materialize(nearest_by_cosine(rec.user_vectors(train, items), "user_id", max(GRID_K)), f"grid-neighbours-{fold}")
        neigh = neigh.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(
            F.round("similarity", sim.RANK_DECIMALS).desc(), "neighbour")))
        chosen = [(F.col("rank") <= k) & (F.col("similarity") >= floor) for k, floor in grid]
        sizes = neigh.groupBy("user_id").agg(F.array(*[F.count_if(c) for c in chosen]).alias("n"))
        vote = F.col("similarity") * F.col("rating")
        votes = neigh.join(train.select(F.col("user_id").alias("neighbour"), "item", "rating"), "neighbour").groupBy(
            "user_id", "item").agg(F.array(*[F.sum(F.when(c, vote)) for c in chosen]).alias("s"))
        mean = [F.coalesce(F.try_divide(F.coalesce(F.col("s")[i], F.lit(0.0)), F.nullif(F.col("n")[i], F.lit(0))), F.lit(0.0)) for i in range(len(grid))]
        preds = F.inline(F.array(*[F.struct(F.lit(k).alias("k"), F.lit(fl).alias("floor"), m.alias("user_pred")) for (k, fl), m in zip(grid, mean)]))
        user_pred = held.join(votes, ["user_id", "item"], "left").join(sizes, "user_id", "left").select("user_id", "item", "truth", preds)
        isim = rec.item_similarity(train)
        both = isim.select("item_a", "item_b", "similarity").unionByName(
            isim.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "similarity"))
        item_votes = held.select("user_id", F.col("item").alias("item_a")).join(F.broadcast(both), "item_a").join(
            train.select("user_id", F.col("item").alias("item_b"), "rating"), ["user_id", "item_b"]).select("*", floors.alias("floor")).where(
            F.col("similarity") >= F.col("floor")).groupBy("user_id", "item_a", "floor").agg(
            F.sum(F.col("similarity") * F.col("rating")).alias("num"), F.sum(F.abs("similarity")).alias("den"))
        item_pred = item_votes.select("user_id", F.col("item_a").alias("item"), "floor",
                                      (F.col("num") / F.when(F.col("den") == 0, 1.0).otherwise(F.col("den"))).alias("item_pred"))
        fold_rows = user_pred.join(item_pred, ["user_id", "item", "floor"], "left").withColumn(
            "item_pred", F.coalesce("item_pred", F.lit(0.0))).select("*", alphas.alias("alpha")).withColumn(
            "hybrid_pred", F.col("alpha") * F.col("user_pred") + (1 - F.col("alpha")) * F.col("item_pred"))
        errs = fold_rows.groupBy("k", "alpha", "floor").agg(
            F.avg((F.col("user_pred") - F.col("truth")) ** 2).alias("mse_user"),
            F.avg((F.col("item_pred") - F.col("truth")) ** 2).alias("mse_item"),
            F.avg((F.col("hybrid_pred") - F.col("truth")) ** 2).alias("mse_hybrid"),
        ).withColumn("fold", F.lit(fold))
        results = materialize(errs, f"grid-fold-{fold}") if results is None else results.unionByName(materialize(errs, f"grid-fold-{fold}"))
    return results.groupBy("k", "alpha", "floor").agg(
        F.avg(F.sqrt("mse_user")).alias("rmse_user"), F.avg(F.sqrt("mse_item")).alias("rmse_item"),
        F.avg(F.sqrt("mse_hybrid")).alias("rmse_hybrid"), F.count(F.lit(1)).alias("folds"),
    )


def cf_training(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Trains user, item and hybrid filters on the seeded split, evaluates them, saves models and lists."""
    from platewise.plans import model_store

    out_root = out_root or shared_path(spark, "models", "collaborative_filtering")
    split = _split_quantity(spark, data_dir)
    train = split.where("part = 'train'").drop("part")
    test = split.where("part = 'test'")
    n_items = split.select("item").distinct().count()
    model_store.save_table(train, f"{out_root}/ratings", {"seed": SEED, "test_fraction": 0.2})
    model_store.save_table(rec.user_similarity(train), f"{out_root}/user_similarity", {"measure": "cosine"})
    model_store.save_table(rec.item_similarity(train), f"{out_root}/item_similarity", {"measure": "cosine"})
    metrics = None
    for name, lists in cf_lists(train).items():
        lists.write.mode("overwrite").parquet(f"{out_root}/lists/{name}")
        part = _list_errors(name, lists, test, n_items)
        metrics = part if metrics is None else metrics.unionByName(part)
    return metrics


def content_training(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Fits the content model on the per-diner split, evaluates it, saves vectors, similarities and lists."""
    from platewise.plans import model_store

    out_root = out_root or shared_path(spark, "models", "content_based")
    split, vectors, train, profiles = _content_split(spark, data_dir)
    model_store.save_table(vectors, f"{out_root}/food_vectors")
    model_store.save_table(rec.food_similarity(vectors), f"{out_root}/food_similarity", {"measure": "cosine"})
    model_store.save_table(profiles, f"{out_root}/profiles")
    lists = rec.content_recommendations(profiles, vectors, train.select("user_id", "food_id"))
    lists.write.mode("overwrite").parquet(f"{out_root}/lists")
    return content_metrics(spark, data_dir)
