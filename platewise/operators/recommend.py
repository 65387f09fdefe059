"""Collaborative and content-based recommenders over rating tables.

Collaborative filters rate food types (``item``); the content model rates
catalog foods. Every diner is scored in one plan; nothing loops on the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.columns import safe_ratio
from platewise.functions.workers import ship_by_value
from platewise.operators import similarity as sim
from platewise.operators.nearest import nearest_by_cosine
from platewise.operators.ratings import top_k
from platewise.session import materialize

TOP_K = 5

ship_by_value(__name__)


def item_list(ratings: DataFrame) -> list:
    """Distinct items, sorted: bounded by the catalog's type (or food) count."""
    return [r[0] for r in ratings.select("item").distinct().orderBy("item").collect()]


def user_vectors(ratings: DataFrame, items: list) -> DataFrame:
    return sim.dense_vectors(ratings, "user_id", "item", "rating", items)


def user_similarity(ratings: DataFrame) -> DataFrame:
    """Plain cosine between zero-filled diner vectors, for pairs sharing an item."""
    vectors = user_vectors(ratings, item_list(ratings))
    return sim.cosine_pairs(vectors, "user_id", "user_a", "user_b", positive_only=True)


def _candidates(ratings: DataFrame, items: list) -> DataFrame:
    """(user_id, item) for every item a diner has not rated; bounded by users x items."""
    users = ratings.select("user_id").distinct()
    every = users.select("user_id", F.explode(F.array(*[F.lit(i) for i in items])).alias("item"))
    return every.join(ratings.select("user_id", "item"), ["user_id", "item"], "left_anti")


def user_cf(ratings: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-k unrated items per diner, scored by the k most similar diners.

    score(i) = sum over neighbours of sim * rating (0 when unrated) / neighbour count.
    """
    items = item_list(ratings)
    neighbours = materialize(nearest_by_cosine(user_vectors(ratings, items), "user_id", k), "neighbours")
    sizes = neighbours.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_neigh"))
    votes = neighbours.join(
        ratings.select(F.col("user_id").alias("neighbour"), "item", "rating"), "neighbour"
    ).groupBy("user_id", "item").agg(F.sum(F.col("similarity") * F.col("rating")).alias("s"))
    cands = _candidates(ratings, items).join(votes, ["user_id", "item"], "left").join(sizes, "user_id", "left")
    scored = cands.select(
        "user_id", "item", F.coalesce(safe_ratio(F.coalesce("s", F.lit(0.0)), "n_neigh"), F.lit(0.0)).alias("score")
    )
    return top_k(scored, ["user_id"], [F.round("score", sim.RANK_DECIMALS).desc(), F.col("item").asc()], k).select(
        "user_id", "item", "score", F.col("rank").cast("int")
    )


def item_similarity(ratings: DataFrame) -> DataFrame:
    """Cosine between item columns for every pair of distinct items (0 with no shared diner).

    Pairs are formed per diner (at most items^2 per diner) and summed with a
    map-side partial aggregate.
    """
    items = item_list(ratings)
    r = ratings.select("user_id", "item", "rating")
    pairs = r.alias("a").join(r.alias("b"), "user_id").where(F.col("a.item") < F.col("b.item"))
    dots = pairs.groupBy(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b")).agg(
        F.sum(F.col("a.rating") * F.col("b.rating")).alias("dot")
    )
    norms = r.groupBy("item").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"))
    spark = ratings.sparkSession
    all_pairs = spark.createDataFrame(
        [(a, b) for i, a in enumerate(items) for b in items[i + 1:]], "item_a string, item_b string"
    )
    na = norms.select(F.col("item").alias("item_a"), F.col("norm").alias("na"))
    nb = norms.select(F.col("item").alias("item_b"), F.col("norm").alias("nb"))
    out = all_pairs.join(dots, ["item_a", "item_b"], "left").join(F.broadcast(na), "item_a").join(F.broadcast(nb), "item_b")
    return out.select(
        "item_a", "item_b", F.coalesce(safe_ratio(F.coalesce("dot", F.lit(0.0)), F.col("na") * F.col("nb")), F.lit(0.0)).alias("similarity")
    )


def item_cf(ratings: DataFrame, item_sim: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-k unrated items per diner: sum(sim * rating) / sum(|sim|) over the diner's rated items."""
    both = item_sim.select("item_a", "item_b", "similarity").unionByName(
        item_sim.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "similarity")
    )
    small = both
    votes = ratings.select("user_id", F.col("item").alias("item_b"), "rating").join(small, "item_b").groupBy(
        "user_id", F.col("item_a").alias("item")
    ).agg(
        F.sum(F.col("similarity") * F.col("rating")).alias("num"), F.sum(F.abs("similarity")).alias("den")
    )
    cands = _candidates(ratings, item_list(ratings)).join(votes, ["user_id", "item"], "left")
    den = F.when(F.coalesce("den", F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col("den"))
    scored = cands.select("user_id", "item", (F.coalesce("num", F.lit(0.0)) / den).alias("score"))
    return top_k(scored, ["user_id"], [F.round("score", sim.RANK_DECIMALS).desc(), F.col("item").asc()], k).select(
        "user_id", "item", "score", F.col("rank").cast("int")
    )


def hybrid_cf(user_list: DataFrame, item_list_: DataFrame, alpha: float = 0.5, k: int = TOP_K) -> DataFrame:
    """Blend of two top-k lists; a score missing from one list counts 0."""
    u = user_list.select("user_id", "item", F.col("score").alias("su"))
    i = item_list_.select("user_id", "item", F.col("score").alias("si"))
    both = u.join(i, ["user_id", "item"], "full")
    score = F.lit(alpha) * F.coalesce("su", F.lit(0.0)) + F.lit(1 - alpha) * F.coalesce("si", F.lit(0.0))
    return top_k(both.select("user_id", "item", score.alias("score")), ["user_id"],
                 [F.round("score", sim.RANK_DECIMALS).desc(), F.col("item").asc()], k).select("user_id", "item", "score", F.col("rank").cast("int"))


def centered_cf(ratings: DataFrame, k: int = TOP_K) -> DataFrame:
    """Mean-centred neighbourhood predictions for unrated (diner, item) pairs."""
    items = item_list(ratings)
    vecs = sim.dense_vectors(ratings, "user_id", "item", "rating", items)
    masks = sim.dense_vectors(ratings.withColumn("one", F.lit(1.0)), "user_id", "item", "one", items).withColumnRenamed("vec", "mask")
    means = ratings.groupBy("user_id").agg(F.avg("rating").alias("mean"))
    table = vecs.join(masks, "user_id").join(means, "user_id")
    terms = sim.centered_neighbour_terms(table, "user_id", k)
    best = top_k(terms, ["user_id", "item_idx"], [F.round("similarity", sim.RANK_DECIMALS).desc(), F.col("neighbour").asc()], k)
    agg = best.groupBy("user_id", "item_idx").agg(
        F.sum(F.col("similarity") * F.col("deviation")).alias("num"),
        F.sum(F.abs("similarity")).alias("den"),
        F.count(F.lit(1)).cast("int").alias("neighbours"),
    ).where(F.col("den") != 0)
    names = F.array(*[F.lit(i) for i in items])
    return agg.join(means, "user_id").select(
        "user_id", F.element_at(names, F.col("item_idx") + 1).alias("item"),
        (F.col("mean") + F.col("num") / F.col("den")).alias("prediction"), "neighbours",
    )


# ---------------------------------------------------------------- content model

def food_vectors(features: DataFrame, nutrients: list[str]) -> DataFrame:
    """(food_id, vector): z-scored nutrients, then a one-hot of the sorted types."""
    from platewise.operators.anomaly import fit_scaler, scale_column

    scaler = fit_scaler(features, nutrients)
    types = [r[0] for r in features.where(F.col("food_type").isNotNull()).select("food_type").distinct().orderBy("food_type").collect()]
    zs = [scale_column(n, *scaler[n]) for n in nutrients]
    onehot = [F.when(F.col("food_type") == F.lit(t), F.lit(1.0)).otherwise(F.lit(0.0)) for t in types]
    return features.select("food_id", F.array(*zs, *onehot).alias("vector"))


def food_similarity(vectors: DataFrame) -> DataFrame:
    v = vectors.select(F.col("food_id"), F.col("vector").alias("vec"))
    return sim.cosine_pairs(v, "food_id", "food_a", "food_b", positive_only=False)


def user_profiles(ratings: DataFrame, vectors: DataFrame) -> DataFrame:
    """Rating-weighted mean of each diner's known food vectors."""
    known = ratings.select("user_id", "food_id", "rating").join(vectors, "food_id")
    long = known.select("user_id", "rating", F.posexplode("vector").alias("pos", "x"))
    sums = long.groupBy("user_id", "pos").agg(
        F.sum(F.col("rating") * F.col("x")).alias("s"), F.sum("rating").alias("w")
    )
    per_user = sums.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("pos", (F.col("s") / F.col("w")).alias("v")))).alias("e"))
    return per_user.select("user_id", F.transform("e", lambda x: x["v"]).alias("profile"))


# Catalogs up to this many foods are shipped whole to every task when scoring diners.
MAX_BROADCAST_FOODS = 200_000
# Scores of diners and foods that a task holds at a time.
SCORES_AT_ONCE = 1 << 20


def content_recommendations(profiles: DataFrame, vectors: DataFrame, eaten: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-k uneaten catalog foods per diner by cosine of profile and food vector.

    A catalog within ``MAX_BROADCAST_FOODS`` rows (checked) is shipped to
    every task and diners are scored in Arrow batches with one matrix product
    per batch, linear in diners. A larger catalog is scored block pair by
    block pair (diner blocks x food blocks) with a top-k per pair.
    """
    seen = eaten.groupBy("user_id").agg(F.collect_set("food_id").alias("seen"))
    rows = profiles.join(seen, "user_id", "left")
    if vectors.limit(MAX_BROADCAST_FOODS + 1).count() > MAX_BROADCAST_FOODS:
        return _content_blocked(rows, vectors, k)
    cat = vectors.select("food_id", "vector").orderBy("food_id").collect()
    ids = np.array([r["food_id"] for r in cat], dtype=np.int64)
    mat = np.array([r["vector"] for r in cat], dtype=float) if cat else np.zeros((0, 0))
    norms = np.linalg.norm(mat, axis=1) if mat.size else np.zeros(0)
    spark = profiles.sparkSession
    shared = spark.sparkContext.broadcast((ids, mat, norms))

    def score(batches):
        ids_, mat_, norms_ = shared.value
        some = max(1, SCORES_AT_ONCE // max(len(ids_), 1))
        for pdf in batches:
            for a in range(0, len(pdf), some):
                yield _top_foods(pdf.iloc[a : a + some], ids_, mat_, norms_, k)

    return rows.mapInPandas(score, CONTENT_SCHEMA)


CONTENT_SCHEMA = "user_id long, rank int, food_id long, similarity double"


def _top_foods(pdf: pd.DataFrame, ids_: np.ndarray, mat_: np.ndarray, norms_: np.ndarray, k: int):
    """Top-k foods of each diner row among ``ids_`` by cosine, uneaten only, ties to the smaller id."""
    out_u, out_r, out_f, out_s = [], [], [], []
    if len(pdf) and len(ids_):
        p = np.vstack(pdf["profile"].to_numpy()).astype(float)
        pn = np.linalg.norm(p, axis=1)
        dots = p @ mat_.T
        den = pn[:, None] * norms_[None, :]
        with np.errstate(invalid="ignore", divide="ignore"):
            cos = np.where(den > 0, dots / np.where(den > 0, den, 1.0), np.nan)
        for r, (uid, seen_ids) in enumerate(zip(pdf["user_id"], pdf["seen"])):
            s = cos[r].copy()
            if seen_ids is not None and len(seen_ids):
                s[np.isin(ids_, np.asarray(seen_ids, dtype=np.int64))] = np.nan
            ok = ~np.isnan(s)
            if not ok.any():
                continue
            cand = np.where(ok)[0]
            order = cand[np.lexsort((ids_[cand], -np.round(s[cand], 12)))][:k]
            for rank, c in enumerate(order, start=1):
                out_u.append(uid); out_r.append(rank); out_f.append(ids_[c]); out_s.append(s[c])
    return pd.DataFrame({"user_id": np.array(out_u, dtype=np.int64), "rank": np.array(out_r, dtype=np.int32),
                         "food_id": np.array(out_f, dtype=np.int64), "similarity": np.array(out_s, dtype=float)})


def _content_blocked(rows: DataFrame, vectors: DataFrame, k: int, block_rows: int | None = None) -> DataFrame:
    """Content top-k over diner blocks x food blocks; each group holds one block of each."""
    import math

    size = block_rows or sim.BLOCK_ROWS
    users = rows.select(F.lit(0).alias("side"), F.col("user_id").alias("id"), F.col("profile").alias("vec"),
                        F.coalesce("seen", F.array().cast("array<bigint>")).alias("seen"))
    foods = vectors.select(F.lit(1).alias("side"), F.col("food_id").cast("bigint").alias("id"), F.col("vector").alias("vec"),
                           F.array().cast("array<bigint>").alias("seen"))
    bl = max(1, math.ceil(users.count() / size))
    br = max(1, math.ceil(foods.count() / size))
    left = users.withColumn("_lb", F.pmod(F.xxhash64("id"), F.lit(bl))).withColumn("_rb", F.explode(F.sequence(F.lit(0), F.lit(br - 1))))
    right = foods.withColumn("_rb", F.pmod(F.xxhash64("id"), F.lit(br))).withColumn("_lb", F.explode(F.sequence(F.lit(0), F.lit(bl - 1))))

    def pair(pdf: pd.DataFrame) -> pd.DataFrame:
        u = pdf[pdf["side"] == 0]
        f = pdf[pdf["side"] == 1].sort_values("id")
        ids_ = f["id"].to_numpy(np.int64)
        mat_ = np.vstack(f["vec"].to_numpy()).astype(float) if len(f) else np.zeros((0, 0))
        norms_ = np.linalg.norm(mat_, axis=1) if mat_.size else np.zeros(0)
        batch = pd.DataFrame({"user_id": u["id"].to_numpy(np.int64), "profile": u["vec"].to_numpy(), "seen": u["seen"].to_numpy()})
        return _top_foods(batch, ids_, mat_, norms_, k)

    cands = left.unionByName(right).groupBy("_lb", "_rb").applyInPandas(pair, CONTENT_SCHEMA)
    best = top_k(cands.drop("rank"), ["user_id"], [F.round("similarity", sim.RANK_DECIMALS).desc(), F.col("food_id").asc()], k)
    return best.select("user_id", F.col("rank").cast("int"), "food_id", "similarity")


def cosine_column(a: str, b: str) -> F.Column:
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    na = F.sqrt(F.aggregate(F.transform(a, lambda x: x * x), F.lit(0.0), lambda acc, x: acc + x))
    nb = F.sqrt(F.aggregate(F.transform(b, lambda x: x * x), F.lit(0.0), lambda acc, x: acc + x))
    return safe_ratio(dot, na * nb)
