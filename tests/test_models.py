"""Blocked similarity kernels, quantiles, splits and models against brute force."""

import itertools
import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from platewise.functions.stats import exact_quantiles
from platewise.operators import ratings as rt
from platewise.operators import recommend as rec
from platewise.operators import similarity as sim


def _vectors(spark, mat):
    return spark.createDataFrame([(i + 1, [float(x) for x in row]) for i, row in enumerate(mat)], "id long, vec array<double>")


def _cos(a, b):
    na, nb = np.linalg.norm(a), np.linalg.norm(b)
    return None if na == 0 or nb == 0 else float(a @ b / (na * nb))


@pytest.fixture(scope="module")
def small_matrix():
    rng = np.random.default_rng(7)
    mat = rng.integers(0, 3, size=(41, 5)).astype(float)
    mat[3] = 0.0          # a zero vector
    mat[10] = mat[11]     # two identical rows (exact ties)
    return mat


def test_cosine_pairs_brute_force(spark, small_matrix):
    got = {(r.a, r.b): r.similarity for r in sim.cosine_pairs(_vectors(spark, small_matrix), "id", "a", "b", False).collect()}
    n = len(small_matrix)
    assert len(got) == n * (n - 1) // 2
    for i, j in itertools.combinations(range(n), 2):
        want = _cos(small_matrix[i], small_matrix[j])
        g = got[(i + 1, j + 1)]
        assert (g is None and want is None) or abs(g - want) < 1e-9


def test_cosine_pairs_many_blocks(spark, small_matrix):
    vectors = _vectors(spark, small_matrix)
    a = sorted((r.a, r.b, round(r.similarity, 9)) for r in sim.cosine_pairs(vectors, "id", "a", "b", True).collect())
    old = sim.BLOCK_ROWS
    sim.BLOCK_ROWS = 4
    try:
        b = sorted((r.a, r.b, round(r.similarity, 9)) for r in sim.cosine_pairs(vectors, "id", "a", "b", True).collect())
    finally:
        sim.BLOCK_ROWS = old
    assert a == b


def test_approx_neighbours_quality(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(8, 12))
    mat = np.vstack([c + 0.1 * rng.normal(size=(40, 12)) for c in centers])
    got = sim.approx_neighbours(_vectors(spark, mat), "id", 5).collect()
    unit = mat / np.linalg.norm(mat, axis=1)[:, None]
    sims = unit @ unit.T
    np.fill_diagonal(sims, -np.inf)
    fifth = np.sort(sims, axis=1)[:, -5]
    listed = {}
    for r in got:
        listed.setdefault(r.id, []).append(r.similarity)
    good = sum(1 for i in range(len(mat)) if len(listed.get(i + 1, [])) >= 3 and min(listed[i + 1]) >= fifth[i] - 0.05)
    assert good >= 0.9 * len(mat)


@pytest.mark.parametrize("repeats", [300, 20_000])
def test_exact_quantiles_match_numpy(spark, repeats):
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.normal(size=5000), np.full(repeats, 0.5), [None] * 10])
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
    got = exact_quantiles(df, ["x"], [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0])
    clean = np.array([v for v in values if v is not None], dtype=float)
    for p in [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]:
        assert got[("x", p)] == pytest.approx(float(np.quantile(clean, p)), abs=1e-12)


def test_splits(spark):
    rows = [(u, f"i{i}", float(i)) for u in range(1, 40) for i in range(u % 7 + 1)]
    df = spark.createDataFrame(rows, "user_id long, item string, rating double")
    a = rt.split_global(df, ["user_id", "item"]).collect()
    b = rt.split_global(df.repartition(7), ["user_id", "item"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    per_user = rt.split_per_user(df.withColumnRenamed("item", "food"), "food").groupBy("user_id").agg(
        F.count_if(F.col("part") == "test").alias("t"), F.count(F.lit(1)).alias("n")).collect()
    for r in per_user:
        assert r.t == max(1, math.floor(0.2 * r.n))


def test_quantiles_of_several_columns_and_of_none(spark):
    df = spark.createDataFrame([(1.0, None, 4), (3.0, None, 4), (2.0, None, None)], "a double, b double, c int")
    assert exact_quantiles(df, ["a", "b", "c"], [0.25, 0.5]) == {
        ("a", 0.25): 1.5, ("a", 0.5): 2.0, ("b", 0.25): None, ("b", 0.5): None, ("c", 0.25): 4.0, ("c", 0.5): 4.0,
    }


def test_food_vectors_from_catalog(spark, data_root):
    from platewise.plans import recommend_jobs

    vectors = recommend_jobs.food_vectors(spark, os.path.join(data_root, "sf0.001")).collect()
    lengths = {len(r.vector) for r in vectors}
    assert len(lengths) == 1
    onehots = [sum(r.vector[7:]) for r in vectors]
    assert set(onehots) <= {0.0, 1.0}


def test_content_blocked_path_equals_broadcast_path(spark, data_root, monkeypatch):
    from platewise.operators import recommend as rec
    from platewise.plans import recommend_jobs

    data_dir = os.path.join(data_root, "sf0.001")
    ratings = recommend_jobs.frequency_ratings(spark, data_dir)
    vectors = recommend_jobs.food_vectors(spark, data_dir)
    profiles = rec.user_profiles(ratings, vectors)
    eaten = ratings.select("user_id", "food_id")
    a = sorted(tuple(r) for r in rec.content_recommendations(profiles, vectors, eaten).collect())
    monkeypatch.setattr(rec, "MAX_BROADCAST_FOODS", 10)
    monkeypatch.setattr(sim, "BLOCK_ROWS", 300)
    b = sorted(tuple(r) for r in rec.content_recommendations(profiles, vectors, eaten).collect())
    assert [(u, r, f) for u, r, f, _ in a] == [(u, r, f) for u, r, f, _ in b]
    assert all(abs(x[3] - y[3]) < 1e-9 for x, y in zip(a, b))


def test_approx_quantiles_rank_error(spark, data_root):
    from platewise.plans import meal_tables

    data_dir = os.path.join(data_root, "odd")
    got = meal_tables.approx_measure_quantiles(spark, data_dir).collect()
    kept = meal_tables.kept_lines(spark, data_dir, numbered=False).select(*meal_tables.MEASURES).toPandas()
    for r in got:
        values = np.sort(kept[r.measure].dropna().to_numpy())
        n = len(values)
        lo = min(max(math.floor((r.p - 0.01) * n), 1), n)
        hi = min(max(math.ceil((r.p + 0.01) * n), 1), n)
        assert r.value in set(values)
        assert values[lo - 1] <= r.value <= values[hi - 1]


def test_global_split_share_on_ratings(spark, data_root):
    from platewise.plans import recommend_jobs

    for folder in ("sf0.01", "odd"):
        parts = recommend_jobs.split_global(spark, os.path.join(data_root, folder)).groupBy("part").count().collect()
        counts = {r["part"]: r["count"] for r in parts}
        n = sum(counts.values())
        share = counts.get("test", 0) / n
        tolerance = 0.01 if n >= 10_000 else 0.05
        assert n >= 500 and abs(share - 0.2) <= tolerance


def test_content_scores_are_held_for_a_few_diners_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(rec, "SCORES_AT_ONCE", 6)
    foods = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(3)], "food_id long, vector array<double>")
    diners = spark.createDataFrame([(u, [1.0, u / 4]) for u in range(9)], "user_id long, profile array<double>").coalesce(1)
    eaten = spark.createDataFrame([(u, 0) for u in range(9)], "user_id long, food_id long")
    held, top = spark.sparkContext.accumulator(0), rec._top_foods

    def counted(pdf, *rest):
        assert len(pdf) <= 2
        held.add(len(pdf))
        return top(pdf, *rest)

    monkeypatch.setattr(rec, "_top_foods", counted)
    rows = rec.content_recommendations(diners, foods, eaten, 1).collect()
    assert held.value >= 9 and sorted(r.user_id for r in rows) == list(range(9)) and 0 not in {r.food_id for r in rows}
