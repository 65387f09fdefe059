"""Exact similarity between rows of dense vectors, computed block by block.

Comparing every pair of diners (or foods) is quadratic whatever the engine.
To keep each task bounded, rows are packed into blocks of ``BLOCK_ROWS``, and a
task multiplies two blocks at a time with NumPy. Top-k variants keep only k
candidates per row and block pair, so what leaves a task is linear in its rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewise.functions.workers import ship_by_value
from platewise.operators.block_pairs import on_block_pairs, on_each_block, pack_blocks

BLOCK_ROWS = 1024
# Scores are ranked on values rounded to this many decimals, then by id, so
# that mathematically equal scores tie whatever the summation order.
RANK_DECIMALS = 12
# A rating this close to the diner's mean counts as exactly the mean.
CENTER_EPS = 1e-12

ship_by_value(__name__)


def item_index(spark, items: list) -> DataFrame:
    """(item, k): position of each item in ``items``; bounded by the item list."""
    return spark.createDataFrame([(it, i) for i, it in enumerate(items)], ["item", "k"])


def dense_vectors(long: DataFrame, key: str, item: str, value: str, items: list, default=None) -> DataFrame:
    """(key, vec) with one entry per item of ``items`` (in that order).

    Absent entries take ``default`` (an array of per-item values) or 0. The
    item index is a broadcast table of ``len(items)`` rows; entries are grouped
    per key in Spark and laid out densely in Arrow batches.
    """
    index = F.broadcast(item_index(long.sparkSession, items).withColumnRenamed("item", item))
    entries = long.select(key, item, F.col(value).cast("double").alias("v")).join(index, item)
    grouped = entries.groupBy(key).agg(F.collect_list("k").alias("ks"), F.collect_list("v").alias("vs"))
    base = np.asarray(default if default is not None else [0.0] * len(items), dtype=float)
    key_type = long.schema[key].dataType.simpleString()

    def lay_out(batches):
        for pdf in batches:
            vecs = []
            for ks, vs in zip(pdf["ks"], pdf["vs"]):
                v = base.copy()
                v[np.asarray(ks, dtype=np.int64)] = np.asarray(vs, dtype=float)
                vecs.append(v)
            yield pd.DataFrame({key: pdf[key], "vec": vecs})

    return grouped.mapInPandas(lay_out, f"{key} {key_type}, vec array<double>")


def block_apply(vectors: DataFrame, id_col: str, kernel, schema: str, block_rows: int | None = None) -> DataFrame:
    """Runs ``kernel(a, b, same)`` on every pair of blocks; a and b are pandas frames."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(a: pa.Table, b: pa.Table, same: bool) -> Iterator[pa.RecordBatch]:
        a = a.to_pandas()
        found = kernel(a, a if same else b.to_pandas(), same)
        yield from pa.Table.from_pandas(found, target, preserve_index=False).to_batches()

    return on_block_pairs(pack_blocks(vectors, block_rows or BLOCK_ROWS), run, schema)


def _matrix(pdf: pd.DataFrame, col: str = "vec") -> np.ndarray:
    if len(pdf) == 0:
        return np.zeros((0, 0))
    return np.vstack(pdf[col].to_numpy()).astype(float)


def _unit(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(m, axis=1) if m.size else np.zeros(len(m))
    safe = np.where(norms > 0, norms, 1.0)
    return m / safe[:, None], norms


def cosine_pairs(vectors: DataFrame, id_col: str, out_a: str, out_b: str, positive_only: bool) -> DataFrame:
    """Every unordered pair a < b with its cosine; NULL when a norm is 0.

    With ``positive_only`` only pairs with a positive dot product are kept.
    """
    schema = f"{out_a} long, {out_b} long, similarity double"

    def kernel(a: pd.DataFrame, b: pd.DataFrame, same: bool) -> pd.DataFrame:
        if len(a) == 0 or len(b) == 0:
            return pd.DataFrame({out_a: [], out_b: [], "similarity": []})
        ua, na = _unit(_matrix(a))
        ub, nb = _unit(_matrix(b))
        sims = ua @ ub.T
        dots = sims * na[:, None] * nb[None, :]
        ida, idb = a[id_col].to_numpy(np.int64), b[id_col].to_numpy(np.int64)
        ia, ib = np.meshgrid(np.arange(len(a)), np.arange(len(b)), indexing="ij")
        keep = np.ones(sims.shape, dtype=bool)
        if same:
            keep &= ida[ia] < idb[ib]
        if positive_only:
            keep &= dots > 0
        lo = np.minimum(ida[ia], idb[ib])[keep]
        hi = np.maximum(ida[ia], idb[ib])[keep]
        zero = (na[:, None] == 0) | (nb[None, :] == 0)
        s = np.where(zero, np.nan, sims)[keep]
        return pd.DataFrame({out_a: lo, out_b: hi, "similarity": s})

    out = block_apply(vectors.select(id_col, "vec"), id_col, kernel, schema)
    return out.withColumn("similarity", F.when(~F.isnan("similarity"), F.col("similarity")))


def _zero_small(m: np.ndarray) -> np.ndarray:
    """Centred values within CENTER_EPS of zero are zero (rounding noise of the mean)."""
    return np.where(np.abs(m) < CENTER_EPS, 0.0, m)


def _centered_similarity(a: dict[str, np.ndarray], b: dict[str, np.ndarray]) -> np.ndarray:
    """Cosine of centred ratings over the items that both rows have; -inf where it is undefined."""
    den = (a["dev"] ** 2) @ b["has"].T
    den *= a["has"] @ (b["dev"] ** 2).T
    sim = a["dev"] @ b["dev"].T
    with np.errstate(invalid="ignore"):
        sim /= np.sqrt(den, out=den)  # without a deviation on either side this is 0 / 0
    return np.fmax(sim, -np.inf, out=sim)


def _centered(table: pa.Table, id_col: str) -> dict[str, np.ndarray]:
    """Rows by id: which items they have, and how far their ratings are from their mean (0 where unrated)."""
    table = table.sort_by(id_col)
    vec, has = (table[c].combine_chunks().flatten().to_numpy().reshape(len(table), -1) for c in ("vec", "mask"))
    return {"id": table[id_col].to_numpy(), "has": has, "dev": _zero_small((vec - table["mean"].to_numpy()[:, None]) * has)}


def centered_neighbour_terms(vectors: DataFrame, id_col: str, k: int) -> DataFrame:
    """For each row u and item i it lacks: up to k best rows v (by centred similarity) that have i.

    ``vectors`` holds ``vec`` (ratings, 0 where unrated), ``mask`` (1 where
    rated) and ``mean``. Output rows (u, item index, v, sim, deviation of v on i).
    A task keeps the k best so far while a block of rows meets the others, which may
    come in a few parts; the caller keeps the k best per (u, i) overall.
    """
    schema = f"{id_col} long, item_idx int, neighbour long, similarity double, deviation double"

    def kernel(rows: pa.Table, others: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        u = _centered(rows, id_col)
        shape = (*u["has"].shape, k)
        score, sim, dev = np.full(shape, -np.inf), np.zeros(shape), np.zeros(shape)
        near = np.full(shape, np.iinfo(np.int64).max)
        for v in (_centered(other, id_col) for other in others):
            exact = _centered_similarity(u, v)
            exact[u["id"][:, None] == v["id"]] = -np.inf
            ranked = np.round(exact, RANK_DECIMALS)
            for item in range(shape[1]):
                lacking, having = np.flatnonzero(u["has"][:, item] == 0), np.flatnonzero(v["has"][:, item])
                if not len(lacking) or not len(having):
                    continue
                some = ranked[np.ix_(lacking, having)]
                first, last = some.argmax(1), score[lacking, item, -1]  # of equal scores, argmax takes the smallest id
                top = some[np.arange(len(some)), first]
                better = (top > last) | ((top == last) & (v["id"][having[first]] < near[lacking, item, -1]))
                better &= top > -np.inf
                some, at = some[better], lacking[better]
                if not len(at):
                    continue
                row, found = np.arange(len(at)), [[score[at, item]], [near[at, item]], [sim[at, item]], [dev[at, item]]]
                for _ in range(min(k, len(having))):
                    best = some.argmax(1)
                    col = having[best]
                    for kept, new in zip(found, (some[row, best], v["id"][col], exact[at, col], v["dev"][col, item])):
                        kept.append(new[:, None])
                    some[row, best] = -np.inf
                found = [np.hstack(kept) for kept in found]
                order = np.lexsort((found[1], -found[0]))[:, :k]
                for held, new in zip((score, near, sim, dev), found):
                    held[at, item] = np.take_along_axis(new, order, 1)
        row, item, place = np.nonzero(score > -np.inf)
        columns = (u["id"][row], item.astype(np.int32), near[row, item, place], sim[row, item, place], dev[row, item, place])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in schema.split(", ")])

    return on_each_block(pack_blocks(vectors.select(id_col, "vec", "mask", "mean"), BLOCK_ROWS), kernel, schema)


def approx_neighbours(vectors: DataFrame, id_col: str, k: int, rounds: int = 12, window: int = 16,
                      seed: int = 42, rows_per_partition: int = 4096) -> DataFrame:
    """(id, neighbour, similarity, rank): k near neighbours per row by cosine, found approximately.

    Each round projects unit vectors on a seeded random direction; rows are
    range-partitioned by (round, projection), so every task holds a
    contiguous slice of one sorted order, and each row is compared only with
    the ``window`` rows on either side of it in that order. Work is
    n * rounds * window, never n^2, and no partition grows with a hot key.
    Similarities of the listed pairs are exact cosines.
    """
    dim = len(vectors.select("vec").first()["vec"])
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(rounds, dim))
    n = vectors.count()
    parts = max(1, math.ceil(n * rounds / rows_per_partition))
    key_type = vectors.schema[id_col].dataType.simpleString()

    def project(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = _matrix(pdf)
            u, _ = _unit(x)
            proj = u @ directions.T
            for r in range(rounds):
                yield pd.DataFrame({id_col: pdf[id_col], "r": np.int32(r), "p": proj[:, r], "vec": list(u)})

    projected = vectors.select(id_col, "vec").mapInPandas(project, f"{id_col} {key_type}, r int, p double, vec array<double>")

    def compare(batches):
        frames = [pdf for pdf in batches if len(pdf)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        for _, g in pdf.groupby("r"):
            g = g.sort_values(["p", id_col]).reset_index(drop=True)
            ids = g[id_col].to_numpy(np.int64)
            u = _matrix(g)
            rows_a, rows_b, sims = [], [], []
            for off in range(1, window + 1):
                if off >= len(g):
                    break
                s = (u[:-off] * u[off:]).sum(axis=1)
                rows_a.extend(ids[:-off]); rows_b.extend(ids[off:]); sims.extend(s)
                rows_a.extend(ids[off:]); rows_b.extend(ids[:-off]); sims.extend(s)
            yield pd.DataFrame({id_col: np.array(rows_a, dtype=np.int64), "neighbour": np.array(rows_b, dtype=np.int64),
                                "similarity": np.array(sims, dtype=float)})

    candidates = projected.repartitionByRange(parts, "r", "p").mapInPandas(
        compare, f"{id_col} long, neighbour long, similarity double"
    ).where(F.col(id_col) != F.col("neighbour")).dropDuplicates([id_col, "neighbour"])
    from platewise.operators.ratings import top_k

    return top_k(candidates, [id_col], [F.round("similarity", RANK_DECIMALS).desc(), F.col("neighbour").asc()], k)
