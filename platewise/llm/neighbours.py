"""Approximate nearest neighbours from balanced posting lists.

Each vector is listed under its nearest centroid and under every other one
almost as near, so that vectors on a boundary are found from both sides. The
centroids form a graph in memory: a search walks to the nearest one and spreads
from there to all within a ratio of its distance. A query reads those lists, and
further ones in order of distance until they hold several times the neighbours
asked for. The ratio for reading is measured: it is the one at which sampled
vectors meet nearly all of their true neighbours, so it is wide where many
directions matter and narrow where vectors form clusters.
Lists above ``PART`` vectors are read in parts by several tasks.

Vectors that are null, zero, of another length than most, or hold a null or
non-finite component take no part; nor do rows without an id. Rows that repeat
an id count once, at their smallest distance. Ties go to the smaller id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from platewise.functions.workers import ship_by_value
from platewise.llm.words import as_array, distinct
from platewise.session import materialize

LIST_SIZE = 256
#: Bounds of what the driver fits: centroids, and the vectors they are fitted on. Every vector is indexed.
MAX_CENTROIDS, SAMPLE = 2048, 16_384
LINKS = 16
#: A vector is listed at centroids up to this multiple of the nearest one's distance, a query reads those up to the other at least.
LISTED, READ = 1.04, 1.25
#: Share of true neighbours that the ratio for reading must reach, and sampled vectors that it is measured on.
RECALL, MEASURED = 0.98, 512
#: Queries whose lists are looked up at a time.
LOOKED_UP = 512
PART = 2048
#: Ids that a query meets at least, for each neighbour asked for.
CANDIDATES = 8
#: Rounds of fitting. Clusters below the first multiple of the mean size are given up, those above the other are divided.
ROUNDS, SMALL, LARGE = 10, 0.3, 1.5


@dataclass
class Centroids:
    points: np.ndarray
    links: np.ndarray
    read: float = READ

    def _distance(self, vectors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Distances of pairs, a block at a time that stays in the processor's cache."""
        out = np.empty(nodes.shape)
        step = max(1, 4096 * len(nodes) // max(nodes.size, 1))
        for a in range(0, len(nodes), step):
            apart = self.points.take(nodes[a : a + step], 0)
            apart -= vectors[a : a + step]
            out[a : a + step] = np.einsum("...i,...i->...", apart, apart)
        return np.sqrt(out, out=out)

    def near(self, vectors: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of (vector, centroid) with the centroid within ``ratio`` of the nearest one's distance."""
        rows, size = np.arange(len(vectors)), len(self.points)
        entries = np.arange(0, size, max(1, math.isqrt(size)))
        at = entries[np.stack([self._distance(vectors, np.full(len(vectors), e)) for e in entries], 1).argmin(1)]
        best = self._distance(vectors, at)
        walking = rows
        while len(walking):
            around = self.links[at[walking]]
            d = self._distance(vectors[walking, None], around)
            k = d.argmin(1)
            nearer = d[np.arange(len(k)), k] < best[walking]
            walking, k, around, d = walking[nearer], k[nearer], around[nearer], d[nearer]
            at[walking], best[walking] = around[np.arange(len(k)), k], d[np.arange(len(k)), k]
        front = rows * size + at
        seen = np.zeros(len(vectors) * size, bool)
        seen[front] = True
        found = [(front, best.copy())]
        while len(front):
            row, node = front // size, front % size
            front = (row[:, None] * size + self.links[node]).ravel()
            front = distinct(front[~seen[front]])
            seen[front] = True
            d = np.concatenate([self._distance(vectors.take(p // size, 0), p % size) for p in np.split(front, range(4096, len(front), 4096))])
            np.minimum.at(best, front // size, d)
            inside = d <= ratio * best[front // size]
            front, d = front[inside], d[inside]
            found.append((front, d))
        pairs, d = (np.concatenate(x) for x in zip(*found))
        pairs = pairs[d <= ratio * best[pairs // size]]
        return pairs // size, pairs % size

    def widen(self, vectors: np.ndarray, row: np.ndarray, node: np.ndarray, held: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The pairs and, for vectors whose lists hold fewer than ``least`` ids, the nearest lists that hold so many."""
        size = len(self.points)
        pairs = [row * size + node]
        short = np.flatnonzero(np.bincount(row, held[node], len(vectors)) < least)
        for some in np.array_split(short, len(short) // 512 + 1):
            order = ((self.points**2).sum(1) - 2 * vectors[some] @ self.points.T).argsort(1, kind="stable")
            k, at = np.nonzero(held[order].cumsum(1) - held[order] < least)
            pairs.append(some[k] * size + order[k, at])
        found = distinct(np.concatenate(pairs))
        return found // size, found % size


def usable(embedding: Column, length: int) -> Column:
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(embedding) == length) & finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = as_array(column)
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of ``a`` to all rows of ``b``."""
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1), 0))


def reading_ratio(data: np.ndarray, points: np.ndarray, k: int) -> float:
    """The ratio at which rows of ``data`` read a list with each of their ``k`` nearest other rows, for RECALL of these."""
    rows = np.unique(np.linspace(0, len(data) - 1, MEASURED).astype(int))
    k = min(k, len(data) - 1)
    if k < 1:
        return READ
    needed = []
    for some in np.array_split(rows, len(rows) // 64 + 1):
        apart = distances(data[some], data)
        apart[np.arange(len(some)), some] = np.inf
        near = np.argpartition(apart, k - 1, 1)[:, :k]
        from_query = distances(data[some], points)
        from_near = distances(data[near.ravel()], points).reshape(len(some), k, -1)
        holds = from_near <= LISTED * from_near.min(2, keepdims=True)
        nearest_list = np.where(holds, from_query[:, None], np.inf).min(2)
        needed.append(nearest_list / np.maximum(from_query.min(1), 1e-9)[:, None])
    return max(READ, float(np.quantile(np.concatenate(needed), RECALL)))


def fit(vectors: DataFrame, total: int, k: int) -> Centroids:
    """Centroids of clusters of like size, by k-means on a bounded hashed sample, each linked with its nearest ones and back."""
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE / total))
    taken = vectors.where(share).limit(2 * SAMPLE).toArrow().sort_by("vec_id")
    data = matrix(taken["embedding"]) if len(taken) else matrix(vectors.limit(1).toArrow()["embedding"])
    rng = np.random.default_rng(5)
    count = max(1, min(total // LIST_SIZE, MAX_CENTROIDS, len(data)))
    points = data[rng.choice(len(data), count, replace=False)]
    for turn in range(ROUNDS):
        nearest = ((points**2).sum(1) - 2 * data @ points.T).argmin(1)
        held = np.bincount(nearest, minlength=len(points))
        sums = np.zeros_like(points)
        np.add.at(sums, nearest, data)
        points = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], points)
        small = held < SMALL * len(data) / count
        if turn == ROUNDS - 1:
            points = points[~small]
        elif turn < ROUNDS - 3:
            large = np.argsort(-held, kind="stable")[: (held > LARGE * len(data) / count).sum()]
            for given_up, divided in zip(np.flatnonzero(small), large):
                points[given_up] = data[rng.choice(np.flatnonzero(nearest == divided))]
    count = len(points)
    order = ((points**2).sum(1) - 2 * points @ points.T).argsort(1)[:, : LINKS + 1]
    links = np.repeat(order[:, :1], 3 * LINKS, 1)
    used = np.zeros(count, int)
    for node, near in enumerate(order):
        for other in near:
            for a, b in ((node, other), (other, node)):
                if used[a] < links.shape[1]:
                    links[a, used[a]] = b
                    used[a] += 1
    # a sample is sparser than the table: fewer of its rows lie as near as the table's k nearest
    return Centroids(points, links, reading_ratio(data, points, math.ceil(k * min(1.0, len(data) / total))))


def listed(vectors: DataFrame, centroids: Centroids, ratio: float, held: np.ndarray | None = None, least: int = 0) -> DataFrame:
    """``vectors`` with the ``lists`` within ``ratio`` of each, and further ones until they hold ``least`` ids."""

    @F.arrow_udf("array<int>")
    def found(embedding: pa.Array) -> pa.Array:
        data = matrix(embedding)
        if held is None:
            row, node = centroids.near(data, ratio)
        else:
            pairs = []
            for a in range(0, len(data), LOOKED_UP):
                some = data[a : a + LOOKED_UP]
                row, node = centroids.widen(some, *centroids.near(some, ratio), held, least)
                pairs.append((row + a, node))
            row, node = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, int), np.zeros(0, int))
        order = np.lexsort((node, row))
        starts = np.searchsorted(row[order], np.arange(len(embedding) + 1))
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(node[order], pa.int32()))

    return vectors.withColumn("lists", found("embedding"))


def _nearest(k: int):
    def search(postings: pa.Table, queries: pa.Table) -> pa.Table:
        out = [[], [], []]
        if len(postings) and len(queries):
            rows, data = postings["vec_id"].to_numpy(), matrix(postings["embedding"])
            order = np.argsort(rows, kind="stable")
            ids, firsts = np.unique(rows[order], return_index=True)
            data = data[order]
            for query, vector in zip(queries["query_id"].to_numpy(), matrix(queries["vector"])):
                score = np.minimum.reduceat(np.sqrt(((data - vector) ** 2).sum(1)), firsts)
                score[ids == query] = np.inf
                near = np.flatnonzero(score <= np.partition(score, min(k, len(score)) - 1)[min(k, len(score)) - 1])
                near = near[np.lexsort((ids[near], score[near]))][:k]
                near = near[np.isfinite(score[near])]
                for column, values in zip(out, (np.full(len(near), query), ids[near], score[near])):
                    column.append(values)
        values = [np.concatenate([np.zeros(0, t), *c]) for c, t in zip(out, (np.int64, np.int64, np.float64))]
        return pa.table(values, ["query_id", "vec_id", "score"])

    return search


def search(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows found for each query row of ``vectors`` (vec_id, embedding), by Euclidean distance."""
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null")
    length = vectors.where("size(embedding) > 0").agg(F.mode(F.size("embedding"), True)).first()[0] or 0
    vectors = vectors.where(usable(F.col("embedding"), length))
    total = vectors.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centroids = fit(vectors, total, k)
    postings = materialize(listed(vectors, centroids, LISTED), "postings").select("vec_id", "embedding", F.explode("lists").alias("list"))
    held = np.zeros(len(centroids.points), np.int64)
    for r in postings.groupBy("vec_id").agg(F.min("list").alias("list")).groupBy("list").agg(F.count("*").alias("n")).collect():
        held[r["list"]] = r["n"]  # each id counts in one list only
    queries = listed(vectors.where(is_query), centroids, centroids.read, held, CANDIDATES * k + 1).withColumn("list", F.explode("lists"))
    parts = postings.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("long").alias("parts"))
    postings = postings.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    queries = queries.join(parts, "list").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    queries = queries.select(F.col("list").alias("of_list"), F.col("part").alias("of_part"), F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector"))
    found = postings.groupBy("list", "part").cogroup(queries.groupBy("of_list", "of_part")).applyInArrow(_nearest(k), "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by id."""
    return search(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


ship_by_value(__name__)
