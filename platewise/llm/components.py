"""Connected components of a graph of long ids, by alternating star contraction.

Every round links each node's neighbours to the smallest one among them, so
paths shrink quickly whatever their shape; no node's neighbours are gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.session import materialize


def _stars(edges: DataFrame) -> DataFrame:
    """Large star, then small star, on edges ``(a, b)`` with a > b."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root")).withColumnRenamed("a", "of")
    large = both.where("b > a").join(least, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "of")
    joined = large.join(least, F.col("a") == F.col("of"))
    pairs = F.explode(F.array(F.struct(F.col("a"), F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e")
    return joined.select(pairs).select("e.*").where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (a, b) other than the roots, a component's smallest ids."""
    state = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = state(edges)
    while before[0]:
        edges = materialize(_stars(edges), "edges")
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
