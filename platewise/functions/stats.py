"""Distribution statistics that stay exact without pulling a column to one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not survive billions of rows. ``exact_quantiles``
counts the rows of each distinct value, orders those counts in range partitions
and finds a rank from the partitions' totals, then inside one partition. Values
that repeat millions of times are one row by then.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.session import materialize


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[tuple[str, float], float | None]:
    """Exact linear-interpolation quantiles (position p * (n - 1) from 0) of non-NULL values.

    Returns {(column, p): value}, None for a column without values. The driver
    sees one total for each column and partition, and the values asked for.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("c"), F.col(c).cast("double").alias("v")) for i, c in enumerate(columns)]))
    counts = df.select(pairs.alias("pair")).select("pair.*").where("v is not null").groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts.repartitionByRange("c", "v").withColumn("part", F.spark_partition_id()), "value-counts")
    totals = counts.groupBy("c", "part").agg(F.sum("n").alias("n")).orderBy("c", "part").collect()

    size = {i: sum(r["n"] for r in totals if r["c"] == i) for i in range(len(columns))}
    wanted = {(i, f(p * (size[i] - 1))) for i in size if size[i] for p in probs for f in (math.floor, math.ceil)}
    ranks, before = [], dict.fromkeys(size, 0)
    for r in totals:
        c, first = r["c"], before[r["c"]]
        before[c] += r["n"]
        ranks += [(c, r["part"], k, k - first) for i, k in wanted if i == c and first <= k < before[c]]
    if not ranks:
        return {(c, p): None for c in columns for p in probs}

    asked = df.sparkSession.createDataFrame(ranks, "c int, part int, rank long, inside long")
    upto = F.sum("n").over(Window.partitionBy("c", "part").orderBy("v"))
    ordered = counts.join(asked.select("c", "part").distinct(), ["c", "part"], "left_semi").withColumn("upto", upto)
    here = (F.col("inside") < F.col("upto")) & (F.col("inside") >= F.col("upto") - F.col("n"))
    value = {(r["c"], r["rank"]): r["v"] for r in ordered.join(asked, ["c", "part"]).where(here).select("c", "rank", "v").collect()}

    def quantile(i: int, p: float) -> float | None:
        if not size[i]:
            return None
        at = p * (size[i] - 1)
        low, high = value[i, math.floor(at)], value[i, math.ceil(at)]
        return low if low == high else low + (high - low) * (at - math.floor(at))

    return {(c, p): quantile(i, p) for i, c in enumerate(columns) for p in probs}


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, q25, median, q75, max per column (long form)."""
    spark = df.sparkSession
    probs = [0.25, 0.5, 0.75]
    moments = df.agg(
        *[
            F.struct(
                F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
                F.min(c).cast("double").alias("min"), F.max(c).cast("double").alias("max"),
            ).alias(c)
            for c in columns
        ]
    ).first()
    q = exact_quantiles(df, columns, probs)
    rows = []
    for c in columns:
        m = moments[c]
        rows.append((c, m["count"], m["mean"], m["std"], m["min"], q[(c, 0.25)], q[(c, 0.5)], q[(c, 0.75)], m["max"]))
    schema = ("measure string, count bigint, mean double, std double, min double, q25 double, "
              "median double, q75 double, max double")
    return spark.createDataFrame(rows, schema)


def median_fill(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replaces NULLs of each column by its exact median; an all-NULL column stays NULL."""
    q = exact_quantiles(df, columns, [0.5])
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(q[(c, 0.5)]).cast("double")) for c in columns}
    )


def exact_quantiles_long(df: DataFrame, columns: list[str], probs: list[float]) -> DataFrame:
    q = exact_quantiles(df, columns, probs)
    rows = [(c, float(p), q[(c, p)]) for c in columns for p in probs]
    return df.sparkSession.createDataFrame(rows, "measure string, p double, value double")


def approx_quantiles_long(df: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """(measure, p, value) from bounded-memory sketches; rank error at most n / accuracy."""
    sketch = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in columns])
    parts = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = sketch.selectExpr(f"stack({len(columns)}, {parts}) as (measure, values)")
    return long.select(
        "measure",
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("values").alias("value"))).alias("i", "pv"),
    ).select("measure", F.col("pv.p").alias("p"), F.col("pv.value").alias("value"))


def pearson_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """(measure_a, measure_b, correlation) for every ordered pair; NULL on a zero deviation."""
    aggs = [F.stddev_samp(c).alias(f"sd_{i}") for i, c in enumerate(columns)]
    aggs += [
        F.covar_samp(a, b).alias(f"cov_{i}_{j}")
        for i, a in enumerate(columns) for j, b in enumerate(columns) if i < j
    ]
    row = df.agg(*aggs)
    entries = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            sd_a, sd_b = F.col(f"sd_{i}"), F.col(f"sd_{j}")
            if i == j:
                value = F.when(sd_a != 0, F.lit(1.0))
            else:
                cov = F.col(f"cov_{min(i, j)}_{max(i, j)}")
                value = F.try_divide(cov, F.nullif(sd_a * sd_b, F.lit(0.0)))
            entries.append(F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"), value.alias("correlation")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
