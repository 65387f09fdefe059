"""Mixing sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed hash. A source is taken up to a threshold of that
hash, found from histograms: tokens are summed by source and leading digit of
the hash, the digit in which the budget ends is found, and only rows with that
digit are summed by their next one. Long documents get their threshold first;
what they miss or exceed of the budget is made up by shorter ones.

Repeated rows share a hash and are taken together. A null source is a source of
its own, a null text has size 0, and an empty table gives an empty mix.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
DIGIT_BITS, DIGITS = 8, 7
#: Length classes, from long to short, as least multiples of the source's mean size.
CLASSES = (4.0, 1.0, 0.0)


@dataclass
class Share:
    """What the mix takes of one source: whole passes over it, and thresholds of a further partial pass."""

    source: str | None
    size: int
    mean: float
    target: float = 0.0
    passes: int = 0
    thresholds: list[int] = field(default_factory=list)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def set_targets(shares: list[Share], weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> None:
    """Splits the total size by weight; what a source can't take is shared again by the others."""
    weight = dict(zip(range(len(shares)), itertools.cycle(weights)))
    open_, left = {i for i, s in enumerate(shares) if s.size}, float(sum(s.size for s in shares))
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if unit * weight[i] > max_repeats * shares[i].size}
        for i in full or open_:
            shares[i].target = float(max_repeats * shares[i].size) if full else unit * weight[i]
            left -= shares[i].target
        open_ = open_ - full if full else set()


def _find_thresholds(rows: DataFrame, budgets: dict[str | None, float]) -> dict[str | None, tuple[int, float]]:
    """For each source, the greatest hash to take so that the sizes taken come nearest its budget, and their sum."""
    spark = rows.sparkSession
    found = {s: (-1, 0.0) for s in budgets}
    open_ = {s: (0, b, 0.0) for s, b in budgets.items() if b > 0}  # leading digits so far, budget left, taken
    for digit in range(DIGITS):
        if not open_:
            break
        shift = DIGIT_BITS * (DIGITS - digit - 1)
        state = spark.createDataFrame([(s, p) for s, (p, _, _) in open_.items()], "at_source string, prefix long")
        inside = rows.join(state, F.col("source").eqNullSafe(F.col("at_source")) & (F.shiftright("hash", shift + DIGIT_BITS) == F.col("prefix")))
        sums = inside.groupBy("source", F.shiftright("hash", shift).alias("digits")).agg(F.sum("size").alias("size"), F.max("hash").alias("last"), F.min("hash").alias("first"))
        by_source: dict[str | None, list] = {s: [] for s in open_}
        for r in sums.collect():
            by_source[r["source"]].append((r["digits"], r["size"], r["first"], r["last"]))
        going = {}
        for s, (_, left, taken) in open_.items():
            for digits, size, first, last in sorted(by_source[s]):
                if size <= left:
                    left, taken = left - size, taken + size
                    found[s] = (last, taken)
                elif first == last:  # one hash: in or out, whichever is nearer
                    if size - left < left:
                        found[s] = (last, taken + size)
                    break
                else:
                    going[s] = (digits, left, taken)
                    break
        open_ = going
    return found


def plan_mix(sized: DataFrame) -> list[Share]:
    """Targets and thresholds from ``sized`` (source, size, hash); the driver sees a few rows for each source only."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.avg("size").alias("mean")).collect()
    shares = [Share(r["source"], r["size"], r["mean"]) for r in sorted(totals, key=lambda r: (r["source"] is None, r["source"] or ""))]
    set_targets(shares)
    for s in shares:
        s.passes = int(s.target // s.size) if s.size else 0
    over = {s.source: s.target - s.passes * s.size for s in shares}
    means = sized.sparkSession.createDataFrame([(s.source, s.mean) for s in shares], "of_source string, mean double")
    classed = sized.join(F.broadcast(means), F.col("source").eqNullSafe(F.col("of_source"))).select("source", "size", "hash", length_class().alias("class"))
    sums: dict[tuple, int] = {(r["source"], r["class"]): r["size"] for r in classed.groupBy("source", "class").agg(F.sum("size").alias("size")).collect()}
    for k in range(len(CLASSES)):
        later = {s.source: sum(sums.get((s.source, j), 0) for j in range(k, len(CLASSES))) for s in shares}
        budgets = {s.source: over[s.source] * sums.get((s.source, k), 0) / max(later[s.source], 1) for s in shares}
        found = _find_thresholds(classed.where(F.col("class") == k), budgets)
        for s in shares:
            s.thresholds.append(found[s.source][0])
            over[s.source] = max(over[s.source] - found[s.source][1], 0.0)
    return shares


def length_class() -> Column:
    out = F.lit(len(CLASSES) - 1)
    for k in reversed(range(len(CLASSES) - 1)):
        out = F.when(F.col("size") >= CLASSES[k] * F.col("mean"), k).otherwise(out)
    return out


def sized_columns() -> list[Column]:
    """Columns ``source``, ``size`` and ``hash`` of documents; the hash has as many bits as the thresholds."""
    size = word_count(F.col("text"))
    return [F.col("source"), size.alias("size"), F.shiftrightunsigned(F.xxhash64("doc_id", size), 64 - DIGIT_BITS * DIGITS).alias("hash")]


def with_repeats(sized: DataFrame, shares: list[Share]) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``repeats``, how often the mix takes the row.

    The shares, one row for each source, come from the driver and go to every task, so no text is shuffled.
    """
    spark = sized.sparkSession
    table = spark.createDataFrame([(s.source, s.size, s.mean, s.target, s.passes, s.thresholds) for s in shares], "of_source string, source_size long, mean double, target double, passes int, thresholds array<long>")
    joined = sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("of_source")))
    extra = (F.col("hash") <= F.element_at("thresholds", length_class() + 1)).cast("int")
    return joined.withColumn("repeats", F.col("passes") + extra).drop("of_source", "mean", "passes", "thresholds")


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, source and any others) with each row as often as the mix takes it."""
    shares = plan_mix(materialize(docs.select(*sized_columns()), "mix"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), *sized_columns())
    times = F.explode(F.array_repeat(F.lit(0), F.col("repeats"))).alias("nth")
    return with_repeats(rows, shares).select("row", times).select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the words that a mix of the sources by weight takes of it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = materialize(docs.select("doc_id", *sized_columns()), "mix")
    mixed = with_repeats(sized, plan_mix(sized))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats")
