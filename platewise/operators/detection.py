"""How well scores and flags tell unusual lines from normal ones, against reviewed verdicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.columns import safe_ratio
from platewise.functions.ordering import range_parts, running_totals

#: Kinds of unusual lines that reviewers tell apart.
KINDS = ["nutritional", "temporal", "combined"]


def rates(flagged: Column, true_flagged: Column, unusual: Column) -> dict[str, Column]:
    """Precision, recall and F1 from counts; NULL where a divisor is 0."""
    return {
        "precision": safe_ratio(true_flagged.cast("double"), flagged),
        "recall": safe_ratio(true_flagged.cast("double"), unusual),
        "f1": safe_ratio(2.0 * true_flagged, flagged + unusual),
    }


def detection_curve(scored: DataFrame) -> DataFrame:
    """One row per distinct score of (score, unusual): what flagging all lines up to it finds, and the ROC area so far.

    Lines with equal scores are counted first; counts and area are then running
    totals over range partitions, so no task sorts the whole table. NULL scores are left out.
    """
    counts = scored.where(F.col("score").isNotNull()).groupBy("score").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("unusual").alias("hits")
    )
    upto = running_totals(range_parts(counts, ["score"], "score-counts"), ["score"], {"flagged": "n", "true_flagged": "hits"})
    # Each normal line adds the unusual ones below it, and half of those that share its score.
    strip = (F.col("n") - F.col("hits")).cast("double") * (F.col("true_flagged") - F.col("hits") / 2)
    summed = running_totals(upto.withColumn("strip", strip), ["score"], {"area": "strip"})
    whole = counts.agg(F.coalesce(F.sum("hits"), F.lit(0)).alias("unusual"), F.coalesce(F.sum(F.col("n") - F.col("hits")), F.lit(0)).alias("normal"))
    joined = summed.crossJoin(whole)
    return joined.select(
        F.col("score").alias("threshold"), "flagged", "true_flagged",
        *[c.alias(name) for name, c in rates(F.col("flagged"), F.col("true_flagged"), F.col("unusual")).items()],
        safe_ratio((F.col("flagged") - F.col("true_flagged")).cast("double"), "normal").alias("false_alarm_rate"),
        safe_ratio(F.col("area"), F.col("unusual").cast("double") * F.col("normal")).alias("roc_area"),
    )


def compare_detectors(judged: DataFrame, detectors: list[str]) -> DataFrame:
    """Precision, recall and F1 of each boolean column in ``detectors``, over all lines and per kind of verdict.

    ``verdict`` is ``normal`` or what is unusual. A kind is judged on its own lines and the normal ones.
    """
    normal = F.col("verdict") == "normal"
    rows = []
    for d in detectors:
        for kind in ["all", *KINDS]:
            unusual = ~normal if kind == "all" else F.col("verdict") == kind
            rows.append(F.struct(
                F.lit(d).alias("detector"), F.lit(kind).alias("kind"), F.count_if(unusual).alias("anomalies"),
                F.count_if((unusual | normal) & F.col(d)).alias("flagged"), F.count_if(unusual & F.col(d)).alias("hits"),
            ))
    counts = judged.agg(F.array(*rows).alias("rows")).select(F.explode("rows").alias("r")).select("r.*")
    return counts.withColumns(rates(F.col("flagged"), F.col("hits"), F.col("anomalies"))).drop("hits")
