"""Alerts on days when a diner eats far more or less than usual for that diner, kept right as lines arrive.

The state of a diner is its daily totals, not its lines. A late line changes its own
day and what was usual on all later ones, so each batch judges the diner's days anew
and hands on only the alerts that are new, changed or withdrawn. Lines are summed by
day in the tasks that read them, which keeps a very busy diner's batch small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from platewise.functions.workers import ship_by_value
from platewise.operators import meals
from platewise.streaming.ingest import landed_stream

#: An alert's day has this many earlier ones and lies more than so many deviations off their mean.
EARLIER_DAYS = 2
DEVIATIONS = 2.0
#: Smaller deviations count as 0, and smaller distances from the mean never alert.
TINY = 0.001

CHANGES = "user_id long, day int, total_calories double, usual_mean double, usual_std double, direction string"
STATE = "days binary, totals binary"


def find_alerts(days: np.ndarray, totals: np.ndarray) -> dict[int, tuple[float, float, float, str]]:
    """Alerts of one diner by day: total, mean and sample deviation of all earlier days, direction. ``days`` rise."""
    n = np.arange(len(days))
    if len(days) <= EARLIER_DAYS:
        return {}
    centre = totals.mean()  # keeps the sums of squares small
    x = totals - centre
    before, squares = np.cumsum(x) - x, np.cumsum(x * x) - x * x
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = before / n
        std = np.sqrt(np.maximum(squares - before * mean, 0) / (n - 1))
    std = np.where(std < TINY, 0.0, std)
    off = x - mean
    hit = np.flatnonzero((n >= EARLIER_DAYS) & (np.abs(off) > DEVIATIONS * std) & (np.abs(off) > TINY))
    return {int(days[i]): (float(totals[i]), float(mean[i] + centre), float(std[i]), "high" if off[i] > 0 else "low") for i in hit}


def _update(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    days, totals = (np.frombuffer(b, t) for b, t in zip(state.get, (np.int32, np.float64))) if state.exists else (np.zeros(0, np.int32), np.zeros(0))
    before = find_alerts(days, totals)
    new = pd.concat([b.groupby("day")["total_calories"].sum() for b in batches])
    days, place = np.unique(np.concatenate([days, new.index.to_numpy(np.int32)]), return_inverse=True)
    totals = np.bincount(place, np.concatenate([totals, new.to_numpy()]), len(days))
    state.update((days.tobytes(), totals.tobytes()))
    now = find_alerts(days, totals)
    rows = [(key[0], day, *alert) for day, alert in now.items() if before.get(day) != alert]
    rows += [(key[0], day, None, None, None, None) for day in before.keys() - now.keys()]  # withdrawn
    yield pd.DataFrame(rows, columns=[c.split()[0] for c in CHANGES.split(", ")])


def _sum_days(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.groupby(["user_id", "day"], as_index=False)["total_calories"].sum()


def alert_changes(kept: DataFrame) -> DataFrame:
    """New, changed and withdrawn alerts (without direction) of a stream of kept lines."""
    dated = kept.where(F.col("date").isNotNull()).select("user_id", F.unix_date("date").alias("day"), "total_calories")
    daily = dated.mapInPandas(_sum_days, "user_id long, day int, total_calories double")
    return daily.groupBy("user_id").applyInPandasWithState(_update, CHANGES, STATE, "update", GroupStateTimeout.NoTimeout)


def run_alerts(spark: SparkSession, source_dir: str, catalog: DataFrame, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Processes every file not yet committed, then stops. A replayed batch replaces what it wrote."""
    out = out_dir.rstrip("/")
    kept = meals.kept_lines(meals.apply_cleaning_rules(meals.combined_lines(landed_stream(spark, source_dir, files_per_batch), catalog)))
    query = (
        alert_changes(kept).writeStream.outputMode("update")
        .foreachBatch(lambda changes, batch: changes.write.mode("overwrite").parquet(f"{out}/batch={batch}"))
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts that stand after the last committed batch."""
    changes = spark.read.parquet(out_dir)
    last = changes.groupBy("user_id", "day").agg(F.max_by(F.struct("total_calories", "usual_mean", "usual_std", "direction"), "batch").alias("a"))
    return last.where(F.col("a.direction").isNotNull()).select(F.date_from_unix_date("day").alias("date"), "user_id", "a.*")


ship_by_value(__name__)
