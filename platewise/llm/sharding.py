"""Sharding by balanced label propagation: linked documents move together, shard sizes stay even.

Documents with the same text are linked. All start in a shard by hash. Large
groups are placed first, one above a shard's quota in several shards in turn. In
each pass the other groups vote among the shards whose quota leaves room, and
gather where most of their documents are, as far as that room lasts; those still
apart in the last pass go wherever there is room. At the end
the few documents above an even share, those not with their group first, fill
the free places, so row counts differ by one at most.

Only DataFrame operations are used. The driver sees a row for each pair of shards at most.
Null texts count as empty ones; a null doc_id is a value like others; repeated
rows are documents of their own. An empty table gives empty shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from platewise.session import materialize

SHARDS = 16
PASSES = 3
#: The part of an even share that linked documents may fill before the last pass.
QUOTA = 0.95
#: Rows numbered together by one task at the end.
ROWS_PER_BUCKET = 20_000


def _unit(*parts) -> Column:
    """A hash of the columns as a number from 0 to 1."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 30)) / float(1 << 30)


def _deal(sizes: list[int], shards: int, quota: int) -> list[list[int]]:
    """How many documents of each group every shard gets; groups come in order of size, the largest first."""
    room, dealt = [quota] * shards, []
    for left in sizes:
        parts = [0] * shards
        while left and max(room) > 0:
            whole = [s for s in range(shards) if room[s] >= left]
            s = min(whole, key=room.__getitem__) if whole else max(range(shards), key=room.__getitem__)
            n = min(left, room[s])
            parts[s], room[s], left = parts[s] + n, room[s] - n, left - n
        dealt.append([n + left // shards + (s < left % shards) for s, n in enumerate(parts)])
    return dealt


def _place_large(placed: DataFrame, shards: int, total: int) -> DataFrame:
    """Places the groups above an eighth of a quota, of which there are few."""
    quota = QUOTA * total / shards
    large = placed.groupBy("group").agg(F.count("*").alias("n")).where(F.col("n") > max(1.0, quota / 8)).orderBy(F.desc("n"), "group").collect()
    if not large:
        return placed
    bounds = []
    for r, parts in zip(large, _deal([r["n"] for r in large], shards, int(quota))):
        bounds += [F.lit(r["group"]), F.array(*(F.lit(sum(parts[: s + 1]) / r["n"]) for s in range(shards)))]
    own, drawn = F.try_element_at(F.create_map(*bounds), F.col("group")), _unit("doc_id", "crc", F.lit("place"))
    shard = F.when(own.isNotNull(), F.size(F.filter(own, lambda bound: bound <= drawn))).otherwise(F.col("shard"))
    return materialize(placed.withColumns({"shard": shard, "linked": own.isNotNull()}), "shards")


def _move(placed: DataFrame, shards: int, total: int, turn: int) -> DataFrame:
    """One pass of votes and moves on ``placed`` (group, shard, linked and others); ``linked`` documents are with their group and stay."""
    quota = total / shards * (QUOTA if turn < PASSES - 1 else 1)
    held = {r["shard"]: r["n"] for r in placed.where("linked").groupBy("shard").agg(F.count("*").alias("n")).collect()}
    room = [max(0.0, quota - held.get(s, 0)) for s in range(shards)]
    free = [s for s in range(shards) if room[s] >= 1]
    if not free:
        return placed
    apart = placed.where("not linked")
    heard = F.when(F.col("shard").isin(free), F.col("n"))
    votes = apart.groupBy("group", "shard").agg(F.count("*").alias("n")).groupBy("group").agg(
        F.sum("n").alias("members"), F.max_by("shard", F.struct(heard.alias("n"), _unit("shard", "group").alias("draw"))).alias("most"))
    bounds = F.array(*(F.lit(sum(room[f] for f in free[: k + 1]) / sum(room[f] for f in free)) for k in range(len(free) - 1))).cast("array<double>")
    by_room = F.get(F.array(*map(F.lit, free)), F.size(F.filter(bounds, lambda bound: bound <= _unit("group", F.lit("room")))))
    heeded = F.col("most").isin(free) & F.lit(turn < PASSES - 1)
    votes = votes.where("members > 1").select(F.col("group").alias("of_group"), "members", F.when(heeded, F.col("most")).otherwise(by_room).alias("wanted"))
    asked = {r["wanted"]: r["n"] for r in votes.groupBy("wanted").agg(F.sum("members").alias("n")).collect()}
    share = F.array(*(F.lit(min(1.0, room[s] / max(asked.get(s, 0), 1))) for s in range(shards)))
    moving = votes.where(_unit("of_group", F.lit(turn)) < F.get(share, F.col("wanted"))).drop("members")
    moved = apart.join(moving, F.col("group") == F.col("of_group"), "left").withColumns({"shard": F.coalesce("wanted", "shard"), "linked": F.col("of_group").isNotNull()})
    return materialize(placed.where("linked").unionByName(moved.drop("of_group", "wanted")), "shards")


def _even_out(placed: DataFrame, shards: int, total: int) -> DataFrame:
    """Numbers the rows of each shard from 0 and moves those above an even share to free places."""
    buckets = max(1, total // (shards * ROWS_PER_BUCKET) + 1)
    cell = ["shard", "part"]
    parted = placed.withColumn("part", F.when(F.col("linked"), 0).otherwise(buckets) + F.pmod(F.xxhash64("doc_id", "crc"), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parted.groupBy(*cell).agg(F.count("*").alias("n")).select(*cell, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    nth = F.row_number().over(Window.partitionBy(*cell).orderBy("doc_id", "crc", "size")) - 1
    numbered = parted.withColumn("nth", nth).join(offsets, cell).withColumn("slot", F.col("offset") + F.col("nth"))
    held = {r["shard"]: r["n"] for r in placed.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    order = sorted(range(shards), key=lambda s: (-held.get(s, 0), s))
    share = {s: total // shards + (k < total % shards) for k, s in enumerate(order)}
    place, slot, surplus, free = F.col("shard"), F.col("slot"), 0, 0
    above, starts = [], []
    for s in range(shards):
        above.append(surplus - share[s])
        surplus += max(0, held.get(s, 0) - share[s])
        if (gap := share[s] - held.get(s, 0)) > 0:
            starts.append((free, s, held.get(s, 0)))
            free += gap
    rank = F.col("slot") + F.get(F.array(*map(F.lit, above)), F.col("shard"))
    for start, s, filled in starts:
        place = F.when(F.col("rank") >= start, F.lit(s)).otherwise(place)
        slot = F.when(F.col("rank") >= start, F.col("rank") - start + filled).otherwise(slot)
    over = F.col("slot") >= F.get(F.array(*(F.lit(share[s]) for s in range(shards))), F.col("shard"))
    return numbered.withColumn("rank", F.when(over, rank)).select(*(c for c in placed.columns if c != "shard"), place.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def assign(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot for every row of ``docs`` (doc_id, text): doc_id, size, crc, group, shard, slot."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("crc"), F.xxhash64(text).alias("group"), F.lit(False).alias("linked"))
    placed = materialize(rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "crc"), F.lit(shards)).cast("int")), "shards")
    total = placed.count()
    placed = _place_large(placed, shards, total) if total else placed
    for turn in range(PASSES if total else 0):
        placed = _move(placed, shards, total, turn)
    return _even_out(placed, shards, total)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sixteen shards whose row counts differ by one at most, equal texts together."""
    placed = assign(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select("doc_id", "size", F.col("crc").alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
