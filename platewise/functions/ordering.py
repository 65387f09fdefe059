"""Places and running totals over a whole table in order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.session import materialize

#: Bits that Spark's increasing ids leave for a row's place in its partition.
ROW_BITS = 33


def range_parts(df: DataFrame, order: list[str | Column], name: str) -> DataFrame:
    """``df`` written in range partitions of ``order``; ``part`` numbers them, and equal rows share one."""
    return materialize(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), name)


def running_totals(parts: DataFrame, order: list[str], totals: dict[str, str], keys: list[str] | None = None) -> DataFrame:
    """Adds columns that sum others from the first row of a key up to each row of a ``range_parts`` table.

    ``totals`` maps each new column to the summed one. A row is summed inside its
    partition, then the totals of the key's earlier partitions are added.
    """
    keys = keys or []
    each = parts.groupBy(*keys, "part").agg(*[F.sum(c).alias(f"_{new}") for new, c in totals.items()])
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    each = each.select(*[F.col(k).alias(f"_{k}") for k in [*keys, "part"]], *[F.coalesce(F.sum(f"_{new}").over(earlier), F.lit(0)).alias(f"_{new}") for new in totals])
    upto = Window.partitionBy(*keys, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = parts.withColumns({new: F.sum(c).over(upto) for new, c in totals.items()})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*keys, "part"]]
    return inside.join(each, same).select(
        *parts.columns, *[(F.col(new) + F.col(f"_{new}")).alias(new) for new in totals]
    )


def numbered(df: DataFrame, order: list[Column], number: str, name: str) -> DataFrame:
    """``df`` with gapless numbers from 1 in ``order``, which must tell any two rows apart.

    Only the number of rows in each range partition is gathered.
    """
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()), name)
    part = F.shiftright("_row", ROW_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    inside = F.col("_row").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return placed.join(starts, part == F.col("_part")).withColumn(number, F.col("_start") + inside + 1).drop("_row", "_part", "_start")
