"""From landed lines to combined and cleaned meal lines.

``combined_lines`` types the raw lines and enriches them from the catalog;
``number_lines`` gives them gapless record ids; ``apply_cleaning_rules`` applies the
cleaning rules, splitting kept lines from a reject log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.columns import NUTRIENTS, TOTALS, catalog_number, strict_date, strict_time

# Published column order of combined meals.
COMBINED_COLUMNS = [
    "meal_record_id", "user_id", "meal_id", "date", "time", "food_id", "quantity", "food_name",
    *NUTRIENTS, *TOTALS,
]
CLEAN_COLUMNS = [*COMBINED_COLUMNS, "quantity_status"]

# Cleaning thresholds: per-unit energy above HIGH_CALORIES or a quantity above
# HIGH_QUANTITY marks an extreme line.
HIGH_CALORIES = 5000.0
HIGH_QUANTITY = 100.0

REJECT_INCOMPLETE = "incomplete"
REJECT_NEGATIVE = "negative"
REJECT_HIGH = "high"
REQUIRED_FOR_CLEAN = ["food_id", "quantity", *NUTRIENTS]

# Columns that typed lines keep as they are, where a table has them.
CARRIED = ["source_file", "landed_at", "verdict"]


def type_raw_lines(raw: DataFrame) -> DataFrame:
    """Declared types for landed lines: real dates and valid times, else NULL."""
    return raw.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("meal_id").cast("bigint").alias("meal_id"),
        strict_date("date").alias("date"),
        strict_time("time").alias("time"),
        F.col("food_id").cast("bigint").alias("food_id"),
        F.col("quantity").cast("double").alias("quantity"),
        *[c for c in CARRIED if c in raw.columns],
    )


def catalog_nutrients(catalog: DataFrame) -> DataFrame:
    """One row per catalog food: id, stored name and the four nutrients as numbers."""
    return catalog.select(
        F.col("food_id").cast("bigint").alias("food_id"),
        "food_name",
        *[catalog_number(n).alias(n) for n in NUTRIENTS],
    )


def with_totals(df: DataFrame) -> DataFrame:
    """total_X = X * quantity for the four nutrients (NULL if either is NULL)."""
    return df.withColumns({f"total_{n}": F.col(n) * F.col("quantity") for n in NUTRIENTS})


def with_catalog(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Typed lines left-joined to the catalog on food id, with line totals.

    The catalog is a dimension: it is broadcast once its size is checked, so
    the line table is never shuffled for this join.
    """
    return with_totals(lines.join(catalog_nutrients(catalog), "food_id", "left"))


def combined_lines(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw lines typed and enriched. Keeps ``source_file`` and ``landed_at`` when present; no record id yet."""
    return with_catalog(type_raw_lines(raw), catalog)


# Record ids order lines by these columns, ascending with NULLs last.
RECORD_ORDER = ["date", "time", "user_id", "meal_id", "food_id", "quantity", "source_file", "landed_at"]


def _group_keys() -> dict:
    return {
        "_g_dn": F.col("date").isNull(),
        "_g_d": F.coalesce(F.col("date"), F.lit("0001-01-01").cast("date")),
        "_g_tn": F.col("time").isNull(),
        "_g_t": F.coalesce(F.col("time"), F.lit("")),
    }


def number_lines(df: DataFrame, id_col: str = "meal_record_id", counted: DataFrame | None = None) -> DataFrame:
    """Adds gapless ids 1..N in date, time, user, slot, food, quantity, file, arrival order.

    A global ``row_number`` would pull every line through one task. Instead
    lines are numbered inside their (date, time) group and shifted by the
    number of lines in earlier groups. That offset is a two-level prefix sum:
    per-day totals (one row per calendar day) give each day's start, and a
    window partitioned by day (at most 86,401 time groups each) gives each
    group's start within its day. No window ever sees more than a day's
    distinct times or the list of days. Rows tied on every ordering column
    are identical in those columns, so ids repeat across runs and partitionings.

    ``counted`` may give a narrower table with the same ``date`` and ``time``
    rows as ``df`` (for example the typed lines before an enrichment join that
    neither adds nor drops lines); group sizes are then counted from it, which
    scans two columns instead of recomputing the numbered window.
    """
    keys = _group_keys()
    key_names = list(keys)
    day_keys, time_keys = ["_g_dn", "_g_d"], ["_g_tn", "_g_t"]
    rest = [c for c in RECORD_ORDER if c not in ("date", "time") and c in df.columns]
    within = Window.partitionBy(*key_names).orderBy(*[F.col(c).asc_nulls_last() for c in rest])
    numbered = df.withColumns(keys).withColumn("_g_rn", F.row_number().over(within))
    if counted is not None:
        counts = counted.select("date", "time").withColumns(keys).groupBy(*key_names).agg(F.count(F.lit(1)).alias("count"))
    else:
        # The window output is already partitioned by the group keys, so the
        # group counts need no further shuffle.
        counts = numbered.groupBy(*key_names).agg(F.max("_g_rn").alias("count"))
    days = counts.groupBy(*day_keys).agg(F.sum("count").alias("day_count"))
    before_day = Window.orderBy(*day_keys).rowsBetween(Window.unboundedPreceding, -1)
    day_offsets = days.select(*day_keys, F.coalesce(F.sum("day_count").over(before_day), F.lit(0)).alias("_day_offset"))
    before_time = Window.partitionBy(*day_keys).orderBy(*time_keys).rowsBetween(Window.unboundedPreceding, -1)
    time_offsets = counts.select(*key_names, F.coalesce(F.sum("count").over(before_time), F.lit(0)).alias("_time_offset"))
    offsets = time_offsets.join(F.broadcast(day_offsets), day_keys).select(
        *key_names, (F.col("_day_offset") + F.col("_time_offset")).alias("_g_offset")
    )
    out = numbered.join(offsets, key_names, "inner")
    out = out.withColumn(id_col, (F.col("_g_offset") + F.col("_g_rn")).cast("bigint"))
    return out.drop(*key_names, "_g_rn", "_g_offset")


def combine_meals(raw: DataFrame, catalog: DataFrame, keep_source: bool = False) -> DataFrame:
    """Combined meals: typed, enriched, numbered lines with their totals.

    Lines are numbered before they are enriched, so that only their own columns are shuffled;
    the catalog join keeps every line exactly once (catalog ids are unique).
    """
    typed = type_raw_lines(raw)
    out = with_catalog(number_lines(typed, counted=typed), catalog)
    extra = ["source_file", "landed_at"] if keep_source else []
    return out.select(*COMBINED_COLUMNS, *[c for c in extra if c in out.columns])


def reject_reason() -> F.Column:
    """The first cleaning rule a line fails, or NULL when it passes all of them."""
    incomplete = F.lit(False)
    for c in REQUIRED_FOR_CLEAN:
        incomplete = incomplete | F.col(c).isNull()
    return (
        F.when(incomplete, F.lit(REJECT_INCOMPLETE))
        .when(F.col("calories") < 0, F.lit(REJECT_NEGATIVE))
        .when((F.col("calories") > HIGH_CALORIES) | (F.col("quantity") > HIGH_QUANTITY), F.lit(REJECT_HIGH))
    )


def apply_cleaning_rules(combined: DataFrame) -> DataFrame:
    """Adds ``reject_reason`` (NULL for kept lines)."""
    return combined.withColumn("reject_reason", reject_reason())


def kept_lines(judged: DataFrame) -> DataFrame:
    """Lines failing no rule, marked ``quantity_status = 'Normal'``."""
    return judged.where(F.col("reject_reason").isNull()).drop("reject_reason").withColumn(
        "quantity_status", F.lit("Normal")
    )


def rejected_lines(judged: DataFrame) -> DataFrame:
    """The reject log: every line failing a rule, with the first rule it fails."""
    return judged.where(F.col("reject_reason").isNotNull())


def clean_meals(combined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept lines, reject log) of combined meals; together exactly the input."""
    judged = apply_cleaning_rules(combined)
    return kept_lines(judged), rejected_lines(judged)


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Bag union of landed batches aligned by column name; absent columns become NULL."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def deduplicate(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Removes rows equal in every column, or in ``keys`` when given (first row kept per key).

    With the default every column counts, so lines that differ only by their
    record id are all kept.
    """
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()


LINE_KEY = ["user_id", "meal_id", "date", "time", "food_id", "quantity"]


def merge_copies(landed: DataFrame, inbox: DataFrame) -> DataFrame:
    """One row for each distinct line of two typed tables, with its number of copies in either (NULL equals NULL)."""
    both = landed.select(*LINE_KEY, F.lit(1).alias("landed"), F.lit(0).alias("inbox")).unionByName(
        inbox.select(*LINE_KEY, F.lit(0).alias("landed"), F.lit(1).alias("inbox"))
    )
    return both.groupBy(*LINE_KEY).agg(F.sum("landed").alias("landed_copies"), F.sum("inbox").alias("inbox_copies"))
