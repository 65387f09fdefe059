"""Jobs over a storage listing: (path, size_bytes, modified_at) per object.

A listing can come from the stored ``landing_files`` table or from
:func:`list_objects`, which scans a folder tree with Spark's ``binaryFile``
source while reading only file metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_PREFIX = "raw_data_ingestion/"
MODELS_PREFIX = "models/"
# A landed monthly file: YYYY_MM_user_<digits>.csv with a month 01-12.
MONTHLY_FILE = r"^([0-9]{4})_(0[1-9]|1[0-2])_user_[0-9]+\.csv$"


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """(path relative to ``root``, size_bytes, modified_at) of every file under ``root``.

    Only the metadata columns are selected, so file contents are never read.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        .select("path", "length", "modificationTime")
    )
    base = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _regex_escape(base.split("://")[-1].lstrip("/")), "")
    return files.select(rel.alias("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))


def _regex_escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?{}[]\|()" else ch)
    return "".join(out)


def file_inventory(listing: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Objects under ``prefix`` (case-sensitive) except folder markers."""
    return listing.where(F.col("path").startswith(prefix) & ~F.col("path").endswith("/")).select(
        "path", "size_bytes"
    )


def latest_artifact(listing: DataFrame, prefix: str = MODELS_PREFIX) -> DataFrame:
    """Per model folder: the greatest path by code point, with its size and time."""
    model = F.regexp_extract("path", "^" + _regex_escape(prefix) + "([^/]+)/", 1)
    keyed = listing.where(F.col("path").startswith(prefix)).withColumn("model", model).where(F.col("model") != "")
    best = keyed.groupBy("model").agg(F.max(F.struct("path", "size_bytes", "modified_at")).alias("b"))
    return best.select(
        "model", F.col("b.path").alias("latest_path"), F.col("b.size_bytes").alias("size_bytes"),
        F.col("b.modified_at").alias("modified_at"),
    )


def resume_point(listing: DataFrame, today: str) -> DataFrame:
    """The first day of the month after the latest landed monthly file, else today minus a year."""
    name = F.regexp_extract("path", r"[^/]*$", 0)
    months = listing.where(F.col("path").startswith(LANDING_PREFIX) & name.rlike(MONTHLY_FILE)).select(
        F.concat_ws("_", F.regexp_extract(name, MONTHLY_FILE, 1), F.regexp_extract(name, MONTHLY_FILE, 2)).alias("ym")
    )
    latest = months.agg(F.max("ym").alias("latest_month"))
    first_day = F.to_date(F.concat(F.col("latest_month"), F.lit("_01")), "yyyy_MM_dd")
    return latest.select(
        "latest_month",
        F.coalesce(F.add_months(first_day, 1), F.add_months(F.lit(today).cast("date"), -12)).alias("resume_date"),
    )


def extraction_plan(users: DataFrame, lines: DataFrame, start: str, end: str) -> DataFrame:
    """Every diner-day from ``start`` to ``end`` (both included) with no landed line.

    Candidate days are generated per diner (no join), and loaded days are
    reduced to distinct (user_id, day) keys before the anti join, so a diner
    with many lines per day ships one key per day.
    """
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    candidates = (
        users.select("user_id").distinct()
        .select("user_id", F.explode(days).alias("date"))
        .withColumn("day_text", F.date_format("date", "yyyy-MM-dd"))
    )
    loaded = (
        lines.where((F.col("date") >= start) & (F.col("date") <= end))
        .select("user_id", F.col("date").alias("day_text"))
        .distinct()
    )
    missing = candidates.join(loaded, ["user_id", "day_text"], "left_anti")
    return missing.select("user_id", "date", F.date_format("date", "yyyy_MM").alias("month"))
