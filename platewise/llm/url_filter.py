"""URL filter: longest-match allow/block rules, and a character language-model ratio for the rest.

Two smoothed variable-order Markov models of URL bytes are counted with Spark,
one over URLs that a rule allows and one over URLs that a rule blocks. A URL
without a rule gets the verdict of the difference of its two log-likelihoods per
character, compared with a threshold calibrated on rule-decided URLs that the
counts leave out.

A null URL, or one without ``://``, has an empty host and path; a null URL is
scored as an empty text. Repeated rows are judged alike. When one of the two
classes has no example, every URL without a rule is allowed.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.workers import ship_by_value
from platewise.llm.words import as_array, mix

#: (host, path, verdict): holds for the host and its subdomains, and paths that start with the path.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
LONGEST = 6  # characters in the longest counted sequence: contexts of up to five
SLOTS = 1 << 18  # hashed counters for each class; bounds the model at any input size
BACKOFF = 4.0  # weight of the shorter context's estimate, in observations
HELD_OUT = 5  # one rule-decided URL in so many calibrates the threshold
BINS = 400  # score bins of the calibration, over -4 to 4 nats per character


@dataclass
class UrlModel:
    allowed: np.ndarray
    blocked: np.ndarray
    threshold: float


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + F.lit(3))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest fitting rule as text, and its verdict; null where none fits."""
    rule = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.when(fits, F.lit(rule_host + rule_path)).otherwise(rule)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def _sequences(urls: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Bounds of each URL among all characters, places in the URL, and for each length the slot of the sequence that ends there."""
    joined = [u.encode() + b"\x00" for u in pc.fill_null(as_array(urls), "").to_pylist()]  # ends with a mark of its own
    starts = np.concatenate([[0], np.cumsum([len(u) for u in joined])]).astype(np.int64)
    letters = np.frombuffer(b"".join(joined), np.uint8).astype(np.uint64)
    place = np.arange(len(letters)) - np.repeat(starts[:-1], np.diff(starts))
    slots, value = [], np.zeros(len(letters), np.uint64)
    for length in range(1, LONGEST + 1):
        back = np.concatenate([np.zeros(min(length - 1, len(letters)), np.uint64), letters[: max(len(letters) - length + 1, 0)]])
        value = mix(value * np.uint64(257) + back + np.uint64(length))
        slots.append((value % np.uint64(SLOTS)).astype(np.int64))
    return starts, place, slots


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, SLOTS), np.int64)
    for batch in batches:
        kinds = np.asarray(batch["allowed"])
        starts, place, slots = _sequences(batch["url"])
        kind = np.repeat(kinds.astype(np.int64), np.diff(starts))
        for length, slot in enumerate(slots, 1):
            whole = place >= length - 1
            for k in (0, 1):
                total[k] += np.bincount(slot[whole & (kind == k)], minlength=SLOTS)
    for k in (0, 1):
        slot = np.flatnonzero(total[k])
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(slot), k == 1)), pa.array(slot), pa.array(total[k][slot])], ["allowed", "slot", "n"])


def log_likelihood(counts: np.ndarray, starts: np.ndarray, place: np.ndarray, slots: list[np.ndarray]) -> np.ndarray:
    """Each URL's log-likelihood per character. Every context length refines the estimate of the next shorter one."""
    if not len(place):
        return np.zeros(len(starts) - 1)
    estimate = np.full(len(place), 1 / 257)
    for length, slot in enumerate(slots, 1):
        if length == 1:
            seen = np.full(len(place), float(counts.sum()) / LONGEST)
        else:
            seen = np.concatenate([[0.0], counts[slots[length - 2]][:-1]])
        refined = (counts[slot] + BACKOFF * estimate) / (np.maximum(seen, counts[slot]) + BACKOFF)
        estimate = np.where(place >= length - 1, refined, estimate)
    return np.add.reduceat(np.log(estimate), starts[:-1]) / np.diff(starts)


def ratio(model: UrlModel):
    """A column function: log-likelihood difference per character, positive towards the allowed URLs."""

    @F.arrow_udf("double")
    def score(urls: pa.Array) -> pa.Array:
        parts = _sequences(urls)
        return pa.array(log_likelihood(model.allowed, *parts) - log_likelihood(model.blocked, *parts))

    return score


def fit(decided: DataFrame) -> UrlModel | None:
    """Fits the two models on ``decided`` (url, allowed); None when a class is missing.

    Counting covers every URL outside the calibration share; only hashed
    counters and score bins, both of fixed size, reach the driver.
    """
    decided = decided.select("url", "allowed", (F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0).alias("held"))
    counted = decided.where("not held").select("url", "allowed").mapInArrow(_count, "allowed boolean, slot long, n long")
    found = counted.groupBy("allowed", "slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((2, SLOTS))
    counts[found["allowed"].astype(int), found["slot"]] = found["n"]
    if not counts.any(axis=1).all():
        return None
    model = UrlModel(counts[1], counts[0], 0.0)
    binned = F.least(F.greatest(F.floor((ratio(model)("url") + 4) * (BINS / 8)), F.lit(0)), F.lit(BINS - 1)).alias("bin")
    held = decided.where("held").select("allowed", binned).groupBy("allowed", "bin").count().toPandas()
    bins = np.zeros((2, BINS + 1))
    bins[held["allowed"].astype(int), held["bin"].astype(int) + 1] = held["count"]
    share = np.cumsum(bins, axis=1) / np.maximum(bins.sum(axis=1, keepdims=True), 1)
    errors = share[1] + 1 - share[0]  # allowed URLs below each bin's edge, blocked ones above it
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    model.threshold = float(best[len(best) // 2] / (BINS / 8) - 4)
    return model


def judge(pages: DataFrame, rules=RULES, url: str = "url") -> DataFrame:
    """Adds host, path, rule, score and verdict to ``pages``; existing columns of those names are replaced."""
    host, path = url_parts(F.col(url))
    parts = pages.withColumns({"host": host, "path": path})
    rule, verdict = matched_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.withColumns({"rule": rule, "verdict": verdict})
    model = fit(ruled.where(F.col("verdict").isNotNull()).select(F.col(url).alias("url"), (F.col("verdict") == "allow").alias("allowed")))
    if model is None:
        return ruled.withColumns({"score": F.lit(None).cast("double"), "verdict": F.coalesce("verdict", F.lit("allow"))})
    scored = ruled.withColumn("score", ratio(model)(F.col(url)))
    return scored.withColumn("verdict", F.coalesce("verdict", F.when(F.col("score") >= model.threshold, "allow").otherwise("block")))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every stored page: an explicit rule's, else the language models'."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict", "score")


ship_by_value(__name__)
