"""Quality rules with thresholds that adapt to each language and source.

Every document is measured once; Spark merges quantile sketches of the measures
for each (language, source), and a document fails where it lies far above what
is usual there. Two fixed base rules come first: at least 50 words, and at most
half of the words inside repeated three-word windows.

A null text has no words and fails the base rules. Null languages and sources
form groups of their own. Repeated rows are measured and judged alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from platewise.functions.workers import ship_by_value
from platewise.llm.words import Words, as_array, distinct, small_batches, split_words, utf8_bytes
from platewise.session import materialize

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3
#: Text measured at a time; the running sums take many times its size.
MEASURED_BYTES = 2_000_000
#: Spread above the upper quartile, in interquartile ranges, that still counts as usual.
FENCE = 3.0
#: Groups with fewer documents use the merged sketch of their language.
MIN_GROUP = 30
#: Each share and the least excess over the upper quartile that can fail a document.
SHARES = {"symbol_share": 0.05, "repeat_share": 0.25, "dup_line_share": 0.35, "upper_share": 0.15}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper"]


def _sums(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    before = np.concatenate([[0], np.cumsum(flags)])
    return before[starts[1:]] - before[starts[:-1]]


def repeated_words(words: Words, window: int = WINDOW) -> np.ndarray:
    """For each text, the words inside windows that occur there at least twice."""
    base = np.int64(max(len(words.vocabulary), 1))
    out = np.zeros(len(words.starts) - 1, np.int64)
    for i, (a, b) in enumerate(zip(words.starts[:-1], words.starts[1:])):
        if b - a <= window:
            continue
        codes = words.codes[a:b]
        key = codes[: len(codes) - window + 1]
        for k in range(1, window):  # exact: each pair of numbers gets a number of its own
            if k > 1:
                key = np.unique(key, return_inverse=True)[1]
            key = key * base + codes[k : len(codes) - window + 1 + k]
        order = np.argsort(key, kind="stable")
        same = key[order[1:]] == key[order[:-1]]
        if same.any():
            inside = np.zeros(len(codes), bool)
            at = np.concatenate([order[1:][same], order[:-1][same]])
            for k in range(window):
                inside[at + k] = True
            out[i] = inside.sum()
    return out


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measure(texts: pa.Array) -> pa.Array:
    """The measures of whole texts, as one struct."""
    parts = [_measure(b["text"]) for b in small_batches([pa.record_batch([as_array(texts)], ["text"])], size=MEASURED_BYTES)]
    return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in zip(*parts)] or [pa.array([], pa.int64())] * len(MEASURES), MEASURES)


def _measure(texts: pa.Array) -> list[np.ndarray]:
    texts = pc.fill_null(texts, "")
    words = split_words(texts)
    starts, raw = utf8_bytes(texts)
    points = (raw & 0xC0) != 0x80
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    table = np.zeros(256, bool)
    table[list(SYMBOLS.encode())] = True
    upper = (raw >= 65) & (raw <= 90)

    lines = pc.split_pattern(texts, "\n")
    flat = lines.flatten()
    filled = np.asarray(pc.greater(pc.binary_length(pc.ascii_trim_whitespace(flat)), 0))
    owner = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(lines)))[filled]
    code = flat.dictionary_encode()
    pairs = owner * max(len(code.dictionary), 1) + code.indices.to_numpy()[filled].astype(np.int64)
    n_lines = np.bincount(owner, minlength=len(texts))
    n_distinct = np.bincount(distinct(pairs) // max(len(code.dictionary), 1), minlength=len(texts))
    return [words.counts, _sums(points & ~blank, starts), _sums(table[raw], starts), n_lines - n_distinct, repeated_words(words), n_lines, _sums(upper, starts)]


def shares(m: Column) -> dict[str, Column]:
    per = lambda part, whole: F.coalesce(F.try_divide(m[part], m[whole]), F.lit(0.0))
    return {"symbol_share": per("n_symbols", "word_chars"), "repeat_share": per("n_repeat_words", "n_words"), "dup_line_share": per("n_dup_lines", "n_lines"), "upper_share": per("n_upper", "word_chars")}


def base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def thresholds(measured: DataFrame) -> DataFrame:
    """One row for each (lang, source): the highest usual value of each share.

    Sketches are built where the rows are and merged, so a source with a third
    of all rows costs no more than any other.
    """
    own = measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(s).alias(s) for s in SHARES))
    wide = own.groupBy("lang").agg(*(F.kll_merge_agg_double(s).alias(f"lang_{s}") for s in SHARES)).withColumnRenamed("lang", "of_lang")
    both = own.join(wide, F.col("lang").eqNullSafe(F.col("of_lang")))

    def limit(share: str, least: float) -> Column:
        sketch = F.when(F.col("n") >= MIN_GROUP, F.col(share)).otherwise(F.col(f"lang_{share}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + F.greatest(FENCE * (high - low), F.lit(least))).alias(f"max_{share}")

    return both.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *(limit(s, x) for s, x in SHARES.items()))


def _judged(measured: DataFrame, limits: DataFrame) -> DataFrame:
    here = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    usual = F.lit(True)
    for share in SHARES:
        usual = usual & (F.col(share) <= F.col(f"max_{share}"))
    return measured.join(limits, here, "left").withColumn("base_failed", base_failed(F.col("m"))).withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text, lang, source and any others) that pass, with their columns unchanged."""
    m = measure(F.col("text"))
    measured = docs.select("lang", "source", m.alias("m")).select("lang", "source", *(c.alias(s) for s, c in shares(F.col("m")).items()))
    limits = materialize(thresholds(measured), "quality-limits")  # of known size, so that Spark need not shuffle texts to join them
    rows = docs.select(F.struct(*docs.columns).alias("row"), "lang", "source", m.alias("m")).withColumns(shares(F.col("m")))
    return _judged(rows, limits).where("kept").select("row.*")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    measured = materialize(docs.select("doc_id", "lang", "source", measure(F.col("text")).alias("m")).withColumns(shares(F.col("m"))), "quality")
    return _judged(measured, thresholds(measured)).select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words", "base_failed", "kept", *SHARES)


ship_by_value(__name__)
