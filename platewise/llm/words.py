"""Words and word shingles of whole Arrow batches of texts, without a Python loop per word.

A word is a run of characters other than space and the ASCII controls 9 to 13.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from platewise.functions.workers import ship_by_value

#: Bytes in a batch between Spark and Python; a longer row is a batch of its own.
ARROW_BYTES = 16 << 20
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of a batch: text i holds ``codes[starts[i]:starts[i + 1]]``, indexes into ``vocabulary``."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.StringArray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def as_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, bytes)``: text i of an array without nulls is ``bytes[starts[i]:starts[i + 1]]``."""
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return bounds - bounds[0], data


def bound_arrow_batches(spark: SparkSession, size: int = ARROW_BYTES) -> None:
    """Has Spark hand rows to Python in batches of ``size`` bytes, where it would otherwise fill 10,000 rows of any length."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def give_back_memory() -> None:
    """Returns free memory of Arrow and of the C library, where it can, to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of glibc
    if trim:
        trim(0)


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, which bounds the arrays made from them.

    What is no longer used goes back to the system after each, as workers live on between tasks.
    """
    for batch in batches:
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64))
        cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, size)), [0, len(ends)]))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield batch.slice(a, b - a)
            give_back_memory()


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Splits every text into words; a null text has none. ``lower`` lower-cases A-Z only."""
    texts = pc.fill_null(as_array(texts), "")
    if lower:
        texts = pc.ascii_lower(texts)
    pieces = pc.ascii_split_whitespace(texts)
    flat, bounds = pieces.flatten(), pieces.offsets.to_numpy().astype(np.int64)
    filled = np.asarray(pc.greater(pc.binary_length(flat), 0))
    before = np.concatenate([[0], np.cumsum(filled)])
    encoded = flat.filter(pa.array(filled)).dictionary_encode()
    return Words(before[bounds - bounds[0]], encoded.indices.to_numpy().astype(np.int64), encoded.dictionary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; ``np.unique`` hashes numbers such as these slowly."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: equal inputs stay equal, close inputs spread out."""
    v = values ^ (values >> np.uint64(30))
    v = v * _MIX[0]
    v ^= v >> np.uint64(27)
    v = v * _MIX[1]
    return v ^ (v >> np.uint64(31))


def word_hashes(vocabulary: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each distinct word, the same in every task."""
    if len(vocabulary) == 0:
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False), categorize=False)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each text as sorted 64-bit hashes.

    Returns ``(starts, hashes)``. A text with fewer words than ``size`` has its
    whole word sequence as its one shingle; a text without words has none.
    """
    hashed = word_hashes(words.vocabulary)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    counts, first = words.counts, words.starts[:-1]
    windows = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    starts = np.concatenate([[0], np.cumsum(windows)])
    at = np.arange(starts[-1]) + np.repeat(first - starts[:-1], windows)
    width = np.repeat(np.minimum(counts, size), windows)
    value = width.astype(np.uint64)
    for k in range(size):
        inside = k < width
        taken = np.where(inside, at + k, 0)
        value = np.where(inside, mix(value + hashed[taken] + _STEP), value) if len(at) else value
    sets = [np.unique(value[a:b]) for a, b in zip(starts[:-1], starts[1:])]
    return np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64), np.concatenate([np.zeros(0, np.uint64), *sets])


ship_by_value(__name__)
