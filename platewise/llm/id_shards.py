"""Raw token-id shards with a minimal perfect hash index for access by document key.

A shard is two files. ``<name>.ids`` holds nothing but ids, little-endian, in two
bytes each where the vocabulary allows it. ``<name>.npz`` is its index: document
keys hash without collision to slots 0 to n - 1, and a slot gives a fingerprint,
which tells strangers apart, and the place of the key's first document; repeated
keys lie side by side. A lookup costs the same at any shard size.

Documents are written in ascending key order, null keys first and repeated keys
by a hash of their text. A null text holds the end id only. Tasks write under
names of their own and only finished ones are listed, so lost or repeated tasks
do no harm. Files go through ``pyarrow.fs``, to any store it knows.
"""

from __future__ import annotations

import io
import itertools
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from platewise.functions.workers import ship_by_value
from platewise.llm.token_ids import ENCODED_BYTES, encode, tokenizer_file
from platewise.llm.words import mix, small_batches
from platewise.session import fresh_path, materialize

NULL_KEY = np.iinfo(np.int64).min
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SEED = np.uint64(0x2545F4914F6CDD1D)
#: Ids read at a time.
READ_IDS = 4_000_000


class PerfectHash:
    """Maps n distinct keys to 0..n-1. On each level a key that is alone at its position stays; the others go on to the next."""

    def __init__(self, words: np.ndarray, ranks: np.ndarray, sizes: np.ndarray):
        self.words, self.ranks, self.sizes = words, ranks, sizes

    @staticmethod
    def _position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) * _STEP + _SEED * np.array([level + 1], np.uint64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = cls._position(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        bits = np.concatenate([np.zeros(0, bool), *levels])
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        held = np.bitwise_count(words).astype(np.int64)
        return cls(words, np.cumsum(held) - held, np.array([len(x) for x in levels], np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that was not built in gets any slot, or -1."""
        out, left, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = base + self._position(keys[left], level, size)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[here]] = (self.ranks[at >> 6] + np.bitwise_count(below))[here]
            left, base = left[~here], base + size
        return out


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64) + _SEED) >> np.uint64(32)).astype(np.uint32)


def open_store(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "file:///" + uri[5:].lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri)


class Shard:
    """Reads one shard."""

    def __init__(self, folder: str, name: str):
        self.store, base = open_store(folder)
        self.path = f"{base}/{name}.ids"
        with self.store.open_input_file(f"{base}/{name}.npz") as f:
            index = np.load(io.BytesIO(f.read()))
            self.keys, self.starts, self.prints, self.firsts, self.width = (index[k] for k in ("keys", "starts", "prints", "firsts", "width"))
            self.hash = PerfectHash(index["words"], index["ranks"], index["sizes"])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key's first document in the shard, or -1."""
        slots = self.hash.slots(keys)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == fingerprint(keys[known])
        return np.where(known, self.firsts[np.where(known, slots, 0)] if len(self.firsts) else -1, -1)

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids of documents ``first`` to ``last - 1``."""
        a, b = (int(self.starts[k]) * int(self.width) for k in (first, last))
        with self.store.open_input_file(self.path) as f:
            f.seek(a)
            return np.frombuffer(f.read(b - a), f"<u{int(self.width)}").astype(np.uint32)


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Writes ``docs`` (doc_id, text) to ``folder``; returns the finished shards: shard, name, n_docs, n_ids."""
    from tokenizers import Tokenizer

    width = 2 if max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        store, base = open_store(folder)
        store.create_dir(base)
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex[:8]}"
        keys, sizes = [], []
        with store.open_output_stream(f"{base}/{name}.ids") as out:
            for batch in small_batches(itertools.chain([first], batches), size=2 * ENCODED_BYTES):
                starts, ids = encode(tokenizer, batch["text"], end_id)
                out.write(ids.astype(f"<u{width}").tobytes())
                keys.append(batch["doc_id"].fill_null(NULL_KEY).to_numpy())
                sizes.append(np.diff(starts))
        keys, starts = np.concatenate(keys), np.append(0, np.cumsum(np.concatenate(sizes)))
        distinct, firsts = np.unique(keys, return_index=True)
        table = PerfectHash.build(distinct)
        slot = table.slots(distinct)
        prints, places = np.empty(len(distinct), np.uint32), np.empty(len(distinct), np.int64)
        prints[slot], places[slot] = fingerprint(distinct), firsts
        packed = io.BytesIO()
        np.savez(packed, keys=keys, starts=starts, prints=prints, firsts=places, width=width, words=table.words, ranks=table.ranks, sizes=table.sizes)
        with store.open_output_stream(f"{base}/{name}.npz") as out:
            out.write(packed.getvalue())
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (shard, name, len(keys), int(starts[-1]))], ["shard", "name", "n_docs", "n_ids"])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return materialize(ordered.mapInArrow(write, "shard long, name string, n_docs long, n_ids long"), "shard-list")


def read_shards(shards: DataFrame, folder: str) -> DataFrame:
    """What the files say of every document, each found through the index: doc_id, start among all ids, n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(batch["name"].to_pylist(), batch["before"].to_pylist()):
                shard = Shard(folder, name)
                nth = np.arange(len(shard.keys))
                same = np.append(True, shard.keys[1:] != shard.keys[:-1])
                place = shard.find(shard.keys) + nth - np.maximum.accumulate(np.where(same, nth, 0))
                if not np.array_equal(place, nth):
                    raise ValueError(f"index of {name} does not match its documents")
                cuts = np.searchsorted(shard.starts, np.arange(0, shard.starts[-1] + READ_IDS, READ_IDS))
                for a, b in zip(cuts[:-1], cuts[1:]):
                    b = min(b, len(nth))
                    if a < b:
                        starts, ids = shard.starts[a : b + 1], shard.ids(a, b)
                        sums = [zlib.crc32(ids[x:y]) for x, y in zip(starts[:-1] - starts[0], starts[1:] - starts[0])]
                        keys = pa.array(shard.keys[a:b], mask=shard.keys[a:b] == NULL_KEY)
                        yield pa.RecordBatch.from_arrays([keys, pa.array(before + starts[:-1]), pa.array(np.diff(starts)), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    listed = shards.select("name", before.alias("before"))  # one row for each shard
    return listed.repartition(shards.sparkSession.sparkContext.defaultParallelism * 4, "name").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def round_trip_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Writes the ids of all documents as shards and returns what reading them back gives."""
    folder = fresh_path(spark, "id-shards")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return read_shards(write_shards(docs, folder, tokenizer or tokenizer_file("word_bpe_49k.json")), folder)


ship_by_value(__name__)
