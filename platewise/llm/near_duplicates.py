"""Jaccard join on word shingles with adaptive multi-match prefixes.

Texts with equal shingle sets are one node. All tasks order shingles alike, rare
ones first by a sketch of the corpus. Similar sets must share ``need`` shingles
within their first |x| - t|x| + need; each document chooses ``need`` by the cost
it expects from the length of the lists it will meet. Nodes that share enough
form candidate clusters, and inside a cluster every link is found exactly, in
blocks of bounded size.

Every pair at or above the threshold is linked. A text with fewer words than a
shingle is one shingle; a text without words, or null, is linked with nothing.
A null doc_id gives way to any other as a component's smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.workers import ship_by_value
from platewise.llm.components import components
from platewise.llm.words import mix, shingle_sets, small_batches, split_words
from platewise.session import materialize

SHINGLE, PERCENT = 4, 85
#: Counters of the frequency sketch, and the pieces it is summed in. Any count gives right results; better ones give shorter lists.
COUNTERS, SLICES = 1 << 20, 64
#: The most shared shingles that a document may ask for, and the cost of a comparison in list entries.
MOST_NEEDED, COMPARISON = 6, 16
#: Longer lists are linked through their first member instead of pair by pair.
LONG_LIST = 128
#: Nodes in a block on average, and their shingles; a task compares two blocks.
BLOCK, BLOCK_SHINGLES = 1024, 1_000_000


def _overlap(size: np.ndarray | int, percent: int):
    """The least overlap of a set of ``size`` with any set similar to it."""
    return -(-percent * size // 100)


def _sets(batch: pa.RecordBatch, shingle: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and hashes of each text's shingle set, and a hash of the whole set (0: empty)."""
    starts, hashes = shingle_sets(split_words(batch["text"], lower=True), shingle)
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes)))
    return starts, hashes, mix(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64)).astype(np.int64) * (np.diff(starts) > 0)


def _measure(shingle: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        names = ["doc_id", "text_hash", "n", "node", "slice", "counts"]
        for batch in small_batches(batches):
            starts, hashes, node = _sets(batch, shingle)
            np.add.at(counts, (hashes % np.uint64(COUNTERS)).astype(np.int64), np.uint32(1))
            none = pa.nulls(len(node))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(np.diff(starts)), pa.array(node), none.cast(pa.int32()), none.cast(pa.binary())], names)
        none = pa.nulls(SLICES, pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, none, pa.array(range(SLICES), pa.int32()), pa.array([c.tobytes() for c in np.split(counts, SLICES)], pa.binary())], names)

    return measure


def _add_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
            total[k] = total.get(k, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array([c.tobytes() for c in total.values()], pa.binary())], ["slice", "counts"])


def _prefixes(counts: np.ndarray, shingle: int, percent: int):
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            starts, hashes, node = _sets(batch, shingle)
            seen = counts[(hashes % np.uint64(COUNTERS)).astype(np.int64)]
            chosen, needs = [], []
            for a, b in zip(starts[:-1], starts[1:]):
                order = np.lexsort((hashes[a:b], seen[a:b]))
                must = int(_overlap(b - a, percent))
                need = np.arange(1, max(min(MOST_NEEDED, must), 1) + 1)
                met = np.append(0, np.cumsum(seen[a:b][order]))[np.minimum(b - a - must + need, b - a)]
                best = int(need[(met * (1 + COMPARISON / need)).argmin()])  # at most met / need nodes share so many
                chosen.append(hashes[a:b][order[: b - a - must + best]])
                needs.append(best)
            bounds = np.append(0, np.cumsum([len(c) for c in chosen]))
            tokens = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *chosen]).view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(np.diff(starts)), pa.array(needs, pa.int32()), tokens], ["node", "n", "need", "tokens"])

    return prefixes


def _pairs(percent: int):
    """Rows sorted by token in, pairs of nodes that share it out; ``need`` is 0 for members of long lists."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((4, 0), np.int64)  # token, node, n, need; the token's list may go on in the next batch
        first, passed = None, 0  # of a long list that is being passed on

        def emit(a, b, need):
            return pa.RecordBatch.from_arrays([pa.array(np.asarray(x, np.int64)) for x in (a, b, need)], ["a", "b", "need"])

        def lists(rows: np.ndarray):
            bounds = np.append(np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1])), rows.shape[1]) if rows.size else np.zeros(1, int)
            sizes = np.diff(bounds)
            for size in np.unique(sizes[(sizes > 1) & (sizes <= LONG_LIST)]):
                members = rows[1:, bounds[:-1][sizes == size][:, None] + np.arange(size)]
                i, j = np.triu_indices(size, 1)
                for some in np.array_split(np.arange(members.shape[1]), max(1, members.shape[1] * len(i) // 500_000)):
                    left, right = members[:, some][:, :, i].reshape(3, -1), members[:, some][:, :, j].reshape(3, -1)
                    close = 100 * np.minimum(left[1], right[1]) >= percent * np.maximum(left[1], right[1])
                    yield emit(np.maximum(left[0], right[0])[close], np.minimum(left[0], right[0])[close], np.minimum(left[2], right[2])[close])
            for k in np.flatnonzero(sizes > LONG_LIST):
                members = rows[1, bounds[k] : bounds[k + 1]]
                yield emit(members[1:], np.full(len(members) - 1, members[0]), np.zeros(len(members) - 1))

        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], 1)
            if not rows.size:
                continue
            if first is not None:
                same = rows[0] == passed
                yield emit(rows[1, same], np.full(same.sum(), first), np.zeros(same.sum()))
                rows = rows[:, ~same]
                if not rows.size:
                    held = rows
                    continue
                first = None
            last = int(np.searchsorted(rows[0], rows[0, -1]))
            yield from lists(rows[:, :last])
            held = rows[:, last:]
            if held.shape[1] > LONG_LIST:
                yield from lists(held)
                first, passed, held = held[1, 0], held[0, 0], held[:, :0]
        yield from lists(held)

    return pairs


def _links(percent: int):
    """Exact links between the two blocks of a group, or within one; a forest that connects the same nodes comes out."""

    def links(group: pa.Table) -> pa.Table:
        nodes, block = group["node"].to_numpy(), group["block"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["hashes"]]
        sizes = np.array([len(s) for s in sets])
        token = np.unique(np.concatenate(sets), return_inverse=True)[1]
        owner = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(token, kind="stable")
        listed, bounds = owner[order], np.append(0, np.cumsum(np.bincount(token)))
        starts = np.append(0, np.cumsum(sizes))
        root = list(range(len(sets)))

        def find(k: int) -> int:
            while root[k] != k:
                root[k] = root[root[k]]
                k = root[k]
            return k

        across = block.min() != block.max()
        for k in np.flatnonzero(block == block.min()):
            own = token[starts[k] : starts[k + 1]]
            low, size = bounds[own], bounds[own + 1] - bounds[own]
            at = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
            shared = np.bincount(listed[at], minlength=len(sets))
            similar = 100 * shared >= percent * (sizes + sizes[k] - shared)
            similar &= (block != block[k]) if across else (np.arange(len(sets)) > k)
            for other in np.flatnonzero(similar).tolist():
                a, b = find(k), find(other)
                root[max(a, b)] = min(a, b)
        roots = np.array([find(k) for k in range(len(sets))])
        joined = roots != np.arange(len(sets))
        return pa.table([nodes[joined], nodes[roots[joined]]], ["a", "b"])

    return links


def measure_documents(docs: DataFrame, shingle: int) -> tuple[DataFrame, np.ndarray]:
    """doc_id, text_hash, n and node of every row, and the corpus's shingle counts in hashed counters."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    rows = materialize(texts.mapInArrow(_measure(shingle), "doc_id long, text_hash long, n long, node long, slice int, counts binary"), "sets")
    sums = rows.where("slice is not null").select("slice", "counts").repartition("slice").mapInArrow(_add_slices, "slice int, counts binary").collect()
    counts = np.zeros((SLICES, COUNTERS // SLICES), np.int64)
    for r in sums:
        counts[r["slice"]] = np.frombuffer(r["counts"], np.int64)
    return rows.where("slice is null").select("doc_id", "text_hash", "n", "node"), counts.ravel()


def _link(docs: DataFrame, shingle: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The measured rows of ``docs``, and each node's root and first document: that with the smallest id, null last."""
    docs = docs.select("doc_id", "text")
    measured, counts = measure_documents(docs, shingle)
    filled = measured.where("n > 0")
    firsts = filled.groupBy("node").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first"), F.max("n").alias("n"))

    prefixed = docs.select("text").mapInArrow(_prefixes(counts, shingle, percent), "node long, n long, need int, tokens array<long>").where("n > 0")
    once = prefixed.groupBy("node").agg(F.first(F.struct("n", "need", "tokens")).alias("x")).select("node", "x.*")
    entries = once.select(F.explode("tokens").alias("token"), "node", "n", "need").repartition("token").sortWithinPartitions("token", "node")
    shared = entries.mapInArrow(_pairs(percent), "a long, b long, need long")
    candidates = shared.groupBy("a", "b").agg(F.count("*").alias("shared"), F.min("need").alias("need")).where("shared >= need")
    cluster = materialize(components(candidates.select("a", "b")), "clusters")

    members = cluster.unionByName(cluster.select(F.col("root").alias("node"), "root").distinct())
    named = members.join(firsts.withColumnRenamed("node", "of_node"), F.col("node") == F.col("of_node"))
    many = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int")
    blocks = named.groupBy("root").agg(many.alias("blocks")).withColumnRenamed("root", "of_root")
    placed = named.join(blocks, F.col("root") == F.col("of_root")).withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
    wanted = placed.select(F.col("first.doc_id").alias("of_doc"), F.col("first.text_hash").alias("of_hash"), "node", "root", "block", "blocks")
    found = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.xxhash64("text") == F.col("of_hash"))).select("text", "node", "root", "block", "blocks")
    sets = found.withColumn("hashes", set_bytes(shingle)(F.col("text"))).drop("text").dropDuplicates(["node"])
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = sets.select("node", "root", "block", "hashes", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    linked = dealt.groupBy("root", "low", "high").applyInArrow(_links(percent), "a long, b long")

    root = components(linked)
    return measured, firsts.join(root.withColumnRenamed("node", "of_node"), F.col("node") == F.col("of_node"), "left").select("node", F.coalesce("root", "node").alias("root"), "first")


def join_similar(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Links the rows of ``docs`` (doc_id, text) at ``percent`` Jaccard similarity of their ``shingle``-word sets.

    Returns doc_id, text_hash, n_shingles and component_id, the smallest doc_id reachable by links.
    """
    measured, per_node = _link(docs, shingle, percent)
    return _with_component(measured, per_node.select("node", "root", "first.doc_id"))


def _with_component(measured: DataFrame, per_node: DataFrame) -> DataFrame:
    least = per_node.groupBy("root").agg(F.min("doc_id").alias("component_id")).withColumnRenamed("root", "of_root")
    named = per_node.join(least, F.col("root") == F.col("of_root")).select(F.col("node").alias("of_node"), "component_id")
    joined = measured.join(named, (F.col("node") == F.col("of_node")) & (F.col("n") > 0), "left")
    return joined.select("doc_id", "text_hash", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def set_bytes(shingle: int):
    """A column function: a text's shingle set as sorted 64-bit hashes."""

    @F.arrow_udf("binary")
    def hashed(texts: pa.Array) -> pa.Array:
        found = []
        for batch in small_batches([pa.record_batch([texts], ["text"])]):
            starts, hashes = shingle_sets(split_words(batch["text"], lower=True), shingle)
            found += [hashes[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
        return pa.array(found, pa.binary())

    return hashed


def keep_first(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar ones, that with the smallest id; columns unchanged.

    Rows that repeat both id and text are one document, of which one row stays; null ids count as equal here.
    """
    measured, per_node = _link(docs, shingle, percent)
    firsts = per_node.groupBy("root").agg(F.min("first").alias("first")).select("first.doc_id", "first.text_hash")
    firsts = firsts.unionByName(measured.where("n = 0").select("doc_id", "text_hash").distinct()).toDF("first_doc", "first_hash")
    keys = measured.groupBy(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_hash")).agg(F.count("*").alias("copies"))
    marked = keys.join(firsts, F.col("of_doc").eqNullSafe(F.col("first_doc")) & (F.col("of_hash") == F.col("first_hash")), "left")
    listed = materialize(marked.where("first_hash is null or copies > 1").select("of_doc", "of_hash", F.col("first_hash").isNotNull().alias("stays")), "repeated")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("doc"), F.xxhash64("text").alias("hash"))
    same = F.col("doc").eqNullSafe(F.col("of_doc")) & (F.col("hash") == F.col("of_hash"))
    kept, repeated = rows.join(listed, same, "left_anti").select("row.*"), listed.where("stays").drop("stays")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(rows.join(repeated, same).dropDuplicates(["of_doc", "of_hash"]).select("row.*"))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of similar texts of every document."""
    return join_similar(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")).select("doc_id", "n_shingles", "component_id")


ship_by_value(__name__)
