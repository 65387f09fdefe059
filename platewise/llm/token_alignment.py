"""Alignment of two tokenizers' tokens over the bytes they share, with corpus-wide link counts.

Two tokenizers cut the same text at different places. Where both end a token, the
text falls into groups; inside a group every pair of tokens whose bytes overlap is
a link. How many documents link two ids tells which ids of one vocabulary stand
for which of the other, for example to carry embeddings or distilled logits over.

The tokens are aligned by run skipping along the diagonal: while both sides end
their tokens at the same bytes, doubling steps compare whole stretches of the two
end arrays at the current index shift. Where they part, the irregular group is
walked token by token, and the shift changes by its difference in tokens.

Both tokenizers cut before a single space between two other characters, so texts
are split there and each distinct part is encoded and aligned once for a batch.

A null or empty text has no tokens, nor has one that either tokenizer does not
give back byte for byte: its numbers are 0 and its digest is empty. Repeated rows
count as documents of their own. Other columns are left out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.workers import ship_by_value
from platewise.llm.token_ids import loaded_tokenizer, tokenizer_file
from platewise.llm.words import small_batches
from platewise.session import materialize

#: Bytes of text aligned at a time.
BATCH_BYTES = 4_000_000
#: A task forgets its aligned parts once it knows so many.
KNOWN_PARTS = 250_000
#: The links of most documents, whose counts every task gets: at most so many, the rest are joined.
COMMON_LINKS = 400_000

_BREAK = re.compile(r"(?<=\S)(?= \S)")
_NUMBERS = ("n_a", "n_b", "n_groups", "n_links")
_LINKED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a array<int>, b array<int>, times array<int>"


def align_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Aligns two rising arrays of token ends that share their last value.

    Returns the links as indexes of A and of B in order, and for either side
    whether a token ends a group.
    """
    a, b = ends_a.astype(np.int64).tobytes(), ends_b.astype(np.int64).tobytes()
    list_a, list_b = ends_a.tolist(), ends_b.tolist()
    n, m = len(list_a), len(list_b)
    links_a, links_b, inner_a, inner_b = [], [], [], []  # of irregular groups
    runs, i, j = [], 0, 0  # of one-to-one groups: where they start on both sides, their length
    while i < n:
        run, step, growing = 0, 1, True
        while step:
            low, high = i + run, i + run + step
            if high <= n and high + j - i <= m and a[8 * low : 8 * high] == b[8 * (low + j - i) : 8 * (high + j - i)]:
                run += step
                step = 2 * step if growing else step // 2
            else:
                growing = False
                step //= 2
        if run:
            runs.append((i, j, run))
            i, j = i + run, j + run
        if i == n:
            break
        links_a.append(i)
        links_b.append(j)
        while list_a[i] != list_b[j]:
            if list_a[i] < list_b[j]:
                inner_a.append(i)
                i += 1
            else:
                inner_b.append(j)
                j += 1
            links_a.append(i)
            links_b.append(j)
        i, j = i + 1, j + 1
    first_a, first_b, length = np.array(runs, np.int64).reshape(-1, 3).T
    step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    link_a = np.concatenate([np.repeat(first_a, length) + step, np.array(links_a, np.int64)])
    link_b = np.concatenate([np.repeat(first_b, length) + step, np.array(links_b, np.int64)])
    order = np.argsort(link_a + link_b, kind="stable")
    closes_a, closes_b = np.ones(n, bool), np.ones(m, bool)
    closes_a[inner_a] = False
    closes_b[inner_b] = False
    return link_a[order], link_b[order], closes_a, closes_b


def byte_level_pieces(tokenizer) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary, which writes each byte as a printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in set(printable)]
    byte = {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(others)}
    return [bytes(byte[c] for c in tokenizer.id_to_token(i) if c in byte) for i in range(tokenizer.get_vocab_size())]


def sentence_pieces(processor) -> list[bytes]:
    """The bytes of every id of a sentence-piece vocabulary."""
    def piece(i: int) -> bytes:
        text = processor.id_to_piece(i)
        return bytes([int(text[1:-1], 16)]) if processor.is_byte(i) else text.replace("▁", " ").encode()

    return [piece(i) for i in range(processor.get_piece_size())]


class Aligner:
    """Aligned parts of texts: sizes, links and groups as text, by the order in which the parts were met."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece

        self.a = loaded_tokenizer(byte_level)
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.bytes_a, self.bytes_b = byte_level_pieces(self.a), sentence_pieces(self.b)
        self.size_a, self.size_b = (np.array([len(x) for x in t], np.int64) for t in (self.bytes_a, self.bytes_b))
        # Each id as text, followed by the mark inside a group and by the one at the end of its side.
        self.text_a, self.text_b = (
            np.array([[f"{i}{mark}" for i in range(len(t))] for mark in marks], object)
            for t, marks in ((self.bytes_a, ",|"), (self.bytes_b, ",;"))
        )
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str | None] = []  # None: a tokenizer does not give the part back
        self.numbers = np.zeros((0, 4), np.int64)
        self.starts, self.links = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def number(self, text: str, new: list[str]) -> np.ndarray:
        """The numbers of the text's parts; parts not met before are added to ``new``."""
        known, out = self.known, []
        for part in _BREAK.split(" " + text):
            k = known.get(part)
            if k is None:
                k = known[part] = len(known)
                new.append(part)
            out.append(k)
        return np.array(out, np.int64)

    def learn(self, parts: list[str]) -> None:
        """Encodes and aligns new parts, all in one pair of end arrays."""
        ids_a = [e.ids for e in self.a.encode_batch_fast(parts, add_special_tokens=False)]
        ids_b = self.b.encode([p[1:] for p in parts], num_threads=1)  # it adds the space itself
        good = []
        for part, x, y in zip(parts, ids_a, ids_b):
            data = part.encode()
            good.append(b"".join([self.bytes_a[i] for i in x]) == data and b"".join([self.bytes_b[i] for i in y]) == data)
        ids_a = [x if g else [] for x, g in zip(ids_a, good)]
        ids_b = [y if g else [] for y, g in zip(ids_b, good)]
        count_a, count_b = (np.array([len(x) for x in ids], np.int64) for ids in (ids_a, ids_b))
        flat_a, flat_b = (np.array([i for x in ids for i in x], np.int64) for ids in (ids_a, ids_b))
        link_a, link_b, closes_a, closes_b = align_ends(np.cumsum(self.size_a[flat_a]), np.cumsum(self.size_b[flat_b]))

        # In the text of the groups, A's ids of a group stand before B's.
        group_a = np.cumsum(closes_a) - closes_a
        group_b = np.cumsum(closes_b) - closes_b
        upto_a, upto_b = np.cumsum(np.bincount(group_a)), np.cumsum(np.bincount(group_b))
        words = np.empty(len(flat_a) + len(flat_b), object)
        if len(words):
            words[np.arange(len(flat_a)) + np.append(0, upto_b)[group_a]] = self.text_a[closes_a.astype(int), flat_a]
            words[np.arange(len(flat_b)) + upto_a[group_b]] = self.text_b[closes_b.astype(int), flat_b]
        words = words.tolist()
        end = np.append(0, np.cumsum(count_a + count_b)).tolist()
        self.groups += ["".join(words[s:e]) if g else None for s, e, g in zip(end[:-1], end[1:], good)]

        edge_a = np.append(0, np.cumsum(count_a))
        n_groups = np.diff(np.append(0, np.cumsum(closes_a))[edge_a])
        n_links = np.diff(np.searchsorted(link_a, edge_a))
        self.numbers = np.concatenate([self.numbers, np.stack([count_a, count_b, n_groups, n_links], 1)])
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(n_links))
        self.links = np.append(self.links, flat_a[link_a] << 32 | flat_b[link_b])

    def document(self, parts: np.ndarray) -> tuple | None:
        """Numbers, digest and distinct links (with how often each occurs) of a text; None when it has no tokens."""
        groups = [self.groups[k] for k in parts.tolist()]
        if None in groups:
            return None
        length = self.starts[parts + 1] - self.starts[parts]
        at = np.arange(length.sum()) + np.repeat(self.starts[parts] - np.cumsum(length) + length, length)
        links, times = np.unique(self.links[at], return_counts=True)
        digest = hashlib.sha256("".join(groups)[:-1].encode()).hexdigest()
        return (*self.numbers[parts].sum(0).tolist(), digest, (links >> 32).astype(np.int32), (links & 0xFFFFFFFF).astype(np.int32), times.astype(np.int32))


def link_texts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Aligned tokens of each text of ``docs`` (doc_id, text): sizes, digest of the groups and distinct links."""
    nothing = (0, 0, 0, 0, "", *[np.zeros(0, np.int32)] * 3)
    names = [c.split()[0] for c in _LINKED.split(", ")]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, pieces)
        for batch in small_batches(batches, size=BATCH_BYTES):
            if len(aligner.known) > KNOWN_PARTS:
                aligner.forget()
            new: list[str] = []
            parts = [aligner.number(t, new) if t else None for t in batch["text"].to_pylist()]
            if new:
                aligner.learn(new)
            rows = [(aligner.document(p) if p is not None else None) or nothing for p in parts]
            columns = list(zip(*rows)) if rows else [[]] * 8
            arrays = [pa.array(c, pa.int64()) for c in columns[:4]] + [pa.array(columns[4], pa.string())]
            bounds = pa.array(np.append(0, np.cumsum([len(c) for c in columns[5]])), pa.int32())
            arrays += [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([np.zeros(0, np.int32), *c]))) for c in columns[5:]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(link, _LINKED)


def count_links(linked: DataFrame) -> DataFrame:
    """(a, b, docs, best): how many documents link two ids, and whether no other id of B has more with this one of A."""
    pairs = linked.select(F.explode(F.arrays_zip("a", "b")).alias("link")).groupBy("link.a", "link.b").agg(F.count(F.lit(1)).alias("docs"))
    pairs = materialize(pairs, "link-counts")
    top = pairs.groupBy("a").agg(F.max("docs").alias("top"))
    return pairs.join(top, "a").select("a", "b", "docs", (F.col("docs") == F.col("top")).alias("best"))


def _common(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The links of most documents, at most COMMON_LINKS of them: sorted keys, their counts and whether they are best."""
    top = counts.orderBy(F.desc("docs"), "a", "b").limit(COMMON_LINKS).toArrow()
    key = top["a"].to_numpy().astype(np.int64) << 32 | top["b"].to_numpy().astype(np.int64)
    order = np.argsort(key)
    return key[order], top["docs"].to_numpy()[order], top["best"].to_numpy()[order]


def align_texts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Alignment of every text under a byte-level and a sentence-piece tokenizer.

    ``n_best`` counts the links that are the most frequent for their id of A;
    ``count_sum`` adds up, over all links, in how many documents they occur.
    """
    linked = materialize(link_texts(docs, byte_level, pieces).withColumn("row", F.monotonically_increasing_id()), "linked-texts")
    counts = materialize(count_links(linked), "best-links")
    shared = docs.sparkSession.sparkContext.broadcast(_common(counts))
    found = "row long, n_best long, count_sum long, a array<int>, b array<int>, times array<int>"

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over the common links; the others are handed on."""
        keys, number, best = shared.value
        for batch in batches:
            a, b, times = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("a", "b", "times"))
            owner = np.repeat(np.arange(len(batch)), np.diff(batch["a"].offsets.to_numpy()))
            key = a << 32 | b
            at = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
            common = keys[at] == key if len(keys) else np.zeros(len(key), bool)
            total = np.zeros((2, len(batch)), np.int64)
            np.add.at(total[0], owner[common], times[common] * best[at[common]])
            np.add.at(total[1], owner[common], times[common] * number[at[common]])
            bounds = pa.array(np.append(0, np.cumsum(np.bincount(owner[~common], minlength=len(batch)))), pa.int32())
            rest = [pa.ListArray.from_arrays(bounds, pa.array(x[~common].astype(np.int32))) for x in (a, b, times)]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(total[0]), pa.array(total[1]), *rest], [c.split()[0] for c in found.split(", ")])

    sums = materialize(linked.select("row", "a", "b", "times").mapInArrow(look_up, found), "common-links")
    rare = sums.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("link")).select("row", "link.*")
    joined = rare.join(counts, ["a", "b"]).select("row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("docs")).alias("count_sum"))
    total = sums.select("row", "n_best", "count_sum").unionByName(joined).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return linked.drop("a", "b", "times").join(total, "row").select("doc_id", *_NUMBERS, "n_best", "count_sum", "groups_sha256")


def align_documents(spark: SparkSession, data_dir: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """All documents under the two tokenizers, by default the files of that kind in TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return align_texts(docs, byte_level or tokenizer_file("byte_bpe_50k.json"), pieces or tokenizer_file("piece_bpe_32k.model"))


ship_by_value(__name__)
