"""Language-model scores of whole documents from a gated recurrent network.

The output is factored by word class: the network predicts the next word's
class, and counts over the whole training corpus predict the word within it.
The most frequent words are classes of their own, all others are classed by
their ending. The state is carried from window to window, so a document of any
length is learned from and scored as one sequence.

The network learns from every training text once. In each round all partitions start
from the same parameters and learn from their share of the round's texts; the mean of what they
reach, weighted by tokens, starts the next round.

Texts are encoded once, in blocks with vocabularies of their own. Counts meet by
word across blocks, and each block gets back only its own words' counts, so no
task or driver ever holds the corpus vocabulary.

A null text is empty and has the end token only. A null doc_id is not held out.
Repeated rows are scored, and counted, separately.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.workers import ship_by_value
from platewise.llm.gru import Adam, Params, backward, forward, new_layer
from platewise.llm.words import bound_arrow_batches, mix, split_words, utf8_bytes, word_hashes
from platewise.session import materialize

#: Classes: the end of a text, the most frequent words, and endings.
END, FREQUENT, ENDINGS = 0, 47, 80
CLASSES = 1 + FREQUENT + ENDINGS
HIDDEN = 24
SMOOTHING = 0.1
WINDOW, TOGETHER = 48, 256
#: Rounds of training, each on its share of the texts, and texts that are learned from side by side.
ROUNDS, LEARNED_TOGETHER = 3, 64


@dataclass
class Corpus:
    """Counts over all training tokens. ``frequent``: hashes of the words with classes of their own."""

    tokens: int
    distinct: int
    ends: int
    frequent: list[int]
    class_tokens: np.ndarray
    class_distinct: np.ndarray


@dataclass
class LanguageModel:
    layer: Params
    output: Params


def ending_class(vocabulary: pa.StringArray) -> np.ndarray:
    starts, raw = utf8_bytes(vocabulary)
    value = np.zeros(len(vocabulary), np.uint64)
    for back in (1, 2, 3):
        at = starts[1:] - back
        value = value * np.uint64(257) + np.where(at >= starts[:-1], raw[np.maximum(at, 0)].astype(np.uint64), np.uint64(256)) if len(raw) else value
    return (1 + FREQUENT + mix(value) % np.uint64(ENDINGS)).astype(np.int64)


BLOCK = "block long, doc_id array<long>, held_out array<boolean>, sizes array<long>, codes binary, word array<long>, ending array<int>, n array<long>"


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for k, batch in enumerate(batches):
        words = split_words(batch["text"], lower=True)
        train = ~np.asarray(batch["held_out"])[words.owners()] if len(words.codes) else np.zeros(0, bool)
        counts = np.bincount(words.codes[train], minlength=len(words.vocabulary))
        row = [(TaskContext.get().partitionId() << 32) + k, batch["doc_id"], batch["held_out"], words.counts, words.codes.astype(np.int32).tobytes(), word_hashes(words.vocabulary).view(np.int64), ending_class(words.vocabulary), counts]
        fields = [x.split() for x in BLOCK.split(", ")]
        kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()), "array<boolean>": pa.list_(pa.bool_())}
        yield pa.RecordBatch.from_arrays([_one(x, kinds[kind]) for x, (_, kind) in zip(row, fields)], [name for name, _ in fields])


def _one(value, kind: pa.DataType) -> pa.Array:
    """An array with ``value`` as its only element."""
    if not pa.types.is_list(kind):
        return pa.array([value], kind)
    values = value if isinstance(value, pa.Array) else pa.array(value)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values.cast(kind.value_type))


def _word_class(frequent: list[int]) -> Column:
    own = F.array_position(F.array(*map(F.lit, frequent)).cast("array<long>"), F.col("word"))
    return F.when(own > 0, own).otherwise(F.col("ending").cast("long"))


def count_corpus(blocks: DataFrame) -> tuple[Corpus, DataFrame]:
    """Corpus counts, and a table of every training word's count: word, ending, c."""
    listed = blocks.select(F.explode(F.arrays_zip("word", "ending", "n")).alias("x")).select("x.*").where("n > 0")
    totals = materialize(listed.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("c")), "word-counts")
    frequent = [r["word"] for r in totals.orderBy(F.desc("c"), "word").limit(FREQUENT).collect()]
    ends = blocks.agg(F.sum(F.size(F.filter("held_out", lambda x: ~x)))).first()[0] or 0
    class_tokens, class_distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in totals.groupBy(_word_class(frequent).alias("k")).agg(F.sum("c").alias("c"), F.count("*").alias("v")).collect():
        class_tokens[r["k"]], class_distinct[r["k"]] = r["c"], r["v"]
    return Corpus(int(class_tokens.sum()) + ends, int(class_distinct.sum()) + (ends > 0), ends, frequent, class_tokens, class_distinct), totals


def new_model(corpus: Corpus, seed: int = 3) -> LanguageModel:
    """A network that has seen class frequencies only."""
    layer = new_layer(np.random.default_rng(seed), CLASSES, HIDDEN)
    seen = corpus.class_tokens.copy()
    seen[END] = corpus.ends
    return LanguageModel(layer, {"w": np.zeros((HIDDEN, CLASSES), np.float32), "b": np.log(seen + 1).astype(np.float32)})


def _raised(model: LanguageModel, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class scores as powers of e below each row's highest score, their sums, and the highest scores."""
    scores = flat @ model.output["w"]
    scores += model.output["b"]
    top = scores.max(1)
    scores -= top[:, None]
    np.exp(scores, out=scores)
    return scores, scores @ np.ones(CLASSES, np.float32), top


def learn(model: LanguageModel, adam: Adam, classes: np.ndarray, starts: np.ndarray, rate_share: float) -> None:
    """Truncated backpropagation through time over whole sequences side by side; the state goes from window to window."""
    order = np.argsort(-np.diff(starts), kind="stable")
    starts, sizes = starts[:-1][order], np.diff(starts)[order]
    state, last = np.zeros((len(sizes), HIDDEN), np.float32), np.full(len(sizes), END)
    for a in range(0, int(sizes.max(initial=0)), WINDOW):
        going = int((sizes > a).sum())  # the longest come first
        at = a + np.arange(min(WINDOW, int(sizes[0]) - a))[:, None]
        inside = at < sizes[:going]
        target = classes[np.where(inside, starts[:going] + at, 0)]
        before = np.concatenate([last[None, :going], target[:-1]])
        state, last = _learn(model, adam, before, target, inside, state[:going], rate_share), target[-1]


def _learn(model: LanguageModel, adam: Adam, before: np.ndarray, target: np.ndarray, inside: np.ndarray, state: np.ndarray, rate_share: float) -> np.ndarray:
    """One window; returns the state that the next one starts from. Every token weighs the same."""
    trace: list = []
    states = forward(model.layer, before, state, trace)
    flat = states.reshape(-1, HIDDEN)
    weight = inside.ravel() / np.float32(WINDOW * LEARNED_TOGETHER)
    error, total, _ = _raised(model, flat)
    error *= (weight / total)[:, None]
    error[np.arange(len(error)), target.ravel()] -= weight
    output = {"w": flat.T @ error, "b": error.sum(0)}
    adam.update([backward(model.layer, before, trace, (error @ model.output["w"].T).reshape(states.shape)), output], rate_share)
    return states[-1]


def _tables(model: LanguageModel) -> list[np.ndarray]:
    return [*model.layer.values(), *model.output.values()]


def _train_part(model: LanguageModel, frequent: list[int], turn: int):
    """Rows of word, ending, held_out, sizes and codes in; the tokens learned from and the parameters reached out."""

    def train_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LanguageModel({k: v.copy() for k, v in model.layer.items()}, {k: v.copy() for k, v in model.output.items()})
        adam, seen = Adam([own.layer, own.output], 0.01), 0
        hashes = np.array(frequent, np.int64)
        order = np.argsort(hashes)
        for batch in batches:
            for k in range(len(batch)):
                value = lambda name: batch[name][k].values.to_numpy(zero_copy_only=False)
                word, kind, sizes = value("word"), value("ending").astype(np.int64), value("sizes")
                if len(hashes):
                    at = order[np.minimum(np.searchsorted(hashes[order], word), len(hashes) - 1)]
                    kind = np.where(hashes[at] == word, at + 1, kind)
                classes = np.insert(kind[np.frombuffer(batch["codes"][k].as_buffer(), np.int32)], np.cumsum(sizes), END)
                starts = np.append(0, np.cumsum(sizes + 1))
                texts = np.flatnonzero(~value("held_out"))
                texts = texts[np.argsort(sizes[texts], kind="stable")]
                groups = [texts[i : i + LEARNED_TOGETHER] for i in range(0, len(texts), LEARNED_TOGETHER)]
                groups = [g for i, g in enumerate(groups) if (i + turn) % ROUNDS == 0]
                for i in np.random.default_rng(turn).permutation(len(groups)):
                    chosen = np.sort(groups[i])
                    taken = np.concatenate([classes[starts[t] : starts[t + 1]] for t in chosen])
                    learn(own, adam, taken, np.append(0, np.cumsum(sizes[chosen] + 1)), 1 - 0.9 * turn / ROUNDS)
                    seen += len(taken)
        if seen:
            flat = np.concatenate([t.ravel() for t in _tables(own)]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([flat.tobytes()], pa.binary())], ["seen", "reached"])

    return train_part


def train(blocks: DataFrame, corpus: Corpus) -> LanguageModel:
    """A network that has learned from every text of ``blocks`` that is not held out, from its first word to its end."""
    model = new_model(corpus)
    for turn in range(ROUNDS):
        parts = blocks.select("word", "ending", "held_out", "sizes", "codes").mapInArrow(_train_part(model, corpus.frequent, turn), "seen long, reached binary")
        total, mean = 0, 0.0
        for r in parts.collect():
            total += r["seen"]
            mean = mean + r["seen"] * np.frombuffer(r["reached"], np.float32).astype(np.float64)
        if total:
            cuts = np.cumsum([t.size for t in _tables(model)])[:-1]
            for table, values in zip(_tables(model), np.split(mean / total, cuts)):
                table[:] = values.reshape(table.shape)
    return model


def class_scores(model: LanguageModel, classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Log probability of each document's class sequence; documents of like length run side by side."""
    sizes, out = np.diff(starts), np.zeros(len(starts) - 1)
    order, targets = np.argsort(-sizes, kind="stable"), np.ascontiguousarray(model.output["w"].T)
    for group in np.split(order, range(TOGETHER, len(order), TOGETHER)):
        state, last = np.zeros((len(group), HIDDEN), np.float32), np.full(len(group), END)
        for a in range(0, int(sizes[group].max(initial=0)), WINDOW):
            going = int((sizes[group] > a).sum())  # the longest come first
            group, state, last = group[:going], state[:going], last[:going]
            at = a + np.arange(min(WINDOW, int(sizes[group[0]]) - a))[:, None]
            inside = at < sizes[group]
            target = classes[np.where(inside, starts[group] + at, 0)]
            states = forward(model.layer, np.concatenate([last[None], target[:-1]]), state)
            flat = states.reshape(-1, HIDDEN)
            _, total, top = _raised(model, flat)
            # the target's own score anew, as its power may be too small to take a logarithm of
            own = np.einsum("ij,ij->i", flat, targets.take(target.ravel(), 0)) + model.output["b"][target.ravel()]
            picked = own - top - np.log(total)
            out[group] += (picked.reshape(target.shape) * inside).sum(0, dtype=np.float64)
            state, last = states[-1], target[-1]
    return out


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _score(model: LanguageModel, corpus: Corpus):
    def score(blocks: pa.Table, counts: pa.Table) -> pa.Table:
        names = [x.split()[0] for x in SCORES.split(", ")]
        found = []
        for k in range(len(blocks)):
            value = lambda name: blocks[name][k].values
            sizes, codes = value("sizes").to_numpy(), np.frombuffer(blocks["codes"][k].as_buffer(), np.int32)
            count, kind = value("n").to_numpy().copy(), value("ending").to_numpy().astype(np.int64)
            at = counts["code"].to_numpy()
            count[at], kind[at] = counts["c"].to_numpy(), counts["class"].to_numpy()
            ends = np.cumsum(sizes)
            tokens = np.insert(codes.astype(np.int64), ends, len(count))  # the end follows each text
            count, kind = np.append(count, corpus.ends), np.append(kind, END)
            starts = np.append(0, np.cumsum(sizes + 1))
            own = kind <= FREQUENT
            within = np.where(own, 0.0, np.log10((count + SMOOTHING) / (corpus.class_tokens[kind] + SMOOTHING * (corpus.class_distinct[kind] + 1))))
            base = np.log10((count + SMOOTHING) / (corpus.tokens + SMOOTHING * (corpus.distinct + 1)))
            total = lambda per_word: np.add.reduceat(per_word[tokens], starts[:-1])
            scores = class_scores(model, kind[tokens], starts) / np.log(10) + total(within)
            columns = [value("doc_id"), value("held_out"), sizes + 1, total((count > 0).astype(np.int64)), np.full(len(sizes), corpus.tokens), total(base), scores]
            found.append(pa.table([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names))
        kinds = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}
        return pa.concat_tables(found) if found else pa.schema([(x.split()[0], kinds[x.split()[1]]) for x in SCORES.split(", ")]).empty_table()

    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores ``docs`` (doc_id, text, held_out), learning from those not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (by word counts alone) and score, both log10.
    """
    bound_arrow_batches(docs.sparkSession)  # each batch becomes a block
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "held_out")
    blocks = materialize(docs.mapInArrow(_encode, BLOCK), "encoded")
    corpus, totals = count_corpus(blocks)
    model = train(blocks, corpus)
    own = blocks.select("block", F.posexplode(F.arrays_zip("word", "n")).alias("code", "x")).select("block", "code", "x.*")
    known = totals.select(F.col("word").alias("of_word"), "c", _word_class(corpus.frequent).alias("class"))
    news = own.join(known, F.col("word") == F.col("of_word")).where((F.col("c") != F.col("n")) | (F.col("class") <= FREQUENT))
    news = news.select(F.col("block").alias("of_block"), "code", "c", "class")
    return blocks.drop("word").groupBy("block").cogroup(news.groupBy("of_block")).applyInArrow(_score(model, corpus), SCORES)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document's text; a tenth of documents, by id, is never learned from."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", held.alias("held_out")))


ship_by_value(__name__)
