"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads each word's bytes in both directions and labels every byte;
a document's probabilities are the mean over all bytes of all its words. Since
the state starts afresh with each word, a batch of texts costs one pass over
its distinct words, however often they occur. Words above ``PIECE`` bytes are
read in pieces.

A text that is null or has no letter gets ``und`` with score 0, and so does
every text when there is no labelled example. Repeated rows are labelled alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.workers import ship_by_value
from platewise.llm.gru import Adam, Params, backward, forward, new_layer, softmax
from platewise.llm.words import as_array, small_batches, split_words, utf8_bytes

UNKNOWN = "und"
PIECE = 24
HIDDEN = 16
#: Bounds of the training sample: documents for each language, and characters of each.
SAMPLE_DOCS, SAMPLE_CHARS = 256, 4000
STEPS, BATCH = 700, 256


@dataclass
class LanguageModel:
    languages: list[str]
    ahead: Params
    back: Params
    output: Params

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Language probabilities of each byte, for bytes shaped (steps, words)."""
        start = np.zeros((symbols.shape[1], HIDDEN), np.float32)
        states = np.concatenate([forward(self.ahead, symbols, start), forward(self.back, symbols[::-1], start)[::-1]], -1)
        return softmax(states @ self.output["w"] + self.output["b"])


def _pieces(vocabulary: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all words, and each piece's start, length and word."""
    starts, raw = utf8_bytes(vocabulary)
    sizes = np.diff(starts)
    count = -(-sizes // PIECE)
    word = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
    return raw, starts[word] + nth * PIECE, np.minimum(sizes[word] - nth * PIECE, PIECE), word


def word_probabilities(model: LanguageModel, vocabulary: pa.StringArray) -> np.ndarray:
    """For each word, the sum of its bytes' probabilities."""
    raw, start, size, word = _pieces(vocabulary)
    out = np.zeros((len(vocabulary), len(model.languages)))
    for length in range(1, PIECE + 1):
        found = np.flatnonzero(size == length)
        for some in np.split(found, range(2048, len(found), 2048)):
            if len(some):
                summed = model.probabilities(raw[start[some] + np.arange(length)[:, None]]).sum(0)
                np.add.at(out, word[some], summed)
    return out


def identify(model: LanguageModel | None, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` for whole texts."""

    def label_some(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        words = split_words(texts)
        lettered = np.asarray(pc.match_substring_regex(texts, r"\p{L}"))
        sums = word_probabilities(model, words.vocabulary)
        pooled = np.stack([np.bincount(words.owners(), sums[words.codes, k], len(texts)) for k in range(sums.shape[1])], 1)
        pooled /= np.maximum(pooled.sum(1, keepdims=True), 1e-9)
        names = np.where(lettered, np.array(model.languages, object)[pooled.argmax(1)], UNKNOWN)
        scores = np.where(lettered, np.minimum(pooled.max(1), 1.0), 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def label(texts: pa.Array) -> pa.Array:
        parts = [label_some(b["text"]) for b in small_batches([pa.record_batch([as_array(texts)], ["text"])])]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct({"lang_pred": pa.string(), "score": pa.float64()}))

    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return label(text)


def sample(labelled: DataFrame) -> DataFrame:
    """A bounded sample for training: in each language the least-hashed row of each of ``SAMPLE_DOCS`` buckets.

    Rows are chosen by doc_id first, so that no text is shuffled; at most
    ``SAMPLE_DOCS`` ids for each language are broadcast.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = F.xxhash64("doc_id", F.lit(1))
    chosen = known.groupBy("lang", F.pmod(order, F.lit(SAMPLE_DOCS))).agg(F.min_by("doc_id", order).alias("doc_id"))
    return known.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").select("doc_id", "lang", F.substring("text", 1, SAMPLE_CHARS).alias("text"))


def fit(labelled: DataFrame, seed: int = 7) -> LanguageModel | None:
    """Trains on a bounded sample of ``labelled`` (doc_id, text, lang) by backpropagation through time."""
    rows = sample(labelled).toPandas().sort_values(["doc_id", "lang", "text"])
    languages = sorted(rows["lang"].unique())
    words = split_words(pa.array(rows["text"], pa.string()))
    if not len(words.codes):
        return None
    raw, start, size, word = _pieces(words.vocabulary)
    label_of = np.searchsorted(languages, rows["lang"])
    first_piece = np.searchsorted(word, np.arange(len(words.vocabulary)))
    owner = label_of[words.owners()]
    rng = np.random.default_rng(seed)
    by_language = [np.flatnonzero(owner == k) for k in range(len(languages))]
    by_language = [x for x in by_language if len(x)]
    model = LanguageModel(languages, new_layer(rng, 256, HIDDEN), new_layer(rng, 256, HIDDEN), {"w": np.zeros((2 * HIDDEN, len(languages)), np.float32), "b": np.zeros(len(languages), np.float32)})
    adam = Adam([model.ahead, model.back, model.output], 0.02)
    lengths = size[first_piece]
    for step in range(STEPS):
        drawn = np.concatenate([rng.choice(x, 4 * BATCH // len(by_language)) for x in by_language])
        rng.shuffle(drawn)
        sizes = lengths[words.codes[drawn]]
        length = rng.choice(sizes)  # one length at a time, as often as it occurs
        drawn = drawn[sizes == length][:BATCH]
        symbols = raw[start[first_piece[words.codes[drawn]]] + np.arange(length)[:, None]]
        _train(model, adam, symbols, owner[drawn], 1 - 0.9 * step / STEPS)
    return model


def _train(model: LanguageModel, adam: Adam, symbols: np.ndarray, label: np.ndarray, rate_share: float) -> None:
    start = np.zeros((symbols.shape[1], HIDDEN), np.float32)
    ahead, back = [], []
    states = np.concatenate([forward(model.ahead, symbols, start, ahead), forward(model.back, symbols[::-1], start, back)[::-1]], -1)
    error = softmax(states @ model.output["w"] + model.output["b"])
    error[:, np.arange(len(label)), label] -= 1
    error /= error.shape[0] * error.shape[1]
    flat = error.reshape(-1, error.shape[-1])
    output = {"w": states.reshape(len(flat), -1).T @ flat, "b": flat.sum(0)}
    d = error @ model.output["w"].T
    adam.update([backward(model.ahead, symbols, ahead, d[..., :HIDDEN]), backward(model.back, symbols[::-1], back, d[::-1, :, HIDDEN:]), output], rate_share)


def held_out(doc_id: Column) -> Column:
    """A fixed third of documents, by id, which training leaves out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; only text is an input of the prediction."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(model, F.col("text")).alias("found")).select("doc_id", "held_out", "found.*")


ship_by_value(__name__)
