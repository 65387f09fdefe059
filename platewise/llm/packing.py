"""Vector bin packing of examples into training sequences.

Sequences have simultaneous limits on tokens, segments and loss-bearing tokens.
A sequence takes, again and again, the waiting piece whose demands point most
in the direction of the room that is left (the greatest dot product). Where
cutting is allowed and no piece fits, the best one is cut to fill the sequence.

Each task packs its own rows as they stream by, so nothing is shuffled; at most
one sequence for each task stays partly empty. Pieces lie gapless in a sequence.
An example without tokens gets no piece. Repeated rows are packed separately.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.workers import ship_by_value
from platewise.llm.token_ids import ENCODED_BYTES, encode, tokenizer_file
from platewise.llm.words import give_back_memory, small_batches

#: Pieces that wait in a task for a place; a choice looks at all of them.
WAITING = 1024
#: Packed pieces that a task hands on at once.
ROWS = 20_000


@dataclass(frozen=True)
class Limits:
    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024

    @property
    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], float)


class Packer:
    """Places pieces ``(example, start, length)``; the last ``loss`` tokens of an example bear loss."""

    def __init__(self, limits: Limits, cut: bool, first_sequence: int = 0):
        self.limits, self.cut, self.sequence = limits, cut, first_sequence
        self.piece = np.zeros((2 * WAITING, 5), np.int64)  # example, start, length, example's length, its loss tokens
        self.waiting = 0
        self.whole = min(limits.tokens, limits.loss_tokens)
        self.placed: list[tuple[int, int, int, int, int]] = []

    def _demands(self, piece: np.ndarray) -> np.ndarray:
        end = piece[:, 1] + piece[:, 2]
        loss = np.maximum(0, end - np.maximum(piece[:, 1], piece[:, 3] - piece[:, 4]))
        return np.stack([piece[:, 2], np.ones(len(piece), np.int64), loss], 1)

    def add(self, example: int, length: int, loss: int) -> None:
        start = 0
        while length - start > self.whole or (self.cut and length - start == self.whole):  # these fill a sequence alone
            self.placed.append((example, start, self.whole, self.sequence, 0))
            self.sequence += 1
            start += self.whole
        if start < length:
            self.piece[self.waiting] = example, start, length - start, length, loss
            self.waiting += 1
            if self.waiting == WAITING:
                self.pack(WAITING // 2)

    def pack(self, leave: int = 0) -> None:
        """Fills sequences until at most ``leave`` pieces wait."""
        limit = self.limits.vector
        while self.waiting > leave:
            room, offset = limit.copy(), 0
            while self.waiting and room.min() >= 1:
                piece = self.piece[: self.waiting]
                demand = self._demands(piece)
                score = (demand / limit) @ (room / limit)
                fits = (demand <= room).all(1)
                if fits.any():
                    k = int(np.where(fits, score, -1).argmax())
                    example, start, length = (int(x) for x in piece[k, :3])
                    self.waiting -= 1
                    piece[k] = piece[self.waiting]
                elif self.cut:
                    k = int(score.argmax())
                    example, start, length = int(piece[k, 0]), int(piece[k, 1]), int(min(room[0], room[2]))
                    piece[k, 1] += length
                    piece[k, 2] -= length
                    demand[k] = length, 1, length
                else:
                    break
                self.placed.append((example, start, length, self.sequence, offset))
                offset += length
                room -= demand[k]
            self.sequence += 1


def _first_sequence() -> int:
    """Sequence numbers of a task start where no other task's can reach."""
    return TaskContext.get().partitionId() << 36


def pack_examples(examples: DataFrame, limits: Limits = Limits(), cut: bool = False) -> DataFrame:
    """Places ``examples`` (example_id, n_tokens, n_loss), whole unless longer than a sequence.

    Null counts are 0. Returns a row for each piece: example_id, start, length, sequence_id, offset.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, keys = Packer(limits, cut, _first_sequence()), {}

        def done() -> pa.RecordBatch:
            rows, packer.placed = packer.placed, []
            out = [[keys[r[0]] for r in rows], *([r[k] for r in rows] for k in range(1, 5))]
            for old in keys.keys() - set(packer.piece[: packer.waiting, 0].tolist()):
                del keys[old]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], ["example_id", "start", "length", "sequence_id", "offset"])

        number = 0
        for batch in batches:
            for key, tokens, loss in zip(*(c.to_pylist() for c in batch.columns)):
                keys[number] = key
                packer.add(number, tokens or 0, min(loss or 0, tokens or 0))
                number += 1
            yield done()
        packer.pack()
        yield done()

    return examples.select(F.col("example_id").cast("long"), F.col("n_tokens").cast("long"), F.col("n_loss").cast("long")).mapInArrow(pack, "example_id long, start long, length long, sequence_id long, offset long")


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_texts(docs: DataFrame, tokenizer: str, end_id: int = 0, limits: Limits = Limits()) -> DataFrame:
    """Encodes the texts of ``docs`` (doc_id, text), cuts them freely and packs them into full sequences."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, held, number = Packer(limits, True, _first_sequence()), {}, 0

        def done() -> pa.RecordBatch:
            rows, packer.placed = packer.placed, []
            columns = [[], [], [], [], [], [], []]
            for k, start, length, sequence, offset in rows:
                doc_id, ids = held[k]
                for column, value in zip(columns, (doc_id, start, length, zlib.crc32(ids[start : start + length]), len(ids), sequence, offset)):
                    column.append(value)
            kept = set(packer.piece[: packer.waiting, 0].tolist())
            for old in held.keys() - kept:
                del held[old]
            for k in kept:
                held[k] = held[k][0], held[k][1].copy()  # lets go of the batch
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in PIECES.split(", ")])

        for batch in small_batches(batches, size=ENCODED_BYTES):
            starts, ids = encode(tokenizer, batch["text"], end_id)
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), starts[:-1].tolist(), starts[1:].tolist()):
                held[number] = doc_id, ids[a:b]
                packer.add(number, b - a, b - a)
                number += 1
                if len(packer.placed) >= ROWS:
                    yield done()
            yield done()
        packer.pack()
        yield done()
        held.clear()
        give_back_memory()  # the worker lives on

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES)


def pack_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens. ``tokenizer`` defaults to the byte-level file in TOKENIZER_DIR."""
    return pack_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer or tokenizer_file("byte_bpe_50k.json"))


ship_by_value(__name__)
