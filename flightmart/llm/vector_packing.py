"""Packing training examples under several limits at once.

A training sequence may hold so many tokens, so many segments (pieces of
examples, between which attention is masked) and so many tokens that bear
loss. Each example needs some of all three, so packing is a bin-packing problem
with vectors. The next example is always the one whose needs point most in the
direction of the room that is left: the largest dot product among those that fit.

Tasks pack their own examples, a pool of them at a time, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.encoding import word_encoder

#: A pool takes in examples until it has this many, or this many tokens.
POOL, POOL_TOKENS = 128, 1 << 20
#: Pieces that a task hands on at a time.
BATCH = 2048

_PLACED = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("ids_crc32", pa.int64()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. ``tokens`` is a power of two."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096


@dataclass
class Example:
    """Ids of one example, of which those from ``loss_from`` on bear loss and those before ``at`` are placed."""

    doc_id: int | None
    ids: bytes
    loss_from: int = 0
    at: int = 0

    @property
    def size(self) -> int:
        return len(self.ids) // 4

    def needs(self) -> tuple[int, int, int]:
        """Tokens, segments and loss-bearing tokens of what is not placed yet."""
        return self.size - self.at, 1, self.size - max(self.at, self.loss_from)

    def fitting(self, tokens: int, loss_tokens: int) -> int:
        """How many of the next ids fit into so much room."""
        return min(self.size - self.at, tokens, max(self.loss_from - self.at, 0) + loss_tokens)


Piece = tuple[Example, int, int]


def fill(pool: list[Example], limits: Limits, cut: bool, tokens: int) -> list[Piece]:
    """One sequence of at most ``tokens`` tokens from ``pool``: examples with the start and length of their pieces.

    Whole examples are placed while any fits. With ``cut``, a part of another
    one then fills the gap, and a sequence that stays short of ``tokens`` because
    another limit is met gives back what exceeds a power of two. Without it, only
    examples that no empty sequence could hold are cut.
    """
    full = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    needs = np.array([e.needs() for e in pool], float)
    room = np.array([tokens, limits.segments, limits.loss_tokens], float)
    free = np.ones(len(pool), bool)
    pieces: list[Piece] = []

    def place(i: int, n: int) -> None:
        nonlocal room
        e = pool[i]
        loss = max(e.at + n - max(e.at, e.loss_from), 0)
        pieces.append((e, e.at, n))
        e.at += n
        free[i] = False
        room = room - (n, 1, loss)

    while room[0] > 0 and free.any():
        fit = free & (needs <= room).all(1)
        if not fit.any():
            break
        score = needs @ (room / full**2)
        i = int(np.where(fit, score, -1).argmax())
        place(i, int(needs[i, 0]))
    if room[0] > 0 and room[1] > 0 and (cut or not pieces):
        for i in np.argsort(np.where(free, -(needs @ (room / full**2)), np.inf), kind="stable")[:free.sum()]:
            if n := pool[i].fitting(int(room[0]), int(room[2])):
                place(int(i), n)
                break
    if cut and pieces:
        held = tokens - int(room[0])
        extra = held - (1 << held.bit_length() - 1) if held < limits.tokens else 0
        while extra:
            e, at, n = pieces.pop()
            back = min(extra, n)
            e.at -= back
            extra -= back
            if n > back:
                pieces.append((e, at, n - back))
    return pieces


def pack(examples: Iterator[Example], limits: Limits, cut: bool) -> Iterator[list[Piece]]:
    """Sequences for all ``examples``, in pieces; see :func:`fill`."""
    pool: list[Example] = []
    left, more = 0, True
    while True:
        while more and (left < limits.tokens or (len(pool) < POOL and left < POOL_TOKENS)):
            new = next(examples, None)
            if new is None:
                more = False
            elif new.size:
                pool.append(new)
                left += new.size
        if not pool:
            return
        # The last tokens make ever shorter sequences, each a power of two.
        tokens = limits.tokens if left >= limits.tokens or not cut else 1 << left.bit_length() - 1
        pieces = fill(pool, limits, cut, tokens)
        yield pieces
        left -= sum(n for _, _, n in pieces)
        pool = [e for e in pool if e.at < e.size]


def encode_examples(docs: DataFrame, tokenizer_json: str, end_id: int, spaces_join: bool = False) -> DataFrame:
    """``doc_id``, ``ids`` and ``loss_from`` of every row of ``docs`` (``doc_id``, ``text`` and, if there is one, ``prompt``).

    A prompt stands before the text and bears no loss. ``end_id`` closes each
    example. Null texts and prompts are empty. ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    shipped, end = docs.sparkSession.sparkContext.broadcast(tokenizer_json), end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shipped.value, spaces_join)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                prompts = [encoder.ids(p.as_py()) for p in part["prompt"]]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array([p + encoder.ids(t.as_py()) + end for p, t in zip(prompts, part["text"])], pa.binary()),
                     pa.array([len(p) // 4 for p in prompts], pa.int64())], ["doc_id", "ids", "loss_from"])

    prompt = F.col("prompt") if "prompt" in docs.columns else F.lit(None).cast("string").alias("prompt")
    return docs.select("doc_id", "text", prompt).mapInArrow(run, "doc_id long, ids binary, loss_from long")


def pack_examples(examples: DataFrame, limits: Limits = Limits(), cut: bool = False) -> DataFrame:
    """Place all ``examples`` (``doc_id``, ``ids``, ``loss_from``) into sequences within ``limits``.

    By default an example stays whole, unless it alone exceeds a limit. With
    ``cut``, examples are cut wherever a sequence is full. Then every
    sequence has ``limits.tokens`` tokens or a smaller power of two, so none needs
    padding if a trainer takes such lengths.

    Returns one row per piece: ``doc_id``, ``start`` (the example's ids
    before it), ``length``, ``ids``, ``ids_crc32``, ``doc_tokens`` (ids of the
    whole example), ``sequence_id`` and ``offset`` (from 0, without gaps).
    Each row is an example of its own, also if its ``doc_id`` is null or
    repeated. Examples without ids have no piece.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = (Example(doc_id.as_py(), ids.as_py() or b"", loss_from.as_py() or 0)
                for batch in batches for doc_id, ids, loss_from in zip(batch["doc_id"], batch["ids"], batch["loss_from"]))
        first, rows = TaskContext.get().partitionId() << 32, []
        for number, pieces in enumerate(pack(read, limits, cut)):
            offset = 0
            for e, at, n in pieces:
                ids = e.ids[4 * at:4 * (at + n)]
                rows.append((e.doc_id, at, n, ids, crc32(ids), e.size, first + number, offset))
                offset += n
            if len(rows) >= BATCH:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PLACED)], schema=_PLACED)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PLACED)], schema=_PLACED)

    return examples.select("doc_id", "ids", "loss_from").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
