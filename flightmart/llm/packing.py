"""Packing token pieces into training sequences of fixed capacity.

How many pieces there are of each length decides the packing, so it is
planned from these counts alone. Exact complements come first: for the
longest pieces left, a single piece, a pair or a triple whose lengths fill the
gap to the last token, as often as the counts allow. Best fit places the rest.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.encoding import word_encoder
from flightmart.llm.tables import keep

CAPACITY = 4096
#: Pieces that a task hands on at a time.
BATCH = 2048

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.binary()), ("ids_crc32", pa.int64()), ("block", pa.int64()), ("nth", pa.int64())])


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, spaces_join: bool = False,
                 capacity: int = CAPACITY) -> DataFrame:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and cut it into pieces of at most ``capacity`` ids.

    ``end_id`` closes each document. ``ids`` are little-endian unsigned 32-bit
    integers. ``block`` and ``nth`` number the pieces of equal length within
    their task. Null texts are empty and give the one piece of ``end_id``.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block = word_encoder(shipped.value, spaces_join), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        rows = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.ids(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    n = len(part) // 4
                    rows.append((doc_id, piece, at // 4, n, part, crc32(part), block, seen[n]))
                    seen[n] += 1
                if len(rows) >= BATCH:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long, block long, nth long")


def _complement(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One to three available lengths that sum to ``gap``, the longest possible first."""
    if left[gap]:
        return (gap,)
    available = left[:gap + 1] > 0

    def pair(total: int) -> tuple[int, ...] | None:
        a = np.flatnonzero(available[(total + 1) // 2:total] & available[total // 2:0:-1][:total - (total + 1) // 2])
        return (int(a[-1]) + (total + 1) // 2, total - int(a[-1]) - (total + 1) // 2) if len(a) else None

    if gap > 1 and (found := pair(gap)):
        return found
    for a in np.flatnonzero(available[:max(gap - 1, 0)])[::-1].tolist():
        if a * 3 < gap:
            break
        if found := pair(gap - a):
            return a, *found
    return None


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces of each length in a sequence) and how many sequences follow each.

    ``counts`` has the number of pieces by length. The work depends on the
    number of different lengths, not of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[dict[int, int], int]] = [({capacity: 1}, int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    rest: dict[int, int] = {}
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            # Three more pieces, none longer than this one, cannot fill a larger gap.
            found = _complement(left, capacity - length) if 4 * length >= capacity else None
            pattern = Counter((length, *found)) if found else None
            times = min(int(left[v]) // k for v, k in pattern.items()) if pattern else 0
            if not times:
                rest[length] = int(left[length])
                left[length] = 0
                break
            for v, k in pattern.items():
                left[v] -= k * times
            plan.append((dict(pattern), times))
    # Best fit over what is left; sequences that hold the same lengths are one entry.
    open_: dict[int, list[tuple[dict[int, int], int]]] = defaultdict(list)
    for length, n in rest.items():
        while n:
            gap = min((g for g, group in open_.items() if g >= length and group), default=0)
            if not gap:
                each = min(capacity // length, n)
                open_[capacity - each * length].append(({length: each}, n // each))
                n %= each
                continue
            pattern, times = open_[gap].pop()
            each = min(gap // length, n)
            filled = min(times, n // each)
            if filled < times:
                open_[gap].append((pattern, times - filled))
            open_[gap - each * length].append((pattern | {length: pattern.get(length, 0) + each}, filled))
            n -= each * filled
    return plan + [entry for group in open_.values() for entry in group]


@dataclass
class Places:
    """Where the n-th piece of a length goes, as runs of pieces under one pattern."""

    keys: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, plan: list[tuple[dict[int, int], int]]) -> Places:
        used: Counter[int] = Counter()
        runs, sequence = [], 0
        for pattern, times in plan:
            offset = 0
            for length, each in pattern.items():
                runs.append((length << 48 | used[length], used[length], each, sequence, offset))
                used[length] += each * times
                offset += each * length
            sequence += times
        return cls(*np.array(sorted(runs), np.int64).reshape(-1, 5).T)

    def find(self, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece, given its length and number among those of its length."""
        run = np.searchsorted(self.keys, length << 48 | nth, "right") - 1
        inside = nth - self.first[run]
        return self.sequence[run] + inside // self.each[run], self.offset[run] + inside % self.each[run] * length


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place every piece of :func:`token_pieces` into a sequence.

    ``pieces`` must be stored, as :func:`flightmart.llm.tables.keep` does: it
    is read twice. Adds ``sequence_id`` and ``offset`` (from 0, without gaps)
    and drops the numbering columns.
    """
    blocks = pieces.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    shipped = pieces.sparkSession.sparkContext.broadcast(Places.of(plan_sequences(counts, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, nth):
        import pandas as pd

        return pd.DataFrame(dict(zip(("sequence_id", "offset"), shipped.value.find(length.to_numpy(), nth.to_numpy()))))

    return (pieces.join(blocks, ["length", "block"])
            .withColumn("at", place("length", F.col("nth") + F.col("before")))
            .select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "at.sequence_id", "at.offset"))


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, spaces_join: bool = False,
                   capacity: int = CAPACITY) -> DataFrame:
    """Encode, cut and pack all texts of ``docs``: one row per piece with its ids and its place."""
    return pack_pieces(keep(token_pieces(docs, tokenizer_json, end_id, spaces_join, capacity), "pieces"), capacity)
