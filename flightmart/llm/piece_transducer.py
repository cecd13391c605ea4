"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer reads normalised characters and writes pieces. Its states are
the pieces written last, and an arc to the next piece costs nothing if merging
would leave the two side by side, and infinity if it would join letters across
their border first. Characters without a piece take arcs that write their
bytes. In the tropical semiring (costs add up, the least counts) the shortest
path through the composition with an input is then the pieces that merging in
order of score gives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from flightmart.llm.encoding import trim

SPACE = "▁"
#: Words, parts of words and piece pairs that a worker remembers of each; beyond this many it forgets the half that it met last.
REMEMBERED = 300_000
BATCH = 1024


class _Known(dict[str, bytes]):
    """Ids of words or parts of them, each found when first asked for."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        super().__init__()
        self.find = find

    def __missing__(self, text: str) -> bytes:
        self[text] = ids = self.find(text)
        return ids


_COMPILED: dict[bytes, "PieceTransducer"] = {}


class PieceTransducer:
    """Normaliser, pieces and byte fallback of a merge-based SentencePiece model, compiled for shortest paths."""

    def __init__(self, model: bytes) -> None:
        m = SentencePieceProcessor(model_proto=model)
        size = m.get_piece_size()
        plain = [i for i in range(size) if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i))]
        self.ids = {m.id_to_piece(i): i for i in plain}
        self.rank = {piece: -m.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {int(m.id_to_piece(i)[1:-1], 16): i for i in range(size) if m.is_byte(i)}
        self.longest = max(map(len, self.ids))
        self.surface = [b""] * size
        for piece, i in self.ids.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.surface[i] = bytes([byte])
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.costs: dict[tuple[str, str], float] = {}
        self.coded = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        self.neighbours = {a + b for piece in self.ids for a, b in zip(piece, piece[1:])}
        self.words = _Known(lambda word: self._path(SPACE + word))
        self.parts = _Known(lambda part: self._free_path(part) if self.characters.issuperset(part) else self._shortest_path(part))

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes ``piece``; None for a single character."""
        if piece not in self.halves:
            parts, last = list(piece), None
            while len(parts) > 1:
                rank, at = min((self.rank.get(a + b, inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == inf:
                    break
                last = parts[at], parts[at + 1]
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.halves[piece] = last if len(parts) == 1 else None
        return self.halves[piece]

    def _cost(self, left: str, right: str) -> float:
        """0 if ``left`` and ``right`` stay neighbours under merging, else infinity.

        Goes back through the merges that made the two borders. At each stage
        the border's symbols may merge with each other before either merges
        inwards; equal ranks merge from the left.
        """
        left_until = right_until = inf
        while True:
            across = self.rank.get(left + right, inf)
            if across < left_until and across <= right_until and across < inf:
                return inf
            a, b = self._halves(left), self._halves(right)
            if a is None and b is None:
                return 0.0
            # Undo the later of the two merges.
            if b is None or a is not None and self.rank[left] > self.rank[right]:
                left_until, left = self.rank[left], a[1]
            else:
                right_until, right = self.rank[right], b[0]

    def _path(self, text: str) -> bytes:
        """Ids of the cheapest path over ``text``, already normalised.

        The path splits between characters that are neighbours in no piece, such
        as a letter and a comma, so repeated parts are looked up.
        """
        neighbours, found, start = self.neighbours, [], 0
        for at in range(1, len(text)):
            if text[at - 1:at + 1] not in neighbours:
                found.append(self.parts[text[start:at]])
                start = at
        found.append(self.parts[text[start:]])
        return b"".join(found)

    def _free_path(self, text: str) -> bytes:
        """The path over a text whose characters all have pieces; it costs nothing.

        Goes depth first, by long pieces before short ones. Only one free path
        leads to each place, so a place that leads nowhere is not tried twice.
        """
        coded, costs, longest, size = self.coded, self.costs, self.longest, len(text)
        path, ends, dead = [""], [0], set()
        end = min(longest, size)
        while ends[-1] < size:
            start, last = ends[-1], path[-1]
            while end > start:
                piece = text[start:end]
                if piece in coded and end not in dead:
                    cost = costs.get((last, piece)) if last else 0.0
                    if cost is None:
                        cost = costs[last, piece] = self._cost(last, piece)
                    if not cost:
                        break
                end -= 1
            if end > start:
                path.append(piece)
                ends.append(end)
                end = min(end + longest, size)
            else:
                dead.add(start)
                path.pop()
                end = ends.pop() - 1
        return b"".join(map(coded.__getitem__, path[1:]))

    def _shortest_path(self, text: str) -> bytes:
        """The cheapest path over a text in which some characters may cost their bytes."""
        ids, costs = self.ids, self.costs
        best: list[tuple[float, int, str]] = [(0.0, 0, "")]
        for end in range(1, len(text) + 1):
            found = (inf, end - 1, "")
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                if piece not in ids:
                    continue
                before, _, last = best[start]
                if last:
                    cost = costs.get((last, piece))
                    if cost is None:
                        cost = costs[last, piece] = self._cost(last, piece)
                    if cost:
                        continue
                # Merging has one result, so no other path of finite cost ends here.
                found = before, start, piece
                break
            if found[0] == inf:
                found = best[end - 1][0] + 1, end - 1, ""
            best.append(found)
        path, end = [], len(text)
        while end:
            _, start, piece = best[end]
            path.append([ids[piece]] if piece else [self.bytes[b] for b in text[start:end].encode()])
            end = start
        return np.array([i for part in reversed(path) for i in part], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers.

        No piece continues past a space that follows another character, so the
        path splits there and repeated words are looked up.
        """
        if not text:
            return b""
        trim(self.words, REMEMBERED)
        trim(self.parts, REMEMBERED)
        trim(self.costs, REMEMBERED)
        words, parts = self.words, text.replace(SPACE, " ").split(" ")
        if all(parts):
            return b"".join(map(words.__getitem__, parts))
        out, spaces = [], ""
        for word in parts:
            if not word:
                spaces += SPACE
            elif spaces:
                out.append(self._path(spaces + SPACE + word))
                spaces = ""
            else:
                out.append(words[word])
        return b"".join(out) + (self._path(spaces) if spaces else b"")

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``, without the space that encoding sets in front."""
        found = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return found.decode("utf-8", "replace")[1:]


def piece_transducer(model: bytes) -> PieceTransducer:
    """This process's transducer for a model, compiled on first use."""
    key = hashlib.sha256(model).digest()
    if key not in _COMPILED:
        _COMPILED[key] = PieceTransducer(model)
    return _COMPILED[key]


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) and decode it again.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit), ``n_pieces``
    and ``decoded``. Null and empty texts give no piece and an empty text.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_transducer(shipped.value)
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.slice(at, BATCH)
                ids = [pieces.encode(t.as_py() or "") for t in part["text"]]
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].cast(pa.int64()), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([pieces.decode(x) for x in ids], pa.string())], ["doc_id", "ids", "n_pieces", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, n_pieces long, decoded string")
