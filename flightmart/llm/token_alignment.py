"""How two tokenizers' tokens line up over a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same
byte, the two are linked; these places also cut a text into the smallest groups
of tokens that cover equal bytes. The distinct pairs of linked ids get a minimal
perfect hash, so that a plain vector holds their counts: every task fills one, and
the vectors are summed as a tree. A second pass aligns the texts again and looks
the counts of their links up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flightmart.llm.encoding import BYTE_NAMES, forget_encoders, word_encoder
from flightmart.llm.tables import keep

#: Distinct pairs whose counts are held at once, at most about 50 MB in a task. More of them take more passes.
PAIRS_AT_ONCE = 1 << 21
#: Counts in one row of a task's vector, and how many tasks' rows are added in one place.
CHUNK, FAN_IN = 1 << 16, 32
#: Texts aligned together, and characters at most unless one text has more.
BATCH, BATCH_CHARS = 256, 1 << 20
#: Words whose pieces a worker keeps; beyond this many it forgets the half that it met last.
CACHED_WORDS = 200_000

_WEIGHTS = np.random.default_rng(41).integers(0, 2**64, 64, np.uint64) | np.uint64(1)


class PairHash:
    """A minimal perfect hash of distinct 64-bit keys, which also knows the keys it was made for.

    Level by level, keys are thrown into a table of twice their number. A key
    that has a place to itself is settled; the others go on to the next level.
    A key's hash is the number of settled places before its own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        rest, settled = keys.astype(np.uint64), 0
        while len(rest):
            size = 2 * len(rest) + 1
            place = self._places(rest, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            bits = np.packbits(np.pad(alone, (0, -size % 64)), bitorder="little").view("<u8")
            before = settled + np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
            self.levels.append((size, bits, before))
            settled += int(alone.sum())
            rest = rest[~alone[place]]
        self.keys = np.zeros(len(keys), np.uint64)
        self.keys[self._find(keys.astype(np.uint64))] = keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ keys >> np.uint64(29)) * _WEIGHTS[level % len(_WEIGHTS)] + np.uint64(level)
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        found, open_ = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (size, bits, before) in enumerate(self.levels):
            place = self._places(keys[open_], level, size)
            word, bit = bits[place >> 6], (place & 63).astype(np.uint64)
            hit = word >> bit & np.uint64(1) == 1
            rank = np.bitwise_count(word & (np.uint64(1) << bit) - np.uint64(1))
            found[open_[hit]] = before[place[hit] >> 6] + rank[hit]
            open_ = open_[~hit]
            if not len(open_):
                break
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's hash, or -1 for a key that is none of those hashed."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        found = self._find(keys)
        return np.where(self.keys[found] == keys, found, -1)


@dataclass
class Vocabularies:
    """The bytes of every token of a byte-level tokenizer (``a``) and of a SentencePiece model (``b``)."""

    a: list[bytes]
    b: list[bytes]

    @classmethod
    def of(cls, tokenizer_json: str, model: bytes) -> Vocabularies:
        tokenizer = word_encoder(tokenizer_json, True, plain_special=True).tokenizer
        names = {chr(BYTE_NAMES.get(i, i)): i for i in range(256)}
        pieces = SentencePieceProcessor(model_proto=model)
        a = [bytes(names.get(c, 63) for c in tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())]
        b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
             for i in range(pieces.vocab_size())]
        return cls(a, b)


class PieceEncoder:
    """SentencePiece ids of texts, with repeated words encoded once.

    A space can only begin a piece, so words between single spaces are encoded
    one by one and all new ones of a batch in one call. Other texts, and models
    with spaces inside pieces, are encoded whole.
    """

    def __init__(self, model: bytes, known: list[bytes]) -> None:
        self.pieces, self.known = SentencePieceProcessor(model_proto=model), known
        self.by_word = not any(b" " in x.lstrip(b" ") for x in known)
        self.words: dict[str, bytes | None] = {}

    def _encode(self, texts: list[str]) -> list[bytes | None]:
        return [np.array(ids, "<u4").tobytes() if b"".join([self.known[i] for i in ids]) == b" " + text.encode() else None
                for text, ids in zip(texts, self.pieces.encode(texts, num_threads=1))]

    def ids(self, texts: list[str]) -> list[bytes | None]:
        """Little-endian unsigned 32-bit ids of each text, or None where they don't give a space and the text back."""
        parts = [t.split(" ") for t in texts]
        by_word = [self.by_word and "" not in p for p in parts]
        new = list({w for p, yes in zip(parts, by_word) if yes for w in p if w not in self.words})
        self.words.update(zip(new, self._encode(new)))
        found: list[bytes | None] = []
        for text, part, yes in zip(texts, parts, by_word):
            ids = [self.words[w] for w in part] if yes else self._encode([text])
            found.append(None if None in ids else b"".join(ids))
        if len(self.words) > CACHED_WORDS:
            self.words = dict(islice(self.words.items(), CACHED_WORDS // 2))
        return found


@dataclass
class Alignment:
    """The links of a batch of token lists that lie one behind the other, as places in both lists."""

    a: np.ndarray
    b: np.ndarray
    at_a: np.ndarray
    at_b: np.ndarray

    @classmethod
    def of(cls, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> Alignment:
        """Align ids whose tokens have the given numbers of bytes by id."""
        ends_a, ends_b = np.cumsum(size_a[a]), np.cumsum(size_b[b])
        last = np.zeros(int(ends_a[-1]) + 1 if len(a) else 1, bool)
        last[ends_b] = True
        at_a = np.flatnonzero(last[ends_a])
        return cls(a, b, at_a, np.searchsorted(ends_b, ends_a[at_a]))

    def pairs(self) -> np.ndarray:
        """Every link as one number: the second id, then the first."""
        return self.b[self.at_b].astype(np.uint64) << np.uint64(32) | self.a[self.at_a].astype(np.uint64)

    def groups(self) -> tuple[bytes, np.ndarray]:
        """All groups written as ``a1,a2|b1;a3|b2,b3;`` and, for each, the place behind its text."""
        n_a, n_b = len(self.a), len(self.b)
        first_a, first_b = (np.concatenate(([0], x[:-1] + 1)) for x in (self.at_a, self.at_b)) if len(self.at_a) else (self.at_a, self.at_b)
        ids, marks = np.zeros(n_a + n_b, np.int64), np.full(n_a + n_b, ord(","), np.uint8)
        # A first token stands behind all second ones of earlier groups, and the other way round.
        place_a = np.arange(n_a) + np.repeat(first_b, self.at_a - first_a + 1)
        place_b = np.arange(n_b) + np.repeat(self.at_a + 1, self.at_b - first_b + 1)
        ids[place_a], ids[place_b] = self.a, self.b
        marks[place_a[self.at_a]], marks[place_b[self.at_b]] = ord("|"), ord(";")
        digits = max(len(str(int(ids.max(initial=0)))), 1)
        text = np.empty((len(ids), digits + 1), np.uint8)
        used = np.ones((len(ids), digits + 1), bool)
        rest = ids
        for column in range(digits - 1, -1, -1):
            text[:, column] = 48 + rest % 10
            used[:, column] = (rest > 0) | (column == digits - 1)
            rest = rest // 10
        text[:, digits] = marks
        return text[used].tobytes(), np.cumsum(used.sum(1))[place_b[self.at_b]]


def _slices(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of at most :data:`BATCH` rows and about :data:`BATCH_CHARS` in size."""
    ends, at = np.cumsum(sizes), 0
    while at < len(batch):
        until = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BATCH_CHARS, "right"))
        n = min(max(until - at, 1), BATCH)
        yield batch.slice(at, n)
        at += n


def align_documents(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """Encode every text of ``docs`` (``doc_id``, ``text``) with both tokenizers and describe its groups.

    The first tokenizer gets a space before the text, which SentencePiece adds
    by itself. Special tokens' strings are plain text. Returns ``doc_id``,
    ``a`` and ``b`` (ids as little-endian unsigned 32-bit integers), ``n_a``,
    ``n_b``, ``n_groups`` and ``groups_sha256``. Null and empty texts have no
    tokens, nor have texts that a tokenizer doesn't give back byte by byte.
    Each row is judged by itself, also if its ``doc_id`` is null or repeated.
    """
    shipped = docs.sparkSession.sparkContext.broadcast((tokenizer_json, model, Vocabularies.of(tokenizer_json, model)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, proto, known = shipped.value
        encoder, pieces = word_encoder(tokenizer, True, plain_special=True), PieceEncoder(proto, known.b)
        size_a, size_b = (np.array([len(x) for x in v], np.int64) for v in (known.a, known.b))
        for batch in batches:
            for part in _slices(batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy()):
                texts = [t or "" for t in part["text"].to_pylist()]
                a, b = [], []
                for text, second in zip(texts, pieces.ids(texts)):
                    first = np.frombuffer(encoder.ids(" " + text) if text and second else b"", "<u4")
                    same = len(first) and b"".join([known.a[i] for i in first.tolist()]) == b" " + text.encode()
                    a.append(first if same else first[:0])
                    b.append(np.frombuffer(second if same else b"", "<u4"))
                found = Alignment.of(np.concatenate(a), np.concatenate(b), size_a, size_b)
                text, behind = found.groups()
                behind = np.concatenate(([0], behind))
                n_a = np.array([len(x) for x in a])
                until = np.searchsorted(found.at_a, np.cumsum(n_a))
                n_groups = np.diff(until, prepend=0)
                spans = zip(behind[until - n_groups].tolist(), behind[until].tolist())
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].cast(pa.int64()), pa.array([x.tobytes() for x in a], pa.binary()), pa.array([x.tobytes() for x in b], pa.binary()),
                    pa.array(n_a, pa.int64()), pa.array([len(x) for x in b], pa.int64()), pa.array(n_groups, pa.int64()),
                    pa.array([hashlib.sha256(text[i:j - 1]).hexdigest() if j > i else "" for i, j in spans])],
                    ["doc_id", "a", "b", "n_a", "n_b", "n_groups", "groups_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, a binary, b binary, n_a long, n_b long, n_groups long, groups_sha256 string")


def _links(batch: pa.RecordBatch, size_a: np.ndarray, size_b: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of a batch of :func:`align_documents` with all their links."""
    forget_encoders()
    for part in _slices(batch, batch["n_a"].to_numpy() * 4):
        a, b = (np.frombuffer(b"".join(part[c].to_pylist()), "<u4") for c in "ab")
        yield part, Alignment.of(a, b, size_a, size_b).pairs()


def _tree_sum(rows: DataFrame, tasks: int) -> np.ndarray:
    """The sum of all tasks' vectors, whose chunks are rows of ``chunk``, ``task`` and ``counts``."""
    import pandas as pd

    def add(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in part["counts"])
        return pd.DataFrame({"chunk": [key[0]], "task": [key[1]], "counts": [total.tobytes()]})

    while tasks > 1:
        rows = (rows.withColumn("task", F.expr(f"task div {FAN_IN}")).groupBy("chunk", "task")
                .applyInPandas(add, "chunk long, task long, counts binary"))
        tasks = -(-tasks // FAN_IN)
    return np.concatenate([np.frombuffer(r["counts"], np.int64) for r in rows.orderBy("chunk").collect()] or [np.zeros(0, np.int64)])


def _spans(pairs: DataFrame, most: int) -> list[tuple[int, int]]:
    """Ranges of second ids that cover all ``pairs`` and hold about ``most`` of them each."""
    spans, start, held = [], 0, 0
    for r in pairs.groupBy(F.shiftright("pair", 32).alias("b")).count().orderBy("b").collect():  # one row per vocabulary entry at most
        if held and held + r["count"] > most:
            spans.append((start, r["b"]))
            start, held = r["b"], 0
        held += r["count"]
    return [*spans, (start, 1 << 31)]


def count_links(aligned: DataFrame, tokenizer_json: str, model: bytes, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Look up how often the corpus links what each document links.

    ``aligned`` is a stored table of :func:`align_documents`; it is read three
    times, and two times more for every further ``pairs_at_once`` distinct
    pairs. Replaces ``a`` and ``b`` by ``n_links``, ``n_best`` (links that no other
    first token of the same second one beats in number) and ``count_sum``.
    """
    context, known = aligned.sparkSession.sparkContext, Vocabularies.of(tokenizer_json, model)
    sizes = context.broadcast([np.array([len(x) for x in v], np.int64) for v in (known.a, known.b)])

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for _, pairs in _links(batch, *sizes.value):
                seen = np.union1d(seen, pairs)
                if len(seen) > PAIRS_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64))], ["pair"])
                    seen = seen[:0]
        yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64))], ["pair"])

    tokens, tasks = aligned.select("n_a", "a", "b"), aligned.select("n_a", "a", "b").rdd.getNumPartitions()
    pairs = keep(tokens.mapInArrow(distinct, "pair long").distinct(), "token-pairs")
    rows = aligned.withColumns({"n_links": F.col("n_groups"), "n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    spans = _spans(pairs, pairs_at_once)
    for low, high in spans:
        own = pairs.where(F.shiftright("pair", 32).between(low, high - 1)).toPandas()["pair"].to_numpy(np.int64).view(np.uint64)
        hashed = context.broadcast(PairHash(own))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            of = hashed.value
            total = np.zeros(len(of.keys), np.int64)
            for batch in batches:
                for _, pairs in _links(batch, *sizes.value):
                    found = of.find(pairs)
                    np.add.at(total, found[found >= 0], 1)
            starts = range(0, len(total), CHUNK)
            yield pa.RecordBatch.from_arrays(
                [pa.array(starts, pa.int64()), pa.array([TaskContext.get().partitionId()] * len(starts), pa.int64()),
                 pa.array([total[i:i + CHUNK].tobytes() for i in starts], pa.binary())], ["chunk", "task", "counts"])

        counts = _tree_sum(tokens.mapInArrow(count, "chunk long, task long, counts binary"), tasks)
        second = (hashed.value.keys >> np.uint64(32)).astype(np.int64)
        highest = np.zeros(int(second.max(initial=0)) + 1, np.int64)
        np.maximum.at(highest, second, counts)
        counted = context.broadcast((counts, counts == highest[second]))

        def look_up(batches: Iterator[pa.RecordBatch], hashed=hashed, counted=counted) -> Iterator[pa.RecordBatch]:
            counts, best = counted.value
            for batch in batches:
                for part, pairs in _links(batch, *sizes.value):
                    found = hashed.value.find(pairs)
                    until = np.cumsum(part["n_links"].to_numpy())
                    sums = []
                    for name, of in (("n_best", best), ("count_sum", counts)):
                        total = np.concatenate(([0], np.cumsum(np.where(found >= 0, of[found], 0))))
                        sums.append(pa.array(part[name].to_numpy() + np.diff(total[until], prepend=0)))
                    columns = dict(zip(part.schema.names, part.columns)) | dict(zip(("n_best", "count_sum"), sums))
                    yield pa.RecordBatch.from_pydict(columns)

        rows = rows.mapInArrow(look_up, rows.schema)
        if high < spans[-1][1]:
            rows = keep(rows, "link-counts")
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
