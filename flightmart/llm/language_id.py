"""Language identification by prediction by partial matching over bytes.

For each language a context tree of up to three preceding bytes holds how
often each next byte followed. Under these frozen counts a text's code length
is exact: a byte is coded in its longest known context, or after an escape in
a shorter one. The language whose tree codes the text in the fewest bits wins.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Preceding bytes that a context holds at most.
ORDER = 3
#: Bits per byte that a text may need, as a multiple of the median of its language's labelled texts.
LIMIT_FACTOR = 2
#: Bits that a text may need beyond its limit, enough for a key or a few numbers in a short text.
SPARE_BITS = 400
#: Bytes scored at a time.
CHUNK = 1 << 18
#: Texts counted at a time.
COUNTED_AT_ONCE = 1000

UNKNOWN = "und"
_PAD = b" " * ORDER


@dataclass
class ContextTree:
    """One language's frozen tree, as sorted lists of what its texts hold.

    ``node`` lists the runs of one to four bytes that occur and ``bits`` the
    code length of each one's last byte after the others; ``context`` lists the
    runs of up to three bytes that others follow and ``escape`` the code length
    of a byte that is new there. A run is the number that its bytes form
    after a leading 1, so its length is part of it.
    """

    node: np.ndarray
    bits: np.ndarray
    context: np.ndarray
    escape: np.ndarray

    def costs(self, runs: np.ndarray, length: int = ORDER + 1) -> np.ndarray:
        """Bits for the last byte of each of ``runs``, of which the last ``length`` bytes count."""
        if not length:
            return np.full(len(runs), 8.0)
        first = 1 << 8 * length
        runs = runs & first - 1
        cost, known = _look_up(runs | first, self.node, self.bits)
        new = np.flatnonzero(~known)
        if len(new):
            escape, _ = _look_up(runs[new] >> 8 | first >> 8, self.context, self.escape)
            cost[new] = escape + self.costs(runs[new], length - 1)
        return cost


def _look_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each key in the sorted list ``known``, 0 if it isn't there, and whether it is."""
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    found = known[at] == keys
    return np.where(found, values[at], 0), found


@dataclass
class ContextTrees:
    """A tree for every language. None depends on the others."""

    languages: list[str]
    trees: list[ContextTree]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits for each text (rows) under each language (columns)."""
        total = np.zeros((len(texts), len(self.languages)))
        ends = np.cumsum([len(t) for t in texts])
        first = 0
        while first < len(texts):
            # Texts of a chunk's size together, at least one.
            last = max(np.searchsorted(ends, (ends[first - 1] if first else 0) + CHUNK, "right"), first + 1)
            self._add(texts[first:last], total[first:last])
            first = last
        return total

    def _add(self, texts: list[bytes], total: np.ndarray) -> None:
        data = np.frombuffer(b"".join(_PAD + t for t in texts), np.uint8)
        starts = np.cumsum([0] + [len(t) + ORDER for t in texts[:-1]])
        # The padding before each text is context only and costs nothing.
        padding = (starts[:, None] + np.arange(ORDER)).ravel()
        for at in range(ORDER, len(data), CHUNK):
            stop = min(at + CHUNK, len(data))
            lo, hi = np.searchsorted(starts, at, "right") - 1, np.searchsorted(starts, stop - 1, "right")
            free = padding[np.searchsorted(padding, at):np.searchsorted(padding, stop)] - at
            # Most runs of bytes occur again and again, so each is looked up once.
            runs, place = np.unique(_runs(data[at - ORDER:stop]), return_inverse=True)
            runs = runs.astype(np.int64)
            for column, tree in enumerate(self.trees):
                cost = tree.costs(runs).astype(np.float32).take(place)
                cost[free] = 0
                total[lo:hi, column] += np.add.reduceat(cost, np.maximum(starts[lo:hi] - at, 0), dtype=float)


def _runs(data: np.ndarray) -> np.ndarray:
    """The run of four bytes that ends at each byte of ``data`` after the first three, big-endian."""
    data = data.astype(np.uint32)
    return data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]


def count_contexts(texts: DataFrame) -> DataFrame:
    """How often each run of four bytes occurs per language, texts counted where they lie.

    ``texts`` holds ``lang`` and ``text``; runs are big-endian integers.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                for at in range(0, len(group), COUNTED_AT_ONCE):
                    texts = group["text"].iloc[at:at + COUNTED_AT_ONCE]
                    data = np.frombuffer(b"".join(_PAD + t.encode() for t in texts), np.uint8)
                    run, n = np.unique(_runs(data), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "run": run.astype(np.int64), "n": n})

    return (texts.select("lang", "text").mapInPandas(count, "lang string, run long, n long")
            .groupBy("lang", "run").agg(F.sum("n").alias("n")))


def build_tree(run: np.ndarray, n: np.ndarray) -> ContextTree:
    """The tree of one language from how often (``n``) each run of four bytes occurs.

    Escapes follow method C: a context that saw ``d`` different bytes in
    ``n`` places gives a new byte the probability d / (n + d), times that of
    the byte in the context one shorter; below the empty context all 256
    bytes are equally likely. The tree holds only what was seen, so it is
    never much larger than the counts.
    """
    levels = []
    for length in range(1, ORDER + 2):
        first = 1 << 8 * length
        runs, at = np.unique(run & first - 1, return_inverse=True)
        seen = np.bincount(at, n)
        contexts, at = np.unique(runs >> 8, return_inverse=True)
        kinds = np.bincount(at)
        whole = np.bincount(at, seen) + kinds
        levels.append((runs | first, -np.log2(seen / whole[at]), contexts | first >> 8, -np.log2(kinds / whole)))
    return ContextTree(*map(np.concatenate, zip(*levels)))


def build_trees(counts: pd.DataFrame) -> ContextTrees:
    """A tree for every language from the counts of :func:`count_contexts`."""
    groups = sorted(counts.groupby("lang"), key=lambda g: g[0])
    return ContextTrees([lang for lang, _ in groups], [build_tree(g["run"].to_numpy(), g["n"].to_numpy()) for _, g in groups])


def _learn(texts: DataFrame) -> ContextTrees:
    """Trees of the languages of ``texts``, each built in a task; only the finished trees reach the driver."""
    def build(counts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"built": [pickle.dumps(build_trees(counts))]})

    built = [pickle.loads(r["built"]) for r in count_contexts(texts).groupBy("lang").applyInPandas(build, "built binary").collect()]
    built.sort(key=lambda one: one.languages)
    return ContextTrees([lang for one in built for lang in one.languages], [tree for one in built for tree in one.trees])


def _labelled(texts: DataFrame) -> DataFrame:
    return texts.where("lang is not null and text is not null").select("doc_id", "lang", "text")


def learn_languages(texts: DataFrame) -> ContextTrees:
    """Trees from all labelled texts (``doc_id``, ``text``, ``lang``; null texts and labels are left out).

    The trees are bounded by the number of different four-byte runs.
    """
    return _learn(_labelled(texts))


def learn_limits(texts: DataFrame) -> dict[str, float]:
    """Bits per byte that texts of each language need at most, from all labelled texts as in :func:`learn_languages`.

    Each half of the texts is coded under trees learned from the other, so
    the limits hold for texts not seen before. Languages without texts in both
    halves have no limit.
    """
    known, first = _labelled(texts), F.coalesce(held_out(F.col("doc_id"), 2, 0), F.lit(False))
    halves = [known.where(first), known.where(~first)]
    coded = [identify_languages(half, _learn(other), carry=("lang",))
             for half, other in zip(halves, reversed(halves))]
    # Rounded, so that a language's median is taken over few different values, however many texts it has.
    needed = F.round(F.col("bits") / F.octet_length("text"), 3)
    rows = coded[0].unionAll(coded[1]).where("lang_pred = lang").groupBy("lang").agg(F.median(needed).alias("usual")).collect()
    return {r["lang"]: LIMIT_FACTOR * r["usual"] for r in rows}


def fits_language(limits: dict[str, float]) -> Column:
    """Whether a text found by :func:`identify_languages` needs no more bits than texts of that language do."""
    limit = F.lit(float("inf"))
    for lang, bits in limits.items():
        limit = F.when(F.col("lang_pred") == lang, bits).otherwise(limit)
    return F.col("bits") <= limit * F.octet_length("text") + SPARE_BITS


def identify_languages(docs: DataFrame, trees: ContextTrees, carry: tuple[str, ...] | None = None) -> DataFrame:
    """The language of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``lang_pred``, ``score``, the language's probability
    when all are equally likely beforehand, and ``bits``, the text's code
    length under it. The score compares learned languages only; ``bits`` tells
    whether the text is in any of them. Texts that are null
    or have no letter get ``und`` and 0 for both, as does everything when no
    language was learned. Ties go to the first language by name. With
    ``carry``, the text and these string columns come along.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(trees)
    extra = ["text", *carry] if carry is not None else []

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shipped.value
        for batch in batches:
            texts = batch["text"].to_pylist()
            worded = [i for i, t in enumerate(texts) if t and trees.languages and any(map(str.isalpha, t))]
            langs, scores, needed = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts))
            if worded:
                bits = trees.code_lengths([texts[i].encode() for i in worded])
                best = bits.argmin(1)
                needed[worded] = bits.min(1)
                langs[worded] = np.array(trees.languages, object)[best]
                scores[worded] = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(langs, pa.string()), pa.array(scores), pa.array(needed), *(batch[c] for c in extra)],
                ["doc_id", "lang_pred", "score", "bits", *extra])

    return docs.select("doc_id", *(extra or ["text"])).mapInArrow(
        identify, ", ".join(["doc_id long, lang_pred string, score double, bits double", *(f"{c} string" for c in extra)]))


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether ``doc_id`` falls into the fold kept apart from learning (crc32 of its digits modulo ``folds``)."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold
