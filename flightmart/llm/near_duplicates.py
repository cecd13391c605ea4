"""Near-duplicate texts by MinHash with tensored bands.

A text is the set of its distinct shingles, runs of a few words. Instead of computing
fresh minhashes for every band, two small collections of half-keys are drawn
per text and every pair of them, one from each, forms a table key: 2 x 10
half-keys give 100 tables. Texts that meet in a table are candidates, and a
link between two texts is confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.components import connected_components
from flightmart.llm.tables import keep

#: Words in a shingle unless told otherwise.
SHINGLE_WORDS = 5
#: Half-keys in each of the two collections; every pair of them is a table.
HALF_KEYS = 10
#: Minhashes in a half-key. Two texts of similarity 0.8 share a table with probability 0.998.
HASHES_PER_HALF_KEY = 3
#: Percent of the union that the intersection of linked texts holds at least.
MIN_PERCENT = 80
#: Bits of the parity that tells very different sets apart; a power of two.
PARITY_BITS = 1024

_RANDOM = np.random.default_rng(20240229)
_N_HASHES = 2 * HALF_KEYS * HASHES_PER_HALF_KEY
_FLIP, _FACTOR = (_RANDOM.integers(0, 2**64, _N_HASHES, np.uint64) | np.uint64(1) for _ in range(2))
_BYTE = _RANDOM.integers(0, 2**64, 256, np.uint64)
_STEP = 0x9E3779B97F4A7C15 | 5
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_POWERS: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``_STEP`` to the powers 0 to n - 1 modulo 2**64, and their inverses."""
    if len(_POWERS["up"]) < n:
        size = 1 << max(16, (n - 1).bit_length())
        for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``width`` words of ``text``.

    Words are runs of anything but blanks, tabs and line ends, with A-Z in
    lower case. Fewer words than ``width`` are one shingle; no word, no shingle.
    """
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    inside = np.concatenate(([False], ~_IS_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    up, down = _powers(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up, dtype=np.uint64)))
    starts, ends = edges[::2], edges[1::2]
    words = _mix((sums[ends] - sums[starts]) * down[starts])
    n = max(len(words) - width, 0) + 1
    found = words[:n]
    for i in range(1, min(width, len(words))):
        word = words[i:i + n]
        found = _mix(found * np.uint64(3) + (word ^ word << np.uint64(17)))
    return np.unique(found)


def _half_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key for every few minhashes of a non-empty set."""
    lowest = np.full(_N_HASHES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at:at + 4096, None]
        np.minimum(lowest, ((part ^ _FLIP) * _FACTOR).min(0), out=lowest)
    keys = _mix(lowest).reshape(-1, HASHES_PER_HALF_KEY)
    key = np.arange(len(keys), dtype=np.uint64)
    for i in range(HASHES_PER_HALF_KEY):
        key = _mix(key * np.uint64(31) + keys[:, i])
    return key.view(np.int64)


def sketch(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Per text ``doc_id``, ``n_shingles``, ``digest`` of the whole set and the half-keys ``left`` and ``right``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in batch["text"]:
                found = shingle_set(text.as_py(), width)
                sizes.append(len(found))
                both = np.array([found.sum(dtype=np.uint64), np.bitwise_xor.reduce(_mix(found + np.uint64(1)))], np.uint64)
                digests.append(both.tobytes() if len(found) else None)
                keys.append(_half_keys(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.array([None if k is None else k[:HALF_KEYS] for k in keys], pa.list_(pa.int64())),
                pa.array([None if k is None else k[HALF_KEYS:] for k in keys], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "left", "right"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, left array<long>, right array<long>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """The full set of every text as ``id`` and ``shingles``, and its ``parity``.

    Shingles fall into :data:`PARITY_BITS` bins by their hash; a bit tells
    whether a bin holds an odd number of them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py(), width) for t in batch["text"]]
            odd = [np.packbits(np.bincount(x.view(np.int64) & PARITY_BITS - 1, minlength=PARITY_BITS) & 1).view(np.int64) for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64())),
                 pa.array(odd, pa.list_(pa.int64()))], ["id", "shingles", "parity"])

    return docs.select("doc_id", "text").mapInArrow(run, "id long, shingles array<long>, parity array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .withColumn("common", F.size(F.array_intersect("x", "y"))))
    return both.where(100 * F.col("common") >= MIN_PERCENT * (F.size("x") + F.size("y") - F.col("common"))).select("a", "b")


def _similar_size(a: str, b: str) -> Column:
    return 100 * F.least(a, b) >= MIN_PERCENT * F.greatest(a, b)


def _mixed(placed: DataFrame) -> DataFrame:
    """The rows of tables that hold texts of more than one component."""
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    return placed.join(mixed, "key")


def _may_link() -> Column:
    """Whether two sets of an unsettled table can be linked: their parities differ in few enough bits.

    Every shingle in just one of two sets changes one bit, so the sets differ
    in at least as many shingles as their parities do in bits.
    """
    bits = sum((F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    return (100 + MIN_PERCENT) * bits <= (100 - MIN_PERCENT) * (F.col("n_shingles") + F.col("other_n_shingles"))


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Group the texts of ``docs`` (``doc_id``, ``text``) that are linked by similarity.

    Texts are compared as sets of shingles of ``width`` words. The wider the
    shingles, the fewer of them two texts share that differ in a few words.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` reachable over links) and ``kept`` (whether that is
    the row's own). Null and blank texts have no shingles and no links. Rows
    without a ``doc_id`` are linked with nothing and kept. Rows that share a
    ``doc_id`` are one document: its texts count as linked, and all its rows are
    judged alike.

    Equal sets are reduced to one representative first. Within a table every
    text is then compared with the table's smallest id only, which joins large
    groups of near copies by few comparisons. Texts that share a table but
    still lie in different components are compared with each other
    afterwards, so no link between two components is missed. Short
    parities of the sets prove for most of these pairs that they are too
    different; only the others are formed.
    """
    sketches = keep(sketch(docs, width), "sketches")
    some = sketches.where("digest is not null and doc_id is not null")
    texts = keep(some.groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "left", "right")).alias("r"))
                 .select("digest", "r.*"), "distinct-sets")
    keyed = (texts.select("doc_id", "n_shingles", F.explode("left").alias("l"), "right")
             .select("doc_id", "n_shingles", "l", F.explode("right").alias("r"))
             .select(F.xxhash64("l", "r").alias("key"), "doc_id", "n_shingles"))
    shared = keyed.groupBy("key").agg(F.min(F.struct("doc_id", "n_shingles")).alias("first"), F.max("doc_id").alias("last"))
    tables = keep(keyed.join(shared.where("first.doc_id < last"), "key").select("key", "doc_id", "n_shingles", "first"), "tables")
    sets = keep(_sets(docs.select("doc_id", "text").join(tables.select("doc_id").distinct(), "doc_id", "left_semi"), width), "sets")

    to_first = tables.where(F.col("doc_id") > F.col("first.doc_id")).where(_similar_size("n_shingles", "first.n_shingles"))
    links = keep(_confirmed(to_first.select(F.col("first.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct(), sets), "links")
    groups = keep(connected_components(links), "components")

    placed = (tables.join(groups, tables.doc_id == groups.id, "left")
              .select("key", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")))
    left = keep(_mixed(placed).join(sets.select(F.col("id").alias("doc_id"), "parity"), "doc_id"), "unsettled")
    right = left.toDF(*(f"other_{c}" for c in left.columns))
    across = (left.join(right, (left.key == right.other_key) & (left.component < right.other_component) & _may_link())
              .select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct())
    more = keep(_confirmed(across, sets), "links")
    if not more.isEmpty():
        groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))

    by_set = texts.join(groups, texts.doc_id == groups.id, "left").select("digest", F.coalesce("component", "doc_id").alias("component_id"))
    found = some.join(by_set, "digest").select("doc_id", "n_shingles", "component_id").unionByName(
        sketches.where("digest is null or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
