"""Hard negatives for contrastive training, found with a multiway hyperplane tree.

For every anchor, its best vectors of the same label are its positives. Hard
negatives are the best vectors of other labels that score nearly as high as a positive, but
no higher. Both are searches for the first few vectors whose inner product
lies in a window. Vectors get one more coordinate that gives them equal length, so
a window of products is an annulus of distances around the anchor.

A tree node splits its vectors among a few split points, each to the nearest. For
each pair of split points it stores the range of distances from the one to the
vectors of the other. Where an anchor's annulus, seen from a split point, misses
the range to a sibling, that sibling's subtree is left out. What remains is
scored exactly in the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.tables import keep

#: Vectors in a tree and searches that one task answers with it, on average.
TREE_ROWS, ASKED_ROWS = 32_768, 8_192
#: Split points of a node, and vectors in a leaf.
WAYS, LEAF = 16, 512
#: Searches that go through a tree together.
TOGETHER = 2_048

#: A search: who asks, its label, its vector and the window, both ends included.
SEARCH = "anchor_id long, label long, vector array<long>, low long, high long"


def _products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two matrices of integers; as floats while these hold every one."""
    if x.shape[1] * float(np.abs(x).max(initial=0)) * float(np.abs(y).max(initial=0)) < 2**53:
        return (x.astype(float) @ y.astype(float).T).astype(np.int64)
    return x @ y.T


class Tree:
    """A multiway hyperplane tree over integer vectors, each with an id and a label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        squares = (vectors.astype(float) ** 2).sum(1)
        self.square = squares.max(initial=0)
        self.points = np.column_stack((vectors.astype(float), np.sqrt(self.square - squares)))
        self.root = self._node(np.arange(len(ids)))
        self.visited = 0

    def _distances(self, rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        squares = (rows**2).sum(1)[:, None] + (points**2).sum(1) - 2 * rows @ points.T
        return np.sqrt(np.maximum(squares, 0))

    def _node(self, rows: np.ndarray) -> tuple:
        """A leaf's rows, or split points, ranges of distances and children."""
        if len(rows) <= LEAF:
            return (rows,)
        # Of three times as many vectors as needed, those farthest from each other.
        some = self.points[rows[np.linspace(0, len(rows) - 1, 3 * WAYS).astype(int)]]
        between, chosen = self._distances(some, some), [0]
        while len(chosen) < WAYS:
            chosen.append(int(between[chosen].min(0).argmax()))
        splits = np.unique(some[chosen], axis=0)
        apart = self._distances(self.points[rows], splits)
        nearest = apart.argmin(1)
        parts = [np.flatnonzero(nearest == j) for j in range(len(splits))]
        if max(map(len, parts)) == len(rows):
            return (rows,)  # equal vectors, as good as
        parts = [p for p in parts if len(p)]
        low, high = (np.array([f(apart[p], 0) for p in parts]).T for f in (np.min, np.max))
        return splits, low, high, [self._node(rows[p]) for p in parts]

    def _leaves(self, node: tuple, asked: np.ndarray, centres: np.ndarray, annulus: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Every leaf with the searches it may answer. ``annulus`` may narrow in between."""
        if len(node) == 1:
            yield node[0], asked
            return
        splits, low, high, children = node
        apart = self._distances(centres[asked], splits)
        for j, child in enumerate(children):
            near, far = annulus[asked, 0, None], annulus[asked, 1, None]
            meets = ((low[:, j] <= apart + far) & (high[:, j] >= np.maximum(apart - far, near - apart))).all(1)
            if meets.any():
                yield from self._leaves(child, asked[meets], centres, annulus)

    def search(self, anchor_ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
               k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` first vectors of each search, as its place, their ids and scores."""
        centres = np.column_stack((vectors.astype(float), np.zeros(len(vectors))))
        base = (centres**2).sum(1) + self.square
        slack = 1e-6 * np.sqrt(base) + 1e-9
        floor = low.astype(float)
        annulus = np.column_stack((np.sqrt(np.maximum(base - 2 * high.astype(float), 0)) - slack, np.zeros(len(low))))

        def narrow(at: np.ndarray) -> None:
            annulus[at, 1] = np.sqrt(np.maximum(base[at] - 2 * floor[at], 0)) + slack[at]

        narrow(np.arange(len(low)))
        place, ids, scores = (np.zeros(0, np.int64) for _ in range(3))
        for rows, asked in self._leaves(self.root, np.arange(len(low)), centres, annulus):
            self.visited += len(rows) * len(asked)
            found = _products(vectors[asked], self.vectors[rows])
            fit = (found >= low[asked, None]) & (found <= high[asked, None]) & (found >= floor[asked, None])
            fit &= (self.labels[rows] == labels[asked, None]) == same_label
            fit &= self.ids[rows] != anchor_ids[asked, None]
            if len(rows) > k:  # no more than ties with the leaf's own k-th best
                kth = np.partition(np.where(fit, found.astype(float), -np.inf), -k, axis=1)[:, -k, None]
                fit &= found >= kth
            i, j = np.nonzero(fit)
            if not len(i):
                continue
            place, ids, scores = (np.concatenate(x) for x in ((place, asked[i]), (ids, self.ids[rows[j]]), (scores, found[i, j])))
            order = np.lexsort((ids, -scores, place))
            place, ids, scores = place[order], ids[order], scores[order]
            nth = np.arange(len(place)) - np.searchsorted(place, place)
            full = nth == k - 1
            floor[place[full]] = np.maximum(floor[place[full]], scores[full])
            narrow(place[full])
            place, ids, scores = place[nth < k], ids[nth < k], scores[nth < k]
        return place, ids, scores


def whole_vectors(vectors: DataFrame, factor: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, floor(``factor`` * x) of each component of ``embedding``.

    Rows with a null id or label are left out, and vectors that are null, empty
    or hold a null or non-finite component.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & ~bad).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * factor).cast("long")).alias("vector"))


def first_in_window(asked: DataFrame, vectors: DataFrame, k: int, same_label: bool,
                    tree_rows: int = TREE_ROWS, asked_rows: int = ASKED_ROWS) -> DataFrame:
    """The ``k`` vectors of highest score in every search's window, ties to the smaller id.

    ``asked`` has the columns of :data:`SEARCH`. Only vectors with, or without, the
    search's label count, and never the anchor itself. Vectors are dealt into
    trees and searches into blocks by hashes. Every tree answers every block in a
    task of its own, so no task grows with either side. Vectors of another
    length than the anchor's are no answers. Rows sharing a ``vec_id``
    count as one, the smallest by label and vector. Returns ``anchor_id``, ``low``,
    ``high``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    def part(rows: DataFrame, key: Column, size: int) -> tuple[Column, Column]:
        parts = max(1, -(-rows.count() // size))
        return F.pmod(key, F.lit(parts)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    (tree, trees), (block, blocks) = part(vectors, F.xxhash64("vec_id"), tree_rows), part(asked, F.xxhash64("anchor_id", "high"), asked_rows)
    keys, length = ("tree", "block", "length"), F.size("vector").alias("length")
    left = vectors.select(tree.alias("tree"), blocks.alias("block"), length, "vec_id", "label", "vector")
    right = asked.select(trees.alias("tree"), block.alias("block"), length, "anchor_id", "label", "vector", "low", "high")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({c: np.zeros(0, np.int64) for c in ("anchor_id", "low", "high", "vec_id", "score")})]
        if len(left) and len(right):
            values = np.stack(left["vector"])
            order = np.lexsort((*values.T[::-1], left["label"], left["vec_id"])) if left["vec_id"].duplicated().any() else np.argsort(left["vec_id"])
            ids, first = np.unique(left["vec_id"].to_numpy()[order], return_index=True)
            rows = order[first]
            tree = Tree(ids, left["label"].to_numpy()[rows], values[rows])
            for at in range(0, len(right), TOGETHER):
                own = right.iloc[at:at + TOGETHER]
                place, ids, scores = tree.search(*(own[c].to_numpy() for c in ("anchor_id", "label")), np.stack(own["vector"]),
                                                 *(own[c].to_numpy() for c in ("low", "high")), k, same_label)
                found.append(own[["anchor_id", "low", "high"]].iloc[place].assign(vec_id=ids, score=scores))
        return pd.concat(found)

    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "anchor_id long, low long, high long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "low", "high").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(anchors: DataFrame, vectors: DataFrame, n_positives: int = 5, n_negatives: int = 5, min_percent: int = 80,
                   tree_rows: int = TREE_ROWS) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    Both sides are as :func:`whole_vectors` returns them, stored: they are read
    several times. An anchor's positives are the ``n_positives`` other vectors of
    its label with the highest scores. For each, the negatives are the
    ``n_negatives`` best vectors of other labels that score at least
    ``min_percent`` % of the positive's score and no more than it. Positives with
    a negative score have none. Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    anchors = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")).select(
        F.col("vec_id").alias("anchor_id"), "own.label", "own.vector")
    open_ = anchors.withColumns({"low": F.lit(-2**62), "high": F.lit(2**62)})
    positives = first_in_window(open_, vectors, n_positives, True, tree_rows).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("high"))
    positives = keep(positives, "positives")
    lowest = F.expr(f"({min_percent} * high + 99) div 100")
    windows = positives.select("anchor_id", "high").where("high >= 0").distinct().join(anchors, "anchor_id").withColumn("low", lowest)
    negatives = first_in_window(windows, vectors, n_negatives, False, tree_rows)
    return (positives.join(negatives, ["anchor_id", "high"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("high").alias("positive_score"),
                    F.col("score").alias("negative_score")))
