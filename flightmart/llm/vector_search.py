"""Exact top-k search by inner product over an impact-ordered index.

Vectors of integers are dealt into shards. A shard keeps its entries as
posting segments in descending impact: a segment holds the dimensions and
vectors whose value lies in one band of magnitudes. Segments are added score
at a time. After each, the norms of what is still missing bound every score;
once these bounds prove who cannot be among the best, the rest is rescored
exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard, on average.
SHARD_ROWS = 16_384
#: Queries that a shard answers in one task, on average.
BLOCK_ROWS = 16_384
#: Queries scored together.
QUERY_ROWS = 128
#: Bands of impact, as shares of a shard's largest value.
BANDS = (0.5, 0.25, 0.0)


class ImpactIndex:
    """One shard's posting segments."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        size = np.abs(self.vectors)
        top, upper = size.max(initial=0), np.inf
        self.segments, rest = [], self.vectors.astype(float)
        for band in BANDS:
            row, dim = np.nonzero((size >= max(band * top, 1)) & (size < upper))
            upper = max(band * top, 1)
            value = self.vectors[row, dim].astype(float)
            rest[row, dim] = 0
            self.segments.append((row, dim, value, np.sqrt((rest**2).sum(1))))

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of each query's ``k`` best, ties to the smaller id, the query's own id left out."""
        norms = np.sqrt((queries.astype(float) ** 2).sum(1))[:, None]
        found = np.zeros((len(queries), len(self.ids)))
        own = self.ids[None, :] == query_ids[:, None]
        possible = ~own
        for row, dim, value, missing in self.segments:
            part = np.zeros(self.vectors.shape)
            part[row, dim] = value
            found += queries @ part.T
            slack = norms * missing * (1 + 1e-9)
            if len(self.ids) > k + 1:
                proven = np.where(own, -np.inf, found - slack)
                floor = np.partition(proven, -k, axis=1)[:, -k, None]
                possible = ~own & (found + slack >= floor)
                if possible.sum() <= 4 * k * len(queries):
                    break
        best = []
        for query, members in zip(queries, possible):
            at = np.flatnonzero(members)
            score = self.vectors[at] @ query
            first = np.lexsort((self.ids[at], -score))[:k]
            best.append((self.ids[at][first], score[first]))
        return best


def quantise(vectors: DataFrame, factor: int = 256) -> DataFrame:
    """``vec_id`` and ``impacts``, floor(``factor`` * x) of each component.

    Vectors that are null, empty or hold a null or non-finite component are left out.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~bad).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * factor).cast("long")).alias("impacts"))


def deal(queries: DataFrame, vectors: DataFrame, shard_rows: int, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``shard``, ``block`` and ``dims``, so that every query meets every vector of its length once.

    Vectors are dealt into shards and queries into blocks by a hash. Each side
    is repeated for all parts of the other, and no group outgrows its part.
    """
    def part(rows: DataFrame, size: int) -> tuple[Column, Column]:
        parts = max(1, -(-rows.count() // size))
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    (shard, shards), (block, blocks) = part(vectors, shard_rows), part(queries, block_rows)
    rest = F.size("impacts").alias("dims"), "vec_id", "impacts"
    return (queries.select(shards.alias("shard"), block.alias("block"), *rest),
            vectors.select(shard.alias("shard"), blocks.alias("block"), *rest))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` vectors of highest inner product for every query; both sides as :func:`quantise` returns them.

    Every shard answers all queries, a block of them per task, and hands on
    its ``k`` best for each; the best of these are the answer. Only vectors of the query's
    length are compared. A query's own ``vec_id`` is no answer. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    asked, rows = deal(queries, vectors, shard_rows, block_rows)

    def search(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        query_ids, found, scores = ([np.zeros(0, np.int64)] for _ in range(3))
        if len(left) and len(right):
            index = ImpactIndex(left["vec_id"].to_numpy(), np.stack(left["impacts"]))
            ids, wanted = right["vec_id"].to_numpy(), np.stack(right["impacts"])
            for at in range(0, len(ids), QUERY_ROWS):
                part = slice(at, at + QUERY_ROWS)
                best = index.search(wanted[part], ids[part], k)
                query_ids.append(np.repeat(ids[part], [len(x) for x, _ in best]))
                found += [x for x, _ in best]
                scores += [x for _, x in best]
        return pd.DataFrame({"query_id": np.concatenate(query_ids), "vec_id": np.concatenate(found), "score": np.concatenate(scores)})

    keys = "shard", "block", "dims"
    best = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
