"""Joins in which no key, however frequent, lands on one task.

Small dimensions need no helper: Spark broadcasts a side by itself when its
size in bytes is below ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.001  # a key holding more than this share of the rows is hot (so at most 1,000 hot keys)
NULL_SALTS = 1 << 20  # rows without a key match nothing and are spread over this many values


def hot_keys(rows: DataFrame, key: str, hot_share: float = HOT_SHARE) -> dict[int, list]:
    """Values of ``key`` held by more than ``hot_share`` of ``rows``, by the number of pieces each is to be split into.

    The pieces are the power of two that brings a key's rows to at most
    ``hot_share`` of all. Rows are counted map-side per key; only the hot
    keys, at most ``1 / hot_share``, reach the driver.
    """
    most = hot_share * rows.count()
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    found: dict[int, list] = {}
    for value, n in counts.where(F.col("_n") > F.lit(most)).collect():
        found.setdefault(2 ** math.ceil(math.log2(n / most)), []).append(value)
    return found


def _pieces(key: str, hot: dict[int, list]) -> Column:
    out = F.lit(1)
    for n, keys in hot.items():
        out = F.when(F.col(key).isin(keys), n).otherwise(out)
    return out


def salted_join(big: DataFrame, dim: DataFrame, key: str, how: str = "inner", spread_by: str | None = None,
                weights: DataFrame | None = None, hot_share: float = HOT_SHARE) -> DataFrame:
    """Join ``big`` to ``dim`` (unique on ``key``) without a hot key landing on one task.

    Hot keys are those holding more than ``hot_share`` of the rows of
    ``weights`` (default ``big``; pass a cheap table with the same skew,
    such as the raw legs' flight ids, when ``big`` is costly to compute).
    Rows of ``big`` with a hot key get a salt from a hash of ``spread_by``
    (deterministic, so a retried task sends each row to the same place),
    and only the hot keys' ``dim`` rows are repeated, once per salt. Every
    other row joins as usual. ``how`` is ``inner`` or ``left`` (``big``
    preserved; its rows without a key are spread too).
    """
    hot = hot_keys(weights if weights is not None else big.select(key), key, hot_share)
    spread = F.xxhash64(F.col(spread_by)) if spread_by else F.xxhash64(*[F.col(c) for c in big.columns])
    pieces = F.when(F.col(key).isNull(), NULL_SALTS).otherwise(_pieces(key, hot))
    b = big.withColumn("_salt", F.pmod(spread, pieces).cast("int"))
    d = dim.where(F.col(key).isNotNull()).withColumn("_salt", F.explode(F.sequence(F.lit(0), _pieces(key, hot) - 1)))
    return b.join(d, [key, "_salt"], how).drop("_salt")


def flag_missing(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: True where ``df[key]`` is NULL or absent from ``keys[key]``.

    One salted join against the distinct keys, at every size and however many
    keys are missing.
    """
    known = keys.select(key).distinct().withColumn(flag, F.lit(False))
    return salted_join(df, known, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(True)))
