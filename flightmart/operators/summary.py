"""Generic result helpers: top-k lists and descriptive statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOP_K = 15  # length of every ranked list


def top_k(df: DataFrame, order: Sequence[Column], k: int = TOP_K) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``.

    Planned as a per-partition top-k followed by a merge of ``k`` rows per
    partition, so no full sort or shuffle of ``df`` takes place.
    """
    return df.orderBy(*order).limit(k)


def describe(df: DataFrame, column: str) -> DataFrame:
    """Count of non-NULL values, mean, sample deviation, min and max of ``column``."""
    c = F.col(column)
    return df.agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def describe_with_quartiles(df: DataFrame, columns: Sequence[str], label: str = "metric") -> DataFrame:
    """One row per column: count, mean, stddev, min, p25, p50, p75 and max.

    Quartiles are exact and interpolate linearly between order statistics.
    An exact percentile keeps every value of a group in one buffer, so this
    is meant for inputs of bounded size, such as one row per route.
    """
    stack = "stack({n}, {pairs}) as ({label}, value)".format(
        n=len(columns), label=label,
        pairs=", ".join(f"'{c}', cast(`{c}` as double)" for c in columns))
    long = df.selectExpr(stack)
    v = F.col("value")
    q = F.percentile(v, [0.25, 0.5, 0.75])
    return long.groupBy(label).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        q.alias("_q"),
        F.max(v).alias("max"),
    ).select(label, "count", "mean", "stddev", "min",
             F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max")
