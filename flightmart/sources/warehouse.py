"""Sinks and the operational-database reader.

* :func:`write_table` writes a result with an explicit save mode; the
  default ``errorifexists`` fails without writing when the target exists.
* :func:`replace_partitions` overwrites only the date partitions present in
  the data (dynamic partition overwrite), which makes reruns idempotent.
* :func:`read_jdbc_slices` reads a table of an operational database in
  parallel key ranges, and :func:`read_file_slices` a table kept in files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, target: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by: Sequence[str] = (), options: Mapping[str, str] | None = None) -> None:
    """Write ``df`` to ``target`` (a path, or a catalog table with ``fmt="table"``).

    ``mode="overwrite"`` replaces the whole target, also where the session
    asks for dynamic partition overwrite.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if options:
        w = w.options(**dict(options))
    if fmt == "table":
        # Overwriting recreates the table. Options given here stay with it, so
        # a static overwrite mode would make later partition updates drop the rest.
        w.saveAsTable(target)
    else:
        w.option("partitionOverwriteMode", "static").format(fmt).save(target)


def replace_partitions(df: DataFrame, target: str, partition_by: Sequence[str] = ("date",),
                       fmt: str = "parquet") -> None:
    """Overwrite only the partitions of ``target`` that ``df`` has rows for.

    Spark stages the new files and swaps the partitions at job commit, so a
    run that stops midway leaves the target as it was, and a repeated run
    leaves the same table. A catalog table (``fmt="table"``) must exist.
    """
    if fmt == "table":
        # Inserts into a table take the overwrite mode from the session alone.
        conf, name = df.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
        before = conf.get(name)
        conf.set(name, "dynamic")
        try:
            df.select(*df.sparkSession.table(target).columns).write.insertInto(target, overwrite=True)
        finally:
            conf.set(name, before)
    else:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).format(fmt).save(target))


def read_table(spark: SparkSession, target: str, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> DataFrame:
    return spark.table(target) if fmt == "table" else spark.read.format(fmt).options(**dict(options or {})).load(target)


def slice_predicates(key: str, cuts: Sequence[int | str]) -> list[str]:
    """SQL conditions on ``key`` of which every row meets exactly one, NULL keys included.

    ``cuts`` are the values, in the database's own order, at which a new
    slice begins; ``n`` of them give ``n + 1`` slices.
    """
    if not cuts:
        return ["1 = 1"]
    marks = [str(c) if isinstance(c, int) else "'" + c.replace("'", "''") + "'" for c in cuts]
    return [f"{key} < {marks[0]} OR {key} IS NULL",
            *[f"{key} >= {lo} AND {key} < {hi}" for lo, hi in zip(marks, marks[1:])],
            f"{key} >= {marks[-1]}"]


def read_jdbc_slices(spark: SparkSession, url: str, table: str, key: str | None, num_slices: int,
                     properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` over JDBC in ``num_slices`` parallel ranges of ``key``, a number or text.

    The database splits the keys into ranges of equal row counts, so a skewed
    key does not fill one slice. Rows are fetched 10,000 at a time unless
    ``properties`` says otherwise, so no slice is held in memory whole.
    Without a key the table is read as one slice.
    """
    props = {"fetchsize": "10000", **dict(properties or {})}
    if key is None or num_slices <= 1:
        return spark.read.jdbc(url, table, properties=props)
    ranked = f"SELECT {key} AS k, NTILE({num_slices}) OVER (ORDER BY {key}) AS part FROM {table} WHERE {key} IS NOT NULL"
    starts = spark.read.jdbc(url, f"(SELECT part, MIN(k) AS k FROM ({ranked}) r GROUP BY part) s", properties=props)
    cuts = [r["k"] for r in sorted(starts.collect(), key=lambda r: r["part"])][1:]  # one row per slice
    return spark.read.jdbc(url, table, predicates=slice_predicates(key, list(dict.fromkeys(cuts))), properties=props)


def read_file_slices(table: DataFrame, key: str, num_slices: int) -> DataFrame:
    """The rows of a table in files, read in ``num_slices`` parallel ranges of ``key``.

    Ranges hold about equal numbers of rows; every row lies in exactly one, and
    those without a key in the first. Each range is a scan of its own that skips
    the row groups outside it, so files in the order of the key are read once.
    For large files in another order, where every range would read them all, ask
    for one slice: Spark then reads their splits in parallel.
    """
    if num_slices <= 1:
        return table
    # Only the key column is read and shuffled, and one value per range comes back.
    keys = table.select(F.col(key).alias("k")).where("k IS NOT NULL").repartitionByRange(num_slices, "k")
    starts = sorted(r["k"] for r in keys.groupBy(F.spark_partition_id().alias("part")).agg(F.min("k").alias("k")).collect())
    cuts, k = starts[1:], F.col(key)
    if not cuts:
        return table
    ranges = [(k < cuts[0]) | k.isNull(), *[(k >= lo) & (k < hi) for lo, hi in zip(cuts, cuts[1:])], k >= cuts[-1]]
    return reduce(DataFrame.unionAll, [table.where(r) for r in ranges])
