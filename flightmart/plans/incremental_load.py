"""Bring warehouse copies of growing source tables up to date without copying everything again.

A warehouse table lies in parts. Rows with new keys are appended; where stored
rows have changed or gone, only their parts are written anew. Every step follows from
the difference between source and warehouse, so a run that was stopped midway is
simply repeated, and a repeated run changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flightmart.session import new_output_dir
from flightmart.sources.warehouse import replace_partitions, write_table

PART = "_part"


def _hashed(key: str) -> str:
    return f"cast(pmod(xxhash64({key}), 32) as string)"


def _month(time: str) -> str:
    return f"coalesce(date_format({time}, 'yyyy-MM'), 'none')"


#: Key columns of each growing table, and the part that a row lies in. Changes gather in few months where a table has a date.
GROWING_TABLES: Mapping[str, tuple[tuple[str, ...], str]] = {
    "flights": (("flight_id",), _month("scheduled_departure")),
    "bookings": (("book_ref",), _month("book_date")),
    "tickets": (("ticket_no",), _hashed("ticket_no")),
    "ticket_flights": (("ticket_no", "flight_id"), _hashed("ticket_no")),
    "boarding_passes": (("ticket_no", "flight_id"), _hashed("ticket_no")),
}


def _in_parts(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with their part, laid out so that a part's rows are written by as many tasks as they need."""
    return rows.withColumn(PART, F.expr(GROWING_TABLES[name][1])).hint("rebalance", PART)


def first_load(rows: DataFrame, name: str, root: str) -> None:
    """Write the first copy of table ``name`` to ``<root>/<name>``; fails if there is one."""
    write_table(_in_parts(rows, name), f"{root}/{name}", partition_by=[PART])


def read_loaded(spark: SparkSession, name: str, root: str, like: DataFrame) -> DataFrame:
    """The warehouse table ``name`` with the columns of ``like`` and each row's part."""
    schema = like.withColumn(PART, F.lit("")).schema
    return spark.read.schema(schema).parquet(f"{root}/{name}")


def _row_hash(rows: DataFrame) -> Column:
    """A hash of all columns that tells NULLs in different columns apart."""
    columns = [F.col(f"`{c}`") for c in rows.columns if c != PART]
    return F.xxhash64(*columns, *[c.isNull() for c in columns])


def _fingerprint(row_hash: Column) -> tuple[Column, Column]:
    """Number of rows and a sum over their hashes that doesn't depend on their order."""
    return F.count(F.lit(1)).alias("rows"), F.sum(row_hash.cast("decimal(38,0)")).alias("hashes")


def _read_once(source: DataFrame, part: str) -> tuple[DataFrame, tuple]:
    """The source's rows with their part and hash, kept on shared storage, and their fingerprint.

    A database is asked once, and every later step sees the same rows even if it changes meanwhile.
    """
    spark, seen, kept = source.sparkSession, Observation(), new_output_dir(source.sparkSession, "source")
    rows = source.withColumns({PART: F.expr(part), "_row": _row_hash(source)})
    rows.observe(seen, *_fingerprint(F.col("_row"))).write.parquet(kept)
    return spark.read.schema(rows.schema).parquet(kept), (seen.get["rows"] or 0, seen.get["hashes"])


def load_changes(source: DataFrame, name: str, root: str) -> tuple[int, int, int]:
    """Make the warehouse table ``name`` hold exactly the rows of ``source``, repeats included.

    Returns how many source rows were inserted (not in the warehouse before),
    updated (there under the same key with other values) and unchanged.
    Raises if the two differ afterwards.
    """
    spark, (keys, part) = source.sparkSession, GROWING_TABLES[name]
    target, columns = f"{root}/{name}", source.columns
    stored = read_loaded(spark, name, root, source)
    source, expected = _read_once(source, part)

    def versions(rows: DataFrame, new: int) -> DataFrame:
        return rows.select(*keys, "_row", F.lit(new).alias("_new"), F.lit(1 - new).alias("_old"))

    # Both groupings below are by key, so the rows are shuffled once.
    by_row = (versions(source, 1).unionAll(versions(stored.withColumn("_row", _row_hash(stored)), 0)).repartition(*keys).groupBy(*keys, "_row")
              .agg(F.sum("_new").alias("_new"), F.sum("_old").alias("_old")))
    by_key = by_row.groupBy(*keys).agg(
        F.sum("_new").alias("_new"), F.sum("_old").alias("_old"), F.sum(F.least("_new", "_old")).alias("_same"))
    updated = F.least("_new", "_old") - F.col("_same")
    seen = Observation(f"changes_{name}")
    # What is to be done is written down first: the table changes while it is done.
    noted = new_output_dir(spark, "changes")
    (by_key.observe(seen, F.sum("_new").alias("rows"), F.sum(updated).alias("updated"), F.sum("_same").alias("same"))
     .where("_new != _same OR _old != _same").write.parquet(noted))
    changes = spark.read.schema(by_key.schema).parquet(noted)
    n_updated, n_same = seen.get["updated"] or 0, seen.get["same"] or 0
    n_inserted = (seen.get["rows"] or 0) - n_updated - n_same

    is_new = F.col("_old") == 0
    for key in keys:
        is_new = is_new & F.col(key).isNotNull()
    # The parts in which rows of changed keys lie or lay; NULL keys are keys like others.
    changed = changes.where(~is_new).select(*[F.col(k).alias(f"_changed_{k}") for k in keys])
    places = source.select(*keys, PART).unionAll(stored.select(*keys, PART)).join(
        changed, [F.col(k).eqNullSafe(F.col(f"_changed_{k}")) for k in keys], "left_semi")
    anew = [r[0] for r in places.select(PART).distinct().collect()]  # bounded by the table's parts
    if anew:
        rewritten = source.where(F.col(PART).isin(anew)).select(*columns, PART)
        replace_partitions(rewritten.hint("rebalance", PART), target, [PART])
        for gone in set(anew) - {r[0] for r in rewritten.select(PART).distinct().collect()}:
            source.select(*columns).limit(0).write.mode("overwrite").parquet(f"{target}/{PART}={gone}")
    fresh = source.where(~F.col(PART).isin(anew)).join(changes.where(is_new).select(*keys), list(keys), "left_semi")
    if n_inserted:
        write_table(fresh.select(*columns, PART).hint("rebalance", PART), target, mode="append", partition_by=[PART])
    loaded = read_loaded(spark, name, root, source.select(*columns))
    if expected != tuple(loaded.agg(*_fingerprint(_row_hash(loaded))).first()):
        raise RuntimeError(f"{name}: the warehouse differs from its source after the load")
    return n_inserted, n_updated, n_same


def load_all_changes(spark: SparkSession, read: Callable[[SparkSession, str], DataFrame], root: str, parallel: int = 5) -> DataFrame:
    """Bring all growing tables under ``root`` up to date; return ``table_name``, ``rows_inserted``, ``rows_updated`` and ``rows_unchanged``.

    ``read`` gives a source table by name. :func:`~flightmart.plans.warehouse_copy.jdbc_reader`
    reads a database in parallel key ranges, ``file_reader`` files in parallel splits.
    """
    with ThreadPoolExecutor(parallel) as pool:
        found = list(pool.map(lambda name: (name, *load_changes(read(spark, name), name, root)), GROWING_TABLES))
    return spark.createDataFrame(found, "table_name string, rows_inserted bigint, rows_updated bigint, rows_unchanged bigint")
