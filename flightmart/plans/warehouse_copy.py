"""Copy the source tables from the operational database into warehouse tables.

Each table is copied unchanged (names, types, repeated rows, NULLs, text)
and the written copy is counted against the source. Growing tables are read in
parallel key ranges, over JDBC (:func:`read_jdbc_slices`) or from files
(:func:`read_file_slices`).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flightmart.sources.schemas import SOURCE_TABLES
from flightmart.sources.warehouse import read_file_slices, read_jdbc_slices, read_table, write_table

# Key by which each growing table is sliced when it is read. A
# ticket has few legs, while one flight may hold a large share of them.
SLICE_KEYS: Mapping[str, str] = {
    "bookings": "book_ref",
    "tickets": "ticket_no",
    "flights": "flight_id",
    "ticket_flights": "ticket_no",
    "boarding_passes": "ticket_no",
}


def jdbc_reader(url: str, num_slices: int = 64, properties: Mapping[str, str] | None = None
                ) -> Callable[[SparkSession, str], DataFrame]:
    """A reader of database tables in ``num_slices`` parallel key ranges."""
    def read(spark: SparkSession, name: str) -> DataFrame:
        return read_jdbc_slices(spark, url, name, SLICE_KEYS.get(name), num_slices, properties)
    return read


def file_reader(base: str, fmt: str = "parquet", num_slices: int = 8) -> Callable[[SparkSession, str], DataFrame]:
    """A reader of tables stored as ``<base>/<name>.<fmt>``, growing ones in ``num_slices`` parallel key ranges."""
    def read(spark: SparkSession, name: str) -> DataFrame:
        table = spark.read.format(fmt).load(f"{base.rstrip('/')}/{name}.{fmt}")
        return read_file_slices(table, SLICE_KEYS[name], num_slices) if name in SLICE_KEYS else table
    return read


def copy_tables(spark: SparkSession, read: Callable[[SparkSession, str], DataFrame], target_root: str,
                names: Sequence[str] = SOURCE_TABLES, mode: str = "errorifexists", parallel: int = 8) -> DataFrame:
    """Copy each table to ``<target_root>/<name>`` and return ``table_name, rows_copied``.

    Raises when a written copy's row count differs from the number of rows
    read from the source.
    """
    def copy(name: str) -> tuple[str, int]:
        # Rows are counted as they stream into the writer, so the source is
        # read once; the copy is then counted from the written files.
        seen = Observation(f"copy_{name}")
        src = read(spark, name).observe(seen, F.count(F.lit(1)).alias("rows"))
        target = f"{target_root.rstrip('/')}/{name}"
        write_table(src, target, mode=mode)
        expected = seen.get["rows"]
        copied = read_table(spark, target).count()
        if copied != expected:
            raise RuntimeError(f"{name}: wrote {copied} rows, source has {expected}")
        return name, copied

    # The tables are copied as concurrent Spark jobs, so small tables do not
    # wait behind the largest one.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(names)))) as pool:
        counts = list(pool.map(copy, names))
    return spark.createDataFrame(counts, "table_name string, rows_copied bigint").select(
        "table_name", F.col("rows_copied").cast("bigint"))
