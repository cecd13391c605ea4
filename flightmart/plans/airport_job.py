"""The daily airport job: read the seven source tables, build the daily
airport report and write it to the warehouse, partitioned by date.

Run it with ``spark-submit -m flightmart.plans.airport_job`` or
``python -m flightmart.plans.airport_job --source <folder> --target <path>``.
A full run recomputes everything; ``--start``/``--end`` rerun an inclusive
range of dates and replace only those date partitions.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightmart.operators.daily import daily_airport_report
from flightmart.session import new_output_dir
from flightmart.sources.schemas import JOB_TABLES
from flightmart.sources.tables import Tables, TableSource
from flightmart.sources.warehouse import read_table, replace_partitions, write_table

REPORT_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("airport", T.StringType()),
    T.StructField("avg_occupancy_percent", T.DoubleType()),
    T.StructField("avg_occ_economy_percent", T.DoubleType()),
    T.StructField("avg_occ_business_percent", T.DoubleType()),
    T.StructField("avg_occ_comfort_percent", T.DoubleType()),
    T.StructField("num_of_bookings", T.LongType()),
    T.StructField("avg_delay_in_minutes", T.DoubleType()),
    T.StructField("num_of_passengers", T.LongType()),
    T.StructField("num_of_flights", T.LongType()),
])


def build_report(spark: SparkSession, source: TableSource) -> DataFrame:
    """The daily airport report over the seven tables of ``source``.

    Every table is read against its declared schema first, so an input with
    a missing column or a wrong type fails before anything is written.
    """
    t = Tables(spark, source)
    for name in JOB_TABLES:
        t.get(name)
    return daily_airport_report(t.aircrafts_data, t.airports_data, t.bookings, t.flights, t.tickets,
                                t.ticket_flights, t.seats)


def by_date(report: DataFrame) -> DataFrame:
    """Cluster the report's rows by date so each date partition is written as one file.

    The report has one row per day and airport, so a day's rows are few.
    The number of write tasks is given explicitly (the session's shuffle
    partitions): adaptive execution would otherwise merge the small report
    into one task that writes every date's file in turn.
    """
    n = int(report.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return report.repartition(n, "date")


def read_report(spark: SparkSession, target: str, fmt: str = "parquet",
                options: Mapping[str, str] | None = None) -> DataFrame:
    """The written report table, columns in report order."""
    if fmt == "parquet":  # readable without any rows
        found = spark.read.schema(REPORT_SCHEMA).parquet(target)
    else:
        found = read_table(spark, target, fmt, options)
    return found.select(*REPORT_SCHEMA.fieldNames())


def run_airport_daily_job(spark: SparkSession, source: TableSource, target: str,
                          mode: str = "errorifexists", fmt: str = "parquet", options: Mapping[str, str] | None = None,
                          partition_by: Sequence[str] = ("date",)) -> DataFrame:
    """Recompute the whole report and write it to ``target``, partitioned by date.

    ``target`` is a path, or a catalog table with ``fmt="table"``. Any other
    Spark data source works by its format name and ``options``; pass an empty
    ``partition_by`` to one that has no partitions.
    With the default mode an existing target makes the job fail and stay
    unchanged; ``mode="overwrite"`` replaces it. Returns the written table.
    """
    write_table(by_date(build_report(spark, source)), target, fmt, mode, partition_by, options)
    return read_report(spark, target, fmt, options)


def rerun_airport_daily_job(spark: SparkSession, source: TableSource, target: str,
                            start: dt.date, end: dt.date, fmt: str = "parquet") -> DataFrame:
    """Recompute the report for ``start..end`` (inclusive) and replace those dates in ``target``.

    Rows are computed from the full inputs and then restricted to the range;
    the date filter reaches each branch of the plan on its own key. Other
    dates of ``target`` are left as they were; a date of the range that has no
    rows any more ends up empty. ``target`` is a path, or a catalog table with
    ``fmt="table"``, partitioned by date. Returns the whole target.
    """
    in_range = F.col("date").between(F.lit(start), F.lit(end))
    fresh = f"{new_output_dir(spark, 'airport-report')}/rows"
    by_date(build_report(spark, source).where(in_range)).write.parquet(fresh)
    report = spark.read.schema(REPORT_SCHEMA).parquet(fresh)
    replace_partitions(by_date(report), target, partition_by=("date",), fmt=fmt)
    # At most one row per calendar day of the range.
    gone = read_report(spark, target, fmt).where(in_range).select("date").distinct().join(
        report.select("date").distinct(), "date", "left_anti").collect()
    nothing = report.drop("date").limit(0)
    for row in gone:
        if fmt == "table":
            spark.sql(f"INSERT OVERWRITE TABLE {target} PARTITION (date = DATE'{row['date']}') SELECT * FROM {{rows}}", rows=nothing)
        else:
            nothing.write.mode("overwrite").format(fmt).save(f"{target.rstrip('/')}/date={row['date']}")
    return read_report(spark, target, fmt)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--source", required=True, help="folder holding <table>.<format> per source table")
    p.add_argument("--format", default="parquet")
    p.add_argument("--legs-table", default="ticket_flights", help="physical name of the legs table")
    p.add_argument("--target", required=True, help="path, or table name with --target-format table")
    p.add_argument("--target-format", default="parquet", help="'table' for a catalog table, or a Spark data source")
    p.add_argument("--target-option", action="append", default=[], metavar="KEY=VALUE", help="option of the data source")
    p.add_argument("--no-partitions", action="store_true", help="for data sources without partitions")
    p.add_argument("--mode", default="errorifexists")
    p.add_argument("--start", type=dt.date.fromisoformat)
    p.add_argument("--end", type=dt.date.fromisoformat)
    a = p.parse_args(argv)
    from flightmart.session import build_session

    spark = build_session("airport-daily-job")
    source = TableSource.folder(a.source, a.format, names={"ticket_flights": a.legs_table})
    if a.start or a.end:
        rerun_airport_daily_job(spark, source, a.target, a.start or a.end, a.end or a.start, a.target_format)
    else:
        run_airport_daily_job(spark, source, a.target, a.mode, a.target_format,
                              dict(o.split("=", 1) for o in a.target_option), () if a.no_partitions else ("date",))


if __name__ == "__main__":
    main()
