"""Publish the tables behind the airport dashboard as named catalog tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from flightmart.operators.daily import daily_airport_report
from flightmart.operators.dimensions import airport_dimension
from flightmart.operators.routes import route_delays, route_network
from flightmart.sources.schemas import JOB_TABLES
from flightmart.sources.tables import Tables, TableSource


def dashboard_tables(spark: SparkSession, source: TableSource) -> dict[str, DataFrame]:
    """The dashboard's tables by name; every source table is checked against its schema first."""
    t = Tables(spark, source)
    for name in JOB_TABLES:
        t.get(name)
    return {
        "airport_daily": daily_airport_report(t.aircrafts_data, t.airports_data, t.bookings, t.flights, t.tickets, t.ticket_flights, t.seats),
        "airports": airport_dimension(t.airports_data),
        "routes": route_network(t.flights, t.airports_data),
        "route_delays": route_delays(t.flights, t.airports_data),
    }


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], schema: str, fmt: str = "parquet",
                   options: Mapping[str, str] | None = None, overwrite: bool = False) -> DataFrame:
    """Write ``tables`` as catalog tables of ``schema`` and return ``table_name`` and ``num_rows`` as read back.

    ``schema`` may name a catalog, too (``catalog.schema``); it must exist.
    ``options`` go to the table format. Unless ``overwrite`` is set, all names
    are checked before anything is written, and the job fails if any is taken.
    """
    taken = [name for name in tables if spark.catalog.tableExists(f"{schema}.{name}")]
    if taken and not overwrite:
        raise ValueError(f"{schema} already has {', '.join(taken)}; nothing was written")
    for name, rows in tables.items():
        rows.write.format(fmt).options(**dict(options or {})).mode("overwrite" if overwrite else "errorifexists").saveAsTable(f"{schema}.{name}")
    return spark.createDataFrame([(name, spark.table(f"{schema}.{name}").count()) for name in tables], "table_name string, num_rows bigint")
