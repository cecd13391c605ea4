"""Raw ingestion: validate each row, write clean rows and quarantine the rest.

Every row gets the first check it fails, in a fixed order, or ``valid``.
Legs meet tickets and flights in salted joins, as one flight may hold a large
share of the legs. The classified rows are written once, partitioned by
reason: the partition ``reason=valid`` is the clean table and the others are
the quarantine. The returned counts are read back from what was written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flightmart.operators.joins import flag_missing
from flightmart.sources.warehouse import write_table

VALID = "valid"  # the reason of clean rows

STATUSES = ("Scheduled", "On Time", "Delayed", "Departed", "Arrived", "Cancelled")  # valid flight statuses
FARES = ("Economy", "Business", "Comfort")  # valid fare classes


def _first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first check whose condition holds, else ``valid``."""
    out = F.lit(VALID)
    for name, failed in reversed(checks):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def _exists(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(key).distinct().withColumn(flag, F.lit(True))


def classify_flights(flights: DataFrame, airports: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Flights with a ``reason`` column (first failed check or ``valid``)."""
    codes = _exists(airports, "airport_code", "_known")
    dep = codes.select(F.col("airport_code").alias("_d"), F.col("_known").alias("_dep_ok"))
    arr = codes.select(F.col("airport_code").alias("_a"), F.col("_known").alias("_arr_ok"))
    models = _exists(aircraft, "aircraft_code", "_ac_ok").withColumnRenamed("aircraft_code", "_m")
    j = (flights.join(dep, flights.departure_airport == dep._d, "left")
         .join(arr, F.col("arrival_airport") == arr._a, "left")
         .join(models, F.col("aircraft_code") == models._m, "left"))
    reason = _first_failure([
        ("unknown_departure_airport", F.col("_dep_ok").isNull()),
        ("unknown_arrival_airport", F.col("_arr_ok").isNull()),
        ("unknown_aircraft", F.col("_ac_ok").isNull()),
        ("bad_status", ~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False))),
        ("arrival_before_departure", F.col("actual_arrival") < F.col("actual_departure")),
    ])
    return j.select(*flights.columns, reason.alias("reason"))


def classify_legs(legs: DataFrame, tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Ticket legs with a ``reason`` column."""
    j = flag_missing(flag_missing(legs, tickets, "ticket_no", "_no_ticket"), flights, "flight_id", "_no_flight")
    reason = _first_failure([
        ("unknown_ticket", F.col("_no_ticket")),
        ("unknown_flight", F.col("_no_flight")),
        ("bad_fare", ~F.coalesce(F.col("fare_conditions").isin(*FARES), F.lit(False))),
        ("missing_amount", F.col("amount").isNull()),
    ])
    return j.select(*legs.columns, reason.alias("reason"))


def has_contact(c: Column) -> Column:
    """True when ``c`` is a JSON object with a ``phone`` or ``email`` key."""
    keys = F.json_object_keys(c)
    return F.coalesce(F.array_contains(keys, "phone") | F.array_contains(keys, "email"), F.lit(False))


def classify_tickets(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """Tickets with a ``reason`` column."""
    b = bookings.select("book_ref", F.col("book_date").alias("_book_date"), F.lit(True).alias("_b_ok"))
    j = tickets.join(b, "book_ref", "left")  # bookings are unique by book_ref, so no row is repeated
    reason = _first_failure([
        ("unknown_booking", F.col("_b_ok").isNull()),
        ("booking_without_date", F.col("_book_date").isNull()),
        ("missing_name", F.col("passenger_name").isNull() | F.col("passenger_name").rlike(r"^\s*$")),
        ("bad_contact", ~has_contact(F.col("contact_data"))),
    ])
    return j.select(*tickets.columns, reason.alias("reason"))


def split_and_write(spark: SparkSession, classified: DataFrame, target: str, mode: str = "errorifexists") -> DataFrame:
    """Write all rows to ``target``, partitioned by ``reason``.

    Returns ``reason, num_rows`` for every reason that occurs, counted from
    the written table.
    """
    write_table(classified, target, mode=mode, partition_by=("reason",))
    return spark.read.schema(classified.schema).parquet(target).groupBy("reason").agg(F.count(F.lit(1)).alias("num_rows"))


def clean_rows(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The valid rows under ``target``, with the columns of the table they came from."""
    return _written(spark, target, schema).where(F.col("reason") == VALID).drop("reason")


def quarantined_rows(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The other rows under ``target``, each with its ``reason``."""
    return _written(spark, target, schema).where(F.col("reason") != VALID)


def _written(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*schema.fields, StructField("reason", StringType())])).parquet(target)


def ingest_flights(spark: SparkSession, flights: DataFrame, airports: DataFrame, aircraft: DataFrame,
                   target: str) -> DataFrame:
    """Validate flights (airports, aircraft, status, time order), write clean and quarantined rows, count reasons."""
    return split_and_write(spark, classify_flights(flights, airports, aircraft), target)


def ingest_legs(spark: SparkSession, legs: DataFrame, tickets: DataFrame, flights: DataFrame, target: str) -> DataFrame:
    """Validate ticket legs (ticket, flight, fare class, amount), write clean and quarantined rows, count reasons."""
    return split_and_write(spark, classify_legs(legs, tickets, flights), target)


def ingest_tickets(spark: SparkSession, tickets: DataFrame, bookings: DataFrame, target: str) -> DataFrame:
    """Validate tickets (booking, booking date, name, contact), write clean and quarantined rows, count reasons."""
    return split_and_write(spark, classify_tickets(tickets, bookings), target)
