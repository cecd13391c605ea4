"""Flight-grain facts: one row per flight, plus route labels and delays.

Legs and boarding passes are the largest tables. They are reduced to one
row per ``flight_id`` with a partial (map-side) aggregation before any join,
so a flight that carries a large share of all legs never reaches a join or
a reducer as more than one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.expressions import (
    connection,
    delay_minutes,
    exact_seconds_between,
    utc_date,
)
from flightmart.operators.dimensions import CLASSES, airport_cities, airport_names, seat_capacity


def leg_counts(legs: DataFrame) -> DataFrame:
    """Per flight: ``legs`` (rows, repeats count) and one count per fare class."""
    return legs.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("legs"),
        *[F.count(F.when(F.col("fare_conditions") == c, 1)).alias(f"{c.lower()}_legs") for c in CLASSES],
    )


def boarded_counts(passes: DataFrame) -> DataFrame:
    """Per flight: ``boarded``, the number of boarding-pass rows (repeats count)."""
    return passes.groupBy("flight_id").agg(F.count(F.lit(1)).alias("boarded"))


def flight_level(
    flights: DataFrame,
    legs: DataFrame | None = None,
    seats: DataFrame | None = None,
    aircraft: DataFrame | None = None,
    passes: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Flights with their leg, seat and boarding counts attached.

    ``counts`` holds finished :func:`leg_counts` and takes the place of ``legs``.
    Counts are NULL where nothing matched. Leg and pass counts are joined on
    ``flight_id`` (a shuffle of per-flight rows); seat capacity is small and
    broadcast after a size check.
    """
    out = flights.select(
        "flight_id", "flight_no", "scheduled_departure", "scheduled_arrival",
        "departure_airport", "arrival_airport", "status", "aircraft_code",
        "actual_departure", "actual_arrival",
    )
    if legs is not None:
        counts = leg_counts(legs)
    if counts is not None:
        out = out.join(counts, "flight_id", "left")
    if passes is not None:
        out = out.join(boarded_counts(passes), "flight_id", "left")
    if seats is not None:
        cap = seat_capacity(seats, aircraft)
        out = out.join(cap, "aircraft_code", "left")
    return out


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def flight_facts(
    flights: DataFrame,
    legs: DataFrame,
    passes: DataFrame,
    seats: DataFrame,
    airports: DataFrame,
) -> DataFrame:
    """One reusable row per flight: day, departure airport name, counts and delay.

    Counts are 0 when nothing matches. ``seats`` counts the seat map of the
    flight's aircraft code; ``delay_minutes`` is the whole-second departure
    delay in minutes, NULL until the flight has left.
    """
    f = flight_level(flights, legs=legs, seats=seats, passes=passes)
    names = airport_names(airports)
    f = f.join(names, f.departure_airport == names.airport_code, "left")
    z = _zero_if_null
    return f.select(
        "flight_id",
        utc_date("scheduled_departure").alias("date"),
        "airport",
        z("legs").alias("legs"),
        z("economy_legs").alias("economy_legs"),
        z("business_legs").alias("business_legs"),
        z("comfort_legs").alias("comfort_legs"),
        z("seats").alias("seats"),
        z("boarded").alias("boarded"),
        delay_minutes("scheduled_departure", "actual_departure").alias("delay_minutes"),
    )


def with_connection(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``connection``: departure city, a hyphen, arrival city (English)."""
    cities = airport_cities(airports)
    dep = cities.select(F.col("airport_code").alias("_dep_code"), F.col("city").alias("_dep_city"))
    arr = cities.select(F.col("airport_code").alias("_arr_code"), F.col("city").alias("_arr_city"))
    return (
        flights.join(dep, flights.departure_airport == dep._dep_code, "left")
        .join(arr, F.col("arrival_airport") == arr._arr_code, "left")
        .withColumn("connection", connection("_dep_city", "_arr_city"))
        .drop("_dep_code", "_dep_city", "_arr_code", "_arr_city")
    )


def flight_routes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Every flight labelled with its directed city-pair connection."""
    return with_connection(flights.select("flight_id", "departure_airport", "arrival_airport", "aircraft_code"),
                           airports).select("flight_id", "connection", "aircraft_code")


def flight_delays(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Signed departure and arrival delays in seconds, for flights with all four times."""
    times = ("scheduled_departure", "scheduled_arrival", "actual_departure", "actual_arrival")
    done = flights.select("flight_no", "departure_airport", "arrival_airport", *times).dropna(subset=list(times))
    return with_connection(done, airports).select(
        "flight_no", "departure_airport", "arrival_airport", "connection",
        exact_seconds_between("scheduled_departure", "actual_departure").alias("departure_delay_seconds"),
        exact_seconds_between("scheduled_arrival", "actual_arrival").alias("arrival_delay_seconds"),
    )
