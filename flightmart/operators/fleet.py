"""Fleet analyses: seat capacity, range and use of each aircraft model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.dimensions import aircraft_dimension, seat_capacity


def seats_per_model(aircraft: DataFrame, seats: DataFrame) -> DataFrame:
    """Seats of every listed model with its range; NULL for a model without seats."""
    cap = seat_capacity(seats).select("aircraft_code", F.col("seats").alias("seats_available"))
    return (aircraft_dimension(aircraft).join(cap, "aircraft_code", "left")
            .select("model", "range", "seats_available")
            .orderBy(F.col("seats_available").desc_nulls_last(), F.col("model").asc_nulls_last()))


def range_per_model(aircraft: DataFrame) -> DataFrame:
    """Flight range of each model, longest first."""
    return aircraft_dimension(aircraft).select("model", "range").orderBy(
        F.col("range").desc_nulls_last(), F.col("model").asc_nulls_last())


def flights_per_aircraft(flights: DataFrame) -> DataFrame:
    """Flights of any status per aircraft code (NULL code included)."""
    return flights.groupBy("aircraft_code").agg(F.count(F.lit(1)).alias("num_of_flights"))


def flights_per_model(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Flights per aircraft code labelled with the model name; unknown codes keep a NULL model."""
    per_code = flights_per_aircraft(flights)
    models = aircraft_dimension(aircraft).select("aircraft_code", "model")
    return (per_code.join(models, "aircraft_code", "left").select("model", "num_of_flights")
            .orderBy(F.col("num_of_flights").desc(), F.col("model").asc_nulls_last()))


def overbooked_flights(flights: DataFrame, legs: DataFrame, seats: DataFrame) -> DataFrame:
    """Flights that sold more distinct tickets than their aircraft has seats."""
    sold = legs.select("flight_id", "ticket_no").distinct().groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("legs_sold"))
    cap = seat_capacity(seats).select("aircraft_code", "seats")
    f = flights.select("flight_id", "flight_no", "aircraft_code").join(cap, "aircraft_code")
    return (f.join(sold, "flight_id")
            .where((F.col("seats") > 0) & (F.col("legs_sold") > F.col("seats")))
            .select("flight_id", "flight_no", "aircraft_code", "legs_sold", "seats",
                    (F.col("legs_sold") - F.col("seats")).alias("excess")))
