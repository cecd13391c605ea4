"""Dimensions: airports, aircraft models and seat capacity per model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.expressions import english_label, parse_point

CLASSES = ("Economy", "Business", "Comfort")  # fare classes, matched exactly


def airport_dimension(airports: DataFrame) -> DataFrame:
    """One row per airport with its English name and city and numeric coordinates."""
    lon, lat = parse_point("coordinates")
    return airports.select(
        "airport_code",
        english_label("airport_name").alias("airport_name"),
        english_label("city").alias("city"),
        "coordinates",
        "timezone",
        lon.alias("long"),
        lat.alias("lat"),
    )


def airport_names(airports: DataFrame) -> DataFrame:
    """``airport_code -> airport`` (English name, NULL when the label lacks one)."""
    return airports.select("airport_code", english_label("airport_name").alias("airport"))


def airport_cities(airports: DataFrame) -> DataFrame:
    """``airport_code -> city`` (English city)."""
    return airports.select("airport_code", english_label("city").alias("city"))


def airport_points(airports: DataFrame) -> DataFrame:
    """``airport_code -> long, lat``."""
    lon, lat = parse_point("coordinates")
    return airports.select("airport_code", lon.alias("long"), lat.alias("lat"))


def aircraft_dimension(aircraft: DataFrame) -> DataFrame:
    """One row per aircraft model with its English model name and range."""
    return aircraft.select("aircraft_code", english_label("model").alias("model"), "range")


def seat_capacity(seats: DataFrame, aircraft: DataFrame | None = None) -> DataFrame:
    """Seats per aircraft code: in total and per fare class.

    Columns ``aircraft_code, seats, economy_seats, business_seats,
    comfort_seats`` (counts, 0 when a class has no seat) and, when
    ``aircraft`` is given, ``known`` telling whether the code is listed in
    the aircraft table.
    """
    cap = seats.groupBy("aircraft_code").agg(
        F.count(F.lit(1)).alias("seats"),
        *[F.count(F.when(F.col("fare_conditions") == c, 1)).alias(f"{c.lower()}_seats") for c in CLASSES],
    )
    if aircraft is None:
        return cap
    known = aircraft.select("aircraft_code").distinct().withColumn("known", F.lit(True))
    return cap.join(known, "aircraft_code", "left").withColumn("known", F.coalesce("known", F.lit(False)))
