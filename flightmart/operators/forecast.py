"""Passenger forecast per departure airport for the days after the extract.

The schedule for the coming days is known, so the forecast is capacity
driven: the number of flights each airport has scheduled on a day, times
the legs a flight from that airport carried on the same weekday over the
recent weeks (falling back to the airport's average, then to the network's).
Legs already sold on those flights are a floor: the forecast never goes
below them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.expressions import utc_date
from flightmart.operators.dimensions import airport_names
from flightmart.operators.facts import flight_level

HORIZON_DAYS = 14   # days forecast after the extract day
HISTORY_DAYS = 56   # flown days the per-flight load is learned from (eight weeks)


def extract_day(flights: DataFrame) -> dt.date:
    """Day of the latest recorded departure or arrival: when the data was taken."""
    row = flights.agg(F.max(F.greatest("actual_departure", "actual_arrival")).alias("t")).first()
    return row["t"].date()


def daily_passenger_forecast(flights: DataFrame, legs: DataFrame, airports: DataFrame,
                             as_of: dt.date | None = None, horizon: int = HORIZON_DAYS,
                             history: int = HISTORY_DAYS) -> DataFrame:
    """Forecast legs per (day, departure airport) for the ``horizon`` days after ``as_of``.

    Columns ``date, departure_airport, airport, scheduled_flights,
    booked_legs, forecast_legs``, with a row for every day of the horizon and
    every airport that flights leave from; days without a flight have zeros.
    Cancelled flights neither carry load in the history nor count as
    scheduled capacity.
    """
    day0 = as_of or extract_day(flights)
    f = flight_level(flights.where(F.coalesce(F.col("status") != F.lit("Cancelled"), F.lit(True))), legs=legs)
    f = f.select("departure_airport", utc_date("scheduled_departure").alias("date"),
                 F.coalesce(F.col("legs"), F.lit(0)).alias("legs"))
    f = f.withColumn("weekday", F.dayofweek("date"))
    past = f.where((F.col("date") < F.lit(day0)) & (F.col("date") >= F.date_sub(F.lit(day0), history)))
    by_day = past.groupBy("departure_airport", "weekday").agg(
        (F.sum("legs") / F.count(F.lit(1))).alias("load_day"))
    by_airport = past.groupBy("departure_airport").agg((F.sum("legs") / F.count(F.lit(1))).alias("load_airport"))
    network = past.agg((F.sum("legs") / F.count(F.lit(1))).alias("load")).first()["load"] or 0.0

    ahead = f.where((F.col("date") > F.lit(day0)) & (F.col("date") <= F.date_add(F.lit(day0), horizon)))
    plan = ahead.groupBy("date", "weekday", "departure_airport").agg(
        F.count(F.lit(1)).alias("scheduled_flights"), F.sum("legs").cast("bigint").alias("booked_legs"))
    days = F.explode(F.sequence(F.date_add(F.lit(day0), 1), F.date_add(F.lit(day0), horizon))).alias("date")
    every_day = flights.select("departure_airport").distinct().select("departure_airport", days)
    plan = (every_day.withColumn("weekday", F.dayofweek("date"))
            .join(plan, ["date", "weekday", "departure_airport"], "left").fillna(0, ["scheduled_flights", "booked_legs"]))
    load = F.coalesce(F.col("load_day"), F.col("load_airport"), F.lit(float(network)))
    names = airport_names(airports)
    return (plan.join(by_day, ["departure_airport", "weekday"], "left")
            .join(by_airport, "departure_airport", "left")
            .join(names, plan.departure_airport == names.airport_code, "left")
            .select("date", "departure_airport", "airport", "scheduled_flights", "booked_legs",
                    F.greatest(F.col("scheduled_flights") * load, F.col("booked_legs").cast("double"))
                    .alias("forecast_legs")))
