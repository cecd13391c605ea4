"""Approximate aggregates: distinct passengers, delay quantiles and frequent routes.

Each is a mergeable sketch or summary computed map-side, so a hub airport or
a flight holding a large share of the rows is reduced within each task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.expressions import epoch_seconds, utc_date

HLL_LG_K = 15               # HyperLogLog size: 2^15 buckets, about 0.6% standard error
QUANTILE_ACCURACY = 10_000  # rank error of at most n / 10,000
FREQUENT_SHARE = 0.01       # smallest share of all legs that makes a route frequent


def approx_daily_distinct_passengers(legs: DataFrame, tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Estimated distinct passengers per (UTC day, departure airport code).

    Passengers are sketched per flight first (a HyperLogLog sketch per
    ``flight_id``), the sketches are joined to their flights and merged per
    day and airport, so the busiest flight contributes one sketch per task.
    """
    per_flight = (legs.select("ticket_no", "flight_id")
                  .join(tickets.select("ticket_no", "passenger_id"), "ticket_no")
                  .groupBy("flight_id").agg(F.hll_sketch_agg("passenger_id", HLL_LG_K).alias("sketch")))
    f = flights.select("flight_id", utc_date("scheduled_departure").alias("date"), "departure_airport")
    return per_flight.join(f, "flight_id").groupBy("date", "departure_airport").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("approx_passengers"))


def approx_route_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Exact flight count and approximate median and 90th-percentile delay per code pair."""
    done = flights.where(F.col("scheduled_departure").isNotNull() & F.col("actual_departure").isNotNull())
    delay = (epoch_seconds("actual_departure") - epoch_seconds("scheduled_departure")) / F.lit(60.0)
    q = F.percentile_approx(delay, [0.5, 0.9], QUANTILE_ACCURACY)
    return done.groupBy("departure_airport", "arrival_airport").agg(
        F.count(F.lit(1)).alias("num_flights"), q.alias("_q")
    ).select("departure_airport", "arrival_airport", "num_flights",
             F.col("_q")[0].alias("p50_delay_minutes"), F.col("_q")[1].alias("p90_delay_minutes"))


def approx_frequent_routes(legs: DataFrame, flights: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Code pairs carrying at least ``share`` of all legs on known flights.

    Legs are counted per flight map-side, joined to flights and summed per
    pair; the pair table has at most airports x airports rows, so its total
    is taken with a window over that small table. Counts are exact, which
    is within any approximation bound.
    """
    per_flight = legs.groupBy("flight_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = per_flight.join(flights.select("flight_id", "departure_airport", "arrival_airport"), "flight_id") \
        .groupBy("departure_airport", "arrival_airport").agg(F.sum("n").alias("approx_legs"))
    total = F.sum("approx_legs").over(Window.partitionBy())
    return pairs.withColumn("_total", total).where(F.col("approx_legs") >= F.lit(share) * F.col("_total")).select(
        "departure_airport", "arrival_airport", F.col("approx_legs").cast("bigint"))
