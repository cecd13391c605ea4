"""Sales and passenger analyses: tickets, booking totals and flights per passenger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.expressions import utc_date
from flightmart.operators.dimensions import CLASSES
from flightmart.operators.joins import salted_join
from flightmart.operators.summary import describe, top_k


def tickets_per_day(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """Tickets per booking day; tickets of unknown bookings fall under a NULL day."""
    per_booking = tickets.groupBy("book_ref").agg(F.count(F.lit(1)).alias("n"))
    days = bookings.select("book_ref", utc_date("book_date").alias("date"))
    return per_booking.join(days, "book_ref", "left").groupBy("date").agg(
        F.sum("n").cast("bigint").alias("num_of_tickets")).orderBy(F.col("date").asc_nulls_last())


def booking_amount_summary(bookings: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min and max of booking totals."""
    return describe(bookings, "total_amount")


def tickets_per_booking_summary(bookings: DataFrame, tickets: DataFrame) -> DataFrame:
    """Statistics of tickets per booking; a booking without tickets counts as 1."""
    per_booking = tickets.groupBy("book_ref").agg(F.count(F.lit(1)).alias("n"))
    n = bookings.select("book_ref").join(per_booking, "book_ref", "left").select(
        F.coalesce(F.col("n"), F.lit(1)).alias("n"))
    return n.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("n").alias("mean"),
        F.stddev_samp("n").alias("stddev"),
        F.min("n").cast("bigint").alias("min"),
        F.max("n").cast("bigint").alias("max"),
    )


def flights_per_passenger_year(tickets: DataFrame, legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Legs per passenger and UTC year of departure.

    A ticket without legs, or a leg of an unknown flight, counts under a
    NULL year.
    """
    years = flights.select("flight_id", F.year("scheduled_departure").alias("year"))
    # A flight may carry a large share of all legs: its legs are spread over
    # several tasks for this join (see salted_join).
    per_ticket = (salted_join(legs.select("ticket_no", "flight_id"), years, "flight_id", "left", spread_by="ticket_no")
                  .groupBy("ticket_no", "year").agg(F.count(F.lit(1)).alias("n")))
    rows = tickets.select("ticket_no", "passenger_id").join(per_ticket, "ticket_no", "left")
    return rows.groupBy("passenger_id", "year").agg(
        F.sum(F.coalesce(F.col("n"), F.lit(1))).cast("bigint").alias("num_of_flights"))


def avg_flights_per_passenger(tickets: DataFrame, legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Mean legs per passenger seen in each year (NULL year included)."""
    return flights_per_passenger_year(tickets, legs, flights).groupBy("year").agg(
        F.avg("num_of_flights").alias("avg_flights"))


def frequent_passengers_top(tickets: DataFrame, legs: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` passengers with the most distinct legs, with their ticket counts."""
    per_ticket = legs.select("ticket_no", "flight_id").distinct().groupBy("ticket_no").agg(
        F.count(F.lit(1)).alias("n"))
    rows = tickets.select("ticket_no", "passenger_id").join(per_ticket, "ticket_no", "left")
    per_passenger = rows.groupBy("passenger_id").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("num_legs"),
        F.count(F.lit(1)).alias("num_tickets"))
    return top_k(per_passenger, [F.col("num_legs").desc(), F.col("passenger_id").asc()], k)


def passenger_fare_mix(tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """Per passenger: legs flown in each fare class, other legs, and total spend.

    Legs are counted per ticket first (a partial aggregation by ticket), then
    joined to tickets and summed per passenger, so a frequent flyer's many
    tickets reduce within each task. Repeated leg rows count each time; the
    spend sums the non-NULL amounts (NULL when none).
    """
    per_ticket = legs.groupBy("ticket_no").agg(
        F.count(F.lit(1)).alias("legs"),
        *[F.count(F.when(F.col("fare_conditions") == c, 1)).alias(f"{c.lower()}_legs") for c in CLASSES],
        F.sum("amount").alias("spend"),
    )
    rows = tickets.select("ticket_no", "passenger_id").join(per_ticket, "ticket_no")
    per = rows.groupBy("passenger_id").agg(
        F.sum("legs").cast("bigint").alias("num_legs"),
        *[F.sum(f"{c.lower()}_legs").cast("bigint").alias(f"{c.lower()}_legs") for c in CLASSES],
        F.sum("spend").alias("total_spend"),
    )
    return per.select("passenger_id", "num_legs", "economy_legs", "business_legs", "comfort_legs",
                      (F.col("num_legs") - F.col("economy_legs") - F.col("business_legs") - F.col("comfort_legs"))
                      .alias("other_legs"), "total_spend")
