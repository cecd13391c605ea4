"""Revenue: money taken for future flights, and what a route earns per kilometre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.expressions import parse_point, utc_date
from flightmart.operators.daily import sold_counts
from flightmart.operators.dimensions import seat_capacity
from flightmart.operators.rebooking import is_cancelled

EARTH_RADIUS_KM = 6371.0
#: Sums of money are exact in this type, so what was sold and earned cancels out.
MONEY = "decimal(38,6)"


def single_legs(legs: DataFrame) -> DataFrame:
    """One row per (ticket, flight) with its amount; repeated rows are copies."""
    return legs.groupBy("ticket_no", "flight_id").agg(F.max("amount").alias("amount"))


def _month(c: str) -> Column:
    return F.trunc(F.col(c).cast("date"), "month")


def unflown_revenue_by_month(bookings: DataFrame, tickets: DataFrame, legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Money sold and earned per month, and the balance taken for flights still to come at its end.

    A leg is sold in the month of its booking and earned in that of its
    scheduled departure. Legs are summed per flight and booking month before they
    meet their flights. Months without either are filled in.
    """
    sale = tickets.select("ticket_no", "book_ref").join(
        bookings.where(F.col("book_date").isNotNull()).select("book_ref", _month("book_date").alias("sold_in")), "book_ref")
    per_flight = (single_legs(legs).where(F.col("amount").isNotNull()).join(sale, "ticket_no")
                  .groupBy("flight_id", "sold_in").agg(F.sum(F.col("amount").cast(MONEY)).alias("amount")))
    by_month = per_flight.join(flights.select("flight_id", _month("scheduled_departure").alias("earned_in")), "flight_id").groupBy(
        "sold_in", "earned_in").agg(F.sum("amount").alias("amount"))
    none = F.lit(0).cast(MONEY)
    moves = by_month.select(F.explode(F.array(
        F.struct(F.col("sold_in").alias("month"), F.col("amount").alias("sold"), none.alias("earned")),
        F.struct(F.col("earned_in").alias("month"), none.alias("sold"), F.col("amount").alias("earned")))).alias("m")).select("m.*")
    calendar = moves.agg(F.min("month").alias("first"), F.max("month").alias("last")).where(F.col("first").isNotNull()).select(
        F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"), none.alias("sold"), none.alias("earned"))
    months = moves.unionByName(calendar).groupBy("month").agg(F.sum("sold").alias("sold"), F.sum("earned").alias("earned"))
    balance = F.sum(F.col("sold") - F.col("earned")).over(Window.orderBy("month"))  # a row per calendar month
    return months.select("month", *[F.round(c, 2).cast("double").alias(n) for c, n in (("sold", "sold"), ("earned", "earned"), (balance, "unflown_balance"))])


def great_circle_km(long_a: Column, lat_a: Column, long_b: Column, lat_b: Column) -> Column:
    """Distance between two points in degrees on a sphere; NULL if a coordinate is."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(long_a, long_b)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.when(h > 1, 1.0).otherwise(F.sqrt(h)))


def route_yield(flights: DataFrame, legs: DataFrame, seats: DataFrame, airports: DataFrame) -> DataFrame:
    """Revenue per seat-kilometre and passenger-kilometre of each pair of airports, cancelled flights left out.

    Legs are reduced per flight and flights per pair before any distance is
    looked up.
    """
    capacity = seats.groupBy("aircraft_code").agg(F.count(F.lit(1)).alias("seats"))
    sold = single_legs(legs).groupBy("flight_id").agg(F.count(F.lit(1)).alias("legs"), F.sum("amount").alias("revenue"))
    zero = lambda c: F.coalesce(F.sum(c), F.lit(0))
    pairs = (flights.where(~F.coalesce(is_cancelled(), F.lit(False))).join(sold, "flight_id", "left").join(capacity, "aircraft_code", "left")
             .groupBy("departure_airport", "arrival_airport").agg(
                 zero("seats").cast("long").alias("seats"), zero("legs").cast("long").alias("legs"), zero("revenue").cast("double").alias("revenue")))
    long, lat = parse_point("coordinates")
    point = lambda end: airports.select(F.col("airport_code").alias(f"{end}_airport"), long.alias(f"{end}_long"), lat.alias(f"{end}_lat"))
    placed = pairs.join(point("departure"), "departure_airport", "left").join(point("arrival"), "arrival_airport", "left").withColumn(
        "distance_km", great_circle_km(*map(F.col, ("departure_long", "departure_lat", "arrival_long", "arrival_lat"))))
    per_km = lambda c: F.try_divide("revenue", F.col(c) * F.col("distance_km"))
    return placed.select("departure_airport", "arrival_airport", "distance_km", "seats", "legs", "revenue",
                         per_km("seats").alias("revenue_per_seat_km"), per_km("legs").alias("revenue_per_passenger_km"))


def booking_total_audit(bookings: DataFrame, tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """Bookings whose total differs from the sum of their legs' prices by more than a cent, or where just one of the two is known."""
    per_ticket = single_legs(legs).groupBy("ticket_no").agg(
        F.sum(F.col("amount").cast(MONEY)).alias("amount"), F.count(F.lit(1)).alias("legs"), F.count_if(F.col("amount").isNull()).alias("unpriced"))
    per_booking = tickets.select("ticket_no", "book_ref").join(per_ticket, "ticket_no").groupBy("book_ref").agg(
        F.sum("amount").cast("double").alias("legs_amount"), F.sum("legs").alias("legs"), F.sum("unpriced").alias("unpriced"))
    rows = bookings.join(per_booking, "book_ref", "left")
    one_missing = F.col("total_amount").isNull() != F.col("legs_amount").isNull()
    apart = F.coalesce(F.abs(F.round(F.col("total_amount") - F.col("legs_amount"), 6)) > 0.01, F.lit(False))
    return rows.where(one_missing | apart).select(
        "book_ref", "total_amount", "legs_amount", F.coalesce("legs", F.lit(0)).cast("long").alias("num_legs"),
        F.coalesce("unpriced", F.lit(0)).cast("long").alias("num_unpriced"))


def route_booking_curve(flights: DataFrame, legs: DataFrame, tickets: DataFrame, bookings: DataFrame, seats: DataFrame) -> DataFrame:
    """How full each pair of airports' departed flights were on every day before departure.

    ``legs_so_far`` counts the legs sold on a day or earlier, as a share of all
    the pair's seats in ``booked_share``. Sales after departure have negative
    days. Legs are counted per flight and booking day before they meet their flights,
    so the running sum goes over one row per day.
    """
    pair = "departure_airport", "arrival_airport"
    flown = flights.where(F.col("actual_departure").isNotNull()).select("flight_id", *pair, "aircraft_code", utc_date("scheduled_departure").alias("leaves"))
    capacity = flown.join(seat_capacity(seats), "aircraft_code", "left").groupBy(*pair).agg(F.coalesce(F.sum("seats"), F.lit(0)).alias("seats"))
    sold = sold_counts(bookings.where(F.col("book_date").isNotNull()), tickets, legs.select("ticket_no", "flight_id").distinct())
    by_day = sold.join(flown, "flight_id").groupBy(*pair, F.datediff("leaves", "date").alias("days_before")).agg(F.sum("n").alias("legs_sold"))
    so_far = F.sum("legs_sold").over(Window.partitionBy(*pair).orderBy(F.desc("days_before")))
    return by_day.withColumn("legs_so_far", so_far).join(capacity, [*pair]).select(
        *pair, "days_before", "legs_sold", "legs_so_far", "seats", F.try_divide("legs_so_far", "seats").alias("booked_share"))
