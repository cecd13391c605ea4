"""Route analyses: delays, occupancy, revenue, lead times and no-shows per connection.

A connection is the directed pair of English city names ``from-to``; all
airports of a city share it. Large tables are reduced to one row per flight
(or per flight and class) before they meet ``flights``, so a flight carrying
a large share of all legs never becomes a hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.expressions import epoch_micros, percent, round2
from flightmart.operators.dimensions import airport_points, seat_capacity
from flightmart.operators.facts import boarded_counts, with_connection
from flightmart.operators.summary import describe_with_quartiles, top_k

DELAY_COLUMNS = ("avg_departure_delay_seconds", "avg_arrival_delay_seconds",
                 "avg_departure_delay_minutes", "avg_arrival_delay_minutes")


def route_delays(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Mean departure and arrival delay per connection, rounded to 2 places.

    Means are taken over flights with all four times known, from exact
    microsecond sums. Minutes are the rounded seconds divided by 60 and
    rounded again, as a Python ``round`` of the binary double would.
    """
    times = ("scheduled_departure", "scheduled_arrival", "actual_departure", "actual_arrival")
    done = flights.select("departure_airport", "arrival_airport", *times).dropna(subset=list(times))
    def us(a, b):
        return F.timestamp_diff("MICROSECOND", F.col(a), F.col(b))

    per = with_connection(done, airports).groupBy("connection").agg(
        F.sum(us("scheduled_departure", "actual_departure")).alias("dep_us"),
        F.sum(us("scheduled_arrival", "actual_arrival")).alias("arr_us"),
        F.count(F.lit(1)).alias("n"),
    )
    dep = round2(F.col("dep_us") / F.col("n") / F.lit(1e6))
    arr = round2(F.col("arr_us") / F.col("n") / F.lit(1e6))
    return per.select(
        "connection",
        dep.alias("avg_departure_delay_seconds"),
        arr.alias("avg_arrival_delay_seconds"),
    ).select("*",
             round2(F.col("avg_departure_delay_seconds") / F.lit(60.0)).alias("avg_departure_delay_minutes"),
             round2(F.col("avg_arrival_delay_seconds") / F.lit(60.0)).alias("avg_arrival_delay_minutes"))


def route_delay_summary(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Statistics of the four per-route delay measures, each route weighted equally."""
    return describe_with_quartiles(route_delays(flights, airports), DELAY_COLUMNS)


def top_routes_by_departure_delay(flights: DataFrame, airports: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` connections with the largest rounded mean departure delay in minutes."""
    r = route_delays(flights, airports).select("connection", "avg_departure_delay_minutes")
    return top_k(r, [F.col("avg_departure_delay_minutes").desc_nulls_last(), F.col("connection").asc_nulls_last()], k)


def top_routes_by_arrival_delay(flights: DataFrame, airports: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` connections with the largest rounded mean arrival delay in minutes."""
    r = route_delays(flights, airports).select("connection", "avg_arrival_delay_minutes")
    return top_k(r, [F.col("avg_arrival_delay_minutes").desc_nulls_last(), F.col("connection").asc_nulls_last()], k)


def route_occupancy(flights: DataFrame, passes: DataFrame, seats: DataFrame, airports: DataFrame) -> DataFrame:
    """Boarded passes over offered seats per connection, in percent to 2 places.

    Flights without passes still add their seats; connections without any
    boarding are left out.
    """
    f = flights.select("flight_id", "departure_airport", "arrival_airport", "aircraft_code")
    f = f.join(boarded_counts(passes), "flight_id", "left")
    f = f.join(seat_capacity(seats).select("aircraft_code", "seats"), "aircraft_code", "left")
    per = with_connection(f, airports).groupBy("connection").agg(
        F.sum("boarded").alias("boarded"), F.sum("seats").alias("seats"))
    return per.where(F.col("boarded").isNotNull()).select(
        "connection", round2(percent("boarded", "seats")).alias("occupied_percentage"))


def top_routes_by_occupancy(flights: DataFrame, passes: DataFrame, seats: DataFrame, airports: DataFrame,
                            k: int = 15) -> DataFrame:
    """The ``k`` fullest connections by boarded share of seats."""
    r = route_occupancy(flights, passes, seats, airports)
    return top_k(r, [F.col("occupied_percentage").desc_nulls_last(), F.col("connection").asc_nulls_last()], k)


def route_network(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Directed airport-to-airport edges with endpoint coordinates and flight counts."""
    edges = flights.groupBy("departure_airport", "arrival_airport").agg(F.count(F.lit(1)).alias("num_of_flights"))
    pts = airport_points(airports)
    frm = pts.select(F.col("airport_code").alias("_f"), F.col("long").alias("from_long"), F.col("lat").alias("from_lat"))
    to = pts.select(F.col("airport_code").alias("_t"), F.col("long").alias("to_long"), F.col("lat").alias("to_lat"))
    return (edges.join(frm, edges.departure_airport == frm._f, "left")
            .join(to, F.col("arrival_airport") == to._t, "left")
            .select("departure_airport", "arrival_airport", "from_long", "from_lat", "to_long", "to_lat",
                    "num_of_flights"))


def route_revenue_by_fare(legs: DataFrame, flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Legs sold and ticket revenue per connection and fare class (as stored)."""
    per_flight = legs.groupBy("flight_id", "fare_conditions").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    f = flights.select("flight_id", "departure_airport", "arrival_airport")
    joined = per_flight.join(f, "flight_id", "left")
    return with_connection(joined, airports).groupBy("connection", "fare_conditions").agg(
        F.sum("n").cast("bigint").alias("num_legs"), F.sum("amount").alias("revenue"))


def booking_lead_time_by_route(bookings: DataFrame, tickets: DataFrame, legs: DataFrame, flights: DataFrame,
                               airports: DataFrame) -> DataFrame:
    """Days between booking and scheduled departure of each sold leg, per connection.

    Legs are first reduced per flight to a count, an exact sum and the
    extremes of their booking times; the lead times follow from those and
    the flight's departure time, so no per-leg row meets ``flights``.
    """
    b = bookings.where(F.col("book_date").isNotNull()).select(
        "book_ref", epoch_micros("book_date").alias("book_us"))
    ticket_times = tickets.select("ticket_no", "book_ref").join(b, "book_ref")
    sold = legs.select("ticket_no", "flight_id").join(ticket_times, "ticket_no")
    per_flight = sold.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("book_us").cast("decimal(38,0)")).alias("sum_us"),
        F.min("book_us").alias("min_us"),
        F.max("book_us").alias("max_us"),
    )
    dep_us = epoch_micros("scheduled_departure")
    f = flights.select("flight_id", "departure_airport", "arrival_airport", dep_us.alias("dep_us"))
    j = with_connection(per_flight.join(f, "flight_id"), airports)
    day_us = F.lit(86_400_000_000.0)
    agg = j.groupBy("connection").agg(
        F.sum("n").cast("bigint").alias("num_legs"),
        F.sum(F.col("n").cast("decimal(38,0)") * F.col("dep_us") - F.col("sum_us")).alias("lead_us"),
        F.min(F.col("dep_us") - F.col("max_us")).alias("min_us"),
        F.max(F.col("dep_us") - F.col("min_us")).alias("max_us"),
    )
    return agg.select(
        "connection", "num_legs",
        (F.col("lead_us").cast("double") / F.col("num_legs") / day_us).alias("avg_lead_days"),
        (F.col("min_us") / day_us).alias("min_lead_days"),
        (F.col("max_us") / day_us).alias("max_lead_days"),
    )


def no_show_rate_by_route(legs: DataFrame, passes: DataFrame, flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Share of sold legs on flown flights that never boarded, per connection."""
    flown = flights.where(F.col("status").isin("Departed", "Arrived")).select(
        "flight_id", "departure_airport", "arrival_airport")
    sold = legs.select("ticket_no", "flight_id").distinct()
    boarded = passes.select("ticket_no", "flight_id").distinct().withColumn("on_board", F.lit(1))
    per_flight = sold.join(boarded, ["ticket_no", "flight_id"], "left").groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("sold"), F.count("on_board").alias("boarded"))
    j = with_connection(per_flight.join(flown, "flight_id"), airports)
    return j.groupBy("connection").agg(
        F.sum("sold").cast("bigint").alias("sold_legs"), F.sum("boarded").cast("bigint").alias("boarded_legs")
    ).select("connection", "sold_legs", "boarded_legs",
             (F.lit(1.0) - F.col("boarded_legs") / F.col("sold_legs")).alias("no_show_rate"))


def route_monthly_load(flights: DataFrame, legs: DataFrame, seats: DataFrame, airports: DataFrame) -> DataFrame:
    """Legs sold, seats offered and their ratio per connection and month of departure.

    Every flight offers the seats of its aircraft's seat map (none without
    one) and carries its leg rows; months are UTC calendar months of the
    scheduled departure, as the first day of the month.
    """
    per = flights.select("flight_id", "departure_airport", "arrival_airport", "aircraft_code",
                         F.trunc(F.col("scheduled_departure").cast("date"), "month").alias("month"))
    per = per.join(legs.groupBy("flight_id").agg(F.count(F.lit(1)).alias("legs")), "flight_id", "left")
    per = per.join(seat_capacity(seats).select("aircraft_code", "seats"), "aircraft_code", "left")
    return with_connection(per, airports).groupBy("connection", "month").agg(
        F.count(F.lit(1)).alias("num_flights"),
        F.coalesce(F.sum("legs"), F.lit(0)).cast("bigint").alias("legs_sold"),
        F.coalesce(F.sum("seats"), F.lit(0)).cast("bigint").alias("seats_offered"),
    ).withColumn("occupancy_percent", percent("legs_sold", "seats_offered"))


def route_frequency_changes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Weeks in which a connection's number of scheduled flights changed against the week before.

    Weeks without flights count as 0. Instead of filling them in, every week's
    count is also sent to the week after as its previous count; where only one
    of the two arrives, the other is 0. The earliest week of the table has
    nothing to compare with.
    """
    week = F.date_trunc("week", "scheduled_departure").cast("date")
    counts = with_connection(flights.groupBy("departure_airport", "arrival_airport", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("n")), airports).groupBy("connection", "week_start").agg(F.sum("n").alias("n"))
    both = counts.select("connection", F.explode(F.array(
        F.struct("week_start", F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
        F.struct(F.date_add("week_start", 7).alias("week_start"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before")))).alias("w"))
    first, last = (F.lit(w).cast("date") for w in flights.agg(F.min(week), F.max(week)).first())
    found = both.select("connection", "w.*").groupBy("connection", "week_start").agg(
        F.sum("now").alias("num_flights"), F.sum("before").alias("previous_num_flights"))
    return (found.where((F.col("week_start") > first) & (F.col("week_start") <= last) & (F.col("num_flights") != F.col("previous_num_flights")))
            .select("connection", "week_start", "num_flights", "previous_num_flights",
                    (F.col("num_flights") - F.col("previous_num_flights")).alias("change")))
