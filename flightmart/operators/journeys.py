"""Journeys: each ticket's itinerary and the transfers between its legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.joins import salted_join
from flightmart.operators.rebooking import is_cancelled

DAY_SECONDS = 24 * 3600  # longest gap between two legs that still counts as a transfer


def _ticket_legs(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Distinct (ticket, flight) pairs whose flight exists, with its schedule."""
    f = flights.select("flight_id", "scheduled_departure", "scheduled_arrival", "departure_airport",
                       "arrival_airport")
    # A flight may carry a large share of all legs: its legs are spread over
    # several tasks for this join (see salted_join).
    return salted_join(legs.select("ticket_no", "flight_id").distinct(), f, "flight_id", spread_by="ticket_no",
                       weights=legs.select("flight_id"))


def ticket_itineraries(tickets: DataFrame, legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Per ticket: number of legs, origin, final destination and travel span.

    Legs are ordered by scheduled departure, then flight id. First and last
    legs are found with ordered struct minima and maxima, a partial
    aggregation, so no ticket's legs are ever collected into a list.
    """
    per = _ticket_legs(legs, flights).groupBy("ticket_no").agg(
        F.count(F.lit(1)).alias("num_legs"),
        F.min(F.struct("scheduled_departure", "flight_id", "departure_airport")).alias("first"),
        F.max(F.struct("scheduled_departure", "flight_id", "arrival_airport", "scheduled_arrival")).alias("last"),
    )
    # Keep tickets that exist; the per-ticket rows are already partitioned by
    # ticket_no, so only the tickets' keys are shuffled for this check.
    per = per.join(tickets.select("ticket_no"), "ticket_no", "left_semi")
    return per.select(
        "ticket_no", "num_legs",
        F.col("first.departure_airport").alias("origin"),
        F.col("last.arrival_airport").alias("destination"),
        F.col("first.scheduled_departure").alias("first_departure"),
        F.col("last.scheduled_arrival").alias("last_arrival"),
        (F.col("first.departure_airport") == F.col("last.arrival_airport")).alias("is_round_trip"),
    )


def transfer_passengers_by_airport(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Connections made at each airport: consecutive legs of a ticket within a day.

    Consecutive legs come from a window per ticket (a ticket has a handful
    of legs), ordered by scheduled departure and flight id.
    """
    w = Window.partitionBy("ticket_no").orderBy("scheduled_departure", "flight_id")
    t = _ticket_legs(legs, flights).select(
        "ticket_no", "flight_id", "scheduled_departure", "departure_airport",
        F.lag("arrival_airport").over(w).alias("prev_arrival_airport"),
        F.lag("scheduled_arrival").over(w).alias("prev_arrival"),
    )
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_arrival"), F.col("scheduled_departure"))
    hit = ((F.col("departure_airport") == F.col("prev_arrival_airport"))
           & (gap > 0) & (gap <= F.lit(DAY_SECONDS * 1_000_000)))
    return t.where(hit).groupBy(F.col("departure_airport").alias("airport_code")).agg(
        F.count(F.lit(1)).alias("num_transfers"))


def origin_destination_demand(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Trips between where passengers start and where they end, whatever flights they change to on the way.

    A ticket's flights are put in order and cut into trips: a flight that leaves
    from where the one before arrived, within a day, continues its trip. The
    number of cuts so far names the trip. Every leg on a known flight belongs to
    one trip; repeated leg rows are copies and count once.
    """
    f = flights.select("flight_id", "scheduled_departure", "scheduled_arrival", "departure_airport", "arrival_airport")
    sold = legs.groupBy("ticket_no", "flight_id").agg(F.max("amount").alias("amount"))
    w = Window.partitionBy("ticket_no").orderBy("scheduled_departure", "flight_id")
    gap = F.timestamp_diff("MICROSECOND", F.lag("scheduled_arrival").over(w), F.col("scheduled_departure"))
    continues = ((F.lag("arrival_airport").over(w) == F.col("departure_airport")) & (gap > 0) & (gap <= F.lit(DAY_SECONDS * 1_000_000)))
    cut = (salted_join(sold, f, "flight_id", spread_by="ticket_no", weights=legs.select("flight_id"))
           .withColumn("starts", F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1))
           .withColumn("trip", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    order = F.struct("scheduled_departure", "flight_id")
    trips = cut.groupBy("ticket_no", "trip").agg(
        F.min_by("departure_airport", order).alias("origin"), F.max_by("arrival_airport", order).alias("destination"),
        F.count(F.lit(1)).alias("flights"), F.sum("amount").alias("revenue"))
    return trips.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("num_trips"), F.count(F.when(F.col("flights") == 1, 1)).alias("nonstop_trips"), F.sum("revenue").alias("revenue"))


def broken_connections(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Transfers lost at each airport because a flight was cancelled or the first one landed after the next had left."""
    f = flights.select("flight_id", "scheduled_departure", "scheduled_arrival", "departure_airport", "arrival_airport",
                       "actual_departure", "actual_arrival", F.coalesce(is_cancelled(), F.lit(False)).alias("gone"))
    w = Window.partitionBy("ticket_no").orderBy("scheduled_departure", "flight_id")
    t = salted_join(legs.select("ticket_no", "flight_id").distinct(), f, "flight_id", spread_by="ticket_no", weights=legs.select("flight_id")).withColumn(
        "before", F.lag(F.struct("arrival_airport", "scheduled_arrival", "actual_arrival", "gone")).over(w))
    gap = F.timestamp_diff("MICROSECOND", F.col("before.scheduled_arrival"), F.col("scheduled_departure"))
    gone = F.col("gone") | F.col("before.gone")
    missed = ~gone & (F.col("before.actual_arrival") > F.col("actual_departure"))
    return t.where((F.col("departure_airport") == F.col("before.arrival_airport")) & (gap > 0) & (gap <= F.lit(DAY_SECONDS * 1_000_000))).groupBy(
        F.col("departure_airport").alias("airport_code")).agg(
        F.count(F.lit(1)).alias("num_transfers"), F.count_if(gone).alias("num_cancelled"), F.count_if(missed).alias("num_missed")).withColumn(
        "broken_share", (F.col("num_cancelled") + F.col("num_missed")) / F.col("num_transfers"))


def double_booked_passengers(tickets: DataFrame, legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Passengers holding several tickets for one flight, or flights at the same time; cancelled flights left out.

    Two flights overlap if each departs before the other arrives. Pairs are
    never formed: in the order of a passenger's departures and arrivals, those
    that depart before a flight arrives, less those that arrive by its
    departure and the flight itself, are the ones that overlap it. Flights that
    don't arrive after they depart overlap none.
    """
    held = (_ticket_legs(legs, flights.where(~is_cancelled())).join(tickets.select("ticket_no", "passenger_id"), "ticket_no")
            .groupBy("passenger_id", "flight_id").agg(
                F.count(F.lit(1)).alias("num_tickets"), F.first("scheduled_departure").alias("starts"),
                F.first("scheduled_arrival").alias("ends")))
    no_event = F.lit(None).cast("boolean")
    lasting = F.coalesce(F.col("ends") > F.col("starts"), F.lit(False))
    event = F.explode(F.when(lasting, F.array(
        F.struct(F.col("starts").alias("at"), F.lit(True).alias("departs")), F.struct(F.col("ends").alias("at"), F.lit(False).alias("departs"))))
        .otherwise(F.array(F.struct(F.col("starts").alias("at"), no_event.alias("departs")))))
    # At one time arrivals come before departures, so flights that only touch don't overlap.
    so_far = Window.partitionBy("passenger_id").orderBy("at", "departs").rowsBetween(Window.unboundedPreceding, 0)
    departs, arrives = F.col("departs"), ~F.col("departs")
    events = held.select("passenger_id", "flight_id", "num_tickets", event.alias("e")).select("passenger_id", "flight_id", "num_tickets", "e.*").select(
        "passenger_id", "flight_id", "num_tickets",
        F.when(arrives, F.count(F.when(departs, 1)).over(so_far)).alias("departed"),
        F.when(departs, F.count(F.when(arrives, 1)).over(so_far)).alias("arrived"))
    return events.groupBy("passenger_id", "flight_id").agg(
        F.first("num_tickets").alias("num_tickets"),
        F.coalesce(F.max("departed") - F.max("arrived") - 1, F.lit(0)).cast("bigint").alias("num_overlapping"),
    ).where("num_tickets > 1 OR num_overlapping > 0")
