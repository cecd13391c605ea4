"""Rebooking the passengers of cancelled flights onto later flights with free seats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.operators.joins import salted_join
from flightmart.session import new_output_dir

ROUTE = ("departure_airport", "arrival_airport")
SEAT_BLOCK = 64  # seats of a route that are matched with passengers in one group


def is_cancelled(status: str = "status") -> Column:
    """Whether a flight is cancelled; case and outer spaces don't matter."""
    return F.lower(F.trim(F.col(status))) == "cancelled"


def number_within(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Add ``nth``, each row's place (from 0) among the rows of its ``key`` in ``order``.

    Rows are cut into ranges of ``(key, order)`` first, numbered within each
    range, and moved on by what the key has in earlier ranges. So a key with a
    large share of all rows is numbered by many tasks. The ranges are written to
    shared storage, since a repeated range partitioning may cut elsewhere.
    """
    spark: SparkSession = rows.sparkSession
    path = new_output_dir(spark, "ranges")
    cut = rows.repartitionByRange(key, order).withColumn("_range", F.spark_partition_id())
    cut.write.parquet(path)
    ranged = spark.read.schema(cut.schema).parquet(path)
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    inside = F.row_number().over(Window.partitionBy("_range", key).orderBy(order)) - 1
    return ranged.withColumn("nth", inside).join(before, ["_range", key]).withColumn(
        "nth", F.col("nth") + F.col("_before")).drop("_range", "_before")


def cancelled_flight_rebooking(flights: DataFrame, legs: DataFrame, seats: DataFrame) -> DataFrame:
    """A new flight for every passenger of a cancelled flight, while later flights of the route have free seats.

    Passengers are served by their flight's scheduled departure, flight id and
    ticket number; each takes a seat on the first later flight that has one left.

    No row is served in a loop. Put a route's free seats in one line, by flight.
    Passengers come in order of departure, so each takes the seat behind that
    of the passenger before, or the first seat of the flights after its own one if
    that lies further on. Hence the n-th passenger sits ``n`` places behind the
    highest of (first seat - place in the queue) so far, a running maximum over
    the route's cancelled flights. Only flights are ordered per route;
    passengers meet their seats in small blocks.
    """
    sold = legs.select("ticket_no", "flight_id").distinct()
    capacity = seats.groupBy("aircraft_code").agg(F.count(F.lit(1)).alias("capacity"))
    per_flight = sold.groupBy("flight_id").agg(F.count(F.lit(1)).alias("sold"))
    room = F.coalesce("capacity", F.lit(0)) - F.coalesce("sold", F.lit(0))
    gone = F.coalesce(is_cancelled(), F.lit(False))
    known = (flights.select("flight_id", *ROUTE, "scheduled_departure", gone.alias("gone"), "aircraft_code")
             .join(capacity, "aircraft_code", "left").join(per_flight, "flight_id", "left")
             .select("flight_id", *ROUTE, "scheduled_departure", "gone",
                     F.when(F.col("gone"), 0).otherwise(F.greatest(room, F.lit(0))).alias("free"),
                     F.when(F.col("gone"), F.coalesce("sold", F.lit(0))).otherwise(0).alias("waiting")))
    in_order = Window.partitionBy(*ROUTE).orderBy("scheduled_departure", "flight_id")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    until_departure = Window.partitionBy(*ROUTE).orderBy("scheduled_departure").rangeBetween(Window.unboundedPreceding, 0)
    line = (known.withColumn("first_seat", F.coalesce(F.sum("free").over(before), F.lit(0)))
            .withColumn("queue", F.coalesce(F.sum("waiting").over(before), F.lit(0)))
            .withColumn("later_seat", F.sum("free").over(until_departure))
            .withColumn("shift", F.max(F.when(F.col("waiting") > 0, F.col("later_seat") - F.col("queue"))).over(in_order)))

    cancelled = line.where("gone").select("flight_id", *ROUTE, "scheduled_departure", (F.col("queue") + F.col("shift")).alias("from_seat"))
    passengers = number_within(salted_join(sold, cancelled, "flight_id", spread_by="ticket_no", weights=legs.select("flight_id")), "flight_id", "ticket_no")
    seated = passengers.withColumn("seat", F.col("from_seat") + F.col("nth"))
    blocks = line.where("free > 0").select(
        *ROUTE, F.col("flight_id").alias("new_flight_id"), F.col("scheduled_departure").alias("new_departure"), "first_seat", "free",
        F.explode(F.expr(f"sequence(first_seat div {SEAT_BLOCK}, (first_seat + free - 1) div {SEAT_BLOCK})")).alias("block"))
    found = seated.withColumn("block", F.expr(f"seat div {SEAT_BLOCK}")).alias("p").join(
        blocks.alias("f"), [F.col(f"p.{c}") == F.col(f"f.{c}") for c in (*ROUTE, "block")]
        + [F.col("seat") >= F.col("first_seat"), F.col("seat") < F.col("first_seat") + F.col("free")], "left")
    wait = F.timestamp_diff("MICROSECOND", F.col("scheduled_departure"), F.col("new_departure")) / F.lit(3_600_000_000.0)
    return found.select("ticket_no", "flight_id", "new_flight_id", wait.alias("wait_hours"))
