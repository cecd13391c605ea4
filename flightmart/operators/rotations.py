"""Following each airframe from flight to flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.expressions import epoch_seconds

HOUR_MICROS = 3_600_000_000


def _turns(flights: DataFrame, assignments: DataFrame) -> DataFrame:
    """Every flown flight with a known airframe beside the one that the airframe flew before.

    An airframe makes a handful of flights a day, so its own window stays small.
    """
    tails = assignments.where(F.col("tail_number").isNotNull()).select("flight_id", "tail_number")
    flown = flights.where(F.col("actual_departure").isNotNull()).join(tails, "flight_id")
    in_order = Window.partitionBy("tail_number").orderBy("scheduled_departure", "flight_id")
    previous = F.lag(F.struct("flight_id", "arrival_airport", "scheduled_arrival", "actual_arrival")).over(in_order)
    return flown.withColumn("previous", previous).where(F.col("previous").isNotNull()).withColumns({
        "is_connected": F.col("departure_airport") == F.col("previous.arrival_airport"),
        "arrival_delay": epoch_seconds("previous.actual_arrival") - epoch_seconds("previous.scheduled_arrival"),
        "departure_delay": epoch_seconds("actual_departure") - epoch_seconds("scheduled_departure"),
    })


def aircraft_rotations(flights: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each flight after an airframe's first: where the airframe came from, its time on the ground and its delays.

    Flights that never left and those without a known tail number are left out.
    An airframe that was moved without a flight is not connected.
    """
    ground = epoch_seconds("scheduled_departure") - epoch_seconds("previous.scheduled_arrival")
    return _turns(flights, assignments).select(
        "flight_id", "tail_number", F.col("previous.flight_id").alias("previous_flight_id"), F.col("departure_airport").alias("airport"),
        "is_connected", (ground / F.lit(60.0)).alias("ground_minutes"), (F.col("arrival_delay") / F.lit(60.0)).alias("arrival_delay_minutes"),
        (F.col("departure_delay") / F.lit(60.0)).alias("departure_delay_minutes"))


def delay_carryover(flights: DataFrame, assignments: DataFrame) -> DataFrame:
    """How far an arrival delay carries into the airframe's next departure, by scheduled hours on the ground.

    ``carryover`` is the slope of the least-squares line of departure delay on
    arrival delay. Its sums merge, so each task reduces its turns first. Hours
    below 0 count as 0 and above 24 as 24.
    """
    ground = F.timestamp_diff("MICROSECOND", F.col("previous.scheduled_arrival"), F.col("scheduled_departure"))
    hours = F.least(F.greatest(F.floor(ground / F.lit(HOUR_MICROS)), F.lit(0)), F.lit(24)).cast("int")
    turns = _turns(flights, assignments).where(F.col("is_connected") & F.col("arrival_delay").isNotNull())
    return turns.groupBy(hours.alias("ground_hours")).agg(
        F.count(F.lit(1)).alias("num_turns"),
        (F.avg("arrival_delay") / F.lit(60.0)).alias("avg_arrival_delay_minutes"),
        (F.avg("departure_delay") / F.lit(60.0)).alias("avg_departure_delay_minutes"),
        F.regr_slope("departure_delay", "arrival_delay").alias("carryover"))
