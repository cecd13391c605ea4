"""Data-quality report: dangling links, missing values and exact repeated rows.

Lookups are left joins against key sets, and a table's checks are conditional
counts in one aggregation. Legs and boarding passes are first reduced to
distinct rows with their number of copies, map-side, so a heavily repeated row
collapses before the shuffle; all their checks start from those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.expressions import POINT_PATTERN, english_label


def _keys(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).distinct().withColumn(flag, F.lit(True))


def _count_checks(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    counted = df.agg(*[F.count(F.when(c, 1)).alias(name) for name, c in checks.items()])
    stack = "stack({n}, {pairs}) as (`check`, num_rows)".format(
        n=len(checks), pairs=", ".join(f"'{k}', `{k}`" for k in checks))
    return counted.selectExpr(f"'{table}' as table_name", stack)


def _sum_checks(df: DataFrame, table: str, sums: dict[str, Column]) -> DataFrame:
    """Like :func:`_count_checks`, over pre-counted rows: each check sums its column."""
    summed = df.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in sums.items()])
    stack = "stack({n}, {pairs}) as (`check`, num_rows)".format(
        n=len(sums), pairs=", ".join(f"'{k}', `{k}`" for k in sums))
    return summed.selectExpr(f"'{table}' as table_name", stack)


def _copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))


def _repeated(copies: DataFrame, table: str) -> DataFrame:
    return copies.agg((F.sum("n") - F.count(F.lit(1))).alias("num_rows")).select(
        F.lit(table).alias("table_name"), F.lit("repeated_rows").alias("check"),
        F.coalesce(F.col("num_rows"), F.lit(0)).alias("num_rows"))


def data_quality_report(airports: DataFrame, aircraft: DataFrame, flights: DataFrame, bookings: DataFrame,
                        tickets: DataFrame, legs: DataFrame, passes: DataFrame) -> DataFrame:
    """One row per (table_name, check) with the number of offending rows (0 if none)."""
    codes = _keys(airports, "airport_code", "_ok")
    dep = codes.select(F.col("airport_code").alias("_d"), F.col("_ok").alias("_dep"))
    arr = codes.select(F.col("airport_code").alias("_a"), F.col("_ok").alias("_arr"))
    models = _keys(aircraft, "aircraft_code", "_ac").withColumnRenamed("aircraft_code", "_m")
    f = (flights.select("departure_airport", "arrival_airport", "aircraft_code")
         .join(dep, F.col("departure_airport") == dep._d, "left")
         .join(arr, F.col("arrival_airport") == arr._a, "left")
         .join(models, F.col("aircraft_code") == models._m, "left"))
    parts = [_count_checks(f, "flights", {
        "unknown_departure_airport": F.col("_dep").isNull(),
        "unknown_arrival_airport": F.col("_arr").isNull(),
        "unknown_aircraft": F.col("aircraft_code").isNotNull() & F.col("_ac").isNull(),
        "null_aircraft": F.col("aircraft_code").isNull(),
    })]

    t = (tickets.select("ticket_no", "book_ref")
         .join(_keys(bookings, "book_ref", "_b"), "book_ref", "left")
         .join(_keys(legs, "ticket_no", "_l"), "ticket_no", "left"))
    parts.append(_count_checks(t, "tickets", {
        "unknown_booking": F.col("_b").isNull(),
        "no_legs": F.col("_l").isNull(),
    }))

    b = bookings.select("book_ref", "book_date").join(_keys(tickets, "book_ref", "_t"), "book_ref", "left")
    parts.append(_count_checks(b, "bookings", {
        "no_tickets": F.col("_t").isNull(),
        "null_book_date": F.col("book_date").isNull(),
    }))

    # Only counts per flight and per ticket meet the key sets: no leg row is
    # shuffled by flight.
    leg_copies, pass_copies = _copies(legs), _copies(passes)
    by_flight = leg_copies.groupBy("flight_id").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("fare_conditions").isNull(), F.col("n"))).alias("null_fare"),
        F.sum(F.when(F.col("amount").isNull(), F.col("n"))).alias("null_amount"),
    ).join(_keys(flights, "flight_id", "_f"), "flight_id", "left")
    by_ticket = leg_copies.groupBy("ticket_no").agg(F.sum("n").alias("n")).join(
        _keys(tickets, "ticket_no", "_t"), "ticket_no", "left")
    parts.append(_sum_checks(by_flight, "ticket_flights", {
        "unknown_flight": F.when(F.col("_f").isNull(), F.col("n")),
        "null_fare": F.col("null_fare"),
        "null_amount": F.col("null_amount"),
    }))
    parts.append(_sum_checks(by_ticket, "ticket_flights", {"unknown_ticket": F.when(F.col("_t").isNull(), F.col("n"))}))
    parts.append(_repeated(leg_copies, "ticket_flights"))

    pairs = leg_copies.groupBy("ticket_no", "flight_id").agg(F.sum("n").alias("_legs"))
    bp = pass_copies.select("ticket_no", "flight_id", "n").join(pairs, ["ticket_no", "flight_id"], "left")
    parts.append(_sum_checks(bp, "boarding_passes", {"unknown_leg": F.when(F.col("_legs").isNull(), F.col("n"))}))
    parts.append(_repeated(pass_copies, "boarding_passes"))

    parts.append(_count_checks(airports, "airports_data", {
        "no_english_name": english_label("airport_name").isNull(),
        "bad_coordinates": ~F.coalesce(F.col("coordinates").rlike(POINT_PATTERN), F.lit(False)),
    }))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check", F.col("num_rows").cast("bigint"))
