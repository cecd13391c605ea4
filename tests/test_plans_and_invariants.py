"""Plan checks (no Python evaluation, no Cartesian products, pruned scans) and invariants."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from flightmart.operators.sql import available
from flightmart.plans import entrypoints
from tests.conftest import duck

# Queries whose construction runs jobs (writes, streams, iterations, training)
# are left out: their plans are checked through the operators they call.
SIDE_EFFECTS = {"airport_daily_job", "warehouse_copy_job", "raw_flights_ingest", "raw_legs_ingest",
                "raw_tickets_ingest", "route_hops", "connected_airport_groups", "stream_daily_departures",
                "stream_booking_windows", "stream_boarding_counts"}
PURE = [n for n in available() if n not in SIDE_EFFECTS]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PURE)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, sf001, name):
    text = plan_text(getattr(entrypoints, name)(spark, sf001))
    for op in FORBIDDEN:
        assert op not in text, (name, op)


def test_scans_read_only_the_needed_columns(spark, sf001):
    text = plan_text(entrypoints.daily_flights(spark, sf001))
    flights_scans = [line for line in text.splitlines()
                     if line.startswith("ReadSchema") and "scheduled_departure" in line]
    assert flights_scans and all("actual_arrival" not in s and "flight_no" not in s for s in flights_scans)


def test_daily_flights_sum_to_the_flights(spark, sf001):
    total = entrypoints.daily_flights(spark, sf001).agg(F.sum("num_of_flights")).first()[0]
    assert total == duck(sf001).execute("select count(*) from flights").fetchone()[0]


def test_passengers_per_day_sum_to_the_legs(spark, odd):
    total = entrypoints.passengers_per_day(spark, odd).agg(F.sum("num_of_passengers")).first()[0]
    assert total == duck(odd).execute("select count(*) from ticket_flights").fetchone()[0]


def test_report_keys_are_unique_and_match_daily_flights(spark, odd):
    report = entrypoints.daily_airport_report(spark, odd)
    keys = report.groupBy("date", "airport").count()
    assert keys.where("count > 1").isEmpty()
    flights = entrypoints.daily_flights(spark, odd).select("date", "airport")
    assert keys.count() == flights.count()
    assert report.select("date", "airport").exceptAll(flights).isEmpty()


def test_results_do_not_depend_on_partitioning(spark, odd):
    from flightmart.operators import daily

    t = entrypoints.tables(spark, odd)
    a = daily.daily_airport_report(t.aircrafts_data, t.airports_data, t.bookings, t.flights, t.tickets,
                                   t.ticket_flights, t.seats)
    b = daily.daily_airport_report(t.aircrafts_data, t.airports_data, t.bookings.repartition(7),
                                   t.flights.repartition(5, "aircraft_code"), t.tickets.repartition(3),
                                   t.ticket_flights.repartition(11), t.seats.repartition(2))
    rounded = [F.round(c, 9).alias(c) if t_ == "double" else F.col(c) for c, t_ in a.dtypes]
    assert a.select(*rounded).exceptAll(b.select(*rounded)).isEmpty()
    assert b.select(*rounded).exceptAll(a.select(*rounded)).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_a_plain_join_on_skewed_keys(spark, how):
    from flightmart.operators.joins import salted_join

    # a third of the rows on key 1, some keys missing from the dimension, NULL keys
    big = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).when(F.col("id") % 97 == 1, F.lit(None))
        .otherwise(F.col("id") % 50).cast("long").alias("k"),
        F.col("id").cast("string").alias("t"))
    dim = spark.range(40).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    plain = big.join(dim, "k", how)
    salted = salted_join(big, dim, "k", how, spread_by="t")
    assert salted.columns == plain.columns
    assert plain.exceptAll(salted).isEmpty() and salted.exceptAll(plain).isEmpty()
    text = plan_text(salted)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_flag_missing_marks_dangling_and_null_keys(spark):
    from flightmart.operators.joins import flag_missing

    # a third of the rows on key 1, a dangling key 99 and NULL keys
    rows = spark.range(300).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).when(F.col("id") % 10 == 1, F.lit(99))
        .when(F.col("id") % 29 == 2, F.lit(None)).otherwise(F.col("id") % 7).cast("long").alias("k"),
        F.col("id"))
    keys = spark.range(10).select(F.col("id").alias("k"))
    got = flag_missing(rows, keys, "k", "missing")
    assert got.count() == 300
    wrong = got.where(F.col("missing") != (F.col("k").isNull() | (F.col("k") == 99)))
    assert wrong.isEmpty()


def test_flag_missing_holds_with_one_hot_key_and_very_many_missing_keys(spark):
    from flightmart.operators.joins import flag_missing, hot_keys

    n = 400_000  # every other row has the hot key 0; the others have a key each, and only those under 100 are known
    rows = spark.range(n).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"), F.col("id").alias("t"))
    assert hot_keys(rows, "k") == {512: [0]}
    got = flag_missing(rows, spark.range(100).withColumnRenamed("id", "k"), "k", "missing")
    assert {r["missing"]: r["count"] for r in got.groupBy("missing").count().collect()} == {
        False: n // 2 + 50, True: n // 2 - 50}
