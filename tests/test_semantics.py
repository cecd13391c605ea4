"""Expected results on the hand-made golden and edge cases.

Dates are in March 2024 unless written otherwise; values are compared to
four decimal places.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightmart.functions.expressions import english_label, parse_point, round2
from flightmart.operators import daily, facts, fleet, routes, sales
from tests.fixtures import edge, golden

N = None


def d(day, month=3):
    return dt.date(2024, month, day)


def norm(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 4) if isinstance(v, float) else v for v in r))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def same(df, expected):
    assert norm([tuple(r) for r in df.collect()]) == norm(expected)


@pytest.fixture(scope="module")
def e(spark):
    return edge(spark)


def test_golden_report(spark):
    t = golden(spark)
    got = daily.daily_airport_report(t.aircrafts_data, t.airports_data, t.bookings, t.flights, t.tickets,
                                     t.ticket_flights, t.seats)
    assert got.columns == list(daily.REPORT_COLUMNS)
    same(got, [(dt.date(2025, 2, 3), "Northfield", 75.0, 75.0, N, N, 3, 7.5, 3, 1)])


def test_edge_report(e):
    got = daily.daily_airport_report(e.aircrafts_data, e.airports_data, e.bookings, e.flights, e.tickets,
                                     e.ticket_flights, e.seats)
    same(got, [
        (d(1), "Alpha", 13.3333, 9.5238, 16.6667, N, 3, 4.0, 4, 3),
        (d(1), "Bravo", 50.0, N, N, N, 1, 0.0, 1, 1),
        (d(1), N, 10.0, N, N, N, N, N, N, N),
        (d(2), "Alpha", N, N, N, N, N, 20.0, 1, 1),
        (d(2), "Bravo", N, N, N, N, N, N, N, 1),
    ])


def test_edge_daily_metrics(e):
    same(daily.daily_flights(e.flights, e.airports_data),
         [(d(1), "Alpha", 3), (d(1), "Bravo", 1), (d(1), N, 1), (d(2), "Alpha", 1), (d(2), "Bravo", 1)])
    same(daily.daily_bookings(e.bookings, e.tickets, e.ticket_flights, e.flights, e.airports_data),
         [(d(20, 2), "Alpha", 2), (d(1), "Alpha", 3), (d(1), "Bravo", 1), (N, "Charlie", 1)])
    same(daily.daily_bookings(e.bookings, e.tickets, e.ticket_flights, e.flights, e.airports_data, unit="booking"),
         [(d(20, 2), "Alpha", 1), (d(1), "Alpha", 1), (d(1), "Bravo", 1), (N, "Charlie", 0)])
    same(daily.daily_departure_delay(e.flights, e.airports_data),
         [(d(1), "Alpha", 4.0), (d(1), "Bravo", 0.0), (d(1), N, 5.0), (d(2), "Alpha", 20.0)])
    same(daily.daily_occupancy_by_fare(e.flights, e.ticket_flights, e.seats, e.airports_data),
         [(d(1), "Alpha", 9.5238, 16.6667, N), (d(2), "Bravo", N, N, N), (N, "Charlie", N, N, N)])
    same(daily.daily_occupancy_by_fare(e.flights, e.ticket_flights, e.seats, e.airports_data, require_economy=False),
         [(d(1), "Alpha", 9.5238, 33.3333, N), (d(1), "Bravo", N, 50.0, N), (d(2), "Bravo", N, N, N),
          (N, "Charlie", N, N, N)])
    same(daily.daily_passengers(e.flights, e.ticket_flights, e.airports_data),
         [(d(1), "Alpha", 4), (d(1), "Bravo", 1), (d(1), N, 1), (d(2), "Alpha", 1), (d(2), "Bravo", N)])


def test_edge_daily_tables_with_text_days(e):
    same(daily.daily_passengers_all_airports(e.airports_data, e.flights, e.ticket_flights),
         [("01-03-2024", "Alpha", 4), ("01-03-2024", "Bravo", 1), ("02-03-2024", "Alpha", 1),
          ("02-03-2024", "Bravo", N), (N, "Charlie", N)])
    same(daily.daily_bookings_all_bookings(e.bookings, e.tickets, e.ticket_flights, e.flights, e.airports_data),
         [("20-02-2024", "Alpha", 2), ("01-03-2024", "Alpha", 3), ("01-03-2024", "Bravo", 1),
          ("20-02-2024", N, 3), ("01-03-2024", N, 1)])
    same(daily.daily_arrivals(e.flights, e.airports_data),
         [("01-03-2024", "Alpha", 2), ("01-03-2024", "Bravo", 2), ("01-03-2024", "Charlie", 1),
          ("02-03-2024", "Alpha", 1), ("03-03-2024", "Bravo", 1)])
    same(daily.daily_mean_flight_occupancy(e.ticket_flights, e.seats, e.aircrafts_data, e.flights, e.airports_data),
         [("01-03-2024", "Alpha", "20.00"), ("01-03-2024", "Bravo", "50.00"), ("01-03-2024", N, "10.00"),
          ("02-03-2024", "Alpha", N), ("02-03-2024", "Bravo", N)])


def test_edge_routes(e):
    same(facts.flight_routes(e.flights, e.airports_data).select("flight_id", "connection"),
         [(1, "North-South"), (2, "North-South"), (6, "North-South"), (3, "North-North"), (4, "South-North"),
          (5, "South-North"), (7, N)])
    same(facts.flight_delays(e.flights, e.airports_data).select("flight_no", "departure_delay_seconds",
                                                                 "arrival_delay_seconds"),
         [("F1", 600.0, 600.0), ("F2", -120.0, -120.0), ("F4", 0.0, 0.0), ("F6", 1200.0, 1200.0),
          ("F7", 300.0, 300.0)])
    same(routes.route_delays(e.flights, e.airports_data),
         [("North-South", 560.0, 560.0, 9.33, 9.33), ("South-North", 0.0, 0.0, 0.0, 0.0), (N, 300.0, 300.0, 5.0, 5.0)])
    dep = routes.route_delay_summary(e.flights, e.airports_data).where("metric = 'avg_departure_delay_seconds'")
    same(dep.drop("metric"), [(3, 286.6667, 280.2380, 0.0, 150.0, 300.0, 430.0, 560.0)])
    same(routes.route_occupancy(e.flights, e.boarding_passes, e.seats, e.airports_data),
         [("North-South", 15.0), ("South-North", 8.33)])
    same(routes.route_network(e.flights, e.airports_data).select("departure_airport", "arrival_airport",
                                                                  "num_of_flights"),
         [("AAA", "BBB", 3), ("AAA", "CCC", 1), ("BBB", "AAA", 2), ("ZZZ", "AAA", 1)])


def test_edge_sales(e):
    same(sales.tickets_per_day(e.tickets, e.bookings), [(d(20, 2), 3), (d(1), 2)])
    same(sales.booking_amount_summary(e.bookings), [(3, 300.0, 264.5751, 100.0, 600.0)])
    same(sales.tickets_per_booking_summary(e.bookings, e.tickets), [(3, 2.0, 1.0, 1, 3)])
    same(sales.flights_per_passenger_year(e.tickets, e.ticket_flights, e.flights),
         [("P1", 2024, 4), ("P2", 2024, 2), ("P3", 2024, 1), ("P3", N, 1), ("P4", N, 1)])
    same(sales.avg_flights_per_passenger(e.tickets, e.ticket_flights, e.flights), [(2024, 2.3333), (N, 1.0)])


def test_unlisted_model_changes_only_listed_model_rules(spark):
    e = edge(spark, drop_x2_model=True)
    occ = {(r.date, r.airport): r.avg_occupancy_percent
           for r in daily.daily_occupancy(e.flights, e.ticket_flights, e.seats, e.aircrafts_data, e.airports_data)
           .collect()}
    assert occ[(d(1), "Bravo")] is None
    same(fleet.flights_per_model(e.flights, e.aircrafts_data), [("Wide", 5), ("Bare", 1), (N, 1)])
    same(routes.route_occupancy(e.flights, e.boarding_passes, e.seats, e.airports_data),
         [("North-South", 15.0), ("South-North", 8.33)])


def test_airports_sharing_a_name_merge(spark):
    e = edge(spark, bravo_named_alpha=True)
    same(daily.daily_flights(e.flights, e.airports_data), [(d(1), "Alpha", 4), (d(1), N, 1), (d(2), "Alpha", 2)])
    same(daily.daily_passengers(e.flights, e.ticket_flights, e.airports_data),
         [(d(1), "Alpha", 5), (d(1), N, 1), (d(2), "Alpha", 1)])


def test_labels_points_and_rounding(spark):
    labels = ['{"ru": "R", "en": "Alpha"}', '{"ru": "R"}', "Alpha", '{"en": "Alpha', None, '{"en": "  Pad "}']
    got = [r[0] for r in spark.createDataFrame([(x,) for x in labels], "x string")
           .select(english_label("x")).collect()]
    assert got == ["Alpha", None, None, None, None, "  Pad "]
    pts = ["(11,51)", "( 1.5, 2.5 )", "(-70.5,-30.25)", "x", None, "(1.5;2.5)"]
    lon, lat = parse_point("x")
    got = [tuple(r) for r in spark.createDataFrame([(x,) for x in pts], "x string").select(lon, lat).collect()]
    assert got == [(11.0, 51.0), (1.5, 2.5), (-70.5, -30.25), (None, None), (None, None), (None, None)]
    values = [2.675, -2.675, 0.125, 0.375, 1234.565, -0.001]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in values], "x double").select(round2("x")).collect()]
    assert got == [round(v, 2) for v in values] == [2.67, -2.67, 0.12, 0.38, 1234.57, -0.0]


def test_days_do_not_follow_the_session_zone(spark, e):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Moscow")
    try:
        rows = daily.daily_flights(e.flights.where("flight_id = 6"), e.airports_data).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(r.date, r.num_of_flights) for r in rows] == [(d(2), 1)]


def test_delays_after_2038_do_not_overflow(spark, e):
    f = e.flights.where("flight_id = 1").select(
        "flight_id", F.lit("2040-01-01 00:00:00").cast("timestamp_ntz").alias("scheduled_departure"),
        F.lit("2040-01-01 00:10:00").cast("timestamp_ntz").alias("actual_departure"), "departure_airport")
    rows = daily.daily_departure_delay(f, e.airports_data).collect()
    assert rows[0].avg_delay_in_minutes == 10.0
