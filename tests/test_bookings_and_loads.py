"""Rebooking, trips, passengers, revenue and warehouse loads against plain versions and hand-worked rows. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightmart.operators.journeys import broken_connections, double_booked_passengers, origin_destination_demand
from flightmart.operators.passengers import passenger_dimension
from flightmart.operators.rebooking import cancelled_flight_rebooking, number_within
from flightmart.operators.revenue import booking_total_audit, route_booking_curve, route_yield, unflown_revenue_by_month
from flightmart.operators.rotations import aircraft_rotations, delay_carryover
from flightmart.operators.routes import route_frequency_changes
from flightmart.operators.sql import statement
from flightmart.plans.dashboard_tables import publish_tables
from flightmart.plans.incremental_load import GROWING_TABLES, first_load, load_changes, read_loaded
from flightmart.session import new_output_dir
from flightmart.sources.schemas import SCHEMAS
from tests.conftest import duck
from tests.fixtures import frames, label

DAY = dt.datetime(2026, 1, 5)


def _flight(flight_id, hours, route=("AAA", "BBB"), status="Scheduled", aircraft="X", delays=(None, None), no="N1", lasts=1):
    start, end = DAY + dt.timedelta(hours=hours), DAY + dt.timedelta(hours=hours + lasts)
    actual = [None if d is None else t + dt.timedelta(minutes=d) for t, d in zip((start, end), delays)]
    return (flight_id, no, start, end, *route, status, aircraft, *actual)


def _rebooked(flights, legs, seats):
    """Serve one passenger after the other."""
    held, known = Counter(f for _, f in set(legs)), {f[0]: f for f in flights}
    gone = lambda f: f[6].strip().lower() == "cancelled"
    free = {f[0]: max(seats.get(f[7], 0) - held[f[0]], 0) for f in flights if not gone(f)}
    found = {}
    for _, flight_id, ticket in sorted((known[f][2], f, t) for t, f in set(legs) if f in known and gone(known[f])):
        old = known[flight_id]
        later = [(f[2], f[0]) for f in flights if free.get(f[0]) and f[4:6] == old[4:6] and f[2] > old[2]]
        new = min(later)[1] if later else None
        if new:
            free[new] -= 1
        found[ticket, flight_id] = (new, (known[new][2] - old[2]).total_seconds() / 3600 if new else None)
    return found


def test_rebooking_matches_serving_one_by_one(spark):
    for seed in range(6):
        rng = random.Random(seed)
        flights = [_flight(i, rng.randint(0, 15), rng.choice([("AAA", "BBB"), ("BBB", "AAA")]), rng.choice(["Scheduled", " cancelled ", "Cancelled", "Arrived"]),
                           rng.choice(["X", "Y", None])) for i in range(1, 30)]
        # Flight 1 holds a large share of all legs.
        legs = [(f"T{rng.randint(0, 60):03}", rng.choice([1, rng.randint(1, 31)])) for _ in range(150)]
        seats = {"X": 6, "Y": 90}
        t = frames(spark, {"flights": flights, "ticket_flights": [(*leg, "Economy", 1.0) for leg in [*legs, *legs[:9]]],
                           "seats": [(a, str(i), "Economy") for a, n in seats.items() for i in range(n)]})
        found = {(r.ticket_no, r.flight_id): (r.new_flight_id, r.wait_hours)
                 for r in cancelled_flight_rebooking(t.flights, t.ticket_flights, t.seats).collect()}
        assert found == _rebooked(flights, legs, seats)


def test_a_hot_key_is_numbered_by_many_tasks(spark):
    rows = spark.range(20_000).select((F.col("id") % 10 == 0).cast("int").alias("k"), F.format_string("%05d", (F.col("id") * 7919) % 20_000).alias("v"))
    found = number_within(rows, "k", "v").orderBy("k", "v").collect()
    assert [r.nth for r in found] == [*range(18_000), *range(2_000)]


def test_trips_break_where_a_passenger_stays(spark):
    flights = [_flight(1, 0), _flight(2, 3, ("BBB", "CCC")), _flight(3, 40, ("CCC", "BBB")), _flight(4, 42, ("AAA", "BBB")), _flight(5, 1, ("BBB", "CCC"))]
    legs = [("T1", 1, None, 10.0), ("T1", 2, None, None), ("T1", 2, None, None), ("T1", 3, None, 5.0), ("T1", 4, None, 1.0), ("T1", 9, None, 1.0),
            ("T2", 1, None, None), ("T2", 5, None, None)]
    t = frames(spark, {"flights": flights, "ticket_flights": legs})
    assert {tuple(r) for r in origin_destination_demand(t.ticket_flights, t.flights).collect()} == {
        ("AAA", "CCC", 1, 0, 10.0), ("CCC", "BBB", 1, 1, 5.0), ("AAA", "BBB", 2, 2, 1.0), ("BBB", "CCC", 1, 1, None)}


def test_lost_connections(spark):
    flights = [_flight(1, 0, delays=(0, 300)), _flight(2, 3, ("BBB", "CCC"), delays=(0, 0)), _flight(3, 5, ("BBB", "AAA"), "cancelled "), _flight(4, 4, ("BBB", "CCC"), delays=(9, 9))]
    legs = [("T1", 1), ("T1", 2), ("T2", 1), ("T2", 3), ("T3", 1), ("T4", 1), ("T4", 4)]
    t = frames(spark, {"flights": flights, "ticket_flights": [(*x, None, None) for x in legs]})
    assert [tuple(r) for r in broken_connections(t.ticket_flights, t.flights).collect()] == [("BBB", 3, 1, 2, 1.0)]


def test_airframes_and_carried_delays(spark):
    flights = [_flight(1, 0, delays=(5, 30)), _flight(2, 3, ("BBB", "CCC"), delays=(15, 0)), _flight(3, 3.5, ("AAA", "BBB"), delays=(-2, 10)),
               _flight(4, 6, ("BBB", "AAA"), delays=(5, 5)), _flight(5, 7, delays=(None, None))]
    t = frames(spark, {"flights": flights, "aircraft_assignments": [(1, "D1"), (2, "D1"), (3, "D1"), (4, "D1"), (5, "D1"), (8, "D1"), (9, None)]})
    found = {r.flight_id: tuple(r)[2:] for r in aircraft_rotations(t.flights, t.aircraft_assignments).collect()}
    assert found == {2: (1, "BBB", True, 120.0, 30.0, 15.0), 3: (2, "AAA", False, -30.0, 0.0, -2.0), 4: (3, "BBB", True, 90.0, 10.0, 5.0)}
    carried = {r.ground_hours: tuple(r)[1:] for r in delay_carryover(t.flights, t.aircraft_assignments).collect()}
    assert carried == {2: (1, 30.0, 15.0, None), 1: (1, 10.0, 5.0, None)}


def test_passengers_keep_the_latest_known_values(spark):
    bookings = [("B1", DAY, 1.0), ("B2", DAY + dt.timedelta(1), 1.0), ("B3", None, 1.0)]
    tickets = [("1", "B1", "P", "  анна   Lee ", '{"phone": "+1", "email": "a@x"}'), ("2", "B2", "P", "   ", '{"phone": 7, "email": "b@x"}'),
               ("3", "B2", "P", None, '{"email": "c@x"'), ("4", "B3", "P", "OLD", None), ("5", "none", "Q", None, None)]
    t = frames(spark, {"bookings": bookings, "tickets": tickets})
    found = {r.passenger_id: tuple(r)[1:] for r in passenger_dimension(t.tickets, t.bookings).collect()}
    assert found == {"P": ("АННА LEE", "+1", "b@x", 4, DAY, DAY + dt.timedelta(1)), "Q": (None, None, None, 1, None, None)}


def test_revenue_by_month_distance_and_booking(spark):
    march, june = dt.datetime(2025, 11, 30, 23), dt.datetime(2025, 11, 2)
    legs = [("T1", 1, None, 0.1), ("T1", 1, None, 0.1), ("T2", 1, None, 0.2), ("T2", 2, None, None), ("T3", 1, None, 5.0)]
    t = frames(spark, {"flights": [_flight(1, 0), _flight(2, 1, status="CANCELLED"), _flight(3, 1, ("BBB", "ZZZ"))], "ticket_flights": legs,
                       "seats": [("X", "1", "Economy"), ("X", "2", "Economy")],
                       "tickets": [("T1", "B1", "P", None, None), ("T2", "B2", "P", None, None), ("T3", "B3", "P", None, None)],
                       "bookings": [("B1", march, 0.1), ("B2", june, 0.5), ("B3", None, None), ("B4", june, None)],
                       "airports_data": [("AAA", label("A"), label("A"), "(0,0)", None), ("BBB", label("B"), label("B"), "( 90 , 0)", None)]})
    months = unflown_revenue_by_month(t.bookings, t.tickets, t.ticket_flights, t.flights).orderBy("month").collect()
    assert [tuple(r) for r in months] == [(dt.date(2025, 11, 1), 0.3, 0.0, 0.3), (dt.date(2025, 12, 1), 0.0, 0.0, 0.3), (dt.date(2026, 1, 1), 0.0, 0.3, 0.0)]
    found = {r.arrival_airport: r for r in route_yield(t.flights, t.ticket_flights, t.seats, t.airports_data).collect()}
    quarter = 6371 * 3.141592653589793 / 2
    assert found["BBB"].distance_km == pytest.approx(quarter) and (found["BBB"].seats, found["BBB"].legs) == (2, 3)
    assert found["BBB"].revenue_per_seat_km == pytest.approx(5.3 / 2 / quarter)
    assert tuple(found["ZZZ"])[2:] == (None, 2, 0, 0.0, None, None)
    audit = {r.book_ref: tuple(r)[1:] for r in booking_total_audit(t.bookings, t.tickets, t.ticket_flights).collect()}
    assert audit == {"B2": (0.5, 0.2, 2, 1), "B3": (None, 5.0, 1, 0)}


def test_tables_are_published_together_or_not_at_all(spark):
    schema = new_output_dir(spark, "schema").rsplit("/", 1)[-1].replace("-", "_")
    spark.sql(f"CREATE SCHEMA {schema}")
    tables = {"small": spark.range(3), "large": spark.range(9)}
    assert [tuple(r) for r in publish_tables(spark, tables, schema, options={"compression": "gzip"}).collect()] == [("small", 3), ("large", 9)]
    with pytest.raises(ValueError, match="large"):
        publish_tables(spark, {"fresh": spark.range(1), "large": spark.range(1)}, schema)
    assert not spark.catalog.tableExists(f"{schema}.fresh") and spark.table(f"{schema}.large").count() == 9
    publish_tables(spark, {"large": spark.range(2)}, schema, overwrite=True)
    assert spark.table(f"{schema}.large").count() == 2


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_loads_change_only_what_differs(spark):
    schema, root = SCHEMAS["ticket_flights"], new_output_dir(spark, "loads")
    old = [("T1", 1, "E", 1.0), ("T1", 1, "E", 1.0), ("T2", 1, "E", 2.0), ("T3", 1, None, 3.0), ("T4", 1, "E", None), ("T5", 5, "E", 5.0)]
    new = [("T1", 1, "E", 1.0), ("T2", 1, "E", 2.5), ("T3", 1, None, 3.0), ("T4", 1, None, None), ("T6", 1, "E", 1.0), ("T6", 1, "E", 1.0), (None, 1, "E", 1.0)]
    first_load(spark.createDataFrame(old, schema), "ticket_flights", root)
    source = spark.createDataFrame(new, schema)
    assert load_changes(source, "ticket_flights", root) == (3, 2, 2)
    assert load_changes(source, "ticket_flights", root) == (0, 0, 7)
    assert _same(read_loaded(spark, "ticket_flights", root, source).drop("_part"), source)
    # A run that stopped after part of its rows were written is repeated.
    more = source.unionAll(spark.createDataFrame([(f"U{i}", 2, "E", 1.0) for i in range(50)], schema))
    load_changes(more.where("ticket_no is null or ticket_no < 'U3'"), "ticket_flights", root)
    load_changes(more, "ticket_flights", root)
    assert _same(read_loaded(spark, "ticket_flights", root, source).drop("_part"), more)
    assert set(GROWING_TABLES) < set(SCHEMAS)


def test_loads_read_their_source_once(spark):
    schema, root, read = SCHEMAS["ticket_flights"], new_output_dir(spark, "loads"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(f"T{i}", i, "Economy", 1.0) for i in range(20)]
    first_load(spark.createDataFrame(rows[:9] + [("T9", 9, "Business", 1.0)], schema), "ticket_flights", root)
    assert load_changes(spark.createDataFrame(rows, schema).mapInArrow(counted, schema), "ticket_flights", root) == (10, 1, 9)
    assert read.value == 20


def test_statement_of_rebooking_serves_everyone_once(sf001):
    con = duck(sf001)
    rows = con.execute(f"SELECT count(*), count(DISTINCT (ticket_no, flight_id)) FROM ({statement('cancelled_flight_rebooking')})").fetchone()
    assert rows[0] == rows[1] > 0


def test_double_booked_passengers(spark):
    # Flight 2 begins within flight 1 and ends as 3 begins; 4 is cancelled; 5 takes no time.
    flights = [_flight(1, 0, lasts=2), _flight(2, 1, lasts=2), _flight(3, 3), _flight(4, 0, status=" cancelled"), _flight(5, 1, lasts=0), _flight(6, 20)]
    legs = [("T1", i) for i in range(1, 7)] + [("T2", 6), ("T2", 6), ("T3", 3), ("T3", 99)]
    t = frames(spark, {"flights": flights, "ticket_flights": [(*leg, "Economy", 1.0) for leg in legs],
                       "tickets": [("T1", "B", "P1", None, None), ("T2", "B", "P1", None, None), ("T3", "B", "P2", None, None)]})
    assert {tuple(r) for r in double_booked_passengers(t.tickets, t.ticket_flights, t.flights).collect()} == {
        ("P1", 1, 1, 1), ("P1", 2, 1, 1), ("P1", 6, 2, 0)}


def test_booking_curve(spark):
    flights = [_flight(1, 0, delays=(0, 0)), _flight(2, 24, delays=(0, None), aircraft=None), _flight(3, 0), _flight(4, 0, ("BBB", "AAA"), delays=(0, 0), aircraft="Y")]
    t = frames(spark, {
        "flights": flights, "seats": [("X", str(i), "Economy") for i in range(4)],
        "bookings": [("B1", DAY - dt.timedelta(days=3), 1.0), ("B2", DAY + dt.timedelta(days=1, hours=5), 1.0), ("B3", None, 1.0)],
        "tickets": [("T1", "B1", "P", None, None), ("T2", "B2", "P", None, None), ("T3", "B3", "P", None, None), ("T4", "gone", "P", None, None)],
        "ticket_flights": [(f"T{i}", f, "Economy", 1.0) for i, f in [(1, 1), (1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (4, 1), (1, 3), (1, 4)]]})
    assert {tuple(r) for r in route_booking_curve(t.flights, t.ticket_flights, t.tickets, t.bookings, t.seats).collect()} == {
        ("AAA", "BBB", 4, 1, 1, 4, 0.25), ("AAA", "BBB", 3, 1, 2, 4, 0.5), ("AAA", "BBB", 0, 1, 3, 4, 0.75), ("AAA", "BBB", -1, 1, 4, 4, 1.0),
        ("BBB", "AAA", 3, 1, 1, 0, None)}
