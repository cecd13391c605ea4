"""Small hand-made airline tables for semantic tests.

The golden case is one flight with three single-leg Economy bookings. The
edge case exercises every rule that is easy to get wrong: flights without
Economy legs or seats, empty flights, aircraft without seats, an unknown
airport, a leg of a missing flight, a booking without tickets and a ticket
without legs. All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from flightmart.sources.schemas import SCHEMAS
from flightmart.sources.tables import Tables


def label(en: str) -> str:
    return '{"en": "%s", "ru": "-"}' % en


def frames(spark: SparkSession, rows: dict[str, list[tuple]]) -> Tables:
    return Tables.frames(spark, {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name])
                                 for name in SCHEMAS})


def golden(spark: SparkSession) -> Tables:
    t = dt.datetime
    return frames(spark, {
        "bookings": [("B1", t(2025, 2, 3, 6, 5), 120.0), ("B2", t(2025, 2, 3, 7, 0), 80.5), ("B3", t(2025, 2, 3, 7, 45), 99.0)],
        "tickets": [(f"T{i}", f"B{i}", f"P{i}", None, None) for i in (1, 2, 3)],
        "ticket_flights": [(f"T{i}", 7, "Economy", 80.0) for i in (1, 2, 3)],
        "flights": [(7, "NF7", t(2025, 2, 3, 9, 0), t(2025, 2, 3, 10, 0), "NFD", "SPT", "Arrived", "Q4",
                     t(2025, 2, 3, 9, 7, 30), t(2025, 2, 3, 10, 2))],
        "airports_data": [("NFD", label("Northfield"), label("Northfield"), "(1.5,2.5)", "UTC"),
                          ("SPT", label("Southport"), label("Southport"), "(3,4)", "UTC")],
        "aircrafts_data": [("Q4", label("Quadplane"), 900)],
        "seats": [("Q4", s, "Economy") for s in ("1A", "1B", "2A", "2B")],
    })


def edge(spark: SparkSession, drop_x2_model: bool = False, bravo_named_alpha: bool = False) -> Tables:
    t = dt.datetime

    def flight(fid, day, hour, minute, dep, arr, ac, delay):
        sd = t(2024, 3, day, hour, minute)
        sa = sd + dt.timedelta(hours=1)
        if delay is None:
            return (fid, f"F{fid}", sd, sa, dep, arr, "Scheduled", ac, None, None)
        d = dt.timedelta(minutes=delay)
        return (fid, f"F{fid}", sd, sa, dep, arr, "Arrived", ac, sd + d, sa + d)

    seats = ([("X1", f"{i}A", "Economy") for i in range(7)] + [("X1", "B1", "Business"), ("X1", "B2", "Business"),
             ("X1", "C1", "Comfort")] + [("X2", "B1", "Business"), ("X2", "B2", "Business")])
    aircraft = [("X1", label("Wide"), 9000), ("X2", label("Slim"), 3000), ("X3", label("Bare"), 1000),
                ("X4", label("Idle"), 5000)]
    if drop_x2_model:
        aircraft = [a for a in aircraft if a[0] != "X2"]
    bravo = '{"en": "Alpha", "ru": "other"}' if bravo_named_alpha else label("Bravo")
    return frames(spark, {
        "airports_data": [("AAA", label("Alpha"), label("North"), "(10.5,50.25)", "UTC"),
                          ("BBB", bravo, label("South"), "(-70.5,-30.25)", "UTC"),
                          ("CCC", label("Charlie"), label("North"), "(11,51)", "UTC")],
        "aircrafts_data": aircraft,
        "seats": seats,
        "flights": [flight(1, 1, 8, 0, "AAA", "BBB", "X1", 10), flight(2, 1, 12, 0, "AAA", "BBB", "X1", -2),
                    flight(3, 1, 18, 0, "AAA", "CCC", "X1", None), flight(4, 1, 9, 0, "BBB", "AAA", "X2", 0),
                    flight(5, 2, 9, 0, "BBB", "AAA", "X1", None), flight(6, 2, 23, 50, "AAA", "BBB", "X3", 20),
                    flight(7, 1, 10, 0, "ZZZ", "AAA", "X1", 5)],
        "ticket_flights": [("T1", 1, "Economy", 10.0), ("T2", 1, "Economy", 10.0), ("T3", 1, "Business", 30.0),
                           ("T4", 2, "Business", 30.0), ("T1", 4, "Business", 30.0), ("T2", 6, "Economy", 10.0),
                           ("T3", 7, "Economy", 10.0), ("T4", 99, "Economy", 10.0)],
        "boarding_passes": [("T1", 1, 1, "1A"), ("T2", 1, 2, "1B"), ("T4", 2, 1, "B1"), ("T1", 4, 1, "B1")],
        "bookings": [("B1", t(2024, 3, 1, 6, 0), 100.0), ("B2", t(2024, 2, 20, 6, 0), 200.0),
                     ("B3", t(2024, 3, 1, 7, 0), 600.0)],
        "tickets": [("T1", "B1", "P1", "A", None), ("T2", "B1", "P2", "B", None), ("T3", "B2", "P1", "A", None),
                    ("T4", "B2", "P3", "C", None), ("T5", "B2", "P4", "D", None)],
    })
