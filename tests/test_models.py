"""Learned models, judged on held-out later flights, and the forecast's shape."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest

from flightmart.operators import forecast, models
from flightmart.plans import entrypoints

SF01 = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="module")
def big(spark):
    return entrypoints.tables(spark, SF01)


def test_delay_model_beats_the_training_median(spark, big):
    pred = entrypoints.departure_delay_model(spark, SF01)
    r = models.delay_model_report(big.flights, big.airports_data, pred).first()
    assert r["num_predicted"] >= 1000
    assert r["mae_model"] <= 0.95 * r["mae_median_baseline"]


def test_cancellation_scores_rank_cancelled_flights_first(spark, big):
    scores = entrypoints.cancellation_model(spark, SF01)
    assert scores.where("p_cancel < 0 or p_cancel > 1").isEmpty()
    r = models.cancellation_model_report(big.flights, big.airports_data, scores).first()
    assert r["num_cancelled"] >= 30
    assert r["auc"] >= 0.65


def test_forecast_covers_the_next_fourteen_days(spark, sf001):
    t = entrypoints.tables(spark, sf001)
    day0 = forecast.extract_day(t.flights)
    rows = forecast.daily_passenger_forecast(t.flights, t.ticket_flights, t.airports_data).collect()
    days = {r["date"] for r in rows}
    assert days == {day0 + dt.timedelta(days=i) for i in range(1, 15)}
    airports = t.flights.select("departure_airport").distinct().count()
    assert len(rows) == len({(r["date"], r["departure_airport"]) for r in rows}) == 14 * airports
    assert all(r["forecast_legs"] >= r["booked_legs"] >= 0 for r in rows)


def test_forecast_backtest_is_closer_than_last_week(spark, big):
    """Made as of an earlier day from legs sold by then, the forecast is closer to
    the legs finally flown than the same weekday of the week before."""
    from pyspark.sql import functions as F

    day0 = dt.date(2026, 4, 1)
    sold_by_then = (big.ticket_flights.join(big.tickets.select("ticket_no", "book_ref"), "ticket_no")
                    .join(big.bookings.where(F.to_date("book_date") <= F.lit(day0)).select("book_ref"), "book_ref")
                    .select(*big.ticket_flights.columns))
    fc = forecast.daily_passenger_forecast(big.flights, sold_by_then, big.airports_data, as_of=day0)
    flown = (big.flights.join(big.ticket_flights, "flight_id")
             .groupBy(F.to_date("scheduled_departure").alias("date"), "departure_airport")
             .agg(F.count(F.lit(1)).alias("legs")))
    week_before = flown.select(F.date_add("date", 7).alias("date"), "departure_airport",
                               F.col("legs").alias("last_week"))
    j = (fc.join(flown, ["date", "departure_airport"], "left").join(week_before, ["date", "departure_airport"], "left")
         .fillna(0, subset=["legs", "last_week"]))
    r = j.agg(F.avg(F.abs(F.col("forecast_legs") - F.col("legs"))).alias("model"),
              F.avg(F.abs(F.col("last_week") - F.col("legs"))).alias("naive")).first()
    assert r["model"] < r["naive"], r
