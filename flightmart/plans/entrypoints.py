"""Runnable queries: each function reads the source tables under ``base`` and
returns one result DataFrame.

``base`` is a folder holding one Parquet file (or folder) per source table,
named after the table (``flights.parquet``, ``ticket_flights.parquet``, ...).
These are the functions to call from a notebook or a scheduler; the
operators they wrap take DataFrames and can be reused on any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightmart.operators import (
    approx,
    daily,
    dimensions,
    facts,
    fleet,
    forecast,
    journeys,
    models,
    network,
    passengers,
    quality,
    rebooking,
    revenue,
    rotations,
    routes,
    sales,
    traffic,
)
from flightmart.plans.airport_job import run_airport_daily_job
from flightmart.plans.dashboard_tables import dashboard_tables, publish_tables
from flightmart.plans.warehouse_copy import copy_tables, file_reader
from flightmart.session import new_output_dir
from flightmart.sources import ingest
from flightmart.sources.tables import Tables, TableSource
from flightmart.streaming import jobs as streams


def tables(spark: SparkSession, base: str) -> Tables:
    """The source tables stored as ``<base>/<name>.parquet``."""
    return Tables.folder(spark, base)


# ------------------------------------------------------------------ daily

def daily_flights(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return daily.daily_flights(t.flights, t.airports_data)


def daily_bookings(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return daily.daily_bookings(t.bookings, t.tickets, t.ticket_flights, t.flights, t.airports_data)


def daily_bookings_distinct(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return daily.daily_bookings_distinct(t.bookings, t.tickets, t.ticket_flights, t.flights, t.airports_data)


def daily_departure_delay(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return daily.daily_departure_delay(t.flights, t.airports_data)


def daily_occupancy(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return daily.daily_occupancy(t.flights, t.ticket_flights, t.seats, t.aircrafts_data, t.airports_data)


def daily_occupancy_by_fare(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return daily.daily_occupancy_by_fare(t.flights, t.ticket_flights, t.seats, t.airports_data)


def daily_occupancy_by_fare_all_classes(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return daily.daily_occupancy_by_fare(t.flights, t.ticket_flights, t.seats, t.airports_data,
                                         require_economy=False)


def daily_passengers(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return daily.daily_passengers(t.flights, t.ticket_flights, t.airports_data)


def daily_airport_report(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return daily.daily_airport_report(t.aircrafts_data, t.airports_data, t.bookings, t.flights, t.tickets,
                                      t.ticket_flights, t.seats)


def daily_passengers_all_airports(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return daily.daily_passengers_all_airports(t.airports_data, t.flights, t.ticket_flights)


def daily_bookings_all_bookings(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return daily.daily_bookings_all_bookings(t.bookings, t.tickets, t.ticket_flights, t.flights, t.airports_data)


def daily_arrivals(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return daily.daily_arrivals(t.flights, t.airports_data)


def daily_mean_flight_occupancy(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return daily.daily_mean_flight_occupancy(t.ticket_flights, t.seats, t.aircrafts_data, t.flights,
                                             t.airports_data)


def airport_hourly_departures(spark: SparkSession, base: str) -> DataFrame:
    return daily.airport_hourly_departures(tables(spark, base).flights)


def aircraft_daily_utilization(spark: SparkSession, base: str) -> DataFrame:
    return daily.aircraft_daily_utilization(tables(spark, base).flights)


# ------------------------------------------------------- facts and dimensions

def flight_facts(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return facts.flight_facts(t.flights, t.ticket_flights, t.boarding_passes, t.seats, t.airports_data)


def flight_routes(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return facts.flight_routes(t.flights, t.airports_data)


def flight_delays(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return facts.flight_delays(t.flights, t.airports_data)


def airport_dimension(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.airport_dimension(tables(spark, base).airports_data)


def aircraft_dimension(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.aircraft_dimension(tables(spark, base).aircrafts_data)


# ------------------------------------------------------------------ routes

def route_delays(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return routes.route_delays(t.flights, t.airports_data)


def route_delay_summary(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return routes.route_delay_summary(t.flights, t.airports_data)


def top_routes_by_departure_delay(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return routes.top_routes_by_departure_delay(t.flights, t.airports_data)


def top_routes_by_arrival_delay(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return routes.top_routes_by_arrival_delay(t.flights, t.airports_data)


def route_occupancy(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return routes.route_occupancy(t.flights, t.boarding_passes, t.seats, t.airports_data)


def top_routes_by_occupancy(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return routes.top_routes_by_occupancy(t.flights, t.boarding_passes, t.seats, t.airports_data)


def route_network(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return routes.route_network(t.flights, t.airports_data)


def route_revenue_by_fare(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return routes.route_revenue_by_fare(t.ticket_flights, t.flights, t.airports_data)


def booking_lead_time_by_route(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return routes.booking_lead_time_by_route(t.bookings, t.tickets, t.ticket_flights, t.flights, t.airports_data)


def route_monthly_load(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return routes.route_monthly_load(t.flights, t.ticket_flights, t.seats, t.airports_data)


def no_show_rate_by_route(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return routes.no_show_rate_by_route(t.ticket_flights, t.boarding_passes, t.flights, t.airports_data)


# ------------------------------------------------------------------- fleet

def seats_per_model(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return fleet.seats_per_model(t.aircrafts_data, t.seats)


def range_per_model(spark: SparkSession, base: str) -> DataFrame:
    return fleet.range_per_model(tables(spark, base).aircrafts_data)


def flights_per_aircraft(spark: SparkSession, base: str) -> DataFrame:
    return fleet.flights_per_aircraft(tables(spark, base).flights)


def flights_per_model(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return fleet.flights_per_model(t.flights, t.aircrafts_data)


def overbooked_flights(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return fleet.overbooked_flights(t.flights, t.ticket_flights, t.seats)


# ----------------------------------------------------------------- traffic

def top_airports_by_departures(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return traffic.top_airports_by_departures(t.flights, t.airports_data)


def airport_destinations(spark: SparkSession, base: str) -> DataFrame:
    return traffic.airport_destinations(tables(spark, base).flights)


def flights_per_day(spark: SparkSession, base: str) -> DataFrame:
    return traffic.flights_per_day(tables(spark, base).flights)


def passengers_per_day(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return traffic.passengers_per_day(t.flights, t.ticket_flights)


def top_airports_by_boardings(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return traffic.top_airports_by_boardings(t.flights, t.boarding_passes, t.airports_data)


def boardings_by_location(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return traffic.boardings_by_location(t.flights, t.boarding_passes, t.airports_data)


def flights_by_location(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return traffic.flights_by_location(t.flights, t.airports_data)


# ------------------------------------------------------------------- sales

def tickets_per_day(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return sales.tickets_per_day(t.tickets, t.bookings)


def booking_amount_summary(spark: SparkSession, base: str) -> DataFrame:
    return sales.booking_amount_summary(tables(spark, base).bookings)


def tickets_per_booking_summary(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return sales.tickets_per_booking_summary(t.bookings, t.tickets)


def flights_per_passenger_year(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return sales.flights_per_passenger_year(t.tickets, t.ticket_flights, t.flights)


def avg_flights_per_passenger(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return sales.avg_flights_per_passenger(t.tickets, t.ticket_flights, t.flights)


def passenger_fare_mix(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return sales.passenger_fare_mix(t.tickets, t.ticket_flights)


def frequent_passengers_top(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return sales.frequent_passengers_top(t.tickets, t.ticket_flights)


# ---------------------------------------------------------------- journeys

def ticket_itineraries(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return journeys.ticket_itineraries(t.tickets, t.ticket_flights, t.flights)


def transfer_passengers_by_airport(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return journeys.transfer_passengers_by_airport(t.ticket_flights, t.flights)


# ------------------------------------------------------ jobs and ingestion

def airport_daily_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the daily airport job into a fresh warehouse folder; return the written table."""
    target = new_output_dir(spark, "daily_airport_report")
    return run_airport_daily_job(spark, TableSource.folder(base), target)


def warehouse_copy_job(spark: SparkSession, base: str) -> DataFrame:
    """Copy the eight source tables into a fresh warehouse folder; return the row counts."""
    return copy_tables(spark, file_reader(base), new_output_dir(spark, "warehouse_copy"))


def raw_flights_ingest(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return ingest.ingest_flights(spark, t.flights, t.airports_data, t.aircrafts_data, new_output_dir(spark, "flights_ingest"))


def raw_legs_ingest(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return ingest.ingest_legs(spark, t.ticket_flights, t.tickets, t.flights, new_output_dir(spark, "legs_ingest"))


def raw_tickets_ingest(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return ingest.ingest_tickets(spark, t.tickets, t.bookings, new_output_dir(spark, "tickets_ingest"))


def data_quality_report(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return quality.data_quality_report(t.airports_data, t.aircrafts_data, t.flights, t.bookings, t.tickets,
                                       t.ticket_flights, t.boarding_passes)


# ----------------------------------------------------------------- network

def route_hops(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return network.route_hops(t.flights, t.airports_data)


def airport_rank(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return network.airport_rank(t.flights, t.airports_data)


def connected_airport_groups(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return network.connected_airport_groups(t.flights, t.airports_data)


# ------------------------------------------------------------------ approx

def approx_daily_distinct_passengers(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return approx.approx_daily_distinct_passengers(t.ticket_flights, t.tickets, t.flights)


def approx_route_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_route_delay_quantiles(tables(spark, base).flights)


def approx_frequent_routes(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return approx.approx_frequent_routes(t.ticket_flights, t.flights)


def airport_daily_rerun(spark: SparkSession, base: str) -> DataFrame:
    """The daily report table after its dates of March 2026 were computed again."""
    import datetime as dt

    from flightmart.plans.airport_job import rerun_airport_daily_job, run_airport_daily_job

    source, target = TableSource.folder(base), new_output_dir(spark, "daily_airport_report")
    run_airport_daily_job(spark, source, target)
    return rerun_airport_daily_job(spark, source, target, dt.date(2026, 3, 1), dt.date(2026, 3, 31))


# --------------------------------------------------------------- streaming
# Each runs its stream over the table files in ``base`` until every file is
# consumed, into a fresh folder, and returns the maintained result table.

def stream_daily_departures(spark: SparkSession, base: str) -> DataFrame:
    out = new_output_dir(spark, "stream_daily_departures")
    streams.stream_daily_departures(spark, base, f"{out}/result", f"{out}/checkpoint", "flights.parquet")
    return streams.read_current(spark, f"{out}/result", ["date", "departure_airport"])


def stream_booking_windows(spark: SparkSession, base: str) -> DataFrame:
    out = new_output_dir(spark, "stream_booking_windows")
    streams.stream_booking_windows(spark, base, f"{out}/result", f"{out}/checkpoint", "bookings.parquet")
    return streams.read_current(spark, f"{out}/result", ["window_start"]).select(
        "window_start", "window_end", "num_bookings", "total_amount")


def stream_boarding_counts(spark: SparkSession, base: str) -> DataFrame:
    out = new_output_dir(spark, "stream_boarding_counts")
    streams.stream_boarding_counts(spark, base, f"{out}/result", f"{out}/checkpoint", "boarding_passes.parquet")
    return streams.read_current(spark, f"{out}/result", ["flight_id"])


def stream_seat_availability(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    out = new_output_dir(spark, "stream_seats_sold")
    streams.stream_seats_sold(spark, base, f"{out}/result", f"{out}/checkpoint", "ticket_flights.parquet")
    return streams.seat_availability(streams.read_current(spark, f"{out}/result", ["flight_id", "fare"]), t.flights, t.seats)


def stream_airport_report_upsert(spark: SparkSession, base: str) -> DataFrame:
    from flightmart.plans.airport_job import read_report

    out = new_output_dir(spark, "stream_airport_report")
    patterns = {"flights": "flights.parquet", "ticket_flights": "ticket_flights.parquet",
                "bookings": "bookings.parquet", "tickets": "tickets.parquet"}
    streams.stream_airport_report_upsert(spark, base, f"{out}/report", f"{out}/checkpoint", patterns)
    return read_report(spark, f"{out}/report")


# ------------------------------------------------------ models and forecast

def departure_delay_model(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return models.store_with_report(models.departure_delay_model(t.flights, t.airports_data), new_output_dir(spark, "delay_model"),
                                    lambda found: models.delay_model_report(t.flights, t.airports_data, found))


def cancellation_model(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return models.store_with_report(models.cancellation_model(t.flights, t.airports_data, t.aircrafts_data),
                                    new_output_dir(spark, "cancellation_model"),
                                    lambda found: models.cancellation_model_report(t.flights, t.airports_data, found))


def daily_passenger_forecast(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return forecast.daily_passenger_forecast(t.flights, t.ticket_flights, t.airports_data)


# ------------------------------------------- disruptions, fleet and revenue

def cancelled_flight_rebooking(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return rebooking.cancelled_flight_rebooking(t.flights, t.ticket_flights, t.seats)


def broken_connections(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return journeys.broken_connections(t.ticket_flights, t.flights)


def origin_destination_demand(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return journeys.origin_destination_demand(t.ticket_flights, t.flights)


def flight_punctuality(spark: SparkSession, base: str) -> DataFrame:
    return traffic.flight_punctuality(tables(spark, base).flights)


def aircraft_rotations(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return rotations.aircraft_rotations(t.flights, t.aircraft_assignments)


def delay_carryover(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return rotations.delay_carryover(t.flights, t.aircraft_assignments)


def passenger_dimension(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return passengers.passenger_dimension(t.tickets, t.bookings)


def unflown_revenue_by_month(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return revenue.unflown_revenue_by_month(t.bookings, t.tickets, t.ticket_flights, t.flights)


def booking_total_audit(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return revenue.booking_total_audit(t.bookings, t.tickets, t.ticket_flights)


def route_yield(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return revenue.route_yield(t.flights, t.ticket_flights, t.seats, t.airports_data)


def route_frequency_changes(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return routes.route_frequency_changes(t.flights, t.airports_data)


def dashboard_tables_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish the dashboard's tables in a schema of their own; return their row counts."""
    folder = new_output_dir(spark, "dashboard")
    schema = folder.rsplit("/", 1)[-1].replace("-", "_")
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{folder}'")
    return publish_tables(spark, dashboard_tables(spark, TableSource.folder(base)), schema)


def double_booked_passengers(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return journeys.double_booked_passengers(t.tickets, t.ticket_flights, t.flights)


def published_timetable(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return traffic.published_timetable(t.flights, t.airports_data)


def route_booking_curve(spark: SparkSession, base: str) -> DataFrame:
    t = tables(spark, base)
    return revenue.route_booking_curve(t.flights, t.ticket_flights, t.tickets, t.bookings, t.seats)
