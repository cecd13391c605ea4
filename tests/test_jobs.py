"""The batch job, its reruns, the warehouse copy and schema checks on load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from flightmart.operators.sql import statement
from flightmart.plans.airport_job import read_report, rerun_airport_daily_job, run_airport_daily_job
from flightmart.plans.warehouse_copy import SLICE_KEYS, copy_tables, file_reader
from flightmart.sources.schemas import SOURCE_TABLES, SchemaError, conform
from flightmart.sources.tables import TableSource
from flightmart.sources.warehouse import read_file_slices, slice_predicates, write_table
from tests.conftest import duck, rows_equal


def test_job_writes_the_report_partitioned_by_date(spark, sf001, tmp_path):
    target = str(tmp_path / "report")
    got = run_airport_daily_job(spark, TableSource.folder(sf001), target)
    rows_equal(got.collect(), duck(sf001).execute(statement("daily_airport_report")).fetchall())
    assert any(p.name.startswith("date=") for p in (tmp_path / "report").iterdir())


def test_default_mode_fails_and_leaves_target_unchanged(spark, sf001, odd, tmp_path):
    target = str(tmp_path / "report")
    first = run_airport_daily_job(spark, TableSource.folder(sf001), target).collect()
    with pytest.raises(AnalysisException):
        run_airport_daily_job(spark, TableSource.folder(odd), target)
    rows_equal(read_report(spark, target).collect(), first)


def test_overwrite_holds_rows_once(spark, sf001, tmp_path):
    target = str(tmp_path / "report")
    run_airport_daily_job(spark, TableSource.folder(sf001), target)
    again = run_airport_daily_job(spark, TableSource.folder(sf001), target, mode="overwrite")
    rows_equal(again.collect(), duck(sf001).execute(statement("daily_airport_report")).fetchall())


def test_rerun_replaces_only_dates_in_range_and_is_idempotent(spark, sf001, odd, tmp_path):
    target = str(tmp_path / "report")
    run_airport_daily_job(spark, TableSource.folder(sf001), target)
    start, end = dt.date(2026, 3, 1), dt.date(2026, 3, 10)
    rerun_airport_daily_job(spark, TableSource.folder(odd), target, start, end)
    twice = rerun_airport_daily_job(spark, TableSource.folder(odd), target, start, end).collect()
    in_range = [r for r in twice if start <= r["date"] <= end]
    outside = [r for r in twice if not start <= r["date"] <= end]
    odd_rows = duck(odd).execute(statement("daily_airport_report")).fetchall()
    full_rows = duck(sf001).execute(statement("daily_airport_report")).fetchall()
    rows_equal(in_range, [r for r in odd_rows if start <= r[0] <= end])
    rows_equal(outside, [r for r in full_rows if not start <= r[0] <= end])


def test_rerun_over_same_inputs_equals_full_run(spark, sf001, tmp_path):
    target = str(tmp_path / "report")
    run_airport_daily_job(spark, TableSource.folder(sf001), target)
    got = rerun_airport_daily_job(spark, TableSource.folder(sf001), target, dt.date(2025, 7, 1), dt.date(2026, 6, 30))
    rows_equal(got.collect(), duck(sf001).execute(statement("daily_airport_report")).fetchall())


def test_schema_check_rejects_missing_and_mistyped_columns(spark, sf001):
    flights = spark.read.parquet(f"{sf001}/flights.parquet")
    with pytest.raises(SchemaError):
        conform(flights.drop("status"), "flights")
    with pytest.raises(SchemaError):
        conform(flights.withColumn("scheduled_departure", F.lit("tomorrow")), "flights")
    ok = conform(flights.withColumn("flight_id", F.col("flight_id").cast("int")), "flights")
    assert dict(ok.dtypes)["flight_id"] == "bigint"


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_every_declared_column_is_required(spark, sf001, name):
    table = spark.read.parquet(f"{sf001}/{name}.parquet")
    for column in table.columns:
        with pytest.raises(SchemaError):
            conform(table.drop(column), name)


def test_overwrite_replaces_all_dates_under_dynamic_overwrite(spark, tmp_path):
    target = str(tmp_path / "t")
    rows = spark.createDataFrame([("2026-01-01", 1), ("2026-01-02", 2)], "date string, n int")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_table(rows, target, partition_by=("date",))
        write_table(rows.where("n = 2"), target, mode="overwrite", partition_by=("date",))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.n for r in spark.read.parquet(target).collect()] == [2]


def test_rerun_empties_a_date_without_flights(spark, sf001, tmp_path):
    source, target = str(tmp_path / "source"), str(tmp_path / "report")
    for name in SOURCE_TABLES:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    before = run_airport_daily_job(spark, TableSource.folder(source), target)
    day = dt.date(2026, 3, 5)
    others = before.where(F.col("date") != F.lit(day)).count()
    assert before.count() > others
    for name, kept in (("flights", F.to_date("scheduled_departure") != F.lit(day)), ("bookings", F.to_date("book_date") != F.lit(day))):
        spark.read.parquet(f"{sf001}/{name}.parquet").where(kept).write.mode("overwrite").parquet(f"{source}/{name}.parquet")
    after = rerun_airport_daily_job(spark, TableSource.folder(source), target, day, day)
    assert after.where(F.col("date") == F.lit(day)).isEmpty() and after.count() == others


def test_instants_are_read_as_utc_wall_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Moscow")
    try:
        df = spark.sql("select 'B1' as book_ref, timestamp_ltz'2024-03-01 02:30:00 UTC' as book_date, 1.0D as total_amount")
        row = conform(df, "bookings").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["book_date"] == dt.datetime(2024, 3, 1, 2, 30)


def test_warehouse_copy_keeps_every_row(spark, odd, tmp_path):
    got = {r["table_name"]: r["rows_copied"] for r in copy_tables(spark, file_reader(odd), str(tmp_path)).collect()}
    assert set(got) == set(SOURCE_TABLES)
    for name in SOURCE_TABLES:
        src = spark.read.parquet(f"{odd}/{name}.parquet")
        copy = spark.read.parquet(str(tmp_path / name))
        assert got[name] == src.count()
        assert copy.schema == src.schema
        assert src.exceptAll(copy).isEmpty() and copy.exceptAll(src).isEmpty()


def test_ingest_splits_every_row_once(spark, odd, tmp_path):
    from flightmart.sources import ingest
    from flightmart.sources.tables import Tables

    t = Tables.folder(spark, odd)
    target = str(tmp_path / "legs")
    counts = ingest.ingest_legs(spark, t.ticket_flights, t.tickets, t.flights, target)
    clean = ingest.clean_rows(spark, target, t.ticket_flights.schema)
    bad = ingest.quarantined_rows(spark, target, t.ticket_flights.schema)
    assert clean.columns == t.ticket_flights.columns and "reason" in bad.columns
    both = clean.unionByName(bad.drop("reason"))
    assert both.exceptAll(t.ticket_flights).isEmpty() and t.ticket_flights.exceptAll(both).isEmpty()
    assert bad.where("reason = 'valid'").isEmpty()
    assert clean.where("fare_conditions not in ('Economy', 'Business', 'Comfort') or amount is null").isEmpty()
    assert sum(r["num_rows"] for r in counts.collect()) == t.ticket_flights.count()


def test_ingest_flags_names_and_contacts(spark):
    from flightmart.sources.ingest import classify_tickets

    # made-up passengers and contact details for the test
    tickets = spark.createDataFrame([
        ("1", "B1", "P1", "ANNA", '{"phone": "+70000000000"}'),
        ("2", "B1", "P2", "   ", '{"email": "x@example.org"}'),
        ("3", "B1", "P3", "BORIS", '{"note": "call later"}'),
        ("4", "B1", "P4", "OLGA", "not json"),
        ("5", "B2", "P5", "IVAN", '{"phone": "+7"}'),
        ("6", "B9", "P6", "ERIK", '{"phone": "+7"}'),
    ], "ticket_no string, book_ref string, passenger_id string, passenger_name string, contact_data string")
    bookings = spark.createDataFrame([("B1", dt.datetime(2026, 1, 1), 1.0), ("B2", None, 2.0)],
                                     "book_ref string, book_date timestamp_ntz, total_amount double")
    got = {r.ticket_no: r.reason for r in classify_tickets(tickets, bookings).collect()}
    assert got == {"1": "valid", "2": "missing_name", "3": "bad_contact", "4": "bad_contact",
                   "5": "booking_without_date", "6": "unknown_booking"}


def test_physical_names_and_formats_are_configurable(spark, odd, tmp_path):
    from flightmart.plans.airport_job import build_report

    for name in SOURCE_TABLES:
        physical = "ticket_flights_v1" if name == "ticket_flights" else name
        spark.read.parquet(f"{odd}/{name}.parquet").write.format("orc").save(str(tmp_path / f"{physical}.orc"))
    source = TableSource.folder(str(tmp_path), fmt="orc", names={"ticket_flights": "ticket_flights_v1"})
    rows_equal(build_report(spark, source).collect(), duck(odd).execute(statement("daily_airport_report")).fetchall())


def test_coordinates_given_as_a_pair_are_read_as_text(spark):
    from flightmart.operators.dimensions import airport_dimension

    df = spark.createDataFrame([("AAA", '{"en": "A"}', '{"en": "N"}', (10.5, -50.25), "UTC"),
                                ("BBB", '{"en": "B"}', '{"en": "S"}', None, "UTC")],
                               "airport_code string, airport_name string, city string, "
                               "coordinates struct<_1: double, _2: double>, timezone string")
    got = {r.airport_code: (r.coordinates, r.long, r.lat) for r in airport_dimension(conform(df, "airports_data")).collect()}
    assert got == {"AAA": ("(10.5,-50.25)", 10.5, -50.25), "BBB": (None, None, None)}


def test_job_and_rerun_write_to_a_catalog_table(spark, sf001, odd):
    full = run_airport_daily_job(spark, TableSource.folder(sf001), "airport_report", fmt="table").collect()
    rows_equal(full, duck(sf001).execute(statement("daily_airport_report")).fetchall())
    start, end = dt.date(2026, 3, 1), dt.date(2026, 3, 10)
    got = rerun_airport_daily_job(spark, TableSource.folder(odd), "airport_report", start, end, fmt="table").collect()
    fresh = duck(odd).execute(statement("daily_airport_report")).fetchall()
    rows_equal(got, [r for r in fresh if start <= r[0] <= end] + [r for r in full if not start <= r["date"] <= end])


@pytest.mark.parametrize(("name", "key"), sorted(SLICE_KEYS.items()))
def test_key_ranges_hold_every_row_exactly_once(spark, odd, name, key):
    table = spark.read.parquet(f"{odd}/{name}.parquet").select(key)
    table = table.unionByName(table.limit(1).select(F.lit(None).cast(table.schema[0].dataType).alias(key)))
    keys = sorted(r[0] for r in table.where(F.col(key).isNotNull()).distinct().collect())
    slices = slice_predicates(key, keys[len(keys) // 5::len(keys) // 5])
    held = sum((F.coalesce(F.expr(s).cast("int"), F.lit(0)) for s in slices), F.lit(0))
    assert len(slices) > 4 and table.where(held != 1).isEmpty()


def test_key_ranges_quote_text_and_may_be_absent():
    assert slice_predicates("k", ["O'X"]) == ["k < 'O''X' OR k IS NULL", "k >= 'O''X'"]
    assert slice_predicates("k", []) == ["1 = 1"]


@pytest.mark.parametrize(("name", "key"), SLICE_KEYS.items())
def test_tables_in_files_are_read_in_key_ranges(spark, odd, name, key):
    table = spark.read.parquet(f"{odd}/{name}.parquet")
    sliced = read_file_slices(table, key, 4)
    assert sliced._jdf.queryExecution().optimizedPlan().toString().count("Filter") == 4
    assert sliced.schema == table.schema
    assert table.exceptAll(sliced).isEmpty() and sliced.exceptAll(table).isEmpty()


def test_key_ranges_of_files_keep_missing_repeated_and_quoted_keys(spark):
    keys = [None, None, "O'X", "O'X", "a\\b", "a\\b", "", "é", "z"] * 3
    table = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, i int")
    for rows in (table, table.where("k IS NULL"), table.where("i < 0"), table.where("k = 'z'")):
        sliced = read_file_slices(rows, "k", 5)
        assert sorted(r["i"] for r in sliced.collect()) == sorted(r["i"] for r in rows.collect())
