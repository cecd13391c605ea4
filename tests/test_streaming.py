"""Streaming jobs: late rows are counted, repeated passes dropped, restarts exact."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from flightmart.operators.sql import statement
from flightmart.plans import entrypoints
from flightmart.streaming import jobs
from tests.conftest import duck, rows_equal


def _land_in_chunks(spark, src: str, folder, name: str, chunks: int) -> list[str]:
    """Split a table into ``chunks`` files in its row order, as files would arrive."""
    df = spark.read.parquet(src).withColumn("_i", F.monotonically_increasing_id())
    df = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy("_i")))
    paths = []
    for c in range(1, chunks + 1):
        path = str(folder / f"part{c:02d}")
        df.where(F.col("_chunk") == c).drop("_i", "_chunk").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_files(paths, landing, prefix=""):
    """Publish staged chunk files into the landing folder one after another."""
    for p in paths:
        from pathlib import Path
        for f in sorted(Path(p).glob("*.parquet")):
            (landing / f"{prefix}{Path(p).name}-{f.name}").write_bytes(f.read_bytes())


def test_daily_departures_survive_a_restart(spark, odd, tmp_path):
    staged = _land_in_chunks(spark, f"{odd}/flights.parquet", tmp_path / "staged", "flights", 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _move_files(staged[:2], landing)
    jobs.stream_daily_departures(spark, str(landing), target, ckpt, max_files_per_trigger=1)
    _move_files(staged[2:], landing)
    jobs.stream_daily_departures(spark, str(landing), target, ckpt, max_files_per_trigger=1)
    got = jobs.read_current(spark, target, ["date", "departure_airport"])
    rows_equal(got.collect(), duck(odd).execute(statement("stream_daily_departures")).fetchall())


def test_boarding_counts_drop_repeats_across_batches(spark, odd, tmp_path):
    staged = _land_in_chunks(spark, f"{odd}/boarding_passes.parquet", tmp_path / "staged", "bp", 3)
    landing = tmp_path / "landing"
    landing.mkdir()
    _move_files(staged, landing)
    # the first chunk arrives a second time: every pass in it is a repeat
    for f in sorted((tmp_path / "staged" / "part01").glob("*.parquet")):
        (landing / f"again-{f.name}").write_bytes(f.read_bytes())
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.stream_boarding_counts(spark, str(landing), target, ckpt, max_files_per_trigger=1)
    got = jobs.read_current(spark, target, ["flight_id"])
    rows_equal(got.collect(), duck(odd).execute(statement("stream_boarding_counts")).fetchall())


def test_booking_windows_count_late_rows(spark, odd, tmp_path):
    staged = _land_in_chunks(spark, f"{odd}/bookings.parquet", tmp_path / "staged", "bookings", 3)
    landing = tmp_path / "landing"
    landing.mkdir()
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    # the newest chunk lands first, so the older bookings all arrive late
    _move_files(staged[::-1], landing)
    jobs.stream_booking_windows(spark, str(landing), target, ckpt, max_files_per_trigger=1)
    got = jobs.read_current(spark, target, ["window_start"]).select(
        "window_start", "window_end", "num_bookings", "total_amount")
    rows_equal(got.collect(), duck(odd).execute(statement("stream_booking_windows")).fetchall())


def test_report_upsert_follows_rows_arriving_in_any_order(spark, odd, tmp_path, monkeypatch):
    from flightmart.plans.airport_job import read_report
    from flightmart.sources.schemas import JOB_TABLES

    landing = tmp_path / "landing"
    landing.mkdir()
    for name in JOB_TABLES:
        if name not in ("flights", "ticket_flights", "tickets", "bookings"):
            spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(str(landing / f"{name}.parquet"))
    staged = {n: _land_in_chunks(spark, f"{odd}/{n}.parquet", tmp_path / f"staged_{n}", n, 2)
              for n in ("ticket_flights", "bookings", "tickets", "flights")}
    patterns = {n: f"{n}-*.parquet" for n in staged}
    target, ckpt = str(tmp_path / "report"), str(tmp_path / "ckpt")

    def publish(n, part):
        _move_files([staged[n][part]], landing, f"{n}-")

    for n in staged:
        publish(n, 0)
    monkeypatch.setattr(jobs, "TOTAL_EVERY", 2)
    jobs.stream_airport_report_upsert(spark, str(landing), target, ckpt, patterns)
    # Counted rows are never read again, so their files may go.
    for n in ("ticket_flights", "tickets", "bookings"):
        counted = list(landing.glob(patterns[n]))
        assert counted
        for f in counted:
            f.unlink()
    for n in staged:  # each table's second half arrives alone, the flights last
        publish(n, 1)
        jobs.stream_airport_report_upsert(spark, str(landing), target, ckpt, patterns)
    rows_equal(read_report(spark, target).collect(), duck(odd).execute(statement("daily_airport_report")).fetchall())


def test_compacted_change_log_reads_the_same(spark, odd, tmp_path):
    staged = _land_in_chunks(spark, f"{odd}/flights.parquet", tmp_path / "staged", "flights", 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    keys = ["date", "departure_airport"]
    _move_files(staged[:2], landing)
    jobs.stream_daily_departures(spark, str(landing), target, ckpt, max_files_per_trigger=1)
    assert jobs.compact_changes(spark, target, keys) >= 1
    _move_files(staged[2:], landing)
    jobs.stream_daily_departures(spark, str(landing), target, ckpt, max_files_per_trigger=1)
    rows_equal(jobs.read_current(spark, target, keys).collect(),
               duck(odd).execute(statement("stream_daily_departures")).fetchall())


def test_streams_read_a_table_stored_as_a_folder_of_files(spark, odd, tmp_path):
    for name, query in (("flights", entrypoints.stream_daily_departures), ("bookings", entrypoints.stream_booking_windows),
                        ("boarding_passes", entrypoints.stream_boarding_counts)):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
        one, many = query(spark, odd).drop("avg_delay_minutes"), query(spark, str(tmp_path)).drop("avg_delay_minutes")
        assert one.count() == many.count() > 0 and one.select(one.columns[0]).exceptAll(many.select(one.columns[0])).isEmpty()


def test_seats_sold_survive_repeats_and_a_restart(spark, odd, tmp_path):
    staged = _land_in_chunks(spark, f"{odd}/ticket_flights.parquet", tmp_path / "staged", "ticket_flights", 3)
    landing = tmp_path / "landing"
    landing.mkdir()
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _move_files(staged[1:], landing)
    jobs.stream_seats_sold(spark, str(landing), target, ckpt, max_files_per_trigger=1)
    _move_files(staged[:1], landing)
    _move_files(staged[1:2], landing, "again-")  # legs that were counted before
    jobs.stream_seats_sold(spark, str(landing), target, ckpt, max_files_per_trigger=1)
    flights, seats = (spark.read.parquet(f"{odd}/{n}.parquet") for n in ("flights", "seats"))
    got = jobs.seat_availability(jobs.read_current(spark, target, ["flight_id", "fare"]), flights, seats)
    rows_equal(got.collect(), duck(odd).execute(statement("stream_seat_availability")).fetchall())


def test_report_upsert_keeps_no_join_state(spark, odd, tmp_path):
    from flightmart.plans.airport_job import read_report

    target, ckpt = str(tmp_path / "report"), tmp_path / "ckpt"
    patterns = {n: f"{n}.parquet" for n in ("flights", "ticket_flights", "tickets", "bookings")}
    jobs.stream_airport_report_upsert(spark, odd, target, str(ckpt), patterns)
    rows_equal(read_report(spark, target).collect(), duck(odd).execute(statement("daily_airport_report")).fetchall())
    assert not (ckpt / "state").exists()  # arrived rows wait in files, not in the stream's state
