"""Streaming jobs: departures per day, hourly booking windows, boarding counts
and keeping the daily airport report current.

Each job reads new files of a source table as a stream with the declared
schema and keeps its state in a checkpoint folder, so a restart from the
checkpoint neither loses nor double-counts rows.

Aggregates run in update mode: a batch emits only the keys whose value
changed, and ``foreachBatch`` writes them to their own folder
``<target>/batch_id=<n>``. A batch re-run after a failure overwrites its
own folder, so the change log is idempotent, and per-batch work follows the
changes rather than the size of the result. :func:`read_current` gives the
current result: the latest value of each key.

No state is ever dropped for lateness: late rows must still be counted.
State stays bounded by the result's key space (days x airports, hours of
the year, flights), not by the number of rows read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from flightmart.functions.expressions import epoch_seconds, utc_date
from flightmart.operators.daily import report_from_counts
from flightmart.operators.dimensions import CLASSES
from flightmart.plans.airport_job import by_date
from flightmart.sources.schemas import SCHEMAS
from flightmart.sources.tables import TableSource
from flightmart.sources.warehouse import replace_partitions

#: Batches after which what the report keeps of them is merged, so that a batch reads few folders.
TOTAL_EVERY = 50
LEG_COUNTS = ("legs", *(f"{c.lower()}_legs" for c in CLASSES))
COUNTS_SCHEMA = "source string, flight_id bigint, date date, " + ", ".join(f"{c} bigint" for c in LEG_COUNTS)
#: Arrived rows of the report's growing tables: flights with their day, legs, tickets, and bookings with their day.
ROWS_SCHEMA = "source string, ticket_no string, flight_id bigint, book_ref string, date date, fare_conditions string"
DAYS_SCHEMA = "ticket_no string, date date"


def read_stream(spark: SparkSession, folder: str, name: str, file_pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` as a stream of the Parquet files arriving in ``folder``.

    ``file_pattern`` picks the table's files, or its folder of files, when
    several tables share the folder (for example ``flights*.parquet``).
    """
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    # The braces make the path a pattern, which a stream reads from single files too.
    return r.parquet(f"{folder.rstrip('/')}/{{{file_pattern}}}" if file_pattern else folder)


def _log_changes(target: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch_id={batch_id}")
    return write


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _snapshot(spark: SparkSession, target: str) -> tuple[DataFrame | None, int]:
    """The newest snapshot of a change log and the last batch it covers (-1 if none)."""
    try:
        snaps = spark.read.parquet(f"{target.rstrip('/')}/_snapshots")
    except AnalysisException:
        return None, -1
    upto = snaps.agg(F.max("upto")).first()[0]
    return snaps.where(F.col("upto") == upto).drop("upto"), int(upto)


def read_current(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The current result kept by a streaming job: each key's value from its latest batch.

    Starts from the newest snapshot written by :func:`compact_changes`, if
    any, and reads only the batches after it (pruned by partition).
    """
    snap, upto = _snapshot(spark, target)
    log = spark.read.parquet(target)
    if snap is None:
        return _latest(log, keys)
    later = log.where(F.col("batch_id") > upto)
    merged = snap.withColumn("batch_id", F.lit(upto).cast(log.schema["batch_id"].dataType)).unionByName(later)
    return _latest(merged, keys)


def compact_changes(spark: SparkSession, target: str, keys: list[str]) -> int:
    """Write the current result as a snapshot so later reads skip the batches before it.

    The snapshot goes to ``<target>/_snapshots/upto=<last batch>``; readers
    take the newest one. Returns the last batch the snapshot covers.
    """
    log = spark.read.parquet(target)
    upto = log.agg(F.max("batch_id")).first()[0]
    current = read_current(spark, target, keys)
    current.write.mode("overwrite").parquet(f"{target.rstrip('/')}/_snapshots/upto={upto}")
    return int(upto)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def daily_departures_updates(flights: DataFrame) -> DataFrame:
    """Running departures and mean delay per (UTC day, departure code)."""
    delay_s = epoch_seconds("actual_departure") - epoch_seconds("scheduled_departure")
    return flights.groupBy(utc_date("scheduled_departure").alias("date"), "departure_airport").agg(
        F.count(F.lit(1)).alias("num_flights"),
        F.sum(delay_s).alias("_delay_s"),
        F.count(delay_s).alias("_delayed"),
    )


def stream_daily_departures(spark: SparkSession, folder: str, target: str, checkpoint: str,
                            file_pattern: str | None = None, once: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain departures and mean delay per day and airport code in ``target``.

    Late flights update their day's row in a later batch.
    """
    flights = read_stream(spark, folder, "flights", file_pattern, max_files_per_trigger)
    agg = daily_departures_updates(flights).select(
        "date", "departure_airport", "num_flights",
        (F.try_divide(F.col("_delay_s"), F.col("_delayed")) / F.lit(60.0)).alias("avg_delay_minutes"))
    w = agg.writeStream.outputMode("update").foreachBatch(_log_changes(target)).option(
        "checkpointLocation", checkpoint)
    q = (w.trigger(availableNow=True) if once else w).start()
    if once:
        _run(q)
    return q


def stream_booking_windows(spark: SparkSession, folder: str, target: str, checkpoint: str,
                           file_pattern: str | None = None, once: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain hourly event-time windows of bookings (count and value) in ``target``.

    Windows are tumbling UTC hours of ``book_date``. Rows arriving weeks
    after later bookings still land in their own hour: no window is ever
    closed, and their number is bounded by the hours the bookings span.
    """
    b = read_stream(spark, folder, "bookings", file_pattern, max_files_per_trigger).where(
        F.col("book_date").isNotNull())
    agg = b.groupBy(F.window(F.col("book_date"), "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("num_bookings"), F.sum("total_amount").alias("total_amount"))
    out = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "num_bookings", "total_amount")
    w = out.writeStream.outputMode("update").foreachBatch(_log_changes(target)).option(
        "checkpointLocation", checkpoint)
    q = (w.trigger(availableNow=True) if once else w).start()
    if once:
        _run(q)
    return q


def stream_boarding_counts(spark: SparkSession, folder: str, target: str, checkpoint: str,
                           file_pattern: str | None = None, once: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain distinct boarded tickets per flight in ``target``.

    Repeated passes are dropped across batches by a streaming deduplication
    on (flight_id, ticket_no) before counting.
    """
    p = read_stream(spark, folder, "boarding_passes", file_pattern, max_files_per_trigger)
    agg = p.select("flight_id", "ticket_no").dropDuplicates(["flight_id", "ticket_no"]).groupBy(
        "flight_id").agg(F.count(F.lit(1)).alias("num_boarded"))
    w = agg.writeStream.outputMode("update").foreachBatch(_log_changes(target)).option(
        "checkpointLocation", checkpoint)
    q = (w.trigger(availableNow=True) if once else w).start()
    if once:
        _run(q)
    return q


def _fare(c: str = "fare_conditions") -> Column:
    return F.lower(F.trim(F.col(c)))


def stream_seats_sold(spark: SparkSession, folder: str, target: str, checkpoint: str,
                      file_pattern: str | None = None, once: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain the tickets sold per flight and fare class (``fare``, in lower case) in ``target``.

    Repeated legs are dropped across batches. :func:`seat_availability` turns
    the current counts into free seats.
    """
    legs = read_stream(spark, folder, "ticket_flights", file_pattern, max_files_per_trigger)
    agg = (legs.select("flight_id", "ticket_no", _fare().alias("fare")).dropDuplicates(["flight_id", "ticket_no", "fare"])
           .groupBy("flight_id", "fare").agg(F.count(F.lit(1)).alias("seats_sold")))
    w = agg.writeStream.outputMode("update").foreachBatch(_log_changes(target)).option(
        "checkpointLocation", checkpoint)
    q = (w.trigger(availableNow=True) if once else w).start()
    if once:
        _run(q)
    return q


def seat_availability(sold: DataFrame, flights: DataFrame, seats: DataFrame) -> DataFrame:
    """Seats, seats sold and seats free per coming flight and fare class; oversold classes are negative.

    ``sold`` is the current result of :func:`stream_seats_sold`.
    """
    coming = flights.where(F.lower(F.trim("status")).isin("scheduled", "on time", "delayed")).select("flight_id", "aircraft_code")
    offered = coming.join(seats.groupBy("aircraft_code", "fare_conditions").agg(F.count(F.lit(1)).alias("seats")), "aircraft_code")
    taken = F.coalesce("seats_sold", F.lit(0))
    return offered.withColumn("fare", _fare()).join(sold, ["flight_id", "fare"], "left").select(
        "flight_id", "fare_conditions", "seats", taken.alias("seats_sold"), (F.col("seats") - taken).alias("seats_free"))


def _counted(rows: DataFrame) -> DataFrame:
    """Arrived rows as counts per source, flight and day, the form in which the report's legs are kept."""
    return rows.groupBy("source", "flight_id", "date").agg(
        F.count(F.lit(1)).alias("legs"),
        *[F.count(F.when(F.col("fare_conditions") == c, 1)).alias(f"{c.lower()}_legs") for c in CLASSES])


def _summed(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in LEG_COUNTS])


def _counts_so_far(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """Counts of all batches up to ``batch_id``: the newest finished total and the batches after it.

    Which folders these are follows from the number alone, so a batch that is
    run again after a failure reads what it read before.
    """
    first = batch_id // TOTAL_EVERY * TOTAL_EVERY
    paths = [f"{folder}/batch-{i}" for i in range(first, batch_id + 1)]
    if first:
        paths.append(f"{folder}/total-{first - 1}")
    return spark.read.schema(COUNTS_SCHEMA).parquet(*paths)


def _rows_before(new: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Rows that the batches before ``batch_id`` left in ``folder``, of the same columns as ``new``."""
    first = batch_id // TOTAL_EVERY * TOTAL_EVERY
    paths = [f"{folder}/merged-{i}" for i in range(0, first, TOTAL_EVERY)] + [f"{folder}/batch-{i}" for i in range(first, batch_id)]
    return new.sparkSession.read.schema(new.schema).parquet(*paths) if paths else new.limit(0)


def _merge_rows(spark: SparkSession, folder: str, schema: str, batch_id: int) -> None:
    """Write the rows of the last ``TOTAL_EVERY`` batches together; each row is written anew once."""
    first = batch_id + 1 - TOTAL_EVERY
    rows = spark.read.schema(schema).parquet(*[f"{folder}/batch-{i}" for i in range(first, batch_id + 1)])
    rows.write.mode("overwrite").parquet(f"{folder}/merged-{first}")


def _new_pairs(left: DataFrame, right: DataFrame, left_before: DataFrame, right_before: DataFrame, key: str,
               first_batch: bool) -> DataFrame:
    """The join on ``key`` of all rows so far, without the pairs of two earlier rows.

    Earlier rows are read only within the range of the new keys; the files'
    statistics let Spark skip the rest.
    """
    def near(before: DataFrame, new: DataFrame) -> DataFrame:
        low, high = new.agg(F.min(key), F.max(key)).first()
        return before.where(F.col(key).between(low, high))

    pairs = left.join(right, key)
    if first_batch:
        return pairs
    return pairs.unionByName(left.join(near(right_before, left), key)).unionByName(near(left_before, right).join(right, key))


def stream_airport_report_upsert(spark: SparkSession, folder: str, target: str, checkpoint: str,
                                 patterns: dict[str, str] | None = None, once: bool = True,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the daily airport report in ``target`` current as flights, legs, tickets and bookings arrive.

    All seven tables live in ``folder``; ``patterns`` names the files of
    each growing table (the others are ``<folder>/<name>.parquet``).

    Rows may arrive in any order. The keys of every batch's rows are kept in
    files under ``<target>/_arrived``, where later partners find them, so the stream
    needs no state in memory and reads each source row once. A batch joins its
    own rows with each other and with the earlier ones in their range of keys,
    and adds the legs found to the counts per flight and per booking day in
    ``<target>/_counts``. The report's days that a batch touches are computed
    anew from these counts and the flights, and their partitions replaced;
    every other day stays untouched.
    """
    src = TableSource.landing(folder, patterns or {})
    counts_folder, arrived = f"{target.rstrip('/')}/_counts", f"{target.rstrip('/')}/_arrived"

    def arriving(source: str, name: str, **columns: Column) -> DataFrame:
        rows = read_stream(spark, folder, name, (patterns or {}).get(name), max_files_per_trigger)
        kept = {"ticket_no": "string", "flight_id": "bigint", "book_ref": "string", "date": "date", "fare_conditions": "string"}
        return rows.select(F.lit(source).alias("source"), *[columns.get(c, F.lit(None)).cast(t).alias(c) for c, t in kept.items()])

    ticket_no, flight_id, book_ref = F.col("ticket_no"), F.col("flight_id"), F.col("book_ref")
    changes = (arriving("flight", "flights", flight_id=flight_id, date=utc_date("scheduled_departure"))
               .unionByName(arriving("leg", "ticket_flights", ticket_no=ticket_no, flight_id=flight_id, fare_conditions=F.col("fare_conditions")))
               .unionByName(arriving("ticket", "tickets", ticket_no=ticket_no, book_ref=book_ref))
               .unionByName(arriving("booking", "bookings", book_ref=book_ref, date=utc_date("book_date"))))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        def stored(rows: DataFrame, path: str, schema: str) -> DataFrame:
            rows.write.mode("overwrite").parquet(f"{path}/batch-{batch_id}")
            return spark.read.schema(schema).parquet(f"{path}/batch-{batch_id}")

        # The only pass over the batch: all that follows reads the written rows.
        rows = stored(batch, f"{arrived}/rows", ROWS_SCHEMA)
        before = _rows_before(rows, f"{arrived}/rows", batch_id)
        legs, tickets, bookings = (
            [r.where(F.col("source") == source).select(*columns) for r in (rows, before)]
            for source, columns in (("leg", ("ticket_no", "flight_id")), ("ticket", ("ticket_no", "book_ref")), ("booking", ("book_ref", "date"))))
        days = stored(_new_pairs(tickets[0], bookings[0], tickets[1], bookings[1], "book_ref", batch_id == 0).select("ticket_no", "date"),
                      f"{arrived}/days", DAYS_SCHEMA)
        sales = _new_pairs(legs[0], days, legs[1], _rows_before(days, f"{arrived}/days", batch_id), "ticket_no", batch_id == 0)
        seen = rows.where("source IN ('flight', 'leg')").select("source", "flight_id", "date", "fare_conditions")
        new = stored(_counted(seen.unionByName(sales.select(F.lit("sold").alias("source"), "flight_id", "date", F.lit(None).cast("string").alias("fare_conditions")))),
                     counts_folder, COUNTS_SCHEMA)
        known = _counts_so_far(spark, counts_folder, batch_id)
        if (batch_id + 1) % TOTAL_EVERY == 0:
            _summed(known, "source", "flight_id", "date").write.mode("overwrite").parquet(f"{counts_folder}/total-{batch_id}")
            _merge_rows(spark, f"{arrived}/rows", ROWS_SCHEMA, batch_id)
            _merge_rows(spark, f"{arrived}/days", DAYS_SCHEMA, batch_id)
        flights = src.read(spark, "flights")
        # Days of new flights and sales, of flights with new legs, and of earlier sales on new flights.
        touched = (new.where("source != 'leg'").select("date")
                   .unionByName(flights.join(new.where("source = 'leg'"), "flight_id", "left_semi")
                                .select(utc_date("scheduled_departure").alias("date"))))
        if batch_id:
            touched = touched.unionByName(_counts_so_far(spark, counts_folder, batch_id - 1).where("source = 'sold'").join(
                new.where("source = 'flight'"), "flight_id", "left_semi").select("date"))
        # They are at most the calendar days the tables span; as a literal
        # list the filter reaches every branch of the report's plan.
        days_touched = [r["date"] for r in touched.where("date is not null").distinct().collect()]
        if not days_touched:
            return
        report = report_from_counts(src.read(spark, "aircrafts_data"), src.read(spark, "airports_data"), flights, src.read(spark, "seats"),
                                    _summed(known.where("source = 'leg'"), "flight_id"),
                                    known.where("source = 'sold'").select("flight_id", "date", F.col("legs").alias("n")))
        replace_partitions(by_date(report.where(F.col("date").isin(days_touched))), target, partition_by=("date",))

    w = changes.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    q = (w.trigger(availableNow=True) if once else w).start()
    if once:
        _run(q)
    return q
