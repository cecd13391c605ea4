"""Daily airport metrics and the daily airport report.

Every metric is grouped by the scheduled departure day (UTC) and the English
name of the departure airport. The plan has the same shape throughout:

1. reduce legs to one row per flight (partial aggregation, no skew);
2. attach those counts and the broadcast seat capacity to each flight;
3. aggregate per (day, airport *code*) - additive partial sums only;
4. map codes to names with a broadcast lookup and add the partials up per
   (day, name), so airports sharing a name merge.

Step 3 shrinks the data to at most days x airports rows before any lookup,
and every later step works on that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.expressions import (
    epoch_seconds,
    percent,
    positive_or_null,
    utc_date,
    utc_date_text,
)
from flightmart.operators.dimensions import CLASSES, airport_names
from flightmart.operators.facts import flight_level, leg_counts
from flightmart.operators.joins import salted_join

REPORT_COLUMNS = (
    "date", "airport", "avg_occupancy_percent", "avg_occ_economy_percent",
    "avg_occ_business_percent", "avg_occ_comfort_percent", "num_of_bookings",
    "avg_delay_in_minutes", "num_of_passengers", "num_of_flights",
)
FARE_PERCENT_COLUMNS = ("avg_occ_economy_percent", "avg_occ_business_percent", "avg_occ_comfort_percent")


def _names(airports: DataFrame) -> DataFrame:
    return airport_names(airports)


def _by_name(partials: DataFrame, airports: DataFrame, how: str = "left") -> DataFrame:
    """Replace ``departure_airport`` codes by English names (``airport``)."""
    names = _names(airports)
    return partials.join(names, partials.departure_airport == names.airport_code, how).drop(
        "airport_code", "departure_airport")


def _from_airports(partials: DataFrame, airports: DataFrame, **pad: Column) -> DataFrame:
    """Per-code partials of known airports, plus a padding row per airport without any.

    Driven from the airport list: a left join of the (small) airport table
    to the per (day, code) partials, which are already reduced to at most
    days x airports rows. Unknown codes drop out; an airport without
    partials keeps one row with a NULL day and the ``pad`` values.
    """
    names = airport_names(airports)
    j = names.join(partials, names.airport_code == partials.departure_airport, "left")
    matched = F.col("departure_airport").isNotNull()
    return j.select("date", "airport", *[F.when(matched, F.col(k)).otherwise(v).alias(k) for k, v in pad.items()])


# ---------------------------------------------------------------- per flight

def _flight_metrics(flights: DataFrame, counts: DataFrame, seats: DataFrame,
                    aircraft: DataFrame | None) -> DataFrame:
    """Per flight, the addends of every daily metric (NULL where a rule excludes it)."""
    f = flight_level(flights, counts=counts, seats=seats, aircraft=aircraft)
    listed = F.col("known") if aircraft is not None else F.lit(False)
    has_seats = F.coalesce(F.col("seats") > 0, F.lit(False))
    eco_first = F.coalesce(F.col("economy_seats") > 0, F.lit(False))
    eco_leg = F.coalesce(F.col("economy_legs") > 0, F.lit(False))
    cols = [
        utc_date("scheduled_departure").alias("date"),
        "departure_airport",
        positive_or_null("legs").alias("legs"),
        F.when(listed & has_seats, F.col("seats")).alias("occ_seats"),
        (epoch_seconds("actual_departure") - epoch_seconds("scheduled_departure")).alias("delay_s"),
        eco_first.alias("eco_first"),
        has_seats.alias("has_seats"),
    ]
    for c in CLASSES:
        k = c.lower()
        # Economy-first rules: only aircraft with an Economy seat take part, and
        # a flight without an Economy leg keeps its seats but not its other legs.
        gate = eco_first if c == "Economy" else eco_first & eco_leg
        cols.append(F.when(gate, positive_or_null(f"{k}_legs")).alias(f"ef_{k}_legs"))
        cols.append(F.when(eco_first, positive_or_null(f"{k}_seats")).alias(f"ef_{k}_seats"))
        # All-classes rules: every class on any aircraft that has seats.
        cols.append(F.when(has_seats, positive_or_null(f"{k}_legs")).alias(f"ac_{k}_legs"))
        cols.append(F.when(has_seats, positive_or_null(f"{k}_seats")).alias(f"ac_{k}_seats"))
    return f.select(*cols)


_SUMMED = ["legs", "occ_seats", "delay_s"] + [
    f"{p}_{c.lower()}_{u}" for p in ("ef", "ac") for c in CLASSES for u in ("legs", "seats")]


def daily_partials(flights: DataFrame, counts: DataFrame, seats: DataFrame,
                   aircraft: DataFrame | None) -> DataFrame:
    """Additive per (day, departure code) sums behind every flight-based metric.

    ``counts`` holds the legs per flight, as :func:`leg_counts` returns them.
    """
    m = _flight_metrics(flights, counts, seats, aircraft)
    return m.groupBy("date", "departure_airport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("delay_s").alias("delayed_n"),
        F.count(F.when(F.col("eco_first"), 1)).alias("ef_flights"),
        F.count(F.when(F.col("has_seats"), 1)).alias("ac_flights"),
        *[F.sum(c).alias(c) for c in _SUMMED],
    )


def _named_totals(partials: DataFrame, airports: DataFrame) -> DataFrame:
    named = _by_name(partials, airports)
    return named.groupBy("date", "airport").agg(
        *[F.sum(c).alias(c) for c in ["flights", "delayed_n", "ef_flights", "ac_flights"] + _SUMMED])


def _fare_percents(prefix: str) -> list[Column]:
    return [percent(f"{prefix}_{c.lower()}_legs", f"{prefix}_{c.lower()}_seats").alias(out)
            for c, out in zip(CLASSES, FARE_PERCENT_COLUMNS)]


def _avg_delay() -> Column:
    return F.try_divide(F.col("delay_s"), F.col("delayed_n")) / F.lit(60.0)


# ------------------------------------------------------------- daily metrics

def daily_flights(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Scheduled departures per day and departure airport name, any status."""
    partials = flights.groupBy(utc_date("scheduled_departure").alias("date"), "departure_airport").agg(
        F.count(F.lit(1)).alias("n"))
    return _by_name(partials, airports).groupBy("date", "airport").agg(
        F.sum("n").cast("bigint").alias("num_of_flights"))


def daily_departure_delay(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Mean whole-second departure delay in minutes, over flights that have left."""
    done = flights.where(F.col("actual_departure").isNotNull() & F.col("scheduled_departure").isNotNull())
    partials = done.groupBy(utc_date("scheduled_departure").alias("date"), "departure_airport").agg(
        F.sum(epoch_seconds("actual_departure") - epoch_seconds("scheduled_departure")).alias("delay_s"),
        F.count(F.lit(1)).alias("delayed_n"))
    return _by_name(partials, airports).groupBy("date", "airport").agg(
        F.sum("delay_s").alias("delay_s"), F.sum("delayed_n").alias("delayed_n")
    ).select("date", "airport", _avg_delay().alias("avg_delay_in_minutes"))


def daily_passengers(flights: DataFrame, legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Ticket legs on the day's departures; NULL (never 0) when no flight has a leg."""
    f = flight_level(flights, legs=legs)
    partials = f.groupBy(utc_date("scheduled_departure").alias("date"), "departure_airport").agg(
        F.sum(positive_or_null("legs")).alias("legs"))
    return _by_name(partials, airports).groupBy("date", "airport").agg(
        F.sum("legs").cast("bigint").alias("num_of_passengers"))


def daily_occupancy(flights: DataFrame, legs: DataFrame, seats: DataFrame, aircraft: DataFrame,
                    airports: DataFrame) -> DataFrame:
    """Legs sold over seats offered, as a percentage, per day and departure airport.

    A ratio of sums: empty flights add seats only; flights whose aircraft has
    no seat map (or is not a listed model) add legs only, so values may
    exceed 100.
    """
    t = _named_totals(daily_partials(flights, leg_counts(legs), seats, aircraft), airports)
    return t.select("date", "airport", percent("legs", "occ_seats").alias("avg_occupancy_percent"))


def daily_occupancy_by_fare(flights: DataFrame, legs: DataFrame, seats: DataFrame, airports: DataFrame,
                            require_economy: bool = True) -> DataFrame:
    """Occupancy per fare class per day and departure airport.

    With ``require_economy`` (the default) only aircraft with an Economy seat
    take part and a flight without an Economy leg keeps its seats but loses
    its other legs. Otherwise every class counts on any aircraft with seats.
    Airports without a taking-part flight get one (NULL date, name) row.
    """
    prefix = "ef" if require_economy else "ac"
    partials = daily_partials(flights, leg_counts(legs), seats, None)
    partials = partials.where(F.col(f"{prefix}_flights") > 0)
    sums = [f"{prefix}_{c.lower()}_{u}" for c in CLASSES for u in ("legs", "seats")]
    rows = _from_airports(partials, airports, **{s: F.lit(None).cast("bigint") for s in sums})
    return rows.groupBy("date", "airport").agg(
        *[F.sum(s).alias(s) for s in sums]).select("date", "airport", *_fare_percents(prefix))


# ------------------------------------------------------------------ bookings

def _sold_legs(bookings: DataFrame, tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """Leg rows matched to their ticket and booking: ``flight_id, date, book_ref``.

    Tickets meet bookings first, so the legs - the largest table - are
    shuffled only once, by ticket, to meet the (ticket, booking day) rows.
    """
    b = bookings.select("book_ref", utc_date("book_date").alias("date"))
    ticket_days = tickets.select("ticket_no", "book_ref").join(b, "book_ref")
    return legs.select("ticket_no", "flight_id").join(ticket_days, "ticket_no")


def sold_counts(bookings: DataFrame, tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """Legs sold per flight and booking day: ``flight_id, date, n``.

    Collapsing the legs before they meet the flights turns a flight that
    carries a large share of all legs into a handful of rows.
    """
    return _sold_legs(bookings, tickets, legs).groupBy("flight_id", "date").agg(F.count(F.lit(1)).alias("n"))


def _named_sales(sold: DataFrame, flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Legs sold per booking day and departure airport name, from :func:`sold_counts`."""
    partials = sold.join(flights.select("flight_id", "departure_airport"), "flight_id").groupBy(
        "date", "departure_airport").agg(F.sum("n").alias("n"))
    rows = _from_airports(partials, airports, n=F.lit(1).cast("bigint"))
    return rows.groupBy("date", "airport").agg(F.sum("n").cast("bigint").alias("num_of_bookings"))


def daily_bookings(bookings: DataFrame, tickets: DataFrame, legs: DataFrame, flights: DataFrame,
                   airports: DataFrame, unit: str = "leg") -> DataFrame:
    """Sales per booking day and departure airport name.

    ``unit="leg"`` counts joined leg rows; ``unit="booking"`` counts distinct
    bookings. Every airport without a sold leg adds a (NULL date, name) row
    worth 1 leg or 0 bookings.
    """
    if unit == "leg":
        return _named_sales(sold_counts(bookings, tickets, legs), flights, airports)
    if unit == "booking":
        return _distinct_bookings(_sold_legs(bookings, tickets, legs), flights.select("flight_id", "departure_airport"), airports, legs)
    raise ValueError(f"unit must be 'leg' or 'booking', not {unit!r}")


def _distinct_bookings(sold: DataFrame, dep: DataFrame, airports: DataFrame, legs: DataFrame) -> DataFrame:
    """Distinct bookings per (booking day, airport name) in one pass over the sales.

    Level 1 reduces sales to one row per (day, name, booking) with the set
    of departure codes involved; level 2 counts bookings per (day, name).
    Every airport also enters level 2 as a row with a NULL day, carrying
    its own code as "listed". A window per name (a few hundred day rows)
    then compares listed and used codes: the (NULL day, name) row is kept
    when an airport of that name sold nothing, or when bookings without a
    date exist.
    """
    names = _names(airports)
    # The busiest flight's bookings are spread over several tasks for the
    # join with flights (see salted_join).
    per = (salted_join(sold.select("flight_id", "date", "book_ref").distinct(), dep, "flight_id",
                       spread_by="book_ref", weights=legs.select("flight_id"))
           .join(names, F.col("departure_airport") == names.airport_code))
    level1 = per.groupBy("date", "airport", "book_ref").agg(
        F.collect_set("departure_airport").alias("used"), F.array().cast("array<string>").alias("listed"))
    listed = airport_names(airports).select(
        F.lit(None).cast("date").alias("date"), "airport", F.lit(None).cast("string").alias("book_ref"),
        F.array().cast("array<string>").alias("used"), F.array("airport_code").alias("listed"))
    level2 = level1.unionByName(listed).groupBy("date", "airport").agg(
        F.count("book_ref").alias("n"),
        F.array_distinct(F.flatten(F.collect_set("used"))).alias("used"),
        F.array_distinct(F.flatten(F.collect_set("listed"))).alias("listed"))
    per_name = Window.partitionBy("airport")
    idle = F.size(F.array_except(F.flatten(F.collect_list("listed").over(per_name)),
                                 F.flatten(F.collect_list("used").over(per_name)))) > 0
    keep = F.col("date").isNotNull() | (F.col("n") > 0) | F.col("idle")
    return level2.withColumn("idle", idle).where(keep).select(
        "date", "airport", F.col("n").cast("bigint").alias("num_of_bookings"))


def daily_bookings_distinct(bookings: DataFrame, tickets: DataFrame, legs: DataFrame, flights: DataFrame,
                            airports: DataFrame) -> DataFrame:
    """Distinct bookings per booking day and departure airport name."""
    return daily_bookings(bookings, tickets, legs, flights, airports, unit="booking")


# -------------------------------------------------------------------- report

def daily_airport_report(aircraft: DataFrame, airports: DataFrame, bookings: DataFrame, flights: DataFrame,
                         tickets: DataFrame, legs: DataFrame, seats: DataFrame) -> DataFrame:
    """The daily airport table: six metrics per day and departure airport.

    Rows are the (day, airport) pairs with at least one flight. Every flight
    metric comes from one aggregation of the flight-grain table; booking
    counts (keyed by booking day) are joined on (date, airport). A NULL key
    never matches, so a row with a NULL airport keeps only its occupancy.
    """
    return report_from_counts(aircraft, airports, flights, seats, leg_counts(legs), sold_counts(bookings, tickets, legs))


def report_from_counts(aircraft: DataFrame, airports: DataFrame, flights: DataFrame, seats: DataFrame,
                       counts: DataFrame, sold: DataFrame) -> DataFrame:
    """The daily airport table from legs already counted by :func:`leg_counts` and :func:`sold_counts`."""
    t = _named_totals(daily_partials(flights, counts, seats, aircraft), airports)
    metrics = t.select(
        "date", "airport",
        percent("legs", "occ_seats").alias("avg_occupancy_percent"),
        *_fare_percents("ef"),
        _avg_delay().alias("avg_delay_in_minutes"),
        F.col("legs").cast("bigint").alias("num_of_passengers"),
        F.col("flights").cast("bigint").alias("num_of_flights"),
    )
    sales = _named_sales(sold, flights, airports).where(
        F.col("date").isNotNull() & F.col("airport").isNotNull())
    joined = metrics.join(sales, ["date", "airport"], "left")
    keyed = F.col("date").isNotNull() & F.col("airport").isNotNull()
    return joined.select(
        "date", "airport", "avg_occupancy_percent",
        *[F.when(keyed, F.col(c)).alias(c) for c in REPORT_COLUMNS[3:]],
    )


# ------------------------------------------- daily tables with the day as text

def daily_passengers_all_airports(airports: DataFrame, flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Legs per day and departure airport, driven from the airport list.

    Flights from unknown airports are dropped; an airport without flights
    adds (NULL, name, NULL). The day is ``dd-MM-yyyy`` text.
    """
    f = flight_level(flights, legs=legs)
    partials = f.groupBy(utc_date("scheduled_departure").alias("date"), "departure_airport").agg(
        F.sum(positive_or_null("legs")).alias("legs"))
    rows = _from_airports(partials, airports, legs=F.lit(None).cast("bigint"))
    return rows.groupBy("date", "airport").agg(
        F.sum("legs").cast("bigint").alias("num_of_passengers")
    ).select(utc_date_text("date").alias("date"), "airport", "num_of_passengers")


def daily_bookings_all_bookings(bookings: DataFrame, tickets: DataFrame, legs: DataFrame, flights: DataFrame,
                                airports: DataFrame) -> DataFrame:
    """Joined rows per booking day and departure airport, driven from bookings.

    Bookings without tickets, tickets without legs and legs of unknown
    flights each still count one row, under a NULL airport.
    """
    b = bookings.select("book_ref", utc_date("book_date").alias("date"))
    # Bookings meet tickets first, so the legs are shuffled only once. Those
    # without a ticket skip the legs: they would all meet on one NULL key.
    booked = b.join(tickets.select("ticket_no", "book_ref"), "book_ref", "left")
    rows = (booked.where(F.col("ticket_no").isNotNull()).join(legs.select("ticket_no", "flight_id"), "ticket_no", "left")
            .select("date", "flight_id")
            .unionByName(booked.where(F.col("ticket_no").isNull()).select("date", F.lit(None).cast("bigint").alias("flight_id"))))
    per_flight = rows.groupBy("date", "flight_id").agg(F.count(F.lit(1)).alias("n"))
    dep = flights.select("flight_id", "departure_airport")
    partials = per_flight.join(dep, "flight_id", "left").groupBy("date", "departure_airport").agg(
        F.sum("n").alias("n"))
    return _by_name(partials, airports).groupBy("date", "airport").agg(
        F.sum("n").cast("bigint").alias("num_of_bookings")
    ).select(utc_date_text("date").alias("date"), "airport", "num_of_bookings")


def daily_arrivals(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights per scheduled arrival day (``dd-MM-yyyy``) and arrival airport name."""
    partials = flights.groupBy(utc_date("scheduled_arrival").alias("date"),
                               F.col("arrival_airport").alias("departure_airport")).agg(
        F.count(F.lit(1)).alias("n"))
    return _by_name(partials, airports).groupBy("date", "airport").agg(
        F.sum("n").cast("bigint").alias("num_of_flights")
    ).select(utc_date_text("date").alias("date"), F.col("airport").alias("arrival_airport"), "num_of_flights")


def daily_mean_flight_occupancy(legs: DataFrame, seats: DataFrame, aircraft: DataFrame, flights: DataFrame,
                                airports: DataFrame) -> DataFrame:
    """Mean of per-flight occupancy percentages, as text with two decimals.

    A flight's ratio is defined only when it has legs, its aircraft has
    seats and the aircraft is a listed model; other flights are skipped.
    """
    f = flight_level(flights, legs=legs, seats=seats, aircraft=aircraft)
    ok = (F.col("legs") > 0) & (F.col("seats") > 0) & F.col("known")
    partials = f.groupBy(utc_date("scheduled_departure").alias("date"), "departure_airport").agg(
        F.sum(F.when(ok, percent("legs", "seats"))).alias("ratio_sum"),
        F.count(F.when(ok, 1)).alias("ratio_n"))
    return _by_name(partials, airports).groupBy("date", "airport").agg(
        F.sum("ratio_sum").alias("s"), F.sum("ratio_n").alias("n")
    ).select(utc_date_text("date").alias("date"), "airport",
             F.format_number(F.try_divide(F.col("s"), F.col("n")), 2).alias("avg_occupancy_percent"))


def aircraft_daily_utilization(flights: DataFrame) -> DataFrame:
    """Flights and scheduled block hours per aircraft code per day, cancelled excluded."""
    live = flights.where(F.coalesce(F.col("status") != F.lit("Cancelled"), F.lit(True)))
    return live.groupBy("aircraft_code", utc_date("scheduled_departure").alias("date")).agg(
        F.count(F.lit(1)).alias("num_flights"),
        (F.sum(F.timestamp_diff("MICROSECOND", F.col("scheduled_departure"), F.col("scheduled_arrival")))
         / F.lit(3_600_000_000.0)).alias("block_hours"),
    )


def airport_hourly_departures(flights: DataFrame) -> DataFrame:
    """Departures and mean whole-second departure delay per departure code and scheduled UTC hour.

    All flights count towards ``num_flights``; the delay is averaged over
    flights that have left. Shows when each airport's peaks fall and how
    delays build up over the day.
    """
    delay_s = epoch_seconds("actual_departure") - epoch_seconds("scheduled_departure")
    return flights.groupBy("departure_airport", F.hour("scheduled_departure").alias("hour")).agg(
        F.count(F.lit(1)).alias("num_flights"),
        (F.try_divide(F.sum(delay_s), F.count(delay_s)) / F.lit(60.0)).alias("avg_delay_minutes"),
    )
