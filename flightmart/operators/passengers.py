"""The passenger dimension: one clean row per passenger from all their tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_name(name: str | Column) -> Column:
    """A name in capitals without outer spaces and with single inner ones; NULL if nothing is left."""
    name = F.col(name) if isinstance(name, str) else name
    return F.upper(F.nullif(F.trim(F.regexp_replace(name, " +", " ")), F.lit("")))


def json_text(document: Column, key: str) -> Column:
    """The text under ``key`` of a parsed JSON object; NULL for numbers and other values."""
    value = F.try_variant_get(document, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(document, f"$.{key}", "string"))


def passenger_dimension(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """Latest known name, phone and email of every passenger, each taken from the latest ticket that has it.

    Tickets count by their booking's date, unknown dates as oldest, then by
    ticket number. Every field keeps only its best value so far while the
    tickets are reduced, so a passenger with very many tickets is no burden.
    """
    dated = tickets.join(bookings.select("book_ref", "book_date"), "book_ref", "left")
    contact = F.try_parse_json("contact_data")
    rows = dated.select("passenger_id", "book_date", F.struct("book_date", "ticket_no").alias("age"), clean_name("passenger_name").alias("passenger_name"),
                        json_text(contact, "phone").alias("phone"), json_text(contact, "email").alias("email"))
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("age"))).alias(c) for c in ("passenger_name", "phone", "email")]
    return rows.groupBy("passenger_id").agg(
        *latest, F.count(F.lit(1)).alias("num_tickets"), F.min("book_date").alias("first_booking"), F.max("book_date").alias("last_booking"))
