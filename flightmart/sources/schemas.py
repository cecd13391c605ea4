"""Declared schemas of the source tables and checks on load.

Every table is read against a declared ``StructType``. :func:`conform`
rejects inputs that lack a required column or carry a column of an
incompatible type, and normalises what can be normalised without loss:

* timestamps become ``timestamp_ntz`` holding the UTC wall-clock time, so
  that days, years and second differences never depend on the session zone;
* integer columns are widened to ``bigint``;
* coordinates given as a ``(x, y)`` struct become the ``(x,y)`` text form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STR = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
DBL = T.DoubleType()
TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "airports_data": T.StructType([
        T.StructField("airport_code", STR),
        T.StructField("airport_name", STR),
        T.StructField("city", STR),
        T.StructField("coordinates", STR),
        T.StructField("timezone", STR),
    ]),
    "aircrafts_data": T.StructType([
        T.StructField("aircraft_code", STR),
        T.StructField("model", STR),
        T.StructField("range", LONG),
    ]),
    "seats": T.StructType([
        T.StructField("aircraft_code", STR),
        T.StructField("seat_no", STR),
        T.StructField("fare_conditions", STR),
    ]),
    "flights": T.StructType([
        T.StructField("flight_id", LONG),
        T.StructField("flight_no", STR),
        T.StructField("scheduled_departure", TS),
        T.StructField("scheduled_arrival", TS),
        T.StructField("departure_airport", STR),
        T.StructField("arrival_airport", STR),
        T.StructField("status", STR),
        T.StructField("aircraft_code", STR),
        T.StructField("actual_departure", TS),
        T.StructField("actual_arrival", TS),
    ]),
    "bookings": T.StructType([
        T.StructField("book_ref", STR),
        T.StructField("book_date", TS),
        T.StructField("total_amount", DBL),
    ]),
    "tickets": T.StructType([
        T.StructField("ticket_no", STR),
        T.StructField("book_ref", STR),
        T.StructField("passenger_id", STR),
        T.StructField("passenger_name", STR),
        T.StructField("contact_data", STR),
    ]),
    "ticket_flights": T.StructType([
        T.StructField("ticket_no", STR),
        T.StructField("flight_id", LONG),
        T.StructField("fare_conditions", STR),
        T.StructField("amount", DBL),
    ]),
    "boarding_passes": T.StructType([
        T.StructField("ticket_no", STR),
        T.StructField("flight_id", LONG),
        T.StructField("boarding_no", INT),
        T.StructField("seat_no", STR),
    ]),
    "aircraft_assignments": T.StructType([
        T.StructField("flight_id", LONG),
        T.StructField("tail_number", STR),
    ]),
}

# The eight tables of the booking database. Airframes are planned in another system.
SOURCE_TABLES = tuple(t for t in SCHEMAS if t != "aircraft_assignments")
# The seven tables the daily airport job reads (it never needs boarding passes).
JOB_TABLES = tuple(t for t in SOURCE_TABLES if t != "boarding_passes")


class SchemaError(ValueError):
    """An input table lacks a required column or has a column of a wrong type."""


def _as_utc_ntz(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, T.TimestampType):
        # An instant: keep its UTC wall-clock time, whatever the session zone.
        return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    raise TypeError(dtype)


def _convert(name: str, field: T.StructField, actual: T.DataType) -> Column:
    c = F.col(f"`{field.name}`")
    want = field.dataType
    if actual == want:
        return c
    if isinstance(want, T.TimestampNTZType) and isinstance(actual, (T.TimestampType, T.TimestampNTZType)):
        return _as_utc_ntz(c, actual)
    if isinstance(want, (T.LongType, T.IntegerType)) and isinstance(
            actual, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast(want)
    if isinstance(want, T.DoubleType) and isinstance(actual, (T.NumericType,)):
        return c.cast(want)
    if field.name == "coordinates" and isinstance(actual, T.StructType) and len(actual.fields) == 2:
        return F.when(c.isNotNull(), F.concat(
            F.lit("("), F.col(f"`{field.name}`.`{actual.fields[0].name}`").cast("string"), F.lit(","),
            F.col(f"`{field.name}`.`{actual.fields[1].name}`").cast("string"), F.lit(")")))
    raise SchemaError(f"{name}.{field.name}: expected {want.simpleString()}, found {actual.simpleString()}")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of table ``name`` and normalise it.

    Raises :class:`SchemaError` when a column is missing or a
    column has a type that cannot be converted without loss.
    """
    schema = SCHEMAS[name]
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaError(f"{name}: missing required columns {missing}")
    return df.select(*[_convert(name, f, present[f.name]).alias(f.name) for f in schema.fields])
