"""Column helpers: labels, coordinates, time arithmetic, ratios, rounding.

All helpers return native Spark expressions so that they stay inside
whole-stage code generation; none of them needs Python at run time.

Timestamps are wall-clock UTC values of type ``timestamp_ntz`` (see
:mod:`flightmart.sources.schemas`), so every helper here is independent of
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A coordinate pair as stored in airports_data: "(longitude,latitude)", with
# optional spaces around either number; signs are allowed and so are integers.
POINT_PATTERN = r"^\(\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*,\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*\)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def english_label(c: str | Column, lang: str = "en") -> Column:
    """Value of key ``lang`` in a JSON label such as ``{"en": .., "ru": ..}``.

    The key is looked up by name, whatever the key order, and the value is
    returned exactly as stored. Plain text, broken JSON and labels without
    the key give NULL.
    """
    return F.get_json_object(_col(c), f"$.{lang}")


def parse_point(c: str | Column) -> tuple[Column, Column]:
    """Longitude and latitude of a ``(x,y)`` text, or two NULLs if malformed."""
    text = _col(c)
    ok = text.rlike(POINT_PATTERN)
    lon = F.when(ok, F.regexp_extract(text, POINT_PATTERN, 1).cast("double"))
    lat = F.when(ok, F.regexp_extract(text, POINT_PATTERN, 2).cast("double"))
    return lon, lat


def utc_date(c: str | Column) -> Column:
    """Calendar day of a UTC wall-clock timestamp."""
    return F.to_date(_col(c))


def utc_date_text(c: str | Column) -> Column:
    """Calendar day as ``dd-MM-yyyy`` text."""
    return F.date_format(_col(c), "dd-MM-yyyy")


def local_time(c: str | Column, zone: str | Column) -> Column:
    """Wall-clock time in ``zone`` of a UTC wall-clock timestamp, summer time included.

    Without a zone, or with a name that is none, the time stays in UTC.
    """
    # A text with a zone that doesn't exist is no timestamp.
    valid = F.try_to_timestamp(F.concat(F.lit("2000-01-01 00:00:00 "), _col(zone))).isNotNull()
    return F.convert_timezone(F.lit("UTC"), F.when(valid, _col(zone)).otherwise("UTC"), _col(c))


def epoch_seconds(c: str | Column) -> Column:
    """Whole epoch seconds of a UTC wall-clock timestamp (fraction truncated)."""
    return F.unix_timestamp(_col(c))


def epoch_micros(c: str | Column) -> Column:
    """Epoch microseconds of a UTC wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c))


def exact_seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds, keeping microsecond fractions."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def delay_minutes(scheduled: str | Column, actual: str | Column) -> Column:
    """Whole-second delay in minutes; NULL when either time is missing."""
    return (epoch_seconds(actual) - epoch_seconds(scheduled)) / F.lit(60.0)


def percent(part: str | Column, whole: str | Column) -> Column:
    """``part / whole * 100``; NULL when either is NULL or ``whole`` is 0."""
    return F.try_divide(_col(part), _col(whole)) * F.lit(100.0)


def round2(c: str | Column) -> Column:
    """Round to two places the way Python's ``round(x, 2)`` does.

    Python rounds the exact binary value of the double, so 2.675 gives 2.67
    and 0.375 gives 0.38. ``format_number`` with a plain pattern formats the
    exact value with half-even rounding, which yields the same digits; the
    text is then read back as a double.
    """
    return F.call_function("format_number", _col(c), F.lit("0.00")).cast("double")


def connection(from_city: str | Column, to_city: str | Column) -> Column:
    """Directed city-pair label ``from-to``; NULL when either side is NULL."""
    return F.concat(_col(from_city), F.lit("-"), _col(to_city))


def positive_or_null(c: str | Column) -> Column:
    """The value when it is above zero, else NULL (a count that found nothing)."""
    c = _col(c)
    return F.when(c > 0, c)
