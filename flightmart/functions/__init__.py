"""Column expressions shared by the operators."""

from flightmart.functions.expressions import (
    connection,
    english_label,
    epoch_seconds,
    exact_seconds_between,
    parse_point,
    percent,
    round2,
    utc_date,
    utc_date_text,
)

__all__ = [
    "connection",
    "english_label",
    "epoch_seconds",
    "exact_seconds_between",
    "parse_point",
    "percent",
    "round2",
    "utc_date",
    "utc_date_text",
]
