"""Column expressions shared by the jobs.  All are Spark built-ins, so they
stay inside whole-stage code generation."""

from stationlab.functions.fields import (
    day_number,
    field_text,
    hour_of_day,
    is_blank,
    is_signed_integer,
    is_usable,
    parse_date,
    parse_field,
    parse_signed,
    valid_temperature,
    year_of,
)

__all__ = [
    "day_number",
    "field_text",
    "hour_of_day",
    "is_blank",
    "is_signed_integer",
    "is_usable",
    "parse_date",
    "parse_field",
    "parse_signed",
    "valid_temperature",
    "year_of",
]
