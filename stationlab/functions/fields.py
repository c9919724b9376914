"""Expressions that slice, parse and screen observation fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlab.layout import DATE_FORMAT, TEMPERATURE_HIGH, TEMPERATURE_LOW, FieldSpec

# A numeric field, once its spaces are trimmed: an optional sign and digits.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# A date field: exactly eight digits, yyyyMMdd.
EIGHT_DIGITS = r"^[0-9]{8}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(line: str | Column) -> Column:
    """True for an empty line or one made only of spaces."""
    return F.rtrim(_col(line)) == F.lit("")


def field_text(line: str | Column, start: int, width: int) -> Column:
    """Characters ``start`` (1-based) to ``start + width - 1``; shorter or empty past the end."""
    return F.substring(_col(line), start, width)


def is_signed_integer(text: Column) -> Column:
    """True when ``text``, trimmed of spaces, is an optionally signed run of digits."""
    return F.trim(text).rlike(SIGNED_DIGITS)


def parse_signed(text: Column, spark_type: str = "int") -> Column:
    """Signed integer text to a number; anything else (letters, blanks, a lone sign) gives NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(SIGNED_DIGITS), trimmed.try_cast(spark_type))


def parse_date(text: Column) -> Column:
    """Eight digits forming a real calendar date, else NULL (``19590230`` is NULL)."""
    return F.when(text.rlike(EIGHT_DIGITS), F.try_to_date(text, DATE_FORMAT))


def parse_digit(text: Column) -> Column:
    """A one-character field: its digit value, else NULL (a letter, a sign, a blank or nothing).

    A character-range test and a code-point subtraction; no pattern match,
    no cast.  Quality codes are read this way.
    """
    return F.when((text >= F.lit("0")) & (text <= F.lit("9")), (F.ascii(text) - F.lit(48)).cast("int"))


def parse_field(line: str | Column, spec: FieldSpec) -> Column:
    """The typed value of one layout field of a line."""
    text = field_text(line, spec.start, spec.width)
    if spec.kind == "string":
        return text
    if spec.kind == "date":
        return parse_date(text)
    if spec.kind == "int" and spec.width == 1 and spec.divisor is None:
        return parse_digit(text)
    if spec.kind == "int":
        value = parse_signed(text, "int")
        return value if spec.divisor is None else (value / F.lit(spec.divisor)).cast("int")
    number = parse_signed(text, "bigint").cast("double")
    if spec.divisor is not None:
        # Divide, do not multiply by the reciprocal: 9999 / 10 is exactly 999.9.
        number = number / F.lit(spec.divisor)
    return number.cast("float") if spec.kind == "float" else number


def valid_temperature(c: str | Column = "AirTemperature") -> Column:
    """A real air temperature: non-NULL and strictly between the two codes -999 and 999."""
    col = _col(c)
    return (col > F.lit(TEMPERATURE_LOW)) & (col < F.lit(TEMPERATURE_HIGH))


def is_usable(c: str | Column, missing: float) -> Column:
    """Non-NULL and not the missing-value code."""
    col = _col(c)
    return col.isNotNull() & (col != F.lit(missing))


def year_of(c: str | Column = "ObservationDate") -> Column:
    return F.year(_col(c))


def hour_of_day(c: str | Column = "ObservationHour") -> Column:
    """HHMM to the clock hour 0-23 (rounded down)."""
    return F.floor(_col(c) / F.lit(100)).cast("int")


def day_number(c: str | Column = "ObservationDate") -> Column:
    """Days since 1970-01-01, for range frames and gap arithmetic over dates."""
    return F.unix_date(_col(c))
