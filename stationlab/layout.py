"""The positional layout of an observation record and the schemas derived from it.

A layout is plain data: one ``FieldSpec`` per output column.  The decoder
builds one Spark projection from it, so the same code serves every decade of
the archive and any other fixed-width feed whose layout is supplied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

KINDS = ("string", "date", "int", "float", "double")


@dataclass(frozen=True)
class FieldSpec:
    """One output column of a fixed-width record.

    ``start`` is the 1-based first character and ``width`` the number of
    characters.  ``kind`` is the output type.  ``divisor`` places an implied
    decimal point (the integer read is divided by it).  ``missing`` is the
    decoded value that the feed uses to mean "not measured".
    """

    name: str
    start: int
    width: int
    kind: str
    divisor: int | None = None
    missing: float | None = None

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unknown kind {self.kind!r} for field {self.name!r}")
        if self.start < 1 or self.width < 1:
            raise ValueError(f"field {self.name!r} needs a positive start and width")


# The observation record: name, 1-based start, width, output kind, implied
# divisor and missing-value code, in output column order.  Characters outside
# these fields are filler; everything after position 105 is ignored.
OBSERVATION_LAYOUT: tuple[FieldSpec, ...] = (
    FieldSpec("WeatherStation", 5, 6, "string"),
    FieldSpec("WBAN", 11, 5, "string"),
    FieldSpec("ObservationDate", 16, 8, "date"),
    FieldSpec("ObservationHour", 24, 4, "int"),
    FieldSpec("Latitude", 29, 6, "double", 1000, 99.999),
    FieldSpec("Longitude", 35, 7, "double", 1000, 999.999),
    FieldSpec("Elevation", 47, 5, "int", None, 9999),
    FieldSpec("WindDirection", 61, 3, "int", None, 999),
    FieldSpec("WDQualityCode", 64, 1, "int"),
    FieldSpec("SkyCeilingHeight", 71, 5, "int", None, 99999),
    FieldSpec("SCQualityCode", 76, 1, "int"),
    FieldSpec("VisibilityDistance", 79, 6, "int", None, 999999),
    FieldSpec("VDQualityCode", 86, 1, "int"),
    FieldSpec("AirTemperature", 88, 5, "double", 10, 999.9),
    FieldSpec("ATQualityCode", 93, 1, "int"),
    FieldSpec("DewPoint", 94, 5, "float", None, 9999),
    FieldSpec("DPQualityCode", 99, 1, "int"),
    FieldSpec("AtmosphericPressure", 100, 5, "double", 10, 9999.9),
    FieldSpec("APQualityCode", 105, 1, "int"),
)

RECORD_LENGTH = 105

# The six quality-code columns, one per measured field.
QUALITY_CODE_COLUMNS: tuple[str, ...] = (
    "WDQualityCode",
    "SCQualityCode",
    "VDQualityCode",
    "ATQualityCode",
    "DPQualityCode",
    "APQualityCode",
)

# Numeric fields whose text must be a signed integer for a line to be well formed.
CHECKED_NUMERIC_FIELDS: tuple[str, ...] = (
    "ObservationHour",
    "Latitude",
    "Longitude",
    "Elevation",
    "WindDirection",
    "SkyCeilingHeight",
    "VisibilityDistance",
    "AirTemperature",
    "DewPoint",
    "AtmosphericPressure",
)

# Columns the decoder reads from a date field.
DATE_FORMAT = "yyyyMMdd"

# Air temperatures outside this open interval are codes, not measurements.
TEMPERATURE_LOW = -999.0
TEMPERATURE_HIGH = 999.0

_SPARK_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "int": T.IntegerType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
}


def spark_type(kind: str) -> T.DataType:
    return _SPARK_TYPES[kind]


def schema_of(layout: tuple[FieldSpec, ...]) -> T.StructType:
    """The nullable Spark schema a layout decodes into."""
    return T.StructType([T.StructField(f.name, spark_type(f.kind), True) for f in layout])


OBSERVATION_SCHEMA: T.StructType = schema_of(OBSERVATION_LAYOUT)
OBSERVATION_COLUMNS: tuple[str, ...] = tuple(f.name for f in OBSERVATION_LAYOUT)

# Columns stored as 32-bit floats in the declared (CSV) schema of the table.
DECLARED_FLOAT_COLUMNS = ("Latitude", "Longitude", "AirTemperature", "ATQualityCode", "AtmosphericPressure")

DECLARED_SCHEMA: T.StructType = T.StructType(
    [
        T.StructField(f.name, T.FloatType() if f.name in DECLARED_FLOAT_COLUMNS else spark_type(f.kind), True)
        for f in OBSERVATION_LAYOUT
    ]
)

# Missing-value code of every measure that has one.
MISSING_CODES: dict[str, float] = {f.name: f.missing for f in OBSERVATION_LAYOUT if f.missing is not None}
