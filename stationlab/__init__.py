"""Spark jobs for fixed-width weather-station observation archives.

The package decodes positional text records into a typed observation table,
moves that table between file formats and databases, and answers climate
questions (visibility, temperature statistics, data-quality profiles) with
Spark's own DataFrame and SQL operators.

Layout:

- ``layout``      the positional record layout and the table schemas
- ``functions``   column expressions shared by every job
- ``operators``   DataFrame-to-DataFrame building blocks
- ``sources``     readers and writers for text, CSV, JSON, Parquet and JDBC
- ``plans``       end-to-end jobs over a folder of tables
- ``streaming``   Structured Streaming versions of the ingest and the aggregates

``python -m stationlab --help`` lists the jobs that run from the command line.
"""

from stationlab.layout import (
    DECLARED_SCHEMA,
    MISSING_CODES,
    OBSERVATION_COLUMNS,
    OBSERVATION_LAYOUT,
    OBSERVATION_SCHEMA,
    FieldSpec,
)

__all__ = [
    "DECLARED_SCHEMA",
    "MISSING_CODES",
    "OBSERVATION_COLUMNS",
    "OBSERVATION_LAYOUT",
    "OBSERVATION_SCHEMA",
    "FieldSpec",
]
