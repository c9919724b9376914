"""Readers and writers: archive text, CSV, JSON, Parquet and JDBC tables."""

from stationlab.sources.files import (
    convert,
    read_records,
    read_table,
    write_table,
)
from stationlab.sources.jdbc import read_jdbc, write_jdbc
from stationlab.sources.tables import load_table

__all__ = [
    "convert",
    "load_table",
    "read_jdbc",
    "read_records",
    "read_table",
    "write_jdbc",
    "write_table",
]
