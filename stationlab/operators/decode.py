"""Decoding fixed-width lines into a typed table.

``decode`` is one projection generated from the layout: a substring, a
pattern check and a ``try_`` cast per field, all JVM built-ins.  Decoding
needs no shuffle, so it runs inside the scan stage, one task per input split,
and its cost grows linearly with the archive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.functions.fields import (
    field_text,
    is_blank,
    is_signed_integer,
    parse_date,
    parse_field,
)
from stationlab.layout import (
    CHECKED_NUMERIC_FIELDS,
    KINDS,
    OBSERVATION_LAYOUT,
    RECORD_LENGTH,
    FieldSpec,
)


def decode(
    records: DataFrame,
    layout: Sequence[FieldSpec] = OBSERVATION_LAYOUT,
    line_col: str = "line",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One typed row per non-blank line.

    Bad text in a field gives NULL in that field and the row stays; a line
    cut short gives empty identifiers and NULL for the fields it lacks.
    Columns named in ``keep`` (such as the source file and line number) are
    carried in front of the decoded ones.
    """
    line = F.col(line_col)
    fields = [parse_field(line, spec).alias(spec.name) for spec in layout]
    return records.where(~is_blank(line)).select(*[F.col(c) for c in keep], *fields)


def layout_from_table(layout_table: DataFrame) -> tuple[FieldSpec, ...]:
    """A layout from a table of (field_no, name, start_pos, width, kind, divisor, missing_value).

    The layout table holds one row per output column, so it is read to the
    driver to build the projection, like a schema.
    """
    rows = layout_table.orderBy("field_no").collect()
    specs = []
    for row in rows:
        kind = row["kind"]
        if kind not in KINDS:
            raise ValueError(f"layout row {row['field_no']} has unknown kind {kind!r}")
        specs.append(
            FieldSpec(
                name=row["name"],
                start=int(row["start_pos"]),
                width=int(row["width"]),
                kind=kind,
                divisor=None if row["divisor"] is None else int(row["divisor"]),
                missing=None if row["missing_value"] is None else float(row["missing_value"]),
            )
        )
    return tuple(specs)


def malformed_reason(
    line: str | Column = "line",
    layout: Sequence[FieldSpec] = OBSERVATION_LAYOUT,
    checked: Sequence[str] = CHECKED_NUMERIC_FIELDS,
    record_length: int = RECORD_LENGTH,
) -> Column:
    """Why a non-blank line is malformed ('short', 'bad_date', 'bad_number'), or NULL.

    The first failing test wins.  Quality codes, filler and trailing text
    never make a line malformed.
    """
    line = F.col(line) if isinstance(line, str) else line
    by_name = {spec.name: spec for spec in layout}
    dates = [s for s in layout if s.kind == "date"]
    numbers = [by_name[name] for name in checked if name in by_name]
    bad_date = F.lit(False)
    for spec in dates:
        bad_date = bad_date | parse_date(field_text(line, spec.start, spec.width)).isNull()
    bad_number = F.lit(False)
    for spec in numbers:
        bad_number = bad_number | ~is_signed_integer(field_text(line, spec.start, spec.width))
    return (
        F.when(F.length(line) < record_length, F.lit("short"))
        .when(bad_date, F.lit("bad_date"))
        .when(bad_number, F.lit("bad_number"))
    )


def with_reason(
    records: DataFrame,
    layout: Sequence[FieldSpec] = OBSERVATION_LAYOUT,
    line_col: str = "line",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decoded rows of every non-blank line plus a ``reason`` column (NULL when well formed)."""
    decoded = decode(records, layout, line_col, keep=[*keep, line_col])
    return decoded.withColumn("reason", malformed_reason(F.col(line_col), layout)).drop(line_col)
