"""Jobs over the raw archive lines themselves (before or beside decoding)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions.fields import field_text, is_blank, parse_date
from stationlab.layout import OBSERVATION_LAYOUT, RECORD_LENGTH, FieldSpec
from stationlab.operators.decode import malformed_reason

# Lines per block in the late-line scan: one file is cut into blocks of
# this many consecutive line numbers, so no task ever holds a whole file.
LATE_LINE_BLOCK = 50_000


def archive_file_profile(lines: DataFrame, record_length: int = RECORD_LENGTH) -> DataFrame:
    """Per source file: lines, blank lines, short lines, distinct non-blank texts, longest line, line-number span.

    The distinct count is planned by Spark as a partial aggregate on (file,
    text) followed by a count per file, so even an archive held in one file
    spreads its distinct texts over every task.
    """
    blank = is_blank("line")
    text = F.col("line")
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(blank, F.lit(1))).alias("n_blank"),
        F.count(F.when(~blank & (F.length(text) < record_length), F.lit(1))).alias("n_short"),
        F.count_distinct(F.when(~blank, text)).alias("n_distinct"),
        F.max(F.length(text)).alias("max_chars"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )


def _date_spec(layout: Sequence[FieldSpec]) -> FieldSpec:
    return next(spec for spec in layout if spec.kind == "date")


def late_lines(
    lines: DataFrame,
    layout: Sequence[FieldSpec] = OBSERVATION_LAYOUT,
    block: int = LATE_LINE_BLOCK,
    stage_path: str | None = None,
) -> DataFrame:
    """Lines whose date is earlier than the latest date on a line above them in the same file.

    A running maximum over a file would need the whole file in one task.
    Instead each file is cut into blocks of ``block`` line numbers:

    1. the latest date of every block (a hash aggregate);
    2. the latest date of all earlier blocks (a window over one row per block);
    3. the latest date of earlier lines inside the block (a window over one block);

    and the latest date before a line is the larger of 2 and 3.  No window
    partition holds more than ``block`` lines, however large the file, and
    the blocks of a file spread over all tasks.

    Steps 1 and 3 both read the dated lines.  With ``stage_path`` those
    narrow (file, line number, date, block) rows are written there once as
    Parquet, so the wide text is scanned once instead of twice.
    """
    spec = _date_spec(layout)
    date = parse_date(field_text("line", spec.start, spec.width))
    dated = (
        lines.where(~is_blank("line"))
        .select("source_file", "line_no", date.alias("ObservationDate"))
        .where(F.col("ObservationDate").isNotNull())
        .withColumn("block", F.floor(F.col("line_no") / F.lit(block)))
    )
    if stage_path is not None:
        dated.write.parquet(stage_path)
        dated = lines.sparkSession.read.parquet(stage_path)
    earlier_lines = (
        Window.partitionBy("source_file", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    )
    in_block = dated.withColumn("before_line", F.max("ObservationDate").over(earlier_lines))
    per_block = in_block.groupBy("source_file", "block").agg(F.max("ObservationDate").alias("block_latest"))
    earlier_blocks = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before_block = per_block.select(
        "source_file", "block", F.max("block_latest").over(earlier_blocks).alias("before_block")
    )
    joined = in_block.join(before_block, ["source_file", "block"])
    latest = F.greatest("before_block", "before_line")
    late = joined.withColumn("latest_before", latest).where(F.col("latest_before") > F.col("ObservationDate"))
    return late.select(
        "source_file",
        "line_no",
        "ObservationDate",
        "latest_before",
        F.datediff("latest_before", "ObservationDate").alias("days_late"),
    )


def quarantine(lines: DataFrame, layout: Sequence[FieldSpec] = OBSERVATION_LAYOUT) -> DataFrame:
    """Malformed non-blank lines with the first reason: 'short', 'bad_date' or 'bad_number'."""
    reason = malformed_reason("line", layout)
    return (
        lines.where(~is_blank("line"))
        .select("source_file", "line_no", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
