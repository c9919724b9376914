"""Streaming aggregates over observation files that keep arriving.

Running aggregates hold their state in the current result: each micro-batch is
aggregated once and merged into it.  Two folders hold that result in turn: a
batch reads the folder of the batch before it and replaces the other one.  A
batch replayed after a failure finds the same input again, so nothing is counted
twice, and the number of files stays the same however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlab.functions.fields import is_usable, valid_temperature, year_of
from stationlab.layout import MISSING_CODES, OBSERVATION_SCHEMA
from stationlab.operators.filters import in_month, low_visibility
from stationlab.operators.visibility import low_visibility_counts
from stationlab.sources.files import path_exists


def _observation_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(OBSERVATION_SCHEMA).format("parquet")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def _result_folder(dest: str, batch_id: int) -> str:
    return f"{dest.rstrip('/')}/current-{batch_id % 2}"


def _merge_into(dest: str, aggregate: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame]):
    """A batch function that merges the groups of new rows into the current result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, before = batch.sparkSession, _result_folder(dest, batch_id - 1)
        result = aggregate(batch)
        if batch_id > 0 and path_exists(spark, before):
            result = merge(spark.read.parquet(before).drop("batch_id").unionByName(result))
        result.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(_result_folder(dest, batch_id))

    return write


def _claim(spark: SparkSession, dest: str, checkpoint: str) -> None:
    """Tie a result folder to its checkpoint; batch numbers of another one would not fit it."""
    owner = f"{dest.rstrip('/')}/owner"
    if path_exists(spark, owner):
        if spark.read.text(owner).first()[0] != checkpoint:
            raise ValueError(f"{dest} holds the result of a stream with another checkpoint")
    elif path_exists(spark, _result_folder(dest, 0)):
        raise ValueError(f"{dest} holds a result of unknown origin")
    else:
        spark.createDataFrame([(checkpoint,)], "value string").coalesce(1).write.text(owner)


def _start(
    rows: DataFrame,
    dest: str,
    checkpoint: str,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    available_now: bool,
    interval: str | None,
) -> StreamingQuery:
    _claim(rows.sparkSession, dest, checkpoint)
    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(_merge_into(dest, aggregate, merge))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
    return writer.start()


def latest_rows(spark: SparkSession, dest: str) -> DataFrame:
    """The current result: the rows of the latest complete batch."""
    held = [p for p in (_result_folder(dest, i) for i in (0, 1)) if path_exists(spark, p)]
    both = spark.read.parquet(*held)
    latest = both.agg(F.max("batch_id")).first()[0]
    return both.where(F.col("batch_id") == F.lit(latest)).drop("batch_id")


def start_low_visibility_counts(
    spark: SparkSession,
    source_dir: str,
    dest: str,
    checkpoint: str,
    below: int = 200,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep low-visibility counts per station, distance and year current as files arrive.

    The same operator as the batch job runs on each batch; late rows simply
    add to their group's count.
    """
    rows = _observation_stream(spark, source_dir, max_files_per_trigger)
    rows = low_visibility(rows, below).select("WeatherStation", "VisibilityDistance", "ObservationDate")

    def merge(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*LOW_VISIBILITY_KEYS).agg(F.sum("count").alias("count"))

    return _start(rows, dest, checkpoint, lambda batch: low_visibility_counts(batch, below), merge, available_now, interval)


LOW_VISIBILITY_KEYS = ("WeatherStation", "VisibilityDistance", "Year")


def start_month_summary(
    spark: SparkSession,
    source_dir: str,
    dest: str,
    checkpoint: str,
    month: int = 2,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep, per year, the number of ``month`` rows for every valid temperature value (and for none).

    The result holds one count per year and distinct temperature value.
    Temperatures are tenths of a degree, so it has a fixed upper
    size however long the stream runs, and it is enough to recover the
    count, mean, exact median and deviation (``month_summary_from_counts``).
    """
    rows = in_month(_observation_stream(spark, source_dir, max_files_per_trigger), month)
    keyed = rows.select(year_of().alias("Year"), F.when(valid_temperature(), F.col("AirTemperature")).alias("temp"))

    def count(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*MONTH_COUNT_KEYS).agg(F.count(F.lit(1)).alias("n"))

    def merge(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*MONTH_COUNT_KEYS).agg(F.sum("n").alias("n"))

    return _start(keyed, dest, checkpoint, count, merge, available_now, interval)


MONTH_COUNT_KEYS = ("Year", "temp")


def month_summary_from_counts(counts: DataFrame) -> DataFrame:
    """Count, mean, exact median and sample deviation per year from (Year, temp, n) value counts.

    The median is the smallest value whose cumulative count reaches
    ceil(n/2); the window runs over one row per distinct value of a year.
    """
    t, n, year = F.col("temp"), F.col("n"), Window.partitionBy("Year")
    # Measured from the year's lowest value, equal temperatures have a deviation of exactly 0.
    n_valid = F.sum(F.when(t.isNotNull(), n)).over(year)
    mean = F.min(t).over(year) + F.sum((t - F.col("low")) * n).over(year) / n_valid
    stats = (
        counts.withColumn("low", F.min(t).over(year))
        .withColumn("mean", mean)
        .groupBy("Year")
        .agg(
            F.sum(n).alias("cnt"),
            F.sum(F.when(t.isNotNull(), n)).alias("n_valid"),
            F.first("mean").alias("mean"),
            F.sum(n * (t - F.col("mean")) * (t - F.col("mean"))).alias("squares"),
        )
    )
    valid = counts.where(t.isNotNull())
    w = Window.partitionBy("Year").orderBy("temp").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = valid.withColumn("cum", F.sum("n").over(w)).withColumn("total", F.sum("n").over(Window.partitionBy("Year")))
    medians = cumulative.where(F.col("cum") >= F.ceil(F.col("total") / 2)).groupBy("Year").agg(
        F.min("temp").alias("MedianAirTemp")
    )
    summary = stats.select(
        "Year",
        F.col("cnt").cast("bigint").alias("cnt"),
        F.col("mean").alias("AvgTemp"),
        F.when(F.col("n_valid") > 1, F.sqrt(F.col("squares") / (F.col("n_valid") - 1))).alias("sd"),
    )
    return summary.join(medians, "Year", "left").select("Year", "cnt", "AvgTemp", "MedianAirTemp", "sd")


LATEST_KEYS = ("WeatherStation", "WBAN")


def start_latest_conditions(
    spark: SparkSession,
    source_dir: str,
    dest: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each site's latest time, temperature and visibility current as files arrive.

    The state of a site is the greatest (date, hour, value) seen for each
    measure.  A maximum does not depend on the order of rows and repeats don't
    change it, so late rows fill in only where nothing newer is known.  Values
    are held negated, so that of several at the latest time the lowest wins.
    """
    rows = _observation_stream(spark, source_dir, max_files_per_trigger)
    rows = rows.where(F.col("ObservationDate").isNotNull() & F.col("ObservationHour").isNotNull())
    visibility = F.when(is_usable("VisibilityDistance", MISSING_CODES["VisibilityDistance"]), F.col("VisibilityDistance"))
    seen = rows.select(
        *LATEST_KEYS,
        F.col("ObservationDate").alias("date"),
        F.col("ObservationHour").alias("hour"),
        F.when(valid_temperature(), -F.col("AirTemperature")).alias("temperature"),
        (-visibility).alias("visibility"),
    )

    def greatest(states: DataFrame) -> DataFrame:
        return states.groupBy(*LATEST_KEYS).agg(*[F.max(name).alias(name) for name in ("latest", *LATEST_MEASURES)])

    def newest(batch: DataFrame) -> DataFrame:
        time = (F.col("date"), F.col("hour"))
        states = [F.when(F.col(m).isNotNull(), F.struct(*time, F.col(m).alias("less"))).alias(m) for m in LATEST_MEASURES]
        return greatest(rows_at_latest_times(batch).select(*LATEST_KEYS, F.struct(*time).alias("latest"), *states))

    return _start(seen, dest, checkpoint, newest, greatest, available_now, interval)


LATEST_MEASURES = ("temperature", "visibility")


def rows_at_latest_times(batch: DataFrame) -> DataFrame:
    """The rows at their site's latest time, or at the latest time at which a measure is known.

    Spark sorts all rows to find the greatest struct of a group, but not to find
    the greatest number.  So times are compared as numbers first, and only the few
    rows at those times are left to compare whole.  One short row per site is broadcast.
    """
    time = F.unix_date("date").cast("bigint") * F.lit(2**32) + F.col("hour")
    known = [F.max(F.when(F.col(m).isNotNull(), time)).alias(f"{m}_time") for m in LATEST_MEASURES]
    times = batch.groupBy(*LATEST_KEYS).agg(F.max(time).alias("latest_time"), *known)
    same_site = [F.col(f"row.{key}").eqNullSafe(F.col(f"site.{key}")) for key in LATEST_KEYS]
    at_latest = time.isin(F.col("latest_time"), *[F.col(f"{m}_time") for m in LATEST_MEASURES])
    joined = batch.alias("row").join(F.broadcast(times.alias("site")), same_site)
    return joined.where(at_latest).select("row.*")


def latest_conditions(state: DataFrame) -> DataFrame:
    """The state kept by ``start_latest_conditions`` as one plain row per site."""
    return state.select(
        *LATEST_KEYS,
        F.col("latest.date").alias("last_date"),
        F.col("latest.hour").alias("last_hour"),
        (0 - F.col("temperature.less")).alias("AirTemperature"),
        F.col("temperature.date").alias("temperature_date"),
        F.col("temperature.hour").alias("temperature_hour"),
        (-F.col("visibility.less")).alias("VisibilityDistance"),
        F.col("visibility.date").alias("visibility_date"),
        F.col("visibility.hour").alias("visibility_hour"),
    )


# Spark's event-time watermark starts at the epoch and never moves back, so
# every event before 1970 would count as late.  The stream's clock is shifted
# forward by exactly 400 Gregorian years (the calendar repeats after that) and
# shifted back when days are emitted.
EVENT_CLOCK_SHIFT_DAYS = 146_097


def start_daily_station_stats(
    spark: SparkSession,
    source_dir: str,
    dest: str,
    checkpoint: str,
    lateness: str = "2 days",
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Final daily temperature statistics per station, each day emitted once it is closed.

    Event time is the observation's date and clock time.  The watermark
    trails the latest event time seen by ``lateness``; a day is emitted, in
    append mode, once the watermark passes its end, and rows arriving for a
    day already closed are dropped.  State holds only the open days.
    """
    obs = _observation_stream(spark, source_dir, max_files_per_trigger)
    hour = F.coalesce(F.col("ObservationHour"), F.lit(0))
    day = F.unix_date("ObservationDate").cast("bigint") + F.lit(EVENT_CLOCK_SHIFT_DAYS)
    seconds = day * 86400 + F.floor(hour / 100) * 3600 + (hour % 100) * 60
    events = obs.where(F.col("ObservationDate").isNotNull()).withColumn("event_time", F.timestamp_seconds(seconds))
    temp = F.when(valid_temperature(), F.col("AirTemperature"))
    daily = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day").alias("day"), "WeatherStation")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(temp).alias("n_obs"),
            F.min(temp).alias("min_temp"),
            F.max(temp).alias("max_temp"),
            F.avg(temp).alias("mean_temp"),
        )
        .select(
            # Days are whole UTC epoch days, independent of the session time zone.
            F.date_from_unix_date(
                (F.floor(F.unix_seconds(F.col("day.start")) / 86400) - F.lit(EVENT_CLOCK_SHIFT_DAYS)).cast("int")
            ).alias("ObservationDate"),
            "WeatherStation", "n_rows", "n_obs", "min_temp", "max_temp", "mean_temp",
        )
    )
    writer = (
        daily.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", dest)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
    return writer.start()
