"""Upkeep of stored readings: silent and failing sensors, current values, readings stored twice, and how forecasts turned out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.families import Family
from telemetra.functions.numbers import decimal_number, is_finite


def device_silence(readings: dict[Family, DataFrame]) -> DataFrame:
    """Per family and device: readings, first and last time, and the longest time between two of them.

    Readings of one second are counted together first, and days are then looked at apart: a day's first and
    last time and its longest gap are enough to join it to the next one.  So no task sorts more than a
    day of seconds, however busy a device is.
    """
    keys = ["family", "device"]
    rows = [df.where(F.col("time").isNotNull()).select(F.lit(f.code).alias("family"), F.col(f.identity).alias("device"), "time")
            for f, df in readings.items()]
    times = reduce(DataFrame.unionAll, rows).groupBy(*keys, "time").agg(F.count("*").alias("n"))

    def gap(start: str, end: str) -> F.Column:
        """A silence that compares as longer, then as earlier."""
        micros = F.unix_micros(end) - F.unix_micros(start)
        return F.when(F.col(start).isNotNull(), F.struct(micros.alias("micros"), (-F.unix_micros(start)).alias("order"), F.col(start).alias("start")))

    day = Window.partitionBy(*keys, "day").orderBy("time")
    within = times.withColumn("day", F.to_date("time")).withColumn("before", F.lag("time").over(day))
    twice = F.when(F.col("n") > 1, F.struct(F.lit(0).cast("long").alias("micros"), (-F.unix_micros("time")).alias("order"), F.col("time").alias("start")))
    days = within.groupBy(*keys, "day").agg(F.sum("n").alias("n"), F.min("time").alias("first"), F.max("time").alias("last"),
                                            F.max(F.greatest(gap("before", "time"), twice)).alias("longest"))
    days = days.withColumn("previous", F.lag("last").over(Window.partitionBy(*keys).orderBy("day")))
    found = days.groupBy(*keys).agg(F.sum("n").alias("readings"), F.min("first").alias("first_time"), F.max("last").alias("last_time"),
                                    F.max(F.greatest("longest", gap("previous", "first"))).alias("gap"))
    return found.select(*keys, "readings", "first_time", "last_time", (F.col("gap.micros") / 1_000_000).alias("gap_seconds"),
                        F.col("gap.start").alias("gap_start"))


def current_values(readings: dict[Family, DataFrame]) -> DataFrame:
    """The newest value of each series of every device, by time, then id; one aggregation without a sort."""
    parts = []
    for f, df in readings.items():
        values = F.explode(F.array(*[F.struct(F.lit(s).alias("series"), decimal_number(F.col(c)).alias("value")) for s, c in f.series]))
        parts.append(df.where(F.col("time").isNotNull()).select(F.col(f.identity).alias("device"), "id", "time", "Address", "Location", values.alias("v")))
    rows = reduce(DataFrame.unionAll, parts).where("v.value is not null")
    newest = F.max(F.struct(F.unix_seconds("time").alias("seconds"), "id", "time", "v.value", "Address", "Location"))
    return rows.groupBy("v.series", "device").agg(newest.alias("newest")).select(
        "series", "device", *[f"newest.{c}" for c in ("id", "time", "value", "Address", "Location")])


def status_episodes(readings: dict[Family, DataFrame]) -> DataFrame:
    """Unbroken runs of abnormal statuses per source and device, with the normal reading that ended each.

    The readings of a run are those with the same next normal one.  It is looked for within the day first; days
    without one are then settled from a table of days.  So no task sorts more than a day of a device.
    """
    parts = []
    for f, df in readings.items():
        names = {s: f"{c}_status" for s, c in f.series} if "status" not in f.columns else {f.code: "status"}
        each = F.explode(F.array(*[F.struct(F.lit(s).alias("source"), F.col(c).alias("status")) for s, c in names.items()]))
        parts.append(df.where(F.col("time").isNotNull()).select(F.col(f.identity).alias("device"), F.struct("time", "id").alias("at"), each.alias("s")))
    status = F.lower(F.regexp_replace("s.status", r"(?U)^\s+|\s+$", ""))
    rows = reduce(DataFrame.unionAll, parts).select("s.source", "device", F.to_date("at.time").alias("day"), "at", status.alias("status"))
    rows = rows.where(~F.col("status").isin("", "null")).withColumn("normal", F.when(F.col("status") == "normal", F.col("at")))
    keys = ["source", "device"]
    later = Window.partitionBy(*keys, "day").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = rows.withColumn("next", F.last("normal", ignorenulls=True).over(later)).groupBy(*keys, "day", "next").agg(
        F.min("normal").alias("normal"), F.min(F.when(F.col("normal").isNull(), F.col("at"))).alias("first"),
        F.max(F.when(F.col("normal").isNull(), F.col("at"))).alias("last"), F.count_if(F.col("normal").isNull()).alias("readings"))
    # The first normal reading of the days after this one, for the run that is open at the end of the day.
    days = runs.groupBy(*keys, "day").agg(F.min("normal").alias("normal"))
    after = Window.partitionBy(*keys).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("source").alias("_s"), F.col("device").alias("_d"), F.col("day").alias("_day"), F.last("normal", ignorenulls=True).over(after).alias("later"))
    runs = runs.where("readings > 0").join(days, F.expr("source = _s and device <=> _d and day = _day"))
    whole = runs.groupBy(*keys, F.coalesce("next", "later").alias("end")).agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("readings").alias("readings"))
    return whole.select(*keys, F.col("first.id").alias("first_id"), F.col("first.time").alias("started"), F.col("last.time").alias("last_time"),
                        "readings", F.col("end.time").alias("ended"))


def unique_rows(readings: DataFrame) -> DataFrame:
    """One row per reading, with all its columns and `copies`: how often it is stored.

    Rows are the same reading when everything but `id` and `created_at` is equal, nulls included; the one with
    the smallest id stays.
    """
    content = [c for c in readings.columns if c not in ("id", "created_at")]
    kept = readings.groupBy(*content).agg(F.min(F.struct("id", "created_at")).alias("_kept"), F.count("*").alias("copies"))
    return kept.select(*[F.col(f"_kept.{c}").alias(c) if c not in content else F.col(c) for c in readings.columns], "copies")


def forecast_errors(forecasts: DataFrame, clean: DataFrame) -> DataFrame:
    """Per series, model and hours ahead (`step`): how far forecasts were off the mean of the readings of their hour.

    `clean` holds the series without outliers.  Forecasts whose hour has no reading yet count as unchecked.
    """
    hour = F.floor(F.col("timestamp_num") / 3600)
    actual = clean.groupBy("series", hour.alias("hour")).agg(F.avg("label").alias("actual"))
    step = F.row_number().over(Window.partitionBy("run_id", "series").orderBy("forecast_time"))
    made = forecasts.select("series", "model", "prediction", step.cast("int").alias("step"),
                            F.floor(F.unix_seconds("forecast_time") / 3600).alias("hour"))
    error = F.when(is_finite(F.col("prediction")), F.col("prediction") - F.col("actual"))
    return made.join(actual, ["series", "hour"], "left").withColumn("error", error).groupBy("series", "model", "step").agg(
        F.count("*").alias("forecasts"), F.count("error").alias("checked"), F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"), F.avg("error").alias("bias"))
