"""Streams that keep result tables up to date: hourly history and alerts.

Each micro-batch writes one folder of each table and replaces it when it runs again, so a stop at any point
neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.families import FAMILIES
from telemetra.functions.numbers import decimal_number
from telemetra.operators import messages as M
from telemetra.operators.series import series_stats
from telemetra.sources.tables import delete_path, matching_paths, path_exists

HISTORY_KEYS = ["series", "device", "hour"]
#: After so many micro-batches the history's parts are merged into one.
MERGE_EVERY = 50


def run_table_stream(messages: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Give every micro-batch of the available messages to `handle`, from where the checkpoint stands."""
    def each(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            handle(batch, int(batch_id))

    query = messages.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def arriving_values(messages: DataFrame, absent_time: Column | None = None) -> DataFrame:
    """The series values of the accepted readings: the message's position, `series`, `device`, `time` and `value`.

    `absent_time` (epoch seconds) is the time of messages that carry none.
    """
    carry = tuple(c for c in messages.columns if c not in (*M.POSITION, "value"))
    staged = M.stage_messages(messages, carry=carry)
    if absent_time is not None:
        staged = staged.withColumn("_now", absent_time)
    pairs = []
    for fam in FAMILIES:
        text, stored = M.family_text(fam), F.col(f"{fam.code}_claim") & M.family_reason(fam).isNull()
        pairs += [F.when(stored, F.struct(F.lit(s).alias("series"), text[fam.identity].alias("device"), text["time"].alias("time"),
                                          text[c].alias("text"))) for s, c in fam.series]
    values = staged.select(*M.POSITION, F.explode(F.array_compact(F.array(*pairs))).alias("v")).select(*M.POSITION, "v.*")
    return values.withColumn("value", decimal_number(F.col("text"))).where("value is not null").drop("text")


# ---- hourly history -------------------------------------------------------------------------

def hourly_parts(values: DataFrame) -> DataFrame:
    """Count, sum, minimum and maximum per series, device and clock hour: parts that can be merged in any order."""
    return values.where("time is not null").groupBy("series", "device", F.date_trunc("hour", "time").alias("hour")).agg(
        F.count("*").alias("rows"), F.sum("value").alias("total"), F.min("value").alias("min"), F.max("value").alias("max"))


def merge_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*HISTORY_KEYS).agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"),
                                            F.min("min").alias("min"), F.max("max").alias("max"))


class HourlyHistory:
    """A stored history: the newest merged table, and one part for each micro-batch after it.

    A late message adds to its own hour through the part of the micro-batch that brought it, so old hours are
    neither looked up nor rewritten while messages arrive.  Merging keeps what is read near one row per key.
    """

    def __init__(self, root: str):
        self.root = root
        self._own: list[str] = []  # folders written by this object, which merging makes superfluous

    def _merged_upto(self, before: int | None = None) -> int:
        done = [int(p.split("/")[-2].split("=")[1]) for p in matching_paths(f"{self.root}/merged/upto=*/_SUCCESS")]
        return max((n for n in done if before is None or n < before), default=-1)

    def _live(self, upto: int, before: int | None = None) -> list[str]:
        """The merged table that ends at micro-batch `upto` and the complete parts after it, below `before`."""
        parts = {int(p.split("/")[-2].split("=")[1]): p.rsplit("/", 1)[0] for p in matching_paths(f"{self.root}/parts/batch=*/_SUCCESS")}
        merged = [f"{self.root}/merged/upto={upto}"] if upto >= 0 else []
        return merged + [p for n, p in sorted(parts.items()) if n > upto and (before is None or n < before)]

    def add(self, values: DataFrame, batch_id: int) -> None:
        """Store the part of one micro-batch; now and then merge the earlier ones first."""
        upto = self._merged_upto(batch_id)
        old = self._live(upto, batch_id)
        if len(old) > MERGE_EVERY:
            path = f"{self.root}/merged/upto={batch_id - 1}"
            merge_parts(values.sparkSession.read.parquet(*old)).write.mode("overwrite").parquet(path)
            for p in set(old) & set(self._own):
                delete_path(p)  # written by this very object
            self._own = [path]
        part = f"{self.root}/parts/batch={batch_id}"
        hourly_parts(values).write.mode("overwrite").parquet(part)
        self._own.append(part)

    def read(self, spark) -> DataFrame:
        """One row per series, device and hour: `rows`, `mean`, `min` and `max`."""
        paths = self._live(self._merged_upto())
        parts = spark.read.parquet(*paths) if paths else spark.createDataFrame(
            [], "series string, device string, hour timestamp, rows long, total double, min double, max double")
        return merge_parts(parts).select(*HISTORY_KEYS, "rows", (F.col("total") / F.col("rows")).alias("mean"), "min", "max")


def run_hourly_history(messages: DataFrame, store: str) -> DataFrame:
    """Bring the history in `store` up to date with a stream of messages; returns the whole history.

    Messages without a time count in the hour in which they were published.
    """
    history = HourlyHistory(f"{store}/hourly_history")
    published = F.floor(F.unix_micros("publish_time") / 1_000_000 + 0.5)
    run_table_stream(messages, f"{store}/_hourly_checkpoint",
                     lambda batch, n: history.add(arriving_values(batch, published), n))
    return history.read(messages.sparkSession)


# ---- alerts ---------------------------------------------------------------------------------

def alert_bounds(series: DataFrame, k: float = 3.0) -> DataFrame:
    """Per series the lowest and highest value that is no alert: mean ± k sample deviations of its stored history."""
    stats = series_stats(series).where("sd > 0")
    return stats.select("series", (F.col("mean") - k * F.col("sd")).alias("low"), (F.col("mean") + k * F.col("sd")).alias("high"))


def alerts(values: DataFrame, bounds: DataFrame) -> DataFrame:
    """The values outside the bounds of their series."""
    joined = values.join(F.broadcast(bounds), "series")  # one row for each of the eight series
    return joined.where("value < low or value > high").select(*M.POSITION, "series", "device", "value", "low", "high")


def run_reading_alerts(messages: DataFrame, series: DataFrame, store: str) -> DataFrame:
    """Write an alert for every arriving value outside its series' usual range; returns all alerts in `store`.

    The range is that of the stored `series` when the stream first starts.  It is kept with the alerts, so a
    restart judges by the same one, whatever has been stored since.
    """
    spark, root = messages.sparkSession, f"{store}/reading_alerts"
    if not path_exists(f"{root}/bounds/_SUCCESS"):
        alert_bounds(series).write.mode("overwrite").parquet(f"{root}/bounds")
    bounds = spark.read.parquet(f"{root}/bounds")
    run_table_stream(messages, f"{store}/_alerts_checkpoint",
                     lambda batch, n: alerts(arriving_values(batch), bounds).write.mode("overwrite").parquet(f"{root}/alerts/batch={n}"))
    if not path_exists(f"{root}/alerts/batch=*"):
        return alerts(arriving_values(spark.createDataFrame([], "topic_partition int, msg_offset long, value binary")), bounds)
    return spark.read.parquet(f"{root}/alerts").drop("batch")
