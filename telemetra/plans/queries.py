"""Named queries over a folder of stored tables.

Each function takes a session and the folder holding the tables (one Parquet dataset per table,
`<name>.parquet`) and returns a DataFrame; jobs that store rows write them under the session's
shared checkpoint folder.  Parameters a job needs (`now`, `run_id`, `n`, ...) are keyword
arguments with the defaults the dashboard and jobs use.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.families import AIR, DISTANCE, FAMILIES, SOUND
from telemetra.functions.numbers import decimal_number
from telemetra.functions.times import resolve_now
from telemetra.operators import messages as M
from telemetra.operators import models as Mo
from telemetra.operators import reports as R
from telemetra.operators import series as Se
from telemetra.operators import upkeep as Up
from telemetra.session import checkpoint_dir, store_root
from telemetra.sources.messages import read_message_stream, read_messages
from telemetra.sources.tables import path_exists, read_table, table_path
from telemetra.streaming import tables as St
from telemetra.streaming.ingest import batch_counts, run_ingest_stream, stream_job


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def _readings(spark: SparkSession, root: str) -> list[DataFrame]:
    return _tables(spark, root, DISTANCE.table, AIR.table, SOUND.table)


def _staged(spark: SparkSession, root: str, now: dt.datetime | None = None, batch_id: int = 0) -> DataFrame:
    return M.stage_messages(read_messages(spark, root), resolve_now(now), batch_id)


def _job_store(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a storing job inside the shared checkpoint folder."""
    checkpoint_dir(spark)
    return store_root(spark, f"{job}-{uuid.uuid4().hex[:12]}")


# ---- messages -------------------------------------------------------------------------------

def parse_messages(spark: SparkSession, root: str) -> DataFrame:
    return M.parse_messages(read_messages(spark, root))


def route_distance(spark: SparkSession, root: str) -> DataFrame:
    return M.route(read_messages(spark, root), DISTANCE)


def route_air(spark: SparkSession, root: str) -> DataFrame:
    return M.route(read_messages(spark, root), AIR)


def route_sound(spark: SparkSession, root: str) -> DataFrame:
    return M.route(read_messages(spark, root), SOUND)


def multi_family_messages(spark: SparkSession, root: str) -> DataFrame:
    return M.multi_family(_staged(spark, root))


def unrouted_messages(spark: SparkSession, root: str) -> DataFrame:
    return M.unrouted(_staged(spark, root))


def ingest_rejects(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    return M.rejects(_staged(spark, root, now))


def ingest_counts(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    return M.ingest_counts(_staged(spark, root, now))


def distance_readings_from_messages(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    return M.readings(_staged(spark, root, now), DISTANCE)


def air_readings_from_messages(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    return M.readings(_staged(spark, root, now), AIR)


def sound_readings_from_messages(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    return M.readings(_staged(spark, root, now), SOUND)


def distance_documents(spark: SparkSession, root: str, now: dt.datetime | None = None, batch_id: int = 0) -> DataFrame:
    return M.documents(_staged(spark, root, now, batch_id), DISTANCE)


def air_documents(spark: SparkSession, root: str, now: dt.datetime | None = None, batch_id: int = 0) -> DataFrame:
    return M.documents(_staged(spark, root, now, batch_id), AIR)


def sound_documents(spark: SparkSession, root: str, now: dt.datetime | None = None, batch_id: int = 0) -> DataFrame:
    return M.documents(_staged(spark, root, now, batch_id), SOUND)


# ---- exports --------------------------------------------------------------------------------


# ---- series ---------------------------------------------------------------------------------

def build_series(spark: SparkSession, root: str) -> DataFrame:
    return Se.build_series(*_readings(spark, root))


def series_stats(spark: SparkSession, root: str) -> DataFrame:
    return Se.series_stats(Se.build_series(*_readings(spark, root)))


def remove_outliers(spark: SparkSession, root: str) -> DataFrame:
    return Se.remove_outliers(Se.build_series(*_readings(spark, root)))


def outlier_counts(spark: SparkSession, root: str) -> DataFrame:
    return Se.outlier_counts(Se.build_series(*_readings(spark, root)))


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    clean = Se.remove_outliers(Se.build_series(*_readings(spark, root)))
    return Se.split_train_test(clean).select("series", "id", "is_train")


def eligible_series(spark: SparkSession, root: str) -> DataFrame:
    return Se.eligible_series(*_readings(spark, root))


def coerce_air_numeric(spark: SparkSession, root: str) -> DataFrame:
    air = read_table(spark, root, AIR.table)
    return air.select("id", *[decimal_number(F.col(c)).alias(c) for c in AIR.metrics])


def device_series_stats(spark: SparkSession, root: str) -> DataFrame:
    series = Se.build_series(*_readings(spark, root), with_device=True)
    return series.groupBy("series", "device").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("label").alias("mean"), F.stddev_samp("label").alias("sd"),
        F.min("label").alias("min"), F.max("label").alias("max"))


def device_outlier_counts(spark: SparkSession, root: str) -> DataFrame:
    series = Se.build_series(*_readings(spark, root), with_device=True)
    return Se.outlier_counts(series, ["series", "device"])


# ---- linear model ---------------------------------------------------------------------------

def _eligible_fits(spark: SparkSession, root: str) -> DataFrame:
    summary = Se.eligible_summary(*_readings(spark, root))
    return summary.where(F.col("eligible") & (F.col("train_rows") > 0))


def fit_linear(spark: SparkSession, root: str) -> DataFrame:
    return _eligible_fits(spark, root).select("series", "slope", "intercept", "train_rows")


def _scored_linear(spark: SparkSession, root: str, with_device: bool = False) -> DataFrame:
    """Test rows of the eligible series with their line's prediction: the statistics pass, the
    fit pass (one aggregation) and a pass over the test rows joined to the broadcast fits."""
    distance, air, sound = _readings(spark, root)
    clean = Se.split_train_test(Se.remove_outliers(Se.build_series(distance, air, sound, with_device)))
    fits = _eligible_fits(spark, root).select("series", "slope", "intercept")
    return Mo.score_linear(clean.where(~F.col("is_train")), fits)


def score_linear(spark: SparkSession, root: str) -> DataFrame:
    return _scored_linear(spark, root).select("series", "id", "label", "prediction")


def linear_test_metrics(spark: SparkSession, root: str) -> DataFrame:
    return Mo.regression_metrics(_scored_linear(spark, root))


def band_thresholds(spark: SparkSession, root: str) -> DataFrame:
    return Mo.band_thresholds(_scored_linear(spark, root))


def band_thresholds_approx(spark: SparkSession, root: str) -> DataFrame:
    return Mo.band_thresholds(_scored_linear(spark, root), exact=False)


def linear_band_assignments(spark: SparkSession, root: str) -> DataFrame:
    scored = _scored_linear(spark, root)
    return Mo.assign_bands(scored, Mo.band_thresholds(scored))


def device_band_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per device, how often the line of its series puts test rows in the right band: bad sensors stand out."""
    scored = _scored_linear(spark, root, with_device=True)
    banded = Mo.assign_bands(scored, Mo.band_thresholds(scored), carry=("device",))
    counts = banded.groupBy("series", "device").agg(F.count("*").alias("total"), F.count_if(F.col("true_band") == F.col("predicted_band")).alias("correct"))
    return counts.withColumn("accuracy", 100 * F.col("correct") / F.col("total"))


def future_grid(spark: SparkSession, root: str) -> DataFrame:
    last = Se.eligible_summary(*_readings(spark, root)).where("eligible").select("series", "last")
    return Mo.grid_from_last(last).select("series", F.col("step").cast("int").alias("step"), "forecast_time")


def linear_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    """24 hourly least-squares forecasts per eligible series: two passes over the readings (the
    statistics, then one aggregation giving the fit and the last cleaned time)."""
    grid = Mo.grid_from_last(_eligible_fits(spark, root).select("series", "last", "slope", "intercept"))
    return grid.select("series", F.col("step").cast("int").alias("step"), "forecast_time",
                       Mo.line(F.col("slope"), F.col("intercept"), F.col("forecast_seconds")).alias("prediction"))


def device_linear_forecast(spark: SparkSession, root: str, min_table_rows: int = 10, min_clean_rows: int = 5) -> DataFrame:
    """Per device and series: clean within the device, fit a line on its training rows, forecast.

    Grouped by (series, device), so the work partitions by device; per-device statistics are
    joined back without a broadcast hint, since their size grows with the fleet.
    """
    distance, air, sound = _readings(spark, root)
    keys = ["series", "device"]
    series = Se.build_series(distance, air, sound, with_device=True)
    big = (Se.table_rows(distance, air, sound).where(F.col("table_rows") >= min_table_rows)
           .join(F.broadcast(Se.series_catalog(spark)), "source_table").select("series"))
    series = series.join(F.broadcast(big), "series", "inner")  # at most the eight series keys
    summary = Se.clean_summary(series, keys).where((F.col("clean_rows") >= min_clean_rows) & (F.col("train_rows") > 0))
    grid = Mo.grid_from_last(summary.select(*keys, "last", "slope", "intercept"), keys)
    return grid.select("series", "device", F.col("step").cast("int").alias("step"), "forecast_time",
                       Mo.line(F.col("slope"), F.col("intercept"), F.col("forecast_seconds")).alias("prediction"))


# ---- tree models and the full run -----------------------------------------------------------


def _run_id(run_id: str | None) -> str:
    return run_id or f"run-{uuid.uuid4().hex[:12]}"


def select_best_model(spark: SparkSession, root: str) -> DataFrame:
    return Mo.select_best_model(read_table(spark, root, "model_metrics"))


# ---- reports --------------------------------------------------------------------------------

def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.table_counts(*_readings(spark, root), read_table(spark, root, "forecasts"))


def latest_distance_readings(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return R.latest_readings(read_table(spark, root, DISTANCE.table), DISTANCE, n)


def latest_air_readings(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return R.latest_readings(read_table(spark, root, AIR.table), AIR, n)


def latest_sound_readings(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return R.latest_readings(read_table(spark, root, SOUND.table), SOUND, n)


def recent_valid_distance(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return R.recent_valid(read_table(spark, root, DISTANCE.table), DISTANCE, n)


def recent_valid_air(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return R.recent_valid(read_table(spark, root, AIR.table), AIR, n)


def recent_valid_sound(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return R.recent_valid(read_table(spark, root, SOUND.table), SOUND, n)


def recent_history_distance(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return R.recent_history(read_table(spark, root, DISTANCE.table), DISTANCE, n)


def recent_history_air(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return R.recent_history(read_table(spark, root, AIR.table), AIR, n)


def recent_history_sound(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return R.recent_history(read_table(spark, root, SOUND.table), SOUND, n)


def distance_summary(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return R.distance_summary(read_table(spark, root, DISTANCE.table), n)


def sound_summary(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return R.sound_summary(read_table(spark, root, SOUND.table), n)


def forecast_series(spark: SparkSession, root: str, series: str = "EM310") -> DataFrame:
    return R.forecast_series(read_table(spark, root, "forecasts"), series)


def forecast_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.forecast_summary(read_table(spark, root, "forecasts"))


def metrics_history(spark: SparkSession, root: str, head: int = 20, series: str | None = None) -> DataFrame:
    return R.metrics_history(read_table(spark, root, "model_metrics"), head, series)


def compare_models(spark: SparkSession, root: str, series: str | None = None) -> DataFrame:
    return R.compare_models(read_table(spark, root, "model_metrics"), series)


def evaluated_series(spark: SparkSession, root: str, series: str | None = None) -> DataFrame:
    return R.evaluated_series(read_table(spark, root, "confusion_cells"), series)


def latest_confusion(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_confusion(read_table(spark, root, "confusion_cells"))


def pivot_confusion(spark: SparkSession, root: str) -> DataFrame:
    return R.pivot_confusion(read_table(spark, root, "confusion_cells"))


def band_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return R.band_accuracy(read_table(spark, root, "confusion_cells"))


# ---- upkeep of the stores -------------------------------------------------------------------

def device_silence(spark: SparkSession, root: str) -> DataFrame:
    """Sensors that stopped sending or had long gaps: first and last time heard and the longest silence."""
    return Up.device_silence(dict(zip(FAMILIES, _readings(spark, root))))


def current_values(spark: SparkSession, root: str) -> DataFrame:
    """What every device measures now, quiet ones included."""
    return Up.current_values(dict(zip(FAMILIES, _readings(spark, root))))


def status_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per device: when an abnormal status began, how long it lasted and whether it is still open."""
    return Up.status_episodes(dict(zip(FAMILIES, _readings(spark, root))))


def unique_readings(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write the reading tables to `store` with each reading once; returns the kept ids and their copies.

    The tables read are left as they are; jobs and reports then use the new store.
    """
    store = store or _job_store(spark, "unique")
    kept = []
    for f, rows in zip(FAMILIES, _readings(spark, root)):
        unique = Up.unique_rows(rows).checkpoint()  # the table and the report show the same rows
        unique.drop("copies").write.mode("errorifexists").parquet(f"{store}/{f.table}")
        kept.append(unique.select(F.lit(f.code).alias("family"), "id", "copies"))
    return kept[0].union(kept[1]).union(kept[2])


def forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """How far the stored forecasts were off the readings that came in later, per series, model and hours ahead."""
    return Up.forecast_errors(read_table(spark, root, "forecasts"), Se.remove_outliers(Se.build_series(*_readings(spark, root))))


# ---- streaming ------------------------------------------------------------------------------

def _message_stream(spark: SparkSession, root: str, options: dict[str, str] | None) -> DataFrame:
    path = table_path(root, "sensor_messages")
    # A table may be a single file; a stream reads its folder, restricted to that name.
    folder, _, name = path.rpartition("/")
    files = {"pathGlobFilter": name} if not path_exists(f"{path}/*") else {}
    return read_message_stream(spark, "parquet", folder if files else path, files | (options or {}), spark.read.parquet(path).schema)


def ingest_stream(spark: SparkSession, root: str, now: dt.datetime | None = None, store: str | None = None,
                  checkpoint: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """The ingest as a stream over the topic from its earliest offset; rows per target stored.

    `options` go to the stream's source, for example `maxBytesPerTrigger` to bound a micro-batch.
    """
    return run_ingest_stream(_message_stream(spark, root, options), store or _job_store(spark, "stream"), checkpoint, now)


def stream_batch_counts(spark: SparkSession, root: str, now: dt.datetime | None = None,
                        store: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Rows stored per micro-batch and family by a run of the ingest stream."""
    store = store or _job_store(spark, "stream")
    checkpoint = f"{store}/_checkpoint"
    run_ingest_stream(_message_stream(spark, root, options), store, checkpoint, now)
    return batch_counts(store, stream_job(checkpoint))


def hourly_history(spark: SparkSession, root: str, store: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Keep an hourly history of every device and series up to date as messages arrive, late ones included."""
    return St.run_hourly_history(_message_stream(spark, root, options), store or _job_store(spark, "history"))


def reading_alerts(spark: SparkSession, root: str, store: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """An alert for every arriving measurement outside its series' 3-sigma range in the stored history."""
    series = Se.build_series(*_readings(spark, root))
    return St.run_reading_alerts(_message_stream(spark, root, options), series, store or _job_store(spark, "alerts"))
