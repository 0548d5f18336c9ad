"""The dashboard's queries as DataFrame functions.

Top-n lists are an ordered limit, which Spark runs as a per-partition top-n followed by a merge,
so only n rows per partition ever move.  Positions are numbered after the limit, over at most n
rows.  Aggregates over a table are single `agg` calls with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.families import BANDS, DISTANCE, SOUND, Family
from telemetra.functions.numbers import decimal_number

MIN_N, MAX_N = 10, 500


def _check_n(n: int) -> int:
    if not (MIN_N <= int(n) <= MAX_N):
        raise ValueError(f"n must be between {MIN_N} and {MAX_N}, got {n}")
    return int(n)


def _numbered(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Number a small, already limited result 1.. in the given order."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def table_counts(distance: DataFrame, air: DataFrame, sound: DataFrame, forecasts: DataFrame) -> DataFrame:
    """One row: rows of the three reading tables and of all stored forecasts.

    The four scans are tagged and unioned into one aggregation; they read no columns, so the
    Parquet reader answers from row-group metadata.
    """
    names = ["distance_count", "air_count", "sound_count", "forecast_count"]
    tagged = None
    for i, df in enumerate((distance, air, sound, forecasts)):
        t = df.select(F.lit(i).alias("_t"))
        tagged = t if tagged is None else tagged.unionByName(t)
    return tagged.agg(*[F.count_if(F.col("_t") == i).alias(n) for i, n in enumerate(names)])


def _newest() -> list[Column]:
    return [F.col("time").desc_nulls_last(), F.col("id").desc()]


def _oldest() -> list[Column]:
    return [F.col("time").asc_nulls_last(), F.col("id").asc()]


def latest_readings(readings: DataFrame, family: Family, n: int = 100) -> DataFrame:
    """The newest n rows over all devices, null times last, ties by id; stored text untouched."""
    n = _check_n(n)
    cols = ["id", "time", *family.display]
    top = readings.select(*cols).orderBy(*_newest()).limit(n)
    return _numbered(top, _newest()).select("pos", *cols)


def _recent_clean(readings: DataFrame, family: Family, n: int) -> DataFrame:
    latest = latest_readings(readings, family, n)
    cols = [F.col(c) if c not in family.display_numeric else decimal_number(F.col(c)).alias(c)
            for c in ["pos", "id", "time", *family.display]]
    numeric = latest.select(*cols)
    keep = None
    for c in family.display_required:
        k = F.col(c).isNotNull()
        keep = k if keep is None else keep & k
    return numeric.where(keep)


def recent_valid(readings: DataFrame, family: Family, n: int = 100, head: int = 20) -> DataFrame:
    """Of the newest n rows, those whose required values are numbers; the first `head` of them."""
    first = _recent_clean(readings, family, n).orderBy("pos").limit(int(head))
    return _renumber(first, ["id", "time", *family.display])


def _renumber(df: DataFrame, cols: list[str]) -> DataFrame:
    """Renumber 1.. in the order of the existing `pos` (over a limited result)."""
    return df.withColumn("pos", F.row_number().over(Window.orderBy("pos")).cast("int")).select("pos", *cols)


def recent_history(readings: DataFrame, family: Family, n: int = 100) -> DataFrame:
    """All cleaned rows among the newest n, oldest first, for the history lines."""
    clean = _recent_clean(readings, family, n)
    cols = ["id", "time", *[c for c in family.display if c != "status"]]
    return _numbered(clean.drop("pos"), _oldest()).select("pos", *cols)


def distance_summary(readings: DataFrame, n: int = 100) -> DataFrame:
    """Count, mean, max and min distance over the cleaned recent rows."""
    h = recent_history(readings, DISTANCE, n)
    return h.agg(F.count(F.lit(1)).alias("rows"), F.avg("distance").alias("mean_distance"),
                 F.max("distance").alias("max_distance"), F.min("distance").alias("min_distance"))


def sound_summary(readings: DataFrame, n: int = 100) -> DataFrame:
    """Count and plain arithmetic means of the three sound levels over the cleaned recent rows."""
    h = recent_history(readings, SOUND, n)
    return h.agg(F.count(F.lit(1)).alias("rows"), F.avg("LAeq").alias("mean_laeq"),
                 F.avg("LAI").alias("mean_lai"), F.avg("LAImax").alias("mean_laimax"))


def forecast_series(forecasts: DataFrame, series: str = "EM310") -> DataFrame:
    """Every stored forecast of one series from all runs, by forecast time then run."""
    from telemetra.operators.ordering import number_rows

    rows = forecasts.where(F.col("series") == F.lit(series)).select("run_id", "forecast_time", "prediction", "model")
    return number_rows(rows, [F.col("forecast_time").asc(), F.col("run_id").asc()]).select(
        F.col("pos").cast("int").alias("pos"), "run_id", "forecast_time", "prediction", "model")


def forecast_summary(forecasts: DataFrame) -> DataFrame:
    """Per series: stored forecasts over all runs and the model of the earliest one."""
    return forecasts.groupBy("series").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.min_by("model", F.struct("forecast_time", "run_id")).alias("model"))


def metrics_history(metrics: DataFrame, head: int = 20, series: str | None = None) -> DataFrame:
    """The newest evaluation rows, optionally of one series."""
    order = [F.col("generated_at").desc(), F.col("run_id").desc(), F.col("series").asc(), F.col("model").asc()]
    rows = metrics if series is None else metrics.where(F.col("series") == F.lit(series))
    cols = ["run_id", "generated_at", "series", "model", "r2", "rmse", "mae", "mape"]
    top = rows.select(*cols).orderBy(*order).limit(int(head))
    return _numbered(top, order).select("pos", *cols)


def _mean_of_numbers(c: str) -> Column:
    return F.avg(F.when(~F.isnan(c), F.col(c)))


def compare_models(metrics: DataFrame, series: str | None = None) -> DataFrame:
    """Per series and model over the whole history: evaluations and mean R², RMSE and MAE,
    optionally for one series."""
    if series is not None:
        metrics = metrics.where(F.col("series") == F.lit(series))
    return metrics.groupBy("series", "model").agg(
        F.count(F.lit(1)).alias("evaluations"), _mean_of_numbers("r2").alias("mean_r2"),
        _mean_of_numbers("rmse").alias("mean_rmse"), _mean_of_numbers("mae").alias("mean_mae"))


def evaluated_series(cells: DataFrame, series: str | None = None) -> DataFrame:
    """Sorted distinct series that have a stored confusion matrix, optionally only the given one.

    The distinct series are few (one per metric), so they are numbered with a one-partition
    window after the distinct.
    """
    if series is not None:
        cells = cells.where(F.col("series") == F.lit(series))
    distinct = cells.select("series").distinct()
    return _numbered(distinct, [F.col("series").asc()]).select("pos", "series")


def latest_confusion(cells: DataFrame) -> DataFrame:
    """The cells of each series' newest run (greatest generated_at, then run_id).

    The newest run per series is found by a partial-aggregating group-by and joined back, so no
    task ever holds all cells of a series.
    """
    newest = cells.groupBy("series").agg(F.max(F.struct("generated_at", "run_id")).alias("_n"))
    newest = newest.select("series", F.col("_n.generated_at").alias("_g"), F.col("_n.run_id").alias("run_id"))
    joined = cells.join(newest, ["series", "run_id"], "inner").where(F.col("generated_at") == F.col("_g"))
    return joined.select("series", "run_id", "model", "true_label", "predicted_label", "count")


def pivot_confusion(cells: DataFrame) -> DataFrame:
    """The newest matrix of each series as three rows (true band) by three columns (predicted band)."""
    latest = latest_confusion(cells)
    rows = latest.select("series").distinct().select(
        "series", F.explode(F.array(*[F.lit(b) for b in BANDS])).alias("true_label"))
    counts = latest.groupBy("series", "true_label").agg(*[
        F.sum(F.when(F.col("predicted_label") == b, F.col("count"))).alias(b) for b in BANDS])
    return (rows.join(counts, ["series", "true_label"], "left")
            .select("series", "true_label", *[F.coalesce(F.col(b), F.lit(0)).cast("long").alias(b) for b in BANDS]))


def band_accuracy(cells: DataFrame) -> DataFrame:
    """Per series: total, correctly banded count and percent accuracy of its newest matrix."""
    latest = latest_confusion(cells)
    agg = latest.groupBy("series").agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum(F.when(F.col("true_label") == F.col("predicted_label"), F.col("count"))), F.lit(0))
        .cast("long").alias("correct"))
    acc = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(F.col("correct") * 100.0 / F.col("total"))
    return agg.withColumn("accuracy", acc)

