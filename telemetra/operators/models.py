"""Least-squares models, hold-out metrics, band cut points, confusion matrices and forecasts.

Everything here is a grouped aggregation or a join to a per-series table, so all series are
handled in one job and the work partitions by rows, not by series.  Per-series tables (fits,
cut points, grids) hold one row per series key and are broadcast where the key is `series`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.families import BANDS, MODEL_ORDER


def _bcast(df: DataFrame, keys: list[str]) -> DataFrame:
    """Broadcast a per-key table when the key is the series alone (at most eight rows)."""
    return F.broadcast(df) if keys == ["series"] else df


def fit_terms(rows: DataFrame, keys: list[str] | None = None, all_rows: bool = False) -> DataFrame:
    """Least squares of label on timestamp_num per key over the rows with `is_train` (or all rows
    when there is no such column), in one aggregation.

    When all training times are equal the slope is 0 and the intercept the mean label, as a
    regression solver gives.  With `all_rows`, the same aggregation also returns clean_rows (all
    rows) and `last`, the latest time over all rows, training or not.
    """
    keys = keys or ["series"]
    train = F.col("is_train") if "is_train" in rows.columns else F.lit(True)
    y = F.when(train, F.col("label"))
    x = F.when(train, F.col("timestamp_num").cast("double"))
    aggs = [F.regr_slope(y, x).alias("_slope"), F.regr_intercept(y, x).alias("_intercept"),
            F.avg(y).alias("_mean"), F.count_if(train).alias("train_rows")]
    if all_rows:
        aggs += [F.count(F.lit(1)).alias("clean_rows"), F.max("timestamp_num").alias("last")]
    fits = rows.groupBy(*keys).agg(*aggs)
    has_train = F.col("train_rows") > 0
    slope = F.when(has_train, F.coalesce("_slope", F.lit(0.0)))
    intercept = F.when(has_train, F.when(F.col("_slope").isNull(), F.col("_mean")).otherwise(F.col("_intercept")))
    extra = ["clean_rows", "last"] if all_rows else []
    return fits.select(*keys, slope.alias("slope"), intercept.alias("intercept"), "train_rows", *extra)


def fit_linear(train: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Ordinary least squares of label on timestamp_num per key, from training rows."""
    keys = keys or ["series"]
    return fit_terms(train.drop("is_train") if "is_train" in train.columns else train, keys) \
        .where(F.col("train_rows") > 0)


def grid_from_last(last: DataFrame, keys: list[str] | None = None, steps: int = 24, step_seconds: int = 3600) -> DataFrame:
    """`steps` future times per key after its `last` time (epoch seconds)."""
    keys = keys or ["series"]
    return (last.select(*keys, "last", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"),
                        *[c for c in ("slope", "intercept") if c in last.columns])
            .withColumn("forecast_seconds", F.col("last") + F.col("step") * step_seconds)
            .withColumn("forecast_time", F.timestamp_seconds("forecast_seconds"))
            .drop("last"))


def line(slope: Column, intercept: Column, seconds: Column) -> Column:
    return intercept + slope * seconds.cast("double")


def score_linear(test: DataFrame, fits: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Predict test rows with their key's line."""
    keys = keys or ["series"]
    joined = test.join(_bcast(fits.select(*keys, "slope", "intercept"), keys), keys, "inner")
    return joined.withColumn("prediction", line(F.col("slope"), F.col("intercept"), F.col("timestamp_num")))


def regression_metrics(scored: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """R², RMSE, MAE and MAPE of `prediction` against `label`, in one aggregation per key.

    R² is 1 - mean(e²) / population variance of label, null when that variance is 0; MAPE
    averages |e / label| over nonzero labels and is null when there are none.
    """
    keys = keys or ["series"]
    e = F.col("prediction") - F.col("label")
    m = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(e * e).alias("_mse"),
        F.var_pop("label").alias("_var"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.when(F.col("label") != 0, F.abs(e / F.col("label")))).alias("_ape"),
    )
    r2 = F.when(F.col("_var") != 0, F.lit(1.0) - F.col("_mse") / F.col("_var"))
    return m.select(*keys, "test_rows", r2.alias("r2"), F.sqrt("_mse").alias("rmse"), "mae",
                    (F.col("_ape") * 100).alias("mape"))


def band_thresholds(scored: DataFrame, keys: list[str] | None = None, exact: bool = True,
                    accuracy: int = 1000, method: str = "sort") -> DataFrame:
    """The 33rd and 66th percentiles of the test labels per key.

    Exact (interpolated) by default, computed by a distributed sort (`exact_quantiles`) so that no
    task holds all labels of a key; `method="aggregate"` uses Spark's exact percentile aggregate
    instead, which is faster on small data but keeps each key's distinct labels in one buffer.
    `exact=False` uses a quantile sketch whose rank error is at most n/accuracy.
    """
    keys = keys or ["series"]
    if exact and method == "sort":
        from telemetra.operators.ordering import exact_quantiles

        q = exact_quantiles(scored, keys, "label", [0.33, 0.66])
        return q.select(*keys, F.col("q0").alias("p33"), F.col("q1").alias("p66"))
    if exact:
        p = F.percentile(F.col("label"), F.array(F.lit(0.33), F.lit(0.66)))
    else:
        p = F.percentile_approx(F.col("label"), F.array(F.lit(0.33), F.lit(0.66)), accuracy)
    return scored.groupBy(*keys).agg(p.alias("_p")).select(*keys, F.col("_p")[0].alias("p33"), F.col("_p")[1].alias("p66"))


def band(value: Column, p33: Column, p66: Column) -> Column:
    """low below p33, medium below p66, else high; a value on a cut point goes up."""
    return F.when(value < p33, F.lit(BANDS[0])).when(value < p66, F.lit(BANDS[1])).otherwise(F.lit(BANDS[2]))


def assign_bands(scored: DataFrame, thresholds: DataFrame, keys: list[str] | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """The true and the predicted band of each scored row, with the columns `carry`."""
    keys = keys or ["series"]
    joined = scored.join(_bcast(thresholds, keys), keys, "inner")
    return joined.select(*keys, *carry, "id", band(F.col("label"), F.col("p33"), F.col("p66")).alias("true_band"),
                         band(F.col("prediction"), F.col("p33"), F.col("p66")).alias("predicted_band"))


def _band_pairs() -> Column:
    return F.array(*[F.struct(F.lit(t).alias("true_label"), F.lit(p).alias("predicted_label"))
                     for t in BANDS for p in BANDS])


def confusion_matrix(banded: DataFrame, models: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """All 9 true-versus-predicted band counts per key, zeros included.

    `models` holds one row per key with its `model`; each key present there gets 9 rows.
    """
    keys = keys or ["series"]
    counts = (banded.groupBy(*keys, F.col("true_band").alias("true_label"),
                             F.col("predicted_band").alias("predicted_label")).agg(F.count(F.lit(1)).alias("count")))
    grid = models.select(*keys, "model", F.explode(_band_pairs()).alias("cell")).select(*keys, "model", "cell.*")
    return (grid.join(counts, keys + ["true_label", "predicted_label"], "left")
            .select(*keys, "model", "true_label", "predicted_label",
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def future_grid(clean: DataFrame, keys: list[str] | None = None, steps: int = 24, step_seconds: int = 3600) -> DataFrame:
    """`steps` future times per key, every `step_seconds` after its last cleaned time."""
    keys = keys or ["series"]
    return grid_from_last(clean.groupBy(*keys).agg(F.max("timestamp_num").alias("last")), keys, steps, step_seconds)


def linear_forecast(fits: DataFrame, grid: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The line of each key evaluated on its future grid."""
    keys = keys or ["series"]
    joined = grid.join(fits.select(*keys, "slope", "intercept"), keys, "inner")
    return joined.select(*keys, F.col("step").cast("int").alias("step"), "forecast_time",
                         line(F.col("slope"), F.col("intercept"), F.col("forecast_seconds")).alias("prediction"))


def model_rank(model: Column) -> Column:
    """Tie-break position of a model name; unknown names come last."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), model)
    return F.when(pos == 0, F.lit(len(MODEL_ORDER) + 1)).otherwise(pos)


def select_best_model(metrics: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The winner per key: highest valid R² (not null, NaN or -infinity), ties by model order.

    An aggregation with max_by on (r2, -rank) keeps this a partial-aggregating group-by rather
    than a window that would move all rows of a key into one task.
    """
    keys = keys or ["run_id", "series"]
    valid = metrics.where(F.col("r2").isNotNull() & ~F.isnan("r2") & (F.col("r2") != float("-inf")))
    order = F.struct(F.col("r2"), (-model_rank(F.col("model"))).alias("neg_rank"))
    best = valid.groupBy(*keys).agg(F.max_by(F.struct("model", "r2"), order).alias("best"))
    return best.select(*keys, "best.model", "best.r2")
