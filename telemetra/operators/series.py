"""Forecast series: from reading tables to cleaned, split (timestamp_num, label) rows.

All eight series live in one long DataFrame keyed by `series`, so every step is one grouped
operation over all series at once.  `keys` defaults to ["series"]; adding "device" gives the same
results per device or tenant.  Per-key statistics are joined back rather than collected: with the
default keys the statistics hold at most one row per series (eight), so they are broadcast; per
device their size grows with the fleet, so the join is left to adaptive execution, which
broadcasts small sides at run time and splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.families import AIR, DISTANCE, FAMILIES, SOUND, Family
from telemetra.functions.numbers import decimal_number

SERIES_COLUMNS = ["series", "id", "timestamp_num", "label"]


def family_series(readings: DataFrame, family: Family, with_device: bool = False) -> DataFrame:
    """One row per reading and series of a family where time is set and the value is a number."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(s).alias("series"), decimal_number(F.col(c)).alias("label")) for s, c in family.series
    ]))
    cols = [F.col("id"), F.unix_seconds(F.col("time")).alias("timestamp_num")]
    if with_device:
        cols.append(F.col(family.identity).alias("device"))
    out = (readings.where(F.col("time").isNotNull())
           .select(*cols, stack.alias("s"))
           .select(F.col("s.series").alias("series"), *[c for c in ["id", "timestamp_num"]],
                   *(["device"] if with_device else []), F.col("s.label").alias("label"))
           .where(F.col("label").isNotNull()))
    return out


def build_series(distance: DataFrame, air: DataFrame, sound: DataFrame, with_device: bool = False) -> DataFrame:
    """The eight series from the three reading tables, all devices pooled, as one long table."""
    frames = {DISTANCE.code: distance, AIR.code: air, SOUND.code: sound}
    parts = [family_series(frames[f.code], f, with_device) for f in FAMILIES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def series_stats(series: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Row count, mean and sample standard deviation of label per key (null sd for one row)."""
    keys = keys or ["series"]
    return series.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.avg("label").alias("mean"),
                                     F.stddev_samp("label").alias("sd"))


def _join_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def with_stats(series: DataFrame, keys: list[str] | None = None, k: float = 3.0) -> DataFrame:
    """Series rows with `inside`: the label lies within mean ± k·sd of its key (always when sd is 0 or null)."""
    keys = keys or ["series"]
    stats = series_stats(series, keys).withColumnRenamed("rows", "_rows")
    if keys == ["series"]:
        stats = F.broadcast(stats)  # one row per series: at most the eight series keys
    renamed = stats.select(*[F.col(c).alias(f"_k_{c}") for c in keys], "mean", "sd")
    cond = None
    for c in keys:
        e = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        cond = e if cond is None else cond & e
    joined = series.join(renamed, cond, "inner").drop(*[f"_k_{c}" for c in keys])
    lower = F.col("mean") - F.lit(k) * F.col("sd")
    upper = F.col("mean") + F.lit(k) * F.col("sd")
    inside = (F.col("sd").isNull() | (F.col("sd") == 0)
              | ((F.col("label") >= lower) & (F.col("label") <= upper)))
    return joined.withColumn("inside", inside)


def remove_outliers(series: DataFrame, keys: list[str] | None = None, k: float = 3.0) -> DataFrame:
    """Keep rows within mean ± k sample standard deviations of their key, in one pass."""
    return with_stats(series, keys, k).where("inside").drop("mean", "sd", "inside")


def outlier_counts(series: DataFrame, keys: list[str] | None = None, k: float = 3.0) -> DataFrame:
    """Rows, removed and kept per key for k-sigma outlier removal."""
    keys = keys or ["series"]
    return (with_stats(series, keys, k).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("inside")).alias("removed"))
            .withColumn("kept", F.col("rows") - F.col("removed")))


def is_train(id_col: Column, seed: int = 42, train_percent: int = 80) -> Column:
    """Repeatable 80/20 split on the row id: md5 of '<seed>:<id>', first 8 hex digits, mod 100.

    The split depends only on the id, so it does not change with partitioning or order, and the
    rows of one reading fall on the same side in every series.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100
    return bucket < train_percent


def split_train_test(clean: DataFrame, seed: int = 42, train_percent: int = 80, method: str = "hash") -> DataFrame:
    """Cleaned rows with `is_train`.

    `method="hash"` (default) uses the id hash of `is_train`.  `method="random"` draws a seeded
    uniform number per row, as a random split does; it is repeatable only for the same
    partitioning of the input.
    """
    if method == "random":
        return clean.withColumn("is_train", F.rand(seed) < train_percent / 100.0)
    return clean.withColumn("is_train", is_train(F.col("id"), seed, train_percent))


def series_catalog(spark) -> DataFrame:
    """The eight series keys with their source table: a fixed dimension of the schema."""
    from telemetra.families import SERIES

    return spark.createDataFrame([(s, f.table) for s, _, f in SERIES], "series string, source_table string")


def table_rows(distance: DataFrame, air: DataFrame, sound: DataFrame) -> DataFrame:
    """Rows of each reading table, as (source_table, table_rows); the scans read no columns."""
    tagged = None
    for name, df in ((DISTANCE.table, distance), (AIR.table, air), (SOUND.table, sound)):
        t = df.select(F.lit(name).alias("source_table"))
        tagged = t if tagged is None else tagged.unionByName(t)
    return tagged.groupBy("source_table").agg(F.count(F.lit(1)).alias("table_rows"))


def clean_summary(series: DataFrame, keys: list[str] | None = None, k: float = 3.0, seed: int = 42) -> DataFrame:
    """Per key, in one aggregation over its cleaned rows: clean_rows, train_rows, the least-squares
    line over the training rows (slope, intercept) and `last`, the latest cleaned time.

    The statistics are a first pass (series_stats); everything a linear forecast needs is this
    second pass, so fits, grids and eligibility do not scan the readings again.
    """
    from telemetra.operators.models import fit_terms

    keys = keys or ["series"]
    clean = split_train_test(remove_outliers(series, keys, k), seed)
    return fit_terms(clean, keys, all_rows=True)


def eligible_summary(distance: DataFrame, air: DataFrame, sound: DataFrame, min_table_rows: int = 10,
                     min_clean_rows: int = 5, seed: int = 42, series: DataFrame | None = None) -> DataFrame:
    """One row per series of the catalog: table, series and clean row counts, `eligible`, and the
    linear-fit terms and last cleaned time of its cleaned rows (null when it has none).

    Pass `series` when build_series is already computed (or checkpointed) to reuse it.
    """
    spark = distance.sparkSession
    if series is None:
        series = build_series(distance, air, sound)
    stats = series_stats(series)
    summary = clean_summary(series, seed=seed)
    out = (series_catalog(spark)
           .join(F.broadcast(table_rows(distance, air, sound)), "source_table", "left")
           .join(F.broadcast(stats.select("series", F.col("rows").alias("series_rows"))), "series", "left")
           .join(F.broadcast(summary), "series", "left"))  # all three: at most one row per series
    out = out.select("*", F.coalesce("table_rows", F.lit(0)).cast("long").alias("_t"),
                     F.coalesce("series_rows", F.lit(0)).cast("long").alias("_s"),
                     F.coalesce("clean_rows", F.lit(0)).cast("long").alias("_c"))
    out = (out.drop("table_rows", "series_rows", "clean_rows", "source_table")
           .withColumnRenamed("_t", "table_rows").withColumnRenamed("_s", "series_rows")
           .withColumnRenamed("_c", "clean_rows"))
    return out.withColumn("eligible", (F.col("table_rows") >= min_table_rows) & (F.col("clean_rows") >= min_clean_rows))


def eligible_series(distance: DataFrame, air: DataFrame, sound: DataFrame, min_table_rows: int = 10,
                    min_clean_rows: int = 5) -> DataFrame:
    """One row per series: table, series and clean row counts, and whether it can be modelled."""
    return eligible_summary(distance, air, sound, min_table_rows, min_clean_rows).select(
        "series", "table_rows", "series_rows", "clean_rows", "eligible")


def prepared_series(distance: DataFrame, air: DataFrame, sound: DataFrame, min_table_rows: int = 10,
                    min_clean_rows: int = 5, seed: int = 42, series: DataFrame | None = None) -> DataFrame:
    """Cleaned rows of the eligible series with `is_train`: the input of every model."""
    if series is None:
        series = build_series(distance, air, sound)
    clean = split_train_test(remove_outliers(series), seed)
    ok = (eligible_summary(distance, air, sound, min_table_rows, min_clean_rows, seed, series=series)
          .where("eligible").select("series"))
    # An inner join with the (at most eight) eligible keys; a semi-join would be pushed into each
    # branch of the series union, copying the eligibility plan three times.
    return clean.join(F.broadcast(ok), "series", "inner")


__all__ = ["build_series", "series_stats", "remove_outliers", "outlier_counts",
           "split_train_test", "eligible_series", "eligible_summary", "prepared_series", "is_train"]
