"""Model, band, selection and cleaning rules on small rows built here, odd cases included."""

import math

import pytest
from pyspark.sql import functions as F

from telemetra.operators import models as Mo
from telemetra.operators import reports as R
from telemetra.operators import series as Se


def _series(spark, labels, series="S", start=1_700_000_000):
    rows = [(series, i + 1, start + 3600 * i, float(v)) for i, v in enumerate(labels)]
    return spark.createDataFrame(rows, "series string, id long, timestamp_num long, label double")


def test_three_sigma_removes_single_spike(spark):
    df = _series(spark, [10] * 10 + [1000])
    stats = Se.series_stats(df).collect()[0]
    assert stats["mean"] == pytest.approx(100.0)
    assert stats["sd"] == pytest.approx(298.4962, abs=1e-4)
    kept = Se.remove_outliers(df)
    assert kept.count() == 10 and kept.where("label = 1000").count() == 0


def test_three_sigma_keeps_when_spike_inside_bounds(spark):
    df = _series(spark, [10] * 9 + [1000])
    stats = Se.series_stats(df).collect()[0]
    assert stats["mean"] == pytest.approx(109.0)
    assert stats["sd"] == pytest.approx(313.0655, abs=1e-4)
    assert Se.remove_outliers(df).count() == 10


def test_constant_and_single_row_series_unchanged(spark):
    df = _series(spark, [5, 5, 5], "A").unionByName(_series(spark, [7], "B"))
    assert Se.remove_outliers(df).count() == 4
    counts = {r["series"]: (r["rows"], r["removed"], r["kept"]) for r in Se.outlier_counts(df).collect()}
    assert counts == {"A": (3, 0, 3), "B": (1, 0, 1)}


def test_metrics_bands_and_confusion_on_known_case(spark):
    rows = [("S", i, 0, float(i), float(i + 1)) for i in range(1, 11)]
    scored = spark.createDataFrame(rows, "series string, id long, timestamp_num long, label double, prediction double")
    m = Mo.regression_metrics(scored).collect()[0]
    assert m["rmse"] == pytest.approx(1.0) and m["mae"] == pytest.approx(1.0)
    assert m["r2"] == pytest.approx(0.878788, abs=1e-6)
    cuts = Mo.band_thresholds(scored).collect()[0]
    assert (cuts["p33"], cuts["p66"]) == (pytest.approx(3.97), pytest.approx(6.94))
    models = spark.createDataFrame([("S", "LinearRegression")], "series string, model string")
    cells = Mo.confusion_matrix(Mo.assign_bands(scored, Mo.band_thresholds(scored)), models)
    grid = {(r["true_label"], r["predicted_label"]): r["count"] for r in cells.collect()}
    assert len(grid) == 9
    assert [[grid[(t, p)] for p in ("low", "medium", "high")] for t in ("low", "medium", "high")] == \
        [[2, 1, 0], [0, 2, 1], [0, 0, 4]]
    stored = cells.select(F.lit("r1").alias("run_id"), F.current_timestamp().alias("generated_at"), "*")
    acc = R.band_accuracy(stored).collect()[0]
    assert (acc["total"], acc["correct"], acc["accuracy"]) == (10, 8, pytest.approx(80.0))


def test_equal_cut_points_leave_medium_empty(spark):
    rows = [("S", i, 0, 1.0, 1.0) for i in range(5)]
    scored = spark.createDataFrame(rows, "series string, id long, timestamp_num long, label double, prediction double")
    bands = Mo.assign_bands(scored, Mo.band_thresholds(scored)).select("true_band").distinct().collect()
    assert [r[0] for r in bands] == ["high"]


def test_constant_labels_give_null_r2(spark):
    rows = [("S", i, 0, 3.0, 2.0) for i in range(4)]
    scored = spark.createDataFrame(rows, "series string, id long, timestamp_num long, label double, prediction double")
    m = Mo.regression_metrics(scored).collect()[0]
    assert m["r2"] is None and m["rmse"] == pytest.approx(1.0)


def test_mape_ignores_zero_labels_and_is_null_without_others(spark):
    rows = [("S", 1, 0, 0.0, 1.0), ("S", 2, 0, 2.0, 3.0), ("T", 3, 0, 0.0, 1.0)]
    scored = spark.createDataFrame(rows, "series string, id long, timestamp_num long, label double, prediction double")
    got = {r["series"]: r["mape"] for r in Mo.regression_metrics(scored).collect()}
    assert got["S"] == pytest.approx(50.0) and got["T"] is None


@pytest.mark.parametrize("r2s,winner", [
    ((0.5, 0.5, 0.4), "LinearRegression"),
    ((float("nan"), -0.2, -0.1), "GradientBoosting"),
    ((None, float("-inf"), float("nan")), None),
])
def test_select_best_model(spark, r2s, winner):
    names = ("LinearRegression", "RandomForest", "GradientBoosting")
    rows = [("run", "S", m, r) for m, r in zip(names, r2s)]
    metrics = spark.createDataFrame(rows, "run_id string, series string, model string, r2 double")
    got = Mo.select_best_model(metrics).collect()
    assert [r["model"] for r in got] == ([] if winner is None else [winner])


def test_linear_fit_matches_exact_line_and_constant_time(spark):
    df = spark.createDataFrame([("S", i, 1000 + 10 * i, 2.0 + 0.5 * (1000 + 10 * i)) for i in range(6)]
                               + [("C", 9, 500, 4.0), ("C", 10, 500, 8.0)],
                               "series string, id long, timestamp_num long, label double")
    fits = {r["series"]: r for r in Mo.fit_linear(df).collect()}
    assert fits["S"]["slope"] == pytest.approx(0.5) and fits["S"]["intercept"] == pytest.approx(2.0)
    assert fits["C"]["slope"] == 0.0 and fits["C"]["intercept"] == pytest.approx(6.0)


def test_linear_fit_agrees_with_mllib(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    df = spark.createDataFrame([("S", i, 1_767_225_600 + 977 * i, float((i * 37) % 11) + 0.01 * i) for i in range(200)],
                               "series string, id long, timestamp_num long, label double")
    ours = Mo.fit_linear(df).collect()[0]
    feats = VectorAssembler(inputCols=["timestamp_num"], outputCol="features").transform(df)
    lr = LinearRegression(featuresCol="features", labelCol="label", maxIter=10).fit(feats)
    assert ours["slope"] == pytest.approx(lr.coefficients[0], rel=1e-6)
    assert ours["intercept"] == pytest.approx(lr.intercept, rel=1e-6)


def test_split_is_stable_across_partitioning(spark):
    df = _series(spark, range(500))
    a = {r["id"]: r["is_train"] for r in Se.split_train_test(df).collect()}
    b = {r["id"]: r["is_train"] for r in Se.split_train_test(df.repartition(7)).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.7 < share < 0.9


def test_future_grid_starts_after_last_surviving_row(spark):
    df = _series(spark, [10] * 10 + [1000])
    clean = Se.remove_outliers(df)
    grid = Mo.future_grid(clean).orderBy("step").collect()
    last_kept = 1_700_000_000 + 3600 * 9
    assert len(grid) == 24 and grid[0]["forecast_seconds"] == last_kept + 3600
    assert grid[-1]["forecast_seconds"] == last_kept + 24 * 3600


def test_approx_thresholds_within_rank_error(spark):
    labels = [float((i * 7919) % 1000) for i in range(3000)]
    scored = _series(spark, labels).withColumn("prediction", F.col("label"))
    got = Mo.band_thresholds(scored, exact=False).collect()[0]
    xs = sorted(labels)
    n = len(xs)
    for p, v in ((0.33, got["p33"]), (0.66, got["p66"])):
        lo = xs[max(0, math.floor((n - 1) * p - 0.01 * n))]
        hi = xs[min(n - 1, math.ceil((n - 1) * p + 0.01 * n))]
        assert lo <= v <= hi
    assert got["p33"] <= got["p66"]


def test_report_series_filters(spark, data_dir):
    import os

    from telemetra.plans import queries as Q

    folder = os.path.join(data_dir, "sf0.001")
    all_series = [r["series"] for r in Q.evaluated_series(spark, folder).collect()]
    one = Q.evaluated_series(spark, folder, series=all_series[-1]).collect()
    assert [(r["pos"], r["series"]) for r in one] == [(1, all_series[-1])]
    cm = Q.compare_models(spark, folder, series="EM310").select("series").distinct().collect()
    assert [r[0] for r in cm] in ([], ["EM310"])
