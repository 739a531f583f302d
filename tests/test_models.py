"""Evapotranspiration models: split properties, model laws and scenario search."""

import random

import pytest
from pyspark.sql import functions as F

from helpers import obs_frame
from pluvio.models import et
from pluvio.plans import modelling


@pytest.fixture(scope="module")
def model_dir(data_root):
    # Enough May rows (about 1,200) for the hold-out laws to be meaningful.
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def fitted(spark, model_dir, store):
    return et.fit_models(spark, f"{model_dir}/observations.parquet", store=store)


def test_split_is_independent_of_partitioning(spark, small_dir):
    rows = et.modelling_rows(spark.read.parquet(f"{small_dir}/observations.parquet"))
    side = et.split_side(F.col("row_hash"))

    def sides(df):
        return sorted((r.location_id, r.date_str, r.row_hash, r.side)
                      for r in df.select("location_id", "date_str", "row_hash", side.alias("side")).collect())
    assert sides(rows.repartition(1)) == sides(rows.repartition(7))
    counts = {r.side: r.rows for r in modelling.train_validation_split(spark, small_dir).collect()}
    n = rows.count()
    assert counts["train"] + counts["validation"] == n
    assert abs(counts["train"] - 0.8 * n) <= 3 * (0.16 * n) ** 0.5


def test_identical_rows_share_a_side(spark):
    import datetime as dt
    row = dict(location_id=1, date_str="5/1/2010", precipitation_hours=1.0, sunshine_duration=2.0,
               wind_speed_10m_max=3.0, et0_fao_evapotranspiration=4.0,
               ingested_at=dt.datetime(2020, 1, 1))
    df = et.modelling_rows(obs_frame(spark, [row] * 50))
    assert df.select(et.split_side(F.col("row_hash"))).distinct().count() == 1


def test_scaler_gives_unit_deviation_and_zero_for_constant(spark):
    data = [dict(location_id=1, date_str=f"5/{d}/2010", precipitation_hours=float(v),
                 sunshine_duration=7.0, wind_speed_10m_max=float(v), et0_fao_evapotranspiration=1.0)
            for d, v in ((1, 1), (2, 2), (3, 3))]
    rows = et.modelling_rows(obs_frame(spark, data))
    scaled = et.apply_scaler(rows, et.scaler_table(et.feature_statistics(rows)))
    got = sorted((r.scaled_precipitation_hours, r.scaled_sunshine_duration) for r in scaled.collect())
    assert got == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]


def test_models_beat_the_mean_and_obey_metric_laws(spark, model_dir, fitted):
    rows = et.modelling_rows(spark.read.parquet(f"{model_dir}/observations.parquet"))
    validation = rows.where(et.split_side(F.col("row_hash")) == "validation")
    scored = fitted.score(validation).cache()
    metrics = {r.model: r for r in et.evaluate(scored).collect()}
    assert set(metrics) == set(et.MODEL_NAMES)
    for m in metrics.values():
        assert 0 <= m.mae <= m.rmse
        assert m.r2 <= 1
    assert all(m.r2 > 0 for m in metrics.values())
    # R² against RegressionEvaluator.
    from pyspark.ml.evaluation import RegressionEvaluator
    ev = RegressionEvaluator(labelCol="evapotranspiration", predictionCol="prediction", metricName="rmse")
    for name in et.MODEL_NAMES:
        want = ev.evaluate(scored.where(F.col("model") == name))
        assert abs(want - metrics[name].rmse) < 1e-9
    train = rows.where(et.split_side(F.col("row_hash")) == "train")
    lo, hi = train.agg(F.min("evapotranspiration"), F.max("evapotranspiration")).first()
    rng = {r.model: r for r in et.prediction_ranges(scored).collect()}
    assert lo - 1e-9 <= rng["random_forest"].min_prediction <= rng["random_forest"].max_prediction <= hi + 1e-9


def test_importances_sum_to_one(fitted):
    imps = et.feature_importances(fitted)
    for model in ("random_forest", "boosted_trees"):
        vals = [v for m, _, v in imps if m == model]
        assert len(vals) == 3 and all(0 <= v <= 1 for v in vals)
        assert abs(sum(vals) - 1) < 1e-9


def test_models_are_reused_not_refitted(spark, model_dir, fitted, store):
    path = f"{model_dir}/observations.parquet"
    assert et.fit_models(spark, path, store=store) is fitted
    et._LOADED.clear()
    reloaded = et.fit_models(spark, path, store=store)
    assert reloaded is not fitted
    assert sorted(reloaded.models) == sorted(fitted.models)
    assert sorted(reloaded.scaler.collect()) == sorted(fitted.scaler.collect())


def test_candidates_are_seeded_and_within_bounds(spark):
    a = et.scenario_candidates(spark, n=1000, partitions=1)
    b = et.scenario_candidates(spark, n=1000, partitions=5)
    assert sorted(a.collect()) == sorted(b.collect())
    for name, (lo, hi) in et.CANDIDATE_BOUNDS.items():
        mn, mx = a.agg(F.min(name), F.max(name)).first()
        assert lo <= mn and mx < hi


def test_scenario_search_with_no_hits_returns_zero_and_null_means(spark, fitted):
    cands = et.scenario_candidates(spark, n=200)
    out = {r.model: r for r in et.scenario_search(fitted.score(cands), below=-100.0).collect()}
    assert set(out) == set(et.MODEL_NAMES)
    for r in out.values():
        assert r.hits == 0 and r.avg_precip is None and r.avg_et is None
    out = {r.model: r for r in et.scenario_search(fitted.score(cands), below=100.0).collect()}
    for r in out.values():
        assert r.hits == 200 and 20 <= r.avg_precip <= 24 and abs(r.avg_sun_hours - r.avg_sun / 3600) < 1e-12


def test_scoring_laws(spark, model_dir, fitted):
    rows = et.modelling_rows(spark.read.parquet(f"{model_dir}/observations.parquet"))
    scored = fitted.score(rows)
    assert scored.count() == 3 * rows.count()
    twice = fitted.score(rows.unionByName(rows))
    per_row = twice.groupBy("row_hash", "model").agg(
        F.countDistinct("prediction").alias("k"), F.count(F.lit(1)).alias("n"))
    assert per_row.where("k <> 1").count() == 0


def test_modelling_rows_and_low_profile_by_hand(spark):
    def row(text, et, hours=2.0, sunshine=100.0, wind=10.0):
        return dict(location_id=1, date_str=text, et0_fao_evapotranspiration=et, precipitation_hours=hours,
                    sunshine_duration=sunshine, wind_speed_10m_max=wind)

    rows = et.modelling_rows(obs_frame(spark, [
        row("5/1/2010", 1.0), row("5/31/2011", 1.4, hours=4.0, wind=20.0), row("5/2/2010", 1.5),
        row("4/30/2010", 1.0), row("6/1/2010", 1.0), row("5/3/2010", None), row("5/4/2010", 1.0, hours=float("nan")),
        row("5/32/2010", 1.0),
    ]))
    assert sorted(r.date_str for r in rows.collect()) == ["5/1/2010", "5/2/2010", "5/31/2011"]
    assert tuple(et.low_target_profile(rows).first()) == (2, 3.0, 100.0, 15.0)
    hours = et.feature_statistics(rows).where("column_name = 'precipitation_hours'").first()
    assert (hours["count"], round(hours["mean"], 9), round(hours["stddev"], 9)) == (3, 2.666666667, 1.154700538)


def test_boosted_trees_by_bins_are_those_of_the_single_rows(spark, monkeypatch):
    from pyspark.ml.feature import Bucketizer
    monkeypatch.setattr(et, "BOOSTED_PARAMS", {"maxIter": 4, "seed": 42})
    rng = random.Random(3)
    rows = [(float(rng.randrange(6)), rng.randrange(5) / 4, rng.randrange(4) - 1.5) for _ in range(700)]
    train = spark.createDataFrame([(a, b, c, round(a * b - c + rng.random(), 3)) for a, b, c in rows],
                                  ", ".join(f"{name} double" for name in [*et.SCALED, "label"])).cache()
    single = et.fit_boosted_trees(train)
    monkeypatch.setattr(et, "TREE_BINS", 8)
    binned = et.fit_boosted_trees(train)
    assert not isinstance(single.stages[0], Bucketizer) and isinstance(binned.stages[0], Bucketizer)

    def predictions(model):
        return [r.prediction for r in model.transform(train).orderBy(*et.SCALED, "label").collect()]
    assert predictions(binned) == pytest.approx(predictions(single), abs=1e-9)


def test_frequent_values_have_a_bin_of_their_own(spark):
    values = [0.0] * 400 + [5.0] * 300 + [i / 100 for i in range(1, 1000)]
    edges = et.bin_edges(spark.createDataFrame([(v,) for v in values], "x double"), "x")
    assert len(edges) <= et.TREE_BINS + 1 and edges == sorted(set(edges))
    shared = [{v for v in values if low <= v < high} for low, high in zip(edges, edges[1:])]
    assert {0.0} in shared and {5.0} in shared
    assert et.bin_edges(spark.createDataFrame([(1.0,), (2.0,), (2.0,)], "x double"), "x")[1:-1] == [1.5]
    assert len(et.bin_edges(spark.createDataFrame([(1.0,)], "x double"), "x")) == 3


def test_rows_of_one_file_are_dealt_out_evenly(spark):
    rows = spark.createDataFrame([(float(i % 50), 1.0) for i in range(4000)], "x double, label double").coalesce(1)
    even = et.in_even_tasks(rows)
    sizes = [r[0] for r in even.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) - min(sizes) <= 1
    assert sorted(even.collect()) == sorted(rows.collect())
