"""Evapotranspiration regression on May weather conditions.

Modelling rows are May observations with all three features and the label
present. Features are standardised with statistics over all modelling rows
(computed exactly, see ``pluvio.operators.statistics``), rows are split 80/20
by a seeded hash of their values, and three MLlib regressors are fitted on the
training side:

* ``linear`` - elastic-net linear regression;
* ``random_forest`` - 100 trees of depth at most 10;
* ``boosted_trees`` - gradient-boosted trees, 100 iterations. Each depends on the one before and
  reads the training rows several times, so many rows are first summed up by the bins that the
  trees split at (see ``fit_boosted_trees``).

``fit_models`` fits each model once per input and saves the scaler and the
models under a folder keyed by the input, so later evaluation, importance,
range, scoring and scenario jobs load them instead of fitting again.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import pairwise

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.dates import strict_mdy
from pluvio.functions.numbers import count_present, is_present, total_of, total_value
from pluvio.operators.statistics import describe_columns
from pluvio.schema import FEATURES, LABEL
from pluvio.session import checkpoint_root, join_path
from pluvio.sources.sinks import path_exists

FEATURE_NAMES = [name for name, _ in FEATURES]
LABEL_NAME = LABEL[0]
SCALED = [f"scaled_{name}" for name in FEATURE_NAMES]
BINNED = [f"bin_of_{name}" for name in FEATURE_NAMES]
MODEL_NAMES = ("linear", "random_forest", "boosted_trees")

# Model settings of the evapotranspiration study.
LINEAR_PARAMS = {"maxIter": 100, "regParam": 0.3, "elasticNetParam": 0.8}
FOREST_PARAMS = {"numTrees": 100, "maxDepth": 10, "seed": 42}
BOOSTED_PARAMS = {"maxIter": 100, "seed": 42}
# Bins of a feature that trees can tell apart (the default of MLlib's maxBins).
TREE_BINS = 32
SPLIT_WEIGHTS = (0.8, 0.2)
SPLIT_SEED = 42

# Scenario candidates: independent uniform draws per column, (low, high).
CANDIDATE_BOUNDS = {
    "precipitation_hours": (20.0, 24.0),
    "sunshine_duration": (0.0, 3600.0),
    "wind_speed": (15.0, 25.0),
}
CANDIDATE_COUNT = 50000
CANDIDATE_SEED = 42
LOW_ET_TARGET = 1.5


def modelling_rows(obs: DataFrame, month: int = 5) -> DataFrame:
    """May rows (any year) whose three features and label are neither NULL nor NaN.

    Keeps the key columns, the three features under their model names, the
    label, and ``row_hash``: a hash of the station, day, load time, features and
    label, so the split below depends on the row's values only.
    """
    src = {name: col for name, col in FEATURES}
    src[LABEL_NAME] = LABEL[1]
    present = None
    for col in src.values():
        c = is_present(col)
        present = c if present is None else present & c
    day = strict_mdy("date_str")
    rows = obs.where(present & (F.month(day) == month))
    return rows.select(
        "location_id",
        "date_str",
        *[F.col(col).alias(name) for name, col in src.items()],
        F.xxhash64("location_id", "date_str", "ingested_at", *src.values()).alias("row_hash"),
    )


def feature_statistics(rows: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min and max of the features and the label."""
    cols = [(name, name) for name in FEATURE_NAMES + [LABEL_NAME]]
    return describe_columns(rows, cols)


def low_target_profile(rows: DataFrame, below: float = LOW_ET_TARGET) -> DataFrame:
    """Number of rows with the label strictly under ``below``, and their feature means."""
    low = rows.where(F.col(LABEL_NAME) < below)

    def exact_mean(name: str) -> Column:
        n = count_present(name)
        return F.when(n > 0, total_value(total_of(name)) / n)

    return low.agg(
        F.count(F.lit(1)).alias("days"),
        exact_mean("precipitation_hours").alias("mean_precipitation_hours"),
        exact_mean("sunshine_duration").alias("mean_sunshine_duration"),
        exact_mean("wind_speed").alias("mean_wind_speed"),
    )


def scaler_table(stats: DataFrame) -> DataFrame:
    """The fitted scaler: mean and sample deviation of each feature."""
    return stats.where(F.col("column_name").isin(FEATURE_NAMES)).select(
        F.col("column_name").alias("feature"), "mean", "stddev"
    )


def apply_scaler(df: DataFrame, scaler: DataFrame) -> DataFrame:
    """Add ``scaled_<feature>`` = (x - mean) / deviation; a zero deviation scales to 0.

    The scaler (one row per feature) is folded into one struct by a scalar
    subquery, computed once and handed to every task.
    """
    fitted = scaler.agg(F.struct(*[
        F.max(F.when(F.col("feature") == name, F.struct("mean", "stddev"))).alias(name)
        for name in FEATURE_NAMES
    ])).scalar()
    scaled = []
    for name in FEATURE_NAMES:
        m, s = fitted.getField(name).getField("mean"), fitted.getField(name).getField("stddev")
        scaled.append(
            F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise((F.col(name) - m) / s)
            .alias(f"scaled_{name}")
        )
    return df.select(*df.columns, *scaled)


def split_side(row_hash: Column, seed: int = SPLIT_SEED,
               weights: tuple[float, float] = SPLIT_WEIGHTS) -> Column:
    """``train`` or ``validation`` from a seeded hash of the row's values.

    The side never depends on partitioning or order: identical rows share a side
    and reruns repeat the split.
    """
    h = F.xxhash64(F.lit(seed), row_hash)
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    cut = weights[0] / (weights[0] + weights[1])
    return F.when(u < cut, F.lit("train")).otherwise(F.lit("validation"))


def split_counts(rows: DataFrame) -> DataFrame:
    """Rows on each side of the split: always two rows, ``train`` and ``validation``."""
    side = split_side(F.col("row_hash"))
    counts = rows.agg(
        F.count_if(side == "train").alias("train"),
        F.count_if(side == "validation").alias("validation"),
    )
    return counts.select(F.inline(F.array(
        F.struct(F.lit("train").alias("side"), F.col("train").cast("bigint").alias("rows")),
        F.struct(F.lit("validation").alias("side"), F.col("validation").cast("bigint").alias("rows")),
    )))


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=SCALED, outputCol="features")


@dataclass
class FittedModels:
    """A fitted scaler and the three fitted regressors."""

    scaler: DataFrame
    models: dict[str, PipelineModel]

    def score(self, df: DataFrame) -> DataFrame:
        """Each model's prediction for every row of ``df`` (one row per row and model).

        ``df`` carries the raw features; they are scaled with the fitted scaler.
        """
        scaled = apply_scaler(df, self.scaler)
        keep = scaled.columns
        # Chain the three models over one scan, then unpivot their predictions.
        cur = scaled
        for name in MODEL_NAMES:
            cur = self.models[name].transform(cur).drop("features", *BINNED) \
                .withColumnRenamed("prediction", f"__prediction_{name}")
        per_model = F.explode(F.array(*[
            F.struct(F.lit(name).alias("model"), F.col(f"__prediction_{name}").alias("prediction"))
            for name in MODEL_NAMES
        ])).alias("__scored")
        return cur.select(*keep, per_model).select(*keep, "__scored.model", "__scored.prediction")


def _fingerprint(spark: SparkSession, obs_path: str) -> str:
    """A key for the input files (names, lengths, modification times) and settings."""
    # The executors list the files; their content is not read.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(obs_path)
    seen = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h")).agg(
        F.count("h"), F.sum("h")).first()
    parts = [obs_path, json.dumps([LINEAR_PARAMS, FOREST_PARAMS, BOOSTED_PARAMS, SPLIT_SEED]), str(tuple(seen))]
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


def bin_edges(train: DataFrame, column: str) -> list[float]:
    """Where the bins of a feature begin and end, from minus to plus infinity.

    A feature of few values has a bin for each, with edges halfway between them. Any other has bins
    of about equally many rows, and values that fill several such bins have one of their own.
    """
    values = sorted(r[0] for r in train.select(column).distinct().limit(TREE_BINS + 1).collect())
    if len(values) <= TREE_BINS:
        edges = {(low + high) / 2 for low, high in pairwise(values)} or {0.0}
    else:
        shares = [k / TREE_BINS for k in range(1, TREE_BINS)]
        ends = Counter(train.agg(F.percentile_approx(column, shares, 10000)).first()[0])
        edges = {math.nextafter(v, math.inf) for v in ends} | {v for v, times in ends.items() if times > 1}
    return [-math.inf, *sorted(edges), math.inf]


def fit_boosted_trees_by_bins(train: DataFrame) -> PipelineModel:
    """Boosted trees from one weighted row per combination of bins, with its mean label.

    Trees split between bins only, so all rows of a combination get the same prediction. The best
    split for squared error depends on nothing but their number and their mean label: the trees are
    those of the single rows, but each iteration reads at most 32,768 rows however many there are.
    """
    bins = Bucketizer(splitsArray=[bin_edges(train, c) for c in SCALED], inputCols=SCALED, outputCols=BINNED)
    n = F.count(F.lit(1))
    # Bins are in order; the bucketizer's own description would make them categories.
    in_order = [F.col(c).alias(c, metadata={"ml_attr": {"type": "numeric"}}) for c in BINNED]
    combined = bins.transform(train).groupBy(*in_order).agg(
        n.cast("double").alias("rows"), (total_value(total_of("label")) / n).alias("label"))
    assembler = VectorAssembler(inputCols=BINNED, outputCol="features")
    combined = assembler.transform(combined.coalesce(1).sortWithinPartitions(*BINNED)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = GBTRegressor(**BOOSTED_PARAMS, weightCol="rows").fit(combined)
    finally:
        combined.unpersist()
    return PipelineModel(stages=[bins, assembler, model])


def fit_linear(train: DataFrame) -> PipelineModel:
    """An elastic-net linear regression from the scaled features and the label."""
    return PipelineModel(stages=[_assembler(), LinearRegression(**LINEAR_PARAMS).fit(_assembler().transform(train))])


def in_even_tasks(df: DataFrame) -> DataFrame:
    """The same rows dealt evenly over a multiple of the cluster's cores, in an order that reruns repeat.

    Every level of a forest waits for the slowest task, whatever files the rows came from.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * math.ceil(df.rdd.getNumPartitions() / cores)).sortWithinPartitions(*df.columns)


def fit_random_forest(train: DataFrame) -> PipelineModel:
    """A random forest from the scaled features and the label of every row; many rows are dealt out evenly first."""
    rows = in_even_tasks(train) if train.count() > TREE_BINS ** len(SCALED) else train
    return PipelineModel(stages=[_assembler(), RandomForestRegressor(**FOREST_PARAMS).fit(_assembler().transform(rows))])


def fit_boosted_trees(train: DataFrame) -> PipelineModel:
    """Boosted trees from the scaled features and the label; by bins if there are more rows than combinations."""
    if train.count() > TREE_BINS ** len(SCALED):
        return fit_boosted_trees_by_bins(train)
    return PipelineModel(stages=[_assembler(), GBTRegressor(**BOOSTED_PARAMS).fit(_assembler().transform(train))])


_LOADED: dict[tuple[str, str], FittedModels] = {}


def fit_models(spark: SparkSession, obs_path: str, store: str | None = None) -> FittedModels:
    """Fit (or load) the scaler and the three models for the observations at ``obs_path``.

    Models are saved under ``<store>/et_models/<input fingerprint>``; ``store``
    defaults to the session's checkpoint folder. A complete earlier fit of the
    same input is loaded instead of fitted again.
    """
    key = _fingerprint(spark, obs_path)
    folder = join_path(store or checkpoint_root(spark), "et_models", key)
    loaded = spark.sparkContext.applicationId, folder
    if loaded in _LOADED:
        return _LOADED[loaded]
    done = join_path(folder, "_COMPLETE")
    if path_exists(spark, done):
        fitted = FittedModels(
            scaler=spark.read.parquet(join_path(folder, "scaler")),
            models={n: PipelineModel.load(join_path(folder, n)) for n in MODEL_NAMES},
        )
        _LOADED[loaded] = fitted
        return fitted

    rows = modelling_rows(spark.read.parquet(obs_path))
    scaler = scaler_table(feature_statistics(rows))
    scaler.write.mode("overwrite").parquet(join_path(folder, "scaler"))
    scaler = spark.read.parquet(join_path(folder, "scaler"))

    train = apply_scaler(rows.where(split_side(F.col("row_hash")) == "train"), scaler)
    train = train.select(*SCALED, F.col(LABEL_NAME).alias("label")).persist(StorageLevel.MEMORY_AND_DISK)

    fits = {"linear": fit_linear, "random_forest": fit_random_forest, "boosted_trees": fit_boosted_trees}

    def fit_one(name: str) -> PipelineModel:
        pipe = fits[name](train)
        pipe.write().overwrite().save(join_path(folder, name))
        return pipe

    # The three fits are independent; submitting them from separate threads
    # lets the scheduler run their (many, small) jobs side by side.
    try:
        with ThreadPoolExecutor(max_workers=len(fits)) as pool:
            futures = {name: pool.submit(fit_one, name) for name in fits}
            models = {name: f.result() for name, f in futures.items()}
    finally:
        train.unpersist()
    spark.createDataFrame([(key,)], "key string").write.mode("overwrite").text(done)
    fitted = FittedModels(scaler=scaler, models=models)
    _LOADED[loaded] = fitted
    return fitted


def _regressor(pipe: PipelineModel):
    return pipe.stages[-1]


def feature_importances(fitted: FittedModels) -> list[tuple[str, str, float]]:
    """Normalised impurity importances of the two tree ensembles."""
    out = []
    for name in ("random_forest", "boosted_trees"):
        model = _regressor(fitted.models[name])
        assert isinstance(model, (RandomForestRegressionModel, GBTRegressionModel))
        imp = model.featureImportances.toArray()
        for feature, value in zip(FEATURE_NAMES, imp):
            out.append((name, feature, float(value)))
    return out


def evaluate(scored: DataFrame) -> DataFrame:
    """RMSE, R² and MAE per model, in one aggregation over the residuals."""
    err = F.col("prediction") - F.col(LABEL_NAME)
    g = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.sum(F.abs(err)).alias("sae"),
        F.var_samp(LABEL_NAME).alias("var"),
    )
    sst = F.col("var") * (F.col("n") - 1)
    return g.select(
        "model",
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        (F.lit(1.0) - F.col("sse") / sst).alias("r2"),
        (F.col("sae") / F.col("n")).alias("mae"),
    )


def prediction_ranges(scored: DataFrame) -> DataFrame:
    """Lowest and highest prediction of each model."""
    return scored.groupBy("model").agg(
        F.min("prediction").alias("min_prediction"), F.max("prediction").alias("max_prediction")
    )


def scenario_candidates(spark: SparkSession, n: int = CANDIDATE_COUNT, seed: int = CANDIDATE_SEED,
                        bounds: dict[str, tuple[float, float]] | None = None,
                        partitions: int | None = None) -> DataFrame:
    """``n`` candidate conditions with independent uniform draws per column.

    Each draw is a seeded hash of (seed, column, id), so the candidates do not
    depend on partitioning and are generated on the executors.
    """
    b = bounds or CANDIDATE_BOUNDS
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    cols = [F.col("id")]
    for name, (lo, hi) in b.items():
        h = F.xxhash64(F.lit(seed), F.lit(name), F.col("id"))
        u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
        cols.append((F.lit(lo) + u * F.lit(hi - lo)).alias(name))
    return ids.select(*cols)


def scenario_search(scored: DataFrame, below: float = LOW_ET_TARGET) -> DataFrame:
    """Per model: candidates predicted strictly under ``below`` and their mean conditions."""
    hit = F.col("prediction") < below

    def mean_over_hits(c: Column) -> Column:
        return F.avg(F.when(hit, c))

    return scored.groupBy("model").agg(
        F.count_if(hit).cast("bigint").alias("hits"),
        mean_over_hits(F.col("precipitation_hours")).alias("avg_precip"),
        mean_over_hits(F.col("sunshine_duration")).alias("avg_sun"),
        (mean_over_hits(F.col("sunshine_duration")) / 3600.0).alias("avg_sun_hours"),
        mean_over_hits(F.col("wind_speed")).alias("avg_wind"),
        mean_over_hits(F.col("prediction")).alias("avg_et"),
    )
