"""Forecasts of each station's reference evapotranspiration one day ahead."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.numbers import is_present
from pluvio.operators.deliveries import merge_deliveries
from pluvio.sources.sinks import stored

MEASURE = "et0_fao_evapotranspiration"
# The share of all values that lies before the days to forecast, as a fraction.
TRAINING_SHARE = (4, 5)
# Means over this many of a station's latest values are features, beside the latest one.
RECENT = (7, 30)
FEATURES = ["last_value", *(f"mean_{n}" for n in RECENT), "season_sin", "season_cos"]


def first_forecast_day(values: DataFrame):
    """The earliest day with a value before which four fifths of all values lie; None without one."""
    days = values.groupBy("obs_date").agg(F.count(F.lit(1)).alias("n"))
    # One row a day: this window grows with the calendar, not with the stations.
    before = F.sum("n").over(Window.orderBy("obs_date")) - F.col("n")
    days = days.select("obs_date", before.alias("before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    share, whole = TRAINING_SHARE
    return days.where(F.col("before") * whole >= F.col("total") * share).agg(F.min("obs_date")).first()[0]


def _with_features(values: DataFrame) -> DataFrame:
    """Every value, and the day after each station's last one, with what was known the day before."""
    station = Window.partitionBy("location_id").orderBy("obs_date")
    day = F.struct("obs_date", "actual", F.lit(False).alias("ahead"))
    next_day = F.struct(F.date_add("obs_date", 1).alias("obs_date"), F.lit(None).cast("double").alias("actual"), F.lit(True).alias("ahead"))
    is_last = F.lead("obs_date").over(station).isNull()
    rows = values.withColumn("days", F.when(is_last, F.array(day, next_day)).otherwise(F.array(day))).select("location_id", F.inline("days"))
    angle = F.dayofyear("obs_date") * (2 * math.pi / 365.25)
    return rows.withColumns({
        "last_value": F.lag("actual").over(station),
        **{f"mean_{n}": F.avg("actual").over(station.rowsBetween(-n, -1)) for n in RECENT},
        "season_sin": F.sin(angle), "season_cos": F.cos(angle)})


def evapotranspiration_forecast(obs: DataFrame) -> DataFrame:
    """One-day-ahead forecasts for the latest fifth of all values, and for each station's next day.

    A linear model of a station's latest value, its recent means and the season learns from the
    days before. A forecast uses earlier days only. A station's first value is forecast as the
    mean of all training values. Next days are given for stations with a value in that fifth.
    """
    values = merge_deliveries(None, obs, [MEASURE]).where(is_present(MEASURE)).select("location_id", "obs_date", F.col(MEASURE).alias("actual"))
    values = stored(values, "evapotranspiration-values")
    start = first_forecast_day(values)
    rows = _with_features(values)
    if start is None:
        return rows.select("location_id", "obs_date", "actual", "last_value", F.col("actual").alias("forecast")).limit(0)
    early = F.col("obs_date") < F.lit(start)
    usual = values.where(early).agg(F.avg("actual")).first()[0]
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    training = rows.where(early & ~F.col("ahead") & F.col("last_value").isNotNull())
    due = rows.where(F.when(F.col("ahead"), F.col("obs_date") > F.lit(start)).otherwise(~early))
    if training.isEmpty():
        return due.select("location_id", "obs_date", "actual", "last_value", F.coalesce("last_value", F.lit(usual)).alias("forecast"))
    model = LinearRegression(labelCol="actual", predictionCol="forecast", solver="normal", regParam=1e-6).fit(assembler.transform(training))
    predicted = model.transform(assembler.transform(due.withColumn("known", F.col("last_value").isNotNull()).fillna(usual, FEATURES[:-2])))
    known = F.col("known")
    return predicted.select("location_id", "obs_date", "actual", F.when(known, F.col("last_value")).alias("last_value"),
                            F.when(known, F.col("forecast")).otherwise(usual).alias("forecast"))
