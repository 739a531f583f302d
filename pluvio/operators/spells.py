"""Dry spells: runs of consecutive days without precipitation.

Repeated and late deliveries are first merged to one current record per
station and day, so every window below is partitioned by station and calendar
year and holds at most 366 rows, however many times a station's days were
delivered. Within a station-year, consecutive dry days share the value
``day - row_number()`` (gaps and islands); a missing day or a wet day ends a
run. Runs are clipped to the calendar year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.numbers import is_present
from pluvio.operators.deliveries import merge_deliveries
from pluvio.operators.joins import rollup_by_district


def dry_runs(obs: DataFrame) -> DataFrame:
    """Every run of consecutive dry days per station and year: start, end, length.

    A dry day has ``precipitation_hours`` equal to 0 (NULL or NaN is not dry).
    """
    current = merge_deliveries(None, obs, ["precipitation_hours"])
    dry = current.where(is_present("precipitation_hours") & (F.col("precipitation_hours") == 0))
    dry = dry.select("location_id", "obs_date", F.year("obs_date").alias("year"))
    w = Window.partitionBy("location_id", "year").orderBy("obs_date")
    islands = dry.withColumn("island", F.date_sub("obs_date", F.row_number().over(w)))
    return islands.groupBy("location_id", "year", "island").agg(
        F.min("obs_date").alias("spell_start"),
        F.max("obs_date").alias("spell_end"),
        F.count(F.lit(1)).alias("days"),
    ).drop("island")


def longest_dry_spells(obs: DataFrame, loc: DataFrame) -> DataFrame:
    """Per district and year, the longest dry spell at any of its stations.

    Ties go to the earliest start, then the earliest end.
    """
    runs = dry_runs(obs)
    best = F.min(F.struct((-F.col("days")).alias("neg_days"), "spell_start", "spell_end"))
    g = rollup_by_district(runs, loc, ["year"], [("b", best, "min")])
    return g.select(
        F.col("city_name").alias("district"),
        F.col("year").cast("int").alias("year"),
        (-F.col("b.neg_days")).cast("bigint").alias("longest_dry_spell_days"),
        F.col("b.spell_start").alias("spell_start"),
        F.col("b.spell_end").alias("spell_end"),
    )
