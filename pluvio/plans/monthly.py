"""Plans over the typed tables: district, calendar and radiation summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators import summaries
from pluvio.sources import tables


def district_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district, year and month: total precipitation hours and mean temperature."""
    return summaries.district_monthly_summary(
        tables.observations(spark, data_dir), tables.locations(spark, data_dir)
    )


def monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total precipitation hours per year and month over all stations."""
    return summaries.monthly_precipitation(tables.observations(spark, data_dir))


def seasonal_evapotranspiration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean evapotranspiration per district, agricultural season and year."""
    return summaries.seasonal_evapotranspiration(
        tables.observations(spark, data_dir), tables.locations(spark, data_dir)
    )


def radiation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and month, the share of radiation energy on days above 15 MJ/m²."""
    return summaries.radiation_share(tables.observations(spark, data_dir))
