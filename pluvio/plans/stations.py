"""Plans over the stations' merged daily records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.models import forecast
from pluvio.operators import climate, restatements, series, stations
from pluvio.sources import tables


def monthly_climate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district's months against its normal for that calendar month."""
    return stations.monthly_climate_anomalies(tables.observations(spark, data_dir), tables.locations(spark, data_dir))


def station_record_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete and consistent each station's record is, per year."""
    return stations.station_record_quality(tables.observations(spark, data_dir))


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations in three zones of similar climate."""
    return stations.climate_zones(tables.observations(spark, data_dir))


def complete_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's daily record, gaps filled from the nearest station."""
    return series.complete_daily_series(tables.observations(spark, data_dir), tables.locations(spark, data_dir))


def seasonal_water_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most water that crops lacked, per district and agricultural season."""
    return climate.seasonal_water_deficit(tables.observations(spark, data_dir), tables.locations(spark, data_dir))


def climate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each district grows warmer or wetter, how fast and how surely."""
    return climate.climate_trends(tables.observations(spark, data_dir), tables.locations(spark, data_dir))


def restated_district_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published monthly figures that later deliveries have changed."""
    return restatements.restated_district_months(tables.observations(spark, data_dir), tables.locations(spark, data_dir))


def evapotranspiration_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's evapotranspiration, forecast one day ahead."""
    return forecast.evapotranspiration_forecast(tables.observations(spark, data_dir))
