"""Plans over the raw line feeds: typed scans, line-oriented jobs and validation.

These only compute. The jobs that also write their results (report text
folders, clean and quarantine tables) are in ``pluvio.plans.exports`` under
the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.sources import lines, tables


def read_observation_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed positional scan of the raw observation export (fixed schema)."""
    return lines.read_observation_file(tables.observation_lines(spark, data_dir))


def read_location_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed positional scan of the raw station file."""
    return lines.read_location_file(tables.location_lines(spark, data_dir))


def read_dirty_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station id text, rolled-over day, mean temperature and hours per kept raw line."""
    return lines.read_dirty_observations(tables.observation_lines(spark, data_dir))


def station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station id text to district name from the raw station file."""
    return lines.station_lookup(tables.location_lines(spark, data_dir))


def parse_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly district sentences read back into typed district-month rows."""
    return lines.parse_monthly_report(tables.report_lines(spark, data_dir))


def read_extreme_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-year extreme-day counts from the tab-separated export, later lines winning."""
    return lines.read_extreme_counts(tables.extreme_lines(spark, data_dir))
