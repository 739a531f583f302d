"""Typed tables of a weather data folder.

A data folder holds one Parquet dataset per table (``observations``,
``locations``, ``observation_lines``, ``location_lines``, ``report_lines``,
``extreme_lines``). Readers apply the canonical schema's column selection
lazily, so Catalyst prunes unread columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.schema import OBSERVATION_SCHEMA
from pluvio.session import join_path
from pluvio.sources.lines import typed_value

TABLES = (
    "observations",
    "locations",
    "observation_lines",
    "location_lines",
    "report_lines",
    "extreme_lines",
)


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "locations")


def observation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observation_lines")


def location_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "location_lines")


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_lines")


def extreme_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extreme_lines")


def read_observation_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated observation files with one header line, by position.

    Values follow the rules of ``read_observation_file``, except that empty text is
    NULL, as the writers leave NULL empty. Nothing is inferred.
    """
    as_text = ", ".join(f"`{f.name}` string" for f in OBSERVATION_SCHEMA.fields)
    rows = spark.read.schema(as_text).option("header", True).option("enforceSchema", True).csv(path)
    return rows.selectExpr(*[f"{typed_value(f.name, f.dataType)} AS {f.name}" for f in OBSERVATION_SCHEMA.fields])
