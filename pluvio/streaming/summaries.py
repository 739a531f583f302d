"""Summaries kept current while observations arrive as a stream.

Observations land as Parquet files in a folder. A Structured Streaming query reads
them in arrival order, reduces each micro-batch to one row per group with the batch
operators, and adds those sums to the result table. A row that arrives months after
its day still reaches its group, and the table holds one row per group, which is
bounded by the calendar and the districts, not by the observations.

Every micro-batch writes a new snapshot ``<table>/version=<batch id>`` built on the
previous one (see ``pluvio.sources.sinks``). After a stop, the restarted query repeats
the unfinished batch, which starts from the same snapshot and rewrites the same
version, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pluvio.functions.numbers import add_totals
from pluvio.operators.rankings import extreme_days_by_city_year
from pluvio.operators.summaries import dated, finish_monthly, monthly_totals
from pluvio.schema import TYPED_OBSERVATION_SCHEMA
from pluvio.sources.sinks import read_latest, write_version


def observation_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Observation files arriving in ``landing``, with the fixed schema."""
    reader = spark.readStream.schema(TYPED_OBSERVATION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _start(obs: DataFrame, table: str, checkpoint: str, name: str | None,
           reduce: Callable[[DataFrame], DataFrame], add: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Run ``reduce`` on every micro-batch and ``add`` its rows to the newest snapshot."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = reduce(batch)
        current = read_latest(batch.sparkSession, table, before=batch_id)
        write_version(fresh if current is None else add(current.unionByName(fresh)), table, batch_id)

    writer = obs.writeStream.option("checkpointLocation", checkpoint)
    return (writer.queryName(name) if name else writer).foreachBatch(apply).start()


def _add_monthly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("city_name", "year", "month").agg(
        add_totals("p").alias("p"), add_totals("t").alias("t"), F.sum("n").alias("n"))


def start_district_monthly_summary(spark: SparkSession, landing: str, loc: DataFrame, table: str,
                                   checkpoint: str, files_per_batch: int | None = None,
                                   name: str | None = None) -> StreamingQuery:
    """Keep the sums behind the district-month summary current, under the batch summary's rules."""
    def reduce(batch: DataFrame) -> DataFrame:
        return monthly_totals(dated(batch, "location_id", "precipitation_hours", "temperature_2m_mean"), loc)

    return _start(observation_stream(spark, landing, files_per_batch), table, checkpoint, name, reduce, _add_monthly)


def read_district_monthly_summary(spark: SparkSession, table: str) -> DataFrame:
    """The current district-month summary kept by the stream."""
    totals = read_latest(spark, table)
    if totals is None:
        return spark.createDataFrame([], "district string, year int, month int, "
                                         "total_precipitation_hours bigint, mean_temperature bigint")
    return finish_monthly(totals)


def _add_extreme(rows: DataFrame) -> DataFrame:
    return rows.groupBy("city_name", "event_year").agg(F.sum("extreme_event_days").alias("extreme_event_days"))


def start_extreme_days_by_city_year(spark: SparkSession, landing: str, loc: DataFrame, table: str,
                                    checkpoint: str, files_per_batch: int | None = None,
                                    name: str | None = None) -> StreamingQuery:
    """Keep extreme-day counts per district and year current (NULL day: NULL year)."""
    return _start(observation_stream(spark, landing, files_per_batch), table, checkpoint, name,
                  lambda batch: extreme_days_by_city_year(batch, loc), _add_extreme)


def read_extreme_days_by_city_year(spark: SparkSession, table: str) -> DataFrame:
    """The current extreme-day counts kept by the stream."""
    counts = read_latest(spark, table)
    if counts is None:
        return spark.createDataFrame([], "city_name string, event_year int, extreme_event_days bigint")
    return counts
