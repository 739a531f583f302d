"""Merging repeated and late deliveries into one current record per station and day.

The merge is an ordinary aggregate: per ``(location_id, obs_date)`` the
greatest struct of ``(ingested_at, <columns in table order>)``. Struct order
compares field by field with NULL lowest and NaN highest, which is exactly the
tie-break wanted, and ``max`` combines map-side, so a station delivered again
and again is reduced before the shuffle. Because ``max`` is associative,
commutative and idempotent, merging batches one by one gives the same table as
merging everything at once, and re-merging an old delivery changes nothing.

The merged table is kept in months. A delivery rewrites only the months that it has
rows of, in a new folder; a small list says which folder holds each month now. The list
is written last, so a job that dies leaves the table as it was, and repeating it
rewrites the same folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.functions.dates import strict_mdy
from pluvio.schema import TYPED_OBSERVATION_SCHEMA
from pluvio.session import join_path
from pluvio.sources.sinks import latest_version, version_path, write_version

KEY = ["location_id", "obs_date"]
COLUMNS = [f.name for f in TYPED_OBSERVATION_SCHEMA.fields]
MERGED_SCHEMA = T.StructType(
    [TYPED_OBSERVATION_SCHEMA["location_id"], T.StructField("obs_date", T.DateType())]
    + [f for f in TYPED_OBSERVATION_SCHEMA.fields if f.name != "location_id"]
)


def with_day(obs: DataFrame) -> DataFrame:
    return obs.withColumn("obs_date", strict_mdy("date_str"))


def mergeable(obs: DataFrame) -> DataFrame:
    """Rows with a station and a readable day."""
    return with_day(obs).where(F.col("location_id").isNotNull() & F.col("obs_date").isNotNull())


def quarantined(obs: DataFrame) -> DataFrame:
    """Rows that cannot be merged: no station or no readable day."""
    d = with_day(obs)
    return d.where(F.col("location_id").isNull() | F.col("obs_date").isNull()).select(
        *COLUMNS,
        F.when(F.col("location_id").isNull(), F.lit("no_station"))
        .otherwise(F.lit("no_valid_day")).alias("reason"),
    )


def merge_deliveries(current: DataFrame | None, batch: DataFrame,
                     columns: Sequence[str] = COLUMNS) -> DataFrame:
    """The current record per station and day after applying ``batch``.

    ``current`` is an earlier merge result (or None); ``batch`` has the
    observation columns. The latest ``ingested_at`` wins; among equal load
    times, the row greatest in table order (NULL lowest, NaN highest).

    With fewer ``columns``, only those are returned beside the key. Columns behind the
    last of them can't change which values win, so they aren't read.
    """
    last = max(COLUMNS.index(c) for c in columns if c != "ingested_at")
    compared = [c for c in COLUMNS[: last + 1] if c not in ("location_id", "ingested_at")]
    rows = mergeable(batch).select(*KEY, *compared, "ingested_at")
    if current is not None:
        rows = current.select(*KEY, *compared, "ingested_at").unionByName(rows)
    latest = rows.groupBy(*KEY).agg(F.max(F.struct("ingested_at", *compared)).alias("__w"))
    return latest.select(*KEY, *[F.col(f"__w.{c}").alias(c) for c in columns if c != "location_id"])


def _month() -> Column:
    """The year and month of a day as one number, such as 202003."""
    return (F.year("obs_date") * 100 + F.month("obs_date")).alias("part_month")


def _month_versions(spark: SparkSession, table_base: str, before: int | None) -> dict[int, int]:
    """Which version holds each month of the newest complete table."""
    months = join_path(table_base, "months")
    version = latest_version(spark, months, before)
    if version is None:
        return {}
    return {r.part_month: r.held_by for r in spark.read.parquet(version_path(months, version)).collect()}


def _read_months(spark: SparkSession, table_base: str, held_by: dict[int, int]) -> DataFrame:
    rows = join_path(table_base, "rows")
    paths = [join_path(version_path(rows, v), f"part_month={m}") for m, v in sorted(held_by.items())]
    return spark.read.schema(MERGED_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], MERGED_SCHEMA)


def read_merged(spark: SparkSession, table_base: str, before: int | None = None) -> DataFrame:
    """The merged table as of its newest complete version (older than ``before`` if given)."""
    return _read_months(spark, table_base, _month_versions(spark, table_base, before))


def apply_delivery(spark: SparkSession, batch: DataFrame, table_base: str, quarantine_base: str,
                   batch_id: int) -> DataFrame:
    """Merge one delivery into the table at ``table_base`` and return the merged table.

    The batch's unmergeable rows go to ``quarantine_base/version=<batch_id>``. The months
    that the batch has rows of are merged with what the newest complete version before it
    holds and written anew; all others keep their files. Re-running a batch id rewrites
    the same folders, so a restart after a stop neither loses nor doubles rows.
    """
    write_version(quarantined(batch), quarantine_base, batch_id)
    held_by = _month_versions(spark, table_base, before=batch_id)
    # One number for each calendar month of the delivery.
    touched = [r.part_month for r in mergeable(batch).select(_month()).distinct().collect()]
    current = _read_months(spark, table_base, {m: v for m, v in held_by.items() if m in touched})
    merged = merge_deliveries(current, batch).withColumn("part_month", _month())
    # Rebalancing gives files of a good size: large months are split, small ones aren't.
    write_version(merged.hint("rebalance", F.col("part_month")), join_path(table_base, "rows"), batch_id, ["part_month"])
    held_by |= dict.fromkeys(touched, batch_id)
    months = spark.createDataFrame(sorted(held_by.items()), "part_month int, held_by int")
    write_version(months.coalesce(1), join_path(table_base, "months"), batch_id)
    return _read_months(spark, table_base, held_by)
