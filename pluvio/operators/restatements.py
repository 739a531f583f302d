"""Published monthly figures that late or revised deliveries have changed since."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.numbers import round_total, total_of
from pluvio.operators.deliveries import COLUMNS, KEY, mergeable
from pluvio.operators.joins import rollup_by_district


def publication_time(day: Column) -> Column:
    """When a day's month is published: as the following month ends, in UTC."""
    return F.timestamp_seconds(F.unix_date(F.add_months(F.trunc(day, "month"), 2)).cast("bigint") * 86400)


def restated_district_months(obs: DataFrame, loc: DataFrame) -> DataFrame:
    """District months whose published figures differ from today's, or that were never published.

    Both sets of figures follow ``district_monthly_summary``, over one record per station and
    day: the published one comes from the deliveries loaded before publication, the current one
    from all. Both are found in one pass over the deliveries.
    """
    last = max(COLUMNS.index(c) for c in ("precipitation_hours", "temperature_2m_mean"))
    compared = [c for c in COLUMNS[: last + 1] if c not in ("location_id", "ingested_at")]
    record = F.struct("ingested_at", *compared)
    in_time = F.col("ingested_at") < publication_time(F.col("obs_date"))
    records = mergeable(obs).groupBy(*KEY).agg(
        F.max(record).alias("current"), F.max(F.when(in_time, record)).alias("published"))
    records = records.withColumns({"year": F.year("obs_date"), "month": F.month("obs_date")})
    partials = []
    for side in ("current", "published"):
        partials += [(f"{side}_p", total_of(f"{side}.precipitation_hours"), "total"),
                     (f"{side}_t", total_of(f"{side}.temperature_2m_mean"), "total"), (f"{side}_records", F.count(side), "sum")]
    months = rollup_by_district(records, loc, ["year", "month"], partials)
    figures = {}
    for side in ("current", "published"):
        known = F.col(f"{side}_records") > 0
        figures[f"{side}_hours"] = F.when(known, round_total(f"{side}_p", F.lit(1), 0))
        figures[f"{side}_temperature"] = F.when(known, round_total(f"{side}_t", f"{side}_records", 0))
    same = F.col("published_hours").eqNullSafe(F.col("current_hours")) & F.col("published_temperature").eqNullSafe(F.col("current_temperature"))
    return months.withColumns(figures).where(~same | (F.col("published_records") == 0)).select(
        F.col("city_name").alias("district"), "year", "month", "published_hours", "current_hours",
        "published_temperature", "current_temperature", "published_records", "current_records")
