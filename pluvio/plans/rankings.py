"""Plans for rankings, extreme days and arg-max selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators import rankings, spells, summaries
from pluvio.operators.statistics import describe_columns
from pluvio.sources import tables
from pluvio.sources.sinks import stored


def hottest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hottest rows of districts ranked by mean daily maximum temperature."""
    return rankings.hottest_cities(
        tables.observations(spark, data_dir), tables.locations(spark, data_dir)
    )


def extreme_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extreme days per district, dense-ranked by count.

    The per-district counts are read twice (their distinct values are ranked,
    then joined back), so the small count table is written once.
    """
    counts = rankings.extreme_days_by_city(
        tables.observations(spark, data_dir), tables.locations(spark, data_dir)
    )
    return rankings.rank_extreme_cities(stored(counts, "extreme-days-by-city"))


def hottest_month_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the month with the highest mean daily maximum temperature."""
    return rankings.hottest_month_per_year(tables.observations(spark, data_dir))


def weekly_max_in_hottest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly maximum temperature within each year's hottest month."""
    return rankings.weekly_max_in_hottest_months(tables.observations(spark, data_dir))


def wettest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year-month with the most precipitation hours over all stations."""
    return rankings.wettest_month(tables.observations(spark, data_dir))


def radiation_share_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of the monthly radiation share."""
    share = summaries.radiation_share(tables.observations(spark, data_dir))
    return describe_columns(share, [("percentage_above", "percentage_above")])


def district_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district and year, the longest run of consecutive dry days at any station."""
    return spells.longest_dry_spells(tables.observations(spark, data_dir), tables.locations(spark, data_dir))
