"""District and calendar summaries of the typed observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.dates import strict_mdy
from pluvio.functions.numbers import (
    count_present,
    is_present,
    round_quotient,
    round_total,
    total_of,
    total_value,
)
from pluvio.operators.joins import rollup_by_district

# Agricultural season labels: months 4-8, and every other month.
SEASON_APR_AUG = "Season (Apr-Aug)"
SEASON_SEP_MAR = "Season (Sep-Mar)"


def dated(obs: DataFrame, *cols: str, keep_undated: bool = False) -> DataFrame:
    """Project ``cols`` plus the strictly parsed day and its year and month."""
    d = strict_mdy("date_str")
    out = obs.select(*cols, d.alias("obs_date"))
    if not keep_undated:
        out = out.where(F.col("obs_date").isNotNull())
    return out.withColumn("year", F.year("obs_date")).withColumn("month", F.month("obs_date"))


def district_monthly_summary(obs: DataFrame, loc: DataFrame) -> DataFrame:
    """Total precipitation hours and mean daily temperature per district-month.

    Rows with an unreadable day are dropped. NULL or NaN measures count as 0 and
    the row still counts, which lowers the mean. Both figures are rounded half
    away from zero to whole numbers. Repeated rows count again.
    """
    return finish_monthly(monthly_totals(
        dated(obs, "location_id", "precipitation_hours", "temperature_2m_mean"), loc))


def monthly_totals(rows: DataFrame, loc: DataFrame) -> DataFrame:
    """Sums ``p`` and ``t`` of precipitation hours and mean temperature and the row count ``n``
    per district, year and month."""
    return rollup_by_district(
        rows,
        loc,
        ["year", "month"],
        [("p", total_of("precipitation_hours"), "total"), ("t", total_of("temperature_2m_mean"), "total"),
         ("n", F.count(F.lit(1)), "sum")],
    )


def finish_monthly(totals: DataFrame) -> DataFrame:
    """The district-month summary of ``monthly_totals``."""
    return totals.select(
        F.col("city_name").alias("district"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        round_total("p", F.lit(1), 0).alias("total_precipitation_hours"),
        round_total("t", "n", 0).alias("mean_temperature"),
    )


def monthly_precipitation(obs: DataFrame) -> DataFrame:
    """Precipitation hours per year and month over all stations, unrounded.

    No station join, so unknown and NULL ids count. NULL or NaN hours count as 0.
    """
    rows = dated(obs, "precipitation_hours")
    return rows.groupBy("year", "month").agg(total_of("precipitation_hours").alias("p")).select(
        "year", "month", total_value("p").alias("total_precipitation_hours"))


def with_season(df: DataFrame, month_col: str = "month", first: int = 4, last: int = 8) -> DataFrame:
    """Months ``first``..``last`` form one season; every other month, NULL included, the other."""
    m = F.col(month_col)
    return df.withColumn(
        "agricultural_season",
        F.when(m.between(first, last), F.lit(SEASON_APR_AUG)).otherwise(F.lit(SEASON_SEP_MAR)),
    )


def seasonal_evapotranspiration(obs: DataFrame, loc: DataFrame) -> DataFrame:
    """Mean reference evapotranspiration per district, season and calendar year.

    Seasons do not cross years; rows with an unreadable day fall into the
    September-March season with a NULL year. NULL and NaN values are skipped; 4 decimals.
    """
    rows = with_season(dated(obs, "location_id", "et0_fao_evapotranspiration", keep_undated=True))
    g = rollup_by_district(
        rows,
        loc,
        ["agricultural_season", "year"],
        [("s", total_of("et0_fao_evapotranspiration"), "total"),
         ("n", count_present("et0_fao_evapotranspiration"), "sum")],
    )
    return g.select(
        F.col("city_name").alias("district"),
        "agricultural_season",
        F.col("year").cast("int").alias("year"),
        round_total("s", "n", 4).alias("avg_evapotranspiration"),
    )


def radiation_share(obs: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Share of shortwave energy delivered on days above ``threshold``, per year-month.

    Pooled over all stations; only rows with a value take part. The share is
    ``100 * high / total`` to 2 decimals, NULL when the total is 0.
    """
    r = F.col("shortwave_radiation_sum")
    rows = dated(obs, "shortwave_radiation_sum", keep_undated=True).where(is_present(r))
    g = rows.groupBy("year", "month").agg(
        total_of(r).alias("total"),
        total_of(F.when(r > threshold, r)).alias("high"),
    )
    total, high = total_value("total"), total_value("high")
    exact = (F.col("total.rest") == 0) & (F.col("high.rest") == 0)
    share = round_quotient(F.col("high.exact") * F.lit(100), "total.exact", 2)
    return g.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        total.alias("total_radiation"),
        high.alias("high_radiation_sum"),
        F.when(exact, share).otherwise(F.when(total != 0, F.round(high * 100 / total, 2))).alias("percentage_above"),
    )
