"""Rankings and arg-max selections.

None of these sorts or ranks the full table in one partition:

* top-k lists use ``orderBy(...).limit(k)``, which Spark runs as a distributed
  top-k (each partition keeps k rows), and rank only those k rows;
* dense ranks over many groups are computed on the *distinct values* being
  ranked, a set far smaller than the groups, then joined back;
* per-group arg-max picks use ``max``/``min`` over a struct, an ordinary
  aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.dates import strict_mdy
from pluvio.functions.numbers import (
    count_present,
    is_present,
    mean_key,
    round_ratio,
    round_total,
    total_of,
)
from pluvio.operators.joins import broadcast_if_small, rollup_by_district
from pluvio.operators.summaries import dated, monthly_precipitation


def hottest_cities(obs: DataFrame, loc: DataFrame, n: int = 10) -> DataFrame:
    """Districts ranked by mean daily maximum temperature; the first ``n`` rows.

    The dense rank is by the unrounded mean, highest first, NULL means last;
    rows are ordered by rank then city (NULL first) and cut by rows, not ranks.
    """
    g = rollup_by_district(
        obs.select("location_id", "temperature_2m_max"), loc, [],
        [("s", total_of("temperature_2m_max"), "total"), ("c", count_present("temperature_2m_max"), "sum")],
    )
    g = g.select(
        F.col("city_name").alias("city"),
        mean_key("s", "c").alias("mean"),
        round_total("s", "c", 2).alias("avg_max_temp"),
    )
    # Every row ranked above a top-n row is itself among the top n rows, so the
    # dense rank of the first n rows can be computed on those rows alone.
    order = [F.col("mean").desc_nulls_last(), F.col("city").asc_nulls_first()]
    top = g.orderBy(*order).limit(n)
    w = Window.orderBy(F.col("mean").desc_nulls_last())
    return top.select(
        F.dense_rank().over(w).cast("int").alias("rank"), "city", "avg_max_temp"
    ).orderBy(F.col("rank"), F.col("city").asc_nulls_first())


def dense_rank_desc(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """Dense rank of ``value``, highest first, computed over its distinct values."""
    distinct = df.select(value).distinct()
    ranked = distinct.select(
        value, F.dense_rank().over(Window.orderBy(F.col(value).desc_nulls_last())).alias(rank_col)
    )
    return df.join(broadcast_if_small(ranked), value, "inner")


def is_extreme(rain_mm: float = 10.0, gust_kmh: float = 40.0):
    """Both strict thresholds; NULL or NaN in either means not extreme."""
    p, g = F.col("precipitation_sum"), F.col("wind_gusts_10m_max")
    return is_present(p) & is_present(g) & (p > rain_mm) & (g > gust_kmh)


def extreme_days_by_city_year(obs: DataFrame, loc: DataFrame, rain_mm: float = 10.0,
                              gust_kmh: float = 40.0) -> DataFrame:
    """Extreme rows per district and calendar year (rows, not distinct dates).

    Rows with an unreadable day count under a NULL year.
    """
    rows = obs.where(is_extreme(rain_mm, gust_kmh)).select(
        "location_id", F.year(strict_mdy("date_str")).alias("event_year")
    )
    g = rollup_by_district(rows, loc, ["event_year"], [("n", F.count(F.lit(1)), "sum")])
    return g.select(
        "city_name",
        F.col("event_year").cast("int").alias("event_year"),
        F.col("n").cast("bigint").alias("extreme_event_days"),
    )


def extreme_days_by_city(obs: DataFrame, loc: DataFrame, rain_mm: float = 10.0,
                         gust_kmh: float = 40.0) -> DataFrame:
    """Extreme rows per district (rows, not distinct dates); districts without any are absent."""
    rows = obs.where(is_extreme(rain_mm, gust_kmh)).select("location_id")
    g = rollup_by_district(rows, loc, [], [("n", F.count(F.lit(1)), "sum")])
    return g.select("city_name", F.col("n").cast("bigint").alias("extreme_event_days"))


def rank_extreme_cities(counts: DataFrame) -> DataFrame:
    """Dense rank of districts by extreme-day count, highest first, no limit."""
    ranked = dense_rank_desc(counts, "extreme_event_days")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "city_name", "extreme_event_days"
    )


def extreme_city_ranking(obs: DataFrame, loc: DataFrame, rain_mm: float = 10.0,
                         gust_kmh: float = 40.0) -> DataFrame:
    """Extreme rows per district, dense-ranked by count (highest first), no limit."""
    return rank_extreme_cities(extreme_days_by_city(obs, loc, rain_mm, gust_kmh))


def _monthly_max_temperature(obs: DataFrame) -> DataFrame:
    """One pass: per (year, month, ISO week) the maximum and the month-mean parts."""
    rows = dated(obs, "temperature_2m_max").select(
        "year", "month", F.weekofyear("obs_date").alias("week"), F.col("temperature_2m_max").alias("t"))
    return rows.groupBy("year", "month", "week").agg(
        F.max(F.when(is_present("t"), F.col("t"))).alias("max_t"), total_of("t").alias("s"), count_present("t").alias("c")
    )


def _hottest_months(monthly: DataFrame) -> DataFrame:
    """Per year, the month with the highest mean (``s / c``); ties to the lowest month."""
    monthly = monthly.where(F.col("c") > 0)
    best = monthly.groupBy("year").agg(
        F.max(F.struct(mean_key("s", "c").alias("mean"), (-F.col("month")).alias("neg_month"),
                       F.col("s"), F.col("c"))).alias("b")
    )
    return best.select(
        "year",
        (-F.col("b.neg_month")).alias("month"),
        F.col("b.s").alias("s"),
        F.col("b.c").alias("c"),
    )


def hottest_month_per_year(obs: DataFrame) -> DataFrame:
    """Per calendar year, the month with the highest mean daily maximum temperature.

    Ties go to the lowest month; months with no value cannot win.
    """
    rows = dated(obs, "temperature_2m_max").select(
        "year", "month", F.col("temperature_2m_max").alias("t"))
    monthly = rows.groupBy("year", "month").agg(total_of("t").alias("s"), count_present("t").alias("c"))
    best = _hottest_months(monthly)
    return best.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        round_total("s", "c", 2).alias("avg_temp"),
    )


def weekly_max_in_hottest_months(obs: DataFrame) -> DataFrame:
    """Weekly maximum temperature within each year's hottest month.

    Weeks are ISO week numbers paired with the calendar year and clipped to the
    month; a week whose values are all missing shows a NULL maximum.

    One scan builds the weekly table (at most 53 weeks x 12 months per year,
    however large the input); the month means and each year's hottest month
    are windows over that small table, hash-partitioned once by year.
    """
    weekly = _monthly_max_temperature(obs).repartition("year")
    by_month = Window.partitionBy("year", "month")
    month_total = F.struct(F.sum("s.exact").over(by_month).cast("decimal(28,4)").alias("exact"), F.sum("s.rest").over(by_month).alias("rest"))
    weekly = weekly.withColumn("month_total", month_total).withColumn("month_count", F.sum("c").over(by_month))
    rank_key = F.when(F.col("month_count") > 0, F.struct(
        mean_key("month_total", "month_count").alias("mean"), (-F.col("month")).alias("neg_month")
    ))
    keyed = weekly.withColumn("k", rank_key)
    keyed = keyed.withColumn("best", F.max("k").over(Window.partitionBy("year")))
    picked = keyed.where(F.col("k") == F.col("best"))
    return picked.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("week").cast("int").alias("week"),
        F.round(F.col("max_t"), 2).cast("double").alias("max_temperature"),
    )


def wettest_month(obs: DataFrame) -> DataFrame:
    """The single year-month with the most precipitation hours over all stations.

    Ties go to the month whose ``year-month`` text (unpadded month) sorts first;
    no row unless the largest total is above 0.
    """
    m = monthly_precipitation(obs)
    key = F.concat_ws("-", F.col("year").cast("string"), F.col("month").cast("string"))
    return (
        m.where(F.col("total_precipitation_hours") > 0)
        .orderBy(F.col("total_precipitation_hours").desc(), key.asc())
        .limit(1)
    )


def month_name(month_col: str = "month"):
    """Full English month name of a month number."""
    return F.date_format(F.make_date(F.lit(2000), F.col(month_col), F.lit(1)), "MMMM")


def peak_precipitation_month(monthly: DataFrame, first_seen: Column | None = None) -> DataFrame:
    """Per district, the calendar month with the highest average monthly total.

    Input is the district-month summary (rounded totals); NULL districts are left
    out. Ties go to the month with the lowest ``first_seen``: by default its earliest
    year, then the month compared as text. The average is shown to 2 decimals.
    """
    if first_seen is None:
        first_seen = F.struct("year", F.col("month").cast("string"))
    per_month = (
        monthly.where(F.col("district").isNotNull())
        .groupBy("district", "month")
        .agg(
            F.sum("total_precipitation_hours").alias("s"),
            F.count(F.lit(1)).alias("c"),
            F.min(first_seen).alias("first_seen"),
        )
    )
    best = per_month.groupBy("district").agg(
        F.min(F.struct(
            (-(F.col("s").cast("double") / F.col("c"))).alias("neg_mean"), "first_seen", "month", "s", "c",
        )).alias("b")
    )
    return best.select(
        "district",
        month_name("b.month").alias("month_name"),
        round_ratio(F.col("b.s").cast("decimal(38,0)"), "b.c", 2).alias("average_precipitation"),
    )


def ranked_wettest_districts(monthly: DataFrame, n: int = 5, first_seen: Column | None = None) -> DataFrame:
    """The ``n`` districts with the most precipitation hours (sum of rounded monthly totals), by rank.

    Ties go to the district with the lowest ``first_seen``, by default its name.
    """
    first_seen = F.col("district") if first_seen is None else first_seen
    totals = (
        monthly.where(F.col("district").isNotNull())
        .groupBy("district")
        .agg(F.sum("total_precipitation_hours").cast("bigint").alias("total_precipitation_hours"),
             F.min(first_seen).alias("first_seen"))
    )
    order = [F.col("total_precipitation_hours").desc(), F.col("first_seen").asc()]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "district", "total_precipitation_hours")


def wettest_districts(monthly: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` districts with the most precipitation hours, without their ranks."""
    return ranked_wettest_districts(monthly, n).drop("rank")
