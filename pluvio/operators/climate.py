"""Long views of the stations' merged daily records: water deficits and climate trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.numbers import count_present, is_present, total_of, total_value
from pluvio.operators.deliveries import merge_deliveries
from pluvio.operators.joins import broadcast_if_small, rollup_by_district
from pluvio.operators.summaries import with_season
from pluvio.sources.sinks import stored


def seasonal_water_deficit(obs: DataFrame, loc: DataFrame) -> DataFrame:
    """The most water that a district's crops lacked over any run of days of a season.

    A day's loss is the mean of evapotranspiration less precipitation over the district's
    records that have both. September to March is one season, named after the year it begins in.
    Days without records lose nothing. The deficit is 0, without days, if no run loses water.
    """
    records = merge_deliveries(None, obs, ["et0_fao_evapotranspiration", "precipitation_sum"])
    records = records.where(is_present("et0_fao_evapotranspiration") & is_present("precipitation_sum"))
    days = rollup_by_district(records, loc, ["obs_date"], [
        ("lost", total_of("et0_fao_evapotranspiration"), "total"), ("gained", total_of("precipitation_sum"), "total"),
        ("n", F.count(F.lit(1)), "sum")])
    month = F.month("obs_date")
    days = with_season(days.withColumn("month", month)).select(
        F.col("city_name").alias("district"), "agricultural_season", (F.year("obs_date") - F.when(month <= 3, 1).otherwise(0)).alias("year"),
        "obs_date", ((total_value("lost") - total_value("gained")) / F.col("n")).alias("loss"))
    # A season has at most 213 days, so these windows stay small.
    in_order = Window.partitionBy("district", "agricultural_season", "year").orderBy("obs_date")
    before = F.coalesce(F.sum("loss").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    days = days.withColumn("before", before)
    days = days.withColumn("start", F.min(F.struct("before", "obs_date")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    run = F.struct((F.col("before") + F.col("loss") - F.col("start.before")).alias("total"),
                   F.col("start.obs_date").alias("first"), F.col("obs_date").alias("last"))
    worst = days.groupBy("district", "agricultural_season", "year").agg(F.count(F.lit(1)).alias("days"), F.max(run).alias("run"))
    lacking = F.col("run.total") > 0
    return worst.select(
        "district", "agricultural_season", "year", "days", F.when(lacking, F.col("run.total")).otherwise(0.0).alias("water_deficit"),
        F.when(lacking, F.col("run.first")).alias("first_day"), F.when(lacking, F.col("run.last")).alias("last_day"))


# Changes between two monthly means that are this small count as none.
NO_CHANGE = 1e-9
# The median is looked for among the values between two estimated quantiles around it.
QUANTILE_ACCURACY = 10_000
_GROUP = ["district", "measure"]


def _changes_per_decade(values: Column) -> Column:
    """For (year, value) pairs in order of year: the change between each two of them, per decade."""
    def change(first: Column, second: Column) -> Column:
        difference = second.value - first.value
        return F.when(F.abs(difference) <= NO_CHANGE, 0.0).otherwise(10 * difference / (second.year - first.year))

    return F.flatten(F.transform(values, lambda first, i: F.transform(
        F.slice(values, i + 2, F.size(values)), lambda second: change(first, second))))


def _medians(values: DataFrame) -> DataFrame:
    """The exact median of ``value`` per district and measure.

    Estimated quantiles first narrow the values down to a few thousandths around the middle;
    only these are put in order, equal ones together, so no task orders a whole district.
    """
    margin = 2 / QUANTILE_ACCURACY
    around = values.groupBy(*_GROUP).agg(
        F.percentile_approx("value", [0.5 - margin, 0.5 + margin], QUANTILE_ACCURACY).alias("around"), F.count(F.lit(1)).alias("n"))
    # Written out, the real size of this list is known: one row for each district and measure.
    around = stored(around.select(F.col("district").alias("d"), F.col("measure").alias("m"), "around", "n"), "middle-ranges")
    placed = values.join(broadcast_if_small(around), F.col("district").eqNullSafe(F.col("d")) & (F.col("measure") == F.col("m")))
    low, high = F.get("around", F.lit(0)), F.get("around", F.lit(1))
    # All values below the range count as one, just under it.
    placed = placed.where(F.col("value") <= high).withColumn("value", F.when(F.col("value") >= low, F.col("value")))
    counted = placed.groupBy(*_GROUP, "n", "value").agg(F.count(F.lit(1)).alias("times"))
    upto = F.sum("times").over(Window.partitionBy(*_GROUP).orderBy(F.col("value").asc_nulls_first()))
    counted = counted.withColumn("upto", upto)
    lower, upper = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("upto") >= rank, F.col("value")))

    return counted.groupBy(*_GROUP).agg(((at(lower) + at(upper)) / 2).alias("trend_per_decade"))


def climate_trends(obs: DataFrame, loc: DataFrame) -> DataFrame:
    """Whether each district grows warmer or wetter, how fast, and how sure that is.

    Each station is compared with itself only, the same calendar month in different years, so
    stations that come and go shift nothing. The trend is the median change per decade; ``z``
    is the seasonal Mann-Kendall statistic, beyond about 2 or -2 for a sure trend.
    """
    records = merge_deliveries(None, obs, ["temperature_2m_mean", "precipitation_sum"])
    sources = {"temperature": "temperature_2m_mean", "precipitation": "precipitation_sum"}
    totals = [F.struct(F.lit(name).alias("measure"), total_of(c).alias("total"), count_present(c).alias("n")) for name, c in sources.items()]
    months = records.groupBy("location_id", F.month("obs_date").alias("month"), F.year("obs_date").alias("year")).agg(F.array(*totals).alias("means"))
    means = months.select("location_id", "month", "year", F.inline("means")).where("n > 0")
    # A station has one value a year here, so these arrays grow with the years only.
    series = means.groupBy("location_id", "measure", "month").agg(
        F.array_sort(F.collect_list(F.struct("year", (total_value("total") / F.col("n")).alias("value")))).alias("values"))
    series = series.where(F.size("values") > 1)
    names = loc.select("location_id", F.col("city_name").alias("district")).distinct()
    series = stored(series.join(broadcast_if_small(names), "location_id").select(
        *_GROUP, F.size("values").cast("bigint").alias("n"), _changes_per_decade(F.col("values")).alias("changes")), "monthly-changes")

    def number(condition) -> Column:
        return F.sum(F.size(F.filter("changes", condition)).cast("bigint"))

    n = F.col("n")
    counts = series.groupBy(*_GROUP).agg(
        F.sum(F.size("changes").cast("bigint")).alias("pairs"), number(lambda c: c > 0).alias("rising"),
        number(lambda c: c < 0).alias("falling"), (F.sum(n * (n - 1) * (2 * n + 5)) / 18).alias("variance"))
    medians = _medians(series.select(*_GROUP, F.explode("changes").alias("value")))
    medians = medians.select(F.col("district").alias("d"), F.col("measure").alias("m"), "trend_per_decade")
    score = F.col("rising") - F.col("falling")
    return counts.join(medians, F.col("district").eqNullSafe(F.col("d")) & (F.col("measure") == F.col("m"))).select(
        *_GROUP, "pairs", "rising", "falling", "trend_per_decade", ((score - F.signum(score)) / F.sqrt("variance")).alias("z"))
