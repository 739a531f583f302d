"""Jobs over the raw comma-separated export, line by line.

They keep the conventions of a line-oriented batch job: lines are trimmed,
quotes are ordinary characters, bad numbers count as 0, out-of-range dates roll
over, and station ids are compared as text against the raw station file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.numbers import round_total, total_of, total_value
from pluvio.functions.text import ordinal
from pluvio.operators.joins import fits_broadcast, rollup_by_district
from pluvio.sources.lines import (
    ACCEPTED,
    REJECT_UNKNOWN_STATION,
    classify_observation_lines,
    read_dirty_observations,
    station_lookup,
)

#: Copies of a station list too large to broadcast, among which each station's lines are dealt out.
STATION_COPIES = 32


def validate_observation_lines(observation_lines: DataFrame, location_lines: DataFrame,
                               keep_lines: bool = False) -> DataFrame:
    """Every raw observation line as accepted or rejected with a reason.

    Checks apply in order: ``header``, ``short``, ``bad_date``,
    ``unknown_station``, else ``accepted``. ``zero_filled`` counts, for accepted
    lines, how many of the temperature and precipitation-hours fields were not
    numbers; it is NULL for rejected lines. With ``keep_lines`` the input's columns
    stay beside the verdict.
    """
    c = classify_observation_lines(observation_lines)
    known = station_lookup(location_lines).select("location_id", F.lit(True).alias("known"))
    # Rejected lines have no station to look for. A NULL id would gather them in one
    # task of a shuffled join, so each gets a text that no station has.
    station = F.when(F.col("shape_status").isNull(), F.col("location_id")).otherwise(
        F.concat(F.lit("\n"), F.col("line_no").cast("string")))
    c = c.withColumn("location_id", station)
    if fits_broadcast(known):
        j = c.join(F.broadcast(known), "location_id", "left")
    else:
        # One station may hold a third of all lines; they spread over several copies of the station list.
        copies = known.withColumn("station_copy", F.explode(F.sequence(F.lit(0), F.lit(STATION_COPIES - 1))))
        j = c.withColumn("station_copy", F.pmod(F.xxhash64("line_no"), F.lit(STATION_COPIES)).cast("int")).join(copies, ["location_id", "station_copy"], "left")
    status = F.coalesce(
        F.col("shape_status"),
        F.when(F.col("known").isNull(), F.lit(REJECT_UNKNOWN_STATION)),
        F.lit(ACCEPTED),
    )
    return j.select(
        *(observation_lines.columns if keep_lines else ["line_no"]),
        status.alias("status"),
        F.when(status == ACCEPTED, F.col("zero_filled")).cast("int").alias("zero_filled"),
    )


def district_weather_report(observation_lines: DataFrame, location_lines: DataFrame) -> DataFrame:
    """Per district, year and month from the raw export, with its report sentence.

    Kept lines are joined to the station file by id text; total precipitation
    hours (field 13) and mean temperature (field 5) are rounded half away from
    zero to whole numbers. ``line`` is the sentence
    ``<district> had a total precipitation of <total> hours with a mean
    temperature of <mean> for <ordinal> month (Year: <year>)``.
    """
    rows = read_dirty_observations(observation_lines).select(
        "location_id",
        F.year("obs_date").alias("year"),
        F.month("obs_date").alias("month"),
        "precipitation_hours",
        "temperature_2m_mean",
    )
    # Lines whose rolled-over day is out of range form a NULL-year group, dropped
    # after aggregating: a filter on the parsed day itself would be pushed below
    # the parsing projection and re-evaluate the parse per row.
    g = rollup_by_district(
        rows,
        station_lookup(location_lines),
        ["year", "month"],
        [("p", total_of("precipitation_hours"), "total"), ("t", total_of("temperature_2m_mean"), "total"),
         ("n", F.count(F.lit(1)), "sum"),
         ("dated", F.count("year"), "sum")],
    ).where(F.col("dated") > 0)
    out = g.select(
        F.col("city_name").alias("district"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        round_total("p", F.lit(1), 0).alias("total_precipitation_hours"),
        round_total("t", "n", 0).alias("mean_temperature"),
    )
    return monthly_report(out)


def monthly_report(monthly: DataFrame) -> DataFrame:
    """Any district-month summary with its report sentence in ``line``.

    Expects ``district``, ``year``, ``month`` and whole-number
    ``total_precipitation_hours`` and ``mean_temperature``.
    """
    return monthly.withColumn("line", monthly_sentence())


def monthly_sentence():
    """The report sentence of one district-month row."""
    return F.format_string(
        "%s had a total precipitation of %d hours with a mean temperature of %d for %s month (Year: %d)",
        F.col("district"),
        F.col("total_precipitation_hours"),
        F.col("mean_temperature"),
        ordinal("month"),
        F.col("year"),
    )


def wettest_month_report(observation_lines: DataFrame) -> DataFrame:
    """The year-month with the most precipitation hours in the raw export, as a sentence.

    Every kept line counts (no station lookup). Ties go to the first
    ``year-month`` text (unpadded month); no row unless the total is above 0.
    """
    rows = read_dirty_observations(observation_lines).select(
        F.year("obs_date").alias("year"),
        F.month("obs_date").alias("month"),
        "precipitation_hours",
    )
    g = rows.groupBy("year", "month").agg(total_of("precipitation_hours").alias("total"), F.count("year").alias("dated"))
    g = g.where(F.col("dated") > 0)
    key = F.concat_ws("-", F.col("year").cast("string"), F.col("month").cast("string"))
    top = g.where(total_value("total") > 0).orderBy(total_value("total").desc(), key.asc()).limit(1)
    out = top.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        round_total("total", F.lit(1), 0).alias("total_precipitation_hours"),
    )
    line = F.format_string(
        "%s month in %d had the highest total precipitation of %d hr",
        ordinal("month"), F.col("year"), F.col("total_precipitation_hours"),
    )
    return out.withColumn("line", line)
