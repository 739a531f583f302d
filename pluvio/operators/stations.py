"""What the stations' merged daily records say: climate anomalies, record quality, zones.

All of these start from one current record per station and day (see
``pluvio.operators.deliveries``), so a day delivered twice counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.functions.numbers import count_present, is_present, total_of, total_value
from pluvio.operators.deliveries import merge_deliveries
from pluvio.operators.joins import rollup_by_district
from pluvio.schema import TYPED_OBSERVATION_SCHEMA
from pluvio.sources.sinks import stored


def _mean(total: str, count: str) -> Column:
    """The mean of a total and its count, NULL without values."""
    return F.when(F.col(count) > 0, total_value(total) / F.col(count))


def monthly_climate_anomalies(obs: DataFrame, loc: DataFrame) -> DataFrame:
    """How far each district's months lie from the district's normal for that calendar month.

    A month's mean covers all records of the district's stations, missing values skipped. The
    normal is the mean of the monthly means over all years, each year weighing the same.
    """
    records = merge_deliveries(None, obs, ["temperature_2m_mean", "precipitation_sum"])
    records = records.withColumn("year", F.year("obs_date")).withColumn("month", F.month("obs_date"))
    months = rollup_by_district(records, loc, ["year", "month"], [
        ("t", total_of("temperature_2m_mean"), "total"), ("tn", count_present("temperature_2m_mean"), "sum"),
        ("p", total_of("precipitation_sum"), "total"), ("pn", count_present("precipitation_sum"), "sum"),
    ]).select("city_name", "year", "month", _mean("t", "tn").alias("temperature"), _mean("p", "pn").alias("precipitation"))
    # One row for each year, so a window holds no more rows than there are years.
    over_years = Window.partitionBy("city_name", "month")
    columns = [F.col("city_name").alias("district"), "year", "month"]
    for name in ("temperature", "precipitation"):
        mean, normal = F.col(name), F.avg(name).over(over_years)
        columns += [mean.alias(f"mean_{name}"), normal.alias(f"normal_{name}"), (mean - normal).alias(f"{name}_anomaly")]
    return months.select(*columns)


def _any(conditions: list[Column]) -> Column:
    return reduce(Column.__or__, conditions)


def _exceeds(a: str, b: str) -> Column:
    """Whether one measure is above another; never with a missing value."""
    return is_present(a) & is_present(b) & (F.col(a) > F.col(b))


def station_record_quality(obs: DataFrame) -> DataFrame:
    """How complete and consistent each station's daily record is, per calendar year.

    A station is expected to report every day from its first to its last record. Years in
    between without any record are rows too.
    """
    records = merge_deliveries(None, obs)
    measures = [f.name for f in TYPED_OBSERVATION_SCHEMA.fields if f.dataType == T.DoubleType()]
    hours = F.col("precipitation_hours")
    incomplete = _any([~is_present(m) for m in measures])
    inconsistent = _any([
        _exceeds("temperature_2m_min", "temperature_2m_mean"), _exceeds("temperature_2m_mean", "temperature_2m_max"),
        _exceeds("sunshine_duration", "daylight_duration"), _exceeds("rain_sum", "precipitation_sum"),
        is_present(hours) & ((hours < 0) | (hours > 24)),
    ])
    days = records.select("location_id", "obs_date", F.year("obs_date").alias("year"), incomplete.alias("incomplete"),
                          F.coalesce(inconsistent, F.lit(False)).alias("inconsistent"))
    before = F.lag("obs_date").over(Window.partitionBy("location_id", "year").orderBy("obs_date"))
    years = days.withColumn("gap", F.coalesce(F.datediff("obs_date", before) - 1, F.lit(0))).groupBy("location_id", "year").agg(
        F.min("obs_date").alias("first"), F.max("obs_date").alias("last"), F.max("gap").alias("gap"),
        F.count(F.lit(1)).alias("recorded"), F.count_if("incomplete").alias("incomplete"),
        F.count_if("inconsistent").alias("inconsistent"))
    # Each year stands for itself and for the years without records that follow it.
    station = Window.partitionBy("location_id")
    years = years.withColumns({
        "station_first": F.min("first").over(station), "station_last": F.max("last").over(station),
        "next": F.lead("year").over(station.orderBy("year")),
    }).withColumn("shown", F.explode(F.sequence("year", F.coalesce(F.col("next") - 1, "year"))))
    start = F.greatest("station_first", F.make_date("shown", F.lit(1), F.lit(1)))
    end = F.least("station_last", F.make_date("shown", F.lit(12), F.lit(31)))
    expected = F.datediff(end, start) + 1
    longest = F.greatest("gap", F.datediff("first", start), F.datediff(end, "last"))
    has_records = F.col("shown") == F.col("year")

    def of_records(count: str) -> Column:
        return F.when(has_records, F.col(count)).otherwise(0).cast("int")

    return years.select(
        "location_id", F.col("shown").alias("year"), expected.alias("expected_days"),
        of_records("recorded").alias("recorded_days"),
        F.when(has_records, longest).otherwise(expected).alias("longest_gap"),
        of_records("incomplete").alias("incomplete_days"), of_records("inconsistent").alias("inconsistent_days"),
    )


# Zones are formed over these measures.
ZONE_MEASURES = {
    "mean_temperature": "temperature_2m_mean",
    "mean_precipitation_hours": "precipitation_hours",
    "mean_evapotranspiration": "et0_fao_evapotranspiration",
}
_AXES = ["x", "y", "z"]
# Centres that move less than this have come to rest.
_REST = 1e-9


def _nearest(centres: list[tuple]) -> Column:
    """The squared distance to the nearest centre and that centre's number."""
    def distance(centre: tuple) -> Column:
        return sum((F.pow(F.col(a) - F.lit(v), 2) for a, v in zip(_AXES, centre)), F.lit(0.0))

    return F.array_min(F.array(*[
        F.struct(distance(c).alias("distance"), F.lit(i).alias("zone")) for i, c in enumerate(centres)]))


def _farthest(points: DataFrame, centres: list[tuple]) -> tuple | None:
    """The point farthest from its nearest centre, or None if all points are centres."""
    distance = _nearest(centres).distance if centres else F.lit(1.0)
    far = points.agg(F.max(F.struct(distance.alias("distance"), *_AXES)).alias("far")).first().far
    return tuple(far)[1:] if far and far.distance > 0 else None


def climate_zones(obs: DataFrame, zones: int = 3) -> DataFrame:
    """Groups stations by mean temperature, precipitation hours and evapotranspiration.

    K-means over the standardised means, started from points far apart so that a rerun finds
    the same zones. Zones are numbered from the driest. Stations without one of the means are
    left out. Only the centres come back to the driver.
    """
    records = merge_deliveries(None, obs, list(ZONE_MEASURES.values()))
    totals = records.groupBy("location_id").agg(*[
        c for name, m in ZONE_MEASURES.items() for c in (total_of(m).alias(f"{name}_t"), count_present(m).alias(f"{name}_n"))])
    means = totals.select("location_id", *[_mean(f"{n}_t", f"{n}_n").alias(n) for n in ZONE_MEASURES]).dropna()
    means = stored(means, "station-means")

    spread = means.agg(*[f(n).alias(f"{n}_{f.__name__}") for n in ZONE_MEASURES for f in (F.avg, F.stddev_samp)]).first()
    scaled = []
    for axis, name in zip(_AXES, ZONE_MEASURES):
        deviation = spread[f"{name}_stddev_samp"]
        usable = deviation is not None and 0 < deviation < float("inf")
        value = (F.col(name) - spread[f"{name}_avg"]) / deviation if usable else F.lit(0.0)
        scaled.append(F.round(value, 9).alias(axis))
    points = stored(means.select("*", *scaled), "scaled-station-means")

    centres: list[tuple] = []
    while len(centres) < zones and (far := _farthest(points, centres)):
        centres.append(far)
    if not centres:
        return means.withColumn("zone", F.lit(None).cast("int"))
    moved = float("inf")
    while moved > _REST:
        averages = points.groupBy(_nearest(centres).zone.alias("zone")).agg(
            *[F.avg(F.col(a).cast("decimal(20,9)")).cast("double").alias(a) for a in _AXES]).collect()
        found = {r.zone: tuple(r)[1:] for r in averages}
        # A centre that lost all its stations starts again at the point worst served.
        new = [found.get(i) or _farthest(points, centres) or c for i, c in enumerate(centres)]
        moved = max(abs(a - b) for old, c in zip(centres, new) for a, b in zip(old, c))
        centres = new
    zoned = points.withColumn("centre", _nearest(centres).zone)
    wetness = zoned.groupBy("centre").agg(F.avg("mean_precipitation_hours").alias("hours")).collect()
    driest_first = [r.centre for r in sorted(wetness, key=lambda r: (r.hours, r.centre))]
    number = F.array_position(F.array(*[F.lit(c) for c in driest_first]), F.col("centre"))
    return zoned.select("location_id", *ZONE_MEASURES, number.cast("int").alias("zone"))
