"""Complete daily series: missing values taken from the nearest station that reported.

Stations are placed in a grid of cubes around the globe. A station looks for a donor in the cubes
around it, up to a given distance. Who finds none looks again four times as far. The first distance is
so short that only a few stations that report on a day lie within it, so no step compares all stations of a day.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.numbers import is_present
from pluvio.operators.deliveries import merge_deliveries
from pluvio.sources.sinks import stored

# Measures to complete, and what their source columns are called.
COMPLETED = {"temperature_2m_mean": "temperature_source", "precipitation_hours": "precipitation_source"}
_AXES = ["x", "y", "z"]
_CUBE = ["cube_x", "cube_y", "cube_z"]
_DAY = ["obs_date", "measure"]
_WIDER = 4


def station_positions(loc: DataFrame) -> DataFrame:
    """One valid position per station, the greatest latitude and longitude, also as a point on the unit sphere."""
    valid = loc.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    place = valid.groupBy("location_id").agg(F.max(F.struct("latitude", "longitude")).alias("at"))
    lat, lon = F.radians("at.latitude"), F.radians("at.longitude")
    return place.select("location_id", lat.alias("lat"), lon.alias("lon"), (F.cos(lat) * F.cos(lon)).alias("x"),
                        (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def _every_day(obs: DataFrame) -> DataFrame:
    """Each station's days from its first to its last record, with its own values where it has them."""
    records = merge_deliveries(None, obs, list(COMPLETED))
    following = F.lead("obs_date").over(Window.partitionBy("location_id").orderBy("obs_date"))
    # Each record stands for its day and for the days without records that follow it.
    days = records.withColumn("until", F.coalesce(F.date_sub(following, 1), "obs_date"))
    days = days.withColumn("day", F.explode(F.sequence("obs_date", "until")))
    own = [F.when((F.col("day") == F.col("obs_date")) & is_present(m), F.col(m)).alias(m) for m in COMPLETED]
    return days.select("location_id", F.col("day").alias("obs_date"), *own)


def _apart() -> Column:
    """The square of half the straight line between a station and a donor, on the unit sphere."""
    across = F.pow(F.sin((F.col("lat") - F.col("donor_lat")) / 2), 2)
    along = F.pow(F.sin((F.col("lon") - F.col("donor_lon")) / 2), 2)
    return across + F.cos("lat") * F.cos("donor_lat") * along


def _angle(apart: Column) -> Column:
    """The great-circle distance in radians.

    It is rounded to nine decimals, some six millimetres, so that equal distances on a regular
    grid of stations stay equal.
    """
    return F.round(2 * F.asin(F.sqrt(F.least(apart, F.lit(1.0)))), 9)


def _nearest_donors(missing: DataFrame, own: DataFrame, side: float) -> DataFrame:
    """``missing`` with ``best``: the nearest donor within ``side`` in a straight line, or NULL.

    A cube is two sides wide, so eight cubes hold all that is within one side of a station.

    Both joins are merge joins. Daily records are many times larger in memory than in their compressed
    files, and each asking row stands in eight cubes, so by file size alone the planner would broadcast them.
    """
    def cube(place: Column) -> Column:
        return F.floor(place / (2 * side))

    donors = own.select(
        *_DAY, *[cube(F.col(a)).alias(c) for c, a in zip(_CUBE, _AXES)], F.col("lat").alias("donor_lat"),
        F.col("lon").alias("donor_lon"), F.col("location_id").alias("donor"), F.col("value").alias("donor_value"))
    asking = missing.drop("value")
    for c, a in zip(_CUBE, _AXES):
        asking = asking.withColumn(c, F.explode(F.sequence(cube(F.col(a) - side), cube(F.col(a) + side))))
    # Rounding is slow, so donors that are too far away are left out before.
    near = asking.join(donors.hint("merge"), [*_DAY, *_CUBE]).withColumn("apart", _apart()).where(F.col("apart") <= side**2 / 4)
    candidate = F.struct(_angle(F.col("apart")).alias("distance"), F.col("donor").alias("source"), F.col("donor_value").alias("value"))
    # The margin is wider than the rounding, so that no donor at the same rounded distance is missed.
    best = near.groupBy(*_DAY, "location_id").agg(F.min(candidate).alias("best")).where(
        2 * F.sin(F.col("best.distance") / 2) < side - 2e-9)
    return missing.join(best.hint("merge"), [*_DAY, "location_id"], "left")


def complete_daily_series(obs: DataFrame, loc: DataFrame) -> DataFrame:
    """Every station's days from first to last record, completed from the nearest station of the day.

    A value is the station's own where it has one, else that of the nearest station with its own
    value on that day (ties: lowest id), else NULL. The source columns name the station it comes
    from. Completed values are never passed on. Stations without a valid position are left out.
    """
    places = stored(station_positions(loc), "station-positions")
    days = stored(_every_day(obs).join(places, "location_id").select(
        "location_id", "obs_date", "lat", "lon", *_AXES, *COMPLETED), "station-days")
    whole = reduce(and_, [F.col(m).isNotNull() for m in COMPLETED])
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in COMPLETED])
    values = days.select("location_id", "obs_date", "lat", "lon", *_AXES, whole.alias("whole"), F.inline(measures))
    own, missing = values.where("value IS NOT NULL"), values.where("value IS NULL").drop("whole")

    extent = places.agg(*[(F.max(a) - F.min(a)).alias(a) for a in _AXES]).first()
    widest = max([extent[a] or 0.0 for a in _AXES] + [1e-6])
    donors = own.groupBy(*_DAY).count().agg(F.avg("count")).first()[0]
    side = widest / (donors or 1.0) ** 0.5
    done = [own.where("NOT whole").select(*_DAY, "location_id", F.col("location_id").alias("source"), "value")]
    while True:
        answered = stored(_nearest_donors(missing, own, side), "nearest-donors")
        last = side > widest
        done.append(answered.where(F.lit(last) | F.col("best").isNotNull()).select(*_DAY, "location_id", "best.source", "best.value"))
        missing = answered.where("best IS NULL").drop("best")
        if last or missing.isEmpty():
            break
        # No two stations are two extents apart, so who finds nobody in the end has no donor.
        side = side * _WIDER if side * _WIDER <= widest else 2 * widest
    columns, known = [], []
    for measure, source in COMPLETED.items():
        of_measure = F.col("measure") == measure
        columns += [F.max(F.when(of_measure, F.col("value"))).alias(measure), F.max(F.when(of_measure, F.col("source"))).alias(source)]
        known += [measure, F.col("location_id").alias(source)]
    # Days with all values of their own are ready; only the others are put together again.
    completed = reduce(DataFrame.unionByName, done).groupBy("location_id", "obs_date").agg(*columns)
    return days.where(whole).select("location_id", "obs_date", *known).unionByName(completed)
