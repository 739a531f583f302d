"""Station analyses against hand-made results and plain Python."""

import datetime as dt
import math
import random
from itertools import product

from helpers import loc_frame, obs_frame, rows_of
from pluvio.operators import series, spells, stations
from pluvio.schema import LOCATION_SCHEMA

T1, T2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
NAN = float("nan")


def day(station, text, **measures):
    return dict(location_id=station, date_str=text, ingested_at=T1) | measures


def test_longest_dry_spell(spark):
    def dry(station, *texts):
        return [day(station, t, precipitation_hours=0.0) for t in texts]

    obs = obs_frame(spark, [
        *dry(1, "1/1/2010", "1/2/2010", "1/4/2010", "1/5/2010", "1/6/2010"),  # a missing day ends a spell
        day(1, "1/7/2010", precipitation_hours=2.0),
        *dry(1, "1/8/2010"),
        *dry(1, "12/31/2010", "1/1/2011"),  # cut at the end of the year
        *dry(2, "3/1/2010", "3/2/2010", "3/3/2010", "3/4/2010"),
        day(2, "3/2/2010", precipitation_hours=5.0) | {"ingested_at": T2},  # delivered again: it did rain
    ])
    got = rows_of(spells.longest_dry_spells(obs, loc_frame(spark, [(1, "Alder"), (2, "Alder")])))
    assert got == [("Alder", 2010, 3, dt.date(2010, 1, 4), dt.date(2010, 1, 6)),
                   ("Alder", 2011, 1, dt.date(2011, 1, 1), dt.date(2011, 1, 1))]


def test_anomalies_weigh_years_equally(spark):
    obs = obs_frame(spark, [
        day(1, "1/1/2010", temperature_2m_mean=20.0, precipitation_sum=1.0),
        day(1, "1/2/2010", temperature_2m_mean=22.0, precipitation_sum=NAN),
        day(1, "1/1/2011", temperature_2m_mean=25.0),
        day(9, "1/1/2011", temperature_2m_mean=99.0),
    ])
    got = rows_of(stations.monthly_climate_anomalies(obs, loc_frame(spark, [(1, "Alder")])))
    assert got == [("Alder", 2010, 1, 21.0, 23.0, -2.0, 1.0, 1.0, 0.0), ("Alder", 2011, 1, 25.0, 23.0, 2.0, None, 1.0, None)]


def test_record_quality_counts_gaps_and_years_without_records(spark):
    obs = obs_frame(spark, [
        day(1, "12/30/2010", temperature_2m_min=5.0, temperature_2m_mean=4.0, precipitation_hours=25.0),
        day(1, "1/3/2012", temperature_2m_min=NAN, temperature_2m_mean=4.0),
        day(1, "1/9/2012"),
    ])
    assert rows_of(stations.station_record_quality(obs)) == [
        (1, 2010, 2, 1, 1, 1, 1), (1, 2011, 365, 0, 365, 0, 0), (1, 2012, 9, 2, 5, 2, 0)]


def test_zones_leave_no_station_nearer_to_another_centre(spark):
    rng = random.Random(3)
    rows = [day(i, "1/1/2010", temperature_2m_mean=rng.gauss(20, 5), precipitation_hours=rng.gauss(5, 2),
                et0_fao_evapotranspiration=rng.gauss(4, 1)) for i in range(60)]
    rows += [r | {"location_id": r["location_id"] + 100} for r in rows[:5]] + [day(999, "1/1/2010")]
    found = stations.climate_zones(obs_frame(spark, rows)).collect()
    assert sorted(map(tuple, stations.climate_zones(obs_frame(spark, rows)).collect())) == sorted(map(tuple, found))
    points = {r.location_id: tuple(r)[1:4] for r in found}
    zone = {r.location_id: r.zone for r in found}
    assert len(points) == 65 and set(zone.values()) == {1, 2, 3}
    assert all(zone[i] == zone[i + 100] for i in range(5))

    def average(values):
        return sum(values) / len(values)

    scale = []
    for values in zip(*points.values()):
        m = average(values)
        scale.append((m, math.sqrt(sum((v - m) ** 2 for v in values) / (len(values) - 1))))
    scaled = {i: [(v - m) / d for v, (m, d) in zip(p, scale)] for i, p in points.items()}
    centres = {z: [average(v) for v in zip(*(scaled[i] for i in scaled if zone[i] == z))] for z in (1, 2, 3)}
    for i, p in scaled.items():
        distance = {z: sum((a - b) ** 2 for a, b in zip(p, c)) for z, c in centres.items()}
        assert distance[zone[i]] <= min(distance.values()) + 1e-6
    hours = [average([points[i][1] for i in points if zone[i] == z]) for z in (1, 2, 3)]
    assert hours == sorted(hours)


def test_zones_of_few_stations(spark):
    measures = dict(temperature_2m_mean=20.0, precipitation_hours=1.0, et0_fao_evapotranspiration=4.0)
    same = [day(i, "1/1/2010", **measures) for i in (1, 2)]
    assert [r.zone for r in stations.climate_zones(obs_frame(spark, same)).collect()] == [1, 1]
    assert stations.climate_zones(obs_frame(spark, [])).count() == 0


def test_series_takes_missing_values_from_the_nearest_station(spark):
    rng = random.Random(5)
    places = {i: (rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(1, 15)}
    places |= {i: (7 + rng.random(), 80 + rng.random()) for i in range(15, 30)}
    places[30] = places[29]
    days = [dt.date(2010, 1, d) for d in range(1, 6)]
    records = {(i, d): (rng.choice([None, NAN, rng.uniform(0, 30)]), rng.choice([None, rng.uniform(0, 24)]))
               for i, d in product([*places, 99], days) if rng.random() < 0.6}
    obs = obs_frame(spark, [day(i, f"{d.month}/{d.day}/{d.year}", temperature_2m_mean=t, precipitation_hours=p)
                            for (i, d), (t, p) in records.items()])
    loc = spark.createDataFrame([(i, *p, None, None, None, None, "x") for i, p in places.items()]
                                + [(99, 91.0, 0.0, None, None, None, None, "no such latitude")], LOCATION_SCHEMA)

    def distance(a, b):
        (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in places[i]] for i in (a, b))
        return math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2

    def completed(station, d, measure):
        own = {i: v[measure] for (i, on), v in records.items()
               if on == d and i in places and v[measure] is not None and v[measure] == v[measure]}
        if station in own:
            return own[station], station
        source = min(own, key=lambda i: (distance(station, i), i), default=None)
        return own.get(source), source

    want = []
    for i in places:
        recorded = [d for (station, d) in records if station == i]
        want += [(i, d, *completed(i, d, 0), *completed(i, d, 1)) for d in days if recorded and min(recorded) <= d <= max(recorded)]
    got = {(r[0], r[1]): tuple(r)[2:] for r in series.complete_daily_series(obs, loc).collect()}
    assert got == {(r[0], r[1]): r[2:] for r in want}


def test_stations_at_equal_distance_give_way_to_the_lowest_id(spark):
    """Stations on a regular grid: each that reports nothing lies between two that do."""
    places = {i: (0.0, 4.0 + i) for i in range(1, 8)}
    obs = obs_frame(spark, [day(i, "1/2/2010", temperature_2m_mean=float(i) if i % 2 else None) for i in places])
    loc = spark.createDataFrame([(i, *p, None, None, None, None, "x") for i, p in places.items()], LOCATION_SCHEMA)
    found = {r.location_id: r.temperature_source for r in series.complete_daily_series(obs, loc).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7}


def test_series_of_nothing(spark):
    assert series.complete_daily_series(obs_frame(spark, []), loc_frame(spark, [])).count() == 0


def test_series_search_broadcasts_no_daily_records(spark):
    """However small their files are, daily records don't go through the memory of one process."""
    days = spark.createDataFrame(
        [("m", dt.date(2010, 1, 1), i, 0.0, 0.1 * i, math.cos(0.1 * i), math.sin(0.1 * i), 0.0, 5.0 if i else None) for i in range(4)],
        "measure string, obs_date date, location_id bigint, lat double, lon double, x double, y double, z double, value double")
    found = series._nearest_donors(days.where("value IS NULL"), days.where("value IS NOT NULL"), 0.5)
    assert [(r.location_id, r.best.source) for r in found.collect()] == [(0, 1)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_only_donors_within_the_distance_are_found(spark):
    """A donor farther away is left for a wider search, so its distance is not compared now."""
    days = spark.createDataFrame(
        [("m", dt.date(2010, 1, 1), i, 0.0, at, math.cos(at), math.sin(at), 0.0, None if i < 2 else 5.0) for i, at in enumerate([0.0, 1.0, 0.19, 0.7])],
        "measure string, obs_date date, location_id bigint, lat double, lon double, x double, y double, z double, value double")
    found = series._nearest_donors(days.where("value IS NULL"), days.where("value IS NOT NULL"), 0.2)
    assert {r.location_id: r.best and r.best.source for r in found.collect()} == {0: 2, 1: None}


def test_series_of_repeated_and_incomplete_rows(spark):
    obs = [day(1, "1/1/2010", temperature_2m_mean=1.0, precipitation_hours=2.0)] * 2 + [
        day(1, "1/3/2010", temperature_2m_mean=NAN, precipitation_hours=4.0), day(2, "1/3/2010", temperature_2m_mean=7.0),
        day(None, "1/2/2010", temperature_2m_mean=9.0), day(2, None, temperature_2m_mean=9.0), day(3, "1/3/2010", temperature_2m_mean=9.0)]
    loc = spark.createDataFrame([(i, lat, 0.0, None, None, None, None, "x") for i, lat in ((1, 1.0), (1, 5.0), (2, 6.0), (2, 6.0), (3, None))],
                                LOCATION_SCHEMA)
    got = sorted(map(tuple, series.complete_daily_series(obs_frame(spark, obs), loc).collect()))
    assert got == [(1, dt.date(2010, 1, 1), 1.0, 1, 2.0, 1), (1, dt.date(2010, 1, 2), None, None, None, None),
                   (1, dt.date(2010, 1, 3), 7.0, 2, 4.0, 1), (2, dt.date(2010, 1, 3), 7.0, 2, 4.0, 1)]
