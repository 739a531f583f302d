"""No value is lost at the edges of a type, and equal means tie."""

import datetime as dt
import math
import statistics as plain

from pyspark.sql import functions as F

from helpers import loc_frame, obs_frame
from pluvio.functions.dates import rolled_mdy
from pluvio.operators import line_jobs, rankings, summaries
from pluvio.operators.statistics import describe_columns, sample_variance
from pluvio.sources import lines


def test_totals_keep_very_large_and_very_fine_values(spark):
    rows = [dict(location_id=1, date_str="1/5/2010", precipitation_hours=h) for h in (1e15, 2.0, 0.00004, None, math.nan)]
    obs, loc = obs_frame(spark, rows), loc_frame(spark, [(1, "Alder")])
    assert summaries.monthly_precipitation(obs).first().total_precipitation_hours == 1e15 + 2.00004
    for limit in ("0", "1000000"):
        spark.conf.set("pluvio.broadcast.maxBytes", limit)
        assert summaries.district_monthly_summary(obs, loc).first().total_precipitation_hours == 10**15 + 2
    spark.conf.unset("pluvio.broadcast.maxBytes")
    endless = obs_frame(spark, [dict(location_id=1, date_str="1/5/2010", precipitation_hours=math.inf)])
    assert summaries.monthly_precipitation(endless).first().total_precipitation_hours == math.inf


def test_equal_means_tie_whatever_their_counts(spark):
    def readings(station, month, n, value=30.1):
        return [dict(location_id=station, date_str=f"{month}/{d}/2010", temperature_2m_max=value) for d in range(1, n + 1)]

    obs = obs_frame(spark, readings(1, 3, 3) + readings(2, 4, 1) + readings(3, 5, 2, 20.0))
    loc = loc_frame(spark, [(1, "Alder"), (2, "Birch"), (3, "Cedar")])
    assert [tuple(r) for r in rankings.hottest_cities(obs, loc).collect()] == [(1, "Alder", 30.1), (1, "Birch", 30.1), (2, "Cedar", 20.0)]
    assert [r.month for r in rankings.hottest_month_per_year(obs).collect()] == [3]
    assert {r.month for r in rankings.weekly_max_in_hottest_months(obs).collect()} == {3}


def test_statistics_by_hand_and_at_any_row_count(spark):
    values = [1.5, 2.25, None, math.nan, 4.0, 1e12, 0.00001]
    kept = [v for v in values if v is not None and not math.isnan(v)]
    row = describe_columns(spark.createDataFrame([(v,) for v in values], "v double"), [("v", "v")]).first()
    assert (row["count"], row["min"], row["max"]) == (5, 0.00001, 1e12)
    assert math.isclose(row["mean"], plain.mean(kept)) and math.isclose(row["stddev"], plain.stdev(kept))
    n, value = 42_000_000_000, 40_000
    sums = spark.sql(f"""SELECT {n}L AS n, cast({n * value} AS decimal(28,4)) AS s1,
                         cast({n * (value**2 + 100)} AS decimal(38,8)) AS s2""")
    assert math.isclose(sums.select(sample_variance(F.col("n"), F.col("s1"), F.col("s2"))).first()[0], 100, rel_tol=1e-6)


def test_dates_of_any_year(spark):
    df = spark.createDataFrame([("1/5/12010",), ("1/5/99999999",), ("1/800000/2010",)], "t string")
    assert [r[0] for r in df.select(F.year(rolled_mdy("t"))).collect()] == [12010, None, 4200]
    line = "7,1/5/12010,0,0,0,21,0,0,0,0,0,0,0,4"
    raw = spark.createDataFrame([(1, "a", line)], "line_no long, file_name string, line string")
    stations = spark.createDataFrame([(1, "7,0,0,0,0,0,0,Alder")], "line_no long, line string")
    row = line_jobs.district_weather_report(raw, stations).first()
    assert (row.district, row.year, row.total_precipitation_hours) == ("Alder", 12010, 4)
    assert line_jobs.wettest_month_report(raw).first().year == 12010


def test_lines_with_very_many_fields_are_read(spark):
    start = '5,1/5/2010,3,"1,5",2'
    rows = [(1, "a", "header"), (2, "a", start + "," * 30_000), (3, "a", start), (4, "a", "x" + ",y" * 25_000)]
    found = lines.read_observation_file(spark.createDataFrame(rows, "line_no long, file_name string, line string")).collect()
    assert [(r.location_id, r.date_str, r.weather_code, r.temperature_2m_min) for r in found] == [
        (5, "1/5/2010", 3, 2.0), (5, "1/5/2010", 3, 2.0), (None, "y", None, None)]


def test_nan_text_is_no_number(spark):
    line = "7,1/5/2010,0,0,0,NaN,0,0,0,0,0,0,0,4"
    raw = spark.createDataFrame([(1, "a", line)], "line_no long, file_name string, line string")
    stations = spark.createDataFrame([(1, "7,0,0,0,0,0,0,Alder")], "line_no long, line string")
    assert lines.read_dirty_observations(raw).first().temperature_2m_mean == 0.0
    assert line_jobs.validate_observation_lines(raw, stations).first().zero_filled == 1
    assert lines.read_dirty_observations(raw).first().obs_date == dt.date(2010, 1, 5)
