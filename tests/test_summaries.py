"""Hand-computed cases for the typed-table analyses."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import loc_frame, obs_frame
from pluvio.operators import dashboard, rankings, summaries
from pluvio.operators.joins import fits_broadcast

NAN = float("nan")


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()] if order else [tuple(r) for r in df.collect()]


def test_monthly_summary_zero_fills_and_counts_rows(spark):
    obs = obs_frame(spark, [
        dict(location_id=1, date_str="1/1/2010", precipitation_hours=2.0, temperature_2m_mean=30.0,
             precipitation_sum=50.0),
        dict(location_id=1, date_str="1/2/2010", precipitation_hours=3.0, temperature_2m_mean=None,
             precipitation_sum=60.0),
        dict(location_id=1, date_str="1/3/2010", precipitation_hours=NAN, temperature_2m_mean=NAN),
        dict(location_id=9, date_str="1/3/2010", precipitation_hours=5.0, temperature_2m_mean=5.0),
        dict(location_id=1, date_str="2/30/2010", precipitation_hours=7.0, temperature_2m_mean=7.0),
        dict(location_id=None, date_str="1/3/2010", precipitation_hours=7.0, temperature_2m_mean=7.0),
    ])
    loc = loc_frame(spark, [(1, "Alder")])
    got = rows(summaries.district_monthly_summary(obs, loc))
    # hours 2 + 3 + 0; mean (30 + 0 + 0) / 3 = 10
    assert got == [("Alder", 2010, 1, 5, 10)]


def test_monthly_summary_rounds_ties_up_and_duplicate_listing_counts_twice(spark):
    obs = obs_frame(spark, [
        dict(location_id=1, date_str="3/1/2011", precipitation_hours=1.0, temperature_2m_mean=24.0),
        dict(location_id=1, date_str="3/2/2011", precipitation_hours=1.0, temperature_2m_mean=25.0),
    ])
    loc = loc_frame(spark, [(1, "Alder"), (1, "Birch"), (2, None)])
    got = rows(summaries.district_monthly_summary(obs, loc), "district")
    assert got == [("Alder", 2011, 3, 2, 25), ("Birch", 2011, 3, 2, 25)]


def test_pre_aggregating_path_matches_broadcast_path(spark, odd_dir):
    from pluvio.operators import line_jobs
    from pluvio.sources import tables
    obs = spark.read.parquet(f"{odd_dir}/observations.parquet")
    loc = spark.read.parquet(f"{odd_dir}/locations.parquet")
    ol, ll = tables.observation_lines(spark, odd_dir), tables.location_lines(spark, odd_dir)
    jobs = [
        lambda: summaries.district_monthly_summary(obs, loc),
        lambda: summaries.seasonal_evapotranspiration(obs, loc),
        lambda: rankings.hottest_cities(obs, loc),
        lambda: rankings.extreme_days_by_city_year(obs, loc),
        lambda: line_jobs.district_weather_report(ol, ll),
        lambda: dashboard.approx_dataset_overview(obs, loc),
    ]
    direct = [sorted(rows(j()), key=str) for j in jobs]
    spark.conf.set("pluvio.broadcast.maxBytes", "0")
    try:
        assert not fits_broadcast(loc.select("location_id", "city_name"))
        staged = [sorted(rows(j()), key=str) for j in jobs]
    finally:
        spark.conf.unset("pluvio.broadcast.maxBytes")
    assert direct == staged


def test_seasons_stay_in_their_calendar_year(spark):
    obs = obs_frame(spark, [
        dict(location_id=1, date_str="3/31/2012", et0_fao_evapotranspiration=2.0),
        dict(location_id=1, date_str="4/1/2012", et0_fao_evapotranspiration=5.0),
        dict(location_id=1, date_str="8/31/2012", et0_fao_evapotranspiration=7.0),
        dict(location_id=1, date_str="9/1/2012", et0_fao_evapotranspiration=4.0),
        dict(location_id=1, date_str="junk", et0_fao_evapotranspiration=1.0),
        dict(location_id=1, date_str="9/2/2012", et0_fao_evapotranspiration=NAN),
    ])
    got = rows(summaries.seasonal_evapotranspiration(obs, loc_frame(spark, [(1, "Alder")])),
               "agricultural_season", F.col("year").asc_nulls_first())
    assert got == [("Alder", "Season (Apr-Aug)", 2012, 6.0),
                   ("Alder", "Season (Sep-Mar)", None, 1.0),
                   ("Alder", "Season (Sep-Mar)", 2012, 3.0)]


def test_radiation_share_is_energy_and_zero_total_is_null(spark):
    obs = obs_frame(spark, [
        dict(location_id=1, date_str="1/1/2010", shortwave_radiation_sum=10.0),
        dict(location_id=1, date_str="1/2/2010", shortwave_radiation_sum=15.0),
        dict(location_id=2, date_str="1/3/2010", shortwave_radiation_sum=25.0),
        dict(location_id=2, date_str="1/4/2010", shortwave_radiation_sum=None),
        dict(location_id=2, date_str="2/1/2010", shortwave_radiation_sum=0.0),
        dict(location_id=2, date_str="3/1/2010", shortwave_radiation_sum=NAN),
    ])
    got = rows(summaries.radiation_share(obs), "month")
    assert got == [(2010, 1, 50.0, 25.0, 50.0), (2010, 2, 0.0, 0.0, None)]


def test_extreme_thresholds_are_strict_and_skip_missing(spark):
    obs = obs_frame(spark, [
        dict(location_id=1, date_str="1/1/2010", precipitation_sum=10.0, wind_gusts_10m_max=41.0),
        dict(location_id=1, date_str="1/2/2010", precipitation_sum=11.0, wind_gusts_10m_max=40.0),
        dict(location_id=1, date_str="1/3/2010", precipitation_sum=10.1, wind_gusts_10m_max=40.1),
        dict(location_id=1, date_str="1/3/2010", precipitation_sum=10.1, wind_gusts_10m_max=40.1),
        dict(location_id=1, date_str="n/a", precipitation_sum=12.0, wind_gusts_10m_max=50.0),
        dict(location_id=1, date_str="1/4/2010", precipitation_sum=None, wind_gusts_10m_max=50.0),
        dict(location_id=1, date_str="1/5/2010", precipitation_sum=NAN, wind_gusts_10m_max=50.0),
    ])
    loc = loc_frame(spark, [(1, "Alder")])
    by_year = rows(rankings.extreme_days_by_city_year(obs, loc), F.col("event_year").asc_nulls_first())
    assert by_year == [("Alder", None, 1), ("Alder", 2010, 2)]
    assert rows(rankings.extreme_city_ranking(obs, loc)) == [(1, "Alder", 3)]


def test_hottest_cities_dense_rank_cut_by_rows(spark):
    obs = obs_frame(spark, [
        dict(location_id=1, temperature_2m_max=31.0),
        dict(location_id=2, temperature_2m_max=30.0),
        dict(location_id=3, temperature_2m_max=30.0),
        dict(location_id=3, temperature_2m_max=None),
        dict(location_id=4, temperature_2m_max=NAN),
    ])
    loc = loc_frame(spark, [(1, "Alder"), (2, "Birch"), (3, "Cedar"), (4, "Dune")])
    assert rows(rankings.hottest_cities(obs, loc, n=2)) == [(1, "Alder", 31.0), (2, "Birch", 30.0)]
    assert rows(rankings.hottest_cities(obs, loc)) == [
        (1, "Alder", 31.0), (2, "Birch", 30.0), (2, "Cedar", 30.0), (3, "Dune", None)]


def test_hottest_month_ties_go_to_lowest_month_and_weeks_pair_with_calendar_year(spark):
    obs = obs_frame(spark, [
        dict(location_id=1, date_str="3/1/2016", temperature_2m_max=30.0),
        dict(location_id=1, date_str="4/1/2016", temperature_2m_max=30.0),
        dict(location_id=1, date_str="1/1/2017", temperature_2m_max=20.0),
        dict(location_id=1, date_str="1/9/2017", temperature_2m_max=None),
        dict(location_id=1, date_str="1/1/2016", temperature_2m_max=None),
    ])
    assert rows(rankings.hottest_month_per_year(obs), "year") == [(2016, 3, 30.0), (2017, 1, 20.0)]
    weekly = rows(rankings.weekly_max_in_hottest_months(obs), "year", "week")
    assert weekly == [(2016, 3, 9, 30.0), (2017, 1, 2, None), (2017, 1, 52, 20.0)]


def test_wettest_month_tie_uses_text_order_and_needs_positive_total(spark):
    obs = obs_frame(spark, [
        dict(location_id=1, date_str="2/1/2010", precipitation_hours=5.0),
        dict(location_id=7, date_str="10/1/2010", precipitation_hours=5.0),
    ])
    assert rows(rankings.wettest_month(obs)) == [(2010, 10, 5.0)]
    dry = obs_frame(spark, [dict(location_id=1, date_str="2/1/2010", precipitation_hours=0.0)])
    assert rows(rankings.wettest_month(dry)) == []


def monthly_frame(spark, data):
    return spark.createDataFrame(
        data, "district string, year int, month int, total_precipitation_hours bigint, "
              "mean_temperature bigint")


def test_warm_share_counts_equal_as_below_and_empty_gives_zero(spark):
    m = monthly_frame(spark, [("A", 2010, 1, 0, 25), ("A", 2010, 2, 0, 25), ("A", 2010, 3, 0, 26),
                              ("B", 2011, 3, 0, 26)])
    assert rows(dashboard.warm_month_share(m)) == [(50.0, 50.0)]
    assert rows(dashboard.warm_month_share_by_year(m), "year") == [(2010, 33.3), (2011, 100.0)]
    assert rows(dashboard.warm_month_share(monthly_frame(spark, []))) == [(0.0, 0.0)]


def test_peak_month_tie_breaks_by_first_year_then_month_text(spark):
    m = monthly_frame(spark, [("A", 2011, 2, 10, 0), ("A", 2011, 10, 10, 0), ("A", 2010, 3, 4, 0),
                              ("A", 2012, 3, 16, 0), ("B", 2010, 5, 1, 0), (None, 2010, 5, 99, 0)])
    # A: month 3 averages 10 too, and its first year (2010) is earliest.
    assert rows(rankings.peak_precipitation_month(m), "district") == [
        ("A", "March", 10.0), ("B", "May", 1.0)]
    m2 = monthly_frame(spark, [("A", 2011, 2, 10, 0), ("A", 2011, 10, 10, 0)])
    assert rows(rankings.peak_precipitation_month(m2)) == [("A", "October", 10.0)]


def test_wettest_districts_top_five_by_total_then_name(spark):
    m = monthly_frame(spark, [(d, 2010, 1, t, 0) for d, t in
                              [("E", 5), ("D", 7), ("C", 7), ("B", 1), ("A", 9), ("F", 2), (None, 99)]])
    assert rows(rankings.wettest_districts(m)) == [("A", 9), ("C", 7), ("D", 7), ("E", 5), ("F", 2)]


def test_extreme_matrix_fills_zeros_only_over_present_axes(spark):
    counts = spark.createDataFrame([("Alder", 2010, 2), ("Birch", 2012, 1), (None, 2011, 5),
                                    ("Alder", None, 3)],
                                   "city_name string, event_year int, extreme_event_days bigint")
    got = rows(dashboard.extreme_days_matrix(counts), "city_name", "event_year")
    assert got == [("Alder", 2010, 2), ("Alder", 2012, 0), ("Birch", 2010, 0), ("Birch", 2012, 1)]


def test_dataset_overview_counts(spark):
    obs = obs_frame(spark, [dict(location_id=i, date_str=f"1/1/{y}") for i in (1, 2, 3)
                            for y in (2010, 2011)] + [dict(location_id=9, date_str="1/1/2010")])
    loc = loc_frame(spark, [(1, "A"), (2, "B"), (3, "C")])
    monthly = summaries.district_monthly_summary(obs, loc)
    assert rows(dashboard.dataset_overview(obs, monthly)) == [(7, 6, 3, 2)]
    assert rows(dashboard.approx_dataset_overview(obs, loc)) == [(7, 6, 3, 2)]


def test_summary_document_sections(spark):
    m = monthly_frame(spark, [("A", 2010, 1, 10, 26), ("B", 2010, 1, 5, 20)])
    counts = spark.createDataFrame([("A", 2010, 2), ("B", 2011, 1)],
                                   "city_name string, event_year int, extreme_event_days bigint")
    doc = {(r.section, r.key): r.value for r in dashboard.summary_document(m, counts).collect()}
    assert doc[("temperatureAnalysis", "overall")] == '{"aboveThreshold":50.0,"belowThreshold":50.0}'
    assert doc[("topDistricts", "1")] == '{"label":"A","data":10.0}'
    assert doc[("extremeWeather", "A")] == '{"2010":2,"2011":0}'
    assert {k: v for (section, k), v in doc.items() if section == "meta"} == {
        "totalRecords": "2", "tempThreshold": "25", "generatedAt": '"Today"'}
    assert dashboard.summary_document(monthly_frame(spark, []), counts).count() == 0


def test_calendar_columns(spark):
    from pluvio.functions.dates import with_calendar
    obs = obs_frame(spark, [dict(date_str="1/1/2016"), dict(date_str="2/30/2016")])
    got = rows(with_calendar(obs.select("date_str")), "date_str")
    assert got == [("1/1/2016", dt.date(2016, 1, 1), 2016, 1, 53), ("2/30/2016", None, None, None, None)]
