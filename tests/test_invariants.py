"""Invariants between queries: totals agree, text round trips, and partitioning
does not change results."""

from pyspark.sql import functions as F

from helpers import rows_of
from pluvio.operators import dashboard, line_jobs, rankings, summaries
from pluvio.sources import lines, tables


def test_yearly_extreme_counts_sum_to_the_ranking(spark, odd_dir):
    obs, loc = tables.observations(spark, odd_dir), tables.locations(spark, odd_dir)
    by_year = rankings.extreme_days_by_city_year(obs, loc).groupBy("city_name").agg(
        F.sum("extreme_event_days").alias("n"))
    ranking = rankings.extreme_city_ranking(obs, loc).select("city_name", F.col("extreme_event_days").alias("n"))
    assert rows_of(by_year) == rows_of(ranking)


def test_matrix_keeps_the_total(spark, odd_dir):
    obs, loc = tables.observations(spark, odd_dir), tables.locations(spark, odd_dir)
    counts = rankings.extreme_days_by_city_year(obs, loc)
    known = counts.where(F.col("city_name").isNotNull() & F.col("event_year").isNotNull())
    grid = dashboard.extreme_days_matrix(counts)
    assert grid.agg(F.sum("extreme_event_days")).first()[0] == known.agg(F.sum("extreme_event_days")).first()[0]
    n_cities = known.select("city_name").distinct().count()
    n_years = known.select("event_year").distinct().count()
    assert grid.count() == n_cities * n_years


def test_report_sentences_read_back_to_the_summary(spark, odd_dir):
    obs, loc = tables.observations(spark, odd_dir), tables.locations(spark, odd_dir)
    monthly = summaries.district_monthly_summary(obs, loc).where(
        F.col("district").isNotNull() & (F.trim("district") == F.col("district")) & (F.col("district") != ""))
    report = line_jobs.monthly_report(monthly).select(F.monotonically_increasing_id().alias("line_no"), "line")
    back = lines.parse_monthly_report(report).select(
        "district", "year", "month",
        F.col("total_precipitation_hours").cast("bigint"), F.col("mean_temperature").cast("bigint"))
    assert rows_of(back) == rows_of(monthly)


def test_partitioning_does_not_change_results(spark, odd_dir):
    obs, loc = tables.observations(spark, odd_dir), tables.locations(spark, odd_dir)
    for op in (summaries.district_monthly_summary, summaries.seasonal_evapotranspiration,
               rankings.hottest_cities):
        assert rows_of(op(obs, loc)) == rows_of(op(obs.repartition(7), loc.repartition(3)))
    for op in (summaries.radiation_share, rankings.weekly_max_in_hottest_months, rankings.wettest_month):
        assert rows_of(op(obs)) == rows_of(op(obs.repartition(5)))


def test_approximate_overview_stays_within_five_percent(spark, data_root):
    for folder in ("sf0.01", "odd"):
        obs = tables.observations(spark, f"{data_root}/{folder}")
        loc = tables.locations(spark, f"{data_root}/{folder}")
        exact = dashboard.dataset_overview(obs, summaries.district_monthly_summary(obs, loc)).first()
        approx = dashboard.approx_dataset_overview(obs, loc).first()
        assert approx.records == exact.records
        assert approx.years == exact.years
        for field in ("district_months", "districts"):
            assert abs(approx[field] - exact[field]) <= 0.05 * exact[field]


def test_dashboard_sections_agree_with_the_standalone_metrics(spark, odd_dir):
    import json

    obs, loc = tables.observations(spark, odd_dir), tables.locations(spark, odd_dir)
    monthly = summaries.district_monthly_summary(obs, loc)
    counts = rankings.extreme_days_by_city_year(obs, loc)
    doc = {}
    for r in dashboard.summary_document(monthly, counts).collect():
        doc.setdefault(r.section, {})[r.key] = json.loads(r.value)

    peak = {r.district: r for r in rankings.peak_precipitation_month(monthly).collect()}
    assert set(doc["peakSeasonality"]) == set(peak)
    for district, entry in doc["peakSeasonality"].items():
        assert entry["month"] == peak[district].month_name
        assert entry["averagePrecipitation"] == peak[district].average_precipitation

    top = rankings.wettest_districts(monthly).collect()
    assert [doc["topDistricts"][str(i + 1)]["label"] for i in range(len(top))] == [r.district for r in top]

    overall = dashboard.warm_month_share(monthly).first()
    assert doc["temperatureAnalysis"]["overall"] == {
        "aboveThreshold": overall.above_threshold, "belowThreshold": overall.below_threshold}
    for r in dashboard.warm_month_share_by_year(monthly).collect():
        assert doc["temperatureAnalysis"][str(r.year)] == r.above_threshold

    grid = dashboard.extreme_days_matrix(counts).collect()
    for r in grid:
        assert doc["extremeWeather"][r.city_name][str(r.event_year)] == r.extreme_event_days
    assert doc["meta"]["totalRecords"] == monthly.count()
