"""Water deficits, restated months and forecasts on small made-up records."""

from datetime import date, datetime, timedelta

from helpers import loc_frame, obs_frame
from pluvio.models.forecast import evapotranspiration_forecast
from pluvio.operators.climate import climate_trends, seasonal_water_deficit
from pluvio.operators.restatements import restated_district_months

LOADED = datetime(2020, 1, 1)


def record(day, station=1, loaded=LOADED, **measures):
    return {"location_id": station, "date_str": f"{day.month}/{day.day}/{day.year}", "ingested_at": loaded} | measures


def test_a_deficit_runs_across_new_year_and_past_missing_days(spark):
    losses = {date(2019, 12, 30): 2.0, date(2019, 12, 31): -1.0, date(2020, 1, 2): 4.0, date(2020, 1, 3): -9.0, date(2020, 4, 1): -1.0}
    rows = [record(d, et0_fao_evapotranspiration=10.0 + v, precipitation_sum=10.0) for d, v in losses.items()]
    rows.append(record(date(2020, 1, 4), et0_fao_evapotranspiration=float("nan"), precipitation_sum=0.0))
    found = seasonal_water_deficit(obs_frame(spark, rows), loc_frame(spark, [(1, None)])).collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == [
        (None, "Season (Apr-Aug)", 2020, 1, 0.0, None, None),
        (None, "Season (Sep-Mar)", 2019, 4, 5.0, date(2019, 12, 30), date(2020, 1, 2))]


def test_only_deliveries_after_publication_restate_a_month(spark):
    day = date(2019, 12, 5)
    rows = [
        record(day, 1, datetime(2020, 1, 31, 23), precipitation_hours=3.0), record(day, 1, datetime(2020, 2, 1), precipitation_hours=5.0),
        record(day, 2, datetime(2020, 1, 1), precipitation_hours=3.0), record(day, 2, datetime(2020, 1, 2), precipitation_hours=5.0),
        record(day, 3, datetime(2020, 2, 2), precipitation_hours=1.0)]
    found = restated_district_months(obs_frame(spark, rows), loc_frame(spark, [(1, "late"), (2, "in time"), (3, "new")]))
    assert sorted(map(tuple, found.collect())) == [("late", 2019, 12, 3, 5, 0, 0, 1, 1), ("new", 2019, 12, None, 1, None, 0, 0, 1)]


def test_a_new_warmer_station_is_no_trend(spark):
    rows = [record(date(year, 7, 1), 1, temperature_2m_mean=20.0) for year in range(2000, 2010)]
    rows += [record(date(year, 7, 1), 2, temperature_2m_mean=30.0) for year in range(2008, 2010)]
    found = climate_trends(obs_frame(spark, rows), loc_frame(spark, [(1, "a"), (1, "a"), (2, "a")])).collect()
    assert list(map(tuple, found)) == [("a", "temperature", 46, 0, 0, 0.0, 0.0)]


def test_forecasts_start_with_the_latest_fifth_and_end_a_day_ahead(spark):
    days = [date(2020, 1, 1) + timedelta(k) for k in range(100)]
    rows = [record(d, 1, et0_fao_evapotranspiration=3.0 + k % 2) for k, d in enumerate(days)]
    rows += [record(days[-1], 2, et0_fao_evapotranspiration=4.0), record(days[3], 3, et0_fao_evapotranspiration=4.0)]
    found = {(r.location_id, r.obs_date): r for r in evapotranspiration_forecast(obs_frame(spark, rows)).collect()}
    first = min(d for _, d in found)
    ahead = days[-1] + timedelta(1)
    assert first == days[81] and len(found) == 19 + 1 + 2
    assert found[1, ahead].actual is None and found[1, ahead].last_value == 4.0
    assert found[2, days[-1]].last_value is None and 3 < found[2, days[-1]].forecast < 4
    assert all(2 < r.forecast < 5 for r in found.values())


def test_without_values_there_is_nothing_to_report(spark):
    none, stations = obs_frame(spark, []), loc_frame(spark, [])
    assert evapotranspiration_forecast(none).count() == 0
    assert evapotranspiration_forecast(obs_frame(spark, [record(date(2020, 1, 1), et0_fao_evapotranspiration=1.0)])).count() == 0
    for job in (seasonal_water_deficit, restated_district_months, climate_trends):
        assert job(none, stations).count() == 0
