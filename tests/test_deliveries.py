"""Merging deliveries: latest load wins, ties by table order, batches equal one load."""

import datetime as dt
from pathlib import Path

from helpers import obs_frame
from pluvio.operators import deliveries

NAN = float("nan")
T1, T2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)


def merged_rows(df):
    def nan_text(v):
        return "nan" if isinstance(v, float) and v != v else v
    return sorted((r.location_id, r.obs_date, r.weather_code, nan_text(r.temperature_2m_max), r.ingested_at)
                  for r in df.collect())


def sample(spark):
    return obs_frame(spark, [
        dict(location_id=1, date_str="1/1/2010", weather_code=1, temperature_2m_max=20.0, ingested_at=T1),
        dict(location_id=1, date_str="1/1/2010", weather_code=2, temperature_2m_max=21.0, ingested_at=T2),
        dict(location_id=1, date_str="01/01/2010", weather_code=9, temperature_2m_max=5.0, ingested_at=T1),
        dict(location_id=2, date_str="1/1/2010", weather_code=3, temperature_2m_max=None, ingested_at=T2),
        dict(location_id=2, date_str="1/1/2010", weather_code=3, temperature_2m_max=NAN, ingested_at=T2),
        dict(location_id=2, date_str="1/1/2010", weather_code=3, temperature_2m_max=30.0, ingested_at=T2),
        dict(location_id=3, date_str="1/1/2010", weather_code=None, ingested_at=T1),
        dict(location_id=3, date_str="1/1/2010", weather_code=4, ingested_at=T1),
        dict(location_id=None, date_str="1/1/2010", ingested_at=T1),
        dict(location_id=4, date_str="2/30/2010", ingested_at=T1),
    ])


def test_latest_wins_and_ties_use_table_order(spark):
    got = merged_rows(deliveries.merge_deliveries(None, sample(spark)))
    d = dt.date(2010, 1, 1)
    assert [g[:3] for g in got] == [(1, d, 2), (2, d, 3), (3, d, 4)]
    assert got[1][3] == "nan"
    assert deliveries.quarantined(sample(spark)).count() == 2


def test_batches_and_reloads_give_the_same_table(spark, scratch):
    rows = sample(spark)
    once = merged_rows(deliveries.merge_deliveries(None, rows))
    first = rows.where("weather_code IS NULL OR weather_code <> 2")
    second = rows.where("weather_code = 2")
    table, quarantine = f"{scratch}/table", f"{scratch}/quarantine"
    deliveries.apply_delivery(spark, second, table, quarantine, batch_id=1)
    deliveries.apply_delivery(spark, first, table, quarantine, batch_id=2)
    # A restart re-runs batch 2, and an old delivery arrives again as batch 3.
    deliveries.apply_delivery(spark, first, table, quarantine, batch_id=2)
    deliveries.apply_delivery(spark, second, table, quarantine, batch_id=3)
    assert merged_rows(deliveries.read_merged(spark, table)) == once
    assert spark.read.parquet(f"{quarantine}/version=2").count() == 2


def test_a_delivery_rewrites_only_its_own_months(spark, scratch):
    def day(text, code):
        return dict(location_id=1, date_str=text, weather_code=code, ingested_at=T1)

    table, quarantine = f"{scratch}/table", f"{scratch}/quarantine"
    deliveries.apply_delivery(spark, obs_frame(spark, [day("1/5/2010", 1), day("2/5/2010", 2)]), table, quarantine, 0)
    second = deliveries.apply_delivery(spark, obs_frame(spark, [day("2/6/2010", 3)]), table, quarantine, 1)
    written = sorted(p.name for p in Path(table, "rows", "version=1").glob("part_month=*"))
    assert written == ["part_month=201002"]
    assert [r[2] for r in merged_rows(second)] == [1, 2, 3]
    # A delivery without a usable row leaves the table as it is.
    third = deliveries.apply_delivery(spark, obs_frame(spark, [day("none", 4)]), table, quarantine, 2)
    assert merged_rows(third) == merged_rows(second) == merged_rows(deliveries.read_merged(spark, table))


def test_fewer_columns_give_the_same_winners(spark):
    rows = sample(spark)
    whole = deliveries.merge_deliveries(None, rows).select("location_id", "obs_date", "weather_code")
    part = deliveries.merge_deliveries(None, rows, ["weather_code"])
    assert sorted(map(tuple, part.collect())) == sorted(map(tuple, whole.collect()))
