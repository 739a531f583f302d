"""Streaming summaries: results equal the batch summary, late rows count, and a
restart from the checkpoint neither loses nor doubles rows."""

import datetime as dt

from helpers import loc_frame, obs_frame, rows_of
from pluvio.operators import rankings, summaries
from pluvio.streaming import summaries as stream


def delivery(spark, rows, when):
    return obs_frame(spark, [dict(r, ingested_at=when) for r in rows])


def test_stream_survives_restart_and_counts_late_rows(spark, scratch):
    loc = loc_frame(spark, [(1, "Alder"), (2, "Birch")])
    batches = [
        [dict(location_id=1, date_str="1/1/2010", precipitation_hours=2.0, temperature_2m_mean=20.0,
              precipitation_sum=20.0, wind_gusts_10m_max=50.0),
         dict(location_id=2, date_str="1/2/2010", precipitation_hours=1.0, temperature_2m_mean=None)],
        [dict(location_id=1, date_str="1/3/2010", precipitation_hours=3.0, temperature_2m_mean=25.0)],
        # arrives a year late, for January 2010
        [dict(location_id=1, date_str="1/4/2010", precipitation_hours=4.0, temperature_2m_mean=30.0,
              precipitation_sum=11.0, wind_gusts_10m_max=41.0),
         dict(location_id=1, date_str="1/4/2010", precipitation_hours=4.0, temperature_2m_mean=30.0)],
    ]
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    xtable, xckpt = f"{scratch}/xtable", f"{scratch}/xckpt"
    frames = [delivery(spark, b, dt.datetime(2010 + i, 2, 1)) for i, b in enumerate(batches)]

    def run():
        q1 = stream.start_district_monthly_summary(spark, landing, loc, table, ckpt, files_per_batch=1)
        q2 = stream.start_extreme_days_by_city_year(spark, landing, loc, xtable, xckpt, files_per_batch=1)
        for q in (q1, q2):
            q.processAllAvailable()
            q.stop()

    frames[0].coalesce(1).write.mode("append").parquet(landing)
    run()
    for f in frames[1:]:
        f.coalesce(1).write.mode("append").parquet(landing)
    run()  # restarted from the checkpoint
    run()  # nothing new: nothing changes
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    want = rows_of(summaries.district_monthly_summary(everything, loc))
    assert rows_of(stream.read_district_monthly_summary(spark, table)) == want
    assert want == [("Alder", 2010, 1, 13, 26), ("Birch", 2010, 1, 1, 0)]
    want_x = rows_of(rankings.extreme_days_by_city_year(everything, loc))
    assert rows_of(stream.read_extreme_days_by_city_year(spark, xtable)) == want_x == [("Alder", 2010, 2)]


def test_delivery_merge_stream_restarts_without_loss(spark, scratch):
    from pluvio.operators.deliveries import merge_deliveries, read_merged
    from pluvio.streaming.deliveries import start_delivery_merge

    landing, table, quarantine, ckpt = (f"{scratch}/{n}" for n in ("landing", "table", "q", "ckpt"))
    first = obs_frame(spark, [
        dict(location_id=1, date_str="1/1/2010", weather_code=1, ingested_at=dt.datetime(2020, 1, 1)),
        dict(location_id=2, date_str="1/1/2010", weather_code=1, ingested_at=dt.datetime(2020, 1, 1)),
        dict(location_id=None, date_str="1/1/2010", ingested_at=dt.datetime(2020, 1, 1)),
    ])
    second = obs_frame(spark, [
        dict(location_id=1, date_str="1/1/2010", weather_code=5, ingested_at=dt.datetime(2020, 3, 1)),
        dict(location_id=3, date_str="bad", weather_code=5, ingested_at=dt.datetime(2020, 3, 1)),
    ])

    def run():
        q = start_delivery_merge(spark, landing, table, quarantine, ckpt, files_per_batch=1)
        q.processAllAvailable()
        q.stop()

    first.coalesce(1).write.mode("append").parquet(landing)
    run()
    second.coalesce(1).write.mode("append").parquet(landing)
    run()
    want = rows_of(merge_deliveries(None, first.unionByName(second)))
    assert rows_of(read_merged(spark, table)) == want
    assert spark.read.parquet(quarantine).count() == 2
