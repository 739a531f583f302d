"""Writers and file readers: exact round trips and the refuse-to-overwrite rule."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from helpers import obs_frame, rows_of
from pluvio.plans import dashboard, exports
from pluvio.schema import OBSERVATION_SCHEMA
from pluvio.sources import lines, sinks, tables


def test_observation_csv_round_trip(spark, scratch):
    obs = obs_frame(spark, [
        dict(location_id=1, date_str="1/5/2010", weather_code=3, temperature_2m_max=31.5,
             precipitation_hours=2.0, sunrise="2010-01-05T06:00", sunset="2010-01-05T18:00"),
        dict(location_id=None, date_str="n/a", temperature_2m_max=None, sunrise="x, y"),
    ]).select(*[f.name for f in OBSERVATION_SCHEMA.fields])
    path = f"{scratch}/obs_csv"
    sinks.write_delimited(obs, path)
    back = tables.read_observation_csv(spark, path)
    assert back.schema == OBSERVATION_SCHEMA
    assert sorted(back.collect(), key=repr) == sorted(obs.collect(), key=repr)


def test_text_report_refuses_to_overwrite(spark, scratch):
    df = spark.createDataFrame([("one line",)], "line string")
    sinks.write_text_lines(df, "line", f"{scratch}/report")
    assert [r.value for r in spark.read.text(f"{scratch}/report").collect()] == ["one line"]
    with pytest.raises(AnalysisException):
        sinks.write_text_lines(df, "line", f"{scratch}/report")


def test_extreme_export_is_tab_separated_with_header(spark, small_dir, scratch):
    out = f"{scratch}/extreme"
    counts = exports.export_extreme_days(tables.observations(spark, small_dir),
                                         tables.locations(spark, small_dir), out)
    text = [r.value for r in spark.read.text(out).collect()]
    assert "city_name\tevent_year\textreme_event_days" in text
    assert len([t for t in text if not t.startswith("city_name")]) == counts.count()


def test_quarantine_split_covers_every_line(spark, small_dir, scratch):
    lines = tables.observation_lines(spark, small_dir)
    status = exports.quarantine_observation_lines(lines, tables.location_lines(spark, small_dir), f"{scratch}/lines")
    written = spark.read.parquet(f"{scratch}/lines")
    assert written.count() == lines.count() == status.count()
    assert sorted(written.select("line_no", "line").collect()) == sorted(lines.select("line_no", "line").collect())
    assert {r.status for r in written.select("status").distinct().collect()} <= {
        "accepted", "header", "short", "bad_date", "unknown_station"}


def test_tables_replace_views_of_the_same_name(spark, small_dir):
    spark.range(1).createOrReplaceTempView("weather_observations")
    spark.sql("DROP TABLE IF EXISTS weather_locations")
    spark.sql("CREATE VIEW weather_locations AS SELECT 1 AS x")
    exports.register_weather_tables(spark, small_dir)
    assert spark.table("weather_observations").count() == tables.observations(spark, small_dir).count()
    assert "city_name" in spark.table("weather_locations").columns


def test_registered_tables_are_queryable(spark, small_dir):
    described = exports.register_weather_tables(spark, small_dir)
    again = exports.register_weather_tables(spark, small_dir)
    assert sorted(described.collect()) == sorted(again.collect())
    types = {(r.table_name, r.col_name): (r.data_type, r.position) for r in described.collect()}
    assert types[("weather_observations", "location_id")] == ("bigint", 1)
    assert types[("weather_observations", "ingested_at")] == ("timestamp", 22)
    assert types[("weather_locations", "utc_offset_seconds")] == ("int", 5)
    n = spark.sql("SELECT count(*) FROM weather_observations").first()[0]
    assert n == tables.observations(spark, small_dir).count()


def test_day_first_export_has_header_and_all_columns(spark, scratch):
    obs = obs_frame(spark, [dict(location_id=1, date_str="1/5/2010",
                                 ingested_at=dt.datetime(2020, 1, 1))])
    out = f"{scratch}/dmy"
    exports.export_normalized_dates(obs, out)
    back = spark.read.option("header", True).csv(out)
    assert back.columns == [f.name for f in obs.schema.fields] + ["date_DMY"]
    assert back.first().date_DMY == "01/05/2010"


def test_dashboard_document_file_is_plain_json(spark, scratch):
    import json

    report = spark.createDataFrame([
        (1, 'The "Old" Town had a total precipitation of 12 hours with a mean temperature of 26 for 2nd month (Year: 2010)'),
        (2, "Alder had a total precipitation of 12 hours with a mean temperature of -1 for 1st month (Year: 2010)"),
        (3, "Alder had a total precipitation of 99 hours with a mean temperature of 20 for 13th month (Year: 2010)"),
    ], "line_no bigint, line string")
    extreme = spark.createDataFrame(
        [(1, "city\tyear\tdays"), (2, "Alder\t2009\t3"), (3, "Birch\t2010\t1")], "line_no bigint, line string")
    for _ in range(2):  # the second run replaces the first one's output
        dashboard.export_dashboard_summary(report, extreme, f"{scratch}/document")
    entries = [json.loads(r.value) for r in spark.read.text(f"{scratch}/document").collect()]
    got = {(e["section"], e["key"]): e["value"] for e in entries}
    assert len(entries) == len(got) == 11
    assert got["topDistricts", "1"] == {"label": 'The "Old" Town', "data": 12.0}  # named first in the report
    assert got["peakSeasonality", "Alder"] == {"district": "Alder", "month": "January", "averagePrecipitation": 12.0}
    assert got["temperatureAnalysis", "2010"] == 50.0
    assert got["extremeWeather", "Birch"] == {"2009": 0, "2010": 1}
    assert got["meta", "totalRecords"] == 2


def test_tables_over_delimited_files_hold_the_scanned_rows(spark, scratch):
    station = "id,lat,lon,h,utc,tz,abbr,name"
    texts = [station, "1, 7.5 ,80,3,19800,Asia/Somewhere,+05,Alder\r", "", 'x,,1d,4.5,1.5,"a, b",,', "2,NaN", station]
    scratch_lines = spark.createDataFrame(list(enumerate(texts)), "line_no bigint, line string")
    scratch_lines.coalesce(1).sortWithinPartitions("line_no").select("line").write.text(f"{scratch}/stations")
    observations = spark.createDataFrame([("id,date",), ("7,1/2/2010,3",)], "line string")
    observations.coalesce(1).write.text(f"{scratch}/observations")
    for _ in range(2):
        report = exports.register_delimited_tables(spark, f"{scratch}/observations", f"{scratch}/stations")
        filled = {(r.table_name, r.col_name): (r.position, r.data_type, r.row_count, r.filled) for r in report.collect()}
    for session in (spark, spark.newSession()):
        assert rows_of(session.table("weather_locations_text")) == rows_of(lines.read_location_file(scratch_lines))
    assert filled["weather_locations_text", "latitude"] == (2, "double", 4, 2)
    assert filled["weather_observations_text", "weather_code"] == (3, "int", 1, 1)
    assert len(filled) == 29
