"""Raw line feeds: hand-made lines with the odd cases, and a brute-force check of
the RFC 4180 scan against Python's csv module."""

import csv
import datetime as dt
import io
import os

from helpers import rows_of
from pluvio.schema import LOCATION_SCHEMA, OBSERVATION_SCHEMA
from pluvio.sources import lines as L
from pluvio.operators import line_jobs


def lines_frame(spark, texts, with_file=False):
    if with_file:
        data = [(i, "f.csv", t) for i, t in enumerate(texts)]
        return spark.createDataFrame(data, "line_no long, file_name string, line string")
    return spark.createDataFrame(list(enumerate(texts)), "line_no long, line string")


HEADER = "location_id,date,weather_code,temperature_2m_max,temperature_2m_min,temperature_2m_mean," \
         "a,b,c,d,sunshine_duration,precipitation_sum,rain_sum,precipitation_hours,w,g,dir,r,et,sunrise,sunset"


def obs_line(loc, date, mean="20", hours="3"):
    f = [loc, date, "1", "30", "10", mean, "1", "1", "1", "1", "1", "1", "1", hours,
         "1", "1", "1", "1", "1", "06:00", "18:00"]
    return ",".join(f)


def test_dirty_lines_and_classification(spark):
    texts = [
        HEADER + "\r",
        obs_line("1", "13/1/2010") + "\r",
        obs_line(" 1 ", "2/30/2010", mean="NA", hours="-"),
        obs_line("01", "1/5/2010"),
        obs_line("1", "2010-01-05"),
        ",".join(["1", "1/5/2010"] + ["1"] * 11),             # 13 fields
        ",".join(["1", "1/5/2010"] + ["1"] * 11) + ",,",      # 14 with the last two empty
        "",
        HEADER,
        obs_line("7", "1/5/2010"),
        "\t" + obs_line("1", "1/6/2010 10:00"),
    ]
    obs = lines_frame(spark, texts, with_file=True)
    stations = lines_frame(spark, [
        "location_id,latitude,longitude,elevation,utc_offset_seconds,timezone,tz,city_name\r",
        "1,0,0,0,0,z,z,Alder\r",
        "1,0,0,0,0,z,z,Birch\r",
        "7,0,0,0,0,z,z, \r",
        "8,0,0,0,0,z,z\r",
    ])
    assert sorted(tuple(r) for r in L.station_lookup(stations).collect()) == [("1", "Birch")]
    dirty = [tuple(r) for r in L.read_dirty_observations(obs).orderBy("obs_date").collect()]
    assert dirty == [
        ("01", dt.date(2010, 1, 5), 20.0, 3.0),
        ("7", dt.date(2010, 1, 5), 20.0, 3.0),
        ("1", dt.date(2010, 1, 6), 20.0, 3.0),
        ("1", dt.date(2010, 3, 2), 0.0, 0.0),
        ("1", dt.date(2011, 1, 1), 20.0, 3.0),
    ]
    status = {r.line_no: (r.status, r.zero_filled)
              for r in line_jobs.validate_observation_lines(obs, stations).collect()}
    assert status == {
        0: ("header", None), 1: ("accepted", 0), 2: ("accepted", 2), 3: ("unknown_station", None),
        4: ("bad_date", None), 5: ("short", None), 6: ("short", None), 7: ("short", None),
        8: ("header", None), 9: ("unknown_station", None), 10: ("accepted", 0),
    }
    report = {(r.year, r.month): r.line for r in line_jobs.district_weather_report(obs, stations).collect()}
    assert report[(2011, 1)] == ("Birch had a total precipitation of 3 hours with a mean temperature "
                                 "of 20 for 1st month (Year: 2011)")
    assert report[(2010, 3)].endswith("of 0 hours with a mean temperature of 0 for 3rd month (Year: 2010)")
    top = [tuple(r) for r in line_jobs.wettest_month_report(obs).collect()]
    assert top == [(2010, 1, 9, "1st month in 2010 had the highest total precipitation of 9 hr")]


def test_report_sentences_parse_whole_names_and_negative_temperatures(spark):
    # Made-up report lines for the test, including a log line and a doubled space.
    texts = [
        "Upper Alder had a total precipitation of 12 hours with a mean temperature of -3 for 1st month (Year: 2012)",
        "\tBirch had a total precipitation of 5 hours with a mean temperature of 20 for 11th month (Year: 2013)\r",
        "Birch  had a total precipitation of 5 hours with a mean temperature of 20 for 11th month (Year: 2013)",
        "Birch had a total precipitation of 5 hours with a mean",
        "INFO job finished",
        "",
    ]
    got = [tuple(r) for r in L.parse_monthly_report(lines_frame(spark, texts)).orderBy("year").collect()]
    assert got == [("Upper Alder", 12.0, -3.0, 1, 2012), ("Birch", 5.0, 20.0, 11, 2013)]


def test_extreme_counts_later_lines_win(spark):
    texts = ["city_name\tevent_year\textreme_event_days", "Alder\t2010\t12", "Alder\t2010\t7  \r",
             "Birch\t2011", "Birch\t2012\t3", ""]
    got = sorted(tuple(r) for r in L.read_extreme_counts(lines_frame(spark, texts)).collect())
    assert got == [("Alder", 2010, 7), ("Birch", 2012, 3)]


def _py_value(text, typ):
    if typ == "string":
        return text
    t = text.strip()
    try:
        v = float(t) if typ == "double" else int(t)
    except ValueError:
        return None
    return v


def brute_force_scan(texts, schema):
    """Python's csv module over the same lines: the expected typed rows."""
    out = []
    body = texts[1:]
    for t in body:
        t = t[:-1] if t.endswith("\r") else t
        if t.strip() == "":
            continue
        fields = next(csv.reader(io.StringIO(t)))
        row = []
        for i, f in enumerate(schema.fields):
            typ = f.dataType.simpleString()
            row.append(_py_value(fields[i], "double" if typ == "double" else
                                 ("string" if typ == "string" else "int")) if i < len(fields) else None)
        out.append(tuple(row))
    return out


def test_typed_scan_matches_python_csv(spark, odd_dir):
    import math
    raw = spark.read.parquet(f"{odd_dir}/observation_lines.parquet").orderBy("line_no")
    texts = [r.line for r in raw.collect()]
    want = brute_force_scan(texts, OBSERVATION_SCHEMA)
    got = [tuple(r) for r in L.read_observation_file(lines_frame(spark, texts, with_file=True)).collect()]

    def canon(rows):
        return sorted((tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r)
                       for r in rows), key=repr)
    assert canon(got) == canon(want)

    loc_raw = spark.read.parquet(f"{odd_dir}/location_lines.parquet").orderBy("line_no")
    loc_texts = [r.line for r in loc_raw.collect()]
    want = brute_force_scan(loc_texts, LOCATION_SCHEMA)
    got = [tuple(r) for r in L.read_location_file(lines_frame(spark, loc_texts)).collect()]
    assert canon(got) == canon(want)


def test_typed_scan_rejects_type_suffixes_and_keeps_empty_text(spark):
    # Made-up export lines for the test.
    texts = ["location_id,date,weather_code", '7,"1/5/2010",3,1d,2.5,,NaN,inf', " 8 ,,x"]
    rows = L.read_observation_file(lines_frame(spark, texts, with_file=True)).collect()
    first = [r for r in rows if r.location_id == 7][0]
    assert first.date_str == "1/5/2010" and first.weather_code == 3
    assert first.temperature_2m_max is None and first.temperature_2m_min == 2.5
    assert first.temperature_2m_mean is None
    assert first.apparent_temperature_max != first.apparent_temperature_max
    assert first.apparent_temperature_min == float("inf")
    second = [r for r in rows if r.location_id == 8][0]
    assert second.date_str == "" and second.weather_code is None and second.sunset is None


def test_station_file_scan_keeps_text_and_missing_fields(spark):
    # Made-up station lines for the test.
    texts = ["location_id,latitude,longitude,elevation,utc_offset_seconds,timezone,tz,city_name\r",
             "1,6.5,80.1,12,19800,Asia/Colombo,+0530,Upper Alder \r",
             "007,1,2,3,4,z,z,\r",
             "8,1,2,3,4,z,z\r",
             "x9,bad,2,3,4,z,z,Birch",
             ""]
    rows = {r.city_name: r for r in L.read_location_file(lines_frame(spark, texts)).collect()}
    assert rows["Upper Alder "].location_id == 1 and rows["Upper Alder "].utc_offset_seconds == 19800
    assert rows[""].location_id == 7
    assert rows[None].location_id == 8
    assert rows["Birch"].location_id is None and rows["Birch"].latitude is None


def test_station_ids_compare_as_text(spark):
    texts = ["location_id,a,b,c,d,e,f,city_name", "007,0,0,0,0,z,z,Alder", "7,0,0,0,0,z,z,Birch",
             " 7 ,0,0,0,0,z,z,Cedar"]
    got = sorted(tuple(r) for r in L.station_lookup(lines_frame(spark, texts)).collect())
    assert got == [("007", "Alder"), ("7", "Cedar")]


def test_a_line_ending_in_an_empty_name_leaves_the_earlier_name(spark):
    texts = ["location_id,a,b,c,d,e,f,city_name", "1,0,0,0,0,z,z,Alder", "1,0,0,0,0,z,z,", "2,0,0,0,0,z,z,Birch", "2,0,0,0,0,z,z, ,x"]
    assert [tuple(r) for r in L.station_lookup(lines_frame(spark, texts)).collect()] == [("1", "Alder")]


def test_inferred_reader_maps_unit_headers(spark, scratch):
    from pluvio.sources.inferred import canonical_columns, read_inferred
    path = f"{scratch}/export"
    # Made-up export rows for the test, with unit-suffixed headers.
    rows = [("1", "5/1/2010", "31.5", "30000.5", "2", "12.5", "20.1", "4.2")]
    cols = ["location_id", "date", "temperature_2m_max (°C)", "sunshine_duration (s)",
            "precipitation_hours (h)", "wind_speed_10m_max (km/h)",
            "shortwave_radiation_sum (MJ/m²)", "et0_fao_evapotranspiration (mm)"]
    spark.createDataFrame(rows, cols).coalesce(1).write.option("header", True).csv(path)
    df = read_inferred(spark, path)
    assert "date_str" in df.columns and "sunshine_duration" in df.columns
    out = canonical_columns(df).first()
    assert out.location_id == 1 and out.date_str == "5/1/2010" and out.sunshine_duration == 30000.5


def brute_force_report(spark, obs_texts, loc_rows):
    """The monthly report computed line by line in Python, with the JVM's own
    lenient date parser and number parser, and exact decimal rounding."""
    from decimal import ROUND_HALF_UP, Decimal

    jvm = spark.sparkContext._jvm
    fmt = jvm.java.text.SimpleDateFormat("M/d/yyyy")
    fmt.setTimeZone(jvm.java.util.TimeZone.getTimeZone("UTC"))
    cal = jvm.java.util.Calendar.getInstance(jvm.java.util.TimeZone.getTimeZone("UTC"))
    import re

    def java_trim(s):
        return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", s)

    def number(s):
        try:
            v = float(jvm.java.lang.Double.parseDouble(s.strip()))
        except Exception:
            return Decimal(0)
        return Decimal(0) if v != v else Decimal(repr(v))

    names = {}
    for line_no, text in sorted(loc_rows):
        t = java_trim(text)
        f = t.rstrip(",").split(",") if t.rstrip(",") else []
        if any(w in t for w in ("location_id", "date", "temperature", "precipitation")) or len(f) < 8:
            continue
        names[f[0].strip()] = f[7].strip()
    names = {k: v for k, v in names.items() if v != ""}
    groups = {}
    for text in obs_texts:
        t = java_trim(text)
        f = t.rstrip(",").split(",") if t.rstrip(",") else []
        if any(w in t for w in ("location_id", "date", "temperature", "precipitation")) or len(f) < 14:
            continue
        if not re.match(r"^[0-9]+/[0-9]+/[0-9]+", f[1]):
            continue
        city = names.get(f[0].strip())
        if city is None:
            continue
        cal.setTime(fmt.parse(f[1]))
        key = (city, cal.get(1), cal.get(2) + 1)
        p, tsum, n = groups.get(key, (Decimal(0), Decimal(0), 0))
        groups[key] = (p + number(f[13]), tsum + number(f[5]), n + 1)
    one = Decimal(1)
    return sorted((k[0], k[1], k[2], int(p.quantize(one, ROUND_HALF_UP)),
                   int((t / n).quantize(one, ROUND_HALF_UP))) for k, (p, t, n) in groups.items())


def test_monthly_report_matches_line_by_line_brute_force(spark, odd_dir):
    obs = spark.read.parquet(f"{odd_dir}/observation_lines.parquet")
    loc = spark.read.parquet(f"{odd_dir}/location_lines.parquet")
    want = brute_force_report(spark, [r.line for r in obs.collect()],
                              [(r.line_no, r.line) for r in loc.collect()])
    got = sorted(tuple(r)[:5] for r in line_jobs.district_weather_report(obs, loc).collect())
    assert got == want


def test_files_keep_text_behind_control_characters(spark, scratch):
    """A made-up station file with control characters inside names."""
    path = os.path.join(scratch, "stations.csv")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("id,latitude,longitude,elevation,offset,zone,short,name\n1,2,3,4,5,z,s,Ka\u0001ndy\r\n\n2,2,3,4,5,z,s,\u0002\n")
    assert [r.city_name for r in L.scan_location_files(spark, path).collect()] == ["Ka\u0001ndy", "\u0002"]


def test_files_and_line_tables_drop_the_same_header(spark, scratch):
    """Made-up exports: the first line is the header, blank or not, and other blank lines are no rows."""
    header = "location_id,date,weather_code"
    files = {
        "a.csv": [header, "1,1/1/2020,3", "", header, "1,1/1/2020,3"],
        "b.csv": ["", header, "2,1/1/2020,3", " \r", "2,1/1/2020,3"],
        "c.csv": [" \t\r", "3,x\u0001y,\u0002", '3,"a, b",1'],
        "d.csv": ["", "\r", ""],
        "e.csv": [header],
        "f.csv": ["6,first line,0", "6,first line,0"],
    }
    rows = []
    for name, texts in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(texts))
        rows += [(len(rows) + i, name, text) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "line_no long, file_name string, line string")
    expected = rows_of(L.read_observation_file(table))
    assert len(expected) == 9 and rows_of(L.scan_observation_files(spark, scratch)) == expected


def test_long_station_lists_give_the_same_verdicts(spark, odd_dir):
    """A list too long to broadcast is joined in copies, so that no task gets all lines of a busy station."""
    lines, stations = (spark.read.parquet(f"{odd_dir}/{t}_lines.parquet") for t in ("observation", "location"))
    expected = rows_of(line_jobs.validate_observation_lines(lines, stations))
    spark.conf.set("pluvio.broadcast.maxBytes", "0")
    try:
        verdicts = line_jobs.validate_observation_lines(lines, stations)
        assert "station_copy" in verdicts._jdf.queryExecution().optimizedPlan().toString()
        assert rows_of(verdicts) == expected
    finally:
        spark.conf.unset("pluvio.broadcast.maxBytes")
