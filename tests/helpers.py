"""Shared helpers for the tests: building observation frames and comparing rows."""

import math

import duckdb

from pluvio.schema import LOCATION_SCHEMA, TYPED_OBSERVATION_SCHEMA

TABLES = ("observations", "locations", "observation_lines", "location_lines",
          "report_lines", "extreme_lines")


def obs_frame(spark, rows):
    """Observation rows from dicts; missing columns are NULL."""
    names = [f.name for f in TYPED_OBSERVATION_SCHEMA.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, TYPED_OBSERVATION_SCHEMA)


def loc_frame(spark, rows):
    """Station rows from (location_id, city_name) pairs."""
    data = [(i, None, None, None, None, None, None, name) for i, name in rows]
    return spark.createDataFrame(data, LOCATION_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def sort_key(r):
    return tuple((x is None, str(type(x)), x) for x in r)


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=sort_key)
