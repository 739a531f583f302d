"""Canonical schemas of the weather tables.

Column names follow the table definitions of the observation export; types are
fixed here so no scan ever has to infer them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 observation columns in their positional order in the comma export.
OBSERVATION_FIELDS = [
    ("location_id", T.LongType()),
    ("date_str", T.StringType()),
    ("weather_code", T.IntegerType()),
    ("temperature_2m_max", T.DoubleType()),
    ("temperature_2m_min", T.DoubleType()),
    ("temperature_2m_mean", T.DoubleType()),
    ("apparent_temperature_max", T.DoubleType()),
    ("apparent_temperature_min", T.DoubleType()),
    ("apparent_temperature_mean", T.DoubleType()),
    ("daylight_duration", T.DoubleType()),
    ("sunshine_duration", T.DoubleType()),
    ("precipitation_sum", T.DoubleType()),
    ("rain_sum", T.DoubleType()),
    ("precipitation_hours", T.DoubleType()),
    ("wind_speed_10m_max", T.DoubleType()),
    ("wind_gusts_10m_max", T.DoubleType()),
    ("wind_direction_10m_dominant", T.DoubleType()),
    ("shortwave_radiation_sum", T.DoubleType()),
    ("et0_fao_evapotranspiration", T.DoubleType()),
    ("sunrise", T.StringType()),
    ("sunset", T.StringType()),
]

OBSERVATION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in OBSERVATION_FIELDS])

# The typed table adds the load time of each row.
TYPED_OBSERVATION_SCHEMA = T.StructType(
    OBSERVATION_SCHEMA.fields + [T.StructField("ingested_at", T.TimestampType(), True)]
)

# The 8 station columns in their positional order.
LOCATION_FIELDS = [
    ("location_id", T.LongType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("elevation", T.DoubleType()),
    ("utc_offset_seconds", T.IntegerType()),
    ("timezone", T.StringType()),
    ("timezone_abbreviation", T.StringType()),
    ("city_name", T.StringType()),
]

LOCATION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOCATION_FIELDS])

# Export headers that carry a unit, and the canonical name each one maps to.
UNIT_HEADERS = {
    "date": "date_str",
    "temperature_2m_max (°C)": "temperature_2m_max",
    "sunshine_duration (s)": "sunshine_duration",
    "precipitation_hours (h)": "precipitation_hours",
    "wind_speed_10m_max (km/h)": "wind_speed_10m_max",
    "shortwave_radiation_sum (MJ/m²)": "shortwave_radiation_sum",
    "et0_fao_evapotranspiration (mm)": "et0_fao_evapotranspiration",
}

# Regression features of the evapotranspiration models, and their source columns.
FEATURES = [
    ("precipitation_hours", "precipitation_hours"),
    ("sunshine_duration", "sunshine_duration"),
    ("wind_speed", "wind_speed_10m_max"),
]
LABEL = ("evapotranspiration", "et0_fao_evapotranspiration")


def field_type(name: str) -> T.DataType:
    for f in TYPED_OBSERVATION_SCHEMA.fields:
        if f.name == name:
            return f.dataType
    for f in LOCATION_SCHEMA.fields:
        if f.name == name:
            return f.dataType
    raise KeyError(name)
