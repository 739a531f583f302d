"""Comma-separated exports read with header names, and the canonical column names.

Script-style jobs read the export with the header naming the columns and the
types inferred from the values. Headers may carry units (``sunshine_duration
(s)``); ``canonical_columns`` maps them back to the names and types of the
typed observation table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.schema import UNIT_HEADERS, field_type

# The columns the analyses read, in canonical form.
ANALYSIS_COLUMNS = (
    "location_id",
    "date_str",
    "temperature_2m_max",
    "sunshine_duration",
    "precipitation_hours",
    "wind_speed_10m_max",
    "shortwave_radiation_sum",
    "et0_fao_evapotranspiration",
)


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header line, column types inferred from the values.

    Inference costs one extra pass over the files; jobs that know the layout
    should use the fixed-schema readers instead. Header names are mapped to
    canonical names where they carry units.
    """
    df = spark.read.option("header", True).option("inferSchema", True).option(
        "recursiveFileLookup", True
    ).csv(path)
    renames = {c: UNIT_HEADERS.get(c.strip(), c.strip()) for c in df.columns}
    return df.withColumnsRenamed({k: v for k, v in renames.items() if k != v})


def canonical_columns(df: DataFrame, columns: tuple[str, ...] = ANALYSIS_COLUMNS) -> DataFrame:
    """Rename unit-suffixed headers to canonical names and cast to canonical types.

    Rows are untouched: same count, repeats kept. Returns ``columns`` in order.
    """
    renames = {c: UNIT_HEADERS[c] for c in df.columns if c in UNIT_HEADERS}
    named = df.withColumnsRenamed(renames)
    return named.select(*[F.col(c).cast(field_type(c)).alias(c) for c in columns])
