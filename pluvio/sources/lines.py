"""Readers of the raw line feeds.

Each feed is a table of ``(line_no, line)`` (plus ``file_name`` for the
observation export), one row per physical line, ``line_no`` giving the line's
position. Everything here is a column expression or an aggregate over those
rows; no line is handled in Python.

Two families of parsing exist, because the jobs that consume the feeds differ:

* typed scans (``read_observation_file``, ``read_location_file``) split on
  commas with RFC 4180 quoting and apply the fixed schema;
* the line-oriented jobs (``line_fields`` and its users) trim the line, treat
  quotes as ordinary characters, and drop trailing empty fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.functions.dates import rolled_mdy
from pluvio.functions.text import (
    is_header_like,
    is_number,
    number_or_zero,
    split_fields,
    strip_whitespace,
    trim_control,
)
from pluvio.operators.joins import broadcast_if_small
from pluvio.schema import LOCATION_SCHEMA, OBSERVATION_SCHEMA
from pluvio.sources.sinks import stored

# A quoted field: it opens at the start of a field and closes before a comma or
# the end of the line; doubled quotes inside stand for one quote.
_QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|$)'
_CSV_OPTIONS = """map('quote', '"', 'escape', '"', 'mode', 'PERMISSIVE')"""
# Fields that the CSV parser takes in one line.
_PARSER_FIELDS = 20_000
# A number followed by a Java type suffix (1d, 2.5F).
_TYPE_SUFFIXED = r"^[+-]?[0-9.]+([eE][+-]?[0-9]+)?[dDfF]$"


def typed_value(raw: str, kind: T.DataType) -> str:
    """SQL for a field's text as its column's type; what is not a valid number gives NULL.

    Decimal or exponent notation, ``NaN`` and infinity are read; a type suffix such
    as ``1d`` is not a number here.
    """
    if isinstance(kind, T.StringType):
        return raw
    value = f"try_cast(trim({raw}) AS {kind.simpleString()})"
    return f"CASE WHEN NOT trim({raw}) RLIKE r'{_TYPE_SUFFIXED}' THEN {value} END" if isinstance(kind, T.DoubleType) else value


def _field_columns(schema: T.StructType) -> list[str]:
    """SQL columns that split ``line``: its number of fields, and the schema's fields as text.

    Commas inside quoted fields separate nothing.
    """
    line = r"regexp_replace(line, r'\r$', '')"
    unquoted = f"""CASE WHEN contains({line}, '"') THEN regexp_replace({line}, r'{_QUOTED_FIELD}', '$1') ELSE {line} END"""
    n_fields = f"size(split({unquoted}, ',', -1))"
    # Lines with more fields than the parser takes are cut behind the last one used.
    used = r'^(?:(?:"[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)(?:,|$)){%d}' % len(schema.fields)
    taken = f"CASE WHEN {n_fields} > {_PARSER_FIELDS} THEN regexp_extract({line}, r'{used}', 0) ELSE {line} END"
    as_text = ", ".join(f"{f.name} string" for f in schema.fields)
    return [f"{n_fields} AS n_fields", f"from_csv({taken}, '{as_text}', {_CSV_OPTIONS}) AS fields"]


def _typed_columns(schema: T.StructType) -> list[str]:
    """SQL columns of ``schema`` from the fields of a line, by position.

    Missing fields give NULL. Numbers are read from the trimmed text; anything
    that is not a valid number of the column's type gives NULL, and ``NaN``
    gives NaN. Text is kept as written; a present but empty text field stays an
    empty string.
    """
    columns = []
    for i, f in enumerate(schema.fields):
        value = typed_value(f"fields.{f.name}", f.dataType)
        if isinstance(f.dataType, T.StringType):
            value = f"CASE WHEN n_fields > {i} THEN coalesce({value}, '') END"
        columns.append(f"{value} AS {f.name}")
    return columns


def _typed(lines: DataFrame, schema: T.StructType) -> DataFrame:
    return lines.selectExpr(*_field_columns(schema)).selectExpr(*_typed_columns(schema))


def _first_line_per_file(lines: DataFrame, file_col: str | None) -> DataFrame:
    keys = [file_col] if file_col else []
    return lines.groupBy(*keys).agg(F.min("line_no").alias("line_no"))


def _body_lines(lines: DataFrame, file_col: str | None) -> DataFrame:
    """Lines without the first line of each file and without blank lines."""
    if file_col:
        # Written out, the list's real size is known: one number for each file.
        firsts = stored(_first_line_per_file(lines, file_col).select("line_no"), "header-lines")
        body = lines.join(broadcast_if_small(firsts), "line_no", "left_anti")
    else:
        body = lines.where(F.col("line_no") != lines.agg(F.min("line_no")).scalar())
    return body.where(trim_control("line") != "")


def read_observation_file(observation_lines: DataFrame) -> DataFrame:
    """Typed positional scan of the raw export into the 21 observation columns.

    The first line of every file is its header and is skipped, as are blank
    lines; repeated lines give repeated rows. A header line in mid-file becomes
    a row of NULLs and text. The schema is fixed, never inferred.
    """
    body = _body_lines(observation_lines, "file_name")
    return _typed(body, OBSERVATION_SCHEMA)


def read_location_file(location_lines: DataFrame) -> DataFrame:
    """Typed positional scan of the raw station file into the 8 station columns."""
    body = _body_lines(location_lines, None)
    return _typed(body, LOCATION_SCHEMA)


# Whole lines of delimited files: neither this separator, which no text holds, nor a quote takes a line apart.
_WHOLE_LINES = {"header": "true", "sep": "\u0001\u0002\u0003\u0004", "quote": "", "lineSep": "\n", "maxCharsPerColumn": "-1"}
_ALL_LINES = {"lineSep": "\n"}
_PLACE = ["line", "_metadata.file_path AS file", "_metadata.file_block_start AS start", "monotonically_increasing_id() AS place"]
# Spark takes a file's first line with text for its header. If a blank line comes first, that one is the header
# instead, and the line with text is a row. Only the names of such files are broadcast.
_BODY_LINES = r"""
WITH blank_first AS (
    SELECT file FROM {every} WHERE start = 0 GROUP BY file
    HAVING min(place) < min(place) FILTER (WHERE line RLIKE r'[^\x00-\x20]'))
SELECT /*+ BROADCAST(b) */ h.line FROM {headless} h LEFT ANTI JOIN blank_first b ON h.file = b.file
UNION ALL
SELECT /*+ BROADCAST(b) */ e.line FROM {every} e LEFT SEMI JOIN blank_first b ON e.file = b.file
WHERE e.line RLIKE r'[^\x00-\x20]'"""


def _exported_lines(spark: SparkSession, path: str) -> DataFrame:
    """Whole lines of delimited files, without blank lines and each file's first line."""
    headless = spark.read.schema("line string").options(enforceSchema="true", **_WHOLE_LINES).csv(path)
    every = spark.read.schema("line string").options(**_ALL_LINES).text(path)
    return spark.sql(_BODY_LINES, headless=headless.selectExpr(*_PLACE), every=every.selectExpr(*_PLACE))


def scan_observation_files(spark: SparkSession, path: str) -> DataFrame:
    """``read_observation_file`` over the comma-separated files themselves."""
    return _typed(_exported_lines(spark, path), OBSERVATION_SCHEMA)


def scan_location_files(spark: SparkSession, path: str) -> DataFrame:
    """``read_location_file`` over the comma-separated files themselves."""
    return _typed(_exported_lines(spark, path), LOCATION_SCHEMA)


def file_tables(name: str, path: str, schema: T.StructType) -> dict[str, str]:
    """SQL that declares ``name`` over delimited files: the catalog's definition of each object, by its name.

    The files' lines are two external tables, and ``name`` is a view that reads them as the scans
    of files do. All three stay in the catalog when the session ends.
    """
    def lines_table(table: str, source: str, options: dict[str, str]) -> str:
        told = ", ".join(f"{key} '{value}'" for key, value in options.items())
        return f"CREATE TABLE {table} (line STRING) USING {source} OPTIONS ({told}) LOCATION '{path}'"

    parts = {"headless": f"{name}_body", "every": f"{name}_lines"}
    body = _BODY_LINES.format(**{part: f"(SELECT {', '.join(_PLACE)} FROM {table})" for part, table in parts.items()})
    fields = f"SELECT {', '.join(_field_columns(schema))} FROM ({body})"
    return {
        parts["headless"]: lines_table(parts["headless"], "csv", _WHOLE_LINES),
        parts["every"]: lines_table(parts["every"], "text", _ALL_LINES),
        name: f"CREATE VIEW {name} AS SELECT {', '.join(_typed_columns(schema))} FROM ({fields})",
    }


def line_fields(lines: DataFrame) -> DataFrame:
    """Trimmed line, header flag and plain comma fields, as the line jobs read them."""
    trimmed = trim_control("line")
    # Trimming only removes spaces and control characters, so the header words
    # can be looked for in the raw line.
    return lines.select(
        "*",
        is_header_like("line").alias("is_header"),
        split_fields(trimmed, ",").alias("fields"),
    )


def station_lookup(location_lines: DataFrame) -> DataFrame:
    """Station id text to district name, as the line-oriented jobs use it.

    Lines are trimmed; header-like lines and lines with fewer than 8 comma
    fields, empty ones at the end not counted, are skipped. The id is field 0 trimmed, kept as text (``007`` and
    ``7`` differ); the name is field 7 trimmed. For an id on several lines the
    highest ``line_no`` wins; if that line's name is empty the id is absent.
    """
    f = line_fields(location_lines)
    f = f.where(~F.col("is_header") & (F.size("fields") >= 8))
    rows = f.select(
        F.trim(F.get(F.col("fields"), 0)).alias("location_id"),
        F.trim(F.get(F.col("fields"), 7)).alias("city_name"),
        "line_no",
    )
    latest = rows.groupBy("location_id").agg(F.max_by("city_name", "line_no").alias("city_name"))
    return latest.where(F.col("city_name") != "")


# Why a raw observation line is rejected, in the order the checks apply.
REJECT_HEADER = "header"
REJECT_SHORT = "short"
REJECT_BAD_DATE = "bad_date"
REJECT_UNKNOWN_STATION = "unknown_station"
ACCEPTED = "accepted"


def classify_observation_lines(observation_lines: DataFrame) -> DataFrame:
    """Every raw observation line with the checks of the line-oriented jobs.

    Adds ``shape_status`` (``header``, ``short``, ``bad_date`` or NULL when the
    line is well formed), the station id text, the rolled-over day, the mean
    temperature and precipitation hours (non-numbers as 0.0) and how many of
    those two fields were not numbers.

    The status is computed from single passes over the trimmed line (header
    words, a comma count, a date-prefix pattern) rather than from the split
    fields: filters on it are pushed below this projection and inlined, and
    these expressions stay cheap there.
    """
    body = F.rtrim(trim_control("line"), F.lit(","))
    n_fields = F.when(body == "", F.lit(0)).otherwise(
        F.length(body) - F.length(F.replace(body, F.lit(","), F.lit(""))) + 1
    )
    status = (
        F.when(is_header_like("line"), F.lit(REJECT_HEADER))
        .when(n_fields < 14, F.lit(REJECT_SHORT))
        .when(~body.rlike(r"^[^,]*,[0-9]+/[0-9]+/[0-9]+"), F.lit(REJECT_BAD_DATE))
    )
    staged = observation_lines.select(
        "*", status.alias("shape_status"), split_fields(body, ",", False).alias("fields")
    )
    fields = F.col("fields")
    date_text = F.get(fields, 1)
    return staged.select(
        *observation_lines.columns,
        "shape_status",
        F.trim(F.get(fields, 0)).alias("location_id"),
        F.when(F.col("shape_status").isNull(), rolled_mdy(date_text)).alias("obs_date"),
        number_or_zero(F.get(fields, 5)).alias("temperature_2m_mean"),
        number_or_zero(F.get(fields, 13)).alias("precipitation_hours"),
        ((~is_number(F.get(fields, 5))).cast("int")
         + (~is_number(F.get(fields, 13))).cast("int")).alias("zero_filled"),
    )


def read_dirty_observations(observation_lines: DataFrame) -> DataFrame:
    """The lines the monthly job keeps before its station lookup, parsed.

    ``location_id`` stays text; ``obs_date`` is the rolled-over day (NULL only
    beyond any date that Spark can hold); fields 5 and 13 become numbers with non-numbers as
    0.0. Repeated lines repeat.
    """
    c = classify_observation_lines(observation_lines)
    return c.where(F.col("shape_status").isNull()).select(
        "location_id", "obs_date", "temperature_2m_mean", "precipitation_hours"
    )


# A monthly report sentence: district, total hours, mean temperature, month and year.
REPORT_PATTERN = (
    r"(.*\S) had a total precipitation of ([0-9]+) hours with a mean temperature of "
    r"(-?[0-9]+) for ([0-9]+)[A-Za-z]+ month \(Year: ([0-9]+)\)"
)


def parse_monthly_report(report_lines: DataFrame, keep_position: bool = False) -> DataFrame:
    """Monthly district sentences back into typed district-month rows.

    A line counts when the sentence appears anywhere in it with single spaces;
    the district is all text before it, trimmed (multi-word names stay whole).
    Other lines, such as truncated sentences or log lines, are skipped.
    Repeated lines give repeated rows. ``keep_position`` adds each sentence's ``line_no``.
    """
    line = F.col("line")

    def part(i: int) -> Column:
        return F.regexp_extract(line, REPORT_PATTERN, i)

    matched = report_lines.where(line.rlike(REPORT_PATTERN))
    return matched.select(
        strip_whitespace(part(1)).alias("district"),
        part(2).try_cast("double").alias("total_precipitation_hours"),
        part(3).try_cast("double").alias("mean_temperature"),
        part(4).try_cast("int").alias("month"),
        part(5).try_cast("int").alias("year"),
        *(["line_no"] if keep_position else []),
    )


def read_extreme_counts(extreme_lines: DataFrame) -> DataFrame:
    """Tab-separated city-year extreme-day counts, later lines overriding earlier ones.

    The first line is the header. Lines are trimmed and split on tabs; lines
    with fewer than 3 fields, or whose year or count is not an integer, are
    skipped. For a city-year on several lines the highest ``line_no`` wins.
    """
    body = _body_lines(extreme_lines, None)
    fields = F.split(strip_whitespace("line"), "\t", -1)
    rows = body.select(
        "line_no",
        fields.alias("f"),
    ).where(F.size("f") >= 3).select(
        "line_no",
        F.get(F.col("f"), 0).alias("city_name"),
        F.trim(F.get(F.col("f"), 1)).try_cast("int").alias("event_year"),
        F.trim(F.get(F.col("f"), 2)).try_cast("bigint").alias("extreme_event_days"),
    ).where(F.col("event_year").isNotNull() & F.col("extreme_event_days").isNotNull())
    return rows.groupBy("city_name", "event_year").agg(
        F.max_by("extreme_event_days", "line_no").alias("extreme_event_days")
    )
