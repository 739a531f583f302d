"""Jobs that write their results, and the plans that run them.

Each job takes explicit output paths. The registered plans of the same name run
the job into a fresh folder under the session's checkpoint folder and return
the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.dates import day_first, with_calendar
from pluvio.operators import deliveries, line_jobs, rankings
from pluvio.schema import LOCATION_SCHEMA, OBSERVATION_SCHEMA
from pluvio.session import ensure_checkpoint_dir, fresh_folder, join_path
from pluvio.sources import lines, sinks, tables

# ----------------------------------------------------------------- jobs


def _kept(small: DataFrame) -> DataFrame:
    """A small result computed once: checkpointed (lineage cut, files in the
    shared checkpoint folder) so the export and the returned frame read it."""
    ensure_checkpoint_dir(small.sparkSession)
    return small.checkpoint()


def export_district_weather_report(observation_lines: DataFrame, location_lines: DataFrame,
                                   output: str) -> DataFrame:
    """Write one report sentence per district-month to a new text folder."""
    report = _kept(line_jobs.district_weather_report(observation_lines, location_lines))
    sinks.write_text_lines(report, "line", output)
    return report


def export_wettest_month_report(observation_lines: DataFrame, output: str) -> DataFrame:
    """Write the wettest-month sentence to a new text folder."""
    report = _kept(line_jobs.wettest_month_report(observation_lines))
    sinks.write_text_lines(report, "line", output)
    return report


def export_extreme_days(obs: DataFrame, loc: DataFrame, output: str) -> DataFrame:
    """Write extreme days per district and year as tab-separated text with a header."""
    counts = _kept(rankings.extreme_days_by_city_year(obs, loc))
    sinks.write_delimited(counts, output, sep="\t")
    return counts


def export_normalized_dates(obs: DataFrame, output: str) -> DataFrame:
    """Write every observation row plus its day-first date as CSV with a header."""
    out = obs.withColumn("date_DMY", day_first("date_str"))
    sinks.write_delimited(out, output, sep=",")
    return out


def quarantine_observation_lines(observation_lines: DataFrame, location_lines: DataFrame,
                                 output: str) -> DataFrame:
    """Write every raw line below ``output``, in one pass, in a folder for its status.

    ``status=accepted`` is the clean table; the other folders are the quarantine, one for
    each reason. The returned verdicts are read back from there.
    """
    classified = line_jobs.validate_observation_lines(observation_lines, location_lines, keep_lines=True)
    classified.write.mode("errorifexists").partitionBy("status").parquet(output)
    written = observation_lines.sparkSession.read.schema(classified.schema).parquet(output)
    return written.select("line_no", "status", "zero_filled")


def _drop_definition(spark: SparkSession, name: str) -> None:
    """Drop whatever holds the name: a temporary view, a view or a table."""
    spark.catalog.dropTempView(name)
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} IF EXISTS {name}")


def register_tables(spark: SparkSession, observations_path: str, locations_path: str,
                    observations_table: str = "weather_observations",
                    locations_table: str = "weather_locations") -> DataFrame:
    """Declare the two tables over existing Parquet files, then describe them.

    Earlier definitions are dropped first; the files are left untouched. Returns
    one row per column: table name, column name, lower-case type name and
    position (from 1, in file order).
    """
    rows = []
    for name, path in ((observations_table, observations_path), (locations_table, locations_path)):
        _drop_definition(spark, name)
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
        for pos, field in enumerate(spark.table(name).schema.fields, start=1):
            rows.append((name, field.name, field.dataType.simpleString(), pos))
    return spark.createDataFrame(
        rows, "table_name string, col_name string, data_type string, position int"
    )


def register_delimited_tables(spark: SparkSession, observations_path: str, locations_path: str,
                              observations_table: str = "weather_observations_text",
                              locations_table: str = "weather_locations_text") -> DataFrame:
    """Declare both tables over comma-separated files and report how well each column is filled.

    Any session of the catalog can query them by name, with the fixed types, while the files
    stay as they are. Earlier definitions are dropped first. Returns one row per column: table name, column
    name, position, type, number of rows and number of rows with a value.
    """
    declared = {observations_table: (observations_path, OBSERVATION_SCHEMA), locations_table: (locations_path, LOCATION_SCHEMA)}
    reports = []
    for name, (path, schema) in declared.items():
        for part, definition in lines.file_tables(name, path, schema).items():
            _drop_definition(spark, part)
            spark.sql(definition)
        counts = ", ".join(f"count(`{f.name}`) AS `{f.name}`" for f in schema.fields)
        columns = ", ".join(
            f"struct('{f.name}' AS col_name, {i} AS position, '{f.dataType.simpleString()}' AS data_type, `{f.name}` AS filled)"
            for i, f in enumerate(schema.fields, start=1))
        reports.append(spark.sql(f"""
            SELECT '{name}' AS table_name, c.col_name, c.position, c.data_type, row_count, c.filled
            FROM (SELECT row_count, explode(array({columns})) AS c
                  FROM (SELECT count(*) AS row_count, {counts} FROM {name}))"""))
    return reports[0].unionByName(reports[1])


# ----------------------------------------------------------------- plans


def district_weather_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-oriented monthly job: district-month sentences written as a text folder."""
    return export_district_weather_report(
        tables.observation_lines(spark, data_dir), tables.location_lines(spark, data_dir),
        fresh_folder(spark, "district_weather_report"),
    )


def wettest_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-oriented job: the wettest year-month sentence written as a text folder."""
    return export_wettest_month_report(
        tables.observation_lines(spark, data_dir), fresh_folder(spark, "wettest_month_report")
    )


def extreme_days_by_city_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extreme days per district and year, exported as tab-separated text."""
    return export_extreme_days(
        tables.observations(spark, data_dir), tables.locations(spark, data_dir),
        fresh_folder(spark, "extreme_days_by_city_year"),
    )


def normalize_observation_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-up export: every observation row with its day-first date, as CSV."""
    out = export_normalized_dates(
        tables.observations(spark, data_dir), fresh_folder(spark, "normalize_observation_dates")
    )
    return out.select("location_id", "date_str", "date_DMY")


def validate_observation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw observation lines classified, with clean and quarantine tables written."""
    return quarantine_observation_lines(
        tables.observation_lines(spark, data_dir), tables.location_lines(spark, data_dir),
        fresh_folder(spark, "validate_observation_lines"),
    )


def register_weather_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare and describe the observation and station tables."""
    return register_tables(
        spark, tables.table_path(data_dir, "observations"), tables.table_path(data_dir, "locations")
    )


def observation_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation row with its parsed day, calendar year, month and ISO week."""
    obs = tables.observations(spark, data_dir).select("location_id", "date_str", "ingested_at")
    return with_calendar(obs)


def merge_observation_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries upserted into one current record per station and day."""
    base = fresh_folder(spark, "merge_observation_deliveries")
    snapshot = deliveries.apply_delivery(
        spark, tables.observations(spark, data_dir),
        join_path(base, "table"), join_path(base, "quarantine"), batch_id=0,
    )
    return snapshot.select(
        "location_id", "obs_date", "weather_code", "temperature_2m_max", "temperature_2m_mean",
        "precipitation_sum", "precipitation_hours", "sunshine_duration", "wind_speed_10m_max",
        "wind_gusts_10m_max", "shortwave_radiation_sum", "et0_fao_evapotranspiration", "ingested_at",
    )
