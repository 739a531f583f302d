"""Dashboard metrics over the district-month summary and extreme-day counts.

The summary document is produced as *entries*, one row per (section, key)
with a JSON value, instead of one nested record. Every entry is computed by a
distributed aggregate, so no task ever holds the whole document; a dashboard
reads the entries file and folds it into its page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.dates import strict_mdy
from pluvio.functions.numbers import round_count_share
from pluvio.operators.joins import fits_broadcast
from pluvio.operators.rankings import peak_precipitation_month, ranked_wettest_districts

WARM_THRESHOLD = 25


def warm_month_share(monthly: DataFrame, threshold: int = WARM_THRESHOLD) -> DataFrame:
    """Percentage of district-months with mean temperature above ``threshold``, and the rest.

    Means are already rounded to whole numbers; equal counts as below. With no
    district-months both shares are 0. Always exactly one row.
    """
    g = monthly.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("mean_temperature") > threshold).alias("a"),
    )
    return g.select(
        round_count_share("a", "n", 1).alias("above_threshold"),
        round_count_share(F.col("n") - F.col("a"), "n", 1).alias("below_threshold"),
    )


def warm_month_share_by_year(monthly: DataFrame, threshold: int = WARM_THRESHOLD) -> DataFrame:
    """Per year, the percentage of district-months with mean temperature above ``threshold``."""
    g = monthly.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("mean_temperature") > threshold).alias("a"),
    )
    return g.select(
        F.col("year").cast("int").alias("year"),
        round_count_share("a", "n", 1).alias("above_threshold"),
    )


def extreme_days_matrix(counts: DataFrame) -> DataFrame:
    """Dense district x year grid of extreme-day counts, 0 where a pair is absent.

    Both axes come from the counts themselves (NULL cities and years left out),
    so a district or year with no extreme day anywhere stays absent. The year
    axis is a set of calendar years, so it travels as one small array that every
    district row expands (a scalar subquery); the grid is the requested
    output, one row per pair.
    """
    c = counts.where(F.col("city_name").isNotNull() & F.col("event_year").isNotNull())
    c = c.groupBy("city_name", "event_year").agg(
        F.sum("extreme_event_days").alias("extreme_event_days")
    )
    # One value, computed once: the sorted set of years, bounded by the calendar.
    years = c.agg(F.array_sort(F.collect_set("event_year"))).scalar()
    cities = c.select("city_name").distinct()
    grid = cities.select("city_name", F.explode(years).alias("event_year"))
    return grid.join(c, ["city_name", "event_year"], "left").select(
        "city_name",
        F.col("event_year").cast("int").alias("event_year"),
        F.coalesce(F.col("extreme_event_days"), F.lit(0)).cast("bigint").alias("extreme_event_days"),
    )


def dataset_overview(obs: DataFrame, monthly: DataFrame) -> DataFrame:
    """Records, district-months, districts and years, as one row.

    ``records`` counts every observation row; the rest describe the
    district-month summary (districts are non-NULL names).
    """
    records = obs.agg(F.count(F.lit(1)).alias("records"))
    facts = monthly.agg(
        F.count(F.lit(1)).alias("district_months"),
        F.count_distinct("district").alias("districts"),
        F.count_distinct("year").alias("years"),
    )
    both = records.unionByName(facts, allowMissingColumns=True)
    return both.agg(
        F.max("records").cast("bigint").alias("records"),
        F.max("district_months").cast("bigint").alias("district_months"),
        F.max("districts").cast("bigint").alias("districts"),
        F.max("years").cast("bigint").alias("years"),
    )


def approx_dataset_overview(obs: DataFrame, loc: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``dataset_overview`` with district and district-month counts estimated.

    Districts and district-months use HyperLogLog++ (``rsd`` 0.01: 16,384
    registers, standard error about 0.8%, so a 5% bound holds at six standard
    errors). Years are counted exactly: their set is bounded by the calendar,
    so merging it in one task is safe and small counts carry no sketch error.

    One scan and no shuffle of observation rows when the station table can be
    broadcast: every row meets its listings in the map task, and only sketches
    leave it. A station listed twice yields two joined rows, so the exact row
    count takes the first listing of each station (and every unmatched row).
    """
    dim = loc.select(
        "location_id",
        "city_name",
        (F.row_number().over(
            Window.partitionBy("location_id").orderBy(F.col("city_name").asc_nulls_first())
        ) == 1).alias("first_listing"),
        F.lit(True).alias("listed"),
    )
    day = strict_mdy("date_str")
    rows = obs.select("location_id", F.year(day).alias("year"), F.month(day).alias("month"))
    if fits_broadcast(loc.select("location_id", "city_name")):
        rows, dim = rows.withColumn("w", F.lit(1).cast("bigint")), F.broadcast(dim)
    else:
        rows = rows.groupBy("location_id", "year", "month").agg(F.count(F.lit(1)).alias("w"))
    joined = rows.join(dim, "location_id", "left")
    listed = F.col("listed").isNotNull() & F.col("year").isNotNull()
    return joined.agg(
        F.sum(F.when(F.col("listed").isNull() | F.col("first_listing"), F.col("w")).otherwise(0))
        .cast("bigint").alias("records"),
        F.approx_count_distinct(
            F.when(listed, F.struct("city_name", "year", "month")), rsd
        ).cast("bigint").alias("district_months"),
        F.approx_count_distinct(F.when(listed, F.col("city_name")), rsd)
        .cast("bigint").alias("districts"),
        F.size(F.collect_set(F.when(listed, F.col("year")))).cast("bigint").alias("years"),
    )


def _quoted(text: Column) -> Column:
    """Text as a JSON string."""
    in_array = F.to_json(F.array(text))
    return F.substr(in_array, F.lit(2), F.length(in_array) - 2)


def _plain_number(value: Column) -> Column:
    """A number of at most two decimals, with at least one and no exponent."""
    return F.regexp_replace(value.cast("decimal(38,2)").cast("string"), r"(\.\d)0$", "$1")


def _object(**members: Column) -> Column:
    """A JSON object of members that are JSON already."""
    parts = [F.concat(F.lit(f'"{name}":'), value) for name, value in members.items()]
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def _entry(section: str, key: Column, value: Column) -> list[Column]:
    return [F.lit(section).alias("section"), key.cast("string").alias("key"), value.cast("string").alias("value")]


def summary_document(monthly: DataFrame, counts: DataFrame, threshold: int = WARM_THRESHOLD,
                     generated_at: str = "Today", top_n: int = 5, first_seen: Column | None = None) -> DataFrame:
    """The dashboard document as entries ``(section, key, value)``; values are JSON.

    Sections: ``peakSeasonality`` (one entry per district), ``topDistricts``
    (one per rank), ``temperatureAnalysis`` (``overall`` and one per year),
    ``extremeWeather`` (one per district: its year -> count map over the dense
    grid) and ``meta`` (one per figure). Produces no entry when ``monthly`` is empty.
    Ties between months or districts go to the lowest ``first_seen``, a column of ``monthly``.
    """
    peak = peak_precipitation_month(monthly, first_seen).select(*_entry(
        "peakSeasonality", F.col("district"),
        _object(district=_quoted(F.col("district")), month=_quoted(F.col("month_name")),
                averagePrecipitation=_plain_number(F.col("average_precipitation"))),
    ))
    top = ranked_wettest_districts(monthly, top_n, first_seen).select(*_entry(
        "topDistricts", F.col("rank"),
        _object(label=_quoted(F.col("district")), data=_plain_number(F.col("total_precipitation_hours"))),
    ))
    overall = warm_month_share(monthly, threshold).select(*_entry(
        "temperatureAnalysis", F.lit("overall"),
        _object(aboveThreshold=_plain_number(F.col("above_threshold")),
                belowThreshold=_plain_number(F.col("below_threshold"))),
    ))
    by_year = warm_month_share_by_year(monthly, threshold).select(*_entry(
        "temperatureAnalysis", F.col("year"), _plain_number(F.col("above_threshold"))))
    years = F.array_sort(F.collect_list(F.struct("event_year", "extreme_event_days")))
    extreme = extreme_days_matrix(counts).groupBy("city_name").agg(F.to_json(F.map_from_entries(years)).alias("years"))
    extreme = extreme.select(*_entry("extremeWeather", F.col("city_name"), F.col("years")))
    figures = F.create_map(
        F.lit("totalRecords"), F.col("n").cast("string"), F.lit("tempThreshold"), F.lit(str(threshold)),
        F.lit("generatedAt"), _quoted(F.lit(generated_at)))
    meta = monthly.agg(F.count(F.lit(1)).alias("n")).select(F.explode(figures).alias("key", "value"))
    meta = meta.select(*_entry("meta", F.col("key"), F.col("value")))
    entries = peak.unionByName(top).unionByName(overall).unionByName(by_year) \
        .unionByName(extreme).unionByName(meta)
    # An empty summary produces no document at all.
    return entries.where(monthly.exists())


def document_lines(entries: DataFrame) -> DataFrame:
    """Each entry as one line of JSON, its value a JSON value and not text."""
    return entries.select(_object(
        section=_quoted(F.col("section")), key=_quoted(F.col("key")), value=F.col("value")).alias("line"))
