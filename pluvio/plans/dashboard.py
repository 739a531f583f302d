"""Plans for the dashboard metrics, computed from the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators import dashboard, rankings, summaries
from pluvio.session import ensure_checkpoint_dir, fresh_folder
from pluvio.sources import lines, sinks, tables


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.district_monthly_summary(
        tables.observations(spark, data_dir), tables.locations(spark, data_dir)
    )


def peak_precipitation_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district, the calendar month with the highest average precipitation hours."""
    return rankings.peak_precipitation_month(_monthly(spark, data_dir))


def wettest_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five districts with the most precipitation hours."""
    return rankings.wettest_districts(_monthly(spark, data_dir))


def warm_month_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of district-months warmer than 25 °C (rounded means), and the rest."""
    return dashboard.warm_month_share(_monthly(spark, data_dir))


def warm_month_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the share of district-months warmer than 25 °C."""
    return dashboard.warm_month_share_by_year(_monthly(spark, data_dir))


def extreme_days_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense district x year grid of extreme-day counts."""
    counts = rankings.extreme_days_by_city_year(
        tables.observations(spark, data_dir), tables.locations(spark, data_dir)
    )
    # The small city-year table feeds both axes and the counts: compute it once.
    ensure_checkpoint_dir(spark)
    return dashboard.extreme_days_matrix(counts.checkpoint())


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, district-months, districts and years."""
    return dashboard.dataset_overview(tables.observations(spark, data_dir), _monthly(spark, data_dir))


def approx_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with district-month, district and year counts estimated (within 5%)."""
    return dashboard.approx_dataset_overview(
        tables.observations(spark, data_dir), tables.locations(spark, data_dir)
    )


def dashboard_summary_from_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard document from the typed tables, as entries.

    The district-month summary feeds five sections and the city-year counts
    three references; each is computed once and checkpointed (small tables in
    the shared checkpoint folder) so the sections read them instead of
    recomputing them from the observations.
    """
    obs, loc = tables.observations(spark, data_dir), tables.locations(spark, data_dir)
    ensure_checkpoint_dir(spark)
    monthly = summaries.district_monthly_summary(obs, loc).checkpoint()
    counts = rankings.extreme_days_by_city_year(obs, loc).checkpoint()
    return dashboard.summary_document(monthly, counts)


def export_dashboard_summary(report_lines: DataFrame, extreme_lines: DataFrame, output: str,
                             generated_at: str = "Today") -> DataFrame:
    """Dashboard job: the summary document from the report sentences and the extreme-day
    export, written as JSON lines (one entry per line) to ``output`` in place of earlier output.

    Report rows with an impossible month are left out. Ties go to what the report names first.
    """
    ensure_checkpoint_dir(report_lines.sparkSession)
    report = lines.parse_monthly_report(report_lines, keep_position=True)
    monthly = report.where(F.col("month").between(1, 12)).checkpoint()
    counts = lines.read_extreme_counts(extreme_lines).checkpoint()
    doc = dashboard.summary_document(
        monthly, counts, generated_at=generated_at, first_seen=F.col("line_no")).checkpoint()
    sinks.write_text_lines(dashboard.document_lines(doc), "line", output, mode="overwrite")
    return doc


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard document from the monthly sentences and extreme-day export, as entries."""
    return export_dashboard_summary(
        tables.report_lines(spark, data_dir), tables.extreme_lines(spark, data_dir),
        fresh_folder(spark, "dashboard_summary"),
    )
