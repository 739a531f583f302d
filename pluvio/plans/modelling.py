"""Plans of the evapotranspiration study over the typed observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.models import et
from pluvio.sources import tables


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return et.modelling_rows(tables.observations(spark, data_dir))


def _fitted(spark: SparkSession, data_dir: str) -> et.FittedModels:
    return et.fit_models(spark, tables.table_path(data_dir, "observations"))


def _validation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    return rows.where(et.split_side(F.col("row_hash")) == "validation")


def modelling_row_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the features and label over May rows."""
    return et.feature_statistics(_rows(spark, data_dir))


def low_et_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and mean conditions of May days with evapotranspiration under 1.5 mm."""
    return et.low_target_profile(_rows(spark, data_dir))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling rows with their features centred and divided by the sample deviation."""
    rows = _rows(spark, data_dir)
    scaled = et.apply_scaler(rows, et.scaler_table(et.feature_statistics(rows)))
    return scaled.select("location_id", "date_str", *et.SCALED, et.LABEL_NAME)


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows on the training and validation sides of the seeded 80/20 split."""
    return et.split_counts(_rows(spark, data_dir))


def et_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE, R² and MAE of the three fitted regressors."""
    fitted = _fitted(spark, data_dir)
    return et.evaluate(fitted.score(_validation(spark, data_dir)))


def et_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of the random-forest and boosted-tree models."""
    rows = et.feature_importances(_fitted(spark, data_dir))
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def et_prediction_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest prediction of each model on the validation rows."""
    fitted = _fitted(spark, data_dir)
    return et.prediction_ranges(fitted.score(_validation(spark, data_dir)))


def low_et_scenario_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario candidates predicted under 1.5 mm by each model, and their mean conditions."""
    fitted = _fitted(spark, data_dir)
    return et.scenario_search(fitted.score(et.scenario_candidates(spark)))


def score_modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every modelling row scored by each fitted model."""
    fitted = _fitted(spark, data_dir)
    scored = fitted.score(_rows(spark, data_dir))
    return scored.select("location_id", "date_str", "model", et.LABEL_NAME, "prediction")
