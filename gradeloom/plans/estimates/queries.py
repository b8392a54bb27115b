"""Estimate abilities, provisional marks, failure risk, missing labels and candidate profiles."""

from pyspark.sql import DataFrame, SparkSession

from gradeloom.models import essays, fail_risk, item_units, profiles, provisional, rasch
from gradeloom.sources.warehouse import Warehouse


def rasch_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Rasch model to estimate candidate ability and item difficulty on a common scale."""
    warehouse = Warehouse(spark, data_dir)
    return rasch.calibrate(warehouse.items, warehouse.responses)


def suggest_essay_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest marks for unmarked essays using a model trained on marked ones."""
    warehouse = Warehouse(spark, data_dir)
    return essays.suggest_essay_marks(warehouse.items, warehouse.responses)


def predict_unmarked_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the points of unmarked responses, for provisional results."""
    warehouse = Warehouse(spark, data_dir)
    return provisional.predict_unmarked_points(warehouse.items, warehouse.responses)


def predict_fail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each candidate's risk of failing their next exam from historical results."""
    return fail_risk.predict_fail_risk(Warehouse(spark, data_dir).attempts)


def suggest_item_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a teaching unit for unlabelled items to fill gaps in unit reports."""
    return item_units.suggest_item_units(Warehouse(spark, data_dir).items)


def candidate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster candidates by their scores on choice and open items and by their skip rate."""
    warehouse = Warehouse(spark, data_dir)
    return profiles.candidate_profiles(warehouse.items, warehouse.responses)
