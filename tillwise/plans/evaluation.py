"""Evaluate each model version in the prediction log against observed outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.dates import month_start
from tillwise.operators import evaluation
from tillwise.sources.tables import read_table

_BY_VERSION = ("model_version",)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC without binning or rounding scores."""
    return evaluation.roc_auc(_read_prediction_log(spark, data_dir), _BY_VERSION)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted churn."""
    return evaluation.confusion_matrix(
        _read_prediction_log(spark, data_dir), _BY_VERSION
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages."""
    return evaluation.classification_report(
        _read_prediction_log(spark, data_dir), _BY_VERSION
    )


def monthly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn precision, recall and F1 by scoring month, using only predictions with a known outcome."""
    predictions = _read_prediction_log(spark, data_dir).withColumn(
        "scored_month", month_start("scored_at")
    )
    return evaluation.binary_metrics(predictions, [*_BY_VERSION, "scored_month"])


def cumulative_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact gains curve: cumulative churners captured at each rank, in descending score order."""
    return evaluation.cumulative_gains(
        _read_prediction_log(spark, data_dir), "prediction_id", _BY_VERSION
    )


def approx_gains_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the gains curve at 100 points without sorting. Accurate enough for campaign sizing."""
    return evaluation.approx_gains_curve(
        _read_prediction_log(spark, data_dir), _BY_VERSION
    )


def risk_tier_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean predicted probability with the observed churn rate for each risk level."""
    return evaluation.risk_tier_outcomes(
        _read_prediction_log(spark, data_dir), _BY_VERSION
    )


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")
