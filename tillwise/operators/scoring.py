"""Churn scoring, feature attribution and campaign targeting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tillwise.functions import rules
from tillwise.operators.ordering import with_rank
from tillwise.operators.rfm import FEATURES
from tillwise.operators.trees import EFFECTS, TreeEnsemble, probability

# Covariances within this tolerance of 0 are treated as floating-point error and given no direction.
COVARIANCE_EPSILON = 1e-12


def churn_probability(model: TreeEnsemble | None) -> Column:
    """Return the predicted churn probability, falling back to the recency heuristic if there is no model."""
    return (
        rules.rule_churn_probability(col("recency"))
        if model is None
        else probability(model.log_odds())
    )


def score(df: DataFrame, model: TreeEnsemble | None) -> DataFrame:
    """Drop rows with missing features and add churn probability, predicted class, risk level and ``scoring_mode``.

    The mode is 'production' for a model and 'mock' for the heuristic. Supports batch and streaming DataFrames.
    """
    scored = df.dropna(subset=FEATURES).withColumn(
        "churn_probability", churn_probability(model)
    )
    return scored.withColumns(
        {
            "churn_prediction": rules.predicted_class(col("churn_probability")),
            "risk_level": rules.risk_level(col("churn_probability")),
            "scoring_mode": lit("mock" if model is None else "production"),
        }
    )


def explain(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add the model's ``base_value``, each feature's Shapley value, and their sum, ``log_odds``."""
    return df.withColumn("_shapley", model.shapley_values()).select(
        *df.columns, "_shapley.*"
    )


def attribution_summary(attributions: DataFrame) -> DataFrame:
    """Rank features by mean absolute Shapley value and report whether higher values raise or lower churn risk."""
    summaries = [
        struct(
            lit(feature).alias("feature"),
            avg(F.abs(effect)).alias("mean_abs_effect"),
            covar_pop(feature, effect).alias("covariance"),
        )
        for feature, effect in zip(FEATURES, EFFECTS, strict=True)
    ]
    covariance = col("covariance")
    direction = when(covariance > COVARIANCE_EPSILON, "raises").when(
        covariance < -COVARIANCE_EPSILON, "lowers"
    )
    return (
        attributions.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select(
            "feature",
            "mean_abs_effect",
            row_number()
            .over(Window.orderBy(desc("mean_abs_effect"), "feature"))
            .alias("importance_rank"),
            direction.otherwise("none").alias("direction"),
        )
    )


def campaign_list(scored_customers: DataFrame, percent: int = 10) -> DataFrame:
    """Select each segment's top ``percent`` (rounded up) by churn probability and assign campaigns by risk level."""
    candidates = scored_customers.select(
        "customer_id", "cluster_id", "churn_probability", "risk_level"
    )
    return (
        with_rank(
            candidates, ["cluster_id"], [desc("churn_probability"), "customer_id"]
        )
        .where((col("rank") - 1) * 100 < col("rank_total") * percent)
        .select(
            "customer_id",
            "cluster_id",
            col("rank").alias("priority"),
            "churn_probability",
            "risk_level",
            rules.campaign(col("risk_level")).alias("campaign"),
        )
    )


def value_at_risk(scored_customers: DataFrame) -> DataFrame:
    """Aggregate historical spend and spend weighted by churn probability, per segment and risk level."""
    return scored_customers.groupBy("cluster_id", "risk_level").agg(
        count("*").alias("customers"),
        avg("churn_probability").alias("mean_probability"),
        F.sum("monetary_value").alias("monetary_value"),
        F.sum(col("churn_probability") * col("monetary_value")).alias("value_at_risk"),
    )
