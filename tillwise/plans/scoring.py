"""Entry points for scoring with the production churn model.

The model is loaded from the ``churn_trees`` table in ``model_dir``, which defaults to ``data_dir``. If it is missing,
``score_customers`` and ``stream_churn_scoring`` must stay available, so they log a warning and fall back to
rule-based scoring. All other jobs that need the model raise ``MissingTableError``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.operators import scoring
from tillwise.operators.evaluation import classification_metrics
from tillwise.operators.requests import filter_valid_requests, parse_requests
from tillwise.operators.rfm import (
    DEFAULT_CUTOFF,
    FEATURES,
    churn_set,
    customer_rfm,
    rfm_as_of,
)
from tillwise.operators.trees import TreeEnsemble
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Store
from tillwise.sources.tables import (
    read_optional_table,
    read_partitioned_facts,
    read_table,
    stream_table,
)
from tillwise.streaming.requests import score_requests

log = logging.getLogger(__name__)


def score_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Overwrite ``customer_scores`` with each current buyer's churn probability, predicted class and risk level."""
    model = _try_load_model(spark, model_dir or data_dir)
    with Store(spark, out_dir).change() as txn:
        return txn.replace(
            "customer_scores",
            scoring.score(_read_buyer_features(spark, data_dir), model),
        )


def stream_churn_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score streaming requests exactly once across restarts and quarantine the invalid ones."""
    model = _try_load_model(spark, model_dir or data_dir)
    return score_requests(
        stream_table(spark, data_dir, "score_requests"),
        model,
        Store(spark, out_dir),
        every,
    )


def replay_score_requests(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Batch score all valid logged requests to evaluate a candidate model before deployment."""
    requests = filter_valid_requests(
        parse_requests(read_table(spark, data_dir, "score_requests"))
    )
    return scoring.score(requests, _load_model(spark, model_dir or data_dir)).drop(
        *FEATURES
    )


def rule_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid logged requests with the rule-based fallback used when no model is available."""
    requests = filter_valid_requests(
        parse_requests(read_table(spark, data_dir, "score_requests"))
    )
    return scoring.score(requests, None).drop(*FEATURES, "scoring_mode")


def churn_attributions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Explain each buyer's score at the cutoff as a base value plus exact Shapley values, in log-odds."""
    return _explain_buyer_scores(spark, data_dir, model_dir, cutoff).drop(*FEATURES)


def attribution_summary(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Rank the model's features by mean absolute Shapley value and report the direction of each effect."""
    return scoring.attribution_summary(
        _explain_buyer_scores(spark, data_dir, model_dir, cutoff)
    )


def retention_campaign_list(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, percent: int = 10
) -> DataFrame:
    """Select each segment's top ``percent`` of customers by churn probability and assign campaigns by risk level."""
    segments = read_table(spark, data_dir, "customer_segments")
    scored_customers = materialize(
        _score_buyers(spark, data_dir, model_dir).join(segments, "customer_id")
    )
    return scoring.campaign_list(scored_customers, percent)


def value_at_risk_by_segment(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Aggregate past spend weighted by churn probability, by segment (null if unassigned) and risk level."""
    segments = read_table(spark, data_dir, "customer_segments")
    return scoring.value_at_risk(
        _score_buyers(spark, data_dir, model_dir).join(segments, "customer_id", "left")
    )


def model_vs_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Backtest the model and the rule-based baseline against actual churn after the cutoff."""
    scorers = {"model": _load_model(spark, model_dir or data_dir), "rule": None}
    scores = churn_set(read_table(spark, data_dir, "fact_sales"), cutoff).select(
        col("is_churned").alias("y_true"),
        *(
            scoring.churn_probability(model).alias(scorer)
            for scorer, model in scorers.items()
        ),
    )
    return classification_metrics(
        materialize(scores).unpivot("y_true", list(scorers), "scorer", "y_prob"),
        by=["scorer"],
    )


def _load_model(spark: SparkSession, folder: str) -> TreeEnsemble:
    return TreeEnsemble.from_table(read_table(spark, folder, "churn_trees"))


def _try_load_model(spark: SparkSession, folder: str) -> TreeEnsemble | None:
    trees_df = read_optional_table(spark, folder, "churn_trees")
    if trees_df is not None and (model := TreeEnsemble.from_table(trees_df)).trees:
        return model
    log.warning(
        "There is no churn model in %s, so the rule of thumb scores instead.", folder
    )
    return None


def _read_buyer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_rfm(read_table(spark, data_dir, "fact_sales")).drop(
        "last_purchase_date"
    )


def _score_buyers(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    model = _load_model(spark, model_dir or data_dir)
    return scoring.score(_read_buyer_features(spark, data_dir), model)


def _explain_buyer_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None, cutoff: str
) -> DataFrame:
    features = rfm_as_of(read_partitioned_facts(spark, data_dir), cutoff)
    return scoring.explain(features, _load_model(spark, model_dir or data_dir))
