"""DuckDB SQL queries for model evaluation."""

_LABELLED_PREDICTIONS = """judged AS (
    SELECT *, (y_prob > 0.5)::INT AS y_said FROM prediction_log WHERE y_prob IS NOT NULL AND y_true IS NOT NULL
)"""

_F1 = "coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score"

# Derive AUC from the Mann-Whitney U statistic, using average ranks for tied scores.
ROC_AUC_SQL = f"""
WITH {_LABELLED_PREDICTIONS}, ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM judged WINDOW rising AS (PARTITION BY model_version ORDER BY y_prob)
)
SELECT model_version, count(*) FILTER (y_true = 1) AS positives, count(*) FILTER (y_true = 0) AS negatives,
       (sum(mid_rank * y_true) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM ranked GROUP BY model_version
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_LABELLED_PREDICTIONS}
SELECT model_version, actual, predicted, count(*) FILTER (y_true = actual AND y_said = predicted) AS row_count
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM judged) GROUP BY ALL
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {_LABELLED_PREDICTIONS}, classes AS (
    SELECT model_version, class::VARCHAR AS report_row,
           coalesce(avg((y_true = class)::INT) FILTER (y_said = class), 0) AS precision_score,
           coalesce(avg((y_said = class)::INT) FILTER (y_true = class), 0) AS recall_score,
           {_F1}, count(*) FILTER (y_true = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM judged) GROUP BY model_version, class
)
SELECT * FROM classes
UNION ALL
SELECT model_version, 'macro_avg', avg(COLUMNS('_score')), sum(support)::BIGINT FROM classes GROUP BY model_version
UNION ALL
SELECT model_version, 'weighted_avg', sum(COLUMNS('_score') * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_version
UNION ALL
SELECT model_version, 'accuracy', avg((y_true = y_said)::INT) AS correct, correct, correct, count(*)
FROM judged GROUP BY model_version
"""

MONTHLY_MODEL_QUALITY_SQL = f"""
SELECT model_version, date_trunc('month', scored_at)::DATE AS scored_month, count(*) AS predictions,
       count(y_prob + y_true) AS evaluated, avg(y_true) FILTER (y_prob IS NOT NULL) AS churn_rate,
       coalesce(avg(y_true) FILTER (y_prob > 0.5), 0) AS precision_score,
       coalesce(avg((y_prob > 0.5)::INT) FILTER (y_true = 1), 0) AS recall_score, {_F1}
FROM prediction_log GROUP BY model_version, scored_month
"""

CUMULATIVE_GAINS_SQL = f"""
WITH {_LABELLED_PREDICTIONS}
SELECT prediction_id, model_version, row_number() OVER contacted AS contact_rank,
       (sum(y_true) OVER contacted)::BIGINT AS cumulative_positives,
       cumulative_positives / nullif(sum(y_true) OVER everyone, 0) AS cumulative_gain,
       contact_rank / count(*) OVER everyone AS share_targeted
FROM judged
WINDOW everyone AS (PARTITION BY model_version),
       contacted AS (PARTITION BY model_version ORDER BY y_prob DESC, prediction_id)
"""

RISK_TIER_OUTCOMES_SQL = """
SELECT model_version, CASE WHEN y_prob > 0.7 THEN 'High' WHEN y_prob > 0.4 THEN 'Medium' ELSE 'Low' END AS risk_level,
       count(*) AS predictions, avg(y_prob) AS mean_probability, count(y_true) AS known_outcomes,
       avg(y_true) AS churn_rate
FROM prediction_log WHERE y_prob IS NOT NULL GROUP BY ALL
"""
