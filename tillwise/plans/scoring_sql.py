"""DuckDB queries for the production model's scores and feature attributions."""

from tillwise.plans.shared_sql import CHURN_SET, REQUESTS, RFM

_PREDICTION_COLUMNS = """(churn_probability > 0.5)::INT AS churn_prediction,
    CASE WHEN churn_probability > 0.7 THEN 'High' WHEN churn_probability > 0.4 THEN 'Medium'
         ELSE 'Low' END AS risk_level"""

_RULE_PROBABILITY = "if(recency > 60, 0.85, 0.15)::DOUBLE"

# Requires the CTE cases(id, known, recency, frequency, monetary_value). Tree traversal follows splits on features
# in `known`; other splits take the cover-weighted average of both branches.
_COALITION_VALUES = """nodes AS (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS pos, unnest(nodes, recursive := true) FROM churn_trees
), branches AS (
    SELECT parent.tree_id, parent.pos, parent.feature_name, parent.threshold, child.pos AS child_pos,
           child.pos = parent.left_pos AS is_left, child.cover / parent.cover AS share
    FROM nodes parent JOIN nodes child
        ON child.tree_id = parent.tree_id AND child.pos IN (parent.left_pos, parent.right_pos)
), walks AS (
    SELECT cases.*, tree_id, 0::BIGINT AS pos, 1::DOUBLE AS weight FROM cases, churn_trees
    UNION ALL
    SELECT walks.* REPLACE (child_pos AS pos, weight * if(list_contains(known, feature_name), 1, share) AS weight)
    FROM walks JOIN branches ON walks.tree_id = branches.tree_id AND walks.pos = branches.pos
    WHERE NOT list_contains(known, feature_name) OR is_left = (
        CASE feature_name WHEN 'recency' THEN recency WHEN 'frequency' THEN frequency ELSE monetary_value END
        < threshold
    )
), worths AS (
    SELECT id, known, sum(weight * leaf_value ORDER BY tree_id, pos) AS worth
    FROM walks JOIN nodes USING (tree_id, pos) WHERE leaf_value IS NOT NULL GROUP BY ALL
)"""

# Requires the CTE subjects(id, recency, frequency, monetary_value).
_SCORES = f"""cases AS (
    SELECT id, ['recency', 'frequency', 'monetary_value'] AS known, recency, frequency, monetary_value FROM subjects
), {_COALITION_VALUES}, scores AS (
    SELECT subjects.*, coalesce(1 / (1 + exp(-worth)), {_RULE_PROBABILITY}) AS churn_probability, {_PREDICTION_COLUMNS},
           if(worth IS NULL, 'mock', 'production') AS scoring_mode
    FROM subjects LEFT JOIN worths USING (id)
)"""

_BUYER_SCORES = f"""{RFM}, subjects AS (
    SELECT customer_id AS id, * EXCLUDE (last_purchase_date) FROM rfm WHERE recency + monetary_value IS NOT NULL
), {_SCORES}"""

# A Shapley value is a feature's marginal contribution, averaged over all feature permutations.
_SHAPLEY_VALUES = f"""{CHURN_SET}, features AS (
    SELECT unnest(['recency', 'frequency', 'monetary_value']) AS name
), orders AS (
    SELECT [a.name, b.name, c.name] AS names, unnest([1, 2, 3]) AS turn
    FROM features a, features b, features c WHERE a.name <> b.name AND c.name NOT IN (a.name, b.name)
), steps AS (
    SELECT names[turn] AS feature, list_sort(names[:turn - 1]) AS without_it, list_sort(names[:turn]) AS with_it
    FROM orders
), cases AS (
    SELECT customer_id AS id, known, recency, frequency, monetary_value
    FROM churn_set, (SELECT without_it AS known FROM steps UNION SELECT with_it FROM steps)
), {_COALITION_VALUES}, effects AS (
    SELECT more.id, feature, avg(more.worth - fewer.worth) AS effect,
           min(fewer.worth) FILTER (len(without_it) = 0) AS base_value,
           min(more.worth) FILTER (len(with_it) = 3) AS log_odds
    FROM steps JOIN worths more ON more.known = with_it
        JOIN worths fewer ON fewer.known = without_it AND fewer.id = more.id
    GROUP BY ALL
)"""

SCORE_CUSTOMERS_SQL = (
    f"WITH RECURSIVE {_BUYER_SCORES} SELECT * EXCLUDE (id) FROM scores"
)

STREAM_CHURN_SCORING_SQL = f"""
WITH RECURSIVE {REQUESTS}, subjects AS (SELECT request_id AS id, * FROM valid_requests), {_SCORES}
SELECT * EXCLUDE (id, recency, frequency, monetary_value) FROM scores
"""

REPLAY_SCORE_REQUESTS_SQL = STREAM_CHURN_SCORING_SQL

RULE_CHURN_SCORES_SQL = f"""
WITH {REQUESTS}
SELECT request_id, customer_id, {_RULE_PROBABILITY} AS churn_probability, {_PREDICTION_COLUMNS} FROM valid_requests
"""

CHURN_ATTRIBUTIONS_SQL = f"""
WITH RECURSIVE {_SHAPLEY_VALUES}
SELECT id AS customer_id, min(base_value) AS base_value, min(effect) FILTER (feature = 'recency') AS recency_effect,
       min(effect) FILTER (feature = 'frequency') AS frequency_effect,
       min(effect) FILTER (feature = 'monetary_value') AS monetary_effect, min(log_odds) AS log_odds
FROM effects GROUP BY id
"""

ATTRIBUTION_SUMMARY_SQL = f"""
WITH RECURSIVE {_SHAPLEY_VALUES}, summary AS (
    SELECT feature, avg(abs(effect)) AS mean_abs_effect, covar_pop(
        effect, CASE feature WHEN 'recency' THEN recency WHEN 'frequency' THEN frequency ELSE monetary_value END
    ) AS covariance
    FROM effects JOIN churn_set ON id = customer_id GROUP BY feature
)
SELECT feature, mean_abs_effect, row_number() OVER (ORDER BY mean_abs_effect DESC, feature)::INT AS importance_rank,
       CASE WHEN covariance > 1e-12 THEN 'raises' WHEN covariance < -1e-12 THEN 'lowers' ELSE 'none' END AS direction
FROM summary
"""

RETENTION_CAMPAIGN_LIST_SQL = f"""
WITH RECURSIVE {_BUYER_SCORES}
SELECT customer_id, cluster_id,
       row_number() OVER (PARTITION BY cluster_id ORDER BY churn_probability DESC, customer_id) AS priority,
       churn_probability, risk_level,
       CASE risk_level WHEN 'High' THEN 'discount' WHEN 'Medium' THEN 'newsletter' ELSE 'loyalty' END AS campaign
FROM scores JOIN customer_segments USING (customer_id)
QUALIFY priority <= ceil(count(*) OVER (PARTITION BY cluster_id) / 10)
"""

VALUE_AT_RISK_BY_SEGMENT_SQL = f"""
WITH RECURSIVE {_BUYER_SCORES}
SELECT cluster_id, risk_level, count(*) AS customers, avg(churn_probability) AS mean_probability,
       sum(monetary_value) AS monetary_value, sum(churn_probability * monetary_value) AS value_at_risk
FROM scores LEFT JOIN customer_segments USING (customer_id) GROUP BY ALL
"""

MODEL_VS_RULE_BACKTEST_SQL = f"""
WITH RECURSIVE {CHURN_SET}, subjects AS (SELECT customer_id AS id, * FROM churn_set), {_SCORES}, judged AS (
    SELECT unnest(['model', 'rule']) AS scorer, unnest([churn_probability, {_RULE_PROBABILITY}]) AS p, is_churned AS y
    FROM scores
), areas AS (
    SELECT scorer, avg((sign(churner.p - stayer.p) + 1) / 2) AS roc_auc
    FROM judged churner JOIN judged stayer USING (scorer) WHERE churner.y = 1 AND stayer.y = 0 GROUP BY scorer
)
SELECT scorer, count(*) AS customers, roc_auc, coalesce(avg(y) FILTER (p > 0.5), 0) AS precision_score,
       coalesce(avg((p > 0.5)::INT) FILTER (y = 1), 0) AS recall_score,
       coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
FROM judged LEFT JOIN areas USING (scorer) GROUP BY scorer, roc_auc
"""
