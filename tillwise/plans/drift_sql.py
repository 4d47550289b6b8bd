"""DuckDB SQL queries for the drift tests."""

from tillwise.plans.shared_sql import CHURN_SET, CDF_DISTANCES, PURCHASES, REQUESTS, RFM

# Kolmogorov survival function (p-value) of the ks column. For ks < 0.1 it equals 1 to double precision.
_KS_TAIL = "if(ks < 0.1, 1, list_sum([2 * (-1) ** (k - 1) * exp(-2 * (k * ks) ** 2) FOR k IN range(1, 200)]))"

# Chi-square survival function (p-value) of the chi and dof columns, using the incomplete gamma power series.
_CHI_TAIL = """if(chi = 0 OR dof = 0, 1, greatest(0, 1 - list_sum([
    exp((dof / 2 + k) * ln(chi / 2) - chi / 2 - lgamma(dof / 2 + k + 1)) FOR k IN range((chi + 200)::BIGINT)
])))"""

_DIVERGENCE = "sum(if(p > 0, p * ln(2 * p / (p + q)), 0) + if(q > 0, q * ln(2 * q / (p + q)), 0)) / 2"

# Requires a behaviour(grp, is_current, frequency, monetary_value) CTE.
# For a feature with two distinct values, z squared is a chi-square statistic.
_REPORT = f"""observations AS (
    UNPIVOT (SELECT grp, is_current, frequency::DOUBLE AS frequency, monetary_value FROM behaviour)
    ON frequency, monetary_value INTO NAME feature VALUE value
), {CDF_DISTANCES}, shares AS (
    SELECT grp, feature, count(*) AS d, d - 1 AS dof, bool_or(r = 0) AS has_unseen,
           sqrt(greatest(0, {_DIVERGENCE})) AS js,
           if(d > 2, sum((c - p * m) ** 2 / nullif(p * m, 0)), sum(n * m * (p - q) ** 2 / (r + c))) AS chi
    FROM (SELECT *, r / n AS p, c / m AS q FROM curve_steps) GROUP BY grp, feature
), tests AS (
    SELECT grp, feature, reference_count, current_count,
           CASE WHEN reference_count > 1000 THEN if(d > 5, 'wasserstein', 'jensen_shannon')
                WHEN d > 5 THEN 'ks' WHEN d > 2 THEN 'chi_square' ELSE 'z' END AS method,
           CASE WHEN method = 'wasserstein' THEN curve_gaps.score WHEN method = 'jensen_shannon' THEN js
                WHEN method = 'ks' THEN {_KS_TAIL} WHEN method = 'chi_square' AND has_unseen THEN 0
                ELSE {_CHI_TAIL} END AS score
    FROM curve_gaps JOIN shares USING (grp, feature)
), report AS (
    SELECT *, if(reference_count > 1000, score >= 0.1, score < 0.05) AS drifted FROM tests
)"""

_BY_SIDE = f"""{PURCHASES}, by_side AS (
    SELECT customer_id, is_current, count(DISTINCT invoice_no) AS frequency, round(sum(amount), 4) AS monetary_value
    FROM purchases WHERE invoice_date IS NOT NULL GROUP BY ALL
)"""

_PRODUCT_COUNTRY_MIX = """mix AS (
    UNPIVOT (
        SELECT date_trunc('month', invoice_date)::DATE AS month, invoice_date >= TIMESTAMP '2011-09-01' AS is_current,
               stock_code, country
        FROM fact_sales LEFT JOIN dim_customers USING (customer_id) WHERE invoice_date IS NOT NULL
    ) ON stock_code, country INTO NAME feature VALUE value
)"""

_DISTANCES = "SELECT feature, reference_count, current_count, distance, score, score >= 0.1 AS drifted FROM curve_gaps"

MONITOR_RFM_DRIFT_SQL = f"""
WITH {_BY_SIDE}, behaviour AS (SELECT 0 AS grp, * FROM by_side), {_REPORT}
SELECT * EXCLUDE (grp), avg(drifted::INT) OVER () >= 0.5 AS dataset_drifted FROM report
"""

DRIFT_BY_COUNTRY_SQL = f"""
WITH {_BY_SIDE}, behaviour AS (
    SELECT country AS grp, * FROM by_side JOIN dim_customers USING (customer_id) WHERE country IS NOT NULL
), {_REPORT}
SELECT * RENAME (grp AS country) FROM report
"""

DRIFT_HALF_SPLIT_BASELINE_SQL = f"""
WITH {RFM}, behaviour AS (
    SELECT 0 AS grp, frequency, round(monetary_value, 4) AS monetary_value,
           row_number() OVER (ORDER BY md5('42:' || customer_id)) > round_even(count(*) OVER () / 2, 0) AS is_current
    FROM rfm
), {_REPORT}
SELECT * EXCLUDE (grp) FROM report
"""

WASSERSTEIN_DRIFT_SQL = f"""
WITH observations AS (
    UNPIVOT (
        SELECT 0 AS grp, invoice_date >= TIMESTAMP '2011-09-01' AS is_current, quantity::DOUBLE AS quantity, unit_price,
               quantity * unit_price AS amount
        FROM fact_sales WHERE invoice_date IS NOT NULL
    ) ON quantity, unit_price, amount INTO NAME feature VALUE value
), {CDF_DISTANCES}
{_DISTANCES}
"""

JENSEN_SHANNON_DRIFT_SQL = f"""
WITH {_PRODUCT_COUNTRY_MIX}, counts AS (
    SELECT invoice_month, feature, value, count(*) FILTER (NOT is_current) AS r, count(*) FILTER (is_current) AS c
    FROM mix JOIN (SELECT DISTINCT month AS invoice_month FROM mix WHERE is_current)
        ON month = invoice_month OR NOT is_current
    GROUP BY ALL
), shares AS (
    SELECT *, (sum(r) OVER tested)::BIGINT AS reference_count, (sum(c) OVER tested)::BIGINT AS current_count,
           r / reference_count AS p, c / current_count AS q
    FROM counts WINDOW tested AS (PARTITION BY invoice_month, feature)
)
SELECT invoice_month, feature, reference_count, current_count, sqrt(greatest(0, {_DIVERGENCE})) AS score,
       score >= 0.1 AS drifted
FROM shares WHERE reference_count > 0 AND current_count > 0
GROUP BY invoice_month, feature, reference_count, current_count
"""

CHI_SQUARE_DRIFT_SQL = f"""
WITH {_PRODUCT_COUNTRY_MIX}, counts AS (
    SELECT feature, value, count(*) FILTER (NOT is_current) AS r, count(*) FILTER (is_current) AS c
    FROM mix GROUP BY ALL
), tests AS (
    SELECT feature, sum((c - expected) ** 2 / expected) FILTER (r > 0) AS chi, count(*) FILTER (r > 0) - 1 AS dof,
           count(*) FILTER (r = 0) AS unseen_values
    FROM (SELECT *, r / sum(r) OVER (PARTITION BY feature) * sum(c) OVER (PARTITION BY feature) AS expected FROM counts)
    GROUP BY feature HAVING sum(r) > 0 AND sum(c) > 0
)
SELECT feature, chi AS statistic, dof AS degrees_of_freedom, unseen_values,
       if(unseen_values > 0, 0, {_CHI_TAIL}) AS p_value, p_value < 0.05 AS drifted
FROM tests
"""

KS_DRIFT_SQL = f"""
WITH observations AS (
    SELECT model_version AS grp, 'y_prob' AS feature, scored_at >= TIMESTAMP '2011-09-01' AS is_current, y_prob AS value
    FROM prediction_log WHERE y_prob IS NOT NULL
), {CDF_DISTANCES}
SELECT grp AS model_version, reference_count, current_count, statistic, {_KS_TAIL} AS p_value,
       p_value <= 0.05 AS drifted
FROM curve_gaps
"""

PROPORTION_DRIFT_SQL = f"""
WITH classes AS (
    UNPIVOT (
        SELECT model_version, scored_at >= TIMESTAMP '2011-09-01' AS is_current, y_true AS actual,
               (y_prob > 0.5)::INT AS predicted
        FROM prediction_log
    ) ON actual, predicted INTO NAME feature VALUE value
), tests AS (
    SELECT model_version, feature, count(*) FILTER (NOT is_current) AS n, count(*) FILTER (is_current) AS m,
           avg(value) FILTER (NOT is_current) AS reference_share, avg(value) FILTER (is_current) AS current_share,
           avg(value) AS p,
           if(p IN (0, 1), 0, (current_share - reference_share) / sqrt(p * (1 - p) * (1 / n + 1 / m))) AS z_score,
           z_score ** 2 AS chi, 1 AS dof
    FROM classes GROUP BY model_version, feature HAVING n > 0 AND m > 0
)
SELECT model_version, feature, reference_share, current_share, z_score, {_CHI_TAIL} AS p_value,
       p_value < 0.05 AS drifted
FROM tests
"""

SERVING_FEATURE_DRIFT_SQL = f"""
WITH {CHURN_SET}, {REQUESTS}, observations AS (
    UNPIVOT (
        SELECT 0 AS grp, false AS is_current, recency, frequency, monetary_value FROM churn_set
        UNION ALL SELECT 0, true, recency, frequency, monetary_value FROM valid_requests
    ) ON recency, frequency, monetary_value INTO NAME feature VALUE value
), {CDF_DISTANCES}
{_DISTANCES}
"""
