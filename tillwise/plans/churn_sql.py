"""DuckDB reference queries for the churn dataset and its splits."""

from tillwise.plans.shared_sql import CHURN_SET, PURCHASES

_STRATIFIED_ROWS = f"""{CHURN_SET}, dealt AS (
    SELECT customer_id, is_churned, row_number() OVER (ORDER BY is_churned, md5('42:' || customer_id)) - 1 AS turn
    FROM churn_set
)"""

CHURN_LABELS_SQL = f"WITH {CHURN_SET} SELECT * FROM churn_set"

CHURN_RATE_BY_CUTOFF_SQL = f"""
WITH {PURCHASES}, cutoffs AS (
    SELECT DISTINCT date_trunc('month', invoice_date)::DATE AS cutoff_date FROM purchases
), spans AS (
    SELECT customer_id, min(invoice_date) AS earliest, max(invoice_date) AS latest FROM purchases GROUP BY ALL
)
SELECT cutoff_date, count(*) AS customers, count(*) FILTER (latest < cutoff_date) AS churned,
       churned / customers AS churn_rate
FROM cutoffs JOIN spans ON earliest < cutoff_date GROUP BY cutoff_date
"""

SAMPLE_HALF_SPLIT_SQL = f"""
WITH {PURCHASES}
SELECT customer_id, if(
    row_number() OVER (ORDER BY md5('42:' || customer_id)) <= round_even(count(*) OVER () / 2, 0),
    'reference', 'current'
) AS side
FROM (SELECT DISTINCT customer_id FROM purchases)
"""

STRATIFIED_SPLIT_SQL = f"WITH {_STRATIFIED_ROWS} SELECT * EXCLUDE (turn), if(turn % 5 = 0, 'test', 'train') AS side FROM dealt"

STRATIFIED_FOLDS_SQL = f"WITH {_STRATIFIED_ROWS} SELECT * EXCLUDE (turn), (turn % 3)::INT AS fold FROM dealt"
