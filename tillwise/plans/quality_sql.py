"""DuckDB SQL queries for the data quality checks."""

from tillwise.plans.shared_sql import REQUESTS, RFM

# Aggregate the is_bad flag, which is null for rows that a check skips.
_REPORT_COLUMNS = """count(*) AS element_count, count(*) FILTER (is_bad) AS unexpected_count,
       coalesce(100 * avg(is_bad::INT), 0) AS unexpected_percent, unexpected_count = 0 AS success"""

RFM_QUALITY_GATE_SQL = f"""
WITH {RFM}, checked(check_name, is_bad) AS (
    SELECT 'customer_id_not_null', customer_id IS NULL FROM rfm
    UNION ALL SELECT 'customer_id_unique', count(*) OVER (PARTITION BY customer_id) > 1 FROM rfm
    UNION ALL SELECT 'frequency_at_least_1', frequency < 1 FROM rfm
    UNION ALL SELECT 'monetary_value_at_least_0', round(monetary_value, 4) < 0 FROM rfm
)
SELECT *, bool_and(success) OVER () AS suite_success
FROM (SELECT check_name, {_REPORT_COLUMNS} FROM checked GROUP BY check_name)
"""

QUARANTINE_CUSTOMERS_SQL = f"""
WITH {RFM}
SELECT *, CASE
    WHEN last_purchase_date IS NULL THEN 'last_purchase_date_not_null'
    WHEN monetary_value IS NULL THEN 'monetary_value_not_null'
    WHEN frequency < 1 THEN 'frequency_at_least_1'
    WHEN monetary_value < 0 THEN 'monetary_value_at_least_0'
END AS failed_check
FROM rfm WHERE failed_check IS NOT NULL
"""

EXPECT_NOT_NULL_SQL = f"""
WITH checked AS (
    UNPIVOT (SELECT delivered_on, COLUMNS(* EXCLUDE (line_id, delivered_on)) IS NULL FROM invoice_feed)
    ON COLUMNS(* EXCLUDE (delivered_on)) INTO NAME column_name VALUE is_bad
)
SELECT delivered_on, column_name, {_REPORT_COLUMNS} FROM checked GROUP BY delivered_on, column_name
"""

EXPECT_UNIQUE_SQL = f"""
WITH cells(table_name, column_name, value) AS (
    SELECT 'fact_sales', 'invoice_no', invoice_no FROM fact_sales
    UNION ALL SELECT 'dim_products', 'stock_code', stock_code FROM dim_products
    UNION ALL SELECT 'dim_products', 'description', description FROM dim_products
    UNION ALL SELECT 'invoice_feed', 'line_id', line_id::VARCHAR FROM invoice_feed
    UNION ALL SELECT 'score_requests', 'request_id', request_id::VARCHAR FROM score_requests
), checked AS (
    SELECT *, if(value IS NULL, NULL, count(*) OVER (PARTITION BY table_name, column_name, value) > 1) AS is_bad
    FROM cells
)
SELECT table_name, column_name, {_REPORT_COLUMNS} FROM checked GROUP BY table_name, column_name
"""

EXPECT_BETWEEN_SQL = f"""
WITH checked(table_name, column_name, is_bad) AS (
    SELECT 'fact_sales', 'quantity', quantity < 1 FROM fact_sales
    UNION ALL SELECT 'fact_sales', 'unit_price', unit_price < 0 FROM fact_sales
    UNION ALL SELECT 'prediction_log', 'y_prob', y_prob NOT BETWEEN 0 AND 1 FROM prediction_log
)
SELECT table_name, column_name, {_REPORT_COLUMNS} FROM checked GROUP BY table_name, column_name
"""

EXPECT_REFERENCES_SQL = f"""
WITH checked(column_name, value, is_bad) AS (
    SELECT 'customer_id', customer_id::VARCHAR, customer_id NOT IN (SELECT customer_id FROM dim_customers)
    FROM fact_sales
    UNION ALL
    SELECT 'stock_code', stock_code,
           if(stock_code IS NULL, NULL, stock_code NOT IN (SELECT stock_code FROM dim_products))
    FROM fact_sales
)
SELECT column_name, {_REPORT_COLUMNS}, count(DISTINCT value) FILTER (is_bad) AS missing_keys FROM checked GROUP BY column_name
"""

VALIDATE_REQUESTS_SQL = f"""
WITH {REQUESTS}
SELECT request_id, valid_requests.* EXCLUDE (request_id), reject_reason
FROM requests LEFT JOIN valid_requests USING (request_id)
"""
