"""DuckDB SQL queries for the ingestion results."""

from tillwise.plans.shared_sql import ALL_LINES, EXTRACT_LINES

_MERGED_DIMENSIONS = f"""{ALL_LINES}, new_customers AS (
    SELECT * FROM feed_lines ANTI JOIN dim_customers USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY delivered_on, line_id) = 1
), new_products AS (
    SELECT * FROM feed_lines ANTI JOIN dim_products USING (stock_code) WHERE stock_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY delivered_on, line_id) = 1
), customers AS (
    SELECT *, false AS is_new FROM dim_customers UNION ALL SELECT customer_id, country, true FROM new_customers
), products AS (
    SELECT *, false AS is_new FROM dim_products UNION ALL SELECT stock_code, description, true FROM new_products
)"""

CLEAN_TRANSACTIONS_SQL = f"WITH {EXTRACT_LINES} SELECT * FROM extract_lines"

INGEST_WAREHOUSE_SQL = f"""
WITH {EXTRACT_LINES}
SELECT invoice_no, invoice_date, customer_id,
       first_value(country) OVER (PARTITION BY customer_id ORDER BY row_no) AS country, stock_code,
       first_value(description) OVER (PARTITION BY stock_code ORDER BY row_no) AS description,
       quantity, unit_price, quantity * unit_price AS total_amount
FROM extract_lines QUALIFY stock_code IS NOT NULL
"""

INGEST_NEXT_DELIVERY_SQL = f"""
WITH {_MERGED_DIMENSIONS}
SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, country, count(*) AS line_count,
       count(DISTINCT customer_id) AS customers, coalesce(sum(quantity * unit_price), 0) AS revenue
FROM all_lines JOIN customers USING (customer_id) JOIN products USING (stock_code)
WHERE invoice_date IS NOT NULL GROUP BY ALL
"""

LOAD_RECORD_SQL = f"""
WITH {_MERGED_DIMENSIONS}
SELECT delivered_on, count(*) AS lines_read, count(*) - count(customer_id) AS lines_dropped,
       count(customer_id) AS facts_added,
       count(*) FILTER (line_id IN (SELECT line_id FROM feed_lines WHERE invoice_date IS NULL)) AS undated_facts,
       count(*) FILTER (line_id IN (SELECT line_id FROM new_customers)) AS customers_added,
       count(*) FILTER (line_id IN (SELECT line_id FROM new_products)) AS products_added
FROM invoice_feed GROUP BY delivered_on
"""

LOAD_DIM_CUSTOMERS_SQL = f"WITH {_MERGED_DIMENSIONS} SELECT * FROM customers"

LOAD_DIM_PRODUCTS_SQL = f"WITH {_MERGED_DIMENSIONS} SELECT * FROM products"
