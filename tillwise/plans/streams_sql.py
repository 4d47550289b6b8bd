"""DuckDB queries for the expected streaming output once all input has been processed."""

from tillwise.plans.shared_sql import CDF_DISTANCES, FEED_LINES, REQUESTS

STREAM_INGEST_SQL = f"""
WITH {FEED_LINES}
SELECT line_id, invoice_no, stock_code, customer_id, quantity, invoice_date, unit_price,
       customer_id NOT IN (SELECT customer_id FROM dim_customers) AS new_customer,
       stock_code IS NOT NULL AND stock_code NOT IN (SELECT stock_code FROM dim_products) AS new_product
FROM feed_lines
"""

STREAM_RFM_SQL = f"""
WITH {FEED_LINES}
SELECT customer_id, max(invoice_date) AS last_purchase_date, count(DISTINCT invoice_no) AS frequency,
       sum(quantity * unit_price) AS monetary_value
FROM feed_lines WHERE quantity > 0 GROUP BY customer_id
"""

STREAM_MONTHLY_REVENUE_SQL = f"""
WITH {FEED_LINES}
SELECT strftime(invoice_date, '%Y-%m') AS invoice_month, count(*) AS line_count,
       count(*) FILTER (delivered_on > last_day(invoice_date)) AS late_lines,
       coalesce(sum(quantity * unit_price), 0) AS revenue
FROM feed_lines WHERE invoice_date IS NOT NULL AND stock_code IS NOT NULL GROUP BY ALL
"""

STREAM_COHORT_COUNTS_SQL = f"""
WITH {FEED_LINES}, activity AS (
    SELECT customer_id, date_trunc('month', invoice_date)::DATE AS activity_month,
           min(activity_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM feed_lines WHERE invoice_date IS NOT NULL
)
SELECT cohort_month, activity_month, count(DISTINCT customer_id) AS active_customers FROM activity GROUP BY ALL
"""

STREAM_DELIVERY_DRIFT_SQL = f"""
WITH {FEED_LINES}, observations AS (
    UNPIVOT (
        SELECT delivered_on AS grp, true AS is_current, quantity::DOUBLE AS quantity, unit_price FROM feed_lines
        UNION ALL
        SELECT delivered_on, false, quantity, unit_price FROM fact_sales, (SELECT DISTINCT delivered_on FROM feed_lines)
    ) ON quantity, unit_price INTO NAME feature VALUE value
), {CDF_DISTANCES}
SELECT grp AS delivered_on, feature, current_count, distance, score, score >= 0.1 AS drifted FROM curve_gaps
"""

STREAM_REQUEST_MONITOR_SQL = f"""
WITH {REQUESTS}
SELECT received_at::DATE AS request_day, count(*) AS requests, count(reject_reason) AS rejected,
       avg(valid.recency) AS mean_recency, avg(valid.frequency) AS mean_frequency,
       avg(valid.monetary_value) AS mean_monetary_value
FROM requests LEFT JOIN valid_requests valid USING (request_id) GROUP BY ALL
"""
