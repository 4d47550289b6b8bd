"""DuckDB queries for the export control totals, dashboard KPIs and full refresh row counts."""

from tillwise.plans.shared_sql import ACTIVITY, ALL_LINES, EXTRACT_LINES, RFM, SALES

EXPORT_BI_DATASETS_SQL = f"""
WITH {SALES}, {ACTIVITY}, {RFM}
SELECT 'sales_summary' AS dataset, count(*) AS row_count, coalesce(sum(total_amount), 0) AS control_total,
       coalesce(sum(length(concat(invoice_no, stock_code, country, description))), 0)::BIGINT AS text_chars
FROM sales
UNION ALL
SELECT 'cohort_analysis', count(DISTINCT (cohort_month, activity_month)), count(*), 0 FROM activity
UNION ALL
SELECT 'customer_clusters', count(*), coalesce(sum(monetary_value), 0), 0
FROM rfm JOIN customer_segments USING (customer_id)
"""

DASHBOARD_REFRESH_SQL = f"""
WITH {SALES}, {RFM}
SELECT count(*) AS total_customers, (SELECT coalesce(sum(total_amount), 0) FROM sales) AS total_revenue,
       avg(recency) AS avg_recency, avg(frequency) AS avg_frequency
FROM rfm JOIN customer_segments USING (customer_id)
"""

DAILY_REFRESH_SQL = f"""
WITH {ALL_LINES}, sold AS (
    SELECT count(*) AS row_count, coalesce(sum(quantity * unit_price), 0) AS control_total FROM all_lines
    WHERE customer_id IN (SELECT customer_id FROM dim_customers UNION SELECT customer_id FROM feed_lines)
      AND stock_code IN (SELECT stock_code FROM dim_products UNION SELECT stock_code FROM feed_lines)
), months AS (
    SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS active,
           date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id)) AS cohort
    FROM all_lines WHERE invoice_date IS NOT NULL
), cells AS (
    SELECT count(DISTINCT (cohort, active)), count(*) FROM months
), buyers AS (
    SELECT customer_id, sum(quantity * unit_price) AS spend FROM all_lines WHERE quantity > 0 GROUP BY customer_id
)
SELECT unnest(['mart', 'export']) AS channel, 'sales_summary' AS dataset, * FROM sold
UNION ALL SELECT unnest(['mart', 'export']), 'cohort_analysis', * FROM cells
UNION ALL SELECT 'mart', 'customer_rfm_base', count(*), coalesce(sum(spend), 0) FROM buyers
UNION ALL SELECT 'export', 'customer_clusters', count(*), coalesce(sum(spend), 0)
          FROM buyers JOIN customer_segments USING (customer_id)
"""

FULL_REFRESH_SQL = f"""
WITH {EXTRACT_LINES}, bought AS (
    SELECT *, invoice_date < TIMESTAMP '2011-09-01' AS is_past FROM extract_lines WHERE quantity > 0
), accepted AS (
    SELECT customer_id, bool_or(is_past) AS bought_before FROM bought GROUP BY customer_id
    HAVING count(invoice_no) > 0 AND count(invoice_date) > 0 AND round(sum(quantity * unit_price), 4) >= 0
)
SELECT 'ingest' AS stage, 1 AS stage_no, count(*) AS rows_out FROM extract_lines
UNION ALL SELECT 'quality', 2, count(*) FROM accepted
UNION ALL SELECT 'segment', 3, count(*) FROM accepted
UNION ALL SELECT 'personas', 4, least(4, count(*)) FROM accepted
UNION ALL SELECT 'churn', 5, count(*) FROM accepted WHERE bought_before
UNION ALL SELECT 'drift', 6, count(DISTINCT is_past) // 2 + count(DISTINCT is_past) FILTER (unit_price IS NOT NULL) // 2
          FROM bought
UNION ALL SELECT 'export', 7, count(stock_code) FROM extract_lines
"""
