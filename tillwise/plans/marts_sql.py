"""DuckDB SQL queries for the marts."""

from tillwise.plans.shared_sql import ACTIVITY, ALL_LINES, PURCHASES, RFM, SALES

_RETENTION = f"""{ACTIVITY}, sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL
), cells AS (
    SELECT cohort_month, activity_month, period_index, count(*) AS active_customers,
           count(*) / any_value(cohort_size) AS retention
    FROM activity JOIN sizes USING (cohort_month) GROUP BY ALL
)"""

SALES_SUMMARY_SQL = f"WITH {SALES} SELECT * FROM sales"

REVENUE_WATERFALL_SQL = f"""
WITH {SALES}, monthly AS (
    SELECT strftime(invoice_date, '%Y-%m') AS invoice_month, coalesce(sum(total_amount), 0) AS revenue
    FROM sales WHERE invoice_date IS NOT NULL GROUP BY ALL
)
SELECT *, revenue - lag(revenue, 1, 0) OVER (ORDER BY invoice_month) AS revenue_change,
       if(invoice_month = min(invoice_month) OVER (), 'absolute', 'relative') AS change_kind
FROM monthly
"""

REVENUE_RECONCILIATION_SQL = """
WITH lines AS (
    SELECT *, quantity * unit_price AS amount,
           (customer_id IN (SELECT customer_id FROM dim_customers)
            AND stock_code IN (SELECT stock_code FROM dim_products)) IS TRUE AS is_sale
    FROM fact_sales
)
SELECT coalesce(strftime(invoice_date, '%Y-%m'), 'undated') AS invoice_month,
       coalesce(sum(amount) FILTER (quantity > 0), 0) AS purchase_amount,
       coalesce(sum(amount) FILTER (quantity < 0), 0) AS return_amount,
       coalesce(sum(amount) FILTER (NOT is_sale), 0) AS unmatched_amount,
       coalesce(sum(amount) FILTER (is_sale), 0) AS net_revenue
FROM lines GROUP BY ALL
"""

CUSTOMER_RFM_SQL = f"WITH {RFM} SELECT * FROM rfm"

RFM_MONTHLY_SNAPSHOTS_SQL = f"""
WITH {PURCHASES}, cutoffs AS (SELECT DISTINCT last_day(invoice_date) + 1 AS cutoff_date FROM purchases)
SELECT cutoff_date, customer_id, date_sub('day', max(invoice_date), cutoff_date::TIMESTAMP) AS recency,
       count(DISTINCT invoice_no) AS frequency, coalesce(sum(amount), 0) AS monetary_value
FROM purchases JOIN cutoffs ON invoice_date < cutoff_date GROUP BY cutoff_date, customer_id
"""

INCREMENTAL_RFM_UPSERT_SQL = f"""
WITH {ALL_LINES}
SELECT customer_id, max(invoice_date) AS last_purchase_date, count(DISTINCT invoice_no) AS frequency,
       sum(quantity * unit_price) AS monetary_value,
       CASE WHEN bool_and(is_fed) THEN 'inserted' WHEN bool_or(is_fed) THEN 'updated'
            ELSE 'untouched' END AS change_kind
FROM all_lines WHERE quantity > 0 GROUP BY customer_id
"""

CUSTOMER_COHORTS_SQL = f"WITH {ACTIVITY} SELECT * FROM cohorts"

CUSTOMER_MONTHLY_ACTIVITY_SQL = f"WITH {ACTIVITY} SELECT * FROM activity"

COHORT_RETENTION_SQL = f"WITH {_RETENTION} SELECT * FROM cells"

RETENTION_MATRIX_SQL = f"""
WITH {_RETENTION}, grid AS (
    SELECT *, unnest(range((SELECT max(period_index) FROM cells) + 1)) AS period_index FROM sizes
)
SELECT cohort_month, cohort_size, list(retention ORDER BY period_index) AS retention
FROM grid LEFT JOIN cells USING (cohort_month, period_index) GROUP BY ALL
"""

COHORT_REVENUE_SQL = f"""
WITH {_RETENTION}, {SALES}, periods AS (
    SELECT cohort_month, date_diff('month', cohort_month, invoice_date)::INT AS period_index, cohort_size,
           coalesce(sum(total_amount), 0) AS revenue
    FROM sales JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
    WHERE invoice_date IS NOT NULL GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY period_index) / cohort_size AS cumulative_per_customer
FROM periods
"""

RETENTION_BY_SEGMENT_SQL = f"""
WITH {ACTIVITY}, eligible AS (
    SELECT customer_id, cluster_id,
           unnest(range(date_diff('month', cohort_month, (SELECT max(activity_month) FROM months)) + 1)) AS period_index
    FROM cohorts JOIN customer_segments USING (customer_id)
)
SELECT cluster_id, period_index::INT AS period_index, count(*) AS eligible_customers,
       count(activity_month) AS active_customers, count(activity_month) / count(*) AS retention
FROM eligible LEFT JOIN activity USING (customer_id, period_index) GROUP BY ALL
"""

INCREMENTAL_COHORT_REFRESH_SQL = f"""
WITH {ALL_LINES}, views AS (
    SELECT DISTINCT unnest(if(is_fed, ['after'], ['before', 'after'])) AS moment, customer_id,
           date_trunc('month', invoice_date)::DATE AS activity_month
    FROM all_lines WHERE invoice_date IS NOT NULL
)
SELECT cohort_month, activity_month, count(*) FILTER (moment = 'before') AS active_before,
       count(*) FILTER (moment = 'after') AS active_after
FROM (SELECT *, min(activity_month) OVER (PARTITION BY moment, customer_id) AS cohort_month FROM views) GROUP BY ALL
"""
