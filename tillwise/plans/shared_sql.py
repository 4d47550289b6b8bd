"""Shared CTEs for the entry points' DuckDB reference queries.

The queries define the expected results and are written for clarity rather than scale. No job runs them.
"""

# Parses the invoice_date string column into a timestamp.
_INVOICE_TIME = r"""CASE
    WHEN regexp_matches(invoice_date, '^0000-|/0000 ') THEN NULL
    WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
        THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
    WHEN regexp_full_match(invoice_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?')
        THEN try_strptime(invoice_date[:19], '%Y-%m-%d %H:%M:%S')
END"""

EXTRACT_LINES = f"""extract_lines AS (
    SELECT row_no, invoice_no, stock_code, description, quantity, {_INVOICE_TIME} AS invoice_date, unit_price,
           trunc(customer_id)::BIGINT AS customer_id, country
    FROM download_features LEFT JOIN download_ids USING (row_no)
    WHERE customer_id IS NOT NULL
)"""

FEED_LINES = f"""feed_lines AS (
    SELECT * REPLACE ({_INVOICE_TIME} AS invoice_date) FROM invoice_feed WHERE customer_id IS NOT NULL
)"""

ALL_LINES = f"""{FEED_LINES}, all_lines AS (
    SELECT *, false AS is_fed FROM fact_sales
    UNION ALL
    SELECT invoice_no, stock_code, customer_id, quantity, invoice_date, unit_price, true FROM feed_lines
)"""

SALES = """sales AS (
    SELECT invoice_no, invoice_date, customer_id, country, stock_code, description, quantity, unit_price,
           quantity * unit_price AS total_amount
    FROM fact_sales JOIN dim_customers USING (customer_id) JOIN dim_products USING (stock_code)
)"""

ACTIVITY = """months AS (
    SELECT DISTINCT customer_id, date_trunc('month', invoice_date)::DATE AS activity_month
    FROM fact_sales WHERE invoice_date IS NOT NULL
), cohorts AS (
    SELECT customer_id, min(activity_month) AS cohort_month FROM months GROUP BY ALL
), activity AS (
    SELECT *, date_diff('month', cohort_month, activity_month)::INT AS period_index
    FROM months JOIN cohorts USING (customer_id)
)"""

PURCHASES = """purchases AS (
    SELECT *, quantity * unit_price AS amount, invoice_date >= TIMESTAMP '2011-09-01' AS is_current
    FROM fact_sales WHERE quantity > 0
)"""

RFM = f"""{PURCHASES}, rfm AS (
    SELECT customer_id, max(invoice_date) AS last_purchase_date,
           date_sub('day', max(invoice_date), (SELECT max(invoice_date) FROM purchases)) AS recency,
           count(DISTINCT invoice_no) AS frequency, sum(amount) AS monetary_value
    FROM purchases GROUP BY customer_id
)"""

CHURN_SET = f"""{PURCHASES}, churn_set AS (
    SELECT customer_id, date_sub('day', max(invoice_date), TIMESTAMP '2011-09-01') AS recency,
           count(DISTINCT invoice_no) AS frequency, coalesce(sum(amount), 0) AS monetary_value,
           (customer_id NOT IN (SELECT customer_id FROM purchases WHERE is_current))::INT AS is_churned
    FROM purchases WHERE NOT is_current GROUP BY customer_id
)"""

REQUESTS = """documents AS (
    SELECT DISTINCT request_id, received_at,
           CASE WHEN json_valid(request_body) THEN if(json_type(request_body) = 'OBJECT', request_body, NULL) END AS doc
    FROM score_requests
), request_fields AS (
    SELECT *, if(json_type(doc, '$.customer_id') = 'VARCHAR', doc ->> '$.customer_id', NULL) AS customer_id,
           try_cast(doc ->> '$.recency' AS DOUBLE) AS recency, try_cast(doc ->> '$.frequency' AS DOUBLE) AS frequency,
           try_cast(doc ->> '$.monetary_value' AS DOUBLE) AS monetary_value
    FROM documents
), requests AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'body'
        WHEN customer_id IS NULL THEN 'customer_id'
        WHEN isfinite(recency) IS NOT TRUE THEN 'recency'
        WHEN isfinite(frequency) IS NOT TRUE THEN 'frequency'
        WHEN isfinite(monetary_value) IS NOT TRUE THEN 'monetary_value'
    END AS reject_reason
    FROM request_fields
), valid_requests AS (
    SELECT request_id, customer_id, recency, frequency, monetary_value FROM requests WHERE reject_reason IS NULL
)"""

# Requires the CTE observations(grp, feature, is_current, value), with non-null numeric values.
CDF_DISTANCES = """value_counts AS (
    SELECT grp, feature, value, count(*) FILTER (NOT is_current) AS r, count(*) FILTER (is_current) AS c
    FROM observations GROUP BY ALL
), sides AS (
    SELECT grp, feature, count(*) FILTER (NOT is_current) AS n, count(*) FILTER (is_current) AS m,
           greatest(stddev_pop(value) FILTER (NOT is_current), 0.001) AS deviation
    FROM observations GROUP BY ALL HAVING n > 0 AND m > 0
), curve_steps AS (
    SELECT *, abs(sum(r) OVER rising / n - sum(c) OVER rising / m) AS gap, lead(value) OVER rising - value AS width
    FROM value_counts JOIN sides USING (grp, feature)
    WINDOW rising AS (PARTITION BY grp, feature ORDER BY value)
), curve_gaps AS (
    SELECT grp, feature, n AS reference_count, m AS current_count, coalesce(sum(gap * width), 0) AS distance,
           distance / any_value(deviation) AS score, max(gap) AS statistic, statistic * sqrt(n * m / (n + m)) AS ks
    FROM curve_steps GROUP BY grp, feature, n, m
)"""
