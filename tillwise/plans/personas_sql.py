"""DuckDB SQL queries for the persona results."""

from tillwise.functions.rules import RECOMMENDATIONS
from tillwise.plans.shared_sql import PURCHASES, RFM

_RULE_PERSONA = """CASE
    WHEN recency < 50 AND frequency > 4 THEN 'Champions'
    WHEN recency > 150 THEN 'At Risk / Lost'
    WHEN recency < 50 THEN 'New / Promising'
    ELSE 'Loyal Customers'
END"""

_FREQUENCY_BIN = """CASE
    WHEN frequency = 1 THEN '1 Purchase' WHEN frequency <= 3 THEN '2-3 Purchases' ELSE '4+ Purchases'
END"""

_TRIM_PATTERN = r"'^[\s\pZ]+|[\s\pZ]+$'"

_RECOMMENDATION_LOOKUP = f"advice(persona_name, recommendation) AS (VALUES {', '.join(map(str, RECOMMENDATIONS.items()))})"

_PERSONA_NAMES = rf"""names AS (
    SELECT cluster_id, strpos(persona, ':') AS colon,
           if(colon = 0, 'Cluster ' || cluster_id,
              regexp_replace(regexp_replace(persona[:colon - 1], '[\[\]]', '', 'g'), {_TRIM_PATTERN}, '', 'g')
           ) AS persona_name,
           if(colon = 0, persona, regexp_replace(persona[colon + 1:], {_TRIM_PATTERN}, '', 'g')) AS persona_description
    FROM persona_texts
)"""

_MEANS = f"""{RFM}, means AS (
    SELECT cluster_id, count(*) AS customers, avg(recency) AS recency, avg(frequency) AS frequency,
           avg(monetary_value) AS monetary_value
    FROM rfm JOIN customer_segments USING (customer_id) GROUP BY cluster_id
)"""

SEGMENT_PROFILES_SQL = f"""
WITH {_MEANS}, {_PERSONA_NAMES}
SELECT cluster_id, persona_name, means.* EXCLUDE (cluster_id) FROM means LEFT JOIN names USING (cluster_id)
"""

SEGMENT_VALUE_ROLLUP_SQL = f"""
WITH {RFM}, {_PERSONA_NAMES}, named AS (
    SELECT persona_name AS name, {_FREQUENCY_BIN} AS bin, monetary_value AS spend
    FROM rfm JOIN customer_segments USING (customer_id) JOIN names USING (cluster_id)
)
SELECT CASE grouping(name, bin) WHEN 0 THEN 'bin' WHEN 1 THEN 'persona' ELSE 'total' END AS row_kind,
       coalesce(name, 'All Customers') AS persona_name, coalesce(bin, 'All') AS frequency_bin,
       count(*) AS customers, coalesce(sum(spend), 0) AS monetary_value
FROM named GROUP BY ROLLUP (name, bin)
"""

ATTACH_PERSONAS_SQL = f"""
WITH {_PERSONA_NAMES}
SELECT customer_id, cluster_id, persona_name, persona_description
FROM customer_segments LEFT JOIN names USING (cluster_id)
"""

CUSTOMER_RULE_PERSONAS_SQL = f"""
WITH {RFM}, {_RECOMMENDATION_LOOKUP}
SELECT *
FROM (
    SELECT * EXCLUDE (last_purchase_date), {_RULE_PERSONA} AS persona_name, {_FREQUENCY_BIN} AS frequency_bin FROM rfm
)
JOIN advice USING (persona_name)
"""

PERSONA_MIGRATION_SQL = f"""
WITH {PURCHASES}, past AS (
    SELECT customer_id, date_sub('day', max(invoice_date), TIMESTAMP '2011-09-01') AS recency,
           count(DISTINCT invoice_no) AS frequency, {_RULE_PERSONA} AS persona
    FROM purchases WHERE NOT is_current GROUP BY customer_id
), dated AS (
    SELECT customer_id, date_sub('day', max(invoice_date), (SELECT max(invoice_date) FROM purchases)) AS recency,
           count(DISTINCT invoice_no) AS frequency
    FROM purchases WHERE invoice_date IS NOT NULL GROUP BY customer_id
), moves AS (
    SELECT coalesce(past.persona, 'Not Yet Buying') AS past_persona, present_persona, count(*) AS customers
    FROM (SELECT customer_id, {_RULE_PERSONA} AS present_persona FROM dated) LEFT JOIN past USING (customer_id)
    GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY past_persona) AS share FROM moves
"""

PROFILE_PERSONAS_SQL = f"""
WITH {_MEANS}, {_RECOMMENDATION_LOOKUP}, rounded AS (
    SELECT cluster_id, round_even(COLUMNS(* EXCLUDE (cluster_id, customers))::DECIMAL(38, 12), 2)::DOUBLE FROM means
), answers AS (
    SELECT cluster_id, try(reply_body::JSON -> '$.candidates[0].content.parts[0].text') AS answer FROM persona_replies
), replies AS (
    SELECT cluster_id, regexp_replace(answer ->> '$', {_TRIM_PATTERN}, '', 'g') AS stripped,
           if(starts_with(stripped, '```'), replace(stripped, '```', ''), stripped) AS reply_text
    FROM answers WHERE json_type(answer) = 'VARCHAR'
)
SELECT cluster_id, recency, frequency, monetary_value, persona_name AS rule_name, reply_text,
       coalesce(reply_text, '[' || persona_name || ']: ' || recommendation) AS persona
FROM rounded JOIN advice ON persona_name = {_RULE_PERSONA} LEFT JOIN replies USING (cluster_id)
"""
