"""DuckDB queries for the segmentation results that do not need a fitted model."""

from tillwise.plans.shared_sql import RFM

_POINTS = f"""{RFM}, logs AS (
    SELECT customer_id, ln(1 + recency) AS log_recency, ln(1 + frequency) AS log_frequency,
           ln(1 + monetary_value) AS log_monetary
    FROM rfm WHERE recency >= 0 AND monetary_value >= 0
), scaled AS (
    SELECT *, coalesce(
        (COLUMNS('log_(.*)') - avg(COLUMNS('log_(.*)')) OVER ()) / nullif(stddev_pop(COLUMNS('log_(.*)')) OVER (), 0), 0
    ) AS "z_\\1"
    FROM logs
), points AS (
    SELECT customer_id, cluster_id, [z_recency, z_frequency, z_monetary] AS point
    FROM scaled LEFT JOIN customer_segments USING (customer_id)
), members AS (
    SELECT * FROM points WHERE cluster_id IS NOT NULL
), centres AS (
    SELECT cluster_id, [avg(point[1]), avg(point[2]), avg(point[3])] AS centre FROM members GROUP BY cluster_id
)"""

SCALED_LOG_FEATURES_SQL = f"WITH {_POINTS} SELECT * FROM scaled"

ASSIGN_UNSEGMENTED_CUSTOMERS_SQL = f"""
WITH {_POINTS}
SELECT customer_id, centres.cluster_id, list_distance(point, centre) AS distance
FROM points JOIN centres ON points.cluster_id IS NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance, centres.cluster_id) = 1
"""

CLUSTER_INERTIA_SQL = f"""
WITH {_POINTS}, clusters AS (
    SELECT cluster_id, count(*) AS customers, sum(list_distance(point, centre) ** 2) AS inertia
    FROM members JOIN centres USING (cluster_id) GROUP BY cluster_id
)
SELECT *, sum(inertia) OVER () AS total_inertia FROM clusters
"""

SILHOUETTE_SQUARED_SQL = f"""
WITH {_POINTS}, mean_distances AS (
    SELECT one.customer_id, one.cluster_id, other.cluster_id AS other_id,
           avg(list_distance(one.point, other.point) ** 2) FILTER (one.customer_id <> other.customer_id) AS distance
    FROM members one, members other GROUP BY ALL
), fits AS (
    SELECT customer_id, cluster_id,
           first(other_id ORDER BY distance, other_id) FILTER (other_id <> cluster_id) AS nearest,
           min(distance) FILTER (other_id = cluster_id) AS a, min(distance) FILTER (other_id <> cluster_id) AS b
    FROM mean_distances GROUP BY ALL
)
SELECT customer_id, cluster_id, nearest AS nearest_other_id,
       coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS silhouette
FROM fits
"""
