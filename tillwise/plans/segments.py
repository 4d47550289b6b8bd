"""Entry points for fitting, evaluating and maintaining customer segments.

All jobs use scaled RFM features. Customers with a null or negative feature are excluded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, sqrt

from tillwise.jobs import segmentation
from tillwise.operators import centres, cluster_quality, kmeans, rfm
from tillwise.operators.sampling import DEFAULT_SEED
from tillwise.operators.scaling import (
    AXES,
    LOGS,
    Scaling,
    log_features,
    principal_axes,
    project,
)
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Store
from tillwise.sources.summaries import create_summary_df
from tillwise.sources.tables import read_partitioned_facts, read_table


def scaled_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's log-transformed and standardised RFM features, as used for clustering."""
    return log_features(_read_scaled_points(spark, data_dir)).select(
        "customer_id", *LOGS, *AXES
    )


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings and explained variance ratios of the first two principal components."""
    metric_cols = (
        "recency_loading",
        "frequency_loading",
        "monetary_loading",
        "explained_share",
    )
    records = [
        dict(
            zip(metric_cols, (*axis.loadings, axis.explained_share), strict=True),
            component=component_no,
        )
        for component_no, axis in enumerate(
            principal_axes(_read_scaled_points(spark, data_dir)), start=1
        )
    ]
    schema = ", ".join(["component int", *(f"{name} double" for name in metric_cols)])
    return create_summary_df(spark, records, schema)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's two PCA coordinates and stored segment for the segment scatter plot."""
    points = _read_points_with_clusters(spark, data_dir)
    return project(points, principal_axes(points)).select(
        "customer_id", "cluster_id", "pca1", "pca2"
    )


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = segmentation.SEGMENT_COUNT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster buyers into segments, project them onto two principal components, and save the table and model."""
    features = rfm.customer_rfm(read_table(spark, data_dir, "fact_sales"))
    with Store(spark, out_dir).change() as txn:
        return segmentation.segment_customers(txn, features, k, seed=seed)


def kmeans_sweep(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare segmentations of two to six clusters by inertia and silhouette."""
    return segmentation.sweep_cluster_counts(
        _read_scaled_points(spark, data_dir), seed=seed
    )


def apply_saved_segmentation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = rfm.DEFAULT_CUTOFF,
) -> DataFrame:
    """Fit and save a model on pre-cutoff data, then reload it to assign historical and current clusters."""
    facts = read_partitioned_facts(spark, data_dir)
    history, _ = rfm.split_by_time(facts, cutoff)
    historical_rfm = rfm.customer_rfm(history)
    store = Store(spark, out_dir)
    with store.change() as txn:
        segmentation.fit_model(txn, historical_rfm)
    model = segmentation.load_model(store)

    def predict(features: DataFrame, output_col: str) -> DataFrame:
        return model.transform(features).select(
            "customer_id", col("cluster_id").alias(output_col)
        )

    return predict(historical_rfm, "past_cluster").join(
        predict(rfm.customer_rfm(facts), "present_cluster"), "customer_id", "full"
    )


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means from the stored segments' current centroids to keep segment IDs stable."""
    return kmeans.warm_start(_read_points_with_clusters(spark, data_dir)).select(
        "customer_id", "previous_cluster_id", "cluster_id"
    )


def assign_unsegmented_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unsegmented buyer to the segment with the nearest centroid."""
    points = _read_points_with_clusters(spark, data_dir)
    centroids = centres.cluster_centres(points.dropna(subset="cluster_id"))
    assignments = centres.assign(points.where(isnull("cluster_id")), centroids)
    return assignments.select(
        "customer_id", "cluster_id", sqrt("squared_distance").alias("distance")
    )


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored segment's inertia, the sum of squared distances to its centroid."""
    return cluster_quality.cluster_inertia(_read_segment_members(spark, data_dir))


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean Euclidean silhouette per stored segment and overall, without comparing all pairs."""
    return cluster_quality.silhouette_by_cluster(
        cluster_quality.estimated_silhouettes(_read_segment_members(spark, data_dir))
    )


def silhouette_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segmented customer's squared Euclidean silhouette and nearest other segment."""
    silhouettes = cluster_quality.squared_silhouettes(
        _read_segment_members(spark, data_dir)
    )
    return silhouettes.select(
        "customer_id", "cluster_id", "nearest_other_id", "silhouette"
    )


def _scale_features(features: DataFrame) -> DataFrame:
    """Fit and apply the scaler. The input should be materialized, as fitting and every later step reread it."""
    return Scaling.fit(features).transform(features.drop("last_purchase_date"))


def _read_scaled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scale_features(rfm.customer_rfm(read_table(spark, data_dir, "fact_sales")))


def _read_points_with_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's scaled features and stored ``cluster_id`` (null if unassigned)."""
    features = rfm.customer_rfm(read_table(spark, data_dir, "fact_sales"))
    return _scale_features(
        materialize(
            features.join(
                read_table(spark, data_dir, "customer_segments"), "customer_id", "left"
            )
        )
    )


def _read_segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_points_with_clusters(spark, data_dir).dropna(subset="cluster_id")
