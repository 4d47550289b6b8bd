"""Fit, evaluate, save and load customer segmentation models."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    expr,
    inline,
    lit,
    struct,
)

from tillwise.concurrency import run_concurrently
from tillwise.functions.measures import total
from tillwise.jobs.run_log import record_run
from tillwise.operators.centres import (
    Centre,
    nearest_cluster_sql,
    squared_distances_sql,
)
from tillwise.operators.cluster_quality import estimated_silhouettes
from tillwise.operators.kmeans import (
    DEFAULT_STARTS,
    fit_best_centres,
    segmentation_model,
)
from tillwise.operators.sampling import DEFAULT_SEED
from tillwise.operators.scaling import (
    AXES,
    Scaling,
    principal_axes,
    project,
    filter_unscalable,
)
from tillwise.sources.store import Change, Store
from tillwise.sources.summaries import create_summary_df

CUSTOMER_CLUSTERS = "customer_clusters"
UNSEGMENTED_CUSTOMERS = "unsegmented_customers"
SEGMENT_MODEL = "segment_model"
SEGMENT_SWEEP = "segment_sweep"

SEGMENT_COUNT = 4
CANDIDATE_CLUSTER_COUNTS = (2, 3, 4, 5, 6)
_SWEEP_SCHEMA = "k int, customers bigint, centres array<array<double>>, inertia double, silhouette double"


def sweep_cluster_counts(
    points: DataFrame,
    cluster_counts: Sequence[int] = CANDIDATE_CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the centres, inertia and silhouette score of the best fit for each cluster count."""
    fits = fit_best_centres(points, cluster_counts, seed=seed)
    return create_summary_df(
        points.sparkSession, _evaluate_fits(points, fits).values(), _SWEEP_SCHEMA
    )


def segment_customers(
    change: Change,
    rfm_df: DataFrame,
    k: int = SEGMENT_COUNT,
    compare_with: Sequence[int] = CANDIDATE_CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster a stored or materialized RFM table and return it with ``cluster_id``, ``pca1`` and ``pca2``.

    Also saves the model, the excluded customers and a sweep over other cluster counts. The sweep is informational
    only and does not affect ``k``.
    """
    spark = rfm_df.sparkSession
    scaler = Scaling.fit(rfm_df)
    points = scaler.transform(rfm_df)
    fits = fit_best_centres(points, sorted({k, *compare_with}), seed=seed)
    model = segmentation_model(scaler, fits[k])

    def write_clusters() -> DataFrame:
        return change.replace(
            CUSTOMER_CLUSTERS,
            project(model.transform(rfm_df), principal_axes(points)).drop(*AXES),
        )

    clusters_df, excluded_count, scores, _ = run_concurrently(
        spark,
        [
            write_clusters,
            lambda: change.replace(
                UNSEGMENTED_CUSTOMERS, filter_unscalable(rfm_df)
            ).count(),
            partial(_evaluate_fits, points, fits),
            partial(model.save, change.replace_files(SEGMENT_MODEL)),
        ],
    )
    change.replace(
        SEGMENT_SWEEP, create_summary_df(spark, scores.values(), _SWEEP_SCHEMA)
    )
    metrics = {
        name: scores[k][name] for name in ("customers", "inertia", "silhouette")
    } | {"left_out": excluded_count}
    record_run(
        change, SEGMENT_MODEL, {"k": k, "starts": DEFAULT_STARTS, "seed": seed}, metrics
    )
    return clusters_df


def fit_model(
    change: Change, rfm_df: DataFrame, k: int = SEGMENT_COUNT, seed: int = DEFAULT_SEED
) -> None:
    """Fit on a stored or materialized RFM table and save only the model."""
    scaler = Scaling.fit(rfm_df)
    points = scaler.transform(rfm_df)
    centres = fit_best_centres(points, [k], seed=seed)[k]
    segmentation_model(scaler, centres).save(change.replace_files(SEGMENT_MODEL))


def load_model(store: Store) -> PipelineModel:
    """Load the saved model. Its ``transform`` adds ``cluster_id`` to the RFM rows whose features can be scaled."""
    (folder,) = store.folders(SEGMENT_MODEL)
    return PipelineModel.load(folder)


def _evaluate_fits(
    points: DataFrame, fits: Mapping[int, Sequence[Centre]]
) -> dict[int, dict]:
    """Evaluate all fits in shared passes over the data, assigning each point to its nearest centre."""
    assignments = [
        struct(
            lit(k).alias("k"),
            expr(nearest_cluster_sql(centres)).alias("cluster_id"),
            array_min(expr(squared_distances_sql(centres))).alias("squared_distance"),
        )
        for k, centres in fits.items()
    ]
    metrics_df = (
        estimated_silhouettes(points.select(*AXES, inline(array(*assignments))), by="k")
        .groupBy("k")
        .agg(
            count("*").alias("customers"),
            total("squared_distance").alias("inertia"),
            avg("silhouette").alias("silhouette"),
        )
    )
    metrics_by_k = {row.k: row.asDict() for row in metrics_df.collect()}
    defaults = {"customers": 0, "inertia": 0.0, "silhouette": None}
    return {
        k: {
            "k": k,
            "centres": [centre.point for centre in fits[k]],
            **metrics_by_k.get(k, defaults),
        }
        for k in fits
    }
