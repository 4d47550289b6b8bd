"""Tests for clustering, silhouette scores and PCA against brute-force NumPy reference implementations."""

import numpy as np
import pytest

from tests.support import make_df, collect_rows, run_sql
from tillwise.jobs import segmentation
from tillwise.jobs.run_log import MODEL_RUNS
from tillwise.operators import centres, cluster_quality, kmeans
from tillwise.operators.scaling import AXES, Scaling, principal_axes
from tillwise.plans import marts, personas, segments
from tillwise.plans.segments_sql import SCALED_LOG_FEATURES_SQL
from tillwise.sources.store import Store

MEMBERS_SCHEMA = "customer_id bigint, cluster_id bigint, " + ", ".join(
    f"{axis} double" for axis in AXES
)
RFM_SCHEMA = "recency bigint, frequency bigint, monetary_value double"


def scaled_points(data_dir):
    """Return the scaled features and stored cluster labels (NaN if unassigned), ordered by customer ID."""
    sql = f"SELECT * FROM ({SCALED_LOG_FEATURES_SQL}) LEFT JOIN customer_segments USING (customer_id) ORDER BY 1"
    features_pdf = run_sql(data_dir, sql).df()
    return features_pdf[list(AXES)].to_numpy(), features_pdf.cluster_id.to_numpy(
        dtype=float, na_value=np.nan
    )


def make_members_df(spark, points, labels):
    return make_df(
        spark,
        [
            (i, int(label), *point)
            for i, (label, point) in enumerate(zip(labels, points))
        ],
        MEMBERS_SCHEMA,
    )


def collect_sorted_by_customer(df):
    return df.toPandas().sort_values("customer_id")


def pairwise_distances(points, other_points):
    return np.sqrt(
        sum(
            np.subtract.outer(a, b) ** 2
            for a, b in zip(points.T, np.asarray(other_points).T)
        )
    )


def cluster_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def exact_silhouettes(points, labels, power=1):
    _, cluster_idx, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    membership = np.eye(len(sizes))[cluster_idx]
    dist_sums = np.vstack(
        [
            pairwise_distances(chunk, points) ** power @ membership
            for chunk in np.array_split(points, 20)
        ]
    )
    intra_dist = (dist_sums * membership).sum(axis=1) / np.maximum(
        sizes[cluster_idx] - 1, 1
    )
    inter_dist = np.where(membership, np.inf, dist_sums / sizes).min(axis=1)
    return np.where(
        sizes[cluster_idx] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )


def best_inertia(points, k, n_init=60):
    rng = np.random.default_rng(0)
    inertias = []
    for _ in range(n_init):
        centroids = rng.choice(points, k, replace=False)
        prev_inertia = np.inf
        while (
            inertia := (
                (distances := pairwise_distances(points, centroids)).min(axis=1) ** 2
            ).sum()
        ) < prev_inertia * (1 - 1e-6):
            centroids = cluster_centroids(points, distances.argmin(axis=1))
            prev_inertia = inertia
        inertias.append(inertia)
    return min(inertias)


def reference_pca(points):
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    return (
        np.array([axis * np.sign(max(axis, key=abs)) for axis in axes[:2]]),
        (singular_values**2 / (singular_values**2).sum())[:2],
    )


def test_segment_customers_finds_near_optimal_clusters_and_persists_outputs(
    spark, medium_dir, out_dir
):
    result_pdf = collect_sorted_by_customer(
        segments.segment_customers(spark, medium_dir, out_dir)
    )
    points, _ = scaled_points(medium_dir)
    labels = result_pdf.cluster_id.to_numpy()
    distances = pairwise_distances(points, cluster_centroids(points, labels))

    assert set(labels) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    inertia = (distances[np.arange(len(points)), labels] ** 2).sum()
    assert inertia <= 1.02 * best_inertia(points, 4)
    np.testing.assert_allclose(
        result_pdf[["pca1", "pca2"]], points @ reference_pca(points)[0].T, atol=1e-9
    )

    store = Store(spark, out_dir)
    rfm_df = marts.customer_rfm(spark, medium_dir)
    assert list(
        collect_sorted_by_customer(
            segmentation.load_model(store).transform(rfm_df)
        ).cluster_id
    ) == list(labels)
    assert (
        store.read(segmentation.UNSEGMENTED_CUSTOMERS).count()
        == rfm_df.count() - len(result_pdf)
        > 0
    )
    assert [row.k for row in store.read(segmentation.SEGMENT_SWEEP).collect()] == [
        2,
        3,
        4,
        5,
        6,
    ]
    run = store.read(MODEL_RUNS).first()
    assert run.parameters == {"k": 4, "starts": 10, "seed": 42}
    assert run.metrics["inertia"] == pytest.approx(inertia, rel=1e-3)
    assert run.metrics["silhouette"] == pytest.approx(
        exact_silhouettes(points, labels).mean(), abs=0.005
    )


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "awkward_dir"])
def test_kmeans_sweep_is_near_optimal_for_each_k(spark, request, job_count, tables):
    data_dir = request.getfixturevalue(tables)
    points, _ = scaled_points(data_dir)
    fits = segments.kmeans_sweep(spark, data_dir).collect()

    assert job_count() < 200
    assert [(fit.k, len(fit.centres), fit.customers) for fit in fits] == [
        (k, k, len(points)) for k in range(2, 7)
    ]
    assert all(np.diff([fit.inertia for fit in fits]) < 0)
    for fit in fits:
        distances = pairwise_distances(points, fit.centres)
        assert fit.inertia == pytest.approx((distances.min(axis=1) ** 2).sum())
        assert fit.inertia <= 1.02 * best_inertia(points, fit.k)
        assert fit.silhouette == pytest.approx(
            exact_silhouettes(points, distances.argmin(axis=1)).mean(), abs=0.01
        )


@pytest.mark.parametrize("subset", range(8))
def test_kmeans_is_near_optimal_on_small_samples(spark, medium_dir, subset):
    points = scaled_points(medium_dir)[0][subset::8][:205]
    for k, centroids in kmeans.fit_best_centres(
        make_members_df(spark, points, [0] * 205), range(2, 7)
    ).items():
        inertia = (
            pairwise_distances(points, [centroid.point for centroid in centroids]).min(
                axis=1
            )
            ** 2
        ).sum()
        assert inertia <= 1.02 * best_inertia(points, k)


def test_saved_segmentation_applies_training_scaling_to_both_snapshots(
    spark, medium_dir
):
    def query_log_features(facts_sql):
        sql = f"WITH facts AS ({facts_sql}) SELECT * FROM ({SCALED_LOG_FEATURES_SQL.replace('fact_sales', 'facts')})"
        return (
            run_sql(medium_dir, sql).df().set_index("customer_id").filter(like="log_")
        )

    past_pdf = query_log_features("FROM fact_sales WHERE invoice_date < '2011-09-01'")
    present_pdf = query_log_features("FROM fact_sales")
    result_pdf = collect_sorted_by_customer(
        segments.apply_saved_segmentation(spark, medium_dir)
    ).set_index("customer_id")
    assert set(result_pdf.past_cluster.dropna().index) == set(past_pdf.index)
    assert set(result_pdf.present_cluster.dropna().index) == set(present_pdf.index)

    past_scaled, present_scaled = (
        ((pdf - past_pdf.mean()) / past_pdf.std(ddof=0)).to_numpy()
        for pdf in (past_pdf, present_pdf)
    )
    centroids = cluster_centroids(
        past_scaled, result_pdf.past_cluster[past_pdf.index].to_numpy()
    )
    assert (
        pairwise_distances(past_scaled, centroids).min(axis=1) ** 2
    ).sum() <= 1.02 * best_inertia(past_scaled, 4)
    assert (
        pairwise_distances(past_scaled, centroids).argmin(axis=1)
        == result_pdf.past_cluster[past_pdf.index]
    ).mean() >= 0.99
    assert (
        pairwise_distances(present_scaled, centroids).argmin(axis=1)
        == result_pdf.present_cluster[present_pdf.index]
    ).mean() >= 0.99


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_warm_start_matches_lloyds_algorithm(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points, stored_labels = scaled_points(data_dir)
    cluster_ids = np.unique(stored_labels[~np.isnan(stored_labels)])
    centroids = [points[stored_labels == label].mean(axis=0) for label in cluster_ids]
    for _ in range(20):
        labels = cluster_ids[pairwise_distances(points, centroids).argmin(axis=1)]
        centroids = [
            points[labels == label].mean(axis=0) if label in labels else prev
            for label, prev in zip(cluster_ids, centroids)
        ]

    result_pdf = collect_sorted_by_customer(segments.kmeans_warm_start(spark, data_dir))
    np.testing.assert_array_equal(result_pdf.cluster_id, labels)
    np.testing.assert_array_equal(result_pdf.previous_cluster_id, stored_labels)


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "awkward_dir"])
def test_silhouette_estimate_is_close_to_exact_score(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points, stored_labels = scaled_points(data_dir)
    points = points[~np.isnan(stored_labels)]
    labels = stored_labels[~np.isnan(stored_labels)]
    exact_scores = exact_silhouettes(points, labels)

    clusters = segments.silhouette_estimate(spark, data_dir).collect()
    assert sorted(cluster.cluster_id for cluster in clusters) == list(np.unique(labels))
    for cluster in clusters:
        assert cluster.customers == (labels == cluster.cluster_id).sum()
        assert cluster.silhouette == pytest.approx(
            exact_scores[labels == cluster.cluster_id].mean(), abs=0.01
        )
        assert cluster.overall_silhouette == pytest.approx(
            exact_scores.mean(), abs=0.005
        )


def test_general_code_paths_handle_many_clusters(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 3))
    labels = rng.integers(-20, 20, 600)
    members_df = make_members_df(spark, points, labels)

    assigned_pdf = collect_sorted_by_customer(
        centres.assign(members_df, centres.cluster_centres(members_df))
    )
    assert list(assigned_pdf.cluster_id) == list(
        pairwise_distances(points, cluster_centroids(points, labels)).argmin(axis=1)
        - 20
    )
    squared_pdf = collect_sorted_by_customer(
        cluster_quality.squared_silhouettes(members_df)
    )
    np.testing.assert_allclose(
        squared_pdf.silhouette, exact_silhouettes(points, labels, power=2), atol=1e-9
    )
    single_pass_pdf, multi_pass_pdf = (
        collect_sorted_by_customer(
            cluster_quality.estimated_silhouettes(members_df, size)
        )
        for size in (40, 15)
    )
    np.testing.assert_allclose(
        multi_pass_pdf.silhouette, single_pass_pdf.silhouette, atol=1e-9
    )


@pytest.mark.parametrize(
    "labels", [[0, 0, 0, 1, 1, 1], [3] * 6], ids=["coinciding clusters", "one cluster"]
)
def test_undefined_silhouettes_are_zero(spark, labels):
    members_df = make_members_df(spark, [(0.1, 0.7, -0.3)] * 6, labels)
    for silhouette_fn in (
        cluster_quality.squared_silhouettes,
        cluster_quality.estimated_silhouettes,
    ):
        assert (
            collect_rows(silhouette_fn(members_df).select("silhouette")) == [(0.0,)] * 6
        )


def test_assign_breaks_ties_by_lowest_cluster_id(spark):
    members_df = make_members_df(spark, [(1.0, 0.0, 0.0), (-1.0, 0.0, 0.0)], [9, 4])
    equidistant_df = make_members_df(spark, [(0.0, 2.0, 0.0)], [0])
    assert (
        centres.assign(equidistant_df, centres.cluster_centres(members_df))
        .first()
        .cluster_id
        == 4
    )


def test_recovers_imbalanced_clusters_regardless_of_partitioning(spark):
    true_labels = np.repeat([0, 1, 2, 3], [1500, 300, 60, 12])
    true_centroids = np.array([[-2, 0, 0], [0, 3, 0], [2, 0, 3], [5, -4, -4]])
    points = true_centroids[true_labels] + np.random.default_rng(2).normal(
        0, 0.2, (len(true_labels), 3)
    )
    for num_partitions in (1, 7):
        members_df = make_members_df(spark, points, true_labels).repartition(
            num_partitions
        )
        centroids = kmeans.fit_best_centres(members_df, [4])[4]
        assert list(
            collect_sorted_by_customer(centres.assign(members_df, centroids)).cluster_id
        ) == list(true_labels)


def test_four_distinct_points_yield_four_clusters_even_if_nearly_identical(spark):
    points = [
        (0.31, 0.31, 0.31),
        (0.31, 0.31, 0.31001),
        (0.31, 0.31002, 0.31),
        (3.0, 3.0, 3.0),
    ] * 2
    members_df = make_members_df(spark, points, [0] * 8)
    assert (
        centres.assign(members_df, kmeans.fit_best_centres(members_df, [4])[4])
        .select("cluster_id")
        .distinct()
        .count()
        == 4
    )


def test_constant_feature_scales_to_zero(spark):
    rfm_df = make_df(
        spark,
        [(i, 6, 0.1) for i in range(21)] + [(None, 9, 5.0), (1, 9, -0.5)],
        RFM_SCHEMA,
    ).repartition(7)
    scaled_df = Scaling.fit(rfm_df).transform(rfm_df)
    assert set(collect_rows(scaled_df.select("z_frequency", "z_monetary"))) == {
        (0.0, 0.0)
    }
    assert [
        axis.explained_share for axis in principal_axes(scaled_df)
    ] == pytest.approx([1, 0])


def test_principal_axes_match_singular_vectors(spark, medium_dir):
    axes, explained_variance_ratios = reference_pca(scaled_points(medium_dir)[0])
    expected = np.column_stack([[1, 2], axes, explained_variance_ratios])
    np.testing.assert_allclose(
        collect_rows(segments.pca_components(spark, medium_dir)), expected, atol=1e-9
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_pca_projection_includes_unsegmented_customers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points, stored_labels = scaled_points(data_dir)
    result_pdf = collect_sorted_by_customer(segments.pca_projection(spark, data_dir))
    np.testing.assert_array_equal(result_pdf.cluster_id, stored_labels)
    np.testing.assert_allclose(
        result_pdf[["pca1", "pca2"]], points @ reference_pca(points)[0].T, atol=1e-9
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_segment_quantiles_are_observed_values_within_rank_error_bound(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    segments_pdf = run_sql(data_dir, "FROM customer_segments").df()
    members_pdf = (
        marts.customer_rfm(spark, data_dir)
        .toPandas()
        .merge(segments_pdf)
        .round({"monetary_value": 4})
    )
    melted_pdf = members_pdf.melt(
        "cluster_id", ["recency", "frequency", "monetary_value"]
    ).dropna()
    groups = melted_pdf.groupby(["cluster_id", "variable"]).value

    estimates = personas.approx_segment_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * groups.ngroups
    for cluster_id, feature, percentile, count, estimate in estimates:
        observed = np.sort(groups.get_group((cluster_id, feature)))
        ranks = np.flatnonzero(np.isclose(observed, estimate, rtol=0, atol=1e-9)) + 1
        assert count == len(observed)
        assert np.abs(ranks - count * percentile / 100).min() <= 0.01 * count + 1
