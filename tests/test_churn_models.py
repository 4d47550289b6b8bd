"""Tests for held-out accuracy and training invariants of the churn models."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, floor, lit, sequence, signum

from tests import awkward
from tests.support import (
    add_file,
    assert_rows_equal,
    make_df,
    pairwise_auc,
    collect_rows,
    run_sql,
    write_tables,
)
from tillwise.jobs.churn import rescore, train
from tillwise.jobs.run_log import MODEL_RUNS
from tillwise.operators import boosting
from tillwise.operators.boosting import Hyperparams, TrainingSet
from tillwise.operators.rfm import FEATURES
from tillwise.operators.sampling import stratified_folds
from tillwise.operators.scoring import attribution_summary, explain, score
from tillwise.operators.trees import EFFECTS, TreeEnsemble
from tillwise.plans import churn, scoring
from tillwise.plans.churn_sql import CHURN_LABELS_SQL
from tillwise.sources.store import MissingTableError, Store

LABELLED_SCHEMA = "customer_id bigint, recency bigint, frequency bigint, monetary_value double, is_churned int"
FAST_PARAMS = Hyperparams(learning_rate=0.1, max_depth=3, tree_count=6)


def make_synthetic_customers(spark, count, seed):
    """Generate customers labelled as churned when recency exceeds 90 days, with 5% label noise."""
    rng = np.random.default_rng(seed)
    recency = rng.integers(0, 181, count)
    churned = ((recency > 90) ^ (rng.random(count) < 0.05)).astype(int)
    spend = rng.lognormal(5, 2, count).round(2) - 20
    return make_df(
        spark,
        zip(range(count), recency, rng.integers(0, 9, count), spend, churned),
        LABELLED_SCHEMA,
    )


def fit(labelled_df, params=FAST_PARAMS):
    return TreeEnsemble.from_table(
        boosting.fit_trees(TrainingSet.of(labelled_df), params)
    )


def check_and_collect_churn_set(df, data_dir):
    """Assert that the first five columns of ``df`` match the churn labels SQL, then convert ``df`` to pandas."""
    assert_rows_equal(
        df.select(df.columns[:5]), run_sql(data_dir, CHURN_LABELS_SQL).fetchall()
    )
    return df.toPandas()


def auc_gain_over_recency(pdf):
    return pairwise_auc(pdf.is_churned, pdf.churn_probability) - pairwise_auc(
        pdf.is_churned, pdf.recency
    )


def test_synthetic_signal_is_learned_and_attributed(spark):
    model = fit(make_synthetic_customers(spark, 2000, seed=1))
    test_df = make_synthetic_customers(spark, 1000, seed=2)
    scored_pdf = score(test_df, model).toPandas()
    assert pairwise_auc(scored_pdf.is_churned, scored_pdf.churn_probability) > 0.9
    top_feature = (
        attribution_summary(explain(test_df, model))
        .where("importance_rank = 1")
        .first()
    )
    assert (top_feature.feature, top_feature.direction) == ("recency", "raises")


def test_aggregating_training_rows_does_not_change_model(spark):
    labelled_df = make_synthetic_customers(spark, 300, seed=3).withColumn(
        "monetary_value", lit(1.0)
    )
    grouped = TrainingSet.of(labelled_df)
    exploded_df = grouped.cells.withColumn(
        "copy", explode(sequence(lit(1), "customers"))
    )
    ungrouped = replace(grouped, cells=exploded_df.withColumn("customers", lit(1)))
    assert grouped.cells.count() < ungrouped.cells.count() == 300

    model_a, model_b = (
        TreeEnsemble.from_table(boosting.fit_trees(data, FAST_PARAMS))
        for data in (grouped, ungrouped)
    )
    assert_rows_equal(
        score(labelled_df, model_a), collect_rows(score(labelled_df, model_b))
    )


def reference_boosting_probabilities(pdf, bin_edges, params):
    """Return probabilities from a reference gradient boosting model, fit node by node on unaggregated rows."""
    values = pdf[list(FEATURES)].to_numpy()
    labels = pdf.is_churned.to_numpy()
    splits = [
        values[:, feature] < edge
        for feature, feature_edges in enumerate(bin_edges)
        for edge in feature_edges
    ]

    def score_node(mask):
        return (
            gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)
            if hessian[mask].sum() >= 1
            else -np.inf
        )

    def fit_leaf_values(mask, depth):
        best_split = max(
            splits,
            key=lambda split: score_node(mask & split) + score_node(mask & ~split),
        )
        if depth and score_node(mask & best_split) + score_node(
            mask & ~best_split
        ) > score_node(mask):
            return fit_leaf_values(mask & best_split, depth - 1) + fit_leaf_values(
                mask & ~best_split, depth - 1
            )
        return mask * -gradient[mask].sum() / (hessian[mask].sum() + 1)

    log_odds = np.full(
        len(pdf), np.log((labels.sum() + 0.5) / (len(pdf) - labels.sum() + 0.5))
    )
    for _ in range(params.tree_count):
        probability = 1 / (1 + np.exp(-log_odds))
        gradient, hessian = probability - labels, probability * (1 - probability)
        log_odds += params.learning_rate * fit_leaf_values(
            np.ones(len(pdf), bool), params.max_depth
        )
    return 1 / (1 + np.exp(-log_odds))


@pytest.mark.parametrize("bins", [4, 64])
def test_stored_trees_match_reference_boosting_probabilities(spark, store, bins):
    labelled_df = make_synthetic_customers(spark, 500, seed=8)
    with store.change() as txn:
        train(txn, labelled_df, [FAST_PARAMS], bins=bins)
    scored_pdf = score(
        labelled_df, TreeEnsemble.from_table(store.read("churn_trees"))
    ).toPandas()
    expected = reference_boosting_probabilities(
        scored_pdf, boosting.quantile_edges(labelled_df, bins), FAST_PARAMS
    )
    np.testing.assert_allclose(scored_pdf.churn_probability, expected, atol=1e-5)


def test_group_far_below_one_percent_of_customers_gets_own_leaf(spark):
    features = ("int(id < 100) AS recency", "1 AS frequency", "1D AS monetary_value")
    labelled_df = spark.range(50_000).selectExpr(
        *features, "int(id < 100 OR id % 3 = 0) AS is_churned"
    )
    assert [node[-1] for node in fit(labelled_df).trees[0]] == [50_000, 49_900, 100]


def test_node_cover_matches_row_count_from_raw_thresholds(spark):
    labelled_df = make_synthetic_customers(spark, 500, seed=4)

    def assert_node_cover(nodes, node_index, pdf):
        feature, threshold, left, right, _, cover = nodes[node_index]
        assert cover == len(pdf) > 0
        if feature:
            assert_node_cover(nodes, left, pdf[pdf[feature] < threshold])
            assert_node_cover(nodes, right, pdf[pdf[feature] >= threshold])

    for tree in fit(labelled_df).trees:
        assert_node_cover(tree, 0, labelled_df.toPandas())


def test_fit_ignores_partitioning_and_smaller_ensemble_is_prefix_of_larger(spark):
    train_df = make_synthetic_customers(spark, 500, seed=5)
    assert (
        fit(train_df.repartition(7), replace(FAST_PARAMS, tree_count=3)).trees
        == fit(train_df.coalesce(1)).trees[:3]
    )


def test_all_churned_training_set_predicts_high_risk(spark):
    labelled_df = make_synthetic_customers(spark, 20, seed=6).withColumn(
        "is_churned", lit(1)
    )
    assert set(
        collect_rows(score(labelled_df, fit(labelled_df)).select("risk_level"))
    ) == {("High",)}


def test_cross_validation_matches_fitting_and_scoring_each_fold_separately(spark):
    binned_columns = {
        "recency": floor(col("recency") / 20),
        "monetary_value": signum("monetary_value"),
    }
    labelled_df = make_synthetic_customers(spark, 600, seed=7).withColumns(
        binned_columns
    )
    param_grid = [replace(FAST_PARAMS, tree_count=1), FAST_PARAMS]
    results = (
        boosting.cross_validate(labelled_df, param_grid)
        .results.orderBy("setting_no")
        .collect()
    )

    folds_df = stratified_folds(labelled_df, "customer_id", "is_churned")
    for (params, result), fold in product(zip(param_grid, results), range(3)):
        held_out = score(
            folds_df.where(f"fold = {fold}"),
            fit(folds_df.where(f"fold <> {fold}"), params),
        ).toPandas()
        assert result.fold_aucs[fold] == pytest.approx(
            pairwise_auc(held_out.is_churned, held_out.churn_probability)
        )


def test_trained_model_is_calibrated_and_usable_for_scoring(spark, medium_dir, out_dir):
    pdf = check_and_collect_churn_set(
        churn.train_churn_model(spark, medium_dir, out_dir), medium_dir
    )
    churn_rate = pdf.is_churned.mean()

    def log_loss(probability):
        return -np.log(np.where(pdf.is_churned, probability, 1 - probability)).mean()

    assert pdf.churn_probability.mean() == pytest.approx(churn_rate, abs=0.05)
    assert log_loss(pdf.churn_probability) < log_loss(churn_rate)
    assert auc_gain_over_recency(pdf) >= -0.01
    assert (pdf.churn_prediction == (pdf.churn_probability > 0.5)).all()

    run = Store(spark, out_dir).read(MODEL_RUNS).first()
    assert run.parameters == {
        "learning_rate": 0.1,
        "max_depth": 4,
        "tree_count": 50,
        "seed": 42,
    }
    new_df, production_df = (
        scoring.score_customers(spark, medium_dir, model_dir=path)
        for path in (out_dir, None)
    )
    assert set(collect_rows(new_df.select("scoring_mode"))) == {("production",)}
    assert (
        new_df.count()
        == production_df.count()
        == new_df.exceptAll(production_df).count()
    )


def test_training_run_tunes_evaluates_and_stores(spark, medium_dir, out_dir):
    pdf = check_and_collect_churn_set(
        churn.churn_training_run(spark, medium_dir, out_dir), medium_dir
    )
    test_pdf = pdf[pdf.side == "test"]
    store = Store(spark, out_dir)
    for label in (0, 1):
        assert (
            abs(
                (test_pdf.is_churned == label).sum()
                - 0.2 * (pdf.is_churned == label).sum()
            )
            <= 1
        )
    assert auc_gain_over_recency(test_pdf) >= -0.05

    run = store.read(MODEL_RUNS).first()
    best = store.read("churn_tuning").where("is_best").first()
    assert all(
        run.parameters[name] == best[name]
        for name in ("learning_rate", "max_depth", "tree_count")
    )
    assert (
        store.read("churn_trees").first().nodes[0].cover
        == best.train_rows
        == len(pdf) - len(test_pdf)
    )
    assert (run.metrics["customers"], run.metrics["churn_rate"]) == pytest.approx(
        (len(pdf), pdf.is_churned.mean())
    )
    assert run.metrics["test_roc_auc"] == pytest.approx(
        pairwise_auc(test_pdf.is_churned, test_pdf.churn_probability)
    )
    assert run.metrics["test_recall_score"] == pytest.approx(
        test_pdf.churn_prediction[test_pdf.is_churned == 1].mean()
    )
    expected_counts = {
        "test_confusion_matrix": 4,
        "test_classification_report": 5,
        "test_attribution_summary": 3,
        "test_attributions": len(test_pdf),
        "test_cumulative_gains": len(test_pdf),
    }
    assert {
        name: store.read(name).count() for name in expected_counts
    } == expected_counts


def test_grid_search_compares_twelve_candidates_and_saves_best(
    spark, medium_dir, out_dir, job_count
):
    results = (
        churn.tune_churn_model(spark, medium_dir, out_dir)
        .orderBy("setting_no")
        .collect()
    )
    assert job_count() < 700
    customers = run_sql(medium_dir, CHURN_LABELS_SQL).df()

    assert [result[1:4] for result in results] == list(
        product((0.05, 0.1), (3, 4, 5), (50, 100))
    )
    assert {result.train_rows for result in results} == {len(customers) * 4 // 5}
    assert all(
        result.mean_auc == pytest.approx(sum(result.fold_aucs) / 3)
        for result in results
    )
    best = max(results, key=lambda result: result.mean_auc)
    assert [result for result in results if result.is_best] == [best]
    assert best.mean_auc >= pairwise_auc(customers.is_churned, customers.recency) - 0.03
    assert Store(spark, out_dir).read("churn_trees").count() == best.tree_count


def test_out_of_time_model_generalizes_without_data_leakage(
    spark, medium_dir, tmp_path
):
    result_df = churn.churn_out_of_time_validation(spark, medium_dir)
    assert (
        auc_gain_over_recency(check_and_collect_churn_set(result_df, medium_dir))
        >= -0.05
    )

    history = run_sql(
        medium_dir,
        "FROM fact_sales WHERE invoice_date < '2011-09-01' ORDER BY stock_code",
    )
    add_file(tmp_path, "fact_sales", history.to_arrow_table())
    history_only_df = churn.churn_out_of_time_validation(spark, str(tmp_path))
    assert_rows_equal(
        history_only_df.drop("is_churned"), collect_rows(result_df.drop("is_churned"))
    )


def test_attributions_sum_to_predicted_log_odds(spark, medium_dir):
    pdf = check_and_collect_churn_set(
        churn.explain_trained_model(spark, medium_dir), medium_dir
    )
    log_odds = np.log(pdf.churn_probability / (1 - pdf.churn_probability))

    np.testing.assert_allclose(
        pdf.base_value + pdf[list(EFFECTS)].sum(axis=1), log_odds, atol=1e-9
    )
    np.testing.assert_allclose(pdf.base_value, log_odds.mean(), atol=1e-9)
    assert (pdf.groupby(list(FEATURES))[list(EFFECTS)].nunique() == 1).all(axis=None)
    assert auc_gain_over_recency(pdf) >= -0.01


def test_unused_feature_has_zero_attribution(spark, awkward_dir):
    assert set(
        collect_rows(
            scoring.churn_attributions(spark, awkward_dir).select("monetary_effect")
        )
    ) == {(0.0,)}


@pytest.mark.parametrize("model", [{}, {"churn_trees": []}], ids=["missing", "empty"])
def test_scoring_falls_back_to_heuristic_without_model(spark, tmp_path, caplog, model):
    data_dir = write_tables(tmp_path, {"fact_sales": awkward.FACT_SALES, **model})
    scores_df = scoring.score_customers(spark, data_dir)
    predictions_df = scores_df.select(
        col("recency") > 60, *scores_df.columns[-4:]
    ).distinct()
    assert_rows_equal(
        predictions_df,
        [(True, 0.85, 1, "High", "mock"), (False, 0.15, 0, "Low", "mock")],
    )
    assert "rule of thumb scores instead" in caplog.text


@pytest.mark.parametrize(
    "plan",
    [
        scoring.model_vs_rule_backtest,
        scoring.retention_campaign_list,
        scoring.value_at_risk_by_segment,
        scoring.churn_attributions,
        scoring.attribution_summary,
        scoring.replay_score_requests,
    ],
)
def test_model_dependent_jobs_raise_when_model_is_missing(
    spark, awkward_dir, tmp_path, plan
):
    with pytest.raises(MissingTableError, match="churn_trees"):
        plan(spark, awkward_dir, model_dir=str(tmp_path))


def test_empty_ensemble_predicts_half_instead_of_using_heuristic(
    spark, awkward_dir, empty_dir
):
    campaign_df = scoring.retention_campaign_list(
        spark, awkward_dir, model_dir=empty_dir
    )
    assert set(collect_rows(campaign_df.select("churn_probability"))) == {(0.5,)}


def test_retraining_logs_each_run_and_keeps_its_model_loadable(
    spark, small_dir, out_dir
):
    production_df = scoring.score_customers(spark, small_dir).select(
        "customer_id", "churn_probability"
    )
    run2_df = churn.retrain_and_rescore(spark, small_dir, out_dir)
    assert_rows_equal(
        run2_df.where("run_no = 2").select("customer_id", "previous_probability"),
        collect_rows(production_df),
    )

    store = Store(spark, out_dir)
    with store.change() as txn:
        train(txn, make_synthetic_customers(spark, 100, seed=9), [FAST_PARAMS])
    run3_df = rescore(store, run2_df.select("customer_id", *FEATURES)).where(
        "run_no = 3"
    )
    assert_rows_equal(
        run3_df.select("previous_probability"),
        collect_rows(run2_df.select("churn_probability")),
    )
    runs = store.read(MODEL_RUNS).orderBy("run_no").collect()
    assert [spark.read.parquet(run.location).count() for run in runs] == [
        50,
        50,
        FAST_PARAMS.tree_count,
    ]
    assert not any("churn_trees" in folder for folder in store.unused_folders())


def test_rescoring_without_logged_model_warns_and_uses_heuristic(spark, store, caplog):
    scores_df = rescore(store, make_df(spark, [(1, 61, 1, 1.0, 0)], LABELLED_SCHEMA))
    assert_rows_equal(scores_df.select("run_no", "churn_probability"), [(None, 0.85)])
    assert "rule of thumb stands in" in caplog.text
