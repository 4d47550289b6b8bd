"""Tests that sketch-based approximations stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.support import assert_rows_equal, make_df, collect_rows, run_sql
from tillwise.operators import evaluation, sales
from tillwise.operators.quantiles import sketched_quantiles
from tillwise.plans import drift, marts
from tillwise.plans.evaluation import approx_gains_curve


def assert_close_to_exact_gains(curves, predictions):
    by_version = {
        version: pdf
        for version, pdf in predictions.dropna().groupby("model_version")
        if pdf.y_true.any()
    }
    assert set(curves.model_version) == set(by_version)
    for version, pdf in by_version.items():
        cumulative = pdf.groupby("y_prob").y_true.agg(["size", "sum"])[::-1].cumsum()
        exact = np.interp(
            np.arange(1, 101) / 100 * len(pdf),
            [0, *cumulative["size"]],
            [0, *cumulative["sum"]],
        )
        curve = curves[curves.model_version == version].sort_values("percent_targeted")
        assert list(curve.percent_targeted) == list(range(1, 101))
        assert set(curve.positives) == {pdf.y_true.sum()}
        assert (
            curve.cumulative_gain.is_monotonic_increasing
            and curve.cumulative_gain.iloc[-1] == 1
        )
        np.testing.assert_allclose(
            curve.cumulative_gain, exact / pdf.y_true.sum(), atol=0.005
        )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_gains_curve(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    predictions = run_sql(data_dir, "FROM prediction_log").df()
    assert_close_to_exact_gains(
        approx_gains_curve(spark, data_dir).toPandas(), predictions
    )


def test_gains_curve_with_narrow_score_range_and_many_tied_rows(spark):
    rng = np.random.default_rng(0)
    quantile = rng.random(30_000)
    scores = 0.5 + np.where(abs(quantile - 0.5) < 0.2, 0.5, quantile) * 1e-9
    pdf = pd.DataFrame(
        {
            "model_version": "v",
            "y_prob": scores,
            "y_true": (rng.random(30_000) < quantile**4) * 1,
        }
    )
    predictions_df = make_df(
        spark,
        pdf.itertuples(index=False),
        "model_version string, y_prob double, y_true int",
    )
    assert_close_to_exact_gains(
        evaluation.approx_gains_curve(predictions_df, ["model_version"]).toPandas(), pdf
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_monthly_drift(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """SELECT strftime(invoice_date, '%Y-%m-01') AS month, unit_price, round(quantity * unit_price, 4) AS amount
             FROM fact_sales"""
    values = run_sql(data_dir, sql).df().melt("month").dropna()
    samples = {
        key: np.sort(group)
        for key, group in values.groupby(["variable", "month"]).value
    }
    previous_keys = {
        later: earlier
        for earlier, later in zip(samples, list(samples)[1:])
        if earlier[0] == later[0]
    }

    drift_rows = drift.approx_monthly_drift(spark, data_dir).collect()
    assert len(drift_rows) == len(previous_keys)
    for (
        feature,
        month,
        previous_month,
        reference_count,
        current_count,
        statistic,
    ) in drift_rows:
        assert previous_keys[feature, str(month)] == (feature, str(previous_month))
        pair = samples[feature, str(previous_month)], samples[feature, str(month)]
        ref_cdf, current_cdf = (
            np.searchsorted(sample, np.concatenate(pair), "right") / len(sample)
            for sample in pair
        )
        assert [reference_count, current_count] == [len(sample) for sample in pair]
        assert statistic == pytest.approx(
            np.abs(ref_cdf - current_cdf).max(), abs=0.005
        )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_monthly_kpis(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """SELECT coalesce(month, 'all'), count(*), count(DISTINCT customer_id), count(DISTINCT invoice_no),
                    count(DISTINCT stock_code)
             FROM (SELECT *, strftime(invoice_date, '%Y-%m') AS month FROM fact_sales WHERE quantity > 0)
             WHERE month IS NOT NULL GROUP BY ROLLUP (month)"""
    estimates = sorted(collect_rows(marts.approx_monthly_kpis(spark, data_dir)))
    for estimate, exact in zip(
        estimates, sorted(run_sql(data_dir, sql).fetchall()), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05)


def test_merged_quantile_sketches_preserve_accuracy(spark):
    count = 1_000_000
    probabilities = [0.001, 0.25, 0.5, 0.999]
    df = spark.range(count, numPartitions=12).selectExpr(
        "'all' AS group", "double(id) AS value"
    )
    _, value_count, quantiles = sketched_quantiles(
        df, "value", ["group"], probabilities
    ).first()
    assert value_count == count
    assert [quantile / count for quantile in quantiles] == pytest.approx(
        probabilities, abs=0.002
    )


def test_duplicate_rows_do_not_change_approx_distinct_counts(spark):
    df = spark.range(90_000, numPartitions=3).select(
        col("id").alias("customer_id"),
        col("id").cast("string").alias("invoice_no"),
        lit("").alias("stock_code"),
        lit(1).alias("quantity"),
        expr("make_timestamp_ntz(2011, 1 + id % 2, 1, 0, 0, 0)").alias("invoice_date"),
    )
    kpis_df = sales.approx_monthly_kpis(df).drop("line_count")
    assert_rows_equal(
        sales.approx_monthly_kpis(df.union(df).repartition(11)).drop("line_count"),
        collect_rows(kpis_df),
    )
    assert kpis_df.where("invoice_month = 'all'").first()[1:] == pytest.approx(
        (90_000, 90_000, 1), rel=0.03
    )
