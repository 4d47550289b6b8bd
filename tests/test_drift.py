"""Tests for drift statistics against hand-computed values, published tail probabilities and brute-force results."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from tests.support import assert_rows_equal, make_df, collect_rows
from tillwise.functions.tails import (
    chi_square_p_value,
    kolmogorov_p_value,
    two_sided_normal_p_value,
)
from tillwise.operators import drift, drift_series
from tillwise.operators.sampling import sample_split
from tillwise.plans import marts
from tillwise.plans.drift import monitor_rfm_drift

pytestmark = pytest.mark.usefixtures("many_slices")


def make_drift_df(spark, groups, data_type="double"):
    rows = [
        (name, is_current, value)
        for name, samples in groups.items()
        for is_current, sample in zip((False, True), samples)
        for value in sample
    ]
    return make_df(spark, rows, f"name string, is_current boolean, x {data_type}")


def test_drift_statistics_for_shifted_ranges(spark):
    shifted_df = make_drift_df(spark, {"only": (range(1, 7), [*range(3, 9), None])})
    wasserstein = drift.wasserstein_drift(shifted_df, ["x"]).first()
    assert (wasserstein.distance, wasserstein.score) == pytest.approx(
        (2, 2 / math.sqrt(35 / 12))
    )
    assert drift.ks_drift(shifted_df, ["x"]).first().statistic == pytest.approx(1 / 3)
    assert drift.jensen_shannon_drift(shifted_df, ["x"]).first().score == pytest.approx(
        math.sqrt(math.log(2) / 3)
    )


def test_identical_distributions_have_exactly_zero_distance(spark):
    values = [0.1, 0.7, -3.3, 1e15, 0.1]
    df = make_drift_df(spark, {"only": (values * 3, values * 7)})
    assert drift.wasserstein_drift(df, ["x"]).first().distance == 0
    assert drift.jensen_shannon_drift(df, ["x"]).first().score == 0
    assert (
        drift.ks_drift(df, ["x"]).first().p_value
        == drift.chi_square_drift(df, ["x"]).first().p_value
        == 1
    )


def test_report_selects_method_by_sample_size_and_cardinality(spark):
    groups = {
        "large, many": ([5] * 1001, [0, 1, 2, 3, 4]),
        "large, few": ([5] * 1001, [1, 2, 3, 4]),
        "small, many": ([*range(10)] * 100, range(10)),
        "small, few": ([1, 1, 2, 3], [1, 2, 2, 3]),
        "small, unseen": ([1, 2], [1, 2, 3]),
        "two values": ([0] * 8, [0] * 4 + [1] * 4),
        "one value": ([7], [7, 7]),
        None: ([1], [1]),
        "one side": ([1, 2], [None]),
    }
    report_df = drift.drift_report(make_drift_df(spark, groups), ["x"], by=["name"])
    expected = [
        ("large, many", "wasserstein", 3 / 0.001, True),
        ("large, few", "jensen_shannon", math.sqrt(math.log(2)), True),
        ("small, many", "ks", 1.0, False),
        ("small, few", "chi_square", math.exp(-1.5 / 2), False),
        ("small, unseen", "chi_square", 0.0, True),
        ("two values", "z", math.erfc(0.5 / math.sqrt(3 / 64) / math.sqrt(2)), True),
        ("one value", "z", 1.0, False),
        (None, "z", 1.0, False),
    ]
    assert_rows_equal(report_df.select("name", "method", "score", "drifted"), expected)


def test_string_columns_are_treated_as_categorical(spark):
    codes = [str(i) for i in range(9)]
    mixed_df = make_drift_df(spark, {"only": (codes, codes)}, "string").withColumn(
        "number", col("x").cast("int")
    )
    report_df = drift.drift_report(mixed_df, ["x", "number"])
    assert_rows_equal(
        report_df.select("feature", "method"), [("x", "chi_square"), ("number", "ks")]
    )


def test_injected_shift_is_flagged(spark, medium_dir):
    split_df = sample_split(
        marts.customer_rfm(spark, medium_dir).where("frequency < 100"), "customer_id"
    )
    shifted = {
        "frequency": col("frequency") + 2,
        "monetary_value": col("monetary_value") * 1.25,
    }
    current_df = split_df.where("side = 'current'").withColumns(shifted)
    combined_df = drift.union_reference_and_current(
        split_df.where("side = 'reference'"), current_df
    )
    report_df = drift.drift_report(combined_df, ["recency", *shifted]).select(
        "feature", "drifted", "dataset_drifted"
    )
    assert_rows_equal(
        report_df,
        [
            ("recency", False, True),
            ("frequency", True, True),
            ("monetary_value", True, True),
        ],
    )


def test_monitor_accepts_features_and_thresholds_and_overwrites_report(
    spark, awkward_dir, out_dir
):
    monitor_rfm_drift(spark, awkward_dir, out_dir)
    strict_policy = replace(drift.DEFAULT_POLICY, small_sample=0, min_distance=1e-6)
    monitor_rfm_drift(
        spark, awkward_dir, out_dir, features=["monetary_value"], policy=strict_policy
    )
    exported_df = spark.read.csv(f"{out_dir}/exports/drift_report", header=True)
    assert_rows_equal(
        exported_df.select("feature", "method", "drifted"),
        [("monetary_value", "wasserstein", "true")],
    )


def test_history_ending_before_cutoff_returns_empty_report_and_warns(
    spark, awkward_dir, caplog
):
    assert monitor_rfm_drift(spark, awkward_dir, cutoff="2999-01-01").isEmpty()
    assert "none was tested for drift" in caplog.text


@pytest.mark.parametrize("slice_bits", [2, 8])
def test_wasserstein_from_shared_cdf_matches_two_sample_distance(
    spark, monkeypatch, slice_bits
):
    monkeypatch.setattr(drift_series, "SLICE_BITS", slice_bits)
    rng = np.random.default_rng(0)
    reference = [*rng.normal(size=300).round(1), *[0.0] * 200]
    periods = {
        "below": [-9, -8],
        "above": [50],
        "same": reference,
        "tied": [0] * 5,
        "wide": rng.normal(0, 3, 400),
    }
    combined_df = make_drift_df(
        spark, {name: (reference, values) for name, values in periods.items()}
    )

    reference_cdf = drift_series.distribution_curve(
        drift_series.histogram(combined_df.where("NOT is_current"), ["x"])
    )
    counts_df = drift_series.histogram(combined_df.where("is_current"), ["x"], ["name"])
    expected_df = drift.wasserstein_drift(combined_df, ["x"], ["name"]).drop(
        "reference_count"
    )
    assert_rows_equal(
        drift_series.wasserstein_by_period(reference_cdf, counts_df, "name"),
        collect_rows(expected_df),
    )


def test_tail_probabilities_at_published_critical_values(spark):
    chi_square = [
        (3.841458820694124, 1, 0.05),
        (9.21034037197618, 2, 0.01),
        (11.070497693516351, 5, 0.05),
    ]
    chi_square += [
        (124.3421134040041, 100, 0.05),
        (2_000_000 - 2 / 3, 2_000_000, 0.5),
        (1e12, 7, 0),
        (1, 9999, 1),
    ]
    cases = [
        (chi_square_p_value(lit(float(value)), lit(dof)), p)
        for value, dof, p in chi_square
    ]
    kolmogorov = [
        (0.0, 1),
        (1e-200, 1),
        (0.8275735551899077, 0.5),
        (1.3580986393225505, 0.05),
        (40.0, 0),
    ]
    cases += [(kolmogorov_p_value(lit(value)), p) for value, p in kolmogorov]
    cases += [(two_sided_normal_p_value(lit(-2.5758293035489004)), 0.01)]
    actual = spark.range(1).select(array(*(expr for expr, _ in cases))).first()[0]
    assert actual == pytest.approx([p for _, p in cases], abs=1e-8)
