"""Tests for running totals and the exact-size splits built on them."""

import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from tests.support import assert_rows_equal, collect_rows
from tillwise.operators import sampling
from tillwise.operators.ordering import with_rank, running_totals

pytestmark = pytest.mark.usefixtures("many_slices")


def customers(spark, count):
    return spark.range(count).withColumn("label", (col("id") % 7 < 2).cast("int"))


def test_running_totals_match_window_functions(spark):
    group_col = when(col("id") % 3 > 0, "hot").when(
        col("id") % 2 == 0, (col("id") % 50).cast("string")
    )
    df = spark.range(3000).withColumns(
        {"group": group_col, "score": F.hash("id") % 4, "amount": F.hash("id") % 100}
    )
    order_by = [desc("score"), "id"]
    window = Window.partitionBy("group").orderBy(*order_by)
    sparse_col = when(col("id") % 400 == 1, col("id"))
    expected_df = df.select(
        "id",
        F.sum("amount").over(window),
        F.sum("amount").over(Window.partitionBy("group")),
        F.max(sparse_col).over(window),
    )
    result_df = running_totals(
        df, ["group"], order_by, {"so_far": col("amount")}, {"peak": sparse_col}
    )
    assert_rows_equal(
        result_df.select("id", "so_far", "so_far_total", "peak"),
        collect_rows(expected_df),
    )


def test_rank_spreads_large_tied_group_across_partitions(spark):
    df = spark.range(8000).withColumns({"group": lit("all"), "score": lit(0.5)})
    partition_counts_df = (
        with_rank(df, ["group"], ["score", "id"])
        .groupBy(spark_partition_id())
        .agg(F.count("rank"))
    )
    assert max(count for _, count in partition_counts_df.collect()) < 4000


@pytest.mark.parametrize("count", [1, 3, 5, 7, 1000])
def test_sample_split_size_rounds_half_to_even(spark, count):
    split_counts = Counter(
        row.side
        for row in sampling.sample_split(customers(spark, count), "id").collect()
    )
    assert (split_counts["reference"], split_counts.total()) == (
        round(count / 2),
        count,
    )


@pytest.mark.parametrize(
    ("count", "fraction"), [(1, 0.2), (15, 0.2), (16, 0.2), (1003, 0.2), (101, 0.375)]
)
def test_stratified_split_preserves_class_ratio(spark, count, fraction):
    split_pdf = sampling.stratified_split(
        customers(spark, count), "id", "label", fraction
    ).toPandas()
    test_pdf = split_pdf[split_pdf.side == "test"]
    assert len(test_pdf) == math.ceil(round(count * fraction, 9))
    for label in (0, 1):
        assert (
            abs(
                (test_pdf.label == label).sum()
                - len(test_pdf) * (split_pdf.label == label).mean()
            )
            < 1
        )


def test_folds_differ_by_at_most_one_row_per_class(spark):
    folds_df = sampling.stratified_folds(customers(spark, 1001), "id", "label")
    sizes = folds_df.toPandas().groupby(["label", "fold"]).size()
    assert all(
        len(sizes[label]) == 3 and sizes[label].max() - sizes[label].min() <= 1
        for label in (0, 1)
    )


def test_sample_split_depends_on_seed_not_partitioning_or_id_order(spark):
    def sample_ids(df, seed):
        return {
            row.id
            for row in sampling.sample_split(df, "id", seed=seed)
            .where("side = 'reference'")
            .collect()
        }

    df = customers(spark, 2000)
    reference_ids = sample_ids(df, 42)
    assert (
        reference_ids
        == sample_ids(df.repartition(5).sortWithinPartitions(desc("id")), 42)
        != sample_ids(df, 43)
    )
    assert 450 < sum(customer_id < 1000 for customer_id in reference_ids) < 550
