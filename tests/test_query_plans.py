"""Tests for physical plan properties that determine whether queries scale to large, skewed data."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, pmod, when

from tillwise.operators import rfm, sales
from tillwise.plans import churn, marts, personas, quality, scoring
from tillwise.sources.tables import read_table


@pytest.fixture
def final_plan(capsys, configure):
    """Return a function that runs a query and returns its final physical plan after adaptive query execution."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def execute_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return execute_and_explain


@pytest.mark.parametrize(
    "plan",
    [
        marts.customer_rfm,
        marts.rfm_monthly_snapshots,
        marts.retention_by_segment,
        personas.persona_migration,
        churn.churn_rate_by_cutoff,
        scoring.value_at_risk_by_segment,
    ],
)
def test_global_aggregates_avoid_cross_joins(spark, small_dir, final_plan, plan):
    plan_text = final_plan(plan(spark, small_dir))
    assert "FileScan" in plan_text
    assert not any(
        operator in plan_text
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


def test_point_in_time_features_use_predicate_pushdown_and_column_pruning(
    spark, small_dir, final_plan
):
    plan_text = final_plan(rfm.rfm_as_of(read_table(spark, small_dir, "fact_sales")))
    assert (
        "GreaterThan(quantity,0)" in plan_text and "LessThan(invoice_date" in plan_text
    )
    assert "stock_code" not in plan_text


@pytest.mark.parametrize(
    "plan", [churn.churn_labels, marts.cohort_retention, marts.approx_monthly_kpis]
)
def test_fact_table_is_scanned_once_without_joins(spark, small_dir, final_plan, plan):
    plan_text = final_plan(plan(spark, small_dir))
    assert plan_text.count("FileScan") == 1 and "Join" not in plan_text


@pytest.mark.parametrize(
    "plan",
    [
        marts.customer_rfm,
        marts.rfm_monthly_snapshots,
        marts.retention_by_segment,
        personas.persona_migration,
        personas.segment_value_rollup,
        quality.expect_references,
    ],
)
def test_fact_table_is_scanned_once_including_intermediate_writes(
    spark, small_dir, final_plan, monkeypatch, plan
):
    plan_texts = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plan_texts.append(final_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    plan_texts.append(final_plan(plan(spark, small_dir)))
    assert "".join(plan_texts).count("fact_sales.parquet") == 1


def test_model_is_evaluated_once_per_row(spark, small_dir, final_plan):
    assert (
        final_plan(scoring.value_at_risk_by_segment(spark, small_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_uses_skew_joins_when_dimensions_are_too_large_to_broadcast(
    spark, configure, final_plan
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
        }
    )

    def make_skewed_key(seed):
        return when(pmod(F.hash("id", lit(seed)), lit(3)) == 0, 0).otherwise(
            col("id") % 5000
        )

    facts_df = spark.range(60_000, numPartitions=8).select(
        md5(col("id").cast("string")).alias("invoice_no"),
        lit(None).cast("timestamp_ntz").alias("invoice_date"),
        make_skewed_key(1).alias("customer_id"),
        make_skewed_key(2).alias("stock_code"),
        col("id").alias("quantity"),
        lit(1.0).alias("unit_price"),
    )
    customers_df = spark.range(5000).selectExpr(
        "id AS customer_id", "'Veld' AS country"
    )
    products_df = spark.range(5000).selectExpr(
        "id AS stock_code", "'mug' AS description"
    )
    assert (
        final_plan(sales.sales_summary(facts_df, customers_df, products_df)).count(
            "Join(skew=true)"
        )
        == 2
    )
