"""Build the sales, RFM and cohort marts and their derived metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs import incremental
from tillwise.operators import cohorts, rfm, sales
from tillwise.sources.store import Store
from tillwise.sources.tables import STAR_TABLES, read_table, read_tables


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice lines with a matching customer and product, enriched with country, description and amount."""
    return sales.sales_summary(*read_tables(spark, data_dir, *STAR_TABLES))


def revenue_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net revenue and its change from the previous month with sales."""
    return sales.revenue_waterfall(
        sales.monthly_revenue(sales.monthly_sales(_build_ledger(spark, data_dir)))
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile spend in the RFM mart with revenue in the sales mart, by month."""
    return sales.revenue_reconciliation(_build_ledger(spark, data_dir))


def approx_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyer, invoice and product counts per month and overall using sketches."""
    return sales.approx_monthly_kpis(read_table(spark, data_dir, "fact_sales"))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's last purchase date, recency in days, invoice count and total spend."""
    return rfm.customer_rfm(read_table(spark, data_dir, "fact_sales"))


def rfm_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's point-in-time RFM features at every month end, for backtesting."""
    return rfm.monthly_snapshots(read_table(spark, data_dir, "fact_sales"))


def incremental_rfm_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the invoice feed into the stored RFM mart and return each buyer's row with its change type."""
    store = _merge_feed(
        spark, data_dir, out_dir, incremental.RFM_MART, incremental.merge_rfm
    )
    return incremental.rfm_with_change_type(store)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cohort (month of first transaction), for joining to other customer tables."""
    return cohorts.customer_cohorts(read_table(spark, data_dir, "fact_sales"))


def customer_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's active months, with their cohort month and the months elapsed since it."""
    return cohorts.monthly_activity(read_table(spark, data_dir, "fact_sales"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active customer count and retention rate per cohort and month."""
    return cohorts.retention(
        cohorts.cohort_counts(read_table(spark, data_dir, "fact_sales"))
    )


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retention heatmap: one row per cohort with its retention rate for each month since acquisition."""
    return cohorts.retention_matrix(
        cohorts.cohort_counts(read_table(spark, data_dir, "fact_sales"))
    )


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's net revenue and cumulative revenue per customer by month since acquisition."""
    return cohorts.cohort_revenue(_build_ledger(spark, data_dir))


def retention_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored segment's retention curve, counting only customers with enough tenure for each period."""
    return cohorts.retention_by_segment(
        *read_tables(spark, data_dir, "fact_sales", "customer_segments")
    )


def incremental_cohort_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the invoice feed into the stored cohort counts and return the counts before and after the merge."""
    store = _merge_feed(
        spark, data_dir, out_dir, incremental.COHORT_COUNTS, incremental.merge_cohorts
    )
    return store.read(incremental.COHORT_CHANGES)


def _build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_ledger(*read_tables(spark, data_dir, *STAR_TABLES))


def _merge_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    mart: str,
    merge: incremental.Merge,
) -> Store:
    store = Store(spark, out_dir)
    incremental.update_mart_incrementally(
        store, mart, merge, *read_tables(spark, data_dir, "fact_sales", "invoice_feed")
    )
    return store
