"""Export results to BI tools and run the end-to-end refresh from a raw extract."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs import exports, publishing, warehouse
from tillwise.jobs.dashboard import refresh_dashboard
from tillwise.jobs.refresh import refresh_all
from tillwise.operators.ingest import align_extract
from tillwise.operators.rfm import DEFAULT_CUTOFF, customer_rfm
from tillwise.sources.store import Store
from tillwise.sources.tables import (
    EXTRACT_TABLES,
    STAR_TABLES,
    read_optional_table,
    read_segments_for_export,
    read_table,
    read_tables,
    get_table_version,
)


def export_bi_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the sales, cohort and customer marts as CSV and return control totals computed from the written files."""
    return exports.control_totals(_export_marts(Store(spark, out_dir), data_dir))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, export: bool = True
) -> DataFrame:
    """Build the dashboard's chart tables from the BI exports and return its KPIs.

    The exports are regenerated first unless ``export`` is false, in which case they must already exist in ``out_dir``.
    """
    store = Store(spark, out_dir)
    if export:
        _export_marts(store, data_dir)
        if (
            persona_texts := read_optional_table(spark, data_dir, "persona_texts")
        ) is not None:
            exports.export_personas(store, persona_texts)
    return refresh_dashboard(store)


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Load new feed lines into the warehouse in ``out_dir`` and republish its marts and CSV exports.

    Exports are written to ``export_dir``, which defaults to the warehouse root. Returns control totals for all
    published datasets.
    """
    store = warehouse.register_existing_tables(Store(spark, out_dir), data_dir)
    export_store = Store(spark, export_dir or store.root)
    feed = read_table(spark, data_dir, "invoice_feed")
    segments = read_segments_for_export(spark, data_dir)
    publishing.load_and_publish(store, export_store, feed, segments)
    return publishing.published_totals(store, export_store)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Run every stage from a raw extract: warehouse, quality gate, segments, personas, churn, drift and exports.

    Returns the row counts written by each stage. A rerun on the same extract resumes after the last completed stage.
    """
    extract = align_extract(*read_tables(spark, data_dir, *EXTRACT_TABLES))
    run_id = f"{get_table_version(spark, data_dir, *EXTRACT_TABLES)}/{cutoff}"
    return refresh_all(Store(spark, out_dir), extract, run_id, cutoff)


def _export_marts(store: Store, data_dir: str) -> dict[str, DataFrame]:
    spark = store.spark
    facts, customers, products = read_tables(spark, data_dir, *STAR_TABLES)
    segments = read_segments_for_export(spark, data_dir)
    segmented_rfm = (
        None if segments is None else customer_rfm(facts).join(segments, "customer_id")
    )
    return exports.export_marts(store, facts, customers, products, segmented_rfm)
