"""Build the dashboard metrics from the BI exports so that the two stay consistent."""

from functools import partial

from pyspark.sql import DataFrame

from tillwise.concurrency import run_concurrently
from tillwise.jobs import exports
from tillwise.operators import cohorts, personas, sales
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Store

HEADLINE = "dashboard_headline"


def refresh_dashboard(store: Store) -> DataFrame:
    """Overwrite the ``dashboard_*`` tables, one per chart, and return the headline KPIs.

    Raises ``MissingTableError`` if a CSV export is missing. Falls back to rule-based segment names if there are no
    personas.
    """
    sales_df, cohort_counts_df, customers_df = (
        exports.read_export(store, dataset)
        for dataset in (exports.SALES, exports.COHORTS, exports.CLUSTERS)
    )
    personas_df = exports.read_personas(store)
    if personas_df.isEmpty():
        personas_df = personas.resolve_personas(personas.rounded_means(customers_df))

    # The sales export is by far the largest. Materialize its aggregate so it is parsed once for both charts using it.
    monthly_revenue_df = materialize(sales.monthly_revenue(sales_df))
    charts = {
        HEADLINE: sales.headline_kpis(customers_df, monthly_revenue_df),
        "dashboard_segment_means": personas.segment_profiles(customers_df, personas_df),
        "dashboard_segment_value": personas.segment_value_rollup(
            customers_df, personas_df
        ),
        "dashboard_retention_matrix": cohorts.retention_matrix(cohort_counts_df),
        "dashboard_revenue_waterfall": sales.revenue_waterfall(monthly_revenue_df),
    }
    with store.change() as change:
        run_concurrently(
            store.spark, (partial(change.replace, *chart) for chart in charts.items())
        )
    return store.read(HEADLINE)
