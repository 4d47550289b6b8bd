"""Run the daily warehouse update: load new data and republish under the same names and paths.

Facts and dimensions are append-only, so each run is incremental: it appends new sales to the sales export and merges
new purchases into a stored RFM base. Any other kind of change triggers a full rebuild of the affected output.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillwise.functions.measures import total
from tillwise.jobs import exports, warehouse
from tillwise.operators.rfm import extend_rfm_base, rfm_base, with_recency
from tillwise.operators.sales import filter_facts_by_dimensions
from tillwise.sources.filesystem import SharedPath
from tillwise.sources.scratch import scratch_scope
from tillwise.sources.store import Store
from tillwise.sources.tables import STAR_TABLES

PUBLISHED_RFM = "published_rfm_base"

# Keys of the marks that hold the warehouse folder versions and the sales export version from the last completed run.
_PUBLISHED_FOLDERS = "published/folders"
_PUBLISHED_SALES = "published/sales"

# Maps each mart's name in the control totals to its view and the column to sum.
_MARTS = {
    exports.SALES: (warehouse.SALES_VIEW, "total_amount"),
    exports.COHORTS: (warehouse.COHORT_VIEW, "active_customers"),
    "customer_rfm_base": (warehouse.RFM_VIEW, "monetary_value"),
}


def load_and_publish(
    store: Store, export_store: Store, feed_df: DataFrame, segments_df: DataFrame | None
) -> None:
    """Load the new lines of ``feed_df`` into the warehouse, then refresh its marts and exports."""
    warehouse.load_deliveries(store, feed_df)
    publish(store, export_store, segments_df)


def publish(store: Store, export_store: Store, segments_df: DataFrame | None) -> None:
    warehouse.publish_marts(store)
    facts_df, customers_df, products_df = warehouse.read_star_schema(store)
    published = store.mark(_PUBLISHED_FOLDERS)
    current = {name: _folder_versions(store, name) for name in STAR_TABLES}
    with scratch_scope(store.spark), store.change() as change:
        rfm_df, unexported_df = rfm_base(facts_df), None
        if published and all(
            published[name].items() <= current[name].items() for name in STAR_TABLES
        ):
            old_facts_df = store.read_folders(
                warehouse.FACTS, published[warehouse.FACTS]
            )
            new_facts_df, *new_dim_dfs = (
                store.read_folders(name, current[name].keys() - published[name])
                for name in STAR_TABLES
            )
            rfm_df = extend_rfm_base(
                store.read(PUBLISHED_RFM), old_facts_df, new_facts_df
            )
            if exports.export_version(export_store, exports.SALES) == store.mark(
                _PUBLISHED_SALES
            ):
                # Late-arriving dimensions: export an older fact once its missing customer or product arrives.
                unexported_df = new_facts_df.unionByName(
                    filter_facts_by_dimensions(old_facts_df, *new_dim_dfs)
                )
        rfm_df = change.replace(PUBLISHED_RFM, rfm_df)
        clusters_df = (
            None
            if segments_df is None
            else with_recency(rfm_df).join(segments_df, "customer_id")
        )
        exports.export_marts(
            export_store,
            facts_df,
            customers_df,
            products_df,
            clusters_df,
            unexported_df,
        )
        change.mark(_PUBLISHED_FOLDERS, current)
        change.mark(
            _PUBLISHED_SALES, exports.export_version(export_store, exports.SALES)
        )


def published_totals(store: Store, export_store: Store) -> DataFrame:
    """Compute the row count and control total of each mart and export, reading them by path in a new session."""
    session = store.spark.newSession()
    warehouse.publish_marts(Store(session, store.root))
    reopened_store = Store(session, export_store.root)
    datasets = [
        ("mart", name, session.table(view), column)
        for name, (view, column) in _MARTS.items()
    ]
    datasets += [
        ("export", name, exports.read_export(reopened_store, name), column)
        for name, column in exports.CONTROL_COLUMNS.items()
        if exports.export_folder(reopened_store, name)
        in exports.current_exports(reopened_store)
    ]

    def compute_totals(
        channel: str, name: str, df: DataFrame, column: str
    ) -> DataFrame:
        labels = lit(channel).alias("channel"), lit(name).alias("dataset")
        return df.agg(
            *labels, count("*").alias("row_count"), total(column).alias("control_total")
        )

    return reduce(
        DataFrame.unionByName, (compute_totals(*dataset) for dataset in datasets)
    )


def _folder_versions(store: Store, table_name: str) -> dict[str, str]:
    return {
        folder: SharedPath(store.spark, folder).version()
        for folder in store.folders(table_name)
    }
