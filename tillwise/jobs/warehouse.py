"""Load the star-schema warehouse and publish its marts.

Facts and dimensions are append-only, so a load writes only new rows.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from tillwise.concurrency import run_concurrently
from tillwise.functions.dates import month_start
from tillwise.jobs.ledger import ProcessedLineTracker
from tillwise.operators.cohorts import cohort_counts
from tillwise.operators.ingest import (
    CUSTOMERS,
    FEED_ORDER,
    PRODUCTS,
    Dimension,
    clean_lines,
    unseen_members,
)
from tillwise.operators.rfm import rfm_base
from tillwise.operators.sales import sales_summary
from tillwise.sources.store import Change, Store
from tillwise.sources.tables import (
    FACT_MONTH_COLUMN,
    SCHEMAS,
    STAR_TABLES,
    get_table_locations,
)

log = logging.getLogger(__name__)

STAGING = "raw_transactions"
FACTS = "fact_sales"
LOAD_RECORD = "load_record"
LOADED_LINES = ProcessedLineTracker("loaded_lines")
FACT_COLUMNS = (
    "invoice_no",
    "stock_code",
    "customer_id",
    "quantity",
    "invoice_date",
    "unit_price",
)

SALES_VIEW = "v_sales_summary"
RFM_VIEW = "v_customer_rfm_base"
COHORT_VIEW = "v_cohort_base"


@dataclass(frozen=True)
class LoadResult:
    """The staged lines and new dimension rows written by a load."""

    lines: DataFrame
    new_customers: DataFrame
    new_products: DataFrame


def register_existing_tables(
    store: Store, data_dir: str, tables: Sequence[str] = STAR_TABLES
) -> Store:
    """Register any ``tables`` missing from the warehouse from ``data_dir``, without copying their data."""
    missing_tables = [name for name in tables if name not in store]
    if missing_tables:
        with store.change() as change:
            for name in missing_tables:
                change.adopt(
                    name,
                    get_table_locations(store.spark, data_dir, name),
                    SCHEMAS[name],
                )
    return store


def read_star_schema(store: Store) -> tuple[DataFrame, ...]:
    """Read the fact, customer and product tables."""
    return tuple(map(store.read, STAR_TABLES))


def write_load(
    change: Change,
    lines_df: DataFrame,
    arrival_order: Sequence[str],
    rebuild: bool = False,
) -> LoadResult:
    """Stage cleaned lines, insert new customers and products, and append the lines to the fact table.

    Facts are partitioned by month. Each keeps the last ``arrival_order`` column as its ``line_id``, so it can be
    traced to its source. With ``rebuild``, the warehouse is overwritten instead of appended to, and all
    deliveries are reset to pending.
    """
    if rebuild:
        change.withdraw(LOAD_RECORD)
        LOADED_LINES.forget(change)
    staged_df = change.replace(STAGING, lines_df)
    write = change.replace if rebuild else change.append

    def insert_new_members(dimension: Dimension) -> DataFrame:
        existing_df = None if rebuild else change.store.read_optional(dimension.table)
        return write(
            dimension.table,
            unseen_members(staged_df, dimension, arrival_order, existing_df),
        )

    facts_df = staged_df.select(col(arrival_order[-1]).alias("line_id"), *FACT_COLUMNS)
    # Range-partition by time so each task writes to few month partitions and an invoice's lines stay colocated for
    # downstream aggregation.
    facts_df = (
        facts_df.withColumn(FACT_MONTH_COLUMN, month_start("invoice_date"))
        .repartitionByRange("invoice_date", "line_id")
        .sortWithinPartitions(FACT_MONTH_COLUMN, "invoice_date", "line_id")
    )
    write_facts = partial(write, FACTS, facts_df, partition_by=FACT_MONTH_COLUMN)
    writes = [
        partial(insert_new_members, CUSTOMERS),
        partial(insert_new_members, PRODUCTS),
        write_facts,
    ]
    new_customers_df, new_products_df, _ = run_concurrently(
        staged_df.sparkSession, writes
    )
    return LoadResult(staged_df, new_customers_df, new_products_df)


def merge_dimension(
    store: Store, lines_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Insert new keys from cleaned feed lines and return the full dimension, with inserted rows flagged ``is_new``."""
    existing_df = store.read(dimension.table)
    with store.change() as change:
        inserted_df = change.append(
            dimension.table,
            unseen_members(lines_df, dimension, FEED_ORDER, existing_df),
        )
    return existing_df.withColumn("is_new", lit(False)).unionByName(
        inserted_df.withColumn("is_new", lit(True))
    )


def pending_deliveries(store: Store, feed_df: DataFrame) -> list[str]:
    """Return the delivery days with feed lines that are not yet loaded, in ascending order."""
    return LOADED_LINES.pending_days(store, feed_df)


def write_deliveries(change: Change, feed_df: DataFrame, days: Sequence[str]) -> None:
    """Load the unprocessed lines delivered on ``days`` and add their counts to the daily metrics in ``LOAD_RECORD``."""
    raw_df = LOADED_LINES.unseen(change.store, feed_df, days)
    load_result = write_load(change, clean_lines(raw_df), FEED_ORDER)

    def flag_new_members(
        dimension: Dimension, inserted_df: DataFrame, metric: str
    ) -> DataFrame:
        first_seen_df = load_result.lines.groupBy(dimension.key).agg(
            F.min("delivered_on").alias("delivered_on")
        )
        return first_seen_df.join(inserted_df, dimension.key, "left_semi").select(
            "delivered_on", lit(True).alias(metric)
        )

    input_flags = {"lines_read": lit(True), "lines_dropped": isnull("customer_id")}
    fact_flags = {"facts_added": lit(True), "undated_facts": isnull("invoice_date")}
    flags_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            raw_df.withColumns(input_flags).select("delivered_on", *input_flags),
            load_result.lines.withColumns(fact_flags).select(
                "delivered_on", *fact_flags
            ),
            flag_new_members(CUSTOMERS, load_result.new_customers, "customers_added"),
            flag_new_members(PRODUCTS, load_result.new_products, "products_added"),
        ],
    )
    metrics = flags_df.columns[1:]
    metrics_df = flags_df.groupBy("delivered_on").agg(
        *(count_if(metric).alias(metric) for metric in metrics)
    )
    if LOAD_RECORD in change.store:
        combined_df = metrics_df.unionByName(change.store.read(LOAD_RECORD))
        metrics_df = combined_df.groupBy("delivered_on").agg(
            *(F.sum(metric).alias(metric) for metric in metrics)
        )
    writes = [
        partial(change.replace, LOAD_RECORD, metrics_df),
        partial(LOADED_LINES.record, change, raw_df),
    ]
    run_concurrently(feed_df.sparkSession, writes)


def load_deliveries(
    store: Store, feed_df: DataFrame, max_deliveries: int | None = None
) -> list[str]:
    """Load up to ``max_deliveries`` of the earliest pending deliveries (all by default) and return their days.

    The load record is committed with the rows it describes, so a run can be stopped and restarted at any point. A
    delivery with late-arriving lines becomes pending again, and only those lines are loaded.
    """
    days = pending_deliveries(store, feed_df)[:max_deliveries]
    if days or LOAD_RECORD not in store:
        with store.change() as change:
            write_deliveries(change, feed_df, days)
    log.info("Loaded %d deliveries into %s", len(days), store.root)
    return days


def publish_marts(store: Store) -> None:
    """Register the sales summary, RFM base and cohort base as temporary views over the current warehouse snapshot."""
    facts_df, customers_df, products_df = read_star_schema(store)
    sales_summary(facts_df, customers_df, products_df).createOrReplaceTempView(
        SALES_VIEW
    )
    rfm_base(facts_df).createOrReplaceTempView(RFM_VIEW)
    cohort_counts(facts_df).createOrReplaceTempView(COHORT_VIEW)
