"""Data quality checks for deliveries, stored tables and scoring requests."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.jobs.quality import (
    QUARANTINED_CUSTOMERS,
    rfm_contract_report,
    quarantine_invalid_customers,
)
from tillwise.operators import expectations as expect
from tillwise.operators.requests import parse_requests, rejected
from tillwise.operators.rfm import FEATURES, customer_rfm, rfm_base
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Store
from tillwise.sources.tables import STAR_TABLES, read_table, read_tables


def rfm_quality_gate(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Run all four checks in the RFM mart's data contract and return the report.

    If ``enforce`` is true, a failed check raises ``ContractViolation`` instead, which blocks downstream training.
    """
    report = rfm_contract_report(
        materialize(rfm_base(read_table(spark, data_dir, "fact_sales")))
    )
    if enforce:
        expect.raise_on_failure(report)
    return report


def quarantine_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store buyers that are valid for modelling, quarantine the rest and return those with their failed check."""
    store = Store(spark, out_dir)
    with store.change() as txn:
        quarantine_invalid_customers(
            txn, customer_rfm(read_table(spark, data_dir, "fact_sales"))
        )
    return store.read(QUARANTINED_CUSTOMERS)


def expect_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in each delivery before it is loaded."""
    feed = read_table(spark, data_dir, "invoice_feed")
    rules = [
        expect.not_null(column)
        for column in feed.columns
        if column not in ("line_id", "delivered_on")
    ]
    return expect.check_expectations(feed, rules, by=["delivered_on"]).drop(
        "check_name"
    )


def expect_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check candidate key columns for duplicate values."""
    uniqueness_checks = {
        "fact_sales": [expect.Unique("invoice_no")],
        "dim_products": [expect.Unique("stock_code"), expect.Unique("description")],
        "invoice_feed": [expect.Unique("line_id")],
        "score_requests": [expect.Unique("request_id")],
    }
    return _check_tables(spark, data_dir, uniqueness_checks)


def expect_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range values: quantities below 1, negative prices and logged scores outside [0, 1]."""
    range_checks = {
        "fact_sales": [
            expect.between("quantity", low=1),
            expect.between("unit_price", low=0),
        ],
        "prediction_log": [expect.between("y_prob", low=0, high=1)],
    }
    return _check_tables(spark, data_dir, range_checks)


def expect_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned fact rows, which have no matching customer or product and are excluded from the sales mart."""
    facts, customers, products = read_tables(spark, data_dir, *STAR_TABLES)
    return expect.check_references(
        facts, {"customer_id": customers, "stock_code": products}
    ).drop("check_name")


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse logged scoring requests into typed features and quarantine invalid ones with their body and a reason."""
    with Store(spark, out_dir).change() as txn:
        parsed = txn.replace(
            "parsed_requests",
            parse_requests(read_table(spark, data_dir, "score_requests")),
        )
        txn.replace("quarantined_requests", rejected(parsed))
    return parsed.select("request_id", "customer_id", *FEATURES, "reject_reason")


def _check_tables(
    spark: SparkSession,
    data_dir: str,
    suites: Mapping[str, Sequence[expect.Expectation]],
) -> DataFrame:
    reports = (
        expect.check_expectations(read_table(spark, data_dir, table), suite).select(
            lit(table).alias("table_name"), "*"
        )
        for table, suite in suites.items()
    )
    return reduce(DataFrame.unionByName, reports).drop("check_name")
