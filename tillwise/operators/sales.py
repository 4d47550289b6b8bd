"""Sales mart and the revenue aggregations built on it.

A sale is a fact line that matches both the customer and product dimensions; returns are included as negative amounts.
Dimensions grow with the business, so no join here uses a broadcast hint: Spark broadcasts a dimension that is under
its size threshold, and otherwise shuffles and splits skewed partitions. Metrics that do not need line-level detail
pre-aggregate to one row per customer and month before joining the customer dimension.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tillwise.functions.dates import month_label, month_start
from tillwise.functions.measures import is_purchase, line_amount, total
from tillwise.operators.quantiles import merge_shard

# Distinct-count sketches keep 2^14 hashes: exact up to that many values, with a standard error of 0.8% beyond.
SKETCH_SIZE_LOG2 = 14


def sales_summary(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each sale enriched with the customer's country, the product description and the line amount."""
    return (
        facts.drop("country", "description")
        .join(customers, "customer_id")
        .join(products, "stock_code")
        .select(
            "invoice_no",
            "invoice_date",
            "customer_id",
            "country",
            "stock_code",
            "description",
            "quantity",
            "unit_price",
            line_amount().alias("total_amount"),
        )
    )


def filter_facts_by_dimensions(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the fact rows that have a matching key in ``customers``, ``products`` or both."""
    by_product_only = facts.join(products, "stock_code", "left_semi").join(
        customers, "customer_id", "left_anti"
    )
    return facts.join(customers, "customer_id", "left_semi").unionByName(
        by_product_only
    )


def monthly_ledger(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate all fact lines to one row per customer and ``month`` (null for undated lines).

    ``purchase_amount`` and ``return_amount`` split the lines by sign. ``revenue`` and ``unmatched_amount`` split
    them into sales, counted in ``sale_lines``, and lines whose key is missing from either dimension.
    """
    product_lookup = products.select("stock_code", lit(True).alias("is_listed"))
    customer_lookup = customers.select(
        "customer_id", "country", lit(True).alias("is_known")
    )
    amount = line_amount()
    has_product = col("is_listed").isNotNull()
    has_customer = col("is_known").isNotNull()
    return (
        facts.join(product_lookup, "stock_code", "left")
        .groupBy("customer_id", month_start("invoice_date").alias("month"))
        .agg(
            total(when(is_purchase(), amount)).alias("purchase_amount"),
            total(when(col("quantity") < 0, amount)).alias("return_amount"),
            count_if(has_product).alias("listed_lines"),
            total(when(has_product, amount)).alias("listed"),
            total(when(~has_product, amount)).alias("unlisted"),
        )
        .join(customer_lookup, "customer_id", "left")
        .select(
            "customer_id",
            "month",
            "country",
            "purchase_amount",
            "return_amount",
            when(has_customer, col("listed_lines")).otherwise(0).alias("sale_lines"),
            when(has_customer, col("listed")).otherwise(0.0).alias("revenue"),
            (col("unlisted") + when(has_customer, 0.0).otherwise(col("listed"))).alias(
                "unmatched_amount"
            ),
        )
    )


def country_revenue(ledger: DataFrame) -> DataFrame:
    """Aggregate sale line count, customer count and net revenue by month and country."""
    return (
        ledger.where(col("month").isNotNull() & (col("sale_lines") > 0))
        .groupBy(col("month").alias("invoice_month"), "country")
        .agg(
            F.sum("sale_lines").alias("line_count"),
            count("*").alias("customers"),
            total("revenue").alias("revenue"),
        )
    )


def revenue_reconciliation(ledger: DataFrame) -> DataFrame:
    """Reconcile RFM spend with net revenue for each month: purchases + returns - unmatched = net."""
    return (
        ledger.groupBy(col("month").alias("invoice_month"))
        .agg(
            *(
                total(name).alias(name)
                for name in ("purchase_amount", "return_amount", "unmatched_amount")
            ),
            total("revenue").alias("net_revenue"),
        )
        .withColumn(
            "invoice_month", coalesce(month_label("invoice_month"), lit("undated"))
        )
    )


def monthly_sales(ledger: DataFrame) -> DataFrame:
    """Convert a ledger to a sales mart with one row per customer and month."""
    sales = ledger.where(col("sale_lines") > 0)
    return sales.select(
        "customer_id",
        col("month").alias("invoice_date"),
        col("revenue").alias("total_amount"),
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Sum net revenue by ``invoice_month`` (yyyy-MM); undated sales are grouped under a null month."""
    return (
        sales.groupBy(month_start("invoice_date").alias("invoice_month"))
        .agg(total("total_amount").alias("revenue"))
        .withColumn("invoice_month", month_label("invoice_month"))
    )


def revenue_waterfall(monthly: DataFrame) -> DataFrame:
    """Add each non-null month's revenue change from the previous month with sales, or from 0 for the first month."""
    previous_revenue = lag("revenue").over(Window.orderBy("invoice_month"))
    return monthly.dropna(subset="invoice_month").withColumns(
        {
            "revenue_change": col("revenue") - coalesce(previous_revenue, lit(0.0)),
            "change_kind": when(previous_revenue.isNull(), "absolute").otherwise(
                "relative"
            ),
        }
    )


def headline_kpis(customers: DataFrame, monthly: DataFrame) -> DataFrame:
    """Return one row with the customer count, total net revenue, and average recency and frequency."""
    revenue = monthly.agg(total("revenue")).scalar()
    return customers.agg(
        count("customer_id").alias("total_customers"),
        avg("recency").alias("avg_recency"),
        avg("frequency").alias("avg_frequency"),
    ).select(
        "total_customers",
        revenue.alias("total_revenue"),
        "avg_recency",
        "avg_frequency",
    )


def approx_monthly_kpis(facts: DataFrame) -> DataFrame:
    """Count purchase lines and estimate distinct customers, invoices and products, per month and for 'all' months.

    Only fixed-size sketches are shuffled, and the overall row merges the monthly ones, so the facts are read once.
    """
    distinct_columns = {
        "customers": "customer_id",
        "invoices": "invoice_no",
        "products": "stock_code",
    }
    # Hash the values first: theta sketches ignore empty strings, which are valid values here.
    sketches = [
        theta_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), SKETCH_SIZE_LOG2
        ).alias(name)
        for name, column in distinct_columns.items()
    ]
    merge_aggs = [
        coalesce(F.sum("line_count"), lit(0)).alias("line_count"),
        *(
            theta_union_agg(name, SKETCH_SIZE_LOG2).alias(name)
            for name in distinct_columns
        ),
    ]
    monthly = (
        facts.where(is_purchase() & col("invoice_date").isNotNull())
        .groupBy(month_start("invoice_date").alias("month"), merge_shard())
        .agg(count("*").alias("line_count"), *sketches)
        .groupBy(month_label("month").alias("invoice_month"))
        .agg(*merge_aggs)
    )
    return monthly.unionByName(
        monthly.agg(lit("all").alias("invoice_month"), *merge_aggs)
    ).withColumns({name: theta_sketch_estimate(name) for name in distinct_columns})
