import pytest
from pyspark.sql.functions import col

from tillwise.operators.history import MAX_LISTED_BUCKETS, bucket_by_key, lookup_history

CUSTOMERS, ROWS_EACH = 50_000, 10
KEY = ["customer_id"]


@pytest.fixture(scope="module")
def filed(spark, tmp_path_factory):
    """Return a bucketed history table, using row groups of a few hundred rows to simulate a large table's layout."""
    path = str(tmp_path_factory.mktemp("history") / "filed")
    history_df = spark.range(CUSTOMERS * ROWS_EACH).select(
        (col("id") % CUSTOMERS).alias("customer_id"), "id"
    )
    bucket_by_key(history_df, KEY).write.option("parquet.block.size", 8192).parquet(
        path
    )
    return spark.read.parquet(path)


def make_customer_ids_df(spark, count):
    return spark.range(count).select(col("id").cast("int").alias("customer_id"))


@pytest.mark.parametrize("count", [0, 3, 40, 2 * MAX_LISTED_BUCKETS])
def test_lookup_returns_all_rows_for_requested_keys(spark, filed, count):
    rows = lookup_history(make_customer_ids_df(spark, count), filed, KEY).collect()
    assert sorted(rows) == [
        (key, key + i * CUSTOMERS) for key in range(count) for i in range(ROWS_EACH)
    ]


@pytest.mark.parametrize("count", [3, 40])
def test_lookup_of_few_keys_scans_small_fraction_of_table(
    spark, configure, filed, count
):
    configure({"spark.sql.adaptive.enabled": "false"})
    result_df = lookup_history(make_customer_ids_df(spark, count), filed, KEY)
    result_df.collect()
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        count * ROWS_EACH
        <= scan.metrics().apply("numOutputRows").value()
        < CUSTOMERS * ROWS_EACH / 10
    )
