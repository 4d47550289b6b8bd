"""Parsing and validation of JSON churn scoring requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    struct,
    when,
)

from tillwise.functions.text import (
    parse_finite_number,
    extract_json_string,
    parse_strict_json_object,
)
from tillwise.operators.rfm import FEATURES

# Read the ID as a variant to distinguish "7" from 7. Read features as strings to accept quoted and unquoted numbers.
_REQUEST_FIELDS = ", ".join(
    ["customer_id variant", *(f"{feature} string" for feature in FEATURES)]
)


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Parse and deduplicate requests, returning typed fields or the first applicable ``reject_reason`` for each.

    The reason is 'body' if the body is not a single strict JSON object, otherwise the name of the first missing or
    mistyped field. There are no range checks. Only rejected requests keep their body, to avoid shuffling large
    payloads during deduplication. Supports batch and streaming DataFrames.
    """
    # Generators prevent the optimizer from inlining the parsing into every downstream projection and filter.
    document = explode(
        array(parse_strict_json_object(col("request_body"), _REQUEST_FIELDS))
    )
    fields = {"customer_id": extract_json_string(col("document.customer_id"))}
    fields |= {
        feature: parse_finite_number(col("document")[feature]) for feature in FEATURES
    }
    reject_reason = coalesce(
        when(col("document").isNull(), "body"),
        *(when(col(name).isNull(), name) for name in fields),
    )
    is_valid = col("reject_reason").isNull()
    parsed_df = (
        requests_df.withColumn("document", document)
        .select(
            "*",
            inline(
                array(struct(*(value.alias(name) for name, value in fields.items())))
            ),
        )
        .withColumn("reject_reason", reject_reason)
        .select(
            "request_id",
            "received_at",
            *(when(is_valid, col(name)).alias(name) for name in fields),
            "reject_reason",
            when(~is_valid, col("request_body")).alias("request_body"),
        )
    )
    # Duplicate requests are identical, so streaming keeps only IDs in state and batch uses distinct() to avoid a sort.
    return (
        parsed_df.dropDuplicates(["request_id"])
        if requests_df.isStreaming
        else parsed_df.distinct()
    )


def filter_valid_requests(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(col("reject_reason").isNull()).select(
        "request_id", "customer_id", *FEATURES
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the requests to quarantine, with their body and reject reason."""
    rejected_df = parsed_df.where(col("reject_reason").isNotNull())
    return rejected_df.select(
        "request_id", "received_at", "request_body", "reject_reason"
    )


def daily_traffic(parsed_df: DataFrame) -> DataFrame:
    """Return daily request counts, reject counts and feature means. Supports batch and streaming DataFrames."""
    return parsed_df.groupBy(col("received_at").cast("date").alias("request_day")).agg(
        count("*").alias("requests"),
        count("reject_reason").alias("rejected"),
        *(avg(feature).alias(f"mean_{feature}") for feature in FEATURES),
    )
