"""Customer segment profiles, persona names and recommended marketing actions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from tillwise.functions import rules, text
from tillwise.functions.dates import midnight, full_days_between
from tillwise.functions.measures import total
from tillwise.operators.rfm import DEFAULT_CUTOFF, FEATURES, dated_purchases
from tillwise.sources.scratch import materialize

NOT_YET_BUYING = "Not Yet Buying"

# Formatted with the cluster ID and the mean recency, frequency and monetary value.
PROMPT_TEMPLATE = (
    "A retailer has grouped its customers by how they buy. The typical member of segment %s last ordered %s days "
    "ago, has placed %s orders and has spent %s in all.\n"
    "Answer in Spanish with a short persona name for this segment, one sentence that describes its behaviour and "
    "one sentence that recommends a marketing action.\n"
    "Reply with a single line of plain text in the form '[Name]: text'."
)


def segment_means(df: DataFrame, by: Sequence[str] = ("cluster_id",)) -> DataFrame:
    """Return the customer count and unscaled feature means for each segment."""
    return df.groupBy(*by).agg(
        count("*").alias("customers"), *(avg(name).alias(name) for name in FEATURES)
    )


def rounded_means(df: DataFrame) -> DataFrame:
    """Return segment means rounded half-even to two decimal places, for use in personas and prompts."""
    # Round to 9 places first so floating-point error from summation order cannot flip a rounding tie.
    rounded_cols = (bround(F.round(name, 9), 2).alias(name) for name in FEATURES)
    return segment_means(df).select("cluster_id", *rounded_cols)


def parse_personas(personas_df: DataFrame) -> DataFrame:
    """Split each cluster's ``persona`` text into a name and a description."""
    return personas_df.select(
        "cluster_id",
        text.persona_name(col("persona"), col("cluster_id")).alias("persona_name"),
        text.persona_description(col("persona")).alias("persona_description"),
    )


def attach_personas(df: DataFrame, personas_df: DataFrame) -> DataFrame:
    """Left join the persona name and description on ``cluster_id``; both are null for unmatched clusters."""
    joined_df = df.join(parse_personas(personas_df), "cluster_id", "left")
    return joined_df.select(*df.columns, "persona_name", "persona_description")


def segment_profiles(df: DataFrame, personas_df: DataFrame) -> DataFrame:
    return attach_personas(segment_means(df), personas_df).select(
        "cluster_id", "persona_name", "customers", *FEATURES
    )


def segment_value_rollup(df: DataFrame, personas_df: DataFrame) -> DataFrame:
    """Roll up customer counts and spend by persona and frequency bin, with persona subtotals and a grand total."""
    agg_exprs = [
        coalesce(F.sum("members"), lit(0)).alias("customers"),
        total("spend").alias("monetary_value"),
    ]
    bins_df = materialize(
        df.groupBy(
            "cluster_id", rules.frequency_bin(col("frequency")).alias("frequency_bin")
        )
        .agg(count("*").alias("members"), F.sum("monetary_value").alias("spend"))
        .join(parse_personas(personas_df), "cluster_id")
    )
    # Aggregate the grand total separately because a rollup omits it for empty input.
    sets = bins_df.groupingSets(
        [["persona_name", "frequency_bin"], ["persona_name"]],
        "persona_name",
        "frequency_bin",
    )
    name_col = col("persona_name")
    bin_col = col("frequency_bin")
    return (
        sets.agg(*agg_exprs)
        .unionByName(bins_df.agg(*agg_exprs), allowMissingColumns=True)
        .select(
            when(name_col.isNull(), "total")
            .when(bin_col.isNull(), "persona")
            .otherwise("bin")
            .alias("row_kind"),
            coalesce(name_col, lit("All Customers")).alias("persona_name"),
            coalesce(bin_col, lit("All")).alias("frequency_bin"),
            "customers",
            "monetary_value",
        )
    )


def with_rule_persona(rfm_df: DataFrame) -> DataFrame:
    """Add the rule-based ``persona_name`` and ``recommendation`` to customer rows or segment means."""
    labelled_df = rfm_df.withColumn(
        "persona_name", rules.rule_persona(col("recency"), col("frequency"))
    )
    return labelled_df.withColumn(
        "recommendation", rules.recommendation(col("persona_name"))
    )


def persona_prompts(means_df: DataFrame) -> DataFrame:
    """Add an LLM ``prompt`` and its ``request_json`` payload to each segment's means."""
    formatted_means = [
        when(isnull(name), "unknown").otherwise(format_string("%.2f", name))
        for name in FEATURES
    ]
    parts = array(struct(col("prompt").alias("text"))).alias("parts")
    prompts_df = means_df.withColumn(
        "prompt", format_string(PROMPT_TEMPLATE, "cluster_id", *formatted_means)
    )
    return prompts_df.withColumn(
        "request_json", to_json(struct(array(struct(parts)).alias("contents")))
    )


def resolve_personas(
    means_df: DataFrame, replies_df: DataFrame | None = None
) -> DataFrame:
    """Extract each segment's ``persona`` from ``reply_body``, using the rule-based one if there is no usable reply."""
    if replies_df is None:
        enriched_df = means_df.withColumn("reply_text", lit(None).cast("string"))
    else:
        parsed_df = replies_df.select(
            "cluster_id", text.reply_text(col("reply_body")).alias("reply_text")
        )
        enriched_df = means_df.join(parsed_df, "cluster_id", "left")
    fallback = format_string("[%s]: %s", "persona_name", "recommendation")
    return with_rule_persona(enriched_df).select(
        "cluster_id",
        *FEATURES,
        col("persona_name").alias("rule_name"),
        "reply_text",
        coalesce("reply_text", fallback).alias("persona"),
    )


def persona_migration(facts_df: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Count customer transitions between rule-based personas from the cutoff to the latest purchase date."""
    invoice_ts = col("invoice_date")
    cutoff_ts = midnight(cutoff)

    def classify(last_purchase_col: str, as_of: Column, frequency_col: str) -> Column:
        return rules.rule_persona(
            full_days_between(col(last_purchase_col), as_of), col(frequency_col)
        )

    past = when(isnull("last_then"), NOT_YET_BUYING).otherwise(
        classify("last_then", cutoff_ts, "invoices_then")
    )
    customers_df = materialize(
        dated_purchases(facts_df)
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.max(when(invoice_ts < cutoff_ts, invoice_ts)).alias("last_then"),
            F.max(invoice_ts).alias("last_now"),
        )
        .groupBy("customer_id")
        .agg(
            count_if(isnotnull("invoice_no") & isnotnull("last_then")).alias(
                "invoices_then"
            ),
            count("invoice_no").alias("invoices_now"),
            F.max("last_then").alias("last_then"),
            F.max("last_now").alias("last_now"),
        )
    )
    return (
        customers_df.withColumn("now", customers_df.agg(F.max("last_now")).scalar())
        .groupBy(
            past.alias("past_persona"),
            classify("last_now", col("now"), "invoices_now").alias("present_persona"),
        )
        .agg(count("*").alias("customers"))
        .withColumn(
            "share",
            col("customers")
            / F.sum("customers").over(Window.partitionBy("past_persona")),
        )
    )
