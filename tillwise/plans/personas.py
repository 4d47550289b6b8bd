"""Profile the stored segments and assign personas to segments or individual customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.functions.measures import round_money
from tillwise.functions.rules import frequency_bin
from tillwise.jobs.personas import publish_personas
from tillwise.operators import personas
from tillwise.operators.quantiles import approx_quantiles
from tillwise.operators.rfm import DEFAULT_CUTOFF, FEATURES, customer_rfm
from tillwise.sources.language_model import (
    Transport,
    query_language_model,
    get_configured_transport,
)
from tillwise.sources.store import Store
from tillwise.sources.tables import read_optional_table, read_table, read_tables


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, persona name and mean recency, frequency and spend of each stored segment."""
    return personas.segment_profiles(
        _read_segment_members(spark, data_dir),
        read_table(spark, data_dir, "persona_texts"),
    )


def approx_segment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th to 95th percentiles of recency, frequency and spend within each stored segment."""
    members = _read_segment_members(spark, data_dir).withColumn(
        "monetary_value", round_money("monetary_value")
    )
    return approx_quantiles(members, FEATURES, by=["cluster_id"])


def segment_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up customer count and spend by persona and frequency bin, with subtotals and a grand total for a treemap."""
    return personas.segment_value_rollup(
        _read_segment_members(spark, data_dir),
        read_table(spark, data_dir, "persona_texts"),
    )


def attach_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each segmented customer to their segment's persona name and description."""
    return personas.attach_personas(
        *read_tables(spark, data_dir, "customer_segments", "persona_texts")
    )


def customer_rule_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer a rule-based persona, frequency bin and recommendation, without using a model."""
    rfm_personas = personas.with_rule_persona(
        customer_rfm(read_table(spark, data_dir, "fact_sales"))
    )
    bin_col = frequency_bin(col("frequency")).alias("frequency_bin")
    return rfm_personas.select(
        "customer_id", *FEATURES, "persona_name", bin_col, "recommendation"
    )


def persona_migration(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Count transitions between rule-based personas from the cutoff to the latest purchase date."""
    return personas.persona_migration(read_table(spark, data_dir, "fact_sales"), cutoff)


def persona_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the LLM request for each stored segment without sending it."""
    return personas.persona_prompts(
        personas.rounded_means(_read_segment_members(spark, data_dir))
    )


def profile_personas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each stored segment's RFM means and persona, using the saved LLM response or a rule-based fallback."""
    segment_means = personas.rounded_means(_read_segment_members(spark, data_dir))
    with Store(spark, out_dir).change() as txn:
        return publish_personas(
            txn, segment_means, read_optional_table(spark, data_dir, "persona_replies")
        )


def generate_persona_texts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Generate a persona for each stored segment with a hosted LLM and publish the results.

    Only the segment ID and its three RFM means are sent. A segment falls back to its rule-based persona if its request
    fails. All segments fall back if neither ``transport`` nor ``spark.tillwise.languageModel.endpoint`` is set.
    """
    responses = query_language_model(
        persona_prompts(spark, data_dir), transport or get_configured_transport(spark)
    )
    with Store(spark, out_dir).change() as txn:
        saved_responses = txn.replace("persona_replies", responses)
        return publish_personas(
            txn, saved_responses.select("cluster_id", *FEATURES), saved_responses
        )


def _read_segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RFM features and ``cluster_id`` of each buyer assigned to a stored segment."""
    facts, segments = read_tables(spark, data_dir, "fact_sales", "customer_segments")
    return customer_rfm(facts).join(segments, "customer_id")
