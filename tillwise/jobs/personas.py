"""Publish a persona for each customer segment."""

from pyspark.sql import DataFrame

from tillwise.jobs.exports import export_personas
from tillwise.operators.personas import resolve_personas
from tillwise.sources.store import Change

CLUSTER_PROFILES = "cluster_profiles"


def publish_personas(
    change: Change, means_df: DataFrame, responses_df: DataFrame | None = None
) -> DataFrame:
    """Overwrite the cluster profiles and the persona export for BI tools.

    Segments without a valid response fall back to a rule-based persona.
    """
    profiles_df = change.replace(
        CLUSTER_PROFILES, resolve_personas(means_df, responses_df)
    )
    export_personas(change.store, profiles_df)
    return profiles_df
