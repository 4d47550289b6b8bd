"""Business rules for personas, purchase-frequency bins, risk tiers and the rule-based churn fallback."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, when

CHAMPIONS = "Champions"
AT_RISK = "At Risk / Lost"
PROMISING = "New / Promising"
LOYAL = "Loyal Customers"

RECOMMENDATIONS = {
    CHAMPIONS: "Give them a named contact and first pick of new ranges.",
    AT_RISK: "Ask why they stopped ordering and follow up with a comeback offer.",
    PROMISING: "Suggest goods that go with their first orders while interest is fresh.",
    LOYAL: "Keep the habit going with reorder reminders and small thank-yous.",
}

CAMPAIGNS = {"High": "discount", "Medium": "newsletter", "Low": "loyalty"}


def rule_persona(
    recency: Column,
    frequency: Column,
    recent_days: int = 50,
    lapsed_days: int = 150,
    frequency_threshold: int = 4,
) -> Column:
    """Assign a persona from recency (days) and frequency (invoice count), for a customer or a segment's averages."""
    return (
        when(
            recency < recent_days,
            when(frequency > frequency_threshold, CHAMPIONS).otherwise(PROMISING),
        )
        .when(recency > lapsed_days, AT_RISK)
        .otherwise(LOYAL)
    )


def recommendation(persona: Column) -> Column:
    return _map_lookup(RECOMMENDATIONS, persona)


def frequency_bin(frequency: Column) -> Column:
    return (
        when(frequency == 1, "1 Purchase")
        .when(frequency <= 3, "2-3 Purchases")
        .otherwise("4+ Purchases")
    )


def rule_churn_probability(recency: Column, inactive_days: int = 60) -> Column:
    """Return the rule-based churn probability used as a fallback when no model is available."""
    return when(recency > inactive_days, 0.85).otherwise(0.15)


def predicted_class(probability: Column) -> Column:
    return (probability > 0.5).cast("int")


def risk_level(
    probability: Column, high_threshold: float = 0.7, medium_threshold: float = 0.4
) -> Column:
    return (
        when(probability > high_threshold, "High")
        .when(probability > medium_threshold, "Medium")
        .otherwise("Low")
    )


def campaign(risk: Column) -> Column:
    """Return the marketing campaign for a risk level."""
    return _map_lookup(CAMPAIGNS, risk)


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return create_map(*map(lit, chain.from_iterable(mapping.items())))[key]
