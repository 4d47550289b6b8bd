"""Monitor customer behaviour for feature drift."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.functions.dates import midnight
from tillwise.functions.measures import round_money
from tillwise.jobs.exports import export_csv
from tillwise.operators.drift import DEFAULT_POLICY, DriftPolicy, drift_report
from tillwise.operators.rfm import DEFAULT_CUTOFF, dated_purchases, rfm_base
from tillwise.sources.store import Change

log = logging.getLogger(__name__)

DRIFT_REPORT = "drift_report"
MONITORED_FEATURES = ("frequency", "monetary_value")


def rfm_by_period(facts_df: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Compute each buyer's RFM base per period: before the cutoff, and on or after it (flagged ``is_current``)."""
    purchases_df = dated_purchases(facts_df).withColumn(
        "is_current", col("invoice_date") >= midnight(cutoff)
    )
    return rfm_base(purchases_df, by=["is_current"]).withColumn(
        "monetary_value", round_money("monetary_value")
    )


def monitor_drift(
    change: Change,
    facts_df: DataFrame,
    cutoff: str = DEFAULT_CUTOFF,
    features: Sequence[str] = MONITORED_FEATURES,
    policy: DriftPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare behaviour since the cutoff with the earlier baseline, and overwrite the report table and CSV export."""
    report_df = change.replace(
        DRIFT_REPORT,
        drift_report(rfm_by_period(facts_df, cutoff), features, policy=policy),
    )
    if report_df.isEmpty():
        log.warning(
            "No feature has values on both sides of %s, so none was tested for drift.",
            cutoff,
        )
    export_csv(change.store, {DRIFT_REPORT: report_df})
    return report_df
