"""Validate the RFM mart against its data contract before it is used for modelling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from tillwise.functions.measures import round_money
from tillwise.operators import expectations as expect
from tillwise.sources.store import Change

ACCEPTED_CUSTOMERS = "accepted_customers"
QUARANTINED_CUSTOMERS = "quarantined_customers"
QUALITY_REPORT = "quality_report"


def rfm_contract_report(rfm_df: DataFrame) -> DataFrame:
    """Check that each row has a unique, non-null ``customer_id``, at least one invoice and non-negative spend."""
    contract = [
        expect.not_null("customer_id"),
        expect.Unique("customer_id"),
        *_value_rules(),
    ]
    report_df = expect.check_expectations(
        rfm_df.withColumn("monetary_value", round_money("monetary_value")), contract
    )
    return expect.with_suite_success(report_df).drop("column_name")


def quarantine_invalid_customers(change: Change, rfm_df: DataFrame) -> DataFrame:
    """Quarantine customers that fail validation, recording the first failed check, and return the valid ones.

    ``monetary_value`` is rounded before validation, as in the contract check, and stays rounded in the output. Raises
    ``ContractViolation`` if the remaining rows still violate the contract.
    """
    rules = [
        expect.not_null("last_purchase_date"),
        expect.not_null("monetary_value"),
        *_value_rules(),
    ]
    rounded_df = rfm_df.withColumn("monetary_value", round_money("monetary_value"))
    checked_df = rounded_df.withColumn("failed_check", expect.first_failed_rule(rules))
    change.replace(QUARANTINED_CUSTOMERS, checked_df.where(isnotnull("failed_check")))
    accepted_df = change.replace(
        ACCEPTED_CUSTOMERS,
        checked_df.where(isnull("failed_check")).drop("failed_check"),
    )
    expect.raise_on_failure(
        change.replace(QUALITY_REPORT, rfm_contract_report(accepted_df))
    )
    return accepted_df


def _value_rules() -> list[expect.RowRule]:
    return [expect.between("frequency", low=1), expect.between("monetary_value", low=0)]
