"""Tests for data contracts and request validation. The malformed requests are synthetic."""

import pytest

from tests.support import assert_rows_equal, at, make_df, write_tables
from tillwise.jobs.quality import (
    ACCEPTED_CUSTOMERS,
    QUARANTINED_CUSTOMERS,
    rfm_contract_report,
    quarantine_invalid_customers,
)
from tillwise.operators import expectations as expect
from tillwise.operators.requests import parse_requests
from tillwise.operators.scaling import filter_unscalable
from tillwise.plans import marts, quality
from tillwise.sources.store import MissingTableError, Store

MART_SCHEMA = "customer_id bigint, frequency bigint, monetary_value double"


def test_reports_all_checks_after_first_failure(spark):
    report_df = rfm_contract_report(
        make_df(
            spark,
            [(1, 1, 0.0), (2, 0, 5.0), (2, 3, -0.01), (None, None, 1.0)],
            MART_SCHEMA,
        )
    )
    expected = [
        ("customer_id_not_null", 4, 1, 25.0, False, False),
        ("customer_id_unique", 4, 2, 200 / 3, False, False),
        ("frequency_at_least_1", 4, 1, 100 / 3, False, False),
        ("monetary_value_at_least_0", 4, 1, 25.0, False, False),
    ]
    assert_rows_equal(report_df, expected)
    with pytest.raises(
        expect.ContractViolation, match=r"customer_id_unique \(2 rows\)"
    ):
        expect.raise_on_failure(report_df)


@pytest.mark.parametrize(
    "rows", [[], [(1, 1, -1e-13), (2, 5, None)]], ids=["empty", "rounding dust"]
)
def test_valid_mart_passes_contract(spark, rows):
    report_df = rfm_contract_report(make_df(spark, rows, MART_SCHEMA))
    assert_rows_equal(
        report_df.select("unexpected_percent", "suite_success"), [(0.0, True)] * 4
    )
    expect.raise_on_failure(report_df)


def test_enforced_quality_gate_raises_on_violation(spark, awkward_dir):
    with pytest.raises(
        expect.ContractViolation,
        match="frequency_at_least_1.*monetary_value_at_least_0",
    ):
        quality.rfm_quality_gate(spark, awkward_dir, enforce=True)


def test_missing_fact_table_raises_with_table_name(spark, out_dir):
    with pytest.raises(MissingTableError, match="fact_sales was not found"):
        quality.rfm_quality_gate(spark, out_dir)


def test_invalid_customers_are_quarantined_with_failed_check(spark, awkward_dir, store):
    rfm_df = marts.customer_rfm(spark, awkward_dir)
    with store.change() as change:
        assert (
            quarantine_invalid_customers(change, rfm_df).count() == rfm_df.count() - 4
        )
    expected = [
        (5, "last_purchase_date_not_null"),
        (6, "frequency_at_least_1"),
        (7, "monetary_value_not_null"),
        (8, "monetary_value_at_least_0"),
    ]
    assert_rows_equal(
        store.read(QUARANTINED_CUSTOMERS).select("customer_id", "failed_check"),
        expected,
    )
    with pytest.raises(expect.ContractViolation, match="customer_id_unique"):
        quarantine_invalid_customers(store.change(), rfm_df.union(rfm_df))


def test_bounds_are_inclusive_and_optional(spark):
    expectations = [
        expect.between("id", low=1),
        expect.between("id", high=2),
        expect.between("id", 1, 3),
    ]
    report_df = expect.check_expectations(spark.range(5), expectations).select(
        "check_name", "unexpected_count"
    )
    assert_rows_equal(
        report_df,
        [("id_at_least_1", 1), ("id_at_most_2", 2), ("id_between_1_and_3", 2)],
    )
    with pytest.raises(ValueError, match="bound"):
        expect.between("id")


def test_request_must_be_single_strict_json_object_with_valid_fields(spark):
    prefix = '{"customer_id": "a", "recency": 1, "frequency": 2, "monetary_value": 3'
    reason_by_body = {
        f" \n{prefix}}}\t": None,
        f'{prefix}, "extra": {{"recency": null, "recency": []}}}}': None,
        f'{prefix}, "recency": "+.5E1"}}': None,
        f"{prefix}}}{{}}": "body",
        f"{prefix}}}, {{}}": "body",
        f"{prefix}}}]": "body",
        f"{prefix},}}": "body",
        f'{prefix}, "extra": NaN}}': "body",
        f'{prefix}, "extra": 01}}': "body",
        f'{prefix}, "extra": "raw\ttab"}}': "body",
        "null": "body",
        '"text"': "body",
        "{}": "customer_id",
        f'{prefix}, "customer_id": null}}': "customer_id",
        f'{prefix}, "customer_id": ["a"]}}': "customer_id",
        prefix.replace("recency", "Recency") + "}": "recency",
        f'{prefix}, "recency": 1e999}}': "recency",
        f'{prefix}, "recency": "Infinity", "frequency": null}}': "recency",
        f'{prefix}, "frequency": "2d"}}': "frequency",
        f'{prefix}, "frequency": "0x1p3"}}': "frequency",
        f'{prefix}, "monetary_value": ""}}': "monetary_value",
    }
    df = make_df(
        spark,
        [(i, at("2011-12-05"), body) for i, body in enumerate(reason_by_body)],
        "score_requests",
    )
    assert_rows_equal(
        parse_requests(df).select("request_id", "reject_reason"),
        enumerate(reason_by_body.values()),
    )


def test_duplicate_json_key_uses_last_value(spark):
    body = """{"customer_id": 1, "recency": "x",
               "customer_id": " ä", "recency": -4e-05, "frequency": "2", "monetary_value": 0}"""
    parsed_df = parse_requests(
        make_df(spark, [(1, at("2011-12-05"), body)], "score_requests")
    )
    assert parsed_df.first()[2:] == (" ä", -4e-05, 2.0, 0.0, None, None)


def test_quarantined_requests_preserve_request_body(spark, awkward_dir, out_dir):
    quality.validate_requests(spark, awkward_dir, out_dir)
    quarantined_df = Store(spark, out_dir).read("quarantined_requests")
    assert quarantined_df.count() == 10
    assert (
        '"12,5"'
        in quarantined_df.where("reject_reason = 'monetary_value'").first().request_body
    )


def test_quality_gate_and_quarantine_accept_zero_total_with_float_error(
    spark, tmp_path, out_dir
):
    fact_rows = [
        ("1", "A", 1, 1, at("2011-01-01"), price) for price in (0.3, -0.1, -0.2)
    ]
    data_dir = write_tables(tmp_path, {"fact_sales": fact_rows})
    quality.rfm_quality_gate(spark, data_dir, enforce=True)
    assert quality.quarantine_customers(spark, data_dir, out_dir).isEmpty()
    assert filter_unscalable(Store(spark, out_dir).read(ACCEPTED_CUSTOMERS)).isEmpty()
