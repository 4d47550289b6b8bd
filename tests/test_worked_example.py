"""Tests against hand-calculated results for eleven invoice lines and a few predictions."""

import math
from datetime import date

import pytest

from tests.support import assert_rows_equal, at, make_df, write_tables
from tillwise.cli import entry_points
from tillwise.operators import cohorts, evaluation, ingest, rfm, sales

LINES = [
    (1, "1001", "A1", "Mug", 2, "2011-01-10 09:00:00", 5.0, 1, "UK"),
    (2, "1001", "B2", "Lamp", 1, "2011-01-10 09:00:00", 20.0, 1, "UK"),
    (3, "1001", "B2", "Lamp", 1, "2011-01-10 09:00:00", 20.0, 1, "UK"),
    (4, "1002", "A1", "Mug large", 4, "2011-01-31 23:59:00", 5.0, 2, "France"),
    (5, "C1003", "A1", "Mug", -1, "2011-02-05 10:00:00", 5.0, 1, "UK"),
    (6, "1004", "A1", "Mug", 9, "2011-02-06 10:00:00", 5.0, None, "UK"),
    (7, "C1005", "B2", "Lamp", -1, "2011-02-20 12:00:00", 20.0, 3, "Spain"),
    (8, "1006", None, None, 3, "2011-08-31 23:00:00", 2.0, 2, "Belgium"),
    (9, "1007", "B2", "Lamp", 2, "2011-09-01 00:00:00", 20.0, 1, "UK"),
    (10, "C1008", "A1", "Mug", -1, "2011-09-10 08:00:00", 5.0, 2, "France"),
    (11, "1009", "C3", "Gift", 1, "2011-09-30 12:00:00", 0.0, 4, "UK"),
]

# Score and outcome of four predictions made in August and four made in September.
PREDICTIONS = [
    (0.9, 1),
    (0.7, 1),
    (0.7, 0),
    (0.6, 0),
    (0.5, 1),
    (0.4, 0),
    (0.1, 0),
    (0.8, None),
]

# The churn probability is 0.75 for spend below 50, and 0.25 otherwise.
TREE = [
    ("monetary_value", 50.0, 1, 2, None, 2),
    (None, None, None, None, math.log(3), 1),
    (None, None, None, None, -math.log(3), 1),
]

JANUARY, FEBRUARY, AUGUST, SEPTEMBER, OCTOBER = (
    date(2011, month, 1) for month in (1, 2, 8, 9, 10)
)

# Customer 4 is in neither the dimension nor a segment. Customers 1 and 2 form segment 0, and customer 3 segment 1.
EXPECTED_RESULTS = {
    "revenue_reconciliation": [
        ("2011-01", 70.0, 0.0, 0.0, 70.0),
        ("2011-02", 0.0, -25.0, 0.0, -25.0),
        ("2011-08", 6.0, 0.0, 6.0, 0.0),
        ("2011-09", 40.0, -5.0, 0.0, 35.0),
    ],
    "cohort_revenue": [
        (JANUARY, 0, 2, 70.0, 35.0),
        (JANUARY, 1, 2, -5.0, 32.5),
        (JANUARY, 8, 2, 35.0, 50.0),
        (FEBRUARY, 0, 1, -20.0, -20.0),
    ],
    "rfm_monthly_snapshots": [
        (FEBRUARY, 1, 21, 1, 50.0),
        (FEBRUARY, 2, 0, 1, 20.0),
        (SEPTEMBER, 1, 233, 1, 50.0),
        (SEPTEMBER, 2, 0, 2, 26.0),
        (OCTOBER, 1, 30, 2, 90.0),
        (OCTOBER, 2, 30, 2, 26.0),
        (OCTOBER, 4, 0, 1, 0.0),
    ],
    "retention_by_segment": [
        *(
            (0, period, 2, active, active / 2)
            for period, active in enumerate([2, 1, 0, 0, 0, 0, 0, 1, 2])
        ),
        *(
            (1, period, 1, active, active / 1)
            for period, active in enumerate([1, 0, 0, 0, 0, 0, 0, 0])
        ),
    ],
    "persona_migration": [
        ("At Risk / Lost", "New / Promising", 1, 1.0),
        ("New / Promising", "New / Promising", 1, 1.0),
        ("Not Yet Buying", "New / Promising", 1, 1.0),
    ],
    "churn_rate_by_cutoff": [(AUGUST, 2, 0, 0.0), (SEPTEMBER, 2, 1, 0.5)],
    "segment_value_rollup": [
        ("bin", "Regulars", "2-3 Purchases", 2, 116.0),
        ("persona", "Regulars", "All", 2, 116.0),
        ("total", "All Customers", "All", 2, 116.0),
    ],
    "expect_references": [
        ("customer_id", 10, 1, 10.0, False, 1),
        ("stock_code", 10, 0, 0.0, True, 0),
    ],
    "confusion_matrix": [
        ("v", 0, 0, 2),
        ("v", 0, 1, 2),
        ("v", 1, 0, 1),
        ("v", 1, 1, 2),
    ],
    "classification_report": [
        ("v", "0", 2 / 3, 1 / 2, 4 / 7, 4),
        ("v", "1", 1 / 2, 2 / 3, 4 / 7, 3),
        ("v", "accuracy", 4 / 7, 4 / 7, 4 / 7, 7),
        ("v", "macro_avg", 7 / 12, 7 / 12, 4 / 7, 7),
        ("v", "weighted_avg", 25 / 42, 4 / 7, 4 / 7, 7),
    ],
    "risk_tier_outcomes": [
        ("v", "High", 2, 0.85, 1, 1.0),
        ("v", "Medium", 4, 0.625, 4, 0.5),
        ("v", "Low", 2, 0.25, 2, 0.0),
    ],
    "retention_campaign_list": [(2, 0, 1, 0.75, "High", "discount")],
    "value_at_risk_by_segment": [
        (0, "High", 1, 0.75, 26.0, 19.5),
        (0, "Low", 1, 0.25, 90.0, 22.5),
        (None, "High", 1, 0.75, 0.0, 0.0),
    ],
    "proportion_drift": [
        (
            "v",
            "actual",
            1 / 2,
            1 / 3,
            -math.sqrt(7) / 6,
            math.erfc(math.sqrt(7 / 72)),
            False,
        ),
        (
            "v",
            "predicted",
            1.0,
            1 / 4,
            -math.sqrt(4.8),
            math.erfc(math.sqrt(2.4)),
            True,
        ),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    tables = {
        "fact_sales": [
            (invoice_no, stock_code, customer_id, quantity, at(timestamp), price)
            for _, invoice_no, stock_code, _, quantity, timestamp, price, customer_id, _ in LINES
            if customer_id
        ],
        "dim_customers": [(1, "UK"), (2, "France"), (3, "Spain")],
        "dim_products": [("A1", "Mug"), ("B2", "Lamp"), ("C3", "Gift")],
        "customer_segments": [(1, 0), (2, 0), (3, 1)],
        "persona_texts": [
            (0, "[Regulars]: keep buying"),
            (1, "[Returners]: send things back"),
        ],
        "prediction_log": [
            (i, "v", at(f"2011-0{8 + i // 4}-01"), *row)
            for i, row in enumerate(PREDICTIONS)
        ],
        "churn_trees": [(0, TREE)],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.fixture(scope="module")
def facts(spark):
    return ingest.clean_lines(
        make_df(spark, [(*line, date(2011, 10, 1)) for line in LINES], "invoice_feed")
    )


@pytest.fixture(scope="module")
def dimensions(facts):
    return [
        ingest.unseen_members(facts, dim, ingest.FEED_ORDER, None)
        for dim in (ingest.CUSTOMERS, ingest.PRODUCTS)
    ]


def test_dimensions_keep_first_country_and_description(dimensions):
    customers_df, products_df = dimensions
    assert_rows_equal(customers_df, [(1, "UK"), (2, "France"), (3, "Spain"), (4, "UK")])
    assert_rows_equal(products_df, [("A1", "Mug"), ("B2", "Lamp"), ("C3", "Gift")])


def test_recency_counts_whole_days_and_ignores_returns(facts):
    expected = [(1, 29, 2, 90.0), (2, 29, 2, 26.0), (4, 0, 1, 0.0)]
    assert_rows_equal(rfm.customer_rfm(facts).drop("last_purchase_date"), expected)


def test_churn_label_counts_purchase_at_cutoff_and_ignores_later_return(facts):
    assert_rows_equal(rfm.churn_set(facts), [(1, 233, 1, 50.0, 0), (2, 0, 2, 26.0, 1)])


def test_returns_count_as_cohort_activity(facts):
    retention_df = cohorts.retention(cohorts.cohort_counts(facts))
    january_rows = [(1, 0, 2, 1.0), (1, 1, 1, 0.5), (1, 7, 1, 0.5), (1, 8, 2, 1.0)]
    assert_rows_equal(
        retention_df.selectExpr(
            "month(cohort_month)", "period_index", "active_customers", "retention"
        ),
        [*january_rows, (2, 0, 1, 1.0), (9, 0, 1, 1.0)],
    )


def test_revenue_is_net_of_returns_and_excludes_lines_without_product(
    facts, dimensions
):
    monthly_df = sales.monthly_revenue(sales.sales_summary(facts, *dimensions))
    expected_waterfall = [
        ("2011-01", 70.0, 70.0),
        ("2011-02", -25.0, -95.0),
        ("2011-09", 35.0, 60.0),
    ]
    assert_rows_equal(
        sales.revenue_waterfall(monthly_df).drop("change_kind"), expected_waterfall
    )
    assert_rows_equal(
        sales.headline_kpis(rfm.customer_rfm(facts), monthly_df),
        [(3, 80.0, 58 / 3, 5 / 3)],
    )


def test_tied_scores_get_half_credit_in_auc(spark):
    rows = [
        (1, 1, 0.9),
        (2, 1, 0.7),
        (3, 0, 0.7),
        (4, 1, 0.5),
        (5, 0, 0.4),
        (6, 0, 0.1),
    ]
    predictions_df = make_df(spark, rows, "id int, y_true int, y_prob double")
    assert_rows_equal(
        evaluation.classification_metrics(predictions_df),
        [(6, 7.5 / 9, 2 / 3, 2 / 3, 2 / 3)],
    )
    gains_df = evaluation.cumulative_gains(predictions_df, "id").select(
        "id", "cumulative_positives"
    )
    assert_rows_equal(gains_df, enumerate([1, 2, 2, 3, 3, 3], start=1))


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_reports_match_expected_results(spark, worked_dir, name):
    assert_rows_equal(entry_points()[name](spark, worked_dir), EXPECTED_RESULTS[name])
