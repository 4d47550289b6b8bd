"""A small retail dataset in which nearly every row is an edge case. All rows, including malformed ones, are synthetic."""

import json
from datetime import date
from itertools import cycle

from tests.support import at

EDGE_CASE_TEXTS = [
    "plain",
    "",
    " padded ",
    "NA",
    "null",
    'say "hi", twice',
    '"',
    "ends in \\",
    "two\nlines",
    "windows\r\nlines",
    "return\ronly",
    "\ttab",
    "#hash",
    "crème 木箱 🎁",
    "long " * 3000,
]

FACT_SALES = [
    ("1001", "A1", 1, 2, at("2011-01-10 09:00"), 5.0),
    ("1001", "B2", 1, 1, at("2011-01-10 09:00"), 20.0),
    ("1001", "B2", 1, 1, at("2011-01-10 09:00"), 20.0),
    ("1001", "B2", 1, 1, at("2011-03-13 02:30"), 0.004),
    ("1001", "A1", 2, 4, at("2011-01-31 23:59:59.999999"), 5.0),
    ("C1003", "A1", 1, -1, at("2011-02-05 10:00"), 5.0),
    ("C1005", "B2", 3, -1, at("2011-02-20 12:00"), 20.0),
    ("1006", None, 2, 3, at("2011-08-31 23:00"), 2.0),
    ("1007", "B2", 1, 2, at("2011-09-01 00:00"), 20.0),
    ("C1008", "A1", 2, -1, at("2011-09-10 08:00"), 5.0),
    ("1009", "a1", 4, 1, at("2011-11-30 12:00"), 0.0),
    ("1010", "A1 ", 5, 7, None, 1.5),
    (None, "A1", 6, 1, at("2011-06-15 10:00"), 3.0),
    ("1011", "A1", 7, 1, at("2011-05-01 10:00"), None),
    ("1012", "unlisted", 8, 1, at("2011-05-02 10:00"), -9.5),
    ("1013", "A1", 9, None, at("2011-05-03 10:00"), 1.0),
    ("1014", "A1", 9, 0, at("2011-12-24 10:00"), 1.0),
    ("", "", 10, 80_000, at("1999-12-31 23:59"), 2.5),
    ("1015", "B2", 10, 1, at("2011-10-11 12:00"), 20.0),
    ("1016", "B2", -99, 6, at("2011-07-03 12:00"), 20.0),
    ("1016", "B2", -99, 6, at("2011-10-03 12:00"), 20.0),
    *(
        (
            f"2{n}",
            f"T{n}",
            20 + n % 5,
            n + 1,
            at(f"2011-{4 + n % 7:02d}-07 08:00"),
            1.25,
        )
        for n in range(len(EDGE_CASE_TEXTS))
    ),
]

_RAW_DATES = [
    "12/5/2011 8:26",
    "01/02/2011 08:05",
    "2011-03-13 02:30:00",
    "2011-12-31 23:59:59.9999999",
    "2/29/2012 0:00",
    "2/29/2011 10:00",
    "13/1/2011 10:00",
    "1/1/2011 24:00",
    "2011-01-01 10:60:00",
    "2011-01-01",
    "2011-01-01T10:00:00",
    "0000-00-00 00:00:00",
    "1/1/11 10:00",
    " 1/1/2011 10:00",
    "1/1/2011 10:00\n",
    "",
    None,
]

INVOICE_FEED = [
    (9, "3001", "N1", None, 1, "12/5/2011 8:26", 2.0, 50, None, date(2011, 12, 6)),
    (
        1,
        "3002",
        "N1",
        "later words",
        1,
        "12/6/2011 8:26",
        2.0,
        50,
        "Later Land",
        date(2011, 12, 7),
    ),
    (
        2,
        "3003",
        "G1",
        "only guests buy it",
        1,
        "12/6/2011 9:00",
        2.0,
        None,
        "Veld",
        date(2011, 12, 8),
    ),
    (
        3,
        "1001",
        "A1",
        "renamed",
        3,
        "1/10/2011 9:00",
        5.0,
        1,
        "Moved",
        date(2011, 12, 7),
    ),
    (
        4,
        "3004",
        None,
        "no code",
        1,
        "11/1/2010 9:00",
        None,
        4,
        "Veld",
        date(2011, 12, 7),
    ),
    (5, "C3005", "n1", "", -1, "12/7/2011 9:00", 2.0, 51, "", date(2012, 1, 2)),
    (6, None, "A1", "mug", None, "12/7/2011 9:00", 2.0, 3, "Veld", date(2012, 1, 2)),
    (7, "3006", "A1", "mug", 1, "12/7/2011 9:00", 2.0, 2, "Veld", date.min),
    *(
        (
            100 + n,
            f"4{n % 3}",
            f"N{n % 9}",
            description,
            n,
            raw_date,
            0.5 * n,
            52 + n % 4,
            "Veld",
            date(2012, 1, 3 + n),
        )
        for n, (raw_date, description) in enumerate(
            zip(_RAW_DATES, cycle(EDGE_CASE_TEXTS))
        )
    ),
]


def _request_body(**overrides) -> str:
    return json.dumps(
        {"customer_id": "K-1", "recency": 60, "frequency": 2, "monetary_value": 10.5}
        | overrides
    )


def llm_response(text) -> str:
    return json.dumps({"candidates": [{"content": {"parts": [{"text": text}]}}]})


_REQUEST_BODIES = [
    _request_body(),
    _request_body(recency=60.5, customer_id=""),
    _request_body(recency="-1e2", customer_id=' gäst "7"', memo="x" * 50_000),
    _request_body(customer_id=7),
    _request_body(recency="NaN"),
    _request_body(frequency=True),
    _request_body(monetary_value="12,5"),
    _request_body()[:-1],
    _request_body() + " x",
    _request_body().replace('"', "'"),
    f"[{_request_body()}]",
    "",
    None,
]


def split(feature: str, threshold: float, left: int, right: int, cover: int) -> tuple:
    return feature, threshold, left, right, None, cover


def leaf_node(value: float, cover: int) -> tuple:
    return None, None, None, None, value, cover


TABLES = {
    "fact_sales": FACT_SALES,
    "dim_customers": [
        (1, "Veld"),
        (2, "Veld"),
        (3, None),
        (4, "veld"),
        (7, "NA"),
        (10, "Veld"),
        (77, "Idle"),
    ]
    + [(20 + n, EDGE_CASE_TEXTS[5 + n]) for n in range(5)],
    "dim_products": [("A1", "mug"), ("a1", "mug"), ("B2", None), ("", "")]
    + [(f"T{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)],
    "invoice_feed": INVOICE_FEED,
    "download_ids": [(999, "unpaired", "Z9")]
    + [(row[0], row[1], row[2]) for row in reversed(INVOICE_FEED[1:])],
    "download_features": [
        (row[0], *row[3:7], None if row[7] is None else row[7] + 0.9, row[8])
        for row in INVOICE_FEED
    ],
    "customer_segments": [(1, 0), (2, 0), (20, 0), (4, 1), (5, 2), (7, 3), (8, 3)]
    + [(21, -4), (22, -4), (23, 5), (77, 6)],
    "persona_texts": [
        (0, "\n[ Big [Trade] ]\u00a0: buys: lots \t"),
        (1, " no colon "),
        (2, ":"),
        (-4, "Big Trade:again"),
        (3, ""),
        (9, "[Nobody]: x"),
    ],
    "persona_replies": [
        (0, llm_response(" ```text\n[A]: b\n``` ")),
        (1, llm_response("keeps ```inner``` fences")),
        (2, llm_response(17)),
        (3, llm_response("cut off")[:-3]),
        (-4, None),
        (9, llm_response("")),
    ],
    "score_requests": [
        (n, at(f"2011-12-{5 + n // 4:02d} 23:59:59.5"), body)
        for n, body in enumerate(_REQUEST_BODIES)
    ]
    * 2,
    "prediction_log": [
        (1, "v1", at("2011-08-31 23:59"), 0.9, 1),
        (2, "v1", at("2011-08-01 10:00"), 0.7, 1),
        (3, "v1", at("2011-09-01 00:00"), 0.7, 0),
        (4, "v1", at("2011-09-02 10:00"), 0.5, 1),
        (5, "v1", at("2011-09-03 10:00"), 0.4, 0),
        (6, "v1", at("2011-10-03 10:00"), 0.1, 0),
        (7, "v1", at("2011-11-03 10:00"), None, 1),
        (8, "v1", at("2011-11-03 10:00"), 1.0, None),
        (9, "V1", at("2011-03-03 10:00"), 0.0, 0),
        (10, "V1", at("2011-11-03 10:00"), 0.0, 0),
        (11, "", at("2011-11-03 10:00"), 0.6, 1),
        (12, "failed", at("2011-11-03 10:00"), None, None),
    ],
    "churn_trees": [
        (
            0,
            [
                split("recency", 60, 2, 1, 10),
                leaf_node(0.9, 3),
                split("frequency", 2, 3, 4, 7),
                leaf_node(0.1, 5),
                leaf_node(-1, 2),
            ],
        ),
        (1, [leaf_node(0.25, 10)]),
        (
            5,
            [
                split("recency", 20, 1, 2, 10),
                leaf_node(-0.5, 4),
                split("recency", 200, 3, 4, 6),
                leaf_node(0, 5),
                leaf_node(1.5, 1),
            ],
        ),
    ],
}
