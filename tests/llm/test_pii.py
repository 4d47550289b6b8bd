"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from tests.llm.support import (
    collect_by_id,
    documents,
    expected_pii_spans,
    read_texts,
    sha256,
)
from tillwise.llm import queries
from tillwise.llm.pii import RedactionPolicy, sanitise


def test_identifiers_match_regex_reference(spark, corpus_dir):
    rows = collect_by_id(queries.personal_data(spark, corpus_dir))
    for doc_id, text in read_texts(corpus_dir).items():
        expected, row = expected_pii_spans(text), rows[doc_id]
        assert row.base_sha256 == sha256(expected), text
        assert row.spans.startswith(",".join(expected))
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
    assert all(
        any(row[f"n_{kind}"] for row in rows.values())
        for kind in ("email", "ip", "card", "phone")
    )


def test_generalises_or_removes_quasi_identifiers(spark):
    pii_texts = [
        f"Note {word}: Zybrandt of Marlowick wrote from zy@example.org"
        for word in ("a", "b", "c")
    ]
    clean_texts = [
        f"Note {i}: the market of the town wrote from afar" for i in range(40)
    ]
    quasi_id_text = "Marlowick, with nobody named"
    rows = collect_by_id(
        sanitise(
            documents(spark, [*pii_texts, quasi_id_text, *clean_texts]),
            RedactionPolicy(max_disclosure=0.8),
        )
    )
    assert rows[0].sanitised_text == "Note a: <removed> of mar* wrote from <email>"
    assert [span.kind for span in rows[0].pii_spans] == [
        "removed",
        "generalised",
        "email",
    ]
    assert rows[3].sanitised_text == "mar*, with nobody named"
    assert all(
        row.sanitised_text == row.text for doc_id, row in rows.items() if doc_id >= 4
    )


def test_sanitises_quasi_identifiers_in_documents_without_direct_identifiers(spark):
    pii_texts = ["Zybrandt of Marlowick wrote from zy@example.org"] * 9
    clean_texts = ["the market of the town wrote from afar"] * 60
    rows = collect_by_id(
        sanitise(
            documents(
                spark,
                [
                    "😀 ZYBRANDT left Marlowick; zybrandt's gone",
                    *pii_texts,
                    *clean_texts,
                ],
            )
        )
    )
    assert rows[0].sanitised_text == "😀 <removed> left mar*; <removed>'s gone"
    assert [(span.start, span.end) for span in rows[0].pii_spans] == [
        (2, 10),
        (16, 25),
        (27, 35),
    ]
    assert rows[1].sanitised_text == "<removed> of mar* wrote from <email>"
    assert all(
        row.pii_spans == [] for doc_id, row in rows.items() if doc_id > len(pii_texts)
    )


def test_detects_quasi_identifiers_at_any_distance_from_identifier(spark):
    body = "the market of the town " * 200
    pii_texts = [f"Zybrandt of Marlowick: {body}zy@example.org"] * 3
    texts = [*pii_texts, "Marlowick, with nobody named", *[body] * 40]
    rows = collect_by_id(sanitise(documents(spark, texts)))
    assert rows[0].sanitised_text == f"<removed> of Marlowick: {body}<email>"
    rows = collect_by_id(
        sanitise(documents(spark, texts), RedactionPolicy(max_disclosure=0.89))
    )
    assert rows[0].sanitised_text == f"<removed> of mar*: {body}<email>"


def test_single_cooccurrence_is_not_a_quasi_identifier(spark):
    rows = collect_by_id(
        sanitise(
            documents(spark, ["﻿Zybrandt 😀 at 10.1.2.3 today", "unrelated words"])
        )
    )
    assert rows[0].sanitised_text == "﻿Zybrandt 😀 at <ip> today"


def test_handles_very_long_tokens_and_many_identifiers(spark):
    rows = collect_by_id(
        sanitise(
            documents(
                spark,
                ["7" * 200_000 + ".@", "a@b" + ".c" * 100_000, "x@y.zz " * 20_000],
            )
        )
    )
    assert [len(rows[doc_id].pii_spans) for doc_id in range(3)] == [0, 1, 20_000]
    assert rows[2].sanitised_text == "<email> " * 20_000
