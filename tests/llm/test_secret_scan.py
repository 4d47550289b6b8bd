"""Tests for secret scanning and redaction. All credentials are synthetic."""

from tests.llm.support import collect_by_id, read_texts, expected_secret_spans, sha256
from tillwise.llm import queries
from tillwise.llm.secret_scan import scan_secrets


def scan(spark, files):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, repo string, owner string"
    )
    return collect_by_id(scan_secrets(docs, "repo", "owner"))


def test_candidates_match_regex_reference(spark, corpus_dir):
    rows = collect_by_id(queries.secrets(spark, corpus_dir))
    for doc_id, text in read_texts(corpus_dir).items():
        expected, row = expected_secret_spans(text), rows[doc_id]
        assert (row.base_sha256, row.spans) == (
            sha256(expected),
            ",".join(expected),
        ), text
    assert all(
        any(row[f"n_{kind}"] for row in rows.values())
        for kind in ("assign", "access", "hex")
    )


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    tutorial = [
        (f"{name} = 'Tut0rialKey12345'", f"r{n}", f"o{n}")
        for n, name in enumerate(["token", "secret"] * 5)
    ]
    one_owner = [("password: Own3rSpecific999 end", f"r{n}", "acme") for n in range(30)]
    two_owners = [("apikey=Forked0nce123456", "r", owner) for owner in ("a", "b", "b")]
    unknown_origin = [("token=N0OriginKnown1234", None, None)] * 12
    rows = scan(spark, [*tutorial, *one_owner, *two_owners, *unknown_origin])
    summary = {
        n: [(s.verdict, s.n_repositories, s.n_owners) for s in rows[n].secrets]
        for n in (0, 10, 40, 43)
    }
    assert summary == {
        0: [("example", 10, 10)],
        10: [("live", 30, 1)],
        40: [("shared", 2, 2)],
        43: [("live", 1, 1)],
    }
    assert rows[0].redacted_text == rows[0].text
    assert rows[10].redacted_text == "password: <secret> end"


def test_handles_overlapping_matches_token_formats_and_placeholders(spark):
    texts = [
        'token = "0123456789abcdef0123" é',
        "see ghp_" + "Zq7W" * 9,
        "password=YOUR_PASSWORD_HERE",
        "0" * 32,
    ]
    rows = scan(spark, [(text, "r", "o") for text in texts])
    assert [rows[n].redacted_text for n in range(4)] == [
        'token = "<secret>" é',
        "see <secret>",
        *texts[2:],
    ]
    assert [finding.kind for finding in rows[0].secrets] == ["assign", "hex"]
