"""Secret scanning that distinguishes live credentials from examples by their prevalence in the corpus.

An example key from a tutorial appears in repositories of many unrelated owners, while a leaked key is confined to
one owner. Candidates are therefore counted by hash across the whole corpus. Only built-in Spark functions are used,
and candidates are never written to scratch storage in plaintext.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from tillwise.llm.rows import join_lookup, row_key, checkpoint_to_scratch, text_or_empty
from tillwise.llm.spans import Detector, detect, replace_spans

LIVE = "live"
SHARED = "shared"
EXAMPLE = "example"

_ASSIGNED_NAME = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
)
_PLACEHOLDER = r"(?i)example|placeholder|change_?me|your[_-]|x{8}"
_FINDINGS = (
    "array<struct<start: int, end: int, kind: string, secret_start: int, verdict: string, "
    "n_repositories: bigint, n_owners: bigint>>"
)

# Values with fewer distinct characters than this, such as all zeros, are treated as placeholders.
_MIN_ALPHABET = 4


def _extract_secret(match: Column) -> Column:
    """Return the secret value, stripping any assignment prefix such as ``password=``."""
    return regexp_replace(match, f"^{_ASSIGNED_NAME}", "")


GENERIC_DETECTORS = (
    Detector(
        "assign",
        f"{_ASSIGNED_NAME}[A-Za-z0-9+/_.=-]++",
        accept=lambda match: length(_extract_secret(match)) >= 12,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}", "AKIA"),
    Detector("hex", "[0-9a-f]{16,}"),
)

# Publicly documented token formats.
TOKEN_DETECTORS = (
    Detector("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}", "_"),
    Detector("slack", r"\bxox[abprs]-[A-Za-z0-9-]{20,}", "xox"),
    Detector("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}", "k_live_"),
    Detector("google", r"\bAIza[A-Za-z0-9_-]{35}", "AIza"),
    Detector("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+", ".eyJ"),
    Detector(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]{40,}+(?:-----END [A-Z ]++-----)?",
        "KEY-",
    ),
)


def scan_secrets(
    docs: DataFrame,
    repository_col: str,
    owner_col: str,
    min_example_repositories: int = 10,
    min_example_owners: int = 5,
    detectors: Sequence[Detector] = GENERIC_DETECTORS + TOKEN_DETECTORS,
) -> DataFrame:
    """Add ``secrets`` (each with its verdict and its repository and owner counts) and ``redacted_text`` columns.

    ``repository_col`` and ``owner_col`` name the provenance columns. A candidate is classified as 'example' if it is
    an obvious placeholder, or appears in at least ``min_example_repositories`` repositories across at least
    ``min_example_owners`` owners. Otherwise it is 'live' if it has one owner and 'shared' if it has several. Only
    live and shared secrets are redacted.

    Null owners count as a single owner, and likewise null repositories, so missing provenance never causes a secret
    to be classified as an example. Duplicate rows do not affect the counts. Null text stays null; see the package
    docs for other edge cases.
    """
    secret = _extract_secret(col("value"))
    has_few_distinct_chars = size(array_distinct(split(secret, ""))) < _MIN_ALPHABET
    provenance_cols = [
        col(repository_col).alias("repository"),
        col(owner_col).alias("owner"),
    ]
    candidates = checkpoint_to_scratch(
        docs.select(
            row_key(), *provenance_cols, inline(detect(text_or_empty(), detectors))
        )
        .withColumns(
            {
                "digest": unhex(sha2(secret, 256)),
                "secret_start": col("end") - length(secret),
                "is_placeholder": secret.rlike(_PLACEHOLDER) | has_few_distinct_chars,
            }
        )
        .drop("value")
    )
    is_widespread = (col("n_repositories") >= min_example_repositories) & (
        col("n_owners") >= min_example_owners
    )
    verdict = when(is_widespread | col("is_placeholder"), EXAMPLE).when(
        col("n_owners") == 1, LIVE
    )
    finding = struct(
        "start", "end", "kind", "secret_start", "verdict", "n_repositories", "n_owners"
    )
    findings_by_doc = checkpoint_to_scratch(
        candidates.join(
            checkpoint_to_scratch(_count_repositories_and_owners(candidates)), "digest"
        )
        .withColumn("verdict", verdict.otherwise(SHARED))
        .groupBy("row_key")
        .agg(sort_array(collect_set(finding)).alias("findings"))
    )

    def build_result(match: Column) -> Column:
        findings = coalesce(match["findings"], array().cast(_FINDINGS))
        return struct(
            findings.alias("secrets"),
            _redact(col("text"), findings).alias("redacted_text"),
        )

    return join_lookup(docs, row_key(), findings_by_doc, build_result)


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per candidate, pre-aggregating each step to avoid skew from hot keys."""
    return (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )


def _redact(text: Column, findings: Column) -> Column:
    to_redact = F.filter(findings, lambda finding: finding["verdict"] != EXAMPLE)
    spans = transform(
        to_redact,
        lambda finding: struct(
            finding["secret_start"].alias("start"), finding["end"].alias("end")
        ),
    )
    return replace_spans(text, sort_array(spans), lambda _: lit("<secret>"))
