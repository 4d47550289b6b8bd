"""PII redaction based on information-theoretic disclosure risk (Sanchez and Batet 2016).

Direct identifiers are detected by regex, and each distinct identifier is a protected entity. Masking them is not
enough, because a quasi-identifier such as a surname or street name can re-identify the entity from any document.
With p as the relative document frequency, a term t discloses this fraction of the information content of an entity c:

    log(p(c, t) / (p(c) p(t))) / -log p(c)

The score is 0 for independent terms and 1 for a term that only occurs with the entity. Uses only built-in Spark
functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exp,
    explode,
    forall,
    inline,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillwise.llm.rows import join_lookup, row_key, checkpoint_to_scratch, text_or_empty
from tillwise.llm.spans import Detector, detect, let, regex_match_spans, replace_spans

GENERALISED, REMOVED = "generalised", "removed"

_TERM = r"[\p{L}\p{N}]++"
_SPANS = "array<struct<start: int, end: int, kind: string, replacement: string>>"


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    reversed_digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    luhn_sum = aggregate(
        transform(reversed_digits, luhn_value), lit(0), lambda acc, digit: acc + digit
    )
    return length(_digits(value)).between(16, 19) & (luhn_sum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic backtracking and
# stack overflows on very long runs of letters or digits.
IDENTIFIERS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _is_ip_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", accept=_is_card_number),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone_number),
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for detecting and generalising quasi-identifiers.

    A term co-occurs with an entity if both appear anywhere in the same document. It is a quasi-identifier if they
    co-occur in at least ``min_support`` documents and its disclosure score is at least ``max_disclosure``. A term is
    generalised by truncating it to its first ``stem_chars`` characters.
    """

    max_disclosure: float = 0.9
    min_support: int = 3
    stem_chars: int = 3


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    identifiers: Sequence[Detector] = IDENTIFIERS,
) -> DataFrame:
    """Add ``pii_spans`` (each with its kind and replacement) and ``sanitised_text`` columns.

    Direct identifiers are replaced with a tag such as ``<email>``. Quasi-identifiers are generalised to their stem,
    or removed if the stem is also identifying, even in documents with no direct identifier. Null text stays null.
    Duplicate rows are counted separately and get identical results; see the package docs for other edge cases.
    """
    masked_docs = checkpoint_to_scratch(_mask_identifiers(docs, identifiers))
    quasi_identifiers = checkpoint_to_scratch(
        _find_quasi_identifiers(docs, masked_docs, policy)
    )
    texts = masked_docs.select("row_key", "masked").unionByName(
        _docs_with_only_quasi_identifiers(docs, masked_docs, quasi_identifiers)
    )

    term = lower("value")
    stem = _stem(term, policy)
    is_safe_stem = col("stem").isNull() & (length(term) > policy.stem_chars)
    term_spans = (
        texts.select("row_key", inline(regex_match_spans(col("masked"), _TERM)))
        .join(quasi_identifiers, term == col("form"), "left_semi")
        .join(quasi_identifiers.toDF("stem"), stem == col("stem"), "left")
        .withColumn("kind", when(is_safe_stem, GENERALISED).otherwise(REMOVED))
        .select(
            "row_key",
            "start",
            "end",
            "kind",
            when(is_safe_stem, stem).otherwise(_redaction_tag()).alias("replacement"),
        )
    )
    identifier_spans = masked_docs.select("row_key", inline("mentions")).withColumn(
        "replacement", _redaction_tag()
    )
    spans_by_doc = checkpoint_to_scratch(
        term_spans.unionByName(identifier_spans.drop("entity"))
        .groupBy("row_key")
        .agg(
            sort_array(
                collect_set(struct("start", "end", "kind", "replacement"))
            ).alias("spans")
        )
    )

    def build_result(match: Column) -> Column:
        spans = coalesce(match["spans"], array().cast(_SPANS))
        text = replace_spans(col("text"), spans, lambda span: span["replacement"])
        return struct(spans.alias("pii_spans"), text.alias("sanitised_text"))

    return join_lookup(docs, row_key(), spans_by_doc, build_result)


def _mask_identifiers(docs: DataFrame, identifiers: Sequence[Detector]) -> DataFrame:
    """Return hashed ``mentions`` and space-masked text for each document that contains a direct identifier."""

    def to_mention(span: Column) -> Column:
        normalised = regexp_replace(lower(span["value"]), "[ ()-]", "")
        return span.withField("entity", xxhash64(span["kind"], normalised)).dropFields(
            "value"
        )

    def mask_span(span: Column) -> Column:
        return repeat(lit(" "), span["end"] - span["start"])

    # Filter by exploding a zero- or one-element array so Spark does not rerun detection for a filter predicate.
    non_empty_spans = F.filter(
        array(detect(text_or_empty(), identifiers)), lambda spans: size(spans) > 0
    )
    return docs.select(
        row_key(), "text", explode(non_empty_spans).alias("found")
    ).select(
        "row_key",
        monotonically_increasing_id().alias("row_no"),
        transform("found", to_mention).alias("mentions"),
        replace_spans(col("text"), col("found"), mask_span).alias("masked"),
    )


def _find_quasi_identifiers(
    docs: DataFrame, masked_docs: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the terms and stems whose corpus-wide disclosure score reaches the threshold for at least one entity.

    A co-occurrence count cannot exceed the entity's document frequency. Pairs that miss the threshold even at that
    upper bound are pruned before counting, which drops common words without affecting the result.
    """
    entity_counts = checkpoint_to_scratch(
        masked_docs.select(explode(array_distinct("mentions.entity")).alias("entity"))
        .groupBy("entity")
        .agg(count("*").alias("with_entity"))
        .where(col("with_entity") >= policy.min_support)
    )
    information_content = log(docs.count() / col("with_entity"))
    max_doc_freq = ceil(
        col("with_entity") * exp((1 - policy.max_disclosure) * information_content)
    )
    form_counts = checkpoint_to_scratch(
        docs.select(explode(_terms_and_stems(text_or_empty(), policy)).alias("form"))
        .groupBy("form")
        .agg(count("*").alias("with_form"))
        .where(
            col("with_form").between(
                policy.min_support,
                entity_counts.agg(F.max(max_doc_freq)).first()[0] or 0,
            )
        )
    )
    mentions = checkpoint_to_scratch(
        masked_docs.select(
            "row_no", explode(array_distinct("mentions.entity")).alias("entity")
        ).join(entity_counts, "entity")
    )
    mutual_information = information_content + log(col("with_both") / col("with_form"))
    return (
        masked_docs.join(mentions, "row_no", "left_semi")
        .select(
            "row_no", explode(_terms_and_stems(col("masked"), policy)).alias("form")
        )
        .join(form_counts, "form")
        .join(mentions, "row_no")
        .where(col("with_form") <= max_doc_freq)
        .groupBy("entity", "with_entity", "form", "with_form")
        .agg(count("*").alias("with_both"))
        .where(col("with_both") >= policy.min_support)
        .where(
            try_divide(mutual_information, information_content) >= policy.max_disclosure
        )
        .select("form")
        .distinct()
    )


def _docs_with_only_quasi_identifiers(
    docs: DataFrame, masked_docs: DataFrame, quasi_identifiers: DataFrame
) -> DataFrame:
    """Return documents with a quasi-identifier but no direct identifier, using the original text as ``masked``.

    Extracting terms is much cheaper than computing their offsets, so this prefilters the documents that need offsets.
    """
    row_keys = checkpoint_to_scratch(
        docs.select(row_key(), explode(_terms(text_or_empty())).alias("form"))
        .join(quasi_identifiers, "form", "left_semi")
        .select("row_key")
        .distinct()
        .join(masked_docs, "row_key", "left_anti")
    )
    return checkpoint_to_scratch(
        docs.select(row_key(), col("text").alias("masked")).join(
            row_keys, "row_key", "left_semi"
        )
    )


def _terms(text: Column) -> Column:
    """Extract the terms in ``text``, deduplicated case-sensitively and then lowercased."""
    terms = array_distinct(regexp_extract_all(text, lit(_TERM), 0))
    return transform(terms, lambda term: lower(term))


def _terms_and_stems(text: Column, policy: RedactionPolicy) -> Column:
    """Return the distinct lowercase terms in ``text`` and their stems."""
    return let(
        _terms(text),
        lambda terms: array_union(
            terms, transform(terms, lambda term: _stem(term, policy))
        ),
    )


def _stem(term: Column, policy: RedactionPolicy) -> Column:
    return concat(substring(term, 1, policy.stem_chars), lit("*"))


def _redaction_tag() -> Column:
    return concat(lit("<"), "kind", lit(">"))
