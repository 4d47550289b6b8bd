"""Predefined reports that each apply one operator to a corpus table and return one row per document or page."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tillwise.llm import pii, secret_scan
from tillwise.llm.decontamination import find_contamination
from tillwise.llm.licenses import scan_licenses
from tillwise.llm.near_duplicates import NearDedupConfig, cluster_near_duplicates
from tillwise.llm.passages import remove_repeated_passages
from tillwise.llm.piece_model import load_processor
from tillwise.llm.quality import score_quality
from tillwise.llm.style_tree import extract_main_text
from tillwise.llm.tables import PIECE_MODEL, read_corpus_table
from tillwise.llm.tokenizer import encode_texts
from tillwise.llm.toxicity import ToxicityModel

# Maps each rights phrase to its label. Matches are counted anywhere in the text.
RIGHTS_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII counts, a digest of the direct identifier spans, and all PII ``spans`` for each document."""
    direct_kinds = [detector.kind for detector in pii.IDENTIFIERS]
    kinds = [*direct_kinds, pii.GENERALISED, pii.REMOVED]
    spans = col("pii_spans")
    return pii.sanitise(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *_span_summary(
            spans, direct_kinds, lambda span: [_kind_rank(span, kinds), span["start"]]
        ),
        *(_count_spans(spans, "kind", kind) for kind in (pii.GENERALISED, pii.REMOVED)),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential ``spans``, with a digest and counts by kind and verdict.

    Each document is treated as a repository, with its source as the owner.
    """
    generic_kinds = [detector.kind for detector in secret_scan.GENERIC_DETECTORS]
    kinds = generic_kinds + [detector.kind for detector in secret_scan.TOKEN_DETECTORS]
    spans = col("secrets")
    scanned = secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "source"
    )
    return scanned.select(
        "doc_id",
        *_span_summary(
            spans, generic_kinds, lambda span: [span["start"], _kind_rank(span, kinds)]
        ),
        *(
            _count_spans(spans, "verdict", verdict)
            for verdict in (secret_scan.LIVE, secret_scan.SHARED, secret_scan.EXAMPLE)
        ),
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence ``labels`` and the positions of its ``RIGHTS_PHRASES`` matches."""
    phrase_matches = col("phrase_matches")
    license_matches = col("licenses")

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), RIGHTS_PHRASES
    ).select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches["start"]).alias("first_word"),
        array_max(phrase_matches["start"]).alias("last_word"),
        format_labels(phrase_matches["label"]).alias("base_labels"),
        format_labels(concat(phrase_matches["label"], license_matches["label"])).alias(
            "labels"
        ),
        col("license_score").alias("score"),
        format_labels(license_matches["label"]).alias("resolved_labels"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_ids(
    spark: SparkSession, data_dir: str, model_file: str = PIECE_MODEL
) -> DataFrame:
    """Report each document's SentencePiece token ids and whether they round-trip to the original text."""
    encoded = encode_texts(
        read_corpus_table(spark, data_dir, "documents"), load_processor(model_file)
    )
    return encoded.select("doc_id", "n_tokens", "is_lossless", "token_ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report the removed passages."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "shares_passage",
        (col("n_repeated_words") > 0).alias("has_repeats"),
        "n_repeated_words",
        sort_array(array_distinct("repeated_passages.source_id")).alias(
            "source_doc_ids"
        ),
        "repeated_passages",
        col("deduplicated_text").alias("text"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at a 0.85 similarity threshold and mark each cluster's first document as ``kept``."""
    clusters = cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), NearDedupConfig(min_percent=85)
    )
    return clusters.select(
        "doc_id",
        "n_shingles",
        "component_id",
        expr("doc_id <=> component_id").alias("kept"),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark 10-grams, with a digest of the matched item ids."""
    items = col("leaked_items").cast("array<string>")
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(items).cast("long").alias("n_items"),
        sha2(array_join(sort_array(items), ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity ``score``. Labels for the ``held_out`` third are excluded from training."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = ToxicityModel.fit(docs, labels.where(~is_held_out)).score(docs)
    score = col("toxicity")
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.7).cast("int").alias("predicted"),
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, its quality probability, and whether it is ``kept``."""
    signal_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return score_quality(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(f"quality_signals.{name}" for name in signal_names),
        col("is_unusable").alias("base_failed"),
        "kept",
        "quality_probability",
    )


def _span_summary(
    spans: Column, base_kinds: Sequence[str], order: Callable[[Column], list[Column]]
) -> list[Column]:
    """Return a count per base kind, a digest of the base spans, and all spans serialised as ``kind:start:end``."""

    def to_sortable_entry(span: Column) -> Column:
        return struct(
            *order(span),
            concat_ws(":", span["kind"], span["start"], span["end"]).alias("written"),
        )

    def serialise(selected_spans: Column) -> Column:
        return array_join(
            sort_array(transform(selected_spans, to_sortable_entry))["written"], ","
        )

    base_spans = F.filter(spans, lambda span: span["kind"].isin(*base_kinds))
    counts = [_count_spans(spans, "kind", kind) for kind in base_kinds]
    return [
        *counts,
        sha2(serialise(base_spans), 256).alias("base_sha256"),
        serialise(spans).alias("spans"),
    ]


def _kind_rank(span: Column, kinds: list[str]) -> Column:
    return array_position(lit(kinds), span["kind"])


def _count_spans(spans: Column, field: str, value: str) -> Column:
    return (
        size(F.filter(spans, lambda span: span[field] == value))
        .cast("long")
        .alias(f"n_{value}")
    )
