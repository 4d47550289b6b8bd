"""Test all operators and stages on null, empty and long texts, duplicate rows and ids, name conflicts and empty input."""

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.support import prose
from tillwise.llm.decontamination import find_contamination
from tillwise.llm.licenses import scan_licenses
from tillwise.llm.near_duplicates import cluster_near_duplicates
from tillwise.llm.passages import remove_repeated_passages
from tillwise.llm.piece_model import load_processor
from tillwise.llm.pii import sanitise
from tillwise.llm.quality import score_quality
from tillwise.llm.secret_scan import scan_secrets
from tillwise.llm.style_tree import extract_main_text
from tillwise.llm.tables import PIECE_MODEL
from tillwise.llm.tokenizer import encode_texts
from tillwise.llm.toxicity import ToxicityModel, TrainingConfig

SHORT = prose("short", 60)
OTHER = prose("other", 60)

# The email address and token are synthetic test data.
LONG_TEXT = f"{prose('long', 60_000)} MIT License kim@example.org token=Ab1Cd2Ef3Gh4Ij5"

ROWS = [
    (1, None),
    (2, ""),
    (3, SHORT),
    (3, SHORT),
    (4, SHORT),
    (5, OTHER),
    (5, " \n"),
    (None, SHORT),
    (6, LONG_TEXT),
]
CONFLICTING_COLUMNS = "row row_key _key0 _RESULT0 _match0 start end kind value count words tokens group set a.b".split()


def toxicity(docs):
    labels_df = docs.select("doc_id", (col("doc_id") == 6).cast("int").alias("toxic"))
    return ToxicityModel.fit(docs, labels_df, TrainingConfig(epochs=1, shards=2)).score(
        docs
    )


def contamination(docs):
    return find_contamination(
        docs,
        docs.sparkSession.createDataFrame(
            [(1, LONG_TEXT[-200:])], "item_id int, text string"
        ),
    )


def tokens(docs):
    return encode_texts(docs, load_processor(PIECE_MODEL))


def main_text(docs):
    return extract_main_text(
        docs.withColumns({"html": col("text"), "url": col("source")})
    )


# Each case is (operator, output column, metric applied to that column, expected metric for each row in ROWS).
CASES = {
    "pii": (sanitise, "pii_spans", len, [0] * 8 + [1]),
    "secrets": (
        lambda docs: scan_secrets(docs, "doc_id", "source"),
        "secrets",
        len,
        [0] * 8 + [1],
    ),
    "licenses": (scan_licenses, "licenses", len, [0] * 8 + [1]),
    "main_text": (
        main_text,
        "text",
        bool,
        [False, False, True, True, True, True, False, True, True],
    ),
    "tokens": (tokens, "n_tokens", bool, [False] * 2 + [True] * 7),
    "passages": (
        remove_repeated_passages,
        "n_repeated_words",
        int,
        [0, 0, 0, 0, 60, 0, 0, 0, 0],
    ),
    "near_duplicates": (
        cluster_near_duplicates,
        "component_id",
        str,
        [*"1233355", "None", "6"],
    ),
    "contamination": (contamination, "n_hit", bool, [False] * 8 + [True]),
    "toxicity": (toxicity, "toxicity", lambda score: 0 <= score <= 1, [True] * 9),
    "quality": (
        score_quality,
        "kept",
        bool,
        [False, False, True, True, True, True, False, True, True],
    ),
}

# The doc ids from ROWS that each stage retains, with null ids represented as 0.
EXPECTED_RETAINED_IDS = {
    "quality_rules": [0, 3, 3, 4, 5, 6],
    "near_dedup": [0, 1, 2, 3, 5, 5, 6],
}


def edge_case_documents(spark, *extra_columns):
    rows = [(*row, None, None, None, i) for i, row in enumerate(ROWS)]
    docs = spark.createDataFrame(
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint, n int",
    )
    return docs.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, *extra_columns], lit("mine"))
    )


@pytest.mark.parametrize("name", CASES)
def test_operator_handles_edge_cases(spark, name):
    operator, column, metric, expected = CASES[name]
    docs = edge_case_documents(spark, *{column} - {"text"})
    result_df = operator(docs)
    rows = sorted(result_df.collect(), key=lambda row: row.n)
    assert [metric(row[column]) for row in rows] == expected
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}
    assert len(set(result_df.columns)) == len(result_df.columns)
    empty_df = operator(docs.where("n < 0"))
    assert (empty_df.collect(), empty_df.dtypes) == ([], result_df.dtypes)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases(spark, small_dir, name, stage):
    extra_columns = (
        "kept",
        "n_hit",
        "n_words",
        "component_id",
        "n_rows",
        "secrets",
        "redacted_text",
    )
    docs = edge_case_documents(spark, *extra_columns)
    result_df = stage(spark, docs, small_dir)
    rows = result_df.collect()
    assert sorted(row.doc_id or 0 for row in rows) == EXPECTED_RETAINED_IDS.get(
        name, [0, 1, 2, 3, 3, 4, 5, 5, 6]
    )
    assert {
        row[name] for row in rows for name in (*CONFLICTING_COLUMNS, *extra_columns)
    } == {"mine"}
    assert result_df.dtypes == docs.dtypes or stage is corpus_pipeline.tokenize
    assert stage(spark, docs.where("n < 0"), small_dir).collect() == []
