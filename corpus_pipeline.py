"""Pipeline that converts raw documents into training-ready token ids.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the directory of the corpus tables. Each stage
consumes the full output of the previous one, and all but the last preserve the input schema. The first stage drops
null and empty texts, but every stage accepts them, and every stage handles an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tillwise.llm.decontamination import find_contamination
from tillwise.llm.near_duplicates import cluster_near_duplicates
from tillwise.llm.piece_model import load_processor
from tillwise.llm.quality import score_quality
from tillwise.llm.secret_scan import scan_secrets
from tillwise.llm.tables import PIECE_MODEL, read_corpus_table
from tillwise.llm.tokenizer import encode_texts
from tillwise.sources.scratch import new_scratch_path, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, using rule weights fitted on this corpus."""
    return score_quality(_wrap_input_row(docs)).where("kept").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster and deduplicate its rows."""
    canonical_df = cluster_near_duplicates(_wrap_input_row(docs)).where(
        "doc_id <=> component_id"
    )
    duplicates_df = canonical_df.where("n_rows > 1")
    if not duplicates_df.isEmpty():
        canonical_df = canonical_df.where("n_rows = 1").union(
            duplicates_df.dropDuplicates(["doc_id", "text"])
        )
    return canonical_df.select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return (
        find_contamination(_wrap_input_row(docs), benchmark_df)
        .where("n_hit = 0")
        .select("row.*")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except widely copied examples, and update ``n_chars``. No documents are dropped."""
    redacted_text = col("redacted_text")
    n_chars = when(redacted_text != col("text"), length(redacted_text)).otherwise(
        col("row.n_chars")
    )
    redacted_row = (
        col("row").withField("text", redacted_text).withField("n_chars", n_chars)
    )
    return (
        scan_secrets(_wrap_input_row(docs), "doc_id", "row.source")
        .select(redacted_row.alias("row"))
        .select("row.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece ``token_ids``, the token count, and a flag for whether the text round-trips."""
    return encode_texts(docs, load_processor(PIECE_MODEL))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each hands over through Parquet in the folder of ``spark.checkpoint.dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    for _, stage in cleaning_stages:
        staging_path = new_scratch_path(spark)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(staging_path)
    return last_stage(spark, docs, sf_dir)


def _wrap_input_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all columns in a ``row`` struct so operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
