"""Corpus tables, each stored as a Parquet file or directory at ``<data_dir>/<name>.parquet``.

documents   doc_id, text, lang, source, n_chars
pages       page_id, url, html
benchmark   item_id, text
labels      doc_id, quality, toxic
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.rows import spread

# The SentencePiece model used by the built-in jobs, relative to TOKENIZER_DIR.
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if name in ("documents", "pages") else df
