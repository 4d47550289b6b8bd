"""Streaming deduplication for heavily skewed keys."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(stream: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep the first row for each key, regardless of how late duplicates arrive. Keys must not be null.

    On a stream, ``dropDuplicates`` shuffles all rows for a key to a single task. Deduplicating within each Arrow
    batch first limits a hot key to one row per batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                ~batch.select(key_cols).to_pandas().duplicated().to_numpy()
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_cols
    )
