"""Low-overhead passes over cached numeric data for iterative model fitting.

Fitting takes hundreds of passes that each return a few sums. Query planning would cost more than the pass itself, so
the rows are cached on the executors as NumPy blocks and each pass is a single map-reduce.
"""

from collections.abc import Callable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Above this many partitions, results are tree-aggregated on the executors before reaching the driver.
MAX_DIRECT_RESULTS = 64


class Blocks:
    """A materialized numeric DataFrame cached as matrices, with one matrix row per DataFrame column.

    Lost blocks are recomputed from the DataFrame.
    """

    def __init__(self, df: DataFrame):
        n_cols = len(df.columns)

        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield pa.record_batch(
                    {"block": [np.array(batch.columns, np.float64).tobytes()]}
                )

        serialized_rdd = df.mapInArrow(serialize_batches, "block binary").rdd
        self._blocks = serialized_rdd.map(
            lambda row: np.frombuffer(row.block).reshape(n_cols, -1)
        ).cache()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def reduce[T](
        self, map_fn: Callable[[np.ndarray], T], reduce_fn: Callable[[T, T], T] = np.add
    ) -> T | None:
        """Apply ``map_fn`` to each block and combine the results with ``reduce_fn``. Return None for empty input."""

        def merge(left: T | None, right: T | None) -> T | None:
            return (
                right
                if left is None
                else left if right is None else reduce_fn(left, right)
            )

        depth = 1 if self._blocks.getNumPartitions() <= MAX_DIRECT_RESULTS else 2
        return self._blocks.treeAggregate(
            None, lambda acc, block: merge(acc, map_fn(block)), merge, depth
        )

    def sparse_sum(
        self, map_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray | None:
        """Sum the large, sparse arrays returned by ``map_fn``. Bitmask encoding transfers each zero as one bit."""
        total = self.reduce(
            lambda block: _to_sparse(map_fn(block)),
            lambda acc, x: _to_sparse(_to_dense(*acc) + _to_dense(*x)),
        )
        return None if total is None else _to_dense(*total)

    def update(self, map_fn: Callable[[np.ndarray], np.ndarray]) -> None:
        """Replace each cached block with the result of ``map_fn``."""
        previous_rdd, self._blocks = self._blocks, self._blocks.map(map_fn).cache()
        self._blocks.count()
        previous_rdd.unpersist()


def _to_sparse(array: np.ndarray) -> tuple[tuple[int, ...], np.ndarray, np.ndarray]:
    is_nonzero = array != 0
    return array.shape, np.packbits(is_nonzero), array[is_nonzero]


def _to_dense(
    shape: tuple[int, ...], nonzero_bitmask: np.ndarray, values: np.ndarray
) -> np.ndarray:
    array = np.zeros(shape, values.dtype)
    array[
        np.unpackbits(nonzero_bitmask, count=array.size).view(bool).reshape(shape)
    ] = values
    return array
