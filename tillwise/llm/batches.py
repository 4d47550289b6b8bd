"""Vectorized tokenization, shingling and hashing of text batches, using flat NumPy arrays within a Spark task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays are many times larger than the input text, so batches are processed in chunks of about this size.
CHUNK_BYTES = 1 << 20

# 2^64 divided by the golden ratio: an odd multiplier that distributes consecutive integers evenly (Fibonacci hashing).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# ``bytes.translate`` table that lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
ASCII_FOLD = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, rows: list[bytes], dtype: type) -> "Ragged":
        sizes = (
            np.array([len(row) for row in rows], np.int64) // np.dtype(dtype).itemsize
        )
        return cls.of_sizes(np.frombuffer(b"".join(rows), dtype), sizes)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row. ``weights`` must have one entry per value."""
        totals = np.zeros(len(self.offsets) - 1, weights[:0].sum().dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged.of_sizes(self.values[mask], self.totals(mask))

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows.rows():
            row.sort()
        is_first = np.ones(len(self.values), bool)
        is_first[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return sorted_rows.where(is_first)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Pack each row into a binary value, which is much cheaper for Spark to transfer and slice than an array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


def chunk_slices(sizes: np.ndarray, target_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows whose ``sizes`` sum to roughly ``target_size``. Rows are never split."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
        if end > start
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of whole texts, replacing nulls with empty strings."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.fill_null("")
            for chunk in chunk_slices(pc.binary_length(texts).to_numpy(), chunk_bytes):
                yield func(texts[chunk])

    return arrow_udf(process_batches, return_type)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair in ``starts`` and ``sizes``."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def permutation_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each defining a different pseudorandom permutation of 64-bit hashes."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | np.uint64(
        1
    )


def dictionary_encode_tokens(token_lists: pa.ListArray) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode the lists, returning each row's non-empty tokens as ids along with the vocabulary."""
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    token_ids = Ragged.of_sizes(
        encoded.indices.to_numpy(), token_lists.value_lengths().to_numpy()
    )
    return token_ids.where(pc.binary_length(tokens).to_numpy() > 0), encoded.dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def word_hashes(texts: pa.Array) -> Ragged:
    """Hash each word after lowercasing A-Z and splitting on ASCII whitespace."""
    token_ids, vocabulary = dictionary_encode_tokens(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    return Ragged(hash_strings(vocabulary)[token_ids.values], token_ids.offsets)


def shingle_hashes(words: Ragged, shingle_size: int) -> Ragged:
    """Hash each shingle of ``shingle_size`` words, in text order. A shorter, non-empty text yields one shingle."""
    starts = words.offsets[:-1] + np.arange(len(words.sizes)) * shingle_size
    padded = np.zeros(len(words.values) + (len(starts) + 1) * shingle_size, np.uint64)
    padded[concat_ranges(starts, words.sizes)] = words.values
    rolling_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift - shingle_size]
    counts = np.maximum(words.sizes - shingle_size + 1, words.sizes > 0)
    return Ragged.of_sizes(mix(rolling_hashes[concat_ranges(starts, counts)]), counts)
