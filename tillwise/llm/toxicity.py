"""A toxicity classifier: logistic regression trained with FTRL-Proximal (McMahan et al. 2013).

The features of a text are its distinct hashed unigrams, bigrams and one-skip bigrams. Per-coordinate learning rates
let the model learn rare toxic terms quickly, and L1 regularisation keeps it sparse enough to send to every task.
Weights are constrained to be non-negative, so that benign words cannot offset toxic ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tillwise.llm.batches import (
    ASCII_FOLD,
    GOLDEN_RATIO_64,
    Ragged,
    chunk_slices,
    hash_strings,
    mix,
    dictionary_encode_tokens,
    make_text_udf,
)
from tillwise.llm.rows import checkpoint_to_scratch
from tillwise.sources.scratch import scratch_scope

# Separate hash ranges keep the far more numerous word pairs from colliding with words. The intercept is the last slot.
WORD_SLOTS, PAIR_SLOTS = 1 << 22, 1 << 20
INTERCEPT = WORD_SLOTS + PAIR_SLOTS

# A feature key stores its slot in this many low bits, and additional hash bits above them.
_SLOT_BITS = INTERCEPT.bit_length()

# Feature value of a pair relative to a word, so a pair gains weight only where its words do not explain the label.
PAIR_VALUE = 0.25

# Per-coordinate accumulators: ``z`` from the paper, and the square root of the sum of squared gradients.
_COORDINATE = np.dtype([("slot", np.int32), ("z", np.float32), ("root_n", np.float32)])
_BLOCK_SLOTS = 1 << 17


@dataclass(frozen=True)
class TrainingConfig:
    """Optimiser hyperparameters and training limits.

    At most ``max_examples`` labelled documents are sampled by a hash of their id. They are partitioned into ``shards``
    that train in parallel and sum their accumulator updates after each of the ``epochs``. Toxic examples are the
    minority class, so each is weighted by ``toxic_weight``.
    """

    alpha: float = 8.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0
    toxic_weight: float = 2.0
    epochs: int = 8
    shards: int = 4
    max_examples: int = 30_000

    def weights(self, z: np.ndarray, root_n: np.ndarray) -> np.ndarray:
        """Compute closed-form weights for the given coordinates. The last one is the unconstrained intercept."""
        numerator = np.maximum(-z - self.l1, 0)
        numerator[-1] = -z[-1]
        return numerator / ((self.beta + root_n) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: sorted feature ``slots``, their non-zero ``weights``, and the ``intercept``.

    A weight applies only to the feature ``keys`` seen in toxic examples, which guards against hash collisions.
    """

    slots: np.ndarray
    weights: np.ndarray
    intercept: float
    keys: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        training: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on ``labels`` (``doc_id``, ``toxic``). The model does not depend on how the input is partitioned.

        Null ids and labels are ignored, conflicting labels resolve to toxic, and duplicate rows count once. With
        no training examples, every text scores 0.5.
        """
        spark = docs.sparkSession
        examples = checkpoint_to_scratch(_sample_examples(docs, labels, training))
        state = np.zeros((2, INTERCEPT + 1), np.float32)
        for epoch in range(training.epochs):
            shuffle_key = xxhash64(lit(epoch), "doc_id")
            sharded = examples.repartitionById(
                training.shards, pmod(shuffle_key, training.shards).cast("int")
            )
            broadcast_state = spark.sparkContext.broadcast(_pack_coordinates(state))
            updates = (
                sharded.sortWithinPartitions(shuffle_key, "words")
                .mapInArrow(
                    partial(_train_shard, training, broadcast_state),
                    "block int, coordinates binary",
                )
                .groupBy("block")
                .applyInArrow(_sum_updates, "coordinates binary")
            )
            with scratch_scope(spark):
                state += _unpack_coordinates(
                    [
                        row.coordinates
                        for row in checkpoint_to_scratch(updates).collect()
                    ]
                )
            broadcast_state.destroy()
        weights = training.weights(*state)
        slots = np.flatnonzero(weights[:INTERCEPT])
        return cls(
            slots,
            weights[slots],
            float(weights[INTERCEPT]),
            _find_keys_in_slots(examples.where("is_toxic"), slots),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``toxicity`` in [0, 1]. Null or empty text uses only the intercept; see package docs for edge cases."""
        slots = self.slots
        weights = self.weights
        intercept = self.intercept
        keys = self.keys

        def predict_proba(texts: pa.Array) -> pa.Array:
            words = _hash_words(texts)
            candidate_keys = _within(_feature_keys(words), slots)
            active_slots = _keys_to_slots(
                candidate_keys.where(np.isin(candidate_keys.values, keys))
            ).distinct()
            terms = weights[
                np.searchsorted(slots, active_slots.values)
            ] * _feature_values(active_slots.values)
            log_odds = intercept + _length_norm(words.sizes) * active_slots.totals(
                terms
            )
            return pa.array((1 + np.tanh(log_odds / 2)) / 2)

        return docs.withColumn(
            "toxicity", make_text_udf(predict_proba, "double")("text")
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int") > 0).alias("is_toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(training.max_examples)
    )
    words = make_text_udf(lambda texts: _hash_words(texts).to_binary(), "binary")(
        "text"
    ).alias("words")
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return labelled.select("doc_id", "is_toxic", words).distinct()


def _hash_words(texts: pa.Array) -> Ragged:
    """Return a 32-bit hash of each word after lowercasing and stripping punctuation."""
    normalised = pa.array(
        [text.translate(ASCII_FOLD) for text in texts.cast(pa.binary()).to_pylist()],
        pa.binary(),
    )
    words, vocabulary = dictionary_encode_tokens(
        pc.ascii_split_whitespace(normalised.view(pa.string()))
    )
    cleaned_vocabulary = pc.utf8_trim(pc.utf8_lower(vocabulary), "¡¿«»‘’“”„…–—")
    return Ragged(
        hash_strings(cleaned_vocabulary).astype(np.uint32)[words.values], words.offsets
    )


def _feature_keys(words: Ragged) -> Ragged:
    """Return three keys per word: its unigram, bigram and one-skip bigram, zero-padded at the end of the text."""
    hashes = words.values.astype(np.uint64)
    remaining = np.repeat(words.offsets[1:], words.sizes) - np.arange(len(hashes))
    keys = np.empty((len(hashes), 3), np.int64)
    keys[:, 0] = hashes << _SLOT_BITS | hashes & (WORD_SLOTS - 1)
    for distance in (1, 2):
        pair_hashes = mix(
            (hashes + distance) * GOLDEN_RATIO_64
            + np.roll(hashes, -distance) * (remaining > distance)
        )
        keys[:, distance] = pair_hashes << _SLOT_BITS | WORD_SLOTS + (
            pair_hashes & (PAIR_SLOTS - 1)
        )
    return Ragged(keys.ravel(), 3 * words.offsets)


def _keys_to_slots(keys: Ragged) -> Ragged:
    return Ragged(keys.values.astype(np.int32) & ((1 << _SLOT_BITS) - 1), keys.offsets)


def _within(keys: Ragged, slots: np.ndarray) -> Ragged:
    return keys.where(np.isin(_keys_to_slots(keys).values, slots, kind="table"))


def _find_keys_in_slots(examples: DataFrame, slots: np.ndarray) -> np.ndarray:
    """Collect the distinct feature keys in ``examples`` that map to ``slots``; there are only a few per slot."""

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in _read_examples(batches):
            yield pa.record_batch({"key": _within(_feature_keys(words), slots).values})

    return np.sort(
        examples.mapInArrow(extract_keys, "key bigint")
        .distinct()
        .toArrow()["key"]
        .to_numpy()
    )


def _read_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Ragged, list[bool]]]:
    for batch in batches:
        for chunk in chunk_slices(pc.binary_length(batch["words"]).to_numpy()):
            yield Ragged.of_bytes(batch["words"][chunk].to_pylist(), np.uint32), batch[
                "is_toxic"
            ][chunk].to_pylist()


def _feature_values(slots: np.ndarray) -> np.ndarray:
    return np.where(slots < WORD_SLOTS, 1.0, PAIR_VALUE)


def _length_norm(word_counts: np.ndarray) -> np.ndarray:
    """Return a scaling factor that downweights long texts, which match more features by chance."""
    return (np.maximum(word_counts, 50) / 100) ** -0.25


def _train_shard(
    training: TrainingConfig, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run one online training pass over a shard and yield the accumulator deltas for each block of slots."""
    initial_state = _unpack_coordinates([shared.value])
    z, root_n = state = initial_state.copy()
    for words, labels in _read_examples(batches):
        features = _keys_to_slots(_feature_keys(words)).distinct()
        for slots, scale, is_toxic in zip(
            features.rows(), _length_norm(words.sizes), labels, strict=True
        ):
            values = np.append(scale * _feature_values(slots), 1.0)
            slots = np.append(slots, INTERCEPT)
            old_z, old_root_n = z[slots], root_n[slots]
            weights = training.weights(old_z, old_root_n)
            probability = (1 + math.tanh((weights * values).sum() / 2)) / 2
            gradient = (
                (probability - 1) * training.toxic_weight if is_toxic else probability
            ) * values
            root_n[slots] = new_root_n = np.sqrt(old_root_n**2 + gradient**2)
            z[slots] = (
                old_z + gradient - (new_root_n - old_root_n) / training.alpha * weights
            )
    state -= initial_state
    for first_slot in range(0, INTERCEPT + 1, _BLOCK_SLOTS):
        deltas = _pack_coordinates(
            state[:, first_slot : first_slot + _BLOCK_SLOTS], first_slot
        )
        yield pa.record_batch(
            {"block": pa.array([first_slot], pa.int32()), "coordinates": [deltas]}
        )


def _sum_updates(changes: pa.Table) -> pa.Table:
    first_slot = changes["block"][0].as_py()
    return pa.table(
        {
            "coordinates": [
                _pack_coordinates(
                    _unpack_coordinates(
                        changes["coordinates"].to_pylist(), first_slot, _BLOCK_SLOTS
                    ),
                    first_slot,
                )
            ]
        }
    )


def _pack_coordinates(state: np.ndarray, first_slot: int = 0) -> bytes:
    """Serialise the non-zero coordinates of a dense accumulator array."""
    nonzero = np.flatnonzero(state.any(axis=0))
    return np.rec.fromarrays(
        [first_slot + nonzero, *state[:, nonzero]], dtype=_COORDINATE
    ).tobytes()


def _unpack_coordinates(
    buffers: list[bytes], first_slot: int = 0, size: int = INTERCEPT + 1
) -> np.ndarray:
    """Deserialise packed coordinates and sum them into a dense accumulator array."""
    z, root_n = state = np.zeros((2, size), np.float32)
    for buffer in buffers:
        coordinates = np.frombuffer(buffer, _COORDINATE)
        z[coordinates["slot"] - first_slot] += coordinates["z"]
        root_n[coordinates["slot"] - first_slot] += coordinates["root_n"]
    return state
