"""SentencePiece vocabulary stored as sorted NumPy arrays for vectorised substring lookups."""

import os
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from tillwise.llm.batches import GOLDEN_RATIO_64

SPACE = "▁"
ABSENT = -1

# As in SentencePiece, an out-of-vocabulary character gets the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

_PAIR_BITS = 20
_BUCKET_BITS = 19


def load_processor(
    model_file: str, model_dir: str | None = None
) -> SentencePieceProcessor:
    """Load ``model_file``, resolving a relative path against ``model_dir`` (default: ``$TOKENIZER_DIR``)."""
    return SentencePieceProcessor(
        model_file=os.path.join(
            model_dir or os.environ.get("TOKENIZER_DIR", ""), model_file
        )
    )


def extend_keys(keys: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Extend each rolling hash key by one code point. The empty string hashes to 0."""
    return (keys + code_points + np.uint64(1)) * GOLDEN_RATIO_64


def pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash pairs of adjacent code points to indices into ``PieceModel.may_join``."""
    return (
        first * np.uint32(0x9E3779B1) + second * np.uint32(0x85EBCA6B)
    ) >> np.uint32(32 - _PAIR_BITS)


@dataclass(frozen=True)
class MergeHistory:
    """The byte-pair encoding (BPE) merge sequence of each piece: one state per merge, starting at ``first_state``.

    A state stores the hash keys of the current first and last symbols and the score of the next merge (-inf in the
    final state). Multiply a key by ``head_shift`` and add ``head_key`` to append the first symbol to it.
    """

    first_state: np.ndarray
    head_key: np.ndarray
    head_shift: np.ndarray
    tail_key: np.ndarray
    next_score: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for a model's pieces, sorted by ``keys``. ``scores`` ends with a -inf sentinel for ``ABSENT``.

    ``directory`` maps a key's leading bits to its only candidate index, or to ``ABSENT`` on a bucket collision.
    """

    keys: np.ndarray
    directory: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    unknown_score: float
    may_join: np.ndarray
    merges: MergeHistory | None

    @classmethod
    def of(cls, processor: SentencePieceProcessor) -> "PieceModel":
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = (
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        )
        ids = {processor.id_to_piece(piece_id): piece_id for piece_id in normal_ids}
        keys = dict(
            sorted(((piece, _key(piece)) for piece in ids), key=lambda entry: entry[1])
        )
        scores = {piece: processor.get_score(ids[piece]) for piece in keys}
        pairs = np.array(
            [
                (ord(left), ord(right))
                for piece in keys
                for left, right in pairwise(piece)
            ],
            np.uint32,
        )
        may_join = np.zeros(1 << _PAIR_BITS, bool)
        may_join[pair_slots(*pairs.reshape(-1, 2).T)] = True
        sorted_keys = np.array([*keys.values()], np.uint64)
        buckets, indices, counts = np.unique(
            _leading_bits(sorted_keys), return_index=True, return_counts=True
        )
        directory = np.zeros(1 << _BUCKET_BITS, np.int32)
        directory[buckets] = np.where(counts == 1, indices, ABSENT)
        return cls(
            keys=sorted_keys,
            directory=directory,
            ids=np.array([ids[piece] for piece in keys], np.int32),
            scores=np.array([*scores.values(), -np.inf], np.float32),
            longest=max(map(len, keys)),
            unknown_score=min(scores.values()) - _UNKNOWN_PENALTY,
            may_join=may_join,
            merges=None if _is_unigram(processor) else _merge_history(keys, scores),
        )

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key in the sorted vocabulary, or ``ABSENT`` if it is not found."""
        indices = self.directory[_leading_bits(keys)].astype(np.intp)
        has_collision = indices == ABSENT
        indices[has_collision] = np.searchsorted(self.keys[:-1], keys[has_collision])
        return np.where(self.keys[indices] == keys, indices, ABSENT)

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each concatenated pair of pieces back into the same two pieces.

        Replays both pieces' merges, highest score first, and rejects the pair if a merge across their boundary
        ever takes priority.
        """
        history = self.merges
        allowed = np.ones(len(left), bool)
        pending = np.flatnonzero((left != ABSENT) & (right != ABSENT))
        left = history.first_state[left[pending]]
        right = history.first_state[right[pending]]
        while len(pending):
            boundary_score = self.scores[
                self.probe(
                    history.tail_key[left] * history.head_shift[right]
                    + history.head_key[right]
                )
            ]
            left_score = history.next_score[left]
            right_score = history.next_score[right]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[pending[crosses_boundary]] = False
            active = ~crosses_boundary & np.isfinite(
                np.maximum(left_score, right_score)
            )
            left = (left + (left_score >= right_score))[active]
            right = (right + (left_score < right_score))[active]
            pending = pending[active]
        return allowed


def _leading_bits(keys: np.ndarray) -> np.ndarray:
    return (keys >> (64 - _BUCKET_BITS)).view(np.int64)


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which other model types do not support."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


def _key(piece: str) -> int:
    key, base = 0, int(GOLDEN_RATIO_64)
    for character in piece:
        key = (key + ord(character) + 1) * base % 2**64
    return key


def _merge_history(keys: dict[str, int], scores: dict[str, float]) -> MergeHistory:
    """Build each piece's BPE merge sequence. Unreachable pieces get ``ABSENT`` as their first state."""
    shifts = [
        pow(int(GOLDEN_RATIO_64), length, 2**64)
        for length in range(max(map(len, keys)) + 1)
    ]
    first_states, states = [], []
    for piece in keys:
        symbols, first_state = list(piece), len(states)
        while True:
            merge_scores = [
                scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
            ]
            best_score = max(merge_scores, default=-np.inf)
            head, tail = symbols[0], symbols[-1]
            states.append(
                (
                    keys.get(head) or _key(head),
                    shifts[len(head)],
                    keys.get(tail) or _key(tail),
                    best_score,
                )
            )
            if best_score == -np.inf:
                break
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        first_states.append(first_state if len(symbols) == 1 else ABSENT)
    *boundary_fields, next_scores = zip(*states, strict=True)
    return MergeHistory(
        np.array(first_states),
        *np.array(boundary_fields, np.uint64),
        np.array(next_scores, np.float32)
    )
