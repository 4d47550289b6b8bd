"""SentencePiece encoding, using a batched Viterbi search, and decoding.

Normalised text is split into words wherever no piece can span two adjacent characters. The distinct words in a chunk
are batched by length and processed one character at a time: the hashes of all substrings ending at that position are
looked up in the sorted piece keys, and a vectorised argmax over the candidates gives each word's backpointer.

For a unigram model the best path is the most likely one. Byte-pair encoding (BPE) scores are merge ranks, whose sum
is meaningless. The BPE result is the only path on which every adjacent pair of pieces is valid, so transitions are
scored by validity. In both cases the ids match SentencePiece's own; user-defined symbols get no special handling.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tillwise.llm.batches import (
    Ragged,
    chunk_slices,
    concat_ranges,
    make_struct_array,
    make_text_udf,
)
from tillwise.llm.piece_model import ABSENT, SPACE, PieceModel, extend_keys, pair_slots
from tillwise.llm.rows import with_struct_fields

# Words are deduplicated per chunk, so larger chunks need fewer searches overall.
_CHUNK_BYTES = 1 << 21


def encode_texts(docs: DataFrame, processor: SentencePieceProcessor) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``is_lossless``, which is true if the ids decode to the original text.

    Encoding is lossless unless normalisation changes the text, the model lacks a character and has no byte fallback,
    or the text contains U+2581, the space marker. A null or empty text has no tokens and is lossless. No BOS or EOS
    token is added. See the package docstring for other edge cases.
    """
    model = PieceModel.of(processor)
    vocab = _Spelling.of(processor)

    def encode(texts: pa.Array) -> pa.Array:
        ids = _encode(processor.normalize(texts.to_pylist()), model, vocab)
        return make_struct_array(
            token_ids=ids.to_lists(),
            n_tokens=ids.sizes,
            is_lossless=pc.equal(vocab.spell(ids), texts),
        )

    encode_udf = make_text_udf(
        encode,
        "token_ids array<int>, n_tokens bigint, is_lossless boolean",
        _CHUNK_BYTES,
    )
    return with_struct_fields(docs, encode_udf("text"))


def decode_tokens(df: DataFrame, processor: SentencePieceProcessor) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column; a null array yields an empty string.

    Control tokens are dropped, null or out-of-range ids are treated as unknown, and invalid UTF-8 becomes U+FFFD.
    """
    vocab = _Spelling.of(processor)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = batch.value_lengths().fill_null(0).to_numpy()
            for chunk in chunk_slices(sizes):
                ids = batch[chunk].flatten().fill_null(ABSENT).to_numpy()
                ids = np.where(
                    (ids >= 0) & (ids < len(vocab.surfaces)), ids, vocab.unknown_id
                )
                yield vocab.spell(Ragged.of_sizes(ids, sizes[chunk]))

    return df.withColumn("decoded_text", decode("token_ids"))


@dataclass(frozen=True)
class _Spelling:
    """A mapping from token ids to bytes, plus the fallback ids for out-of-vocabulary characters."""

    surfaces: pa.Array
    byte_ids: np.ndarray
    unknown_id: int
    dummy_prefix: str

    @classmethod
    def of(cls, processor: SentencePieceProcessor) -> "_Spelling":
        def token_to_bytes(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                return bytes([int(piece[1:-1], 16)])
            is_special = processor.is_control(token_id) or processor.is_unknown(
                token_id
            )
            return (
                processor.decode([token_id])
                if is_special
                else piece.replace(SPACE, " ")
            ).encode()

        byte_ids = filter(
            processor.is_byte,
            (processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)),
        )
        prefix = " " if processor.normalize("a").startswith(SPACE) else ""
        surfaces = pa.array(map(token_to_bytes, range(len(processor))), pa.binary())
        return cls(
            surfaces, np.fromiter(byte_ids, np.int32), processor.unk_id(), prefix
        )

    def spell(self, ids: Ragged) -> pa.Array:
        pieces = pa.ListArray.from_arrays(
            pa.array(ids.offsets, pa.int32()), self.surfaces.take(ids.values)
        )
        joined = pc.binary_join(pieces, b"").to_pylist()
        return pa.array(
            [
                text.decode(errors="replace").removeprefix(self.dummy_prefix)
                for text in joined
            ],
            pa.string(),
        )

    def fill_unknown(self, ids: Ragged) -> Ragged:
        """Replace each ``~code_point`` with its byte ids or, without byte fallback, each run with one unknown id."""
        is_unknown = ids.values < 0
        token_counts = np.ones(len(is_unknown), np.int64)
        if len(self.byte_ids):
            code_points = ~ids.values[is_unknown]
            token_counts[is_unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], code_points, side="right"
            )
            fallback_ids = self.byte_ids[
                np.frombuffer(
                    code_points.tobytes().decode("utf-32-le").encode(), np.uint8
                )
            ]
        else:
            token_counts[1:][
                is_unknown[1:] & is_unknown[:-1] & (np.diff(ids.owners()) == 0)
            ] = 0
            fallback_ids = self.unknown_id
        values = np.repeat(ids.values, token_counts)
        values[values < 0] = fallback_ids
        return Ragged.of_sizes(values, ids.totals(token_counts))


def _encode(normalised_texts: list[str], model: PieceModel, vocab: _Spelling) -> Ragged:
    code_points = np.frombuffer(
        "".join(normalised_texts).encode("utf-32-le"), np.uint32
    )
    text_offsets = np.cumsum([0, *map(len, normalised_texts)])
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = ~model.may_join[pair_slots(code_points[:-1], code_points[1:])]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    word_ids = (
        Ragged(code_points, boundaries)
        .to_binary()
        .dictionary_encode()
        .indices.to_numpy()
    )
    unique_indices = np.zeros(word_ids.max(initial=-1) + 1, np.int64)
    unique_indices[word_ids] = np.arange(len(word_ids))
    lengths = np.diff(boundaries)[unique_indices]
    pieces = _segment_words(
        Ragged.of_sizes(
            code_points[concat_ranges(boundaries[unique_indices], lengths)], lengths
        ),
        model,
    )

    token_counts = pieces.sizes[word_ids]
    word_tokens = Ragged.of_sizes(
        pieces.values[concat_ranges(pieces.offsets[word_ids], token_counts)],
        token_counts,
    )
    return vocab.fill_unknown(
        Ragged(
            word_tokens.values,
            word_tokens.offsets[np.searchsorted(boundaries, text_offsets)],
        )
    )


def _segment_words(words: Ragged, model: PieceModel) -> Ragged:
    """Return the token ids of each word, using ``~code_point`` for out-of-vocabulary characters."""
    ids = np.zeros(len(words.values), np.int32)
    is_piece_end = np.zeros(len(words.values), bool)
    lengths = words.sizes
    for length in np.unique(lengths):
        starts = words.offsets[:-1][lengths == length]
        last_piece, last_start = _viterbi(
            words.values[starts + np.arange(length)[:, None]], model
        )
        word_indices = np.arange(len(starts))
        ends = np.full(len(starts), length)
        while len(word_indices):
            pieces = last_piece[ends, word_indices]
            positions = starts[word_indices] + ends - 1
            ids[positions] = np.where(
                pieces == ABSENT,
                ~words.values[positions].astype(np.int32),
                model.ids[pieces],
            )
            is_piece_end[positions] = True
            ends = last_start[ends, word_indices]
            word_indices = word_indices[ends > 0]
            ends = ends[ends > 0]
    return Ragged(ids, words.offsets).where(is_piece_end)


def _viterbi(
    code_points: np.ndarray, model: PieceModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best path's last piece and its start for each end offset of equal-length words, one per column."""
    length, word_count = code_points.shape
    best_scores = np.zeros((length + 1, word_count))
    last_piece, last_start = np.full((2, length + 1, word_count), ABSENT, np.int32)
    keys = np.zeros((length, word_count), np.uint64)
    word_indices = np.arange(word_count)
    for end in range(1, length + 1):
        starts = slice(max(0, end - model.longest), end)
        keys[starts] = extend_keys(keys[starts], code_points[end - 1])
        pieces = model.probe(keys[starts])
        step_scores = (
            _transition_scores(model, last_piece[starts], pieces)
            if model.merges
            else model.scores[pieces]
        )
        step_scores[-1, pieces[-1] == ABSENT] = model.unknown_score
        path_scores = best_scores[starts] + step_scores
        best_indices = path_scores.argmax(axis=0)
        best_scores[end], last_piece[end] = (
            path_scores[best_indices, word_indices],
            pieces[best_indices, word_indices],
        )
        last_start[end] = starts.start + best_indices
    return last_piece, last_start


def _transition_scores(
    model: PieceModel, prev_pieces: np.ndarray, pieces: np.ndarray
) -> np.ndarray:
    """Return 0 where BPE allows a piece to follow its predecessor in ``prev_pieces``, and -inf elsewhere."""
    is_valid = (pieces != ABSENT) & (model.merges.first_state[pieces] != ABSENT)
    pairs = pa.array(
        prev_pieces[is_valid].astype(np.int64) << 32 | pieces[is_valid]
    ).dictionary_encode()
    unique_pairs = pairs.dictionary.to_numpy()
    scores = np.full(pieces.shape, -np.inf)
    scores[is_valid] = np.where(
        model.may_follow(unique_pairs >> 32, unique_pairs & 0xFFFFFFFF), 0, -np.inf
    )[pairs.indices]
    return scores
