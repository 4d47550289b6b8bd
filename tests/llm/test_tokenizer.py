import random
import struct

from sentencepiece import SentencePieceProcessor

from tests.llm.support import collect_by_id, documents, read_texts
from tillwise.llm import queries
from tillwise.llm.tokenizer import decode_tokens, encode_texts


def unigram_model(piece_scores):
    """Build a SentencePiece unigram model from piece scores by manually serializing its protobuf."""

    def serialize_piece(piece, score, piece_type):
        body = (
            bytes([10, len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 21, score, 24, piece_type)
        )
        return bytes([10, len(body)]) + body

    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(piece, score, 1) for piece, score in piece_scores.items()),
    ]
    return SentencePieceProcessor(model_proto=b"".join(pieces))


def test_token_ids_match_sentencepiece_and_round_trip(spark, corpus_dir, processor):
    rows = collect_by_id(decode_tokens(queries.token_ids(spark, corpus_dir), processor))
    for doc_id, text in read_texts(corpus_dir).items():
        row = rows[doc_id]
        assert row.token_ids == processor.encode(text or ""), text
        assert (row.decoded_text, row.is_lossless, row.n_tokens) == (
            text or "",
            True,
            len(row.token_ids),
        )


def test_encodes_concatenated_pieces_ties_and_long_words(spark, processor):
    rng = random.Random(2)
    joined = [
        processor.decode(rng.choices(range(259, len(processor)), k=30)).replace(" ", "")
        for _ in range(300)
    ]
    indented = [" " * count + "x" for count in range(40)]
    texts = [*joined, *indented, "a" * 3001, "=" * 777, "𝔘\U0010ffff中文", "a▁b"]
    rows = encode_texts(documents(spark, texts), processor).collect()
    assert [row.token_ids for row in rows] == processor.encode(texts)
    assert [row.text for row in rows if not row.is_lossless] == ["a▁b"]


def test_unigram_encoding_selects_most_likely_segmentation(spark):
    rng = random.Random(3)
    subwords = [
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(60)
    ]
    pieces = {*"▁abc", *subwords}
    unigram = unigram_model({piece: -rng.uniform(1, 12) for piece in sorted(pieces)})
    texts = ["".join(rng.choices("aabbcc  ?é", k=40)) for _ in range(200)]

    def log_likelihood(ids):
        return round(sum(map(unigram.get_score, ids)), 3)

    for row in decode_tokens(
        encode_texts(documents(spark, texts), unigram), unigram
    ).collect():
        expected = unigram.encode(row.text)
        assert (sorted(row.token_ids), log_likelihood(row.token_ids)) == (
            sorted(expected),
            log_likelihood(expected),
        )
        assert row.decoded_text == unigram.decode(expected)


def test_decodes_null_control_and_invalid_token_ids(spark, processor):
    hello_ids = processor.encode("Hello")
    sequences = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, 10**6, -5],
        [processor.piece_to_id("<0xFF>")],
    ]
    df = decode_tokens(
        spark.createDataFrame([(ids,) for ids in sequences], "token_ids array<int>"),
        processor,
    )
    assert [row.decoded_text for row in df.collect()] == [
        "",
        "",
        "Hello",
        "Hello" + " ⁇ " * 3,
        "�",
    ]
