import numpy as np

from tests.llm.support import (
    collect_by_id,
    documents,
    replace_words,
    lowercase_tokens,
    prose,
    read_texts,
    word_ngrams,
    expected_duplicate_positions,
)
from tillwise.llm import passages, queries
from tillwise.llm.batches import Ragged, mix
from tillwise.llm.passages import remove_repeated_passages, wide_nodes


def test_compact_windows_cover_each_long_subsequence_once_by_min_hash():
    tokens = Ragged.of_sizes(
        mix(np.random.default_rng(0).integers(1, 40, 300, np.uint64)),
        np.array([200, 0, 100]),
    )
    covered_starts = []
    for left, centre, right in zip(*wide_nodes(tokens, np.uint64(1), 12), strict=True):
        for start in range(max(left, centre - 11), min(centre, right - 12) + 1):
            assert tokens.values[start : start + 12].min() == tokens.values[centre]
            covered_starts.append(start)
    assert sorted(covered_starts) == [*range(189), *range(200, 289)]


def test_removes_all_exact_duplicates_and_removed_passages_match_their_source(
    spark, medium_dir
):
    texts = read_texts(medium_dir)
    rows = collect_by_id(queries.repeated_passages(spark, medium_dir))
    expected = expected_duplicate_positions(texts)
    assert len(expected) > 50
    for doc_id, row in rows.items():
        words = lowercase_tokens(texts[doc_id])
        removed_positions = {
            pos
            for passage in row.repeated_passages
            for pos in range(passage.start, passage.end)
        }
        assert expected[doc_id] <= removed_positions
        assert lowercase_tokens(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert row.n_repeated_words == len(removed_positions)
        for start, end, source_id in row.repeated_passages:
            shingles, source_shingles = word_ngrams(words[start:end], 5), set(
                word_ngrams(lowercase_tokens(texts[source_id]), 5)
            )
            assert source_id < doc_id and end - start >= 50
            assert sum(
                shingle in source_shingles for shingle in shingles
            ) >= 0.75 * len(shingles)


def test_removes_near_duplicate_passages_and_keeps_short_quotations(spark, many_slices):
    passage = prose("passage", 200)
    quotation = prose("quotation", 49)
    texts = [
        f"{prose(0, 80)} {passage} {quotation}",
        f"Before.\n{replace_words(passage, 60, 140)} After.",
        f"A {quotation} B",
    ]
    rows = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert [rows[doc_id].deduplicated_text for doc_id in range(3)] == [
        texts[0],
        "Before.\nAfter.",
        texts[2],
    ]
    assert [rows[doc_id].shares_passage for doc_id in range(3)] == [True, True, False]


def test_finds_exact_duplicate_when_all_its_shingles_occur_earlier(spark):
    passage = prose("passage", 50)
    shingles = [" ".join(ngram) for ngram in word_ngrams(passage.split(), 5)] * 6
    distractors = [
        f"{prose(n, 60)} {shingle} {prose(-n - 1, 60)}"
        for n, shingle in enumerate(shingles)
    ]
    texts = [*distractors, f"one {passage} two", f"three {passage} four"]
    rows = (
        remove_repeated_passages(documents(spark, texts))
        .where("n_repeated_words > 0")
        .collect()
    )
    assert [(row.doc_id, row.deduplicated_text) for row in rows] == [
        (len(texts) - 1, "three four")
    ]


def test_finds_near_duplicate_when_all_source_shingles_occur_earlier(spark):
    passage = prose("passage", 50)
    shingles = [" ".join(ngram) for ngram in word_ngrams(passage.split(), 5)] * 6
    distractors = [
        f"{prose(n, 60)} {shingle} {prose(-n - 1, 60)}"
        for n, shingle in enumerate(shingles)
    ]
    texts = [
        *distractors,
        f"one {passage} two",
        f"three {replace_words(passage, 25)} four",
    ]
    rows = (
        remove_repeated_passages(documents(spark, texts))
        .where("n_repeated_words > 0")
        .collect()
    )
    assert [(row.doc_id, row.deduplicated_text) for row in rows] == [
        (len(texts) - 1, "three four")
    ]
    assert rows[0].repeated_passages == [(1, 51, len(texts) - 2)]


def test_matches_near_duplicates_to_sources_among_less_similar_variants_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(passages, "TILE_SLICES", 8)
    prefix = prose("head", 15)
    suffix = prose("tail", 33)
    variants = [f"{prefix} {prose(i, 2)} {suffix}" for i in range(30)]
    copies = [
        f"before{i} {replace_words(variant, 25)} after{i}"
        for i, variant in enumerate(variants)
    ]
    rows = collect_by_id(remove_repeated_passages(documents(spark, variants + copies)))
    assert [rows[i].repeated_passages for i in range(30)] == [[]] * 30
    assert [rows[30 + i].repeated_passages for i in range(30)] == [
        [(1, 51, i)] for i in range(30)
    ]
