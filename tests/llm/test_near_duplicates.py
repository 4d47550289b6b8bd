import random

import pytest

from tests.llm.support import (
    collect_by_id,
    expected_components,
    documents,
    replace_words,
    prose,
    read_texts,
    shingle_set,
)
from tillwise.llm import near_duplicates, queries
from tillwise.llm.components import connected_components
from tillwise.llm.near_duplicates import NearDedupConfig, cluster_near_duplicates


def cluster_labels(spark, texts, config):
    return {
        row.doc_id: row.component_id
        for row in cluster_near_duplicates(documents(spark, texts), config).collect()
    }


@pytest.fixture
def tile_rows(monkeypatch):
    """Record how many shingle sets each search shuffles to compare unmatched members of large groups with the rest."""
    counts = []
    original_open_tiles = near_duplicates._open_tiles

    def open_tiles_spy(*args):
        tiles_df = original_open_tiles(*args)
        counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_open_tiles", open_tiles_spy)
    return counts


def test_clusters_match_all_pairs_comparison(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    rows = collect_by_id(queries.near_duplicates(spark, corpus_dir))
    expected = expected_components(texts, 85)
    assert len(set(expected.values())) < len(texts)
    for doc_id, text in texts.items():
        assert rows[doc_id] == (
            doc_id,
            len(shingle_set(text)),
            expected[doc_id],
            expected[doc_id] == doc_id,
        )


@pytest.mark.parametrize(
    "search",
    [
        NearDedupConfig(85),
        NearDedupConfig(85, leaf_size=4, depths=(1, 3), block_size=16),
    ],
)
def test_clusters_large_group_near_threshold_regardless_of_partitioning(
    spark, many_slices, search
):
    rng = random.Random(4)
    base_text = prose("base", 150)
    variants = [
        replace_words(base_text, *rng.sample(range(150), rng.randint(1, 4)))
        for _ in range(400)
    ]
    texts = [*variants, *[variants[0]] * 200, *(prose(seed, 30) for seed in range(50))]
    expected = expected_components(dict(enumerate(texts)), 85)
    assert 60 < len(set(expected.values())) < 400
    assert cluster_labels(spark, texts, search) == expected


def test_skips_pairwise_comparison_for_documents_sharing_only_a_template(
    spark, tile_rows
):
    texts = [f"{prose('template', 200)} {prose(seed, 20)}" for seed in range(600)]
    assert cluster_labels(
        spark, texts, NearDedupConfig(85, leaf_size=16, block_size=32)
    ) == {n: n for n in range(600)}
    assert tile_rows == [0]


def test_clusters_copies_transitively_through_their_original(spark):
    original = prose("original", 200)
    texts = [
        *(f"{original} {prose(seed, 20 + seed % 20)}" for seed in range(300)),
        original,
    ]
    expected = expected_components(dict(enumerate(texts)), 85)
    assert 50 < len(set(expected.values())) < 150
    assert (
        cluster_labels(spark, texts, NearDedupConfig(85, leaf_size=16, block_size=32))
        == expected
    )


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    originals = [prose(seed, 104).split() for seed in range(200)]
    texts = [
        " ".join(words[:length]) for words in originals[:100] for length in (104, 89)
    ]
    texts += [
        " ".join(words[:length]) for words in originals[100:] for length in (104, 88)
    ]
    assert cluster_labels(spark, texts, NearDedupConfig(85)) == {
        n: n - n % 2 if n < 200 else n for n in range(400)
    }


def test_connected_components_handles_long_paths_and_star_graphs(spark, many_slices):
    path = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, spoke) for spoke in range(1000, 1100)),
        (7, 7),
        (5000, 5000),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    ).collect()
    assert sorted(actual) == [(node, 0) for node in range(1, 300)] + [
        (n, 1000) for n in (*range(1001, 1100), 2000)
    ]
