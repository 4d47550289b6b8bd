import random

import pytest

from tests.llm.support import (
    collect_by_id,
    documents,
    expected_contamination,
    prose,
    read_texts,
    sha256,
)
from tillwise.llm import queries
from tillwise.llm.decontamination import MAX_BROADCAST_BYTES, find_contamination


def test_contamination_matches_brute_force_ngram_lookup(spark, corpus_dir):
    expected = expected_contamination(
        read_texts(corpus_dir), read_texts(corpus_dir, "benchmark").items()
    )
    for doc_id, row in collect_by_id(queries.contamination(spark, corpus_dir)).items():
        n_words, n_hit, item_ids = expected.pop(doc_id)
        assert row[1:] == (
            n_words,
            n_hit,
            len(item_ids),
            sha256(sorted(map(str, item_ids))),
            n_hit > 0,
        )
    assert not expected


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_finds_all_ngram_matches_with_tied_hashes(
    spark, configure, max_broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(6)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 80))) for _ in range(150)] + [
        "a " * 500
    ]
    items = [
        (item_id, " ".join(rng.choices("ab", k=rng.randint(8, 14))))
        for item_id in range(12)
    ]
    items += [items[0], (None, "A, " * 10)]
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    rows = find_contamination(
        documents(spark, texts), benchmark_df, max_broadcast_bytes=max_broadcast_bytes
    ).collect()
    actual = {row.doc_id: (row.n_words, row.n_hit, row.leaked_items) for row in rows}
    assert actual == expected_contamination(dict(enumerate(texts)), items)


def test_matches_cover_full_shared_span_and_require_ten_words(spark):
    item_words = prose("item", 40).split()
    docs = documents(
        spark,
        [
            " ".join(["x", "y", *item_words[5:30], "z", *item_words[:10]]).upper(),
            " ".join(item_words[:9]),
        ],
    )
    benchmark_df = spark.createDataFrame(
        [(1, " ".join(item_words))], "item_id bigint, text string"
    )
    rows = collect_by_id(find_contamination(docs, benchmark_df))
    assert (rows[0].leaked_spans, rows[1].leaked_spans) == ([(2, 27), (28, 38)], [])
    assert [
        row.n_hit for row in find_contamination(docs, benchmark_df.limit(0)).collect()
    ] == [0, 0]
