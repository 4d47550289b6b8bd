import numpy as np

from tests.llm.support import (
    expected_quality_counts,
    collect_by_id,
    documents,
    prose,
    read_texts,
)
from tillwise.llm import queries
from tillwise.llm.quality import ABSTAIN, AGAINST, FOR, RULES, LabelModel, score_quality


def test_counts_match_python_reference(spark, corpus_dir):
    rows = collect_by_id(queries.quality(spark, corpus_dir))
    for doc_id, text in read_texts(corpus_dir).items():
        row = rows[doc_id]
        assert row[1:6] == expected_quality_counts(text), text
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_predictions_agree_with_held_out_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    pdf = (
        queries.quality(spark, medium_dir)
        .join(labels_df, "doc_id")
        .where("not base_failed")
        .toPandas()
    )
    assert (
        pdf[pdf.quality == 1].kept.mean() > 0.99
        and pdf[pdf.quality == 0].kept.mean() < 0.05
    )


def test_label_model_recovers_rule_accuracies_from_votes():
    rng = np.random.default_rng(7)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random(50_000) < 0.7
    votes = np.where(
        is_good[:, None] == (rng.random((50_000, 5)) < accuracies), FOR, AGAINST
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.from_patterns(
        RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert np.allclose(
        [*model.accuracies().values(), model.good_share], [*accuracies, 0.7], atol=0.02
    )


def test_keeps_documents_that_fail_only_one_rule(spark):
    clean = [prose(seed, 100) for seed in range(40)]
    unpunctuated = [prose(-seed, 100).replace(".", "") for seed in range(1, 11)]
    # Deliberately corrupted for the test.
    corrupted = [
        prose(seed, 100).replace(" ", filler)
        for seed in range(5)
        for filler in (" | ", "### ")
    ]
    for texts in (clean + unpunctuated + corrupted, clean + unpunctuated, corrupted):
        assert [
            row.kept for row in score_quality(documents(spark, texts)).collect()
        ] == [t not in corrupted for t in texts]
