"""Tests for the toxicity classifier. All toxic phrases are synthetic test data."""

import numpy as np

from tests.llm.support import collect_by_id, documents, prose
from tillwise.llm import queries
from tillwise.llm.toxicity import ToxicityModel, TrainingConfig


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def test_held_out_sample_documents_are_ranked_and_flagged(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    pdf = (
        queries.toxicity(spark, medium_dir)
        .join(labels, "doc_id")
        .where("held_out")
        .toPandas()
    )
    toxic = pdf[pdf.toxic == 1]
    non_toxic = pdf[pdf.toxic == 0]
    assert (toxic.score.to_numpy()[:, None] > non_toxic.score.to_numpy()).mean() > 0.85
    assert toxic.predicted.mean() > 0.6 and non_toxic.predicted.mean() < 0.03


def test_sparse_model_learns_word_order_regardless_of_partitioning(spark):
    phrases = ["go {} away", "away {} go", "go {} {} away", "go away"]
    texts = [
        f"{prose(n, 15)} {phrases[n % 4].format(*prose(-n, 2).split())} {prose(n + 0.5, 15)}"
        for n in range(1000)
    ]
    docs = documents(spark, texts)
    labels = make_labels_df(spark, [(n, int(n % 4 in (0, 3))) for n in range(800)])
    config = TrainingConfig(shards=2, epochs=3)
    model = ToxicityModel.fit(docs, labels, config)
    rows = collect_by_id(model.score(docs))
    assert all((rows[n].toxicity > 0.5) == (n % 4 in (0, 3)) for n in range(800, 1000))
    assert len(model.slots) < 20
    assert np.allclose(
        ToxicityModel.fit(docs.repartition(3), labels.union(labels), config).weights,
        model.weights,
    )


def test_scores_default_to_half_without_valid_labels(spark):
    docs = documents(spark, ["some words", None])
    model = ToxicityModel.fit(
        docs,
        make_labels_df(spark, [(0, None), (None, 1), (99, 1)]),
        TrainingConfig(epochs=1),
    )
    assert [row.toxicity for row in model.score(docs).collect()] == [0.5, 0.5]
