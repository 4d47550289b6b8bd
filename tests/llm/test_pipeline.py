import corpus_pipeline
from tests.llm.support import collect_by_id, documents, replace_words, prose


def test_pipeline_applies_all_stages_in_sequence(spark, tmp_path, processor):
    item = prose("item", 20)
    # The token and the corrupted text are synthetic test data.
    texts = [
        prose(0, 200),
        replace_words(prose(0, 200), 100),
        prose(0, 200).upper().replace(" ", " | "),
        "too short",
        f"{prose(1, 80)} {item}",
        f'{prose(2, 80)} token = "Zx81Qw72Er63Ty54"',
        prose(3, 80),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    rows = collect_by_id(corpus_pipeline.run(spark, str(tmp_path)))
    assert {doc_id: row.text for doc_id, row in rows.items()} == {
        0: texts[0],
        5: f'{prose(2, 80)} token = "<secret>"',
        6: texts[6],
    }
    assert all(
        row.token_ids == processor.encode(row.text) and row.n_chars == len(row.text)
        for row in rows.values()
    )
