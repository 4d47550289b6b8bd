from tests.llm.support import documents
from tillwise.llm.__main__ import main


def test_saves_full_report_and_refuses_to_overwrite(spark, tmp_path):
    documents(spark, ["All rights reserved.", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    argv = ["licenses", str(tmp_path), "--save", f"{tmp_path}/report", "--show", "1"]
    assert [main(argv), main(argv)] == [0, 1]
    report_df = spark.read.parquet(f"{tmp_path}/report").orderBy("doc_id")
    assert [row.base_labels for row in report_df.collect()] == ["reserved", ""]
