"""Test query plan properties needed to scale to a large corpus, including the plans of intermediate tables."""

import pytest

from tillwise.llm import queries, rows


@pytest.mark.parametrize(
    "query", [queries.personal_data, queries.secrets, queries.contamination]
)
def test_pattern_scans_avoid_python_workers_and_cross_joins(
    spark, small_dir, monkeypatch, capsys, query
):
    original_materialize = rows.materialize

    def explain_and_materialize(df):
        df.explain()
        return original_materialize(df)

    monkeypatch.setattr(rows, "materialize", explain_and_materialize)
    query(spark, small_dir).explain()
    plans = capsys.readouterr().out
    assert "FileScan" in plans
    assert not any(
        operator in plans
        for operator in ("Python", "Pandas", "Arrow", "RDD", "Cartesian", "NestedLoop")
    )
