import pytest

from tests.support import assert_matches_sql
from tillwise.llm import queries, queries_sql

SQL_REFERENCE_CASES = {
    "near_duplicates": (queries.near_duplicates, queries_sql.NEAR_DUPLICATES_SQL),
    "contamination": (queries.contamination, queries_sql.CONTAMINATION_SQL),
}


@pytest.mark.parametrize("name", SQL_REFERENCE_CASES)
def test_report_matches_sql_reference(spark, corpus_dir, name):
    query, reference_sql = SQL_REFERENCE_CASES[name]
    assert_matches_sql(query(spark, corpus_dir), corpus_dir, reference_sql)
