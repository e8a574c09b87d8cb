"""Test corpus queries against their SQL equivalents, where available."""

import pytest

from crashmart.llm import queries, queries_sql
from tests.comparison import assert_same_rows, run_sql

SQL_BY_QUERY = {
    queries.quality_verdicts: queries_sql.QUALITY_BASE_COUNTS,
    queries.embedding_near_duplicates: queries_sql.EMBEDDING_NEAR_DUPLICATES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    expected = run_sql(SQL_BY_QUERY[query], sample_dir)
    assert_same_rows(query(spark, sample_dir).select(expected.column_names), expected)
