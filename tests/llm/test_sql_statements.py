"""Check that each query with a reference SQL statement returns the same columns and rows as that SQL."""

import duckdb
import pytest

from marketlens.llm import queries, sql
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.language_model_scores: sql.LANGUAGE_MODEL_SCORES,
    queries.repeated_passages: sql.REPEATED_PASSAGES,
    queries.archived_pages: sql.ARCHIVED_PAGES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample, query):
    result = query(spark, sample)
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
        expected = connection.sql(SQL_BY_QUERY[query])
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
