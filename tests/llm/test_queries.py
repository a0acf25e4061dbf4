"""Test that queries expressible in SQL return the same rows as their reference SQL."""

import duckdb
import pytest

from curricle.llm import queries
from tests.support import to_multiset


@pytest.mark.parametrize(
    "query",
    [queries.common_lines, queries.shingle_components],
    ids=lambda query: query.__name__,
)
def test_corpus_query_matches_sql(spark, data_dir, query):
    folder = data_dir / "sf0.01"
    result_df = query(spark, str(folder))
    with duckdb.connect() as connection:
        connection.read_parquet(str(folder / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(queries.read_reference_sql(query.__name__))
        assert result_df.columns == expected.columns
        assert to_multiset(result_df) == to_multiset(expected.fetchall())
