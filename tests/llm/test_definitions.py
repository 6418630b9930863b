"""Compare the corpus queries that can be expressed in plain SQL with their reference SQL."""

import duckdb
import pytest

from holdfast.llm import queries
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query", [queries.nearest_vectors, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, sample_data, query):
    source = sample_data / "sf0.001"
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        expected = connection.sql(
            queries.read_reference_sql(query.__name__)
        ).to_arrow_table()
    assert_same_rows(query(spark, str(source)), expected)
