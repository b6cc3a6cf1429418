"""The registered corpus queries against SQL statements of their results."""

import os

import duckdb
import pytest

from staygate.llm import queries
from tests.statements import assert_same


@pytest.fixture(params=["scale", "odd"])
def tables(request, sf_dir, odd_dir):
    return sf_dir if request.param == "scale" else odd_dir


@pytest.mark.parametrize("query,statement,table_names", [
    (queries.benchmark_search, queries.BENCHMARK_SEARCH_SQL, ["documents", "benchmark"]),
    (queries.vector_top_scores, queries.VECTOR_TOP_SCORES_SQL, ["embeddings"]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_query_matches_statement(spark, tables, query, statement, table_names):
    con = duckdb.connect()
    for name in table_names:
        con.execute(f"CREATE VIEW {name} AS FROM '{os.path.join(tables, name)}.parquet'")
    assert_same(query(spark, tables), con, statement)
