"""Test corpus queries that have a SQL equivalent against DuckDB."""

import duckdb
import pytest

from pricelake.llm.queries import (
    archived_pages,
    exact_duplicates,
    near_duplicate_components,
    sql_statement,
)
from tests.support import assert_same_table


@pytest.mark.parametrize(
    "query", [exact_duplicates, near_duplicate_components, archived_pages]
)
def test_query_matches_duckdb_result(spark, small_data, query):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.read_parquet(f"{small_data}/{table}.parquet").create_view(table)
    assert_same_table(
        query(spark, small_data),
        connection.sql(sql_statement(query.__name__)).to_arrow_table(),
    )
