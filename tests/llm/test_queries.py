"""Test that queries with a SQL equivalent return the same rows as that SQL in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from skyetl.llm import queries
from skyetl.llm.__main__ import main
from skyetl.llm.statements import load_statement
from tests.llm.conftest import SCHEMAS
from tests.support.comparison import assert_same_rows, collect_rows

QUERIES_WITH_SQL = [
    queries.url_verdicts,
    queries.benchmark_overlap,
    queries.warc_round_trip,
    queries.repeated_passages,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, corpus, query):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(load_statement(query.__name__)))
    actual = query(spark, corpus).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_cli_writes_query_output(spark, odd_corpus, tmp_path):
    main(["page_texts", "--input", odd_corpus, "--output", str(tmp_path / "texts")])
    output_df = spark.read.parquet(str(tmp_path / "texts"))
    assert_same_rows(
        collect_rows(output_df), collect_rows(queries.page_texts(spark, odd_corpus))
    )
