"""Check corpus queries that have a SQL equivalent against DuckDB."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hitloom.llm import queries, queries_sql
from tests.compare import assert_same_rows, connect_duckdb
from tests.llm.corpus import make_edge_case_docs, read_table_rows

QUERIES_WITH_SQL = (
    "repeated_lines",
    "repeated_passages",
    "benchmark_overlap",
    "near_duplicate_texts",
)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory, small_data_dir):
    """Write the small corpus and edge-case texts to a temporary directory with unique document IDs."""
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        text
        for _, text in read_table_rows(small_data_dir, "documents", "doc_id", "text")
        + make_edge_case_docs()
    ]
    texts = [text for text in texts if len(text or "") < 100_000]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        pq.read_table(f"{small_data_dir}/benchmark.parquet"),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, corpus_dir, name):
    expected = (
        connect_duckdb(corpus_dir)
        .sql(getattr(queries_sql, name.upper()))
        .to_arrow_table()
    )
    assert_same_rows(getattr(queries, name)(spark, corpus_dir), expected)
