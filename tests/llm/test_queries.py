import duckdb
import pyarrow as pa
import pytest

from eventlayers.llm import queries, queries_sql
from tests.equivalence import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.exact_dedup, queries_sql.EXACT_DEDUP),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.license_scan, queries_sql.LICENSE_BASE_PLACES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, medium_data, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{medium_data}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(sql))
    assert_same_rows(
        query(spark, medium_data).select(*expected.column_names).toArrow(), expected
    )
