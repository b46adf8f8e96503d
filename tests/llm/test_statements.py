"""Compare corpus queries with their equivalent SQL on the sample tables."""

import duckdb
import pytest

from streamledger.llm import queries
from tests.compare import assert_same


@pytest.mark.parametrize(
    "query, statement, table",
    [
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL, "embeddings"),
        (
            queries.near_duplicate_classes,
            queries.NEAR_DUPLICATE_CLASSES_SQL,
            "documents",
        ),
    ],
    ids=["nearest_vectors", "near_duplicate_classes"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement, table):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / f"{table}.parquet")).to_view(table)
        assert_same(
            query(spark, str(data_dir)), connection.sql(statement).to_arrow_table()
        )
