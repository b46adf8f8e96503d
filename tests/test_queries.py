"""Compare query results with their reference SQL on sample and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from streamledger.queries.catalog import QUERIES, statement_of
from streamledger.sources import tables as table_sources
from streamledger.sources.files import HadoopFileSystem
from tests.compare import assert_same, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if statement_of(name)]


@pytest.fixture(scope="module")
def outcomes(request, spark, as_if_large, data_root, awkward_dir):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    dataset_configs = {
        "sample": (spark, str(data_root / "sf0.01")),
        "awkward": (as_if_large, awkward_dir),
    }

    def run_case(dataset_name: str, query_name: str):
        session, data_dir = dataset_configs[dataset_name]
        return QUERIES[query_name](session, data_dir).toArrow(), run_sql(
            data_dir, statement_of(query_name)
        )

    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.function is test_query_matches_its_statement
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_statement(outcomes, name, tables):
    actual, expected = outcomes[tables, name].result()
    assert expected.num_rows > 0
    assert_same(actual, expected)


def test_only_approximate_and_wall_clock_queries_lack_reference_sql():
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == {
        "arrival_delay_quantiles",
        "sliding_distinct_ids",
        "sliding_count_wall_clock_job",
    }


@pytest.mark.parametrize(
    "name, table",
    [
        ("minute_counts_watermarked", "log_records"),
        ("serve_store_requests", "store_requests"),
    ],
)
def test_large_table_is_streamed_in_ordered_batches(
    spark, awkward_dir, monkeypatch, name, table
):
    size_bytes = HadoopFileSystem(spark, awkward_dir).size(
        f"{awkward_dir}/{table}.parquet"
    )
    monkeypatch.setattr(table_sources, "BATCH_BYTES", size_bytes // 3 + 1)
    assert_same(
        QUERIES[name](spark, awkward_dir), run_sql(awkward_dir, statement_of(name))
    )
