"""Tests that I/O per batch or read does not grow with offset store size or job age."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from streamledger import schemas
from streamledger.operators.nodes import NODE_COLUMNS, get_range_nodes
from streamledger.sources.offset_store import NODES, OffsetStore
from streamledger.streaming.consumer import Consumer
from streamledger.streaming.records import CleanLogJob, CommitOffsetsJob
from tests.builders import Inbox, make_df, make_message
from tests.compare import rows


def count_rows_per_commit(table_dir: Path) -> list[int]:
    return [
        pq.read_table(commit_dir).num_rows
        for commit_dir in sorted(table_dir.glob("commit_id=*"))
    ]


@pytest.fixture
def store(spark, tmp_path):
    """Return an offset store with 100,000 range nodes across 1,000 consumer groups."""
    store = OffsetStore(spark, str(tmp_path / "store"))
    columns = ["string(id div 100)", "'feed'", "int(id % 100)", "int(null)", "0L", "0L"]
    store.ledger.replace(
        NODES, spark.range(100_000).selectExpr(columns).toDF(*NODE_COLUMNS)
    )
    return store


def test_batch_writes_only_changed_offset_ranges(spark, store, tmp_path):
    consumer = Consumer(
        store, make_df(spark, [("7", "feed", 100)], schemas.SUBSCRIPTIONS), "7"
    )
    source = Inbox(tmp_path / "inbox").add([make_message(4, 0, partition_no=3)])
    CommitOffsetsJob(spark, str(tmp_path / "output"), consumer).drain(source)
    # One commit each for the initial load, the topic registration and the batch.
    assert count_rows_per_commit(tmp_path / "store" / "nodes") == [100_000, 1, 1]
    assert rows(get_range_nodes(store.nodes()).filter("until_offset > 0")) == [
        ("7", "feed", 3, 0, 5)
    ]
