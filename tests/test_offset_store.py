"""Tests for the offset store lifecycle and the jobs that update stored offsets."""

import json

import pytest

from streamledger import schemas
from streamledger.jobs import positions
from streamledger.operators import requests
from streamledger.operators.nodes import (
    dump_nodes,
    get_range_nodes,
    get_topic_nodes,
    parse_valid_nodes,
)
from streamledger.operators.request_queue import apply_requests
from streamledger.sources.offset_store import NODES, OffsetStore
from streamledger.sources.tables import read_table
from tests.builders import START, at, to_compact_json, make_df, make_message
from tests.compare import assert_same, rows

STORED_RANGE_COLUMNS = ("partition_no", "from_offset", "until_offset")


@pytest.fixture
def store(spark, tmp_path):
    return OffsetStore(spark, str(tmp_path / "store"))


def populate_store(store, *ranges):
    nodes = [
        ("g", "feed", partition_no, None, *offsets) for partition_no, *offsets in ranges
    ]
    store.ledger.replace(NODES, make_df(store.ledger.spark, nodes, schemas.NODES))


def read_stored_ranges(store):
    return rows(get_range_nodes(store.nodes()), *STORED_RANGE_COLUMNS)


def make_request(request_id, kind, partition_no=None, offsets=(None, None), count=None):
    return (request_id, kind, "g", "feed", partition_no, *offsets, count)


def test_topic_lifecycle_from_registration_to_deletion(spark, store):
    def apply(operation, *request_rows):
        store.apply(make_df(spark, request_rows, schemas.STORE_REQUESTS), operation)

    empty_ranges = [(partition_no, 0, 0) for partition_no in range(5)]
    apply(requests.register_topics, make_request(1, "register", count=5))
    assert read_stored_ranges(store) == empty_ranges

    apply(
        requests.add_ranges,
        make_request(2, "add", 5, (0, 0)),
        make_request(3, "add", 5, (1, 1)),
    )
    assert read_stored_ranges(store) == [*empty_ranges, (5, 0, 0)]
    assert rows(get_topic_nodes(store.nodes())) == [("g", "feed", 5)]

    apply(
        requests.update_ranges,
        make_request(4, "update", 5, (100, 2000)),
        make_request(5, "update", 5),
    )
    assert read_stored_ranges(store) == [*empty_ranges, (5, 100, 2000)]

    apply(requests.delete_ranges, make_request(6, "delete_range", 5, (0, 0)))
    assert read_stored_ranges(store) == empty_ranges

    apply(
        requests.delete_topics,
        make_request(7, "delete_topic", 3),
        make_request(8, "delete_topic"),
    )
    assert rows(store.nodes()) == []
    assert rows(store.rejected_requests(), "request_id", "reason") == [
        (3, "range_exists"),
        (5, "malformed"),
        (8, "unknown_topic"),
    ]


def test_rerun_skips_processed_requests(spark, store):
    # The rejected update would succeed if it were applied again.
    queue = [make_request(1, "update", 0, (5, 9)), make_request(2, "register", count=1)]
    for _ in range(2):
        store.apply(make_df(spark, queue, schemas.STORE_REQUESTS))
    assert read_stored_ranges(store) == [(0, 0, 0)]
    assert rows(store.outcomes(), "request_id", "reason") == [
        (1, "unknown_range"),
        (2, None),
    ]


@pytest.mark.parametrize(
    "kind, operation",
    [
        ("register", requests.register_topics),
        ("add", requests.add_ranges),
        ("update", requests.update_ranges),
        ("delete_range", requests.delete_ranges),
        ("delete_topic", requests.delete_topics),
    ],
)
def test_bulk_outcomes_match_sequential_outcomes(
    spark, store, awkward_dir, kind, operation
):
    nodes = store.load_dump(read_table(spark, awkward_dir, "store_nodes")).nodes()
    requests_df = read_table(spark, awkward_dir, "store_requests")
    bulk_outcomes = operation(nodes, requests_df).outcomes
    sequential_outcomes = apply_requests(
        nodes, requests_df.filter(requests.is_kind(kind))
    ).outcomes
    assert_same(bulk_outcomes, sequential_outcomes.select(*bulk_outcomes.columns))


def test_nodes_round_trip_through_storage_format(spark):
    nodes = make_df(
        spark,
        [
            ("g", "topic-in", None, 5, None, None),
            ("g", "topic-in", 2, None, 1195, 2**63 - 1),
        ],
        schemas.NODES,
    )
    assert rows(dump_nodes(nodes)) == [
        ("/offsets/g/topic-in", '{"topic":"topic-in","partitionNum":5}'),
        (
            "/offsets/g/topic-in/2",
            to_compact_json(
                partition=2, topic="topic-in", untilOffset=2**63 - 1, fromOffset=1195
            ),
        ),
    ]
    assert_same(parse_valid_nodes(dump_nodes(nodes)), nodes)


def test_invalid_documents_are_quarantined_with_reasons(spark, store):
    # The documents are corrupted on purpose.
    def make_range_json(**overrides):
        valid = {"topic": "t", "partition": 0, "fromOffset": 1, "untilOffset": 2}
        return to_compact_json(**valid | overrides)

    invalid = [
        ("/offsets/a/t/lock", make_range_json(), "bad_path"),
        ("/offsets/b/t/0", None, "no_document"),
        ("/offsets/c/t/0", make_range_json(untilOffset="2"), "unreadable_document"),
        ("/offsets/d/t/0", make_range_json(topic="T"), "wrong_topic"),
        ("/offsets/e/t/1", make_range_json(), "wrong_partition"),
        ("/offsets/f/t/0", make_range_json(fromOffset=3), "bad_range"),
        (
            "/offsets/g/t",
            to_compact_json(topic="t", partitionNum=0),
            "bad_partition_count",
        ),
    ]
    dump = make_df(
        spark, [(path, data, 0, START) for path, data, _ in invalid], schemas.STORE_DUMP
    )
    assert rows(store.load_dump(dump).invalid_nodes()) == invalid
    assert rows(store.nodes()) == []

    populate_store(store, (0, 1, 2))
    assert read_stored_ranges(store.seed(dump)) == [(0, 1, 2)]


def test_initialization_resumes_at_until_offset_and_preserves_existing_ranges(
    spark, store
):
    populate_store(store, (1, 1195, 33408))
    subscriptions = make_df(
        spark, [("g", "feed", 2), ("g", "void", 0)], schemas.SUBSCRIPTIONS
    )
    columns = ("partition_no", "start_offset", "new_range", "new_topic")

    first = positions.initialize_offsets(store, subscriptions)
    assert rows(first, *columns) == [(0, 0, True, True), (1, 33408, False, True)]
    second = positions.initialize_offsets(store, subscriptions)
    assert rows(second, *columns) == [(0, 0, False, False), (1, 33408, False, False)]

    assert read_stored_ranges(store) == [(0, 0, 0), (1, 1195, 33408)]
    assert rows(store.ledger.read(positions.INVALID_SUBSCRIPTIONS)) == [
        ("g", "void", 0)
    ]
    files = store.ledger.read(positions.START_DOCUMENTS).inputFiles()
    assert [json.loads(line) for (line,) in rows(spark.read.text(files))] == [
        {"consumer_group": "g", "start_offsets": {"feed": {"0": 0, "1": 33408}}}
    ]


def test_seek_to_time_stores_empty_ranges_at_target_offsets(spark, store):
    populate_store(store, (0, 11, 13), (1, 3, 4))
    log = make_df(
        spark, [make_message(10, 0), make_message(11, 30), make_message(12, 5)]
    )
    positions.seek_to_time(store, log, at(30))
    assert read_stored_ranges(store) == [(0, 11, 11), (1, 4, 4)]


def test_reset_updates_only_out_of_range_offsets(spark, store):
    populate_store(store, (0, 1, 2), (1, 9, 11), (2, 50, 60), (3, 1, 2))
    log = make_df(
        spark, [make_message(10, 0, partition_no=number) for number in range(3)]
    )
    positions.reset_out_of_range(store, log)
    assert read_stored_ranges(store) == [
        (0, 11, 11),
        (1, 9, 11),
        (2, 11, 11),
        (3, 1, 2),
    ]


def test_restore_produces_valid_store_with_offsets_as_of_timestamp(spark, store):
    history = [(0, 0, 5, 0), (0, 5, 9, 10), (0, 9, 20, 11), (2, 8, 3, 0)]
    commits = [
        (seq, seq, 1, "g", "feed", *offset_range, at(second))
        for seq, (*offset_range, second) in enumerate(history)
    ]
    positions.restore_offsets(
        store, make_df(spark, commits, schemas.OFFSET_COMMITS), at(10)
    )
    assert read_stored_ranges(store) == [(0, 5, 9), (2, 3, 3)]
    assert_same(parse_valid_nodes(dump_nodes(store.nodes())), store.nodes())
