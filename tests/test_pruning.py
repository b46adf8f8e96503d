"""Tests that offset filters are pushed down to Parquet scans without dropping requested records."""

import random
import re

import pytest
from pyspark.sql.functions import col

from streamledger import schemas
from streamledger.operators.reading import replay_ranges, resume_topics
from streamledger.plans.probes import scan_filter
from streamledger.plans.pruning import start_offsets_filter, offset_ranges_filter
from streamledger.queries.catalog import QUERIES
from streamledger.sources.offset_store import NODES, OffsetStore
from streamledger.streaming.consumer import Consumer, ConsumerRun
from tests.builders import Inbox, make_df, make_message
from tests.compare import rows

STARTS_SCHEMA = "topic string, partition_no int, start_offset bigint"
PUSHED_FILTER_PATTERN = r"PushedFilters: \[.*GreaterThanOrEqual\(log_offset,"


def make_first_record_ranges(starts):
    return starts.selectExpr(
        "*", "start_offset AS from_offset", "start_offset + 1 AS until_offset"
    )


@pytest.fixture(scope="module")
def verbose(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10**6)
    return session


@pytest.mark.parametrize(
    "name", ["read_from_offsets", "read_from_latest", "replay_ranges"]
)
def test_read_queries_push_down_offset_filters(verbose, data_root, capsys, name):
    QUERIES[name](verbose, str(data_root / "sf0.001")).explain("formatted")
    assert re.search(PUSHED_FILTER_PATTERN, capsys.readouterr().out)


def test_resumed_stream_pushes_down_start_offset(verbose, tmp_path, capsys):
    store = OffsetStore(verbose, str(tmp_path / "store"))
    store.ledger.replace(
        NODES, make_df(verbose, [("g", "feed", 0, None, 0, 77)], schemas.NODES)
    )
    consumer = Consumer(
        store, make_df(verbose, [("g", "feed", 1)], schemas.SUBSCRIPTIONS)
    )
    source = Inbox(tmp_path / "log").add([make_message(76, 0), make_message(77, 1)])
    stream = ConsumerRun(consumer, str(tmp_path / "output"), source).stream()
    writer = stream.writeStream.format("noop").trigger(availableNow=True)
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    query.explain()
    assert re.search(PUSHED_FILTER_PATTERN + "77", capsys.readouterr().out)


def test_offset_filters_are_pushed_down_with_many_topics(verbose, tmp_path, capsys):
    starts = verbose.range(6000).selectExpr(
        "format_string('t%04d', id) AS topic",
        "0 AS partition_no",
        "1000 + id AS start_offset",
    )
    log = [
        make_message(offset, 0, topic=topic)
        for topic in ("t0007", "u")
        for offset in (5, 1007)
    ]
    records = Inbox(tmp_path / "log").add(log).read(verbose)
    scanned = records.filter(
        scan_filter(starts, "topic") & start_offsets_filter(starts, starts)
    )
    assert rows(scanned, "topic", "log_offset") == [("t0007", 1007)]

    requests = make_first_record_ranges(starts).withColumn(
        "replay_id", col("start_offset")
    )
    for result in (
        resume_topics(records, starts, starts),
        replay_ranges(records, requests),
    ):
        result.explain("formatted")
        assert re.search(PUSHED_FILTER_PATTERN, capsys.readouterr().out)
        assert rows(result, "topic", "log_offset") == [("t0007", 1007)]


@pytest.mark.parametrize("topic_count", [2, 60])
def test_pruning_keeps_all_requested_records(spark, topic_count):
    rng = random.Random(topic_count)
    partitions = [(f"t'é{n}", p) for n in range(topic_count) for p in range(3)]
    starts = {key: rng.randrange(3, 9) for key in partitions if rng.random() < 0.9}
    record_ids = [(*key, offset) for key in partitions for offset in range(12)]
    log = make_df(
        spark, record_ids, "topic string, partition_no int, log_offset bigint"
    )
    starts_df = make_df(
        spark, [(*key, start) for key, start in starts.items()], STARTS_SCHEMA
    )

    resumed = set(rows(log.filter(start_offsets_filter(starts_df, log))))
    assert (
        {r for r in record_ids if r[2] >= starts.get(r[:2], 0)}
        <= resumed
        < set(record_ids)
    )
    replayed = set(
        rows(log.filter(offset_ranges_filter(make_first_record_ranges(starts_df))))
    )
    assert (
        {(*key, start) for key, start in starts.items()} <= replayed < set(record_ids)
    )
