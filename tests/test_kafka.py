"""Tests for the inputs to Spark's Kafka connector, using a mock broker with a dummy address."""

import json
from unittest.mock import MagicMock, patch

from streamledger import schemas
from streamledger.sources.brokers import Broker, OffsetRange
from streamledger.sources.logs import KafkaLog, from_kafka, to_kafka
from streamledger.sources.offset_store import OffsetStore
from streamledger.streaming.consumer import Consumer, ConsumerRun
from tests.builders import START, make_df, make_message
from tests.compare import assert_same, rows

EXTENTS = {
    ("feed", 0): OffsetRange(100, 50_000),
    ("feed", 1): OffsetRange(0, 7),
    ("feed", 2): OffsetRange(3, 3),
    ("other", 0): OffsetRange(0, 9),
}
LOG = KafkaLog(
    "broker.invalid:9092",
    ["feed", "other"],
    {"maxOffsetsPerTrigger": "1000"},
    broker=lambda spark, settings: MagicMock(extents=lambda topics, before: EXTENTS),
)


def test_starting_offsets_default_to_earliest():
    assert LOG.reader_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "feed,other",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
    }


def test_starting_offsets_match_broker_partitions_and_use_min_stored_offset(spark):
    stored_offsets = [("feed", 0, 2**40), ("feed", 0, 33408), ("feed", 1, 0)]
    unmatched_offsets = [("feed", 3, 5), ("unread", 0, 1)]
    offsets_df = make_df(
        spark,
        stored_offsets + unmatched_offsets,
        "topic string, partition_no int, start_offset bigint",
    )
    assert json.loads(LOG.reader_options(offsets_df)["startingOffsets"]) == {
        "feed": {"0": 33408, "1": -2, "2": -2},
        "other": {"0": -2},
    }


def test_starting_from_latest_offsets_fetches_no_records(spark, tmp_path):
    stale_subscriptions_df = make_df(spark, [("g", "feed", 1)], schemas.SUBSCRIPTIONS)
    consumer = Consumer(
        OffsetStore(spark, str(tmp_path / "store")),
        stale_subscriptions_df,
        "g",
        from_latest=START,
    )
    with patch.object(KafkaLog, "read") as mock_read, patch.object(
        KafkaLog, "stream"
    ) as mock_stream:
        ConsumerRun(consumer, str(tmp_path / "output"), LOG).stream()
    mock_read.assert_not_called()
    options = LOG.reader_options(mock_stream.call_args.args[1])
    assert json.loads(options["startingOffsets"])["feed"] == {
        "0": 50_000,
        "1": 7,
        "2": 3,
    }


def test_range_read_clamps_requested_ranges_to_retained_offsets(spark):
    readable_ranges = [
        ("feed", 0, 0, 120),
        ("feed", 0, 150, 160),
        ("feed", 1, 5, 2**63 - 1),
    ]
    unreadable_ranges = [
        ("feed", 2, 0, 9),
        ("feed", 3, 0, 9),
        ("other", 0, 5, 5),
        ("other", 0, None, 5),
    ]
    schema = "topic string, partition_no int, from_offset bigint, until_offset bigint"
    options = LOG.range_options(
        make_df(spark, readable_ranges + unreadable_ranges, schema)
    )
    option_names = ("assign", "startingOffsets", "endingOffsets")
    assert [json.loads(options[name]) for name in option_names] == [
        {"feed": [0, 1]},
        {"feed": {"0": 100, "1": 5}},
        {"feed": {"0": 160, "1": 7}},
    ]
    assert "subscribe" not in options
    assert rows(LOG.read_ranges(spark, make_df(spark, unreadable_ranges, schema))) == []


def test_end_offset_uses_timestamp_lookup_and_falls_back_to_latest():
    session = MagicMock()
    kafka = session._jvm.org.apache.kafka
    active_partition, idle_partition = (
        MagicMock(topic=lambda: "feed", partition=lambda n=n: n) for n in (0, 1)
    )
    kafka.common.TopicPartition.side_effect = [active_partition, idle_partition]
    client = kafka.clients.consumer.KafkaConsumer.return_value
    client.partitionsFor.return_value = [active_partition, idle_partition]
    client.beginningOffsets.return_value = {active_partition: 1, idle_partition: 2}
    client.endOffsets.return_value = {active_partition: 90, idle_partition: 20}
    client.offsetsForTimes.return_value = {
        active_partition: MagicMock(offset=lambda: 40),
        idle_partition: None,
    }
    offset_ranges = Broker(session, {}).extents(["feed"], START)
    assert offset_ranges == {("feed", 0): (1, 40), ("feed", 1): (2, 20)}
    client.close.assert_called_once()


def test_columns_are_mapped_to_and_from_kafka_schema(spark):
    record = make_message(7, 0)
    key = record.record_key
    value = record.record_value
    kafka_df = make_df(
        spark,
        [(key, value, "feed", 0, 7, START, 0)],
        """key binary, value binary, topic string, partition int, offset bigint,
        timestamp timestamp, timestampType int""",
    )
    assert_same(from_kafka(kafka_df), make_df(spark, [record]))
    outgoing_df = to_kafka(from_kafka(kafka_df))
    assert outgoing_df.columns == ["topic", "partition", "key", "value"]
    assert rows(outgoing_df) == [("feed", 0, key, value)]


def test_options_are_passed_to_connector(spark):
    session, records_df = MagicMock(), MagicMock()
    LOG.read(session)
    LOG.stream(session)
    for reader in (session.read, session.readStream):
        reader.format.assert_called_once_with("kafka")
        reader.format().options.assert_called_once_with(**LOG.reader_options())

    LOG.write(records_df)
    writer = records_df.select().write
    writer.format.assert_called_once_with("kafka")
    assert (
        writer.format().options.call_args.kwargs["kafka.bootstrap.servers"]
        == LOG.servers
    )
    writer.format().options().save.assert_called_once_with()
