"""Per-minute message counts by event time, with no cutoff for late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from streamledger.functions.formats import count_document
from streamledger.operators.messages import parse_timed_payloads
from streamledger.operators.published import get_latest_per_key
from streamledger.plans.packing import packed_record_count
from streamledger.plans.probes import scan_filter
from streamledger.plans.scratch import materialize
from streamledger.schemas import GROUP_TOPIC_KEY
from streamledger.sources.ledger import Commit, Table
from streamledger.sources.output_log import (
    OUTPUT_LOG,
    PARTITION_COUNT,
    RecordSink,
    append_records,
    forward_records,
    partition_for_key,
)
from streamledger.streaming.log_job import Batch, LogJob

OUTPUT_SUFFIX = "-counts"

GROUP_MINUTE_KEY = [*GROUP_TOPIC_KEY, "minute_key"]
_MESSAGE_DEDUP_KEY = [*GROUP_MINUTE_KEY, "message_id", "message_timestamp"]


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*GROUP_MINUTE_KEY).agg(
        F.sum("message_count").alias("message_count")
    )


MINUTE_COUNTS = Table(
    "minute_counts",
    "consumer_group string, topic string, minute_key string, message_count bigint",
    _sum_counts,
    visible="message_count != 0",
)
COUNTED_MESSAGES = Table(
    "counted_messages",
    """consumer_group string, topic string, minute_key string, message_id string,
    message_timestamp string""",
)


class MinuteCountJob(LogJob):
    """Maintain counts of timestamped messages per consumer group, topic and minute."""

    columns = ("minute_key",)

    def counts(self) -> DataFrame:
        return self.read(MINUTE_COUNTS)

    def parse(self, records: DataFrame) -> DataFrame:
        return parse_timed_payloads(records)

    def write(self, batch: Batch, commit: Commit) -> None:
        commit.append(self.own(MINUTE_COUNTS), batch.count(*GROUP_MINUTE_KEY))

    def _stored_near(self, batch: Batch, commit: Commit, table: Table) -> DataFrame:
        """Read the table, pruning row groups that contain none of the batch's minutes."""
        stored = commit.before.read(self.own(table))
        if commit.before.last_write(self.own(table)) is None:
            return stored
        return stored.filter(scan_filter(batch.rows, "minute_key"))


class DeduplicatedMinuteCountJob(MinuteCountJob):
    """Count messages per minute, deduplicating producer retries however late they arrive.

    Within a topic, messages with the same id and timestamp string are duplicates. Messages
    without an id are always counted. Counted ids are stored in a table sorted by minute,
    not in executor memory.
    """

    columns = ("minute_key", "message_id", "message_timestamp")

    def write(self, batch: Batch, commit: Commit) -> None:
        has_id = col("message_id").isNotNull()
        counted = self._stored_near(batch, commit, COUNTED_MESSAGES)
        new_messages = materialize(
            batch.rows.filter(has_id)
            .select(*_MESSAGE_DEDUP_KEY)
            .distinct()
            .join(counted, _MESSAGE_DEDUP_KEY, "left_anti")
        )
        sorted_messages = new_messages.sortWithinPartitions("minute_key")
        commit.append(self.own(COUNTED_MESSAGES), sorted_messages)

        null_id_counts = batch.rows.filter(~has_id).select(
            *GROUP_MINUTE_KEY, packed_record_count().alias("message_count")
        )
        counts = _sum_counts(
            null_id_counts.union(new_messages.select(*GROUP_MINUTE_KEY, lit(1)))
        )
        commit.append(self.own(MINUTE_COUNTS), counts)


class MinuteCountPublishJob(MinuteCountJob):
    """Publish each topic's minute counts as JSON to the topic ``TOPIC-counts`` in ``output``.

    Whenever a batch changes a minute's count, the new total is appended, keyed by minute.
    The latest record for a key therefore holds its current count.

    ``send``, such as ``KafkaLog.write``, receives the current counts after they are committed.
    Delivery is at-least-once, which is safe for consumers that keep the latest record per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        *,
        partition_count: int = PARTITION_COUNT,
        send: RecordSink | None = None,
        strict: bool = False,
    ) -> None:
        super().__init__(spark, output, strict=strict)
        self._partition_count = partition_count
        self._send = send

    def published(self) -> DataFrame:
        """Return all records in the output log."""
        return self.read(OUTPUT_LOG)

    def current(self) -> DataFrame:
        """Return the latest record for each output topic and minute."""
        return get_latest_per_key(self.published())

    def after_commit(self) -> None:
        if self._send:
            forward_records(
                self.ledger, lambda records: self._send(get_latest_per_key(records))
            )

    def write(self, batch: Batch, commit: Commit) -> None:
        super().write(batch, commit)
        batch_counts = batch.count(*GROUP_MINUTE_KEY)
        stored = self._stored_near(batch, commit, MINUTE_COUNTS)
        totals = _sum_counts(
            batch_counts.unionByName(
                stored.join(batch_counts, GROUP_MINUTE_KEY, "left_semi")
            )
        )
        publish_counts(commit, totals, self._partition_count)


def publish_counts(commit: Commit, counts: DataFrame, partition_count: int) -> None:
    """Append each topic's minute counts as JSON to its output topic, keyed by minute."""
    key = col("minute_key").cast("binary")
    records = counts.select(
        concat("topic", lit(OUTPUT_SUFFIX)).alias("topic"),
        partition_for_key(key, partition_count).alias("partition_no"),
        key.alias("record_key"),
        count_document().cast("binary").alias("record_value"),
    )
    append_records(commit, records, ["record_key"])
