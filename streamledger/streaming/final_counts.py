"""Publish each minute's count exactly once, for downstream consumers that sum a topic's records."""

from pyspark.sql import DataFrame, SparkSession

from streamledger.functions.times import MINUTE_SECONDS
from streamledger.sources.ledger import Commit
from streamledger.sources.output_log import (
    OUTPUT_LOG,
    PARTITION_COUNT,
    RecordSink,
    forward_records,
)
from streamledger.streaming.minute_counts import publish_counts
from streamledger.streaming.watermarked import WatermarkedMinuteCountJob


class FinalCountPublishJob(WatermarkedMinuteCountJob):
    """Publish each minute's count once, when its window closes, as JSON to ``TOPIC-counts``.

    Late arrivals are kept in ``late_messages``. Records are passed to ``send``, such as
    ``KafkaLog.write``, after they are committed. They are resent only if the job stops between
    sending and recording its progress, with the same topic, partition, offset and content.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        *,
        wait_seconds: int = MINUTE_SECONDS,
        partition_count: int = PARTITION_COUNT,
        send: RecordSink | None = None,
        strict: bool = False,
    ) -> None:
        super().__init__(spark, output, wait_seconds=wait_seconds, strict=strict)
        self._partition_count = partition_count
        self._send = send

    def published(self) -> DataFrame:
        """Return all records in the output log."""
        return self.read(OUTPUT_LOG)

    def write_closed(self, minute_counts: DataFrame, commit: Commit) -> None:
        super().write_closed(minute_counts, commit)
        publish_counts(commit, minute_counts, self._partition_count)

    def after_commit(self) -> None:
        if self._send:
            forward_records(self.ledger, self._send)
