"""Per-minute counts, finalized by a per-topic watermark.

Spark's built-in watermark is unsuitable: it is shared by all topics, it advances only between
micro-batches so results depend on batch boundaries, and it silently drops late rows.
"""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    unix_seconds,
    when,
)

from streamledger.functions.times import (
    BATCH_SECONDS,
    MINUTE_SECONDS,
    epoch_minute,
    parse_minute,
    epoch_period,
)
from streamledger.operators.messages import MESSAGE_FIELDS, parse_timed_payloads
from streamledger.plans.joins import LookupTable
from streamledger.plans.log_joins import word_salt
from streamledger.plans.packing import packed_record_count
from streamledger.plans.scratch import materialize
from streamledger.schemas import PARTITION_KEY
from streamledger.sources.ledger import Commit, Table
from streamledger.streaming.log_job import SEEN, Batch, LogJob

# Sort expression for the order in which the job expects its input.
SLOT_ORDER = f"unix_seconds(arrived_at) div {BATCH_SECONDS}"

_TOPIC_MINUTE_KEY = ["topic", "minute_key"]
_COUNTS_SCHEMA = "topic string, minute_key string, message_count bigint"

OPEN_MINUTES = Table("open_minutes", _COUNTS_SCHEMA)
CLOSED_MINUTES = Table("closed_minutes", _COUNTS_SCHEMA)
LATE_MESSAGES = Table(
    "late_messages",
    """topic string, partition_no int, log_offset bigint, arrived_at timestamp, minute_key string,
    message_id string, msg string, message_timestamp string""",
)
# At most two rows per topic: one for the open slot, and one with a null slot for all earlier ones.
PROGRESS = Table("progress", "topic string, slot bigint, progress bigint")


class WatermarkedMinuteCountJob(LogJob):
    """Close each minute once its topic's watermark is ``wait_seconds`` past the minute's end.

    A message's *progress* is the earlier of its event time and arrival time, so a future-dated
    message cannot close a minute early. Arrival time is bucketed into ten-second *slots*. A message
    is late if its topic's progress in earlier slots has already closed its minute.

    Micro-batches should be in arrival order, and a slot should be complete once the wall clock has
    passed it. Otherwise more messages are treated as late, but none are lost and closed minutes
    remain immutable. ``wait_seconds`` must not change for a given output.
    """

    columns = ("minute_key", "slot", "progress", "message")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        *,
        wait_seconds: int = MINUTE_SECONDS,
        strict: bool = False,
    ) -> None:
        super().__init__(spark, output, strict=strict)
        self._wait_seconds = wait_seconds

    def parse(self, records: DataFrame) -> DataFrame:
        return parse_timed_payloads(records).withColumns(
            {
                "slot": epoch_period(col("arrived_at"), BATCH_SECONDS),
                "progress": unix_seconds(least("event_time", "arrived_at")),
                "message": struct(
                    "log_offset", "arrived_at", "event_time", *MESSAGE_FIELDS
                ),
            }
        )

    def process(self, batch: DataFrame) -> None:
        """Process a batch, keeping ``message`` only for possibly late rows; the rest are counted.

        The watermark never exceeds earlier arrival times, so nearly all rows are provably on time.
        """
        slot = greatest("slot", lit(self.ledger.snapshot().high_mark(PROGRESS)))
        may_be_late = (
            self._closes_at(col("message.event_time")) < (slot + 1) * BATCH_SECONDS
        )
        super().process(batch.withColumn("message", when(may_be_late, col("message"))))

    def write(self, batch: Batch, commit: Commit) -> None:
        slots = materialize(
            _compute_watermarks(batch.rows, commit.before.read(PROGRESS))
        )
        watermarks = LookupTable(slots.drop("progress"), ["topic", "slot"])
        watermarked_df = watermarks.join(batch.rows, "inner", word_salt())
        is_late = self._closed_by("watermark")
        late_messages = watermarked_df.filter(is_late).select(
            *PARTITION_KEY, "minute_key", "message.*"
        )
        commit.append(LATE_MESSAGES, late_messages)

        last_slot = batch.last_arrival // (BATCH_SECONDS * 1_000_000)
        last_slot = max(last_slot, commit.before.high_mark(PROGRESS) or last_slot)
        open_slot = when(col("slot") == last_slot, col("slot")).alias("slot")
        progress = slots.groupBy("topic", open_slot).agg(
            F.max("progress").alias("progress")
        )
        new_counts = watermarked_df.filter(~is_late).select(
            *_TOPIC_MINUTE_KEY, packed_record_count().alias("message_count")
        )
        self._advance(
            commit,
            progress,
            last_slot,
            new_counts.union(commit.before.read(OPEN_MINUTES)),
        )

    def settle(self, now_ms: int) -> None:
        """Close the last slot once the wall clock passes it, as a later record may never arrive."""
        with self.ledger.commit() as commit:
            last_slot = commit.before.high_mark(PROGRESS)
            progress = commit.before.read(PROGRESS)
            if last_slot is None or last_slot >= now_ms // (BATCH_SECONDS * 1000):
                return
            if not progress.dropna(subset="slot").isEmpty():
                self._end_slots(commit, last_slot, F.max("progress"))

    def finish(self) -> Self:
        """After a log's final run, close every minute that started by the end of the last slot.

        Only minutes with later event times stay open.
        """
        with self.ledger.commit() as commit:
            if (last_arrival := commit.before.high_mark(SEEN)) is not None:
                slot_end = (
                    last_arrival // (BATCH_SECONDS * 1_000_000) + 1
                ) * BATCH_SECONDS
                final_watermark = slot_end + MINUTE_SECONDS + self._wait_seconds
                progress_expr = greatest(F.max("progress"), lit(final_watermark))
                self._end_slots(commit, final_watermark // BATCH_SECONDS, progress_expr)
        self.after_commit()
        return self

    def write_closed(self, minute_counts: DataFrame, commit: Commit) -> None:
        """Append the final counts of newly closed minutes."""
        commit.append(CLOSED_MINUTES, minute_counts)

    def closed_minutes(self) -> DataFrame:
        """Return the final counts. A minute appears once the slot that closed it has ended."""
        return self.read(CLOSED_MINUTES)

    def late_messages(self) -> DataFrame:
        return self.read(LATE_MESSAGES)

    def minutes(self) -> DataFrame:
        """Return ``message_count``, ``late_count`` and the ``closed`` flag per topic and minute."""
        snapshot = self.ledger.snapshot()
        late_counts = snapshot.read(LATE_MESSAGES).select(
            *_TOPIC_MINUTE_KEY, lit(1).alias("late_count")
        )
        progress = (
            snapshot.read(PROGRESS)
            .groupBy("topic")
            .agg(F.max("progress").alias("progress"))
        )
        count_cols = ["message_count", "late_count"]
        return (
            snapshot.read(CLOSED_MINUTES)
            .unionByName(snapshot.read(OPEN_MINUTES))
            .unionByName(late_counts, allowMissingColumns=True)
            .groupBy(*_TOPIC_MINUTE_KEY)
            .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols])
            .join(progress, "topic")
            .select(
                *_TOPIC_MINUTE_KEY,
                *count_cols,
                self._closed_by("progress").alias("closed"),
            )
        )

    def _end_slots(self, commit: Commit, last_slot: int, progress_expr: Column) -> None:
        null_slot = lit(None).cast("long").alias("slot")
        by_topic = commit.before.read(PROGRESS).groupBy("topic")
        progress = by_topic.agg(null_slot, progress_expr.alias("progress"))
        self._advance(commit, progress, last_slot, commit.before.read(OPEN_MINUTES))

    def _advance(
        self, commit: Commit, progress: DataFrame, last_slot: int, counts: DataFrame
    ) -> None:
        """Store the progress and use it to split the counts into closed and open minutes."""
        commit.replace(PROGRESS, progress, high_mark=last_slot)
        minute_counts = materialize(
            counts.groupBy(*_TOPIC_MINUTE_KEY)
            .agg(F.sum("message_count").alias("message_count"))
            .join(progress.filter(col("slot").isNull()), "topic", "left")
        )
        is_closed = self._closed_by("progress")
        commit.replace(OPEN_MINUTES, minute_counts.filter(~is_closed))
        if not minute_counts.filter(is_closed).isEmpty():
            self.write_closed(minute_counts.filter(is_closed), commit)

    def _closes_at(self, event_time: Column) -> Column:
        """Return the progress, in epoch seconds, at which the minute of ``event_time`` closes."""
        return (epoch_minute(event_time) + 1) * MINUTE_SECONDS + self._wait_seconds

    def _closed_by(self, progress_col: str) -> Column:
        closes_at = self._closes_at(parse_minute(col("minute_key")))
        return coalesce(closes_at <= col(progress_col), lit(False))


def _compute_watermarks(df: DataFrame, previous_progress: DataFrame) -> DataFrame:
    """Return ``progress`` per topic and slot, with the maximum over earlier slots as ``watermark``.

    A window partitioned only by topic is safe here, since a topic has just one row per ten seconds.
    """
    preceding_slots = (
        Window.partitionBy("topic")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.select(*previous_progress.columns)
        .unionByName(previous_progress)
        .groupBy("topic", "slot")
        .agg(F.max("progress").alias("progress"))
        .withColumn("watermark", F.max("progress").over(preceding_slots))
    )
