"""The exactly-once processing cycle shared by all log jobs.

For each micro-batch:

1. Filter to the records that a consumer group subscribes to, if the job has a consumer.
2. Parse them and pack them into offset bitmaps, which deduplicates within the batch.
3. Drop the records already processed by earlier commits.
4. Write the job's results, the rejected records, the bitmaps and the consumed ranges.
5. Publish all those writes in one atomic commit.

A failure before step 5 leaves uncommitted folders that are invisible to readers. After step 5,
step 3 discards the replay. Step 3 tracks the exact set of offsets, so records may be out of order.
"""

import logging
from abc import abstractmethod
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    lit,
    spark_partition_id,
    unix_micros,
)

from streamledger.functions import bitmaps
from streamledger.jobs.messages import QUARANTINE
from streamledger.operators.messages import raise_if_rejected, with_rejection
from streamledger.plans.folds import Aggregate, merge_exprs, max_agg, min_agg
from streamledger.plans.packing import (
    WORD_KEY,
    pack_offsets,
    packed_record_count,
    with_offset_bitmap,
)
from streamledger.plans.probes import find_hot_keys
from streamledger.plans.pruning import overlaps, get_covering_time_spans
from streamledger.schemas import RECORD_ID_COLUMNS
from streamledger.sources.files import HadoopFileSystem
from streamledger.sources.ledger import Commit, Ledger, Table
from streamledger.sources.logs import Source
from streamledger.streaming.consumer import COMMITS, Consumer, ConsumerRun
from streamledger.streaming.readers import FullLogReader, Readers
from streamledger.streaming.runner import StreamJob

SEEN = Table(
    "seen_offsets",
    """cohort int, topic string, partition_no int, word bigint, mask bigint,
    first_arrival bigint, last_arrival bigint""",
)

logger = logging.getLogger(__name__)

COHORT_WORD = ["cohort", *WORD_KEY]
# Records are several times larger in memory than in the files that a scan task reads.
PARTITIONS_PER_SCAN_TASK = 8
_COALESCE_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# High-cardinality columns: records in the same bitmap word rarely share a value.
_TELLING_COLUMNS = {"log_offset", "message_id"}


@dataclass(frozen=True)
class Batch:
    """Packed records, their readers, and their arrival time bounds in epoch microseconds."""

    packed: DataFrame
    fetched: DataFrame
    readers: Readers
    first_arrival: int
    last_arrival: int
    record_count: int
    rejected_count: int

    @property
    def rows(self) -> DataFrame:
        """The valid records per consumer group, with topic, partition and the job's ``columns``."""
        return self.readers.deal(self._usable)

    @property
    def unpacked(self) -> DataFrame:
        """The subscribed rows as fetched, including duplicates and replays."""
        return (
            self.fetched
            if self.readers.few
            else self.readers.admit(with_offset_bitmap(self.fetched))
        )

    def count(self, *group_cols: str) -> DataFrame:
        """Return the ``message_count`` of ``rows``, grouped by ``group_cols``."""
        totals = self.readers.totals(self._usable, group_cols)
        return totals.select(*group_cols, col("record_count").alias("message_count"))

    @property
    def _usable(self) -> DataFrame:
        return self.packed.filter(col("rejected").isNull())


class LogJob(StreamJob):
    """A job that processes each log record exactly once and writes to the folder ``output``.

    With a ``consumer`` it reads that consumer's topics from the stored positions, and commits to
    the store's ledger. Without one it reads everything and keeps a ledger in ``output``.
    In ``strict`` mode an invalid record fails the job instead of being quarantined.

    ``columns`` lists the columns that ``write`` needs. Records with equal values are packed into
    one row, so include ``log_offset`` to get one row per record. ``unpacked_columns`` are never
    shuffled, and are meant for results that are unaffected by duplicates and replays.
    """

    columns: tuple[str, ...] = ()
    unpacked_columns: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        consumer: Consumer | None = None,
        *,
        strict: bool = False,
    ) -> None:
        super().__init__(consumer.store.ledger if consumer else Ledger(spark, output))
        self.output = HadoopFileSystem(spark, output).qualified(output)
        self._consumer = consumer
        self._strict = strict
        self._run: ConsumerRun | None = None
        self._readers: Readers = FullLogReader()

    def parse(self, records: DataFrame) -> DataFrame:
        """Add the job's ``columns``, and a rejection ``reason`` that is null for valid records."""
        return records.withColumn("reason", lit(None).cast("string"))

    @abstractmethod
    def write(self, batch: Batch, commit: Commit) -> None:
        """Add the results for a batch of new, deduplicated records to the commit."""

    def own(self, table: Table) -> Table:
        """Resolve the table to this job's output folder."""
        return table.at(self.output) if self._consumer else table

    def read(self, table: Table) -> DataFrame:
        """Read the committed rows of one of this job's tables."""
        return self.ledger.read(self.own(table))

    def quarantine(self) -> DataFrame:
        """Return the rejected records, with their raw bytes and a ``reason``."""
        return self.read(QUARANTINE)

    def commits(self) -> DataFrame:
        """Return the offset ranges that the job's consumer committed for each batch."""
        return self.read(COMMITS)

    def open(self, source: Source) -> DataFrame:
        if self._consumer:
            self._run = ConsumerRun(self._consumer, self.output, source)
            self._readers = self._run.readers
        records = self._run.stream() if self._run else source.stream(self.spark)
        if self._readers.few:
            records = self._readers.admit(with_offset_bitmap(records))
        required_cols = dict.fromkeys(
            [
                *RECORD_ID_COLUMNS,
                "arrived_at",
                *self._packed_by(),
                *self.unpacked_columns,
            ]
        )
        return with_rejection(self.parse(records)).select(*required_cols)

    def checkpoint_under(self, base_dir: str) -> str:
        """Return a checkpoint path specific to the current readers and their start offsets.

        Reusing a checkpoint after a new subscription or an offset reset would skip needed records.
        """
        return f"{base_dir}/{self._run.fingerprint()}" if self._run else base_dir

    def process(self, batch_df: DataFrame) -> None:
        self._size_shuffles(batch_df)
        packed = pack_offsets(
            batch_df,
            self._packed_by(),
            _arrival_bound_aggregates(),
            deal_by=self._deal_by(batch_df),
        )

        with ExitStack() as cleanup, self.ledger.commit() as commit:
            if self.unpacked_columns:
                cleanup.callback(batch_df.persist().unpersist)
            if not self._readers.few:
                # Without a broadcast, step 1 needs a shuffle, which is cheaper without payloads.
                cleanup.callback(packed.persist().unpersist)
                packed = self._readers.admit(packed)
            new_batch = self._hold(packed, batch_df, cleanup)
            high_watermark = commit.before.high_mark(self.own(SEEN))
            if (
                new_batch
                and high_watermark is not None
                and new_batch.first_arrival <= high_watermark
            ):
                new_batch = self._hold(
                    self._without_seen(new_batch, commit), batch_df, cleanup
                )
            if not new_batch:
                return
            self._write_all(new_batch, commit)
        logger.info(
            "commit %d to %s: %d new records, %d of them rejected",
            commit.number,
            self.output,
            new_batch.record_count,
            new_batch.rejected_count,
        )

    def _size_shuffles(self, batch_df: DataFrame) -> None:
        """Scale the shuffle partition count with the batch size. AQE coalesces small partitions.

        Each stream has its own session, so these settings do not affect other queries.
        """
        min_partitions = int(self.spark.conf.get(_SHUFFLE_PARTITIONS))
        target_partitions = PARTITIONS_PER_SCAN_TASK * batch_df.rdd.getNumPartitions()
        batch_df.sparkSession.conf.set(
            _SHUFFLE_PARTITIONS, max(min_partitions, target_partitions)
        )
        batch_df.sparkSession.conf.set(_COALESCE_CACHED_PLANS, True)

    def _deal_by(self, batch_df: DataFrame) -> list[Column | str]:
        """Choose the keys to repartition records by before packing, avoiding skew.

        Heavily duplicated records stay split by input partition, at the cost of a second shuffle.
        Raw records are checked for hot keys first. Messages are not, to avoid parsing them twice.
        """
        if _TELLING_COLUMNS.isdisjoint(self.columns):
            return []
        if "record_value" in self.columns and not find_hot_keys(
            with_offset_bitmap(batch_df), WORD_KEY
        ):
            return WORD_KEY
        return [*WORD_KEY, spark_partition_id()]

    def _packed_by(self) -> list[str]:
        return [*self.columns, "rejected", *(["cohort"] if self._readers.few else [])]

    def _hold(
        self, packed: DataFrame, fetched: DataFrame, cleanup: ExitStack
    ) -> Batch | None:
        """Persist the rows until ``cleanup`` exits, and return a ``Batch``, or ``None`` if empty."""
        cleanup.callback(packed.persist().unpersist)
        summary = packed.agg(
            *merge_exprs(_arrival_bound_aggregates()),
            F.sum(packed_record_count()).alias("record_count"),
            F.count("rejected").alias("rejected_count"),
        ).first()
        if not summary.record_count:
            return None
        return Batch(packed, fetched, self._readers, **summary.asDict())

    def _without_seen(self, batch: Batch, commit: Commit) -> DataFrame:
        """Drop the offsets already processed by earlier commits.

        Duplicates share the original's arrival time, so only bitmaps from those times are read.
        """
        table, spans = self.own(SEEN), [(batch.first_arrival, batch.last_arrival)]
        if any(part.overlaps(*spans[0]) for part in commit.before.parts(table)[1:]):
            high_watermark = commit.before.high_mark(table)
            possible_duplicates = batch.packed.filter(
                col("first_arrival") <= high_watermark
            )
            spans = get_covering_time_spans(
                possible_duplicates, "first_arrival", "last_arrival", high_watermark
            )
        seen = (
            commit.before.read(table, spans=spans)
            .filter(overlaps("first_arrival", "last_arrival", spans))
            .groupBy(*COHORT_WORD)
            .agg(bit_or("mask").alias("seen"))
        )
        return (
            batch.packed.join(seen, COHORT_WORD, "left")
            .withColumn(
                "mask", bitmaps.clear_bits(col("mask"), coalesce("seen", lit(0)))
            )
            .filter(col("mask") != 0)
            .drop("seen")
        )

    def _write_all(self, batch: Batch, commit: Commit) -> None:
        rejected = batch.packed.filter(col("rejected").isNotNull()).select("rejected.*")
        if batch.rejected_count and self._strict:
            raise_if_rejected(rejected)
        self.write(batch, commit)
        if batch.rejected_count:
            commit.append(self.own(QUARANTINE), rejected.distinct())
        seen = batch.packed.groupBy(*COHORT_WORD).agg(
            bit_or("mask").alias("mask"), *merge_exprs(_arrival_bound_aggregates())
        )
        commit.append(self.own(SEEN), seen, batch.last_arrival, batch.first_arrival)
        if self._run:
            self._run.commit_ranges(batch.packed, commit)


def _arrival_bound_aggregates() -> dict[str, Aggregate]:
    arrival = unix_micros("arrived_at")
    return {"first_arrival": min_agg(arrival), "last_arrival": max_agg(arrival)}
