"""Consume a log for consumer groups whose offsets are tracked in an offset store."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    greatest,
    lit,
    when,
    xxhash64,
)

from streamledger import schemas
from streamledger.operators.nodes import (
    build_empty_ranges,
    upsert_ranges,
    get_stored_positions,
)
from streamledger.operators.positions import (
    get_min_start_offsets,
    find_unregistered_nodes,
    with_start_offsets,
)
from streamledger.plans.probes import scan_filter
from streamledger.plans.pruning import start_offsets_filter
from streamledger.plans.ranges import drop_empty_ranges
from streamledger.plans.scratch import materialize
from streamledger.schemas import GROUP_PARTITION_KEY, GROUP_TOPIC_KEY
from streamledger.sources.ledger import Commit, Snapshot, Table
from streamledger.sources.logs import Source
from streamledger.sources.offset_store import NODES, OffsetStore
from streamledger.streaming.readers import MultiGroupReaders, SingleGroupReader, Readers

# Like the offset store, this has one row per topic (with a null partition) and one per range.
STARTS = Table(
    "starts",
    "consumer_group string, topic string, partition_no int, start_offset bigint, cohort int",
)
# Uses the standard offset commit history columns so that the commit audits can read it.
COMMITS = Table("commits", f"{schemas.OFFSET_COMMITS}, record_count bigint")
# The offsets to which an output was last rewound for reprocessing.
REWINDS = Table("rewinds", "topic string, partition_no int, target bigint")


@dataclass(frozen=True)
class Consumer:
    """Consumer configuration for one ``group`` in ``subscriptions``, or all groups by default.

    With ``from_latest``, a job's first run ignores the stored offsets and starts from the log end
    offsets as of that timestamp. Subsequent runs resume as usual.
    """

    store: OffsetStore
    subscriptions: DataFrame
    group: str | None = None
    from_latest: datetime | None = None


class ConsumerRun:
    """A single run of a consumer that writes to ``output``, from startup to shutdown.

    Startup registers unknown topics and resolves each partition's *start offset*: the offset at
    which this output began reading it. Restarts preserve the start offset so that out-of-order
    records are still accepted; the job itself tracks which records it has processed. If the stored
    offset was changed externally between runs, it becomes the new start offset.
    """

    def __init__(self, consumer: Consumer, output: str, source: Source) -> None:
        self._ledger = consumer.store.ledger
        self._source = source
        self._starts = STARTS.at(output)
        self._commits = COMMITS.at(output)
        self._rewinds = REWINDS.at(output)
        self._group = group = consumer.group
        self._in_groups = lit(True) if group is None else col("consumer_group") == group
        subscriptions = consumer.subscriptions.filter(self._in_groups)
        self._topics = subscriptions.select(*GROUP_TOPIC_KEY)
        self._in_topics = scan_filter(subscriptions, "topic")

        with self._ledger.commit() as commit:
            nodes = self._own_nodes(commit.before)
            changes = find_unregistered_nodes(subscriptions, nodes)
            if consumer.from_latest and commit.before.last_write(self._starts) is None:
                reset_ranges = self._ranges_at_log_ends(nodes, consumer.from_latest)
                nodes, changes = upsert_ranges(nodes, reset_ranges), upsert_ranges(
                    changes, reset_ranges
                )
            commit.replace(self._starts, self._fix_starts(nodes, commit))
            commit.append(NODES, changes)
            start_offsets = commit.written(self._starts)
            self.readers: Readers = (
                MultiGroupReaders(start_offsets)
                if group is None
                else SingleGroupReader(group, start_offsets)
            )
            self._unread = start_offsets_filter(
                self._for_all_groups(start_offsets), self._topics
            )
        self._run_id = commit.number

    def stream(self) -> DataFrame:
        """Stream the subscribed topics. Seekable sources begin at the stored offsets.

        File sources skip only records below the start offsets, since records may be out of order.
        """
        stored_offsets = self._own_positions(self._own_nodes(self._ledger.snapshot()))
        records = self._source.stream(
            self._ledger.spark, self._for_all_groups(stored_offsets)
        )
        return records.filter(self._in_topics & self._unread)

    def fingerprint(self) -> str:
        """Return an ID derived from the output, its readers, their start offsets and the last rewind."""
        snapshot = self._ledger.snapshot()
        start_offsets = snapshot.read(self._starts).filter(
            ~col("start_offset").eqNullSafe(0)
        )
        generation = lit(f"{self._starts.key} {snapshot.last_write(self._rewinds)}")
        digest = bit_xor(xxhash64(generation, *start_offsets.columns))
        return start_offsets.agg(concat_ws("-", lit("starts"), F.hex(digest))).first()[
            0
        ]

    def commit_ranges(self, accepted_rows: DataFrame, commit: Commit) -> None:
        """Commit the offset ranges covered by these rows. Each starts where the previous one ended.

        If all of a partition's records are below the stored offset, the offset is unchanged and
        the commit history shows an empty range with a ``record_count``.
        """
        nodes = self._own_nodes(commit.before)
        partition_totals = self.readers.totals(accepted_rows, GROUP_PARTITION_KEY)
        ranges = with_start_offsets(partition_totals, nodes).withColumns(
            {
                "from_offset": col("start_offset"),
                "until_offset": greatest("start_offset", "reached"),
                "commit_seq": lit(commit.number),
                "batch_id": lit(commit.number),
                "run_id": lit(self._run_id),
                "committed_at": current_timestamp(),
            }
        )
        commit.append(self._commits, ranges)
        commit.append(NODES, drop_empty_ranges(commit.written(self._commits)))

    def _own_nodes(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(NODES).filter(self._in_groups)

    def _for_all_groups(self, start_offsets: DataFrame) -> DataFrame:
        return (
            get_min_start_offsets(self._topics, start_offsets)
            if self._group is None
            else start_offsets
        )

    def _own_positions(self, nodes: DataFrame) -> DataFrame:
        return get_stored_positions(nodes, "start_offset").join(
            self._topics, GROUP_TOPIC_KEY, "left_semi"
        )

    def _ranges_at_log_ends(self, nodes: DataFrame, as_of: datetime) -> DataFrame:
        end_offsets = self._source.ends(self._ledger.spark, as_of).filter(
            self._in_topics
        )
        end_offsets = end_offsets.join(self._topics, "topic")
        partitions = self._own_positions(nodes).join(
            end_offsets, GROUP_PARTITION_KEY, "full"
        )
        return materialize(build_empty_ranges(partitions, coalesce("log_end", lit(0))))

    def _fix_starts(self, nodes: DataFrame, commit: Commit) -> DataFrame:
        """Resolve start offsets: use the stored offsets and a new cohort unless resuming a prior run."""
        start_offsets = self._own_positions(nodes).unionByName(
            self._topics, allowMissingColumns=True
        )
        if commit.before.last_write(self._starts) is None:
            return start_offsets.withColumn("cohort", lit(commit.number))

        previous_starts = commit.before.read(self._starts)
        cohorts = previous_starts.filter(col("partition_no").isNull()).select(
            *GROUP_TOPIC_KEY, "cohort"
        )
        previous_offsets = previous_starts.select(
            *GROUP_PARTITION_KEY, col("start_offset").alias("begun_at")
        )
        is_resuming = col("cohort").isNotNull() & (
            col("left_at") == col("start_offset")
        )
        resolved_offset = when(is_resuming, coalesce("begun_at", lit(0))).otherwise(
            col("start_offset")
        )
        return (
            start_offsets.join(cohorts, GROUP_TOPIC_KEY, "left")
            .join(previous_offsets, GROUP_PARTITION_KEY, "left")
            .join(self._positions_left(commit.before), GROUP_PARTITION_KEY, "left")
            .withColumn("start_offset", resolved_offset)
            .fillna({"cohort": commit.number})
        )

    def _positions_left(self, snapshot: Snapshot) -> DataFrame:
        """Return the stored offsets as of this output's last commit, in the column ``left_at``."""
        last_commit_no = max(
            snapshot.last_write(self._starts), snapshot.last_write(self._commits) or 0
        )
        return get_stored_positions(
            self._own_nodes(self._ledger.snapshot(last_commit_no)), "left_at"
        )
