"""Reprocess part of a log into the same counts table without double counting."""

from datetime import datetime
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, least, lit, when

from streamledger.functions import bitmaps
from streamledger.jobs.messages import QUARANTINE
from streamledger.operators.messages import filter_valid
from streamledger.operators.nodes import build_empty_ranges, get_stored_positions
from streamledger.plans.joins import LookupTable
from streamledger.plans.log_joins import join_log, word_salt
from streamledger.plans.packing import pack_offsets
from streamledger.plans.ranges import UNBOUNDED_OFFSET
from streamledger.plans.scratch import materialize
from streamledger.schemas import GROUP_TOPIC_KEY, PARTITION_KEY
from streamledger.sources.ledger import Commit, Snapshot, Table
from streamledger.sources.logs import Source
from streamledger.sources.offset_store import NODES
from streamledger.streaming.consumer import REWINDS, STARTS
from streamledger.streaming.log_job import COHORT_WORD, SEEN, Batch
from streamledger.streaming.minute_counts import (
    GROUP_MINUTE_KEY,
    MINUTE_COUNTS,
    MinuteCountJob,
)
from streamledger.streaming.readers import MultiGroupReaders

WITHDRAWN_COUNTS = Table("withdrawn_counts", MINUTE_COUNTS.schema)
COUNTED_OFFSETS = Table(
    "counted_offsets",
    "cohort int, topic string, partition_no int, word bigint, minute_key string, mask bigint",
)


class RewindableCountJob(MinuteCountJob):
    """A minute count job whose consumers can be rewound. It can open any ``MinuteCountJob`` output.

    It tracks the offsets counted in each minute, so a rewind reads no payloads. If a plain
    ``MinuteCountJob`` has also written to the output, a rewind reparses that part of the log.
    """

    def write(self, batch: Batch, commit: Commit) -> None:
        super().write(batch, commit)
        if self._has_all_offsets(commit.before):
            commit.append(
                self.own(COUNTED_OFFSETS), batch.packed.filter(col("rejected").isNull())
            )

    def rewind(self, source: Source, timestamp: datetime) -> Self:
        """Rewind each partition to its lowest offset that arrived at or after ``timestamp``.

        A single commit resets the positions and retracts all counts, quarantined records and seen
        offsets from there on. The next run reprocesses that range, including offsets below a
        group's initial position. Positions never move forward. Stop the job first.
        """
        recent_records = source.read(self.spark).filter(
            col("arrived_at") >= lit(timestamp)
        )
        with self.ledger.commit() as commit:
            before, target = commit.before, col("target")
            if before.last_write(self.own(STARTS)) is None:
                raise ValueError(
                    "only the output of a consumer that has run can be rewound"
                )
            min_offsets = recent_records.groupBy(*PARTITION_KEY).agg(
                F.min("log_offset").alias("target")
            )
            commit.replace(self.own(REWINDS), min_offsets)
            targets = commit.written(self.own(REWINDS))
            starts = before.read(self.own(STARTS))

            positions = get_stored_positions(before.read(NODES), "position")
            candidates = positions.join(starts, GROUP_TOPIC_KEY, "left_semi").join(
                targets, PARTITION_KEY
            )
            commit.append(
                NODES,
                build_empty_ranges(candidates.filter(target < col("position")), target),
            )
            new_offset = when(
                col("partition_no").isNotNull(), least("start_offset", target)
            )
            new_starts = starts.join(targets, PARTITION_KEY, "left").withColumn(
                "start_offset", new_offset
            )
            commit.replace(self.own(STARTS), new_starts)

            seen = LookupTable(targets, PARTITION_KEY).join(
                before.read(self.own(SEEN)), "left", word_salt()
            )
            cutoff = coalesce(target, lit(UNBOUNDED_OFFSET))
            retained = seen.withColumn(
                "mask", bitmaps.mask_below(col("word"), col("mask"), cutoff)
            )
            high_watermark = before.high_mark(self.own(SEEN))
            commit.replace(
                self.own(SEEN), retained.filter(col("mask") != 0), high_watermark
            )
            rejected = join_log(
                before.read(self.own(QUARANTINE)), targets, PARTITION_KEY, "left"
            )
            commit.replace(
                self.own(QUARANTINE), rejected.filter(col("log_offset") < cutoff)
            )

            readers = MultiGroupReaders(starts)
            if self._has_all_offsets(before):
                counted = self._take_noted(targets, commit)
            else:
                rewound_bitmaps = seen.filter(col("word") >= bitmaps.word_index(target))
                counted = self._read_again(source, targets, readers, rewound_bitmaps)
            totals = readers.totals(materialize(counted), GROUP_MINUTE_KEY)
            totals = totals.withColumnRenamed("record_count", "message_count")
            commit.replace(self.own(WITHDRAWN_COUNTS), totals)
            withdrawn = commit.written(self.own(WITHDRAWN_COUNTS))
            retractions = withdrawn.withColumn("message_count", -col("message_count"))
            commit.append(self.own(MINUTE_COUNTS), retractions)
        return self

    def was_rewound(self) -> bool:
        return self.ledger.snapshot().last_write(self.own(REWINDS)) is not None

    def reconciliation(self) -> DataFrame:
        """Return each minute's original, withdrawn, reprocessed and current count for the last rewind."""
        current = self.ledger.snapshot()
        rewound = self.ledger.snapshot(current.last_write(self.own(REWINDS)))
        stages = {
            "kept": rewound.read(self.own(MINUTE_COUNTS)),
            "withdrawn_count": current.read(self.own(WITHDRAWN_COUNTS)),
            "message_count": current.read(self.own(MINUTE_COUNTS)),
        }
        stage_dfs = (
            df.select(
                *GROUP_MINUTE_KEY,
                *(
                    (col("message_count") * int(name == stage)).alias(name)
                    for name in stages
                ),
            )
            for stage, df in stages.items()
        )
        return (
            reduce(lambda acc, df: acc.union(df), stage_dfs)
            .groupBy(*GROUP_MINUTE_KEY)
            .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in stages))
            .select(
                *GROUP_MINUTE_KEY,
                (col("kept") + col("withdrawn_count")).alias("first_count"),
                "withdrawn_count",
                (col("message_count") - col("kept")).alias("redone_count"),
                "message_count",
            )
        )

    def _has_all_offsets(self, snapshot: Snapshot) -> bool:
        """Return whether every commit that wrote counts also tracked its counted offsets."""
        counted_table = self.own(COUNTED_OFFSETS)
        seen_table = self.own(SEEN)
        return snapshot.last_write(counted_table) == snapshot.last_write(seen_table)

    def _take_noted(self, targets: DataFrame, commit: Commit) -> DataFrame:
        """Remove the counted offsets at or above the targets, and return them with their minutes."""
        table = self.own(COUNTED_OFFSETS)
        word = col("word")
        mask = col("mask")
        counted = LookupTable(targets, PARTITION_KEY).join(
            commit.before.read(table), "left", word_salt()
        )
        cutoff = coalesce("target", lit(UNBOUNDED_OFFSET))
        retained, removed = (
            counted.withColumn("mask", mask_fn(word, mask, cutoff))
            .filter(mask != 0)
            .drop("target")
            for mask_fn in (bitmaps.mask_below, bitmaps.mask_at_or_above)
        )
        commit.replace(table, retained)
        return removed

    def _read_again(
        self,
        source: Source,
        targets: DataFrame,
        readers: MultiGroupReaders,
        seen: DataFrame,
    ) -> DataFrame:
        """Reread the log from the targets to find the messages each cohort has already counted."""
        bounds = {"from_offset": col("target"), "until_offset": lit(UNBOUNDED_OFFSET)}
        fetched = source.read_ranges(self.spark, targets.withColumns(bounds))
        records = join_log(fetched, targets, PARTITION_KEY)
        messages = filter_valid(
            self.parse(records.filter(col("log_offset") >= col("target")))
        )
        return (
            readers.admit(materialize(pack_offsets(messages, self.columns)))
            .join(
                seen.groupBy(*COHORT_WORD).agg(bit_or("mask").alias("seen")),
                COHORT_WORD,
            )
            .withColumn("mask", col("mask").bitwiseAND(col("seen")))
            .filter(col("mask") != 0)
        )
