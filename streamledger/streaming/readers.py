"""Fan out a micro-batch to the consumer groups that read it.

Groups that subscribed to a topic at the same job startup form a *cohort*. They have had the
same input ever since, so the job parses, deduplicates and tracks each record once per cohort.
Only the results are computed per group, from each group's start offset.

Rows in this module are in the packed format returned by ``pack_offsets``.
"""

from collections.abc import Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, shiftright

from streamledger.functions import bitmaps
from streamledger.plans.folds import (
    Aggregate,
    merge_exprs,
    aggregate_exprs,
    max_agg,
    total,
)
from streamledger.plans.joins import LookupTable
from streamledger.plans.log_joins import word_salt
from streamledger.plans.packing import packed_record_count
from streamledger.plans.probes import fits_broadcast
from streamledger.plans.scratch import materialize
from streamledger.plans.sequences import repartition_across_cores
from streamledger.schemas import GROUP_PARTITION_KEY, PARTITION_KEY

BLOCK_BITS = 14

_COHORT_TOPIC_KEY = ["cohort", "topic"]
_COHORT_PARTITION_KEY = ["cohort", *PARTITION_KEY]


class Readers(Protocol):
    """The consumer groups that a job reads for.

    ``few`` is true if they can be broadcast, in which case ``admit`` also works on a stream.
    Otherwise each method scans its input more than once, so the input should be cached.
    """

    few: bool = True

    def admit(self, packed: DataFrame) -> DataFrame:
        """Filter to the subscribed rows, returning each once per ``cohort``."""

    def deal(self, cohort_rows: DataFrame) -> DataFrame:
        """Fan out each row to every ``consumer_group`` that reads it."""

    def totals(self, cohort_rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Aggregate the fanned-out rows into ``record_count`` and the end offset ``reached``."""


class FullLogReader(Readers):
    """A single reader of the whole log. The group name is empty by default."""

    def __init__(self, group: str = "") -> None:
        self._group = group

    def admit(self, packed: DataFrame) -> DataFrame:
        return packed.withColumn("cohort", lit(0))

    def deal(self, cohort_rows: DataFrame) -> DataFrame:
        return cohort_rows.withColumn("consumer_group", lit(self._group))

    def totals(self, cohort_rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return (
            self.deal(cohort_rows)
            .groupBy(*group_cols)
            .agg(*aggregate_exprs(_commit_aggregates()))
        )


class SingleGroupReader(FullLogReader):
    """A single group that forms its own cohort. See ``MultiGroupReaders`` for ``starts``."""

    def __init__(self, group: str, starts: DataFrame) -> None:
        super().__init__(group)
        self.few = fits_broadcast(starts)
        cohort_starts = starts.drop("consumer_group")
        self._cohorts = _StartOffsets(
            _get_cohort_members(cohort_starts),
            _get_start_offsets(cohort_starts),
            ["topic"],
            self.few,
        )

    def admit(self, packed: DataFrame) -> DataFrame:
        return _trim_before_start_offset(self._cohorts.join(packed))


class MultiGroupReaders(Readers):
    """Any number of consumer groups, which may read the same partitions.

    ``starts`` has one row per group and topic with its ``cohort``, plus one row for each
    partition that has a ``start_offset``.
    """

    def __init__(self, starts: DataFrame) -> None:
        members = _get_cohort_members(starts)
        offsets = _get_start_offsets(starts)
        cohorts = members.groupBy(*_COHORT_TOPIC_KEY).count()
        # If any member has no start offset for a partition, the cohort reads it from offset 0.
        min_offsets = (
            offsets.groupBy(*_COHORT_PARTITION_KEY)
            .agg(F.min("start_offset").alias("start_offset"), count("*").alias("count"))
            .join(cohorts, [*_COHORT_TOPIC_KEY, "count"], "left_semi")
        )
        # None of these tables is larger than ``starts``, so one size check covers them all.
        self.few = fits_broadcast(starts)
        self._cohorts = _StartOffsets(
            cohorts.drop("count"), min_offsets.drop("count"), ["topic"], self.few
        )
        self._groups = _StartOffsets(members, offsets, _COHORT_TOPIC_KEY, self.few)
        self._starters = LookupTable(
            offsets.withColumn("block", _get_block_index(col("start_offset"))),
            [*_COHORT_PARTITION_KEY, "block"],
            self.few,
        )

    def admit(self, packed: DataFrame) -> DataFrame:
        return _trim_before_start_offset(self._cohorts.join(packed))

    def deal(self, cohort_rows: DataFrame) -> DataFrame:
        return _trim_before_start_offset(self._groups.join(cohort_rows))

    def totals(self, cohort_rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Aggregate each group's first offset block by row, and later blocks from block totals."""
        with_block = cohort_rows.withColumn(
            "block", _get_block_index(bitmaps.first_offset(col("word")))
        )
        first_block_rows = _trim_before_start_offset(
            self._starters.join(with_block, "inner", word_salt())
        ).withColumns({name: agg.value for name, agg in _commit_aggregates().items()})
        extra_group_cols = [
            name for name in group_cols if name not in GROUP_PARTITION_KEY
        ]
        block_totals = with_block.groupBy(
            *_COHORT_PARTITION_KEY, "block", *extra_group_cols
        ).agg(F.min("word").alias("word"), *aggregate_exprs(_commit_aggregates()))
        later_blocks = self._groups.join(repartition_across_cores(block_totals)).filter(
            col("block") > coalesce(_get_block_index(col("start_offset")), lit(-1))
        )
        columns = [*group_cols, *_commit_aggregates()]
        partial_totals = first_block_rows.select(*columns).union(
            later_blocks.select(*columns)
        )
        return partial_totals.groupBy(*group_cols).agg(
            *merge_exprs(_commit_aggregates())
        )


class _StartOffsets(NamedTuple):
    """A lookup of each topic's ``readers`` and their start ``offsets``, with join keys ``on``."""

    readers: DataFrame
    offsets: DataFrame
    on: list[str]
    measured_small: bool

    def join(self, df: DataFrame) -> DataFrame:
        """Return each row once per reader, with a ``start_offset`` where null means 0."""
        if self.measured_small:
            return self._attach(df, broadcast(self.readers), broadcast(self.offsets))
        # Look up only the partitions in the batch, so its rows are shuffled at most once.
        join_keys = [*self.on, "partition_no"]
        batch_starts = self._attach(
            df.select(*join_keys).distinct(), self.readers, self.offsets
        )
        return LookupTable(materialize(batch_starts), join_keys).join(
            df, "inner", word_salt()
        )

    def _attach(
        self, df: DataFrame, readers: DataFrame, offsets: DataFrame
    ) -> DataFrame:
        return df.join(readers, self.on).join(
            offsets, [*readers.columns, "partition_no"], "left"
        )


def _get_cohort_members(starts: DataFrame) -> DataFrame:
    return starts.filter(col("partition_no").isNull()).drop(
        "partition_no", "start_offset"
    )


def _get_start_offsets(starts: DataFrame) -> DataFrame:
    return starts.filter(col("start_offset") > 0)


def _trim_before_start_offset(df: DataFrame) -> DataFrame:
    mask = bitmaps.mask_at_or_above(
        col("word"), col("mask"), coalesce("start_offset", lit(0))
    )
    return df.withColumn("mask", mask).filter(col("mask") != 0).drop("start_offset")


def _commit_aggregates() -> dict[str, Aggregate]:
    return {
        "record_count": total(packed_record_count()),
        "reached": max_agg(bitmaps.highest_offset(col("word"), col("mask")) + 1),
    }


def _get_block_index(offset: Column) -> Column:
    return shiftright(offset, BLOCK_BITS)
