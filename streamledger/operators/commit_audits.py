"""Audit the offset commit history for crashes, restarts and concurrent runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    least,
    lit,
    struct,
    timestamp_micros,
    try_subtract,
    unix_micros,
    when,
)

from streamledger.functions.times import millis_between
from streamledger.plans.components import connected_components
from streamledger.plans.folds import aggregate_exprs, max_agg, min_agg, total
from streamledger.plans.joins import (
    broadcast_if_small,
    hash_salt,
    salted_join,
    with_group_aggregates,
)
from streamledger.plans.probes import find_hot_keys
from streamledger.plans.ranges import drop_empty_ranges, with_islands
from streamledger.plans.running import MICROSECOND_BLOCKS, with_running_aggregates
from streamledger.plans.scratch import materialize
from streamledger.plans.sequences import explode_between
from streamledger.schemas import GROUP_PARTITION_KEY, PARTITION_KEY, RANGE_COLUMNS


def get_committed_ranges(commits: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per commit: sequence number, group, partition, range and ``extra_columns``."""
    return commits.select(
        "commit_seq", *GROUP_PARTITION_KEY, *RANGE_COLUMNS, *extra_columns
    ).distinct()


def audit_offsets(commits: DataFrame) -> DataFrame:
    """Classify each commit by its ``distance`` from the partition's highest previous end offset."""
    with_high_watermark = with_running_aggregates(
        get_committed_ranges(commits),
        GROUP_PARTITION_KEY,
        "commit_seq",
        {"reached": max_agg(col("until_offset"))},
        hot=find_hot_keys(commits, GROUP_PARTITION_KEY),
    )
    distance = col("from_offset") - col("reached")
    status = (
        when(distance.isNull(), "first")
        .when(distance == 0, "contiguous")
        .when(distance > 0, "gap")
        .otherwise("overlap")
    )
    return with_high_watermark.withColumns(
        {"distance": distance, "status": status}
    ).drop("reached")


def audit_restarts(commits: DataFrame) -> DataFrame:
    """Assign a ``verdict`` to each run's start offset in a partition, based on the previous commit.

    ``resumed``   started at that commit's end offset, as expected
    ``replayed``  started at its start offset
    ``length``    started at its range length, mistakenly used as an offset
    ``skipped``   started at any other later offset
    ``rewound``   started at any other earlier offset
    """
    with_previous_commit = with_running_aggregates(
        get_committed_ranges(commits, "run_id", "committed_at"),
        GROUP_PARTITION_KEY,
        "commit_seq",
        {
            "previous": max_agg(
                struct("commit_seq", "run_id", *RANGE_COLUMNS, "committed_at")
            )
        },
        hot=find_hot_keys(commits, GROUP_PARTITION_KEY),
    )
    commit_struct = struct("commit_seq", "from_offset", "committed_at", "previous")
    restarts = (
        with_previous_commit.filter(~col("previous.run_id").eqNullSafe(col("run_id")))
        .groupBy(*GROUP_PARTITION_KEY, "run_id")
        .agg(F.min(commit_struct).alias("first"))
        .select(*GROUP_PARTITION_KEY, "run_id", "first.*")
        .filter(col("previous").isNotNull())
    )
    start_offset = col("from_offset")
    stored_from = col("previous.from_offset")
    stored_until = col("previous.until_offset")
    verdict = (
        when(start_offset == stored_until, "resumed")
        .when(start_offset == stored_from, "replayed")
        .when(start_offset == try_subtract(stored_until, stored_from), "length")
        .when(start_offset > stored_until, "skipped")
        .otherwise("rewound")
    )
    return restarts.select(
        *GROUP_PARTITION_KEY,
        "run_id",
        col("previous.run_id").alias("previous_run_id"),
        stored_until.alias("stored_until"),
        start_offset.alias("start_offset"),
        verdict.alias("verdict"),
        millis_between(col("previous.committed_at"), col("committed_at")).alias(
            "downtime_ms"
        ),
    )


def audit_batch_atomicity(batches: DataFrame, commits: DataFrame) -> DataFrame:
    """Classify each batch's ``risk`` by whether its output and commits are consistent.

    Committing without writing risks ``loss``. Writing without committing every partition of
    the run risks ``duplicates``.
    """
    committed_partitions = commits.select("batch_id", *PARTITION_KEY).distinct()
    partitions_per_batch = committed_partitions.groupBy("batch_id").agg(
        count("*").alias("committed_partitions")
    )
    partitions_per_run = (
        committed_partitions.join(batches.select("batch_id", "run_id"), "batch_id")
        .groupBy("run_id")
        .agg(count_distinct(*PARTITION_KEY).alias("run_partitions"))
    )
    batches_with_counts = (
        salted_join(
            batches, partitions_per_run, ["run_id"], "left", hash_salt("batch_id")
        )
        .join(partitions_per_batch, "batch_id", "left")
        .fillna({"committed_partitions": 0, "run_partitions": 0})
    )
    is_written = col("output_done_at").isNotNull()
    commit_state = (
        when(col("committed_partitions") == 0, "none")
        .when(col("committed_partitions") == col("run_partitions"), "full")
        .otherwise("partial")
    )
    risk = (
        when(~is_written & (commit_state != "none"), "loss")
        .when(is_written & (commit_state != "full"), "duplicates")
        .otherwise("safe")
    )
    return batches_with_counts.select(
        "batch_id",
        "run_id",
        "consumer_group",
        "committed_partitions",
        "run_partitions",
        commit_state.alias("commit_state"),
        is_written.alias("written"),
        risk.alias("risk"),
    )


def concurrent_runs(commits: DataFrame) -> DataFrame:
    """Find pairs of runs that owned a consumer group's partition at the same time.

    Runs are numbered in the order they acquired a partition. Each run is joined only to the
    higher-numbered runs that started before it released the partition, so non-overlapping
    pairs are never generated.
    """
    intervals = materialize(_get_ownership_intervals(commits))
    later_intervals = intervals.select(
        *GROUP_PARTITION_KEY,
        col("hold_no").alias("later_no"),
        col("run_id").alias("later_run"),
        col("taken_at").alias("later_taken_at"),
        col("released_at").alias("later_released_at"),
    )
    overlap_end = least("released_at", "later_released_at")
    return (
        explode_between(intervals, "later_no", col("hold_no") + 1, col("last_rival_no"))
        .join(broadcast_if_small(later_intervals), [*GROUP_PARTITION_KEY, "later_no"])
        .groupBy(
            "consumer_group",
            least("run_id", "later_run").alias("run_id"),
            greatest("run_id", "later_run").alias("other_run_id"),
        )
        .agg(
            count("*").alias("shared_partitions"),
            timestamp_micros(F.min("later_taken_at")).alias("overlap_start"),
            timestamp_micros(F.max(overlap_end)).alias("overlap_end"),
        )
    )


def compact_history(commits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent commits into contiguous ranges per group and partition."""
    agg_exprs = [
        F.max("until_offset").alias("until_offset"),
        F.sum("commit_count").alias("commit_count"),
        F.min("first_commit_seq").alias("first_commit_seq"),
        F.max("last_commit_seq").alias("last_commit_seq"),
    ]
    seq = col("commit_seq")
    ranges_by_start = (
        get_committed_ranges(drop_empty_ranges(commits))
        .withColumns(
            {"commit_count": lit(1), "first_commit_seq": seq, "last_commit_seq": seq}
        )
        .groupBy(*GROUP_PARTITION_KEY, "from_offset")
        .agg(*agg_exprs)
    )
    return (
        with_islands(
            ranges_by_start, GROUP_PARTITION_KEY, col("from_offset"), join_touching=True
        )
        .groupBy(*GROUP_PARTITION_KEY, col("island").alias("from_offset"))
        .agg(*agg_exprs)
    )


def group_overlapping_batches(commits: DataFrame) -> DataFrame:
    """Group batches whose offset ranges overlap, directly or transitively.

    Each range links its batch to a representative batch for the whole chain of overlapping
    ranges, so the graph has at most two edges per commit.
    """
    start_key = [*GROUP_PARTITION_KEY, "from_offset"]
    ranges = materialize(
        drop_empty_ranges(commits)
        .select("batch_id", *GROUP_PARTITION_KEY, *RANGE_COLUMNS)
        .distinct()
    )
    representative_agg = {"delegate": min_agg(col("batch_id"))}
    ranges_by_start = ranges.groupBy(*start_key).agg(
        *aggregate_exprs(representative_agg),
        F.max("until_offset").alias("until_offset"),
    )
    islands = with_islands(
        ranges_by_start, GROUP_PARTITION_KEY, col("delegate"), join_touching=False
    )
    with_representative = with_group_aggregates(
        ranges, start_key, representative_agg, hash_salt("batch_id")
    )
    edges = with_representative.select("delegate", "batch_id").union(
        islands.select("delegate", "island")
    )

    components = connected_components(edges, "delegate", "batch_id").select(
        col("node").alias("batch_id"), col("component").alias("repair_group")
    )
    size_agg = {"group_size": total(lit(1))}
    return with_group_aggregates(
        components, ["repair_group"], size_agg, hash_salt("batch_id")
    )


def _get_ownership_intervals(commits: DataFrame) -> DataFrame:
    """Return the interval during which each run owned each partition.

    ``hold_no`` numbers the intervals by start time. ``last_rival_no`` is the number of the last
    interval that had started by the time this one ended.
    """

    def build_event(timestamp: Column, is_release: bool) -> Column:
        return struct(
            unix_micros(timestamp).alias("moment"), lit(is_release).alias("releases")
        )

    ownership_key = [*GROUP_PARTITION_KEY, "run_id"]
    endpoints = array(
        build_event(F.min("committed_at"), False),
        build_event(F.max("committed_at"), True),
    )
    events = (
        commits.groupBy(*ownership_key)
        .agg(endpoints.alias("ends"))
        .select(*ownership_key, inline("ends"))
    )
    return (
        with_running_aggregates(
            materialize(events),
            GROUP_PARTITION_KEY,
            "moment",
            {"begun": total((~col("releases")).cast("long"))},
            ties=["releases", "run_id"],
            inclusive=True,
            blocks=MICROSECOND_BLOCKS,
        )
        .groupBy(*ownership_key)
        .agg(
            F.min("moment").alias("taken_at"),
            F.max("moment").alias("released_at"),
            F.min("begun").alias("hold_no"),
            F.max("begun").alias("last_rival_no"),
        )
    )
