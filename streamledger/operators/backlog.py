"""Consumer lag and backlog: the records between a consumer's offset and the log end offset.

Any number of consumer groups may read a partition, so the log is aggregated once and no query here
joins every group to every record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from streamledger.functions import bitmaps
from streamledger.functions.times import (
    MINUTE_SECONDS,
    floor_div,
    epoch_minute,
    period_start,
)
from streamledger.operators.messages import parse_payloads
from streamledger.operators.nodes import get_range_nodes
from streamledger.operators.positions import get_log_end_offsets, with_start_offsets
from streamledger.operators.reading import prefilter_topics
from streamledger.plans.folds import max_agg, min_agg, total
from streamledger.plans.joins import LookupTable, broadcast_if_small, hash_salt
from streamledger.plans.packing import pack_offsets, packed_record_count
from streamledger.plans.probes import find_hot_keys
from streamledger.plans.range_totals import count_in_ranges, summarize_ranges
from streamledger.plans.ranges import UNBOUNDED_OFFSET
from streamledger.plans.running import MICROSECOND_BLOCKS, with_running_aggregates
from streamledger.plans.scratch import materialize
from streamledger.plans.sequences import explode_between, repartition_across_cores
from streamledger.schemas import (
    RECORD_ID_COLUMNS,
    GROUP_PARTITION_KEY,
    GROUP_TOPIC_KEY,
    PARTITION_KEY,
)

SLICE_RECORDS = 200


def consumer_lag(
    records: DataFrame, subscriptions: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Compute the lag per consumer group and partition, in offsets and in pending records."""
    backlogs = _join_subscriptions(
        get_log_end_offsets(records), subscriptions, nodes
    ).withColumnsRenamed({"start_offset": "from_offset", "log_end": "until_offset"})
    aggregates = {"oldest_waiting_at": min_agg(col("arrived_at"))}
    return summarize_ranges(records, backlogs, aggregates).select(
        *GROUP_PARTITION_KEY,
        col("from_offset").alias("start_offset"),
        col("until_offset").alias("log_end"),
        (col("until_offset") - col("from_offset")).alias("offset_lag"),
        col("record_count").alias("waiting_records"),
        "oldest_waiting_at",
    )


def length_resume_impact(records: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count the records reprocessed if a consumer resumes at its range's length, not its end offset."""
    range_length = col("until_offset") - col("from_offset")
    reread_ranges = get_range_nodes(nodes).withColumn("from_offset", range_length)
    aggregates = {"oldest_reread_at": min_agg(col("arrived_at"))}
    return summarize_ranges(records, reread_ranges, aggregates).select(
        *GROUP_PARTITION_KEY,
        col("until_offset").alias("right_offset"),
        col("from_offset").alias("wrong_offset"),
        col("record_count").alias("reread_records"),
        "oldest_reread_at",
    )


def find_first_blocking_records(
    records: DataFrame, subscriptions: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Find the first malformed record in each backlog and count the records before and after it."""
    records = prefilter_topics(records, subscriptions)
    malformed = materialize(
        parse_payloads(records)
        .dropna(subset="reason")
        .select(*RECORD_ID_COLUMNS, "arrived_at")
    )
    backlogs = _join_subscriptions(
        malformed.select(*PARTITION_KEY).distinct(), subscriptions, nodes
    ).select(
        *GROUP_PARTITION_KEY,
        col("start_offset").alias("from_offset"),
        lit(UNBOUNDED_OFFSET).alias("until_offset"),
    )
    blocked = summarize_ranges(
        malformed, backlogs, {"first": min_agg(struct("log_offset", "arrived_at"))}
    ).filter(col("record_count") > 0)

    blocking_offset = col("first.log_offset")
    split_bounds = array(
        struct("from_offset", blocking_offset.alias("until_offset")),
        struct(blocking_offset.alias("from_offset"), "until_offset"),
    )
    split_ranges = blocked.select(
        *GROUP_PARTITION_KEY,
        blocking_offset.alias("blocking_offset"),
        col("first.arrived_at").alias("blocked_at"),
        col("record_count").alias("blocking_records"),
        inline(split_bounds),
    )
    is_before = col("from_offset") < col("blocking_offset")
    count = col("record_count")
    return (
        count_in_ranges(records, split_ranges)
        .groupBy(
            *GROUP_PARTITION_KEY,
            "blocking_offset",
            col("blocked_at").alias("arrived_at"),
        )
        .agg(
            F.sum(when(is_before, count).otherwise(0)).alias("records_before"),
            F.sum(when(~is_before, count - 1)).alias("records_behind"),
            F.max("blocking_records").alias("blocking_records"),
        )
    )


def catch_up_plan(
    records: DataFrame,
    subscriptions: DataFrame,
    nodes: DataFrame,
    slice_records: int = SLICE_RECORDS,
) -> DataFrame:
    """Split each backlog into contiguous ranges of ``slice_records``; the last may be smaller.

    A record's *rank* is the number of records before it in its partition. Slices are computed from
    ranks, and only their boundaries are mapped back to offsets.
    """
    if slice_records < 1:
        raise ValueError("a slice must hold at least one record")
    ranked = _rank_words_and_positions(records, subscriptions, nodes)

    pending_mask = bitmaps.mask_at_or_above(
        col("last.word"), col("last.mask"), col("start_offset")
    )
    first_rank = coalesce(
        col("ranks_used") - bitmaps.count_offsets(pending_mask), lit(0)
    )
    backlogs = ranked.filter(col("mask").isNull()).select(
        *GROUP_PARTITION_KEY,
        "start_offset",
        "partition_records",
        first_rank.alias("first_rank"),
    )
    pending_count = col("partition_records") - col("first_rank")
    preceding_count = col("slice_no") * slice_records
    slices = explode_between(
        backlogs, "slice_no", lit(0), floor_div(pending_count - 1, slice_records)
    ).select(
        *GROUP_PARTITION_KEY,
        "slice_no",
        "start_offset",
        (col("first_rank") + preceding_count).alias("first_rank"),
        least(pending_count - preceding_count, lit(slice_records)).alias(
            "record_count"
        ),
    )

    rank_index = broadcast_if_small(
        _build_rank_index(ranked.filter(col("mask").isNotNull()))
    )
    prev_rank = col("first_rank") - 1
    slices = _with_offset_at_rank(slices, rank_index, prev_rank, "offset_before")
    slices = _with_offset_at_rank(
        slices, rank_index, prev_rank + col("record_count"), "last_offset"
    )
    first_slice_start = when(col("slice_no") == 0, col("start_offset"))
    return slices.select(
        *GROUP_PARTITION_KEY,
        "slice_no",
        first_slice_start.otherwise(col("offset_before") + 1).alias("from_offset"),
        (col("last_offset") + 1).alias("until_offset"),
        "record_count",
    )


def compute_lag_history(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Aggregate lag per group, topic and minute, relative to the log end offset at commit time."""
    arrivals = records.groupBy(
        *PARTITION_KEY, unix_micros("arrived_at").alias("moment")
    ).agg((F.max("log_offset") + 1).alias("log_end"))
    commit_events = commits.select(
        "commit_seq",
        *GROUP_PARTITION_KEY,
        "until_offset",
        unix_micros("committed_at").alias("moment"),
    ).distinct()
    timeline = with_running_aggregates(
        arrivals.unionByName(commit_events, allowMissingColumns=True),
        PARTITION_KEY,
        "moment",
        {"log_end": max_agg(col("log_end"))},
        ties=[col("commit_seq").asc_nulls_first()],
        blocks=MICROSECOND_BLOCKS,
        hot=find_hot_keys(
            records.select(*PARTITION_KEY).union(commits.select(*PARTITION_KEY)),
            PARTITION_KEY,
        ),
    )
    lag = greatest(col("log_end") - col("until_offset"), lit(0))
    minute_start = period_start(
        epoch_minute(timestamp_micros("moment")), MINUTE_SECONDS
    )
    return (
        timeline.dropna(subset="commit_seq")
        .groupBy(*GROUP_TOPIC_KEY, minute_start.alias("minute_start"))
        .agg(
            F.count("*").alias("commit_count"),
            count_if(lag > 0).alias("lagging_commits"),
            F.max(lag).alias("max_lag"),
            avg(lag).alias("mean_lag"),
        )
    )


def _join_subscriptions(
    partitions: DataFrame, subscriptions: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return one row per partition and subscribed group, with the group's ``start_offset``."""
    subscribers = LookupTable(subscriptions.select(*GROUP_TOPIC_KEY), ["topic"])
    joined = subscribers.join(
        repartition_across_cores(materialize(partitions)),
        "inner",
        hash_salt("partition_no"),
    )
    return with_start_offsets(joined, nodes)


def _rank_words_and_positions(
    records: DataFrame, subscriptions: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Union the log's bitmap words with group positions (null ``mask``) and add running aggregates.

    ``ranks_used`` is the cumulative record count through the row's word. ``last`` is the nearest
    non-empty word at or before it.
    """
    words = materialize(pack_offsets(records))
    partition_sizes = words.groupBy(*PARTITION_KEY).agg(
        F.sum(packed_record_count()).alias("partition_records")
    )
    positions = _join_subscriptions(partition_sizes, subscriptions, nodes).withColumn(
        "word", bitmaps.word_index(col("start_offset"))
    )
    aggregates = {
        "ranks_used": total(packed_record_count()),
        "last": max_agg(when(col("mask").isNotNull(), struct("word", "mask"))),
    }
    combined = words.unionByName(materialize(positions), allowMissingColumns=True)
    tiebreakers = [col("mask").asc_nulls_last()]
    return materialize(
        with_running_aggregates(
            combined,
            PARTITION_KEY,
            "word",
            aggregates,
            ties=tiebreakers,
            inclusive=True,
        )
    )


def _build_rank_index(ranked_words: DataFrame) -> DataFrame:
    """Index each bitmap word by the one or two 64-rank buckets (``rank_word``) its records span."""
    min_rank = col("ranks_used") - packed_record_count()
    max_rank = col("ranks_used") - 1
    rank_words = array_distinct(
        array(bitmaps.word_index(min_rank), bitmaps.word_index(max_rank))
    )
    return ranked_words.select(
        *PARTITION_KEY,
        "word",
        "mask",
        min_rank.alias("low_rank"),
        explode(rank_words).alias("rank_word"),
    )


def _with_offset_at_rank(
    df: DataFrame, rank_index: DataFrame, rank: Column, output_col: str
) -> DataFrame:
    """Add the offset of the record at ``rank`` as ``output_col``; rank -1 is clamped to 0."""
    rank = greatest(rank, lit(0))
    rank_in_word = rank - col("low_rank")
    offset = bitmaps.nth_offset(col("word"), col("mask"), rank_in_word.cast("int"))
    return (
        df.withColumn("rank_word", bitmaps.word_index(rank))
        .join(rank_index, [*PARTITION_KEY, "rank_word"])
        .filter((rank_in_word >= 0) & (rank_in_word < packed_record_count()))
        .select(*df.columns, offset.alias(output_col))
    )
