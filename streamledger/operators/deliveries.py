"""Reconcile committed ranges with the log to find what each batch and consumer group consumed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    unix_micros,
    when,
)

from streamledger.functions.times import MINUTE_SECONDS, epoch_period
from streamledger.operators.commit_audits import get_committed_ranges
from streamledger.operators.messages import parse_messages, parse_timed_messages
from streamledger.operators.reading import prefilter_topics
from streamledger.plans.folds import min_agg
from streamledger.plans.joins import LookupTable, hash_salt, salted_join
from streamledger.plans.range_totals import count_in_ranges, summarize_ranges
from streamledger.plans.ranges import (
    compute_coverage,
    make_disjoint,
    join_parsed_records,
    join_records,
    drop_empty_ranges,
)
from streamledger.plans.scratch import materialize
from streamledger.schemas import (
    RECORD_ID_COLUMNS,
    GROUP_PARTITION_KEY,
    GROUP_TOPIC_KEY,
    PARTITION_KEY,
    RANGE_COLUMNS,
)


def find_misdelivered_records(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Find records within a group's consumed span that it skipped or consumed more than once."""
    deliveries = col("deliveries")
    coverage = compute_coverage(
        get_committed_ranges(commits), GROUP_PARTITION_KEY, lit(1), "deliveries"
    )
    return (
        join_records(records, coverage.filter(deliveries != 1))
        .select("consumer_group", *RECORD_ID_COLUMNS, "deliveries")
        .distinct()
        .withColumn("status", when(deliveries == 0, "skipped").otherwise("duplicated"))
    )


def count_written_deliveries(batches: DataFrame, commits: DataFrame) -> DataFrame:
    """Split each group's consumed span into ranges and count the written ``deliveries`` of each."""
    written_batches = batches.dropna(subset="output_done_at").select(
        "batch_id", lit(1).alias("written")
    )
    ranges = get_committed_ranges(commits, "batch_id").join(
        written_batches, "batch_id", "left"
    )
    return compute_coverage(
        ranges, GROUP_PARTITION_KEY, coalesce("written", lit(0)), "deliveries"
    )


def find_lost_ranges(
    records: DataFrame, batches: DataFrame, commits: DataFrame
) -> DataFrame:
    """Find offset ranges that a group advanced past but that no written batch covered.

    ``record_count`` and ``first_arrived_at`` describe the records still in the log for replay.
    """
    undelivered_ranges = count_written_deliveries(batches, commits).filter(
        col("deliveries") == 0
    )
    first_arrival_agg = {"first_arrived_at": min_agg(col("arrived_at"))}
    return summarize_ranges(
        records,
        make_disjoint(undelivered_ranges, GROUP_PARTITION_KEY),
        first_arrival_agg,
    )


def compute_minute_count_errors(
    records: DataFrame, batches: DataFrame, commits: DataFrame
) -> DataFrame:
    """Compare each group's true count per minute with the count from its written batches.

    Lost and duplicate messages are reported separately because they can cancel out in the total.
    """
    coverage = count_written_deliveries(batches, commits)
    records = prefilter_topics(records, commits.select("topic").distinct())
    record_count = col("record_count")
    deliveries = col("deliveries")
    return (
        count_in_ranges(parse_timed_messages(records), coverage, ["minute_key"])
        .groupBy(*GROUP_TOPIC_KEY, "minute_key")
        .agg(
            F.sum(record_count).alias("true_count"),
            F.sum(record_count * deliveries).alias("delivered_count"),
            F.sum(when(deliveries == 0, record_count).otherwise(0)).alias("lost_count"),
            F.sum(record_count * greatest(deliveries - 1, lit(0))).alias("extra_count"),
        )
    )


def rebuild_unwritten_batches(
    records: DataFrame,
    batches: DataFrame,
    commits: DataFrame,
    window_seconds: int = MINUTE_SECONDS,
) -> DataFrame:
    """Recompute the sliding window counts for each batch that wrote no output.

    A batch's window contains the ranges that its run committed in the last ``window_seconds``.
    """
    window_key = ["run_id", "batch_time"]
    unwritten_batches = batches.filter(col("output_done_at").isNull())

    def to_period(timestamp_column: str) -> Column:
        return epoch_period(col(timestamp_column), window_seconds)

    windows = (
        unwritten_batches.select(*window_key)
        .distinct()
        .withColumn(
            "period",
            explode(array(to_period("batch_time") - 1, to_period("batch_time"))),
        )
    )
    fetch_times = batches.select(
        "batch_id", "run_id", col("batch_time").alias("fetched_at")
    )
    age_micros = unix_micros("batch_time") - unix_micros("fetched_at")
    ranges = (
        drop_empty_ranges(commits)
        .select("batch_id", *PARTITION_KEY, *RANGE_COLUMNS)
        .distinct()
        .join(fetch_times.withColumn("period", to_period("fetched_at")), "batch_id")
        .join(windows, ["run_id", "period"])
        .filter((age_micros >= 0) & (age_micros < window_seconds * 1_000_000))
    )
    counts = (
        join_parsed_records(
            records,
            make_disjoint(ranges, [*window_key, *PARTITION_KEY]),
            _get_message_timestamps,
        )
        .groupBy(*window_key, "message_timestamp")
        .agg(count("*").alias("message_count"))
    )
    batch_lookup = LookupTable(
        unwritten_batches.select("batch_id", "consumer_group", *window_key), window_key
    )
    return batch_lookup.join(
        materialize(counts), "inner", hash_salt("message_timestamp")
    ).select(
        "batch_id", "consumer_group", "batch_time", "message_timestamp", "message_count"
    )


def compute_batch_sizes(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the distinct records in the offset ranges of each batch with at least one commit."""
    ranges = make_disjoint(commits, ["batch_id", *PARTITION_KEY])
    range_counts = count_in_ranges(records, ranges).select("batch_id", "record_count")
    return (
        range_counts.union(commits.select("batch_id", lit(0)))
        .groupBy("batch_id")
        .agg(F.sum("record_count").alias("record_count"))
    )


def fit_batch_duration_model(
    records: DataFrame, batches: DataFrame, commits: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of batch duration on record count for each consumer group.

    The coefficients are null if all of a group's batches have the same size. Residuals are
    computed in a second pass because the one-pass formula loses precision when the fit is close.
    """
    elapsed_ms = (unix_micros("output_done_at") - unix_micros("started_at")) / 1000
    observations = materialize(
        batches.dropna(subset="output_done_at")
        .join(compute_batch_sizes(records, commits), "batch_id")
        .select(
            "batch_id",
            "consumer_group",
            "record_count",
            elapsed_ms.alias("duration_ms"),
        )
    )
    batch_size = col("record_count")
    duration = col("duration_ms")
    has_size_variance = F.min(batch_size) < F.max(batch_size)
    coefficients = observations.groupBy("consumer_group").agg(
        when(has_size_variance, regr_intercept(duration, batch_size)).alias("base_ms"),
        when(has_size_variance, regr_slope(duration, batch_size)).alias(
            "ms_per_record"
        ),
    )
    residual = duration - col("base_ms") - col("ms_per_record") * batch_size
    return (
        salted_join(
            observations,
            coefficients,
            ["consumer_group"],
            "inner",
            hash_salt("batch_id"),
        )
        .groupBy("consumer_group")
        .agg(
            count("*").alias("batch_count"),
            F.max("base_ms").alias("base_ms"),
            F.max("ms_per_record").alias("ms_per_record"),
            sqrt(avg(residual * residual)).alias("rmse_ms"),
        )
    )


def _get_message_timestamps(records: DataFrame) -> DataFrame:
    return (
        parse_messages(records)
        .select(*RECORD_ID_COLUMNS, "message_timestamp")
        .distinct()
    )
