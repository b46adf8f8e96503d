"""Data quality checks for producer feeds: message rates, gaps and delays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    lit,
    percentile,
    percentile_approx,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from streamledger.functions.times import (
    MINUTE_SECONDS,
    format_minute,
    millis_between,
    epoch_minute,
    period_start,
)
from streamledger.operators.messages import fallback_dedup_key, parse_timed_messages
from streamledger.operators.reading import prefilter_topics
from streamledger.plans.folds import max_agg
from streamledger.plans.joins import hash_salt, salted_join
from streamledger.plans.packing import count_records
from streamledger.plans.running import with_running_aggregates
from streamledger.plans.scratch import materialize
from streamledger.plans.sequences import explode_between
from streamledger.schemas import RECORD_ID_COLUMNS

TOPIC_MINUTE_KEY = ["topic", "minute_no"]
ALLOWED_LATENESS_SECONDS = (0, 10, 60, 300, 3600)
DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def fill_interior_minutes(counts: DataFrame) -> DataFrame:
    """Return counts per topic and ``minute_no``, filling missing minutes with zeros.

    Each topic's first and last minutes are excluded because the feed only partially covers them.
    """
    counts = materialize(counts)
    bounds = counts.groupBy("topic").agg(
        F.min("minute_no").alias("first"), F.max("minute_no").alias("last")
    )
    minutes = explode_between(bounds, "minute_no", col("first") + 1, col("last") - 1)
    return (
        minutes.select(*TOPIC_MINUTE_KEY)
        .join(counts, TOPIC_MINUTE_KEY, "left")
        .fillna(0)
    )


def get_expected_counts(topics: DataFrame) -> DataFrame:
    """Return the ``expected_count`` per minute for each topic with a fixed-rate feed."""
    rate = col("sends_per_second").cast("long")
    return topics.filter(rate > 0).select(
        "topic", (rate * MINUTE_SECONDS).alias("expected_count")
    )


def count_status(count_column: str) -> Column:
    """Classify a count as ``ok``, ``lost`` or ``duplicated`` relative to ``expected_count``."""
    difference = col(count_column) - col("expected_count")
    return (
        when(difference == 0, "ok").when(difference < 0, "lost").otherwise("duplicated")
    )


def audit_feeds(records: DataFrame, topics: DataFrame) -> DataFrame:
    """Check the per-minute counts of each fixed-rate feed before and after deduplication.

    A lost message and a duplicate in the same minute pass the first check but not the second.
    """
    expected_counts = get_expected_counts(topics)
    dedup_key = struct("message_id", "message_timestamp", fallback_dedup_key())
    counts = (
        parse_timed_messages(prefilter_topics(records, expected_counts))
        .groupBy("topic", epoch_minute(col("event_time")).alias("minute_no"))
        .agg(
            count_distinct("partition_no", "log_offset").alias("message_count"),
            count_distinct(dedup_key).alias("distinct_count"),
        )
    )
    return (
        fill_interior_minutes(counts.join(expected_counts, "topic", "left_semi"))
        .join(expected_counts, "topic")
        .select(
            "topic",
            format_minute(col("minute_no")).alias("minute_key"),
            "message_count",
            "distinct_count",
            "expected_count",
            count_status("message_count").alias("raw_status"),
            count_status("distinct_count").alias("distinct_status"),
        )
    )


def find_feed_gaps(records: DataFrame, topics: DataFrame) -> DataFrame:
    """Find event-time gaps, in whole seconds, during which a fixed-rate feed has no messages."""
    fixed_rate_topics = get_expected_counts(topics)
    event_seconds = (
        parse_timed_messages(prefilter_topics(records, fixed_rate_topics))
        .select("topic", unix_seconds("event_time").alias("second"))
        .distinct()
        .join(fixed_rate_topics, "topic", "left_semi")
    )
    gap_start = col("previous") + 1
    gap_end = col("second")
    return (
        with_running_aggregates(
            materialize(event_seconds),
            ["topic"],
            "second",
            {"previous": max_agg(gap_end)},
        )
        .filter(gap_start < gap_end)
        .select(
            "topic",
            timestamp_seconds(gap_start).alias("silence_start"),
            timestamp_seconds(gap_end).alias("silence_end"),
            (gap_end - gap_start).alias("silent_seconds"),
        )
    )


def compute_lateness_profile(
    records: DataFrame, wait_seconds: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count the late messages each topic would drop for each allowed lateness.

    Each one-minute window is assumed to close ``wait_seconds`` after it ends.
    """
    thresholds = sorted(set(wait_seconds), reverse=True)
    event_minute = epoch_minute(col("event_time"))
    lateness_seconds = unix_seconds("arrived_at") - (event_minute + 1) * MINUTE_SECONDS
    max_missed_threshold = coalesce(
        *[when(col("overdue") >= threshold, threshold) for threshold in thresholds]
    )
    bucket_counts = count_records(
        parse_timed_messages(records)
        .withColumns({"minute_no": event_minute, "overdue": lateness_seconds})
        .withColumn("longest_missed", max_missed_threshold),
        [*TOPIC_MINUTE_KEY, "longest_missed"],
    )
    is_late = col("longest_missed") >= col("wait_seconds")
    message_count = F.sum("record_count")
    late_count = F.sum(when(is_late, col("record_count")).otherwise(0))
    return (
        bucket_counts.withColumn("wait_seconds", explode(lit(thresholds)))
        .groupBy("topic", "wait_seconds")
        .agg(
            message_count.alias("message_count"),
            late_count.alias("late_count"),
            (late_count / message_count).alias("late_share"),
            count_distinct(when(is_late, col("minute_no"))).alias("affected_minutes"),
        )
    )


def compute_delay_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute the min, max and quantiles of the delay from event time to arrival, per topic.

    Quantiles are approximate, with a relative rank error of at most ``1 / accuracy``.
    """
    delay = millis_between(col("event_time"), col("arrived_at"))
    quantiles = percentile_approx("delay_ms", list(DELAY_QUANTILES.values()), accuracy)
    return (
        parse_timed_messages(records)
        .select(*RECORD_ID_COLUMNS, delay.alias("delay_ms"))
        .distinct()
        .groupBy("topic")
        .agg(
            F.count("*").alias("message_count"),
            F.min("delay_ms").alias("min_ms"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ],
            F.max("delay_ms").alias("max_ms"),
        )
    )


def detect_rate_anomalies(records: DataFrame, mad_multiplier: float = 3.0) -> DataFrame:
    """Flag minutes whose arrival count is over ``mad_multiplier`` MADs from the topic's median.

    The median absolute deviation (MAD) is clamped to at least 1. Both medians are exact.
    They are computed from a histogram, since a topic of n records has fewer than
    ``sqrt(2n) + 1`` distinct per-minute counts.
    """
    count = col("record_count")
    median_count = col("usual_count")
    arrivals = records.withColumn("minute_no", epoch_minute(col("arrived_at")))
    minute_counts = materialize(
        fill_interior_minutes(count_records(arrivals, TOPIC_MINUTE_KEY))
    )

    def weighted_median(value: Column) -> Column:
        return percentile(value, 0.5, col("minutes"))

    histogram = minute_counts.groupBy("topic", "record_count").agg(
        F.count("*").alias("minutes")
    )
    baselines = (
        histogram.join(
            histogram.groupBy("topic").agg(weighted_median(count).alias("usual_count")),
            "topic",
        )
        .groupBy("topic", "usual_count")
        .agg(weighted_median(F.abs(count - median_count)).alias("usual_spread"))
    )
    tolerance = greatest("usual_spread", lit(1.0)) * mad_multiplier
    status = when(median_count - count > tolerance, "low").when(
        count - median_count > tolerance, "high"
    )
    return salted_join(
        minute_counts, baselines, ["topic"], "inner", hash_salt("minute_no")
    ).select(
        "topic",
        period_start(col("minute_no"), MINUTE_SECONDS).alias("minute_start"),
        "record_count",
        "usual_count",
        "usual_spread",
        status.otherwise("ok").alias("status"),
    )
