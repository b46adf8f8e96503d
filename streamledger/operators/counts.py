"""Message counts per timestamp string, per sliding window and per minute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, timestamp_millis

from streamledger.functions.formats import format_result_line
from streamledger.functions.times import LAST_MINUTE, SlidingWindow
from streamledger.operators.messages import parse_messages, parse_timed_messages
from streamledger.plans.packing import count_records


def count_by_timestamp(records: DataFrame) -> DataFrame:
    """Count messages per raw ``timestamp`` value across all topics; nulls form their own group."""
    return count_records(
        parse_messages(records), ["message_timestamp"], "message_count"
    )


def minute_counts(records: DataFrame) -> DataFrame:
    """Count timed messages per topic and event-time minute."""
    return count_records(
        parse_timed_messages(records), ["topic", "minute_key"], "message_count"
    )


def count_by_pane(records: DataFrame, window: SlidingWindow = LAST_MINUTE) -> DataFrame:
    """Count messages per arrival-time pane (``pane_ms``) and ``timestamp`` field."""
    messages = parse_messages(records).withColumn(
        "pane_ms", window.pane_of(col("arrived_at"))
    )
    return count_records(messages, ["pane_ms", "message_timestamp"], "message_count")


def sum_panes(pane_counts: DataFrame, window: SlidingWindow = LAST_MINUTE) -> DataFrame:
    """Aggregate pane counts into counts for each non-empty window (``batch_ms``)."""
    return (
        pane_counts.withColumn("batch_ms", explode(window.windows_of(col("pane_ms"))))
        .groupBy("batch_ms", "message_timestamp")
        .agg(F.sum("message_count").alias("message_count"))
    )


def count_by_sliding_window(
    records: DataFrame, window: SlidingWindow = LAST_MINUTE
) -> DataFrame:
    """Count messages per arrival-time sliding window and ``timestamp`` field.

    Messages are pre-aggregated by pane, so only the pane counts are replicated across
    overlapping windows.
    """
    return as_window_counts(sum_panes(count_by_pane(records, window), window))


def as_window_counts(window_counts: DataFrame) -> DataFrame:
    """Return window counts with ``batch_ms`` converted to a ``window_end`` timestamp."""
    return window_counts.select(
        timestamp_millis("batch_ms").alias("window_end"),
        "message_timestamp",
        "message_count",
    )


def as_result_lines(window_counts: DataFrame) -> DataFrame:
    """Format each window count as an output line (``line_text``), keeping its ``batch_ms``."""
    line = format_result_line(col("message_timestamp"), col("message_count"))
    return window_counts.select(line.alias("line_text"), "batch_ms")
