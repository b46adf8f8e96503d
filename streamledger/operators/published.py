"""Parse and audit output topics of per-minute counts, as ``{"timestamp":...,"count":...}``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from streamledger.functions.payloads import (
    decode_text,
    with_columns_evaluated_once,
    with_json_object,
)
from streamledger.functions.times import (
    MINUTE_SECONDS,
    format_minute,
    epoch_minute,
    parse_minute,
)
from streamledger.operators.feeds import (
    TOPIC_MINUTE_KEY,
    count_status,
    get_expected_counts,
    fill_interior_minutes,
)
from streamledger.operators.messages import with_rejection
from streamledger.plans.packing import pack_offsets, packed_record_count
from streamledger.schemas import PARTITION_KEY


def parse_published_counts(records: DataFrame) -> DataFrame:
    """Add ``minute_key``, ``minute_no``, ``published_count`` and a ``reason`` for invalid records."""
    value = col("record_value")
    minute_key = col("_object.timestamp")
    parsed = with_json_object(
        records, "_object", decode_text(value), "timestamp string, count int"
    )
    reason = (
        when(value.isNull(), "null_value")
        .when(col("_object").isNull(), "unreadable_document")
        .when(col("_minute").isNull(), "bad_minute")
        .when(coalesce("_object.count", lit(-1)) < 0, "bad_count")
    )
    return with_columns_evaluated_once(
        parsed, {"_minute": parse_minute(minute_key)}
    ).select(
        *records.columns,
        minute_key.alias("minute_key"),
        epoch_minute(col("_minute")).alias("minute_no"),
        col("_object.count").cast("long").alias("published_count"),
        reason.alias("reason"),
    )


def pack_published_counts(records: DataFrame) -> DataFrame:
    """Pack record offsets by ``minute_no`` and ``published_count``, or by ``rejected`` if invalid."""
    parsed = with_rejection(parse_published_counts(records))
    return pack_offsets(parsed, ["minute_no", "published_count", "rejected"])


def audit_published_counts(packed_counts: DataFrame, topics: DataFrame) -> DataFrame:
    """Compare the published total for each interior minute with the feed's expected count.

    ``packed_counts`` comes from ``pack_published_counts``. Topics with an unknown rate default to
    one message per second.
    """
    counts = (
        packed_counts.filter(col("rejected").isNull())
        .groupBy(*TOPIC_MINUTE_KEY)
        .agg(
            F.sum(packed_record_count()).alias("publications"),
            F.sum(packed_record_count() * col("published_count")).alias(
                "message_count"
            ),
        )
    )
    return (
        fill_interior_minutes(counts)
        .join(get_expected_counts(topics), "topic", "left")
        .fillna({"expected_count": MINUTE_SECONDS})
        .select(
            "topic",
            format_minute(col("minute_no")).alias("minute_key"),
            "publications",
            "message_count",
            "expected_count",
            count_status("message_count").alias("status"),
        )
    )


def get_latest_per_key(records: DataFrame) -> DataFrame:
    """Return the latest record for each key in each partition, as log compaction would."""
    latest_record = F.max(struct("log_offset", "arrived_at", "record_value"))
    return (
        records.groupBy(*PARTITION_KEY, "record_key")
        .agg(latest_record.alias("last"))
        .select(*PARTITION_KEY, "record_key", "last.*")
        .select(*records.columns)
    )
