"""Parse raw records into messages.

A *message* is a record whose value is one JSON object. It is *timed* if its ``timestamp`` field
is a valid ``yyyy-MM-dd HH:mm:ss[.SSS]``. The parsers support batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    octet_length,
    sha2,
    struct,
    substring_index,
    when,
)

from streamledger.functions.payloads import (
    decode_text,
    with_columns_evaluated_once,
    with_json_string_fields,
)
from streamledger.functions.times import truncate_to_minute, parse_event_time
from streamledger.plans.folds import min_agg
from streamledger.plans.packing import count_records
from streamledger.schemas import RECORD_ID_COLUMNS

MESSAGE_FIELDS = ["message_id", "msg", "message_timestamp"]
REJECTED_COLUMNS = [
    *RECORD_ID_COLUMNS,
    "arrived_at",
    "record_key",
    "record_value",
    "reason",
]

_UNESCAPED = r'"[^"\\\x00-\x1f]*+"'
_FAST_PATH_PATTERN = (
    rf'\A\{{"id":{_UNESCAPED},"msg":{_UNESCAPED},"timestamp":{_UNESCAPED}\}}\z'
)
_DIGEST_LENGTH = 64


class InvalidRecordError(ValueError):
    """Raised in strict mode for a record that would otherwise be quarantined."""


def parse_payloads(records: DataFrame) -> DataFrame:
    """Add the message fields to each row, and a rejection ``reason`` that is null for messages.

    Nearly all producers write the three fields in order and without escapes. A fast path splits
    these payloads on quotes, which is more than twice as fast as the fallback JSON parser.
    """
    value = col("record_value")
    is_fast_path = col("_usual")
    raw_text = value.cast("string")
    parsed = with_json_string_fields(
        records.withColumn("_usual", raw_text.rlike(_FAST_PATH_PATTERN)),
        "_object",
        when(~is_fast_path, decode_text(value)),
        ["id", "msg", "timestamp"],
    )

    def extract_field(name: str, token_position: int) -> Column:
        """Extract a field by position on the fast path, or by name from the parsed JSON.

        ``token_position`` counts quote-delimited tokens from 1, or from the end if negative.
        """
        token = substring_index(
            substring_index(raw_text, '"', token_position),
            '"',
            -1 if token_position > 0 else 1,
        )
        return when(is_fast_path, decode_text(token)).otherwise(col("_object")[name])

    reason = (
        when(value.isNull(), "null_value")
        .when(octet_length(value) == 0, "empty_value")
        .when(~is_fast_path & col("_object").isNull(), "not_an_object")
    )
    return parsed.select(
        *records.columns,
        extract_field("id", 4).alias("message_id"),
        extract_field("msg", 8).alias("msg"),
        extract_field("timestamp", -2).alias("message_timestamp"),
        reason.alias("reason"),
    )


def parse_timed_payloads(records: DataFrame) -> DataFrame:
    """Apply ``parse_payloads`` and add event times; ``reason`` is null only for timed messages."""
    reason = coalesce(
        col("reason"),
        when(col("message_timestamp").isNull(), "no_timestamp").otherwise(
            "bad_timestamp"
        ),
    )
    return with_event_time(parse_payloads(records)).withColumn(
        "reason", when(col("event_time").isNull(), reason)
    )


def with_event_time(parsed: DataFrame) -> DataFrame:
    """Add ``event_time`` and ``minute_key``, both null unless the message is timed."""
    raw_timestamp = col("message_timestamp")
    return with_columns_evaluated_once(
        parsed, {"event_time": parse_event_time(raw_timestamp)}
    ).withColumn(
        "minute_key",
        when(col("event_time").isNotNull(), truncate_to_minute(raw_timestamp)),
    )


def filter_valid(parsed: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``."""
    return parsed.filter(col("reason").isNull()).drop("reason")


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return one row per rejected record, with its ``reason`` and original bytes."""
    return parsed.filter(col("reason").isNotNull()).select(*REJECTED_COLUMNS).distinct()


def with_rejection(parsed: DataFrame) -> DataFrame:
    """Add a ``rejected`` struct with the full record and its ``reason``, or null if it is valid.

    One pass over the payloads can then feed both a job's results and its quarantine.
    """
    rejected_record = struct(*REJECTED_COLUMNS)
    return parsed.withColumn(
        "rejected", when(col("reason").isNotNull(), rejected_record)
    )


def raise_if_rejected(rejected: DataFrame) -> None:
    """Raise ``InvalidRecordError`` for the first rejected record, if any."""
    first_row = (
        rejected.select(*RECORD_ID_COLUMNS, "reason")
        .orderBy(*RECORD_ID_COLUMNS)
        .first()
    )
    if first_row:
        raise InvalidRecordError(
            f"{first_row.reason} at offset {first_row.log_offset} of {first_row.topic}/{first_row.partition_no}"
        )


def parse_messages(records: DataFrame) -> DataFrame:
    """Parse records and return the valid messages, without deduplicating."""
    return filter_valid(parse_payloads(records))


def parse_timed_messages(records: DataFrame) -> DataFrame:
    """Parse records and return the timed messages, without deduplicating."""
    parsed = with_event_time(parse_payloads(records))
    return parsed.filter(col("event_time").isNotNull()).drop("reason")


def build_message_table(records: DataFrame) -> DataFrame:
    """Return one typed row per record; invalid records have null fields and ``rejected`` set."""
    columns = [*RECORD_ID_COLUMNS, "arrived_at", *MESSAGE_FIELDS, "rejected"]
    return with_event_time(
        with_rejection(parse_payloads(records)).select(*columns).distinct()
    )


def deduplicate_messages(records: DataFrame) -> DataFrame:
    """Keep the first message to arrive per topic and id, and all messages without an id.

    ``copies`` is the number of messages with that id. ``variants`` is the number of distinct
    contents among them: a value above 1 means the producer reused the id for another message.
    """
    # Compare long texts by digest to avoid shuffling them.
    content = when(octet_length("msg") < _DIGEST_LENGTH, col("msg")).otherwise(
        sha2("msg", 256)
    )
    dedup_key = ["topic", "message_id", "anonymous"]
    arrival_order = struct(
        "arrived_at", "partition_no", "log_offset", "message_timestamp"
    )
    variants = count_records(
        parse_messages(records).withColumns(
            {"anonymous": fallback_dedup_key(), "content": content}
        ),
        [*dedup_key, "content", "message_timestamp"],
        "copies",
        {"first": min_agg(arrival_order)},
    )
    return (
        variants.groupBy(*dedup_key)
        .agg(
            F.min("first").alias("first"),
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
        )
        .select(
            "topic",
            "first.partition_no",
            "first.log_offset",
            "message_id",
            "first.message_timestamp",
            "copies",
            "variants",
        )
    )


def fallback_dedup_key() -> Column:
    """Return a (partition, offset) deduplication key for messages without an id, otherwise null."""
    return when(col("message_id").isNull(), struct("partition_no", "log_offset"))
