"""A partitioned output log that jobs publish to, stored as a ledger table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    current_timestamp,
    lit,
    md5,
    substring,
)

from streamledger.operators.positions import get_log_end_offsets
from streamledger.operators.reading import filter_from_start_offsets
from streamledger.plans.joins import LookupTable
from streamledger.plans.log_joins import offset_salt
from streamledger.plans.sequences import with_row_numbers
from streamledger.schemas import LOG, PARTITION_KEY
from streamledger.sources.ledger import Commit, Ledger, Table

PARTITION_COUNT = 5


def _get_max_log_ends(ends: DataFrame) -> DataFrame:
    return ends.groupBy(*PARTITION_KEY).agg(F.max("log_end").alias("log_end"))


OUTPUT_LOG = Table("log", LOG)
LOG_ENDS = Table(
    "log_ends", "topic string, partition_no int, log_end bigint", _get_max_log_ends
)
_FORWARDED_ENDS = Table("forwarded_ends", LOG_ENDS.schema, _get_max_log_ends)

RecordSink = Callable[[DataFrame], None]


def partition_for_key(key: Column, partition_count: int = PARTITION_COUNT) -> Column:
    """Hash a key to a partition number, using MD5 so that other systems can reproduce it."""
    digest = conv(substring(md5(key), 1, 8), 16, 10).cast("long")
    return (digest % partition_count).cast("int")


def append_records(
    commit: Commit, records: DataFrame, order_by: Sequence[Column | str]
) -> None:
    """Append records to their partitions, assigning contiguous offsets in the given order.

    ``records`` must have topic, partition, key and value columns.
    """
    numbered = with_row_numbers(records, "_row", PARTITION_KEY, order_by)
    if commit.before.last_write(LOG_ENDS) is None:
        with_offsets = numbered.withColumn("log_offset", col("_row"))
    else:
        end_offsets = LookupTable(commit.before.read(LOG_ENDS), PARTITION_KEY)
        with_offsets = end_offsets.join(
            numbered, "left", offset_salt("_row")
        ).withColumn("log_offset", col("_row") + coalesce("log_end", lit(0)))
    timestamped = with_offsets.withColumn("arrived_at", current_timestamp())
    commit.append(OUTPUT_LOG, timestamped, high_mark=commit.number)
    commit.append(LOG_ENDS, get_log_end_offsets(with_offsets))


def forward_records(ledger: Ledger, sink: RecordSink) -> None:
    """Send committed records that have not been forwarded yet to ``sink``, such as a Kafka writer.

    Delivery is at-least-once, and uncommitted records are never sent. After a failure, records
    may be resent with the same topic, partition, offset and content.
    """
    with ledger.commit() as commit:
        latest_commit_no = commit.before.high_mark(OUTPUT_LOG)
        forwarded_commit_no = commit.before.high_mark(_FORWARDED_ENDS)
        if latest_commit_no != forwarded_commit_no:
            records = commit.before.read(
                OUTPUT_LOG,
                None if forwarded_commit_no is None else forwarded_commit_no + 1,
            )
            if forwarded_commit_no is not None:
                start_offsets = commit.before.read(_FORWARDED_ENDS).withColumnRenamed(
                    "log_end", "start_offset"
                )
                records = filter_from_start_offsets(records, start_offsets)
            sink(records)
            commit.append(
                _FORWARDED_ENDS,
                get_log_end_offsets(records),
                high_mark=latest_commit_no,
            )
