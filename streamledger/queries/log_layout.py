"""Log layout queries: offset ranges, offset gaps, key distribution and partition skew."""

from pyspark.sql import DataFrame, SparkSession

from streamledger.operators import log_layout
from streamledger.queries import sql_terms as sql
from streamledger.sources.tables import read_table, read_tables


def batch_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 10-second batch's offset range per partition, as an index for replays."""
    return log_layout.batch_offset_ranges(read_table(spark, data_dir, "log_records"))


BATCH_OFFSET_RANGES_SQL = f"""
WITH {sql.RECORDS}
SELECT topic, partition_no, {sql.SLOT_START} + INTERVAL 10 SECOND AS batch_time,
    min(log_offset) AS from_offset, max(log_offset) + 1 AS until_offset,
    until_offset - from_offset AS range_length, count(*) AS record_count
FROM records GROUP BY topic, partition_no, batch_time
"""


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in each partition, where records are missing from the log itself."""
    return log_layout.find_offset_gaps(read_table(spark, data_dir, "log_records"))


LOG_OFFSET_GAPS_SQL = f"""
WITH {sql.RECORDS}
SELECT topic, partition_no, lag(log_offset) OVER in_order + 1 AS from_offset,
    log_offset AS until_offset, until_offset - from_offset AS missing_offsets,
    lag(arrived_at) OVER in_order AS before_arrived_at, arrived_at AS after_arrived_at
FROM records
WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY log_offset)
QUALIFY missing_offsets > 0
"""


def key_placement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that were sent to more than one partition of a topic."""
    return log_layout.find_multi_partition_keys(
        read_table(spark, data_dir, "log_records")
    )


KEY_PLACEMENT_AUDIT_SQL = f"""
WITH {sql.RECORDS},
placements AS (
    SELECT topic, hex(record_key) AS key_hex, partition_no, count(*) AS placed
    FROM records WHERE record_key IS NOT NULL GROUP BY ALL
)
SELECT topic, key_hex, count(*) AS partitions_used, sum(placed)::BIGINT AS record_count,
    first(partition_no ORDER BY placed DESC, partition_no) AS home_partition,
    record_count - max(placed) AS stray_records
FROM placements GROUP BY topic, key_hex HAVING count(*) > 1
"""


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that make up at least 2% of a topic's keyed records, causing partition skew."""
    return log_layout.hot_keys(read_table(spark, data_dir, "log_records"))


HOT_KEYS_SQL = f"""
WITH {sql.RECORDS}
SELECT topic, hex(record_key) AS key_hex, count(*) AS estimated_records,
    (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS keyed_records
FROM records WHERE record_key IS NOT NULL GROUP BY topic, record_key
QUALIFY estimated_records >= 10 AND 50 * estimated_records >= keyed_records
"""


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly each topic's records and bytes are distributed across its partitions."""
    return log_layout.compute_partition_balance(
        *read_tables(spark, data_dir, "log_records", "topics")
    )


PARTITION_BALANCE_SQL = f"""
WITH {sql.RECORDS},
batches AS (
    SELECT topic, partition_no, count(*) AS arrivals, sum(octet_length(record_value)) AS bytes
    FROM records GROUP BY topic, partition_no, {sql.SLOT_START}
),
partitions AS (
    SELECT topic, partition_no, coalesce(sum(arrivals), 0)::BIGINT AS record_count,
        coalesce(sum(bytes), 0)::BIGINT AS value_bytes,
        coalesce(max(arrivals), 0) AS peak_batch_records
    FROM (SELECT topic, unnest(range(partition_count))::INT AS partition_no FROM topics)
    FULL JOIN batches USING (topic, partition_no) GROUP BY ALL
)
SELECT *, record_count / nullif(avg(record_count) OVER (PARTITION BY topic), 0) AS load_ratio
FROM partitions
"""
