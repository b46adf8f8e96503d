"""Consumer group lag and backlog queries."""

from pyspark.sql import DataFrame, SparkSession

from streamledger.operators import backlog
from streamledger.queries import sql_terms as sql
from streamledger.queries.inputs import load_dumped_nodes
from streamledger.sources.tables import read_table, read_tables


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag from each group's stored offset to the log end, per subscribed partition."""
    records, subscriptions = read_tables(
        spark, data_dir, "log_records", "subscriptions"
    )
    return backlog.consumer_lag(
        records, subscriptions, load_dumped_nodes(spark, data_dir)
    )


CONSUMER_LAG_SQL = f"""
WITH {sql.RECORDS}, {sql.STORE}
SELECT consumer_group, topic, partition_no, coalesce(until_offset, 0) AS start_offset,
    max(log_offset) + 1 AS log_end, log_end - start_offset AS offset_lag,
    count(*) FILTER (log_offset >= coalesce(until_offset, 0)) AS waiting_records,
    min(arrived_at) FILTER (log_offset >= coalesce(until_offset, 0)) AS oldest_waiting_at
FROM records JOIN subscriptions USING (topic)
LEFT JOIN range_nodes USING (consumer_group, topic, partition_no)
GROUP BY consumer_group, topic, partition_no, until_offset
"""


def lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag at commit time, aggregated by topic and minute."""
    return backlog.compute_lag_history(
        *read_tables(spark, data_dir, "log_records", "offset_commits")
    )


LAG_HISTORY_SQL = f"""
WITH {sql.RECORDS}, {sql.COMMITS},
lags AS (
    SELECT consumer_group, topic, date_trunc('minute', committed_at) AS minute_start,
        greatest(max(log_offset + 1) FILTER (arrived_at <= committed_at) - until_offset, 0) AS lag
    FROM commits LEFT JOIN records USING (topic, partition_no)
    GROUP BY commit_seq, consumer_group, topic, committed_at, until_offset
)
SELECT consumer_group, topic, minute_start, count(*) AS commit_count,
    count(*) FILTER (lag > 0) AS lagging_commits, max(lag) AS max_lag, avg(lag) AS mean_lag
FROM lags GROUP BY ALL
"""


def catch_up_plan(
    spark: SparkSession, data_dir: str, *, slice_records: int = backlog.SLICE_RECORDS
) -> DataFrame:
    """Split each backlog into bounded ranges so a restarted consumer can catch up in batches."""
    records, subscriptions = read_tables(
        spark, data_dir, "log_records", "subscriptions"
    )
    nodes = load_dumped_nodes(spark, data_dir)
    return backlog.catch_up_plan(records, subscriptions, nodes, slice_records)


CATCH_UP_PLAN_SQL = f"""
WITH {sql.RECORDS}, {sql.STORE},
sliced AS (
    SELECT *, (row_number() OVER (
        PARTITION BY consumer_group, topic, partition_no ORDER BY log_offset
    ) - 1) // {backlog.SLICE_RECORDS} AS slice_no
    FROM {sql.backlog("records")}
)
SELECT consumer_group, topic, partition_no, slice_no,
    lag(max(log_offset) + 1, 1, start_offset) OVER (
        PARTITION BY consumer_group, topic, partition_no ORDER BY slice_no
    ) AS from_offset,
    max(log_offset) + 1 AS until_offset, count(*) AS record_count
FROM sliced GROUP BY consumer_group, topic, partition_no, slice_no, start_offset
"""


def first_blocking_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first malformed record per partition that would block each group in strict mode."""
    records, subscriptions = read_tables(
        spark, data_dir, "log_records", "subscriptions"
    )
    return backlog.find_first_blocking_records(
        records, subscriptions, load_dumped_nodes(spark, data_dir)
    )


FIRST_BLOCKING_RECORDS_SQL = f"""
WITH {sql.MESSAGES}, {sql.STORE},
marked AS (
    SELECT *, min(log_offset) FILTER (document IS NULL)
        OVER (PARTITION BY consumer_group, topic, partition_no) AS blocking_offset
    FROM {sql.backlog("payloads")}
)
SELECT consumer_group, topic, partition_no, blocking_offset,
    min(arrived_at) FILTER (log_offset = blocking_offset) AS arrived_at,
    count(*) FILTER (log_offset < blocking_offset) AS records_before,
    count(*) FILTER (log_offset > blocking_offset) AS records_behind,
    count(*) FILTER (document IS NULL) AS blocking_records
FROM marked WHERE blocking_offset IS NOT NULL
GROUP BY consumer_group, topic, partition_no, blocking_offset
"""


def length_resume_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records reprocessed if a consumer mistakes its stored range's length for an offset."""
    records = read_table(spark, data_dir, "log_records")
    return backlog.length_resume_impact(records, load_dumped_nodes(spark, data_dir))


LENGTH_RESUME_IMPACT_SQL = f"""
WITH {sql.RECORDS}, {sql.STORE}
SELECT consumer_group, stored.topic, stored.partition_no, until_offset AS right_offset,
    until_offset - from_offset AS wrong_offset, count(log_offset) AS reread_records,
    min(arrived_at) AS oldest_reread_at
FROM range_nodes AS stored
LEFT JOIN records ON records.topic = stored.topic AND records.partition_no = stored.partition_no
    AND until_offset - from_offset <= log_offset AND log_offset < until_offset
GROUP BY ALL
"""
