"""Producer feed checks: message rates, gaps and arrival delays."""

from pyspark.sql import DataFrame, SparkSession

from streamledger.operators import feeds
from streamledger.queries import sql_terms as sql
from streamledger.sources.tables import read_table, read_tables


def feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw and deduplicated per-minute counts of fixed-rate feeds against expected counts."""
    return feeds.audit_feeds(*read_tables(spark, data_dir, "log_records", "topics"))


FEED_AUDIT_SQL = f"""
WITH {sql.MESSAGES},
counts AS (
    SELECT topic, date_trunc('minute', event_time) AS minute_start, count(*) AS sent,
        count(DISTINCT [message_id, message_timestamp]) FILTER (message_id IS NOT NULL)
            + count(*) FILTER (message_id IS NULL) AS different
    FROM timed JOIN topics USING (topic) WHERE sends_per_second > 0 GROUP BY ALL
)
SELECT topic, {sql.minute_key("minute_start")} AS minute_key, coalesce(sent, 0) AS message_count,
    coalesce(different, 0) AS distinct_count, 60 * sends_per_second::BIGINT AS expected_count,
    {sql.count_status("message_count")} AS raw_status,
    {sql.count_status("distinct_count")} AS distinct_status
FROM {sql.interior_minutes("counts")}
LEFT JOIN counts USING (topic, minute_start) JOIN topics USING (topic)
"""


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of one or more seconds in which a fixed-rate feed has no messages."""
    return feeds.find_feed_gaps(*read_tables(spark, data_dir, "log_records", "topics"))


FEED_SILENCES_SQL = f"""
WITH {sql.MESSAGES},
seconds AS (
    SELECT DISTINCT topic, date_trunc('second', event_time) AS silence_end
    FROM timed JOIN topics USING (topic) WHERE sends_per_second > 0
)
SELECT topic,
    lag(silence_end) OVER (PARTITION BY topic ORDER BY silence_end) + INTERVAL 1 SECOND
        AS silence_start,
    silence_end, date_diff('second', silence_start, silence_end) AS silent_seconds
FROM seconds QUALIFY silent_seconds > 0
"""


def lateness_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages each topic's minute windows would drop for each allowed lateness."""
    return feeds.compute_lateness_profile(read_table(spark, data_dir, "log_records"))


LATENESS_LOSS_PROFILE_SQL = f"""
WITH {sql.MESSAGES},
judged AS (
    SELECT *, arrived_at >= date_trunc('minute', event_time) + to_seconds(60 + wait_seconds) AS late
    FROM (SELECT *, unnest({list(feeds.ALLOWED_LATENESS_SECONDS)}) AS wait_seconds FROM timed)
)
SELECT topic, wait_seconds, count(*) AS message_count, count(*) FILTER (late) AS late_count,
    late_count / message_count AS late_share,
    count(DISTINCT minute_key) FILTER (late) AS affected_minutes
FROM judged GROUP BY topic, wait_seconds
"""


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's median and tail latency from event time to arrival time."""
    return feeds.compute_delay_quantiles(read_table(spark, data_dir, "log_records"))


SORTED_DELAYS_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic, list_sort(list({sql.millis_between("event_time", "arrived_at")})) AS delays
FROM timed GROUP BY ALL
"""


def learned_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's median record count per minute and flag outlier minutes."""
    return feeds.detect_rate_anomalies(read_table(spark, data_dir, "log_records"))


LEARNED_RATE_AUDIT_SQL = f"""
WITH {sql.RECORDS},
counts AS (
    SELECT topic, date_trunc('minute', arrived_at) AS minute_start, count(*) AS arrivals
    FROM records GROUP BY ALL
),
minutes AS (
    SELECT topic, minute_start, coalesce(arrivals, 0) AS record_count,
        median(record_count) OVER (PARTITION BY topic) AS usual_count
    FROM {sql.interior_minutes("counts")} LEFT JOIN counts USING (topic, minute_start)
)
SELECT *, median(abs(record_count - usual_count)) OVER (PARTITION BY topic) AS usual_spread,
    CASE WHEN abs(record_count - usual_count) <= 3 * greatest(usual_spread, 1) THEN 'ok'
        WHEN record_count < usual_count THEN 'low' ELSE 'high' END AS status
FROM minutes
"""
