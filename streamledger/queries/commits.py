"""Offset commit audits for consumer applications, and recovery jobs based on the commit history."""

from pyspark.sql import DataFrame, SparkSession

from streamledger.jobs import history
from streamledger.operators import commit_audits, deliveries
from streamledger.queries import sql_terms as sql
from streamledger.queries.inputs import Workspace
from streamledger.sources.tables import read_table, read_tables

_LOG_AND_TRACE = ("log_records", "app_batches", "offset_commits")


def audit_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each committed offset range for a gap or overlap with earlier commits."""
    return commit_audits.audit_offsets(read_table(spark, data_dir, "offset_commits"))


AUDIT_OFFSETS_SQL = f"""
WITH {sql.COMMITS}
SELECT commit_seq, consumer_group, topic, partition_no, from_offset, until_offset,
    from_offset - max(until_offset) OVER (
        PARTITION BY consumer_group, topic, partition_no ORDER BY commit_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS distance,
    CASE WHEN distance IS NULL THEN 'first' WHEN distance = 0 THEN 'contiguous'
        WHEN distance > 0 THEN 'gap' ELSE 'overlap' END AS status
FROM commits
"""


def restart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that consumers resumed each partition at the correct offset after every restart."""
    return commit_audits.audit_restarts(read_table(spark, data_dir, "offset_commits"))


RESTART_AUDIT_SQL = f"""
WITH {sql.COMMITS},
firsts AS (
    SELECT *, lag(commits) OVER (
        PARTITION BY consumer_group, topic, partition_no ORDER BY commit_seq
    ) AS earlier
    FROM commits
    QUALIFY commit_seq = min(commit_seq) OVER (
        PARTITION BY consumer_group, topic, partition_no, run_id
    )
)
SELECT consumer_group, topic, partition_no, run_id, earlier.run_id AS previous_run_id,
    earlier.until_offset AS stored_until, from_offset AS start_offset,
    CASE WHEN start_offset = stored_until THEN 'resumed'
        WHEN start_offset = earlier.from_offset THEN 'replayed'
        WHEN start_offset = stored_until - earlier.from_offset THEN 'length'
        WHEN start_offset > stored_until THEN 'skipped' ELSE 'rewound' END AS verdict,
    {sql.millis_between("earlier.committed_at", "committed_at")} AS downtime_ms
FROM firsts WHERE earlier IS NOT NULL
"""


def batch_atomicity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches that committed without writing output, or wrote it without a full commit."""
    tables = read_tables(spark, data_dir, "app_batches", "offset_commits")
    return commit_audits.audit_batch_atomicity(*tables)


BATCH_ATOMICITY_AUDIT_SQL = """
WITH committed AS (
    SELECT batch_id, app_batches.run_id, [topic, partition_no::TEXT] AS place
    FROM offset_commits JOIN app_batches USING (batch_id)
),
counted AS (
    SELECT batch_id, run_id, consumer_group, output_done_at IS NOT NULL AS written,
        (SELECT count(DISTINCT place) FROM committed WHERE batch_id = batch.batch_id) AS own,
        (SELECT count(DISTINCT place) FROM committed WHERE run_id = batch.run_id) AS whole
    FROM app_batches AS batch
)
SELECT batch_id, run_id, consumer_group, own AS committed_partitions, whole AS run_partitions,
    CASE own WHEN 0 THEN 'none' WHEN whole THEN 'full' ELSE 'partial' END AS commit_state, written,
    CASE WHEN NOT written AND commit_state <> 'none' THEN 'loss'
        WHEN written AND commit_state <> 'full' THEN 'duplicates' ELSE 'safe' END AS risk
FROM counted
"""


def concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that used a consumer group concurrently, overwriting each other's offsets."""
    return commit_audits.concurrent_runs(read_table(spark, data_dir, "offset_commits"))


CONCURRENT_RUNS_SQL = f"""
WITH {sql.COMMITS},
holds AS (
    SELECT consumer_group, topic, partition_no, run_id,
        min(committed_at) AS taken_at, max(committed_at) AS released_at
    FROM commits GROUP BY ALL
)
SELECT consumer_group, one.run_id, other.run_id AS other_run_id, count(*) AS shared_partitions,
    min(greatest(one.taken_at, other.taken_at)) AS overlap_start,
    max(least(one.released_at, other.released_at)) AS overlap_end
FROM holds AS one JOIN holds AS other USING (consumer_group, topic, partition_no)
WHERE one.run_id < other.run_id
    AND one.taken_at <= other.released_at AND other.taken_at <= one.released_at
GROUP BY ALL
"""


def compact_commit_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compact the commit history into the contiguous offset ranges each group has consumed."""
    workspace = Workspace(spark, data_dir, output)
    return history.write_compacted_history(
        workspace.table("offset_commits"), workspace.results
    )


COMPACT_COMMIT_HISTORY_SQL = f"""
WITH {sql.COMMITS},
marked AS (
    SELECT *, from_offset > max(until_offset) OVER (
        PARTITION BY consumer_group, topic, partition_no ORDER BY from_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS after_gap
    FROM commits WHERE from_offset < until_offset
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (
        PARTITION BY consumer_group, topic, partition_no ORDER BY from_offset
    ) AS stretch
    FROM marked
)
SELECT consumer_group, topic, partition_no, min(from_offset) AS from_offset,
    max(until_offset) AS until_offset, count(*) AS commit_count,
    min(commit_seq) AS first_commit_seq, max(commit_seq) AS last_commit_seq
FROM numbered GROUP BY consumer_group, topic, partition_no, stretch
"""


def overlapping_batch_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group batches with overlapping offset ranges, since they must be reprocessed together."""
    return commit_audits.group_overlapping_batches(
        read_table(spark, data_dir, "offset_commits")
    )


OVERLAPPING_BATCH_GROUPS_SQL = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT one.batch_id, other.batch_id AS linked_id
    FROM offset_commits AS one
    JOIN offset_commits AS other USING (consumer_group, topic, partition_no)
    WHERE one.batch_id <> other.batch_id AND greatest(one.from_offset, other.from_offset)
        < least(one.until_offset, other.until_offset)
),
reached AS (
    SELECT batch_id, batch_id AS reached_id FROM links
    UNION
    SELECT reached.batch_id, linked_id FROM reached JOIN links ON links.batch_id = reached_id
)
SELECT batch_id, min(reached_id) AS repair_group,
    count(*) OVER (PARTITION BY min(reached_id)) AS group_size
FROM reached GROUP BY batch_id
"""


def record_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that a consumer group skipped or consumed more than once."""
    tables = read_tables(spark, data_dir, "log_records", "offset_commits")
    return deliveries.find_misdelivered_records(*tables)


def _delivery_counts_sql(rows: str, ranges_table: str) -> str:
    """Build a subquery counting the ranges that cover each row in a group's committed span."""
    return f"""(
        SELECT consumer_group, item.*, (
            SELECT count(*) FROM {ranges_table} AS held
            WHERE held.consumer_group = span.consumer_group AND held.topic = item.topic
                AND held.partition_no = item.partition_no
                AND held.from_offset <= log_offset AND log_offset < held.until_offset
        ) AS deliveries
        FROM {rows} AS item JOIN (
            SELECT consumer_group, topic, partition_no,
                min(from_offset) AS span_start, max(until_offset) AS span_end
            FROM commits WHERE from_offset < until_offset GROUP BY ALL
        ) AS span USING (topic, partition_no)
        WHERE span_start <= log_offset AND log_offset < span_end
    )"""


RECORD_DELIVERY_AUDIT_SQL = f"""
WITH {sql.RECORDS}, {sql.COMMITS}
SELECT consumer_group, topic, partition_no, log_offset, deliveries,
    if(deliveries = 0, 'skipped', 'duplicated') AS status
FROM {_delivery_counts_sql("records", "commits")} WHERE deliveries <> 1
"""


def minute_count_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors that crashes and restarts caused in each group's per-minute counts."""
    return deliveries.compute_minute_count_errors(
        *read_tables(spark, data_dir, *_LOG_AND_TRACE)
    )


_WRITTEN_COMMITS = """written AS (
    FROM commits SEMI JOIN (FROM app_batches WHERE output_done_at IS NOT NULL) USING (batch_id)
)"""

MINUTE_COUNT_ERRORS_SQL = f"""
WITH {sql.MESSAGES}, {sql.COMMITS}, {_WRITTEN_COMMITS}
SELECT consumer_group, topic, minute_key, count(*) AS true_count,
    sum(deliveries)::BIGINT AS delivered_count, count(*) FILTER (deliveries = 0) AS lost_count,
    sum(greatest(deliveries - 1, 0))::BIGINT AS extra_count
FROM {_delivery_counts_sql("timed", "written")} GROUP BY ALL
"""


def lost_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that never reached a group's output and must be replayed."""
    return deliveries.find_lost_ranges(*read_tables(spark, data_dir, *_LOG_AND_TRACE))


LOST_RANGES_SQL = f"""
WITH {sql.RECORDS}, {sql.COMMITS}, {_WRITTEN_COMMITS},
span_ends AS (
    SELECT consumer_group, topic, partition_no,
        unnest([min(from_offset), max(until_offset)]) AS span_end
    FROM commits WHERE from_offset < until_offset GROUP BY consumer_group, topic, partition_no
),
covered AS (
    SELECT consumer_group, topic, partition_no, from_offset AS low, until_offset AS high
    FROM written WHERE from_offset < until_offset
    UNION ALL SELECT *, span_end FROM span_ends
),
gaps AS (
    SELECT consumer_group, topic, partition_no, max(high) OVER (
        PARTITION BY consumer_group, topic, partition_no ORDER BY low
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS from_offset, low AS until_offset
    FROM covered QUALIFY from_offset < until_offset
)
SELECT gaps.*, count(log_offset) AS record_count, min(arrived_at) AS first_arrived_at
FROM gaps LEFT JOIN records ON records.topic = gaps.topic
    AND records.partition_no = gaps.partition_no
    AND from_offset <= log_offset AND log_offset < until_offset
GROUP BY ALL
"""


def rebuild_unwritten_batches(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Replay committed ranges to rebuild the sliding-window counts that batches failed to write."""
    tables = read_tables(spark, data_dir, *_LOG_AND_TRACE)
    return history.rebuild_batches(*tables, Workspace(spark, data_dir, output).results)


REBUILD_UNWRITTEN_BATCHES_SQL = f"""
WITH {sql.MESSAGES},
batches AS (SELECT * REPLACE ({sql.to_utc("batch_time")} AS batch_time) FROM app_batches)
SELECT lost.batch_id, lost.consumer_group, lost.batch_time, message_timestamp,
    count(DISTINCT (topic, partition_no, log_offset)) AS message_count
FROM batches AS lost
JOIN batches AS fetched ON fetched.run_id = lost.run_id AND fetched.batch_time <= lost.batch_time
    AND fetched.batch_time > lost.batch_time - INTERVAL 60 SECOND
JOIN offset_commits ON offset_commits.batch_id = fetched.batch_id
JOIN messages USING (topic, partition_no)
WHERE lost.output_done_at IS NULL AND from_offset <= log_offset AND log_offset < until_offset
GROUP BY ALL
"""


def batch_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of batch duration on record count for each consumer group."""
    return deliveries.fit_batch_duration_model(
        *read_tables(spark, data_dir, *_LOG_AND_TRACE)
    )


BATCH_DURATION_MODEL_SQL = f"""
WITH {sql.RECORDS},
sizes AS (
    SELECT batch_id, count(DISTINCT (topic, partition_no, log_offset))
        FILTER (from_offset <= log_offset AND log_offset < until_offset) AS size
    FROM offset_commits LEFT JOIN records USING (topic, partition_no) GROUP BY ALL
),
observations AS (
    SELECT consumer_group, size, (epoch_us(output_done_at) - epoch_us(started_at)) / 1000 AS ms
    FROM app_batches JOIN sizes USING (batch_id) WHERE output_done_at IS NOT NULL
),
lines AS (
    SELECT consumer_group, regr_intercept(ms, size) AS base_ms,
        regr_slope(ms, size) AS ms_per_record
    FROM observations GROUP BY ALL HAVING count(DISTINCT size) > 1
)
SELECT consumer_group, count(*) AS batch_count, base_ms, ms_per_record,
    sqrt(avg((ms - base_ms - ms_per_record * size) ** 2)) AS rmse_ms
FROM observations LEFT JOIN lines USING (consumer_group)
GROUP BY consumer_group, base_ms, ms_per_record
"""
