"""Message counts per timestamp string, over the full log and sliding arrival-time windows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from streamledger.functions.times import BATCH_SECONDS, MINUTE_SECONDS, SlidingWindow
from streamledger.jobs.messages import backfill_sliding_counts
from streamledger.jobs.results import backfill_result_folders
from streamledger.operators import counts
from streamledger.queries import sql_terms as sql
from streamledger.queries.inputs import COUNTING_GROUP, MIDNIGHT, Workspace
from streamledger.sources.tables import read_table, get_table_source
from streamledger.streaming.checkpointed import CheckpointedCount
from streamledger.streaming.consumer import Consumer
from streamledger.streaming.records import UserTransform
from streamledger.streaming.sliding import DistinctIdsJob, SlidingCountJob
from streamledger.streaming.user_windows import UserWindowJob, find_duplicate_payloads
from streamledger.streaming.wall_clock import WallClockCountJob


def _window_counts_sql(rows: str) -> str:
    return f"""(
        SELECT window_end, message_timestamp, count(*) AS message_count
        FROM (SELECT {sql.WINDOW_ENDS} AS window_end, message_timestamp FROM {rows})
        GROUP BY ALL
    )"""


def _lines_sql(rows: str) -> str:
    return rf"""
    SELECT epoch_ms(window_end) AS batch_ms,
        '(' || replace(replace(coalesce(message_timestamp, 'null'), chr(10), '\n'), chr(13), '\r')
            || ',' || message_count || ')' AS line_text
    FROM {_window_counts_sql(rows)}
    """


def count_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per timestamp string across the full log."""
    return counts.count_by_timestamp(read_table(spark, data_dir, "log_records"))


COUNT_BY_TIMESTAMP_SQL = f"""
WITH {sql.MESSAGES}
SELECT message_timestamp, count(*) AS message_count FROM messages GROUP BY ALL
"""


def sliding_counts_backfill(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill a table of sliding counts from the full retained log in one batch."""
    workspace = Workspace(spark, data_dir, output)
    return backfill_sliding_counts(workspace.table("log_records"), workspace.results)


SLIDING_COUNTS_BACKFILL_SQL = (
    f"WITH {sql.MESSAGES} FROM {_window_counts_sql('messages')}"
)


def write_text_batches(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill all sliding counts as text in `counts-MS` directories, skipping existing ones."""
    workspace = Workspace(spark, data_dir, output)
    return backfill_result_folders(workspace.table("log_records"), workspace.results)


WRITE_TEXT_BATCHES_SQL = f"WITH {sql.MESSAGES} {_lines_sql('messages')}"


def sliding_count_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    group: str = COUNTING_GROUP,
    strict: bool = False,
) -> DataFrame:
    """Resume from stored offsets and write counts as text (1-minute window, 10-second slide)."""
    workspace = Workspace(spark, data_dir, output)
    job = SlidingCountJob(
        spark, workspace.results, workspace.consumer(group), strict=strict
    )
    workspace.drain(job)
    return job.lines()


SLIDING_COUNT_JOB_SQL = f"""
WITH {sql.MESSAGES}, {sql.STORE},
consumed AS (FROM {sql.backlog("messages")} WHERE consumer_group = '{COUNTING_GROUP}')
{_lines_sql("consumed")}
"""


def sliding_count_from_latest_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    group: str = COUNTING_GROUP,
    moment: datetime = MIDNIGHT,
) -> DataFrame:
    """Run the sliding count starting from the latest offsets as of ``moment``."""
    workspace = Workspace(spark, data_dir, output)
    consumer = Consumer(
        workspace.store(), workspace.table("subscriptions"), group, from_latest=moment
    )
    job = SlidingCountJob(spark, workspace.results, consumer)
    workspace.drain(job)
    return job.windows()


SLIDING_COUNT_FROM_LATEST_JOB_SQL = f"""
WITH {sql.MESSAGES}
FROM {_window_counts_sql(sql.after_latest_offsets("messages", COUNTING_GROUP, MIDNIGHT))}
"""


def sliding_count_wall_clock_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    group: str = COUNTING_GROUP,
    ticks: int = 2,
) -> DataFrame:
    """Run the sliding count in real time, windowing messages by processing (fetch) time.

    The job stops once it has caught up with the log and ``ticks`` intervals have elapsed. It then
    writes output for the remaining intervals, so every fetched message appears in six windows.
    """
    workspace = Workspace(spark, data_dir, output)
    job = WallClockCountJob(spark, workspace.results, workspace.consumer(group))
    return (
        job.run(get_table_source(data_dir, "log_records"), ticks, workspace.checkpoint)
        .finish()
        .lines()
    )


def sliding_counts_checkpointed(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain sliding counts of all messages in a streaming query with checkpoint recovery."""
    workspace = Workspace(spark, data_dir, output)
    job = CheckpointedCount.per_pane(spark, workspace.results)
    panes = job.drain(
        get_table_source(data_dir, "log_records"), workspace.checkpoint
    ).counts()
    return counts.as_window_counts(counts.sum_panes(panes))


SLIDING_COUNTS_CHECKPOINTED_SQL = SLIDING_COUNTS_BACKFILL_SQL


def user_window_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    group: str = COUNTING_GROUP,
    logic: UserTransform = find_duplicate_payloads,
    window_seconds: int = MINUTE_SECONDS,
    batch_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Apply a user transform to sliding windows of raw payloads (default: find duplicates)."""
    workspace = Workspace(spark, data_dir, output)
    window = SlidingWindow(window_seconds, batch_seconds)
    job = UserWindowJob(
        spark, workspace.results, workspace.consumer(group), logic=logic, window=window
    )
    workspace.drain(job)
    return job.results()


USER_WINDOW_JOB_SQL = f"""
WITH {sql.RECORDS}, {sql.STORE},
consumed AS MATERIALIZED (
    SELECT arrived_at, {sql.decode_utf8("record_value")} AS value_text
    FROM {sql.backlog("records")} WHERE consumer_group = '{COUNTING_GROUP}'
)
SELECT window_end, value_text, count(*) AS copies
FROM (SELECT {sql.WINDOW_ENDS} AS window_end, value_text FROM consumed)
GROUP BY ALL HAVING copies > 1
"""


def sliding_distinct_ids(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute the approximate distinct ID count and exact message count per sliding window."""
    workspace = Workspace(spark, data_dir, output)
    job = DistinctIdsJob(spark, workspace.results)
    workspace.drain(job)
    return job.windows()


EXACT_DISTINCT_IDS_SQL = f"""
WITH {sql.MESSAGES}
SELECT window_end, count(*) AS message_count, count(DISTINCT [topic, message_id]) AS distinct_ids
FROM (SELECT {sql.WINDOW_ENDS} AS window_end, topic, message_id FROM messages)
WHERE message_id IS NOT NULL
GROUP BY ALL
"""
