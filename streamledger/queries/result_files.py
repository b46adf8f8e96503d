"""Queries that load and audit the text output of sliding count jobs."""

from pyspark.sql import DataFrame, SparkSession

from streamledger.jobs.results import load_results
from streamledger.operators import result_files
from streamledger.queries import sql_terms as sql
from streamledger.queries.inputs import Workspace
from streamledger.sources.tables import read_table


def _read_result_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return result_files.parse_result_paths(read_table(spark, data_dir, "result_lines"))


def load_text_results(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the lines from all completed result directories into one typed table."""
    return load_results(
        _read_result_lines(spark, data_dir), Workspace(spark, data_dir, output).results
    )


LOAD_TEXT_RESULTS_SQL = f"""
WITH {sql.RESULTS}
SELECT file_path, line_no, job_name, make_timestamp(batch_ms * 1000) AS batch_time,
    nullif(key_text, 'null') AS message_timestamp, message_count
FROM results
"""


def minute_totals_from_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute totals from overlapping windows, counting each message once."""
    return result_files.compute_minute_totals(_read_result_lines(spark, data_dir))


MINUTE_TOTALS_FROM_WINDOWS_SQL = f"""
WITH {sql.RESULTS}
SELECT job_name, key_text[:16] AS minute_key, sum(message_count)::BIGINT AS message_count,
    count(DISTINCT batch_ms) AS window_count
FROM results WHERE batch_ms % 60000 = 0 AND {sql.event_time("key_text")} IS NOT NULL
GROUP BY ALL
"""


def window_sum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the sliding count output includes every message in six windows."""
    return result_files.audit_window_sums(_read_result_lines(spark, data_dir))


WINDOW_SUM_AUDIT_SQL = f"""
WITH {sql.RESULTS},
phases AS (
    SELECT job_name, key_text, sum(message_count)::BIGINT AS total
    FROM results GROUP BY job_name, key_text, batch_ms % 60000
)
SELECT job_name, key_text, if(count(*) = 6, min(total), 0) AS lowest_total,
    max(total) AS highest_total, sum(total)::BIGINT AS count_sum,
    lowest_total = highest_total AS consistent
FROM phases GROUP BY job_name, key_text
"""


def missing_result_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch times whose result directory is missing or incomplete."""
    return result_files.find_missing_batches(_read_result_lines(spark, data_dir))


MISSING_RESULT_BATCHES_SQL = f"""
WITH {sql.RESULTS}
SELECT job_name, make_timestamp(batch_ms * 1000) AS batch_time,
    if(present, 'unfinished', 'missing') AS status
FROM (
    SELECT job_name, unnest(generate_series(min(batch_ms), max(batch_ms), 10000)) AS batch_ms
    FROM located GROUP BY job_name
)
LEFT JOIN (SELECT DISTINCT job_name, batch_ms, true AS present FROM located)
    USING (job_name, batch_ms)
ANTI JOIN finished USING (job_name, batch_ms)
"""
