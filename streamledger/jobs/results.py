"""Jobs that backfill the sliding-window count's text output and load it into a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from streamledger import schemas
from streamledger.functions.times import LAST_MINUTE, SlidingWindow
from streamledger.operators.counts import as_result_lines, count_by_pane, sum_panes
from streamledger.operators.result_files import (
    FOLDER_KEY,
    find_completed_folders,
    parse_lines,
    to_typed_results,
)
from streamledger.sources.ledger import Ledger, Table
from streamledger.sources.result_folders import read_job_lines, write_result_folders

LOADED_FOLDERS = Table("loaded_folders", "job_name string, batch_ms bigint")
UNREADABLE_LINES = Table("unreadable_lines", schemas.RESULT_LINES)
RESULTS = Table(
    "results",
    """file_path string, line_no int, job_name string, batch_time timestamp,
    message_timestamp string, message_count bigint""",
)


def backfill_result_folders(
    records: DataFrame, job_folder: str, window: SlidingWindow = LAST_MINUTE
) -> DataFrame:
    """Backfill a job's missing ``counts-MS`` folders from the log and return all its lines."""
    window_counts = sum_panes(count_by_pane(records, window), window)
    write_result_folders(as_result_lines(window_counts), job_folder)
    return read_job_lines(records.sparkSession, job_folder)


def load_results(raw_lines: DataFrame, output: str) -> DataFrame:
    """Incrementally load completed result folders, quarantining lines that fail to parse.

    ``raw_lines`` comes from ``read_result_folders`` or ``parse_result_paths``. Incomplete folders
    are left for a later run.
    """
    ledger = Ledger(raw_lines.sparkSession, output)
    with ledger.commit() as commit:
        loaded = commit.before.read(LOADED_FOLDERS)
        commit.append(
            LOADED_FOLDERS,
            find_completed_folders(raw_lines).join(loaded, FOLDER_KEY, "left_anti"),
        )
        parsed_lines = parse_lines(raw_lines, commit.written(LOADED_FOLDERS))
        commit.append(RESULTS, to_typed_results(parsed_lines))
        commit.append(
            UNREADABLE_LINES, parsed_lines.filter(col("message_count").isNull())
        )
    return ledger.read(RESULTS)
