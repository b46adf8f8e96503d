"""Parse and audit the text output of a sliding-window count, given as a table of lines.

Each batch time has a folder ``ROOT/JOB/counts-MS/``, which is *completed* once it contains a
``_SUCCESS`` marker. Its data files contain lines of the form ``(KEY,COUNT)``.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    greatest,
    least,
    length,
    lit,
    nullif,
    substr,
    substring_index,
    timestamp_millis,
    when,
)

from streamledger.functions.formats import NULL_KEY
from streamledger.functions.payloads import with_columns_evaluated_once
from streamledger.functions.times import (
    LAST_MINUTE,
    truncate_to_minute,
    floor_div,
    parse_event_time,
)
from streamledger.plans.joins import LookupTable, hash_salt
from streamledger.plans.scratch import materialize
from streamledger.plans.sequences import explode_between

RESULTS_ROOT = "/results"
FOLDER_PREFIX = "counts-"
SUCCESS_MARKER = "_SUCCESS"
FOLDER_KEY = ["job_name", "batch_ms"]

_DATA_FILE_PATTERN = r"\A[^_./][^/]*\z"
_RESULT_LINE_PATTERN = r"(?s)\A\(.*,[0-9]{1,10}\)\z"


def parse_result_paths(lines: DataFrame, root: str = RESULTS_ROOT) -> DataFrame:
    """Keep lines under a batch folder and add ``job_name``, ``batch_ms`` and ``path_in_folder``."""
    pattern = rf"\A{re.escape(root)}/[^/]+/{FOLDER_PREFIX}[0-9]{{9}}0000/"
    job_folder = substring_index("file_path", "/", root.count("/") + 2)
    batch_folder = substring_index("file_path", "/", root.count("/") + 3)
    return lines.filter(col("file_path").rlike(pattern)).withColumns(
        {
            "job_name": substring_index(job_folder, "/", -1),
            "batch_ms": substring_index(batch_folder, FOLDER_PREFIX, -1).try_cast(
                "long"
            ),
            "path_in_folder": substr("file_path", length(batch_folder) + 2),
        }
    )


def find_completed_folders(batch_lines: DataFrame) -> DataFrame:
    # The first filter is implied by the second, but only the first can be pushed down to the scan.
    return (
        batch_lines.filter(col("file_path").endswith(SUCCESS_MARKER))
        .filter(col("path_in_folder") == SUCCESS_MARKER)
        .select(*FOLDER_KEY)
        .distinct()
    )


def parse_lines(batch_lines: DataFrame, folders: DataFrame) -> DataFrame:
    """Parse the data file lines in ``folders`` into ``key_text`` and ``message_count``.

    Both are null for malformed lines. The count follows the last comma, so a key may contain
    commas and parentheses.
    """
    text = col("line_text")
    data_lines = batch_lines.filter(
        text.isNotNull() & col("path_in_folder").rlike(_DATA_FILE_PATTERN)
    )
    matched_lines = LookupTable(folders, FOLDER_KEY).join(
        data_lines, "left_semi", hash_salt("file_path", "line_no")
    )

    count_suffix = when(
        text.rlike(_RESULT_LINE_PATTERN), substring_index(text, ",", -1)
    )
    key_length = length(text) - length("_ending") - 2
    return with_columns_evaluated_once(matched_lines, {"_ending": count_suffix}).select(
        *matched_lines.columns,
        substr(text, lit(2), key_length).alias("key_text"),
        substring_index("_ending", ")", 1).cast("long").alias("message_count"),
    )


def to_typed_results(parsed_lines: DataFrame) -> DataFrame:
    """Convert valid lines to a typed table, mapping the literal key ``null`` to SQL null."""
    return parsed_lines.dropna(subset="message_count").select(
        "file_path",
        "line_no",
        "job_name",
        timestamp_millis("batch_ms").alias("batch_time"),
        nullif("key_text", lit(NULL_KEY)).alias("message_timestamp"),
        "message_count",
    )


def compute_minute_totals(batch_lines: DataFrame) -> DataFrame:
    """Count messages per job and event-time minute.

    Only windows that end on a minute boundary are read. They do not overlap, so each message is
    counted once instead of six times.
    """
    key = col("key_text")
    return (
        _results(batch_lines.filter(col("batch_ms") % LAST_MINUTE.length_ms == 0))
        .filter(parse_event_time(key).isNotNull())
        .groupBy("job_name", truncate_to_minute(key).alias("minute_key"))
        .agg(
            F.sum("message_count").alias("message_count"),
            count_distinct("batch_ms").alias("window_count"),
        )
    )


def audit_window_sums(batch_lines: DataFrame) -> DataFrame:
    """Check per job and key that every message was counted in six windows.

    Windows that end on the same second of the minute form a *phase*: a series of tumbling windows
    with no gaps or overlaps. Complete output therefore has the same total in all six phases.
    """
    phase = col("batch_ms") % LAST_MINUTE.length_ms
    phase_totals = [
        F.sum(when(phase == phase_ms, col("message_count")).otherwise(0))
        for phase_ms in range(0, LAST_MINUTE.length_ms, LAST_MINUTE.slide_ms)
    ]
    return (
        _results(batch_lines)
        .groupBy("job_name", "key_text")
        .agg(
            least(*phase_totals).alias("lowest_total"),
            greatest(*phase_totals).alias("highest_total"),
            F.sum("message_count").alias("count_sum"),
        )
        .withColumn("consistent", col("lowest_total") == col("highest_total"))
    )


def find_missing_batches(batch_lines: DataFrame) -> DataFrame:
    """Return the batch times between a job's first and last batch that have no completed folder."""
    batch_index = floor_div(col("batch_ms"), LAST_MINUTE.slide_ms)
    has_marker = bool_or(col("path_in_folder") == SUCCESS_MARKER)
    folders = materialize(
        batch_lines.groupBy("job_name", batch_index.alias("tick")).agg(
            has_marker.alias("finished")
        )
    )
    batch_bounds = folders.groupBy("job_name").agg(
        F.min("tick").alias("first"), F.max("tick").alias("last")
    )
    is_completed = col("finished")
    return (
        explode_between(batch_bounds, "tick", col("first"), col("last"))
        .join(folders, ["job_name", "tick"], "left")
        .filter(~is_completed.eqNullSafe(True))
        .select(
            "job_name",
            timestamp_millis(col("tick") * LAST_MINUTE.slide_ms).alias("batch_time"),
            when(is_completed.isNull(), "missing")
            .otherwise("unfinished")
            .alias("status"),
        )
    )


def _results(batch_lines: DataFrame) -> DataFrame:
    completed_folders = materialize(find_completed_folders(batch_lines))
    return parse_lines(batch_lines, completed_folders).dropna(subset="message_count")
