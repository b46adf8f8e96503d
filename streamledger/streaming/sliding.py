"""Counts over sliding windows of arrival time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    timestamp_millis,
    when,
    xxhash64,
)

from streamledger.operators.counts import as_result_lines, as_window_counts, sum_panes
from streamledger.sources.ledger import Commit, Table
from streamledger.sources.result_folders import read_job_lines, write_result_folders
from streamledger.streaming.log_job import Batch
from streamledger.streaming.windows import WholeWindowJob, WindowedJob

PANES = Table("panes", "pane_ms bigint, message_timestamp string, message_count bigint")

# 2^15 registers give a standard error of 0.6 percent and use at most 32 KB per pane.
SKETCH_BITS = 15


class SlidingCountJob(WholeWindowJob):
    """Count each window's messages by timestamp string, writing one text folder per batch time.

    The folders are ``OUTPUT/counts-MS/``, each with a ``_SUCCESS`` file, so any tool can read them.
    They are written before the batch's offsets are committed. A retried batch or a late record
    overwrites the whole folder, so lines are never duplicated.
    """

    columns = ("pane_ms", "message_timestamp")
    panes = PANES

    def lines(self) -> DataFrame:
        """Return ``batch_ms`` and ``line_text``, as ``(TIMESTAMP,COUNT)``, for all written windows."""
        return read_job_lines(self.spark, self.output)

    def windows(self) -> DataFrame:
        """Return the committed counts of all windows, including open ones, with unescaped keys."""
        return as_window_counts(sum_panes(self.read(PANES), self.window))

    def pane_rows(self, batch: Batch) -> DataFrame:
        return batch.count(*self.columns)

    def write_windows(self, window_rows: DataFrame, commit: Commit) -> None:
        counts = window_rows.groupBy("batch_ms", "message_timestamp").agg(
            F.sum("message_count").alias("message_count")
        )
        lines = as_result_lines(counts)
        commit.require(lambda: write_result_folders(lines, self.output, revise=True))


def _merge_sketches(panes: DataFrame, key: str = "pane_ms") -> DataFrame:
    return panes.groupBy(key).agg(
        F.sum("message_count").alias("message_count"),
        hll_union_agg("sketch").alias("sketch"),
    )


ID_SKETCHES = Table(
    "id_sketches",
    "pane_ms bigint, message_count bigint, sketch binary",
    _merge_sketches,
)


class DistinctIdsJob(WindowedJob):
    """Compute each window's approximate distinct id count and exact count of messages with an id.

    A gap between the two indicates resent messages. Each pane is a fixed-size HyperLogLog sketch,
    regardless of cardinality. Each task builds a partial sketch, so ids are never shuffled.
    """

    columns = ("pane_ms",)
    unpacked_columns = ("id_hash",)

    def parse(self, records: DataFrame) -> DataFrame:
        """Parse the records and add ``id_hash``. Messages without an id get a null ``pane_ms``."""
        has_id = col("message_id").isNotNull()
        derived_cols = {
            "pane_ms": when(has_id, col("pane_ms")),
            "id_hash": xxhash64("topic", "message_id"),
        }
        return super().parse(records).withColumns(derived_cols)

    def write(self, batch: Batch, commit: Commit) -> None:
        sketch = hll_sketch_agg("id_hash", SKETCH_BITS).alias("sketch")
        sketches = batch.unpacked.groupBy("pane_ms").agg(sketch)
        commit.append(
            self.own(ID_SKETCHES), batch.count("pane_ms").join(sketches, "pane_ms")
        )

    def windows(self) -> DataFrame:
        """Return ``window_end``, ``message_count`` and the estimated ``distinct_ids`` per window."""
        window_ends = explode(self.window.windows_of(col("pane_ms")))
        windows = _merge_sketches(
            self.read(ID_SKETCHES).withColumn("batch_ms", window_ends), "batch_ms"
        )
        return windows.select(
            timestamp_millis("batch_ms").alias("window_end"),
            "message_count",
            least(hll_sketch_estimate("sketch"), "message_count").alias("distinct_ids"),
        )
