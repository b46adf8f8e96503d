"""Apply a user-defined transform to sliding windows of raw payloads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, unix_seconds, xxhash64

from streamledger.functions.payloads import decode_text
from streamledger.functions.times import LAST_MINUTE, SlidingWindow
from streamledger.schemas import LOG, PARTITION_KEY
from streamledger.sources.ledger import Commit, Table, newest_per
from streamledger.streaming.consumer import Consumer
from streamledger.streaming.log_job import Batch, LogJob
from streamledger.streaming.records import WHOLE_RECORD, UserTransform
from streamledger.streaming.windows import WholeWindowJob

# Flags the marker row written for each window, which lets an empty result replace an older one.
_PLACEHOLDER = "_placeholder"


class UserWindowJob(WholeWindowJob):
    """Apply ``logic`` to complete windows of records, which persist across batches and restarts.

    ``logic`` receives every record, valid JSON or not, once per window that contains it. Each row
    has the log columns, the decoded ``value_text`` and ``window_end``. A call may cover multiple
    windows, so ``logic`` must process each ``window_end`` separately and return that column. It
    must not perform any writes.

    ``is_first_window`` is true for exactly one row per record in each call. Use it to shuffle a
    payload once rather than once per window.
    """

    columns = ("pane_ms", *WHOLE_RECORD)
    panes = Table("window_records", f"pane_ms bigint, {LOG}")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        consumer: Consumer | None = None,
        *,
        logic: UserTransform,
        window: SlidingWindow = LAST_MINUTE,
    ) -> None:
        super().__init__(spark, output, consumer, window=window)
        self._logic = logic
        window_columns = {"batch_ms": col("pane_ms"), "is_first_window": lit(True)}
        empty_df = self.ledger.scan(self.panes, []).withColumns(window_columns)
        result_schema = self._apply(empty_df).schema.toNullable()
        if "window_end" not in result_schema.names:
            raise ValueError("the logic must return the column window_end")
        self._results = Table(
            "window_results",
            f"{result_schema.toDDL()}, {_PLACEHOLDER} boolean",
            newest_per("window_end"),
            visible=f"NOT {_PLACEHOLDER}",
        )

    def results(self) -> DataFrame:
        """Return the latest output of ``logic`` for each committed window."""
        return self.read(self._results).drop(_PLACEHOLDER)

    def parse(self, records: DataFrame) -> DataFrame:
        pane = self.window.pane_of(col("arrived_at"))
        return LogJob.parse(self, records).withColumn("pane_ms", pane)

    def pane_rows(self, batch: Batch) -> DataFrame:
        return batch.rows.select(*PARTITION_KEY, *self.columns).sortWithinPartitions(
            "pane_ms"
        )

    def write_windows(self, df: DataFrame, commit: Commit) -> None:
        results = self._apply(df).withColumn(_PLACEHOLDER, lit(False))
        placeholders = df.select(
            timestamp_millis("batch_ms").alias("window_end"),
            lit(True).alias(_PLACEHOLDER),
        ).distinct()
        commit.append(self.own(self._results), results.unionByName(placeholders, True))

    def _apply(self, df: DataFrame) -> DataFrame:
        window_end = timestamp_millis("batch_ms").alias("window_end")
        value_text = decode_text(col("record_value")).alias("value_text")
        columns = (
            window_end,
            *PARTITION_KEY,
            *WHOLE_RECORD,
            value_text,
            "is_first_window",
        )
        return self._logic(df.select(*columns))


def find_duplicate_payloads(windows: DataFrame) -> DataFrame:
    """Return the payloads that occur more than once in a window, for use as a job's ``logic``.

    Records that arrive in the same second belong to the same windows, so payloads are
    pre-aggregated per second. Only those duplicated somewhere in the input are summed per window.
    """
    with_second_df = windows.withColumn("second", unix_seconds("arrived_at"))
    window_ends = with_second_df.select("second", "window_end").distinct()
    # Hashes sort faster than strings. A collision only adds a candidate for the exact count.
    count_per_hash = F.sum("count").over(Window.partitionBy(xxhash64("value_text")))
    return (
        with_second_df.filter("is_first_window")
        .groupBy("value_text", "second")
        .count()
        .withColumn("alike", count_per_hash)
        .filter(col("alike") > 1)
        .join(window_ends, "second")
        .groupBy("window_end", "value_text")
        .agg(F.sum("count").alias("copies"))
        .filter(col("copies") > 1)
    )
