"""Sliding windows over arrival time, persisted as panes in a table so they survive restarts."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    when,
)

from streamledger.functions.times import LAST_MINUTE, SlidingWindow
from streamledger.operators.messages import parse_payloads
from streamledger.plans.joins import LookupTable, partition_id_salt
from streamledger.plans.pruning import overlaps, get_covering_time_spans
from streamledger.sources.ledger import Commit, Table
from streamledger.streaming.consumer import Consumer
from streamledger.streaming.log_job import Batch, LogJob

# Always empty. Its high-water mark is the end of the last written window.
WRITTEN_WINDOWS = Table("written_windows", "batch_ms bigint")


class WindowedJob(LogJob):
    """Base class for jobs over a sliding ``window``, which must not change for a given output."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        consumer: Consumer | None = None,
        *,
        window: SlidingWindow = LAST_MINUTE,
        strict: bool = False,
    ) -> None:
        if consumer and consumer.group is None:
            raise ValueError(
                "windows are not kept per group, so the consumer must name one"
            )
        super().__init__(spark, output, consumer, strict=strict)
        self.window = window

    def parse(self, records: DataFrame) -> DataFrame:
        pane = self.window.pane_of(col("arrived_at"))
        return parse_payloads(records).withColumn("pane_ms", pane)


class WholeWindowJob(WindowedJob):
    """Base class for jobs that compute each window's result from all of its rows in ``panes``.

    A window is written once a later record arrives, or the wall clock passes its end while the log
    is idle. Open windows are flushed at the end of a drain. Late records are never dropped: one
    that falls in an already written window causes that window to be rewritten.
    """

    panes: Table

    @abstractmethod
    def pane_rows(self, batch: Batch) -> DataFrame:
        """Return the rows to store in ``panes`` for this batch, including ``pane_ms``."""

    @abstractmethod
    def write_windows(self, df: DataFrame, commit: Commit) -> None:
        """Upsert window results from pane rows, each tagged with its window's ``batch_ms``.

        A pane row appears once per window being written; ``is_first_window`` flags the earliest.
        """

    def write(self, batch: Batch, commit: Commit) -> None:
        new_rows = self.pane_rows(batch)
        first_pane, last_pane = map(
            self.window.pane_at, (batch.first_arrival, batch.last_arrival)
        )
        commit.append(self.own(self.panes), new_rows, last_pane, first_pane)
        self._write_due(commit, last_pane - self.window.slide_ms, new_rows, first_pane)

    def settle(self, now_ms: int) -> None:
        with self.ledger.commit() as commit:
            last_pane = commit.before.high_mark(self.own(self.panes))
            if last_pane is None:
                return
            last_window = last_pane + self.window.reach_ms
            if not self.draining:
                last_window = min(last_window, now_ms - now_ms % self.window.slide_ms)
            if last_window > commit.before.high_mark(self.own(WRITTEN_WINDOWS)):
                self._write_due(
                    commit, last_window, self.ledger.scan(self.panes, []), last_window
                )

    def _write_due(
        self, commit: Commit, last_window: int, new_rows: DataFrame, first_pane: int
    ) -> None:
        """Write pending windows up to ``last_window`` and rewrite those affected by late rows."""
        window = self.window
        written_until = commit.before.high_mark(self.own(WRITTEN_WINDOWS))
        if written_until is None:
            written_until = first_pane - window.slide_ms
        last_window = max(last_window, written_until)
        commit.replace(self.own(WRITTEN_WINDOWS), None, high_mark=last_window)

        window_spans = [(written_until + window.slide_ms, last_window)] * (
            last_window > written_until
        )
        late_rows = new_rows.filter(col("pane_ms") <= written_until)
        if has_late_rows := first_pane <= written_until:
            late_spans = get_covering_time_spans(
                late_rows, "pane_ms", "pane_ms", written_until
            )
            window_spans += [(low, high + window.reach_ms) for low, high in late_spans]
        if not window_spans:
            return
        pane_spans = [(low - window.reach_ms, high) for low, high in window_spans]
        stored_rows = commit.before.read(self.own(self.panes), spans=pane_spans)

        # Keep the new rows on the left of the union: their session has the batch's shuffle settings.
        df = new_rows.unionByName(
            stored_rows.filter(overlaps("pane_ms", "pane_ms", pane_spans))
        )
        pane, columns = col("pane_ms"), df.columns
        first_end = greatest(pane, lit(written_until + window.slide_ms))
        last_end = least(pane + window.reach_ms, lit(last_window))
        slide_ms = lit(window.slide_ms).cast("long")
        window_ends = when(
            first_end <= last_end, sequence(first_end, last_end, slide_ms)
        ).otherwise(array())
        if has_late_rows:
            changed_windows = LookupTable(
                self._changed_windows(late_rows, written_until), ["pane_ms"]
            )
            df = changed_windows.join(df, "left", partition_id_salt())
            window_ends = concat(coalesce("changed", array()), window_ends)
        df = df.select(*columns, posexplode(window_ends).alias("place", "batch_ms"))
        is_first = (col("place") == 0).alias("is_first_window")
        self.write_windows(df.select(*columns, "batch_ms", is_first), commit)

    def _changed_windows(self, late_rows: DataFrame, written_until: int) -> DataFrame:
        """Map each ``pane_ms`` to its written windows affected by late rows, as ``changed``."""
        window = self.window
        window_end = col("batch_ms")
        return (
            late_rows.select(
                explode(window.windows_of(col("pane_ms"))).alias("batch_ms")
            )
            .filter(window_end <= written_until)
            .distinct()
            .withColumn(
                "pane_ms", explode(window.windows_of(window_end - window.reach_ms))
            )
            .groupBy("pane_ms")
            .agg(sort_array(collect_list(window_end)).alias("changed"))
        )
