"""Processing-time sliding window counts, with one output directory per wall-clock tick."""

import math
import sys
import time
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from streamledger.operators.counts import as_result_lines
from streamledger.sources.files import HadoopFileSystem
from streamledger.sources.ledger import Commit
from streamledger.sources.logs import Source
from streamledger.sources.result_folders import (
    read_job_lines,
    result_folder,
    write_result_folder,
)
from streamledger.streaming.log_job import Batch
from streamledger.streaming.sliding import PANES
from streamledger.streaming.windows import WindowedJob

POLL_SECONDS = 0.05


class WallClockCountJob(WindowedJob):
    """At each tick, count the messages fetched in the preceding window by timestamp string.

    Each tick writes an immutable ``OUTPUT/counts-MS/`` directory, even if the result is empty.
    Directories are built only from committed counts. If the job stops before writing them, the
    next run backfills the missing ones, so every message appears in all of its windows.
    """

    columns = ("message_timestamp",)

    _tick_ms: int | None = None
    _ticks_left: float = math.inf

    def start(
        self,
        source: Source,
        checkpoint: str | None = None,
        batch_seconds: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, by default with one micro-batch per tick."""
        batch_seconds = batch_seconds or self.window.slide_seconds
        return super().start(source, checkpoint, batch_seconds, idle_seconds=None)

    def run(self, source: Source, ticks: int, checkpoint: str | None = None) -> Self:
        """Consume the source for at least ``ticks`` ticks, continuing until a batch is empty."""
        self._ticks_left = ticks
        query = self.start(source, checkpoint)
        try:
            while query.isActive and self._ticks_left:
                time.sleep(POLL_SECONDS)
        finally:
            query.stop()
            self._ticks_left = math.inf
        self.wait_for(query)
        return self

    def finish(self) -> Self:
        """After the job stops, flush the future ticks whose windows still contain fetched records.

        Every message then appears in all of its windows. A new run waits for those ticks to pass.
        """
        self._tick_ms = None
        for pending_tick in self._ticks_owed_before(sys.maxsize):
            self._write_folder(pending_tick)
        return self

    def settle(self, now_ms: int) -> None:
        self.finish()

    def lines(self) -> DataFrame:
        """Return ``batch_ms`` and ``line_text`` from all output directories."""
        return read_job_lines(self.spark, self.output)

    def open(self, source: Source) -> DataFrame:
        self._tick_ms = None
        # Spark only runs a micro-batch on new input, so add a rate source and discard its rows.
        heartbeat = (
            self.spark.readStream.format("rate")
            .load()
            .filter(col("value") < 0)
            .select()
        )
        return super().open(source).unionByName(heartbeat, allowMissingColumns=True)

    def process(self, batch: DataFrame) -> None:
        if not self._ticks_left:
            return
        tick = self._wait_for_free_tick()
        for missed_tick in self._ticks_owed_before(tick):
            self._write_folder(missed_tick)
        self._tick_ms = tick
        super().process(batch)
        self._write_folder(tick)
        if self._ticks_left > 1 or batch.isEmpty():
            self._ticks_left -= 1

    def write(self, batch: Batch, commit: Commit) -> None:
        pane_counts = batch.count(*self.columns).withColumn(
            "pane_ms", lit(self._tick_ms)
        )
        commit.append(self.own(PANES), pane_counts, high_mark=self._tick_ms)

    def _wait_for_free_tick(self) -> int:
        """Return the current tick, or wait for an unused one if a previous run already used it."""
        last_pane = self._last_pane() or 0
        while True:
            tick = (
                int(time.time() * 1000) // self.window.slide_ms * self.window.slide_ms
            )
            if tick > last_pane and not self._has_folder(tick):
                return tick
            time.sleep(POLL_SECONDS)

    def _ticks_owed_before(self, tick: int) -> list[int]:
        """Return ticks missed by a slow batch, or unwritten ones with the last run's records."""
        slide_ms = self.window.slide_ms
        if self._tick_ms is not None:
            return list(range(self._tick_ms + slide_ms, tick, slide_ms))
        last_pane = self._last_pane()
        if last_pane is None:
            return []
        candidates = range(
            last_pane, min(last_pane + self.window.length_ms, tick), slide_ms
        )
        return [
            candidate for candidate in candidates if not self._has_folder(candidate)
        ]

    def _write_folder(self, tick: int) -> None:
        oldest_pane = tick - self.window.reach_ms
        counts = (
            self.ledger.snapshot()
            .read(self.own(PANES), since=oldest_pane)
            .filter(col("pane_ms").between(oldest_pane, tick))
            .groupBy("message_timestamp")
            .agg(
                F.sum("message_count").alias("message_count"),
                lit(tick).alias("batch_ms"),
            )
        )
        write_result_folder(as_result_lines(counts), self.output, tick)

    def _last_pane(self) -> int | None:
        return self.ledger.snapshot().high_mark(self.own(PANES))

    def _has_folder(self, tick: int) -> bool:
        return HadoopFileSystem(self.spark, self.output).exists(
            result_folder(self.output, tick)
        )
