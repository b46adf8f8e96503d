"""Run a job's micro-batches on Structured Streaming."""

import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import suppress
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamledger.functions.times import BATCH_SECONDS
from streamledger.plans.scratch import new_scratch_path
from streamledger.sources.ledger import Ledger
from streamledger.sources.logs import Source


class StreamJob(ABC):
    """An idempotent job that commits to a ledger and ignores replayed rows.

    Spark's checkpoint therefore only avoids rereading the source. If none is given, each run gets
    a new checkpoint in the shared scratch folder.
    """

    def __init__(self, ledger: Ledger) -> None:
        self.ledger = ledger
        self.spark = ledger.spark
        self.draining = False
        self._failure: Exception | None = None
        self._idle_failure: Exception | None = None
        self._turn = threading.Lock()

    def open(self, source: Source) -> DataFrame:
        """Initialize the job, and return the stream whose micro-batches are passed to ``process``."""
        return source.stream(self.spark)

    @abstractmethod
    def process(self, batch_df: DataFrame) -> None:
        """Process one micro-batch."""

    def settle(self, watermark_ms: int) -> None:
        """Finalize time-based work. All records that arrived before ``watermark_ms`` have been read."""

    def after_commit(self) -> None:
        """Act on committed data. Called after each step, even if it had no new data."""

    def checkpoint_under(self, base_dir: str) -> str:
        """Return the checkpoint location for the stream last returned by ``open``."""
        return base_dir

    def start(
        self,
        source: Source,
        checkpoint: str | None = None,
        batch_seconds: int = BATCH_SECONDS,
        idle_seconds: float | None = BATCH_SECONDS,
    ) -> StreamingQuery:
        """Start the query in the background, triggering a micro-batch every ``batch_seconds``.

        Spark runs no batches while the source is idle, so ``settle`` then runs every ``idle_seconds``.
        """
        self.draining = False
        writer = self._writer(source, checkpoint)
        query = writer.trigger(processingTime=f"{batch_seconds} seconds").start()
        if idle_seconds:
            thread_args = (query, idle_seconds, batch_seconds)
            threading.Thread(
                target=self._settle_while_idle, args=thread_args, daemon=True
            ).start()
        return query

    def drain(self, source: Source, checkpoint: str | None = None) -> Self:
        """Process all currently available data, blocking until done."""
        self.draining, start_time = True, time.time()
        self.wait_for(
            self._writer(source, checkpoint).trigger(availableNow=True).start()
        )
        self._step(self.settle, int(start_time * 1000))
        return self

    def wait_for(self, query: StreamingQuery) -> None:
        """Await query termination. If ``process`` failed, raise its error, not Spark's wrapper."""
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            if self._failure:
                raise self._failure from exc
            raise
        finally:
            query.stop()
        with self._turn:
            if self._idle_failure:
                raise self._idle_failure

    def _step(self, action: Callable, argument: object) -> None:
        with self._turn:
            try:
                action(argument)
                self.after_commit()
            except Exception as exc:
                self._failure = exc
                raise

    def _settle_while_idle(
        self, query: StreamingQuery, idle_seconds: float, batch_seconds: int
    ) -> None:
        while query.isActive:
            status = query.status
            if (
                status["message"].startswith("Waiting")
                and not status["isDataAvailable"]
            ):
                try:
                    # The last empty poll of the source was up to one batch interval ago.
                    self._step(self.settle, int((time.time() - batch_seconds) * 1000))
                except Exception as exc:
                    self._idle_failure = exc
                    query.stop()
            with suppress(StreamingQueryException):
                query.awaitTermination(idle_seconds)

    def _writer(self, source: Source, checkpoint: str | None) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            self._step(self.process, batch_df)

        self._failure = self._idle_failure = None
        writer = self.open(source).writeStream.foreachBatch(process_batch)
        location = self.checkpoint_under(
            checkpoint or new_scratch_path(self.spark, "stream")
        )
        return writer.option("checkpointLocation", location)
