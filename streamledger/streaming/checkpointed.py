"""Streaming counts that recover from Spark's checkpoint alone, without a ledger or offset store.

Each micro-batch appends per-key bitmaps of the offsets it read to a plain Parquet table. A count is
the cardinality of their union. The union is idempotent, so replayed or partially written batches
are safe. The stream therefore needs no state store or watermark and drops no data: every record is
counted or quarantined, even if it arrives late or has an implausible timestamp.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit
from pyspark.sql.streaming import DataStreamWriter

from streamledger.functions.times import LAST_MINUTE, SlidingWindow, epoch_period
from streamledger.operators.messages import (
    parse_payloads,
    parse_timed_payloads,
    with_rejection,
)
from streamledger.plans.packing import WORD_KEY, pack_offsets, packed_record_count
from streamledger.schemas import RECORD_ID_COLUMNS, LOG
from streamledger.sources.files import HadoopFileSystem
from streamledger.sources.logs import Source

HOUR_SECONDS = 3600


class CheckpointedCount:
    """Count the records accepted by ``parse``, grouped by ``keys``, storing state in ``output``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        parse: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
    ) -> None:
        self._spark = spark
        self._output = output
        self._parse = parse
        self._keys = list(keys)
        self._details = [
            *(key for key in keys if key not in RECORD_ID_COLUMNS),
            "rejected",
            "arrival_hour",
        ]

    @classmethod
    def per_minute(cls, spark: SparkSession, output: str) -> Self:
        """Create a job that counts timestamped messages by topic and event-time minute."""
        return cls(spark, output, parse_timed_payloads, ["topic", "minute_key"])

    @classmethod
    def per_pane(
        cls, spark: SparkSession, output: str, window: SlidingWindow = LAST_MINUTE
    ) -> Self:
        """Create a job that counts messages by arrival pane and timestamp string, for ``sum_panes``."""

        def parse_with_pane(records: DataFrame) -> DataFrame:
            pane = window.pane_of(col("arrived_at"))
            return parse_payloads(records).withColumn("pane_ms", pane)

        return cls(spark, output, parse_with_pane, ["pane_ms", "message_timestamp"])

    def writer(self, source: Source, checkpoint: str) -> DataStreamWriter:
        """Build the stream writer. The caller sets a trigger and calls ``start``."""
        writer = self._narrow(source.stream(self._spark)).writeStream
        return writer.foreachBatch(self.append).option("checkpointLocation", checkpoint)

    def drain(self, source: Source, checkpoint: str) -> Self:
        """Resume from the checkpoint and process all currently available data."""
        self.writer(source, checkpoint).trigger(
            availableNow=True
        ).start().awaitTermination()
        return self

    def append(self, batch: DataFrame, _batch_id: int) -> None:
        bitmaps = pack_offsets(batch, self._details)
        bitmaps.write.parquet(self._output, mode="append", partitionBy="arrival_hour")

    def counts(self, since: datetime | None = None) -> DataFrame:
        """Return ``message_count`` per key, optionally from the arrival hour of ``since`` onward."""
        bitmaps = self._packed().filter(col("rejected").isNull())
        if since is not None:
            bitmaps = bitmaps.filter(
                col("arrival_hour") >= epoch_period(lit(since), HOUR_SECONDS)
            )
        return (
            bitmaps.groupBy(*dict.fromkeys([*WORD_KEY, *self._keys]))
            .agg(bit_or("mask").alias("mask"))
            .groupBy(*self._keys)
            .agg(F.sum(packed_record_count()).alias("message_count"))
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected records with their raw bytes and a ``reason``."""
        return self._packed().select("rejected.*").dropna(subset="reason").distinct()

    def _narrow(self, records: DataFrame) -> DataFrame:
        arrival_hour = epoch_period(col("arrived_at"), HOUR_SECONDS)
        parsed = with_rejection(self._parse(records)).withColumn(
            "arrival_hour", arrival_hour
        )
        return parsed.select(*RECORD_ID_COLUMNS, *self._details)

    def _packed(self) -> DataFrame:
        empty_df = pack_offsets(
            self._narrow(self._spark.read.schema(LOG).parquet()), self._details
        )
        if not HadoopFileSystem(self._spark, self._output).exists(self._output):
            return empty_df
        return self._spark.read.schema(empty_df.schema).parquet(self._output)
