"""Record sources and sinks backed by Parquet directories or Kafka topics."""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from streamledger.operators.positions import get_log_end_offsets
from streamledger.operators.reading import prefilter_ranges
from streamledger.plans.ranges import drop_empty_ranges
from streamledger.schemas import LOG, PARTITION_KEY
from streamledger.sources.brokers import Broker, OffsetRange, TopicPartition
from streamledger.sources.files import HadoopFileSystem

# Maps log column names to the names used by Spark's Kafka source and sink.
KAFKA_COLUMNS = {
    "topic": "topic",
    "partition_no": "partition",
    "log_offset": "offset",
    "arrived_at": "timestamp",
    "record_key": "key",
    "record_value": "value",
}
KAFKA_EARLIEST = -2


class Source(Protocol):
    """A data source that supports both batch and streaming reads."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available records as a batch."""

    def read_ranges(self, spark: SparkSession, ranges: DataFrame) -> DataFrame:
        """Read the given offset ranges. Records outside them are pruned on a best-effort basis."""

    def ends(self, spark: SparkSession, before: datetime | None = None) -> DataFrame:
        """Return each partition's ``log_end``, now or as of ``before``, without reading payloads."""

    def stream(
        self, spark: SparkSession, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Return a stream. Skipping records below a partition's ``start_offset`` is optional."""


@dataclass(frozen=True)
class FileSource:
    """A source backed by a Parquet file or an append-only directory of Parquet files.

    The two micro-batch limits are mutually exclusive. If neither is set, each micro-batch
    reads all pending files. Rows are filtered by the SQL predicate ``where``.
    """

    path: str
    schema: str = LOG
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int | None = None
    where: str = "true"

    def read(self, spark: SparkSession) -> DataFrame:
        schema = StructType.fromDDL(self.schema)
        return (
            spark.read.schema(schema)
            .parquet(self.path)
            .select(*schema.names)
            .filter(self.where)
        )

    def read_ranges(self, spark: SparkSession, ranges: DataFrame) -> DataFrame:
        return prefilter_ranges(self.read(spark), ranges)

    def ends(self, spark: SparkSession, before: datetime | None = None) -> DataFrame:
        return get_log_end_offsets(self.read(spark), before)

    def stream(
        self, spark: SparkSession, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        limits = {
            "maxFilesPerTrigger": self.max_files_per_batch,
            "maxBytesPerTrigger": self.max_bytes_per_batch,
        }
        options = {name: limit for name, limit in limits.items() if limit is not None}
        path = self.path
        if HadoopFileSystem(spark, path).is_file(path):
            # Spark's file source treats a plain path as a directory, so match a single file by glob.
            path = re.sub(r"[^/]+\Z", r"{\g<0>}", path)
        reader = spark.readStream.schema(self.schema).options(**options)
        return reader.parquet(path).filter(self.where)

    def write(self, records: DataFrame) -> None:
        """Append the records to the directory as new files."""
        records.write.parquet(self.path, mode="append")


@dataclass(frozen=True)
class KafkaLog:
    """A source and sink for Kafka topics. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``options``, such as ``maxOffsetsPerTrigger``, are passed through to the connector. It expects
    offsets as JSON, so one offset per partition is collected to the driver.
    """

    servers: str
    topics: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    broker: Callable[[SparkSession, Mapping[str, str]], Broker] = Broker

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def read_ranges(self, spark: SparkSession, ranges: DataFrame) -> DataFrame:
        options = self.range_options(ranges)
        if options is None:
            return spark.createDataFrame([], LOG)
        return from_kafka(spark.read.format("kafka").options(**options).load())

    def ends(self, spark: SparkSession, before: datetime | None = None) -> DataFrame:
        rows = [
            (*key, bounds.log_end)
            for key, bounds in self._extents(spark, before).items()
        ]
        return spark.createDataFrame(
            rows, "topic string, partition_no int, log_end bigint"
        )

    def stream(
        self, spark: SparkSession, start_offsets: DataFrame | None = None
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.reader_options(start_offsets)
        )
        return from_kafka(reader.load())

    def write(self, records: DataFrame) -> None:
        """Write records to their topics and partitions. Task retries may produce duplicates."""
        to_kafka(records).write.format("kafka").options(**self._connection()).save()

    def reader_options(self, start_offsets: DataFrame | None = None) -> dict[str, str]:
        """Build connector options to read from ``start_offsets``, or by default from the earliest.

        The connector requires offsets for exactly the partitions that exist, so missing partitions
        default to the earliest offset and unknown partitions are dropped. If a partition has
        multiple start offsets, the minimum is used.
        """
        options = {**self._connection(), "subscribe": ",".join(self.topics)}
        if start_offsets is None:
            return {**options, "startingOffsets": "earliest"}
        min_offsets = self._per_partition(start_offsets, F.min("start_offset"))
        # A start offset of 0 means "earliest", even when offset 0 itself has expired.
        offsets = {
            partition: min_offsets.get(partition, [0])[0] or KAFKA_EARLIEST
            for partition in self._extents(start_offsets.sparkSession)
        }
        return {**options, "startingOffsets": json.dumps(_group_by_topic(offsets))}

    def range_options(self, ranges: DataFrame) -> dict[str, str] | None:
        """Build connector options to read each partition from its first range through its last.

        Ranges are clipped to the retained offsets. Return None if there is nothing left to read.
        """
        requested = self._per_partition(
            drop_empty_ranges(ranges), F.min("from_offset"), F.max("until_offset")
        )
        start_offsets, end_offsets = {}, {}
        for partition, bounds in self._extents(ranges.sparkSession).items():
            start, end = requested.get(partition, (0, 0))
            start = max(start, bounds.log_start)
            end = min(end, bounds.log_end)
            if start < end:
                start_offsets[partition], end_offsets[partition] = start, end
        if not start_offsets:
            return None
        return {
            **self._connection(),
            "assign": json.dumps(
                {
                    topic: list(partitions)
                    for topic, partitions in _group_by_topic(start_offsets).items()
                }
            ),
            "startingOffsets": json.dumps(_group_by_topic(start_offsets)),
            "endingOffsets": json.dumps(_group_by_topic(end_offsets)),
        }

    def _per_partition(
        self, df: DataFrame, *aggregates: Column
    ) -> dict[TopicPartition, list[int]]:
        aggregated = (
            df.filter(col("topic").isin(*self.topics))
            .groupBy(*PARTITION_KEY)
            .agg(*aggregates)
        )
        return {
            (topic, partition_no): values
            for topic, partition_no, *values in aggregated.collect()
        }

    def _extents(
        self, spark: SparkSession, before: datetime | None = None
    ) -> dict[TopicPartition, OffsetRange]:
        client_config = {
            name.removeprefix("kafka."): value
            for name, value in self._connection().items()
            if name.startswith("kafka.")
        }
        return self.broker(spark, client_config).extents(self.topics, before)

    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}


def _group_by_topic(offsets: Mapping[TopicPartition, int]) -> dict[str, dict[int, int]]:
    offsets_by_topic: dict[str, dict[int, int]] = {}
    for (topic, partition_no), offset in sorted(offsets.items()):
        offsets_by_topic.setdefault(topic, {})[partition_no] = offset
    return offsets_by_topic


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the log schema."""
    return df.select(
        *[col(kafka_col).alias(log_col) for log_col, kafka_col in KAFKA_COLUMNS.items()]
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert log records to the Kafka sink schema. Kafka assigns offsets and timestamps."""
    sink_columns = ["topic", "partition_no", "record_key", "record_value"]
    return records.select(
        *[col(log_col).alias(KAFKA_COLUMNS[log_col]) for log_col in sink_columns]
    )
