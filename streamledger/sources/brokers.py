"""Query Kafka partition and offset metadata without consuming records."""

from collections.abc import Mapping, Sequence
from contextlib import closing
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

_DESERIALIZER = "org.apache.kafka.common.serialization.ByteArrayDeserializer"

TopicPartition = tuple[str, int]


class OffsetRange(NamedTuple):
    """The half-open range of offsets that a partition retains."""

    log_start: int
    log_end: int


class Broker:
    """Wrapper for the Kafka client bundled with Spark's connector, configured by ``settings``."""

    def __init__(self, spark: SparkSession, settings: Mapping[str, str]) -> None:
        self._kafka = spark._jvm.org.apache.kafka
        self._settings = {
            **settings,
            "key.deserializer": _DESERIALIZER,
            "value.deserializer": _DESERIALIZER,
            "allow.auto.create.topics": "false",
        }

    def extents(
        self, topics: Sequence[str], before: datetime | None = None
    ) -> dict[TopicPartition, OffsetRange]:
        """Return each existing partition's offset range, optionally cut off at ``before``."""
        with closing(
            self._kafka.clients.consumer.KafkaConsumer(self._settings)
        ) as client:
            partitions = [
                self._kafka.common.TopicPartition(topic, info.partition())
                for topic in topics
                for info in client.partitionsFor(topic) or ()
            ]
            start_offsets = client.beginningOffsets(partitions)
            end_offsets = client.endOffsets(partitions)
            cutoff_offsets = {}
            if before is not None:
                cutoff_ms = round(before.timestamp() * 1000)
                cutoff_offsets = client.offsetsForTimes(
                    dict.fromkeys(partitions, cutoff_ms)
                )
        return {
            (partition.topic(), partition.partition()): OffsetRange(
                start_offsets.get(partition),
                (
                    cutoff.offset()
                    if (cutoff := cutoff_offsets.get(partition))
                    else end_offsets.get(partition)
                ),
            )
            for partition in partitions
        }
