"""Record-level jobs: apply a user transform, write a deduplicated log, or only commit offsets."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from streamledger.operators.messages import MESSAGE_FIELDS, parse_payloads
from streamledger.schemas import (
    RECORD_ID_COLUMNS,
    GROUP_PARTITION_KEY,
    LOG,
    PARTITION_KEY,
)
from streamledger.sources.ledger import Commit, Table
from streamledger.streaming.consumer import Consumer
from streamledger.streaming.log_job import Batch, LogJob

CLEAN_LOG = Table("clean_log", LOG)

WHOLE_RECORD = ("log_offset", "arrived_at", "record_key", "record_value")

UserTransform = Callable[[DataFrame], DataFrame]


class UserLogicJob(LogJob):
    """Apply ``logic`` to each micro-batch, and append its output exactly once.

    ``logic`` receives one row per new message: its ``consumer_group``, topic, partition, offset,
    ``arrived_at``, ``record_key`` and three parsed fields. With ``raw`` it receives every record,
    JSON or not, with ``record_value`` in place of the fields. It may use any batch operation,
    but must not write anything itself, because failed batches are retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        consumer: Consumer | None = None,
        *,
        logic: UserTransform,
        raw: bool = False,
        strict: bool = False,
    ) -> None:
        super().__init__(spark, output, consumer, strict=strict)
        self._logic = logic
        self._raw = raw
        self.columns = WHOLE_RECORD if raw else (*WHOLE_RECORD[:-1], *MESSAGE_FIELDS)
        empty_df = self.parse(
            spark.read.schema(f"consumer_group string, {LOG}").parquet()
        )
        self._results = Table(
            "results", self._apply(empty_df).schema.toNullable().toDDL()
        )

    def results(self) -> DataFrame:
        """Return the output of ``logic`` for all committed batches."""
        return self.read(self._results)

    def parse(self, records: DataFrame) -> DataFrame:
        return super().parse(records) if self._raw else parse_payloads(records)

    def write(self, batch: Batch, commit: Commit) -> None:
        commit.append(self.own(self._results), self._apply(batch.rows))

    def _apply(self, records: DataFrame) -> DataFrame:
        return self._logic(
            records.select("consumer_group", *PARTITION_KEY, *self.columns)
        )


def archive_fields(messages: DataFrame) -> DataFrame:
    """Select each message's record id columns and three fields, for use as ``logic``."""
    return messages.select(*RECORD_ID_COLUMNS, *MESSAGE_FIELDS)


class CleanLogJob(LogJob):
    """Write a deduplicated copy of a log, preserving the raw bytes without validating them."""

    columns = WHOLE_RECORD

    def records(self) -> DataFrame:
        return self.read(CLEAN_LOG)

    def write(self, batch: Batch, commit: Commit) -> None:
        records = batch.rows.select(*PARTITION_KEY, *self.columns)
        commit.append(
            self.own(CLEAN_LOG), records.sortWithinPartitions(*RECORD_ID_COLUMNS)
        )


class CommitOffsetsJob(LogJob):
    """Advance the consumer's offsets through the log without reading payloads."""

    def write(self, batch: Batch, commit: Commit) -> None:
        """Do nothing; the committed offset ranges are this job's only output."""

    def summary(self) -> DataFrame:
        """Return the offset range, record count and commit count per group and partition."""
        return (
            self.commits()
            .groupBy(*GROUP_PARTITION_KEY)
            .agg(
                F.min("from_offset").alias("start_offset"),
                F.max("until_offset").alias("until_offset"),
                F.sum("record_count").alias("record_count"),
                count_if(col("from_offset") < col("until_offset")).alias(
                    "commit_count"
                ),
            )
        )
