"""Consume output topics that may contain duplicate or updated counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from streamledger.operators.published import parse_published_counts
from streamledger.sources.ledger import Commit, Table
from streamledger.streaming.log_job import Batch, LogJob

_TOPIC_MINUTE_KEY = ["topic", "minute_key"]


def _upsert(rows: DataFrame) -> DataFrame:
    latest = F.max(
        struct("arrived_at", "partition_no", "log_offset", "published_count")
    )
    return (
        rows.groupBy(*_TOPIC_MINUTE_KEY)
        .agg(
            latest.alias("latest"),
            F.sum("publications").alias("publications"),
            F.min("lowest_count").alias("lowest_count"),
            F.max("highest_count").alias("highest_count"),
        )
        .select("*", "latest.*")
        .drop("latest")
    )


CURRENT_COUNTS = Table(
    "current_counts",
    """topic string, minute_key string, arrived_at timestamp, partition_no int, log_offset bigint,
    published_count bigint, publications bigint, lowest_count bigint, highest_count bigint""",
    _upsert,
)


class UpsertCountsJob(LogJob):
    """Upsert the latest published count for each topic and minute.

    Records are ordered by broker arrival time, so a stale one read late never overwrites a newer one.
    """

    columns = ("log_offset", "arrived_at", "minute_key", "published_count")

    def parse(self, records: DataFrame) -> DataFrame:
        return parse_published_counts(records)

    def write(self, batch: Batch, commit: Commit) -> None:
        count = col("published_count")
        initial_stats = {
            "publications": lit(1),
            "lowest_count": count,
            "highest_count": count,
        }
        commit.append(
            self.own(CURRENT_COUNTS), _upsert(batch.rows.withColumns(initial_stats))
        )

    def counts(self) -> DataFrame:
        """Return each minute's ``last_count``, flagged ``conflicting`` if published counts differ."""
        return self.read(CURRENT_COUNTS).select(
            *_TOPIC_MINUTE_KEY,
            col("published_count").alias("last_count"),
            col("arrived_at").alias("published_at"),
            "publications",
            (col("lowest_count") != col("highest_count")).alias("conflicting"),
        )
