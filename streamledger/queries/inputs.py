"""Shared query setup: option defaults, output paths and the offset store."""

from datetime import UTC, datetime, timedelta
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from streamledger.operators.nodes import parse_valid_nodes
from streamledger.plans.scratch import new_scratch_path
from streamledger.sources.offset_store import OffsetStore
from streamledger.sources.tables import (
    split_into_ordered_sources,
    read_table,
    get_table_source,
)
from streamledger.streaming.consumer import Consumer
from streamledger.streaming.runner import StreamJob

# Defaults for the ``group`` and ``moment`` options.
COUNTING_GROUP = "tally"
MIDNIGHT = datetime(2024, 3, 1, tzinfo=UTC)
SEEK_TARGET = MIDNIGHT - timedelta(minutes=15)


def load_dumped_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid nodes from the offset store dump, for read-only queries."""
    return parse_valid_nodes(read_table(spark, data_dir, "store_nodes"))


class Workspace:
    """A job's input tables and its ``store``, ``results`` and ``checkpoint`` output directories."""

    def __init__(self, spark: SparkSession, data_dir: str, output: str | None) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._output = output or new_scratch_path(spark, "job")
        self.results = f"{self._output}/results"
        self.checkpoint = f"{self._output}/checkpoint"

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    def store(self) -> OffsetStore:
        """Return the job's offset store, which is empty on the first run."""
        return OffsetStore(self._spark, f"{self._output}/store")

    def seeded_store(self) -> OffsetStore:
        """Return the job's offset store, seeding it from the dump on the first run."""
        return self.store().seed(self.table("store_nodes"))

    def consumer(self, group: str | None = None) -> Consumer:
        return Consumer(self.seeded_store(), self.table("subscriptions"), group)

    def drain(
        self, job: StreamJob, table: str = "log_records", order: str | None = None
    ) -> None:
        """Stream a table through the job in micro-batches of bounded size.

        If given, ``order`` is an integer SQL expression that never decreases across micro-batches.
        """
        if order is None:
            job.drain(get_table_source(self._data_dir, table), self.checkpoint)
            return
        for source in split_into_ordered_sources(
            self._spark, self._data_dir, table, order
        ):
            job.drain(
                source,
                f"{self.checkpoint}/{sha256(source.where.encode()).hexdigest()[:16]}",
            )
