"""Scheduled incremental ingestion of topics into an archive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, octet_length

from streamledger.operators.nodes import union_nodes, get_range_nodes, get_topic_nodes
from streamledger.operators.positions import with_start_offsets
from streamledger.plans.ranges import join_records, drop_empty_ranges
from streamledger.plans.sequences import explode_partitions
from streamledger.schemas import (
    GROUP_PARTITION_KEY,
    GROUP_TOPIC_KEY,
    LOG,
    PARTITION_KEY,
    RANGE_COLUMNS,
)
from streamledger.sources.files import HadoopFileSystem
from streamledger.sources.ledger import Table
from streamledger.sources.logs import Source
from streamledger.sources.offset_store import NODES, OffsetStore

_RUN_PARTITION = "run_no int, consumer_group string, topic string, partition_no int"

FETCHED_RANGES = Table(
    "fetched_ranges", f"{_RUN_PARTITION}, from_offset bigint, until_offset bigint"
)
FINDINGS = Table("findings", f"{_RUN_PARTITION}, finding string")
ARCHIVE = Table("archive", f"run_no int, consumer_group string, {LOG}")


class ScheduledIngest:
    """Archive each consumer group's records, byte for byte, in the ``output`` directory."""

    def __init__(self, store: OffsetStore, output: str) -> None:
        self._ledger = store.ledger
        output_uri = HadoopFileSystem(self._ledger.spark, output).qualified(output)
        self._fetched, self._findings, self._archive = (
            table.at(output_uri) for table in (FETCHED_RANGES, FINDINGS, ARCHIVE)
        )

    def run(
        self,
        source: Source,
        topics_df: DataFrame,
        subscriptions_df: DataFrame,
        *,
        run_no: int | None = None,
        started_at: datetime | None = None,
    ) -> None:
        """Archive from the stored offsets to the log end as of ``started_at`` (default: now).

        ``topics_df`` defines which partitions actually exist. Records and new offsets are committed
        atomically, so an interrupted run is safe to retry. ``run_no`` defaults to the next run
        number; passing one that has already been committed is a no-op.
        """
        spark = self._ledger.spark
        with self._ledger.commit() as commit:
            last_run_no = commit.before.high_mark(self._fetched) or 0
            run_no = last_run_no + 1 if run_no is None else run_no
            if run_no <= last_run_no:
                return
            nodes_df = commit.before.read(NODES)
            subscribed_df = subscriptions_df.select(
                lit(run_no).alias("run_no"), *GROUP_TOPIC_KEY
            ).join(topics_df.select("topic", "partition_count"), "topic", "left")
            partitions_df = explode_partitions(subscribed_df, col("partition_count"))
            ranges_df = (
                with_start_offsets(partitions_df, nodes_df)
                .join(source.ends(spark, started_at), PARTITION_KEY, "left")
                .withColumn("until_offset", greatest("start_offset", "log_end"))
                .withColumnRenamed("start_offset", "from_offset")
            )
            commit.append(self._fetched, ranges_df, high_mark=run_no)
            commit.append(
                self._findings, _findings(subscribed_df, partitions_df, nodes_df)
            )

            new_ranges_df = drop_empty_ranges(commit.written(self._fetched))
            records_df = join_records(
                source.read_ranges(spark, new_ranges_df), new_ranges_df
            )
            commit.append(self._archive, records_df.drop(*RANGE_COLUMNS).distinct())
            unregistered_df = subscribed_df.join(
                get_topic_nodes(nodes_df), GROUP_TOPIC_KEY, "left_anti"
            )
            commit.append(
                NODES,
                union_nodes(
                    unregistered_df.filter(col("partition_count") > 0), new_ranges_df
                ),
            )

    def archive(self) -> DataFrame:
        return self._ledger.read(self._archive)

    def findings(self) -> DataFrame:
        """Return each run's issues: ``unknown_topic``, ``missing_range`` or ``surplus_range``."""
        return self._ledger.read(self._findings)

    def summary(self) -> DataFrame:
        """Return the offset range and archived record and byte counts per run and partition."""
        join_keys = ["run_no", *GROUP_PARTITION_KEY]
        snapshot = self._ledger.snapshot()
        archive_stats_df = (
            snapshot.read(self._archive)
            .groupBy(*join_keys)
            .agg(
                count("*").alias("record_count"),
                F.sum(octet_length("record_value")).alias("value_bytes"),
            )
        )
        return (
            snapshot.read(self._fetched)
            .join(archive_stats_df, join_keys, "left")
            .fillna(0)
        )


def _findings(
    subscribed_df: DataFrame, partitions_df: DataFrame, nodes_df: DataFrame
) -> DataFrame:
    unknown_topics_df = subscribed_df.filter(col("partition_count").isNull())
    missing_ranges_df = partitions_df.join(nodes_df, GROUP_PARTITION_KEY, "left_anti")
    surplus_ranges_df = subscribed_df.join(
        get_range_nodes(nodes_df), GROUP_TOPIC_KEY
    ).filter(col("partition_no") >= coalesce("partition_count", lit(0)))
    return (
        surplus_ranges_df.withColumn("finding", lit("surplus_range"))
        .unionByName(
            missing_ranges_df.withColumn("finding", lit("missing_range")), True
        )
        .unionByName(
            unknown_topics_df.withColumn("finding", lit("unknown_topic")), True
        )
    )
