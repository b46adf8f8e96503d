"""Jobs that initialize or update consumer offsets in an offset store.

Each job commits its report atomically with its changes. Stop the store's consumers first.
"""

import json
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit

from streamledger import schemas
from streamledger.operators import positions
from streamledger.operators.nodes import union_nodes, build_empty_ranges, is_valid_range
from streamledger.schemas import GROUP_TOPIC_KEY
from streamledger.sources.ledger import Table
from streamledger.sources.offset_store import EXCLUSIVE_NODES, NODES, OffsetStore

_PARTITION = "consumer_group string, topic string, partition_no int"

START_POSITIONS = Table(
    "start_positions",
    f"{_PARTITION}, start_offset bigint, new_range boolean, new_topic boolean",
)
START_DOCUMENTS = Table(
    "start_documents",
    "consumer_group string, start_offsets map<string, map<string, bigint>>",
    file_format="json",
)
INVALID_SUBSCRIPTIONS = Table("invalid_subscriptions", schemas.SUBSCRIPTIONS)
SEEK_REPORT = Table(
    "seek_report",
    f"{_PARTITION}, old_offset bigint, new_offset bigint, moved_by bigint",
)
RESET_REPORT = Table(
    "reset_report",
    f"""{_PARTITION}, old_offset bigint, log_start bigint, log_end bigint, status string,
    new_offset bigint, skipped_records bigint""",
)
RESTORE_REPORT = Table(
    "restore_report",
    f"""{_PARTITION}, commit_seq bigint, from_offset bigint, until_offset bigint,
    committed_at timestamp, commit_count bigint""",
)
UNRESTORED_COMMITS = Table("unrestored_commits", f"{_PARTITION}, commit_seq bigint")


def initialize_offsets(store: OffsetStore, subscriptions_df: DataFrame) -> DataFrame:
    """Register missing nodes and write the starting offset of each subscribed partition.

    Existing ranges are never modified. Subscriptions with no partitions are reported as invalid.
    """
    with store.ledger.commit() as commit:
        nodes_df = commit.before.read(NODES)
        commit.replace(
            START_POSITIONS, positions.get_resume_positions(subscriptions_df, nodes_df)
        )
        commit.append(
            EXCLUSIVE_NODES,
            positions.find_unregistered_nodes(subscriptions_df, nodes_df),
        )
        commit.replace(
            INVALID_SUBSCRIPTIONS, subscriptions_df.filter(col("partition_count") < 1)
        )
        documents_df = positions.build_start_offset_documents(
            commit.written(START_POSITIONS)
        )
        commit.replace(START_DOCUMENTS, documents_df)
    return store.ledger.read(START_POSITIONS)


def get_starting_offsets(store: OffsetStore, group: str) -> str:
    """Merge a group's documents from ``initialize_offsets`` into Kafka ``startingOffsets`` JSON."""
    documents_df = store.ledger.read(START_DOCUMENTS).filter(
        col("consumer_group") == group
    )
    offsets: dict[str, dict[str, int]] = {}
    for topic, partition_offsets in documents_df.select(
        explode("start_offsets")
    ).toLocalIterator():
        offsets.setdefault(topic, {}).update(partition_offsets)
    return json.dumps(offsets, sort_keys=True)


def seek_to_time(
    store: OffsetStore, records_df: DataFrame, target_time: datetime
) -> DataFrame:
    """Set all offsets so consumers resume with records that arrived at or after ``target_time``."""
    with store.ledger.commit() as commit:
        nodes_df = commit.before.read(NODES)
        commit.replace(
            SEEK_REPORT, positions.seek_to_time(nodes_df, records_df, target_time)
        )
        commit.append(
            EXCLUSIVE_NODES,
            build_empty_ranges(commit.written(SEEK_REPORT), col("new_offset")),
        )
    return store.ledger.read(SEEK_REPORT)


def reset_out_of_range(store: OffsetStore, records_df: DataFrame) -> DataFrame:
    """Reset offsets outside the retained log to the log end offset, leaving others unchanged."""
    with store.ledger.commit() as commit:
        nodes_df = commit.before.read(NODES)
        commit.replace(RESET_REPORT, positions.reset_out_of_range(nodes_df, records_df))
        changed_df = commit.written(RESET_REPORT).filter(
            col("new_offset") != col("old_offset")
        )
        commit.append(
            EXCLUSIVE_NODES, build_empty_ranges(changed_df, col("new_offset"))
        )
    return store.ledger.read(RESET_REPORT)


def restore_offsets(
    store: OffsetStore, commits_df: DataFrame, restore_time: datetime
) -> DataFrame:
    """Overwrite the store with the offset ranges committed as of ``restore_time``.

    The commit history has no partition counts, so they are inferred from each topic's highest
    partition. An inverted range is reported as is but stored as an empty range at its end offset,
    which preserves the position in a valid node. Rows that are still invalid, such as those with a
    negative offset, are skipped and recorded in ``UNRESTORED_COMMITS``.
    """
    with store.ledger.commit() as commit:
        commit.replace(
            RESTORE_REPORT, positions.get_latest_commits(commits_df, restore_time)
        )
        ranges_df = commit.written(RESTORE_REPORT).withColumn(
            "from_offset", least("from_offset", "until_offset")
        )
        commit.replace(UNRESTORED_COMMITS, ranges_df.filter(~is_valid_range()))
        valid_df = ranges_df.filter(is_valid_range())
        partition_count = (least(F.max("partition_no"), lit(2**31 - 2)) + 1).alias(
            "partition_count"
        )
        commit.replace(
            NODES,
            union_nodes(
                valid_df.groupBy(*GROUP_TOPIC_KEY).agg(partition_count), valid_df
            ),
        )
    return store.ledger.read(RESTORE_REPORT)
