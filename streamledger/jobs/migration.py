"""Migrate all topics and consumer group offsets to a new log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from streamledger.operators.nodes import (
    union_nodes,
    parse_dump,
    get_range_nodes,
    get_topic_nodes,
)
from streamledger.operators.positions import get_log_end_offsets
from streamledger.operators.renumbering import (
    build_offset_map,
    renumber_records,
    translate_ranges,
)
from streamledger.plans.log_joins import join_log
from streamledger.schemas import (
    RECORD_ID_COLUMNS,
    GROUP_PARTITION_KEY,
    PARTITION_KEY,
    RANGE_COLUMNS,
)
from streamledger.sources.ledger import Ledger, Table
from streamledger.sources.offset_store import INVALID_NODES, NODES, OffsetStore
from streamledger.sources.output_log import LOG_ENDS, OUTPUT_LOG

OFFSET_MAP = Table(
    "offset_map",
    "topic string, partition_no int, word bigint, mask bigint, new_first bigint",
)
TRANSLATIONS = Table(
    "translations",
    """consumer_group string, topic string, partition_no int, old_offset bigint,
    from_offset bigint, until_offset bigint""",
)


def migrate(
    records_df: DataFrame, dump_df: DataFrame, log: Ledger, store: OffsetStore
) -> DataFrame:
    """Copy records to the new ``log``, then translate the old offset store dump into ``store``.

    Both steps are atomic and idempotent, so an interrupted run is safe to retry.
    Invalid nodes are reported in the new store. Returns each group's backlog in the new log.
    """
    with log.commit() as commit:
        if commit.before.last_write(OFFSET_MAP) is None:
            _require_empty(log, OUTPUT_LOG)
            commit.replace(OFFSET_MAP, build_offset_map(records_df))
            renumbered_df = renumber_records(records_df, commit.written(OFFSET_MAP))
            commit.replace(
                OUTPUT_LOG,
                renumbered_df.sortWithinPartitions(*RECORD_ID_COLUMNS),
                commit.number,
            )
            commit.replace(LOG_ENDS, get_log_end_offsets(commit.written(OUTPUT_LOG)))

    with store.ledger.commit() as commit:
        if commit.before.last_write(TRANSLATIONS) is None:
            _require_empty(store.ledger, NODES)
            parsed_df = parse_dump(dump_df)
            is_valid = col("reason").isNull()
            nodes_df = parsed_df.filter(is_valid)
            commit.replace(INVALID_NODES, parsed_df.filter(~is_valid))
            commit.replace(
                TRANSLATIONS,
                translate_ranges(get_range_nodes(nodes_df), log.read(OFFSET_MAP)),
            )
            commit.replace(
                NODES,
                union_nodes(get_topic_nodes(nodes_df), commit.written(TRANSLATIONS)),
            )
    return _compute_backlogs(log, store)


def _require_empty(ledger: Ledger, table: Table) -> None:
    if ledger.snapshot().last_write(table) is not None:
        raise ValueError(
            f"a migration needs a new {table.name}, but {ledger.path} has one"
        )


def _compute_backlogs(log: Ledger, store: OffsetStore) -> DataFrame:
    ranges_df = get_range_nodes(store.nodes()).withColumn(
        "log_offset", col("until_offset")
    )
    arrivals_df = log.read(OUTPUT_LOG).select(
        *RECORD_ID_COLUMNS, col("arrived_at").alias("next_arrived_at")
    )
    next_records_df = join_log(
        arrivals_df,
        ranges_df.select(*RECORD_ID_COLUMNS).distinct(),
        RECORD_ID_COLUMNS,
        "left_semi",
    )
    consumer_lag = coalesce(col("log_end") - col("until_offset"), lit(0))
    return (
        ranges_df.join(
            store.ledger.read(TRANSLATIONS).drop(*RANGE_COLUMNS), GROUP_PARTITION_KEY
        )
        .join(log.read(LOG_ENDS), PARTITION_KEY, "left")
        .join(next_records_df, RECORD_ID_COLUMNS, "left")
        .select(
            *GROUP_PARTITION_KEY,
            "old_offset",
            *RANGE_COLUMNS,
            consumer_lag.alias("waiting_records"),
            "next_arrived_at",
        )
    )
