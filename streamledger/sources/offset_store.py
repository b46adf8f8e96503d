"""Ledger-backed store for each consumer group's topics and consumed offset ranges."""

from collections.abc import Callable
from dataclasses import replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from streamledger import schemas
from streamledger.operators.nodes import diff_nodes, parse_dump
from streamledger.operators.request_queue import apply_requests
from streamledger.operators.requests import StoreChange
from streamledger.plans.scratch import materialize
from streamledger.schemas import GROUP_PARTITION_KEY, GROUP_TOPIC_KEY, RANGE_COLUMNS
from streamledger.sources.ledger import AGE, Ledger, Table


def _get_latest_nodes(nodes: DataFrame) -> DataFrame:
    latest_values = [
        min_by(name, AGE).alias(name) for name in ("partition_count", *RANGE_COLUMNS)
    ]
    return nodes.groupBy(*GROUP_PARTITION_KEY).agg(*latest_values)


# Writers append only changed nodes. A node with null values is a tombstone.
NODES = Table(
    "nodes",
    schemas.NODES,
    _get_latest_nodes,
    visible="partition_count IS NOT NULL OR until_offset IS NOT NULL",
    shared=True,
)
# The same table for read-modify-write updates, which fail if it is modified concurrently.
EXCLUSIVE_NODES = replace(NODES, shared=False)
INVALID_NODES = Table(
    "invalid_nodes", "node_path string, node_data string, reason string"
)
OUTCOMES = Table(
    "outcomes",
    f"{schemas.STORE_REQUESTS}, reason string, read_count int, read_from bigint, read_until bigint",
)

Operation = Callable[[DataFrame, DataFrame], StoreChange]


class OffsetStore:
    """An offset store located at ``path``, empty until the first write.

    Every change is a single atomic commit. Consumers in different groups may commit
    concurrently; any other change fails on concurrent modification of the store.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.ledger = Ledger(spark, path)

    def nodes(self) -> DataFrame:
        return self.ledger.read(NODES)

    def invalid_nodes(self) -> DataFrame:
        """Return the documents quarantined by the last ``load_dump``, each with a ``reason``."""
        return self.ledger.read(INVALID_NODES)

    def outcomes(self) -> DataFrame:
        """Return all processed requests. Rejected requests have a non-null ``reason``."""
        return self.ledger.read(OUTCOMES)

    def rejected_requests(self) -> DataFrame:
        return self.outcomes().dropna(subset="reason")

    def load_dump(self, dump: DataFrame) -> Self:
        """Overwrite the store with the valid documents from a dump."""
        parsed = parse_dump(dump)
        is_valid = col("reason").isNull()
        with self.ledger.commit() as commit:
            commit.replace(NODES, parsed.filter(is_valid))
            commit.replace(INVALID_NODES, parsed.filter(~is_valid))
        return self

    def seed(self, dump: DataFrame) -> Self:
        """Load the dump only if the store is uninitialized, preserving any newer existing state."""
        return (
            self.load_dump(dump)
            if self.ledger.snapshot().last_write(NODES) is None
            else self
        )

    def apply(self, requests: DataFrame, operation: Operation = apply_requests) -> Self:
        """Apply unprocessed requests, by default as a single ordered queue.

        This is idempotent: outcomes are committed atomically with the changed nodes, and
        requests that already have an outcome are skipped.
        """
        min_id, max_id = requests.agg(F.min("request_id"), F.max("request_id")).first()
        if min_id is None:
            return self
        with self.ledger.commit() as commit:
            processed_ids = commit.before.read(OUTCOMES, since=min_id).select(
                "request_id"
            )
            processed_ids = processed_ids.filter(
                col("request_id").between(min_id, max_id)
            )
            pending_requests = requests.distinct().join(
                processed_ids, "request_id", "left_anti"
            )
            request_keys = requests.select(*GROUP_TOPIC_KEY).distinct()
            nodes = materialize(
                commit.before.read(NODES).join(
                    request_keys, GROUP_TOPIC_KEY, "left_semi"
                )
            )
            change = operation(nodes, pending_requests)
            commit.append(EXCLUSIVE_NODES, diff_nodes(nodes, change.nodes))
            commit.append(OUTCOMES, change.outcomes, high_mark=max_id)
        return self
