"""Jobs that export and compact the commit history and rebuild lost batches."""

from pyspark.sql import DataFrame

from streamledger.functions.formats import (
    PARTITION_FIELDS,
    RANGE_FIELDS,
    commit_document,
)
from streamledger.operators.commit_audits import get_committed_ranges, compact_history
from streamledger.operators.deliveries import rebuild_unwritten_batches
from streamledger.schemas import PARTITION_KEY, RANGE_COLUMNS
from streamledger.sources.ledger import Ledger, Table, newest_per

# Three views of the same text files: raw lines, JSON documents and parsed document fields.
DOCUMENT_LINES = Table("documents", "line string", file_format="text")
DOCUMENTS = Table(
    "documents",
    "commit_seq bigint, node_path string, partition_json string, range_json string",
    file_format="json",
)
DOCUMENT_FIELDS = Table(
    "documents",
    f"""commit_seq bigint, partition_json struct<{PARTITION_FIELDS}>,
    range_json struct<{RANGE_FIELDS}>""",
    file_format="json",
)

COMPACTED_HISTORY = Table(
    "compacted_history",
    """consumer_group string, topic string, partition_no int, from_offset bigint,
    until_offset bigint, commit_count bigint, first_commit_seq bigint, last_commit_seq bigint""",
)
REBUILT_COUNTS = Table(
    "rebuilt_counts",
    """batch_id bigint, consumer_group string, batch_time timestamp, message_timestamp string,
    message_count bigint""",
    newest_per("batch_id"),
)


class ExportError(RuntimeError):
    """Raised when an exported document fails round-trip validation."""


def export_documents(commits_df: DataFrame, output: str) -> DataFrame:
    """Export commits as JSON Lines, publishing them only if round-trip validation passes.

    Each line contains a commit's sequence number, node path, and partition and range documents.
    """
    ledger = Ledger(commits_df.sparkSession, output)
    with ledger.commit() as commit:
        lines_df = get_committed_ranges(commits_df).select(
            commit_document().alias("line")
        )
        commit.replace(DOCUMENT_LINES, lines_df)
        _validate_round_trip(commits_df, commit.written(DOCUMENT_FIELDS))
    return ledger.read(DOCUMENTS)


def write_compacted_history(commits_df: DataFrame, output: str) -> DataFrame:
    """Write the contiguous offset ranges consumed by each consumer group."""
    return Ledger(commits_df.sparkSession, output).replace(
        COMPACTED_HISTORY, compact_history(commits_df)
    )


def rebuild_batches(
    records_df: DataFrame, batches_df: DataFrame, commits_df: DataFrame, output: str
) -> DataFrame:
    """Recompute and write counts for batches whose output was never written.

    Each rebuilt batch overwrites any previous attempt. Other batches in ``output`` are preserved.
    """
    ledger = Ledger(records_df.sparkSession, output)
    rebuilt_df = rebuild_unwritten_batches(records_df, batches_df, commits_df)
    with ledger.commit() as commit:
        clustered_df = rebuilt_df.hint("rebalance", "batch_id").sortWithinPartitions(
            "batch_id"
        )
        commit.append(REBUILT_COUNTS, clustered_df)
    return ledger.read(REBUILT_COUNTS)


def _validate_round_trip(commits_df: DataFrame, documents_df: DataFrame) -> None:
    actual_df = documents_df.select("commit_seq", "partition_json.*", "range_json.*")
    expected_df = get_committed_ranges(commits_df).select(
        "commit_seq", *PARTITION_KEY, *PARTITION_KEY, *RANGE_COLUMNS
    )
    mismatch = expected_df.subtract(actual_df).first()
    if mismatch:
        raise ExportError(
            f"the documents of commit {mismatch.commit_seq} do not read back"
        )
