"""Queries that import, export, read and update the offset store."""

from pyspark.sql import DataFrame, SparkSession

from streamledger.jobs.history import export_documents
from streamledger.operators import requests
from streamledger.operators.nodes import dump_nodes, with_node_path
from streamledger.operators.request_queue import apply_requests
from streamledger.queries import sql_terms as sql
from streamledger.queries.inputs import Workspace, load_dumped_nodes
from streamledger.sources.offset_store import Operation
from streamledger.sources.tables import read_table
from streamledger.streaming.store_requests import StoreRequestJob


def _nodes_sql(topics: str, ranges: str) -> str:
    return f"""
    SELECT {sql.NODE_PATH} AS node_path, consumer_group, topic, partition_no, partition_count,
        from_offset, until_offset
    FROM (FROM {topics} UNION ALL BY NAME FROM {ranges})
    """


def _states_sql(condition: str) -> str:
    """Build a recursive CTE that applies requests in order, giving the topic state after each."""
    return f"""
    WITH RECURSIVE {sql.STORE}, {sql.REQUESTS},
    queue AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY consumer_group, topic ORDER BY request_id) AS step
        FROM requests WHERE well_formed AND {condition}
    ),
    names AS (
        SELECT consumer_group, topic FROM queue UNION SELECT consumer_group, topic FROM topic_nodes
        UNION SELECT consumer_group, topic FROM range_nodes
    ),
    stored AS (
        SELECT consumer_group, topic, list([partition_no, from_offset, until_offset]) AS ranges
        FROM range_nodes GROUP BY ALL
    ),
    states AS (
        SELECT consumer_group, topic, 1::BIGINT AS step, partition_count AS declared,
            coalesce(ranges, []) AS ranges
        FROM names LEFT JOIN topic_nodes USING (consumer_group, topic)
        LEFT JOIN stored USING (consumer_group, topic)
        UNION ALL
        SELECT consumer_group, topic, step + 1,
            CASE request_kind WHEN 'register' THEN partition_count WHEN 'delete_topic' THEN NULL
                ELSE declared END,
            CASE WHEN request_kind = 'register' THEN ranges
                    || [[p, 0, 0] FOR p IN range(partition_count) IF NOT list_contains(held, p)]
                WHEN request_kind = 'add' AND declared IS NOT NULL AND NOT present
                    OR request_kind = 'update' AND present
                    THEN others || [[partition_no, from_offset, until_offset]]
                WHEN request_kind = 'delete_range' THEN others
                WHEN request_kind = 'delete_topic' AND declared IS NOT NULL THEN []
                ELSE ranges END
        FROM (
            SELECT *, [r[1] FOR r IN ranges] AS held, list_contains(held, partition_no) AS present,
                [r FOR r IN ranges IF r[1] <> partition_no] AS others
            FROM states JOIN queue USING (consumer_group, topic, step)
        )
    )"""


def _final_store_sql(condition: str) -> str:
    return f"""
    {_states_sql(condition)},
    final AS (FROM states QUALIFY step = max(step) OVER (PARTITION BY consumer_group, topic)),
    final_topics AS (
        SELECT consumer_group, topic, declared AS partition_count FROM final
        WHERE declared IS NOT NULL
    ),
    final_ranges AS (
        SELECT consumer_group, topic, r[1]::INT AS partition_no, r[2] AS from_offset,
            r[3] AS until_offset
        FROM (SELECT *, unnest(ranges) AS r FROM final)
    )
    {_nodes_sql("final_topics", "final_ranges")}
    """


def _apply_store_operation(workspace: Workspace, operation: Operation) -> DataFrame:
    store = workspace.seeded_store().apply(workspace.table("store_requests"), operation)
    return with_node_path(store.nodes())


def import_offset_store(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the dump's JSON documents into a typed store, and quarantine the invalid ones."""
    workspace = Workspace(spark, data_dir, output)
    return with_node_path(
        workspace.store().load_dump(workspace.table("store_nodes")).nodes()
    )


IMPORT_OFFSET_STORE_SQL = f"WITH {sql.STORE} {_nodes_sql('topic_nodes', 'range_nodes')}"


def export_offset_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid nodes as paths and normalized JSON documents for import into another store."""
    return dump_nodes(load_dumped_nodes(spark, data_dir))


_RANGE_JSON = """json_object('partition', partition_no, 'topic', topic,
    'untilOffset', until_offset, 'fromOffset', from_offset)::TEXT"""

EXPORT_OFFSET_STORE_SQL = f"""
SELECT node_path,
    if(partition_no IS NULL, json_object('topic', topic, 'partitionNum', partition_count)::TEXT,
        {_RANGE_JSON}) AS node_data
FROM ({IMPORT_OFFSET_STORE_SQL})
"""


def export_offset_documents(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export every commit in the store's JSON format, verifying that the documents round-trip."""
    workspace = Workspace(spark, data_dir, output)
    return export_documents(workspace.table("offset_commits"), workspace.results)


EXPORT_OFFSET_DOCUMENTS_SQL = f"""
WITH {sql.COMMITS}
SELECT commit_seq, {sql.NODE_PATH} AS node_path,
    json_object('partition', partition_no, 'topic', topic)::TEXT AS partition_json,
    {_RANGE_JSON} AS range_json
FROM commits
"""


def register_topics(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store the requested partition counts and initialize new partitions with empty ranges."""
    return _apply_store_operation(
        Workspace(spark, data_dir, output), requests.register_topics
    )


REGISTER_TOPICS_SQL = _final_store_sql("request_kind = 'register'")


def add_ranges(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Insert the requested offset ranges, rejecting existing ranges and unregistered topics."""
    return _apply_store_operation(
        Workspace(spark, data_dir, output), requests.add_ranges
    )


ADD_RANGES_SQL = _final_store_sql("request_kind = 'add'")


def update_ranges(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update stored offset ranges with last-write-wins semantics."""
    return _apply_store_operation(
        Workspace(spark, data_dir, output), requests.update_ranges
    )


UPDATE_RANGES_SQL = _final_store_sql("request_kind = 'update'")


def delete_ranges(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Delete the stored offset ranges of the requested partitions."""
    return _apply_store_operation(
        Workspace(spark, data_dir, output), requests.delete_ranges
    )


DELETE_RANGES_SQL = _final_store_sql("request_kind = 'delete_range'")


def delete_topics(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Delete the requested topics and all their stored offset ranges."""
    return _apply_store_operation(
        Workspace(spark, data_dir, output), requests.delete_topics
    )


DELETE_TOPICS_SQL = _final_store_sql("request_kind = 'delete_topic'")


def apply_store_requests(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply queued requests of all types in order and return the final store state."""
    return _apply_store_operation(Workspace(spark, data_dir, output), apply_requests)


APPLY_STORE_REQUESTS_SQL = _final_store_sql("true")


def serve_store_requests(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Serve a stream of read and write requests in order, so each sees all earlier writes."""
    workspace = Workspace(spark, data_dir, output)
    job = StoreRequestJob(workspace.seeded_store())
    workspace.drain(job, "store_requests", order="request_id")
    return job.answers()


SERVE_STORE_REQUESTS_SQL = f"""
{_states_sql("true")},
answers AS (
    SELECT request_id, [r FOR r IN ranges IF r[1] = partition_no][1] AS found,
        CASE WHEN request_kind = 'register' THEN true
            WHEN request_kind = 'add' THEN declared IS NOT NULL AND found IS NULL
            WHEN request_kind IN ('get_topic', 'delete_topic') THEN declared IS NOT NULL
            ELSE found IS NOT NULL END AS accepted,
        if(request_kind = 'get_topic', declared, NULL) AS read_count,
        if(request_kind = 'get_range', found, NULL) AS read_range
    FROM queue JOIN states USING (consumer_group, topic, step)
)
SELECT request_id, if(well_formed, if(accepted, 'ok', 'refused'), 'malformed') AS outcome,
    read_count AS partition_count, read_range[2] AS from_offset, read_range[3] AS until_offset
FROM requests LEFT JOIN answers USING (request_id)
"""


def lookup_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the registration status and partition count of each requested group and topic."""
    store_requests = read_table(spark, data_dir, "store_requests")
    return requests.lookup_topics(load_dumped_nodes(spark, data_dir), store_requests)


LOOKUP_TOPICS_SQL = f"""
WITH {sql.STORE}, {sql.REQUESTS}
SELECT request_id, consumer_group, topic,
    if(well_formed, topic_nodes.partition_count IS NOT NULL, NULL) AS registered,
    topic_nodes.partition_count
FROM requests LEFT JOIN topic_nodes USING (consumer_group, topic)
WHERE request_kind = 'get_topic'
"""


def current_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored offset range of each requested partition."""
    store_requests = read_table(spark, data_dir, "store_requests")
    return requests.lookup_ranges(load_dumped_nodes(spark, data_dir), store_requests)


CURRENT_RANGES_SQL = f"""
WITH {sql.STORE}, {sql.REQUESTS}
SELECT request_id, consumer_group, topic, partition_no,
    if(well_formed, if(stored.until_offset IS NULL, 'absent', 'found'), 'malformed') AS status,
    stored.from_offset, stored.until_offset,
    stored.until_offset - stored.from_offset AS range_length
FROM requests LEFT JOIN range_nodes AS stored USING (consumer_group, topic, partition_no)
WHERE request_kind = 'get_range'
"""
