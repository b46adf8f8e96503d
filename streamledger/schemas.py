"""Schemas and key columns for the tables the library reads.

Timestamps are in UTC. Offset ranges are half-open: ``from_offset <= offset < until_offset``.
"""

PARTITION_KEY = ["topic", "partition_no"]
RECORD_ID_COLUMNS = [*PARTITION_KEY, "log_offset"]
GROUP_TOPIC_KEY = ["consumer_group", "topic"]
GROUP_PARTITION_KEY = ["consumer_group", *PARTITION_KEY]
RANGE_COLUMNS = ["from_offset", "until_offset"]

# Rows with the same topic, partition and offset are exact duplicates of one record.
LOG = """
    topic string, partition_no int, log_offset bigint, arrived_at timestamp,
    record_key binary, record_value binary
"""

QUARANTINE = f"{LOG}, reason string"

TOPICS = "topic string, partition_count int, sends_per_second int"

SUBSCRIPTIONS = "consumer_group string, topic string, partition_count int"

STORE_DUMP = (
    "node_path string, node_data string, data_version int, modified_at timestamp"
)

# A topic node has only a partition_count; a range node has a partition_no and offsets.
NODES = """
    consumer_group string, topic string, partition_no int, partition_count int,
    from_offset bigint, until_offset bigint
"""

STORE_REQUESTS = """
    request_id bigint, request_kind string, consumer_group string, topic string,
    partition_no int, from_offset bigint, until_offset bigint, partition_count int
"""

APP_BATCHES = """
    batch_id bigint, run_id bigint, consumer_group string,
    batch_time timestamp, started_at timestamp, output_done_at timestamp
"""

OFFSET_COMMITS = """
    commit_seq bigint, batch_id bigint, run_id bigint, consumer_group string, topic string,
    partition_no int, from_offset bigint, until_offset bigint, committed_at timestamp
"""

REPLAY_REQUESTS = """
    replay_id bigint, topic string, partition_no int, from_offset bigint, until_offset bigint
"""

RESULT_LINES = "file_path string, line_no int, line_text string"

EVENTS = "event_id bigint, ts timestamp_ntz, event_type string, props string"
