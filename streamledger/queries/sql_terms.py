"""DuckDB expressions and CTEs shared by the SQL queries.

All times are converted to naive UTC timestamps, so results do not depend on DuckDB's time zone.
"""

from datetime import UTC, datetime

# Hex patterns for UTF-8: a continuation byte, and the valid first two bytes of longer sequences.
_UTF8_CONTINUATION = "[89AB]."
_UTF8_THREE_BYTE_PREFIX = f"E0[AB].|E[1-9ABCEF]{_UTF8_CONTINUATION}|ED[89]."
_UTF8_FOUR_BYTE_PREFIX = f"F0[9AB].|F[1-3]{_UTF8_CONTINUATION}|F48."
_UTF8_CHARACTER = f"[0-7].|(?:C[2-9A-F]|D.|{_UTF8_THREE_BYTE_PREFIX}|(?:{_UTF8_FOUR_BYTE_PREFIX}){_UTF8_CONTINUATION}){_UTF8_CONTINUATION}"
_UTF8_MALFORMED = f"(?:{_UTF8_FOUR_BYTE_PREFIX})(?:{_UTF8_CONTINUATION})?|{_UTF8_THREE_BYTE_PREFIX}|.."


def to_utc(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def timestamp(dt: datetime) -> str:
    return f"TIMESTAMP '{dt.astimezone(UTC):%Y-%m-%d %H:%M:%S}'"


def decode_utf8(binary_expr: str) -> str:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return f"""coalesce(try(decode({binary_expr})), decode(unhex(array_to_string(list_transform(
        regexp_extract_all(hex({binary_expr}), '{_UTF8_CHARACTER}|{_UTF8_MALFORMED}'),
        lambda piece: if(regexp_full_match(piece, '{_UTF8_CHARACTER}'), piece, 'EFBFBD')), ''))))"""


def json_object(text: str) -> str:
    """Keep text that is a single JSON object, rejecting NaN and trailing commas DuckDB allows."""
    without_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
        AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf') THEN {text} END"""


def json_integer(document: str, field: str, sql_type: str) -> str:
    return f"""CASE WHEN json_type({document}, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast({document} ->> '$.{field}' AS {sql_type}) END"""


def event_time(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?"
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS TIMESTAMP), NULL)"


def minute_key(timestamp_expr: str) -> str:
    return f"strftime({timestamp_expr}, '%Y-%m-%d %H:%M')"


def millis_between(start: str, end: str) -> str:
    micros = f"(epoch_us({end}) - epoch_us({start}))"
    return f"({micros} - ({micros} % 1000 + 1000) % 1000) // 1000"


def count_status(actual_count: str) -> str:
    return f"""CASE WHEN {actual_count} = expected_count THEN 'ok'
        WHEN {actual_count} < expected_count THEN 'lost' ELSE 'duplicated' END"""


def interior_minutes(relation: str) -> str:
    """Generate the minutes strictly between each topic's first and last ``minute_start``."""
    return f"""(
        SELECT topic, unnest(range(
            min(minute_start) + INTERVAL 1 MINUTE, max(minute_start), INTERVAL 1 MINUTE
        )) AS minute_start
        FROM {relation} GROUP BY topic
    )"""


SLOT_START = "time_bucket(INTERVAL 10 SECOND, arrived_at)"

WINDOW_ENDS = f"{SLOT_START} + to_seconds(unnest([10, 20, 30, 40, 50, 60]))"

RECORDS = f"""records AS (
    SELECT DISTINCT * REPLACE ({to_utc("arrived_at")} AS arrived_at) FROM log_records
)"""

MESSAGES = f"""{RECORDS},
texts AS MATERIALIZED (SELECT *, {decode_utf8("record_value")} AS value_text FROM records),
payloads AS MATERIALIZED (SELECT *, {json_object("value_text")} AS document FROM texts),
parsed AS (
    SELECT *, document ->> '$.id' AS message_id, document ->> '$.msg' AS msg,
        document ->> '$.timestamp' AS message_timestamp,
        {event_time("message_timestamp")} AS event_time, {minute_key("event_time")} AS minute_key
    FROM payloads
),
messages AS (SELECT * FROM parsed WHERE document IS NOT NULL),
timed AS (SELECT * FROM parsed WHERE event_time IS NOT NULL)"""

STORE = f"""documents AS MATERIALIZED (
    SELECT string_split(node_path, '/') AS steps, {json_object("node_data")} AS document
    FROM store_nodes
    WHERE regexp_full_match(node_path, '/offsets/[^/]+/[^/]+(/(0|[1-9][0-9]*))?')
),
topic_nodes AS (
    SELECT steps[3] AS consumer_group, steps[4] AS topic,
        {json_integer("document", "partitionNum", "INT")} AS partition_count
    FROM documents
    WHERE len(steps) = 4 AND (document ->> '$.topic') = topic AND partition_count >= 1
),
range_nodes AS (
    SELECT steps[3] AS consumer_group, steps[4] AS topic,
        {json_integer("document", "partition", "INT")} AS partition_no,
        {json_integer("document", "fromOffset", "BIGINT")} AS from_offset,
        {json_integer("document", "untilOffset", "BIGINT")} AS until_offset
    FROM documents
    WHERE len(steps) = 5 AND (document ->> '$.topic') = topic AND partition_no::TEXT = steps[5]
        AND from_offset BETWEEN 0 AND until_offset
)"""


def backlog(relation: str) -> str:
    """Select the rows at or after ``start_offset`` for each subscribed consumer group."""
    return f"""(
        SELECT consumer_group, {relation}.*, coalesce(until_offset, 0) AS start_offset
        FROM {relation} JOIN subscriptions USING (topic)
        LEFT JOIN range_nodes USING (consumer_group, topic, partition_no)
        WHERE log_offset >= start_offset
    )"""


def after_latest_offsets(relation: str, group: str, as_of: datetime) -> str:
    """Select rows in the group's topics past each partition's last offset before ``as_of``."""
    return f"""(
        SELECT * FROM {relation} AS later
        WHERE topic IN (SELECT topic FROM subscriptions WHERE consumer_group = '{group}')
            AND log_offset > (
                SELECT coalesce(max(log_offset), -1) FROM records
                WHERE topic = later.topic AND partition_no = later.partition_no
                    AND arrived_at < {timestamp(as_of)}
            )
    )"""


NODE_PATH = "concat_ws('/', '/offsets', consumer_group, topic, partition_no)"

REQUESTS = """requests AS (
    SELECT DISTINCT *, coalesce(
        regexp_full_match(consumer_group, '[^/]+') AND regexp_full_match(topic, '[^/]+') AND CASE
            WHEN request_kind IN ('get_topic', 'delete_topic') THEN true
            WHEN request_kind = 'register' THEN partition_count >= 1
            WHEN request_kind IN ('get_range', 'delete_range') THEN partition_no >= 0
            WHEN request_kind IN ('add', 'update')
                THEN partition_no >= 0 AND from_offset BETWEEN 0 AND until_offset
        END, false) AS well_formed
    FROM store_requests
)"""

COMMITS = f"""commits AS (
    SELECT DISTINCT * REPLACE ({to_utc("committed_at")} AS committed_at) FROM offset_commits
)"""

PUBLISHED = f"""output_texts AS MATERIALIZED (
    SELECT *, {decode_utf8("record_value")} AS value_text FROM (SELECT DISTINCT * FROM output_records)
),
output_documents AS MATERIALIZED (
    SELECT *, {json_object("value_text")} AS document FROM output_texts
),
published AS (
    SELECT topic, partition_no, log_offset, {to_utc("arrived_at")} AS arrived_at,
        document ->> '$.timestamp' AS minute_key,
        {event_time("minute_key || ':00'")} AS minute_start,
        {json_integer("document", "count", "INT")} AS published_count
    FROM output_documents
    WHERE minute_start IS NOT NULL AND published_count >= 0
)"""

RESULTS = r"""located AS MATERIALIZED (
    SELECT *, string_split(file_path, '/') AS steps, steps[3] AS job_name,
        try_cast(steps[4][8:] AS BIGINT) AS batch_ms
    FROM result_lines
    WHERE regexp_matches(file_path, '^/results/[^/]+/counts-[0-9]{9}0000/')
),
finished AS (SELECT DISTINCT job_name, batch_ms FROM located WHERE steps[5:] = ['_SUCCESS']),
results AS (
    SELECT *, regexp_extract(line_text, '(?s)^\((.*),[0-9]+\)$', 1) AS key_text,
        try_cast(regexp_extract(line_text, '([0-9]+)\)$', 1) AS BIGINT) AS message_count
    FROM located SEMI JOIN finished USING (job_name, batch_ms)
    WHERE len(steps) = 5 AND regexp_matches(steps[5], '^[^_.]')
        AND regexp_full_match(line_text, '(?s)\(.*,[0-9]{1,10}\)')
)"""
