"""Generate a full set of small tables with far more edge cases than production data.

All data, including the corrupted payloads, is synthetic. Offsets, sequence numbers and timestamps
fall on both sides of every block boundary used by the query plans.
"""

import json
from datetime import datetime, timedelta
from itertools import accumulate
from pathlib import Path
from random import Random

from streamledger.queries.inputs import COUNTING_GROUP, MIDNIGHT
from streamledger.sources.tables import SCHEMAS
from tests.builders import Record, to_compact_json, format_timestamp, write_table

STEADY_TOPICS = ["feed", "Feed", "feed-2"]
OTHER_TOPICS = ['qu"oté\\ 😀', "unlisted"]
LOG_TOPICS = STEADY_TOPICS + OTHER_TOPICS
GROUPS = [COUNTING_GROUP, "Tally", "night shift"]

FIRST_OFFSETS = [
    0,
    2**14 - 9,
    2**16 - 70,
    2**20 - 99,
    2**26 - 50,
    2**38 - 40,
    2**44 - 30,
    2**62,
]
OFFSET_STEPS = [1] * 300 + [2, 2, 3, 63, 64, 65, 700, 2**17, 2**27, 2**33]
FIRST_ARRIVAL = MIDNIGHT - timedelta(minutes=17)

MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b'"text"',
    b"\x00\xff\xfe",
    b'[{"id":"1"}]',
    b'{id:"1"}',
    b"{'id':'1'}",
    b'{"id":"1",}',
    b'{"id":NaN}',
    b'{"id":"1","msg":"cut',
    b'{"id":"1","msg":"a","timestamp":"b"} and more',
    b'{"id":"1"}{"id":"2"}',
    b'{"id":"1","msg":"raw\ttab","timestamp":"x"}',
]
EDGE_CASE_MESSAGES = [
    b"{}",
    b' {"timestamp": "TIME", "msg": {"k": [1, null]}, "id": 7}\n',
    b'{"id":"7","msg":"caf\xe9 \xf0\x9f\x98 \xed\xa0\x80","timestamp":"TIME"}',
    b'{"id":"\\u0037","msg":"say \\"hi\\"\\n","timestamp":"TIME","extra":{"id":"8"}}',
    b'{"id":null,"msg":true,"timestamp":"TIME"}',
    b'{"msg":"","timestamp":"TIME"}',
    b'{"id":"","msg":null,"Timestamp":"TIME"}',
    b'{"id":"7","msg":"' + b"long " * 9000 + b'","timestamp":"TIME"}',
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "null",
    "a\nb",
    "a\\nb",
    "a\r,(b)",
    1709251200,
    "2024-02-30 00:00:00",
]
INVALID_TIMESTAMPS += [
    "2024-02-29 24:00:00",
    "2024-02-29 23:59:60",
    "2024-02-29 23:50:00\n",
]
OUTLIER_TIMESTAMPS = [
    "0001-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "1969-12-31 23:59:59.999",
]
OUTLIER_TIMESTAMPS += [
    "1970-01-01 00:00:00",
    "2024-03-10 02:30:00",
    "9999-12-31 23:59:59.999",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    log_records = _generate_log_records(rng)
    offsets: dict[tuple, list[int]] = {("absent", 0): [0, 5, 9]}
    for record in log_records:
        offsets.setdefault(record[:2], []).append(record.log_offset)
    batches, commits = _generate_commit_trace(rng, offsets)
    return {
        "log_records": _add_duplicates(rng, log_records),
        "output_records": _add_duplicates(rng, _generate_output_records(rng)),
        "topics": [
            ("feed", 5, 1),
            ("Feed", 2, 10),
            ("feed-2", 3, 0),
            (OTHER_TOPICS[0], 4, None),
            ("silent", 2, 1),
            ("none", 0, -1),
        ],
        "subscriptions": [
            (group, topic, rng.choice([-1, 0, 1, 3, 3, 6]))
            for group in GROUPS
            for topic in rng.sample([*LOG_TOPICS, "silent", "FEED"], 6)
        ],
        "store_nodes": _generate_store_dump(rng, offsets),
        "store_requests": _add_duplicates(rng, _generate_store_requests(rng)),
        "app_batches": batches,
        "offset_commits": _add_duplicates(rng, commits),
        "replay_requests": _generate_replay_requests(rng, offsets),
        "result_lines": _generate_result_lines(rng),
        "events": _add_duplicates(rng, _generate_events(rng)),
    }


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> None:
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", rows, SCHEMAS[name])


def _add_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * 30
    rng.shuffle(rows)
    return rows


def _generate_increasing_offsets(rng: Random, start: int, count: int) -> list[int]:
    steps = [1] * 30 + [2, 5000, 2**14, 2**37]
    return list(accumulate(rng.choices(steps, k=count - 1), initial=start))


def _pick_nearby_offset(rng: Random, offsets: list[int]) -> int:
    base_offset = rng.choice(
        [0, min(offsets), max(offsets), *rng.choices(offsets, k=9)]
    )
    return max(base_offset + rng.choice([0, 0, 1, 1, -1, 2, 70]), 0)


def _generate_log_records(rng: Random) -> list[Record]:
    records = []
    for topic in LOG_TOPICS:
        for partition_no, size in enumerate(rng.sample([1, 90, 450], 3)):
            steps = rng.choices(OFFSET_STEPS, k=size - 1)
            for index, offset in enumerate(
                accumulate(steps, initial=rng.choice(FIRST_OFFSETS))
            ):
                # Generate two bursts, around the queries' seek and start timestamps.
                seconds = 400 * index // size + (700 if 2 * index > size else 0)
                arrived_at = FIRST_ARRIVAL + timedelta(
                    seconds=seconds - rng.choice([0] * 20 + [25]),
                    microseconds=rng.choice([0, 0, -1, 1, 499_999]),
                )
                key = rng.choice([None, b"", b"\xffhot", b"hot", *[b"%d" % index] * 9])
                value = _generate_payload(rng, topic, arrived_at)
                records.append(
                    Record(topic, partition_no, offset, arrived_at, key, value)
                )
    return records


def _generate_payload(rng: Random, topic: str, arrived_at: datetime) -> bytes | None:
    delay = timedelta(seconds=rng.choice([0] * 9 + [1, 30, 61, 125, 400, 4000, -200]))
    timestamp = format_timestamp(arrived_at - delay) + rng.choice(
        ["", "", ".000", ".250"]
    )
    variant = rng.randrange(20)
    if variant == 0:
        return rng.choice(MALFORMED_PAYLOADS)
    if variant == 1:
        return rng.choice(EDGE_CASE_MESSAGES).replace(b"TIME", timestamp.encode())
    if variant == 2:
        timestamp = rng.choice(INVALID_TIMESTAMPS)
    if variant == 3 and topic in OTHER_TOPICS:
        timestamp = rng.choice(OUTLIER_TIMESTAMPS)
    message_id = str(rng.choice([7, 7, rng.randrange(300)]))
    return to_compact_json(
        id=message_id, msg=rng.choice(["é", "b"]), timestamp=timestamp
    ).encode()


def _generate_output_records(rng: Random) -> list[Record]:
    records = []
    for offset in range(150):
        minute = f"2024-03-10 02:{rng.randrange(25):02d}"
        value = to_compact_json(
            timestamp=rng.choice(
                [minute] * 12 + [f"{minute}:00", "2024-02-30 00:00", None]
            ),
            count=rng.choice(
                [60] * 9 + [0, 30, 600, 2**31 - 1, 2**31, -1, 60.0, "60", None]
            ),
        )
        records.append(
            Record(
                rng.choice(["feed", "Feed", "feed-2", "none", "unlisted"]),
                rng.randrange(3),
                offset,
                MIDNIGHT + timedelta(seconds=rng.randrange(3)),
                None,
                rng.choice([value.encode()] * 15 + [rng.choice(MALFORMED_PAYLOADS)]),
            )
        )
    return records


def _generate_store_dump(rng: Random, offsets: dict[tuple, list[int]]) -> list[tuple]:
    documents = {"/offsets": {}, "/offsets//feed": {"topic": "feed", "partitionNum": 1}}
    for group in GROUPS:
        for (topic, partition_no), partition_offsets in offsets.items():
            path = f"/offsets/{group}/{topic}"
            until = _pick_nearby_offset(rng, partition_offsets)
            start = rng.choice(
                [0, until, max(until - 3, 0), min(until, 90), min(until, 2**18)]
            )
            node_fields = {
                "partition": partition_no,
                "topic": topic,
                "untilOffset": until,
            }
            node_name = rng.choice(
                [f"{partition_no}"] * 15 + [f"0{partition_no}", "lock", "9" * 12]
            )
            documents[f"{path}/{node_name}"] = {**node_fields, "fromOffset": start}
            if rng.randrange(3) == 0:
                documents[path] = {
                    "topic": topic,
                    "partitionNum": rng.choice([1, 3, 5]),
                }
    return [
        (path, _maybe_corrupt_json(rng, fields), 0, MIDNIGHT)
        for path, fields in documents.items()
    ]


def _maybe_corrupt_json(rng: Random, fields: dict) -> str | None:
    text = json.dumps(fields, indent=rng.choice([None, 1]))
    if rng.randrange(4):
        return text
    field_name = rng.choice(
        ["topic", "partition", "partitionNum", "fromOffset", "untilOffset"]
    )
    corrupted = json.dumps(
        {**fields, field_name: rng.choice([None, -1, 1.0, "1", 2**63, True])}
    )
    return rng.choice(
        [None, "", text[:-1], text + "}", corrupted, corrupted, corrupted, corrupted]
    )


def _generate_store_requests(rng: Random) -> list[tuple]:
    operations = ["add", "update", "get_range", "delete_range"] * 4
    operations += [
        "register",
        "register",
        "get_topic",
        "get_topic",
        "delete_topic",
        "ADD",
    ]
    return [
        (
            request_id,
            rng.choice(operations),
            rng.choice(GROUPS[:2] * 20 + ["", "a/b"]),
            rng.choice([*LOG_TOPICS, "absent", "new"] * 6 + [None, "", "feed/0"]),
            rng.choice([0, 1, 2, 3] * 6 + [None, -1]),
            rng.choice([0, 1, 2, 3] * 6 + [None, -1, 2**40]),
            rng.choice([3, 4, 5, 2**63 - 1] * 6 + [None]),
            rng.choice([1, 1, 2, 3, 5, None, 0]),
        )
        for request_id in _generate_increasing_offsets(rng, -20, 900)
    ]


def _generate_commit_trace(
    rng: Random, offsets: dict[tuple, list[int]]
) -> tuple[list, list]:
    batches, ranges = [], []
    for run_id in range(14):
        group = rng.choice(GROUPS[:2])
        positions = {
            partition: _pick_nearby_offset(rng, offsets[partition])
            for partition in rng.sample([*offsets], 4)
        }
        batch_time = FIRST_ARRIVAL + timedelta(
            seconds=rng.choice([0, 100, 200, 900, 1000])
        )
        for _ in range(rng.choice([1, 11, 25])):
            batch_id = 10_000 - len(batches) if run_id % 2 else len(batches)
            batch_time += timedelta(seconds=rng.choice([10] * 9 + [0, 60]))
            completed_at = batch_time + timedelta(
                microseconds=rng.randrange(-999, 9_000_000)
            )
            completed_at = rng.choice([completed_at] * 4 + [None])
            if rng.randrange(20):
                batches.append(
                    (batch_id, run_id, group, batch_time, batch_time, completed_at)
                )
            for partition in rng.sample([*positions], rng.choice([4] * 6 + [0, 2])):
                next_offsets = [
                    offset + 1
                    for offset in offsets[partition]
                    if offset >= positions[partition]
                ]
                until = rng.choice([positions[partition], *next_offsets[:25]])
                start = rng.choice(
                    [positions[partition]] * 25
                    + [_pick_nearby_offset(rng, offsets[partition])]
                )
                committed_at = batch_time + timedelta(
                    microseconds=rng.choice([0, 0, 1, 1500])
                )
                ranges.append(
                    (batch_id, run_id, group, *partition, start, until, committed_at)
                )
                positions[partition] = until
    ranges.sort(key=lambda row: row[-1] + timedelta(seconds=rng.choice([0, 0, 0, 15])))
    return batches, [
        (seq, *row)
        for seq, row in zip(_generate_increasing_offsets(rng, -5, len(ranges)), ranges)
    ]


def _generate_replay_requests(
    rng: Random, offsets: dict[tuple, list[int]]
) -> list[tuple]:
    requests = []
    for replay_id, partition in enumerate(rng.choices([*offsets], k=60)):
        start = rng.choice(
            [_pick_nearby_offset(rng, offsets[partition])] * 9 + [None, -(2**63)]
        )
        until = rng.choice(
            [_pick_nearby_offset(rng, offsets[partition])] * 9 + [None, 2**63 - 1]
        )
        requests.append((replay_id, *partition, start, until))
    return [
        *requests,
        (-1, None, 0, 0, 9),
        (-2, "feed", None, 0, 9),
        (-3, "feed", 0, 0, -(2**63)),
    ]


def _generate_result_lines(rng: Random) -> list[tuple]:
    keys = [
        "2024-02-29 23:59:59",
        "2024-02-29 23:59:01.500",
        "2024-02-30 00:00:00",
        "null",
        "",
    ]
    texts = [
        f"({key},{count})"
        for key in [*keys, "(a,1),é", "a\nb"]
        for count in ("1", "007")
    ]
    texts += [
        "(a,9999999999)",
        "(a,12345678901)",
        "(a,1)\n",
        "(a,)",
        "(1)",
        "(a,1",
        "",
        None,
    ]
    file_names = [
        "part-0",
        "part-1",
        ".part-0.crc",
        "_other",
        "_temporary/_SUCCESS",
        "deep/part-0",
    ]
    folders = [
        f"/results/{job}/counts-{1709251200000 + 10_000 * tick}"
        for job in ("one", "_two é")
        for tick in rng.sample(range(30), 24)
    ]
    folders += [
        "/results/one/counts-1709251201000",
        "/x/results/one/counts-1709251900000",
    ]
    lines = [(f"{folder}/_SUCCESS", 0, None) for folder in folders if rng.randrange(5)]
    for folder in folders:
        for file_name in rng.sample(file_names, 4):
            numbered_lines = enumerate(rng.choices(texts, k=5), start=1)
            lines += [
                (f"{folder}/{file_name}", line_no, text)
                for line_no, text in numbered_lines
            ]
    return lines


def _generate_events(rng: Random) -> list[tuple]:
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 1, 1, 0, 0, 59, 999_999),
    ]
    return [
        (
            rng.choice([7, 7, -(2**63), 2**63 - 1, *[rng.randrange(-40, 40)] * 6]),
            rng.choice(timestamps),
            rng.choice(["click", "view", "Click", "error", None]),
            rng.choice([None, "", '{"k": "\\n"}', "line\nbreak", "￿", "😀", "Z", "a"]),
        )
        for _ in range(300)
    ]
