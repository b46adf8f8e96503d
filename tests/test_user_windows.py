"""Tests for duplicate payload detection in sliding windows. All payloads are synthetic."""

import random
from collections import Counter

from streamledger.functions.times import SlidingWindow
from streamledger.streaming.user_windows import UserWindowJob, find_duplicate_payloads
from tests.builders import START, Inbox, Record, at


def get_shuffle_write_bytes(spark) -> int:
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_payload_is_not_shuffled_once_per_window(spark, tmp_path):
    rng = random.Random(3)
    records = [
        Record("feed", 0, n, at(n), None, rng.randbytes(20_000).hex())
        for n in range(50)
    ]
    source = Inbox(tmp_path / "log").add(records)
    baseline_bytes = get_shuffle_write_bytes(spark)
    window = SlidingWindow(120, 10)
    job = UserWindowJob(
        spark, str(tmp_path / "output"), logic=find_duplicate_payloads, window=window
    )
    assert job.drain(source).results().count() == 0
    assert get_shuffle_write_bytes(spark) - baseline_bytes < 6 * 50 * 40_000


def test_duplicate_counts_are_exact_when_late_records_update_only_some_windows(
    spark, tmp_path
):
    batches = [
        [
            (0, b"a"),
            (9.999, b"a"),
            (30, None),
            (40, b"b"),
            (41, b"b"),
            (59, None),
            (85, b""),
        ],
        [(1, b"b"), (90, b""), (95, b"b"), (95.5, b"b"), (130, b"a")],
    ]
    inbox = Inbox(tmp_path / "log")
    expected = Counter()
    for partition_no, batch in enumerate(batches):
        inbox.add(
            [
                Record("feed", partition_no, n, at(t), None, v)
                for n, (t, v) in enumerate(batch)
            ]
        )
        for second, payload in batch:
            text = None if payload is None else payload.decode()
            expected.update(
                (end, text) for end in range(0, 200, 10) if end - 60 <= second < end
            )
    job = UserWindowJob(spark, str(tmp_path / "output"), logic=find_duplicate_payloads)
    end_expr = f"unix_seconds(window_end) - {int(START.timestamp())}"
    actual = (
        job.drain(inbox.source)
        .results()
        .selectExpr(end_expr, "value_text", "copies")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (*key, n) for key, n in expected.items() if n > 1
    )
