"""Tests that a feed of one message per second counts 60 in each minute but the first and last."""

from collections import Counter

from streamledger import schemas
from streamledger.operators.commit_audits import audit_offsets
from streamledger.operators.counts import minute_counts, count_by_sliding_window
from streamledger.operators.feeds import audit_feeds, find_feed_gaps
from tests.builders import START, make_df, make_message
from tests.compare import rows

LOST_IDS = {*range(90, 100), *range(150, 210), 220}
RESENT_IDS = [*range(30, 35), 221]


def make_feed_df(spark, message_ids, rate_per_second=1):
    return make_df(
        spark,
        [
            make_message(
                offset, 30 + n / rate_per_second, message_id=str(n), partition_no=n % 5
            )
            for offset, n in enumerate(message_ids)
        ],
    )


def test_full_minute_counts_match_feed_rate(spark):
    for rate in (1, 10):
        counts = rows(minute_counts(make_feed_df(spark, range(300 * rate), rate)))
        assert [count for *_, count in counts] == [
            rate * n for n in (30, 60, 60, 60, 60, 30)
        ]


def test_every_message_is_in_six_sliding_windows(spark):
    windows = rows(count_by_sliding_window(make_feed_df(spark, range(300))))
    assert len({window_end for window_end, _, _ in windows}) == 35
    assert {count for _, _, count in windows} == {1}
    assert list(Counter(key for _, key, _ in windows).values()) == [6] * 300


def test_audit_detects_message_loss_masked_by_duplicates(spark):
    faulty_feed = make_feed_df(
        spark, [n for n in range(300) if n not in LOST_IDS] + RESENT_IDS
    )
    topics = make_df(spark, [("feed", 5, 1)], schemas.TOPICS)
    assert [row[2:] for row in rows(audit_feeds(faulty_feed, topics))] == [
        (65, 60, 60, "duplicated", "ok"),
        (50, 50, 60, "lost", "lost"),
        (0, 0, 60, "lost", "lost"),
        (60, 59, 60, "ok", "lost"),
    ]
    assert [row[-1] for row in rows(find_feed_gaps(faulty_feed, topics))] == [10, 60, 1]


def test_offset_audit_compares_commits_with_max_previous_until_offset(spark):
    ranges = [(0, 100), (100, 250), (250, 250), (300, 400), (100, 450)]
    commits = [
        (seq, seq, 1, "g", "feed", 0, *offsets, START)
        for seq, offsets in enumerate(ranges)
    ]
    audit = audit_offsets(make_df(spark, commits, schemas.OFFSET_COMMITS))
    assert [row[-2:] for row in rows(audit)] == [
        (None, "first"),
        (0, "contiguous"),
        (0, "contiguous"),
        (50, "gap"),
        (-300, "overlap"),
    ]
