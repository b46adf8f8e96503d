"""Tests for payload and timestamp parsing. All payloads, including corrupt ones, are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, unix_millis

from streamledger.functions.payloads import decode_text
from streamledger.functions.times import (
    SlidingWindow,
    format_minute,
    epoch_minute,
    parse_event_time,
)
from streamledger.operators.messages import (
    MESSAGE_FIELDS,
    parse_payloads,
    parse_timed_payloads,
)
from tests.builders import START, Record, to_compact_json, make_df
from tests.compare import rows

TIME = "2024-01-01 00:00:00"
NOT_AN_OBJECT = (None, None, None, "not_an_object")

PAYLOADS = {
    to_compact_json(id="1", msg="a", timestamp=TIME): ("1", "a", TIME, None),
    to_compact_json(id="", msg="", timestamp=""): ("", "", "", "bad_timestamp"),
    to_compact_json(id=2, msg=True, timestamp=TIME, x=1): ("2", "true", TIME, None),
    json.dumps({"timestamp": TIME, "msg": {"k": 1}}): (None, '{"k":1}', TIME, None),
    to_compact_json(id='a"b', msg="\\", timestamp=TIME): ('a"b', "\\", TIME, None),
    to_compact_json(id="4", Timestamp=TIME): ("4", None, None, "no_timestamp"),
    to_compact_json(timestamp="soon", _seal=[1], corrupt=2): (
        None,
        None,
        "soon",
        "bad_timestamp",
    ),
    '{"id":1709251200.123456789}': ("1709251200.123456789", None, None, "no_timestamp"),
    '{"timestamp":1e400}': (None, None, "1e400", "bad_timestamp"),
    '{"id":1709251200.123456788 ,"msg":-0}': (
        "1709251200.123456788",
        "-0",
        None,
        "no_timestamp",
    ),
    '{"msg":[7, 1.50, "2.5,\\"3.0]", {"k": -1E+2}]}': (
        None,
        '[7,1.50,"2.5,\\"3.0]",{"k":-1E+2}]',
        None,
        "no_timestamp",
    ),
    '{"id":01.5}': NOT_AN_OBJECT,
    '{"id":1.}': NOT_AN_OBJECT,
    '{"id":"1",1.5:2}': NOT_AN_OBJECT,
    None: (None, None, None, "null_value"),
    "": (None, None, None, "empty_value"),
    " ": NOT_AN_OBJECT,
    "null": NOT_AN_OBJECT,
    '""': NOT_AN_OBJECT,
    '{"id":"6",': NOT_AN_OBJECT,
    '[{"id":"9"}]': NOT_AN_OBJECT,
    '{id:"11"}': NOT_AN_OBJECT,
    "{'id':'11'}": NOT_AN_OBJECT,
    '{"id":"\\q"}': NOT_AN_OBJECT,
    '{"id":"1"} trailing': NOT_AN_OBJECT,
    '{"id":"1"},{"id":"2"}': NOT_AN_OBJECT,
    '{"id":"1"},{"_seal":"0"}]}': NOT_AN_OBJECT,
    '{}],"items":[{"_seal":"0"},{"id":"1"}': NOT_AN_OBJECT,
}


def make_log_df(spark, payloads):
    values = [None if payload is None else payload.encode() for payload in payloads]
    return make_df(
        spark, [Record("t", 0, n, START, None, value) for n, value in enumerate(values)]
    )


def test_parsing_returns_fields_or_rejection_reason(spark):
    parsed = parse_timed_payloads(make_log_df(spark, PAYLOADS))
    actual = [row[1:] for row in rows(parsed, "log_offset", *MESSAGE_FIELDS, "reason")]
    assert dict(zip(PAYLOADS, actual)) == PAYLOADS


def test_parses_large_payload_with_many_values_and_escapes(spark):
    payload = to_compact_json(
        id="\\" * 200_000, msg=[*range(100_000), 0.5, *[1.25] * 50_000]
    )
    ((message_id, msg),) = rows(
        parse_payloads(make_log_df(spark, [payload])), "message_id", "msg"
    )
    assert {"id": message_id, "msg": json.loads(msg)} == json.loads(payload)


@st.composite
def corrupted_messages(draw):
    strings = st.text('ab"\\\n{}[],:é😀', max_size=4)
    payload = to_compact_json(
        id=draw(strings), msg=draw(strings), timestamp=draw(strings)
    )
    pos = draw(st.integers(0, len(payload)))
    return (
        payload[:pos]
        + draw(st.just("") | strings)
        + payload[pos + draw(st.integers(0, 1)) :]
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.data())
def test_corrupted_message_parsing_matches_python_json(spark, data):
    payloads = [data.draw(corrupted_messages()) for _ in range(60)]
    parsed = rows(
        parse_payloads(make_log_df(spark, payloads)),
        "log_offset",
        *MESSAGE_FIELDS,
        "reason",
    )
    for payload, (_, *actual) in zip(payloads, parsed):
        try:
            fields = json.loads(payload)
            expected = (*map(fields.get, ["id", "msg", "timestamp"]), None)
        except ValueError:
            expected = NOT_AN_OBJECT
        assert tuple(actual) == expected, payload


def test_invalid_utf8_replacement_matches_python(spark):
    edges = [0x41, 0x80, 0x90, 0xA0, 0xBF, 0xC0, 0xC2, 0xE0, 0xED, 0xF0, 0xF4, 0xFF]
    values = [
        bytes([a, b, c, d])
        for a in edges
        for b in edges
        for c in edges
        for d in edges[:2]
    ]
    decoded = make_df(spark, [(value,) for value in values], "value binary").withColumn(
        "text", decode_text(col("value"))
    )
    assert dict(rows(decoded)) == {
        value: value.decode(errors="replace") for value in values
    }


def test_event_time_requires_exact_format_and_valid_datetime(spark):
    valid = [
        TIME,
        "2024-02-29 23:59:59.999",
        "2024-03-10 02:30:00",
        "0001-01-01 00:00:00",
    ]
    valid += ["1582-10-10 00:00:00", "1969-12-31 23:59:59.999"]
    invalid = [
        f" {TIME}",
        f"{TIME}\n",
        f"{TIME}Z",
        f"{TIME}.5",
        f"{TIME},500",
        TIME[:16],
        "",
        None,
    ]
    invalid += ["2023-02-29 00:00:00", "2024-01-01 24:00:00", "2024-01-01T00:00:00"]
    invalid += ["2024-01-01 00:00:60", "2024-13-01 00:00:00", "２０２４-01-01 00:00:00"]
    event_time = parse_event_time(col("text"))
    parsed = (
        make_df(spark, [(text,) for text in valid + invalid], "text string")
        .select(
            "text",
            unix_millis(event_time).alias("ms"),
            format_minute(epoch_minute(event_time)),
        )
        .dropna(subset="ms")
    )

    def to_epoch_millis(text: str) -> int:
        return round(
            datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp() * 1000
        )

    assert rows(parsed) == sorted(
        (text, to_epoch_millis(text), text[:16]) for text in valid
    )


@pytest.mark.parametrize("length, slide", [(60, 0), (60, 7), (10, 60)])
def test_window_length_must_be_multiple_of_slide(length, slide):
    with pytest.raises(ValueError):
        SlidingWindow(length, slide)
