"""Test rule-based and context-based PII detection. All addresses, numbers and names are synthetic."""

import hashlib
import random
import re
import time

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from streamledger.llm.personal_data import find_personal_data, redact_personal_data
from streamledger.llm.personal_rules import KINDS, find_candidate_spans, find_rule_spans
from streamledger.llm.queries import personal_data_spans
from streamledger.llm.spans import format_spans
from tests.builders import make_df
from tests.compare import rows
from tests.llm.samples import (
    TEXTS_SCHEMA,
    index_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid_match(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in value if digit in "0123456789"]
    luhn_sum = sum(
        sum(map(int, str(digit << i % 2))) for i, digit in enumerate(digits[::-1])
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force_pii_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]


def values(texts: list[str], rows_by_id: dict, doc_id: int) -> list[tuple]:
    return [
        (s["kind"], texts[doc_id][s["start"] : s["end"]])
        for s in rows_by_id[doc_id]["spans"]
    ]


FRAGMENTS = [
    *"a_@.+- ()0😀",
    "b@c.d",
    "1.2.3",
    ".255",
    ".256",
    "4111 1111 1111 1111",
    "+1 55501000",
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_optimized_patterns_match_reference_patterns(text):
    assert find_rule_spans(text) == brute_force_pii_spans(text)


def test_scans_long_repetitive_input_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "+1(", "a@", "a."):
        text = fragment * 100_000 + "@"
        find_candidate_spans(text, find_rule_spans(text))
    assert time.process_time() - start_time < 10


def test_query_reports_rule_matches_on_sample_data(spark, data_root):
    result = index_by_id(personal_data_spans(spark, str(data_root / "sf0.01")))
    for row in pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist():
        spans = brute_force_pii_spans(row["text"])
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert result[row["doc_id"]] == {
            "doc_id": row["doc_id"],
            **{f"n_{kind}": sum(span[0] == kind for span in spans) for kind in KINDS},
            "base_sha256": hashlib.sha256(formatted_spans.encode()).hexdigest(),
            "spans": formatted_spans,
        }


def test_bootstrapping_learns_new_patterns_from_discovered_instances(as_if_large):
    rng = random.Random(7)
    local_numbers = [f"555-01{n:02d}" for n in range(14)]
    lines = [
        "my fax is 555-0199",
        "we sold 1234567 units",
        *(f"call me on +1 202 555 01{n:02d}" for n in range(40)),
        *(f"call me on {number}" for number in local_numbers),
        *(f"my fax is {number}" for number in local_numbers),
        *(f"we sold {n}00000 units" for n in range(1, 40)),
        *["we sold +1 202 555 0100 units"] * 50,
    ]
    texts = [
        f"{generate_text(rng, 5)} {line} {generate_text(rng, 5)}" for line in lines
    ]
    docs = documents(as_if_large, texts)
    one_iteration, three_iterations = (
        index_by_id(find_personal_data(docs, iterations=n)) for n in (1, 3)
    )
    assert (
        values(texts, one_iteration, 42) == [("phone", local_numbers[0])]
        and values(texts, one_iteration, 0) == []
    )
    assert (
        values(texts, three_iterations, 0) == [("phone", "555-0199")]
        and values(texts, three_iterations, 1) == []
    )


def test_learns_new_pii_kind_from_custom_seeds(spark):
    texts = [f"passport number X{n:07d}" for n in range(13)]
    seed_rows = [("passport", f"X{n:07d}") for n in range(12)] + [
        (None, "a"),
        ("b", None),
    ]
    seeds = make_df(spark, seed_rows, "kind string, value string")
    result = index_by_id(find_personal_data(documents(spark, texts), seeds))
    assert [values(texts, result, doc_id) for doc_id in (0, 12)] == [
        [("passport", "X0000000")],
        [("passport", "X0000012")],
    ]


def test_detection_and_redaction_handle_edge_case_rows(spark):
    pii_text = "😀 192.0.2.1 or kim@example.com"
    data = [
        (None, pii_text),
        (1, None),
        (2, ""),
        (2, ""),
        (3, "x " * 500_000 + "a@b.example"),
    ]
    docs = add_conflicting_columns(
        make_df(spark, data, TEXTS_SCHEMA), "row", "mentions", "kind"
    )
    result = find_personal_data(add_conflicting_columns(docs, "spans"))
    assert rows(result.select("doc_id", format_spans(col("spans")))) == [
        *[(None, "email:15:30,ip:2:11"), (1, ""), (2, ""), (2, "")],
        (3, "email:1000000:1000011"),
    ]
    redacted = redact_personal_data(docs)
    assert redacted.columns == docs.columns
    assert rows(redacted, "doc_id", "text")[:4] == [
        (None, "😀 [IP] or [EMAIL]"),
        *data[1:4],
    ]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_identifiers_require_no_digits_or_minimum_length(spark):
    # These names and PINs are synthetic test data.
    rng = random.Random(2)
    seed_rows = [("user", f"kim{letter}") for letter in "abcdefghijkl"] + [
        ("name", "Kim Lee")
    ]
    seed_rows += [("pin", f"{n}71") for n in range(10, 22)]
    expected = {
        "logged in as robin": [("user", "robin")],
        "thanks to robin for this": [("user", "robin")],
        "door code 9042 today": [("pin", "9042")],
        "ask Kim Lee, not Kim Leeds": [("name", "Kim Lee")],
        "please mail kim at example dot com": [("email", "kim at example dot com")],
        "logged in as the owner": [],
    }
    contexts = {"user": "logged in as", "pin": "door code", "name": "dear"}
    texts = [*expected, *(f"{contexts[kind]} {value}" for kind, value in seed_rows)]
    texts += [f"please mail a{n}@example.com" for n in range(12)]
    texts += [f"{generate_text(rng, 3)} the {generate_text(rng, 3)}" for _ in range(30)]
    seeds = make_df(spark, seed_rows, "kind string, value string")
    result = index_by_id(find_personal_data(documents(spark, texts), seeds))
    assert {
        text: values(texts, result, doc_id) for doc_id, text in enumerate(expected)
    } == expected
