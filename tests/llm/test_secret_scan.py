"""Test rule-based and neural secret detection. All credentials are fake, most randomly generated."""

import base64
import cProfile
import hashlib
import random
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamledger.llm import secret_training
from streamledger.llm.char_network import (
    KERNEL,
    REGIONS,
    INPUT_WIDTH,
    CharNetwork,
    encode,
)
from streamledger.llm.corpus import read_table
from streamledger.llm.queries import secret_spans
from streamledger.llm.secret_rules import (
    VALUE_DELIMITER,
    KINDS,
    find_rule_matches,
    search,
)
from streamledger.llm.secret_scan import find_secrets, redact_secrets
from streamledger.llm.secret_training import fit_secret_model, label_findings
from tests.builders import make_df
from tests.compare import rows
from tests.llm.samples import (
    TEXTS_SCHEMA,
    index_by_id,
    documents,
    add_conflicting_columns,
)

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
# Maps each kind to (pattern, capture group to length-check, minimum length).
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *"=: '\"x😀",
    "Token",
    "ſecret",
    "api_key",
    "AKIA",
    "0123456789",
    "abcdef",
    "QRSTUV",
]
TOKEN_FRAGMENTS = [
    *FRAGMENTS,
    *"\n\0\xa0()«».,;!@_-/+&7QéÉЖ²ԯԱ語",
    "==",
    "db://app:",
    "pwd=",
]


def brute_force_secret_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def reference_mixed_spans(text: str, start: int, end: int) -> list[tuple[int, int]]:
    left_stripped = text[start:end].lstrip("\"'`([{<«")
    value = left_stripped.rstrip("\"'`)]}>».,;:")
    value_start = end - len(left_stripped)
    char_classes = (r"[^\W\d_A-Z]", ".[A-Z]", "[0-9]", r"[\W_]")
    if (
        end - start < 6
        or sum(bool(re.search(pattern, value)) for pattern in char_classes) < 2
    ):
        return []
    return [
        (value_start, value_start + len(value)) if len(value) >= 6 else (start, end)
    ]


def reference_candidate_spans(text: str) -> list[list[int]]:
    def is_contained(span: tuple[int, int], others: list[tuple[int, int]]) -> bool:
        return any(start <= span[0] and span[1] <= end for start, end in others)

    rule_spans = [span[1:] for span in brute_force_secret_spans(text)]
    base64_spans, mixed_spans = [
        match.span() for match in re.finditer("[A-Za-z0-9+/_-]{16,}={0,2}", text)
    ], []
    for token in re.finditer("[!-~¡-ԯ]{6,}", text):
        if re.fullmatch(r"[A-Z]?[^\W\d_A-Z]+[.,;:]?", token[0]):
            continue
        parts = re.split(f"({VALUE_DELIMITER.pattern})", token[0])
        value_spans, start = [], token.start()
        for delimiter, part in zip(["", *parts[1::2]], parts[::2]):
            start += len(delimiter)
            value = part.rsplit("@", 1)[0] if "://" in delimiter else part
            value_spans += reference_mixed_spans(text, start, start + len(value))
            start += len(part)
        mixed_spans += value_spans or reference_mixed_spans(text, *token.span())
    core_pattern = re.compile(r"[^\W_](?:.*[^\W_])?")
    uncovered_spans = [
        span
        for span in mixed_spans
        if not is_contained(
            core_pattern.search(text, *span).span(), base64_spans + rule_spans
        )
    ]
    candidates = [
        list(span)
        for span in base64_spans + uncovered_spans
        if not is_contained(span, rule_spans)
    ]
    return sorted(candidates, key=lambda span: span[0])


@pytest.fixture(scope="module")
def model(spark, data_root):
    docs = read_table(spark, str(data_root / "sf0.01"), "documents")
    return fit_secret_model(label_findings(docs.filter("doc_id % 2 = 0")))


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_optimized_patterns_match_reference_patterns(text):
    assert [span for span, _ in find_rule_matches(text)] == brute_force_secret_spans(
        text
    )


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TOKEN_FRAGMENTS), max_size=20).map("".join), max_size=5
    )
)
def test_batched_search_matches_per_text_reference(texts):
    result = search(pa.array(texts, pa.string()))
    assert [
        (text, [span for span, _ in matches], candidates)
        for text, matches, candidates in result
    ] == [
        (text, brute_force_secret_spans(text), reference_candidate_spans(text))
        for text in texts
    ]


def test_labelling_makes_few_python_calls_per_candidate():
    # This noisy text is synthetic test data.
    batch = pa.record_batch(
        {"text": [" ".join(f"see (page-{n})!" for n in range(5000))]}
    )
    with cProfile.Profile() as profile:
        n_findings = sum(map(len, secret_training._label_batches([batch])))
    assert n_findings == 5000
    assert sum(entry.callcount for entry in profile.getstats()) < 8 * n_findings


@pytest.mark.parametrize("length", [0, 1, 9, 42, 43, 44, 48])
@pytest.mark.parametrize("after", ["", " and so on"])
def test_scoring_skips_padding_without_changing_logits(length, after):
    network = CharNetwork(np.random.default_rng(3))
    weights, lookup_sizes = dict(network.weights), []
    value = string.ascii_letters[:length]
    symbols = encode([("see ", value, after), ("", value[::2], "")])
    embedded = weights["embedding"][
        np.pad(symbols, ((0, 0), (KERNEL // 2, KERNEL // 2)))
    ]
    patches = np.stack(
        [embedded[:, i : i + KERNEL].reshape(2, -1) for i in range(INPUT_WIDTH)]
    )
    activations = np.maximum(patches @ weights["kernel"] + weights["kernel_bias"], 0)
    pooled = np.hstack([activations[region].max(axis=0) for region in REGIONS])
    hidden = np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])

    class CountingEmbedding(np.ndarray):
        def take(self, indices, axis):
            lookup_sizes.append(indices.size)
            return weights["embedding"].take(indices, axis=axis)

    network.weights["embedding"] = weights["embedding"].view(CountingEmbedding)
    expected = hidden @ weights["output"] + weights["output_bias"]
    assert network.logits(symbols) == pytest.approx(expected, abs=1e-5)
    # Lookups cover only the two contexts, the value and a few positions at the padding boundaries.
    assert 0 < sum(lookup_sizes) <= len(symbols) * KERNEL * (32 + 16 + length + KERNEL)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(8)
    network = CharNetwork(rng)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    symbols = encode(
        [("key = ", "x9Qz7Lm2", ";"), ("a très ", "ordinaryword", " here")]
    )
    labels = np.array([1, 0])

    def compute_loss(name: str, values: np.ndarray) -> float:
        network.weights[name] = values
        logits = network.logits(symbols)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(symbols, labels).items():
        base_weights = network.weights[name]
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss(name, base_weights + step) - compute_loss(
            name, base_weights
        )
        assert loss_delta == pytest.approx(np.sum(gradient * step), rel=1e-3)


def test_detects_unseen_formats_in_held_out_documents(spark, data_root, model):
    rng = random.Random(9)
    doc_rows = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    clean_texts = [
        row["text"]
        for row in doc_rows
        if row["doc_id"] % 2 and not brute_force_secret_spans(row["text"])
    ]
    keys = [f"demo_{base64.b64encode(rng.randbytes(25)).decode()}" for _ in range(200)]
    texts = [
        f"{text[:90]} {key} {text[90:]}" for text, key in zip(clean_texts, keys)
    ] + clean_texts
    result = index_by_id(find_secrets(documents(spark, texts), model))
    detected = [
        [texts[doc_id][s["start"] : s["end"]] for s in result[doc_id]["spans"]]
        for doc_id in sorted(result)
    ]
    assert sum(values == [key] for values, key in zip(detected, keys)) >= 0.98 * len(
        keys
    )
    assert not any(detected[len(keys) :])


def test_query_reports_rule_matches_on_sample_data(spark, data_root):
    result = index_by_id(secret_spans(spark, str(data_root / "sf0.01")))
    for row in pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist():
        spans = brute_force_secret_spans(row["text"])
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert result[row["doc_id"]] == {
            "doc_id": row["doc_id"],
            **{f"n_{kind}": sum(span[0] == kind for span in spans) for kind in KINDS},
            "base_sha256": hashlib.sha256(formatted_spans.encode()).hexdigest(),
            "spans": formatted_spans,
        }


def test_redaction_handles_edge_case_rows(spark, model):
    trailing_key_text = (
        "the" * 100_000 + base64.b32encode(random.Random(1).randbytes(30)).decode()
    )
    assignment_text = f'😀 token = "{"ab12" * 8}" x'
    data = [
        (None, assignment_text),
        (1, None),
        (2, ""),
        (2, ""),
        (3, trailing_key_text),
    ]
    docs = add_conflicting_columns(make_df(spark, data, TEXTS_SCHEMA), "spans")
    redacted = redact_secrets(docs, model)
    assert redacted.columns == docs.columns
    assert rows(redacted, "doc_id", "text") == [
        *[(None, '😀 [ASSIGN]" x'), (1, None), (2, ""), (2, "")],
        (3, "[LEARNED]"),
    ]


def test_falls_back_to_rules_without_training_data(spark):
    docs = documents(spark, ["password: made-up"])
    model = fit_secret_model(label_findings(docs.limit(0)))
    assert model is None
    assert rows(redact_secrets(docs, model)) == [(0, "[ASSIGN]")]
    assert find_secrets(docs.limit(0), model).count() == 0


def test_redacts_short_and_punctuated_passwords(spark, model):
    # These credentials are synthetic test data.
    expected = {
        "pwd: Xk9#mQ2!vL7p": "pwd: [LEARNED]",
        "postgres://app:S3cr3tPw9@host": "postgres://app:[LEARNED]@host",
        "see notes_old.txt for v2.10.3, it's well-known": None,
    }
    result = rows(redact_secrets(documents(spark, expected), model))
    assert [text for _, text in result] == [
        redacted or original for original, redacted in expected.items()
    ]


def test_short_password_recall_including_candidate_generation(spark, data_root, model):
    # These credentials are synthetic test data.
    rng = random.Random(5)
    doc_rows = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    clean_texts = [
        row["text"]
        for row in doc_rows
        if row["doc_id"] % 2 and not brute_force_secret_spans(row["text"])
    ]
    templates = [
        "pwd: {}",
        "DB_PASS={}",
        "mysql://admin:{}@db.example/shop",
        "the password is {}",
    ]
    alphabet = string.ascii_letters + string.digits + "!#$%*@"
    passwords = [
        "".join(rng.choices(alphabet, k=rng.randint(6, 15))) for _ in range(200)
    ]
    texts = [
        f"{text[:90]} {rng.choice(templates).format(password)} {text[90:]}"
        for text, password in zip(clean_texts, passwords)
    ]
    result = index_by_id(find_secrets(documents(spark, texts), model))
    detected = [
        [texts[doc_id][s["start"] : s["end"]] for s in result[doc_id]["spans"]]
        for doc_id in sorted(result)
    ]
    assert sum(
        values == [password] for values, password in zip(detected, passwords)
    ) >= 0.98 * len(passwords)


def test_labels_every_document_in_large_corpus(spark):
    # These credentials are synthetic test data.
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "concat('token=made-up-', id) AS text"
    )
    assert label_findings(docs).filter("secret").distinct().count() == 30_000


def test_training_scores_every_finding_in_bounded_shards(spark, monkeypatch):
    findings = spark.range(12_000).selectExpr(
        "'see ' AS before",
        "concat('page-', id) AS value",
        "'\x01' AS after",
        "false AS secret",
    )
    scored_count = spark.sparkContext.accumulator(0)
    original_logits = CharNetwork.logits

    class CountingNetwork(CharNetwork):
        def logits(self, symbols):
            is_finding = (symbols[:, 28:37] == list(b"see page-")).all(axis=1) & (
                symbols[:, 80] == 1
            )
            is_finding &= np.isin(symbols[:, 37:80], list(b"\x000123456789")).all(
                axis=1
            )
            assert is_finding.sum() < 2000
            scored_count.add(int(is_finding.sum()))
            return original_logits(self, symbols)

    monkeypatch.setattr(secret_training, "CharNetwork", CountingNetwork)
    monkeypatch.setattr(secret_training, "SHARD_FINDINGS", 1500, raising=False)
    fit_secret_model(findings, steps=10)
    # Both detectors score every finding. A few augmented examples look like findings by chance.
    assert 2 * 12_000 <= scored_count.value < 2 * 12_200
