"""Test index-based decontamination against a brute-force scan of every document position."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from streamledger.llm import decontamination
from streamledger.llm.decontamination import (
    find_benchmark_matches,
    compute_contamination,
    drop_contaminated,
)
from streamledger.llm.positional_index import build_index
from streamledger.llm.queries import benchmark_contamination
from tests.builders import make_df
from tests.compare import rows
from tests.llm.samples import TEXTS_SCHEMA, documents, add_conflicting_columns

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(
    texts: dict, items: list[tuple], window_size: int, slop: int
) -> list[tuple]:
    windows_by_first_word = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            window = words[start : start + window_size]
            windows_by_first_word.setdefault(window[0], []).append((item_id, window))
    results = []
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        hit_positions = set()
        exact_ids = set()
        near_ids = set()
        for start, word in enumerate(words):
            for item_id, window in windows_by_first_word.get(word, []):
                candidate_words = iter(words[start : start + len(window) + slop])
                if words[start : start + len(window)] == window:
                    hit_positions.update(range(start, start + len(window)))
                    exact_ids.add(item_id)
                elif all(term in candidate_words for term in window):
                    near_ids.add(item_id)
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(exact_ids),
                sorted(near_ids - exact_ids),
                bool(hit_positions),
            )
        )
    return sorted(results)


@pytest.mark.parametrize("size, slop", [(6, 0), (6, 2), (1, 1)])
def test_matches_brute_force_with_small_vocabulary_and_many_segments(
    as_if_large, monkeypatch, size, slop
):
    rng = random.Random(5)

    def random_text(max_words: int) -> str:
        words = rng.choices(["a", "B", "é", "7", "c_d"], k=rng.randint(0, max_words))
        return "".join(word + rng.choice([" ", ", ", "\n"]) for word in words)

    texts = [*(random_text(60) for _ in range(60)), None, "", "a " * 5000]
    items = [
        *enumerate(random_text(14) for _ in range(25)),
        (3, random_text(9)),
        (30, None),
        (31, "a " * 300),
    ]
    monkeypatch.setattr(decontamination, "ITEM_SEGMENT_BYTES", 200)
    index = build_index(documents(as_if_large, texts), "doc_id", segment_bytes=700)
    result = compute_contamination(
        index, make_df(as_if_large, items, ITEMS_SCHEMA), window=size, slop=slop
    )
    assert rows(result) == brute_force_contamination(
        dict(enumerate(texts)), items, size, slop
    )


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.001"
    docs, items = (
        pq.read_table(data_dir / f"{name}.parquet")
        for name in ("documents", "benchmark")
    )
    texts = dict(rows(docs, "doc_id", "text"))
    expected = []
    for (
        *id_and_counts,
        exact_ids,
        near_ids,
        is_contaminated,
    ) in brute_force_contamination(texts, rows(items), 10, 2):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, exact_ids))).encode()
        ).hexdigest()
        expected.append(
            (*id_and_counts, len(exact_ids), digest, is_contaminated, len(near_ids))
        )
    assert any(row[2] for row in expected)
    assert rows(benchmark_contamination(spark, str(data_dir))) == expected


def test_persisted_index_matches_do_not_cross_document_boundaries(spark, tmp_path):
    texts = [
        (1, "x one two"),
        (2, "three four"),
        (3, "x ONE two three four. One two big three"),
    ]
    build_index(
        make_df(spark, texts, TEXTS_SCHEMA).coalesce(1),
        "doc_id",
        path=str(tmp_path / "index"),
    )
    index = spark.read.parquet(str(tmp_path / "index"))
    items = make_df(
        spark, [("q1", "one two three four")], "item_id string, text string"
    )
    matches = find_benchmark_matches(index, items, window=3, slop=1)
    assert rows(matches, "doc_id", "item_id", "start", "end", "exact") == [
        (3, "q1", 1, 5, True),
        (3, "q1", 5, 9, False),
    ]


def test_small_benchmark_is_not_shuffled_per_segment(spark, capsys):
    texts = [f"one two {n} three" for n in range(40)]
    items = [(1, "one two 7"), (2, "9 three")]
    index = build_index(documents(spark, texts), "doc_id", segment_bytes=40)
    result = compute_contamination(index, make_df(spark, items, ITEMS_SCHEMA))
    result.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "item_positions" in columns for columns in shuffle_inputs
    )
    assert rows(result) == brute_force_contamination(
        dict(enumerate(texts)), items, 10, 2
    )


def test_handles_nulls_duplicates_and_empty_input(spark):
    data = [
        (None, "fine"),
        (1, "leak"),
        (1, "fine"),
        (2, "fine"),
        (2, "fine"),
        (3, None),
    ]
    docs = add_conflicting_columns(
        make_df(spark, data, TEXTS_SCHEMA), "id", "segment", "n_hit"
    )
    items = add_conflicting_columns(
        make_df(spark, [(1, "leak"), (1, "leak"), (None, "fine")], ITEMS_SCHEMA),
        "doc_id",
    )
    assert rows(
        compute_contamination(build_index(docs, "doc_id"), items), "doc_id", "item_ids"
    ) == [
        *[(None, []), (1, []), (1, [1])],
        *[(2, []), (2, []), (3, [])],
    ]
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns and rows(clean_docs, "doc_id") == [
        (2,),
        (2,),
        (3,),
    ]
    assert drop_contaminated(docs, items.limit(0)).count() == 5
    assert (
        rows(compute_contamination(build_index(docs.limit(0), "doc_id"), items)) == []
    )
