"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamledger.llm import block_pairs
from streamledger.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from streamledger.llm.queries import near_duplicate_classes
from streamledger.llm.set_filters import SetBlock
from tests.builders import make_df
from tests.compare import rows
from tests.llm.samples import (
    TEXTS_SCHEMA,
    documents,
    generate_text,
    add_conflicting_columns,
)


def is_similar(left: set, right: set, threshold: Fraction) -> bool:
    overlap = len(left & right)
    return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)


def brute_force_jaccard_join(
    texts: dict, shingle_size: int = 5, threshold: Fraction = Fraction(3, 4)
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in texts}
    link_counts = dict.fromkeys(texts, 0)
    for left, right in combinations(texts, 2):
        if is_similar(shingles[left], shingles[right], threshold):
            link_counts[left] += 1
            link_counts[right] += 1
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), link_counts[doc_id])
        for doc_id in texts
    )


def make_near_duplicate_corpus() -> list[str | None]:
    """Generate duplicates, a large near-duplicate cluster, a long chain, a shared passage and edge cases."""
    rng = random.Random(3)
    base_words = generate_text(rng, 120).split()
    chain_words = generate_text(rng, 400).split()
    passage = generate_text(rng, 60)
    near_duplicates = [
        " ".join(
            w if rng.random() > 0.02 else generate_text(rng, 1) for w in base_words
        )
        for _ in range(90)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    shared_passage_texts = [
        f"{passage} {generate_text(rng, rng.randint(1, 40))}" for _ in range(40)
    ]
    edge_cases = [
        None,
        "",
        " \n",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a " * 9000,
    ]
    texts = [
        *near_duplicates,
        *near_duplicates[:3] * 20,
        *chain,
        *shared_passage_texts,
        *edge_cases,
        "a a a a a",
        "a\u00a0a a a a",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("count_links", [True, False])
@pytest.mark.parametrize("size, threshold", [(5, "0.75"), (2, "0.9")])
def test_matches_brute_force_with_small_shards_and_blocks(
    as_if_large, size, threshold, count_links
):
    texts = make_near_duplicate_corpus()
    result = cluster_near_duplicates(
        documents(as_if_large, texts),
        words=size,
        threshold=float(threshold),
        count_links=count_links,
        shard_bytes=5000,
        block_tokens=3000,
    )
    expected = brute_force_jaccard_join(
        dict(enumerate(texts)), size, Fraction(threshold)
    )
    assert rows(result) == [row if count_links else row[:3] for row in expected]


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    doc_rows = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    expected = brute_force_jaccard_join(
        {row["doc_id"]: row["text"] for row in doc_rows}
    )
    data_dir = str(data_root / "sf0.001")
    assert rows(near_duplicate_classes(spark, data_dir)) == expected
    clusters_only = near_duplicate_classes(spark, data_dir, count_links=False)
    assert rows(clusters_only) == [row[:3] for row in expected]


def test_comparison_count_is_linear_in_group_size(spark, monkeypatch):
    rng = random.Random(4)
    base_text = generate_text(rng, 100)
    passage = generate_text(rng, 84)
    near_duplicates = [f"{base_text} {n}" for n in range(2000)]
    shared_passage_texts = [f"{passage} {generate_text(rng, 20)}" for _ in range(2000)]
    pair_count = spark.sparkContext.accumulator(0)
    original_similar_pairs = SetBlock.similar_pairs

    class CountingBlock(SetBlock):
        def similar_pairs(self, x, *args):
            pair_count.add(len(x))
            return original_similar_pairs(self, x, *args)

    monkeypatch.setattr(block_pairs, "SetBlock", CountingBlock)
    docs = documents(spark, near_duplicates + shared_passage_texts)
    result = cluster_near_duplicates(
        docs, count_links=False, block_tokens=20 * block_pairs.LEAST_TOKENS
    )
    assert rows(result, "component_id") == [(0,)] * 2000 + [
        (n,) for n in range(2000, 4000)
    ]
    assert 2000 <= pair_count.value < 50 * 2000


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=12),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_filters_return_exactly_the_similar_pairs(token_sets, threshold):
    sizes = np.array([len(tokens) for tokens in token_sets])
    prefix_lengths = sizes + (-sizes * threshold.numerator // threshold.denominator) + 1
    block = SetBlock(
        np.concatenate([sorted(tokens) for tokens in token_sets]),
        sizes,
        prefix_lengths,
        sizes,
    )
    indices = np.arange(len(token_sets))
    candidates = block.joined_on_prefixes(indices, indices)
    assert list(zip(*block.similar_pairs(*candidates, threshold))) == [
        (x, y)
        for x, y in combinations(indices, 2)
        if is_similar(token_sets[x], token_sets[y], threshold)
    ]


def test_handles_edge_case_ids_and_similarity_at_threshold(spark):
    eight_words = "a b c d e f g h"
    data = [
        (None, eight_words),
        (7, eight_words),
        (7, eight_words),
        (-2, eight_words[:-2]),
        (5, "x"),
        (5, "y"),
        (9, None),
    ]
    docs = add_conflicting_columns(
        make_df(spark, data, TEXTS_SCHEMA), "component_id", "size", "row", "count"
    )
    assert rows(cluster_near_duplicates(docs)) == [
        (-2, 3, -2, 1),
        (5, 1, 5, 0),
        (7, 4, -2, 1),
        (9, 0, 9, 0),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "text") == [
        (-2, eight_words[:-2]),
        (5, "y"),
        (9, None),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert rows(cluster_near_duplicates(documents(spark, []))) == []
