"""Tests for toxicity scoring and fuzzy lexicon matching. The insults are synthetic test data."""

import random
from functools import cache
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamledger.llm import fuzzy_lexicon
from streamledger.llm.corpus import read_table
from streamledger.llm.fuzzy_lexicon import FuzzyLexicon
from streamledger.llm.queries import toxicity_scores
from streamledger.llm.toxicity import fit_toxicity, score_toxicity
from tests.builders import make_df
from tests.compare import rows
from tests.llm.samples import (
    TEXTS_SCHEMA,
    index_by_id,
    documents,
    generate_text,
    records,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "text string, toxic int"


def edit_distance(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for char in one:
        prev_row, row = row, [row[0] + 1]
        for n, other_char in enumerate(other):
            row.append(
                min(prev_row[n] + (char != other_char), prev_row[n + 1] + 1, row[n] + 1)
            )
    return row[-1]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)

    def make_text_with(word: str) -> str:
        return f"{generate_text(rng, 4)} {word} {generate_text(rng, 4)}"

    toxic = [
        (make_text_with(rng.choice(["nincompoop", "dunce"])), 1) for _ in range(60)
    ]
    clean = [(make_text_with(rng.choice(["dance", "friend"])), 0) for _ in range(300)]
    edge_cases = [(None, 0), ("dunce", None), *[("friend", 1)] * 500]
    return fit_toxicity(
        add_conflicting_columns(
            make_df(spark, toxic + clean + edge_cases, LABELLED_SCHEMA), "word", "hits"
        )
    )


def scores(spark, model, *texts: str) -> list[dict]:
    scores_by_id = index_by_id(score_toxicity(documents(spark, texts), model))
    return [scores_by_id[n] for n in range(len(texts))]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=5
    ),
    st.lists(st.text("abé😀", max_size=7), max_size=20),
)
def test_lexicon_matches_closest_term_within_max_edits(max_edits, words):
    lexicon = FuzzyLexicon(list(max_edits), list(max_edits.values()))
    for word, term_index, edits in zip(
        words, *lexicon.match(pa.array(words, pa.string()))
    ):
        distances = (
            (edit_distance(word, t), n, max_edits[t]) for n, t in enumerate(max_edits)
        )
        candidates = [
            (distance, n) for distance, n, limit in distances if distance <= limit
        ]
        assert (edits, term_index) == min(candidates, default=(0, -1))


def test_held_out_recall_and_precision_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = [
        (row["toxic"], row["predicted"])
        for row in records(scored_df.filter("held_out"))
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0))) > 0
    assert true_positives >= 0.95 * (true_positives + outcomes.count((0, 1)))


def test_misspellings_match_unless_they_are_common_words(spark, model):
    spellings = ["nincompoop", "N1NC0MPOOP!!", "nincompop", "ninc*mpoop", "nincommpoop"]
    *insults, dance, friend = scores(spark, model, *spellings, "dance", "friend")
    assert all(row["score"] > 0.5 for row in insults)
    assert [row["n_misspelled"] for row in insults] == [0, 0, 1, 1, 1]
    assert dance["score"] < 0.1 and friend["score"] < 0.1


def test_score_increases_from_quotation_to_plain_use_to_targeted_abuse(spark, model):
    quoted, reported, outside_quotes, plain, targeted = scores(
        spark,
        model,
        "the sign read “you nincompoop” in red",
        "someone called a visitor nincompoop today",
        '"fine" what a nincompoop "really"',
        "oh dear oh dear what a complete and utter nincompoop",
        "oh dear oh dear you are a complete nincompoop",
    )
    assert (
        max(quoted["score"], reported["score"])
        < 0.5
        < plain["score"]
        < targeted["score"]
    )
    assert [row["n_quoted"] for row in (quoted, reported, outside_quotes)] == [1, 1, 0]


def test_handles_edge_case_rows(spark, model):
    data = [(None, None), (1, ""), (1, ""), (2, "kalo " * 1_000_000 + "nincompoop")]
    scored_df = score_toxicity(
        add_conflicting_columns(make_df(spark, data, TEXTS_SCHEMA), "score", "toxic"),
        model,
    )
    assert rows(scored_df, "doc_id", "n_hits") == [(None, 0), (1, 0), (1, 0), (2, 1)]
    assert all(0 < score < 0.5 for _, score in rows(scored_df, "doc_id", "score")[:3])
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("examples", [[], [("only one kind", 1)], [("", 1), ("a", 0)]])
def test_only_known_terms_match_when_labels_are_uninformative(spark, examples):
    labelled_df = make_df(spark, examples, LABELLED_SCHEMA)
    unseeded_model, seeded_model = (
        fit_toxicity(labelled_df, known_terms=terms) for terms in ([], ["Dunce"])
    )
    assert scores(spark, unseeded_model, "you dunse")[0]["score"] < 0.5
    assert scores(spark, seeded_model, "you dunse")[0]["score"] > 0.5


def test_fit_learns_all_predictive_words_and_counts_near_duplicates_once(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(1400)]
    insults = words[:1200]
    toxic_text = " ".join(words[1200:1300])
    clean_text = " ".join(words[1300:])
    data = [(" ".join(rng.sample(insults, len(insults))), 1) for _ in range(8)]
    data += [(generate_text(rng, 12), 0) for _ in range(200)]
    data += [(f"{toxic_text} {n}", 1) for n in range(30)]
    data += [(f"{clean_text} {insults[0]} {n}", 0) for n in range(30)]
    model = fit_toxicity(make_df(spark, data, LABELLED_SCHEMA))
    assert sorted(model.terms) == sorted(insults)
    assert [row["n_hits"] for row in scores(spark, model, toxic_text, *insults)] == [
        0
    ] + [1] * 1200


def test_lexicon_returns_best_match_across_shards(monkeypatch):
    monkeypatch.setattr(fuzzy_lexicon, "SHARD_TERMS", 7)
    monkeypatch.setattr(fuzzy_lexicon, "SLICE_WORDS", 64)
    rng = random.Random(4)
    words = ["".join(rng.choices("abcd", k=rng.randint(1, 8))) for _ in range(360)]
    terms = words[:60]
    max_edits = rng.choices(range(3), k=60)
    for word, term_index, edits in zip(
        words, *FuzzyLexicon(terms, max_edits).match(pa.array(words))
    ):
        distances = ((edit_distance(word, t), n) for n, t in enumerate(terms))
        candidates = [
            (distance, n) for distance, n in distances if distance <= max_edits[n]
        ]
        assert (edits, term_index) == min(candidates, default=(0, -1))


@cache
def edit_distance_with_transpositions(one: str, other: str) -> int:
    if not (one and other):
        return len(one + other)
    operations = [(1, 0, 1), (0, 1, 1), (1, 1, one[0] != other[0])]
    if len(one) > 1 and one[1::-1] == other[:2]:
        operations.append((2, 2, 1))
    return min(
        edit_distance_with_transpositions(one[m:], other[n:]) + cost
        for m, n, cost in operations
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=5
    ),
    st.lists(st.text("abé😀", max_size=7), max_size=20),
)
def test_adjacent_transposition_counts_as_one_edit(max_edits, words):
    words = words + [
        t[:n] + t[n : n + 2][::-1] + t[n + 2 :] for t in max_edits for n in range(5)
    ]
    lexicon = FuzzyLexicon(list(max_edits), list(max_edits.values()), swaps=True)
    for word, term_index, edits in zip(
        words, *lexicon.match(pa.array(words, pa.string()))
    ):
        distances = (
            (edit_distance_with_transpositions(word, t), n, max_edits[t])
            for n, t in enumerate(max_edits)
        )
        candidates = [
            (distance, n) for distance, n, limit in distances if distance <= limit
        ]
        assert (edits, term_index) == min(candidates, default=(0, -1))


def test_detects_transpositions_and_two_edit_misspellings(spark):
    # These misspellings are synthetic test data.
    long_term, short_term = "nincompoop", "dunce"
    model = fit_toxicity(
        make_df(spark, [], LABELLED_SCHEMA), known_terms=[long_term, short_term]
    )
    variants = [
        t[:n] + t[n : n + 2][::-1] + t[n + 2 :]
        for t in (long_term, short_term)
        for n in range(9)
    ]
    variants += [long_term[:n] + long_term[n + 1 :] + "x" for n in range(9)] + [
        long_term + "pp",
        "inncompopo",
    ]
    *matched, unmatched = scores(spark, model, *variants, short_term + "xx")
    assert all(row["n_hits"] == 1 and row["score"] > 0.5 for row in matched)
    assert unmatched["n_hits"] == 0
