"""Test language identification accuracy on held-out documents."""

import random

import pytest

from streamledger.llm.corpus import read_table
from streamledger.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from streamledger.llm.queries import document_languages
from tests.builders import make_df
from tests.compare import rows
from tests.llm.samples import (
    index_by_id,
    documents,
    generate_text,
    records,
    add_conflicting_columns,
)

# Two synthetic languages, one in Latin script and one in Cyrillic.
SYLLABLES = {"aa": "ka lo mi ne ru sa te vo", "bb": "да жи ку ло ня пе ры щё"}
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    languages = enumerate(["aa", "bb"] * 20)
    training_rows = [
        (doc_id, generate_text(rng, 80, SYLLABLES[lang]), lang)
        for doc_id, lang in languages
    ]
    edge_cases = [
        (None, "kalo", "aa"),
        (50, None, "aa"),
        (51, "123", "digits"),
        (52, "qqq", None),
    ]
    return fit_language_model(
        add_conflicting_columns(
            make_df(spark, training_rows + edge_cases, LABELLED_SCHEMA), "count", "word"
        )
    )


def test_predicts_language_of_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = read_table(spark, data_dir, "documents")
    predictions = document_languages(spark, data_dir).join(docs, "doc_id")
    held_out = records(predictions.filter("held_out"))
    assert len(held_out) > 200
    assert sum(row["lang_pred"] == row["lang"] for row in held_out) >= 0.99 * len(
        held_out
    )
    assert sum(row["rejected"] for row in held_out) <= 0.01 * len(held_out)
    assert all(0 <= row["score"] <= 1 for row in held_out)


def test_fit_skips_languages_without_words(model):
    assert list(model.dictionaries) == ["aa", "bb"]


def test_rejects_ambiguous_texts_and_does_not_truncate_long_text(spark, model):
    rng = random.Random(2)
    long_text = "kalomi " * 100_000 + generate_text(rng, 20_000, SYLLABLES["bb"])
    texts = [
        None,
        "",
        "12 + 3 = 15 ½",
        "ελληνικό κείμενο",
        generate_text(rng, 30),
        long_text,
    ]
    docs = add_conflicting_columns(documents(spark, texts), "score", "lang")
    result = index_by_id(identify_languages(docs, model))
    assert [
        (result[doc_id]["lang_pred"], result[doc_id]["rejected"])
        for doc_id in (0, 1, 2, 4, 5)
    ] == [
        *[("und", True)] * 3,
        ("aa", False),
        ("bb", False),
    ]
    assert result[3]["rejected"] and result[3]["lang_pred"] in SYLLABLES
    assert (
        result[0]["score"] == 0
        and result[4]["score"] > 0.99
        and result[4]["lang"] == "extra"
    )


def test_handles_duplicate_rows_and_single_language_or_empty_models(spark, model):
    duplicate_docs = make_df(spark, [(None, "kalo", None)] * 2, LABELLED_SCHEMA)
    monolingual_model = LanguageModel({"aa": model.dictionaries["aa"]})
    assert (
        rows(
            identify_languages(duplicate_docs, monolingual_model),
            "lang_pred",
            "rejected",
        )
        == [("aa", False)] * 2
    )
    assert (
        rows(
            identify_languages(duplicate_docs, fit_language_model(duplicate_docs)),
            "lang_pred",
        )
        == [("und",)] * 2
    )
    assert (
        rows(
            identify_languages(
                duplicate_docs.limit(0), fit_language_model(duplicate_docs.limit(0))
            )
        )
        == []
    )
