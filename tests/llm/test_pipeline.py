"""Test the corpus pipeline end to end on synthetic documents with a fake password."""

import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from streamledger.llm.corpus import (
    ARROW_BATCH_BYTES_KEY,
    limit_batch_bytes,
    read_table,
    stored,
)
from streamledger.llm.queries import TOKENIZER
from streamledger.llm.tokenizing import TOKEN, resolve_tokenizer_path
from streamledger.llm.words import CHUNK_BYTES
from tests.builders import write_table
from tests.compare import rows
from tests.llm.samples import (
    index_by_id,
    generate_text,
    records,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLEAN_DOC_IDS = set(range(20))
NO_LETTERS, NO_TEXT, COPY, NEAR_COPY, LEAK, SECRET, LONG = range(20, 27)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_text(rng, 15)
    texts = {
        doc_id: (
            generate_text(rng, 100)
            if doc_id % 2
            else generate_text(rng, 100, "qui zy fa dho gu")
        )
        for doc_id in CLEAN_DOC_IDS
    }
    texts |= {
        NO_LETTERS: "1 2 3",
        NO_TEXT: None,
        COPY: texts[1],
        NEAR_COPY: texts[3] + " kalo",
    }
    texts |= {
        LEAK: f"{generate_text(rng, 50)} {benchmark_text}",
        SECRET: f"password=made-up {generate_text(rng, 50)}",
    }
    texts |= {LONG: generate_text(rng, 30_000), None: generate_text(rng, 50)}
    languages = {doc_id: "aa" if doc_id % 2 else "bb" for doc_id in CLEAN_DOC_IDS}
    docs = [
        (doc_id, text, languages.get(doc_id), None, None)
        for doc_id, text in texts.items()
    ]
    write_table(data_dir / "documents.parquet", docs + docs[:2], DOCUMENTS_SCHEMA)
    write_table(
        data_dir / "benchmark.parquet",
        [(1, benchmark_text)],
        "item_id bigint, text string",
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tables):
    docs = add_conflicting_columns(
        read_table(spark, tables, "documents"), "rejected", "spans", "row", "ids"
    )
    dropped_ids_by_stage = [
        {NO_LETTERS, NO_TEXT},
        {COPY, NEAR_COPY, None},
        {LEAK},
        set(),
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        output = stored(stage(spark, docs, tables), name)
        assert output.dtypes == docs.dtypes
        assert {
            doc_id
            for (doc_id,) in set(rows(docs, "doc_id")) - set(rows(output, "doc_id"))
        } == expected
        docs = output
    redacted = index_by_id(docs)[SECRET]
    assert redacted["text"].startswith("[ASSIGN] ") and redacted["n_chars"] == len(
        redacted["text"]
    )

    sequences = records(corpus_pipeline.pack_sequences(spark, docs, tables))
    packed_ids = np.concatenate(
        [np.frombuffer(s["ids"], TOKEN)[: s["n_tokens"]] for s in sequences]
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    expected = [
        token_id
        for (text,) in rows(docs, "text")
        for token_id in [*tokenizer.encode(text).ids, 1]
    ]
    assert sorted(packed_ids) == sorted(expected)


def test_failed_run_resumes_after_last_completed_stage(
    spark, tables, tmp_path, monkeypatch
):
    *cleaning_stages, packing_stage = corpus_pipeline.STAGES
    failing_stage = Mock(side_effect=ConnectionError)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*cleaning_stages, (packing_stage[0], failing_stage)]
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, tables, str(tmp_path))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in cleaning_stages), packing_stage],
    )
    sequences = records(corpus_pipeline.run(spark, tables, str(tmp_path)))
    assert {
        doc_id for sequence in sequences for doc_id in sequence["doc_ids"]
    } == CLEAN_DOC_IDS | {SECRET, LONG}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_accepts_empty_and_raw_input(spark, tables, name, stage):
    docs = read_table(spark, tables, "documents")
    assert stored(stage(spark, docs.limit(0), tables), name).count() == 0
    assert stored(stage(spark, docs, tables), name).count() > len(CLEAN_DOC_IDS)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_limits_arrow_batch_bytes(spark, tables, name, stage):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"texts": [len(batch)], "bytes": [batch.nbytes]})

    session = spark.newSession()
    stage(session, read_table(session, tables, "documents").limit(0), tables)
    texts = session.range(1000, numPartitions=1).selectExpr(
        "repeat('word ', 2000) AS text"
    )
    row_counts, batch_bytes = zip(
        *rows(texts.mapInArrow(measure_batches, "texts bigint, bytes bigint"))
    )
    assert sum(row_counts) == 1000 and max(batch_bytes) <= CHUNK_BYTES


def test_existing_session_batch_limit_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    limit_batch_bytes(session)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"
