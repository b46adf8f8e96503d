"""Test that sequence packing preserves every document's token IDs and adds little padding."""

import pickle
import random
import zlib
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streamledger.llm import tokenizing
from streamledger.llm.packing import (
    assemble_sequences,
    place_pieces,
    shortest_pack_first,
)
from streamledger.llm.queries import TOKENIZER, packed_pieces
from streamledger.llm.tokenizing import (
    DIVIDER,
    TOKEN,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.builders import make_df
from tests.compare import rows
from tests.llm.samples import (
    TEXTS_SCHEMA,
    documents,
    generate_text,
    records,
    add_conflicting_columns,
)


def encode_texts(tokenizer_name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_packing_matches_per_piece_packing(histogram):
    sequence_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if not sequence_lengths or min(sequence_lengths) + length > 24:
            sequence_lengths.append(0)
        sequence_lengths[sequence_lengths.index(min(sequence_lengths))] += length

    patterns = shortest_pack_first(histogram, 24)
    placed_counts = Counter()
    for pattern in patterns:
        placed_counts.update(
            {length: count * pattern.sequences for length, count in pattern.runs}
        )
    assert placed_counts == histogram
    assert sorted(p.used for p in patterns for _ in range(p.sequences)) == sorted(
        sequence_lengths
    )
    assert len(patterns) <= 2 * len(histogram)


def test_packs_a_billion_equal_length_pieces_optimally():
    assert (
        sum(p.sequences for p in shortest_pack_first({100: 10**9}, 2048)) == 10**9 // 20
    )


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_packed_sequences_round_trip_every_document(as_if_large, name):
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randint(0, 40)) for _ in range(80)] + [
        "the same"
    ] * 40
    texts += [None, "", " \n", generate_text(rng, 30_000), "x" * 3000]
    texts += ["It's 12\u00a0ΟΔΟΣ e\u0301 \u0301\x1c😀"]
    texts += ["a<|endoftext|>b <|ENDOFTEXT|> \0"]
    docs = documents(as_if_large, texts)
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(name), end_id=1, capacity=96
    )
    parts_by_doc = defaultdict(dict)
    for sequence in records(assemble_sequences(place_pieces(pieces, 96), 96, pad_id=7)):
        ids, n_tokens = np.frombuffer(sequence["ids"], TOKEN), sequence["n_tokens"]
        assert len(ids) == (n_tokens if n_tokens.bit_count() == 1 else 96) and set(
            ids[n_tokens:]
        ) <= {7}
        parts = np.split(ids[:n_tokens], np.cumsum(sequence["lengths"])[:-1])
        for doc_id, start, part in zip(sequence["doc_ids"], sequence["starts"], parts):
            parts_by_doc[doc_id][start] = part
    rebuilt = [
        np.concatenate([parts_by_doc[n][offset] for offset in sorted(parts_by_doc[n])])
        for n in range(len(texts))
    ]
    assert [list(ids) for ids in rebuilt] == encode_texts(name, texts)


@pytest.mark.parametrize("rare_parts", [[], [DIVIDER, f" {DIVIDER} "]])
def test_batched_word_encoding_matches_reference_tokenizer(spark, rare_parts):
    # Synthetic text with words that encode to no tokens, several words' tokens or a special token.
    rng = random.Random(5)
    parts = [
        *"aBéΣİß中😀7.!'  \n\x1c\x85\u00a0\u0301\u2028",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(400)]
    texts += ["".join(rng.choices(parts + rare_parts, k=60)) for _ in range(20)]
    docs = documents(spark, texts)
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), end_id=1, capacity=512
    )
    actual = {
        row["doc_id"]: list(np.frombuffer(row["ids"], TOKEN)) for row in records(pieces)
    }
    assert actual == dict(enumerate(encode_texts(TOKENIZER, texts)))


def test_query_packs_sample_data_without_gaps_and_with_little_padding(spark, data_root):
    table = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pydict()
    ids_by_doc = dict(zip(table["doc_id"], encode_texts(TOKENIZER, table["text"])))
    sequence_lengths = Counter()
    doc_lengths = Counter()
    pieces = records(packed_pieces(spark, str(data_root / "sf0.01")))
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids, start = ids_by_doc[piece["doc_id"]], piece["start"]
        assert (start, piece["doc_tokens"]) == (doc_lengths[piece["doc_id"]], len(ids))
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(ids[start:][: piece["length"]], TOKEN)
        )
        doc_lengths[piece["doc_id"]] += piece["length"]
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


def test_packing_preserves_duplicate_rows_and_null_ids(spark):
    docs = add_conflicting_columns(
        make_df(spark, [(None, "a"), (1, "a"), (1, "a")], TEXTS_SCHEMA), "length", "ids"
    )
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), end_id=1, capacity=4
    )
    placed = place_pieces(
        add_conflicting_columns(pieces, "offset", "rank", "_piece"), 4
    )
    assert rows(placed, "doc_id", "sequence_id", "offset") == [
        (None, 0, 0),
        (1, 0, 2),
        (1, 1, 0),
    ]
    assert rows(assemble_sequences(place_pieces(pieces.limit(0), 4), 4)) == []
    with pytest.raises(ValueError, match="from 1 to 1"):
        place_pieces(pieces, 1)


def test_place_pieces_does_not_use_python_workers(spark):
    pieces = spark.range(6).selectExpr(
        "id AS doc_id", "0L AS start", "id % 3 + 1 AS length"
    )
    with patch.object(spark.sparkContext, "parallelize", side_effect=AssertionError):
        placed = place_pieces(pieces, 4)
        assert rows(placed.groupBy("sequence_id").sum("length")) == [
            (0, 4),
            (1, 4),
            (2, 4),
        ]


def test_cache_insert_does_not_copy_existing_entries(monkeypatch):
    monkeypatch.setattr(tokenizing, "BLOCK_BYTES", 1 << 10, raising=False)
    encoder = tokenizing._Encoder(
        Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    )
    warmup_text = " ".join(f"{n:0100}" for n in range(3000))
    encoder.encode(pa.array([warmup_text]))
    bytes_allocated = pa.default_memory_pool().total_bytes_allocated
    bytes_before = bytes_allocated()
    encoder.encode(pa.array(["another"]))
    assert bytes_allocated() - bytes_before < len(warmup_text) / 4


@pytest.mark.parametrize("cache_bytes", [0, 3000, 1 << 20])
def test_token_ids_are_independent_of_cache_state(monkeypatch, cache_bytes):
    monkeypatch.setattr(tokenizing, "BLOCK_BYTES", 1 << 10, raising=False)
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", cache_bytes)
    encoder = tokenizing._Encoder(
        Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    )
    rng = random.Random(6)
    chunks = [
        [generate_text(rng, rng.randint(0, 30)) for _ in range(3)] for _ in range(30)
    ]
    for texts in [[""], *chunks, [" ", "<|endoftext|>"], [""], *chunks]:
        ids, counts = encoder.encode(pa.array(texts))
        actual = [
            [*doc_tokens, 1] for doc_tokens in np.split(ids, np.cumsum(counts)[:-1])
        ]
        assert actual == encode_texts(TOKENIZER, texts)


def test_executors_can_unpickle_broadcast_without_this_package(spark):
    with patch.object(spark.sparkContext, "broadcast") as broadcast:
        broadcast.return_value = None
        tokenize_into_pieces(
            documents(spark, []),
            resolve_tokenizer_path(TOKENIZER),
            end_id=1,
            capacity=4,
        )
    assert b"streamledger" not in pickle.dumps(broadcast.call_args.args)
