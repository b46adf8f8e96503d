"""Tokenize documents and split the token ids into pieces that each fit in one sequence."""

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from streamledger.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    to_blobs,
    to_lists,
)
from streamledger.llm.corpus import sanitize_text
from streamledger.llm.words import split_words, iter_text_chunks

TOKEN = np.dtype("<u4")
CACHE_BYTES = 64 << 20
# Once a cache block reaches this size, it is never appended to or copied again.
BLOCK_BYTES = 1 << 20
WORDS_PER_CALL = 256
# Sample text for detecting whether a tokenizer is sensitive to whitespace between words.
SPACING_PROBE = "One two,  3 4\tfive\n\nsix's \x01 (seven) "
# A separator that is rare in text. Its id marks word boundaries when words are encoded together.
DIVIDER = "\x01"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, *, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize texts into ``(doc_id, start, length, doc_tokens, ids)`` rows, one per piece.

    Each document ends with ``end_id`` and is split only after every ``capacity`` ids. ``ids`` holds
    little-endian unsigned 32-bit integers. A null text is treated as empty and yields only
    ``end_id``. Every row is a document, even if its ``doc_id`` is null or duplicated. Other columns
    are ignored.

    The tokenizer is loaded on the driver and broadcast to the executors. If it ignores whitespace
    between words, each worker caches a word's ids the first time it encodes that word.
    """
    # A worker process deserializes a broadcast once, so its tasks can share an encoder and cache.
    sc = docs.sparkSession.sparkContext
    broadcast = sc.broadcast({"tokenizer": Tokenizer.from_file(tokenizer_path)})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _Encoder(broadcast.value["tokenizer"])
        for chunk in iter_text_chunks(batches):
            ids, counts = broadcast.value["encoder"].encode(chunk["text"])
            # Arrow's pool would otherwise retain freed memory, which numpy and the JVM cannot use.
            pa.default_memory_pool().release_unused()
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            piece_counts = -(-counts // capacity)
            doc_indices = parent_indices(piece_counts)
            starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
            lengths = np.minimum(capacity, counts[doc_indices] - starts)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": counts[doc_indices],
                    "ids": to_blobs(ids, sizes_to_offsets(lengths)),
                }
            )

    texts = docs.select(docs["doc_id"].cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


class _Encoder:
    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = chain.from_iterable(map(self._ids_of, SPACING_PROBE.split()))
        self._ignores_spacing = list(per_word_ids) == self._ids_of(SPACING_PROBE)
        self._divider_ids = self._ids_of(DIVIDER)
        self._narrow_id = np.min_scalar_type(
            max(tokenizer.get_vocab().values(), default=0)
        )
        self._cache: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        if not self._ignores_spacing:
            return self._one_by_one(texts.to_pylist())
        words = split_words(texts, lower=False)
        ids = self._id_lists(words.vocabulary).take(words.codes)
        counts = np.diff(ids.offsets.to_numpy()[words.bounds]).astype(np.int64)
        return ids.flatten().to_numpy().astype(TOKEN), counts

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _one_by_one(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [np.array(self._ids_of(text), TOKEN) for text in texts]
        return np.concatenate(encoded), np.array([len(ids) for ids in encoded])

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in one call, falling back to ``_one_by_one`` if the divider is ambiguous."""
        if len(self._divider_ids) == 1:
            ids = np.array(self._ids_of(f" {DIVIDER} ".join([*words, ""])), TOKEN)
            ends = np.flatnonzero(ids == self._divider_ids[0])
            if len(ends) == len(words):
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        return self._one_by_one(words)

    def _id_lists(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each of the distinct ``words``, caching any new ones."""
        if sum(block.nbytes for block in self._cache) > CACHE_BYTES:
            self._cache.clear()
        cached_words = pa.chunked_array(
            [block["word"] for block in self._cache], pa.string()
        )
        # Build the hash table on the input words, the smaller side, and probe it with the cache.
        indices = pc.index_in(cached_words, words)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)

        new_block = self._new_block(words.take(misses))
        cached_ids = pa.chunked_array(
            [block["ids"] for block in self._cache], new_block["ids"].type
        )
        id_lists = pa.concat_arrays(
            [*cached_ids.filter(indices.is_valid()).chunks, new_block["ids"]]
        )
        if self._cache and self._cache[-1].nbytes < BLOCK_BYTES:
            new_block = pa.concat_batches([self._cache.pop(), new_block])
        self._cache.append(new_block)
        return id_lists.take(np.argsort(np.concatenate([hits, misses])))

    def _new_block(self, words: pa.Array) -> pa.RecordBatch:
        """Build a ``word, ids`` cache block using the smallest dtype that fits the vocabulary."""
        all_ids = [np.zeros(0, self._narrow_id)]
        sizes = np.zeros(len(words), np.int32)
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = slice(start, start + WORDS_PER_CALL)
            ids, sizes[batch] = self._together(
                words[batch].to_numpy(zero_copy_only=False).tolist()
            )
            all_ids.append(ids.astype(self._narrow_id))
        id_lists = to_lists(np.concatenate(all_ids), sizes_to_offsets(sizes))
        return pa.record_batch({"word": words, "ids": id_lists})
