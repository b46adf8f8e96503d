"""Vectorized word tokenization over UTF-8 bytes."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streamledger.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    from_blobs,
    parent_indices,
    to_blobs,
)

WHITE_SPACE = b" \t\n\v\f\r"
# Bytes of text that a task processes at a time. Memory usage is about 20 times this size.
CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_numbers(self) -> np.ndarray:
        return parent_indices(self.counts)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, *, lower: bool = True
) -> TokenizedTexts:
    """Split non-null texts on spaces and ASCII ``separators``; ``lower`` lowercases ASCII only."""
    byte_map = bytes.maketrans(separators, b" " * len(separators))
    padded = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    joined, sizes = from_blobs(padded, np.uint8)
    data = joined.tobytes().translate(byte_map.lower() if lower else byte_map)

    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    word_bytes = np.frombuffer(data.translate(None, b" "), np.uint8)
    encoded = to_blobs(word_bytes, sizes_to_offsets(ends - starts)).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary.view(pa.string()),
        encoded.indices.to_numpy(),
        np.searchsorted(starts, sizes_to_offsets(sizes)),
    )


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` each; an oversized text gets its own slice."""
    return bounded_slices(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"], max_bytes):
            yield batch[rows]
