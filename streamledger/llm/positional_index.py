"""A positional inverted index stored as a regular table.

Texts are grouped into size-bounded segments, and word positions run consecutively across a segment.
The table has one ``(segment, term, positions)`` row per term and segment, which bounds the posting
list size even for the most frequent terms. Each segment also has a header row with an empty term:
``ids`` holds its text IDs, and ``positions`` holds their start offsets plus the final end offset.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from streamledger.llm.arrays import sizes_to_offsets, to_lists
from streamledger.llm.corpus import stored, sanitize_text
from streamledger.llm.words import CHUNK_BYTES, split_words, iter_text_chunks

BOUNDARY_TERM = ""
# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())


def build_index(
    texts: DataFrame,
    id_column: str,
    *,
    path: str | None = None,
    segment_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Index every word in the ``text`` column, write the index to ``path`` and read it back.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Null
    text has no words. Each row is indexed separately, even if IDs are duplicated. If ``path`` is
    omitted, the index is written to the shared directory.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment = TaskContext.get().partitionId() << 32
        for segment, chunk in enumerate(
            iter_text_chunks(batches, segment_bytes), first_segment
        ):
            words = split_words(chunk["text"], SEPARATORS)
            ids = to_lists(chunk["id"], [0, len(chunk)])
            yield _build_postings_batch(
                segment, pa.array([BOUNDARY_TERM]), words.bounds, [len(chunk) + 1], ids
            )

            sorted_postings = np.sort(
                words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
            )
            null_ids = pa.nulls(len(words.vocabulary), ids.type)
            yield _build_postings_batch(
                segment,
                words.vocabulary,
                sorted_postings,
                np.bincount(words.codes),
                null_ids,
            )

    input_df = texts.select(col(id_column).alias("id"), sanitize_text().alias("text"))
    id_type = input_df.schema["id"].dataType.simpleString()
    schema = f"segment bigint, term string, positions array<int>, ids array<{id_type}>"
    return stored(input_df.mapInArrow(index_partition, schema), "index", path)


def get_indexed_texts(index: DataFrame) -> DataFrame:
    """Return ``(segment, ordinal, id, n_words)`` for each text in the index."""
    starts = col("positions")
    ordinal = col("ordinal")
    n_words = (starts[ordinal + 1] - starts[ordinal]).alias("n_words")
    return (
        index.filter(col("term") == BOUNDARY_TERM)
        .select("segment", "positions", posexplode("ids").alias("ordinal", "id"))
        .select("segment", "ordinal", "id", n_words)
    )


def _build_postings_batch(
    segment: int, terms: pa.Array, positions, counts, ids: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "segment": np.full(len(terms), segment),
            "term": terms,
            "positions": to_lists(positions.astype(np.int32), sizes_to_offsets(counts)),
            "ids": ids,
        }
    )
