"""Compression-based language identification.

Each language has a raw-content zstandard dictionary of its most frequent words. A text is assigned
the language whose dictionary gives the smallest compressed size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from streamledger.llm.corpus import hash_sample, sanitize_text

UNDETERMINED = "und"
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"
# Scripts without spaces produce long runs of letters, so split them into shorter entries.
DICTIONARY_ENTRY_PATTERN = r"\p{L}[\p{L}\p{M}]{0,31}"
# Without compressible padding, short texts are stored raw and have the same size in every language.
PADDING = b" " * 48
COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "window_log": 20,
    "hash_log": 16,
    "chain_log": 15,
    "search_log": 2,
    "min_match": 4,
    "target_length": 8,
}
# Compress long texts in frames so that matches within the text don't outweigh dictionary matches.
FRAME_BYTES = 8 << 10
RESULT_SCHEMA = "lang_pred string, score double, margin double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Compression dictionary content for each language, most frequent language first."""

    dictionaries: dict[str, bytes]


def fit_language_model(
    docs: DataFrame,
    *,
    sample_documents: int = 2000,
    dictionary_words: int = 8192,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model for the ``max_languages`` most frequent languages in ``doc_id, text, lang``.

    About ``sample_documents`` documents per language are sampled by hash. Rows with a null language
    or no letters contribute no words, and duplicate texts count once. Regardless of corpus size,
    the model stores at most ``dictionary_words`` words of up to 32 letters per language.
    """
    labelled = docs.filter(col("lang").isNotNull()).select("doc_id", "text", "lang")
    language_counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    frequency_window = Window.partitionBy("lang").orderBy(
        desc("texts"), xxhash64("word")
    )
    words = regexp_extract_all(lower("text"), lit(DICTIONARY_ENTRY_PATTERN), 0)
    vocabularies = (
        labelled.join(broadcast(language_counts.limit(max_languages)), "lang")
        .filter(hash_sample(sample_documents / col("count"), "doc_id", "text"))
        .select("lang", "count", sanitize_text().alias("text"))
        .distinct()
        .select("lang", "count", explode(array_distinct(words)).alias("word"))
        .groupBy("lang", "count", "word")
        .agg(count("*").alias("texts"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= dictionary_words)
        .groupBy("lang", "count")
        # The end of a dictionary is cheapest to reference, so put the most frequent words last.
        .agg(
            sort_array(collect_list(struct("rank", "word")), False)["word"].alias(
                "words"
            )
        )
        .collect()
    )
    vocabularies.sort(key=lambda row: (-row["count"], row.lang))
    return LanguageModel(
        {row.lang: " ".join(row.words).encode() + b" " * 8 for row in vocabularies}
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, min_margin: float = 0.01
) -> DataFrame:
    """Predict each row's language from ``text`` alone, adding or replacing these columns:

    ``lang_pred``  language with the smallest compressed size; ties go to the more frequent one
    ``score``      its softmax weight, from 0 to 1, where smaller sizes get higher weights
    ``margin``     size reduction relative to the second-best language
    ``rejected``   whether the margin is below ``min_margin``, indicating low confidence

    Texts that are null or have no letters are labelled ``und`` with score and margin 0, and are
    rejected. The same applies to every text if the model is empty. A single-language model gives a
    margin of 1. Each distinct word in the full text counts once. Duplicate rows get the same
    prediction.
    """

    @arrow_udf(RESULT_SCHEMA)
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _Classifier(model)
        for texts in batches:
            languages, scores, margins = zip(
                *(classifier.vote(text.as_py()) for text in texts)
            )
            rejected = (np.array(margins) < min_margin) | (np.array(scores) == 0)
            yield pa.StructArray.from_arrays(
                [languages, scores, margins, rejected], field_names
            )

    field_names = [field.split()[0] for field in RESULT_SCHEMA.split(", ")]
    prediction = classify(sanitize_text())
    return docs.withColumns({name: prediction[name] for name in field_names})


class _Classifier:
    def __init__(self, model: LanguageModel) -> None:
        self._languages = list(model.dictionaries)
        self._word = regex.compile(WORD_PATTERN)
        self._compressors = [
            _build_compressor(content) for content in model.dictionaries.values()
        ]
        self._overhead = self._frame_sizes(b" ")

    def vote(self, text: str) -> tuple[str, float, float]:
        """Return the predicted ``(language, score, margin)`` for a text."""
        words = dict.fromkeys(self._word.findall(text.lower()))
        if not words or not self._languages:
            return UNDETERMINED, 0.0, 0.0
        if len(self._languages) == 1:
            return self._languages[0], 1.0, 1.0
        data = b" " + " ".join(words).encode()
        frames = (
            data[start : start + FRAME_BYTES]
            for start in range(0, len(data), FRAME_BYTES)
        )
        sizes = sum(self._frame_sizes(frame) - self._overhead for frame in frames)
        best, second = np.maximum(np.sort(sizes)[:2], 1)
        weights = np.exp((sizes.min() - sizes) / best**0.25)
        return (
            self._languages[sizes.argmin()],
            float(1 / weights.sum()),
            float(1 - best / second),
        )

    def _frame_sizes(self, data: bytes) -> np.ndarray:
        padded = data + PADDING
        return np.array(
            [len(compressor.compress(padded)) for compressor in self._compressors]
        )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**COMPRESSION_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
