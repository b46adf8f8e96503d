"""Lexicon-based toxicity scoring with fuzzy matching for misspelled terms.

The lexicon is learned from labelled documents by selecting words that are much more frequent in
toxic ones. Each hit is weighted by term and edit distance, then multiplied by a context factor that
downweights quoted or reported speech and upweights language aimed at the reader. Logistic
regression maps the total evidence and its density to a probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    try_divide,
)

from streamledger.llm.abuse_context import (
    ContextWindow,
    TokenizedTexts,
    normalize_words,
)
from streamledger.llm.arrays import run_start_mask, to_lists
from streamledger.llm.corpus import stored, sanitize_text
from streamledger.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon
from streamledger.llm.jaccard_join import cluster_near_duplicates
from streamledger.llm.logistic import fit_logistic, sigmoid
from streamledger.llm.words import iter_text_chunks, iter_text_slices
from streamledger.plans.folds import total
from streamledger.plans.joins import (
    broadcast_if_small,
    hash_salt,
    with_group_aggregates,
)
from streamledger.plans.probes import EVERY_KEY
from streamledger.plans.scratch import materialize

TERM_LENGTH_RANGE = (3, 32)
# Thresholds for adding a word to the lexicon: the fraction of its documents that are toxic, and
# their log-likelihood ratio against the base rate.
MIN_PRECISION = 0.6
MIN_SIGNIFICANCE = 5.5
# A spelling's prior weight is the term's weight multiplied by this factor once per edit.
DECAY_PER_EDIT = 0.8
# Pseudo-count, in documents, for smoothing a spelling's weight towards that prior.
PRIOR_DOCUMENTS = 2.0
# Logistic coefficients used when there are no labels: intercept, evidence, density.
PRIOR_COEFFICIENTS = (-5.0, 2.0, 4.0)
PRIOR_STRENGTH = 1.0
# Log-scale bin width for the histogram of all labelled documents used to fit the calibration curve.
BIN_WIDTH = 0.05
HIT_STRUCT = "struct<spelling:int, context:double>"
HITS_SCHEMA = f"toxic boolean, share double, n_words bigint, hits array<{HIT_STRUCT}>"


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model. ``weights[term, edits]`` is a hit's evidence (0 to 1) in a neutral context."""

    terms: tuple[str, ...]
    lexicon: FuzzyLexicon
    weights: np.ndarray
    window: ContextWindow
    curve: np.ndarray

    def hits(
        self, tokenized: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each hit's word position, index into the flattened weights, and context factor."""
        term_ids, edits = self.lexicon.match(tokenized.vocabulary)
        positions = np.flatnonzero((term_ids != NO_TERM)[tokenized.words.codes])
        spellings = (term_ids * self.weights.shape[1] + edits)[
            tokenized.words.codes[positions]
        ]
        return positions, spellings, tokenized.context_factors(positions, self.window)


def fit_toxicity(
    labelled: DataFrame,
    *,
    known_terms: Sequence[str] = (),
    edit_lengths: Sequence[int] = (4, 8),
    window: ContextWindow = ContextWindow(),
) -> ToxicityModel:
    """Fit a toxicity model on all rows of ``text, toxic``, where a label of 1 means toxic.

    The lexicon contains ``known_terms`` plus the terms learned from the labels. A term is allowed
    one edit for each length threshold in ``edit_lengths`` that it meets, so ``(4, 8)`` allows two
    edits for terms of eight or more letters. Transposing adjacent letters counts as one edit.

    Rows with a null label are ignored. Duplicates and near-duplicates with the same label count as
    a single document. Unless both classes are present, training is skipped and only the known terms
    raise a score.
    """
    texts = stored(
        labelled.filter(col("toxic").isNotNull())
        .select(
            sanitize_text().alias("text"),
            (col("toxic").cast("int") == 1).alias("toxic"),
        )
        .distinct()
        .withColumn("doc_id", monotonically_increasing_id()),
        "labelled-texts",
    )
    examples = _with_sample_weights(texts)
    base_rate = examples.agg(try_divide(*_toxic_and_total_counts())).first()[0] or 0.0
    has_both_classes = 0 < base_rate < 1
    seed_terms = normalize_words(pa.array(known_terms, pa.string())).to_pylist()
    learned_weights = _learn_terms(examples, base_rate) if has_both_classes else {}
    term_weights = learned_weights | dict.fromkeys(filter(None, seed_terms), 1.0)

    terms = tuple(term_weights)
    max_edits = [sum(len(term) >= length for length in edit_lengths) for term in terms]
    weights = np.outer(
        list(term_weights.values()), DECAY_PER_EDIT ** np.arange(len(edit_lengths) + 1)
    )
    lexicon = FuzzyLexicon(terms, max_edits, swaps=True)
    model = ToxicityModel(terms, lexicon, weights, window, np.array(PRIOR_COEFFICIENTS))
    if not (has_both_classes and terms):
        return model
    hits = materialize(_find_labelled_hits(examples, model))
    model = replace(model, weights=_fit_term_weights(hits, weights, base_rate))
    return replace(model, curve=_fit_calibration_curve(hits, model.weights))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row independently on its full ``text``, adding or overwriting these columns:

    ``score``         probability that the text is toxic
    ``n_hits``        number of words that match a term
    ``n_misspelled``  number of hits with a nonzero edit distance
    ``n_quoted``      number of hits in quoted or reported speech

    Null or empty text scores the same as text without hits. Duplicate rows get the same result.
    """
    output_columns = ["score", "n_hits", "n_misspelled", "n_quoted"]

    def score_texts(texts: pa.Array) -> pa.Array:
        tokenized = TokenizedTexts(texts)
        positions, spellings, context = model.hits(tokenized)
        text_idx = tokenized.words.bounds.searchsorted(positions, "right") - 1
        weights = model.weights.ravel()[spellings]
        evidence = np.bincount(text_idx, weights * context, len(texts))
        score = sigmoid(_build_features(evidence, tokenized.words.counts) @ model.curve)
        masks = (True, spellings % model.weights.shape[1] > 0, context < 1)
        counts = [
            np.bincount(text_idx[(weights > 0) & mask], minlength=len(texts))
            for mask in masks
        ]
        return pa.StructArray.from_arrays([score, *counts], output_columns)

    @arrow_udf("score double, n_hits bigint, n_misspelled bigint, n_quoted bigint")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [score_texts(texts[rows]) for rows in iter_text_slices(texts)]
            )

    result = score_batches(sanitize_text())
    return docs.withColumns({name: result[name] for name in output_columns})


def _build_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, log evidence and log smoothed evidence per 100 words."""
    density = 100 * evidence / (n_words + 20)
    return np.stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(density)], axis=1
    )


def _with_sample_weights(texts: DataFrame) -> DataFrame:
    """Add the sample weight ``share``: ``1 / n`` for ``n`` near-duplicates with the same label."""
    clusters = cluster_near_duplicates(texts, count_links=False).select(
        "doc_id", "component_id"
    )
    members = materialize(clusters.join(texts.select("doc_id", "toxic"), "doc_id"))
    group_keys = ["component_id", "toxic"]
    size_agg = {"size": total(lit(1))}
    with_sizes = with_group_aggregates(
        members, group_keys, size_agg, hash_salt("doc_id"), hot=EVERY_KEY
    )
    duplicates = materialize(
        with_sizes.filter(col("size") > 1).select("doc_id", "size")
    )
    return texts.join(broadcast_if_small(duplicates), "doc_id", "left").select(
        "text", "toxic", (1 / coalesce("size", lit(1))).alias("share")
    )


def _weighted_doc_count(sample_weight: Column) -> Column:
    """Sum the sample weights, rounding so that the result does not depend on row order."""
    return F.round(F.sum(sample_weight), 9)


def _toxic_and_total_counts() -> tuple[Column, Column]:
    weight = col("share")
    return _weighted_doc_count(weight * col("toxic").cast("int")), _weighted_doc_count(
        weight
    )


def _learn_terms(examples: DataFrame, base_rate: float) -> dict[str, float]:
    """Map each predictive word to its normalized lift over the base rate, most significant first."""
    toxic, clean = col("toxic"), col("clean")
    precision = try_divide(toxic, toxic + clean)
    significance = toxic * log(precision / base_rate) + coalesce(
        clean * log((1 - precision) / (1 - base_rate)), lit(0.0)
    )
    rows = (
        examples.mapInArrow(
            _document_frequencies, "word string, toxic double, clean double"
        )
        .groupBy("word")
        .agg(
            _weighted_doc_count(toxic).alias("toxic"),
            _weighted_doc_count(clean).alias("clean"),
        )
        .withColumn("significance", significance)
        .filter(precision >= max(MIN_PRECISION, (1 + base_rate) / 2))
        .filter(col("significance") >= MIN_SIGNIFICANCE)
        .collect()
    )
    rows.sort(key=lambda row: (-row.significance, row.word))
    return {
        row.word: _lift(row.toxic, row.toxic + row.clean, base_rate, 0.0)
        for row in rows
    }


def _lift(
    toxic_count: float, doc_count: float, base_rate: float, prior: float
) -> float:
    excess = (toxic_count - doc_count * base_rate) / (1 - base_rate)
    return max(0.0, (excess + PRIOR_DOCUMENTS * prior) / (doc_count + PRIOR_DOCUMENTS))


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        tokenized = TokenizedTexts(chunk["text"])
        encoded = tokenized.vocabulary.dictionary_encode()
        words = encoded.dictionary
        codes = encoded.indices.to_numpy()[tokenized.words.codes]
        pairs = np.sort(tokenized.words.text_numbers * len(words) + codes)
        text_idx, word_idx = np.divmod(pairs[run_start_mask(pairs)], len(words))
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[text_idx]
        weights = chunk["share"].to_numpy()[text_idx]
        word_lengths = pc.utf8_length(words).to_numpy()
        yield pa.record_batch(
            {
                "word": words,
                "toxic": np.bincount(word_idx, weights * is_toxic, len(words)).astype(
                    float
                ),
                "clean": np.bincount(word_idx, weights * ~is_toxic, len(words)).astype(
                    float
                ),
            }
        ).filter(
            (word_lengths >= TERM_LENGTH_RANGE[0])
            & (word_lengths <= TERM_LENGTH_RANGE[1])
        )


def _find_labelled_hits(examples: DataFrame, model: ToxicityModel) -> DataFrame:
    def find_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            tokenized = TokenizedTexts(chunk["text"])
            positions, spellings, context = model.hits(tokenized)
            hits = pa.StructArray.from_arrays(
                [spellings, context], ["spelling", "context"]
            )
            yield pa.record_batch(
                {
                    "toxic": chunk["toxic"],
                    "share": chunk["share"],
                    "n_words": tokenized.words.counts,
                    "hits": to_lists(
                        hits, positions.searchsorted(tokenized.words.bounds)
                    ),
                }
            )

    return examples.mapInArrow(find_hits, HITS_SCHEMA)


def _fit_term_weights(
    hits: DataFrame, prior_weights: np.ndarray, base_rate: float
) -> np.ndarray:
    """Update the prior weights from the labels, so fuzzy matches on benign words get weight 0."""
    spelling_counts = (
        hits.withColumn("spelling", explode(array_distinct("hits.spelling")))
        .groupBy("spelling")
        .agg(*_toxic_and_total_counts())
    )
    weights = prior_weights.flatten()
    for spelling, toxic_count, doc_count in spelling_counts.take(prior_weights.size):
        weights[spelling] = _lift(toxic_count, doc_count, base_rate, weights[spelling])
    return weights.reshape(prior_weights.shape)


def _fit_calibration_curve(hits: DataFrame, weights: np.ndarray) -> np.ndarray:
    weight_lookup = from_json(lit(str(weights.ravel().tolist())), "array<double>")
    evidence = aggregate(
        "hits",
        lit(0.0),
        lambda acc, hit: acc + weight_lookup[hit.spelling] * hit.context,
    )
    histogram = hits.groupBy(
        F.round(log1p(evidence) / BIN_WIDTH).alias("evidence"),
        F.round(log1p("n_words") / BIN_WIDTH).alias("length"),
        "toxic",
    ).agg(_weighted_doc_count(col("share")))
    evidence_bin, length_bin, labels, counts = np.array(histogram.collect(), float).T
    features = _build_features(
        np.expm1(evidence_bin * BIN_WIDTH), np.expm1(length_bin * BIN_WIDTH)
    )
    return fit_logistic(
        features, labels, counts, np.array(PRIOR_COEFFICIENTS), PRIOR_STRENGTH
    )
