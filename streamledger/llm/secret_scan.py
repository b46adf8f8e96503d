"""Detect and redact credentials using regex rules and a character-level neural network."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from streamledger.llm.corpus import sanitize_text
from streamledger.llm.secret_rules import KINDS, SEARCH_BYTES, search
from streamledger.llm.secret_training import SecretModel, extract_context_window
from streamledger.llm.spans import Span, redact_spans
from streamledger.llm.words import iter_text_slices

SPANS_SCHEMA = (
    "array<struct<kind:string, start:int, end:int, score:double, by_rule:boolean>>"
)


def find_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """Scan each row's full ``text`` for secrets, adding or replacing the ``spans`` column.

    Matches of the ``assign``, ``access`` and ``hex`` rules are always included. The model scores
    all other candidates in context, and those that meet its threshold are added as ``learned``,
    with their probability as the score. Without a model only the rules apply. Spans are sorted by
    start and then by kind. Null or empty text has no spans, and duplicate rows get the same spans.
    """

    @arrow_udf(SPANS_SCHEMA)
    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span_fields = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        spans_type = pa.list_(
            pa.struct({**span_fields, "score": pa.float64(), "by_rule": pa.bool_()})
        )
        for texts in batches:
            findings = (scores.items() for _, scores in _scan(texts, model))
            rows = [
                [(*span, score, span.kind in KINDS) for span, score in scored_spans]
                for scored_spans in findings
            ]
            yield pa.array(rows, spans_type)

    return docs.withColumn("spans", detect_spans(sanitize_text()))


def redact_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """Replace each secret in the ``text`` column with a placeholder such as ``[ACCESS]``.

    Text without secrets, including null, is unchanged and is not serialized back to the JVM.
    """

    @arrow_udf("string")
    def redact_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            findings = _scan(texts, model)
            redacted = [
                redact_spans(text, spans) if spans else None for text, spans in findings
            ]
            yield pa.array(redacted, pa.string())

    return docs.withColumn("text", coalesce(redact_texts(sanitize_text()), "text"))


def _scan(
    texts: pa.Array, model: SecretModel | None
) -> Iterator[tuple[str, dict[Span, float]]]:
    """Yield each text with a span-to-score mapping. Model inference is batched across texts."""
    for batch in iter_text_slices(texts, SEARCH_BYTES):
        findings, candidates, contexts = [], [], []
        for text, matches, candidate_spans in search(
            texts[batch], with_candidates=model is not None
        ):
            scores = {span: 1.0 for span, _ in matches}
            findings.append((text, scores))
            candidates += [(scores, bounds) for bounds in candidate_spans]
            contexts += [
                extract_context_window(text, start, end)
                for start, end in candidate_spans
            ]
        for index, probability in model.secrets(contexts) if model else ():
            scores, bounds = candidates[index]
            scores[Span("learned", *bounds)] = probability
        for text, scores in findings:
            yield text, dict(sorted(scores.items(), key=lambda entry: entry[0].start))
