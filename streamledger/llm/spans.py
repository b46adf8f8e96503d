"""Findings as lists of ``(kind, start, end, score, by_rule)`` spans with code point offsets."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, size, transform


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def count_spans(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def redact_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans merge and take the first span's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def drop_covered_spans(candidates: list[Span], existing: list[Span]) -> list[Span]:
    """Return the candidates not fully contained in any existing span, sorted by start offset."""
    remaining = sorted(existing, key=lambda span: -span.start)
    max_end = 0
    uncovered = []
    for candidate in sorted(candidates, key=lambda span: span.start):
        while remaining and remaining[-1].start <= candidate.start:
            max_end = max(max_end, remaining.pop().end)
        if candidate.end > max_end:
            uncovered.append(candidate)
    return uncovered
