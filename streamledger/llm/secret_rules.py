"""Regex-based secret detection, and extraction of other candidate secrets."""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streamledger.llm.arrays import sizes_to_offsets, concat_ranges
from streamledger.llm.spans import Span

KINDS = ("assign", "access", "hex")
KEYWORDS = "password|passwd|secret|token|api_?key"
ASSIGNMENT = re.compile(
    rf"""({KEYWORDS})["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED_VALUE_LENGTH = 6
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile("[0-9a-f]{24,}")
# A text that does not match this prefilter cannot match any rule.
PREFILTER_PATTERN = f"(?i:{KEYWORDS})[\"']? *[:=]|AKIA|[0-9a-f]{{24}}"
MIN_KEY_LENGTH = 16
MAX_PADDING_LENGTH = 2
KEY_CHARACTER = "[A-Za-z0-9+/_-]"
# A long run of base64 or base64url characters, with optional padding.
CANDIDATE = re.compile(
    f"{KEY_CHARACTER}{{{MIN_KEY_LENGTH},}}+={{0,{MAX_PADDING_LENGTH}}}"
)
MIN_PASSWORD_LENGTH = 6
# Delimits the values within a token: a URL's scheme and user, or a field name.
VALUE_DELIMITER = re.compile(
    r"""(?<![\w+.-])[\w+.-]++://[^:/@]*+:(?![0-9]++(?:/|$))"""
    r"""|(?:^|[;&,?{(])["']?[A-Za-z_.-]{2,}+["']?[:=](?!//)"""
)
# Symbols, digits, and Latin, Greek and Cyrillic letters.
VISIBLE_CODE_POINTS = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("ԯ") + 1)]
SMALL, CAPITAL, DIGIT, SIGN, KEY, PADDING, SEPARATOR, CLAUSE_END, OPENING, CLOSING = (
    1 << bit for bit in range(10)
)
CHAR_FLAG_PATTERNS = {
    SMALL: r"[^\W\d_A-Z]",
    CAPITAL: "[A-Z]",
    DIGIT: "[0-9]",
    SIGN: r"[\W_]",
    KEY: KEY_CHARACTER,
    PADDING: "=",
    SEPARATOR: "[:=]",
    CLAUSE_END: "[.,;:]",
    OPENING: r"""["'`(\[{<«]""",
    CLOSING: r"""["'`)\]}>».,;:]""",
}
# Bytes of text searched per batch. Memory usage is about 20 times this size.
SEARCH_BYTES = 1 << 20


def _build_char_flag_table() -> np.ndarray:
    """Build a lookup table from code point to character class flags.

    Only visible characters have flags set. The last entry covers all higher code points.
    """
    table = np.zeros(VISIBLE_CODE_POINTS[-1] + 2, np.uint16)
    for flag, pattern in CHAR_FLAG_PATTERNS.items():
        table[
            list(map(ord, re.findall(pattern, "".join(map(chr, VISIBLE_CODE_POINTS)))))
        ] |= flag
    return table


CHAR_FLAGS = _build_char_flag_table()


def search(
    texts: pa.Array, *, with_candidates: bool = True
) -> Iterator[tuple[str, list[tuple[Span, int]], list[list[int]]]]:
    """Return each text with its ``find_rule_matches`` result and candidate ``[start, end]`` pairs.

    Texts must be non-null. Candidates never contain a newline, so the texts are joined with
    newlines and searched together.
    """
    strings = texts.to_pylist()
    prefilter_hits = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    matches = [
        find_rule_matches(text) if hit else []
        for text, hit in zip(strings, prefilter_hits)
    ]
    text_offsets = sizes_to_offsets([len(text) + 1 for text in strings])
    rule_spans = _to_span_array(
        [
            (offset + span.start, offset + span.end)
            for offset, text_matches in zip(text_offsets, matches)
            for span, _ in text_matches
        ]
    )
    candidates = (
        _find_candidates("\n".join(strings), rule_spans)
        if with_candidates
        else _to_span_array([])
    )
    bounds = np.searchsorted(candidates[:, 0], text_offsets)
    relative_spans = (
        candidates - np.repeat(text_offsets[:-1], np.diff(bounds))[:, None]
    ).tolist()
    return zip(
        strings,
        matches,
        (relative_spans[low:high] for low, high in pairwise(bounds.tolist())),
    )


def find_rule_matches(text: str) -> list[tuple[Span, int]]:
    """Return ``(span, value start)`` for each rule's leftmost non-overlapping matches.

    Results are sorted by start and then by kind. The span of an assignment includes its keyword.
    """
    matches = [
        (Span("assign", *match.span()), match.start(2))
        for match in ASSIGNMENT.finditer(text)
        if len(match[2]) >= MIN_ASSIGNED_VALUE_LENGTH
    ]
    for kind, pattern in (("access", ACCESS_KEY), ("hex", HEX_KEY)):
        matches += [
            (Span(kind, *match.span()), match.start())
            for match in pattern.finditer(text)
        ]
    return sorted(matches, key=lambda pair: pair[0].start)


def _find_candidates(text: str, rule_spans: np.ndarray) -> np.ndarray:
    """Return possible key and password spans not contained in a rule span, sorted by start."""
    # Pad with spaces so that each step can safely index just past the end of a span.
    flags = CHAR_FLAGS.take(
        np.frombuffer(f"{text}  ".encode("utf-32-le"), np.uint32), mode="clip"
    )
    key_spans = _find_runs(flags & KEY > 0, MIN_KEY_LENGTH)
    for _ in range(MAX_PADDING_LENGTH):
        key_spans[:, 1] += flags[key_spans[:, 1]] & PADDING > 0
    mixed_spans = _find_mixed_class_values(text, flags, _tokens(flags))
    # Ignore leading and trailing symbols when deduplicating against spans already found.
    stripped_spans = _strip_spans(flags, mixed_spans, SIGN, SIGN)
    candidates = _sort_by_start(
        key_spans,
        mixed_spans[
            _is_uncovered(stripped_spans, _sort_by_start(key_spans, rule_spans))
        ],
    )
    return candidates[_is_uncovered(candidates, _sort_by_start(rule_spans))]


def _tokens(flags: np.ndarray) -> np.ndarray:
    """Return runs of visible characters long enough to be passwords, excluding plain words.

    A plain word may be capitalised and may end with a punctuation mark.
    """
    runs = _find_runs(flags > 0, MIN_PASSWORD_LENGTH)
    starts, ends = runs.T
    is_capitalised = flags[starts] & CAPITAL > 0
    ends_clause = flags[ends - 1] & CLAUSE_END > 0
    inner_flags = _aggregate_span_flags(
        flags, starts + is_capitalised, ends - ends_clause
    )
    return runs[inner_flags & (CAPITAL | DIGIT | SIGN) > 0]


def _find_mixed_class_values(
    text: str, flags: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Find each token's values that mix character classes. If none do, check the whole token."""
    delimited_tokens = tokens[
        _aggregate_span_flags(flags, *tokens.T) & SEPARATOR > 0
    ].tolist()
    values = _filter_mixed_class_spans(
        flags,
        _to_span_array(
            [
                span
                for token in delimited_tokens
                for span in _iter_value_spans(text, *token)
            ]
        ),
    )
    matched_indices = np.searchsorted(tokens[:, 0], values[:, 0], "right") - 1
    return _sort_by_start(
        values,
        _filter_mixed_class_spans(flags, np.delete(tokens, matched_indices, axis=0)),
    )


def _iter_value_spans(
    text: str, token_start: int, token_end: int
) -> Iterator[tuple[int, int]]:
    """Yield the spans between a token's delimiters. A URL's password ends at the last ``@``."""
    token = text[token_start:token_end]
    start, in_url = 0, False
    for delimiter in [*VALUE_DELIMITER.finditer(token), None]:
        end = delimiter.start() if delimiter else len(token)
        at_index = token.rfind("@", start, end) if in_url else -1
        yield token_start + start, token_start + (end if at_index < 0 else at_index)
        if delimiter:
            start = delimiter.end()
            in_url = "://" in delimiter[0]


def _filter_mixed_class_spans(flags: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Keep spans that are long enough to be passwords and mix at least two character classes.

    The classes are lowercase, uppercase (after the first character), digits and symbols.
    Surrounding quotes and brackets are stripped, unless that would make the span too short.
    """
    spans = spans[spans[:, 1] - spans[:, 0] >= MIN_PASSWORD_LENGTH]
    stripped_spans = _strip_spans(flags, spans, OPENING, CLOSING)
    starts, ends = stripped_spans.T
    classes = _aggregate_span_flags(flags, starts, ends) & (SMALL | DIGIT | SIGN)
    classes |= _aggregate_span_flags(flags, starts + 1, ends) & CAPITAL
    candidates = np.where(
        np.diff(stripped_spans) >= MIN_PASSWORD_LENGTH, stripped_spans, spans
    )
    return candidates[np.bitwise_count(classes) >= 2]


def _to_span_array(pairs: list[tuple[int, int]]) -> np.ndarray:
    """Convert ``(start, end)`` pairs to an array with one row per span."""
    return np.array(pairs, np.int64).reshape(-1, 2)


def _sort_by_start(*span_arrays: np.ndarray) -> np.ndarray:
    spans = np.concatenate(span_arrays)
    return spans[np.argsort(spans[:, 0], kind="stable")]


def _find_runs(mask: np.ndarray, min_length: int) -> np.ndarray:
    runs = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2)
    return runs.compress(runs[:, 1] - runs[:, 0] >= min_length, axis=0)


def _aggregate_span_flags(
    flags: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the bitwise OR of the character flags in each span. Spans must be sorted."""
    span_flags = np.bitwise_or.reduceat(
        flags, np.stack([starts, ends], axis=1).ravel()
    )[::2]
    return np.where(starts < ends, span_flags, 0)


def _strip_spans(
    flags: np.ndarray, spans: np.ndarray, leading_flags: int, trailing_flags: int
) -> np.ndarray:
    """Strip leading and trailing characters with the given flags from sorted, disjoint spans."""
    starts, ends = spans.T
    positions = concat_ranges(starts, ends - starts)
    valid_starts = np.append(
        positions[flags[positions] & leading_flags == 0], len(flags)
    )
    valid_ends = np.append(-1, positions[flags[positions] & trailing_flags == 0])
    starts = np.minimum(valid_starts[np.searchsorted(valid_starts, starts)], ends)
    ends = np.maximum(valid_ends[np.searchsorted(valid_ends, ends) - 1] + 1, starts)
    return np.stack([starts, ends], axis=1)


def _is_uncovered(spans: np.ndarray, existing_spans: np.ndarray) -> np.ndarray:
    """Return a mask of the spans not fully contained in any of the sorted ``existing_spans``."""
    running_max_end = np.append(0, np.maximum.accumulate(existing_spans[:, 1]))
    return (
        spans[:, 1]
        > running_max_end[np.searchsorted(existing_spans[:, 0], spans[:, 0], "right")]
    )
