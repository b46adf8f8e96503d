"""Rule-based PII detection and extraction of other identifier-like candidates."""

import re
from collections.abc import Iterator

from streamledger.llm.spans import Span, drop_covered_spans

KINDS = ("email", "ip", "card", "phone")

# All patterns run in linear time. An email's local part is consumed even if no domain follows,
# and a number is matched only from its first digit, since a later start would fail in the same way.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Matches groups of digits, or a single word including its internal punctuation.
TOKEN = re.compile(
    r"\+?\(?[0-9]++(?:\)?[ ./-]?\(?[0-9]++){1,7}(?![\w@])|\w++(?:[.@/+-]\w++)*+"
)
# Matches obfuscated email addresses, such as "kim at example dot com".
SPELLED_OUT = re.compile(r"\w++(?:(?:\.| dot )\w++)*+( at [\w-]++(?: dot [\w-]++)++)?")
# Texts that don't match this pattern contain no rule matches or identifier-like strings.
PREFILTER_PATTERN = "[0-9@]| dot "
MIN_CANDIDATE_LENGTH = 6


def find_rule_spans(text: str) -> list[Span]:
    """Return each kind's validated leftmost non-overlapping matches, ordered by kind and start."""
    matches_by_kind = {
        "email": (m for m in EMAIL.finditer(text if "@" in text else "") if m[1]),
        "ip": (m for m in IP.finditer(text) if all(map(_is_octet, m[0].split(".")))),
        "card": (
            m for m in CARD.finditer(text) if _is_card_number(_extract_digits(m[0]))
        ),
        "phone": (
            m for m in PHONE.finditer(text) if 9 <= len(_extract_digits(m[0])) <= 15
        ),
    }
    return [
        Span(kind, *match.span()) for kind in KINDS for match in matches_by_kind[kind]
    ]


def find_candidate_spans(text: str, known_spans: list[Span]) -> list[Span]:
    """Return identifier-like spans not covered by ``known_spans``, regardless of context."""
    return drop_covered_spans(list(_iter_identifier_tokens(text)), known_spans)


def _iter_identifier_tokens(text: str) -> Iterator[Span]:
    prefilter = re.compile(PREFILTER_PATTERN)
    for match in TOKEN.finditer(text):
        if len(match[0]) >= MIN_CANDIDATE_LENGTH and prefilter.search(match[0]):
            yield Span("", *match.span())
    for match in SPELLED_OUT.finditer(text if " dot " in text else ""):
        if match[1]:
            yield Span("", *match.span())


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255


def _is_card_number(digits: str) -> bool:
    """Return True if the string has 13 to 19 digits and passes the Luhn check."""
    if not 13 <= len(digits) <= 19:
        return False
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0
