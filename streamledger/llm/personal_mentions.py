"""Extract candidate PII mentions and their context patterns from a corpus.

Any token could be an identifier, but a table of all tokens would be many times the corpus size.
The table therefore starts with identifier-like tokens, and the corpus is rescanned on demand for
all tokens matching a potentially trusted pattern and all mentions of a given value.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    col,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from streamledger.llm.corpus import sanitize_text
from streamledger.llm.personal_rules import (
    PREFILTER_PATTERN,
    TOKEN,
    find_candidate_spans,
    find_rule_spans,
)
from streamledger.llm.spans import Span, drop_covered_spans
from streamledger.llm.words import iter_text_chunks
from streamledger.plans.joins import LookupTable, hash_salt
from streamledger.plans.scratch import materialize

CONTEXT_CHARACTERS = 64
CONTEXT_WORD = re.compile(r"[^\W\d_]+|\d+")
# Number of words (before, after) a mention in each context pattern.
PATTERN_WINDOW_SIZES = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
SEED_START = re.compile(r"(?<!\w)\w|[^\w\s]")
INSIDE_WORD = re.compile(r"(?<=\w)\w")
# Mention forms: an identifier-like string, any other token, or a seed that is not a single token.
IDENTIFIER, PLAIN, PHRASE = range(3)
MENTION_SCHEMA = """struct<
    kind:string, start:int, end:int, instance:bigint, form:int,
    patterns:array<bigint>, anchors:array<bigint>
>"""
# Matches Spark's xxhash64 seed, so values hash identically in Spark SQL and in Python workers.
HASH_SEED = 42
# Number of bits in the search bitmap. False positives add work but do not affect the result.
ANCHOR_HASH_BUCKETS = 1 << 24


class Mentions:
    """Candidate mentions in a corpus.

    ``by_document`` has columns ``doc_id, mentions, row`` and is rebuilt when the search expands.
    """

    def __init__(self, docs: DataFrame, seeds: DataFrame | None) -> None:
        self._docs = docs
        self._search = _Search()
        self._given = None
        if seeds is not None:
            lengths = seeds.select(F.length("value")).distinct().collect()
            seed_hashes = materialize(
                seeds.select(xxhash64("value").alias("instance")).distinct()
            )
            search = _Search(
                seed_lengths=tuple(sorted(length for (length,) in lengths if length))
            )
            self._search = search.including(seed_hashes)
            self._given = LookupTable(seed_hashes, ["instance"])
        self._read()

    @property
    def rows(self) -> DataFrame:
        mentions = self.by_document.select("row", inline("mentions"))
        if self._given is None:
            return mentions
        phrases = self._given.join(
            mentions.filter(col("form") == PHRASE), "inner", hash_salt("row")
        )
        return mentions.filter(col("form") != PHRASE).unionByName(phrases)

    def add_fillers(self, patterns: DataFrame) -> bool:
        """Add all tokens matching any of the patterns. Return True if the corpus was rescanned."""
        pairs = self.rows.select(inline(arrays_zip("patterns", "anchors")))
        pattern_anchors = (
            pairs.toDF("pattern", "anchor")
            .distinct()
            .join(patterns, "pattern", "left_semi")
        )
        return self._add(pattern_anchors.select(explode(array("pattern", "anchor"))))

    def add_instances(self, instances: DataFrame) -> bool:
        """Add all mentions of the instances. Return True if the corpus was rescanned."""
        plain_instances = (
            self.rows.filter(col("form") == PLAIN).select("instance").distinct()
        )
        return self._add(plain_instances.join(instances, "instance", "left_semi"))

    def _add(self, hashes: DataFrame) -> bool:
        previous_search, self._search = self._search, self._search.including(hashes)
        if changed := self._search != previous_search:
            self._read()
        return changed

    def _read(self) -> None:
        text = sanitize_text()
        if not self._search.marks:
            text = when(col("text").rlike(PREFILTER_PATTERN), text).otherwise("")
        id_type = self._docs.schema["doc_id"].dataType.simpleString()
        self.by_document = materialize(
            self._docs.select("doc_id", text.alias("text"))
            .mapInArrow(
                self._search.mentions,
                f"doc_id {id_type}, mentions array<{MENTION_SCHEMA}>",
            )
            .withColumn("row", monotonically_increasing_id())
        )
        edges = self.rows.select("instance", explode("patterns").alias("pattern"))
        self.edges = materialize(edges.distinct())


@dataclass(frozen=True)
class _Search:
    """Search criteria for a corpus scan.

    ``marks`` is a hash bitmap of target values, patterns and anchors (words adjacent to a pattern's
    slot).
    """

    marks: bytes = b""
    seed_lengths: tuple[int, ...] = ()

    def including(self, hashes: DataFrame) -> "_Search":
        buckets = hashes.toDF("hash").select(
            pmod("hash", lit(ANCHOR_HASH_BUCKETS)).cast("int").alias("place")
        )
        mask_agg = bit_or(expr("shiftleft(1L, place % 64)"))
        masks = buckets.groupBy(shiftright("place", 6)).agg(mask_agg).collect()
        bitmap = np.frombuffer(
            self.marks or bytes(ANCHOR_HASH_BUCKETS // 8), "<i8"
        ).copy()
        for index, mask in masks:
            bitmap[index] |= mask
        return replace(self, marks=bitmap.tobytes()) if masks else self

    def mentions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_fields = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        context_fields = dict.fromkeys(["patterns", "anchors"], pa.list_(pa.int64()))
        value_fields = {"instance": pa.int64(), "form": pa.int32()}
        mentions_type = pa.list_(pa.struct(span_fields | value_fields | context_fields))
        for chunk in iter_text_chunks(batches, 1 << 20):
            get_roles = cache(self._roles)
            doc_mentions = [
                list(self._mentions_in(text, get_roles))
                for text in chunk["text"].to_pylist()
            ]
            yield chunk.select(["doc_id"]).append_column(
                "mentions", pa.array(doc_mentions, mentions_type)
            )

    def _wants(self, hash_value: int) -> bool:
        byte, bit = divmod(hash_value % ANCHOR_HASH_BUCKETS, 8)
        return bool(self.marks[byte] >> bit & 1)

    def _mentions_in(self, text: str, get_roles: Callable) -> Iterator[tuple]:
        identifier_spans = []
        if re.search(PREFILTER_PATTERN, text):
            identifier_spans = find_rule_spans(text)
            identifier_spans += find_candidate_spans(text, identifier_spans)
        yield from (_build_mention(text, span, IDENTIFIER) for span in identifier_spans)
        if not self.marks:
            return
        token_spans = drop_covered_spans(
            list(_iter_candidate_tokens(text, get_roles)), identifier_spans
        )
        for span in token_spans:
            *_, instance, _, patterns, _ = mention = _build_mention(text, span, PLAIN)
            if any(map(self._wants, [instance, *patterns])):
                yield mention
        phrase_spans = sorted(
            set(self._seed_spans(text)) - {*identifier_spans, *token_spans}
        )
        for span in drop_covered_spans(
            phrase_spans, [span for span in identifier_spans if span.kind]
        ):
            yield _build_mention(text, span, PHRASE)

    def _roles(self, token: str) -> tuple[bool, bool, bool]:
        """Return whether the token may be a target value, a left anchor and a right anchor."""
        words = _tokenize_context(token)
        return (
            self._wants(_hash(token)),
            not words or self._wants(_hash_anchor(f"{words[-1]} <")),
            not words or self._wants(_hash_anchor(f"> {words[0]}")),
        )

    def _seed_spans(self, text: str) -> Iterator[Span]:
        for match in SEED_START.finditer(text if self.seed_lengths else ""):
            start = match.start()
            for end in (start + length for length in self.seed_lengths):
                if end > len(text):
                    break
                if not INSIDE_WORD.match(text, end) and self._wants(
                    _hash(text[start:end])
                ):
                    yield Span("", start, end)


def _iter_candidate_tokens(text: str, get_roles: Callable) -> Iterator[Span]:
    """Yield token spans, skipping only non-targets whose neighbours rule out every pattern."""
    tokens = TOKEN.finditer(text)
    prev_token, token = None, next(tokens, None)
    while token:
        next_token = next(tokens, None)
        if (
            not (prev_token and next_token)
            or get_roles(token[0])[0]
            or get_roles(prev_token[0])[1]
            or get_roles(next_token[0])[2]
            or max(token.start() - prev_token.start(), next_token.end() - token.end())
            > CONTEXT_CHARACTERS
        ):
            yield Span("", *token.span())
        prev_token, token = token, next_token


def _build_mention(text: str, span: Span, form: int) -> tuple:
    kind, start, end = span
    before = ["^", *_tokenize_context(text[max(0, start - CONTEXT_CHARACTERS) : start])]
    after = [*_tokenize_context(text[end : end + CONTEXT_CHARACTERS]), "$"]
    patterns, anchors = [], []
    for left, right in PATTERN_WINDOW_SIZES:
        words = [*before[max(0, len(before) - left) :], "_", *after[:right]]
        # Skip contexts with only text boundaries or numbers, as they don't indicate a value's kind.
        if any(map(str.isalpha, words)):
            patterns.append(_hash(" ".join(words)))
            anchors.append(_hash_anchor(f"{before[-1]} <" if left else f"> {after[0]}"))
    return kind or None, start, end, _hash(text[start:end]), form, patterns, anchors


def _hash_anchor(anchor: str) -> int:
    return _hash(anchor.casefold()) % ANCHOR_HASH_BUCKETS


def _tokenize_context(text: str) -> list[str]:
    return [
        "0" if word.isdigit() else word for word in CONTEXT_WORD.findall(text.lower())
    ]


def _hash(text: str) -> int:
    return int.from_bytes(xxhash.xxh64_digest(text.encode(), HASH_SEED), signed=True)
