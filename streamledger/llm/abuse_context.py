"""Normalization of obfuscated words and context-based weighting of abusive terms."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streamledger.llm.arrays import sizes_to_offsets
from streamledger.llm.words import split_words

# Characters used to mask letters are kept inside a word but trimmed from its ends.
MASK_CHARS = "*@$!"
QUOTATION_MARKS = '"“”„«»‹›「」'
TRIM_CHARS = MASK_CHARS + "‘’‚¡¿…–—"
SEPARATORS = bytes(
    c for c in range(128) if not chr(c).isalnum() and chr(c) not in MASK_CHARS + '"'
)
# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = dict(zip("013457@$!", "oieastasi"))

# Words that report or discuss speech, in English, German, French and Spanish.
REPORTED_SPEECH_WORDS = """
    said says wrote writes called quoted quote word term slur insult
    sagte schrieb nannte zitat wort begriff
    dit écrit traité citation mot terme
    dijo escribió llamó palabra término
""".split()
# Words that address the reader, in the same languages.
SECOND_PERSON_WORDS = """
    you your yourself u ur
    dich dir bist
    tu toi vous
    tú eres usted
""".split()


@dataclass(frozen=True)
class ContextWindow:
    """Multipliers for a term's weight, based on context cues within ``reach`` words of it."""

    reach: int = 6
    quotation_reach: int = 30
    quoted: float = 0.25
    reported: float = 0.3
    addressed: float = 2.0


class TokenizedTexts:
    """A batch of texts split into lowercased, trimmed words with leetspeak decoded."""

    def __init__(self, texts: pa.Array) -> None:
        spaced_texts = pc.replace_substring_regex(texts, f"[{QUOTATION_MARKS}]", ' " ')
        self.words = split_words(spaced_texts, SEPARATORS)
        self.vocabulary = normalize_words(self.words.vocabulary)

    def context_factors(
        self, positions: np.ndarray, window: ContextWindow
    ) -> np.ndarray:
        """Return the weight multiplier for each word position.

        Quoted or reported words get less than 1, and words directed at someone more than 1.
        A word is quoted if a quotation opens shortly before it and closes shortly after.
        """
        text_idx = self.words.bounds.searchsorted(positions, "right") - 1
        start = self.words.bounds[text_idx]
        end = self.words.bounds[text_idx + 1]

        def count_cues(cues: list[str], radius: int) -> tuple[np.ndarray, ...]:
            """Count cues per position: earlier in its text, within ``radius`` before, and after."""
            is_cue = pc.is_in(self.vocabulary, pa.array(cues)).to_numpy(
                zero_copy_only=False
            )
            cumsum = sizes_to_offsets(is_cue[self.words.codes])
            low = np.maximum(start, positions - radius)
            high = np.minimum(end, positions + radius + 1)
            current = cumsum[positions]
            return (
                current - cumsum[start],
                current - cumsum[low],
                cumsum[high] - cumsum[positions + 1],
            )

        def has_nearby_cue(cues: list[str]) -> np.ndarray:
            _, before, after = count_cues(cues, window.reach)
            return before + after > 0

        preceding_quotes, opening, closing = count_cues(['"'], window.quotation_reach)
        quoted = (preceding_quotes % 2 == 1) & (opening > 0) & (closing > 0)
        addressed = has_nearby_cue(SECOND_PERSON_WORDS) & ~quoted
        reported = has_nearby_cue(REPORTED_SPEECH_WORDS) & ~addressed
        return (
            window.quoted**quoted
            * window.reported**reported
            * window.addressed**addressed
        )


def normalize_words(words: pa.Array) -> pa.Array:
    words = pc.utf8_trim(pc.utf8_lower(words), TRIM_CHARS)
    is_obfuscated = pc.invert(
        pc.or_(pc.utf8_is_alpha(words), pc.utf8_is_numeric(words))
    )
    decoded = words.filter(is_obfuscated)
    for symbol, letter in LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, symbol, letter)
    return pc.replace_with_mask(words, is_obfuscated, decoded)
