"""Bitmap encoding for sets of offsets.

A *word* covers 64 consecutive offsets, and its *mask* has one bit per offset. Merging masks with
bitwise OR deduplicates records and collapses up to 64 rows into one before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    call_function,
    length,
    lit,
    shiftleft,
    shiftright,
    when,
)

WORD_BITS = 6
WORD_SIZE = 1 << WORD_BITS


def word_index(offset: Column) -> Column:
    return shiftright(offset, WORD_BITS)


def first_offset(word: Column) -> Column:
    return shiftleft(word, WORD_BITS)


def bit_mask(offset: Column) -> Column:
    """Return a mask with only the bit for ``offset`` set."""
    return _shift_to_offset(1, offset)


def count_offsets(mask: Column) -> Column:
    """Count the offsets set in a mask."""
    return bit_count(mask).cast("long")


def clear_bits(mask: Column, bits_to_clear: Column) -> Column:
    return mask.bitwiseAND(bitwise_not(bits_to_clear))


def mask_at_or_above(word: Column, mask: Column, offset: Column) -> Column:
    """Keep only the bits at or above ``offset``, which may fall outside this word."""
    return (
        when(word > word_index(offset), mask)
        .when(word == word_index(offset), mask.bitwiseAND(_shift_to_offset(-1, offset)))
        .otherwise(0)
    )


def mask_below(word: Column, mask: Column, offset: Column) -> Column:
    """Keep only the bits below ``offset``."""
    return clear_bits(mask, mask_at_or_above(word, mask, offset))


def highest_offset(word: Column, mask: Column) -> Column:
    """Return the highest offset in a mask, or null if no bits are set."""
    return when(mask != 0, first_offset(word) + (length(F.bin(mask)) - 1))


def nth_offset(word: Column, mask: Column, index: Column) -> Column:
    """Return the offset at zero-based ``index`` among the mask's offsets in ascending order."""
    lower_bits = call_function("substring_index", F.bin(mask), lit("1"), -1 - index)
    return first_offset(word) + length(lower_bits)


def _shift_to_offset(bits: int, offset: Column) -> Column:
    bit_position = offset.bitwiseAND(WORD_SIZE - 1).cast("int")
    return call_function("shiftleft", lit(bits).cast("long"), bit_position)
