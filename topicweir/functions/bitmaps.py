"""Integer sets as bitmaps of 64-bit words: ``n`` is bit ``n mod 64`` of word ``n div 64``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitwise_not,
    call_function,
    col,
    length,
    lit,
    sequence,
    shiftright,
    transform,
    when,
)

WORD_SHIFT = 6
WORD_SIZE = 1 << WORD_SHIFT


def word_index(col_name: str) -> Column:
    """Return the index of the bitmap word that contains the integer."""
    return shiftright(col_name, WORD_SHIFT)


def bit_mask(col_name: str) -> Column:
    """Return a mask with only the integer's bit set."""
    return shift_left(lit(1), col(col_name).bitwiseAND(WORD_SIZE - 1))


def mask_below(word_idx: Column, bound: Column) -> Column:
    """Return a mask of the bits in word ``word_idx`` that represent integers below ``bound``."""
    bound_word_idx = shiftright(bound, WORD_SHIFT)
    mask = bitwise_not(shift_left(lit(-1), bound.bitwiseAND(WORD_SIZE - 1)))
    return (
        when(word_idx < bound_word_idx, -1)
        .when(word_idx == bound_word_idx, mask)
        .otherwise(0)
    )


def bitmap_max(word_idx: Column, bits: Column) -> Column:
    """Return the largest integer in a bitmap word, or null if no bits are set."""
    return when(bits != 0, word_idx * WORD_SIZE + (length(F.bin(bits)) - 1))


def bitmap_to_array(word_idx: Column, bits: Column) -> Column:
    """Return the integers in a bitmap word as an array in ascending order."""
    positions = sequence(lit(0), lit(WORD_SIZE - 1))
    set_positions = F.filter(positions, lambda pos: bit_get(bits, pos) == 1)
    return transform(set_positions, lambda pos: word_idx * WORD_SIZE + pos)


def pack(amount: Column, col_name: str) -> Column:
    """Pack ``amount`` (magnitude below 2^57) and the integer's bit position into one value."""
    return amount * WORD_SIZE + col(col_name).bitwiseAND(WORD_SIZE - 1)


def unpack_amount(packed: Column) -> Column:
    return shiftright(packed, WORD_SHIFT)


def unpack_member(word_idx: Column, packed: Column) -> Column:
    return word_idx * WORD_SIZE + packed.bitwiseAND(WORD_SIZE - 1)


def shift_left(value: Column, num_bits: Column) -> Column:
    return call_function("shiftleft", value.cast("bigint"), num_bits.cast("int"))


def shift_right(value: Column, num_bits: Column) -> Column:
    return call_function("shiftright", value.cast("bigint"), num_bits.cast("int"))
