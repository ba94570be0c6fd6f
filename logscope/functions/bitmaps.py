"""Line number bitmaps, where each 64-bit *word* covers 64 consecutive line numbers.

Aggregating lines into words reduces the row count by up to 64x before a shuffle. It also
deduplicates them, because duplicate lines set the same bit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    call_function,
    col,
    length,
    lit,
    sequence,
    when,
)

LINES_PER_WORD = 64
_OFFSET_MASK = LINES_PER_WORD - 1


def bitmap_word_start() -> Column:
    """Return the first line number of the bitmap word containing `line_number`, as `word`."""
    return col("line_number").bitwiseAND(~_OFFSET_MASK).alias("word")


def line_bitmap_agg(condition: Column | None = None) -> Column:
    """Aggregate a word's lines into a bitmap, optionally filtered by `condition`."""
    bit = _shift_left(
        lit(1).cast("bigint"), col("line_number").bitwiseAND(_OFFSET_MASK)
    )
    return bit_or(bit if condition is None else when(condition, bit).otherwise(0))


def line_numbers_in_word() -> Column:
    """Return an array of all line numbers covered by the row's `word`."""
    return sequence("word", col("word") + _OFFSET_MASK)


def is_line_bit_set(bitmap: Column | str) -> Column:
    """Check whether the bit for the row's `line_number` is set in its word's `bitmap`."""
    return bit_get(bitmap, col("line_number").bitwiseAND(_OFFSET_MASK).cast("int")) == 1


def last_set_line(bitmap: Column, line_number: Column) -> Column:
    """Return the last line set in a word's `bitmap` at or before `line_number`, or null."""
    shifted = _shift_left(bitmap, _OFFSET_MASK - line_number.bitwiseAND(_OFFSET_MASK))
    leading_zeros = LINES_PER_WORD - length(F.bin(shifted))
    return when(shifted != 0, line_number - leading_zeros)


def count_set_lines_before(bitmap: Column, line_number: Column) -> Column:
    """Count the lines set in a `word`'s bitmap before `line_number`, or all if it is null."""
    offset = line_number - col("word")
    return (
        when(offset <= 0, 0)
        .when(
            offset < LINES_PER_WORD,
            bit_count(_shift_left(bitmap, LINES_PER_WORD - offset)),
        )
        .otherwise(bit_count(bitmap))
    )


def _shift_left(value: Column, num_bits: Column) -> Column:
    return call_function("shiftleft", value, num_bits.cast("int"))
