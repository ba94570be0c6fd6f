"""A keyed permutation of digit sequences, as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    get,
    lit,
    sha2,
    substring,
    transform,
    when,
)

from logscope.llm.columns import let

_ROUNDS = 10


def permute(digits: Column, radices: Column, key: str, tweak: Column) -> Column:
    """Apply a keyed bijection to the mixed-radix sequence `digits`, each in `[0, radix)`.

    Uses an alternating Feistel network (Hoang and Rogaway, "On generalized Feistel networks",
    2010) whose halves are the even and odd positions. Each round adds to every digit of one half a
    SHA-256 hash of the key, `tweak`, round number, position and other half, modulo the radix. The
    radices define the domain exactly, so results are always in range.
    """

    def apply_round(state: Column, round_number: Column) -> Column:
        def is_active(pos: Column) -> Column:
            return (pos + round_number) % 2 == 0

        def shift_digit(fixed_half: Column, digit: Column, pos: Column) -> Column:
            message = concat_ws(
                "|", lit(key), tweak, round_number, pos, fixed_half, lit(key)
            )
            shift = conv(substring(sha2(message, 256), 1, 15), 16, 10).cast("bigint")
            return when(is_active(pos), (digit + shift) % get(radices, pos)).otherwise(
                digit
            )

        return let(
            F.filter(state, lambda _, pos: ~is_active(pos)).cast("string"),
            lambda fixed_half: transform(
                state, lambda digit, pos: shift_digit(fixed_half, digit, pos)
            ),
        )

    return aggregate(
        lit(list(range(_ROUNDS))), digits.cast("array<bigint>"), apply_round
    )
