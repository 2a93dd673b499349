"""A keyed, format-preserving permutation implemented as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendsight.llm.frames import let

ROUNDS = 10


def permute(
    symbols: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection over arrays whose i-th symbol lies in ``[0, radices[i])``.

    Uses an alternating Feistel network (Black and Rogaway, 2002) whose halves are the even and
    odd positions. Each round adds a truncated, keyed SHA-256 of one half to each symbol of the
    other. Addition is modulo the symbol's radix, so no cycle walking is needed.
    """
    rounds = F.sequence(F.lit(0), F.lit(ROUNDS - 1))

    def apply_network(moduli: Column) -> Column:
        def apply_round(state: Column, round_num: Column) -> Column:
            fixed_half = F.filter(state, lambda _, pos: pos % 2 != round_num % 2)

            def shift_symbol(symbol: Column, pos: Column) -> Column:
                parts = (
                    part.cast("string")
                    for part in (key, moduli, round_num, pos, fixed_half)
                )
                digest = F.sha2(F.concat_ws("|", *parts), 256)
                offset = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
                shifted = F.pmod(
                    symbol - offset if inverse else symbol + offset, moduli[pos]
                )
                return F.when(pos % 2 == round_num % 2, shifted).otherwise(symbol)

            return F.transform(state, shift_symbol)

        round_order = F.reverse(rounds) if inverse else rounds
        return F.aggregate(round_order, symbols.cast("array<bigint>"), apply_round)

    return let(radices, apply_network)
