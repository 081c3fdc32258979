"""A keyed permutation of mixed-radix numbers, as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemap.llm.tables import let

ROUNDS = 10


def permute(
    symbols: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of symbols, each less than its radix.

    Uses an alternating Feistel network whose halves are the even and odd positions. In each round,
    a SHA-256 hash of the key and one half determines the shift of each symbol in the other half.
    The network operates directly on the input domain, so no cycle walking is needed.
    """

    def apply_rounds(bases: Column) -> Column:
        def apply_round(state: Column, round_idx: Column) -> Column:
            def is_fixed(position: Column) -> Column:
                return (position + round_idx) % 2 == 0

            def shift_symbol(
                digest: Column, symbol: Column, position: Column
            ) -> Column:
                hex_prefix = F.substring(
                    F.sha2(F.concat_ws(":", digest, position), 256), 1, 15
                )
                shift = F.conv(hex_prefix, 16, 10).cast("long")
                shifted = F.pmod(
                    symbol - shift if inverse else symbol + shift, bases[position]
                )
                return F.when(is_fixed(position), symbol).otherwise(shifted)

            fixed_half = F.filter(state, lambda _, position: is_fixed(position))
            message = F.concat_ws(
                ":", key, round_idx, _listed(bases), _listed(fixed_half)
            )
            return let(
                F.sha2(message, 256),
                lambda digest: F.transform(
                    state, lambda x, i: shift_symbol(digest, x, i)
                ),
            )

        rounds = list(range(ROUNDS))[:: -1 if inverse else 1]
        return F.aggregate(F.lit(rounds), symbols.cast("array<long>"), apply_round)

    return let(radices, apply_rounds)


def _listed(numbers: Column) -> Column:
    return F.array_join(numbers.cast("array<string>"), ",")
