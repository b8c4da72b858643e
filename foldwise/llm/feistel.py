"""A keyed Feistel permutation over arrays of mixed-radix symbols, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.llm.expressions import let

N_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation over symbol arrays. Each ``tweak`` selects an independent one; ``inverse`` decrypts."""

    key: str
    tweak: Column
    inverse: bool = False

    def within(self, context: Column) -> FeistelCipher:
        """Return a cipher whose tweak includes ``context``, an unchanged part of the value such as a domain."""
        return replace(self, tweak=F.concat_ws("|", self.tweak, context))

    def permute(self, symbols: Column, radix_at: Callable[[Column], Column]) -> Column:
        """Apply the Feistel rounds to ``symbols``, alternating between even and odd positions.

        Each round shifts one half, modulo each position's radix, by a SHA-256 hash of the key and the other half.
        """

        def apply_round(state: Column, round_no: Column) -> Column:
            fixed_half = F.array_join(
                F.filter(state, lambda _, i: (i + round_no) % 2 == 1).cast(
                    "array<string>"
                ),
                ",",
            )

            def shift_symbol(seed: Column, symbol: Column, i: Column) -> Column:
                offset = F.conv(
                    F.substring(F.sha2(F.concat_ws("|", seed, i), 256), 1, 15), 16, 10
                ).cast("long")
                shifted = F.pmod(
                    symbol - offset if self.inverse else symbol + offset, radix_at(i)
                )
                return F.when((i + round_no) % 2 == 0, shifted.cast("int")).otherwise(
                    symbol
                )

            return let(
                F.sha2(
                    F.concat_ws(
                        "|",
                        F.lit(self.key),
                        self.tweak,
                        F.size(state),
                        round_no,
                        fixed_half,
                    ),
                    256,
                ),
                lambda seed: F.transform(
                    state, lambda symbol, i: shift_symbol(seed, symbol, i)
                ),
            )

        rounds = F.sequence(F.lit(1), F.lit(N_ROUNDS))
        return F.aggregate(
            F.reverse(rounds) if self.inverse else rounds,
            symbols.cast("array<int>"),
            apply_round,
        )

    def digits(self, digits: Column) -> Column:
        """Apply the cipher to a string of decimal digits."""
        permuted = self.permute(
            F.regexp_extract_all(digits, F.lit("[0-9]"), 0), lambda _: F.lit(10)
        )
        return F.array_join(permuted.cast("array<string>"), "")
