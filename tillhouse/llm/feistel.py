"""Keyed permutations of an integer range, implemented as column expressions.

This is the generalised Feistel network FE1 of Bellare, Ristenpart, Rogaway and Stegers (2009). It
permutes any range whose size is given as a product, so results always stay within the range.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    concat_ws,
    conv,
    floor,
    lit,
    lpad,
    pmod,
    sha2,
    substring,
)

from tillhouse.llm.expressions import bind

_ROUNDS = 12


@dataclass(frozen=True)
class FeistelCipher:
    """Format-preserving cipher based on a Feistel network.

    The secret is embedded in the query plan, so treat plans and event logs as equally sensitive.
    """

    secret: str = field(repr=False)
    inverse: bool = False

    def permute(
        self, value: Column, high: Column, low: Column, tweak: Column
    ) -> Column:
        """Permute `value` within [0, `high` * `low`). Each `tweak` selects its own permutation."""

        def round_function(round_no: Column, half: Column) -> Column:
            digest = sha2(
                concat_ws(":", lit(self.secret), tweak, high, low, round_no, half), 256
            )
            return conv(substring(digest, 1, 15), 16, 10).cast("long")

        def encrypt_round(x: Column, round_no: Column) -> Column:
            return x % low * high + pmod(
                integer_divide(x, low) + round_function(round_no, x % low), high
            )

        def decrypt_round(x: Column, round_no: Column) -> Column:
            half = integer_divide(x, high)
            return pmod(x % high - round_function(round_no, half), high) * low + half

        rounds = list(range(_ROUNDS))
        if self.inverse:
            return aggregate(lit(rounds[::-1]), value.cast("long"), decrypt_round)
        return aggregate(lit(rounds), value.cast("long"), encrypt_round)

    def permute_digits(self, digits: Column, tweak: Column, radix: int = 10) -> Column:
        """Map a digit string to another of the same length. Its value must fit in a long."""

        def apply_permutation(digits: Column) -> Column:
            length = F.length(digits)
            high, low = (
                F.pow(radix, rounding(length / 2)).cast("long")
                for rounding in (ceil, floor)
            )
            value = self.permute(conv(digits, radix, 10), high, low, tweak)
            return lpad(conv(value.cast("string"), 10, radix), length, "0")

        return bind(digits, apply_permutation)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division; `/` would lose precision by converting to double."""
    return call_function("div", dividend, lit(divisor))
