"""Deterministic pseudorandom column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from offermill.functions.literals import literal_array
from offermill.schemas import quoted

DEFAULT_SEED = 42


@dataclass(frozen=True)
class SeededRandom:
    """Generate pseudorandom values by hashing the seed, a salt and the row id.

    Unlike ``rand(seed)``, the values do not depend on row order, partitioning or task retries.
    Different salts give independent values, and reusing a salt reproduces the same value.
    """

    row_id: str = "counter"
    seed: int = DEFAULT_SEED

    def bits(self, salt: str) -> Column:
        """Return 64 random bits."""
        return F.xxhash64(F.lit(f"{self.seed}:{salt}"), quoted(self.row_id))

    def fraction(self, salt: str) -> Column:
        """Return a uniform random value in [0, 1)."""
        return F.shiftrightunsigned(self.bits(salt), 11) * 2.0**-53

    def chance(self, salt: str, probability: float) -> Column:
        return self.fraction(salt) < probability

    def real(self, salt: str, low: Column | float, high: Column | float) -> Column:
        return self.fraction(salt) * (high - low) + low

    def integer(self, salt: str, low: Column | int, high: Column | int) -> Column:
        """Return a uniform random 64-bit integer from ``low`` to ``high``, inclusive."""
        return F.pmod(self.bits(salt), high - low + 1) + low

    def choice(self, salt: str, values: Sequence[str]) -> Column:
        """Return one of ``values``, chosen uniformly at random."""
        options = literal_array(([value] for value in values), {"text": "string"})[
            "text"
        ]
        return F.get(options, self.integer(salt, 0, len(values) - 1).cast("int"))

    def binary(self, salt: str, length: int) -> Column:
        """Return ``length`` uniform random bytes, up to a maximum of 64."""
        if not 0 <= length <= 64:
            raise ValueError(f"cannot draw {length} bytes at once")
        digest = F.sha2(self.bits(salt).cast("string"), 512)
        return F.unhex(F.substring(digest, 1, 2 * length))
