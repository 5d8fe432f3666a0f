"""Fault profiles, which define the probability of each fault."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.schemas import NORMAL
from offermill.sources.tables import collect_config_rows

GAP = "data_gap"

# The no-op rule, and the duplicate rule, which needs a source row.
KEEP, DUPLICATE_RULE = "keep", "fault_duplicate"

# These faults replace the whole payload, so the consumer receives no label.
UNLABELLED_FAULTS = ("malformed_json", "binary_garbage", "empty_record")

# Default fraction of records affected by each built-in fault.
DEFAULT_WEIGHTS = {
    "missing_fields": 0.03,
    "extra_quotes": 0.02,
    "negative_price": 0.01,
    "huge_price": 0.005,
    "future_timestamp": 0.01,
    "malformed_json": 0.015,
    "duplicate": 0.02,
    "null_values": 0.01,
    "sql_injection": 0.005,
    "binary_garbage": 0.003,
    "encoding_problem": 0.01,
    "empty_record": 0.005,
}

_WEIGHT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Fault:
    """A fault label, its probability, and the name of the rule that injects it."""

    name: str
    weight: float
    rule: str


@dataclass(frozen=True)
class FaultProfile:
    """Mutually exclusive faults. If the weights sum to less than 1, the remainder is normal."""

    entries: tuple[Fault, ...]

    def __post_init__(self) -> None:
        if len({entry.name for entry in self.entries}) < len(self.entries):
            raise ValueError("a profile may name each fault only once")
        if not all(entry.weight >= 0 for entry in self.entries):
            raise ValueError("weights must be 0 or more")
        if math.fsum(entry.weight for entry in self.entries) > 1 + _WEIGHT_TOLERANCE:
            raise ValueError("weights must not sum to more than 1")

    @classmethod
    def built_in(cls, *names: str) -> "FaultProfile":
        """Build a profile of the named built-in faults, or all of them, with default weights."""
        fault_names = names or DEFAULT_WEIGHTS
        return cls(
            tuple(
                Fault(name, DEFAULT_WEIGHTS[name], f"fault_{name}")
                for name in fault_names
            )
        )

    @classmethod
    def from_table(cls, profiles_df: DataFrame, name: str) -> "FaultProfile":
        entries_df = profiles_df.filter(F.col("profile_name") == name)
        rows = collect_config_rows(
            entries_df.select("entry_id", "fault_name", "weight", "fault_rule")
        )
        if not rows:
            raise ValueError(f"there is no fault profile named {name!r}")
        return cls(tuple(Fault(*row[1:]) for row in sorted(rows)))

    @property
    def faults(self) -> tuple[Fault, ...]:
        """The entries other than ``normal``."""
        return tuple(entry for entry in self.entries if entry.name != NORMAL)

    @property
    def has_duplicates(self) -> bool:
        return any(
            entry.rule == DUPLICATE_RULE and entry.weight > 0 for entry in self.entries
        )

    def at_rate(self, rate: float) -> "FaultProfile":
        """Return a profile of the same faults with equal weights that sum to ``rate``."""
        if not 0 <= rate <= 1:
            raise ValueError(f"the fault rate must lie between 0 and 1, not {rate}")
        faults = self.faults
        return FaultProfile(
            tuple(replace(fault, weight=rate / len(faults)) for fault in faults)
        )

    def label_shares(self) -> dict[str | None, float]:
        """Return the label distribution a consumer should see; ``None`` means unlabelled."""
        weights = {fault.name: fault.weight for fault in self.faults}
        normal_share = 1 - math.fsum(weights.values())
        unlabelled_share = math.fsum(
            weights.pop(name, 0.0) for name in UNLABELLED_FAULTS
        )
        return {
            NORMAL: normal_share if normal_share > _WEIGHT_TOLERANCE else 0.0,
            None: unlabelled_share,
            **weights,
        }
