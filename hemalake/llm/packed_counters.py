"""Counters bit-packed into one big integer, so that a single addition updates them all."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

FIELD = np.dtype("<i8")
FIELD_LIMIT = np.iinfo(FIELD).max


@dataclass(frozen=True)
class PackedCounters:
    """Counters packed into the 64-bit fields of ``bits``, least significant first, each at most ``ceiling``.

    This upper bound must fit below a field's sign bit, so a carry never overflows into the next counter.
    """

    bits: int = 0
    ceiling: int = 0

    def __post_init__(self):
        if self.ceiling > FIELD_LIMIT:
            raise OverflowError(
                f"A counter could reach {self.ceiling}, which does not fit its field."
            )

    @classmethod
    def of(cls, counts: Iterable[int]) -> PackedCounters:
        """Pack the counts, which must be non-negative, into one integer."""
        fields = np.fromiter(counts, FIELD)
        return cls(
            int.from_bytes(fields.tobytes(), "little"), int(fields.max(initial=0))
        )

    def __add__(self, other: PackedCounters) -> PackedCounters:
        return PackedCounters(self.bits + other.bits, self.ceiling + other.ceiling)

    def __mul__(self, factor: int) -> PackedCounters:
        return PackedCounters(self.bits * factor, self.ceiling * factor)

    def unpacked(self, n_counters: int) -> np.ndarray:
        return np.frombuffer(
            self.bits.to_bytes(n_counters * FIELD.itemsize, "little"), FIELD
        )
