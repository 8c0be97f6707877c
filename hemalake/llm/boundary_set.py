"""A compressed set of offsets with rank and select, laid out like a Roaring bitmap (Lemire et al., 2016).

Offsets are grouped by their high bits, and each group's low 16 bits are stored in the smallest of three container
types. Code point boundaries typically use run containers for ASCII text and bitmap containers for other scripts,
while line starts use array containers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from hemalake.llm.arrays import list_offsets

CONTAINER_SPAN = 2**16


class ArrayContainer:
    """Stores members as a sorted array."""

    def __init__(self, mask: np.ndarray):
        self._members = np.flatnonzero(mask).astype(np.uint16)

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._members, offsets)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self._members[ranks]


class BitmapContainer:
    """Stores one bit per offset in 64-bit words, with the cumulative member count before each word."""

    def __init__(self, mask: np.ndarray):
        self._words = np.packbits(
            np.pad(mask, (0, CONTAINER_SPAN - len(mask))), bitorder="little"
        ).view("<u8")
        self._before = list_offsets(np.bitwise_count(self._words))[:-1].astype(
            np.uint16
        )

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        word, bit = np.divmod(offsets, 64)
        return self._before[word] + _popcount_below(self._words[word], bit)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self._before, ranks, side="right") - 1
        bit = np.zeros(len(ranks), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            bit += step * (self.rank(64 * word + bit + step) <= ranks)
        return 64 * word + bit


class RunContainer:
    """Stores members run-length encoded, as the start of each run and the cumulative member count before it."""

    def __init__(self, mask: np.ndarray):
        starts, ends = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
        )
        self._starts = starts.astype(np.uint16)
        self._before = list_offsets(ends - starts).astype(np.int32)

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        run = np.maximum(np.searchsorted(self._starts, offsets, side="right") - 1, 0)
        return np.clip(
            self._before[run] + offsets - self._starts[run], 0, self._before[run + 1]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self._before, ranks, side="right") - 1
        return self._starts[run] + ranks - self._before[run]


Container = ArrayContainer | BitmapContainer | RunContainer


class BoundarySet:
    """The set of offsets at which a boolean mask is true. Empty spans are not allocated a container."""

    def __init__(self, mask: np.ndarray):
        spans = {
            base: mask[base : base + CONTAINER_SPAN]
            for base in range(0, len(mask), CONTAINER_SPAN)
        }
        sizes = {
            base: size
            for base, span in spans.items()
            if (size := np.count_nonzero(span))
        }
        self.containers = [
            _build_smallest_container(spans[base], size) for base, size in sizes.items()
        ]
        self._bases = np.fromiter(sizes, np.int64)
        self._before = list_offsets(np.fromiter(sizes.values(), np.int64))

    def __len__(self) -> int:
        return int(self._before[-1])

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of members less than each offset."""
        bases = offsets - offsets % CONTAINER_SPAN
        container_indices = np.searchsorted(self._bases, bases)
        ranks = self._before[container_indices]
        for index, query_mask in _group_by_container(
            container_indices, np.isin(bases, self._bases)
        ):
            ranks[query_mask] += self.containers[index].rank(
                offsets[query_mask] - self._bases[index]
            )
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank, using the cumulative sizes to locate its container."""
        container_indices = np.searchsorted(self._before, ranks, side="right") - 1
        offsets = self._bases[container_indices]
        for index, query_mask in _group_by_container(
            container_indices, np.ones(container_indices.shape, bool)
        ):
            offsets[query_mask] += self.containers[index].select(
                ranks[query_mask] - self._before[index]
            )
        return offsets


def _build_smallest_container(mask: np.ndarray, n_members: int) -> Container:
    n_runs = np.count_nonzero(mask[1:] > mask[:-1]) + int(mask[0])
    n_bytes = {
        RunContainer: 4 * n_runs,
        ArrayContainer: 2 * n_members,
        BitmapContainer: CONTAINER_SPAN // 8,
    }
    return min(n_bytes, key=n_bytes.get)(mask)


def _popcount_below(words: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(
        words & ((np.uint64(1) << bits.astype(np.uint64)) - np.uint64(1))
    ).astype(np.int64)


def _group_by_container(
    container_indices: np.ndarray, is_selected: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group the selected queries by container, yielding each container index with a mask of its queries."""
    for index in np.unique(container_indices[is_selected]):
        yield index, is_selected & (container_indices == index)
