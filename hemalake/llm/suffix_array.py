"""Suffix array construction by two-stage induced sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Only S-type suffixes (those smaller than the next suffix) are sorted by comparison. The order of the L-type
suffixes is induced from them in one scan of the buckets. Comparisons stop at a given depth, which is
sufficient for finding repeated substrings of that length.
"""

from __future__ import annotations

import numpy as np

from hemalake.llm.arrays import list_offsets, ranges, run_start_mask

# Most suffixes differ within a few bytes, so start with a short stride and use a longer one for the rest.
FIRST_STRIDE, LATER_STRIDE = 16, 128


class SuffixArray:
    """Suffix array of zero-padded bytes. ``order`` holds suffix offsets, sorted by the first ``depth`` bytes."""

    def __init__(self, text: np.ndarray, depth: int):
        self.text, self.depth = text, depth
        self._padded = np.concatenate([text, np.zeros(depth + LATER_STRIDE, np.uint8)])
        self.order = self._induced(
            self._sorted_directly(self._smaller_than_successors())
        )

    def common_prefixes(
        self, suffixes: np.ndarray, other_suffixes: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair, capped at ``depth`` bytes."""
        lengths = np.zeros(len(suffixes), np.int64)
        active_pairs, offset, stride = np.arange(len(suffixes)), 0, FIRST_STRIDE
        while len(active_pairs) and offset < self.depth:
            windows = self._prefixes(f"V{stride}")[offset:]
            left, right = (
                windows[starts[active_pairs]].view(np.uint8)
                for starts in (suffixes, other_suffixes)
            )
            mismatches = (left != right).reshape(-1, stride)
            first_mismatch = mismatches.argmax(axis=1)
            has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
            lengths[active_pairs] = offset + np.where(
                has_mismatch, first_mismatch, stride
            )
            active_pairs, offset, stride = (
                active_pairs[~has_mismatch],
                offset + stride,
                LATER_STRIDE,
            )
        return np.minimum(lengths, self.depth)

    def _prefixes(self, dtype: str) -> np.ndarray:
        """Return a strided view of each suffix's prefix as a single value of the fixed-width ``dtype``."""
        return np.ndarray(
            len(self._padded) - np.dtype(dtype).itemsize + 1,
            dtype,
            self._padded,
            strides=(1,),
        )

    def _smaller_than_successors(self) -> np.ndarray:
        """Return the S-type suffixes: those whose leading run of equal bytes is followed by a greater byte."""
        run_starts = np.flatnonzero(run_start_mask(self.text))
        is_s_type = np.diff(self.text[run_starts].astype(np.int16), append=-1) > 0
        return np.flatnonzero(
            np.repeat(is_s_type, np.diff(run_starts, append=len(self.text)))
        )

    def _sorted_directly(self, suffixes: np.ndarray) -> np.ndarray:
        """Stage 1: sort suffixes by their first eight bytes as an integer, breaking ties by string comparison."""
        sort_keys = self._prefixes(">u8")[suffixes].astype(np.uint64)
        key_order = np.argsort(sort_keys)
        suffixes = suffixes[key_order]
        is_run_start = run_start_mask(sort_keys[key_order])
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        suffixes[tied] = suffixes[
            tied[
                np.argsort(
                    self._prefixes(f"V{self.depth}")[suffixes[tied]], kind="stable"
                )
            ]
        ]
        return suffixes

    def _induced(self, s_suffixes: np.ndarray) -> np.ndarray:
        """Stage 2: induce the order of the L-type suffixes from the sorted S-type suffixes.

        S-type suffixes fill the end of each first-byte bucket. Buckets are then scanned in ascending order, and
        each suffix's predecessor (starting one byte earlier), if L-type, takes the next free slot in its bucket.
        """
        text = self.text
        bounds = list_offsets(np.bincount(text, minlength=256))
        s_counts = np.bincount(text[s_suffixes], minlength=256)
        order = np.empty(len(text), np.int64)
        next_free = bounds[:-1].copy()
        order[ranges(bounds[1:] - s_counts, s_counts)] = s_suffixes

        def append_to_buckets(suffixes: np.ndarray) -> None:
            first_bytes = text[suffixes]
            counts = np.bincount(first_bytes, minlength=256)
            order[ranges(next_free, counts)] = suffixes[
                np.argsort(first_bytes, kind="stable")
            ]
            next_free[:] += counts

        def get_predecessors(start: int, end: int) -> np.ndarray:
            return order[start:end][order[start:end] > 0] - 1

        append_to_buckets(np.arange(len(text))[-1:])
        for byte in np.flatnonzero(np.diff(bounds)):
            scan_pos = bounds[byte]
            while scan_pos < next_free[byte]:
                predecessors = get_predecessors(scan_pos, next_free[byte])
                scan_pos = next_free[byte]
                append_to_buckets(predecessors[text[predecessors] == byte])
            predecessors = get_predecessors(bounds[byte], bounds[byte + 1])
            append_to_buckets(predecessors[text[predecessors] > byte])
        return order
