"""NumPy and Arrow helpers for processing a batch of texts within a task.

A batch of lists is represented as a flat array of values and an array of list lengths.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

HASH_BASE = 0x9E3779B97F4A7C15
REMEMBERED_WORDS = 2**18


def list_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def list_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_list(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its list."""
    return ranges(np.zeros(len(counts), np.int64), counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = list_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sum_per_list(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the sum of each list as a double."""
    return np.bincount(list_parent_indices(counts), values, len(counts)).astype(
        np.float64
    )


def count_per_list(mask: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the elements of each list for which the mask is true."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), list_offsets(counts)))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(list_offsets(counts), pa.int32()), values)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the byte length of each string. The input must not contain nulls."""
    lengths = pc.binary_length(strings).to_numpy().astype(np.int64)
    joined = pc.binary_join(
        to_list_array(strings.cast(pa.binary()), [len(strings)]), b""
    )[0]
    return np.frombuffer(joined.as_buffer(), np.uint8), lengths


def code_points(texts: Iterable[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` values by repeatedly doubling the width."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    hashes = values.astype(np.uint64)
    current_width = 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width] * np.uint64(pow(HASH_BASE, current_width, 2**64))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(HASH_BASE) + values[current_width:]
            current_width += 1
    return hashes


def memoize_words(
    compute_fn: Callable[[list[str]], Iterable[tuple[str, object]]],
) -> Callable[[list[str]], list]:
    """Return a function that maps a list of words to results, computing each uncached word once per call.

    The cache is bounded: it retains only the earliest words seen, which tend to include the most frequent ones.
    """
    cache: dict[str, object] = {}

    def get_results(words: list[str]) -> list:
        cache.update(
            compute_fn(
                list(dict.fromkeys(itertools.filterfalse(cache.__contains__, words)))
            )
        )
        results = list(map(cache.__getitem__, words))
        for _ in range(len(cache) - REMEMBERED_WORDS):
            cache.popitem()
        return results

    return get_results


@dataclass(frozen=True)
class WordBatch:
    """The dictionary-encoded words of a batch of texts."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> WordBatch:
        """Lowercase ASCII letters and split on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = word_lists.flatten()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        return cls._encoded(
            words.filter(is_nonempty),
            count_per_list(is_nonempty, word_lists.value_lengths().to_numpy()),
        )

    @classmethod
    def matching(cls, texts: pa.Array, pattern: re.Pattern) -> WordBatch:
        """Extract all matches of ``pattern``, preserving case.

        The pattern must never match whitespace and must match a run of letters in full. It is only applied to
        the distinct whitespace-delimited chunks that are not purely alphabetic.
        """
        chunk_lists = pc.ascii_split_whitespace(texts)
        chunks = cls._encoded(
            chunk_lists.flatten(), chunk_lists.value_lengths().to_numpy()
        )
        is_alpha = np.asarray(pc.utf8_is_alpha(chunks.distinct))
        matches = pa.array(
            map(pattern.findall, chunks.distinct.filter(~is_alpha).to_numpy(False)),
            pa.list_(pa.string()),
        )
        words = pa.concat_arrays(
            [chunks.distinct.filter(is_alpha), matches.flatten()]
        ).dictionary_encode()
        n_words = np.concatenate(
            [np.ones(is_alpha.sum(), np.int64), matches.value_lengths().to_numpy()]
        )
        chunk_indices = np.argsort(np.argsort(~is_alpha, kind="stable"))[chunks.codes]
        codes = words.indices.to_numpy()[
            ranges(list_offsets(n_words)[chunk_indices], n_words[chunk_indices])
        ]
        return cls(
            words.dictionary,
            codes,
            np.diff(list_offsets(n_words[chunk_indices])[list_offsets(chunks.counts)]),
        )

    @classmethod
    def _encoded(cls, words: pa.Array, counts: np.ndarray) -> WordBatch:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)
