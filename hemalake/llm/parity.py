"""Parity sketches of shingle sets.

Every shingle is hashed to one block of a sketch and XORed into it. Shingles that two sets share cancel out, so
the Hamming distance between their sketches (the number of differing blocks) is at most the size of their
symmetric difference. Sketches with 64-bit blocks provide join keys; those with 1-bit blocks are small
enough to compare directly.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from hemalake.llm.arrays import (
    WordBatch,
    count_per_list,
    list_offsets,
    list_parent_indices,
    ranges,
    run_start_mask,
    splitmix64_mix,
    hash_strings,
    rolling_hashes,
)

BAND_RATIO = Fraction(3, 2)
# Extra blocks beyond the pigeonhole minimum let a set skip its most frequent blocks.
SPARE_BLOCK_PERCENT = 30


@dataclass(frozen=True)
class Similarity:
    """Sets of ``shingle_words``-word shingles match if their Jaccard similarity is at least ``numerator / denominator``."""

    shingle_words: int
    numerator: int
    denominator: int

    @classmethod
    def of(cls, shingle_words: int, threshold: float) -> Similarity:
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and shingles must have a word"
            )
        return cls(
            shingle_words,
            *Fraction(threshold).limit_denominator(10**6).as_integer_ratio(),
        )

    def holds(self, n_shared, summed_sizes):
        """Check the Jaccard threshold using exact integer arithmetic. Accepts scalars, arrays or columns."""
        return n_shared * self.denominator >= (summed_sizes - n_shared) * self.numerator

    def max_difference(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of each size and any matching set."""
        return sizes * (self.denominator - self.numerator) // self.numerator

    def band_tops(self) -> np.ndarray:
        """Return the inclusive upper bound of each size band. Matching sets fall in the same or adjacent bands."""
        ratio = max(BAND_RATIO, Fraction(self.denominator, self.numerator))
        upper_bounds = [1]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(math.ceil(upper_bounds[-1] * ratio))
        return np.array(upper_bounds)


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes for each text in a batch."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build shingle sets from texts. A text with words, but too few for a shingle, yields one zero-padded shingle."""
        words = WordBatch.split(texts)
        offsets = list_offsets(words.counts + shingle_words)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[ranges(offsets[:-1], words.counts)] = hash_strings(words.distinct)[
            words.codes
        ]
        counts = np.maximum(
            words.counts - shingle_words + 1, np.minimum(words.counts, 1)
        )
        shingles = splitmix64_mix(
            rolling_hashes(padded, shingle_words)[ranges(offsets[:-1], counts)]
        )
        for start, end in itertools.pairwise(list_offsets(counts).tolist()):
            shingles[start:end].sort()
        distinct_mask = run_start_mask(shingles) | run_start_mask(
            list_parent_indices(counts)
        )
        return cls(shingles[distinct_mask], count_per_list(distinct_mask, counts))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> ShingleSets:
        return cls(
            lists.flatten().to_numpy().view(np.uint64),
            lists.value_lengths().to_numpy().astype(np.int64),
        )

    def each(self) -> list[np.ndarray]:
        return [
            self.shingles[start:end]
            for start, end in itertools.pairwise(list_offsets(self.sizes).tolist())
        ]

    def digests(self) -> list[bytes]:
        return [xxhash.xxh3_128_digest(shingles) for shingles in self.each()]


@dataclass(frozen=True)
class BandSketches:
    """One sketch per set for each size band in which it could match a set of equal or smaller size.

    Two matching sets differ in fewer blocks than either set's quota, so any selection of that many blocks includes
    an equal one. A block's signature is a hash of its band, index and content.
    """

    owners: np.ndarray
    bands: np.ndarray
    quotas: np.ndarray
    n_blocks: np.ndarray
    signatures: np.ndarray

    @classmethod
    def of(cls, sets: ShingleSets, similarity: Similarity) -> BandSketches:
        upper_bounds = similarity.band_tops()
        # Skip sets whose maximum difference is zero, since they only match exact duplicates.
        rows = np.flatnonzero(similarity.max_difference(sets.sizes))
        size_bands = np.searchsorted(upper_bounds, sets.sizes[rows])
        min_bands = np.searchsorted(
            upper_bounds,
            -(-sets.sizes[rows] * similarity.numerator // similarity.denominator),
        )
        set_indices = np.concatenate([rows, rows[min_bands < size_bands]])
        bands = np.concatenate([size_bands, min_bands[min_bands < size_bands]])
        sizes = sets.sizes[set_indices]
        n_blocks = (similarity.max_difference(upper_bounds[bands]) + 1) * (
            100 + SPARE_BLOCK_PERCENT
        ) // 100 + 1

        shingles = sets.shingles[ranges(list_offsets(sets.sizes)[set_indices], sizes)]
        block_indices = (shingles >> 32).view(np.int64) * np.repeat(
            n_blocks, sizes
        ) >> 32
        blocks = splitmix64_mix(ranges(bands << 32, n_blocks).view(np.uint64))
        np.bitwise_xor.at(
            blocks,
            np.repeat(list_offsets(n_blocks)[:-1], sizes) + block_indices,
            shingles,
        )
        quotas = similarity.max_difference(np.minimum(sizes, upper_bounds[bands])) + 1
        return cls(set_indices, bands, quotas, n_blocks, blocks.view(np.int64))


def find_spanning_links(
    sets: ShingleSets,
    left: np.ndarray,
    right: np.ndarray,
    components: np.ndarray,
    similarity: Similarity,
) -> Iterator[tuple[int, int]]:
    """Yield verified matches that form a spanning forest of the match graph between ``left`` and ``right``.

    ``components`` holds the known connected component labels and is updated in place. Pairs are skipped if they
    are already in the same component or their 1-bit sketches are too far apart.
    """
    shingles = sets.each()
    sketches = _fold_to_min_width(*build_bit_sketches(sets))
    for left_idx in left:
        candidates = _filter_by_sketch_distance(
            sets.sizes,
            sketches,
            left_idx,
            right[components[right] != components[left_idx]],
            similarity,
        )
        while len(candidates):
            right_idx = candidates[0]
            candidates = candidates[1:]
            n_shared = len(
                np.intersect1d(
                    shingles[left_idx], shingles[right_idx], assume_unique=True
                )
            )
            if similarity.holds(n_shared, sets.sizes[left_idx] + sets.sizes[right_idx]):
                components[components == components[left_idx]] = components[right_idx]
                candidates = candidates[components[candidates] != components[left_idx]]
                yield left_idx, right_idx


def find_all_links(
    sets: ShingleSets, left: np.ndarray, right: np.ndarray, similarity: Similarity
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each ``left`` index with all its verified matches in ``right``, without duplicate pairs."""
    shingles = sets.each()
    sketches = _fold_to_min_width(*build_bit_sketches(sets))
    offsets = list_offsets(sets.sizes)
    for left_idx in left:
        right = right[right != left_idx]
        candidates = _filter_by_sketch_distance(
            sets.sizes, sketches, left_idx, right, similarity
        )
        candidate_shingles = sets.shingles[
            ranges(offsets[candidates], sets.sizes[candidates])
        ]
        is_shared = (
            shingles[left_idx].take(
                np.searchsorted(shingles[left_idx], candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        n_shared = count_per_list(is_shared, sets.sizes[candidates])
        yield left_idx, candidates[
            similarity.holds(n_shared, sets.sizes[candidates] + sets.sizes[left_idx])
        ]


def candidate_mask(
    sizes: np.ndarray,
    sketches: pa.ListArray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: Similarity,
) -> np.ndarray:
    """Return a mask of the sets with a candidate match on the other side, using sketches from `build_bit_sketches`."""
    folded_sketches = _fold_to_min_width(
        sketches.flatten().to_numpy().view(np.uint64),
        sketches.value_lengths().to_numpy(),
    )
    mask = np.zeros(len(sizes), bool)
    for left_idx in left:
        right = right[right != left_idx]
        candidates = _filter_by_sketch_distance(
            sizes, folded_sketches, left_idx, right, similarity
        )
        mask[candidates], mask[left_idx] = True, mask[left_idx] or len(candidates) > 0
    return mask


def build_bit_sketches(sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
    """Return sketches as concatenated 64-bit words (at least two bits per shingle) and their power-of-two lengths."""
    n_words = 1 << np.frexp(sets.sizes // 32)[1].astype(np.int64)
    local_indices = (sets.shingles >> 32).view(np.int64) & np.repeat(
        n_words - 1, sets.sizes
    )
    words = np.zeros(n_words.sum(), np.uint64)
    word_indices = np.repeat(list_offsets(n_words)[:-1], sets.sizes) + local_indices
    np.bitwise_xor.at(
        words, word_indices, np.uint64(1) << (sets.shingles & np.uint64(63))
    )
    return words, n_words


def _fold_to_min_width(words: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """XOR-fold sketches to the minimum width, one row per sketch. This is equivalent to building them at that width."""
    width = n_words.min()
    return np.bitwise_xor.reduceat(
        words.reshape(-1, width), list_offsets(n_words // width)[:-1]
    )


def _filter_by_sketch_distance(
    sizes: np.ndarray,
    sketches: np.ndarray,
    query_idx: int,
    candidates: np.ndarray,
    similarity: Similarity,
) -> np.ndarray:
    """Return candidates that could match the query set, using Hamming distance as a lower bound on symmetric difference."""
    distances = np.bitwise_count(sketches[candidates] ^ sketches[query_idx]).sum(
        axis=1, dtype=np.int64
    )
    summed_sizes = sizes[candidates] + sizes[query_idx]
    return candidates[similarity.holds((summed_sizes - distances) // 2, summed_sizes)]
