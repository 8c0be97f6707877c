"""Subword segmentation lattices, marginalized with the forward-backward algorithm in log space."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hemalake.llm.arrays import (
    flatten_bytes,
    list_offsets,
    list_parent_indices,
    positions_in_list,
)

WORD_START = b" "
# This byte never occurs in valid UTF-8, so it is a safe delimiter between the words of a batch.
WORD_END = b"\xff"


@dataclass(frozen=True)
class PieceTrie:
    """Byte trie of subword pieces, rooted at node 0. ``edges[n]`` is ``parent * 256 + byte`` and leads to node n + 1."""

    edges: pd.Index
    piece_at: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> PieceTrie:
        edge_to_node: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = edge_to_node.setdefault(node << 8 | byte, len(edge_to_node) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(edge_to_node) + 1, -1, np.int32)
        piece_at[terminal_nodes] = np.arange(len(pieces))
        return cls(pd.Index(list(edge_to_node), np.int64), piece_at)


class Lattice:
    """Segmentation lattices for a batch of words. Nodes are byte boundaries, and each piece occurrence is an arc.

    The forward and backward passes are vectorized across words and advance one byte offset per step.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, self.lengths = flatten_bytes(
            pc.binary_join_element_wise(
                WORD_START, words.cast(pa.binary()), WORD_END, b""
            )
        )
        word_bounds = list_offsets(self.lengths)
        self.first_nodes = word_bounds[:-1]
        self.last_nodes = word_bounds[1:] - 1
        starts, ends, piece_ids = _find_arcs(data, trie)
        offsets = positions_in_list(self.lengths).astype(
            np.min_scalar_type(self.lengths.max(initial=0))
        )[starts]
        order = np.argsort(offsets, kind="stable")
        self.starts = starts[order]
        self.ends = ends[order]
        self.pieces = piece_ids[order]
        self.step_bounds = list_offsets(np.bincount(offsets))

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        return self._forward(log_probs[self.pieces])[self.last_nodes]

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece over all segmentations, weighted by ``word_counts``."""
        weights = log_probs[self.pieces]
        log_alpha = self._forward(weights)
        log_beta = self._backward(weights)
        word_indices = list_parent_indices(self.lengths)[self.starts]
        posteriors = np.exp(
            log_alpha[self.starts]
            + weights
            + log_beta[self.ends]
            - log_alpha[self.last_nodes][word_indices]
        )
        return np.bincount(
            self.pieces, posteriors * word_counts[word_indices], len(log_probs)
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        log_alpha = np.full(self.lengths.sum(), -np.inf)
        log_alpha[self.first_nodes] = 0
        for step in itertools.starmap(slice, itertools.pairwise(self.step_bounds)):
            np.logaddexp.at(
                log_alpha, self.ends[step], log_alpha[self.starts[step]] + weights[step]
            )
        return log_alpha

    def _backward(self, weights: np.ndarray) -> np.ndarray:
        log_beta = np.full(self.lengths.sum(), -np.inf)
        log_beta[self.last_nodes] = 0
        for step in map(slice, self.step_bounds[-2::-1], self.step_bounds[::-1]):
            np.logaddexp.at(
                log_beta, self.starts[step], log_beta[self.ends[step]] + weights[step]
            )
        return log_beta


def _find_arcs(data: np.ndarray, trie: PieceTrie) -> tuple[np.ndarray, ...]:
    """Return the start, end and piece ID of every arc by traversing the trie from each byte offset."""
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    arcs = []
    for length in itertools.count(1):
        nodes = trie.edges.get_indexer(nodes << 8 | data[starts + (length - 1)]) + 1
        active = np.flatnonzero(nodes)
        starts, nodes = starts[active], nodes[active]
        piece_ids = trie.piece_at[nodes]
        matched = np.flatnonzero(piece_ids >= 0)
        arcs.append((starts[matched], starts[matched] + length, piece_ids[matched]))
        if not len(active):
            return tuple(map(np.concatenate, zip(*arcs, strict=True)))
