"""Split texts into overlapping segments so that identical windows get the same key (Roberts et al., 2004).

A window's anchor (its minimizer) is the minimum hash of its fixed-length substrings, so it depends only on the
window's bytes. Adjacent windows usually share an anchor, and a run of such windows forms a segment.
"""

from __future__ import annotations

import numpy as np

from hemalake.llm.arrays import (
    list_offsets,
    list_parent_indices,
    positions_in_list,
    run_start_mask,
    rolling_hashes,
)

# Windows hashed per chunk, sized to fit in the CPU cache regardless of text length.
STRIDE = 2**15


def split_segments(
    data: np.ndarray, lengths: np.ndarray, window_size: int, n_substrings: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, anchor, start and size, and whether it may contain duplicate windows.

    Every window of every text belongs to exactly one segment. Its anchor is the minimum of ``n_substrings``
    substring hashes, and a segment contains at most that many windows.
    """
    change_positions, anchors, repeat_positions = _anchor_changes(
        data, window_size, n_substrings
    )
    text_offsets = list_offsets(lengths)
    start_limits = np.maximum(text_offsets[1:] - window_size + 1, text_offsets[:-1])
    split_points = np.sort(
        np.concatenate([change_positions, text_offsets, start_limits])
    )
    split_points = split_points[run_start_mask(split_points)]
    text_indices = np.searchsorted(text_offsets, split_points[:-1], side="right") - 1
    n_segments = np.where(
        split_points[:-1] < start_limits[text_indices],
        -(-np.diff(split_points) // n_substrings),
        0,
    )
    run_ids = list_parent_indices(n_segments)
    starts = split_points[run_ids] + n_substrings * positions_in_list(n_segments)
    sizes = (
        np.minimum(split_points[run_ids + 1] - starts, n_substrings) + window_size - 1
    )
    anchors = anchors[np.searchsorted(change_positions, starts, side="right") - 1]
    is_periodic = np.searchsorted(
        repeat_positions, starts + sizes - window_size
    ) > np.searchsorted(repeat_positions, starts)
    return (
        text_indices[run_ids],
        anchors.view(np.int64),
        starts - text_offsets[text_indices[run_ids]],
        sizes,
        is_periodic,
    )


def _anchor_changes(
    data: np.ndarray, window_size: int, n_substrings: int
) -> tuple[np.ndarray, ...]:
    """Return the window positions where the anchor changes, the new anchors, and the positions of anchor repeats.

    A repeat occurs when a window's first substring hash is also the next window's anchor, as in periodic text.
    """
    chunk_results = [
        (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))
    ]
    for chunk_start in range(0, len(data) - window_size + 1, STRIDE):
        hashes = rolling_hashes(
            data[chunk_start : chunk_start + STRIDE + window_size],
            window_size - n_substrings + 1,
        )
        minima, n_covered = hashes, 1
        while n_covered < n_substrings:
            step = min(n_covered, n_substrings - n_covered)
            minima = np.minimum(minima[:-step], minima[step:])
            n_covered = n_covered + step
        change_offsets = np.flatnonzero(run_start_mask(minima))
        repeat_offsets = np.flatnonzero(hashes[: len(minima) - 1] == minima[1:])
        chunk_results.append(
            (
                chunk_start + change_offsets,
                minima[change_offsets],
                chunk_start + repeat_offsets,
            )
        )
    change_positions, anchors, repeat_positions = map(
        np.concatenate, zip(*chunk_results, strict=True)
    )
    return (
        change_positions[run_start_mask(anchors)],
        anchors[run_start_mask(anchors)],
        repeat_positions,
    )
