"""NumPy routines that nearest-neighbor search tasks run on a single sample or cell.

A point consists of numeric features, then ``n_codes`` category codes, then one pseudo-random coordinate. The
distance between different codes equals that between their one-hot encodings. The last coordinate is excluded from
distances; it only allows large groups of duplicate vectors to be split across cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LEAF = -1
# Distances equal to this many decimals are ties, so floating-point error never decides which neighbor is selected.
TIE_DECIMALS = 9
TIE_MARGIN = 10.0**-TIE_DECIMALS
# Minimum spacing between codes, so that clipping a difference to `CATEGORY_MISMATCH_DISTANCE` gives the true distance.
CODE_SPACING = 2
CATEGORY_MISMATCH_DISTANCE = 2**0.5
N_PROJECTIONS = 64
PROJECTIONS_PER_SPLIT = 4
_N_CODE_EMBEDDINGS = 4093
_DISTANCE_BATCH_SIZE = 1 << 18

_embedding_cache: dict[int, np.ndarray] = {}


class CellTree(NamedTuple):
    """A k-d tree whose leaves are cells. A node's children are ``left`` and ``left + 1``."""

    axis: np.ndarray
    border: np.ndarray
    left: np.ndarray

    @classmethod
    def uncut(cls, n_roots: int) -> CellTree:
        """Create a forest of ``n_roots`` single-leaf trees, each covering the whole space."""
        return cls(
            np.full(n_roots, LEAF, np.int32),
            np.zeros(n_roots),
            np.zeros(n_roots, np.int32),
        )

    def locate(self, points: np.ndarray, roots: np.ndarray | int = 0) -> np.ndarray:
        """Return the cell containing each point, starting from that point's root."""
        node = np.full(len(points), roots, np.int32)
        while (active_idx := np.flatnonzero(self.axis[node] != LEAF)).size:
            current = node[active_idx]
            node[active_idx] = self.left[current] + (
                points[active_idx, self.axis[current]] > self.border[current]
            )
        return node

    def cells_within(
        self, points: np.ndarray, radius: np.ndarray, n_codes: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (point index, cell) pairs where the cell intersects the point's search radius."""
        point_indices, cells = [], []
        stack = [(0, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, active_idx, deltas = stack.pop()
            axis = self.axis[node]
            if axis == LEAF or not active_idx.size:
                point_indices.append(active_idx)
                cells.append(np.full(active_idx.size, node, np.int32))
                continue
            split_offset = points[active_idx, axis] - self.border[node]
            for child, delta in (
                (self.left[node], split_offset),
                (self.left[node] + 1, -split_offset),
            ):
                child_deltas = deltas.copy()
                child_deltas[:, axis] = np.maximum(deltas[:, axis], delta)
                in_radius = lengths(child_deltas[:, :-1], n_codes) <= radius[active_idx]
                stack.append((child, active_idx[in_radius], child_deltas[in_radius]))
        return np.concatenate(point_indices), np.concatenate(cells)


def projected(points: np.ndarray, n_codes: int) -> np.ndarray:
    """Apply a fixed random projection, preserving the last coordinate. Categories use random embeddings."""
    n_numeric = points.shape[1] - n_codes - 1
    if n_numeric not in _embedding_cache:
        _embedding_cache[n_numeric] = np.random.default_rng(0).standard_normal(
            (n_numeric + _N_CODE_EMBEDDINGS, N_PROJECTIONS)
        )
    embeddings = _embedding_cache[n_numeric]
    codes = points[:, n_numeric:-1].astype(np.int64) % _N_CODE_EMBEDDINGS
    projections = points[:, :n_numeric] @ embeddings[:n_numeric] + embeddings[
        n_numeric + codes
    ].sum(axis=1)
    # Matrix product rounding depends on the batch shape. Cast to float32 so identical points stay identical.
    return np.column_stack([projections.astype(np.float32), points[:, -1]])


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix."""
    values = pc.list_flatten(list_array).to_numpy()
    return values.reshape(len(list_array), len(values) // max(1, len(list_array)))


def to_lists(rows: np.ndarray, values: np.ndarray, n_rows: int) -> pa.Array:
    """Group ``values`` by their row indices into an Arrow list column."""
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values[order])


def grow_tree(
    sample: np.ndarray,
    max_leaf: int,
    min_leaf: int,
    n_codes: int = 0,
    seed: int | None = None,
) -> CellTree:
    """Bisect a sample along its highest-variance axes until no leaf has more than ``max_leaf`` points.

    With a seed, each split picks from a random subset of the axes, so trees built on the same points differ.
    """
    rng = None if seed is None else np.random.default_rng(seed)
    nodes, parts = [], [sample]
    for part in parts:
        split = (
            _find_balanced_split(
                part, _rank_axes_by_variance(part, n_codes, rng), min_leaf
            )
            if len(part) > max_leaf
            else None
        )
        nodes.append((*split, len(parts)) if split else (LEAF, 0.0, 0))
        if split:
            right_mask = part[:, split[0]] > split[1]
            parts += [part[~right_mask], part[right_mask]]
    axes, thresholds, left_children = zip(*nodes)
    return CellTree(
        np.array(axes, np.int32),
        np.array(thresholds),
        np.array(left_children, np.int32),
    )


def _rank_axes_by_variance(
    part: np.ndarray, n_codes: int, rng: np.random.Generator | None
) -> np.ndarray:
    variances = part[:, :-1].var(axis=0).astype(np.float32)
    code_variances = variances[len(variances) - n_codes :]
    code_variances[:] = np.minimum(
        code_variances, (CATEGORY_MISMATCH_DISTANCE / 2) ** 2
    )
    is_unsampled = (
        rng.permutation(len(variances)) >= PROJECTIONS_PER_SPLIT
        if rng
        else np.zeros(len(variances))
    )
    return np.lexsort((-variances, is_unsampled))


def _find_balanced_split(
    part: np.ndarray, axes: np.ndarray, min_leaf: int
) -> tuple[int, float] | None:
    for axis in (*axes, part.shape[1] - 1):
        values = np.sort(part[:, axis])
        left_sizes = np.flatnonzero(np.diff(values) > 0) + 1
        left_sizes = left_sizes[
            (left_sizes >= min_leaf) & (left_sizes <= len(part) - min_leaf)
        ]
        if left_sizes.size:
            split_idx = left_sizes[np.abs(left_sizes - len(part) / 2).argmin()]
            # Avoid the exact midpoint, where rounding could put a value from a regular grid on either side.
            return (
                axis,
                values[split_idx - 1]
                + (values[split_idx] - values[split_idx - 1]) * 0.4871,
            )
    return None


def search(
    askers: pa.Table,
    residents: pa.Table,
    k: int,
    n_codes: int,
    radius: np.ndarray | None = None,
) -> pa.Table:
    """Find the ``k`` nearest neighbors in ``residents`` for each ``(id, point)`` query in ``askers``.

    Returns ``neighbor_id`` and ``distance`` lists per query, excluding the query itself and points beyond its
    ``radius``. Ties are broken by lowest id.
    """
    query_ids = askers["id"].to_numpy()
    queries = to_matrix(askers["point"])[:, :-1]
    ids, vectors = _limit_duplicate_vectors(
        residents["id"].to_numpy(), to_matrix(residents["point"])[:, :-1], k + 1
    )
    radius = np.full(len(queries), np.inf) if radius is None else radius
    matches = [(np.empty(0, int), np.empty(0, np.int64), np.empty(0))]
    for query_idx, candidate_idx in _iter_candidate_pairs(
        queries, vectors, n_codes, k + 1, radius
    ):
        not_self = ids[candidate_idx] != query_ids[query_idx]
        query_idx = query_idx[not_self]
        candidate_idx = candidate_idx[not_self]
        distances = lengths(queries[query_idx] - vectors[candidate_idx], n_codes)
        distance_order = np.lexsort(
            (ids[candidate_idx], distances.round(TIE_DECIMALS), query_idx)
        )
        top_k = distance_order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        matches.append((query_idx[top_k], ids[candidate_idx[top_k]], distances[top_k]))
    rows, *neighbor_columns = map(np.concatenate, zip(*matches))
    list_columns = [to_lists(rows, values, len(askers)) for values in neighbor_columns]
    return pa.table(
        [askers["id"], *list_columns], names=["id", "neighbor_id", "distance"]
    )


def merge_neighbor_pairs(
    ids: np.ndarray, others: np.ndarray, distances: np.ndarray
) -> pa.Table:
    """Deduplicate neighbor pairs and group them by id, with the same schema and ranking as `search`."""
    order = np.lexsort((others, ids))
    ids, others = ids[order], others[order]
    pair_starts = np.flatnonzero(
        np.append(True, (ids[1:] != ids[:-1]) | (others[1:] != others[:-1]))
    )
    others = others[pair_starts]
    distances = np.minimum.reduceat(distances[order], pair_starts)
    query_ids, starts, row = np.unique(
        ids[pair_starts], return_index=True, return_inverse=True
    )
    distance_order = np.lexsort((np.rint(distances * 10.0**TIE_DECIMALS), row))
    rank = np.arange(len(row)) - starts[row]
    distances_by_rank = np.zeros((len(query_ids), rank.max() + 1))
    distances_by_rank[row, rank] = distances[distance_order]
    # Tied distances can differ in their last bits. A running maximum keeps them non-decreasing by rank.
    neighbor_columns = (
        others[distance_order],
        np.maximum.accumulate(distances_by_rank, axis=1)[row, rank],
    )
    list_columns = [
        to_lists(row, values, len(query_ids)) for values in neighbor_columns
    ]
    return pa.table([query_ids, *list_columns], names=["id", "neighbor_id", "distance"])


def lengths(deltas: np.ndarray, n_codes: int) -> np.ndarray:
    """Return the exact Euclidean norm of each difference vector, after clipping the category differences."""
    limits = np.repeat(
        [np.inf, CATEGORY_MISMATCH_DISTANCE], [deltas.shape[1] - n_codes, n_codes]
    )
    return np.linalg.norm(np.minimum(np.abs(deltas), limits), axis=1)


def _iter_candidate_pairs(
    queries: np.ndarray,
    vectors: np.ndarray,
    n_codes: int,
    size: int,
    radius: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, candidate) index pairs, sorted by query.

    The candidates always include each query's ``size`` nearest neighbors within its radius. Squared distances
    from a matrix product are fast but approximate, so every limit is widened by an error tolerance.
    """
    (queries, query_codes), (vectors, codes) = (
        np.hsplit(arr, [arr.shape[1] - n_codes]) for arr in (queries, vectors)
    )
    center = vectors.mean(axis=0)
    sq_norms = np.square(vectors - center).sum(axis=1)
    factors = np.vstack([-2 * (vectors - center).T, sq_norms])
    kth = min(size, len(vectors)) - 1
    batch_size = max(1, _DISTANCE_BATCH_SIZE // len(vectors))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size] - center
        query_sq_norms = np.square(batch).sum(axis=1)
        tolerance = 4 * TIE_MARGIN * (1 + sq_norms.max() + query_sq_norms)
        # The query's squared norm is constant along a row, so subtract it from the limit instead of adding it here.
        approx_sq_dists = np.column_stack([batch, np.ones(len(batch))]) @ factors
        for query_code, candidate_code in zip(
            query_codes[start : start + batch_size].T, codes.T
        ):
            approx_sq_dists += CATEGORY_MISMATCH_DISTANCE**2 * (
                query_code[:, None] != candidate_code
            )
        limit = np.square(radius[start : start + batch_size]) - query_sq_norms
        active_idx = np.flatnonzero(approx_sq_dists.min(axis=1) <= limit + tolerance)
        approx_sq_dists = approx_sq_dists[active_idx]
        limit = (
            np.minimum(
                limit[active_idx], np.partition(approx_sq_dists, kth, axis=1)[:, kth]
            )
            + tolerance[active_idx]
        )
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(approx_sq_dists <= limit[:, None]), len(vectors)
        )
        yield start + active_idx[query_idx], candidate_idx


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, keep: int
) -> tuple[np.ndarray, np.ndarray]:
    """Retain the ``keep`` lowest ids per distinct vector. Further duplicates can never be selected as neighbors."""
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    keep_mask = np.ones(len(ids), bool)
    keep_mask[keep:] = (vectors[keep:] != vectors[:-keep]).any(axis=1)
    return ids[keep_mask], vectors[keep_mask]
