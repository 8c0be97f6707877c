"""The NumPy steps that a task runs on one block of rows, or on the rows of one branch of a tree.

The bins of all features are numbered in a row, as slots. Rows stay sparse: what a node has in the bin of zero is
what its other bins leave over. Borders, gains and ties follow MLlib, so a branch is the one that it would grow.
"""

from __future__ import annotations

import sys
from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

NODE_SCHEMA = """node_id int, depth int, n_rows bigint, mass double, positive double, impurity double, gain double,
    feature_no int, threshold double"""

# Tasks get the code of this module with their closures, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Bins:
    """The slots of features with the given borders. A slot holds the values up to its threshold."""

    def __init__(self, borders: Mapping[int, Sequence[float]], n_features: int):
        each = [[*borders.get(no, ()), np.inf] for no in range(n_features)]
        self.thresholds = np.concatenate(each)
        self.first_slot = np.cumsum([0, *map(len, each)])
        self.feature_of = np.repeat(
            np.arange(n_features, dtype=np.int32), np.diff(self.first_slot)
        )
        starts_below_zero = (np.roll(self.thresholds, 1) < 0) | _run_starts(
            self.feature_of
        )
        self.zero_slot = np.flatnonzero((self.thresholds >= 0) & starts_below_zero)


class BinnedRows(NamedTuple):
    """The ``row`` and ``slot`` of each value outside the bin of zero, in order of slot.

    Each row has its weight as ``mass``, and that again as ``positive`` in class 1.
    """

    row: np.ndarray
    slot: np.ndarray
    mass: np.ndarray
    positive: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, bins: Bins) -> BinnedRows:
        """From rows of sparse ``indices`` and ``values``, ``mass`` and ``positive``."""
        return cls(
            *_assign_bins(rows, bins),
            rows["mass"].to_numpy(),
            rows["positive"].to_numpy(),
        )

    @classmethod
    def joined(cls, parts: Sequence[Sequence[np.ndarray]]) -> BinnedRows:
        """From some `narrowed` parts."""
        rows, slots, masses, positives = zip(*parts)
        starts = np.cumsum([0, *map(len, masses)])
        row = np.concatenate(
            [own.astype(np.int64) + start for own, start in zip(rows, starts)]
        )
        slot = np.concatenate(slots)
        order = np.argsort(slot, kind="stable") if len(parts) > 1 else slice(None)
        return cls(
            row[order],
            slot[order].astype(np.int64),
            np.concatenate(masses),
            np.concatenate(positives),
        )

    def narrowed(self) -> list[np.ndarray]:
        """The fields, with integers in the smallest types that hold them."""
        return [
            *(own.astype(np.min_scalar_type(own.max(initial=0))) for own in self[:2]),
            *self[2:],
        ]

    def histogram(self, bins: Bins) -> np.ndarray:
        """The number, mass and positive mass of the rows: by slot, without the bins of zero, and last in total."""
        amounts = np.ones(len(self.mass)), self.mass, self.positive
        filled = [
            np.bincount(self.slot, amount[self.row], len(bins.feature_of))
            for amount in amounts
        ]
        return np.column_stack([filled, np.sum(amounts, axis=1)])

    def in_nodes(
        self, bins: Bins, tops: Sequence[tuple[Mapping[int, int], Sequence[int]]]
    ) -> Iterator[BinnedRows]:
        """The rows of each wanted leaf. A top is the `best_cut` by node id, parents first, and its wanted leaves."""
        n_rows, columns = len(self.mass), {}
        for cuts, wanted in tops:
            leaves = {1: np.arange(n_rows)}
            for node, cut in cuts.items() if wanted else ():
                if (feature := bins.feature_of[cut]) not in columns:
                    own = slice(
                        *np.searchsorted(
                            self.slot, bins.first_slot[feature : feature + 2]
                        )
                    )
                    columns[feature] = np.full(
                        n_rows, bins.zero_slot[feature], np.int32
                    )
                    columns[feature][self.row[own]] = self.slot[own]
                here = leaves.pop(node)
                goes_right = columns[feature][here] > cut
                leaves |= {2 * node: here[~goes_right], 2 * node + 1: here[goes_right]}
            yield from self.parted([leaves[node] for node in wanted])

    def parted(self, groups: Sequence[np.ndarray]) -> Iterator[BinnedRows]:
        """Each of some disjoint groups of the rows on its own."""
        group_of = np.full(len(self.mass), len(groups), np.min_scalar_type(len(groups)))
        place = np.zeros(len(self.mass), np.int64)
        for no, members in enumerate(groups):
            group_of[members], place[members] = no, np.arange(len(members))
        owner = group_of[self.row]
        kept = np.flatnonzero(owner < len(groups))
        kept = kept[np.argsort(owner[kept], kind="stable")]
        for members, own in zip(
            groups,
            np.split(kept, np.searchsorted(owner[kept], np.arange(1, len(groups)))),
        ):
            yield self._make(
                [
                    place[self.row[own]],
                    self.slot[own],
                    self.mass[members],
                    self.positive[members],
                ]
            )


def bin_borders(
    values: np.ndarray, masses: np.ndarray, total: float, bins: int
) -> list[float]:
    """Midpoints that cut a feature into equally heavy bins. What its values lack of the ``total`` weight is at zero."""
    if (missing := total - masses.sum()) > 1e-9 * total:
        values = np.append(values, 0)
        masses = np.append(masses, missing)
    values, places = np.unique(values, return_inverse=True)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(midpoints) < bins:
        return midpoints
    borders = []
    target = total / bins
    passed = np.cumsum(np.bincount(places, masses)).tolist()
    for midpoint, before, after in zip(midpoints, passed, passed[1:]):
        if abs(before - target) < abs(after - target):
            borders.append(midpoint)
            target += total / bins
    return borders


def find_best_split(
    histogram: np.ndarray, bins: Bins, impurity: str, min_gain: float
) -> tuple[int, int]:
    """From a node's `Binned.histogram`: the last slot on the left of its split, or -1, and the rows on that side."""
    filled, (n_rows, *whole) = histogram[:, :-1].copy(), histogram[:, -1]
    filled[:, bins.zero_slot] = histogram[:, -1:] - np.add.reduceat(
        filled, bins.first_slot[:-1], axis=1
    )
    running = np.cumsum(filled, axis=1)
    left = running - (running - filled)[:, bins.first_slot[bins.feature_of]]
    cuts = np.flatnonzero((filled[0] > 0) & (left[0] < n_rows))
    mixture = _IMPURITY_FUNCTIONS[impurity](*whole)
    gains = _impurity_gains(impurity, mixture, whole, left[1:, cuts])
    if mixture <= 0 or gains.max(initial=-1) < min_gain:
        return -1, 0
    cut = cuts[gains.argmax()]
    return int(cut), int(left[0, cut])


def grow_subtree(
    rows: BinnedRows,
    bins: Bins,
    root: int,
    top: int,
    bottom: int,
    impurity: str,
    min_gain: float,
) -> pa.Table:
    """The `NODES` from ``root``, at the depth ``top``, down to the depth ``bottom``, grown a level at a time."""
    thresholds = bins.thresholds
    feature_of = bins.feature_of
    zero_slot = bins.zero_slot
    (row, slot, mass, positive), measure = rows, _IMPURITY_FUNCTIONS[impurity]
    ids, node_of, active, levels = (
        np.array([root], np.int32),
        np.zeros(len(mass), np.int64),
        np.arange(len(mass)),
        [],
    )
    for depth in range(top, bottom + 1):
        node = node_of[active]
        sums = [np.bincount(node, amount[active]) for amount in (mass, positive)]
        gain = np.full(len(ids), -1.0)
        best = np.zeros(len(ids), np.int64)
        mixture = measure(*sums)
        undecided = ((mixture > 0) & (depth < bottom))[node_of[row]]
        row, slot = row[undecided], slot[undecided]
        if len(row):
            keys = node_of[row] * len(feature_of) + slot
            amounts = (mass[row], positive[row])
            at, cut, left = _candidate_splits(
                keys, amounts, np.bincount(node), sums, feature_of, zero_slot
            )
            gains = _impurity_gains(
                impurity, mixture[at], [total[at] for total in sums], left
            )
            np.fmax.at(gain, at, gains)
            winners = np.flatnonzero(gains == gain[at])
            winners = winners[_run_starts(at[winners])]
            best[at[winners]] = cut[winners]
        splits = gain >= min_gain
        level = {
            "node_id": ids,
            "depth": np.full(len(ids), depth, np.int32),
            "n_rows": np.bincount(node),
        }
        level |= {
            "mass": sums[0],
            "positive": sums[1],
            "impurity": mixture,
            "gain": np.where(splits, gain, -1.0),
        }
        level |= {
            "feature_no": np.where(splits, feature_of[best], np.int32(-1)),
            "threshold": thresholds[best],
        }
        levels.append(pa.table(level))
        if not splits.any():
            break

        goes_right = np.zeros(len(mass), bool)
        owner = node_of[row]
        goes_right[active] = (zero_slot[feature_of[best]] > best)[node]
        tested = np.flatnonzero(feature_of[slot] == feature_of[best][owner])
        goes_right[row[tested]] = slot[tested] > best[owner[tested]]
        # All left children come before all right ones, which keeps the values in order of node and slot.
        goes_on, is_right = splits[owner], goes_right[row]
        order = np.concatenate(
            [np.flatnonzero(goes_on & ~is_right), np.flatnonzero(goes_on & is_right)]
        )
        row, slot, active = row[order], slot[order], active[splits[node]]
        node_of[active] = (np.cumsum(splits) - 1)[
            node_of[active]
        ] + splits.sum() * goes_right[active]
        ids = np.concatenate([2 * ids[splits], 2 * ids[splits] + 1])
    return pa.concat_tables(levels)


def flatten_tree(ids: np.ndarray, *fields: np.ndarray) -> list[np.ndarray]:
    """Nodes in order of their ids: the place of the left child, then their feature or -1, threshold and prediction."""
    order = np.argsort(ids)
    left = np.searchsorted(ids[order], 2 * ids[order].astype(np.int64)).astype(np.int32)
    return [left, *(own[order] for own in fields)]


def predict_by_depth(
    tree: list[np.ndarray], rows: pa.RecordBatch, depths: Collection[int]
) -> dict[int, np.ndarray]:
    """What a `flat_tree` predicts for sparse rows when it is cut off at each of the depths."""
    (left, feature_no, threshold, prediction), (row, feature, values) = (
        tree,
        _sparse_entries(rows),
    )
    at, classes = np.zeros(len(rows), np.int64), {}
    for depth in range(max(depths) + 1):
        if depth in depths:
            classes[depth] = prediction[at]
        tested = feature_no[at]
        value = np.zeros(len(rows))
        stored = np.flatnonzero(feature == tested[row])
        value[row[stored]] = values[stored]
        at = np.where(tested < 0, at, left[at] + (value > threshold[at]))
    return classes


def _sparse_entries(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """The row, the feature and the value of all that sparse rows store."""
    row = np.repeat(
        np.arange(len(rows)), pc.list_value_length(rows["indices"]).to_numpy()
    )
    return [
        row,
        *(pc.list_flatten(rows[name]).to_numpy() for name in ("indices", "values")),
    ]


def _assign_bins(rows: pa.Table, bins: Bins) -> tuple[np.ndarray, np.ndarray]:
    """The row and the slot of each value outside the bin of zero, in order of slot."""
    row, feature, values = _sparse_entries(rows)
    if not np.isfinite(values).all():
        raise ValueError(
            "A tree cannot learn from feature values that are NaN or infinite."
        )
    by_feature = np.split(
        np.argsort(feature),
        np.cumsum(np.bincount(feature, minlength=len(bins.zero_slot))),
    )
    slot = np.empty(len(row), np.int64)
    for first, end, places in zip(bins.first_slot, bins.first_slot[1:], by_feature):
        slot[places] = first + np.searchsorted(
            bins.thresholds[first : end - 1], values[places]
        )
    return np.divmod(
        np.sort((slot * len(rows) + row)[slot != bins.zero_slot[feature]]), len(rows)
    )[::-1]


def _candidate_splits(
    keys: np.ndarray,
    amounts: Sequence[np.ndarray],
    sizes: np.ndarray,
    sums: Sequence[np.ndarray],
    feature_of: np.ndarray,
    zero_slot: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Each cut with rows on both sides: its node, the last slot on its left, and the sums of the amounts there."""
    starts = np.flatnonzero(_run_starts(keys))
    node, slot = np.divmod(keys[starts], len(feature_of))
    firsts = np.flatnonzero(_run_starts(node) | _run_starts(feature_of[slot]))
    has_zeros = np.diff(starts[firsts], append=len(keys)) < sizes[node[firsts]]
    zero_node = node[firsts[has_zeros]]
    zero = zero_slot[feature_of[slot[firsts[has_zeros]]]]
    order = np.argsort(
        np.concatenate([keys[starts], zero_node * len(feature_of) + zero]),
        kind="stable",
    )
    node = np.concatenate([node, zero_node])[order]
    slot = np.concatenate([slot, zero])[order]
    is_first = _run_starts(node) | _run_starts(feature_of[slot])
    cuts = np.flatnonzero(~is_first[1:])
    since = np.flatnonzero(is_first)[np.cumsum(is_first)[cuts] - 1]
    left = []
    for amount, total in zip(amounts, sums):
        filled = np.add.reduceat(amount, starts)
        left_over = total[zero_node] - np.add.reduceat(filled, firsts)[has_zeros]
        running = np.append(0, np.cumsum(np.concatenate([filled, left_over])[order]))
        left.append(running[cuts + 1] - running[since])
    return node[cuts], slot[cuts], left


def _impurity_gains(
    impurity: str,
    mixture: np.ndarray,
    whole: Sequence[np.ndarray],
    left: Sequence[np.ndarray],
) -> np.ndarray:
    """What each cut takes off the impurity ``mixture``, from the mass and positive mass in all and on its left."""
    measure = _IMPURITY_FUNCTIONS[impurity]
    right = (whole[0] - left[0], whole[1] - left[1])
    return (
        mixture
        - left[0] / whole[0] * measure(*left)
        - right[0] / whole[0] * measure(*right)
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    flags = np.ones(len(values), bool)
    flags[1:] = values[1:] != values[:-1]
    return flags


def _variance(mass: np.ndarray, positive: np.ndarray) -> np.ndarray:
    return (positive - positive * positive / mass) / mass


def _entropy(mass: np.ndarray, positive: np.ndarray) -> np.ndarray:
    shares = (mass - positive) / mass, positive / mass
    return 0.0 - sum(
        share * (np.log(np.where(share > 0, share, 1)) / np.log(2)) for share in shares
    )


_IMPURITY_FUNCTIONS = {"variance": _variance, "entropy": _entropy}
