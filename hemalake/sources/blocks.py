"""Track multiline quoted fields within the text blocks read by a single task.

A block's lines arrive contiguously and in order, identified by ``block_key``. Spark precomputes two quote flags per
line. ``opens`` indicates whether the line leaves a field open when parsed as the start of a record. ``closes`` applies
when it continues an open field: true for a valid close, false for a malformed one, and null if a field remains open.
A window function could track these flags too, but would require a shuffle.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Sentinel parser states: no record is open, or a record from an earlier block is still open.
CLOSED, CARRIED = -1, -2

SUMMARY_SCHEMA = """file_name string, part string, start bigint, block_key bigint, position bigint, n_lines bigint,
    if_closed bigint, if_open bigint, head_last bigint, opening_first bigint, opening_last bigint"""
RECORD_SCHEMA = "file_name string, line_no bigint, kind string, text binary"

# Serialize this module with task closures so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _ParserState:
    """Tracks the number of lines read and the current state: a sentinel or the open record's zero-based start line."""

    def __init__(self, state: int):
        self.state, self.n_lines = state, 0

    def read(self, batch: pa.RecordBatch) -> dict[int, int]:
        """Consume a batch of lines and return ``{first_line: last_line}`` for the multiline records ending in it."""
        spans = {}
        for idx, opens, closes in _iter_transition_candidates(batch):
            if self.state != CLOSED and closes:
                spans[self.state] = self.n_lines + idx
                self.state = CLOSED
            elif self.state == CLOSED or closes is not None:
                self.state = self.n_lines + idx if opens else CLOSED
        self.n_lines += len(batch)
        return spans


def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one `SUMMARY_SCHEMA` row per block, starting with the location of the block's first line.

    Line indices are zero-based within the block. ``if_closed`` and ``if_open`` are the final parser states for each
    possible initial state. ``head_last`` is the line where a carried-over record ends validly, or null if there is
    none. ``opening_first`` and ``opening_last`` delimit the first record with ``has_text`` set.
    """
    for block in _group_batches_by_block(batches):
        closed_parser = _ParserState(CLOSED)
        open_parser = _ParserState(CARRIED)
        metadata = head_last = opening_first = opening_last = None
        for batch in block:
            metadata = (
                metadata
                or batch.select(["file_name", "part", "start", "block_key", "position"])
                .take([0])
                .columns
            )
            if opening_first is None and batch["has_text"].true_count:
                opening_first = opening_last = (
                    closed_parser.n_lines + pc.index(batch["has_text"], True).as_py()
                )
            opening_last = closed_parser.read(batch).get(opening_first, opening_last)
            head_last = open_parser.read(batch).get(CARRIED, head_last)
        values = (
            closed_parser.n_lines,
            closed_parser.state,
            open_parser.state,
            head_last,
            opening_first,
            opening_last,
        )
        columns = [*metadata, *(pa.array([value], pa.int64()) for value in values)]
        yield pa.record_batch(columns, names=_parse_field_names(SUMMARY_SCHEMA))


def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield `RECORD_SCHEMA` rows, buffering only the open record's lines. Records must not cross block boundaries."""
    for block in _group_batches_by_block(batches):
        parser, buffered = _ParserState(CLOSED), []
        for batch in block:
            spans = parser.read(batch)
            pending = pa.Table.from_batches(
                [*buffered, batch.select(_parse_field_names(RECORD_SCHEMA))]
            )
            offset = parser.n_lines - len(pending)
            n_ready = len(pending) if parser.state == CLOSED else parser.state - offset
            yield from _merge_line_spans(
                pending.slice(0, n_ready), np.array(list(spans.items())) - offset
            ).to_batches()
            buffered = pending.slice(n_ready).to_batches()
        yield from buffered


def _parse_field_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def _group_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    def split_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(np.diff(batch["block_key"].to_numpy())) + 1
        return (
            batch[start:end]
            for start, end in itertools.pairwise([0, *boundaries, len(batch)])
        )

    split_batches = itertools.chain.from_iterable(
        map(split_by_block, filter(len, batches))
    )
    return (
        block
        for _, block in itertools.groupby(
            split_batches, lambda batch: batch["block_key"][0].as_py()
        )
    )


def _iter_transition_candidates(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, bool, bool | None]]:
    """Return ``(index, opens, closes)`` for each line that may change the parser state."""
    opens, may_close = (
        flags.to_numpy(zero_copy_only=False)
        for flags in (batch["opens"], batch["closes"].is_valid())
    )
    candidates = np.flatnonzero(opens | may_close)
    # A candidate that opens no field always leaves the state CLOSED, so only the first in a consecutive run matters.
    indices = candidates[opens[candidates] | np.append(True, opens[candidates])[:-1]]
    return zip(
        indices.tolist(),
        opens[indices].tolist(),
        batch["closes"].take(indices).to_pylist(),
        strict=True,
    )


def _merge_line_spans(lines: pa.Table, spans: np.ndarray) -> pa.Table:
    """Merge the lines of each inclusive ``(first, last)`` index span into the span's first row."""
    if not len(spans):
        return lines
    is_boundary = np.ones(len(lines) + 1, bool)
    for first, last in spans:
        is_boundary[first + 1 : last + 1] = False
    offsets = np.flatnonzero(is_boundary)
    texts = lines["text"].combine_chunks()
    merged_texts = pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, texts), pa.scalar(b"\n", texts.type)
    )
    return (
        lines.drop_columns("text")
        .take(offsets[:-1])
        .append_column("text", merged_texts)
    )
