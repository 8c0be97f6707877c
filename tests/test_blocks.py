"""Tests for tracking CSV quote state across line batches, against a lookahead reference implementation."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hemalake.sources import blocks

QUOTE_FLAGS = st.lists(
    st.tuples(st.booleans(), st.sampled_from([None, None, True, False])),
    min_size=1,
    max_size=14,
)
given_blocks_and_batch_size = given(
    st.lists(QUOTE_FLAGS, min_size=1, max_size=3), st.integers(1, 9)
)


def build_record_batches(flags_by_block, batch_size: int) -> list[pa.RecordBatch]:
    lines = [
        {
            "file_name": "a.csv",
            "part": "a.csv",
            "kind": "regional",
            "start": key,
            "block_key": key,
            "position": line_no,
        }
        | {
            "line_no": line_no,
            "text": f"{key}.{line_no}".encode(),
            "has_text": True,
            "opens": opens,
            "closes": closes,
        }
        for key, flags in enumerate(flags_by_block)
        for line_no, (opens, closes) in enumerate(flags)
    ]
    table = pa.Table.from_pylist(lines)
    return (
        table.drop_columns("closes")
        .append_column("closes", table["closes"].cast("bool"))
        .to_batches(batch_size)
    )


def find_record_end(flags, start: int) -> int | None:
    end = next(
        (
            line_no
            for line_no in range(start, len(flags))
            if flags[line_no][1] is not None
        ),
        None,
    )
    return end if end is not None and flags[end][1] else None


def find_record_spans(flags) -> list[tuple[int, int]]:
    spans, first = [], 0
    while first < len(flags):
        last = flags[first][0] and find_record_end(flags, first + 1) or first
        spans.append((first, last))
        first = last + 1
    return spans


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given_blocks_and_batch_size
def test_records_are_independent_of_batch_boundaries(flags_by_block, batch_size):
    actual = pa.Table.from_batches(
        blocks.records(build_record_batches(flags_by_block, batch_size))
    )
    assert list(zip(actual["line_no"].to_pylist(), actual["text"].to_pylist())) == [
        (
            first,
            "\n".join(
                f"{key}.{line_no}" for line_no in range(first, last + 1)
            ).encode(),
        )
        for key, flags in enumerate(flags_by_block)
        for first, last in find_record_spans(flags)
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given_blocks_and_batch_size
def test_summary_reports_first_record_end_for_both_quote_states(
    flags_by_block, batch_size
):
    actual = pa.Table.from_batches(
        blocks.summaries(build_record_batches(flags_by_block, batch_size))
    ).to_pylist()
    assert [
        (row["n_lines"], row["head_last"], (row["opening_first"], row["opening_last"]))
        for row in actual
    ] == [
        (len(flags), find_record_end(flags, 0), find_record_spans(flags)[0])
        for flags in flags_by_block
    ]


def test_streams_complete_records_when_batches_end_mid_record():
    batches = iter(
        build_record_batches(
            [[(False, None), *[(True, False), (False, True)] * 50]], 10
        )
    )
    assert len(next(blocks.records(batches))) == 5 and len(list(batches)) == 10
