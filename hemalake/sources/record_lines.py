"""Assemble CSV records from text lines, regardless of how the files are split across tasks.

Files are read as plain text, which Spark can split anywhere. A record spans multiple lines only if its first line
opens a quoted field that is validly closed on a later line. Otherwise the first line is treated as a single
malformed record and parsing resumes on the next, so an unmatched quote affects only one line.

A sequential parser would track one piece of state: the start line of the open record, if any. Here an initial scan
summarizes each file block in one row: its line count and its state transition. A prefix scan over those rows gives
each block its first line number and the records that cross its boundaries. Only those records and the headers are
shuffled. All other records are assembled by the task that reads their block, so the data shuffled, stored or
broadcast scales with the number of blocks, not with the number of quoted or multiline fields.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemalake.functions.csv_fields import ends_inside_quotes, is_well_quoted
from hemalake.operators.lookup import Lookup
from hemalake.operators.unions import union_sources
from hemalake.runtime import create_small_dataframe, materialize
from hemalake.sources import blocks
from hemalake.sources.blocks import CARRIED, CLOSED
from hemalake.sources.deliveries import KIND_SEPARATORS, dispatch_by_separator
from hemalake.sources.folders import glob_escaped

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_STRIP_TRAILING_CR_SQL = "if(endswith(text, '\\r'), left(text, length(text) - 1), text)"
_FETCHED_SPANS = ("head", "tail", "header")


class RecordLines(NamedTuple):
    """All records and each file's first non-empty record, as ``file_name``, ``line_no``, ``kind`` and ``line_text``.

    A record's ``line_no`` is that of its first line. Reading ``records`` rescans the files.
    """

    records: DataFrame
    headers: DataFrame


def scan_lines(
    spark: SparkSession,
    groups: Iterable[tuple[Sequence[str], Column]],
    file_name: Column,
) -> DataFrame:
    """Read ``(paths, kind)`` groups as text and apply `add_line_metadata`. Block boundaries are stable across scans.

    Spark sizes blocks by the cluster's current core count, so the reads use a separate session with pinned settings.
    """
    pinned_session = spark.newSession()
    settings = {
        _MIN_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)
    } | spark.conf.getAll
    for name, value in settings.items() - pinned_session.conf.getAll.items():
        # A reused session may list application-wide settings, which cannot be changed at session level.
        with suppress(AnalysisException):
            pinned_session.conf.set(name, value)
    reader = pinned_session.read.options(**TEXT_OPTIONS)
    scans = [
        add_line_metadata(reader.text(list(map(glob_escaped, paths))), file_name, kind)
        for paths, kind in groups
    ]
    # A union inherits the session of its first DataFrame.
    return union_sources(
        [create_small_dataframe(spark, [], scans[0].schema.toDDL()), *scans]
    )


def add_line_metadata(text: DataFrame, file_name: Column, kind: Column) -> DataFrame:
    """Add the file name, kind and source block to each line of a text scan. Part files are ordered by name."""
    block = F.expr("struct(_metadata.file_name, _metadata.file_block_start) AS block")
    return text.select(
        file_name.alias("file_name"),
        kind.alias("kind"),
        block,
        F.col("value").alias("text"),
    )


def join_record_lines(
    text_lines: DataFrame, separators: Mapping[str, str] = KIND_SEPARATORS
) -> RecordLines:
    """Assemble records from `scan_lines` or a micro-batch of `add_line_metadata` rows. File names are URL-decoded."""
    # A single task reads each block sequentially, so positions increase within it and are stable across scans.
    position_cols = {
        "block_key": F.xxhash64("file_name", "block"),
        "position": F.monotonically_increasing_id() % 2**33,
    }
    lines = text_lines.withColumns(position_cols | _build_quote_flags(separators))
    layout = Lookup.measured(materialize(_compute_block_layout(lines)))
    span_starts = (
        f"if(line_no BETWEEN {span}.first AND {span}.last, {span}.first, NULL)"
        for span in _FETCHED_SPANS
    )
    numbered_lines = (
        lines.join(layout.hinted, "block_key")
        .withColumn("line_no", F.expr("position + shift"))
        .withColumn("first", F.coalesce(*map(F.expr, span_starts)))
    )
    shuffled = materialize(
        numbered_lines.filter("first IS NOT NULL")
        .groupBy("file_name", F.col("first").alias("line_no"), "kind")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(line_no, text))).text, '\\n') AS text"
            ),
            F.expr("any(first = header.first) AS is_header"),
        )
    )
    local_lines = numbered_lines.filter("first IS NULL").selectExpr(
        "block_key",
        "file_name",
        "line_no",
        "kind",
        "binary(text) AS text",
        "opens",
        "closes",
    )
    if not layout.broadcastable:
        local_lines = local_lines.sortWithinPartitions("block_key", "line_no")
    records = _to_records(
        local_lines.mapInArrow(blocks.records, blocks.RECORD_SCHEMA)
    ).union(_to_records(shuffled))
    return RecordLines(records, _to_records(shuffled.filter("is_header")))


def _to_records(lines: DataFrame) -> DataFrame:
    decoded_name_sql = "url_decode(replace(file_name, '+', '%2B')) AS file_name"
    text_lines = lines.withColumn("text", F.col("text").cast("string"))
    return text_lines.selectExpr(
        decoded_name_sql, "line_no", "kind", f"{_STRIP_TRAILING_CR_SQL} AS line_text"
    )


def _build_quote_flags(separators: Mapping[str, str]) -> dict[str, Column]:
    """Build the ``opens`` and ``closes`` flags that `blocks` uses to track quote state."""

    def check_line(predicate: Callable[[Column, str], Column], line: Column) -> Column:
        return dispatch_by_separator(lambda sep: predicate(line, sep), separators)

    has_quote = F.col("text").contains('"')
    text = F.expr(_STRIP_TRAILING_CR_SQL)
    continued = F.concat(F.lit('"'), text)
    return {
        "opens": has_quote & check_line(ends_inside_quotes, text),
        "closes": F.when(
            has_quote & ~check_line(ends_inside_quotes, continued),
            check_line(is_well_quoted, continued),
        ),
    }


def _compute_block_layout(lines: DataFrame) -> DataFrame:
    """Compute, per ``block_key``, the ``shift`` from positions to line numbers and up to three line spans to shuffle.

    ``head`` is the record that starts in an earlier block and ends in this one, ``tail`` is the record that continues
    past this block, and ``header`` is the file's header, if it starts in this block.
    """
    summaries = lines.selectExpr(
        *(
            "file_name",
            "block.file_name AS part",
            "block.file_block_start AS start",
            "block_key",
            "position",
        ),
        *("text NOT IN ('', '\\r') AS has_text", "opens", "closes"),
    ).mapInArrow(blocks.summaries, blocks.SUMMARY_SCHEMA)
    numbered = summaries.withColumn(
        "top", F.expr(f"1 + nvl(sum(n_lines) {_block_window_sql('ASC')}, 0)")
    ).withColumns(
        {
            state: F.expr(f"if({state} < 0, {state}, top + {state})")
            for state in ("if_closed", "if_open")
        }
    )

    def build_span_sql(first: str, last: str) -> str:
        return f"nvl2({first} + {last}, named_struct('first', {first}, 'last', {last}), NULL)"

    return (
        _add_parser_states(numbered)
        .withColumn(
            "head",
            F.expr(build_span_sql(f"nullif(before, {CLOSED})", "top + head_last")),
        )
        .withColumn(
            "opening",
            F.expr(build_span_sql("top + opening_first", "top + opening_last")),
        )
        .withColumn(
            "next_head", F.expr(f"last(head, true) {_block_window_sql('DESC')}")
        )
        .selectExpr(
            *("block_key", "top - position AS shift", "head"),
            "if(next_head.first < top + n_lines, next_head, NULL) AS tail",
            "if(opening = min(opening) OVER (PARTITION BY file_name), opening, NULL) AS header",
        )
    )


def _add_parser_states(summaries: DataFrame) -> DataFrame:
    """Add ``before``, the parser state at the start of each block, using a prefix scan.

    A block's exit state is ``if_closed`` or ``if_open``, depending on its entry state. A block can only set, preserve
    or toggle whether a record is open, so its entry state follows from the last block that set it and the number of
    toggles since.
    """
    preceding = _block_window_sql("ASC")
    opens = f"(if_closed != {CLOSED})"
    stays_open = f"(if_open != {CLOSED})"
    base_state = (
        f"last(if({opens} = {stays_open}, {opens} != flipped, NULL), true) {preceding}"
    )
    return (
        summaries.withColumn(
            "flipped",
            F.expr(f"count_if({opens} AND NOT {stays_open}) {preceding} % 2 = 1"),
        )
        .withColumn(
            "left",
            F.expr(f"if(nvl({base_state}, false) != flipped, if_open, if_closed)"),
        )
        .withColumn(
            "before",
            F.expr(f"nvl(last(nullif(left, {CARRIED}), true) {preceding}, {CLOSED})"),
        )
    )


def _block_window_sql(direction: str) -> str:
    """Build a SQL window over the preceding blocks of a file in the given sort direction."""
    order = f"ORDER BY part {direction}, start {direction}"
    return f"OVER (PARTITION BY file_name {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
